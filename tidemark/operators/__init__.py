"""Reusable DataFrame operators composed by the warehouse plans."""
