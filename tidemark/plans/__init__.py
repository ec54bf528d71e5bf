"""Warehouse models composed from sources, functions and operators."""
