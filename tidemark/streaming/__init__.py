"""Structured Streaming jobs that keep stored tables current as raw rows land."""
