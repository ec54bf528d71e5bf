"""Operators that prepare text for training language models, and the jobs that apply them.

Each module holds one operator with its own interface (DataFrame in, DataFrame out, parameters as
arguments) and, at its end, the job of (spark, base_dir) that runs it over the stored tables.
"""
