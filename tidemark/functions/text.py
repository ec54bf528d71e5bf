"""Identifier normalisation and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of ids, codes and names: space and tab.
TRIM_SET = " \t"


def trimmed(c: Column) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return F.btrim(c, F.lit(TRIM_SET))


def normalize_text(c: Column, case: str) -> Column:
    """Trimmed text in ``case`` ("lower" or "upper")."""
    if case not in ("lower", "upper"):
        raise ValueError(f"case must be 'lower' or 'upper', not {case!r}")
    return F.lower(trimmed(c)) if case == "lower" else F.upper(trimmed(c))


def normalize_id(c: Column) -> Column:
    """Coin ids: trimmed and lower-cased, so case and padding never split a coin."""
    return normalize_text(c, "lower")


def normalize_code(c: Column) -> Column:
    """Currency codes and symbols: trimmed and upper-cased."""
    return normalize_text(c, "upper")


def surrogate_key(c: Column) -> Column:
    """32-character lowercase hex MD5 of the natural key."""
    return F.md5(c.cast("string"))
