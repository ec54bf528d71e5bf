"""Aggregate expressions with exact, engine-independent semantics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tidemark.functions.numeric import PCT


def truncated_median6(c: Column) -> Column:
    """Exact median of a decimal(18,6) column, truncated toward zero to 6 places.

    The median is taken over the values scaled to whole millionths (exact as bigint), so the
    mean of the two middle values is exact in double; truncation then drops a half millionth.
    """
    scaled = (c * 1_000_000).cast("bigint")
    med = F.median(scaled)
    return (med.cast("bigint").cast(DecimalType(20, 0)) / F.lit(1_000_000)).cast(PCT)


def mean_double(c: Column) -> Column:
    """Unweighted mean of the non-NULL values, as a double."""
    return F.avg(c.cast("double"))


def best_by(value: Column, tie: Column) -> Column:
    """Struct (value, tie) of the greatest value, ties to the smallest ``tie``; NULLs skipped."""
    picked = F.min(F.when(value.isNotNull(), F.struct((-value).alias("v"), tie.alias("k"))))
    return F.struct((-picked["v"]).alias("v"), picked["k"].alias("k"))


def worst_by(value: Column, tie: Column) -> Column:
    """Struct (value, tie) of the least value, ties to the smallest ``tie``; NULLs skipped."""
    return F.min(F.when(value.isNotNull(), F.struct(value.alias("v"), tie.alias("k"))))


# --- grouped and global aggregates ------------------------------------------------------------


def coverage_by_key(
    df: DataFrame,
    key: str,
    date: str,
    first: str = "first_date",
    last: str = "last_date",
    count: str = "row_count",
) -> DataFrame:
    """First date, last date and row count per key (partial aggregation before the shuffle)."""
    return df.groupBy(key).agg(
        F.min(date).alias(first), F.max(date).alias(last), F.count(F.lit(1)).alias(count)
    )


def global_bounds(df: DataFrame, col: str) -> tuple[Column, Column]:
    """Least and greatest ``col`` of the whole table as scalar columns, from one aggregate."""
    bounds = df.agg(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi"))).scalar()
    return bounds["lo"], bounds["hi"]


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of ``cols`` (dates, pairs, codes)."""
    return df.select(*cols).distinct()


def distinct_counts(col: Column | str) -> Column:
    """Number of distinct non-NULL values of ``col`` in the group."""
    return F.count_distinct(col)


def decimal_totals(columns: Mapping[str, str]) -> list[Column]:
    """Exact decimal sums, NULLs ignored: ``{output: input}``."""
    return [F.sum(F.col(src)).alias(out) for out, src in columns.items()]


def mean_return(c: Column) -> Column:
    """Unweighted mean of the non-NULL returns, as a double."""
    return mean_double(c)


def median_return(c: Column) -> Column:
    """Exact median of the returns (mean of the middle two), truncated to 6 places."""
    return truncated_median6(c)


def advance_decline(c: Column, up: str = "advancing_coins", down: str = "declining_coins") -> list[Column]:
    """Counts of values above and below zero; zero and NULL count in neither."""
    return [F.count_if(c > 0).alias(up), F.count_if(c < 0).alias(down)]


def top_movers(value: Column, tie: Column) -> tuple[Column, Column]:
    """Structs (v, k) of the greatest and least value with their key; ties to the smallest key."""
    return best_by(value, tie), worst_by(value, tie)
