"""Report orderings: mixed-direction sorts, rank order and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank given to coins without a market-cap rank, so they sort after every ranked coin.
UNRANKED = 999


def order_report(df: DataFrame, *order: Column | str, drop: tuple[str, ...] = ()) -> DataFrame:
    """Sort by columns or expressions (which may be unselected helper columns), then drop helpers."""
    return df.orderBy(*order).drop(*drop)


def order_by_rank(df: DataFrame, cap: str, rank: str = "market_cap_rank") -> DataFrame:
    """Market-cap rank ascending (unranked last), then market cap descending."""
    return df.orderBy(F.coalesce(F.col(rank), F.lit(UNRANKED)).asc(), F.col(cap).desc_nulls_last())


def top_k(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans it as a per-partition top-k, then a merge."""
    return df.orderBy(*order).limit(k)
