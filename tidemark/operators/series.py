"""Per-key time-series windows: previous values, trailing returns, rolling statistics.

Every window is partitioned by the series key (a coin or a currency) and ordered by date, so one
shuffle by key serves all of them and a partition holds one key's calendar, which is bounded by
the number of days rather than by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import PCT, exact_difference, pct_change


def ordered(key: str | Sequence[str], order: str):
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(F.col(order).asc())


def trailing(key: str | Sequence[str], order: str, rows: int):
    """Frame of this row and the ``rows - 1`` previous rows; shorter at the start."""
    return ordered(key, order).rowsBetween(1 - rows, Window.currentRow)


def running(key: str | Sequence[str], order: str):
    return ordered(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def previous(col: str, key: str | Sequence[str], order: str, n: int = 1) -> Column:
    """Value ``n`` rows earlier in the key's series (rows, not calendar days)."""
    return F.lag(F.col(col), n).over(ordered(key, order))


def period_change(col: str, key: str | Sequence[str], order: str) -> tuple[Column, Column, Column]:
    """Previous row's value, the exact change from it and the percent change (6 places)."""
    prev = previous(col, key, order)
    return prev, exact_difference(F.col(col), prev), pct_change(F.col(col), prev)


def trailing_return(col: str, key: str | Sequence[str], order: str, n: int) -> Column:
    """Percent change against the value ``n`` rows back; NULL without such a row."""
    return pct_change(F.col(col), previous(col, key, order, n))


def trailing_returns(col: str, key: str | Sequence[str], order: str, lags: Sequence[int]) -> list[Column]:
    """``return_<n>d_pct`` against ``n`` rows back for each lag (rows, not calendar days)."""
    return [trailing_return(col, key, order, n).alias(f"return_{n}d_pct") for n in lags]


def rolling_volatility(col: str, key: str | Sequence[str], order: str, rows: int = 30) -> Column:
    """Sample standard deviation over a trailing row frame, NULL below two values, 6 places.

    Partial frames at the start of a series count; the value is not annualised.
    """
    sd = F.stddev_samp(F.col(col).cast("double")).over(trailing(key, order, rows))
    return sd.cast(PCT)


def history_length(key: str | Sequence[str]) -> Column:
    """Row count of the key's whole series, on every row."""
    keys = [key] if isinstance(key, str) else list(key)
    return F.count(F.lit(1)).over(Window.partitionBy(*keys))


def moving_average(col: str, key: str | Sequence[str], order: str, rows: int) -> Column:
    """Mean over a trailing row frame, as a double (the mean of the doubled values)."""
    return F.avg(F.col(col).cast("double")).over(trailing(key, order, rows))


def running_max(col: str, key: str | Sequence[str], order: str) -> Column:
    return F.max(F.col(col)).over(running(key, order))


def drawdown_pct(value: Column, peak: Column) -> Column:
    """(value - peak) / peak * 100 as a double; NULL when the peak is 0."""
    v = value.cast("double")
    p = peak.cast("double")
    return (v - p) / F.nullif(p, F.lit(0.0)) * 100.0


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, col: str, out: str) -> DataFrame:
    """Carry the last non-NULL ``col`` forward without limit into ``out``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn(out, F.last(F.col(col), ignorenulls=True).over(w))


def gaps(df: DataFrame, key: str, order: str) -> DataFrame:
    """Runs of missing days between consecutive dates of each key's series."""
    prev = F.lag(F.col(order)).over(ordered(key, order))
    with_prev = df.select(F.col(key), F.col(order), prev.alias("_prev"))
    return with_prev.filter(F.datediff(F.col(order), F.col("_prev")) > 1).select(
        F.col(key),
        F.date_add(F.col("_prev"), 1).alias("gap_start"),
        F.date_sub(F.col(order), 1).alias("gap_end"),
        (F.datediff(F.col(order), F.col("_prev")) - 1).cast("int").alias("gap_days"),
    )


def longest_true_run(df: DataFrame, key: str, order: str, flag: str) -> DataFrame:
    """Per key, the greatest number of consecutive rows (by ``order``) with ``flag`` true.

    Gaps-and-islands: the difference of two row numbers is constant along a run.
    """
    w_all = ordered(key, order)
    w_flag = Window.partitionBy(key, flag).orderBy(F.col(order).asc())
    islands = df.select(
        F.col(key),
        F.col(flag),
        (F.row_number().over(w_all) - F.row_number().over(w_flag)).alias("_island"),
    ).filter(F.col(flag))
    runs = islands.groupBy(key, "_island").agg(F.count(F.lit(1)).alias("_len"))
    return runs.groupBy(key).agg(F.max("_len").alias("longest_run"))
