"""Row filters: closed days, the latest date, incremental slices and report conditions.

Global maxima are lazy scalar subqueries (``DataFrame.scalar()``): Spark computes the one-row
aggregate once and compares every row with its value, so no join or cross product is planned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import days_before

# Start of an incremental slice when the target table is still empty.
EPOCH_DAY = dt.date(1970, 1, 1)


def closed_days(df: DataFrame, as_of: dt.date, col: str = "price_date") -> DataFrame:
    """Rows dated before ``as_of``: the day of ``as_of`` is still moving and is left out."""
    return df.filter(F.col(col) < F.lit(as_of))


def latest_value(df: DataFrame, col: str) -> Column:
    """The greatest ``col`` of ``df`` as a scalar column (NULL for an empty table)."""
    return df.agg(F.max(col)).scalar()


def at_latest(df: DataFrame, col: str, of: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` at the greatest ``col`` of ``of`` (default ``df`` itself).

    A left-semi join with the one-row maximum, broadcast: a global aggregate has exactly one row.
    Unlike a scalar subquery it stays in the same plan, so Spark reuses the exchanges the two
    sides share instead of computing ``df`` twice.
    """
    latest = (of if of is not None else df).agg(F.max(col).alias(col))
    return df.join(F.broadcast(latest), col, "left_semi")


def lookback_start(target: DataFrame, col: str, days: int) -> Column:
    """First day to recompute: ``days`` before the target's last day, or 1970-01-01 if empty."""
    return target.agg(F.coalesce(days_before(F.max(col), days), F.lit(EPOCH_DAY))).scalar()


def lookback_slice(source: DataFrame, target: DataFrame, col: str = "price_date", days: int = 7) -> DataFrame:
    """Source rows from ``lookback_start`` on: the window a bounded reprocessing rewrites."""
    return source.filter(F.col(col) >= lookback_start(target, col, days))


def after_high_water(source: DataFrame, target: DataFrame, ts: str) -> DataFrame:
    """Source rows strictly after the target's greatest ``ts``; every row if the target is empty."""
    mark = latest_value(target, ts)
    return source.filter(mark.isNull() | (F.col(ts) > mark))


def filter_reports(
    df: DataFrame,
    equals: Mapping[str, object] | None = None,
    at_least: Mapping[str, object] | None = None,
    not_null: Sequence[str] = (),
) -> DataFrame:
    """Conjunction of ``col == value``, ``col >= bound`` and ``col IS NOT NULL`` conditions."""
    conds = [F.col(c) == F.lit(v) for c, v in (equals or {}).items()]
    conds += [F.col(c) >= F.lit(v) for c, v in (at_least or {}).items()]
    conds += [F.col(c).isNotNull() for c in not_null]
    return df.filter(reduce(lambda a, b: a & b, conds)) if conds else df
