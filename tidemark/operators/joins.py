"""Join shapes of the warehouse, all equi-joins that Spark can hash-partition or broadcast.

No join here is a cross product. Day spines are generated per key with ``sequence`` (a narrow
``explode``), a scalar is attached as a literal subquery, and "every row times every rate of one
day" is an equi-join on that day, so AQE picks the strategy from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_spine(bounds: DataFrame, lo: Column | str, hi: Column | str, out: str = "d") -> DataFrame:
    """Each row of ``bounds`` once per day from ``lo`` to ``hi`` inclusive (none when lo > hi).

    Other columns of ``bounds`` are kept, so a per-key spine is one row per key and day.
    """
    lo_c = F.col(lo) if isinstance(lo, str) else lo
    hi_c = F.col(hi) if isinstance(hi, str) else hi
    days = F.when(lo_c <= hi_c, F.sequence(lo_c, hi_c))
    bound_names = {c for c in (lo, hi) if isinstance(c, str)}
    kept = [c for c in bounds.columns if c not in bound_names]
    return bounds.select(*kept, F.explode(days).alias(out))


def align_to_spine(spine: DataFrame, values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of observed values onto a spine: a missing observation shows as NULL."""
    return spine.join(values, list(keys), "left")


def expand_holdings(lots: DataFrame, prices: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Each lot on each priced day of its coin from its acquisition on.

    The range condition ``price_date >= acquired_date`` becomes an explode of each lot's days
    between ``max(acquired_date, lo)`` and ``hi`` (the priced range) and an equi-join on
    (coin_id, price_date). A coin held by many lots is thereby spread over its days instead of
    one join key, and lots without priced days vanish. The bounds are global scalars on
    purpose: the explode then runs where the lots already are, before any shuffle, whereas
    per-coin bounds joined on coin_id would gather a hot coin's whole expansion in one task.

    Spark takes the expanded lots to be as small as the lots and would broadcast them, through the
    memory of the driver and of every executor; a sort-merge join spreads them instead. Lots are few
    and often arrive in one partition, so they are dealt out first: one task would expand them all.
    """
    start = F.greatest(F.col("acquired_date"), lo)
    dealt = lots.repartition(int(lots.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    expanded = date_spine(dealt.withColumn("_start", start), "_start", hi, "price_date")
    return expanded.hint("merge").join(prices, ["coin_id", "price_date"])


def fan_out_currencies(df: DataFrame, rates: DataFrame, on: str = "price_date") -> DataFrame:
    """One row per input row and reporting currency of its day; days without rates vanish.

    Run it after every currency-independent aggregate, so it multiplies the smallest table.
    """
    return df.join(rates, on)


def lookup_attributes(df: DataFrame, dim: DataFrame, key: str, attributes: Sequence[Column | str]) -> DataFrame:
    """Left lookup of a dimension's attributes by key; a miss gives NULLs and keeps the row."""
    return df.join(dim.select(key, *attributes), key, "left")


def attach_scalar(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Put one global value (a scalar subquery such as a maximum or total) on every row."""
    return df.withColumn(name, value)


def join_latest_rates(latest: DataFrame, rates: DataFrame, as_of: Column, date_col: str = "rate_date") -> DataFrame:
    """Every row of ``latest`` with every rate published on the day ``as_of``.

    The rates of one day hold at most one row per currency pair, so the side is broadcast; the
    join is an equi-join on the day, never a cross product.
    """
    day = F.broadcast(rates.filter(F.col(date_col) == as_of))
    return latest.withColumn("_as_of", as_of).join(day, F.col("_as_of") == F.col(date_col)).drop("_as_of")


def star_join(fact: DataFrame, *others: tuple[DataFrame, Sequence[str] | str]) -> DataFrame:
    """Inner joins of a fact with (table, keys) pairs on single or composite surrogate keys."""
    out = fact
    for other, keys in others:
        out = out.join(other, [keys] if isinstance(keys, str) else list(keys))
    return out


def unmatched_keys(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent row with that ``field`` (an anti join)."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")
