"""What became of every raw row: kept in a clean table, or left out, and why."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key
from tidemark.operators.filters import closed_days
from tidemark.plans import bronze, silver
from tidemark.sources.raw import RawTables

OUTCOMES = ("untrusted", "invalid", "open_day", "superseded", "kept")
FX_KEYS, FX_ORDER = ["rate_date", "base_currency", "quote_currency"], ["ingested_at", "load_id", "rate_to_usd"]


def _reasons(as_of: dt.date) -> dict[str, tuple[Column, Column]]:
    """Per raw table: rows with an invalid value, and rows of days that are still open."""
    return {
        "chart_points": (F.col("price_usd").isNull() | (F.col("price_usd") <= 0), F.col("price_date") >= F.lit(as_of.isoformat())),
        "market_snapshots": (F.col("current_price").isNull(), F.lit(False)),
        "fx_quotes": (F.col("rate").isNull() | (F.col("rate") <= 0), F.lit(False)),
    }


def with_reasons(raw: RawTables, as_of: dt.date) -> dict[str, DataFrame]:
    """Each raw table with ``reason``: why a row can't reach its clean table, or NULL."""
    trusted = bronze.completed_loads(raw.load_ledger).select("load_id", F.lit(True).alias("_trusted")).distinct()
    return {
        name: getattr(raw, name).join(trusted, "load_id", "left").withColumn(
            "reason", F.when(F.col("_trusted").isNull(), "untrusted").when(invalid, "invalid").when(still_open, "open_day")
        ).drop("_trusted")
        for name, (invalid, still_open) in _reasons(as_of).items()
    }


def _winners(name: str, rows: DataFrame, as_of: dt.date) -> DataFrame:
    """The load of each row that the clean table keeps."""
    if name == "chart_points":
        typed, keys, order = closed_days(silver.type_prices(rows), as_of), ["coin_id", "price_date"], silver.PRICE_ORDER
    elif name == "market_snapshots":
        typed, keys, order = silver.type_snapshots(rows), ["coin_id", "snapshot_ts"], silver.SNAPSHOT_ORDER
    else:
        typed, keys, order = silver.type_fx(rows), FX_KEYS, FX_ORDER
    return latest_per_key(typed, keys, order, [*keys, *order]).select("load_id")


def row_outcomes(raw: RawTables, as_of: dt.date) -> DataFrame:
    """Per raw table and load: the number of its rows by outcome; they add up to ``raw_rows``."""

    def counted(name: str, rows: DataFrame) -> DataFrame:
        reasons = [F.count_if(F.col("reason") == r).alias(r) for r in OUTCOMES[:3]]
        totals = rows.groupBy("load_id").agg(F.count("*").alias("raw_rows"), *reasons)
        kept = _winners(name, rows.filter("reason is null"), as_of).groupBy("load_id").agg(F.count("*").alias("kept"))
        joined = totals.join(kept, "load_id", "left").withColumn("kept", F.coalesce("kept", F.lit(0)))
        rest = F.col("raw_rows") - F.col("untrusted") - F.col("invalid") - F.col("open_day") - F.col("kept")
        return joined.select(F.lit(name).alias("source_table"), "load_id", "raw_rows", *OUTCOMES[:3], rest.alias("superseded"), "kept")

    return reduce(DataFrame.unionByName, (counted(name, rows) for name, rows in with_reasons(raw, as_of).items()))


def quarantine(raw: RawTables, as_of: dt.date) -> DataFrame:
    """Untrusted and invalid rows as JSON with their table, load and reason."""
    return reduce(
        DataFrame.unionByName,
        (
            rows.filter(F.col("reason").isin("untrusted", "invalid")).select(
                F.lit(name).alias("source_table"), "load_id", "reason", F.to_json(F.struct(*getattr(raw, name).columns)).alias("row_json")
            )
            for name, rows in with_reasons(raw, as_of).items()
        ),
    )
