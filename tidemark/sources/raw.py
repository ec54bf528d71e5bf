"""Declared schemas of the raw landing tables and a reader that enforces them.

Every raw table is read with an explicit StructType, so a numeric column never splits into
integer and double variants and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DEC = DecimalType(38, 18)

# The 20 numeric fields of a market snapshot, in feed order.
SNAPSHOT_DECIMALS = [
    "current_price",
    "market_cap",
    "fully_diluted_valuation",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "market_cap_change_24h",
    "market_cap_change_percentage_24h",
    "circulating_supply",
    "total_supply",
    "max_supply",
    "ath",
    "ath_change_percentage",
    "atl",
    "atl_change_percentage",
    "price_change_percentage_24h_in_currency",
    "price_change_percentage_7d_in_currency",
    "price_change_percentage_30d_in_currency",
]


def _f(name, t, nullable=True):
    return StructField(name, t, nullable)


LOAD_LEDGER = StructType(
    [
        _f("load_id", StringType()),
        _f("schema_name", StringType()),
        _f("status", LongType()),
        _f("inserted_at", TimestampType()),
    ]
)

CHART_POINTS = StructType(
    [
        _f("coin_id", StringType()),
        _f("price_ts_ms", LongType()),
        _f("price_date", StringType()),
        _f("price_usd", DEC),
        _f("market_cap_usd", DEC),
        _f("total_volume_usd", DEC),
        _f("ingested_at", TimestampType()),
        _f("load_id", StringType()),
    ]
)

_SNAPSHOT_HEAD = [
    "current_price",
    "market_cap",
]
MARKET_SNAPSHOTS = StructType(
    [_f("id", StringType()), _f("symbol", StringType()), _f("name", StringType())]
    + [_f(c, DEC) for c in _SNAPSHOT_HEAD]
    + [_f("market_cap_rank", IntegerType())]
    + [_f(c, DEC) for c in SNAPSHOT_DECIMALS if c not in _SNAPSHOT_HEAD]
    + [
        _f("ath_date", StringType()),
        _f("atl_date", StringType()),
        _f("last_updated", StringType()),
        _f("ingested_at", TimestampType()),
        _f("load_id", StringType()),
    ]
)

FX_QUOTES = StructType(
    [
        _f("date", StringType()),
        _f("base", StringType()),
        _f("quote", StringType()),
        _f("rate", DEC),
        _f("ingested_at", TimestampType()),
        _f("load_id", StringType()),
    ]
)

HOLDINGS = StructType(
    [
        _f("holding_id", LongType()),
        _f("coin_id", StringType()),
        _f("quantity", DEC),
        _f("acquired_date", DateType()),
        _f("cost_basis_usd", DEC),
    ]
)

FEED_RESPONSES = StructType(
    [
        _f("response_id", LongType()),
        _f("feed", StringType()),
        _f("request_key", StringType()),
        _f("http_status", IntegerType()),
        _f("body", StringType()),
        _f("load_id", StringType()),
        _f("ingested_at", TimestampType()),
    ]
)

SCHEMAS = {
    "load_ledger": LOAD_LEDGER,
    "chart_points": CHART_POINTS,
    "market_snapshots": MARKET_SNAPSHOTS,
    "fx_quotes": FX_QUOTES,
    "holdings": HOLDINGS,
    "feed_responses": FEED_RESPONSES,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table: ``<base_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The six landing tables of one warehouse, as lazily read DataFrames."""

    load_ledger: DataFrame
    chart_points: DataFrame
    market_snapshots: DataFrame
    fx_quotes: DataFrame
    holdings: DataFrame
    feed_responses: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "RawTables":
        return cls(**{name: read_table(spark, base_dir, name) for name in SCHEMAS})

    def replace(self, **tables: DataFrame) -> "RawTables":
        values = {name: getattr(self, name) for name in SCHEMAS}
        values.update(tables)
        return RawTables(**values)
