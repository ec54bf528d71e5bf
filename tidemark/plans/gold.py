"""Gold: the star schema's dimensions and facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import calendar_parts, date_key, plus_years
from tidemark.functions.lookups import currency_name
from tidemark.functions.numeric import exact_difference, pct_change, zero_if_null
from tidemark.functions.text import surrogate_key
from tidemark.operators.aggregates import coverage_by_key, distinct_keys
from tidemark.operators.filters import latest_value
from tidemark.operators.joins import date_spine, lookup_attributes
from tidemark.operators.series import previous

# --- dimensions -------------------------------------------------------------------------------


def dim_coin(snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per coin seen in a snapshot: latest attributes, coverage and activity.

    Coins with prices but no snapshot are absent. is_active marks coins present in the globally
    newest snapshot.
    """
    per_coin = snapshots.groupBy("coin_id").agg(
        F.max(F.struct("snapshot_ts", "price_usd", "symbol", "name", "max_supply")).alias("_latest"),
        F.min("snapshot_date").alias("first_seen_date"),
        F.max("snapshot_date").alias("last_seen_date"),
        F.count(F.lit(1)).alias("snapshot_count"),
    )
    coverage = coverage_by_key(prices, "coin_id", "price_date", "first_price_date", "last_price_date", "_price_days")
    newest = latest_value(snapshots, "snapshot_ts")
    covered = lookup_attributes(per_coin, coverage, "coin_id", ["first_price_date", "last_price_date", "_price_days"])
    return covered.select(
        surrogate_key(F.col("coin_id")).alias("coin_key"),
        "coin_id",
        F.col("_latest.symbol").alias("symbol"),
        F.col("_latest.name").alias("name"),
        F.col("_latest.max_supply").alias("max_supply"),
        "first_seen_date",
        "last_seen_date",
        "snapshot_count",
        "first_price_date",
        "last_price_date",
        zero_if_null(F.col("_price_days")).alias("days_of_history"),
        (F.col("_latest.snapshot_ts") == newest).alias("is_active"),
    )


def dim_currency(fx: DataFrame, base_currency: str = "USD") -> DataFrame:
    """One row per observed quote currency, with display name and base flag."""
    codes = distinct_keys(fx.select(F.col("quote_currency").alias("currency_code")), ["currency_code"])
    return codes.select(
        surrogate_key(F.col("currency_code")).alias("currency_key"),
        "currency_code",
        currency_name(F.col("currency_code")).alias("currency_name"),
        (F.col("currency_code") == F.lit(base_currency)).alias("is_base"),
    )


def dim_date(prices: DataFrame) -> DataFrame:
    """Every day from the first priced day to one year after the last, inclusive."""
    bounds = prices.agg(F.min("price_date").alias("lo"), plus_years(F.max("price_date"), 1).alias("hi"))
    days = date_spine(bounds.filter(F.col("lo").isNotNull()), "lo", "hi", "d")
    return days.select(*calendar_parts(F.col("d")))


# --- facts ------------------------------------------------------------------------------------

FACT_PRICE_COLUMNS = [
    "coin_key",
    "date_key",
    "coin_id",
    "price_date",
    "price_usd",
    "market_cap_usd",
    "total_volume_usd",
    "prev_price_usd",
    "price_change_usd",
    "daily_return_pct",
]


def price_measures(with_prev: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keys and change measures of daily prices that already carry prev_price_usd, and the columns ``keep``."""
    return with_prev.select(
        surrogate_key(F.col("coin_id")).alias("coin_key"),
        date_key(F.col("price_date")).alias("date_key"),
        "coin_id",
        "price_date",
        "price_usd",
        "market_cap_usd",
        "total_volume_usd",
        "prev_price_usd",
        exact_difference(F.col("price_usd"), F.col("prev_price_usd")).alias("price_change_usd"),
        pct_change(F.col("price_usd"), F.col("prev_price_usd")).alias("daily_return_pct"),
        *keep,
    )


def fact_price_daily(prices: DataFrame) -> DataFrame:
    """Daily price fact: previous price (row before, gaps not filled), change and return."""
    with_prev = prices.select(
        "coin_id",
        "price_date",
        "price_usd",
        "market_cap_usd",
        "total_volume_usd",
        previous("price_usd", "coin_id", "price_date").alias("prev_price_usd"),
    )
    return price_measures(with_prev)


FACT_SNAPSHOT_COLUMNS = [
    "coin_key",
    "date_key",
    "coin_id",
    "snapshot_ts",
    "snapshot_date",
    "price_usd",
    "market_cap_usd",
    "fully_diluted_valuation_usd",
    "total_volume_usd",
    "high_24h_usd",
    "low_24h_usd",
    "price_change_24h_usd",
    "price_change_percentage_24h",
    "price_change_percentage_7d",
    "price_change_percentage_30d",
    "market_cap_change_24h_usd",
    "market_cap_change_percentage_24h",
    "market_cap_rank",
    "circulating_supply",
    "total_supply",
    "ath_usd",
    "ath_change_percentage",
    "atl_usd",
    "atl_change_percentage",
]


def with_snapshot_keys(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumns({"coin_key": surrogate_key(F.col("coin_id")), "date_key": date_key(F.col("snapshot_date"))})


def fact_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row per clean snapshot with coin and date keys; measures copied unchanged."""
    return with_snapshot_keys(snapshots).select(*FACT_SNAPSHOT_COLUMNS)


def fact_fx_daily(filled: DataFrame) -> DataFrame:
    """One rate per priced day and pair, with date and currency keys and the carried flag."""
    return filled.select(
        date_key(F.col("rate_date")).alias("date_key"),
        surrogate_key(F.col("quote_currency")).alias("currency_key"),
        "rate_date",
        "base_currency",
        "quote_currency",
        "rate_to_usd",
        "is_filled",
    )
