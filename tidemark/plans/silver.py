"""Silver: typed, cleaned and deduplicated prices, snapshots and FX rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import epoch_ms_to_date, parse_timestamps, utc_date
from tidemark.functions.numeric import STORED
from tidemark.functions.text import normalize_code, normalize_id, trimmed
from tidemark.operators.aggregates import distinct_keys, global_bounds
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.filters import closed_days, latest_value
from tidemark.operators.joins import align_to_spine, date_spine
from tidemark.operators.series import forward_fill

# The greatest of these wins among prices of one coin and day, and among snapshots of one run.
PRICE_ORDER = ["ingested_at", "price_ts_ms", "load_id", "price_usd"]
SNAPSHOT_ORDER = ["load_id", "price_usd"]

DAILY_PRICE_COLUMNS = [
    "coin_id",
    "price_date",
    "price_ts_ms",
    "price_usd",
    "market_cap_usd",
    "total_volume_usd",
    "ingested_at",
]


def type_prices(trusted: DataFrame) -> DataFrame:
    """Trusted history with normalised coin ids and dates; valid (positive) prices only."""
    return trusted.select(
        normalize_id(F.col("coin_id")).alias("coin_id"),
        F.col("price_date").try_cast("date").alias("price_date"),
        "price_ts_ms",
        "price_usd",
        "market_cap_usd",
        "total_volume_usd",
        "ingested_at",
        "load_id",
    ).filter(F.col("price_usd").isNotNull() & (F.col("price_usd") > 0))


def daily_prices(trusted_history: DataFrame, as_of: dt.date) -> DataFrame:
    """One price per coin and closed UTC day; the latest valid restatement wins.

    Invalid prices are dropped before picking, so a newer NULL or zero never hides an older valid
    price. The pick is the greatest (ingested_at, price_ts_ms, load_id, price_usd).
    """
    typed = closed_days(type_prices(trusted_history), as_of)
    return latest_per_key(
        typed,
        keys=["coin_id", "price_date"],
        order=PRICE_ORDER,
        columns=DAILY_PRICE_COLUMNS + ["load_id"],
    ).select(*DAILY_PRICE_COLUMNS)


def daily_candles(trusted_history: DataFrame, as_of: dt.date) -> DataFrame:
    """Open, high, low and close price per coin and closed UTC day over all fetched points.

    Of the fetches of one point the newest valid one counts, so restated points never count twice.
    """
    day = epoch_ms_to_date(F.col("price_ts_ms"))
    typed = closed_days(type_prices(trusted_history).withColumn("price_date", day), as_of)
    points = latest_per_key(
        typed, keys=["coin_id", "price_ts_ms"], order=["ingested_at", "load_id", "price_usd"],
        columns=["coin_id", "price_date", "price_ts_ms", "price_usd", "ingested_at", "load_id"],
    )
    return points.groupBy("coin_id", "price_date").agg(
        F.count("*").alias("points"),
        F.min_by("price_usd", "price_ts_ms").alias("open_usd"),
        F.max("price_usd").alias("high_usd"),
        F.min("price_usd").alias("low_usd"),
        F.max_by("price_usd", "price_ts_ms").alias("close_usd"),
    )


# Snapshot feed columns renamed to the warehouse's names; others keep theirs.
SNAPSHOT_RENAMES = {
    "current_price": "price_usd",
    "market_cap": "market_cap_usd",
    "fully_diluted_valuation": "fully_diluted_valuation_usd",
    "total_volume": "total_volume_usd",
    "high_24h": "high_24h_usd",
    "low_24h": "low_24h_usd",
    "price_change_24h": "price_change_24h_usd",
    "market_cap_change_24h": "market_cap_change_24h_usd",
    "ath": "ath_usd",
    "atl": "atl_usd",
    "price_change_percentage_7d_in_currency": "price_change_percentage_7d",
    "price_change_percentage_30d_in_currency": "price_change_percentage_30d",
}

CLEAN_SNAPSHOT_COLUMNS = [
    "coin_id",
    "symbol",
    "name",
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
    "circulating_supply",
    "total_supply",
    "max_supply",
    "ath_usd",
    "ath_change_percentage",
    "atl_usd",
    "atl_change_percentage",
    "market_cap_rank",
    "ath_date",
    "atl_date",
    "source_last_updated",
]


def type_snapshots(trusted: DataFrame) -> DataFrame:
    """Renamed and typed snapshots with a price (zero kept); load_id carried for the pick."""
    renamed = [F.col(src).alias(dst) for src, dst in SNAPSHOT_RENAMES.items()]
    kept = [
        "price_change_percentage_24h",
        "market_cap_change_percentage_24h",
        "circulating_supply",
        "total_supply",
        "max_supply",
        "ath_change_percentage",
        "atl_change_percentage",
        "market_cap_rank",
    ]
    return trusted.filter(F.col("current_price").isNotNull()).select(
        normalize_id(F.col("id")).alias("coin_id"),
        normalize_code(F.col("symbol")).alias("symbol"),
        trimmed(F.col("name")).alias("name"),
        F.col("ingested_at").alias("snapshot_ts"),
        utc_date(F.col("ingested_at")).alias("snapshot_date"),
        *renamed,
        *kept,
        parse_timestamps(F.col("ath_date"), strict=False).alias("ath_date"),
        parse_timestamps(F.col("atl_date"), strict=False).alias("atl_date"),
        parse_timestamps(F.col("last_updated"), strict=False).alias("source_last_updated"),
        "load_id",
    )


def clean_snapshots(trusted_snapshots: DataFrame) -> DataFrame:
    """One snapshot per coin and run timestamp; the greatest load id, then price, wins."""
    return latest_per_key(
        type_snapshots(trusted_snapshots),
        keys=["coin_id", "snapshot_ts"],
        order=SNAPSHOT_ORDER,
        columns=CLEAN_SNAPSHOT_COLUMNS + ["load_id"],
    ).select(*CLEAN_SNAPSHOT_COLUMNS)


FX_COLUMNS = ["rate_date", "base_currency", "quote_currency", "rate_to_usd", "ingested_at"]


def type_fx(trusted_fx: DataFrame) -> DataFrame:
    """Typed rates with trimmed upper-case codes; positive rates only; load_id carried."""
    return trusted_fx.select(
        F.col("date").try_cast("date").alias("rate_date"),
        normalize_code(F.col("base")).alias("base_currency"),
        normalize_code(F.col("quote")).alias("quote_currency"),
        F.col("rate").alias("rate_to_usd"),
        "ingested_at",
        "load_id",
    ).filter(F.col("rate_to_usd").isNotNull() & (F.col("rate_to_usd") > 0))


def with_identity_rates(fx: DataFrame) -> DataFrame:
    """Rates plus one base-to-base row at rate 1 per (date, base) that lacks one.

    The identity row is stamped with the latest ingestion of that date and base. The group-by
    has one group per date and base, so it is a small partial aggregate.
    """
    identity = (
        fx.groupBy("rate_date", "base_currency")
        .agg(
            F.max("ingested_at").alias("ingested_at"),
            F.bool_or(F.col("quote_currency") == F.col("base_currency")).alias("_has_identity"),
        )
        .filter(~F.col("_has_identity"))
        .select(
            "rate_date",
            "base_currency",
            F.col("base_currency").alias("quote_currency"),
            F.lit(1).cast(STORED).alias("rate_to_usd"),
            "ingested_at",
        )
    )
    return fx.unionByName(identity)


def clean_fx_rates(trusted_fx: DataFrame) -> DataFrame:
    """One rate per (date, base, quote), newest ingestion winning, plus identity rows."""
    kept = latest_per_key(
        type_fx(trusted_fx),
        keys=["rate_date", "base_currency", "quote_currency"],
        order=["ingested_at", "load_id", "rate_to_usd"],
        columns=FX_COLUMNS + ["load_id"],
    ).select(*FX_COLUMNS)
    return with_identity_rates(kept)


def price_calendar(prices: DataFrame) -> DataFrame:
    """Distinct priced days, named rate_date."""
    return prices.select(F.col("price_date").alias("rate_date")).distinct()


def currency_spine(fx: DataFrame, prices: DataFrame) -> DataFrame:
    """Every priced day with every observed (base, quote) pair and the rate published that day.

    The spine is generated per pair as a day sequence over the priced range and kept on priced
    days by an equi-join, so its size is days x pairs, neither of which grows with data volume.
    """
    cal = price_calendar(prices)
    lo, hi = global_bounds(cal, "rate_date")
    pairs = distinct_keys(fx, ["base_currency", "quote_currency"])
    spine = date_spine(pairs, lo, hi, "rate_date").join(cal, "rate_date")
    published = fx.select(
        "rate_date", "base_currency", "quote_currency", F.col("rate_to_usd").alias("published_rate")
    )
    return align_to_spine(spine, published, ["rate_date", "base_currency", "quote_currency"]).select(
        "rate_date", "base_currency", "quote_currency", "published_rate"
    )


def filled_fx_rates(fx: DataFrame, prices: DataFrame) -> DataFrame:
    """A rate for every priced day and pair, the last published rate carried forward.

    Only rates published on priced days count. A pair's rows start at its first published priced
    day; is_filled marks carried rows. Identity pairs are filled like any other.
    """
    cal = price_calendar(prices)
    published = fx.join(cal, "rate_date", "left_semi").select(
        "rate_date", "base_currency", "quote_currency", F.col("rate_to_usd").alias("_published")
    )
    hi = latest_value(cal, "rate_date")
    firsts = published.groupBy("base_currency", "quote_currency").agg(F.min("rate_date").alias("_first"))
    spine = date_spine(firsts, "_first", hi, "rate_date").join(cal, "rate_date")
    joined = align_to_spine(spine, published, ["rate_date", "base_currency", "quote_currency"])
    filled = forward_fill(joined, ["base_currency", "quote_currency"], "rate_date", "_published", "rate_to_usd")
    return filled.select(
        "rate_date",
        "base_currency",
        "quote_currency",
        "rate_to_usd",
        F.col("_published").isNull().alias("is_filled"),
    )
