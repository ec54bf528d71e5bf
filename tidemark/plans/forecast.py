"""Ranges in which coin prices will probably lie, and how often later prices did.

Log prices are taken to drift by independent daily steps, so that the spread of a forecast grows with the root
of the days ahead. Steps over missing days are scaled to one day, so that gaps don't make a coin look restless.
"""

from __future__ import annotations

import datetime as dt
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.series import ordered

# Fewer prices than this tell too little about a coin's daily steps.
MIN_PRICES = 31


def price_ranges(facts: DataFrame, cutoff: dt.date, days: int = 30, share: float = 0.9) -> DataFrame:
    """Per coin and each of the ``days`` from ``cutoff`` on: the range that holds the price with odds of ``share``.

    Only prices before ``cutoff`` count. Coins with fewer than ``MIN_PRICES`` of them have no forecast. A price
    that never moved gives a range of a single value.
    """
    series = ordered("coin_id", "price_date")
    price = F.col("price_usd").cast("double")
    gap = F.date_diff("price_date", F.lag("price_date").over(series))
    steps = facts.filter(F.col("price_date") < F.lit(cutoff)).select(
        "coin_id", "price_date", price.alias("price"), (F.ln(price / F.lag(price).over(series)) / F.sqrt(gap)).alias("step")
    )
    coins = steps.groupBy("coin_id").agg(
        F.count("*").alias("prices"),
        F.stddev_samp("step").alias("spread"),
        F.max_by(F.struct("price_date", "price"), "price_date").alias("last"),
    )
    ahead = F.sequence(F.lit(cutoff), F.lit(cutoff + dt.timedelta(days=days - 1)))
    forecast = coins.filter(F.col("prices") >= MIN_PRICES).select("*", F.explode(ahead).alias("price_date"))
    reach = NormalDist().inv_cdf((1 + share) / 2) * F.col("spread") * F.sqrt(F.date_diff("price_date", "last.price_date"))
    return forecast.select(
        "coin_id",
        "price_date",
        (F.col("last.price") * F.exp(-reach)).alias("low_usd"),
        (F.col("last.price") * F.exp(reach)).alias("high_usd"),
    )


def range_hits(ranges: DataFrame, facts: DataFrame) -> DataFrame:
    """Per forecast day: how many prices have become known since, and what share lies within its range."""
    known = ranges.join(facts.select("coin_id", "price_date", F.col("price_usd").cast("double").alias("price")), ["coin_id", "price_date"])
    within = F.col("price").between(F.col("low_usd"), F.col("high_usd"))
    return known.groupBy("price_date").agg(F.count("*").alias("prices"), F.avg(within.cast("int")).alias("share_within"))
