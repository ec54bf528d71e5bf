"""Operators against brute-force versions over small rows that include NULLs, repeats and ties."""

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidemark.functions.calendar import parse_timestamps
from tidemark.functions.numeric import round_scaled
from tidemark.functions.text import normalize_text
from tidemark.operators.aggregates import coverage_by_key, global_bounds, top_movers
from tidemark.operators.filters import after_high_water, at_latest, filter_reports, lookback_slice
from tidemark.operators.joins import date_spine, expand_holdings, join_latest_rates, unmatched_keys
from tidemark.operators.ordering import order_by_rank, top_k
from tidemark.operators.series import history_length, period_change, rolling_volatility
from tidemark.plans.silver import with_identity_rates
from tidemark.sources.writers import delete_insert

D = dt.date


def test_date_spine_is_inclusive_and_skips_empty_ranges(spark):
    bounds = spark.createDataFrame(
        [("a", D(2026, 1, 30), D(2026, 2, 2)), ("b", D(2026, 3, 1), D(2026, 2, 1)), ("c", None, D(2026, 1, 1))],
        "k string, lo date, hi date",
    )
    got = rows_of(date_spine(bounds, "lo", "hi", "d"))
    assert got == [("a", D(2026, 1, 30) + dt.timedelta(days=i)) for i in range(4)]


def test_expand_holdings_equals_range_join(spark):
    lots = [("h1", "x", D(2026, 1, 2)), ("h2", "x", D(2025, 12, 1)), ("h3", "y", D(2026, 1, 9)),
            ("h4", "z", D(2026, 1, 1)), ("h1", "x", D(2026, 1, 3))]  # repeated holding id
    prices = [("x", D(2026, 1, d), Decimal(d)) for d in (1, 2, 3, 5)] + [("y", D(2026, 1, 4), Decimal("7"))]
    lots_df = spark.createDataFrame(lots, "holding_id string, coin_id string, acquired_date date")
    prices_df = spark.createDataFrame(prices, "coin_id string, price_date date, price_usd decimal(38,18)")
    lo, hi = global_bounds(prices_df, "price_date")
    got = rows_of(expand_holdings(lots_df, prices_df, lo, hi).select("holding_id", "coin_id", "acquired_date", "price_date", "price_usd"))
    brute = sorted(
        ((h, c, a, d, p) for (h, c, a), (pc, d, p) in itertools.product(lots, prices) if c == pc and d >= a),
        key=repr,
    )
    assert got == rows_of(spark.createDataFrame(brute, "h string, c string, a date, d date, p decimal(38,18)"))


def test_high_water_and_lookback_on_empty_and_filled_targets(spark):
    src = spark.createDataFrame([(D(2026, 1, d),) for d in range(1, 11)], "price_date date")
    empty = src.limit(0)
    assert after_high_water(src, empty, "price_date").count() == 10
    stored = src.filter("price_date <= date'2026-01-08'")
    assert [r[0] for r in after_high_water(src, stored, "price_date").orderBy("price_date").collect()] == [
        D(2026, 1, 9),
        D(2026, 1, 10),
    ]
    assert lookback_slice(src, empty, "price_date", 7).count() == 10
    assert lookback_slice(src, stored, "price_date", 7).agg(F.min("price_date")).first()[0] == D(2026, 1, 1)
    assert lookback_slice(src, stored.filter("price_date = date'2026-01-08'"), "price_date", 3).count() == 6


def test_filters_and_orderings(spark):
    rows = spark.createDataFrame(
        [("a", "USD", 3, 10, 100), ("b", "USD", None, 5, 300), ("c", "EUR", 1, None, 200), ("d", "USD", 2, 90, None)],
        "coin_id string, currency_code string, rank int, days int, cap int",
    )
    kept = filter_reports(rows, equals={"currency_code": "USD"}, at_least={"days": 10}, not_null=["cap"])
    assert [r.coin_id for r in kept.collect()] == ["a"]
    assert filter_reports(rows).count() == 4
    assert [r.coin_id for r in order_by_rank(rows, "cap", "rank").collect()] == ["c", "d", "a", "b"]
    assert [r.coin_id for r in top_k(rows, 2, F.col("cap").desc_nulls_last(), "coin_id").collect()] == ["b", "c"]
    assert sorted(r.coin_id for r in at_latest(rows, "days").collect()) == ["d"]


def test_top_movers_break_ties_by_smallest_key_and_skip_nulls(spark):
    df = spark.createDataFrame(
        [("b", Decimal("5")), ("a", Decimal("5")), ("c", Decimal("-2")), ("d", None), ("e", Decimal("-2"))],
        "coin_id string, r decimal(18,6)",
    )
    best, worst = top_movers(F.col("r"), F.col("coin_id"))
    row = df.agg(best.alias("b"), worst.alias("w")).first()
    assert (row.b.k, row.b.v, row.w.k, row.w.v) == ("a", Decimal("5"), "c", Decimal("-2"))
    nulls = df.filter("r is null").agg(best.alias("b")).first()
    assert nulls.b.v is None and nulls.b.k is None


def test_series_windows_match_python(spark):
    vals = [Decimal(v) for v in ("10", "11", "9", "12", "12")]
    df = spark.createDataFrame([("x", D(2026, 1, i + 1), v) for i, v in enumerate(vals)], "k string, d date, v decimal(38,18)")
    prev, change, pct = period_change("v", "k", "d")
    got = df.select("d", prev.alias("p"), change.alias("c"), pct.alias("r"), history_length("k").alias("n")).orderBy("d").collect()
    assert [r.p for r in got] == [None] + vals[:-1]
    assert [r.c for r in got] == [None] + [b - a for a, b in zip(vals, vals[1:])]
    assert got[1].r == Decimal("10.000000") and got[4].r == Decimal("0.000000")
    assert {r.n for r in got} == {5}
    sd = df.select("d", rolling_volatility("v", "k", "d", 3).alias("s")).orderBy("d").collect()
    assert sd[0].s is None and sd[2].s == Decimal("1.000000")


def test_join_latest_rates_uses_one_day(spark):
    latest = spark.createDataFrame([("x",), ("y",)], "coin_id string")
    rates = spark.createDataFrame(
        [(D(2026, 1, 1), "EUR", Decimal("0.9")), (D(2026, 1, 2), "EUR", Decimal("0.8")), (D(2026, 1, 2), "USD", Decimal("1"))],
        "rate_date date, code string, rate decimal(38,18)",
    )
    got = join_latest_rates(latest, rates, F.lit(D(2026, 1, 2)))
    assert sorted((r.coin_id, r.code) for r in got.collect()) == [("x", "EUR"), ("x", "USD"), ("y", "EUR"), ("y", "USD")]


def test_unmatched_keys_ignores_null_children(spark):
    child = spark.createDataFrame([("a",), ("b",), (None,), ("b",)], "k string")
    parent = spark.createDataFrame([("a",), ("a",)], "id string")
    assert [r.k for r in unmatched_keys(child, "k", parent, "id").collect()] == ["b", "b"]


def test_identity_rates_added_once_per_date_and_base(spark):
    ts = dt.datetime(2026, 1, 1, 12)
    fx = spark.createDataFrame(
        [(D(2026, 1, 1), "USD", "EUR", Decimal("0.9"), ts), (D(2026, 1, 1), "USD", "GBP", Decimal("0.8"), ts + dt.timedelta(hours=1)),
         (D(2026, 1, 2), "USD", "USD", Decimal("1"), ts)],
        "rate_date date, base_currency string, quote_currency string, rate_to_usd decimal(38,18), ingested_at timestamp",
    )
    got = with_identity_rates(fx).filter("quote_currency = 'USD'").collect()
    assert sorted((r.rate_date, r.ingested_at) for r in got) == [(D(2026, 1, 1), ts + dt.timedelta(hours=1)), (D(2026, 1, 2), ts)]


def test_delete_insert_replaces_by_key_in_touched_partitions_only(spark):
    schema = "k string, m string, v int"
    stored = spark.createDataFrame([("a", "01", 1), ("b", "01", 1), ("c", "02", 1)], schema)
    batch = spark.createDataFrame([("b", "01", 2), ("d", "01", 2)], schema)
    merged = delete_insert(stored, batch, ["k"], "m")
    assert rows_of(merged) == [("a", "01", 1), ("b", "01", 2), ("d", "01", 2)]
    assert rows_of(delete_insert(merged, batch, ["k"], "m")) == rows_of(merged)


def test_coverage_by_key(spark):
    df = spark.createDataFrame([("x", D(2026, 1, 3)), ("x", D(2026, 1, 1)), ("y", D(2026, 2, 1)), ("x", D(2026, 1, 3))], "k string, d date")
    assert rows_of(coverage_by_key(df, "k", "d")) == [("x", D(2026, 1, 1), D(2026, 1, 3), 3), ("y", D(2026, 2, 1), D(2026, 2, 1), 1)]


def test_scalar_helpers(spark):
    row = spark.range(1).select(
        normalize_text(F.lit(" \tBTC "), "lower").alias("t"),
        round_scaled(F.lit(Decimal("1234567890")), 2, "billions").alias("b"),
        parse_timestamps(F.lit("not a time"), strict=False).alias("ts"),
    ).first()
    assert (row.t, row.b, row.ts) == ("btc", 1.23, None)
    with pytest.raises(ValueError):
        normalize_text(F.lit("x"), "title")
