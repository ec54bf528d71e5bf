"""The 80 data tests pass or fail as the data says, and every check can fail."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests import builders as b
from tidemark import jobs
from tidemark.plans import quality


def test_report_has_eighty_tests(spark, small_dir):
    report = jobs.quality_report(spark, small_dir).collect()
    assert len(report) == 80
    status = {r.test_name: r.status for r in report}
    assert status["not_null_daily_prices_price_usd"] == "pass"
    assert status["unique_dim_date_date_key"] == "pass"
    assert status["assert_no_future_price_dates"] == "pass"
    assert all((r.status == "pass") == (r.violations == 0) for r in report)


def test_checks_fail_on_corrupted_input(spark):
    # Rows with a repeated key, a NULL key and an unlisted value, made up for the test.
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "k int, v string")
    assert quality.check_not_null(df, "k").count() == 1
    assert quality.check_unique(df, ["k"]).first().occurrences == 2
    parent = spark.createDataFrame([(2,)], "k int")
    assert quality.check_relationships(df, "k", parent, "k").count() == 2
    assert quality.check_accepted_values(df, "v", ["a"]).count() == 2
    facts = spark.createDataFrame([(dt.date(2026, 12, 11),), (dt.date(2026, 12, 10),)], "price_date date")
    assert quality.check_no_future_dates(facts, dt.date(2026, 12, 11)).count() == 1


def test_freshness_pass_then_warn(spark):
    snaps = b.snapshots(spark, [("a", 1, "L1", 0, 1)])
    newest = b.ts(0)
    assert quality.check_freshness(snaps, "ingested_at", newest + dt.timedelta(hours=25), 26).first().status == "pass"
    assert quality.check_freshness(snaps, "ingested_at", newest + dt.timedelta(hours=27), 26).first().status == "warn"


def test_holdings_coverage_reasons(spark):
    ledger = b.ledger(spark, [("L1", 0)])
    chart = b.chart(spark, [("a", dt.date(2026, 1, 2), 10, "L1", 0)])
    snaps = b.snapshots(spark, [("a", 10, "L1", 0, 1)])
    lots = b.holdings(spark, [(1, "a", 1, dt.date(2026, 1, 1), 5), (2, "zzz", 1, dt.date(2026, 1, 1), 5),
                              (3, "a", 1, dt.date(2026, 1, 3), 5)])
    from tidemark.plans.params import RunParams
    from tidemark.plans.warehouse import Warehouse

    wh = Warehouse(b.raw(spark, ledger, chart, None, snaps, lots), RunParams(as_of=dt.date(2026, 1, 10)))
    got = {r.holding_id: r.reason for r in quality.check_holdings_coverage(wh.holdings, wh.dim_coin, wh.fact_price_daily).collect()}
    assert got == {2: "unknown_coin", 3: "after_last_price"}


def test_violation_listings_have_rows_for_bad_data(spark, odd_dir):
    nulls = jobs.not_null_violations(spark, odd_dir)
    assert set(nulls.columns) == {"check_table", "check_column", "row_json"}
    rel = jobs.relationship_violations(spark, odd_dir)
    assert rel.filter(F.col("occurrences") <= 0).count() == 0


def test_snapshot_price_drift(spark):
    day = dt.date(2026, 3, 1)
    t = dt.datetime(2026, 3, 4, 12)
    snaps = spark.createDataFrame(
        [("a", t - dt.timedelta(days=1), day, Decimal("90")), ("a", t, day + dt.timedelta(days=3), Decimal("110")),
         ("b", t, day + dt.timedelta(days=3), Decimal("5")), ("c", t, day + dt.timedelta(days=3), Decimal("1"))],
        "coin_id string, snapshot_ts timestamp, snapshot_date date, price_usd decimal(38,18)",
    )
    facts = spark.createDataFrame(
        [("a", day, Decimal("100")), ("a", day - dt.timedelta(days=1), Decimal("50")), ("c", day, Decimal("0"))],
        "coin_id string, price_date date, price_usd decimal(38,18)",
    )
    got = {r.coin_id: r for r in quality.snapshot_price_drift(snaps, facts).collect()}
    assert (got["a"].snapshot_price_usd, got["a"].drift_pct, got["a"].days_since_last_price) == (
        Decimal("110"), Decimal("10.000000"), 3,
    )
    assert got["b"].last_price_date is None and got["b"].drift_pct is None
    assert got["c"].drift_pct is None and got["c"].days_since_last_price == 3
