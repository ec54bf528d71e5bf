"""Every raw row has one outcome, and the kept ones are those of the clean tables. Rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from tests import builders as b
from tidemark.plans import outcomes
from tidemark.plans.params import DEFAULT
from tidemark.plans.silver import clean_fx_rates
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.raw import RawTables

DAY, OPEN = dt.date(2026, 1, 2), dt.date(2026, 1, 9)


def test_outcomes_of_single_rows(spark):
    chart = b.chart(spark, [("a", DAY, 5, "L1", 0), ("A ", DAY, 6, "L2", 1), ("a", DAY, 6, "L2", 1), ("a", DAY, 0, "L2", 9), ("a", OPEN, 7, "L2", 9),
                            ("b", DAY, 5, "L3", 0)])
    snaps = b.snapshots(spark, [("a", 0, "L1", 0, 1), ("a", None, "L1", 0, 1), ("a", 3, "L2", 0, 1)])
    raw = b.raw(spark, b.ledger(spark, [("L1", 0), ("L2", 0), ("L3", 1)]), chart, b.fx(spark, [(DAY, "EUR", 0, "L1", 0), (DAY, "EUR", "0.9", "L9", 0)]), snaps)
    got = {(r.source_table, r.load_id): tuple(r)[2:] for r in outcomes.row_outcomes(raw, OPEN).collect()}
    # raw rows, then untrusted, invalid, open day, superseded, kept
    assert got == {
        ("chart_points", "L1"): (1, 0, 0, 0, 1, 0),
        ("chart_points", "L2"): (4, 0, 1, 1, 1, 1),
        ("chart_points", "L3"): (1, 1, 0, 0, 0, 0),
        ("market_snapshots", "L1"): (2, 0, 1, 0, 1, 0),
        ("market_snapshots", "L2"): (1, 0, 0, 0, 0, 1),
        ("fx_quotes", "L1"): (1, 0, 1, 0, 0, 0),
        ("fx_quotes", "L9"): (1, 1, 0, 0, 0, 0),
    }
    reasons = outcomes.quarantine(raw, OPEN).groupBy("source_table", "reason").count().collect()
    assert {tuple(r) for r in reasons} == {("chart_points", "untrusted", 1), ("chart_points", "invalid", 1), ("market_snapshots", "invalid", 1),
                                           ("fx_quotes", "invalid", 1), ("fx_quotes", "untrusted", 1)}


def test_kept_rows_equal_the_clean_tables(spark, odd_dir):
    raw = RawTables.read(spark, odd_dir)
    rows = outcomes.row_outcomes(raw, DEFAULT.as_of)
    kept = dict(rows.groupBy("source_table").agg(F.sum("kept")).collect())
    wh = Warehouse(raw, DEFAULT)
    published = clean_fx_rates(wh.trusted_fx_rates).filter("quote_currency != base_currency")
    assert kept == {"chart_points": wh.daily_prices.count(), "market_snapshots": wh.clean_snapshots.count(), "fx_quotes": published.count()}
    assert rows.filter("superseded < 0").count() == 0
