"""Semantics of the models on small hand-built inputs with known answers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests import builders as b
from tidemark.plans import reports
from tidemark.plans.params import RunParams
from tidemark.plans.warehouse import Warehouse

D = dt.date


def wh(raw, as_of=D(2026, 1, 10)):
    return Warehouse(raw, RunParams(as_of=as_of))


def test_trust_keeps_only_completed_loads(spark):
    ledger = b.ledger(spark, [("L1", 0), ("L2", 1)])
    chart = b.chart(spark, [("a", D(2026, 1, 1), 1, "L1", 0), ("a", D(2026, 1, 2), 1, "L2", 1), ("a", D(2026, 1, 3), 1, "L9", 2)])
    w = wh(b.raw(spark, ledger, chart))
    assert [r.load_id for r in w.trusted_price_history.collect()] == ["L1"]


def test_restated_day_and_invalid_newer_price(spark):
    ledger = b.ledger(spark, [("L1", 0), ("L2", 0), ("L3", 0)])
    day = D(2026, 1, 2)
    chart = b.chart(spark, [("a", day, 100, "L1", 0), ("a", day, 101, "L2", 1), ("b", day, 100, "L1", 0), ("b", day, 0, "L3", 2),
                            (" B\t", day, None, "L3", 3)])
    prices = {r.coin_id: r.price_usd for r in wh(b.raw(spark, ledger, chart)).daily_prices.collect()}
    assert prices == {"a": Decimal("101"), "b": Decimal("100")}


def test_open_day_is_excluded(spark):
    ledger = b.ledger(spark, [("L1", 0)])
    chart = b.chart(spark, [("a", D(2026, 1, 9), 1, "L1", 0), ("a", D(2026, 1, 10), 1, "L1", 0)])
    days = [r.price_date for r in wh(b.raw(spark, ledger, chart)).daily_prices.collect()]
    assert days == [D(2026, 1, 9)]


def test_daily_returns(spark):
    ledger = b.ledger(spark, [("L1", 0)])
    chart = b.chart(spark, [("a", D(2026, 1, 1), 100, "L1", 0), ("a", D(2026, 1, 2), 110, "L1", 0), ("a", D(2026, 1, 3), 99, "L1", 0)])
    fact = wh(b.raw(spark, ledger, chart)).fact_price_daily.orderBy("price_date").collect()
    assert [r.daily_return_pct for r in fact] == [None, Decimal("10.000000"), Decimal("-10.000000")]
    assert [r.price_change_usd for r in fact] == [None, Decimal("10"), Decimal("-11")]


def _fx_case(spark, first_price_day):
    ledger = b.ledger(spark, [("L1", 0)])
    friday, monday = D(2026, 1, 2), D(2026, 1, 5)
    days = [first_price_day + dt.timedelta(days=i) for i in range((monday - first_price_day).days + 1)]
    chart = b.chart(spark, [("a", day, 1, "L1", 0) for day in days])
    quotes = b.fx(spark, [(friday, "EUR", 0.90, "L1", 0), (monday, "EUR", 0.92, "L1", 0)])
    w = wh(b.raw(spark, ledger, chart, quotes))
    return w.filled_fx_rates.filter(F.col("quote_currency") == "EUR").orderBy("rate_date").collect()


def test_weekend_rates_are_carried_forward(spark):
    rows = _fx_case(spark, D(2026, 1, 2))
    assert [(r.rate_to_usd, r.is_filled) for r in rows] == [
        (Decimal("0.9"), False), (Decimal("0.9"), True), (Decimal("0.9"), True), (Decimal("0.92"), False)]


def test_leading_gap_has_no_rows(spark):
    rows = _fx_case(spark, D(2026, 1, 3))
    assert [r.rate_date for r in rows] == [D(2026, 1, 5)]


def test_one_identity_rate_per_date_across_runs(spark):
    ledger = b.ledger(spark, [("L1", 0), ("L2", 0)])
    day = D(2026, 1, 2)
    quotes = b.fx(spark, [(day, "EUR", 0.9, "L1", 0), (day, "GBP", 0.8, "L2", 5)])
    rows = wh(b.raw(spark, ledger, None, quotes)).clean_fx_rates.filter(F.col("quote_currency") == "USD").collect()
    assert len(rows) == 1 and rows[0].rate_to_usd == Decimal("1") and rows[0].ingested_at == b.ts(5).replace(tzinfo=None)


def test_market_median_and_tied_movers(spark):
    ledger = b.ledger(spark, [("L1", 0)])
    d1, d2 = D(2026, 1, 1), D(2026, 1, 2)
    # Returns on d2: a +2%, b +2%, c 1.000001%, e 1.000004% -> median of four values.
    chart = b.chart(spark, [("a", d1, 100, "L1", 0), ("a", d2, 102, "L1", 0), ("b", d1, 50, "L1", 0), ("b", d2, 51, "L1", 0),
                            ("c", d1, 100, "L1", 0), ("c", d2, "101.000001", "L1", 0),
                            ("e", d1, 100, "L1", 0), ("e", d2, "101.000004", "L1", 0)])
    from tidemark.plans.marts import daily_market

    row = daily_market(wh(b.raw(spark, ledger, chart)).fact_price_daily).filter(F.col("price_date") == d2).first()
    assert row.top_gainer_coin_id == "a" and row.top_gainer_return_pct == Decimal("2.000000")
    assert row.top_loser_coin_id == "c"
    assert row.median_daily_return_pct == Decimal("1.500002")
    assert row.advancing_coins == 4 and row.declining_coins == 0


def test_median_truncates_half_millionths(spark):
    from tidemark.operators.aggregates import truncated_median6

    df = spark.createDataFrame([(Decimal("1.000001"),), (Decimal("1.000004"),)], "r decimal(18,6)")
    assert df.agg(truncated_median6(F.col("r"))).first()[0] == Decimal("1.000002")


def test_valuation_in_local_currency(spark):
    ledger = b.ledger(spark, [("L1", 0)])
    day = D(2026, 1, 2)
    chart = b.chart(spark, [("a", day, 100, "L1", 0)])
    quotes = b.fx(spark, [(day, "EUR", 0.9, "L1", 0)])
    snaps = b.snapshots(spark, [("a", 100, "L1", 0, 1)])
    lots = b.holdings(spark, [(1, " A", 2, D(2026, 1, 1), 150)])
    w = wh(b.raw(spark, ledger, chart, quotes, snaps, lots))
    row = w.position_values.filter(F.col("currency_code") == "EUR").first()
    assert row.position_value_usd == Decimal("200")
    assert row.position_value_local == Decimal("180")
    assert row.cost_basis_local == Decimal("135")
    assert row.unrealized_pnl_usd == Decimal("50")
    assert row.unrealized_pnl_pct == Decimal("33.333333")
    summary = w.portfolio_summary.filter(F.col("currency_code") == "EUR").first()
    assert summary.total_value_local == Decimal("180") and summary.total_unrealized_pnl_local == Decimal("45")


def test_lots_before_first_price_and_unpriced_coins(spark):
    ledger = b.ledger(spark, [("L1", 0)])
    chart = b.chart(spark, [("a", D(2026, 1, 2), 10, "L1", 0), ("a", D(2026, 1, 4), 11, "L1", 0)])
    quotes = b.fx(spark, [(D(2026, 1, 2), "EUR", 0.9, "L1", 0)])
    lots = b.holdings(spark, [(1, "a", 1, D(2020, 1, 1), 5), (2, "zzz", 1, D(2020, 1, 1), 5), (3, "a", 1, D(2026, 1, 3), 5),
                              (4, "a", 1, D(2027, 1, 1), 5)])
    w = wh(b.raw(spark, ledger, chart, quotes, None, lots))
    got = sorted((r.holding_id, r.price_date) for r in w.lot_days.collect())
    assert got == [(1, D(2026, 1, 2)), (1, D(2026, 1, 4)), (3, D(2026, 1, 4))]


def test_staged_warehouse_equals_lazy(spark, small_dir):
    from tests.conftest import rows_of
    from tidemark.session import new_work_dir

    lazy = Warehouse.from_dir(spark, small_dir)
    staged = Warehouse.from_dir(spark, small_dir, stage_root=new_work_dir(spark, "stage-test"))
    for name in ("daily_prices", "fact_fx_daily", "coin_performance"):
        assert rows_of(staged.table(name)) == rows_of(lazy.table(name)), name


def test_results_ignore_input_partitioning(spark, small_dir):
    from tests.conftest import rows_of

    base = Warehouse.from_dir(spark, small_dir)
    shuffled = Warehouse(base.raw.replace(
        chart_points=base.raw.chart_points.repartition(7, "price_ts_ms"),
        fx_quotes=base.raw.fx_quotes.repartition(5),
        market_snapshots=base.raw.market_snapshots.repartition(3, "name"),
    ), base.params)
    for name in ("daily_prices", "clean_fx_rates", "clean_snapshots", "market_overview"):
        assert rows_of(shuffled.table(name)) == rows_of(base.table(name)), name


def test_drawdown_per_currency(spark):
    days = [dt.date(2026, 1, d) for d in (1, 2, 3, 5)]
    rows = [(d, c, Decimal(v) * m) for c, m in (("USD", 1), ("EUR", 2)) for d, v in zip(days, ("100", "120", "90", "130"))]
    summary = spark.createDataFrame(rows, "price_date date, currency_code string, total_value_local decimal(38,14)")
    from tidemark.plans.reports import portfolio_drawdown_by_currency

    got = portfolio_drawdown_by_currency(summary).filter("currency_code = 'EUR'").collect()
    assert [r.peak_value_local for r in got] == [Decimal(v) for v in (200, 240, 240, 260)]
    assert [r.drawdown_pct for r in got] == [0.0, 0.0, -25.0, 0.0]
    assert [r.peak_date for r in got] == [days[0], days[1], days[1], days[3]]
    assert [r.days_since_peak for r in got] == [0, 0, 1, 0]


def test_currency_contribution_adds_up(spark, small_dir):
    from tidemark import jobs

    rows = jobs.currency_contribution(spark, small_dir).filter("prev_total_value_local is not null").collect()
    assert rows
    assert all(r.price_effect_local + r.fx_effect_local == r.value_change_local for r in rows)
    assert all(r.fx_effect_local == 0 for r in rows if r.currency_code == "USD")


def test_last_days_and_repeated_lot_ids(spark):
    """Coin b is held but has no price on the last day; the last day of all belongs to a coin nobody holds."""
    days = [D(2026, 1, n) for n in range(1, 6)]
    chart = b.chart(spark, [("a", day, 10 + i, "L1", 0) for i, day in enumerate(days[:4])]
                    + [("b", days[2], 5, "L1", 0), ("c", days[4], 1, "L1", 0)])
    quotes = b.fx(spark, [(days[0], "EUR", 0.5, "L1", 0)])
    lots = b.holdings(spark, [(1, "a", 1, days[0], 5), (1, "a", 2, days[0], 5), (2, "a", 1, days[1], 5), (3, "b", 1, days[0], 1)])
    w = wh(b.raw(spark, b.ledger(spark, [("L1", 0)]), chart, quotes, None, lots))
    counts = {r.price_date: r.holdings_count for r in w.portfolio_summary.filter("currency_code = 'EUR'").collect()}
    assert counts == {days[0]: 1, days[1]: 2, days[2]: 3, days[3]: 2}
    recent = w.on_last_days(2)
    assert {r.price_date for r in recent.portfolio_summary.collect()} == {days[2], days[3]}
    for report in (reports.executive_summary, reports.portfolio_brief):
        assert report(recent.portfolio_summary).collect() == report(w.portfolio_summary).collect()
    one = w.on_last_days(1)
    assert reports.asset_allocation(one.position_values).collect() == reports.asset_allocation(w.position_values).collect()
