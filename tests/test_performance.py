"""Returns, statements, tail risk and the market index against plain loops over position values and facts."""

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests import builders as b
from tidemark import jobs
from tidemark.plans.params import RunParams
from tidemark.plans.silver import daily_candles
from tidemark.plans.warehouse import Warehouse

SIX = Decimal("0.000001")


def day(n):
    return dt.date(2026, 1, 28) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def wh(spark):
    """Two coins around the end of a month, one with a gap; EUR rates start a day late. All values are made up."""
    prices = {"a": {0: 10, 1: 11, 2: 9, 4: 12, 5: 12, 7: 15}, "b": {0: 5, 2: "7.123457", 3: 6, 6: "0.5"}}
    points = [(coin, day(n), price, "L0", 0) for coin, series in prices.items() for n, price in series.items()]
    rates = [(day(n), "EUR", rate, "L0", 0) for n, rate in ((1, "0.9"), (2, "0.91"), (5, "0.95"))]
    lots = [(1, "a", 2, day(-9), 5), (2, "a", "0.3333", day(2), 5), (3, "b", 3, day(1), None), (4, "a", 1, day(5), 12), (5, "gone", 1, day(0), 1)]
    snaps = b.snapshots(spark, [("a", 10, "L0", 0, 1), ("b", 5, "L0", 0, 2)])
    raw = b.raw(spark, b.ledger(spark, [("L0", 0)]), b.chart(spark, points), b.fx(spark, rates), snaps, b.holdings(spark, lots))
    return Warehouse(raw, RunParams(as_of=dt.date(2026, 12, 1)))


def lot_series(positions):
    """Local values of each lot and currency by day."""
    series = defaultdict(dict)
    for r in positions.collect():
        series[r.holding_id, r.coin_id, r.currency_code][r.price_date] = r.position_value_local
    return series


def check_time_weighted(result, positions):
    now, before, lots = defaultdict(Decimal), defaultdict(Decimal), defaultdict(int)
    for (*_, currency), values in lot_series(positions).items():
        days = sorted(values)
        for k, d in enumerate(days):
            lots[d, currency] += k > 0
            if k:
                now[d, currency] += values[d]
                before[d, currency] += values[days[k - 1]]
    got = {(r.price_date, r.currency_code): r for r in result.collect()}
    assert set(got) == set(lots)
    levels = defaultdict(lambda: 100.0)
    for key in sorted(got):
        old = before[key].quantize(SIX, ROUND_HALF_UP)
        change = (now[key].quantize(SIX, ROUND_HALF_UP) / old - 1) * 100 if old else None
        levels[key[1]] *= 1 + float(got[key].period_return_pct or 0) / 100
        assert got[key].lots_compared == lots[key]
        assert (change is None) == (got[key].period_return_pct is None)
        assert change is None or abs(got[key].period_return_pct - change) <= SIX
        assert math.isclose(got[key].growth_index, levels[key[1]])
    return got


def check_statement(result, positions):
    expected = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0)])
    for (_, coin, currency), values in lot_series(positions).items():
        opening = None
        for month in sorted({d.replace(day=1) for d in values}):
            days = sorted(d for d in values if d.replace(day=1) == month)
            row = expected[month, currency, coin]
            row[0] += 1
            row[1] += opening or 0
            row[2] += values[days[0]] if opening is None else 0
            row[3] += values[days[-1]]
            opening = values[days[-1]]
    got = {(r.month, r.currency_code, r.coin_id): r for r in result.collect()}
    assert set(got) == set(expected)
    for key, (lots, opening, added, closing) in expected.items():
        assert tuple(got[key])[3:] == (lots, opening, added, closing - opening - added, closing), key


def test_portfolio_jobs_on_stored_tables(spark, small_dir):
    positions = jobs.position_values(spark, small_dir)
    check_time_weighted(jobs.portfolio_time_weighted_return(spark, small_dir), positions)
    check_statement(jobs.monthly_portfolio_statement(spark, small_dir), positions)


def test_tail_losses_add_up(spark, small_dir):
    rows = jobs.portfolio_tail_risk(spark, small_dir).collect()
    assert rows and math.isclose(sum(r.tail_loss_usd for r in rows), rows[0].expected_shortfall_usd)


def test_later_loads_restate_old_values(spark, small_dir):
    rows = jobs.restated_portfolio_values(spark, small_dir).collect()
    assert rows and max(r.price_date for r in rows) < jobs.KNOWN_AT.date()
    assert all(r.restated == (r.value_then_local != r.value_now_local) for r in rows)


def test_candles_count_each_point_once(spark):
    points = [(" A", day(0), 5, "L1", 1, 3), ("a", day(0), 6, "L2", 2, 3), ("a", day(0), None, "L3", 3, 3), ("a", day(0), 9, "L1", 1, 8),
              ("a", day(0), 2, "L1", 1, 5), ("a", day(0), 2, "L1", 1, 5), ("a", day(1), 4, "L1", 1), ("a", day(2), 1, "L1", 1)]
    got = {tuple(r) for r in daily_candles(b.chart(spark, points), day(2)).collect()}
    assert got == {("a", day(0), 3, 6, 9, 2, 9), ("a", day(1), 1, 4, 4, 4, 4)}
