"""Price ranges against a plain computation and against prices that came later; made-up random walks."""

import datetime as dt
import math
import random
import statistics

from tidemark.plans.forecast import price_ranges, range_hits

START, CUT = dt.date(2026, 1, 1), dt.date(2026, 6, 1)


def walks(coins):
    """Daily prices with gaps, from START to 30 days after CUT, each coin with a restlessness of its own."""
    rng = random.Random(3)
    for coin in range(coins):
        price, spread = 10.0 ** rng.randint(-3, 4), rng.uniform(0.005, 0.08)
        for n in range((CUT - START).days + 30):
            price *= math.exp(rng.gauss(0, spread))
            if rng.random() < 0.8:
                yield f"c{coin}", START + dt.timedelta(days=n), price


def test_ranges_hold_nine_of_ten_later_prices(spark):
    rows = list(walks(120))
    facts = spark.createDataFrame(rows, "coin_id string, price_date date, price_usd double")
    ranges = price_ranges(facts, CUT)
    hits = range_hits(ranges, facts).collect()
    assert len(hits) == 30
    assert 0.85 < sum(r.prices * r.share_within for r in hits) / sum(r.prices for r in hits) < 0.95

    past = [(day, price) for coin, day, price in rows if coin == "c7" and day < CUT]
    steps = [math.log(p / q) / math.sqrt((d - e).days) for (e, q), (d, p) in zip(past, past[1:])]
    last_day, last = past[-1]
    got = ranges.filter("coin_id = 'c7'").collect()
    assert sorted(r.price_date for r in got) == [CUT + dt.timedelta(days=n) for n in range(30)]
    for r in got:
        reach = 1.6448536 * statistics.stdev(steps) * math.sqrt((r.price_date - last_day).days)
        assert math.isclose(r.low_usd, last * math.exp(-reach), rel_tol=1e-6)
        assert math.isclose(r.high_usd, last * math.exp(reach), rel_tol=1e-6)


def test_short_and_still_series(spark):
    """Thirty prices are too few; a price that never moves gives a single value; later prices don't count."""
    days = [CUT - dt.timedelta(days=n) for n in range(1, 32)]
    rows = [("still", day, 2.0) for day in days] + [("short", day, 2.0) for day in days[1:]] + [("short", CUT, 3.0), ("still", CUT, 9.0)]
    facts = spark.createDataFrame(rows, "coin_id string, price_date date, price_usd double")
    assert {(r.coin_id, r.low_usd, r.high_usd) for r in price_ranges(facts, CUT).collect()} == {("still", 2.0, 2.0)}
    assert price_ranges(facts.limit(0), CUT).isEmpty()
