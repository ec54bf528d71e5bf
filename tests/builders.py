"""Small raw tables built row by row for unit tests (values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from tidemark.sources.raw import CHART_POINTS, FX_QUOTES, HOLDINGS, LOAD_LEDGER, MARKET_SNAPSHOTS, RawTables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, 12, tzinfo=UTC)


def ts(hours: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def ms(day: dt.date, hours: int = 0) -> int:
    return int(dt.datetime(day.year, day.month, day.day, hours, tzinfo=UTC).timestamp() * 1000)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def ledger(spark, loads):
    """loads: (load_id, status) pairs."""
    rows = [(lid, "price_history", status, ts(i)) for i, (lid, status) in enumerate(loads)]
    return spark.createDataFrame(rows, LOAD_LEDGER)


def chart(spark, points):
    """points: (coin_id, day, price, load_id, ingested hours[, ts hour])."""
    rows = []
    for p in points:
        coin, day, price, load, hours = p[:5]
        hour = p[5] if len(p) > 5 else 0
        rows.append((coin, ms(day, hour), day.isoformat(), d(price), d(1000), d(10), ts(hours), load))
    return spark.createDataFrame(rows, CHART_POINTS)


def fx(spark, quotes):
    """quotes: (day, quote, rate, load_id, ingested hours)."""
    rows = [(day.isoformat(), "USD", quote, d(rate), ts(h), load) for day, quote, rate, load, h in quotes]
    return spark.createDataFrame(rows, FX_QUOTES)


def snapshots(spark, snaps):
    """snaps: (id, price, load_id, ingested hours, rank)."""
    rows = []
    for coin, price, load, hours, rank in snaps:
        values = {f.name: None for f in MARKET_SNAPSHOTS.fields}
        values.update(id=coin, symbol=coin[:3], name=coin.title(), current_price=d(price), market_cap=d(1e9),
                      total_volume=d(1e6), high_24h=d(price), low_24h=d(price), market_cap_rank=rank,
                      ingested_at=ts(hours), load_id=load)
        rows.append(tuple(values[f.name] for f in MARKET_SNAPSHOTS.fields))
    return spark.createDataFrame(rows, MARKET_SNAPSHOTS)


def holdings(spark, lots):
    """lots: (holding_id, coin_id, quantity, acquired day, cost)."""
    rows = [(h, c, d(q), day, d(cost)) for h, c, q, day, cost in lots]
    return spark.createDataFrame(rows, HOLDINGS)


def raw(spark, ledger_df, chart_df=None, fx_df=None, snap_df=None, lots_df=None):
    from tidemark.sources.raw import FEED_RESPONSES

    return RawTables(
        load_ledger=ledger_df,
        chart_points=chart_df if chart_df is not None else spark.createDataFrame([], CHART_POINTS),
        market_snapshots=snap_df if snap_df is not None else spark.createDataFrame([], MARKET_SNAPSHOTS),
        fx_quotes=fx_df if fx_df is not None else spark.createDataFrame([], FX_QUOTES),
        holdings=lots_df if lots_df is not None else spark.createDataFrame([], HOLDINGS),
        feed_responses=spark.createDataFrame([], FEED_RESPONSES),
    )
