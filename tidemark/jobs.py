"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Every job reads the raw landing tables under ``base_dir`` (``<name>.parquet``), builds its plan at
the default run parameters (``tidemark.plans.params.DEFAULT``) and returns a DataFrame. Jobs that
maintain stored tables write them below the session's checkpoint folder and return what they
wrote. Library callers with other parameters use the plan functions directly.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key
from tidemark.operators.filters import closed_days, latest_value
from tidemark.plans import (
    analytics,
    build,
    daily_update,
    forecast,
    ingest,
    marts,
    outcomes,
    performance,
    quality,
    reports,
    silver,
    views,
    withdrawal,
)
from tidemark.plans.params import DEFAULT, UTC
from tidemark.plans.warehouse import Warehouse
from tidemark.session import new_work_dir
from tidemark.sources import payloads
from tidemark.sources.holdings import validate_holdings
from tidemark.sources.raw import RawTables
from tidemark.sources.writers import replace_table
from tidemark.streaming import jobs as streams

# Default parameters of the incremental jobs: the stored fact's build date and cutoff.
INCREMENTAL_CUT = dt.date(2026, 10, 1)
SNAPSHOT_CUTOFF = dt.datetime(2026, 9, 1, tzinfo=UTC)
WINDOWS_AS_OF = dt.date(2026, 12, 12)
# The time whose portfolio values are compared with today's.
KNOWN_AT = dt.datetime(2026, 9, 1, tzinfo=UTC)
# Loads completed in this week are the ones to withdraw.
BAD_FROM, BAD_TO = dt.datetime(2026, 6, 1, tzinfo=UTC), dt.datetime(2026, 6, 8, tzinfo=UTC)
# Prices before this day give the forecast.
FORECAST_FROM = dt.date(2026, 11, 11)
# First open day of the day-by-day build.
UPDATE_AS_OF = dt.date(2026, 12, 31)


def _wh(spark: SparkSession, base_dir: str, **changes) -> Warehouse:
    """The warehouse of one job run, planned lazily so Catalyst prunes and reuses shared plans."""
    return Warehouse.from_dir(spark, base_dir, DEFAULT, **changes)


# --- bronze and silver ------------------------------------------------------------------------


def completed_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads that finished (ledger status 0): the only loads downstream tables trust."""
    return _wh(spark, base_dir).completed_loads


def trusted_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw price-history rows of completed loads, unchanged."""
    return _wh(spark, base_dir).trusted_price_history


def trusted_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw market-snapshot rows of completed loads, unchanged."""
    return _wh(spark, base_dir).trusted_snapshots


def trusted_fx_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw reference-rate rows of completed loads, unchanged."""
    return _wh(spark, base_dir).trusted_fx_rates


def daily_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One cleaned USD price per coin and closed UTC day; the latest valid restatement wins."""
    return _wh(spark, base_dir).daily_prices


def clean_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, renamed, deduplicated snapshots: one per coin and run timestamp."""
    return _wh(spark, base_dir).clean_snapshots


def clean_fx_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One rate per date, base and quote (newest ingestion) plus base-to-base identity rates."""
    return _wh(spark, base_dir).clean_fx_rates


def filled_fx_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """A rate for every priced day and pair, carried forward over days without a publication."""
    return _wh(spark, base_dir).filled_fx_rates


def currency_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every priced day with every observed pair and the rate published that day, if any."""
    return _wh(spark, base_dir).currency_spine


def load_holdings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed lots with normalised coin ids; problems are reported by holdings_problems."""
    return _wh(spark, base_dir).holdings


def holdings_problems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated holding ids and NULLs in required lot columns, without dropping lots."""
    return validate_holdings(_wh(spark, base_dir).holdings)


def daily_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open, high, low and close price per coin and day, intraday points included."""
    return silver.daily_candles(_wh(spark, base_dir).trusted_price_history, DEFAULT.as_of)


# --- gold -------------------------------------------------------------------------------------


def dim_coin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coin dimension: latest attributes, coverage and activity."""
    return _wh(spark, base_dir).dim_coin


def dim_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currency dimension of every observed quote currency."""
    return _wh(spark, base_dir).dim_currency


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar from the first priced day to one year after the last."""
    return _wh(spark, base_dir).dim_date


def fact_price_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily price fact, written as a month-partitioned table (full refresh) and read back."""
    wh = _wh(spark, base_dir)
    path = new_work_dir(spark, "fact_price_daily")
    build.write_model(wh.fact_price_daily, path, "fact_price_daily")
    return build.read_model(wh, path, "fact_price_daily")


def fact_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot fact, written as a month-partitioned table (full refresh) and read back."""
    wh = _wh(spark, base_dir)
    path = new_work_dir(spark, "fact_snapshot")
    build.write_model(wh.fact_snapshot, path, "fact_snapshot")
    return build.read_model(wh, path, "fact_snapshot")


def fact_fx_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily FX fact with date and currency keys and the carried-forward flag."""
    return _wh(spark, base_dir).fact_fx_daily


def fact_price_daily_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored price fact built to an earlier date, then updated by a recent-slice rewrite.

    The result equals a full rebuild at the default date, and re-running the update changes
    nothing.
    """
    old = _wh(spark, base_dir, as_of=INCREMENTAL_CUT)
    path = new_work_dir(spark, "fact_price_daily")
    build.write_model(old.fact_price_daily, path, "fact_price_daily")
    current = _wh(spark, base_dir)
    return build.update_fact_price_daily(spark, path, current.daily_prices, DEFAULT.fact_lookback_days)


def _stored_snapshot_fact(spark: SparkSession, base_dir: str, cutoff: dt.datetime) -> tuple[Warehouse, Warehouse]:
    raw = RawTables.read(spark, base_dir)
    early_ledger = raw.load_ledger.filter(F.col("inserted_at") <= F.lit(cutoff).cast("timestamp"))
    return Warehouse(raw.replace(load_ledger=early_ledger), DEFAULT), Warehouse(raw, DEFAULT)


def fact_snapshot_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored snapshot fact as of a cutoff, then extended past its high-water mark.

    Snapshots at or before the mark that complete later are left for a full refresh.
    """
    early, current = _stored_snapshot_fact(spark, base_dir, SNAPSHOT_CUTOFF)
    path = new_work_dir(spark, "fact_snapshot")
    build.write_model(early.fact_snapshot, path, "fact_snapshot")
    return build.update_fact_snapshot(spark, path, current.fact_snapshot)


def late_snapshot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots a high-water update skips: completed after the cutoff, dated at or before the mark."""
    early, current = _stored_snapshot_fact(spark, base_dir, SNAPSHOT_CUTOFF)
    mark = latest_value(early.fact_snapshot, "snapshot_ts")
    loads = current.completed_loads.filter(F.col("load_completed_at") > F.lit(SNAPSHOT_CUTOFF).cast("timestamp"))
    # The load of each fact row: the winning (greatest) load id of its clean snapshot.
    winners = latest_per_key(
        silver.type_snapshots(current.trusted_snapshots).select("coin_id", "snapshot_ts", "load_id", "price_usd"),
        keys=["coin_id", "snapshot_ts"],
        order=["load_id", "price_usd"],
    )
    return (
        winners.filter(F.col("snapshot_ts") <= mark)
        .join(loads.select("load_id", "load_completed_at"), "load_id")
        .select("coin_id", "snapshot_ts", "load_id", "load_completed_at")
    )


def coin_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin and currency at the coin's last priced day: returns, volatility, rank, local values."""
    return _wh(spark, base_dir).coin_performance


def market_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per priced day and currency: coin count, totals, mean and median return, breadth, movers."""
    return _wh(spark, base_dir).market_overview


def position_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lot on every priced day since acquisition, in every currency, with P&L."""
    return _wh(spark, base_dir).position_values


def portfolio_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and currency: lot count, value, cost, P&L and day-over-day change."""
    return _wh(spark, base_dir).portfolio_summary


def portfolio_time_weighted_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily portfolio return and growth index per currency that new lots and missing prices don't distort."""
    wh = _wh(spark, base_dir)
    return performance.time_weighted_return(wh.holdings, wh.fact_price_daily, wh.fact_fx_daily)


def monthly_portfolio_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, currency and coin: opening value, lots added, market gain and closing value."""
    wh = _wh(spark, base_dir)
    return performance.monthly_statement(wh.lot_days, wh.fact_fx_daily)


def portfolio_tail_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """What today's holdings would have lost on the worst twentieth of past days, coin by coin."""
    wh = _wh(spark, base_dir)
    positions = wh.on_last_days(1).position_values
    return performance.tail_risk(performance.last_usd_positions(positions, DEFAULT.base_currency), wh.fact_price_daily)


def portfolio_money_weighted_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the owner earned a year, per coin and in all, in each currency."""
    wh = _wh(spark, base_dir)
    return performance.money_weighted_return(wh.lot_days, wh.fact_fx_daily)


def momentum_tier_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How coins of each risk-adjusted momentum tier did in the following month."""
    return performance.tier_backtest(_wh(spark, base_dir).fact_price_daily)


def price_range_forecast(spark: SparkSession, base_dir: str, cutoff: dt.date = FORECAST_FROM) -> DataFrame:
    """The range of each coin's price on the thirty days from ``cutoff`` on, right nine times out of ten.

    How many of the prices known since lie within their range is written below the checkpoint folder.
    """
    facts = _wh(spark, base_dir).fact_price_daily
    ranges = forecast.price_ranges(facts, cutoff)
    replace_table(forecast.range_hits(ranges, facts), new_work_dir(spark, "forecast-hits"))
    return ranges


def market_cap_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily index of the tracked market, weighted by market value."""
    return performance.market_cap_index(_wh(spark, base_dir).fact_price_daily)


def restated_portfolio_values(spark: SparkSession, base_dir: str, known_at: dt.datetime = KNOWN_AT) -> DataFrame:
    """Portfolio values as they were known at ``known_at``, and as they are known now, for the days before it."""
    raw = RawTables.read(spark, base_dir)
    day = known_at.astimezone(UTC).date()
    ledger = raw.load_ledger.filter(F.col("inserted_at") <= F.lit(known_at).cast("timestamp"))
    then = Warehouse(raw.replace(load_ledger=ledger), dataclasses.replace(DEFAULT, as_of=day)).portfolio_summary
    now = Warehouse(raw, DEFAULT).portfolio_summary
    return performance.restated_values(then, now.filter(F.col("price_date") < F.lit(day)))


# --- reports ----------------------------------------------------------------------------------


def currency_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily change of the local portfolio value split into price and exchange-rate effects."""
    wh = _wh(spark, base_dir)
    return marts.currency_contribution(wh.lot_days, wh.fact_fx_daily, wh.dim_currency)


def executive_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-day portfolio headline per currency."""
    return reports.executive_summary(_wh(spark, base_dir).on_last_days(2).portfolio_summary)


def asset_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-day USD lots with each lot's share of the portfolio."""
    return reports.asset_allocation(_wh(spark, base_dir).on_last_days(1).position_values)


def portfolio_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily USD value curve with moving averages, running peak and drawdown."""
    return reports.portfolio_trajectory(_wh(spark, base_dir).portfolio_summary)


def portfolio_drawdown_by_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running peak and drawdown of the portfolio value in every reporting currency."""
    return reports.portfolio_drawdown_by_currency(_wh(spark, base_dir).portfolio_summary)


def performance_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """USD returns, volatility, cap and volume per coin, by market-cap rank."""
    return reports.performance_matrix(_wh(spark, base_dir).coin_performance)


def risk_adjusted_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-day return over 30-day volatility with a tier, in USD."""
    return reports.risk_adjusted_momentum(_wh(spark, base_dir).coin_performance)


def market_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest 30 days of USD market breadth."""
    return reports.market_breadth(_wh(spark, base_dir).market_overview)


def fx_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest valuation and rate in every currency, base first."""
    wh = _wh(spark, base_dir).on_last_days(1)
    return reports.fx_sensitivity(wh.portfolio_summary, wh.dim_currency, wh.fact_fx_daily)


def liquidity_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest snapshot's 24-hour spread and turnover per coin."""
    wh = _wh(spark, base_dir)
    return reports.liquidity_spread(wh.fact_snapshot, wh.dim_coin)


def portfolio_brief(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest value, P&L percent and lot count per currency."""
    return reports.portfolio_brief(_wh(spark, base_dir).on_last_days(1).portfolio_summary)


def performance_brief(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short USD line per coin: price, 7/30-day return, volatility, rank."""
    return reports.performance_brief(_wh(spark, base_dir).coin_performance)


def breadth_brief(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last 10 days of USD advancers, decliners and top gainer."""
    return reports.breadth_brief(_wh(spark, base_dir).market_overview)


def top_performers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best three 30-day performers with 90+ days of history, priced in IDR."""
    return reports.top_performers(_wh(spark, base_dir).coin_performance)


# --- analytics --------------------------------------------------------------------------------


def coin_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin: first and last priced day, priced days and missing days."""
    return analytics.coin_coverage(_wh(spark, base_dir).daily_prices)


def price_series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing days inside each coin's daily price series."""
    return analytics.price_series_gaps(_wh(spark, base_dir).daily_prices)


def coin_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running peak price and drawdown per coin and day."""
    return analytics.coin_drawdown(_wh(spark, base_dir).fact_price_daily)


def coin_moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """7-row and 30-row trailing average prices per coin and day."""
    return analytics.coin_moving_averages(_wh(spark, base_dir).fact_price_daily)


def rolling_volatility_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-row trailing volatility of daily returns per coin and day."""
    return analytics.rolling_volatility_history(_wh(spark, base_dir).fact_price_daily)


def trailing_returns_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returns against 7, 30 and 90 rows back per coin and day."""
    return analytics.trailing_returns_history(_wh(spark, base_dir).fact_price_daily)


def approx_daily_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of each day's coin returns."""
    return analytics.approx_daily_return_quantiles(_wh(spark, base_dir).fact_price_daily)


def restatement_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin and day: fetches, loads, distinct prices, first and kept price."""
    wh = _wh(spark, base_dir)
    return analytics.restatement_audit(wh.trusted_price_history, wh.daily_prices)


def fx_gap_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per currency: priced days, carried days and the longest carried run."""
    return analytics.fx_gap_days(_wh(spark, base_dir).fact_fx_daily)


def load_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load id: ledger state and rows landed in each feed."""
    raw = RawTables.read(spark, base_dir)
    return analytics.load_health(raw.load_ledger, raw.chart_points, raw.market_snapshots, raw.fx_quotes)


def raw_row_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw table and load: how many rows reached the clean tables, and why others didn't.

    Untrusted and invalid rows are written with their reason to a quarantine table below the checkpoint folder.
    """
    raw = RawTables.read(spark, base_dir)
    replace_table(outcomes.quarantine(raw, DEFAULT.as_of), new_work_dir(spark, "quarantine"))
    return outcomes.row_outcomes(raw, DEFAULT.as_of)


# --- quality ----------------------------------------------------------------------------------


def _built(spark: SparkSession, base_dir: str) -> Warehouse:
    """All tables written once below the checkpoint folder, so checks share one build."""
    return build.build_tables(_wh(spark, base_dir), new_work_dir(spark, "build"))


def not_null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of built tables with a NULL in a required column."""
    return quality.not_null_violations(_built(spark, base_dir).table)


def grain_uniqueness_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key values occurring more than once in dimensions, ledger and lots."""
    return quality.grain_uniqueness_violations(_wh(spark, base_dir).table)


def relationship_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign-key values with no parent row, in raw, fact and mart tables."""
    return quality.relationship_violations(_built(spark, base_dir).table)


def accepted_currency_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed currency codes outside the accepted list."""
    return quality.accepted_currency_violations(_wh(spark, base_dir).dim_currency, DEFAULT.accepted)


def future_price_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price fact rows dated on or after the run's as-of date (none when the build is sound)."""
    facts = _wh(spark, base_dir).fact_price_daily
    return quality.check_no_future_dates(facts, DEFAULT.as_of).select("coin_id", "price_date", "price_usd")


def snapshot_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warns when the newest raw market snapshot is older than 26 hours."""
    raw = RawTables.read(spark, base_dir)
    return quality.check_freshness(raw.market_snapshots, "ingested_at", DEFAULT.now, DEFAULT.freshness_hours)


def snapshot_price_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest snapshot price of each coin against its last closed daily price."""
    wh = _wh(spark, base_dir)
    return quality.snapshot_price_drift(wh.clean_snapshots, wh.fact_price_daily)


def holdings_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lots that cannot be valued: unknown coin or bought after the coin's last price."""
    wh = _wh(spark, base_dir)
    return quality.check_holdings_coverage(wh.holdings, wh.dim_coin, wh.fact_price_daily)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass or fail and a violation count for each of the 80 data tests."""
    return quality.quality_report(_built(spark, base_dir).table, DEFAULT.accepted, DEFAULT.as_of)


def layer_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layer, name and exact row count of every built table."""
    return quality.layer_row_counts(_built(spark, base_dir).table)


def query_built_tables(spark: SparkSession, base_dir: str, statement: str = views.BEST_30_DAY_RETURNS) -> DataFrame:
    """Any SQL statement over the built tables; by default USD returns per coin, best 30 days first."""
    return views.query_tables(spark, _wh(spark, base_dir), statement)


# --- ingest -----------------------------------------------------------------------------------


def classify_feed_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error codes and outcome class of every landed HTTP response."""
    return payloads.classify_responses(RawTables.read(spark, base_dir).feed_responses)


def landing_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items, landed rows and skipped items of every successful response."""
    return payloads.audit_landing(RawTables.read(spark, base_dir).feed_responses)


def _landing(spark: SparkSession, base_dir: str) -> tuple[RawTables, str]:
    return RawTables.read(spark, base_dir), new_work_dir(spark, "landing")


def ingest_market_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse landed market lists and append them under their loads; returns the parsed rows."""
    raw, root = _landing(spark, base_dir)
    ledger_path = os.path.join(root, "load_ledger")
    raw.load_ledger.write.parquet(ledger_path)
    return ingest.land_snapshots(
        spark, raw.feed_responses, os.path.join(root, "market_snapshots"), ledger_path, spark.read.parquet(ledger_path)
    )


def ingest_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse landed price histories (series aligned by time) and merge them into stored history."""
    raw, root = _landing(spark, base_dir)
    ledger_path = os.path.join(root, "load_ledger")
    raw.load_ledger.write.parquet(ledger_path)
    history_path = os.path.join(root, "chart_points")
    ingest.store_history(raw.chart_points, history_path)
    return ingest.land_price_history(
        spark, raw.feed_responses, history_path, ledger_path, spark.read.parquet(ledger_path)
    )


def ingest_fx_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse landed rate arrays and merge them into stored rates; non-array bodies are reported."""
    raw, root = _landing(spark, base_dir)
    ledger_path = os.path.join(root, "load_ledger")
    raw.load_ledger.write.parquet(ledger_path)
    return ingest.land_fx_rates(
        spark, raw.feed_responses, raw.fx_quotes, os.path.join(root, "fx_quotes"), ledger_path,
        spark.read.parquet(ledger_path),
    )


def failed_fx_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful rate responses whose body is not a JSON array, reported as failed."""
    return payloads.failed_fx_bodies(RawTables.read(spark, base_dir).feed_responses)


def plan_refresh_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of history the next ingest run fetches, per coin and for the rate feed."""
    raw = RawTables.read(spark, base_dir)
    return ingest.refresh_windows(raw.chart_points, raw.fx_quotes, raw.market_snapshots, WINDOWS_AS_OF)


def merge_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored history as merging every landed load leaves it, written safely and read back."""
    raw = RawTables.read(spark, base_dir)
    return replace_table(ingest.merge_price_history(raw.chart_points), new_work_dir(spark, "chart_points"))


def merge_fx_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rates as merging every landed load leaves them, written safely and read back."""
    raw = RawTables.read(spark, base_dir)
    return replace_table(ingest.merge_fx_quotes(raw.fx_quotes), new_work_dir(spark, "fx_quotes"))


def daily_ingest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ingest run: plan windows, parse payloads, append or merge each feed, then the ledger."""
    raw = RawTables.read(spark, base_dir)
    _, report = ingest.daily_ingest_run(spark, raw, new_work_dir(spark, "ingest"), WINDOWS_AS_OF)
    return report


# --- whole builds -----------------------------------------------------------------------------


def daily_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily batch: ingest landed feeds, build every table, then run every data test.

    Returns the data-test report of the build; the tables stay below the checkpoint folder.
    """
    root = new_work_dir(spark, "daily")
    raw = RawTables.read(spark, base_dir)
    stored, _ = ingest.daily_ingest_run(spark, raw, os.path.join(root, "raw"), WINDOWS_AS_OF)
    wh = build.build_tables(Warehouse(stored, DEFAULT), os.path.join(root, "tables"))
    return quality.quality_report(wh.table, DEFAULT.accepted, DEFAULT.as_of)


def incremental_build_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """A build stopped mid-run, then resumed: reports each table, whether it was reused, its rows.

    Tables committed before the stop are reused; the rest are written by the resumed run, so the
    tables end as one clean run leaves them.
    """
    wh = _wh(spark, base_dir)
    root = new_work_dir(spark, "restart")
    steps: list[tuple[str, bool]] = []
    try:
        build.build_tables(wh, root, stop_after=len(build.BUILD_ORDER) // 2)
    except build.BuildInterrupted:
        pass
    resumed = build.build_tables(wh, root, on_step=lambda name, reused: steps.append((name, reused)))
    flags = spark.createDataFrame(steps, "object_name string, reused boolean")
    counts = quality.layer_row_counts(resumed.table)
    return counts.join(flags, "object_name", "left").select("layer", "object_name", "reused", "row_count")


def withdraw_loads(spark: SparkSession, base_dir: str, bad_from: dt.datetime = BAD_FROM, bad_to: dt.datetime = BAD_TO) -> DataFrame:
    """Take the loads of a bad week back out of the stored tables; the daily prices and returns that this changes."""
    root = new_work_dir(spark, "withdrawal")
    raw = RawTables.read(spark, base_dir)
    tables = daily_update.start(raw, f"{root}/stored")
    recorded = F.col("inserted_at")
    bad = raw.load_ledger.filter((recorded >= F.lit(bad_from).cast("timestamp")) & (recorded < F.lit(bad_to).cast("timestamp")))
    changes = withdrawal.withdraw(tables, raw.load_ledger, bad)
    daily_update.rebuild_marts(tables, raw, DEFAULT, f"{root}/marts")
    return closed_days(changes, DEFAULT.as_of)


def incremental_daily_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily batch run day by day on stored tables: the portfolio after the last landed day.

    Each day's responses change only the months they touch; dimensions and marts are rebuilt and all data
    tests run after the last day. The result equals one full build over all raw rows.
    """
    root = new_work_dir(spark, "daily-update")
    raw = RawTables.read(spark, base_dir)
    params = dataclasses.replace(DEFAULT, as_of=UPDATE_AS_OF)
    tables = daily_update.start(raw, f"{root}/stored")
    for day in daily_update.landing_days(raw.feed_responses):
        daily_update.land_day(tables, raw.feed_responses, raw.load_ledger, day)
    wh = daily_update.rebuild_marts(tables, raw, params, f"{root}/marts")
    replace_table(quality.quality_report(wh.table, params.accepted, params.as_of), f"{root}/checks")
    return wh.portfolio_summary.select(
        "price_date",
        "currency_code",
        "holdings_count",
        "total_value_usd",
        "total_value_local",
        "total_cost_basis_usd",
        "total_unrealized_pnl_pct",
        "day_over_day_change_pct",
        "has_filled_rate",
    )


# --- streaming --------------------------------------------------------------------------------


def snapshot_stream_to_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot fact kept current from the raw snapshot stream as loads complete."""
    return streams.snapshot_stream_to_fact(spark, base_dir, new_work_dir(spark, "stream-snapshots"))


def price_points_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored price history kept current by upserting streamed points."""
    return streams.price_points_stream_upsert(spark, base_dir, new_work_dir(spark, "stream-prices"))


def daily_market_stream_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-day USD market breadth maintained from streamed price points."""
    return streams.daily_market_stream_breadth(
        spark, base_dir, new_work_dir(spark, "stream-breadth"), DEFAULT.as_of
    )


