"""Reports over the gold tables: rounded, ordered result sets for people to read.

Every report takes gold DataFrames and parameters, and returns a DataFrame sorted for display.
Rounding is half away from zero; ascending sorts state where NULLs go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.lookups import risk_tier
from tidemark.functions.numeric import round_double, round_scaled, round_to, safe_ratio
from tidemark.operators.filters import at_latest, filter_reports
from tidemark.operators.joins import attach_scalar, star_join
from tidemark.operators.ordering import order_by_rank, order_report, top_k
from tidemark.operators.series import drawdown_pct, running, running_max


def executive_summary(summary: DataFrame) -> DataFrame:
    """Latest day per reporting currency: value, cost, P&L, daily change, carried-rate flag."""
    latest = at_latest(summary, "price_date")
    return latest.select(
        F.col("price_date").alias("as_of_date"),
        "currency_code",
        "currency_name",
        "holdings_count",
        round_to(F.col("total_value_local"), 2).alias("portfolio_value"),
        round_to(F.col("total_cost_basis_local"), 2).alias("cost_basis"),
        round_to(F.col("total_unrealized_pnl_local"), 2).alias("unrealized_pnl"),
        round_to(F.col("total_unrealized_pnl_pct"), 2, 18).alias("unrealized_pnl_pct"),
        round_to(F.col("day_over_day_change_pct"), 2, 18).alias("day_over_day_change_pct"),
        F.col("has_filled_rate").alias("fx_rate_forward_filled"),
    ).orderBy(F.col("currency_code").asc_nulls_last())


def asset_allocation(positions: DataFrame, currency: str = "USD") -> DataFrame:
    """Latest-day lots in one currency with each lot's share of the portfolio value."""
    rows = filter_reports(at_latest(positions, "price_date"), equals={"currency_code": currency})
    with_total = attach_scalar(rows, "_total", rows.agg(F.sum("position_value_usd")).scalar())
    share = safe_ratio(F.col("position_value_usd"), F.col("_total")) * 100.0
    return with_total.select(
        "holding_id",
        "symbol",
        "coin_name",
        round_to(F.col("quantity"), 4).alias("quantity_held"),
        "acquired_date",
        round_to(F.col("price_usd"), 2).alias("price_usd"),
        round_to(F.col("position_value_usd"), 2).alias("position_value_usd"),
        round_to(F.col("cost_basis_usd"), 2).alias("cost_basis_usd"),
        round_to(F.col("unrealized_pnl_usd"), 2).alias("unrealized_pnl_usd"),
        round_to(F.col("unrealized_pnl_pct"), 2, 18).alias("unrealized_pnl_pct"),
        round_double(share, 2).alias("allocation_pct"),
        F.col("position_value_usd").alias("_sort"),
    ).transform(order_report, F.col("_sort").desc_nulls_last(), F.col("holding_id").asc(), drop=("_sort",))


def portfolio_trajectory(summary: DataFrame, currency: str = "USD") -> DataFrame:
    """Daily value curve of one currency's rows: moving averages, running peak, drawdown."""
    rows = filter_reports(summary, equals={"currency_code": currency})
    w = Window.partitionBy("currency_code").orderBy("price_date")
    value = F.col("total_value_usd")
    peak = F.max(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(
        "price_date",
        round_to(value, 2).alias("portfolio_value_usd"),
        round_to(F.col("total_cost_basis_usd"), 2).alias("cost_basis_usd"),
        round_to(F.col("total_unrealized_pnl_usd"), 2).alias("unrealized_pnl_usd"),
        round_to(F.col("total_unrealized_pnl_pct"), 2, 18).alias("unrealized_pnl_pct"),
        round_to(F.col("day_over_day_change_pct"), 2, 18).alias("dod_return_pct"),
        round_double(F.avg(value.cast("double")).over(w.rowsBetween(-6, 0)), 2).alias("ma_7d_usd"),
        round_double(F.avg(value.cast("double")).over(w.rowsBetween(-29, 0)), 2).alias("ma_30d_usd"),
        round_to(peak, 2).alias("all_time_high_usd"),
        round_double(drawdown_pct(value, peak), 2).alias("drawdown_pct"),
    ).orderBy(F.col("price_date").desc())


def portfolio_drawdown_by_currency(summary: DataFrame) -> DataFrame:
    """Per reporting currency and day: local value, running peak, drawdown and days since the peak.

    Drawdown is measured in each currency's own terms, so a falling currency shows as a deeper
    drawdown than in USD. One window per currency ordered by day: a partition holds one
    currency's days, bounded by the calendar rather than by the number of lots.
    """
    value = F.col("total_value_local")
    with_peak = summary.select(
        "price_date",
        "currency_code",
        "total_value_local",
        running_max("total_value_local", "currency_code", "price_date").alias("peak_value_local"),
    )
    at_peak = F.when(value == F.col("peak_value_local"), F.col("price_date"))
    with_date = with_peak.withColumn("peak_date", F.max(at_peak).over(running("currency_code", "price_date")))
    return with_date.select(
        "price_date",
        "currency_code",
        "total_value_local",
        "peak_value_local",
        drawdown_pct(value, F.col("peak_value_local")).alias("drawdown_pct"),
        "peak_date",
        F.datediff(F.col("price_date"), F.col("peak_date")).alias("days_since_peak"),
    ).orderBy(F.col("currency_code").asc_nulls_last(), F.col("price_date").asc())


def performance_matrix(performance: DataFrame, currency: str = "USD") -> DataFrame:
    """Returns, volatility, cap in billions and volume in millions, by market-cap rank."""
    rows = filter_reports(performance, equals={"currency_code": currency})
    out = rows.select(
        "coin_id",
        "market_cap_rank",
        "symbol",
        "coin_name",
        round_to(F.col("latest_price_usd"), 4).alias("price_usd"),
        round_scaled(F.col("market_cap_usd"), 2, "billions").alias("market_cap_billions_usd"),
        round_scaled(F.col("total_volume_usd"), 2, "millions").alias("volume_24h_millions_usd"),
        round_to(F.col("return_1d_pct"), 2, 18).alias("return_1d_pct"),
        round_to(F.col("return_7d_pct"), 2, 18).alias("return_7d_pct"),
        round_to(F.col("return_30d_pct"), 2, 18).alias("return_30d_pct"),
        round_to(F.col("return_90d_pct"), 2, 18).alias("return_90d_pct"),
        round_to(F.col("volatility_30d_pct"), 2, 18).alias("volatility_30d_pct"),
        "days_of_history",
        F.col("market_cap_usd").alias("_cap"),
    )
    return order_by_rank(out, "_cap").drop("_cap")


def risk_adjusted_momentum(performance: DataFrame, currency: str = "USD") -> DataFrame:
    """30-day return over 30-day volatility with a four-level tier; no volatility, no row."""
    rows = filter_reports(performance, equals={"currency_code": currency}, not_null=["volatility_30d_pct"])
    ratio = safe_ratio(F.col("return_30d_pct"), F.col("volatility_30d_pct"))
    return rows.select(
        "coin_id",
        "symbol",
        "coin_name",
        round_to(F.col("return_30d_pct"), 2, 18).alias("return_30d_pct"),
        round_to(F.col("volatility_30d_pct"), 2, 18).alias("volatility_30d_pct"),
        round_double(ratio, 2).alias("return_to_risk_ratio_30d"),
        risk_tier(ratio).alias("risk_adjusted_tier"),
        ratio.alias("_ratio"),
    ).transform(order_report, F.col("_ratio").desc_nulls_last(), F.col("coin_id").asc(), drop=("_ratio",))


def market_breadth(overview: DataFrame, currency: str = "USD", n: int = 30) -> DataFrame:
    """The latest n days of breadth in one currency: advancing share, returns, totals, movers."""
    rows = top_k(filter_reports(overview, equals={"currency_code": currency}), n, F.col("price_date").desc())
    return rows.select(
        "price_date",
        "tracked_coins",
        "advancing_coins",
        "declining_coins",
        round_double(safe_ratio(F.col("advancing_coins"), F.col("tracked_coins")) * 100.0, 1).alias(
            "advancing_ratio_pct"
        ),
        round_double(F.col("avg_daily_return_pct"), 2).alias("market_avg_daily_return_pct"),
        round_to(F.col("median_daily_return_pct"), 2, 18).alias("market_median_daily_return_pct"),
        round_scaled(F.col("total_market_cap_usd"), 2, "billions").alias("total_market_cap_billions_usd"),
        round_scaled(F.col("total_volume_usd"), 2, "millions").alias("total_volume_millions_usd"),
        "top_gainer_coin_id",
        round_to(F.col("top_gainer_return_pct"), 2, 18).alias("top_gainer_return_pct"),
        "top_loser_coin_id",
        round_to(F.col("top_loser_return_pct"), 2, 18).alias("top_loser_return_pct"),
    ).orderBy(F.col("price_date").desc())


def fx_sensitivity(summary: DataFrame, currencies: DataFrame, fx_facts: DataFrame) -> DataFrame:
    """Latest valuation and rate in every reporting currency, base currency first."""
    latest = at_latest(summary, "price_date")
    joined = star_join(
        latest,
        (currencies.select("currency_key", "is_base"), "currency_key"),
        (fx_facts.select("date_key", "currency_key", "rate_to_usd", "is_filled"), ["date_key", "currency_key"]),
    )
    return joined.select(
        "currency_code",
        "currency_name",
        "is_base",
        round_to(F.col("rate_to_usd"), 6).alias("fx_rate_to_usd"),
        round_to(F.col("total_value_local"), 2).alias("portfolio_value_local"),
        round_to(F.col("total_cost_basis_local"), 2).alias("cost_basis_local"),
        round_to(F.col("total_unrealized_pnl_local"), 2).alias("unrealized_pnl_local"),
        round_to(F.col("total_unrealized_pnl_pct"), 2, 18).alias("unrealized_pnl_pct"),
        F.col("is_filled").alias("is_rate_carried_forward"),
    ).orderBy(F.col("is_base").desc_nulls_last(), F.col("currency_code").asc_nulls_last())


def liquidity_spread(snapshot_facts: DataFrame, coins: DataFrame) -> DataFrame:
    """Newest snapshot: 24-hour high-low spread and volume-to-cap turnover, in percent."""
    latest = at_latest(snapshot_facts, "snapshot_ts")
    joined = star_join(latest, (coins.select("coin_key", "symbol", F.col("name").alias("coin_name")), "coin_key"))
    out = joined.select(
        "coin_id",
        "symbol",
        "coin_name",
        "market_cap_rank",
        round_to(F.col("price_usd"), 4).alias("current_price_usd"),
        round_to(F.col("high_24h_usd"), 4).alias("high_24h_usd"),
        round_to(F.col("low_24h_usd"), 4).alias("low_24h_usd"),
        round_double(
            safe_ratio(F.col("high_24h_usd").cast("double") - F.col("low_24h_usd").cast("double"), F.col("low_24h_usd"))
            * 100.0,
            2,
        ).alias("spread_24h_pct"),
        round_scaled(F.col("total_volume_usd"), 2, "millions").alias("volume_24h_millions_usd"),
        round_scaled(F.col("market_cap_usd"), 2, "billions").alias("market_cap_billions_usd"),
        round_double(safe_ratio(F.col("total_volume_usd"), F.col("market_cap_usd")) * 100.0, 2).alias(
            "turnover_ratio_pct"
        ),
        F.col("snapshot_ts").alias("snapshot_timestamp_utc"),
        F.col("market_cap_usd").alias("_cap"),
    )
    return order_by_rank(out, "_cap").drop("_cap")


def portfolio_brief(summary: DataFrame) -> DataFrame:
    """Latest value, P&L percent and lot count per currency."""
    latest = at_latest(summary, "price_date")
    return latest.select(
        "currency_code",
        round_to(F.col("total_value_local"), 2).alias("value"),
        round_to(F.col("total_unrealized_pnl_pct"), 2, 18).alias("pnl_pct"),
        "holdings_count",
    ).orderBy(F.col("currency_code").asc_nulls_last())


def performance_brief(performance: DataFrame, currency: str = "USD") -> DataFrame:
    """USD price, 7- and 30-day return, volatility and rank per coin, by rank."""
    rows = filter_reports(performance, equals={"currency_code": currency})
    return rows.select(
        "coin_id",
        "symbol",
        round_to(F.col("latest_price_usd"), 2).alias("price_usd"),
        round_to(F.col("return_7d_pct"), 1, 18).alias("d7"),
        round_to(F.col("return_30d_pct"), 1, 18).alias("d30"),
        round_to(F.col("volatility_30d_pct"), 1, 18).alias("vol_30d"),
        F.col("market_cap_rank").alias("rank"),
    ).orderBy(F.col("rank").asc_nulls_last(), F.col("coin_id").asc())


def breadth_brief(overview: DataFrame, currency: str = "USD", n: int = 10) -> DataFrame:
    """Last n days of advancers, decliners and top gainer."""
    rows = top_k(filter_reports(overview, equals={"currency_code": currency}), n, F.col("price_date").desc())
    return rows.select("price_date", "advancing_coins", "declining_coins", "top_gainer_coin_id").orderBy(
        F.col("price_date").desc()
    )


def top_performers(performance: DataFrame, currency: str = "IDR", min_days: int = 90, k: int = 3) -> DataFrame:
    """The k best 30-day returns among coins with enough history, priced in one currency."""
    rows = filter_reports(
        performance,
        equals={"currency_code": currency},
        at_least={"days_of_history": min_days},
        not_null=["return_30d_pct"],
    )
    best = top_k(rows, k, F.col("return_30d_pct").desc(), F.col("coin_id").asc())
    return best.select(
        "coin_id",
        "symbol",
        "coin_name",
        round_to(F.col("latest_price_local"), 2).alias("price_local"),
        round_to(F.col("return_30d_pct"), 2, 18).alias("return_30d_pct"),
        "days_of_history",
        F.col("return_30d_pct").alias("_r"),
    ).orderBy(F.col("_r").desc(), F.col("coin_id").asc()).drop("_r")
