"""Marts: per-coin performance, daily market overview and multi-currency portfolio valuation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import (
    LOCAL,
    exact_difference,
    fx_rate,
    money,
    pct_change,
    position_value,
    to_local,
)
from tidemark.operators.aggregates import (
    advance_decline,
    decimal_totals,
    distinct_counts,
    global_bounds,
    mean_return,
    median_return,
    top_movers,
)
from tidemark.operators.filters import latest_value
from tidemark.operators.joins import expand_holdings, fan_out_currencies, join_latest_rates, lookup_attributes
from tidemark.operators.ordering import top_k
from tidemark.operators.series import (
    history_length,
    period_change,
    previous,
    rolling_volatility,
    trailing_returns,
)

# --- coin performance -------------------------------------------------------------------------


def coin_performance(
    facts: DataFrame,
    fx_facts: DataFrame,
    coins: DataFrame,
    currencies: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Per coin and reporting currency, at the coin's last priced day.

    Returns look back 7, 30 and 90 rows; volatility is the sample standard deviation of the last
    30 daily returns. Each coin keeps its own last price, and every coin is converted at the rates
    of the globally last priced day; without rates that day the mart is empty.
    """
    per_row = facts.select(
        "coin_key",
        "coin_id",
        "price_date",
        "price_usd",
        "market_cap_usd",
        "total_volume_usd",
        "daily_return_pct",
        *trailing_returns("price_usd", "coin_id", "price_date", (7, 30, 90)),
        rolling_volatility("daily_return_pct", "coin_id", "price_date", 30).alias("volatility_30d_pct"),
        history_length("coin_id").alias("days_of_history"),
        F.max("price_date").over(Window.partitionBy("coin_id")).alias("_last_date"),
    )
    latest = per_row.filter(F.col("price_date") == F.col("_last_date"))
    rates = fx_facts.select(
        "currency_key", F.col("quote_currency").alias("currency_code"), "rate_to_usd", "rate_date"
    )
    ranks = snapshots.groupBy("coin_id").agg(
        F.max(F.struct("snapshot_ts", "market_cap_rank"))["market_cap_rank"].alias("market_cap_rank")
    )
    priced = join_latest_rates(latest, rates, latest_value(facts, "price_date")).withColumnRenamed(
        "rate_date", "as_of_date"
    )
    labelled = lookup_attributes(priced, coins, "coin_id", ["symbol", F.col("name").alias("coin_name"), "is_active"])
    joined = lookup_attributes(
        lookup_attributes(labelled, currencies, "currency_code", ["currency_name"]), ranks, "coin_id", ["market_cap_rank"]
    )
    return joined.select(
        "coin_key",
        "currency_key",
        "coin_id",
        "symbol",
        "coin_name",
        "is_active",
        "as_of_date",
        "currency_code",
        "currency_name",
        F.col("price_usd").alias("latest_price_usd"),
        to_local(F.col("price_usd"), F.col("rate_to_usd")).alias("latest_price_local"),
        "market_cap_usd",
        "market_cap_rank",
        to_local(F.col("market_cap_usd"), F.col("rate_to_usd")).alias("market_cap_local"),
        "total_volume_usd",
        F.col("daily_return_pct").alias("return_1d_pct"),
        "return_7d_pct",
        "return_30d_pct",
        "return_90d_pct",
        "volatility_30d_pct",
        "days_of_history",
        "rate_to_usd",
    )


# --- market overview --------------------------------------------------------------------------


def daily_market(facts: DataFrame) -> DataFrame:
    """Per priced day, in USD: coin count, totals, mean and median return, breadth and movers.

    Aggregates partially before the shuffle; the exact median buffers one day's returns, which is
    bounded by the number of coins.
    """
    ret = F.col("daily_return_pct")
    gainer, loser = top_movers(ret, F.col("coin_id"))
    return facts.groupBy("price_date").agg(
        # (coin_id, price_date) is the fact's grain, so counting rows counts distinct coins.
        F.count(F.lit(1)).alias("tracked_coins"),
        *decimal_totals({"total_market_cap_usd": "market_cap_usd", "total_volume_usd": "total_volume_usd"}),
        mean_return(ret).alias("avg_daily_return_pct"),
        median_return(ret).alias("median_daily_return_pct"),
        *advance_decline(ret),
        gainer.alias("_gainer"),
        loser.alias("_loser"),
    ).select(
        "price_date",
        "tracked_coins",
        "total_market_cap_usd",
        "total_volume_usd",
        "avg_daily_return_pct",
        "median_daily_return_pct",
        "advancing_coins",
        "declining_coins",
        F.col("_gainer.k").alias("top_gainer_coin_id"),
        F.col("_gainer.v").alias("top_gainer_return_pct"),
        F.col("_loser.k").alias("top_loser_coin_id"),
        F.col("_loser.v").alias("top_loser_return_pct"),
    )


def market_overview(facts: DataFrame, fx_facts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Daily market aggregates fanned out to every reporting currency of that day.

    The aggregation runs once in USD before the currency join, so the fan-out multiplies days,
    not coins. Days without rates vanish.
    """
    daily = daily_market(facts)
    rates = fx_facts.select(
        F.col("rate_date").alias("price_date"),
        "date_key",
        "currency_key",
        F.col("quote_currency").alias("currency_code"),
        "rate_to_usd",
        F.col("is_filled").alias("is_filled_rate"),
    )
    joined = lookup_attributes(fan_out_currencies(daily, rates), currencies, "currency_code", ["currency_name"])
    return joined.select(
        "date_key",
        "price_date",
        "currency_key",
        "currency_code",
        "currency_name",
        "tracked_coins",
        "total_market_cap_usd",
        to_local(F.col("total_market_cap_usd"), F.col("rate_to_usd")).alias("total_market_cap_local"),
        "total_volume_usd",
        to_local(F.col("total_volume_usd"), F.col("rate_to_usd")).alias("total_volume_local"),
        "avg_daily_return_pct",
        "median_daily_return_pct",
        "advancing_coins",
        "declining_coins",
        "top_gainer_coin_id",
        "top_gainer_return_pct",
        "top_loser_coin_id",
        "top_loser_return_pct",
        "rate_to_usd",
        "is_filled_rate",
    )


# --- portfolio --------------------------------------------------------------------------------


LABELS = ["symbol", "coin_name"]


def label_lots(lots: DataFrame, coins: DataFrame) -> DataFrame:
    """Lots with their coin's symbol and name, looked up before lots are expanded over days."""
    return lookup_attributes(lots, coins, "coin_id", ["symbol", F.col("name").alias("coin_name")])


def last_valued_days(lots: DataFrame, facts: DataFrame, fx_facts: DataFrame, n: int) -> DataFrame:
    """The last ``n`` days on which a held coin has a price and rates exist, found without valuing any lot."""
    first = lots.groupBy("coin_id").agg(F.min(F.coalesce("acquired_date", F.lit("0001-01-01").cast("date"))).alias("_first"))
    held = facts.select("coin_id", "price_date").join(first, "coin_id").filter(F.col("price_date") >= F.col("_first"))
    rated = fx_facts.select(F.col("rate_date").alias("price_date")).distinct()
    days = held.select("price_date").distinct().join(rated, "price_date", "left_semi")
    return top_k(days, n, F.col("price_date").desc())


def lot_days(lots: DataFrame, facts: DataFrame) -> DataFrame:
    """Each lot on each priced day of its coin since acquisition, valued in USD.

    Lots are expanded over the priced date range first and joined on (coin_id, price_date). A coin
    held by many lots is then spread over all its days instead of one join key, so a hot coin
    does not land in one task. Lots without priced days vanish. Everything that does not depend
    on the reporting currency (USD value, P&L, 6-place roundings) is computed here, once per lot
    and day, before the currency fan-out. ``_repeated`` marks lots whose id other lots share.
    """
    lo, hi = global_bounds(facts, "price_date")
    labels = [c for c in LABELS if c in lots.columns]
    shared_id = F.count("holding_id").over(Window.partitionBy("holding_id")) > 1
    priced = expand_holdings(
        lots.select(
            "holding_id", "coin_id", "quantity", "acquired_date", "cost_basis_usd", *labels, shared_id.alias("_repeated")
        ),
        facts.select("coin_id", "price_date", "coin_key", "date_key", "price_usd", "daily_return_pct"),
        lo,
        hi,
    )
    valued = priced.withColumn("position_value_usd", position_value(F.col("quantity"), F.col("price_usd")))
    return valued.select(
        "holding_id",
        "coin_key",
        "date_key",
        "coin_id",
        "price_date",
        "quantity",
        "acquired_date",
        "price_usd",
        "position_value_usd",
        "cost_basis_usd",
        "daily_return_pct",
        exact_pnl(F.col("position_value_usd"), F.col("cost_basis_usd")).alias("unrealized_pnl_usd"),
        pct_change(F.col("position_value_usd"), F.col("cost_basis_usd")).alias("unrealized_pnl_pct"),
        money(F.col("price_usd")).alias("_price_m"),
        money(F.col("position_value_usd")).alias("_value_m"),
        money(F.col("cost_basis_usd")).alias("_cost_m"),
        "_repeated",
        *labels,
    )


def exact_pnl(value: Column, cost: Column) -> Column:
    """value (scale 14) - cost (scale 18), rounded to scale 14 without losing integer digits."""
    return (value.cast("decimal(37,14)") - cost.cast("decimal(37,18)")).cast(LOCAL)


POSITION_COLUMNS = [
    "holding_id",
    "coin_key",
    "currency_key",
    "date_key",
    "coin_id",
    "symbol",
    "coin_name",
    "price_date",
    "currency_code",
    "currency_name",
    "quantity",
    "acquired_date",
    "price_usd",
    "position_value_usd",
    "cost_basis_usd",
    "rate_to_usd",
    "is_filled_rate",
    "daily_return_pct",
    "price_local",
    "position_value_local",
    "cost_basis_local",
    "unrealized_pnl_usd",
    "unrealized_pnl_pct",
]


def day_rates(fx_facts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Rates per priced day and reporting currency with names and the 8-place rounded rate."""
    rates = fx_facts.select(
        F.col("rate_date").alias("price_date"),
        "currency_key",
        F.col("quote_currency").alias("currency_code"),
        "rate_to_usd",
        F.col("is_filled").alias("is_filled_rate"),
        fx_rate(F.col("rate_to_usd")).alias("_rate_r"),
    )
    return lookup_attributes(rates, currencies, "currency_code", ["currency_name"])


def position_values(valued: DataFrame, rates: DataFrame) -> DataFrame:
    """Every lot on every priced day since acquisition in every reporting currency of that day.

    ``valued`` holds the days of labelled lots, ``rates`` those of ``day_rates``. Cost is converted
    at the valuation day's rate, so the P&L percent is the same in every currency. After the
    fan-out only the three local products remain.
    """
    joined = fan_out_currencies(valued, rates)
    rate = F.col("_rate_r")
    return joined.select(
        *POSITION_COLUMNS[:18],
        to_local(F.col("_price_m"), rate).alias("price_local"),
        to_local(F.col("_value_m"), rate).alias("position_value_local"),
        to_local(F.col("_cost_m"), rate).alias("cost_basis_local"),
        "unrealized_pnl_usd",
        "unrealized_pnl_pct",
    )


def portfolio_summary(valued: DataFrame, fx_facts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per day and reporting currency: lot count, value, cost, P&L and day-over-day change.

    Totals are aggregated once per day in USD and then converted: the local total of a day is
    the rate times the sum of the 6-place USD amounts, which equals the sum of the per-lot local
    amounts exactly. The heavy lots x days aggregation therefore never fans out to currencies.
    New lots count as gains in the daily change. Only ids that several lots share are counted as
    distinct values; all others are counted before the shuffle.
    """
    repeated_id = F.when(F.col("_repeated"), F.col("holding_id"))
    per_day = valued.groupBy("price_date", "date_key").agg(
        (F.count(F.when(~F.col("_repeated"), F.col("holding_id"))) + distinct_counts(repeated_id)).alias("holdings_count"),
        F.sum("position_value_usd").alias("total_value_usd"),
        F.sum("_value_m").alias("_value_m"),
        F.sum("cost_basis_usd").alias("total_cost_basis_usd"),
        F.sum("_cost_m").alias("_cost_m"),
        F.sum("unrealized_pnl_usd").alias("total_unrealized_pnl_usd"),
    )
    joined = fan_out_currencies(per_day, day_rates(fx_facts, currencies))
    rate = F.col("rate_to_usd")
    value_local = to_local(F.col("_value_m"), rate)
    cost_local = to_local(F.col("_cost_m"), rate)
    totals = joined.select(
        "date_key",
        "price_date",
        "currency_key",
        "currency_code",
        "currency_name",
        "holdings_count",
        F.col("total_value_usd").cast(LOCAL).alias("total_value_usd"),
        value_local.alias("total_value_local"),
        F.col("total_cost_basis_usd").cast("decimal(38,18)").alias("total_cost_basis_usd"),
        cost_local.alias("total_cost_basis_local"),
        F.col("total_unrealized_pnl_usd").cast(LOCAL).alias("total_unrealized_pnl_usd"),
        (value_local.cast("decimal(37,14)") - cost_local.cast("decimal(37,14)"))
        .cast(LOCAL)
        .alias("total_unrealized_pnl_local"),
        pct_change(F.col("total_value_usd"), F.col("total_cost_basis_usd")).alias("total_unrealized_pnl_pct"),
        F.col("is_filled_rate").alias("has_filled_rate"),
    )
    # The day's rate flag is the bool_or of its lots' flags: every lot of a day shares the rate.
    prev, _, change_pct = period_change("total_value_local", "currency_code", "price_date")
    return totals.select(
        "date_key",
        "price_date",
        "currency_key",
        "currency_code",
        "currency_name",
        "holdings_count",
        "total_value_usd",
        "total_value_local",
        "total_cost_basis_usd",
        "total_cost_basis_local",
        "total_unrealized_pnl_usd",
        "total_unrealized_pnl_local",
        "total_unrealized_pnl_pct",
        prev.alias("prev_total_value_local"),
        change_pct.alias("day_over_day_change_pct"),
        "has_filled_rate",
    )


def currency_contribution(valued: DataFrame, fx_facts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per day and reporting currency: the change of the local portfolio value since the
    currency's previous priced day, split into what the coin prices did and what the rate did.

    With V the day's USD total (sum of 6-place lot values) and r the 8-place rate,
    ``V_t r_t - V_p r_p = (V_t - V_p) r_p + V_t (r_t - r_p)``: the price effect is valued at the
    previous rate, the rate effect on today's holdings, and both are exact products, so they add
    up to the change to the last digit. Lots bought that day count in the price effect. The sum
    runs once per day in USD before the currency fan-out, as in the portfolio summary.
    """
    per_day = valued.groupBy("price_date").agg(F.sum("_value_m").alias("_v"))
    joined = fan_out_currencies(per_day, day_rates(fx_facts, currencies))
    prev_v = previous("_v", "currency_code", "price_date")
    prev_r = previous("_rate_r", "currency_code", "price_date")
    with_prev = joined.select(
        "price_date", "currency_code", "currency_name", "_v", "_rate_r", prev_v.alias("_pv"), prev_r.alias("_pr")
    )
    value = to_local(F.col("_v"), F.col("_rate_r"))
    prev_value = to_local(F.col("_pv"), F.col("_pr"))
    return with_prev.select(
        "price_date",
        "currency_code",
        "currency_name",
        value.alias("total_value_local"),
        prev_value.alias("prev_total_value_local"),
        exact_difference(value, prev_value, 14).alias("value_change_local"),
        to_local(F.col("_v") - F.col("_pv"), F.col("_pr")).alias("price_effect_local"),
        to_local(F.col("_v"), F.col("_rate_r") - F.col("_pr")).alias("fx_effect_local"),
        F.col("_rate_r").alias("rounded_rate"),
        F.col("_pr").alias("prev_rounded_rate"),
    )
