"""Plan shape: built-in expressions only, windows partitioned by key, filters pushed to scans."""

import re

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators.joins import expand_holdings
from tidemark.plans.warehouse import Warehouse
from tidemark.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return Warehouse.from_dir(spark, small_dir)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


MODELS = [
    "daily_prices", "clean_snapshots", "clean_fx_rates", "filled_fx_rates", "dim_coin", "dim_date",
    "fact_price_daily", "coin_performance", "market_overview", "position_values", "portfolio_summary",
]


@pytest.mark.parametrize("name", MODELS)
def test_no_python_and_no_unpartitioned_window(wh, name):
    plan = plan_of(wh.table(name))
    assert not any(node in plan for node in PYTHON_NODES)
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert ", [], [" not in line, line


def test_reports_filter_reaches_the_scan(spark, small_dir):
    wh = Warehouse.from_dir(spark, small_dir)
    plan = plan_of(wh.trusted_price_history)
    assert "ReadSchema" in plan
    fx_plan = plan_of(reports.performance_matrix(wh.coin_performance))
    assert "PushedFilters" in fx_plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    wh = Warehouse.from_dir(spark, small_dir)
    plan = plan_of(wh.completed_loads.select("load_id"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "inserted_at" not in schema and "load_id" in schema


@pytest.mark.parametrize("name", [
    "portfolio_summary",
    "restated_portfolio_values",
    "portfolio_trajectory",
    "currency_contribution",
    "portfolio_drawdown_by_currency",
    "portfolio_time_weighted_return",
    "portfolio_money_weighted_return",
    "position_values",
])
def test_lots_expanded_over_days_are_not_broadcast(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert "Generate explode" in plan and "sequence(_start" in plan
    assert not re.search(r"BroadcastExchange.*\n(?:[ :+-]*(?:Filter|Project).*\n)*[ :+-]*Generate explode\(.*sequence\(_start", plan)


def test_lots_of_one_partition_are_dealt_out_before_they_are_expanded(spark):
    day = F.date_add(F.lit("2026-01-01").cast("date"), F.col("id").cast("int"))
    lots = spark.range(0, 40, 1, 1).select(F.lit("a").alias("coin_id"), day.alias("acquired_date"))
    prices = spark.range(60).select(F.lit("a").alias("coin_id"), day.alias("price_date"))
    lo, hi = (F.lit(d).cast("date") for d in ("2026-01-01", "2026-03-01"))
    expanded = expand_holdings(lots, prices, lo, hi)
    assert re.search(r"Generate explode.*\n(?:[ :+-]*(?:Filter|Project).*\n)*[ :+-]*Exchange RoundRobinPartitioning", plan_of(expanded))
    assert expanded.count() == sum(60 - first for first in range(40))
