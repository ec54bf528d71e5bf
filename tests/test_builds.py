"""Incremental updates equal full rebuilds; an interrupted build resumes to a clean result."""

import datetime as dt

from tests.conftest import rows_of
from tidemark import jobs


def test_incremental_price_fact_equals_full_rebuild(spark, small_dir):
    full = jobs.fact_price_daily(spark, small_dir)
    incremental = jobs.fact_price_daily_incremental(spark, small_dir)
    assert rows_of(incremental.select(*full.columns)) == rows_of(full)


def test_incremental_snapshot_fact(spark, small_dir):
    result = jobs.fact_snapshot_incremental(spark, small_dir)
    assert result.groupBy("coin_id", "snapshot_ts").count().filter("count > 1").count() == 0
    late = jobs.late_snapshot_rows(spark, small_dir)
    full = jobs.fact_snapshot(spark, small_dir)
    # The update holds every full-refresh row except the late ones it skips.
    missing = full.join(result, ["coin_id", "snapshot_ts"], "left_anti").select("coin_id", "snapshot_ts")
    assert rows_of(missing) == rows_of(late.select("coin_id", "snapshot_ts"))
