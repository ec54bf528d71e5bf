"""Payload parsing, response classification, merges and refresh windows."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tidemark.session import new_work_dir
from tidemark.sources.fs import list_dirs
from tidemark.sources.raw import FEED_RESPONSES
from tidemark.sources.writers import current_table, replace_table

T = dt.datetime(2026, 12, 12, 21, tzinfo=dt.timezone.utc)


def responses(spark, rows):
    """rows: (response_id, feed, request_key, http_status, body); bodies are made up for the tests."""
    return spark.createDataFrame([(i, f, k, s, b, "L1", T) for i, f, k, s, b in rows], FEED_RESPONSES)


QUOTED = '"n/a"'


JANUARY, MARCH = dt.date(2026, 1, 5), dt.date(2026, 3, 5)


def test_replacing_a_table_survives_a_stop_half_way(spark):
    path = new_work_dir(spark, "replace-test")
    replace_table(spark.range(3), path)

    def fail(_):
        raise ValueError("stopped")

    broken = spark.range(2).select(F.udf(fail, "long")("id").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, path)
    stored = current_table(spark, path, spark.range(1).schema)
    assert stored.count() == 3
    assert replace_table(stored.filter("id > 0"), path).count() == 2
    assert len(list_dirs(spark, path)) >= 2
