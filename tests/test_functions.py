"""Hand-computed cases for rounding, percent change, calendar and lookups."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions.calendar import calendar_parts, epoch_ms_to_date, utc_date
from tidemark.functions.lookups import currency_name, risk_tier
from tidemark.functions.numeric import pct_change, position_value, to_local
from tidemark.functions.text import normalize_id


def one(spark, col):
    return spark.range(1).select(col.alias("x")).first()["x"]


def test_exact_local_product(spark):
    assert one(spark, to_local(F.lit(Decimal("1.234567")), F.lit(Decimal("0.12345678")))) == Decimal("0.15241566651426")


def test_local_amount_rounds_operands_half_away_from_zero(spark):
    # 2.0000005 rounds to 2.000001 and 0.123456785 to 0.12345679.
    got = one(spark, to_local(F.lit(Decimal("2.0000005")), F.lit(Decimal("0.123456785"))))
    assert got == Decimal("2.000001") * Decimal("0.12345679")


def test_position_value(spark):
    assert one(spark, position_value(F.lit(Decimal("2")), F.lit(Decimal("100")))) == Decimal("200")


def test_pct_change_cases(spark):
    assert one(spark, pct_change(F.lit(Decimal("110")), F.lit(Decimal("100")))) == Decimal("10.000000")
    assert one(spark, pct_change(F.lit(Decimal("99")), F.lit(Decimal("110")))) == Decimal("-10.000000")
    assert one(spark, pct_change(F.lit(Decimal("1")), F.lit(None).cast("decimal(38,18)"))) is None
    # A previous price under 0.0000005 rounds to zero, so the return is NULL.
    assert one(spark, pct_change(F.lit(Decimal("1")), F.lit(Decimal("0.0000004")))) is None


def test_normalize_id_strips_spaces_and_tabs(spark):
    assert one(spark, normalize_id(F.lit(" \tAureLix \t"))) == "aurelix"


def test_calendar_parts_of_a_sunday(spark):
    row = spark.range(1).select(*calendar_parts(F.lit(dt.date(2024, 1, 7)))).first()
    assert row["date_key"] == 20240107
    assert row["day_of_week"] == 0
    assert row["day_name"] == "Sunday"
    assert row["month_name"] == "January"
    assert row["is_weekend"] is True
    assert row["iso_week"] == 1


def test_utc_days(spark):
    assert one(spark, epoch_ms_to_date(F.lit(1735689599999))) == dt.date(2024, 12, 31)
    assert one(spark, epoch_ms_to_date(F.lit(1735689600000))) == dt.date(2025, 1, 1)
    ts = F.lit(dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc)).cast("timestamp")
    assert one(spark, utc_date(ts)) == dt.date(2025, 1, 1)


def test_currency_names_fall_back_to_code(spark):
    assert one(spark, currency_name(F.lit("IDR"))) == "Indonesian Rupiah"
    assert one(spark, currency_name(F.lit("XYZ"))) == "XYZ"


def test_risk_tiers(spark):
    assert one(spark, risk_tier(F.lit(2.0))) == "Strong Outperformer"
    assert one(spark, risk_tier(F.lit(0.5))) == "Moderate Outperformer"
    assert one(spark, risk_tier(F.lit(0.0))) == "Neutral"
    assert one(spark, risk_tier(F.lit(-0.1))) == "Underperformer"
    assert one(spark, risk_tier(F.lit(None).cast("double"))) == "Underperformer"


def test_scale_conf_sizes_partitions_from_input():
    from tidemark.session import PARTITION_BYTES, scale_conf

    big = scale_conf(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // PARTITION_BYTES
    small = scale_conf(1024, 16)
    assert small["spark.sql.shuffle.partitions"] == "32"
    assert small["spark.sql.files.maxPartitionBytes"] == str(PARTITION_BYTES)


def test_products_stay_exact_for_large_rates_and_prices(spark):
    row = spark.sql("select 1234.567891BD amount, 150000.12345678BD rate, 3.5BD qty, 2000000000.000001BD price").select(
        to_local(F.col("amount"), F.col("rate")).alias("local"),
        position_value(F.col("qty"), F.col("price")).alias("value"),
        to_local(-F.col("amount"), F.col("rate")).alias("negative"),
    ).first()
    assert row.local == Decimal("1234.567891") * Decimal("150000.12345678") == -row.negative
    assert row.value == Decimal("7000000000.0000035")
