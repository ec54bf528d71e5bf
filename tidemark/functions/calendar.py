"""Date keys and calendar attributes, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
_US_PER_DAY = 86_400_000_000


def date_key(d: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / _MS_PER_DAY).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _US_PER_DAY).cast("int"))


def iso_date_text(d: Column) -> Column:
    """yyyy-MM-dd text of a date."""
    return F.date_format(d, "yyyy-MM-dd")


def calendar_parts(d: Column) -> list[Column]:
    """Calendar attributes of a date column; Sunday is day 0 of the week."""
    dow = F.dayofweek(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        (dow - 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(1, 7).alias("is_weekend"),
        F.weekofyear(d).alias("iso_week"),
        F.dayofyear(d).alias("day_of_year"),
    ]


def hours_between(later: Column, earlier: Column) -> Column:
    """Elapsed hours between two timestamps as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 3.6e9


def plus_years(d: Column, years: int) -> Column:
    """The same day ``years`` later (29 February becomes 28 February in common years)."""
    return F.add_months(d, 12 * years)


def days_before(d: Column, days: int) -> Column:
    return F.date_sub(d, days)


def days_since(d: Column, first: Column) -> Column:
    """Whole days from ``first`` to ``d``."""
    return F.datediff(d, first)


def parse_timestamps(c: Column, strict: bool) -> Column:
    """Text or timestamps to timestamps: strict casts fail on bad input, lenient ones give NULL.

    Strict parsing is for stamps this warehouse writes itself; upstream fields are lenient.
    """
    return c.cast("timestamp") if strict else c.try_cast("timestamp")
