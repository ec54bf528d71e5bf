"""Decimal rounding rules shared by every money, rate and percentage column.

Spark rounds decimal casts half away from zero (HALF_UP), which is the rounding the warehouse
promises. A product keeps its full scale of 14 only while the operands' digits add up to 37 at most,
so the second operand is split: the first is multiplied by its whole part and by its fraction, and
the two exact products are added.

Operand ranges that stay exact:
    money     decimal(24,6)  amounts below 1e18
    fx rate   decimal(21,8)  rates below 1e13 quote units per USD
    quantity  decimal(24,8)  quantities below 1e16
    unit      decimal(19,6)  unit prices below 1e13
Values and products (1e23) beyond these raise under ANSI mode instead of losing digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

STORED = DecimalType(38, 18)
LOCAL = DecimalType(38, 14)
PCT = DecimalType(18, 6)

_MONEY = DecimalType(24, 6)
_RATE = DecimalType(21, 8)
_QUANTITY = DecimalType(24, 8)
_UNIT_PRICE = DecimalType(19, 6)
_WHOLE = DecimalType(13, 0)
_TERM = DecimalType(37, 14)
_WIDE6 = DecimalType(38, 6)


def money(c: Column) -> Column:
    """Round an amount half away from zero to 6 places."""
    return c.cast(_MONEY)


def fx_rate(c: Column) -> Column:
    """Round a rate (quote units per USD) half away from zero to 8 places."""
    return c.cast(_RATE)


def quantity(c: Column) -> Column:
    """Round a held quantity half away from zero to 8 places."""
    return c.cast(_QUANTITY)


def _exact_product(amount: Column, factor: Column, scale: int) -> Column:
    """amount * factor at scale 14; ``scale`` is the factor's."""
    whole = F.floor(factor).cast(_WHOLE)
    part = (factor - whole).cast(DecimalType(scale, scale))
    return ((amount * whole).cast(_TERM) + (amount * part).cast(_TERM)).cast(LOCAL)


def to_local(amount: Column, rate: Column) -> Column:
    """Exact local amount: money(amount) * fx_rate(rate), scale 14."""
    return _exact_product(money(amount), fx_rate(rate), 8)


def position_value(qty: Column, price: Column) -> Column:
    """Exact position value: quantity(qty) * price rounded to 6 places, scale 14."""
    return _exact_product(quantity(qty), price.cast(_UNIT_PRICE), 6)


def pct_change(new: Column, old: Column) -> Column:
    """(m(new) / m(old) - 1) * 100 rounded to 6 places; NULL when m(old) is 0 or NULL.

    Both sides are rounded to 6 places first, so an old value under 0.0000005 gives NULL.
    The quotient is taken in double precision and rounded half away from zero.
    """
    o = old.cast(_WIDE6).cast("double")
    n = new.cast(_WIDE6).cast("double")
    return ((n / F.nullif(o, F.lit(0.0)) - 1.0) * 100.0).cast(PCT)


def exact_difference(a: Column, b: Column, scale: int = 18) -> Column:
    """a - b without losing scale: both sides are narrowed by one integer digit first."""
    t = DecimalType(37, scale)
    return (a.cast(t) - b.cast(t)).cast(DecimalType(38, scale))


def round_to(c: Column, digits: int, precision: int = 38) -> Column:
    """Decimal rounding half away from zero, typed decimal(precision, digits)."""
    return c.cast(DecimalType(precision, digits))


def round_double(c: Column, digits: int) -> Column:
    """Double rounding half away from zero on the value's shortest decimal form."""
    return F.round(c.cast("double"), digits)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den in double precision, NULL when den is 0 or NULL."""
    return num.cast("double") / F.nullif(den.cast("double"), F.lit(0.0))


# Display units of report amounts, as powers of ten.
UNITS = {"units": 0, "thousands": 3, "millions": 6, "billions": 9}


def round_scaled(c: Column, digits: int = 2, unit: str = "units") -> Column:
    """Amount in ``unit`` (millions, billions, ...), rounded half away from zero as a double."""
    return round_double(c.cast("double") / float(10 ** UNITS[unit]), digits)


def zero_if_null(c: Column) -> Column:
    """Missing counts read as 0, keeping the column's type."""
    return F.coalesce(c, F.lit(0).cast("bigint"))
