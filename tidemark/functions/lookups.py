"""Small fixed lookups: currency display names and the momentum tier."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of the reporting currencies, by ISO code; other codes are shown as the code.
CURRENCY_NAMES = {
    "USD": "US Dollar",
    "EUR": "Euro",
    "GBP": "British Pound Sterling",
    "JPY": "Japanese Yen",
    "IDR": "Indonesian Rupiah",
    "SGD": "Singapore Dollar",
    "AUD": "Australian Dollar",
    "CHF": "Swiss Franc",
    "CAD": "Canadian Dollar",
    "CNY": "Chinese Yuan",
    "HKD": "Hong Kong Dollar",
    "INR": "Indian Rupee",
    "KRW": "South Korean Won",
    "NZD": "New Zealand Dollar",
    "SEK": "Swedish Krona",
    "NOK": "Norwegian Krone",
    "DKK": "Danish Krone",
    "PLN": "Polish Zloty",
    "BRL": "Brazilian Real",
    "ZAR": "South African Rand",
}

# Currency codes the data tests accept by default.
ACCEPTED_CURRENCIES = ("USD", "EUR", "GBP", "JPY", "IDR", "SGD", "AUD", "CHF", "CAD")

BASE_CURRENCY = "USD"


def currency_name(code: Column) -> Column:
    """Display name of a currency code, falling back to the code itself."""
    names = F.create_map(*[F.lit(x) for x in chain.from_iterable(CURRENCY_NAMES.items())])
    return F.coalesce(F.try_element_at(names, code), code)


def risk_tier(ratio: Column) -> Column:
    """Return-to-risk tier on the unrounded ratio; NULL counts as underperforming."""
    return (
        F.when(ratio >= 2, "Strong Outperformer")
        .when(ratio >= 0.5, "Moderate Outperformer")
        .when(ratio >= 0, "Neutral")
        .otherwise("Underperformer")
    )
