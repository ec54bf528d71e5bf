"""Run parameters of the daily build. Every date and clock value is passed in, never read."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from tidemark.functions.lookups import ACCEPTED_CURRENCIES, BASE_CURRENCY

UTC = dt.timezone.utc


@dataclass(frozen=True)
class RunParams:
    """Parameters of one build.

    as_of           first day that is still open; prices dated on or after it are excluded
    now             clock of the freshness check
    base_currency   currency the feeds quote in
    accepted        currency codes the data tests accept
    """

    as_of: dt.date = dt.date(2026, 12, 11)
    now: dt.datetime = dt.datetime(2026, 12, 12, tzinfo=UTC)
    base_currency: str = BASE_CURRENCY
    accepted: tuple[str, ...] = field(default=ACCEPTED_CURRENCIES)
    freshness_hours: float = 26.0
    fact_lookback_days: int = 7


DEFAULT = RunParams()
