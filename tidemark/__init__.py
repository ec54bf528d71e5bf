"""tidemark: a Spark-native warehouse for crypto-market prices, reference FX rates and portfolios.

The package turns landed market, price-history and FX feeds into decimal-exact tables, keeps only
completed loads, deduplicates restated records, forward-fills exchange rates, maintains a star
schema incrementally and serves returns, volatility, breadth, multi-currency valuation and
data-quality checks.

Layout:
    functions/  Column -> Column helpers (rounding rules, ids, calendar, lookups)
    operators/  reusable DataFrame operators (dedup, series windows, aggregates, writes)
    sources/    raw table schemas, payload parsing, holdings, table writers
    plans/      the warehouse models: bronze, silver, gold, marts, reports, checks, builds
    streaming/  Structured Streaming jobs that keep stored tables current
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
