"""Data-quality checks over the built tables.

A check returns its violations and passes on zero rows. The declared tests are data (``TESTS``):
not-null, unique, relationships and accepted values per table, plus the no-future-dates test.
``quality_report`` evaluates all of them with one conditional aggregate per table for the
not-null tests, a grouped count per unique key and an anti join per relationship.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import days_since, hours_between
from tidemark.functions.numeric import pct_change
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.joins import lookup_attributes, unmatched_keys
from tidemark.plans.warehouse import LAYERS

# Required (not-null) columns of each built table and of the lot table.
NOT_NULL = {
    "completed_loads": ["load_id"],
    "trusted_snapshots": ["id", "load_id"],
    "trusted_price_history": ["coin_id", "load_id"],
    "trusted_fx_rates": ["quote", "load_id"],
    "daily_prices": ["coin_id", "price_date", "price_usd"],
    "clean_snapshots": ["coin_id", "snapshot_ts", "price_usd"],
    "clean_fx_rates": ["rate_date", "quote_currency", "rate_to_usd"],
    "filled_fx_rates": ["rate_date", "quote_currency", "rate_to_usd", "is_filled"],
    "dim_coin": ["coin_key", "coin_id", "symbol"],
    "dim_currency": ["currency_key", "currency_code", "is_base"],
    "dim_date": ["date_key", "full_date", "is_weekend"],
    "fact_price_daily": ["coin_key", "date_key", "price_usd"],
    "fact_snapshot": ["coin_key", "date_key", "price_usd"],
    "fact_fx_daily": ["currency_key", "date_key", "rate_to_usd", "is_filled"],
    "coin_performance": ["coin_key", "currency_key", "latest_price_usd"],
    "market_overview": ["currency_key", "tracked_coins"],
    "position_values": ["coin_key", "currency_key", "position_value_usd", "position_value_local"],
    "portfolio_summary": ["currency_key", "total_value_local", "holdings_count"],
    "holdings": ["holding_id", "coin_id", "quantity", "cost_basis_usd"],
}

# Columns whose non-NULL values must occur once.
UNIQUE = [
    ("completed_loads", "load_id"),
    ("dim_coin", "coin_key"),
    ("dim_coin", "coin_id"),
    ("dim_currency", "currency_key"),
    ("dim_currency", "currency_code"),
    ("dim_date", "date_key"),
    ("dim_date", "full_date"),
    ("holdings", "holding_id"),
]

# Foreign keys: (child table, column, parent table, parent column).
RELATIONSHIPS = [
    ("trusted_snapshots", "load_id", "completed_loads", "load_id"),
    ("trusted_price_history", "load_id", "completed_loads", "load_id"),
    ("trusted_fx_rates", "load_id", "completed_loads", "load_id"),
    ("fact_price_daily", "coin_key", "dim_coin", "coin_key"),
    ("fact_price_daily", "date_key", "dim_date", "date_key"),
    ("fact_snapshot", "coin_key", "dim_coin", "coin_key"),
    ("fact_snapshot", "date_key", "dim_date", "date_key"),
    ("fact_fx_daily", "currency_key", "dim_currency", "currency_key"),
    ("fact_fx_daily", "date_key", "dim_date", "date_key"),
    ("coin_performance", "coin_key", "dim_coin", "coin_key"),
    ("coin_performance", "currency_key", "dim_currency", "currency_key"),
    ("market_overview", "currency_key", "dim_currency", "currency_key"),
    ("position_values", "coin_key", "dim_coin", "coin_key"),
    ("position_values", "currency_key", "dim_currency", "currency_key"),
    ("portfolio_summary", "currency_key", "dim_currency", "currency_key"),
]


@dataclass(frozen=True)
class Test:
    name: str
    kind: str
    table: str
    column: str


def declared_tests() -> list[Test]:
    tests = [Test(f"not_null_{t}_{c}", "not_null", t, c) for t, cols in NOT_NULL.items() for c in cols]
    tests += [Test(f"unique_{t}_{c}", "unique", t, c) for t, c in UNIQUE]
    tests += [Test(f"relationships_{t}_{c}__{p}_{pc}", "relationships", t, c) for t, c, p, pc in RELATIONSHIPS]
    tests.append(Test("accepted_values_dim_currency_currency_code", "accepted_values", "dim_currency", "currency_code"))
    tests.append(Test("assert_no_future_price_dates", "singular", "fact_price_daily", "price_date"))
    return tests


TESTS = declared_tests()

# --- single checks: each returns its violations -----------------------------------------------


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL key values seen more than once, with their count."""
    keyed = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    return unmatched_keys(child, col, parent, field)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_no_future_dates(facts: DataFrame, as_of: dt.date, col: str = "price_date") -> DataFrame:
    return facts.filter(F.col(col) >= F.lit(as_of))


def check_freshness(df: DataFrame, ts: str, now: dt.datetime, hours: float) -> DataFrame:
    """One row: newest timestamp, its age in hours and 'warn' past the allowed age."""
    newest = df.agg(F.max(ts).alias("newest_ingested_at"))
    age = hours_between(F.lit(now).cast("timestamp"), F.col("newest_ingested_at"))
    return newest.select(
        "newest_ingested_at",
        age.alias("age_hours"),
        F.when(age > hours, "warn").otherwise("pass").alias("status"),
    )


# --- reports over a warehouse -----------------------------------------------------------------


def _text(c) -> F.Column:
    return F.when(c.isNull(), None).otherwise(c.cast("string"))


def grain_uniqueness_violations(tables: Callable[[str], DataFrame]) -> DataFrame:
    """Key values occurring more than once, per declared unique column."""
    checks = [
        ("completed_loads", "load_id"),
        ("dim_coin", "coin_key"),
        ("dim_coin", "coin_id"),
        ("dim_currency", "currency_key"),
        ("dim_currency", "currency_code"),
        ("dim_date", "date_key"),
        ("dim_date", "full_date"),
        ("load_holdings", "holding_id"),
    ]
    parts = [
        check_unique(tables(t), [c]).select(
            F.lit(t).alias("check_table"),
            F.lit(c).alias("check_column"),
            _text(F.col(c)).alias("value"),
            "occurrences",
        )
        for t, c in checks
    ]
    return reduce(DataFrame.unionByName, parts)


def not_null_violations(tables: Callable[[str], DataFrame]) -> DataFrame:
    """Every row with a NULL in a required column: table, column and the row as JSON. Each table is read once."""

    def violations(table: str, cols: Sequence[str]) -> DataFrame:
        df = tables(table)
        missing = F.filter(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in cols)), lambda c: c.isNotNull())
        return df.filter(reduce(Column.__or__, (F.col(c).isNull() for c in cols))).select(
            F.lit(table).alias("check_table"),
            F.explode(missing).alias("check_column"),
            F.to_json(F.struct(*df.columns)).alias("row_json"),
        )

    return reduce(DataFrame.unionByName, (violations(t, cols) for t, cols in NOT_NULL.items()))


def orphans(tables: Callable[[str], DataFrame], child: str) -> DataFrame:
    """Values of all foreign keys of one table that have no parent row, with their number of rows.

    The table is read once: its keys are counted together, and only distinct values are looked up.
    """
    keys = [(c, p, pc) for t, c, p, pc in RELATIONSHIPS if t == child]
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("check_column"), F.col(c).cast("string").alias("value")) for c, _, _ in keys)))
    counts = tables(child).select(pairs.alias("k")).select("k.*").filter("value is not null").groupBy("check_column", "value").agg(
        F.count("*").alias("occurrences")
    )
    parents = [tables(p).select(F.lit(c).alias("check_column"), F.col(pc).cast("string").alias("value")) for c, p, pc in keys]
    return counts.join(reduce(DataFrame.unionByName, parents), ["check_column", "value"], "left_anti")


def relationship_violations(tables: Callable[[str], DataFrame]) -> DataFrame:
    """Foreign-key values without a parent row, with the number of child rows carrying them."""
    parts = []
    for child in dict.fromkeys(t for t, *_ in RELATIONSHIPS):
        parent, field = (
            F.create_map(*(F.lit(x) for t, c, *target in RELATIONSHIPS if t == child for x in (c, target[k])))[F.col("check_column")] for k in (0, 1)
        )
        parts.append(
            orphans(tables, child).select(
                F.lit(child).alias("check_table"), "check_column", parent.alias("parent_table"), field.alias("parent_column"), "value", "occurrences"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def accepted_currency_violations(currencies: DataFrame, accepted: Sequence[str]) -> DataFrame:
    return check_accepted_values(currencies, "currency_code", accepted).select("currency_code", "currency_name")


def quality_report(tables: Callable[[str], DataFrame], accepted: Sequence[str], as_of: dt.date) -> DataFrame:
    """Pass or fail and the violation count of every declared test.

    Not-null tests of one table share a single scan (one conditional count per column).
    """
    parts = []
    for t, cols in NOT_NULL.items():
        counts = tables(t).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = F.expr(
            "stack({n}, {pairs}) as (column_name, violations)".format(
                n=len(cols), pairs=", ".join(f"'{c}', `{c}`" for c in cols)
            )
        )
        parts.append(
            counts.select(stack).select(
                F.concat(F.lit(f"not_null_{t}_"), F.col("column_name")).alias("test_name"),
                F.lit("not_null").alias("test_type"),
                F.lit(t).alias("table_name"),
                "column_name",
                "violations",
            )
        )

    def one(name: str, kind: str, table: str, column: str, violations: DataFrame) -> DataFrame:
        return violations.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("test_name"),
            F.lit(kind).alias("test_type"),
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "violations",
        )

    for t, c in UNIQUE:
        parts.append(one(f"unique_{t}_{c}", "unique", t, c, check_unique(tables(t), [c])))
    for child in dict.fromkeys(t for t, *_ in RELATIONSHIPS):
        keys = [(c, p, pc) for t, c, p, pc in RELATIONSHIPS if t == child]
        sums = orphans(tables, child).agg(
            *(F.coalesce(F.sum(F.when(F.col("check_column") == c, F.col("occurrences"))), F.lit(0)).alias(c) for c, _, _ in keys)
        )
        rows = F.inline(
            F.array(*(
                F.struct(F.lit(f"relationships_{child}_{c}__{p}_{pc}").alias("test_name"), F.lit("relationships").alias("test_type"),
                         F.lit(child).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("violations"))
                for c, p, pc in keys
            ))
        )
        parts.append(sums.select(rows))
    bad_codes = check_accepted_values(tables("dim_currency"), "currency_code", accepted).select("currency_code").distinct()
    parts.append(one("accepted_values_dim_currency_currency_code", "accepted_values", "dim_currency", "currency_code", bad_codes))
    parts.append(
        one("assert_no_future_price_dates", "singular", "fact_price_daily", "price_date",
            check_no_future_dates(tables("fact_price_daily"), as_of))
    )
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "test_name",
        "test_type",
        "table_name",
        "column_name",
        F.col("violations").cast("bigint").alias("violations"),
        F.when(F.col("violations") == 0, "pass").otherwise("fail").alias("status"),
    )


def check_holdings_coverage(lots: DataFrame, coins: DataFrame, facts: DataFrame) -> DataFrame:
    """Lots that cannot be valued: unknown coin, or acquired after the coin's last price."""
    known = coins.select("coin_id", F.lit(True).alias("_known"))
    last = facts.groupBy("coin_id").agg(F.max("price_date").alias("last_price_date"))
    joined = lots.join(known, "coin_id", "left").join(last, "coin_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_coin")
        .when(F.col("last_price_date").isNull() | (F.col("acquired_date") > F.col("last_price_date")), "after_last_price")
    )
    return joined.select("holding_id", "coin_id", "acquired_date", "last_price_date", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def snapshot_price_drift(snapshots: DataFrame, facts: DataFrame) -> DataFrame:
    """Per coin: the newest snapshot price against the last closed daily price, in percent.

    A large drift or many days since the last daily price points at a stale or diverging feed.
    Both sides are one row per coin, picked by a partial max(struct) aggregate. Coins without
    daily prices keep their row with NULL price fields.
    """
    newest = latest_per_key(
        snapshots, ["coin_id"], ["snapshot_ts"], ["coin_id", "snapshot_ts", "snapshot_date", "price_usd"]
    )
    last = latest_per_key(facts, ["coin_id"], ["price_date"], ["coin_id", "price_date", "price_usd"]).select(
        "coin_id", F.col("price_date").alias("last_price_date"), F.col("price_usd").alias("last_price_usd")
    )
    joined = lookup_attributes(newest, last, "coin_id", ["last_price_date", "last_price_usd"])
    return joined.select(
        "coin_id",
        "snapshot_ts",
        F.col("price_usd").alias("snapshot_price_usd"),
        "last_price_date",
        "last_price_usd",
        pct_change(F.col("price_usd"), F.col("last_price_usd")).alias("drift_pct"),
        days_since(F.col("snapshot_date"), F.col("last_price_date")).alias("days_since_last_price"),
    )


def layer_row_counts(tables: Callable[[str], DataFrame]) -> DataFrame:
    """Layer, name and exact row count of every built table."""
    parts = [
        tables(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("object_name"), "row_count"
        )
        for layer, names in LAYERS.items()
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)
