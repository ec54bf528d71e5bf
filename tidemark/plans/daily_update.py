"""The daily batch on stored tables: land a day's responses and change only what they change.

``start`` writes the tables once. ``land_day`` then adds one day's parsed rows to the raw tables and brings
the two facts up to date:

- A price replaces the stored one of its coin and day if it wins by the rules of ``silver.daily_prices``. It
  also changes the return of the coin's next priced day. Only months that hold such rows are written.
- A snapshot is merged into its month.

Stored facts hold open days too; ``current`` shows the closed ones. Landing a day again changes nothing, so a
run that stopped half-way is simply repeated.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.calendar import utc_date
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.filters import closed_days
from tidemark.plans import bronze, gold, silver
from tidemark.plans.build import PARTITIONS, build_tables, month_of, opening_prices
from tidemark.plans.params import RunParams
from tidemark.plans.warehouse import Warehouse
from tidemark.sources import payloads
from tidemark.sources.fs import has_partitions
from tidemark.sources.raw import SCHEMAS, RawTables
from tidemark.sources.writers import current_table, overwrite_partitions, replace_table, stage, write_table

FEEDS = {
    "chart_points": payloads.parse_price_history,
    "market_snapshots": payloads.parse_market_snapshots,
    "fx_quotes": payloads.parse_fx_rates,
}
# Raw rows are kept by the day they landed; those of the first build by this name.
BATCH, FIRST_BATCH = "landed_on", "first"
WITHDRAWN = "withdrawn_loads"

PRICE_KEYS = ["coin_id", "price_date"]
PRICE_COLUMNS = [*silver.DAILY_PRICE_COLUMNS, "load_id"]
SNAPSHOT_KEYS = ["coin_id", "snapshot_ts"]
SNAPSHOT_COLUMNS = [*silver.CLEAN_SNAPSHOT_COLUMNS, "load_id"]
REBUILT = (
    "holdings", "completed_loads", "clean_fx_rates", "filled_fx_rates", "dim_coin", "dim_currency", "dim_date",
    "fact_fx_daily", "coin_performance", "market_overview", "position_values", "portfolio_summary",
)


@dataclass(frozen=True)
class StoredTables:
    """The stored raw tables and facts below ``root``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.schema(StructType([*SCHEMAS[name], StructField(BATCH, StringType())])).parquet(self.path(name))

    def withdrawn(self) -> DataFrame:
        """Loads that were taken back out of the tables (load_id)."""
        return current_table(self.spark, self.path(WITHDRAWN), StructType([SCHEMAS["load_ledger"]["load_id"]]))

    def trusted_ledger(self, ledger: DataFrame) -> DataFrame:
        return ledger.join(self.withdrawn(), "load_id", "left_anti").select(*ledger.columns)

    def fact(self, name: str, nothing: DataFrame | None = None) -> DataFrame:
        """A stored table; before its first write, the columns of ``nothing`` without rows."""
        if nothing is not None and not has_partitions(self.spark, self.path(name)):
            return nothing.limit(0)
        return self.spark.read.parquet(self.path(name))


def distinct_months(rows: DataFrame, month: str) -> list[str]:
    """The months that rows fall into, in order: few, however many rows there are."""
    return sorted(r[0] for r in rows.select(month).distinct().collect())


def _merged(stored: DataFrame, incoming: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """The winner of each key and ``changed``: whether it is new. Of equal rows the stored one stays."""
    rows = stored.select(*columns, F.lit(True).alias("_stored")).unionByName(incoming.select(*columns, F.lit(False).alias("_stored")))
    return latest_per_key(rows, keys, order, [*columns, "_stored"]).withColumn("changed", ~F.col("_stored")).drop("_stored")


def price_facts(prices: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Facts of a span of daily prices, with ``changed`` also true where the price before has changed.

    ``opening`` has each coin's last price before the span (``coin_id``, ``opening``).
    """
    series = Window.partitionBy("coin_id").orderBy("price_date")
    before = F.lag("price_usd").over(series)
    if opening is not None:
        prices, before = prices.join(opening, "coin_id", "left"), F.coalesce(before, "opening")
    rows = prices.withColumns({"prev_price_usd": before, "changed": F.col("changed") | F.coalesce(F.lag("changed").over(series), F.lit(False))})
    return gold.price_measures(rows, keep=("price_ts_ms", "ingested_at", "load_id", "changed"))


def update_prices(tables: StoredTables, points: DataFrame) -> list[str]:
    """Bring the stored price fact up to date with trusted ``points``; the months written."""
    month, _ = PARTITIONS["fact_price_daily"]
    typed = silver.type_prices(points).filter("price_date is not null")
    incoming = stage(latest_per_key(typed, PRICE_KEYS, silver.PRICE_ORDER, PRICE_COLUMNS).withColumn(month, month_of("price_date")))
    landed = distinct_months(incoming, month)
    if not landed:
        return []
    stored = tables.fact("fact_price_daily", incoming.withColumn("prev_price_usd", F.col("price_usd")))
    recent = stored.filter(F.col(month) >= landed[0])
    prices = _merged(recent, incoming, PRICE_KEYS, silver.PRICE_ORDER, PRICE_COLUMNS)
    facts = stage(price_facts(prices, opening_prices(stored, incoming, dt.date.fromisoformat(f"{landed[0]}-01"))).withColumn(month, month_of("price_date")))
    return _write_changed(facts, tables.path("fact_price_daily"), month)


def update_snapshots(tables: StoredTables, snapshots: DataFrame) -> list[str]:
    """Merge trusted ``snapshots`` into the stored snapshot fact; the months written."""
    month, _ = PARTITIONS["fact_snapshot"]
    incoming = stage(silver.type_snapshots(snapshots).select(*SNAPSHOT_COLUMNS, month_of("snapshot_date").alias(month)))
    landed = distinct_months(incoming, month)
    touched = tables.fact("fact_snapshot", incoming).filter(F.col(month).isin(landed))
    merged = _merged(touched, incoming, SNAPSHOT_KEYS, silver.SNAPSHOT_ORDER, SNAPSHOT_COLUMNS)
    rows = stage(gold.with_snapshot_keys(merged).withColumn(month, month_of("snapshot_date")))
    return _write_changed(rows, tables.path("fact_snapshot"), month)


def _write_changed(rows: DataFrame, path: str, month: str) -> list[str]:
    changed = distinct_months(rows.filter("changed"), month)
    if changed:
        overwrite_partitions(rows.filter(F.col(month).isin(changed)).drop("changed"), path, [month])
    return changed


def start(raw: RawTables, root: str) -> StoredTables:
    """Write the stored raw tables and both facts from all rows fetched so far."""
    tables = StoredTables(raw.load_ledger.sparkSession, root)
    for name in FEEDS:
        write_table(getattr(raw, name).withColumn(BATCH, F.lit(FIRST_BATCH)), tables.path(name), [BATCH])
    loads = bronze.completed_loads(raw.load_ledger)
    typed = silver.type_prices(bronze.trusted_rows(raw.chart_points, loads)).filter("price_date is not null")
    prices = latest_per_key(typed, PRICE_KEYS, silver.PRICE_ORDER, PRICE_COLUMNS).withColumn("changed", F.lit(True))
    snapshots = latest_per_key(
        silver.type_snapshots(bronze.trusted_rows(raw.market_snapshots, loads)), SNAPSHOT_KEYS, silver.SNAPSHOT_ORDER, SNAPSHOT_COLUMNS
    )
    for name, rows in (("fact_price_daily", price_facts(prices).drop("changed")), ("fact_snapshot", gold.with_snapshot_keys(snapshots))):
        month, date = PARTITIONS[name]
        write_table(rows.withColumn(month, month_of(date)).repartition(month), tables.path(name), [month])
    replace_table(loads.select("load_id"), tables.path("applied_loads"))
    return tables


def landing_days(responses: DataFrame) -> list[dt.date]:
    """The UTC days on which responses landed, in order."""
    return sorted(r[0] for r in responses.select(utc_date(F.col("ingested_at"))).distinct().collect())


def land_day(tables: StoredTables, responses: DataFrame, ledger: DataFrame, day: dt.date) -> dict[str, list[str]]:
    """Land the responses of one UTC day and update the facts; the months written per fact.

    Rows count once the ledger lists their load as completed. Loads of earlier days that have completed since
    the last run are looked up in the raw tables, which happens only when there are any.
    """
    landed = responses.filter(utc_date(F.col("ingested_at")) == F.lit(day))
    loads = bronze.completed_loads(tables.trusted_ledger(ledger))
    applied = current_table(tables.spark, tables.path("applied_loads"), loads.select("load_id").schema)
    late = loads.join(applied, "load_id", "left_anti")
    any_late = not late.isEmpty()

    def due(name: str) -> DataFrame:
        rows = FEEDS[name](landed).withColumn(BATCH, F.lit(day.isoformat()))
        overwrite_partitions(rows, tables.path(name), [BATCH])
        stored = tables.raw(name)
        today = bronze.trusted_rows(stored.filter(F.col(BATCH) == day.isoformat()), loads)
        return today.unionByName(bronze.trusted_rows(stored, late)) if any_late else today

    points, snapshots, _ = (due(name) for name in FEEDS)
    written = {"fact_price_daily": update_prices(tables, points), "fact_snapshot": update_snapshots(tables, snapshots)}
    if any_late:
        replace_table(loads.select("load_id"), tables.path("applied_loads"))
    return written


def current(tables: StoredTables, raw: RawTables, params: RunParams) -> Warehouse:
    """The warehouse over the stored tables: raw rows, daily prices, snapshots and facts as they now stand."""
    prices = closed_days(tables.fact("fact_price_daily"), params.as_of)
    snapshots = tables.fact("fact_snapshot")
    stored = {
        "daily_prices": prices.select(*silver.DAILY_PRICE_COLUMNS),
        "fact_price_daily": prices.select(*gold.FACT_PRICE_COLUMNS),
        "clean_snapshots": snapshots.select(*silver.CLEAN_SNAPSHOT_COLUMNS),
        "fact_snapshot": snapshots.select(*gold.FACT_SNAPSHOT_COLUMNS),
    }
    feeds = {name: tables.raw(name).drop(BATCH) for name in FEEDS}
    return Warehouse(raw.replace(load_ledger=tables.trusted_ledger(raw.load_ledger), **feeds), params, overrides=stored)


def rebuild_marts(tables: StoredTables, raw: RawTables, params: RunParams, root: str) -> Warehouse:
    """Write dimensions, rates and marts below ``root`` from the stored facts."""
    return build_tables(current(tables, raw, params), root, names=REBUILT)
