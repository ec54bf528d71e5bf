"""The warehouse as lazily composed DataFrames: one property per model.

Nothing runs until an action. Each property builds its plan once per Warehouse object, so
reports and checks share the same upstream plans, and Catalyst prunes what a report does not
read. ``Warehouse.materialized`` returns a copy whose heavy shared tables are read from written
Parquet instead, cutting lineage for the daily build.
"""

from __future__ import annotations

import dataclasses
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import bronze, gold, marts, silver
from tidemark.plans.params import DEFAULT, RunParams
from tidemark.sources.holdings import type_holdings
from tidemark.sources.raw import RawTables
from tidemark.sources.writers import stage

# Layers of the built tables, in build order.
LAYERS = {
    "bronze": ["completed_loads", "trusted_snapshots", "trusted_price_history", "trusted_fx_rates"],
    "silver": ["daily_prices", "clean_snapshots", "clean_fx_rates", "filled_fx_rates"],
    "gold": [
        "dim_coin",
        "dim_currency",
        "dim_date",
        "fact_price_daily",
        "fact_snapshot",
        "fact_fx_daily",
        "coin_performance",
        "market_overview",
        "position_values",
        "portfolio_summary",
    ],
}
BUILT_TABLES = [name for names in LAYERS.values() for name in names]


# Shared intermediates written once per warehouse when staging is on: every raw table is then
# scanned once, and the global maxima that later plans read as scalar subqueries scan these
# small tables instead of re-deriving them from the raw feeds.
STAGED = ("daily_prices", "clean_snapshots", "clean_fx_rates", "fact_fx_daily")


class Warehouse:
    """All models over one set of raw tables and run parameters.

    With ``stage_root`` set, the ``STAGED`` models are written below it on first use and read
    back, cutting lineage at the silver layer.
    """

    def __init__(
        self,
        raw: RawTables,
        params: RunParams = DEFAULT,
        overrides: dict[str, DataFrame] | None = None,
        stage_root: str | None = None,
    ):
        self.raw = raw
        self.params = params
        self.stage_root = stage_root
        self.overrides = overrides or {}
        for name, df in self.overrides.items():
            self.__dict__[name] = df

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        if self.stage_root is None:
            return df
        path = f"{self.stage_root}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    @classmethod
    def from_dir(
        cls, spark: SparkSession, base_dir: str, params: RunParams = DEFAULT, stage_root: str | None = None, **changes
    ) -> "Warehouse":
        if changes:
            params = dataclasses.replace(params, **changes)
        return cls(RawTables.read(spark, base_dir), params, stage_root=stage_root)

    def with_params(self, **changes) -> "Warehouse":
        return Warehouse(self.raw, dataclasses.replace(self.params, **changes))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    # bronze
    @cached_property
    def completed_loads(self) -> DataFrame:
        return bronze.completed_loads(self.raw.load_ledger)

    @cached_property
    def trusted_snapshots(self) -> DataFrame:
        return bronze.trusted_rows(self.raw.market_snapshots, self.completed_loads)

    @cached_property
    def trusted_price_history(self) -> DataFrame:
        return bronze.trusted_rows(self.raw.chart_points, self.completed_loads)

    @cached_property
    def trusted_fx_rates(self) -> DataFrame:
        return bronze.trusted_rows(self.raw.fx_quotes, self.completed_loads)

    # silver
    @cached_property
    def daily_prices(self) -> DataFrame:
        return self._staged("daily_prices", silver.daily_prices(self.trusted_price_history, self.params.as_of))

    @cached_property
    def clean_snapshots(self) -> DataFrame:
        return self._staged("clean_snapshots", silver.clean_snapshots(self.trusted_snapshots))

    @cached_property
    def clean_fx_rates(self) -> DataFrame:
        return self._staged("clean_fx_rates", silver.clean_fx_rates(self.trusted_fx_rates))

    @cached_property
    def filled_fx_rates(self) -> DataFrame:
        return silver.filled_fx_rates(self.clean_fx_rates, self.daily_prices)

    @cached_property
    def currency_spine(self) -> DataFrame:
        return silver.currency_spine(self.clean_fx_rates, self.daily_prices)

    # gold
    @cached_property
    def holdings(self) -> DataFrame:
        return type_holdings(self.raw.holdings)

    @property
    def load_holdings(self) -> DataFrame:
        return self.holdings

    @cached_property
    def dim_coin(self) -> DataFrame:
        return gold.dim_coin(self.clean_snapshots, self.daily_prices)

    @cached_property
    def dim_currency(self) -> DataFrame:
        return gold.dim_currency(self.clean_fx_rates, self.params.base_currency)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.daily_prices)

    @cached_property
    def fact_price_daily(self) -> DataFrame:
        return gold.fact_price_daily(self.daily_prices)

    @cached_property
    def fact_snapshot(self) -> DataFrame:
        return gold.fact_snapshot(self.clean_snapshots)

    @cached_property
    def fact_fx_daily(self) -> DataFrame:
        return self._staged("fact_fx_daily", gold.fact_fx_daily(self.filled_fx_rates))

    @cached_property
    def coin_performance(self) -> DataFrame:
        return marts.coin_performance(
            self.fact_price_daily, self.fact_fx_daily, self.dim_coin, self.dim_currency, self.clean_snapshots
        )

    @cached_property
    def market_overview(self) -> DataFrame:
        return marts.market_overview(self.fact_price_daily, self.fact_fx_daily, self.dim_currency)

    @cached_property
    def valued_prices(self) -> DataFrame:
        """Prices of the days on which lots are valued: all, unless ``on_last_days`` chose fewer."""
        return self.fact_price_daily

    def on_last_days(self, n: int) -> "Warehouse":
        """The same tables, with lots valued on the last ``n`` valued days only.

        The days are looked up first, so that the filter on them reaches the scan of the prices.
        """
        days = marts.last_valued_days(self.holdings, self.fact_price_daily, self.fact_fx_daily, n).collect()
        recent = self.fact_price_daily.filter(F.col("price_date").isin([r.price_date for r in days]))
        kept = {name: self.table(name) for name in ("holdings", "fact_price_daily", "fact_fx_daily", "dim_coin", "dim_currency")}
        few = {"valued_prices": recent, "day_rates": self._day_rates()}
        return Warehouse(self.raw, self.params, overrides=kept | few)

    def _day_rates(self) -> DataFrame:
        return marts.day_rates(self.fact_fx_daily, self.dim_currency)

    @cached_property
    def day_rates(self) -> DataFrame:
        """Rates per day and currency, written first: knowing their size, Spark broadcasts them if
        they are small and never shuffles lots x days for them."""
        return stage(self._day_rates(), "day-rates")

    @cached_property
    def lot_days(self) -> DataFrame:
        return marts.lot_days(self.holdings, self.valued_prices)

    @cached_property
    def labelled_lot_days(self) -> DataFrame:
        return marts.lot_days(marts.label_lots(self.holdings, self.dim_coin), self.valued_prices)

    @cached_property
    def position_values(self) -> DataFrame:
        return marts.position_values(self.labelled_lot_days, self.day_rates)

    @cached_property
    def portfolio_summary(self) -> DataFrame:
        return marts.portfolio_summary(self.lot_days, self.fact_fx_daily, self.dim_currency)
