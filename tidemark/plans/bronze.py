"""Bronze: only rows of completed loads are trusted downstream.

The ledger is written after a load's data, so a load without a status-0 ledger row may be
partial. Trusting is a left-semi join on load_id; the ledger side holds one row per load and is
broadcast by AQE when its runtime size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def completed_loads(ledger: DataFrame) -> DataFrame:
    """One row per ledger row with status 0; inserted_at becomes load_completed_at."""
    return ledger.filter(F.col("status") == 0).select(
        "load_id", "schema_name", "status", F.col("inserted_at").alias("load_completed_at")
    )


def trusted_rows(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """Raw rows whose load completed, all columns unchanged, repeats kept."""
    return raw.join(loads.select("load_id"), on="load_id", how="left_semi").select(*raw.columns)
