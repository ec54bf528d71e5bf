"""Table writers: append a load, merge by key, replace a table, rewrite touched partitions.

Parquet has no transactional MERGE, so merges are expressed as DataFrame plans. A table that is
replaced whole is written as a new version next to the old one, which readers keep until the new
one is complete. Large tables are partitioned and merged by dynamic partition overwrite from a
staged copy, touching only the partitions that changed. A job retried after a lost executor
recomputes the same plan, and Spark's commit protocol keeps the target whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.dedup import latest_per_key
from tidemark.session import new_work_dir
from tidemark.sources.fs import committed, list_dirs

VERSION = "version-"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Full refresh: write every row of ``df`` as the next version of the table at ``path``.

    ``df`` may read the current version. A write that stops half-way leaves that version in place.
    """
    versions = [int(name.removeprefix(VERSION)) for name in list_dirs(df.sparkSession, path) if name.startswith(VERSION)]
    write_table(df, f"{path}/{VERSION}{max(versions, default=0) + 1:08d}", mode="errorifexists")
    return current_table(df.sparkSession, path, df.schema)


def current_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest complete version of a table written by ``replace_table``; empty if there is none."""
    versions = sorted(name for name in list_dirs(spark, path) if name.startswith(VERSION) and committed(spark, f"{path}/{name}"))
    return spark.read.schema(schema).parquet(f"{path}/{versions[-1]}") if versions else spark.createDataFrame([], schema)


def stage(df: DataFrame, purpose: str = "staged") -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint root and read it back (cuts lineage)."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def touched_partitions(stored: DataFrame, batch: DataFrame, partition: str) -> DataFrame:
    """Stored rows of the partitions that ``batch`` falls into; no other partition is read.

    The few partition values are looked up first, so that they reach the scan as a partition filter.
    """
    return stored.filter(F.col(partition).isin([row[0] for row in batch.select(partition).distinct().collect()]))


def delete_insert(stored: DataFrame, batch: DataFrame, keys: Sequence[str], partition: str) -> DataFrame:
    """The rows of the partitions ``batch`` touches once stored rows with a key in ``batch`` are
    replaced by the batch's rows.

    Written with ``overwrite_partitions`` (after staging, when ``stored`` is read from the same
    path), every other partition stays as it is, and applying the same batch again is a no-op.
    """
    kept = (
        touched_partitions(stored, batch, partition)
        .join(batch.select(*keys), list(keys), "left_anti")
        .select(*batch.columns)
    )
    return kept.unionByName(batch)


def append_load(batch: DataFrame, path: str) -> None:
    """Append rows (already tagged with their load id) to a table."""
    batch.write.mode("append").parquet(path)


def merge_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert: one row per key. A row of ``batch`` replaces the stored one; within ``batch``, and
    among stored rows, the greatest by ``order`` wins (NULL lowest).

    Merging the same batch again changes nothing.
    """
    columns = target.columns
    rows = target.withColumn("_incoming", F.lit(False)).unionByName(
        batch.select(*columns).withColumn("_incoming", F.lit(True))
    )
    return latest_per_key(rows, keys, ["_incoming", *order], columns)


def merge_partitions(path: str, batch: DataFrame, keys: Sequence[str], order: Sequence[str], partition: str) -> None:
    """``merge_by_key`` into the partitioned table at ``path``, reading and rewriting only the
    partitions that ``batch`` touches. ``keys`` must decide the partition."""
    stored = batch.sparkSession.read.schema(batch.schema).parquet(path)
    overwrite_partitions(stage(merge_by_key(touched_partitions(stored, batch, partition), batch, keys, order), "merged"), path, [partition])


def record_loads(spark: SparkSession, ledger_path: str, loads: DataFrame) -> None:
    """Append ledger rows (load_id, schema_name, status, inserted_at); called after the data."""
    loads.select(
        F.col("load_id").cast("string"),
        F.col("schema_name").cast("string"),
        F.col("status").cast("bigint"),
        F.col("inserted_at").cast("timestamp"),
    ).write.mode("append").parquet(ledger_path)
