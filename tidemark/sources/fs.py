"""Small file-system queries through the Hadoop FileSystem of the session (any scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def has_partitions(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` has at least one partition folder."""
    return any("=" in name for name in list_dirs(spark, path))
