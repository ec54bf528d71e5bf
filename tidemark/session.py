"""Session settings and the shared work folder for written tables.

Written tables (facts, staged rewrites, stream state) live below the folder the cluster names in
``spark.checkpoint.dir``. A local session without that setting gets a fresh folder of its own;
a cluster session without it is refused, because a machine-local folder is not shared.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Target size of one shuffle partition and one file split; AQE coalesces smaller partitions.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings that size shuffles and scans for a cluster reading ``input_bytes`` of Parquet.

    The initial shuffle partition count keeps every partition near 256 MB at the input's size
    (and at least two waves of tasks), so the largest stage does not spill; AQE then coalesces
    small partitions and splits skewed ones at runtime. File splits are 256 MB as well.
    """
    partitions = max(2 * total_cores, math.ceil(input_bytes / PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(PARTITION_BYTES),
    }


def build_session(master: str | None = None, app_name: str = "tidemark", **conf: str) -> SparkSession:
    """A session with UTC time, AQE and skew-join handling switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.setdefault("spark.ui.showConsoleProgress", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir, set on local sessions when missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"
