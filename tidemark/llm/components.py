"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.writers import stage


def _hang_on_lowest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link every node's neighbours to the lowest node among them and itself.

    With ``both_ways`` only the higher neighbours are moved; else only lower neighbours count
    and the node itself is moved with them. Taken in turns, these two steps turn every component
    into a star around its lowest node.
    """
    seen = edges.union(edges.select("low", "high").toDF("high", "low")) if both_ways else edges
    lowest = seen.groupBy("high").agg(F.min("low").alias("root")).withColumn("root", F.least("root", "high"))
    moved = seen.join(lowest, "high")
    if both_ways:
        moved = moved.filter("low > high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    else:
        moved = moved.filter("low != root").select(F.col("low").alias("high"), F.col("root").alias("low")).union(
            lowest.select("high", F.col("root").alias("low"))
        )
    return moved.filter("high != low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Lowest reachable node (``low``) of every node (``high``) that isn't the lowest of its component.

    ``edges`` has two columns of one orderable type; direction, repeats and loops don't matter.
    Each round is written to the shared checkpoint folder, so a lost executor costs one round at most;
    the number of rounds grows with the logarithm of the longest path, not with the data.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = stage(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high != low").distinct())
    mark = None
    while True:
        now = stage(_hang_on_lowest(_hang_on_lowest(now, both_ways=True), both_ways=False))
        latest = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if latest == mark:
            return now
        mark = latest
