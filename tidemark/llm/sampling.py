"""Repeatable, bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, class_col: str, id_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, or all if it has fewer, picked by a hash of the id.

    Rows without a class are left out. Only one count per class is gathered.
    """
    labelled = rows.filter(F.col(class_col).isNotNull())
    shares = labelled.groupBy(class_col).agg((F.lit(float(per_class)) / F.count("*")).alias("_share"))
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return labelled.join(F.broadcast(shares), class_col).filter(place < F.col("_share")).select(*rows.columns)
