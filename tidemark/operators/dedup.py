"""Latest-record-per-key selection.

``latest_per_key`` keeps, per key, the row that is greatest on an ordered list of columns. It is
expressed as ``max(struct(order..., payload...))`` in a group-by, which Spark aggregates partially
before the shuffle: a hot key collapses to one row per input partition instead of sending every
duplicate to one task, as a ``row_number`` window would.

Struct comparison is field by field with NULL lowest, so "greatest, NULL lowest" orderings come
for free, and the payload fields act as final deterministic tie-breakers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (lexicographic, NULL lowest).

    ``columns`` lists the output columns in order (default: the input columns). Rows whose
    ordering values tie completely are broken by the remaining columns, so the result is
    deterministic whatever the input partitioning.
    """
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in keys and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in list(order) + payload])).alias("_w")
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in columns])


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the least ``order`` values (NULL lowest)."""
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in keys and c not in order]
    winner = F.min(F.struct(*[F.col(c) for c in list(order) + payload])).alias("_w")
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in columns])
