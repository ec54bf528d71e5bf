"""Whitening of embeddings: coordinates along the main components, each with variance 1.

Entries become whole numbers first, so that sums over all vectors are exact in any order and equal vectors
stay equal. The components are those of the distinct vectors:

1. Distinct vectors are written once, packed into as few bytes as their entries need.
2. Every block of centred vectors is reduced to a triangular matrix R with the same covariance; groups of
   such matrices are stacked and reduced again until one is left.
3. Its singular values and vectors (``singular_values``) are the components.
4. All vectors are projected on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.singular_values import right_singular_vectors
from tidemark.llm.tables import read_table
from tidemark.sources.writers import stage

STEPS = 64
COMPONENTS = 16
# Triangular matrices stacked in one task.
STACK = 32
# Entries above this can't be told from their neighbours after scaling; they count as not finite.
GREATEST = 2.0**40
WIDTHS = (np.int8, np.int16, np.int32, np.int64)


@dataclass(frozen=True)
class Whitening:
    """Components of ``n`` distinct vectors: whole-number sums per dimension, directions (a column each), variances."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """``n`` times the vectors less ``sums``: exact, as whole numbers."""
        exact = np.int64 if self.n * max(int(np.abs(steps).max(initial=0)), 1) < 1 << 61 else object
        return self.n * steps.astype(exact) - np.array(self.sums, dtype=exact)

    def project(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps).astype(float) / self.n @ self.directions / np.sqrt(self.variances)


def _steps(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of equal length in a list column and their whole-number entries, a row each."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    places = np.flatnonzero(lengths == size)
    values = vectors.take(pa.array(places)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(places), size)
    usable = (np.abs(values) < GREATEST).all(axis=1)
    return places[usable], np.floor(values[usable] * STEPS).astype(np.int64)


def pack(steps: np.ndarray) -> list[bytes]:
    """Each row as the bytes of the narrowest type that holds its entries: equal rows give equal bytes."""
    peaks = np.maximum(steps.max(axis=1, initial=0), -steps.min(axis=1, initial=0) - 1)
    width = np.searchsorted([1 << 7, 1 << 15, 1 << 31], peaks, side="right")
    narrow = [steps.astype(t) for t in WIDTHS[: width.max(initial=0) + 1]]
    return [narrow[w][i].tobytes() for i, w in enumerate(width.tolist())]


def unpack(packed: pa.Array, size: int) -> np.ndarray:
    rows = [np.frombuffer(b, WIDTHS[(len(b) // size).bit_length() - 1]) for b in packed.to_pylist()]
    return np.array(rows, dtype=np.int64).reshape(len(rows), size)


def distinct_vectors(vectors: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Every vector of whole numbers once, as ``packed``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(pack(_steps(batch.column(0), size)[1]), pa.binary())], ["packed"])

    return vectors.select(vector_col).mapInArrow(encode, "packed binary").distinct()


def _sums(packed: DataFrame, size: int) -> tuple[int, list[int]]:
    """Number of vectors and exact sum per dimension; one row per task and dimension is added up."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = unpack(batch.column(0), size).sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(size), pa.int32()), pa.array(total), pa.array([batch.num_rows] * size, pa.int64())], ["i", "total", "n"]
            )

    rows = packed.mapInArrow(add, "i int, total bigint, n bigint").groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).orderBy("i").collect()
    return (rows[0][2], [int(r[1]) for r in rows]) if rows else (0, [0] * size)


def _triangle(packed: DataFrame, fit: Whitening, size: int) -> np.ndarray:
    """R with R'R equal to the sum of outer products of all centred vectors, by blockwise QR."""

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for block in blocks:
            r = np.linalg.qr(np.vstack((r, block)), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(fit.centred(unpack(b.column(0), size)).astype(float) / fit.n for b in batches)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(np.frombuffer(r).reshape(-1, size) for b in batches for r in b.column(0).to_pylist())

    parts = stage(packed.mapInArrow(first, "r binary"))
    while (count := parts.count()) > STACK:
        parts = stage(parts.repartition(-(-count // STACK)).mapInArrow(again, "r binary"))
    stacked = [np.frombuffer(row.r).reshape(-1, size) for row in parts.collect()]
    r = np.linalg.qr(np.vstack([np.zeros((size, size)), *stacked]), mode="r")
    return r


def fit_whitening(packed: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Components of distinct vectors (``distinct_vectors``), by falling variance.

    Directions without variance are left out. Only matrices of ``size`` rows reach the driver.
    """
    n, sums = _sums(packed, size)
    centre = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    r = _triangle(packed, centre, size)
    squares, directions = right_singular_vectors(r, components)
    return Whitening(n, sums, directions, squares / max(n, 1), float((r * r).sum() / max(n, 1)))


def identity_error(packed: DataFrame, fit: Whitening, size: int) -> float:
    """Largest difference between the covariance of the whitened distinct vectors and the identity."""
    k = len(fit.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            z = fit.project(unpack(batch.column(0), size))
            total += np.vstack((z.T @ z, z.sum(axis=0)))
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["i", "total"])

    rows = packed.mapInArrow(products, "i int, total double").groupBy("i").agg(F.sum("total")).orderBy("i").collect()
    total = np.array([r[1] for r in rows]).reshape(k + 1, k) / max(fit.n, 1)
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max(initial=0.0))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening, float]:
    """Whitened coordinates of every usable vector, the fitted components and their ``identity_error``.

    Rows have the id, ``whitened`` (array<double>) and ``deviation``, the exact squared distance to the mean
    times n squared. NULL vectors and those with NULL, infinite or NaN entries are dropped, and so are vectors
    of another length than most have. Ids may be NULL or repeat. Other columns aren't read. An empty
    table, or one whose vectors are all equal, gives arrays without entries.
    """
    lengths = vectors.filter(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("size")).count()
    common = lengths.orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    packed = stage(distinct_vectors(vectors, vector_col, size))
    fit = fit_whitening(packed, size, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, steps = _steps(batch.column(1), size)
            centred = fit.centred(steps)
            if centred.dtype != object and size * float(np.abs(centred).max(initial=0)) ** 2 >= 2.0**62:
                centred = centred.astype(object)
            deviation = [Decimal(int(d)) for d in (centred * centred).sum(axis=1)]
            z = fit.project(steps)
            offsets = pa.array(np.arange(len(z) + 1) * z.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), pa.ListArray.from_arrays(offsets, pa.array(z.ravel())), pa.array(deviation, pa.decimal128(38, 0))],
                [id_col, "whitened", "deviation"],
            )

    id_type = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(id_col, vector_col).mapInArrow(project, f"`{id_col}` {id_type}, whitened array<double>, deviation decimal(38,0)")
    return rows, fit, identity_error(packed, fit, size)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per stored embedding and component, with the quality of the whitening."""
    rows, fit, error = whiten(read_table(spark, base_dir, "embeddings"))
    explained = F.array(*(F.lit(float(v / fit.total_variance)) for v in fit.variances)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("bigint").alias("n"),
        F.col("deviation").cast("bigint").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
