"""Near-duplicates by SimHash, found with covering locality-sensitive hashing.

Each document gets a 64-bit fingerprint: the majority vote of the hashes of its word shingles.
Fingerprints within a small Hamming distance are linked. To find all such pairs without comparing
everything, each bit position gets a non-zero vector of radius+1 bits, and each non-zero mask
vector defines a table that keeps the positions whose vector has an odd overlap with it. Any
``radius`` differing positions leave some mask with an even overlap for all of them, so every pair
within the radius agrees in at least one of the 2^(radius+1)-1 tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import read_table
from tidemark.sources.writers import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Runs longer than this are cut by further bits before fingerprints are compared.
WIDE_RUN = 2048


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text; 0 for one without words.

    Words are separated by ASCII white space and A-Z is lower-cased. A text with fewer words than
    a shingle is one shingle. A bit is set if it is set in more than half of the shingle hashes.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle_words, len(words)) - 1 :] - 1
    first = np.concatenate(([0], ends))[: len(last)]
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (bigint) of the text column to every row, replacing a column of that name."""

    @F.pandas_udf("bigint")
    def fingerprint(text: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in text], dtype="int64")

    return docs.withColumn("fingerprint", fingerprint(F.col(text_col)))


def covering_masks(radius: int) -> list[int]:
    """Masks such that any two 64-bit numbers within ``radius`` bits agree on all bits of one of them."""
    vectors = [1 + bit % (2 ** (radius + 1) - 1) for bit in range(64)]
    return [
        sum(1 << bit for bit, v in enumerate(vectors) if (v & mask).bit_count() % 2) for mask in range(1, 2 ** (radius + 1))
    ]


def _tree(prints: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints reachable from each other, one per newly reached fingerprint."""
    links, left = [], prints
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            here = queue.pop()
            near = np.bitwise_count(left ^ here) <= radius
            if near.any():
                reached = left[near]
                links.append((np.full(len(reached), here), reached))
                queue.extend(reached)
                left = left[~near]
    return links


def link_run(prints: np.ndarray, mask: int, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within a set of distinct fingerprints that agree on ``mask``.

    A long run is cut by radius+1 groups of the other bits, one of which every close pair shares.
    """
    if len(prints) <= WIDE_RUN:
        return _tree(prints, radius)
    free, links = [b for b in range(64) if not mask >> b & 1], []
    for k in range(radius + 1):
        part = prints & np.uint64(sum(1 << b for b in free[k :: radius + 1]))
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order])) + 1
        for group in np.split(prints[order], cuts):
            links += _tree(group, radius)
    return links


def close_links(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct values of the bigint column ``fingerprint`` within ``radius`` bits.

    Not every close pair gets a link of its own, but each is joined by a chain of links.
    """
    masks = covering_masks(radius)
    tables = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(np.uint64(m).astype(np.int64).item()).alias("m")) for i, m in enumerate(masks))))
    keyed = (
        prints.select("fingerprint", tables.alias("t"))
        .select(F.col("t.i").alias("table"), F.col("fingerprint").bitwiseAND(F.col("t.m")).alias("kept"), "fingerprint")
        .repartition("table", "kept")
        .sortWithinPartitions("table", "kept")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in chain(batches, [None]):
            columns = rest if batch is None else [np.concatenate((r, c.to_numpy())) for r, c in zip(rest, batch.columns, strict=True)]
            table, kept, fingerprint = columns
            if not len(table):
                continue
            cuts = np.flatnonzero((np.diff(table) != 0) | (np.diff(kept) != 0)) + 1
            bounds = np.concatenate(([0], cuts, [len(table)]))
            done = len(bounds) - 1 if batch is None else len(bounds) - 2
            links = []
            for k in np.flatnonzero(np.diff(bounds[: done + 1]) > 1):
                start, end = bounds[k], bounds[k + 1]
                links += link_run(fingerprint[start:end].view(np.uint64), masks[table[start]], radius)
            rest = [c[bounds[done] :] for c in columns]
            if links:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*links, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return keyed.mapInArrow(compare, "a bigint, b bigint")


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the lowest id reachable over links.

    Texts without words (NULL, empty, blank) share fingerprint 0 and are linked like any other.
    Equal fingerprints are gathered first, so copies cost no comparisons. Rows that repeat an id
    stay. An empty table gives no rows.
    """
    marked = stage(add_fingerprints(docs.select(F.col(id_col), F.col(text_col)), text_col, shingle_words).select(id_col, "fingerprint"))
    prints = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    stars = connected_components(close_links(prints, max_distance))
    rooted = prints.join(stars.toDF("fingerprint", "root"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        id_col, "fingerprint", "component_id"
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every stored document."""
    groups = group_near_duplicates(read_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
