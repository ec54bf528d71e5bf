"""Packing of tokenized documents into fixed windows by non-negative least squares.

Documents are cut into pieces no longer than a window. Only the histogram of piece lengths is
needed to plan: shallow combinations of lengths that fill a window exactly are enumerated, their
repeat counts are solved as a non-negative least-squares fit to the histogram and rounded down,
and the lengths left over are packed greedily, longest first, into the tightest space. The plan's
size depends on the window, not on the data. Each piece then finds its place from its rank among
the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table
from tidemark.sources.writers import stage

WINDOW_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Three-part combinations use every length, with the shortest part on this grid.
GRID = 32
SOLVER_STEPS = 1500
SALTS = 64
CACHED_CHUNKS = 1_000_000


class ChunkTokenizer:
    """Token ids of texts as little-endian 32-bit numbers, remembering the ids of blank-separated chunks.

    The tokenizer must be a lower-casing byte-level BPE that splits at white space and between
    letters and other characters; a chunk's ids then don't depend on its neighbours.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._model = Tokenizer.from_file(path)
        self._tokens_of = self._model.model.tokenize
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._latin = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(128, 256)}
        self._known: dict[str, bytes] = {"": b""}

    def _word(self, word: str) -> bytes:
        """Ids of one lower-case word of Latin-1 letters, which normalisation leaves as it is."""
        known = self._known.get(word)
        if known is None:
            tokens = self._tokens_of(word if word.isascii() else word.translate(self._latin))
            known = self._known[word] = pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return known

    def _learn(self, chunks: list[str]) -> None:
        known, others = self._known, []
        for chunk in chunks:
            word = chunk[:-1] if chunk[-1] in ".," else chunk
            if word.isalpha() and max(word) <= "\xff":
                known[chunk] = self._word(word.lower()) + (known[chunk[-1]] if word is not chunk else b"")
            else:
                others.append(chunk)
        for chunk, found in zip(others, self._model.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[chunk] = np.array(found.ids, dtype="<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        chunks = text.replace("\n", " ").split(" ") if text else []
        known = self._known
        try:
            return b"".join([known[c] for c in chunks])
        except KeyError:
            if len(known) > CACHED_CHUNKS:
                known.clear()
                known[""] = b""
            for mark in ".,":
                known[mark] = np.array(self._model.encode(mark, add_special_tokens=False).ids, dtype="<u4").tobytes()
            self._learn([c for c in set(chunks) if c not in known])
            return b"".join([known[c] for c in chunks])


def cut_documents(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    window: int = WINDOW_TOKENS,
    end_id: int = END_ID,
    keep_ids: bool = False,
) -> DataFrame:
    """One row per piece of each document: ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``.

    A document is its token ids and ``end_id``; NULL and empty texts are only the end. Whole
    windows are cut off first, so a document has at most one shorter piece. ``keep_ids`` adds the
    ids as an array. Other columns stay, except the text and those of the same names.
    """
    path = os.fspath(tokenizer_path)
    kept = ", ids: array<int>" if keep_ids else ""

    @F.pandas_udf(f"array<struct<start: long, length: long, ids_crc32: long, doc_tokens: long{kept}>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer, end = ChunkTokenizer(path), np.array([end_id], dtype="<u4").tobytes()
        for texts in batches:
            rows = []
            for text in texts:
                ids = tokenizer.encode(text) + end
                total, pieces = len(ids) // 4, []
                for start in range(0, total, window):
                    part = ids[4 * start : 4 * (start + window)]
                    piece = {"start": start, "length": len(part) // 4, "ids_crc32": zlib.crc32(part), "doc_tokens": total}
                    pieces.append(piece | {"ids": np.frombuffer(part, "<i4")} if keep_ids else piece)
                rows.append(pieces)
            yield pd.Series(rows)

    names = {"start", "length", "ids_crc32", "doc_tokens", "ids", text_col, "_piece"}
    others = [c for c in docs.columns if c not in names]
    return docs.select(*others, F.explode(cut(F.col(text_col))).alias("_piece")).select(*others, "_piece.*")


def combinations(window: int) -> list[tuple[int, ...]]:
    """Up to three lengths that fill a window exactly."""
    pairs = [(window - a, a) for a in range(1, window // 2 + 1)]
    triples = [
        (window - a - b, b, a) for a in range(GRID, window // 3 + 1, GRID) for b in range(a, (window - a) // 2 + 1)
    ]
    return [*pairs, *triples]


def solve_repeats(histogram: np.ndarray, sets: list[tuple[int, ...]], steps: int = SOLVER_STEPS) -> np.ndarray:
    """Non-negative repeats of each combination that fit the histogram best, by accelerated projected descent."""
    row = np.concatenate([np.array(s) for s in sets])
    col = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    size, n = len(histogram), len(sets)
    step = 1 / (np.bincount(row, np.bincount(col)[col], size).max() + 1e-9)
    now = ahead = np.zeros(n)
    pace = 1.0
    for _ in range(steps):
        off = np.bincount(row, ahead[col], size) - histogram
        new = np.maximum(0, ahead - step * np.bincount(col, off[row], n))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / faster * (new - now)
        now, pace = new, faster
    return now


def plan_windows(histogram: np.ndarray, window: int = WINDOW_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Sets of lengths and how often each is used, covering ``histogram[length]`` pieces exactly."""
    left = histogram.astype(np.int64).copy()
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    sets = combinations(window)
    repeats = np.floor(solve_repeats(left.astype(np.float64), sets)).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] <= 0:
            break
        need = defaultdict(int)
        for length in sets[k]:
            need[length] += 1
        times = min(int(repeats[k]), *(int(left[length]) // n for length, n in need.items()))
        if times > 0:
            plan.append((sets[k], times))
            for length, n in need.items():
                left[length] -= n * times

    # The rest: sets under construction by free space, each with the number of windows that look alike.
    spaces: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            space = next((s for s in range(length, window) if spaces.get(s)), window)
            held, times = spaces[space].pop() if space < window else ((), -(-count // (window // length)))
            fits = space // length
            used = min(times, count // fits) if count >= fits else 0
            if used:
                each = fits
            else:
                used, each = 1, count
            if used < times and space < window:
                spaces[space].append((held, times - used))
            spaces[space - each * length].append((held + (length,) * each, used))
            count -= used * each
    plan += [entry for sets_left in spaces.values() for entry in sets_left]
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """Where pieces go: for each length and range of ranks, the first window and the offset in it."""
    ranks: dict[int, int] = defaultdict(int)
    rows, first_window = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], first_window, offset))
            ranks[length] += times
            offset += length
        first_window += times
    length, rank, first, offset = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T
    return (length << 44) + rank, rank, first, offset


def pack_pieces(pieces: DataFrame, order: list[str], window: int = WINDOW_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; ``length`` must be 1 to ``window``.

    ``order`` names columns that tell pieces apart, so that a repeated task deals them alike.
    Pieces are written once to the shared checkpoint folder and never gathered; only counts per
    length are.
    """
    salt = F.pmod(F.xxhash64(*order), F.lit(SALTS))
    stored = stage(pieces.withColumn("_salt", salt))
    counts = stored.groupBy("length", "_salt").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("length").agg(F.sum("n")).collect()
    histogram = np.zeros(window + 1, dtype=np.int64)
    for length, n in sizes:
        histogram[length] = n
    shared = pieces.sparkSession.sparkContext.broadcast(_slots(plan_windows(histogram, window)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, ranks, first, offset = shared.value
        at = np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": first[at] + rank.to_numpy() - ranks[at], "offset": offset[at]})

    starts = counts.select("length", "_salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*order)) - 1
    ranked = stored.withColumn("_within", within).join(F.broadcast(starts), ["length", "_salt"])
    return (
        ranked.withColumn("_place", place(F.col("length"), F.col("_before") + F.col("_within")))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents, cut them and pack the pieces; one row per piece."""
    pieces = cut_documents(docs.select(id_col, text_col), tokenizer_path, text_col)
    return pack_pieces(pieces, [id_col, "start", "ids_crc32"])


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training windows of all stored documents."""
    packed = pack_documents(read_table(spark, base_dir, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
