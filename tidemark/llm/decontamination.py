"""Removal of documents that repeat benchmark text, found with suffix arrays of the documents.

Documents are cut into shards (one Arrow batch each). For a shard, a suffix array is built over
word positions: positions sorted by the words that follow them. Every suffix of every benchmark
item is then looked up by binary search, which gives all places where its next words occur
verbatim; hits on one diagonal are joined into the longest match of an item in a document.
Positions whose following words cannot start a match (a word the benchmark lacks comes too soon,
or no item has such a pair of words) are left out of the array, so it stays far smaller than the
shard without losing a match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table

WINDOW_WORDS = 10
# Benchmark text is searched in blocks of about this many characters; each block is broadcast.
BLOCK_CHARS = 32_000_000

_RESULT = (
    "n_words long, spans array<long>, "
    "matches array<struct<item_id: string, first_word: long, n_words: long>>"
)


def _word_table() -> bytes:
    """Byte map that lower-cases A-Z, keeps digits, letters and non-ASCII bytes, and blanks the rest."""
    kept = bytearray(b" " * 256)
    for b in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
        kept[b] = b
    for b in range(0x41, 0x5B):
        kept[b] = b + 32
    return bytes(kept)


_WORDS = _word_table()


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of all non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(_WORDS).split() if text else []


class BenchmarkSuffixes:
    """All benchmark suffixes of one block, cut to the window and deduplicated."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.item_ids: list[str] = []
        places: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
        for item_id, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)]
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                places[tuple(words[start : start + size])].append((len(self.item_ids), start))
            self.item_ids.append(item_id)
        windows = list(places)
        self.sizes = np.array([len(w) for w in windows], dtype=np.int64)
        self.shortest = int(self.sizes.min()) if windows else 0
        low = np.zeros((len(windows), window), dtype=">u4")
        high = np.full((len(windows), window), 0xFFFFFFFF, dtype=">u4")
        for row, words in enumerate(windows):
            low[row, : len(words)] = high[row, : len(words)] = words
        self.low, self.high = _as_text(low), _as_text(high)
        self.single = np.zeros(len(self.ids) + 1, dtype=bool)
        self.single[[w[0] for w in windows if len(w) == 1]] = True
        self.pairs = np.unique(np.array([w[0] << 32 | w[1] for w in windows if len(w) > 1], dtype=np.int64))
        self.place_from = np.cumsum([0, *(len(places[w]) for w in windows)])
        flat = [p for w in windows for p in places[w]]
        self.place_item = np.array([i for i, _ in flat], dtype=np.int64)
        self.place_start = np.array([s for _, s in flat], dtype=np.int64)


def _as_text(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as fixed-length byte strings, which sort in the same order."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1] * 4}").ravel() if len(rows) else np.array([], "S4")


def _suffix_array(ids: np.ndarray, test: BenchmarkSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Word positions in suffix order and the window of words at each; ``ids`` ends with a 0."""
    end = np.where(ids == 0, np.arange(len(ids)), len(ids))
    run = np.minimum.accumulate(end[::-1])[::-1] - np.arange(len(ids))
    at = np.flatnonzero(run >= max(1, test.shortest))
    pair = ids[at].astype(np.int64) << 32 | ids[np.minimum(at + 1, len(ids) - 1)]
    near = np.minimum(np.searchsorted(test.pairs, pair), max(0, len(test.pairs) - 1))
    starts = test.single[ids[at]] | (test.pairs[near] == pair if len(test.pairs) else False)
    at = at[starts]
    following = np.zeros((len(at), test.window), dtype=">u4")
    for k in range(test.window):
        inside = run[at] > k
        following[inside, k] = ids[at[inside] + k]
    text = _as_text(following)
    order = np.argsort(text, kind="stable")
    return at[order], text[order]


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[i], first[i]+1, ... (count[i] numbers) for every i, one after another."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count - first, count)


def search_shard(texts: list[str | None], test: BenchmarkSuffixes) -> list[tuple[int, list[int], list[tuple]]]:
    """Per text: number of words, merged hit ranges [from, to, from, to, ...], longest match per item."""
    found = [words_of(t) for t in texts]
    sizes = np.array([len(w) for w in found], dtype=np.int64)
    starts = np.cumsum(np.append(0, sizes + 1))
    get, ids = test.ids.get, np.zeros(starts[-1] + 1, dtype=np.uint32)
    for start, words in zip(starts, found, strict=False):
        ids[start : start + len(words)] = [get(w, 0) for w in words]
    out = [(int(n), [], []) for n in sizes]
    if not len(test.sizes):
        return out
    at, text = _suffix_array(ids, test)
    low, high = np.searchsorted(text, test.low, "left"), np.searchsorted(text, test.high, "right")
    hit = np.flatnonzero(high > low)
    if not len(hit):
        return out
    count = (high - low)[hit]
    place, window = at[_spread(low[hit], count)], np.repeat(hit, count)

    edge = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(edge, place, 1)
    np.add.at(edge, place + test.sizes[window], -1)
    covered = np.diff(np.concatenate(([0], np.cumsum(edge) > 0, [0])).astype(np.int8))
    begins, ends = np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)
    for b, e, doc in zip(begins, ends, np.searchsorted(starts, begins, "right") - 1, strict=True):
        out[doc][1].extend((int(b - starts[doc]), int(e - starts[doc])))

    copies = (test.place_from[1:] - test.place_from[:-1])[window]
    which = _spread(test.place_from[window], copies)
    place, size = np.repeat(place, copies), np.repeat(test.sizes[window], copies)
    item, diagonal = test.place_item[which], place - test.place_start[which]
    order = np.lexsort((place, diagonal, item))
    item, diagonal, place, size = item[order], diagonal[order], place[order], size[order]
    new = np.ones(len(item), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (diagonal[1:] != diagonal[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(item))) - 1 + size[first]
    doc = np.searchsorted(starts, place[first], "right") - 1
    best = np.lexsort((place[first], -length, item[first], doc))
    last = (-1, -1)
    for k in best:
        key = (int(doc[k]), int(item[first[k]]))
        if key != last:
            out[key[0]][2].append((test.item_ids[key[1]], int(place[first[k]] - starts[key[0]]), int(length[k])))
            last = key
    return out


def _merge_spans(a: list[int], b: list[int]) -> list[int]:
    out: list[int] = []
    for start, end in sorted([*zip(a[::2], a[1::2], strict=True), *zip(b[::2], b[1::2], strict=True)]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _searcher(block):
    """A column function that adds one block's matches to those found so far."""

    @F.pandas_udf(_RESULT)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        test = BenchmarkSuffixes(*block.value)
        for text, before in batches:
            rows = []
            for (n, spans, matches), old_spans, old in zip(
                search_shard(list(text), test), before["spans"], before["matches"], strict=True
            ):
                longest: dict[str, tuple] = {}
                for m in [*((m["item_id"], m["first_word"], m["n_words"]) for m in old), *matches]:
                    if m[0] not in longest or m[2] > longest[m[0]][2]:
                        longest[m[0]] = m
                kept = [{"item_id": i, "first_word": w, "n_words": k} for i, w, k in longest.values()]
                rows.append((n, _merge_spans(list(old_spans), spans), kept))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "matches"])

    return search


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add the benchmark text found in each document.

    ``items`` has item_id and text. An item matches where ``window_words`` of its consecutive
    words occur verbatim, or all of them if it has fewer; items without words match nothing.
    Added columns: ``n_words``; ``n_hit``, the words inside any match; ``matches``, each matching
    item once with the first word and length of its longest match; ``contaminated``. Existing
    columns of these names are replaced. NULL and empty texts have no words. Items with the same
    id count as one; a NULL id counts as empty text.
    """
    keyed = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    total = keyed.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    found = F.struct(
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("spans"),
        F.array().cast("array<struct<item_id: string, first_word: long, n_words: long>>").alias("matches"),
    )
    for b in range(blocks):
        rows = keyed.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).distinct().collect()
        block = docs.sparkSession.sparkContext.broadcast(([(r.item_id, r.text) for r in rows], window_words))
        found = _searcher(block)(F.col(text_col), found)
    spans = F.col("found.spans")
    covered = F.aggregate(
        F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x
    )
    added = ("n_words", "n_hit", "matches", "contaminated")
    searched = docs.select(F.struct("*").alias("doc"), found.alias("found")).select("doc", "found", covered.alias("n_hit"))
    return searched.select(
        *(F.col("doc").getField(c).alias(c) for c in docs.columns if c not in added),
        "found.n_words", "n_hit", "found.matches", (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that share no window of words with any benchmark item, with their own columns.

    NULL and empty texts stay, and so does every row if there are no items.
    """
    marked = find_overlaps(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), items, "text")
    return marked.filter(~F.col("contaminated")).select("row.*")


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark overlap of every stored document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_overlaps(docs, read_table(spark, base_dir, "benchmark"))
    ids = F.array_sort(F.col("matches.item_id"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("matches").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        "contaminated",
        "matches",
    )
