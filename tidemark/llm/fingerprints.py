"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as an LZ78 compressor would: the dictionary grows by the shortest run of units
that it lacks. A unit is a word, or a piece of a long one; in scripts that write no spaces between
words it is a single character. Texts that compress well together share many dictionary phrases, so the likeness of
two phrase sets stands for the texts' compression distance. The hashes of the phrases are dealt to
bins and each bin keeps its minimum; the share of bins in which two signatures agree estimates the
likeness of the sets.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 128
BIN_DIGITS = 4
EMPTY_BIN = 0xFFFF

# Thai, Lao, Myanmar, Khmer, Japanese kana and Han characters: written without spaces between words.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
_UNITS = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]{{1,8}}")


def phrases(text: str | None) -> set[str]:
    """Dictionary phrases of the text, their units joined by spaces; none for NULL or blank text."""
    found: set[str] = set()
    add, phrase = found.add, ""
    for unit in _UNITS.findall(text or ""):
        phrase = f"{phrase} {unit}" if phrase else unit
        if phrase not in found:
            add(phrase)
            phrase = ""
    return found


def signature(text: str | None) -> str:
    """``BINS`` groups of hex digits: a number for the minimum hash of each bin, or EMPTY_BIN."""
    hash_of = xxhash.xxh3_64_intdigest
    hashes = np.array([hash_of(p) for p in phrases(text)], dtype=np.uint64)
    least = np.full(BINS, EMPTY_BIN, dtype=np.uint64)
    if len(hashes):
        hashes.sort()
        bins = (hashes >> np.uint64(57)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        # The minimum of a bin is small, so its digits are taken from a mix of all its bits.
        mixed = hashes[first] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
        least[bins[first]] = mixed % np.uint64(EMPTY_BIN)
    return least.astype(">u2").tobytes().hex()


def _sign_all(text: pd.Series) -> pd.Series:
    return pd.Series([signature(t) for t in text], dtype=object)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; equal texts have equal ones, NULL counts as empty text."""
    return F.pandas_udf(_sign_all, "string")(text)


def _bins(signatures: pd.Series) -> np.ndarray:
    """One row of ``BINS`` numbers for each fingerprint."""
    return np.frombuffer(bytes.fromhex("".join(signatures)), dtype=">u2").reshape(-1, BINS)


def _compare_all(a: pd.Series, b: pd.Series) -> pd.Series:
    result = pd.Series(None, index=a.index, dtype="object")
    known = a.notna() & b.notna()
    left, right = _bins(a[known]), _bins(b[known])
    used = ((left != EMPTY_BIN) | (right != EMPTY_BIN)).sum(axis=1)
    same = ((left == right) & (left != EMPTY_BIN)).sum(axis=1)
    result[known] = np.where(used == 0, 1.0, same / np.maximum(used, 1))
    return result


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common phrases, 0 to 1; 1 for two texts without phrases, NULL if either is NULL."""
    return F.pandas_udf(_compare_all, "double")(a, b)


def add_fingerprints(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column to every row, replacing a column of the same name."""
    return docs.withColumn(out_col, fingerprint(F.col(text_col)))
