"""Phrases against a plain parse with a tree, and fingerprints of texts in scripts with and without spaces."""

import pytest
from pyspark.sql import functions as F

from tidemark.llm import fingerprints


def parse(units):
    """Every node of the tree that a compressor grows, one new node for each phrase."""
    root, found = {}, set()
    node, path = root, ()
    for unit in units:
        path += (unit,)
        if unit in node:
            node = node[unit]
        else:
            node[unit] = {}
            found.add(" ".join(path))
            node, path = root, ()
    return found


@pytest.mark.parametrize("text, units", [
    ("a b a b a b c a b c", "a b a b a b c a b c".split()),
    ("extraordinarily  long\nextraordinarily long", ["extraord", "inarily", "long"] * 2),
    ("東京は東京で東京 Tokyo東", [*"東京は東京で東京", "Tokyo", "東"]),
    (" \t", []),
    (None, []),
])
def test_phrases_match_a_plain_parse(text, units):
    assert fingerprints.phrases(text) == parse(units)


def test_likeness_grows_smoothly_with_length(spark):
    """One changed character matters less the longer the text, with no jump at any length."""
    kana = "".join(chr(0x3042 + i) for i in range(70))
    texts = [(n, kana[:n], kana[: n - 1] + "漢") for n in (8, 15, 24, 25, 29, 60)]
    signed = spark.createDataFrame(texts, "n int, a string, b string").select(
        "n", fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b")
    )
    near = {r.n: r.near for r in signed.select("n", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert all(abs(near[n] - (n - 1) / (n + 1)) < 0.12 for n in near), near


def test_likeness_of_missing_and_empty_fingerprints(spark):
    empty, word = fingerprints.signature(""), fingerprints.signature("word")
    rows = [(0, empty, empty), (1, None, word), (2, word, None), (3, word, word), (4, word, empty)]
    signed = spark.createDataFrame(rows, "n int, a string, b string").coalesce(1)
    near = signed.select("n", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).orderBy("n").collect()
    assert [r.near for r in near] == [1, None, None, 1, 0]
    assert signed.limit(0).select(fingerprints.likeness(F.col("a"), F.col("b"))).count() == 0
