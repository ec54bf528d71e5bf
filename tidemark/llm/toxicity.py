"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word is the bag of its character n-grams and itself, hashed into a fixed number of buckets, each
with an embedding. A text is the average of its words, and a linear softmax turns the average into
the probability of the label. Embeddings and softmax are trained jointly. A misspelt or inflected
word that was never seen still shares most n-grams with words that were.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.sampling import sample_per_class
from tidemark.llm.tables import read_table

# About this many labelled texts of either class are learnt from; more add little and one machine fits the model.
TRAIN_PER_CLASS = 1500
THRESHOLD = 0.7
BUCKETS = 1 << 18
DIMENSIONS = 8
NGRAMS = (4, 5)
STEPS = 300
# Subwords whose log ratio between the classes is smaller than this carry no embedding.
LEAST_SALIENCE = 0.5
# Texts that a subword must outweigh before its ratio counts.
PRIOR_TEXTS = 3
DECAY = 1e-6
CACHED_WORDS = 500_000


def text_words(text: str | None) -> list[str]:
    return [w for w in (t.strip(string.punctuation) for t in text.lower().split()) if w] if text else []


def subwords(word: str) -> list[int]:
    """Buckets of the marked word and of its character n-grams."""
    marked = f"<{word}>"
    parts = {marked, *(marked[i : i + n] for n in NGRAMS for i in range(len(marked) - n + 1))}
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in sorted(parts)]


class SubwordClassifier:
    """Two-class model: bucket embeddings, softmax weights and the bias between the classes."""

    def __init__(self, embeddings: np.ndarray, weights: np.ndarray, bias: float):
        self.embeddings, self.weights, self.bias = embeddings, weights, bias
        self._pull = embeddings @ (weights[:, 1] - weights[:, 0])
        self._seen: dict[str, float] = {}

    def _word(self, word: str) -> float:
        if len(self._seen) >= CACHED_WORDS:
            self._seen.clear()
        score = self._seen[word] = float(self._pull[subwords(word)].mean())
        return score

    def score(self, text: str | None) -> float:
        """Probability of class 1. The average is linear in the words, so each word adds one number."""
        seen, total, words = self._seen, 0.0, text_words(text)
        for w in words:
            s = seen.get(w)
            total += self._word(w) if s is None else s
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(1, len(words)), -50, 50))))


class _Bags:
    """Subword buckets of training texts, held for one text at a time."""

    def __init__(self) -> None:
        self._known: dict[str, np.ndarray] = {}

    def of(self, words: list[str]) -> list[np.ndarray]:
        known = self._known
        for word in words:
            if word not in known:
                known[word] = np.array(subwords(word), dtype=np.int32)
        return [known[w] for w in words]

    def salience(self, texts: Sequence[str | None], y: np.ndarray) -> np.ndarray:
        """Log ratio of the class-1 texts that hold each subword to those expected if classes held it alike."""
        held, positive = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for text, label in zip(texts, y, strict=True):
            if words := list(set(text_words(text))):
                parts = np.unique(np.concatenate(self.of(words)))
                held[parts] += 1
                positive[parts] += label
        return np.log((positive + PRIOR_TEXTS) / (held * y.mean() + PRIOR_TEXTS))

    def entries(self, texts: Sequence[str | None], place: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text number, place and weight of every subword that has a place (0 or more)."""
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0))]
        for row, text in enumerate(texts):
            counts = Counter(text_words(text))
            if counts:
                bags = self.of(list(counts))
                sizes = np.array([len(b) for b in bags])
                each = np.fromiter(counts.values(), np.float64, len(counts)) / counts.total() / sizes
                at, weight = place[np.concatenate(bags)], np.repeat(each, sizes)
                kept = at >= 0
                found.append((np.full(kept.sum(), row, np.int32), at[kept], weight[kept]))
        rows, cols, weights = (np.concatenate(x) for x in zip(*found, strict=True))
        return rows, cols, weights


def fit_classifier(texts: Sequence[str | None], labels: Sequence[int], steps: int = STEPS) -> SubwordClassifier:
    """Train embeddings and softmax together by Adam on the mean cross-entropy, both classes weighing alike.

    Subwords that both classes use about equally keep a zero embedding; the others start from, and
    move in proportion to, their salience, so that rare and common noise stays small. Without texts
    of both classes the model gives every text the share of class 1 (0 without texts).
    """
    y = np.asarray(labels, dtype=np.float64)
    embeddings = np.zeros((BUCKETS, DIMENSIONS))
    weights = np.random.default_rng(0).normal(0, 1, (DIMENSIONS, 2))
    bags, mixed = _Bags(), len(y) and y.min() != y.max()
    salience = bags.salience(texts, y) if mixed else np.zeros(BUCKETS)
    used = np.flatnonzero(np.abs(salience) >= LEAST_SALIENCE)
    if not len(used):
        return SubwordClassifier(embeddings, weights, 50.0 if len(y) and y.mean() > 0.5 else -50.0)
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    rows, cols, share = bags.entries(texts, place)
    salience = salience[used]
    first = np.bincount(rows, share * salience[cols], len(y))
    scale = np.abs(salience) / max(1e-9, first[y == 1].mean() - first[y == 0].mean())
    share = share * scale[cols]

    cost = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    apart = weights[:, 1] - weights[:, 0]
    params = [np.outer(4 * np.sign(salience), apart / (apart @ apart)), weights, np.array([-2.0])]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        table, out, bias = params
        apart = out[:, 1] - out[:, 0]
        logit = np.bincount(rows, share * (table @ apart)[cols], len(y)) + bias
        wrong = cost * (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - y)
        pull = np.bincount(cols, share * wrong[rows], len(used))
        toward = table.T @ pull
        slopes = [np.outer(pull, apart) + DECAY * table, np.stack((-toward, toward), axis=1), np.array([wrong.sum()])]
        rate = 0.05 * (1 - step / (steps + 1))
        for p, g, (m, v) in zip(params, slopes, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    embeddings[used] = params[0] * scale[:, None]
    return SubwordClassifier(embeddings, params[1], float(params[2][0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> SubwordClassifier:
    """Fit on a bounded sample of labelled documents.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0, 1 or NULL, which is left out).
    """
    chosen = sample_per_class(labels.select("doc_id", "toxic"), "toxic", "doc_id", per_class)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return fit_classifier(list(rows["text"]), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: SubwordClassifier, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) for the whole text; NULL and empty texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast((model.embeddings.astype(np.float32), model.weights, model.bias))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = SubwordClassifier(*shared.value)
        for texts in batches:
            yield pd.Series([own.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", score(F.col(text_col)))


def remove_toxic(docs: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("_row")), model)
    return scored.filter(F.col("toxicity") < threshold).select("_row.*")


def held_out_for_toxicity(doc_id: str = "doc_id"):
    """Documents kept out of training: one third, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every stored document by a model trained on two thirds of the labelled ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").filter(~held_out_for_toxicity())
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        held_out_for_toxicity().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
