"""Language identification by words first, then by ever shorter character n-grams.

A known word is scored by its log frequency in each language. An unseen word is scored by its
character n-grams of the greatest length of which any is known, down to single characters. The
language with the best mean over all words wins.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.sampling import sample_per_class
from tidemark.llm.tables import read_table

# About this many texts of each language are learnt from.
TRAIN_PER_LANGUAGE = 1000
LONGEST_NGRAM = 5
# Words and n-grams seen less often than this in all languages together are left out.
LEAST_COUNT = 3
# Cost of a word or n-gram that a language lacks, in powers of ten of its frequency.
MISSING = 7.0
UNDETERMINED = "und"
CACHED_WORDS = 300_000

_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    """Runs of letters; number signs such as a half may stand among letters but are no words."""
    return [w for w in _WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def _ngrams(word: str, n: int) -> list[str]:
    marked = f" {word} " if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Costs of words and n-grams per language: ``costs[n][part]`` is a vector, n = 0 for whole words."""

    def __init__(self, languages: list[str], costs: list[dict[str, np.ndarray]]):
        self.languages, self.costs = languages, costs
        self._at: dict[str, int] = {}
        self._seen = np.zeros((CACHED_WORDS, len(languages)), dtype=np.float32)

    def word_cost(self, word: str) -> np.ndarray:
        known = self.costs[0].get(word)
        if known is not None:
            return known
        for n in range(min(LONGEST_NGRAM, len(word) + 2), 0, -1):
            found = [c for c in map(self.costs[n].get, _ngrams(word, n)) if c is not None]
            if found:
                return np.mean(found, axis=0)
        return np.full(len(self.languages), MISSING, dtype=np.float32)

    def _rows(self, words: list[str]) -> list[int]:
        at, rows = self._at, []
        for w in words:
            row = at.get(w)
            if row is None:
                row = at[w] = len(at)
                self._seen[row] = self.word_cost(w)
            rows.append(row)
        return rows

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its share of certainty; UNDETERMINED and 0 for text without letters."""
        words = _words(text) if text else []
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        step = CACHED_WORDS // 2
        for part in (words[i : i + step] for i in range(0, len(words), step)):
            if len(self._at) + len(part) > CACHED_WORDS:
                self._at.clear()
            total += self._seen[self._rows(part)].sum(axis=0, dtype=np.float64)
        mean = total / len(words)
        odds = np.exp((mean.min() - mean) * np.log(10) * min(len(words), 20))
        best = int(mean.argmin())
        return self.languages[best], float(odds[best] / odds.sum())


def fit_languages(rows: Iterable[tuple[str | None, str]]) -> LanguageModel:
    """Learn from (text, language) pairs."""
    counts: list[dict[str, Counter]] = [defaultdict(Counter) for _ in range(LONGEST_NGRAM + 1)]
    words: dict[str, Counter] = defaultdict(Counter)
    for text, language in rows:
        words[language].update(_words(text) if text else [])
    languages = sorted(k for k, v in words.items() if v)
    for language in languages:
        counts[0][language] = words[language]
        for n in range(1, LONGEST_NGRAM + 1):
            own = counts[n][language]
            for word, times in words[language].items():
                for part in _ngrams(word, n):
                    own[part] += times
    costs = []
    for level in counts:
        totals = [max(1, sum(level[k].values())) for k in languages]
        overall: Counter = Counter()
        for k in languages:
            overall.update(level[k])
        least = min(LEAST_COUNT, max(overall.values(), default=0))
        table = {}
        for part, times in overall.items():
            if times >= least:
                share = np.array([level[k][part] / t for k, t in zip(languages, totals, strict=True)])
                table[part] = np.minimum(-np.log10(np.maximum(share, 1e-12)), MISSING).astype(np.float32)
        costs.append(table)
    return LanguageModel(languages, costs)


def train_languages(docs: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> LanguageModel:
    """Fit on a bounded sample of documents whose ``lang`` is known."""
    chosen = sample_per_class(docs.select("doc_id", "text", "lang"), "lang", "doc_id", per_language)
    rows = chosen.toPandas().sort_values("doc_id", kind="stable")
    return fit_languages(zip(rows["text"], rows["lang"], strict=True))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``language`` and ``language_score`` (0 to 1) of the whole text, replacing columns of these names."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.costs))

    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = LanguageModel(*shared.value)
        for texts in batches:
            yield pd.DataFrame([own.predict(t) for t in texts], columns=["language", "score"])

    return (
        docs.withColumn("_found", predict(F.col(text_col)))
        .withColumns({"language": F.col("_found.language"), "language_score": F.col("_found.score")})
        .drop("_found")
    )


def held_out_for_languages(doc_id: str = "doc_id"):
    """Documents kept out of training: one quarter, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every stored document by a model trained on the documents that aren't held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = train_languages(docs.filter(~held_out_for_languages()))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out_for_languages().alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    )
