"""Quality rules whose cutoffs carry a guarantee: of the good documents, few are rejected.

Each rule measures one sign of bad text (symbols, capitals, repetition, odd word lengths). Where to cut
is learned from labelled documents, per stratum (language):

1. One half of the good documents proposes cutoffs: for each of ``TAILS``, from loose to strict, the
   values that this share of them exceeds.
2. The other half tests them, loosest first. A level is accepted while the exact binomial upper bound
   of its share of rejected good documents stays within ``max_rejected``. The first failure ends the
   row, and the bounds' error is split over all strata, so that all guarantees hold at once.
3. Of the accepted levels, the one that rejects the most bad documents, less the good ones, in the first
   half is used.

A stratum with too few labelled documents for any guarantee gets no cutoffs: its documents are kept.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table
from tidemark.sources.writers import stage

# Share of good documents that may be rejected, and the chance that any stratum exceeds it.
MAX_REJECTED = 0.05
ERROR = 0.05
TAILS = (0.0, 0.0005, 0.001, 0.002, 0.005, 0.01, 0.02)
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals")
_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words inside runs of ``window`` words that occur at least twice in the text."""
    starts = len(words) - window + 1
    index: dict[bytes, int] = {}
    ids = np.array([index.setdefault(w, len(index)) for w in words], dtype=np.int64)
    if starts < 2 or len(index) == len(words):
        return 0
    # Runs get the rank of (rank of the run one word shorter, next word), so that numbers stay small.
    runs = ids
    for k in range(1, window):
        runs = np.unique(runs[: len(words) - k] * len(index) + ids[k:], return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; all 0 for NULL. Words are separated by ASCII white space."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]

    def number_of(chars: bytes) -> int:
        return len(raw) - len(raw.translate(None, chars))

    capitals = number_of(_CAPITALS)
    return (
        len(words),
        len(text or "") - number_of(_SPACE),
        number_of(_SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        capitals + number_of(_SMALL),
        capitals,
    )


def add_counts(docs: DataFrame, text_col: str = "text", out: str = "counts") -> DataFrame:
    """Add a struct of the ``COUNTS`` of every text, replacing a column of that name."""

    @F.pandas_udf(", ".join(f"{c} bigint" for c in COUNTS))
    def counts(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t) for t in text], columns=COUNTS, dtype="int64")

    return docs.withColumn(out, counts(F.col(text_col)))


def base_failed(counts: str = "counts") -> Column:
    """True for texts of under ten words or with more than a fifth of their words in repeated runs."""
    words = F.col(f"{counts}.n_words")
    return (words < MIN_WORDS) | (100 * F.col(f"{counts}.n_repeat_words") > MAX_REPEATED_PERCENT * words)


def measures(counts: str = "counts") -> dict[str, Column]:
    """One number per rule, greater for worse texts; NULL where a text gives none."""

    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.col(f"{counts}.{part}").cast("double"), F.col(f"{counts}.{whole}").cast("double"))

    return {
        "symbols": share("n_symbols", "n_words"),
        "capitals": share("n_capitals", "n_letters"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "long_words": share("word_chars", "n_words"),
        "short_words": -share("word_chars", "n_words"),
    }


def rejection_bound(rejected: int, total: int, error: float) -> float:
    """Exact upper bound of a rate of which ``rejected`` cases in ``total`` were seen; wrong with chance ``error``."""
    if rejected >= total:
        return 1.0
    picks = np.arange(1, rejected + 1)
    ways = np.concatenate(([0.0], np.cumsum(np.log((total - picks + 1) / picks))))
    low, high = rejected / total, 1.0
    for _ in range(60):
        rate = (low + high) / 2
        logs = ways + np.arange(rejected + 1) * math.log(rate) + (total - np.arange(rejected + 1)) * math.log1p(-rate)
        low, high = (rate, high) if np.exp(logs).sum() > error else (low, rate)
    return high


def _levels_passed() -> Column:
    """Number of levels, from the loosest on, at which no rule rejects the row."""

    def passed(rule: str) -> Column:
        value = F.col(f"measures.{rule}")
        within = F.size(F.filter(F.col(f"cuts.{rule}"), lambda cut: value <= cut))
        return F.when(value.isNull(), len(TAILS)).otherwise(within)

    return F.least(*map(passed, measures()))


def fit_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    good_col: str = "quality",
    max_rejected: float = MAX_REJECTED,
    error: float = ERROR,
) -> DataFrame:
    """Accepted cutoffs per stratum: ``stratum``, ``cutoffs`` (a struct with a number per rule), ``tested``
    good documents, ``rejected`` ones among them and the ``bound`` on their share.

    ``measured`` has the id, ``stratum`` and ``measures`` of documents that the fixed rules keep; ``labels``
    marks good ones with 1 and bad ones with 0, and other rows are left out. Strata without a guarantee
    are missing. All labelled rows count; only one row per stratum and level is brought together.
    """
    known = labels.filter(F.col(good_col).isin(0, 1)).select(F.col(id_col), (F.col(good_col) == 1).alias("good"))
    rows = stage(
        measured.join(known, id_col).select(
            "stratum", "measures", "good", (F.pmod(F.xxhash64(F.col(id_col), F.lit("half")), F.lit(2)) == 0).alias("proposes")
        )
    )
    at = F.array(*(F.lit(1.0 - tail) for tail in TAILS))
    cuts = rows.filter("good and proposes").groupBy("stratum").agg(
        F.struct(*(F.percentile_approx(f"measures.{m}", at, F.lit(100_000)).alias(m) for m in measures())).alias("cuts")
    )
    cuts = stage(cuts)
    passed = (
        rows.join(cuts, "stratum")
        .groupBy("stratum", "good", "proposes", _levels_passed().alias("passed"))
        .agg(F.count("*").alias("n"))
        .withColumn("strata", cuts.agg(F.count("*")).scalar())
    )

    def choose(counted: pd.DataFrame) -> pd.DataFrame:
        def lost(good: bool, proposes: bool) -> np.ndarray:
            """Documents of this kind that levels 1, 2, ... reject, after the number of all of them."""
            part = counted[(counted.good == good) & (counted.proposes == proposes)]
            return np.array([part.n.sum()] + [part.n[part.passed < level].sum() for level in range(1, len(TAILS) + 1)])

        tested, good, bad = lost(True, False), lost(True, True), lost(False, True)
        gain = bad[1:] - good[1:]
        best = None
        for i, rejected in enumerate(tested[1:]):
            bound = rejection_bound(int(rejected), int(tested[0]), error / counted.strata.iloc[0])
            if bound > max_rejected:
                break
            if best is None or gain[i] > gain[best[0]]:
                best = i, int(rejected), bound
        rows = [] if best is None else [(counted.stratum.iloc[0], best[0], int(tested[0]), *best[1:])]
        return pd.DataFrame(rows, columns=["stratum", "level", "tested", "rejected", "bound"])

    chosen = passed.groupBy("stratum").applyInPandas(choose, "stratum string, level int, tested bigint, rejected bigint, bound double")
    cutoffs = F.struct(*(F.element_at(f"cuts.{m}", F.col("level") + 1).alias(m) for m in measures()))
    return chosen.join(cuts, "stratum").select("stratum", cutoffs.alias("cutoffs"), "tested", "rejected", "bound")


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    max_rejected: float = MAX_REJECTED,
    error: float = ERROR,
) -> DataFrame:
    """One row per document: its id, ``counts``, ``base_failed``, ``broken_rules`` (names) and ``kept``.

    NULL and empty texts have no words and fail. Documents without a stratum form one of their own.
    Rows that repeat an id are each judged. Other columns aren't read; an empty table gives no rows.
    """
    counted = add_counts(
        docs.select(F.col(id_col), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"), F.col(text_col).alias("text"))
    )
    numbers = F.struct(*(m.alias(name) for name, m in measures().items()))
    judged = stage(counted.select(id_col, "stratum", "counts", base_failed().alias("base_failed"), numbers.alias("measures")))
    cutoffs = stage(fit_cutoffs(judged.filter("not base_failed"), labels, id_col, max_rejected=max_rejected, error=error))
    broken = F.array_compact(F.array(*(F.when(F.col(f"measures.{m}") > F.col(f"cutoffs.{m}"), F.lit(m)) for m in measures())))
    return judged.join(cutoffs.select("stratum", "cutoffs"), "stratum", "left").select(
        id_col, "counts", "base_failed", broken.alias("broken_rules"), (~F.col("base_failed") & (F.size(broken) == 0)).alias("kept")
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every stored document."""
    judged = judge_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col(f"counts.{c}").alias(c) for c in counts), "base_failed", "kept", "broken_rules")
