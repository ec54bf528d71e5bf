"""Quality rules: counts against a plain loop, exact bounds, and cutoffs learned from made-up documents."""

import math
import random
import re

import pytest

from tidemark.llm import quality_rules as rules

TEXTS = [None, "", " \t\n", "a b c d e", "a b c d e f a b c d e", "x " * 12, "A| b\n\nA| b\nA| b \n \n", "é ü\x0b%&<>\n" * 3, "a a a a a a b"]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(inside),
        len(re.findall("[A-Za-z]", text)), len(re.findall("[A-Z]", text)),
    )


def test_counts_match_a_plain_loop():
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice("ab \n|") for _ in range(rng.randint(0, 90))) for _ in range(300)]
    for text in texts:
        assert rules.count_text(text) == plain_counts(text), text


@pytest.mark.parametrize("rejected, total", [(0, 50), (1, 10), (7, 200), (10, 10), (0, 0)])
def test_bound_is_the_exact_binomial_one(rejected, total):
    bound = rules.rejection_bound(rejected, total, 0.05)
    chance = sum(math.comb(total, k) * bound**k * (1 - bound) ** (total - k) for k in range(rejected + 1))
    assert bound == 1.0 if rejected == total else math.isclose(chance, 0.05, rel_tol=1e-9)


def made_up(spark, n):
    """Good documents of plain words; every fifth one is bad and full of symbols."""
    rng = random.Random(6)
    docs, labels = [], []
    for i in range(n):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(40)]
        bad = i % 5 == 0
        docs.append((i, " ".join(w + "$#"[k % 2] if bad else w for k, w in enumerate(words)), "xx" if i % 50 else None, "clash"))
        labels.append((i, int(not bad), "clash"))
    odd = [(n + i, t, "xx", "clash") for i, t in enumerate(TEXTS)] + [(None, docs[1][1], "yy", "clash"), docs[1]]
    return (
        spark.createDataFrame(docs + odd, "doc_id long, text string, lang string, counts string"),
        spark.createDataFrame(labels + [(None, 1, "clash"), (7, None, "clash")], "doc_id long, quality int, counts string"),
    )


def test_learned_cutoffs_reject_bad_documents_and_keep_good_ones(spark):
    docs, labels = made_up(spark, 1500)
    got = rules.judge_documents(docs, labels).collect()
    assert len(got) == docs.count()
    judged = {r.doc_id: r for r in got}
    good = [judged[i].kept for i in range(1500) if i % 5 and i % 50]
    assert sum(good) >= (1 - rules.MAX_REJECTED) * len(good)
    assert not any(judged[i].kept for i in range(0, 1500, 5) if i % 50)
    assert all("symbols" in judged[i].broken_rules for i in range(5, 50, 5))
    # Too few labelled documents have no language, so nothing is learned for them.
    assert all(judged[i].kept for i in range(0, 1500, 50)) and judged[None].kept
    assert all(judged[1500 + i].base_failed and not judged[1500 + i].kept for i in range(4))


def test_few_or_no_labels_leave_the_fixed_rules(spark):
    docs, labels = made_up(spark, 20)
    for known in (labels, labels.limit(0)):
        assert all(r.kept != r.base_failed for r in rules.judge_documents(docs, known).collect())
    assert rules.judge_documents(docs.limit(0), labels).count() == 0
