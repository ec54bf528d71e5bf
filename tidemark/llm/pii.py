"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust scores."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table

# Kinds in the order used for spans that start at the same character.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
BASE_KINDS = KINDS[:4]
MIN_SCORE = 0.5
CONTEXT_CHARS = 40

# Score of a confirmed span before its context is read.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.4}
SUPPORT, DOUBT = 0.2, 0.1
# Words near a span that make its kind more likely.
SUPPORTING = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "server", "host", "address"),
    "card": ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "bank", "account", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social security", "tax id"),
}
# Words near a span that make it less likely to be personal data.
DOUBTING = {
    "ip": ("version", "release", "section"),
    "card": ("isbn", "order no"),
    "phone": ("isbn", "part no"),
    "ssn": ("part no", "serial"),
}

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """True when the last digit is the Luhn check digit of the others."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """True when an account number without spaces passes the ISO 7064 mod-97 check."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = floor + len(text[floor:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """The longest valid account number from each possible start; what follows may look like part of it."""
    at = 0
    while m := _IBAN.search(text, at):
        at = m.start() + 1
        cuts = [i for i, c in enumerate(m[0]) if c == " "]
        for end in [len(m[0]), *reversed(cuts)]:
            number = m[0][:end].replace(" ", "")
            if len(number) >= 15 and mod97(number):
                at = m.start() + end
                yield m.start(), at
                break


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *s) for s in _emails(text))
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(map(_small, m[0].split("."))):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield "phone", m.start(), m.end()
    yield from (("iban", *s) for s in _ibans(text))
    yield from (("ssn", m.start(), m.end()) for m in _SSN.finditer(text))


def find_spans(text: str | None, min_score: float = MIN_SCORE) -> list[tuple[str, int, int, float]]:
    """Spans (kind, start, end, score) in code points, by start and then kind."""
    found = []
    for kind, start, end in _confirmed(text or ""):
        near = (text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]).lower()
        score = PRIOR[kind]
        score += SUPPORT * any(w in near for w in SUPPORTING[kind])
        score -= DOUBT * any(w in near for w in DOUBTING.get(kind, ()))
        if score >= min_score - 1e-9:
            found.append((kind, start, end, round(min(1.0, score), 2)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact_text(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first names it."""
    out, done, covered = [], 0, 0
    for kind, start, end, _ in spans:
        if start >= covered:
            out += [text[done:start], f"<{kind}>"]
        covered = done = max(covered, end)
    return "".join([*out, text[done:]])


def _find_all(text: pd.Series) -> pd.Series:
    names = ("kind", "start", "end", "score")
    return pd.Series([[dict(zip(names, s, strict=True)) for s in find_spans(t)] for t in text])


def _redact_all(text: pd.Series) -> pd.Series:
    return pd.Series([t if t is None else redact_text(t, find_spans(t)) for t in text], dtype=object)


def detect_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``pii``, the confirmed spans of personal data in each text.

    Spans of one kind never overlap; spans of different kinds may. NULL and empty texts have no
    spans. An existing column ``pii`` is replaced; repeated rows are treated alike.
    """
    spans = F.pandas_udf(_find_all, "array<struct<kind: string, start: long, end: long, score: double>>")
    return docs.withColumn("pii", spans(F.col(text_col)))


def redact_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data in the text column by ``<kind>``; every row and other column stays."""
    return docs.withColumn(text_col, F.pandas_udf(_redact_all, "string")(F.col(text_col)))


def _digest(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_pii(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of personal data in every stored document."""
    found = detect_pii(read_table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(k) for k in BASE_KINDS),
        F.sha2(_digest(base), 256).alias("base_sha256"),
        _digest(F.col("pii")).alias("spans"),
        "pii",
    )
