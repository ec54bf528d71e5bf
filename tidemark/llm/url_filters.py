"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and a path: it fits that host and all its subdomains where the URL's path
starts with the rule's path. Every URL is expanded into the expressions a rule could have been
stored under (host suffixes at label borders x path prefixes at slashes), expressions and rules
meet in an equi-join on the first digits of a SHA-256 digest, and the full digest and the path
confirm each hit. Of the rules that fit, the longest wins; of equally long ones, a block.

Only DataFrame functions are used, so the work stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table

# Host, path and verdict of the rules applied by default.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
PREFIX_DIGITS = 8
SALTS = 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host part, A-Z lower-cased; empty for NULL and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path part up to the query or fragment; empty for NULL and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rules as a DataFrame (host, path, verdict)."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _folder(path: Column) -> Column:
    """The path up to and including its last slash; empty when it has none."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def _host_suffixes(host: Column, most: int) -> Column:
    labels = F.split(host, r"\.", -1)
    n = F.size(labels)
    return F.transform(
        F.sequence(F.greatest(n - most + 1, F.lit(1)), n),
        lambda i: F.array_join(F.slice(labels, i, n - i + 1), "."),
    )


def _path_prefixes(path: Column, most: int) -> Column:
    parts = F.split(path, "/", -1)
    depth = F.least(F.size(parts) - 1, F.lit(most))
    folders = F.transform(
        F.sequence(F.lit(1), F.greatest(depth, F.lit(1))),
        lambda j: F.concat(F.array_join(F.slice(parts, F.lit(1), j), "/"), F.lit("/")),
    )
    return F.when(depth < 1, F.array(F.lit(""))).otherwise(F.concat(F.array(F.lit("")), folders))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = "allow",
    salts: int = SALTS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rule`` is the winning rule's host and path, NULL where none fits; the verdict is then
    ``default``. NULL and malformed URLs have empty parts. Repeated URLs are matched once and
    repeated rows stay. Columns of ``pages`` that carry one of the four names are replaced. An
    empty page or rule table is fine. Expressions deeper than the deepest rule cannot match and
    are not made. Rules are copied ``salts`` times, so an expression shared by many URLs
    (a top-level domain) is spread over as many tasks.
    """
    stored = rules.select(
        F.translate(F.coalesce("host", F.lit("")), _UPPER, _LOWER).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
    ).withColumn("digest", F.sha2(F.concat("rule_host", _folder(F.col("rule_path"))), 256))
    deepest = stored.agg(
        F.max(F.size(F.split("rule_host", r"\.", -1))), F.max(F.size(F.split("rule_path", "/", -1)) - 1)
    ).first()
    most_labels, most_folders = deepest[0] or 1, deepest[1] or 0

    parted = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}).drop(
        "rule", "verdict"
    )
    expressions = (
        parted.select("host", "path")
        .distinct()
        .withColumn("suffix", F.explode(_host_suffixes(F.col("host"), most_labels)))
        .withColumn("folder", F.explode(_path_prefixes(F.col("path"), most_folders)))
        .select(
            "host",
            "path",
            F.sha2(F.concat("suffix", "folder"), 256).alias("url_digest"),
            F.pmod(F.xxhash64("host", "path"), F.lit(salts)).alias("salt"),
        )
        .withColumn("prefix", F.substring("url_digest", 1, PREFIX_DIGITS))
    )
    salted = stored.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))).withColumn(
        "prefix", F.substring("digest", 1, PREFIX_DIGITS)
    )
    winners = (
        expressions.join(salted, ["prefix", "salt"])
        .filter((F.col("url_digest") == F.col("digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(
            F.max(
                F.struct(
                    (F.length("rule_host") + F.length("rule_path")).alias("length"),
                    (F.col("rule_verdict") == "block").alias("blocks"),
                    F.concat("rule_host", "rule_path").alias("rule"),
                    F.col("rule_verdict").alias("verdict"),
                )
            ).alias("best")
        )
        .select("host", "path", "best.rule", "best.verdict")
    )
    return parted.join(winners, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of the default rules for every stored page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
