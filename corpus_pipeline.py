"""The corpus pipeline: from raw documents to packed training windows.

Toxic documents go, of each group of near-duplicates one document stays, documents that repeat
benchmark text go, personal data is replaced by placeholders, and what is left is packed. Every
stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import remove_contaminated
from tidemark.llm.packing import default_tokenizer, pack_documents
from tidemark.llm.pii import redact_pii
from tidemark.llm.simhash import group_near_duplicates
from tidemark.llm.tables import read_table
from tidemark.llm.toxicity import remove_toxic, train_toxicity
from tidemark.sources.writers import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones doesn't reject."""
    return remove_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: of the lowest id, or without an id if none of them has one.

    Rows are told apart by a number of their own, so of rows that repeat an id in a group one stays.
    """
    rows = stage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    place = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row")
    groups = group_near_duplicates(rows.select(place.alias("place"), "doc.text"), id_col="place")
    first = groups.filter(F.col("place.row") == F.col("component_id.row")).select("place.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced in the text and lengths counted anew."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents and their places in the training windows."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir))
    return docs
