"""Portfolio lots: typed reading, id normalisation and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.text import normalize_id
from tidemark.sources.raw import HOLDINGS
from tidemark.sources.writers import stage, write_table

REQUIRED = ("holding_id", "coin_id", "quantity", "cost_basis_usd")


# Text that stands for each declared type in a file: more decimals than are stored don't fit.
FORMS = {
    "bigint": r"^[+-]?[0-9]+$",
    "decimal(38,18)": r"^[+-]?[0-9]+(\.[0-9]{0,18}0*)?([eE][+-]?[0-9]+)?$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "string": None,
}
# Marks empty fields while a file is read, to tell them from quoted empty text.
_ABSENT = "\ue000"


def read_lots_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Lots of a CSV file, or a folder of them, and the lines that don't fit the declared types.

    Files are UTF-8 with the header of the lot columns, in their order; another header is refused. Text with
    commas, quotes or line breaks is quoted, quotes inside are doubled, and an empty field is NULL. A line with
    a value of another form, or with too few or too many values, becomes no lot; it is reported with its text
    (``line``) and the columns at fault (``misfits``, all of them if the number of values is wrong).
    """
    texts = StructType([StructField(f.name, StringType()) for f in [*HOLDINGS, StructField("_line", StringType())]])
    lines = spark.read.schema(texts).csv(
        path, header=True, enforceSchema=False, multiLine=True, quote='"', escape='"', encoding="UTF-8",
        nullValue=_ABSENT, emptyValue="", columnNameOfCorruptRecord="_line", mode="PERMISSIVE",
    )
    typed, misfits = [], []
    for field in HOLDINGS:
        text, kind = F.col(field.name), field.dataType.simpleString()
        value = text.try_cast(field.dataType)
        form = F.lit(True) if FORMS[kind] is None else text.rlike(FORMS[kind])
        fits = text.isNull() | (value.isNotNull() & form)
        typed.append(value.alias(field.name))
        misfits.append(F.when(F.col("_line").isNotNull() | ~fits, F.lit(field.name)))
    values = F.to_json(F.struct(*HOLDINGS.fieldNames()))
    read = lines.select(F.array_compact(F.array(*misfits)).alias("misfits"), F.struct(*typed).alias("lot"), F.coalesce("_line", values).alias("line"))
    return read.filter(F.size("misfits") == 0).select("lot.*"), read.filter(F.size("misfits") > 0).select("line", "misfits")


def load_lots_csv(spark: SparkSession, path: str, report_path: str) -> DataFrame:
    """Typed lots of a CSV file; what is wrong with them is written to ``report_path``.

    The report lists lines that don't fit (``misfit_line``), repeated ids and NULLs in required columns.
    """
    lots, misfits = read_lots_csv(spark, path)
    lots = type_holdings(stage(lots, "lots"))
    odd_lines = misfits.select(
        F.lit("misfit_line").alias("problem"), F.array_join("misfits", ",").alias("column_name"), F.lit(1).cast("bigint").alias("occurrences"), "line"
    )
    write_table(validate_holdings(lots).unionByName(odd_lines, allowMissingColumns=True), report_path)
    return lots


def type_holdings(raw: DataFrame) -> DataFrame:
    """One row per lot, coin id trimmed and lower-cased; cost basis is the total paid."""
    return raw.select(
        F.col("holding_id").cast("bigint"),
        normalize_id(F.col("coin_id")).alias("coin_id"),
        F.col("quantity").cast("decimal(38,18)"),
        F.col("acquired_date").cast("date"),
        F.col("cost_basis_usd").cast("decimal(38,18)"),
    )


def validate_holdings(lots: DataFrame) -> DataFrame:
    """Problems in the lot table without dropping any lot: repeated ids and required NULLs.

    Columns: problem, holding_id, column_name, occurrences.
    """
    repeated = (
        lots.filter(F.col("holding_id").isNotNull())
        .groupBy("holding_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit("duplicate_holding_id").alias("problem"),
            "holding_id",
            F.lit("holding_id").alias("column_name"),
            "occurrences",
        )
    )
    nulls = lots.select(
        "holding_id",
        F.explode(
            F.array_compact(
                F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])
            )
        ).alias("column_name"),
    ).select(F.lit("null_required").alias("problem"), "holding_id", "column_name", F.lit(1).cast("bigint").alias("occurrences"))
    return repeated.unionByName(nulls)
