"""Reading delimited text by the names in its header, with types that follow from the text alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.delimited import read_named_text

# The first type that all of a column's texts fit is taken; a text that fits none is a STRING
_PATTERNS = {
    "BIGINT": r"^[+-]?[0-9]+\z",
    "DOUBLE": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "BOOLEAN": r"^(?i)(true|false)\z",
    "DATE": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def _fits(text: Column, kind: str) -> Column:
    return text.rlike(_PATTERNS[kind]) & text.try_cast(kind.lower()).isNotNull()


def profile_columns(texts: DataFrame) -> DataFrame:
    """One row per text column: ``column_name``, ``inferred_type``, ``rows``, ``nulls`` and ``distinct_values``.

    Equal texts are counted together before anything else, so each distinct one is tested once. An empty text is not NULL.
    """
    names = texts.sparkSession.createDataFrame([(n,) for n in texts.columns], "column_name string")
    cells = texts.select(F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("text"))
                                             for n in texts.columns])).alias("cell")).select("cell.*")
    counted = cells.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("n"))
    kind = F.lit("STRING")
    for name in reversed(_PATTERNS):
        kind = F.when(F.bool_and(F.when(F.col("text").isNotNull(), _fits(F.col("text"), name))), name).otherwise(kind)
    found = counted.groupBy("column_name").agg(
        kind.alias("inferred_type"), F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("text").isNull(), F.col("n"))), F.lit(0)).alias("nulls"), F.count("text").alias("distinct_values"))
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("inferred_type", F.lit("STRING")).alias("inferred_type"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")])


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read header-led delimited text with inferred types; columns are known by name, whatever their order."""
    texts = read_named_text(spark, path)
    kinds = {r.column_name: r.inferred_type.lower() for r in profile_columns(texts).collect()}
    return texts.select(*[F.col(f"`{n}`").try_cast(kinds[n]).alias(n) for n in texts.columns])
