"""Relational targets reached over JDBC (the warehouse star).

A reload truncates the target table and inserts in batches, so the table's
declared columns and constraints survive the overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def reload_options(url: str, table: str, batch_size: int = 500) -> dict[str, str]:
    """Options of a reload. Facts refer to dimensions, so a truncate must cascade; the facts follow later."""
    return {"url": url, "dbtable": table, "truncate": "true", "cascadeTruncate": "true", "batchsize": str(batch_size)}


def write_jdbc_reload(df: DataFrame, url: str, table: str, batch_size: int = 500,
                      properties: dict | None = None) -> None:
    """Empty ``table`` and insert ``df`` into it in batches of ``batch_size`` rows."""
    df.write.format("jdbc").mode("overwrite").options(**reload_options(url, table, batch_size), **(properties or {})).save()


def split_options(column: str, low: int, high: int, rows_per_part: int = 1_000_000) -> dict[str, str]:
    """Options that read a table in parts of about ``rows_per_part`` values of a dense number column."""
    parts = max(1, -(-(high - low + 1) // rows_per_part))
    return {"partitionColumn": column, "lowerBound": str(low), "upperBound": str(high + 1), "numPartitions": str(parts)}


def query_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """The rows of a query that the database answers itself, such as a count."""
    return spark.read.format("jdbc").options(url=url, query=query, **(properties or {})).load()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              key: str | None = None) -> DataFrame:
    """Read a table back from the database; with a surrogate ``key``, in parallel parts by key range."""
    options = {"url": url, "dbtable": table, **(properties or {})}
    if key:
        low, high = query_jdbc(spark, url, f"SELECT min({key}) AS low, max({key}) AS high FROM {table}", properties).first()
        if low is not None:
            options |= split_options(key, int(low), int(high))
    return spark.read.format("jdbc").options(**options).load()
