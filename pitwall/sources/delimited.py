"""Delimited-text landing and export that round-trips values exactly.

Spark's CSV writer trims spaces and escapes quotes with a backslash unless
told otherwise; these options keep spaces, double embedded quotes, keep
Unicode, and keep an empty string apart from NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def write_delimited(df: DataFrame, path: str, null_value: str = "", mode: str = "overwrite",
                    compression: str = "none") -> int:
    """Write ``df`` as header-led CSV into folder ``path``; return the rows written.

    The count is taken from ``df`` itself; callers pass frames over stored
    tables, whose counts Parquet answers from its footers.
    """
    (df.write.mode(mode).options(**WRITE_OPTIONS)
     .option("nullValue", null_value).option("emptyValue", '""').option("compression", compression).csv(path))
    return df.count()


# Read-side stand-in for "an unquoted empty field"; it never occurs in text, so a quoted
# empty field ("") stays an empty string while a bare empty field reads as NULL.
_BARE_EMPTY = "\u0000"


def read_delimited(spark: SparkSession, path: str, schema: StructType, null_value: str = "") -> DataFrame:
    """Read header-led CSV with a fixed schema; columns bind by position, bad fields become NULL."""
    return (spark.read.options(**READ_OPTIONS).option("nullValue", null_value or _BARE_EMPTY)
            .option("emptyValue", "").schema(schema).csv(path))


def read_named_text(spark: SparkSession, path: str) -> DataFrame:
    """Read header-led CSV as text columns named by its header."""
    return spark.read.options(**READ_OPTIONS).option("nullValue", _BARE_EMPTY).option("emptyValue", "").csv(path)


def located(spark: SparkSession, path: str):
    """The path and its file system, as Spark's own readers and writers see them."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return there, there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stored_bytes(df: DataFrame) -> int:
    """The size of the files that ``df`` reads; 0 if it reads none."""
    uri, size = df.sparkSession.sparkContext._jvm.java.net.URI, 0
    for name in df.inputFiles():
        there, fs = located(df.sparkSession, uri(name))
        size += fs.getFileStatus(there).getLen()
    return size


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark reads from and writes to."""
    there, fs = located(spark, path)
    return bool(fs.exists(there))
