"""Reading the raw tables and conforming frames to a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.schemas import API_PAYLOAD_DDL, LAP_EVENT_RECORD_DDL, RAW_DDL


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types; a missing column becomes NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its extract schema (columns by name)."""
    return conform(spark.read.parquet(table_path(root, name)), StructType.fromDDL(RAW_DDL[name]))


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed API pages."""
    return conform(spark.read.parquet(table_path(root, "api_payloads")),
                   StructType.fromDDL(API_PAYLOAD_DDL))


def read_lap_event_records(spark: SparkSession, root: str) -> DataFrame:
    """Read the broker records of the lap feed as a batch."""
    return conform(spark.read.parquet(table_path(root, "lap_events")),
                   StructType.fromDDL(LAP_EVENT_RECORD_DDL))
