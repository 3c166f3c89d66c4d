"""Keeping one row per key.

By default this is an aggregation, not a window: the partial aggregate
collapses repeated copies on the map side, so a key that holds a third of the
table never arrives whole in one task. Tables whose keys repeat a few times at
most gain nothing from that and take the cheaper way of ``unique_order``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.sources.delimited import stored_bytes

TASK_BYTES = 4 << 20


def _pick(df: DataFrame, keys: Sequence[str], order: Column | str, keep: str, drop_order: bool,
          unique_order: bool = False) -> DataFrame:
    order_col = F.col(order) if isinstance(order, str) else order
    carried = [c for c in df.columns if c not in keys]
    chooser = F.max_by if keep == "last" else F.min_by
    out_cols = [c for c in df.columns if not (drop_order and isinstance(order, str) and c == order)]
    picked = df.groupBy(*keys).agg(chooser(F.struct(*carried), order_col).alias("_kept"))
    flat = picked.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in carried])
    return flat.select(*out_cols)


def bring_together(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Send rows with equal ``cols`` to one task, with more tasks the larger the files behind ``df`` are.

    Rows that arrive side by side pack so well that Spark, which goes by the size of a shuffle, would give one task
    far more of them than it can sort in memory. Tables that a few tasks can take are left to Spark.
    """
    tasks = -(-stored_bytes(df) // TASK_BYTES)
    few = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks, *cols) if tasks > few else df.repartition(*cols)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column | str = "_line",
                   drop_order: bool = False, unique_order: bool = False, together: Sequence[str] = ()) -> DataFrame:
    """One whole row per key: the one with the largest ``order``. NULL key parts compare equal.

    ``unique_order`` promises that rows sharing an ``order`` value are copies
    (line numbers) and that a key has few rows. The rows then go to their key's
    task as they are and are sorted only there, so no task sorts a whole input
    split, and columns that nobody reads later are not even scanned.
    ``together`` names those of the keys whose rows share a task, by default
    all. Rows that arrive side by side then stay so, which makes both the
    shuffle and the stored table much smaller.
    """
    if not unique_order:
        return _pick(df, keys, order, "last", drop_order)
    latest_first = Window.partitionBy(*keys).orderBy((F.col(order) if isinstance(order, str) else order).desc())
    sent = bring_together(df, together) if together else df.repartition(*keys)
    kept = sent.withColumn("_age", F.row_number().over(latest_first)).where("_age = 1").drop("_age")
    return kept.drop(order) if drop_order and isinstance(order, str) else kept


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column | str = "_line",
                  drop_order: bool = False) -> DataFrame:
    """One whole row per key: the one with the smallest ``order`` (first arrival)."""
    return _pick(df, keys, order, "first", drop_order)


def append_distinct(existing: DataFrame, batch: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Union ``batch`` into ``existing`` (conformed by name) and drop whole-row repeats.

    NULLs compare equal; a corrected row stays beside its old version.
    ``together`` names columns whose equal rows are few enough to share a task. Repeats are then looked for only
    there, and no task has to remember every row of a whole input file.
    """
    conformed = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in existing.schema.fields])
    rows = existing.unionByName(conformed)
    return (bring_together(rows, together) if together else rows).distinct()
