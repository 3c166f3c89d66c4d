"""Dense 1..n numbering and ranking in a global order, without a single-task window.

A window with no partition runs in one task. :func:`number_rows` instead
splits the rows into fixed-width ranges of a numeric (or date) key, numbers
rows inside each range with a window partitioned by range, and adds each
range's offset, a running total over the small per-range count table.
A row's range is a pure function of its key, so every recomputation of the
plan, for instance after an executor is lost, assigns the same numbers, and
no extra pass over the data is needed to find bounds. Keys are unique in the
data this numbers (line numbers, distinct dates), so a range of width w
never holds more than w rows, and the count table never has more rows than
either the input or the key span divided by w.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

BUCKET_WIDTH = 1 << 20

_BUCKET = "_numbering_bucket"
_INDEX = "_numbering_index"
_COUNT = "_numbering_count"
_OFFSET = "_numbering_offset"
_KEY = "_numbering_key"


def number_rows(df: DataFrame, key: str, name: str, bucket_width: int = BUCKET_WIDTH,
                first: bool = True) -> DataFrame:
    """Add ``name`` = 1..n in ascending ``key`` (a unique numeric or date column); columns kept.

    Each window task sorts at most ``bucket_width`` rows, and the offset
    table has one small row per non-empty key range, so Spark broadcasts it while it is small.
    """
    original = df.columns
    width = int(bucket_width)
    k = F.unix_date(F.col(key)) if isinstance(df.schema[key].dataType, DateType) else F.col(key)
    keyed = df.withColumn(_KEY, k.cast("long"))
    bucket = F.expr(f"({_KEY} - pmod({_KEY}, {width}L)) div {width}L")
    bucketed = keyed.withColumn(_BUCKET, bucket)
    in_bucket = Window.partitionBy(_BUCKET).orderBy(_KEY)
    indexed = bucketed.withColumn(_INDEX, F.row_number().over(in_bucket))
    counts = bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias(_COUNT))
    running = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_BUCKET, F.coalesce(F.sum(_COUNT).over(running), F.lit(0)).alias(_OFFSET))
    numbered = (indexed.join(offsets, _BUCKET, "inner")
                .withColumn(name, (F.col(_OFFSET) + F.col(_INDEX)).cast("bigint")))
    cols = [name, *original] if first else [*original, name]
    return numbered.select(*cols)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``limit`` after ``orderBy`` keeps at most ``k`` rows per partition before
    merging, so the final single-partition rank window sees at most ``k`` rows.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    limited = df.orderBy(*order_cols).limit(int(k))
    ranked = limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_cols)))
    return ranked.select(rank_name, *df.columns)


def rank_bounded(df: DataFrame, order: Sequence[Column | str], rank_name: str = "rank") -> DataFrame:
    """Every row with its 1-based position in ``order``, in one window task.

    Only for inputs whose size is bounded by the domain, not by the data
    volume: one row per circuit, or the laps of a single race.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranked = df.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_cols)))
    return ranked.select(rank_name, *df.columns)
