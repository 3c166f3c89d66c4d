"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.staging import stage_table


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang every node's larger (or smaller) neighbours on its smallest neighbour."""
    both = edges.select("a", "b")
    both = both.union(edges.select("b", "a")) if larger else both
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    side = F.col("b") > F.col("a") if larger else F.col("b") <= F.col("a")
    hung = both.where(side).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (hung if larger else hung.union(least.select("a", F.col("m").alias("b")))).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with; roots themselves are left out.

    ``edges`` holds whole-number columns ``a`` and ``b``. Each round hangs all nodes on smaller ones, so
    a number of rounds near the logarithm of the longest path does; the driver only compares checksums.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    now, before = stage_table(ordered, "edges"), None
    while True:
        check = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if check == before or not check[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = check
        turned = _star(now, larger=True).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        now = stage_table(_star(turned, larger=False), "edges")
