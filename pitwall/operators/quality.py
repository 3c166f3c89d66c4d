"""Data-quality rules evaluated as Spark aggregations.

Each rule reports ``(table_name, check, evaluated, violations, passed)``.
Null and range rules share one pass over the table; key rules group by the
key with map-side partial counts. Only one summary row per rule reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_DDL = "table_name STRING, check STRING, evaluated BIGINT, violations BIGINT, passed BOOLEAN"


@dataclass(frozen=True)
class NotNull:
    """No NULL among the rows in scope (all rows, or those matching ``where``)."""
    column: str
    where: Column | None = None
    name: str | None = None


@dataclass(frozen=True)
class Between:
    """Share of non-NULL values inside ``[low, high]`` is at least ``mostly``; no values passes."""
    column: str
    low: float
    high: float
    mostly: float = 1.0
    name: str | None = None


@dataclass(frozen=True)
class UniqueKey:
    """Rows beyond the first per composite key (NULL parts compare equal) must be zero."""
    columns: tuple
    name: str = "unique_key"


@dataclass(frozen=True)
class UniqueColumn:
    """No non-NULL value may occur more than once; violations count such values."""
    column: str
    name: str | None = None


def _row(table: str, check: str, evaluated: Column, violations: Column, passed: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                    evaluated.cast("bigint").alias("evaluated"),
                    violations.cast("bigint").alias("violations"), passed.alias("passed"))


def run_checks(df: DataFrame, table: str, checks: Sequence) -> DataFrame:
    """Evaluate ``checks`` on ``df``; one report row per check, in the given order."""
    single_pass = []
    for i, chk in enumerate(checks):
        if isinstance(chk, NotNull):
            scope = chk.where if chk.where is not None else F.lit(True)
            single_pass.append((i, chk.name or f"not_null_{chk.column}",
                                F.count_if(scope), F.count_if(scope & F.col(chk.column).isNull()), None))
        elif isinstance(chk, Between):
            c = F.col(chk.column)
            single_pass.append((i, chk.name or f"between_{chk.column}", F.count(c),
                                F.count_if(c.isNotNull() & ~c.between(chk.low, chk.high)), chk.mostly))
    parts: list[DataFrame] = []
    if single_pass:
        aggs = []
        for i, _, ev, vi, _ in single_pass:
            aggs += [ev.alias(f"e{i}"), vi.alias(f"v{i}")]
        totals = df.agg(*aggs)
        rows = []
        for i, check, _, _, mostly in single_pass:
            e, v = F.col(f"e{i}"), F.col(f"v{i}")
            if mostly is None:
                passed = v == 0
            else:
                passed = (e == 0) | (F.try_divide((e - v).cast("double"), e.cast("double")) >= F.lit(mostly))
            rows.append(F.struct(F.lit(i).alias("i"), _row(table, check, e, v, passed).alias("r")))
        parts.append(totals.select(F.inline(F.array(*rows))).select("i", "r.*"))
    for i, chk in enumerate(checks):
        if isinstance(chk, UniqueKey):
            per_key = df.groupBy(*chk.columns).agg(F.count(F.lit(1)).alias("n"))
            summary = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("e"), F.count(F.lit(1)).alias("k"))
            v = F.col("e") - F.col("k")
            parts.append(summary.select(F.lit(i).alias("i"),
                                        _row(table, chk.name, F.col("e"), v, v == 0).alias("r")).select("i", "r.*"))
        elif isinstance(chk, UniqueColumn):
            c = F.col(chk.column)
            per_value = df.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
            summary = per_value.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("e"),
                                    F.count_if(F.col("n") > 1).alias("v"))
            parts.append(summary.select(F.lit(i).alias("i"),
                                        _row(table, chk.name or f"unique_{chk.column}", F.col("e"), F.col("v"),
                                             F.col("v") == 0).alias("r")).select("i", "r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("i").drop("i")
