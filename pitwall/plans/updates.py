"""Updates of the silver and gold layers: merging newly fetched pages, comparing releases, keeping every version of a record.

A merge reads and rewrites only the parts (seasons) that new rows fall into, and keeps the stored row, lineage
included, wherever the new one says the same.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import race_id
from pitwall.plans import silver
from pitwall.plans.flatten import ARRIVAL, FLATTENERS
from pitwall.schemas import raw_schema
from pitwall.session import drop_staged, run_concurrently, stage_table
from pitwall.sources.catalog import PART, publish_parts, read_table
from pitwall.sources.tables import conform

LINEAGE = ["_source", "_ingested_at"]
MERGE_REPORT = "table_name STRING, inserted BIGINT, updated BIGINT, unchanged BIGINT"
GOLD_KEYS = {
    "dim_drivers": ["driver_id"], "dim_circuits": ["circuit_id"], "dim_races": ["season", "round"],
    "fact_race_results": ["season", "round", "driver_id"], "fact_lap_times": ["season", "round", "driver_id", "lap_number"],
    "fact_pit_stops": ["season", "round", "driver_id", "stop_number"], "agg_driver_season_stats": ["season", "driver_id"],
    "agg_constructor_season_stats": ["season", "constructor_id"], "agg_circuit_stats": ["circuit_id", "country"],
}
DIMENSIONS = ["races", "drivers", "circuits"]


def _season_part(df: DataFrame) -> DataFrame:
    """Name each row's part: its season, or one part for tables without seasons."""
    return df.withColumn(PART, F.coalesce(F.col("season").cast("string"), F.lit("none")) if "season" in df.columns else F.lit("all"))


def store_in_parts(spark: SparkSession, root: str, name: str, df: DataFrame) -> None:
    """Replace a silver table, kept season by season so that :func:`merge_rows` can update parts of it."""
    publish_parts(spark, root, name, _season_part(df), others=False)


def new_silver_rows(payloads: DataFrame, name: str, source: str, at: _dt.datetime) -> DataFrame:
    """The cleaned rows that fetched pages hold for a silver table: of rows with one key, the latest arrival.

    Later fetches count as later, then later pages, then later places in a page.
    """
    listed_once = name in ("drivers", "circuits")
    flat = FLATTENERS[name](payloads) if listed_once else FLATTENERS[name](payloads, with_order=True)
    order = F.lit(0) if listed_once else F.col(ARRIVAL)
    typed = conform(flat, raw_schema(name, with_line=False)) if listed_once else flat.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in raw_schema(name, with_line=False).fields], ARRIVAL)
    return silver.CLEANERS[name](typed.withColumn("_line", order), source=source, at=at)


def _matched(old: DataFrame, new: DataFrame, keys: Sequence[str], compared: Sequence[Column], carried: Sequence[str]) -> DataFrame:
    """One row per key of either side, NULL parts equal: each side's compared and carried columns.

    A key has two rows at most, so rows go to their task as they are. Those of a race, stored side by side, stay so.
    """
    row = F.struct(F.struct(*compared).alias("compared"), F.struct(*carried).alias("carried"))
    both = old.select(*keys, row.alias("old"), F.lit(None).alias("new")).unionByName(
        new.select(*keys, F.lit(None).alias("old"), row.alias("new")))
    race = [k for k in ("season", "round") if {"season", "round"} <= {*keys}]
    return both.repartition(*(race or keys)).groupBy(*keys).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))


def merge_rows(spark: SparkSession, root: str, name: str, new: DataFrame, keys: Sequence[str]) -> tuple[int, int, int]:
    """Merge cleaned rows into a silver table kept in parts; the numbers of keys inserted, updated and left alone.

    New rows replace stored ones with their key. Parts in which nothing changes are not rewritten.
    """
    total, columns = read_table(spark, root, name).count(), new.columns
    new = stage_table(_season_part(new), f"new_{name}")
    parts = [r[PART] for r in new.select(PART).distinct().collect()]
    compared, keys_and_part = [F.col(c) for c in columns if c not in [*keys, *LINEAGE]], [*keys, PART]
    carried = [c for c in columns if c not in keys]
    both = _matched(_season_part(read_table(spark, root, name, parts=parts)), new, keys_and_part, compared, carried)
    state = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "old")
             .when(F.col("old.compared").eqNullSafe(F.col("new.compared")), "old").otherwise("updated"))
    merged = stage_table(both.select(*keys_and_part, state.alias("state"), "old", "new"), f"merged_{name}")
    counts = {r.state: r.n for r in merged.groupBy("state").agg(F.count(F.lit(1)).alias("n")).collect()}
    changed = merged.where("state <> 'old'").select(PART).distinct()
    row = F.when(F.col("state") == "old", F.col("old.carried")).otherwise(F.col("new.carried"))
    if counts.get("inserted", 0) + counts.get("updated", 0):
        kept = merged.join(changed, PART, "left_semi").withColumn("row", row)
        publish_parts(spark, root, name, kept.select(*[c if c in keys else F.col(f"row.{c}").alias(c) for c in columns], PART))
    drop_staged(new, merged)
    inserted, updated = counts.get("inserted", 0), counts.get("updated", 0)
    return inserted, updated, total - updated


def merge_pages(spark: SparkSession, payloads: DataFrame, root: str, source: str = silver.DEFAULT_SOURCE,
                at: _dt.datetime | None = None) -> DataFrame:
    """Merge fetched pages into the seven silver tables below ``root``; what was inserted, updated and left alone in each.

    Merging the same pages once more changes nothing.
    """
    at = at or silver.load_time()
    done = run_concurrently({n: (lambda n=n: merge_rows(spark, root, n, new_silver_rows(payloads, n, source, at), silver.SILVER_KEYS[n]))
                             for n in silver.CLEANERS})
    return spark.createDataFrame([(n, *counts) for n, counts in done.items()], MERGE_REPORT)


def _comparable(df: DataFrame, column: str) -> Column:
    return F.col(column).cast("double") if dict(df.dtypes)[column] in ("float", "double") else F.col(column)


def compare_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of counts: rows before and after, keys added and removed, and keys whose other columns changed.

    Floating-point numbers are equal within 1e-9 of the larger one, since sums may be added up in another order.
    """
    others = [c for c in old.columns if c not in keys]
    both = _matched(old, new, keys, [_comparable(old, c).alias(c) for c in others], [*keys])

    def differs(column: str) -> Column:
        a, b = F.col(f"old.compared.{column}"), F.col(f"new.compared.{column}")
        same = a.eqNullSafe(b)
        if dict(old.dtypes)[column] in ("float", "double"):
            same |= F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        return ~same

    has_old, has_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    changed = F.lit(False)
    for column in others:
        changed |= differs(column)
    return both.agg(F.count_if(has_old).alias("rows_before"), F.count_if(has_new).alias("rows_after"),
                    F.count_if(~has_old).alias("added"), F.count_if(~has_new).alias("removed"),
                    F.count_if(has_old & has_new & changed).alias("changed"))


def compare_releases(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """:func:`compare_tables` for each gold table, with its ``table_name``."""
    found = None
    for name, keys in GOLD_KEYS.items():
        row = compare_tables(old[name], new[name], keys).select(F.lit(name).alias("table_name"), "*")
        found = row if found is None else found.unionByName(row)
    return found


def record_versions(raw: DataFrame, name: str) -> DataFrame:
    """Every version of a dimension's records: the cleaned columns, ``record_key``, ``version``, ``first_line``,
    ``next_line`` (NULL for the current version) and ``changed_columns``.

    In order of arrival, a version begins where any cleaned column differs from the row before; a state that returns
    later is a version of its own.
    """
    keys = silver.SILVER_KEYS[name]
    cleaned = silver.clean_columns(raw, name)
    columns = [c for c in cleaned.columns if c != "_line"]
    others = sorted(c for c in columns if c not in keys)
    arrival = Window.partitionBy(*keys).orderBy("_line")
    row = F.struct(*others)
    before = F.lag(row).over(arrival)
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), c) for c in others]), lambda c: c.isNotNull())
    starts = (cleaned.withColumns({"_before": before, "_place": F.row_number().over(arrival)})
              .withColumn("changed_columns", F.when(F.col("_place") == 1, F.array().cast("array<string>")).otherwise(changed))
              .where((F.col("_place") == 1) | (F.size("changed_columns") > 0)))
    key = race_id("season", "round") if name == "races" else F.col(keys[0])
    return starts.select(key.alias("record_key"), F.row_number().over(arrival).alias("version"), F.col("_line").alias("first_line"),
                         F.lead("_line").over(arrival).alias("next_line"), "changed_columns", *columns)
