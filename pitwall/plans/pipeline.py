"""Layer-to-layer jobs that write tables: bronze landing, silver build, gold build, exports,
the warehouse reload, the raw-table extraction and the gated end-to-end refresh.

Each writer returns small report rows; the data itself never passes through
the Spark driver. Row counts come from the written Parquet footers.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.operators.dedup import append_distinct
from pitwall.plans import checks, gold, silver, star
from pitwall.plans.flatten import FLATTENERS
from pitwall.schemas import RAW_DDL, raw_schema
from pitwall.session import run_concurrently, stage_table
from pitwall.sources.catalog import commit, publish, read_table, read_tables, read_version, write_version
from pitwall.sources.delimited import path_exists, read_delimited, write_delimited
from pitwall.sources.jdbc import query_jdbc, read_jdbc, write_jdbc_reload

LOG = logging.getLogger(__name__)
BRONZE_NULL = "\\N"
ROW_COUNTS = "table_name STRING, rows_in BIGINT, rows_out BIGINT"
SILVER_TABLES = ["races", "drivers", "circuits", "race_results", "qualifying", "pit_stops", "lap_times"]
GOLD_TABLES = ["dim_drivers", "dim_circuits", "dim_races", "fact_race_results", "fact_lap_times",
               "fact_pit_stops", "agg_driver_season_stats", "agg_constructor_season_stats", "agg_circuit_stats"]
STAR_DIMENSIONS = ["star_dim_drivers", "star_dim_constructors", "star_dim_circuits", "star_dim_races",
                   "star_dim_dates"]
DIMENSION_KEYS = dict(zip(STAR_DIMENSIONS, ["driver_key", "constructor_key", "circuit_key", "race_key", "date_key"]))
STAR_FACTS = ["star_fact_results", "star_fact_lap_times", "star_fact_pit_stops", "star_fact_qualifying"]


def write_table(df: DataFrame, root: str, name: str) -> int:
    """Make ``df`` the new version of table ``name`` below ``root``; return its row count, read from the
    written files' footers rather than by recomputing ``df``."""
    version = publish(df.sparkSession, root, {name: df})
    return read_table(df.sparkSession, root, name, version=version).count()


# ---------------------------------------------------------------- bronze

def land_bronze(spark: SparkSession, sources: dict[str, Callable[[], DataFrame] | None], target: str,
                force: bool = False) -> DataFrame:
    """Land each raw table as header-led delimited text under ``target/<table>``.

    ``sources`` maps a table name to a callable giving its frame, or to None
    when the source is missing. Values are written unchanged, NULL as ``\\N``;
    the files are gzipped, since plain text takes several times the space.
    An existing target is skipped unless ``force``.
    """
    rows = []
    for name, load in sources.items():
        path = f"{target.rstrip('/')}/{name}"
        if load is None or (not force and path_exists(spark, path)):
            rows.append((name, "skipped", 0))
            continue
        written = write_delimited(load(), path, null_value=BRONZE_NULL, compression="gzip")
        rows.append((name, "landed", written))
    return spark.createDataFrame(rows, "dataset STRING, action STRING, rows BIGINT")


def read_bronze(spark: SparkSession, bronze: str, name: str) -> DataFrame:
    """Read a landed bronze table with its extract schema (columns bind by position)."""
    return read_delimited(spark, f"{bronze.rstrip('/')}/{name}", StructType.fromDDL(RAW_DDL[name]),
                          null_value=BRONZE_NULL)


# ---------------------------------------------------------------- silver

def silver_refresh(spark: SparkSession, raw: dict[str, DataFrame], target: str,
                   source: str = silver.DEFAULT_SOURCE, at: _dt.datetime | None = None) -> DataFrame:
    """Clean and replace the seven silver tables with one shared load time; report rows in and out.

    A failing table fails the whole job.
    """
    at = at or silver.load_time()

    def build(name):
        cleaned = silver.CLEANERS[name](raw[name], source=source, at=at)
        rows_out = write_table(cleaned, target, name)
        return raw[name].count(), rows_out

    done = run_concurrently({name: (lambda n=name: build(n)) for name in SILVER_TABLES})
    rows = [(name, *done[name]) for name in SILVER_TABLES]
    return spark.createDataFrame(rows, ROW_COUNTS)


# ---------------------------------------------------------------- gold

def gold_table(name: str, silver_table: Callable[[str], DataFrame],
               gold_table_of: Callable[[str], DataFrame]) -> DataFrame:
    """One gold table as a lazy frame, asking only for the silver and gold tables it reads."""
    if name == "dim_drivers":
        return gold.dim_drivers(silver_table("drivers"))
    if name == "dim_circuits":
        return gold.dim_circuits(silver_table("circuits"))
    if name == "dim_races":
        return gold.dim_races(silver_table("races"))
    if name == "fact_race_results":
        return gold.fact_race_results(silver_table("race_results"), silver_table("qualifying"))
    if name == "fact_lap_times":
        return gold.fact_lap_times(silver_table("lap_times"))
    if name == "fact_pit_stops":
        return gold.fact_pit_stops(silver_table("pit_stops"))
    if name == "agg_driver_season_stats":
        return gold.agg_driver_season_stats(gold_table_of("fact_race_results"))
    if name == "agg_constructor_season_stats":
        return gold.agg_constructor_season_stats(gold_table_of("fact_race_results"))
    if name == "agg_circuit_stats":
        return gold.agg_circuit_stats(gold_table_of("dim_races"), gold_table_of("fact_lap_times"))
    raise KeyError(name)


def gold_tables(silver_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The nine gold tables as lazy frames over the silver frames."""
    built: dict[str, DataFrame] = {}

    def of(name: str) -> DataFrame:
        if name not in built:
            built[name] = gold_table(name, silver_tables.__getitem__, of)
        return built[name]

    return {name: of(name) for name in GOLD_TABLES}


def build_gold(spark: SparkSession, silver_tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the nine gold tables and make them current together; a failure leaves all of the old ones.

    The aggregates read the written facts, not a recomputation.
    """
    base, aggregates = gold_tables(silver_tables), GOLD_TABLES[6:]
    entries = run_concurrently({n: (lambda n=n: write_version(base[n], target, n)) for n in GOLD_TABLES[:6]})
    written = {n: read_version(spark, target, e) for n, e in entries.items()}
    entries |= run_concurrently({n: (lambda n=n: write_version(gold_table(n, silver_tables.get, written.get), target, n))
                                 for n in aggregates})
    version = commit(spark, target, entries)
    rows = [(n, t.count()) for n, t in read_tables(spark, target, GOLD_TABLES, version).items()]
    return spark.createDataFrame(rows, "table_name STRING, rows BIGINT")


def export_csv(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each table as header-led CSV under ``target/<name>``; NULL is an empty field.

    Every table is attempted; if any failed, an error naming them is raised
    after the rest were written.
    """
    def attempt(name, df):
        try:
            return write_delimited(df, f"{target.rstrip('/')}/{name}", null_value=""), None
        except Exception as exc:
            LOG.exception("export of %s failed", name)
            return None, f"{name}: {exc}"

    done = run_concurrently({name: (lambda n=name, d=df: attempt(n, d)) for name, df in tables.items()})
    rows = [(name, done[name][0]) for name in tables if done[name][1] is None]
    failed = [done[name][1] for name in tables if done[name][1] is not None]
    if failed:
        raise RuntimeError("export failed for " + "; ".join(failed))
    return spark.createDataFrame(rows, "table_name STRING, rows BIGINT")


# ---------------------------------------------------------------- extraction

def extract_raw_tables(spark: SparkSession, existing: dict[str, DataFrame], payloads: DataFrame,
                       target: str) -> DataFrame:
    """Flatten all landed pages and append them to the eight raw tables without whole-row repeats.

    The appended tables are written under ``target/<table>``. The flattened
    rows are stored first, so each page is parsed once; counts come from the
    stored files.
    """
    def extract(name):
        before = existing[name].select(*raw_schema(name, with_line=False).fieldNames())
        new = stage_table(FLATTENERS[name](payloads), f"new_{name}")
        race = [c for c in ("season", "round") if c in before.columns]
        rows_after = write_table(append_distinct(before, new, together=race), target, name)
        return before.count(), new.count(), rows_after

    done = run_concurrently({name: (lambda n=name: extract(n)) for name in FLATTENERS})
    rows = [(name, *counts) for name, counts in done.items()]
    return spark.createDataFrame(rows, "table_name STRING, rows_before BIGINT, rows_new BIGINT, rows_after BIGINT")


# ---------------------------------------------------------------- warehouse

class LakeTarget:
    """A warehouse target of Parquet tables in a folder: a reload replaces each table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def reload(self, df: DataFrame, table: str) -> None:
        publish(self.spark, self.root, {table: df})

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.root, table)

    def count(self, table: str) -> int:
        return self.read(table).count()


class JdbcTarget:
    """A relational warehouse reached by JDBC: truncate, then insert in batches of 500 rows."""

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None, batch_size: int = 500):
        self.spark, self.url, self.properties, self.batch_size = spark, url, properties or {}, batch_size

    def reload(self, df: DataFrame, table: str) -> None:
        nan_free = df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if t in ("double", "float") else F.col(c)
                               for c, t in df.dtypes])
        write_jdbc_reload(nan_free, self.url, table, self.batch_size, self.properties)

    def read(self, table: str) -> DataFrame:
        return read_jdbc(self.spark, self.url, table, self.properties, key=DIMENSION_KEYS.get(table))

    def count(self, table: str) -> int:
        return query_jdbc(self.spark, self.url, f"SELECT count(*) AS n FROM {table}", self.properties).first()[0]


def warehouse_reload(spark: SparkSession, raw: dict[str, DataFrame], target) -> DataFrame:
    """Reload the star: dimensions first, then facts keyed by the dimension keys read back.

    ``target`` is a :class:`LakeTarget` or :class:`JdbcTarget`. Reports the
    row count read back from each table.
    """
    dims = star.star_dimensions(raw)
    names = dict(zip(STAR_DIMENSIONS, ["drivers", "constructors", "circuits", "races", "dates"]))
    back = {}
    for table, short in names.items():
        target.reload(dims[short], table)
        back[short] = target.read(table)
    facts = {
        "star_fact_results": star.star_fact_results(raw["race_results"], raw["races"], back),
        "star_fact_lap_times": star.star_fact_lap_times(raw["lap_times"], back),
        "star_fact_pit_stops": star.star_fact_pit_stops(raw["pit_stops"], back),
        "star_fact_qualifying": star.star_fact_qualifying(raw["qualifying"], back),
    }
    for table, df in facts.items():
        target.reload(df, table)
    rows = [(t, target.count(t)) for t in STAR_DIMENSIONS + STAR_FACTS]
    return spark.createDataFrame(rows, "table_name STRING, rows_loaded BIGINT")


# ---------------------------------------------------------------- gated refresh

STAGES = ["bronze", "silver", "quality_gate", "gold", "gold_tests", "export"]


class RefreshFailed(RuntimeError):
    """Raised by the end-to-end refresh when a stage failed; carries the stage report."""

    def __init__(self, report):
        super().__init__("refresh failed: " + ", ".join(f"{s}={st}" for s, st, _ in report))
        self.report = report


def failing_when(report: DataFrame, failed, name: str, status: str) -> DataFrame:
    """The report unless some row has ``failed``; then :class:`RefreshFailed` with those rows."""
    rows = [(r[0], r[1], 0) for r in report.where(failed).select(name, status).collect()]
    if rows:
        raise RefreshFailed(rows)
    return report


def gated_refresh(spark: SparkSession, raw_sources: dict[str, Callable[[], DataFrame] | None], lake: str,
                  source: str = silver.DEFAULT_SOURCE, raise_on_failure: bool = True) -> DataFrame:
    """Forced bronze landing, silver build, quality gate, gold build and tests, then CSV export.

    Stops at the first failed stage; later stages are 'skipped'. A closed gate
    leaves existing gold tables untouched. With ``raise_on_failure`` a failed
    stage raises :class:`RefreshFailed` after the report is built.
    """
    lake = lake.rstrip("/")
    bronze, silver_dir, gold_dir = f"{lake}/bronze", f"{lake}/silver", f"{lake}/gold"
    report: list[tuple[str, str, int]] = []

    def run(stage: str, body: Callable[[], int]) -> bool:
        if any(status != "ok" for _, status, _ in report):
            report.append((stage, "skipped", 0))
            return False
        try:
            written = body()
        except Exception:
            LOG.exception("refresh stage %s failed", stage)
            report.append((stage, "failed", 0))
            return False
        if written is None:
            report.append((stage, "failed", 0))
            return False
        report.append((stage, "ok", int(written)))
        return True

    def do_bronze():
        landed = land_bronze(spark, raw_sources, bronze, force=True).collect()
        return sum(r["rows"] for r in landed)

    def do_silver():
        raw = {n: read_bronze(spark, bronze, n) for n in SILVER_TABLES}
        out = silver_refresh(spark, raw, silver_dir, source=source).collect()
        return sum(r["rows_out"] for r in out)

    def do_gate():
        tables = {}

        def suite(name, fn):
            return lambda: fn(tables.setdefault(name, read_table(spark, silver_dir, name)))
        gate = checks.quality_gate(spark, {n: suite(n, fn) for n, fn in checks.SILVER_SUITES.items()}).collect()
        return 0 if all(r["gate_open"] for r in gate) else None

    def do_gold():
        out = build_gold(spark, read_tables(spark, silver_dir, SILVER_TABLES), gold_dir).collect()
        return sum(r["rows"] for r in out)

    def do_gold_tests():
        results = checks.validate_gold(read_tables(spark, gold_dir, GOLD_TABLES)).collect()
        return 0 if all(r["passed"] for r in results) else None

    def do_export():
        out = export_csv(spark, read_tables(spark, gold_dir, GOLD_TABLES), f"{lake}/exports/gold").collect()
        return sum(r["rows"] for r in out)

    for stage, body in zip(STAGES, [do_bronze, do_silver, do_gate, do_gold, do_gold_tests, do_export]):
        run(stage, body)
    if raise_on_failure and any(status == "failed" for _, status, _ in report):
        raise RefreshFailed(report)
    return spark.createDataFrame(report, "stage STRING, status STRING, rows_written BIGINT")

