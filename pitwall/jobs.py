"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Each job reads
the raw tables it needs (``<root>/<table>.parquet``), builds its plan from
the library's DataFrame functions, writes the tables its layer owns under
the lakehouse folder (see :func:`pitwall.session.lake_dir`), and returns its
result lazily where it can.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.dedup import append_distinct
from pitwall.plans import checks, features, flatten, gold, models, pipeline, reports, silver, star, strength, updates
from pitwall.schemas import RAW_TABLES, raw_schema
from pitwall.session import drop_staged, lake_dir, run_concurrently, stage_table
from pitwall.sources.catalog import publish, read_table, read_tables
from pitwall.sources.delimited import path_exists, read_named_text, write_delimited
from pitwall.sources.inference import profile_columns
from pitwall.sources.tables import read_lap_event_records, read_payloads, read_raw, table_path
from pitwall.streaming import lap_events, live_laps

# (fact, raw table) pairs each warehouse fact reads besides its dimensions
_FACT_TABLES = {("fact_results", "race_results"), ("fact_results", "races"), ("fact_lap_times", "lap_times"),
                ("fact_pit_stops", "pit_stops"), ("fact_qualifying", "qualifying")}


class Sources:
    """Lazy frames of one run over a folder of raw tables, built once and shared by a job's plan.

    ``gold`` holds gold tables that are already written and need not be built again.
    """

    def __init__(self, spark: SparkSession, root: str, source: str = silver.DEFAULT_SOURCE,
                 at: _dt.datetime | None = None, gold: dict[str, DataFrame] | None = None):
        self.spark, self.root, self.source = spark, root, source
        self.at = at or silver.load_time()
        self._cache: dict = {("gold", name): table for name, table in (gold or {}).items()}

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def raw(self, name: str) -> DataFrame:
        return self._memo(("raw", name), lambda: read_raw(self.spark, self.root, name))

    def raw_all(self) -> dict[str, DataFrame]:
        return {n: self.raw(n) for n in RAW_TABLES}

    def payloads(self) -> DataFrame:
        return self._memo("payloads", lambda: read_payloads(self.spark, self.root))

    def silver(self, name: str) -> DataFrame:
        return self._memo(("silver", name),
                          lambda: silver.CLEANERS[name](self.raw(name), source=self.source, at=self.at))

    def gold(self, name: str) -> DataFrame:
        """One gold table as a lazy frame, building only the silver and gold plans it reads."""
        return self._memo(("gold", name), lambda: pipeline.gold_table(name, self.silver, self.gold))

    def star_dim(self, name: str) -> DataFrame:
        """One warehouse dimension, reading only the raw table it is built from."""
        table = star.DIMENSION_BUILDERS[name][0]
        return self._memo(("star_dim", name), lambda: star.star_dimension(name, {table: self.raw(table)}))

    def star_dim_stored(self, name: str) -> DataFrame:
        """A dimension staged as Parquet in the shared checkpoint folder, for plans that scan it
        several times (the constraint checks) instead of recomputing its numbering."""
        return self._memo(("star_dim_stored", name), lambda: stage_table(self.star_dim(name), f"dim_{name}"))

    def star_fact(self, name: str, stored_dims: bool = False) -> DataFrame:
        """One warehouse fact, building only the dimensions it looks keys up in."""
        dim = self.star_dim_stored if stored_dims else self.star_dim
        dims = {d: dim(d) for d in star.FACT_DIMENSIONS[name]}
        raw = {t: self.raw(t) for t in ("race_results", "races", "lap_times", "pit_stops", "qualifying")
               if (name, t) in _FACT_TABLES}
        return star.star_fact(name, raw, dims)

    def features(self) -> DataFrame:
        return self._memo("features", lambda: features.race_feature_table(
            self.gold("fact_race_results"), self.gold("dim_races"), self.gold("agg_driver_season_stats"),
            self.gold("agg_constructor_season_stats"), self.gold("agg_circuit_stats")))

    def training(self) -> DataFrame:
        return self._memo("training", lambda: features.training_dataset(self.features()))


def _write_read(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name, version=publish(spark, root, {name: df}))


# ------------------------------------------------------------------ flattening and extraction

def flatten_race_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Raw race rows from the landed calendar pages."""
    return flatten.flatten_race_calendar(read_payloads(spark, root))


def flatten_race_results(spark: SparkSession, root: str) -> DataFrame:
    """Raw result rows from the landed result pages, named from the calendar pages."""
    return flatten.flatten_race_results(read_payloads(spark, root))


def flatten_qualifying(spark: SparkSession, root: str) -> DataFrame:
    """Raw qualifying rows from the landed qualifying pages."""
    return flatten.flatten_qualifying(read_payloads(spark, root))


def flatten_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    """Raw pit-stop rows from the landed pit-stop pages."""
    return flatten.flatten_pit_stops(read_payloads(spark, root))


def flatten_lap_times(spark: SparkSession, root: str) -> DataFrame:
    """Raw lap rows from the landed lap pages."""
    return flatten.flatten_lap_times(read_payloads(spark, root))


def flatten_drivers(spark: SparkSession, root: str) -> DataFrame:
    """One raw driver row per driver id from the landed driver pages."""
    return flatten.flatten_drivers(read_payloads(spark, root))


def flatten_constructors(spark: SparkSession, root: str) -> DataFrame:
    """One raw constructor row per constructor id from the landed constructor pages."""
    return flatten.flatten_constructors(read_payloads(spark, root))


def flatten_circuits(spark: SparkSession, root: str) -> DataFrame:
    """One raw circuit row per circuit id from the landed circuit pages."""
    return flatten.flatten_circuits(read_payloads(spark, root))


def extract_raw_tables(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Flatten every endpoint and append to the eight raw tables, written under ``<lake>/raw``."""
    src = Sources(spark, root)
    return pipeline.extract_raw_tables(spark, src.raw_all(), src.payloads(), f"{lake_dir(spark, lake, root)}/raw")


def pages_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """API pages that arrived broken or never arrived."""
    return flatten.pages_to_refetch(read_payloads(spark, root))


def append_distinct_results(spark: SparkSession, root: str) -> DataFrame:
    """Existing raw results plus the flattened result pages, whole-row repeats dropped."""
    existing = read_raw(spark, root, "race_results").select(*raw_schema("race_results", False).fieldNames())
    return append_distinct(existing, flatten.flatten_race_results(read_payloads(spark, root)))


def land_bronze(spark: SparkSession, root: str, lake: str | None = None, force: bool = False,
                target: str | None = None) -> DataFrame:
    """Land the eight raw tables as delimited text under ``<lake>/bronze`` (or ``target``)."""
    sources = {}
    for name in RAW_TABLES:
        exists = path_exists(spark, table_path(root, name))
        sources[name] = (lambda n=name: read_raw(spark, root, n)) if exists else None
    return pipeline.land_bronze(spark, sources, target or f"{lake_dir(spark, lake, root)}/bronze", force=force)


# ------------------------------------------------------------------ silver

def _silver_job(name: str):
    def job(spark: SparkSession, root: str, lake: str | None = None,
            source: str = silver.DEFAULT_SOURCE) -> DataFrame:
        raw, target = read_raw(spark, root, name), f"{lake_dir(spark, lake, root)}/silver"
        written = _write_read(spark, silver.CLEANERS[name](raw, source=source), target, name)
        counts = spark.createDataFrame([(name, raw.count(), written.count())], pipeline.ROW_COUNTS)
        publish(spark, target, {f"{name}_row_counts": counts})
        return written
    job.__name__ = f"silver_{name}"
    job.__doc__ = (f"Clean raw {name} and replace the silver {name} table; returns the written rows. The rows before and "
                   f"after cleaning are stored beside it as {name}_row_counts.")
    return job


silver_races = _silver_job("races")
silver_drivers = _silver_job("drivers")
silver_circuits = _silver_job("circuits")
silver_race_results = _silver_job("race_results")
silver_qualifying = _silver_job("qualifying")
silver_pit_stops = _silver_job("pit_stops")
silver_lap_times = _silver_job("lap_times")


def silver_refresh(spark: SparkSession, root: str, lake: str | None = None,
                   source: str = silver.DEFAULT_SOURCE) -> DataFrame:
    """Rebuild the seven silver tables with one load time; rows in and out per table."""
    raw = {n: read_raw(spark, root, n) for n in pipeline.SILVER_TABLES}
    return pipeline.silver_refresh(spark, raw, f"{lake_dir(spark, lake, root)}/silver", source=source)


def incremental_silver_update(spark: SparkSession, root: str, lake: str | None = None,
                              source: str = silver.DEFAULT_SOURCE) -> DataFrame:
    """Build the silver tables from the raw ones, merge the fetched API pages into them, and report what changed.

    On tables that are already there, :func:`pitwall.plans.updates.merge_pages` does the merge alone.
    """
    target = f"{lake_dir(spark, lake, root)}/silver"
    _store_silver(spark, root, target, source)
    return updates.merge_pages(spark, read_payloads(spark, root), target, source)


def _store_silver(spark: SparkSession, root: str, target: str, source: str) -> None:
    src = Sources(spark, root, source)
    run_concurrently({n: (lambda n=n: updates.store_in_parts(spark, target, n, src.silver(n))) for n in pipeline.SILVER_TABLES})


def dimension_history(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Every version of each race, driver and circuit record; the tables ``<lake>/history/<name>`` hold their columns."""
    target = f"{lake_dir(spark, lake, root)}/history"
    version = publish(spark, target, {n: updates.record_versions(read_raw(spark, root, n), n) for n in updates.DIMENSIONS})
    found = [t.select(F.lit(n).alias("table_name"), "record_key", "version", "first_line", "next_line", "changed_columns")
             for n, t in read_tables(spark, target, updates.DIMENSIONS, version).items()]
    return found[0].unionByName(found[1]).unionByName(found[2])


def validate_silver_results(spark: SparkSession, root: str) -> DataFrame:
    """The six silver results rules with counts and verdicts."""
    return checks.validate_silver_results(Sources(spark, root).silver("race_results"))


def validate_silver_lap_times(spark: SparkSession, root: str) -> DataFrame:
    """The four silver lap rules with counts and verdicts."""
    return checks.validate_silver_lap_times(Sources(spark, root).silver("lap_times"))


def quality_gate(spark: SparkSession, root: str, lake: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Refresh the silver results and laps tables, then run every silver suite on them.

    With ``raise_on_failure`` a closed gate raises :class:`pipeline.RefreshFailed`, so that a scheduled
    run ends as failed.
    """
    src = Sources(spark, root)
    silver_dir = f"{lake_dir(spark, lake, root)}/silver"
    for name in checks.SILVER_SUITES:
        publish(spark, silver_dir, {name: src.silver(name)})

    def suite(name, fn):
        return lambda: fn(read_table(spark, silver_dir, name))
    report = checks.quality_gate(spark, {n: suite(n, fn) for n, fn in checks.SILVER_SUITES.items()})
    return pipeline.failing_when(report, ~F.col("gate_open"), "suite", "status") if raise_on_failure else report


# ------------------------------------------------------------------ gold

def _gold_job(name: str):
    def job(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
        return _write_read(spark, Sources(spark, root).gold(name), f"{lake_dir(spark, lake, root)}/gold", name)
    job.__name__ = name
    job.__doc__ = f"Build and write the gold table {name} from the raw tables; returns the written rows."
    return job


gold_dim_drivers = _gold_job("dim_drivers")
gold_dim_circuits = _gold_job("dim_circuits")
gold_dim_races = _gold_job("dim_races")
gold_fact_race_results = _gold_job("fact_race_results")
gold_fact_lap_times = _gold_job("fact_lap_times")
gold_fact_pit_stops = _gold_job("fact_pit_stops")
agg_driver_season_stats = _gold_job("agg_driver_season_stats")
agg_constructor_season_stats = _gold_job("agg_constructor_season_stats")
agg_circuit_stats = _gold_job("agg_circuit_stats")


def validate_gold(spark: SparkSession, root: str, lake: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Write the gold tables, then run the eighteen gold rules on what was written.

    With ``raise_on_failure`` a broken rule raises :class:`pipeline.RefreshFailed`.
    """
    src, target = Sources(spark, root), f"{lake_dir(spark, lake, root)}/gold"
    pipeline.build_gold(spark, {n: src.silver(n) for n in pipeline.SILVER_TABLES}, target)
    report = checks.validate_gold(read_tables(spark, target, pipeline.GOLD_TABLES))
    return pipeline.failing_when(report, ~F.col("passed"), "table_name", "check") if raise_on_failure else report


def publish_gold_release(spark: SparkSession, root: str, lake: str | None = None,
                         source: str = silver.DEFAULT_SOURCE) -> DataFrame:
    """Publish the gold tables with the fetched API pages merged in, and report what differs from the release before.

    Both releases lie below ``<lake>/releases/gold``: readers find all nine tables of one of them, and the old one stays
    readable under its version number.
    """
    base = f"{lake_dir(spark, lake, root)}/releases"
    _store_silver(spark, root, f"{base}/silver", source)

    def release() -> dict[str, DataFrame]:
        pipeline.build_gold(spark, read_tables(spark, f"{base}/silver", pipeline.SILVER_TABLES), f"{base}/gold")
        return read_tables(spark, f"{base}/gold", pipeline.GOLD_TABLES)

    old = release()
    updates.merge_pages(spark, read_payloads(spark, root), f"{base}/silver", source)
    return updates.compare_releases(old, release())


def export_gold_csv(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Write the nine gold tables, then export each as CSV under ``<lake>/exports/gold``."""
    src = Sources(spark, root)
    lake = lake_dir(spark, lake, root)
    pipeline.build_gold(spark, {n: src.silver(n) for n in pipeline.SILVER_TABLES}, f"{lake}/gold")
    written = read_tables(spark, f"{lake}/gold", pipeline.GOLD_TABLES)
    return pipeline.export_csv(spark, written, f"{lake}/exports/gold")


def profile_exports(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Export the gold tables and the training set as CSV, and describe each column as a reader of the files sees it.

    The training set is built from the gold tables as they were just written.
    """
    base = lake_dir(spark, lake, root)
    folder = f"{base}/exports"
    export_gold_csv(spark, root, lake)
    _export_training(Sources(spark, root, gold=read_tables(spark, f"{base}/gold", pipeline.GOLD_TABLES)), folder)
    found = None
    for name, path in [*((n, f"{folder}/gold/{n}") for n in pipeline.GOLD_TABLES), ("training_dataset", f"{folder}/training_dataset")]:
        profile = profile_columns(read_named_text(spark, path)).select(F.lit(name).alias("table_name"), "*")
        found = profile if found is None else found.unionByName(profile)
    return found


def gated_refresh(spark: SparkSession, root: str, lake: str | None = None,
                  raise_on_failure: bool = False) -> DataFrame:
    """The whole refresh (bronze, silver, gate, gold, gold tests, export) with a status per stage."""
    sources = {n: (lambda n=n: read_raw(spark, root, n)) for n in RAW_TABLES}
    return pipeline.gated_refresh(spark, sources, lake_dir(spark, lake, root), raise_on_failure=raise_on_failure)


def championship_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The points leader of every season's drivers' championship."""
    return reports.championship_leaders(Sources(spark, root).gold("agg_driver_season_stats"))


# ------------------------------------------------------------------ warehouse star

def _star_dim_job(short: str, name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return Sources(spark, root).star_dim(short)
    job.__name__ = name
    job.__doc__ = f"The warehouse dimension {name} built from the raw tables."
    return job


star_dim_drivers = _star_dim_job("drivers", "star_dim_drivers")
star_dim_constructors = _star_dim_job("constructors", "star_dim_constructors")
star_dim_circuits = _star_dim_job("circuits", "star_dim_circuits")
star_dim_races = _star_dim_job("races", "star_dim_races")
star_dim_dates = _star_dim_job("dates", "star_dim_dates")


def star_fact_results(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse results fact with five surrogate foreign keys."""
    return Sources(spark, root).star_fact("fact_results")


def star_fact_lap_times(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse lap fact over every raw lap row."""
    return Sources(spark, root).star_fact("fact_lap_times")


def star_fact_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse pit-stop fact over every raw stop row."""
    return Sources(spark, root).star_fact("fact_pit_stops")


def star_fact_qualifying(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse qualifying fact over every raw qualifying row."""
    return Sources(spark, root).star_fact("fact_qualifying")


def star_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of every declared constraint of the nine warehouse tables.

    Each table is scanned by several checks, so dimensions and facts are
    staged once as Parquet in the shared checkpoint folder first; each check
    then reads only the columns it tests. The copies go once the report is stored.
    """
    src = Sources(spark, root)
    tables = run_concurrently({f"dim_{k}": (lambda d=k: src.star_dim_stored(d)) for k in star.DIMENSION_BUILDERS})
    tables.update(run_concurrently({k: (lambda f=k: stage_table(src.star_fact(f, stored_dims=True), f))
                                    for k in star.FACT_DIMENSIONS}))
    report = stage_table(checks.star_constraint_check(tables), "constraints")
    drop_staged(*tables.values())
    return report


def warehouse_reload(spark: SparkSession, root: str, lake: str | None = None, url: str | None = None,
                     properties: dict | None = None) -> DataFrame:
    """Reload the nine warehouse tables: into a JDBC database when ``url`` is given, else into
    Parquet tables under ``<lake>/warehouse``; facts use keys read back from the loaded dimensions."""
    target = (pipeline.JdbcTarget(spark, url, properties) if url
              else pipeline.LakeTarget(spark, f"{lake_dir(spark, lake, root)}/warehouse"))
    return pipeline.warehouse_reload(spark, Sources(spark, root).raw_all(), target)


def career_points_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest career point totals by driver name, from the warehouse star."""
    src = Sources(spark, root)
    return reports.career_points(src.star_fact("fact_results"), src.star_dim("drivers"), 10)


# ------------------------------------------------------------------ reports

def season_standings_drivers(spark: SparkSession, root: str, season: int | None = None, k: int = 10) -> DataFrame:
    """Top drivers of a season (default the latest scored season) by points."""
    return reports.season_standings_drivers(Sources(spark, root).gold("agg_driver_season_stats"), season, k)


def season_standings_constructors(spark: SparkSession, root: str, season: int | None = None,
                                  k: int = 10) -> DataFrame:
    """Top constructors of a season (default the latest scored season) by points."""
    return reports.season_standings_constructors(
        Sources(spark, root).gold("agg_constructor_season_stats"), season, k)


def top_circuits(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Circuits that held the most races."""
    return reports.top_circuits(Sources(spark, root).gold("agg_circuit_stats"), k)


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headline counts."""
    src = Sources(spark, root)
    return reports.overview_kpis(src.gold("dim_races"), src.gold("fact_race_results"))


def points_trend(spark: SparkSession, root: str) -> DataFrame:
    """Points awarded per season."""
    return reports.points_trend(Sources(spark, root).gold("agg_driver_season_stats"))


def circuit_map_points(spark: SparkSession, root: str) -> DataFrame:
    """Circuits with coordinates and races held, for the map layer."""
    src = Sources(spark, root)
    return reports.circuit_map_points(src.gold("dim_circuits"), src.gold("agg_circuit_stats"))


def cumulative_points(spark: SparkSession, root: str) -> DataFrame:
    """Running championship totals round by round."""
    return reports.cumulative_points(Sources(spark, root).gold("fact_race_results"))


def top_winners(spark: SparkSession, root: str, seasons=None, k: int = 10) -> DataFrame:
    """Drivers with the most wins over the chosen seasons (default all)."""
    return reports.top_winners(Sources(spark, root).gold("agg_driver_season_stats"), seasons, k)


def constructor_pit_stop_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each team's pit-stop volume and speed per season, from the cleaned stops and results."""
    src = Sources(spark, root)
    return reports.constructor_pit_stop_stats(src.silver("pit_stops"), src.silver("race_results"))


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """How often each of two teammates out-qualified and out-finished the other, per season and team."""
    return reports.teammate_head_to_head(Sources(spark, root).gold("fact_race_results"))


def lap_time_consistency(spark: SparkSession, root: str) -> DataFrame:
    """How even each driver's clean laps were, per race."""
    src = Sources(spark, root)
    return reports.lap_time_consistency(src.gold("fact_lap_times"), src.silver("pit_stops"))


def lap_records(spark: SparkSession, root: str) -> DataFrame:
    """Every circuit ranked by its fastest lap."""
    return reports.lap_records(Sources(spark, root).gold("agg_circuit_stats"))


def stint_pace(spark: SparkSession, root: str) -> DataFrame:
    """The pace of every driver's stints between pit stops."""
    src = Sources(spark, root)
    return reports.stint_pace(src.gold("fact_lap_times"), src.silver("pit_stops"))


def sector_time_gaps(spark: SparkSession, root: str) -> DataFrame:
    """In which sector each driver loses time to the leader, lap by lap."""
    src = Sources(spark, root)
    return reports.sector_time_gaps(src.silver("lap_times"), src.raw("sector_times"))


def circuit_history_before_race(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each race's circuit from earlier races."""
    src = Sources(spark, root)
    return reports.circuit_history_before_race(src.gold("dim_races"), src.gold("fact_lap_times"))


def driver_strength_beyond_car(spark: SparkSession, root: str, shrink: float = 10.0) -> DataFrame:
    """The finish each driver could expect in an average car, over all seasons."""
    return strength.driver_strength(Sources(spark, root).gold("fact_race_results"), shrink)


# ------------------------------------------------------------------ lap events

def encode_lap_events(spark: SparkSession, root: str, season: int | None = None, round_: int | None = None,
                      publish_time: float | None = None, lake: str | None = None,
                      bootstrap_servers: str | None = None) -> DataFrame:
    """Encode one race's cleaned laps as lap messages and publish them.

    Defaults: the latest (season, round) that has cleaned laps, and the
    current time as the publish time. Messages go to Kafka when servers are
    given, else to ``<lake>/topics/lap_events``.
    """
    laps = Sources(spark, root).silver("lap_times")
    if season is None or round_ is None:
        latest = (laps.where(F.col("round").isNotNull()).select("season", "round")
                  .orderBy(F.desc("season"), F.desc("round")).first())
        if latest is None:
            raise ValueError("no cleaned laps to encode")
        season, round_ = latest["season"], latest["round"]
    publish_time = time.time() if publish_time is None else publish_time
    messages = stage_table(lap_events.encode_lap_events(laps, season, round_, publish_time), "messages")
    path = f"{lake_dir(spark, lake, root)}/topics/lap_events"
    lap_events.publish_lap_events(messages, path, bootstrap_servers=bootstrap_servers)
    return messages


def decode_lap_events(spark: SparkSession, root: str) -> DataFrame:
    """Decode every broker record of the lap feed."""
    return lap_events.decode_lap_events(read_lap_event_records(spark, root))


def event_landing_lag(spark: SparkSession, root: str) -> DataFrame:
    """How late records of the lap feed reach the broker, per partition, to size a watermark."""
    return lap_events.event_landing_lag(read_lap_event_records(spark, root))


def land_lap_event_stream(spark: SparkSession, root: str, lake: str | None = None,
                          bootstrap_servers: str | None = None, once: bool = True, **limits: int) -> DataFrame:
    """Stream the lap feed into ``<lake>/bronze/lap_events/<source id>`` and return the landed rows.

    The output and its checkpoint are named after the source, so one
    source's landing never mixes with another's; rerunning resumes from the
    checkpoint and adds nothing already landed. ``limits`` split a backlog into several batches, as in
    :func:`pitwall.streaming.lap_events.read_event_stream`.
    """
    source = table_path(root, "lap_events")
    tag = hashlib.sha1((bootstrap_servers or source).encode("utf-8")).hexdigest()[:12]
    base = f"{lake_dir(spark, lake, root)}/bronze/lap_events/{tag}"
    stream = lap_events.read_event_stream(spark, source, bootstrap_servers=bootstrap_servers, **limits)
    query = lap_events.land_event_stream(stream, f"{base}/data", f"{base}/_checkpoint", once=once)
    if once:
        query.awaitTermination()
    return spark.read.schema(lap_events_landed_schema()).parquet(f"{base}/data")


def _follow_laps(spark: SparkSession, root: str, table: str, lake: str | None, once: bool, **feed) -> str:
    """Run the live lap job on one feed; returns the folder of its tables, which are named after the feed."""
    source = table_path(root, table)
    tag = hashlib.sha1((feed.get("bootstrap_servers") or source).encode("utf-8")).hexdigest()[:12]
    base = f"{lake_dir(spark, lake, root)}/live_laps/{table}/{tag}"
    query = live_laps.run_live_laps(lap_events.read_event_stream(spark, source, topic=table, **feed), base, with_board=True, once=once)
    if once:
        query.awaitTermination()
    return base


def live_silver_laps(spark: SparkSession, root: str, lake: str | None = None, once: bool = True, **feed) -> DataFrame:
    """Stream the lap feed into cleaned laps, one row per driver lap; unusable records go to a quarantine table.

    ``feed`` names Kafka servers or limits a batch, as in :func:`pitwall.streaming.lap_events.read_event_stream`.
    Running it again resumes after the last record. With ``once=False`` it keeps running.
    """
    return live_laps.read_laps(spark, _follow_laps(spark, root, "lap_events", lake, once, **feed))


def live_race_board(spark: SparkSession, root: str, lake: str | None = None, once: bool = True, **feed) -> DataFrame:
    """The timing board of every race on the lap feed, brought up to date after every batch."""
    return live_laps.read_board(spark, _follow_laps(spark, root, "lap_events", lake, once, **feed))


def reconcile_streamed_laps(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Every lap on which last season's live feed and the batch laps of the same races disagree."""
    streamed = live_laps.read_laps(spark, _follow_laps(spark, root, "lap_event_archive", lake, once=True))
    return live_laps.reconcile_laps(streamed, Sources(spark, root).silver("lap_times"))


def lap_events_landed_schema():
    from pyspark.sql.types import StructType
    return StructType.fromDDL("season INT, round INT, driver_id STRING, lap_number INT, position INT, "
                              "lap_time STRING, lap_time_ms INT, event_timestamp DOUBLE, "
                              "kafka_timestamp TIMESTAMP, _received_at TIMESTAMP")


# ------------------------------------------------------------------ features and models

def race_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Pre-race features and labels for every race entry."""
    return Sources(spark, root).features()


def training_dataset(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The training rows, also written as CSV under ``<lake>/exports/training_dataset``."""
    return _export_training(Sources(spark, root), f"{lake_dir(spark, lake, root)}/exports")


def _export_training(src: Sources, exports: str) -> DataFrame:
    training = stage_table(src.training(), "training")
    write_delimited(training, f"{exports}/training_dataset")
    return training


def label_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size and label balance of the training set."""
    return features.label_summary(Sources(spark, root).training())


def grid_baseline_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the starting-grid rule on the latest season, per target."""
    return features.grid_baseline_accuracy(Sources(spark, root).training())


def grid_auc_by_season(spark: SparkSession, root: str) -> DataFrame:
    """ROC area of the starting grid per season and target."""
    return features.grid_auc_by_season(Sources(spark, root).training())


def models_dir(spark: SparkSession, root: str, lake: str | None = None) -> str:
    """Folder of the saved model pipelines."""
    return f"{lake_dir(spark, lake, root)}/models"


def _checkpointed_training(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).training().checkpoint(eager=True)


def _train_job(kind: str, target: str):
    def job(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
        row = models.train_and_evaluate(_checkpointed_training(spark, root), target, kind, models_dir(spark, root, lake))
        return spark.createDataFrame([row], models.METRICS_DDL)
    job.__name__ = f"train_{target.split('_')[0]}_{kind}"
    job.__doc__ = (f"Fit the {kind} classifier for {target} on earlier seasons, evaluate on the latest "
                   "season and save the pipeline.")
    return job


train_top10_logistic = _train_job("logistic", "top10_finish")
train_podium_logistic = _train_job("logistic", "podium_finish")
train_top10_boosted_trees = _train_job("boosted_trees", "top10_finish")
train_podium_boosted_trees = _train_job("boosted_trees", "podium_finish")


def compare_models(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Both model kinds for both targets on one split, beside the grid baseline.

    The four are fitted side by side, since one alone leaves cores idle between its many short steps.
    """
    training = _checkpointed_training(spark, root)
    split = models.split_by_season(training)
    baseline = {r["target"]: r["baseline_accuracy"] for r in features.grid_baseline_accuracy(training).collect()}
    folder = models_dir(spark, root, lake)
    done = run_concurrently({(k, t): (lambda k=k, t=t: models.train_and_evaluate(training, t, k, folder, split=split))
                             for k in models.MODEL_KINDS for t in models.TARGETS})
    rows = [(kind, target, m["test_season"], baseline.get(target), m["accuracy"], m["precision"], m["recall"], m["auc"])
            for (kind, target), m in done.items()]
    return spark.createDataFrame(rows, "model STRING, target STRING, test_season INT, baseline_accuracy DOUBLE, "
                                       "accuracy DOUBLE, precision DOUBLE, recall DOUBLE, auc DOUBLE")


def _default_race(races: DataFrame) -> str:
    row = races.where(F.col("race_date").isNotNull()).orderBy(F.desc("race_date"), F.desc("race_id")).first()
    if row is None:
        raise ValueError("no dated race to score")
    return row["race_id"]


def score_race_entries(spark: SparkSession, root: str, race_id: str | None = None,
                       target: str = "podium_finish", model: str = "boosted_trees", top_n: int | None = None,
                       lake: str | None = None) -> DataFrame:
    """Score one race's entries with a saved pipeline and rank its drivers.

    Raises when the saved pipeline is missing, or when ``race_id`` is unknown.
    """
    src = Sources(spark, root)
    races = src.gold("dim_races")
    if race_id is None:
        race_id = _default_race(races)
    elif races.where(F.col("race_id") == race_id).limit(1).count() == 0:
        raise ValueError(f"unknown race_id {race_id!r}")
    pipeline_model = models.load_model(models_dir(spark, root, lake), model, target)
    rows = models.apply_grid_fallback(src.features().where(F.col("race_id") == race_id))
    scored = models.score(pipeline_model, rows)
    return models.rank_race_predictions(scored, target, top_n)


def latest_qualified_race(src: Sources) -> str:
    """The latest dated race with at least one known qualifying position."""
    qualified = src.gold("fact_race_results").where(F.col("qualifying_position").isNotNull()).select("race_id")
    races = src.gold("dim_races").join(qualified, "race_id", "left_semi")
    row = races.orderBy(F.desc_nulls_last("race_date"), F.desc("race_id")).first()
    if row is None:
        raise ValueError("no race has qualifying data")
    return row["race_id"]


def predict_latest_podium(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Podium prediction for the latest race with qualifying data, by the boosted-tree podium model."""
    src = Sources(spark, root)
    race = latest_qualified_race(src)
    ranked = score_race_entries(spark, root, race_id=race, target="podium_finish", model="boosted_trees",
                                top_n=3, lake=lake)
    return ranked.select("race_id", "predicted_rank", "driver_id", "predicted_prob")
