"""Cleaning raw tables into the silver layer.

Each job types and normalises columns, adds lineage, keeps the latest
arrival per natural key and drops rows lacking a required key part. A record
arrives a few times at most, so its copies simply meet in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import blank_to_null, clock_ms, is_numeric_text, null_when_code, seconds_ms
from pitwall.operators.dedup import latest_per_key

DEFAULT_SOURCE = "api"
UNCLASSIFIED_CODES = ("R", "D", "E", "W", "F", "N")
LAP_MS_RANGE = (50000, 300000)

SILVER_KEYS = {
    "races": ["season", "round"],
    "drivers": ["driver_id"],
    "circuits": ["circuit_id"],
    "race_results": ["season", "round", "driver_id"],
    "qualifying": ["season", "round", "driver_id"],
    "pit_stops": ["season", "round", "driver_id", "stop_number"],
    "lap_times": ["season", "round", "driver_id", "lap_number"],
}


def load_time() -> _dt.datetime:
    """One load time for a run, in UTC without zone (Spark session time zone is UTC)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def add_lineage(df: DataFrame, source: str, at: _dt.datetime) -> DataFrame:
    """Add the constant ``_source`` label and the run's ``_ingested_at`` time."""
    return df.withColumns({"_source": F.lit(source), "_ingested_at": F.lit(at).cast("timestamp")})


def drop_null_keys(df: DataFrame, cols) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.dropna(subset=list(cols))


def filter_range_or_null(df: DataFrame, col: str, low, high) -> DataFrame:
    """Keep NULLs and values in the inclusive range.

    The column is named once: where it stands for a parsed text, each mention would parse the text again.
    """
    from_middle = F.abs(F.col(col) - F.lit((low + high) / 2))
    return df.where(F.coalesce(from_middle <= F.lit((high - low) / 2), F.lit(True)))


def _finish(df: DataFrame, keys, required, columns, source, at, together=()) -> DataFrame:
    """Drop rows without a key and keep the latest of each, with lineage; without a ``source``, keep all of them."""
    narrowed = drop_null_keys(df.select(*columns, "_line"), required)
    if source is None:
        return narrowed
    kept = latest_per_key(narrowed, keys, "_line", unique_order=True, together=together)
    return add_lineage(kept.select(*columns), source, at)


def clean_races(raw: DataFrame, source: str = DEFAULT_SOURCE, at: _dt.datetime | None = None) -> DataFrame:
    """Silver races: typed ``race_date``, blank ``time`` and ``circuit_name`` as NULL."""
    df = raw.withColumns({
        "race_date": F.try_to_date(F.col("date"), "yyyy-MM-dd"),
        "time": blank_to_null("time"),
        "circuit_name": blank_to_null("circuit_name"),
    })
    cols = ["season", "round", "race_name", "circuit_id", "circuit_name", "country", "locality",
            "race_date", "time"]
    return _finish(df, SILVER_KEYS["races"], ["season", "round"], cols, source, at or load_time())


def clean_drivers(raw: DataFrame, source: str = DEFAULT_SOURCE, at: _dt.datetime | None = None) -> DataFrame:
    """Silver drivers: typed birth date, blank code as NULL."""
    df = raw.withColumns({
        "date_of_birth": F.try_to_date(F.col("date_of_birth"), "yyyy-MM-dd"),
        "code": blank_to_null("code"),
    })
    cols = ["driver_id", "code", "permanent_number", "given_name", "family_name", "full_name",
            "date_of_birth", "nationality"]
    return _finish(df, SILVER_KEYS["drivers"], ["driver_id"], cols, source, at or load_time())


def clean_circuits(raw: DataFrame, source: str = DEFAULT_SOURCE, at: _dt.datetime | None = None) -> DataFrame:
    """Silver circuits: numeric coordinates, text unchanged."""
    df = raw.withColumns({"lat": F.col("lat").cast("double"), "long": F.col("long").cast("double")})
    cols = ["circuit_id", "circuit_name", "locality", "country", "lat", "long"]
    return _finish(df, SILVER_KEYS["circuits"], ["circuit_id"], cols, source, at or load_time())


def clean_race_results(raw: DataFrame, source: str = DEFAULT_SOURCE,
                       at: _dt.datetime | None = None) -> DataFrame:
    """Silver results: unclassified positions nulled, ``is_classified`` flag, blank fastest lap NULL."""
    df = raw.withColumns({
        "position": null_when_code("position", "position_text", UNCLASSIFIED_CODES),
        "fastest_lap_time": blank_to_null("fastest_lap_time"),
        "is_classified": is_numeric_text("position_text"),
    })
    cols = ["season", "round", "race_name", "driver_id", "constructor_id", "grid", "position",
            "position_text", "points", "laps", "status", "fastest_lap_rank", "fastest_lap_time",
            "is_classified"]
    return _finish(df, SILVER_KEYS["race_results"], ["season", "round", "driver_id"], cols,
                   source, at or load_time())


def clean_qualifying(raw: DataFrame, source: str = DEFAULT_SOURCE, at: _dt.datetime | None = None) -> DataFrame:
    """Silver qualifying: ``q1_ms``..``q3_ms`` from the session times by the clock rule."""
    df = raw.withColumns({"q1_ms": clock_ms("q1"), "q2_ms": clock_ms("q2"), "q3_ms": clock_ms("q3")})
    cols = ["season", "round", "driver_id", "constructor_id", "position", "q1", "q2", "q3",
            "q1_ms", "q2_ms", "q3_ms"]
    return _finish(df, SILVER_KEYS["qualifying"], ["season", "round", "driver_id"], cols,
                   source, at or load_time())


def clean_pit_stops(raw: DataFrame, source: str = DEFAULT_SOURCE, at: _dt.datetime | None = None) -> DataFrame:
    """Silver pit stops: renamed stop and time columns, ``duration_ms`` from seconds; round may be NULL."""
    df = (raw.withColumnsRenamed({"stop": "stop_number", "time": "time_of_day"})
          .withColumn("duration_ms", seconds_ms("duration")))
    cols = ["season", "round", "driver_id", "stop_number", "lap", "time_of_day", "duration", "duration_ms"]
    return _finish(df, SILVER_KEYS["pit_stops"], ["season", "driver_id"], cols, source, at or load_time())


def clean_lap_times(raw: DataFrame, source: str = DEFAULT_SOURCE, at: _dt.datetime | None = None) -> DataFrame:
    """Silver laps: ``lap_time_ms`` by the clock rule, implausible times removed before the
    latest-per-key choice, so an out-of-range later copy never replaces an in-range one.
    The laps of a race stay together."""
    df = (raw.withColumnRenamed("time", "lap_time")
          .withColumn("lap_time_ms", clock_ms("lap_time")))
    df = filter_range_or_null(df, "lap_time_ms", *LAP_MS_RANGE)
    cols = ["lap_number", "driver_id", "position", "lap_time", "season", "round", "lap_time_ms"]
    return _finish(df, SILVER_KEYS["lap_times"], ["season", "driver_id", "lap_number"], cols,
                   source, at or load_time(), together=["season", "round"])


def clean_columns(raw: DataFrame, name: str) -> DataFrame:
    """The cleaned columns of every raw row that has a key, and its ``_line``: a silver table before repeated keys go."""
    return CLEANERS[name](raw, source=None)


CLEANERS = {
    "races": clean_races,
    "drivers": clean_drivers,
    "circuits": clean_circuits,
    "race_results": clean_race_results,
    "qualifying": clean_qualifying,
    "pit_stops": clean_pit_stops,
    "lap_times": clean_lap_times,
}
