"""Flattening landed API pages into the raw tables.

Input is a table of landed pages ``(payload_id, endpoint, season, round,
page_offset, fetched_at, body)``. Per (endpoint, season, round, page_offset)
only the latest fetch counts. Bodies are parsed with an explicit schema whose
leaves are all text; a body that is not JSON, or lacks the list, gives no
rows. Lists are unnested with ``posexplode`` so the position in the list is
kept where arrival order matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import full_name
from pitwall.functions.json import is_json_object, parse_strictly, whole_number_at
from pitwall.functions.text import plain_number, whole_number
from pitwall.operators.dedup import first_per_key

_LOCATION = "Location: struct<lat: string, long: string, locality: string, country: string>"
_CIRCUIT = f"struct<circuitId: string, circuitName: string, {_LOCATION}>"
_RACE_FIELDS = f"season: string, round: string, raceName: string, date: string, time: string, Circuit: {_CIRCUIT}"

_RESULT = ("struct<number: string, position: string, positionText: string, points: string, "
           "Driver: struct<driverId: string>, Constructor: struct<constructorId: string>, grid: string, "
           "laps: string, status: string, FastestLap: struct<rank: string, lap: string, Time: struct<time: string>>>")
_QUALIFYING = ("struct<number: string, position: string, Driver: struct<driverId: string>, "
               "Constructor: struct<constructorId: string>, Q1: string, Q2: string, Q3: string>")
_PIT_STOP = "struct<driverId: string, lap: string, stop: string, time: string, duration: string>"
_LAP = "struct<number: string, Timings: array<struct<driverId: string, position: string, time: string>>>"
_DRIVER = ("struct<driverId: string, code: string, permanentNumber: string, givenName: string, "
           "familyName: string, dateOfBirth: string, nationality: string>")
_CONSTRUCTOR = "struct<constructorId: string, name: string, nationality: string>"

BODY_SCHEMAS = {
    "races": f"MRData struct<RaceTable: struct<Races: array<struct<{_RACE_FIELDS}>>>>",
    "results": f"MRData struct<RaceTable: struct<Races: array<struct<{_RACE_FIELDS}, Results: array<{_RESULT}>>>>>",
    "qualifying": ("MRData struct<RaceTable: struct<Races: array<struct<"
                   f"{_RACE_FIELDS}, QualifyingResults: array<{_QUALIFYING}>>>>>"),
    "pitstops": f"MRData struct<RaceTable: struct<Races: array<struct<{_RACE_FIELDS}, PitStops: array<{_PIT_STOP}>>>>>",
    "laps": f"MRData struct<RaceTable: struct<Races: array<struct<{_RACE_FIELDS}, Laps: array<{_LAP}>>>>>",
    "drivers": f"MRData struct<DriverTable: struct<Drivers: array<{_DRIVER}>>>",
    "constructors": f"MRData struct<ConstructorTable: struct<Constructors: array<{_CONSTRUCTOR}>>>",
    "circuits": f"MRData struct<CircuitTable: struct<Circuits: array<{_CIRCUIT}>>>",
}


ARRIVAL = "_arrival"


def latest_pages(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Pages of ``endpoint``, keeping the latest fetch per (season, round, page_offset).

    Ties on ``fetched_at`` go to the larger ``payload_id``. A page fetched many
    times collapses in the map-side partial aggregate.
    """
    pages = payloads.where(F.col("endpoint") == endpoint)
    kept = pages.groupBy("endpoint", "season", "round", "page_offset").agg(
        F.max_by(F.struct("payload_id", "fetched_at", "body"),
                 F.struct("fetched_at", "payload_id")).alias("_page"))
    return kept.select("season", "round", "page_offset", "_page.payload_id", "_page.fetched_at", "_page.body")


def unwrap_pages(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Latest pages of ``endpoint`` with the parsed body as column ``doc``."""
    pages = latest_pages(payloads, endpoint)
    document = F.when(is_json_object(F.col("body")), F.from_json("body", BODY_SCHEMAS[endpoint]))
    return pages.withColumn("doc", document.getField("MRData")).drop("body")


def _arrival(*places: str):
    """Where a row stands among all fetched ones: by its page's fetch, then by its place in the page."""
    return F.struct("fetched_at", "payload_id", *places).alias(ARRIVAL)


def _listed(pages: DataFrame, field: str) -> DataFrame:
    """The elements ``e`` of a list of each page's first race, with their arrival."""
    elements = pages.select("season", "round", "fetched_at", "payload_id", F.posexplode(_first_race().getField(field)).alias("_pos", "e"))
    return elements.select("season", "round", "e", _arrival("_pos"))


def _first_race(doc_col: str = "doc"):
    return F.get(F.col(doc_col).getField("RaceTable").getField("Races"), 0)


def flatten_race_calendar(payloads: DataFrame, with_order: bool = False) -> DataFrame:
    """One raw race row per listed race; circuit and location fields lifted."""
    pages = unwrap_pages(payloads, "races")
    races = pages.select("season", "fetched_at", "payload_id",
                         F.posexplode(F.col("doc.RaceTable.Races")).alias("_pos", "r"))
    cols = [
        F.col("season").cast("int").alias("season"),
        whole_number(F.col("r.round")).alias("round"),
        F.col("r.raceName").alias("race_name"),
        F.col("r.Circuit.circuitId").alias("circuit_id"),
        F.col("r.Circuit.circuitName").alias("circuit_name"),
        F.col("r.Circuit.Location.country").alias("country"),
        F.col("r.Circuit.Location.locality").alias("locality"),
        F.col("r.date").alias("date"),
        F.col("r.time").alias("time"),
    ]
    return races.select(*cols, *([_arrival("_pos")] if with_order else []))


def calendar_race_names(payloads: DataFrame) -> DataFrame:
    """Race name per (season, round) from the calendar pages; the latest-fetched page wins."""
    cal = flatten_race_calendar(payloads, with_order=True)
    return (cal.where(F.col("season").isNotNull() & F.col("round").isNotNull())
            .groupBy("season", "round")
            .agg(F.max_by("race_name", ARRIVAL).alias("race_name")))


def flatten_race_results(payloads: DataFrame, with_order: bool = False) -> DataFrame:
    """One raw result row per entry of the first race on each results page, named from the calendar."""
    pages = unwrap_pages(payloads, "results")
    rows = _listed(pages, "Results")
    flat = rows.select(
        F.col("season").cast("int").alias("season"), F.col("round").cast("int").alias("round"),
        F.col("e.Driver.driverId").alias("driver_id"),
        F.col("e.Constructor.constructorId").alias("constructor_id"),
        whole_number(F.col("e.grid")).alias("grid"), whole_number(F.col("e.position")).alias("position"),
        F.col("e.positionText").alias("position_text"),
        plain_number(F.col("e.points")).cast("float").alias("points"),
        whole_number(F.col("e.laps")).alias("laps"), F.col("e.status").alias("status"),
        whole_number(F.col("e.FastestLap.rank")).alias("fastest_lap_rank"),
        F.col("e.FastestLap.Time.time").alias("fastest_lap_time"), ARRIVAL)
    named = flat.join(calendar_race_names(payloads), ["season", "round"], "left")
    return named.select("season", "round", "race_name", "driver_id", "constructor_id", "grid", "position",
                        "position_text", "points", "laps", "status", "fastest_lap_rank", "fastest_lap_time",
                        *([ARRIVAL] if with_order else []))


def flatten_qualifying(payloads: DataFrame, with_order: bool = False) -> DataFrame:
    """One raw qualifying row per entry; Q1..Q3 are NULL when absent."""
    pages = unwrap_pages(payloads, "qualifying")
    rows = _listed(pages, "QualifyingResults")
    return rows.select(
        F.col("season").cast("int").alias("season"), F.col("round").cast("int").alias("round"),
        F.col("e.Driver.driverId").alias("driver_id"),
        F.col("e.Constructor.constructorId").alias("constructor_id"),
        whole_number(F.col("e.position")).alias("position"),
        F.col("e.Q1").alias("q1"), F.col("e.Q2").alias("q2"), F.col("e.Q3").alias("q3"),
        *([ARRIVAL] if with_order else []))


def flatten_pit_stops(payloads: DataFrame, with_order: bool = False) -> DataFrame:
    """One raw stop row per listed stop; time and duration stay text."""
    pages = unwrap_pages(payloads, "pitstops")
    rows = _listed(pages, "PitStops")
    return rows.select(
        F.col("season").cast("int").alias("season"), F.col("round").cast("int").alias("round"),
        F.col("e.driverId").alias("driver_id"), whole_number(F.col("e.stop")).alias("stop"),
        whole_number(F.col("e.lap")).alias("lap"), F.col("e.time").alias("time"), F.col("e.duration").alias("duration"),
        *([ARRIVAL] if with_order else []))


def flatten_lap_times(payloads: DataFrame, with_order: bool = False) -> DataFrame:
    """Laps then timings unnested; each timing carries its lap's number. Season and round come last."""
    pages = unwrap_pages(payloads, "laps")
    laps = pages.select("season", "round", "fetched_at", "payload_id",
                        F.posexplode(_first_race().getField("Laps")).alias("_lap", "lap"))
    timings = laps.select("season", "round", "fetched_at", "payload_id", "_lap", F.col("lap.number").alias("number"),
                          F.posexplode(F.col("lap.Timings")).alias("_pos", "t"))
    return timings.select(
        whole_number(F.col("number")).alias("lap_number"), F.col("t.driverId").alias("driver_id"),
        whole_number(F.col("t.position")).alias("position"), F.col("t.time").alias("time"),
        F.col("season").cast("int").alias("season"), F.col("round").cast("int").alias("round"),
        *([_arrival("_lap", "_pos")] if with_order else []))


def _first_records(payloads: DataFrame, endpoint: str, list_path: str, id_field: str) -> DataFrame:
    """Elements of a season-wide list, first arrival per id (page season, page offset, list position)."""
    pages = unwrap_pages(payloads, endpoint)
    elems = pages.select("season", "page_offset", F.posexplode(F.col(f"doc.{list_path}")).alias("_pos", "e"))
    elems = elems.withColumn("_id", F.col(f"e.{id_field}")).withColumn(
        "_arrival", F.struct("season", "page_offset", "_pos"))
    return first_per_key(elems.select("_id", "e", "_arrival"), ["_id"], "_arrival")


def flatten_drivers(payloads: DataFrame) -> DataFrame:
    """One raw driver row per driver id, from its first record, with a built full name."""
    first = _first_records(payloads, "drivers", "DriverTable.Drivers", "driverId")
    return first.select(
        F.col("_id").alias("driver_id"), F.col("e.code").alias("code"),
        F.col("e.permanentNumber").alias("permanent_number"), F.col("e.givenName").alias("given_name"),
        F.col("e.familyName").alias("family_name"),
        full_name(F.col("e.givenName"), F.col("e.familyName")).alias("full_name"),
        F.col("e.dateOfBirth").alias("date_of_birth"), F.col("e.nationality").alias("nationality"))


def flatten_constructors(payloads: DataFrame) -> DataFrame:
    """One raw constructor row per constructor id, from its first record."""
    first = _first_records(payloads, "constructors", "ConstructorTable.Constructors", "constructorId")
    return first.select(F.col("_id").alias("constructor_id"), F.col("e.name").alias("name"),
                        F.col("e.nationality").alias("nationality"))


def flatten_circuits(payloads: DataFrame) -> DataFrame:
    """One raw circuit row per circuit id, from its first record, location lifted, coordinates numeric."""
    first = _first_records(payloads, "circuits", "CircuitTable.Circuits", "circuitId")
    return first.select(
        F.col("_id").alias("circuit_id"), F.col("e.circuitName").alias("circuit_name"),
        F.col("e.Location.locality").alias("locality"), F.col("e.Location.country").alias("country"),
        plain_number(F.col("e.Location.lat")).alias("lat"),
        plain_number(F.col("e.Location.long")).alias("long"))


def pages_to_refetch(payloads: DataFrame) -> DataFrame:
    """Pages to request again: ``broken`` ones, and ``missing`` ones that the request's other pages call for.

    Only the latest fetch of a page counts. A page is good if its whole body is a JSON object whose ``MRData`` has a
    ``total`` and a ``limit``. A request's latest good page says how many pages there should be; without one,
    only the first is expected.
    """
    request = ["endpoint", "season", "round"]
    parsed = parse_strictly(F.col("_page.body"))
    pages = payloads.groupBy(*request, "page_offset").agg(
        F.max_by(F.struct("fetched_at", "payload_id", "body"), F.struct("fetched_at", "payload_id")).alias("_page"))
    pages = pages.select(*request, F.col("page_offset").cast("bigint").alias("page_offset"), "_page.fetched_at", "_page.payload_id",
                         whole_number_at(parsed, "MRData.total").alias("total"), whole_number_at(parsed, "MRData.limit").alias("limit"))
    good = F.coalesce(F.col("total").isNotNull() & (F.col("limit") >= 1), F.lit(False))
    latest = pages.groupBy(*request).agg(F.max_by(F.when(good, F.struct("total", "limit")), F.when(
        good, F.struct("fetched_at", "payload_id"))).alias("_known"))
    last = F.greatest(F.coalesce(F.col("_known.total"), F.lit(1)) - 1, F.lit(0))
    expected = latest.select(*request, F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.coalesce("_known.limit", F.lit(1)))).alias("page_offset"))
    seen = pages.select(*request, "page_offset", F.when(good, "good").otherwise("broken").alias("state"))
    both = seen.unionByName(expected.withColumn("state", F.lit(None).cast("string")))
    found = both.groupBy(*request, "page_offset").agg(F.coalesce(F.max("state"), F.lit("missing")).alias("reason"))
    return found.where("reason <> 'good'")


FLATTENERS = {
    "races": flatten_race_calendar,
    "race_results": flatten_race_results,
    "qualifying": flatten_qualifying,
    "pit_stops": flatten_pit_stops,
    "lap_times": flatten_lap_times,
    "drivers": flatten_drivers,
    "constructors": flatten_constructors,
    "circuits": flatten_circuits,
}
