"""Flattening landed pages, checked against a plain-Python reading of the same pages."""

from __future__ import annotations

import json

import pytest

from pitwall import jobs
from pitwall.plans import flatten
from pitwall.sources.tables import read_payloads
from tests.compare import _norm

ROOTS = ["sf0.01", "odd"]


def _root(scale):
    import os
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale) if os.path.isdir(os.path.join(base, scale)) else \
        os.path.join(os.path.dirname(base.rstrip("/")), scale)


def _pages(spark, root, endpoint):
    rows = read_payloads(spark, root).where(f"endpoint = '{endpoint}'").collect()
    best = {}
    for r in rows:
        key = (r.season, r["round"], r.page_offset)
        if key not in best or (r.fetched_at, r.payload_id) > (best[key].fetched_at, best[key].payload_id):
            best[key] = r
    out = []
    for r in best.values():
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        out.append((r, doc.get("MRData") if isinstance(doc, dict) else None))
    return out


def _get(d, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(d, list) or len(d) <= p:
                return None
            d = d[p]
        else:
            if not isinstance(d, dict):
                return None
            d = d.get(p)
    return d


def _int(v):
    try:
        return int(str(v).strip())
    except (TypeError, ValueError):
        return None


def _num(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _list(v):
    return v if isinstance(v, list) else []


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ROOTS)
def test_results_and_calendar(spark, scale):
    root = _root(scale)
    cal = []
    names = {}
    for page, doc in _pages(spark, root, "races"):
        for pos, e in enumerate(_list(_get(doc, "RaceTable", "Races"))):
            row = (page.season, _int(e.get("round")), e.get("raceName"), _get(e, "Circuit", "circuitId"),
                   _get(e, "Circuit", "circuitName"), _get(e, "Circuit", "Location", "country"),
                   _get(e, "Circuit", "Location", "locality"), e.get("date"), e.get("time"))
            cal.append(row)
            key = (row[0], row[1])
            rank = (page.fetched_at, page.payload_id, pos)
            if None not in key and (key not in names or rank > names[key][0]):
                names[key] = (rank, row[2])
    assert _rows(jobs.flatten_race_calendar(spark, root)) == _sorted(cal)
    res = []
    for page, doc in _pages(spark, root, "results"):
        for e in _list(_get(doc, "RaceTable", "Races", 0, "Results")):
            res.append((page.season, page["round"], names.get((page.season, page["round"]), (None, None))[1],
                        _get(e, "Driver", "driverId"), _get(e, "Constructor", "constructorId"), _int(e.get("grid")),
                        _int(e.get("position")), e.get("positionText"), _num(e.get("points")), _int(e.get("laps")),
                        e.get("status"), _int(_get(e, "FastestLap", "rank")), _get(e, "FastestLap", "Time", "time")))
    assert _rows(jobs.flatten_race_results(spark, root)) == _sorted(res)


@pytest.mark.parametrize("scale", ROOTS)
def test_race_lists(spark, scale):
    root = _root(scale)
    qual, stops, laps = [], [], []
    for page, doc in _pages(spark, root, "qualifying"):
        for e in _list(_get(doc, "RaceTable", "Races", 0, "QualifyingResults")):
            qual.append((page.season, page["round"], _get(e, "Driver", "driverId"),
                         _get(e, "Constructor", "constructorId"), _int(e.get("position")), e.get("Q1"), e.get("Q2"),
                         e.get("Q3")))
    for page, doc in _pages(spark, root, "pitstops"):
        for e in _list(_get(doc, "RaceTable", "Races", 0, "PitStops")):
            stops.append((page.season, page["round"], e.get("driverId"), _int(e.get("stop")), _int(e.get("lap")),
                          e.get("time"), e.get("duration")))
    for page, doc in _pages(spark, root, "laps"):
        for lap in _list(_get(doc, "RaceTable", "Races", 0, "Laps")):
            for t in _list(lap.get("Timings")):
                laps.append((_int(lap.get("number")), t.get("driverId"), _int(t.get("position")), t.get("time"),
                             page.season, page["round"]))
    assert _rows(jobs.flatten_qualifying(spark, root)) == _sorted(qual)
    assert _rows(jobs.flatten_pit_stops(spark, root)) == _sorted(stops)
    assert _rows(jobs.flatten_lap_times(spark, root)) == _sorted(laps)


@pytest.mark.parametrize("scale", ROOTS)
def test_first_records(spark, scale):
    root = _root(scale)

    def first(endpoint, path, idf, build):
        seen = {}
        for page, doc in _pages(spark, root, endpoint):
            for pos, e in enumerate(_list(_get(doc, *path))):
                key = e.get(idf)
                rank = (page.season if page.season is not None else -10**9, page.page_offset, pos)
                if key not in seen or rank < seen[key][0]:
                    seen[key] = (rank, build(e))
        return _sorted(v for _, v in seen.values())

    drivers = first("drivers", ("DriverTable", "Drivers"), "driverId", lambda e: (
        e.get("driverId"), e.get("code"), e.get("permanentNumber"), e.get("givenName"), e.get("familyName"),
        f"{e.get('givenName') or ''} {e.get('familyName') or ''}".strip(), e.get("dateOfBirth"),
        e.get("nationality")))
    constructors = first("constructors", ("ConstructorTable", "Constructors"), "constructorId", lambda e: (
        e.get("constructorId"), e.get("name"), e.get("nationality")))
    circuits = first("circuits", ("CircuitTable", "Circuits"), "circuitId", lambda e: (
        e.get("circuitId"), e.get("circuitName"), _get(e, "Location", "locality"), _get(e, "Location", "country"),
        _num(_get(e, "Location", "lat")), _num(_get(e, "Location", "long"))))
    assert _rows(jobs.flatten_drivers(spark, root)) == drivers
    assert _rows(jobs.flatten_constructors(spark, root)) == constructors
    assert _rows(jobs.flatten_circuits(spark, root)) == circuits


def test_malformed_bodies_give_no_rows_and_decimals_count_as_whole_numbers(spark):
    # made-up pages for the test: text after the object, single quotes, a stop numbered "2.0"
    stop = '{"MRData":{"RaceTable":{"Races":[{"PitStops":[{"driverId":"a","stop":"2.0","lap":"7.5"}]}]}}}'
    bodies = [stop, stop + " and more", stop.replace('"', "'")]
    pages = spark.createDataFrame(
        [(i, "pitstops", 2026, i, 0, None, b) for i, b in enumerate(bodies)],
        "payload_id long, endpoint string, season int, round int, page_offset int, fetched_at timestamp, body string")
    assert [(r.round, r.stop, r.lap) for r in flatten.flatten_pit_stops(pages).collect()] == [(0, 2, None)]
