"""Lap events: decoding against plain-Python JSON parsing, encode/decode round trip, stream restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.functions.json import is_json_object
from pitwall.sources.catalog import read_table
from pitwall.sources.tables import read_lap_event_records
from pitwall.streaming import lap_events, live_laps
from tests.compare import _norm

INT_FIELDS = ["season", "round", "lap_number", "position", "lap_time_ms"]
TEXT_FIELDS = ["driver_id", "lap_time"]


def _expected(value: bytes | None):
    try:
        doc = json.loads(value.decode("utf-8")) if value is not None else None
    except (ValueError, UnicodeDecodeError):
        doc = None
    if not isinstance(doc, dict):
        return (None,) * 8
    out = {}
    for f in INT_FIELDS:
        v = doc.get(f)
        out[f] = v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None
    for f in TEXT_FIELDS:
        v = doc.get(f)
        out[f] = v if isinstance(v, str) else None
    ts = doc.get("event_timestamp")
    out["event_timestamp"] = float(ts) if isinstance(ts, (int, float)) and not isinstance(ts, bool) else None
    return tuple(out[f] for f in lap_events.EVENT_FIELDS)


def test_decode_matches_python_json(spark, sf01):
    records = read_lap_event_records(spark, sf01)
    want = sorted((_expected(r.value) + (r.timestamp,) for r in records.collect()), key=repr)
    got_df = jobs.decode_lap_events(spark, sf01)
    got = sorted((tuple(r[c] for c in lap_events.EVENT_FIELDS) + (r.kafka_timestamp,) for r in got_df.collect()),
                 key=repr)
    assert [tuple(map(_norm, g)) for g in got] == [tuple(map(_norm, w)) for w in want]
    assert got_df.where(F.col("_received_at").isNull()).count() == 0


def test_decode_odd_values(spark):
    # made-up broker values for the test: broken JSON, wrong types, explicit nulls
    values = [b'{"season": 2026, "round": 1, "driver_id": "a", "lap_number": "3", "position": null,'
              b' "lap_time": 93.5, "lap_time_ms": 93500, "event_timestamp": 17}',
              b"{bad", b"[1, 2]", None, b'{"season": 2026.5}', b'{"season": 1, "round": 2',
              b'{"season": 1} x', b'{"season": 1}], [2', b"{'season': 1}", b'{"driver_id": true, "lap_time": {"a": 1}}',
              b'{"driver_id": "NaN", "event_timestamp": "NaN"}', b'{"event_timestamp": 1.5e9, "lap_time_ms": 99999999999}']
    df = spark.createDataFrame([(v, None) for v in values], "value binary, timestamp timestamp")
    got = [tuple(r[c] for c in lap_events.EVENT_FIELDS) for r in lap_events.decode_lap_events(df).collect()]
    assert got == [_expected(v) for v in values]


def test_encode_round_trip(spark, sf01):
    laps = jobs.Sources(spark, sf01).silver("lap_times")
    first = laps.where("round is not null").orderBy("season", "round").first()
    msgs = lap_events.encode_lap_events(laps, first["season"], first["round"], 1_700_000_000.5)
    rows = msgs.orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(len(rows)))
    order = [(r.lap_number, r.position is None, r.position, r.driver_id) for r in rows]
    assert order == sorted(order, key=lambda t: (t[0], t[1], t[2] or 0, t[3] or ""))
    for r in rows:
        doc = json.loads(r.value.decode("utf-8"))
        assert set(doc) == set(lap_events.EVENT_FIELDS)
        assert tuple(doc[f] for f in lap_events.EVENT_FIELDS) == tuple(r[f] for f in lap_events.EVENT_FIELDS)
        assert r.key == (r.driver_id.encode("utf-8") if r.driver_id is not None else None)
    decoded = lap_events.decode_lap_events(msgs.select("value", F.current_timestamp().alias("timestamp")))
    assert decoded.count() == len(rows)


def test_stream_restart_lands_each_record_once(spark, sf01):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src_dir = os.path.join(scratch, "feed")
    os.makedirs(src_dir)
    shutil.copy(os.path.join(sf01, "lap_events.parquet"), os.path.join(src_dir, "part-0.parquet"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    q = lap_events.land_event_stream(lap_events.read_event_stream(spark, src_dir), out, ckpt, once=True)
    q.awaitTermination()
    first = spark.read.parquet(out).count()
    q = lap_events.land_event_stream(lap_events.read_event_stream(spark, src_dir), out, ckpt, once=True)
    q.awaitTermination()
    assert spark.read.parquet(out).count() == first == read_lap_event_records(spark, sf01).count()
    shutil.copy(os.path.join(sf01, "lap_events.parquet"), os.path.join(src_dir, "part-1.parquet"))
    q = lap_events.land_event_stream(lap_events.read_event_stream(spark, src_dir), out, ckpt, once=True)
    q.awaitTermination()
    assert spark.read.parquet(out).count() == 2 * first


def test_landing_job_equals_batch_decode(spark, sf01):
    landed = jobs.land_lap_event_stream(spark, sf01).drop("_received_at")
    batch = jobs.decode_lap_events(spark, sf01).drop("_received_at")
    assert landed.exceptAll(batch).count() == 0 and batch.exceptAll(landed).count() == 0
    again = jobs.land_lap_event_stream(spark, sf01)
    assert again.count() == batch.count()


@pytest.mark.parametrize("bucket", [2, 1 << 20])
def test_landing_lag_by_hand(spark, bucket):
    # made-up records for the test: event seconds, broker seconds, in the order of their offsets
    feed = [(10.0, 10.5), (12.0, 12.1), (11.0, 15.0), (None, 16.0), (9.0, 9.0), (13.0, 13.4)]
    rows = [("laps", 0, i, json.dumps({"event_timestamp": e}).encode(), dt.datetime.fromtimestamp(b, dt.timezone.utc))
            for i, (e, b) in enumerate(feed)] + [("laps", 1, 0, b"{bad", dt.datetime.fromtimestamp(1, dt.timezone.utc))]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary, timestamp timestamp")
    found = sorted(map(tuple, lap_events.event_landing_lag(records, bucket).collect()))
    assert found == [("laps", 0, 6, 5, 0, 400, 4000, 4000, 4000, 3000), ("laps", 1, 1, 0, *[None] * 6)]


def test_only_whole_json_objects_are_decoded(spark):
    # made-up messages, most of them deliberately broken
    good = ['{"season":1}', ' {"season":1, "x":[{"y":2}]} ']
    bad = ['{"season":1},"x":2', '{"season":1},{"season":2}', '{"season":1}]', '[{"season":1}]', '{"season":1', '{"season":1}}', '1', '']
    rows = spark.createDataFrame([(v,) for v in good + bad], "value string")
    found = rows.select("value", lap_events.decode_value(F.encode("value", "UTF-8"))["season"].alias("season")).collect()
    assert {r.value for r in found if r.season == 1} == set(good)
    assert {r.value for r in rows.where(is_json_object(F.col("value"))).collect()} == set(good)


def test_an_impossible_event_time_is_counted_but_not_measured(spark):
    records = spark.createDataFrame([(b'{"event_timestamp":1e30}', 0), (b'{"event_timestamp":5.0}', 1)], "value binary, offset long")
    records = records.select("*", F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.timestamp_seconds(F.lit(7)).alias("timestamp"))
    row = lap_events.event_landing_lag(records).first()
    assert (row.records, row.measured, row.max_delay_ms) == (2, 1, 2000)


def _message(lap, ms, offset, at=None, **other):
    """A made-up broker record."""
    value = {"season": 2026, "round": 1, "driver_id": "a", "lap_number": lap, "position": 3, "lap_time": "x", "lap_time_ms": ms} | other
    return (b"a", json.dumps(value).encode(), "laps", offset % 2, offset, dt.datetime(2026, 3, 1) + dt.timedelta(seconds=at or offset), 0)


def _feed():
    rows = [_message(k, 90_000 + k, k) for k in range(1, 9)]
    rows += [_message(8, 80_000, 20, at=2), _message(3, 70_000, 21), _message(3, 70_000, 22, at=21), _message(4, 10, 23), _message(9, None, 24)]
    rows += [_message(5, 99_000, 25, driver_id="b"), _message(2, 88_000, 26, round=None), _message(None, 88_000, 27), _message(1, 88_000, 28, season=2025)]
    rows += [(None, b"{bad", "laps", 0, 30, dt.datetime(2026, 3, 1), 0), (None, None, "laps", 1, 31, dt.datetime(2026, 3, 1), 0)]
    return rows


def _run_feed(spark, rows, batches):
    """Feed the rows in batches, each a file, with a stop in between; returns the folder of the tables."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for k in range(batches):
        part = spark.createDataFrame(rows[k::batches], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
        part.coalesce(1).write.mode("append").parquet(f"{base}/feed")
        if k % 2 or k == batches - 1:
            stream = lap_events.read_event_stream(spark, f"{base}/feed", max_files_per_trigger=1)
            live_laps.run_live_laps(stream, f"{base}/lake", with_board=True).awaitTermination()
    return f"{base}/lake"


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_live_laps_do_not_depend_on_the_batches(spark):
    lakes = [_run_feed(spark, rows, n) for rows, n in ((_feed(), 1), (_feed()[::-1], 4))]
    laps = [_sorted(live_laps.read_laps(spark, lake)) for lake in lakes]
    assert laps[0] == laps[1]
    times = {(r[0], r[1], r[2], r[3]): r[6] for r in laps[0]}
    assert times == {**{(2026, 1, "a", k): 90_000 + k for k in (1, 2, 4, 5, 6, 7, 8)}, (2026, 1, "a", 3): 70_000, (2026, 1, "a", 9): None,
                     (2026, 1, "b", 5): 99_000, (2026, None, "a", 2): 88_000, (2025, 1, "a", 1): 88_000}
    boards = [_sorted(live_laps.read_board(spark, lake)) for lake in lakes]
    assert boards[0] == boards[1] == [(2025, 1, "a", 1, 3, 88_000, 88_000, 0), (2026, 1, "a", 9, 3, None, 70_000, 0), (2026, 1, "b", 5, 3, 99_000, 99_000, 4)]
    for lake in lakes:
        assert sorted(r.offset for r in read_table(spark, lake, live_laps.QUARANTINE).collect()) == [27, 30, 31]


def test_a_batch_that_runs_again_changes_nothing(spark):
    lake = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batch = spark.createDataFrame(_feed(), "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    assert live_laps.read_laps(spark, lake).count() == live_laps.read_board(spark, lake).count() == 0
    keep = live_laps.keep_laps(lake)
    keep(batch, 0)
    before = _sorted(live_laps.read_laps(spark, lake))
    keep(batch, 0)
    assert _sorted(live_laps.read_laps(spark, lake)) == before
    assert read_table(spark, lake, live_laps.QUARANTINE).count() == 3


def test_many_races_of_a_season_are_stored_together(spark):
    lake = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [_message(1, 90_000, k, round=k, season=2025 + k % 2) for k in range(1, 41)]
    batch = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    assert live_laps.decode_records(batch.coalesce(1)).rdd.getNumPartitions() > 1
    live_laps.keep_laps(lake, with_board=True)(batch, 0)
    for table in (live_laps.LAPS, live_laps.BOARD):
        stored = read_table(spark, lake, table)
        assert stored.count() == 40 and len(stored.inputFiles()) == 2


def test_reconciliation_names_each_disagreement(spark):
    ddl = "season int, round int, driver_id string, lap_number int, lap_time_ms int"
    live = spark.createDataFrame([(1, 1, "a", 1, 10), (1, 1, "a", 2, None), (1, 1, "a", 3, None), (1, 1, "a", 4, 7), (1, None, "a", 9, 9)], ddl)
    kept = spark.createDataFrame([(1, 1, "a", 1, 11), (1, 1, "a", 2, None), (1, 1, "a", 3, 5), (1, 1, "A", 4, 7), (1, 2, "a", 1, 1), (1, None, "a", 8, 9)], ddl)
    assert _sorted(live_laps.reconcile_laps(live, kept)) == [
        (1, 1, "A", 4, "batch_only", None, 7), (1, 1, "a", 1, "time_differs", 10, 11), (1, 1, "a", 3, "time_differs", None, 5),
        (1, 1, "a", 4, "stream_only", 7, None)]
