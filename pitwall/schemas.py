"""Schemas of the raw racing tables, in extract column order.

Every column but ``_line`` is nullable text or number as the extract wrote it.
``_line`` is the row's line number in its appended extract; a larger value
arrived later.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_DDL = {
    "races": "season INT, round INT, race_name STRING, circuit_id STRING, circuit_name STRING, "
             "country STRING, locality STRING, date STRING, time STRING, _line BIGINT",
    "drivers": "driver_id STRING, code STRING, permanent_number STRING, given_name STRING, "
               "family_name STRING, full_name STRING, date_of_birth STRING, nationality STRING, "
               "_line BIGINT",
    "constructors": "constructor_id STRING, name STRING, nationality STRING, _line BIGINT",
    "circuits": "circuit_id STRING, circuit_name STRING, locality STRING, country STRING, "
                "lat DOUBLE, long DOUBLE, _line BIGINT",
    "race_results": "season INT, round INT, race_name STRING, driver_id STRING, constructor_id STRING, "
                    "grid INT, position INT, position_text STRING, points FLOAT, laps INT, "
                    "status STRING, fastest_lap_rank INT, fastest_lap_time STRING, _line BIGINT",
    "qualifying": "season INT, round INT, driver_id STRING, constructor_id STRING, position INT, "
                  "q1 STRING, q2 STRING, q3 STRING, _line BIGINT",
    "pit_stops": "season INT, round INT, driver_id STRING, stop INT, lap INT, time STRING, "
                 "duration STRING, _line BIGINT",
    "lap_times": "lap_number INT, driver_id STRING, position INT, time STRING, season INT, "
                 "round INT, _line BIGINT",
    "sector_times": "season INT, round INT, driver_id STRING, lap_number INT, sector_1_ms INT, "
                    "sector_2_ms INT, sector_3_ms INT, _line BIGINT",
}

RAW_TABLES = ["races", "drivers", "constructors", "circuits", "race_results", "qualifying",
              "pit_stops", "lap_times"]

LAP_EVENT_RECORD_DDL = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                        "timestamp TIMESTAMP, timestampType INT")

LAP_EVENT_DDL = ("season INT, round INT, driver_id STRING, lap_number INT, position INT, "
                 "lap_time STRING, lap_time_ms INT, event_timestamp DOUBLE")

API_PAYLOAD_DDL = ("payload_id BIGINT, endpoint STRING, season INT, round INT, page_offset INT, "
                   "fetched_at TIMESTAMP, body STRING")


def raw_schema(name: str, with_line: bool = True) -> StructType:
    """The schema of raw table ``name``, optionally without ``_line``."""
    schema = StructType.fromDDL(RAW_DDL[name])
    if with_line:
        return schema
    return StructType([f for f in schema.fields if f.name != "_line"])
