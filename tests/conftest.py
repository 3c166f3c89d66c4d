"""Shared fixtures: one local Spark session, the raw-table folders and a DuckDB oracle.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from pitwall.session import build_session

RAW_TABLES = ["races", "drivers", "constructors", "circuits", "race_results", "qualifying", "pit_stops",
              "lap_times", "sector_times", "lap_events", "api_payloads"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="pitwall-test-")
    session = build_session("local[*]", 8, extra={"spark.checkpoint.dir": ckpt,
                                                  "spark.pitwall.lake.dir": os.path.join(ckpt, "lake")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


def duck_for(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
