"""Stored tables between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall import session

BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = 1_000


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """:func:`pitwall.session.stage_table`, with smaller Arrow batches and no shuffle files left behind.

    Texts are long, and a Python worker holds a whole batch of them with all that is made of it. What the
    write has shuffled is deleted as soon as the table is stored, instead of when the driver next collects
    garbage, so many steps in a row need the disk space of one. The session's own settings are back in place
    afterwards.
    """
    conf = df.sparkSession.conf
    before = {key: conf.get(key) for key in (BATCH_CONF, CLEANUP_CONF)}
    rows = int(before[BATCH_CONF])
    conf.set(BATCH_CONF, min(rows, BATCH_ROWS) if rows > 0 else BATCH_ROWS)
    conf.set(CLEANUP_CONF, True)
    try:
        return session.stage_table(df, name)
    finally:
        for key, value in before.items():
            conf.set(key, value)
