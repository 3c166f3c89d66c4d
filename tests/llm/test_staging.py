"""Staged tables: what their writing leaves on disk and in the session."""

from __future__ import annotations

import time
from pathlib import Path

from pitwall.llm.staging import BATCH_CONF, CLEANUP_CONF, stage_table


def test_a_staged_table_leaves_no_shuffle_files(spark):
    folders = [Path(f.getPath()) for f in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffled():
        return {f for folder in folders for f in folder.rglob("shuffle_*")}

    before, settings = shuffled(), [spark.conf.get(c) for c in (BATCH_CONF, CLEANUP_CONF)]
    table = stage_table(spark.range(10_000).repartition(3, "id"), "numbers")
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 10_000
    assert [spark.conf.get(c) for c in (BATCH_CONF, CLEANUP_CONF)] == settings
