"""Types and counts of delimited text, known from the files alone."""

from __future__ import annotations

import tempfile

from pitwall import jobs
from pitwall.plans import pipeline
from pitwall.session import stage_table
from pitwall.sources.delimited import read_named_text, write_delimited
from pitwall.sources.inference import profile_columns, read_inferred

COLUMNS = {  # values, inferred type, distinct texts
    "whole": (["1", "-20", "+3", None], "BIGINT", 3), "large": (["9223372036854775808", "1", "1", "2"], "DOUBLE", 3),
    "real": (["1.5", ".5", "-2e3", "7"], "DOUBLE", 4), "flag": (["true", "FALSE", None, "true"], "BOOLEAN", 2),
    "day": (["2024-02-29", "1999-12-31", None, None], "DATE", 2), "not a day": (["2023-02-29", None, None, None], "STRING", 1),
    "spaced": ([" 1", "1", "1", "1"], "STRING", 2), "blank": (["", "1", None, "1"], "STRING", 2), "none": ([None] * 4, "STRING", 0),
    "quoted": (['a "b", c', "é\nx", "a", "A"], "STRING", 4),
}


def test_types_follow_from_the_text(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    rows = list(zip(*[values for values, *_ in COLUMNS.values()]))
    write_delimited(spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in COLUMNS)), path)
    found = {r.column_name: tuple(r)[1:] for r in profile_columns(read_named_text(spark, path)).collect()}
    assert found == {n: (kind, 4, values.count(None), distinct) for n, (values, kind, distinct) in COLUMNS.items()}
    assert dict(read_inferred(spark, path).dtypes)["day"] == "date"


def test_the_training_set_is_read_back_by_name(spark, sf01):
    lake = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    training = jobs.training_dataset(spark, sf01, lake=lake)
    reordered = training.select(*reversed(training.columns))
    write_delimited(reordered, f"{lake}/reordered")
    back = read_inferred(spark, f"{lake}/reordered").select(training.columns)
    assert sorted(map(str, (r.asDict() for r in back.select("race_id", "season", "driver_id", "top10_finish").collect()))) == sorted(
        map(str, (r.asDict() for r in training.select("race_id", "season", "driver_id", "top10_finish").collect())))


def test_the_training_set_can_be_built_from_written_gold_tables(spark, sf001):
    src = jobs.Sources(spark, sf001)
    written = {n: stage_table(src.gold(n), n) for n in pipeline.GOLD_TABLES}
    rebuilt = jobs.Sources(spark, "/no/raw/tables", gold=written).features()
    assert sorted(map(str, rebuilt.collect())) == sorted(map(str, src.features().collect()))


def test_an_empty_table_still_lists_its_columns(spark):
    row = profile_columns(spark.createDataFrame([], "a string")).first()
    assert tuple(row) == ("a", "STRING", 0, 0, 0)
