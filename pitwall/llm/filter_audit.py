"""How filters overlap, in every order: what each removes alone, first or last.

Each filter's failing documents are kept as posting lists, sorted and cut into ranges of ids within one part
of the corpus. All counts come from unions and differences of those lists, taken range by range and summed:
a range never holds more than :data:`RANGE` documents, however many its part has.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.staging import stage_table
from pitwall.sources.tables import table_path

RANGE = 1 << 16
SALTS = 16
MARKS = re.compile(rb"[#$%&*|]")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Each filter's failure condition, of a text's bytes, its words and its number of code points
TEXT_FILTERS = {
    "A": lambda text, words, points: len(words) < 200,
    "B": lambda text, words, points: 100 * len(set(words)) < 50 * len(words),
    "C": lambda text, words, points: 100 * (len(text) - len(text.translate(None, CAPITALS))) > 2 * points,
    "D": lambda text, words, points: MARKS.search(text) is not None,
}
REPEATS = "E"
FILTERS = [*TEXT_FILTERS, REPEATS]
_POSTINGS = ("part string, ids array<long>, failing array<array<int>>, good array<int>, toxic array<int>")
_OVERLAPS = ("part string, filter string, earlier int, documents long, united long, failing long, removed long, "
             "good long, toxic long")


def _judge(batches):
    """Which text filters each document fails, as bits, and a digest of its text."""
    for batch in batches:
        texts = [text or b"" for text in batch["text"].to_pylist()]
        failing = []
        for text, points in zip(texts, batch["points"].to_pylist()):
            words = text.split()
            failing.append(sum(fails(text, words, points or 0) << k for k, fails in enumerate(TEXT_FILTERS.values())))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "part": batch["part"], "failing": pa.array(failing, pa.int32()),
            "digest": pa.array([blake2b(text, digest_size=16).digest() for text in texts], pa.binary())})


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``part``, ``failing`` (a bit per filter), ``good`` and ``toxic``.

    A text repeats when a smaller ``doc_id`` has it too, in any part. The table of repeated texts is salted, so
    that a text held by a third of all documents is looked up in several tasks.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
                        F.col("text").cast("binary"), F.char_length("text").alias("points"))
    judged = stage_table(texts.mapInArrow(_judge, "doc_id long, part string, failing int, digest binary"), "judged")
    first = (judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    salted = judged.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    repeated = F.when(F.col("doc_id") > F.col("first"), 1 << len(TEXT_FILTERS)).otherwise(0)
    return (salted.join(first, ["digest", "salt"], "left").join(known, "doc_id", "left")
            .select("doc_id", "part", F.col("failing").bitwiseOR(repeated).alias("failing"),
                    F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


def _posted(rows: pa.Table) -> pa.RecordBatch:
    bits = rows["failing"].to_numpy()
    return pa.RecordBatch.from_pydict({
        "part": pa.array([rows["part"][0].as_py()], pa.string()),
        "ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
        "failing": pa.array([[np.flatnonzero(bits >> k & 1) for k in range(len(FILTERS))]], pa.list_(pa.list_(pa.int32()))),
        **{c: pa.array([np.flatnonzero(rows[c].to_numpy())], pa.list_(pa.int32())) for c in ("good", "toxic")}})


def _post(size: int):
    """Cut rows sorted by part and id into ranges of at most ``size``, each a row of posting lists."""
    def post(batches):
        waiting: list[pa.Table] = []

        def ready(last: bool):
            rows = pa.concat_tables(waiting).combine_chunks()
            parts = rows["part"].to_numpy()
            start = 0
            for end in [*(np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist(), len(parts)]:
                while end - start >= size or start < end and (end < len(parts) or last):
                    stop = min(end, start + size)
                    yield _posted(rows.slice(start, stop - start))
                    start = stop
            waiting[:] = [rows.slice(start)]

        for batch in batches:
            waiting.append(pa.Table.from_batches([batch]))
            if sum(t.num_rows for t in waiting) >= size:
                yield from ready(last=False)
        if sum(t.num_rows for t in waiting):
            yield from ready(last=True)
    return post


def post_failures(judged: DataFrame) -> DataFrame:
    """Posting lists of judged documents: ``part``, ``ids`` and, as places in ``ids``, who fails which filter.

    Rows are dealt by ranges of (part, id), so a part with a third of all documents is spread like any other.
    Rows that repeat an id, or have none, count one by one.
    """
    width = int(judged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = judged.repartitionByRange(width, "part", "doc_id").sortWithinPartitions("part", "doc_id")
    return dealt.mapInArrow(_post(RANGE), _POSTINGS)


def difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """What sorted ``a`` holds and sorted ``b`` does not; the shorter list gallops through the longer one."""
    if not len(a) or not len(b):
        return a
    if len(a) <= len(b):
        return a[b[np.minimum(np.searchsorted(b, a), len(b) - 1)] != a]
    at = np.searchsorted(a, b)
    at = at[at < len(a)]
    left = np.ones(len(a), bool)
    left[at[a[at] == b[:len(at)]]] = False
    return a[left]


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The merge of two sorted lists, each value once."""
    new = difference(b, a)
    return np.insert(a, np.searchsorted(a, new), new)


def _overlap(batches):
    """For each filter and each set of filters before it: how many documents it still removes."""
    for batch in batches:
        for row in batch.to_pylist():
            lists = [np.array(x, np.int32) for x in row["failing"]]
            good, toxic = (np.array(row[c], np.int32) for c in ("good", "toxic"))
            united = [np.zeros(0, np.int32)]
            for earlier in range(1, 1 << len(lists)):
                top = earlier.bit_length() - 1
                united.append(union(united[earlier ^ 1 << top], lists[top]))
            found = []
            for k, (name, failing) in enumerate(zip(FILTERS, lists)):
                for earlier in range(1 << len(lists)):
                    if not earlier >> k & 1:
                        removed = difference(failing, united[earlier])
                        found.append((row["part"], name, earlier, len(row["ids"]), len(united[earlier | 1 << k]), len(failing),
                                      len(removed), *(len(removed) - len(difference(removed, x)) for x in (good, toxic))))
            names = [c.split()[0] for c in _OVERLAPS.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in found], _SCHEMA)


_SCHEMA = pa.schema([(c.split()[0], {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[c.split()[1]])
                     for c in _OVERLAPS.split(", ")])


def audit(postings: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, zeros included; see :func:`audit_filters`."""
    sums = postings.mapInArrow(_overlap, _OVERLAPS).groupBy("part", "filter", "earlier").agg(
        *[F.sum(c).alias(c) for c in ("documents", "united", "failing", "removed", "good", "toxic")])
    every, n = Window.partitionBy("part", "filter"), len(FILTERS)
    orders_with = F.lit(0)
    for before in range(n):
        orders_with = F.when(F.bit_count("earlier") == before, factorial(before) * factorial(n - 1 - before)).otherwise(orders_with)
    sums = sums.withColumns({
        "unique_fails": F.max(F.when(F.bit_count("earlier") == n - 1, F.col("removed"))).over(every),
        "shapley": F.sum(F.col("removed") * orders_with).over(every)})
    steps = [("".join(order), step, name, sum(1 << FILTERS.index(f) for f in order[:step - 1]))
             for order in permutations(FILTERS) for step, name in enumerate(order, 1)]
    plan = postings.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, earlier int")
    return sums.join(F.broadcast(plan), ["filter", "earlier"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("united")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"), "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from each part (``source``) of ``docs``, in all orders of :data:`FILTERS`.

    Per ``part``, ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed`` by its filter there,
    ``redundant`` (failing it, but gone before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed and so labelled), and ``shapley``, the filter's removals summed over all orders.

    A null text counts as empty and fails the filters an empty text fails; a null source is the part ``""``.
    A document labelled twice is good, or toxic, if any of its labels says so. Empty ``docs`` give no rows.
    """
    judged = judge(docs, labels)
    postings = stage_table(post_failures(judged), "postings")
    return audit(postings)


def audit_documents(spark: SparkSession, root: str) -> DataFrame:
    """Audit the filters over the documents and labels below ``root``."""
    return audit_filters(*(spark.read.parquet(table_path(root, t)) for t in ("documents", "labels")))
