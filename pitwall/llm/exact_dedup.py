"""Exact deduplication of documents by a Golomb-coded fingerprint exchange.

Only fingerprints travel at first: :func:`pitwall.llm.exchange.mark_repeated` tells which documents
may have a copy. The whole texts of those suspects are then shuffled and compared byte for byte,
combined before the shuffle, so that a text held by a third of all rows arrives once per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.exchange import keep_possible, mark_repeated, split_possible
from pitwall.llm.staging import stage_table
from pitwall.sources.tables import table_path

PACKET_ROWS = 50_000
_PACKET = "packet long, ids array<long>, digests binary, keys binary"


def _pack(batches):
    """Packets of document ids, SHA-256 digests and the digests' first eight bytes as keys."""
    part, made, held, rows = TaskContext.get().partitionId(), 0, [], 0

    def packet():
        table = pa.Table.from_batches(held).combine_chunks()
        digests = b"".join(table["digest"].to_pylist())
        keys = np.frombuffer(digests, ">u8").reshape(-1, 4)[:, 0].astype(np.uint64)
        ids = table["doc_id"].chunk(0)
        return pa.RecordBatch.from_pydict({
            "packet": pa.array([(part << 32) + made], pa.int64()), "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "digests": pa.array([digests], pa.binary()), "keys": pa.array([keys.tobytes()], pa.binary())})

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= PACKET_ROWS:
            yield packet()
            made, held, rows = made + 1, [], 0
    if rows:
        yield packet()


def _unpack(batches):
    for batch in batches:
        for row in batch.select(["ids", "digests", "repeated"]).to_pylist():
            n = len(row["ids"])
            mask = np.unpackbits(np.frombuffer(row["repeated"], np.uint8), count=n).astype(bool)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["ids"], pa.int64()),
                "digest": pa.array([row["digests"][32 * k:32 * k + 32] for k in range(n)], pa.binary()),
                "suspect": pa.array(mask)})


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: which copy of its text stays.

    Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` among equal texts), ``group_size``,
    ``kept`` and ``text_sha256``. A null text counts as an empty one. Rows that repeat a ``doc_id``
    count one by one and all say ``kept`` if theirs is the id that stays. A null ``doc_id`` is smaller
    than any other. An empty table gives an empty result; further columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    packets = stage_table(texts.select("doc_id", digest.alias("digest")).mapInArrow(_pack, _PACKET), "packets")
    marked = stage_table(mark_repeated(packets).mapInArrow(_unpack, "doc_id long, digest binary, suspect boolean"),
                         "marked")
    suspects = marked.where("suspect")
    groups = (keep_possible(texts, digest, suspects.select("digest"))
              .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1").select(digest.alias("digest"), "keep_id", "group_size"))
    found = suspects.join(groups, "digest", "left").select("doc_id", "digest", "keep_id", "group_size")
    alone = marked.where("not suspect").select(
        "doc_id", "digest", F.lit(None).cast("long").alias("keep_id"), F.lit(None).cast("long").alias("group_size"))
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.unionByName(alone).select(
        "doc_id", keep.alias("keep_id"), size.alias("group_size"), keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text also belongs to a document with a larger ``doc_id``.

    Rows that repeat both ``doc_id`` and text are copies too and leave one row. Columns are unchanged, and
    documents without a copy are not shuffled.
    """
    copies = stage_table(find_exact_copies(docs).where("group_size > 1")
                         .select("text_sha256", F.col("doc_id").alias("_id"), "kept"), "copies")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    possible, others = split_possible(docs.withColumn("_digest", digest), F.col("_digest"), copies)
    gone = copies.where("not kept")
    same = possible["doc_id"].eqNullSafe(gone["_id"]) & (possible["_digest"] == gone["text_sha256"])
    kept = possible.join(gone, same, "left_anti").dropDuplicates(["doc_id", "_digest"])
    return kept.unionByName(others).drop("_digest")


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Find the exact copies among all documents below ``root``."""
    return find_exact_copies(spark.read.parquet(table_path(root, "documents")))
