"""Bounded, repeatable samples of labelled documents, and hash folds that keep some out of training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id, folds: int):
    """``crc32`` of the id's decimal text modulo ``folds``: a split that never changes between runs."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``docs`` joined to at most ``rows`` labelled ids, chosen by hash; ids or texts that are null drop out.

    The chosen labels are few enough to be broadcast, so the texts are filtered where they lie.
    """
    chosen = (labels.where("doc_id is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.where("text is not null").select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id")
