"""Document fingerprints from prefix polynomial hashes.

One array per text holds the polynomial hash of every prefix, modulo a prime. The hash of any span
follows from two of its entries, so spans compare in constant time and the longest common extension
of two places is found by binary search. A fingerprint is the whole text's hash and the smallest
hashes among all spans of :data:`SPAN` characters; how many of them two fingerprints share estimates
how much text they share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.staging import stage_table
from pitwall.sources.tables import table_path

PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
SPAN = 12
KEPT = 64


class _Powers:
    """Powers of a base and of its inverse, modulo the prime; grown as longer texts come."""

    def __init__(self, base: int):
        self.base = base
        self.up, self.down = np.ones(1, np.int64), np.ones(1, np.int64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * pow(self.base, size, PRIME) % PRIME])
            self.down = np.concatenate([self.down, self.down * pow(self.base, -size, PRIME) % PRIME])
        return self.up[:n], self.down[:n]


POWERS = [_Powers(b) for b in BASES]


class PrefixHashes:
    """Prefix hashes of a text's code points under two bases, 62 bits together."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
        self.n = len(codes)
        self.prefix = []
        for powers in POWERS:
            sums = np.zeros(self.n + 1, np.int64)
            np.cumsum(codes * powers.get(self.n)[0] % PRIME, out=sums[1:])
            self.prefix.append(sums % PRIME)

    def span(self, start, length, base: int = 0):
        """Hash of the span, wherever it stands; ``start`` may be an array."""
        sums = self.prefix[base]
        return (sums[start + length] - sums[start]) % PRIME * POWERS[base].get(self.n + 1)[1][start] % PRIME

    def same(self, start: int, other: PrefixHashes, at: int, length: int) -> bool:
        """Whether two spans of equal length hold the same characters."""
        return all(self.span(start, length, b) == other.span(at, length, b) for b in range(len(BASES)))

    def common(self, start: int, other: PrefixHashes, at: int) -> int:
        """Length of the longest common extension of two places, by binary search."""
        low, high = 0, min(self.n - start, other.n - at)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(start, other, at, middle) else (low, middle - 1)
        return low

    def smallest(self) -> np.ndarray:
        """The smallest distinct span hashes; a shorter text is one span, an empty one has none."""
        if self.n <= SPAN:
            return np.array([self.span(0, self.n)] if self.n else [], np.int64)
        hashes = self.span(np.arange(self.n - SPAN + 1), SPAN)
        few = np.unique(np.partition(hashes, 4 * KEPT)[:4 * KEPT]) if len(hashes) > 4 * KEPT else np.unique(hashes)
        return (few if len(few) >= KEPT or len(hashes) <= 4 * KEPT else np.unique(hashes))[:KEPT]


class Fingerprint:
    """A text's fingerprint; ``code`` holds its length, whole hashes and smallest span hashes, 4 bytes each."""

    def __init__(self, text: str):
        self.hashes = PrefixHashes(text)
        self.kept = self.hashes.smallest()
        whole = [int(self.hashes.prefix[b][-1]) for b in range(len(BASES))]
        self.code = np.array([self.hashes.n % (1 << 32), *whole, *self.kept.tolist()], ">u4").tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Estimated share of text that two fingerprints' codes have in common, 0 to 1."""
    if one == other:
        return 1.0
    a, b = ({code[i:i + 4] for i in range(12, len(code), 4)} for code in (one, other))
    smallest = sorted(a | b)[:KEPT]
    shared = sum(h in a and h in b for h in smallest)
    return 2 * shared / (len(smallest) + shared) if smallest else 0.0


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
          "near_edited double, near_next double, shared_start long")


def compare(doc_id, text: str, mark: Fingerprint, after: str, after_mark: Fingerprint) -> tuple:
    """A document against its edited text, whose last half is the next document's start, and the next one."""
    n = len(text)
    edited = text[:n - n // 2] + after[:n // 2]
    changed = Fingerprint(edited)
    return (doc_id, n, hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), mark.code, changed.code,
            likeness(mark.code, changed.code), likeness(mark.code, after_mark.code),
            mark.hashes.common(0, changed.hashes, 0))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64(), "int": pa.int32()}


def _arrow(ddl: str) -> pa.Schema:
    return pa.schema([(n, _TYPES[t]) for n, t in (c.split() for c in ddl.split(","))])


def _walk(batches):
    """Compare each document of a sorted partition with the next; the last row keeps both ends' texts."""
    schema, first, last = _arrow(RESULT + ", part int, first_text string, last_text string"), None, None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            mark = Fingerprint(text)
            if last is not None:
                rows.append((*compare(*last, text, mark), None, None, None))
            first = text if last is None else first
            last = doc_id, text, mark
        yield _batch(rows, schema)
    if last is not None:
        yield _batch([(last[0], *[None] * 7, TaskContext.get().partitionId(), first, last[1])], schema)


def _join_ends(batches):
    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in ("doc_id", "last_text", "after")))
        yield _batch([compare(i, t, Fingerprint(t), a, Fingerprint(a)) for i, t, a in rows], _arrow(RESULT))


def _printable(found: DataFrame) -> DataFrame:
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text; one row per document.

    The next document has the next smaller ``doc_id``, and the largest one follows the smallest. Texts
    are moved once, into ranges of ids; only the documents at the ranges' ends meet afterwards, one per
    range. Rows that share an id follow each other in the order of their texts; null ids come last, null
    texts count as empty, and a document alone follows itself.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    walked = stage_table(texts.repartitionByRange(parts, order[0]).sortWithinPartitions(*order).mapInArrow(
        _walk, RESULT + ", part int, first_text string, last_text string"), "walked")
    names = [c.split()[0] for c in RESULT.split(",")]
    ends = walked.where("part is not null")
    filled = sorted(r.part for r in ends.select("part").collect())  # one number per range
    follows = dict(zip(filled, filled[1:] + filled[:1]))
    inside = walked.where("part is null").select(names)
    if not filled:
        return _printable(inside)
    pairs = docs.sparkSession.createDataFrame(list(follows.items()), "part int, next_part int")
    firsts = ends.select(F.col("part").alias("next_part"), F.col("first_text").alias("after"))
    joined = ends.select("part", "doc_id", "last_text").join(pairs, "part").join(firsts, "next_part")
    return _printable(inside.unionByName(joined.select("doc_id", "last_text", "after").mapInArrow(_join_ends, RESULT)))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents below ``root``."""
    return fingerprint_documents(spark.read.parquet(table_path(root, "documents")))
