"""Removal of long passages that repeat within or across documents, by a family of suffix arrays.

A byte goes if a string of :data:`LENGTH` bytes that covers it also starts earlier. Comparing all such
strings at once is out of reach, so each window of that length is filed under its anchor, the 32-byte
gram with the smallest hash in it: equal windows have equal anchors. Anchors that occur only once in all
the data are sorted out by the coded exchange of :mod:`pitwall.llm.exchange`; only the surroundings of
the others are shuffled, to a shard that the anchor decides. An anchor with more surroundings than a shard
should hold, such as a footer line below differing texts, is not filed as a whole: each of its windows goes
to a shard that the window's own bytes decide, where equal ones meet as well.

Within a shard, batches come in document order. Each gets a suffix array, cut off at the match length,
and is scanned against the arrays of earlier batches for long matches; then it joins them, and arrays
of nearly equal size are merged, so that their number stays logarithmic.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.exchange import keep_possible, mark_repeated
from pitwall.llm.staging import stage_table
from pitwall.sources.tables import table_path

LENGTH = 100
GRAM = 32
BATCH = 4_096
SHARD_REGIONS = 8_000
LEAST_COMMON = 100
PACKET_KEYS = 500_000
PACKET_ROWS = 20_000
REMEMBERED = 100_000
_BASE = 0x9E3779B97F4A7C15 | 1
_PACKET = ("packet long, ids array<long>, digests array<long>, sizes array<long>, hashes binary, counts array<int>, "
           "keys binary")
_LEAST = -(1 << 63)


class _Powers:
    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int):
        while len(cls.up) < n:
            size = len(cls.up)
            cls.up = np.concatenate([cls.up, cls.up * np.uint64(pow(_BASE, size, 1 << 64))])
            cls.down = np.concatenate([cls.down, cls.down * np.uint64(pow(_BASE, -size, 1 << 64))])
        return cls.up[:n], cls.down[:n]


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    up, down = _Powers.get(len(text))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    hashes = (sums[GRAM:] - sums[:-GRAM]) * down[:len(text) - GRAM + 1]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor, and the first and last start of the windows filed under it, in text order."""
    if len(text) < LENGTH:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none
    hashes = _gram_hashes(np.frombuffer(text, np.uint8))
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    place = (_sliding_least(ranked, LENGTH - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return hashes[place[first]], first, np.append(first[1:], len(place)) - 1


def _pack(batches):
    part, made, total = TaskContext.get().partitionId(), 0, 0
    ids, digests, sizes, hashes, counts, keys = columns = [], [], [], [], [], []

    def packet():
        return pa.RecordBatch.from_arrays(
            [pa.array([(part << 32) + made], pa.int64()), *(pa.array([c], pa.list_(pa.int64())) for c in (ids, digests, sizes)),
             pa.array([b"".join(hashes)], pa.binary()), pa.array([counts], pa.list_(pa.int32())),
             pa.array([b"".join(keys)], pa.binary())],
            ["packet", "ids", "digests", "sizes", "hashes", "counts", "keys"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            found = anchors(text)[0]
            for column, value in zip(columns, (doc_id, _digest(text), len(text), hashlib.sha256(text).digest(),
                                               len(found), found.tobytes())):
                column.append(value)
            total += len(found)
            if total > PACKET_KEYS or len(ids) >= PACKET_ROWS:
                yield packet()
                made, total = made + 1, 0
                for column in columns:
                    column.clear()
    if ids:
        yield packet()


def _digest(text: bytes) -> int:
    return int(xxhash.xxh3_64_intdigest(text)) - (1 << 63)


def _documents(batches):
    for batch in batches:
        hashes = b"".join(batch["hashes"].to_pylist())
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["ids"].flatten(), "digest": batch["digests"].flatten(), "n_bytes": batch["sizes"].flatten(),
            "hash": pa.array([hashes[i:i + 32] for i in range(0, len(hashes), 32)], pa.binary())})


def _repeated_anchors(batches):
    """Documents with repeated anchors and a bitmap that tells which."""
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.array(row["counts"])
            mask = np.unpackbits(np.frombuffer(row["repeated"], np.uint8), count=int(counts.sum())).astype(bool)
            parts = np.split(mask, np.cumsum(counts)[:-1])
            told = [(i, d, np.packbits(m).tobytes(), int(m.sum()))
                    for i, d, m in zip(row["ids"], row["digests"], parts) if m.any()]
            ids, digests, masks, sums = zip(*told) if told else ([], [], [], [])
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "digest": pa.array(digests, pa.int64()),
                                              "mask": pa.array(masks, pa.binary()), "repeats": pa.array(sums, pa.int32())})


def _frequent(least: int):
    """Anchors that a packet holds at least ``least`` times."""
    def frequent(batches):
        for batch in batches:
            for keys in batch["keys"].to_pylist():
                found, n = np.unique(np.frombuffer(keys, np.int64), return_counts=True)
                yield pa.RecordBatch.from_pydict({"anchor": pa.array(found[n >= least]), "n": pa.array(n[n >= least])})
    return frequent


def common_anchors(packets: DataFrame, limit: int) -> dict[int, int]:
    """All anchors that occur at least ``limit`` times, some that occur half as often, and about how often.

    A packet tells only of anchors that it holds more often than half the limit's even share. What all packets
    leave out of one anchor is then less than half the limit.
    """
    least = limit // (2 * max(packets.count(), 1)) + 1
    counts = packets.select("keys").mapInArrow(_frequent(least), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return {anchor % (1 << 64): n for anchor, n in counts.where(F.col("n") >= limit / 2).collect()}


_REGION = "shard int, doc_id long, digest long, start int, region binary, stop int"


def _unmet(met: set[bytes], piece: bytes) -> bool:
    """Whether a piece of text is new to the task, which remembers it from now on."""
    if piece in met:
        return False
    if len(met) >= REMEMBERED:
        met.clear()
    met.add(piece)
    return True


def _regions(shards: int, common: frozenset[int]):
    """The bytes under each repeated anchor. A region the task has met before needs no shipping: it is covered.

    Documents come in order, so the one met before is the earlier one; this folds hot passages and copies.
    Regions of ``common`` anchors are taken apart into their windows.
    """
    def regions(batches):
        met: set[bytes] = set()
        met_windows: set[bytes] = set()
        for batch in batches:
            rows = []
            for doc_id, digest, text, mask in zip(*(batch[c].to_pylist() for c in ("doc_id", "digest", "text", "mask"))):
                hashes, first, last = anchors(text)
                chosen = np.flatnonzero(np.unpackbits(np.frombuffer(mask, np.uint8), count=len(hashes)))
                for key, a, b in zip(*(x[chosen].tolist() for x in (hashes, first, last))):
                    region = text[a:b + LENGTH]
                    if not _unmet(met, region):
                        rows.append((digest % shards, doc_id, digest, a, None, b + LENGTH))
                    elif key not in common:
                        rows.append((key % shards, doc_id, digest, a, region, b + LENGTH))
                    else:
                        for at in range(a, b + 1):
                            window = text[at:at + LENGTH]
                            new = _unmet(met_windows, window)
                            rows.append(((_digest(window) if new else digest) % shards, doc_id, digest, at,
                                         window if new else None, at + LENGTH))
            columns = zip(*rows) if rows else [[]] * 6
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [c.split()[0] for c in _REGION.split(", ")])
    return regions


class IndexFamily:
    """Suffix arrays of geometrically growing size over all windows seen so far."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, windows: np.ndarray) -> np.ndarray:
        """File a batch of windows; tells for each whether it was there before, in the batch or earlier."""
        order = np.argsort(windows, kind="stable")
        ranked = windows[order]
        first = np.append(True, ranked[1:] != ranked[:-1])
        distinct = ranked[first]
        known = np.zeros(len(distinct), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, distinct), len(level) - 1)
            known |= level[at] == distinct
        seen = np.empty(len(windows), bool)
        seen[order] = ~first | known[np.cumsum(first) - 1]
        if not known.all():
            self.levels.append(distinct[~known])
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            self.levels[-2:] = [np.sort(np.concatenate(self.levels[-2:]), kind="stable")]
        return seen


def _resolve(table: pa.Table) -> pa.Table:
    """Byte ranges covered by earlier windows, for one shard's regions in document order."""
    table = table.sort_by([("doc_id", "ascending"), ("digest", "ascending"), ("start", "ascending")])
    local = table.filter(pa.compute.is_null(table["region"]))
    ranges = [local.select(["doc_id", "digest", "start", "stop"])]
    table, family = table.filter(pa.compute.is_valid(table["region"])), IndexFamily()
    for at in range(0, table.num_rows, BATCH):
        part = table.slice(at, BATCH).combine_chunks()
        texts = part["region"].to_pylist()
        sizes = np.array([len(t) - LENGTH + 1 for t in texts])
        row = np.repeat(np.arange(len(texts)), sizes)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        places = inside + np.repeat(np.cumsum(sizes + LENGTH - 1) - (sizes + LENGTH - 1), sizes)
        windows = sliding_window_view(np.frombuffer(b"".join(texts), np.uint8), LENGTH)[places]
        seen = family.add(windows.view(f"S{LENGTH}").ravel())
        turns = np.flatnonzero(seen & ~(np.append(False, seen[:-1]) & (inside > 0)))
        ends = np.flatnonzero(seen & ~(np.append(seen[1:], False) & np.append(inside[1:] > 0, False)))
        start = np.asarray(part["start"])[row[turns]] + inside[turns]
        stop = np.asarray(part["start"])[row[ends]] + inside[ends] + LENGTH
        ranges.append(pa.table({"doc_id": part["doc_id"].take(pa.array(row[turns])), "digest": part["digest"].take(
            pa.array(row[turns])), "start": pa.array(start, pa.int32()), "stop": pa.array(stop, pa.int32())}))
    return pa.concat_tables(ranges)


def _cut(batches):
    """Drop the covered bytes of each text and tell what was dropped."""
    for batch in batches:
        found = []
        for text, starts, stops in zip(*(batch[c].to_pylist() for c in ("text", "starts", "stops"))):
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, stops, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            spans = int((gone & ~np.append(False, gone[:-1])).sum())
            found.append((len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = zip(*found) if found else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["digest"], *(pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
            ["doc_id", "digest", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _bytes(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LEAST)).alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def _digests(batches):
    for batch in batches:
        digests = pa.array([_digest(t) for t in batch["text"].to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], digests], ["doc_id", "text", "digest"])


def _with_texts(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Join rows that name a document by id and digest to its text, moving hardly any other text."""
    texts = keep_possible(_bytes(docs), F.col("doc_id"), marked.select("doc_id"))
    named = texts.mapInArrow(_digests, "doc_id long, text binary, digest long").dropDuplicates(["doc_id", "digest"])
    return named.join(marked, ["doc_id", "digest"])


def remove_repeats(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What repeats take out of every document, and the bytes left of those that lose some.

    The first table has one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``; the second ``doc_id`` and ``kept``. Earlier means a smaller ``doc_id``, a null one being
    the smallest, or an earlier start in the same document. Rows with the same id and text are one document
    and get the same result each; those with the same id and other texts come in an order fixed by hash. Null
    texts are empty. Texts shorter than a match stay whole.
    """
    packets = stage_table(_bytes(docs).mapInArrow(_pack, _PACKET), "packets")
    marked = stage_table(mark_repeated(packets.select("packet", "ids", "digests", "counts", "keys")).drop("packet", "keys")
                         .mapInArrow(_repeated_anchors, "doc_id long, digest long, mask binary, repeats int")
                         .dropDuplicates(["doc_id", "digest"]), "marked")
    repeats = marked.agg(F.sum("repeats")).first()[0] or 0
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = common_anchors(packets, max(LEAST_COMMON, min(SHARD_REGIONS, repeats // parts)))
    shards = max(parts, (repeats + 2 * sum(common.values())) // SHARD_REGIONS + 1)
    regions = (_with_texts(docs, marked).sortWithinPartitions("doc_id", "digest")
               .select("doc_id", "digest", "text", "mask").mapInArrow(_regions(shards, frozenset(common)), _REGION))
    ranges = stage_table(regions.groupBy("shard").applyInArrow(_resolve, "doc_id long, digest long, start int, stop int"),
                         "ranges")
    covered = ranges.groupBy("doc_id", "digest").agg(F.collect_list("start").alias("starts"),
                                                     F.collect_list("stop").alias("stops"))
    cut = stage_table(_with_texts(docs, covered).mapInArrow(
        _cut, "doc_id long, digest long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"), "cut")
    rows = packets.select("ids", "digests", "sizes", "hashes").mapInArrow(
        _documents, "doc_id long, digest long, n_bytes long, hash binary")
    told = rows.join(cut.select("doc_id", "digest", "n_removed", "n_spans", "kept_sha256"), ["doc_id", "digest"], "left")
    named = F.when(F.col("doc_id") != _LEAST, F.col("doc_id")).alias("doc_id")
    zero = F.lit(0).cast("long")
    report = told.select(named, "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"),
                         F.coalesce("n_spans", zero).alias("n_spans"),
                         F.coalesce("kept_sha256", F.lower(F.hex("hash"))).alias("kept_sha256"))
    return report, cut.select(named, "kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Report what repeated passages take out of all documents below ``root``."""
    return remove_repeats(spark.read.parquet(table_path(root, "documents")))[0]
