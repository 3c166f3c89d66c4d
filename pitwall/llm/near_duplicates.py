"""Near duplicates: an exact Jaccard join of word n-grams over a token-group matrix.

Documents become sets of hashed word n-grams; equal sets are joined at once. Similar sets are put
into groups, each group keeps the union of its members' tokens, and a query set opens a group only if
enough of its tokens are in that union. Three steps keep this small without losing a link:

1. *Candidates.* The hash range is cut into more segments than two linked sets can differ in, so linked
   sets agree in a whole segment. Segment signatures that occur only once in all the data, nearly all of
   them, are sorted out by the coded exchange of :mod:`pitwall.llm.exchange` and never shuffled.
2. *Groups.* Sets with a signature in common are grouped, at most :data:`GROUP` to a group, and linked
   inside. One set stands for each cluster found when new groups are formed, so thousands of near
   copies shrink to a few sets within a few rounds.
3. *Matrix.* What is left are signatures shared by different clusters. Their sets are grouped once more, each
   queries the groups that hold one of its signatures, and every link between clusters is found.
"""

from __future__ import annotations

import hashlib
from functools import cache
from itertools import count
from math import exp, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.exchange import keep_possible, mark_repeated, split_possible
from pitwall.llm.kept import release
from pitwall.llm.staging import stage_table
from pitwall.session import drop_staged
from pitwall.sources.tables import table_path

GROUP = 256
QUERIES = 1_024
PACKET_KEYS = 500_000
PACKET_ROWS = 20_000
CACHED_WORDS = 250_000
_PACKET = "packet long, ids array<long>, digests array<long>, sizes array<int>, sets array<long>, counts array<int>, keys binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit n-gram hashes."""

    def __init__(self, width: int):
        self.width, self.cache = width, {}

    def _word(self, word: bytes) -> int:
        found = self.cache.get(word)
        if found is None:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            found = self.cache[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def tokens(self, text: bytes | None) -> np.ndarray:
        """A-Z lower-cased, words split at ASCII white space; fewer words than an n-gram make one token."""
        words = (text or b"").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        hashes = np.fromiter(map(self._word, words), np.uint64, len(words))
        width = min(self.width, len(words))
        rolled = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            rolled = _mix(rolled + hashes[k:len(hashes) - width + k + 1])
        return np.unique(rolled)


def set_key(tokens: np.ndarray) -> int:
    """A signed 64-bit name for a token set."""
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


class Signatures:
    """Segment signatures for a similarity of at least ``percent`` / 100.

    Sizes fall into classes such that linked sets are in the same or in neighbouring ones; a set is signed
    for its own class and the next, so both meet in one. Linked sets then agree in more segments than the class
    has *room* for empty ones. A set with no more empty segments than that signs full ones only, since at
    least one of those must agree; a set with more signs the empty ones as well.
    """

    def __init__(self, percent: int):
        self.percent, self.tops = percent, [0]
        while self.tops[-1] < 1 << 32:
            self.tops.append((self.tops[-1] + 1) * 100 // percent)
        self.segments = cache(self._segments)

    def _segments(self, level: int) -> tuple[int, int]:
        """Number of segments of a size class, and the room for empty ones among them.

        The room grows until even the class's smallest sets seldom have more empty segments. It depends on
        the class alone, so all of its sets are cut alike.
        """
        differ = 2 * self.tops[level] * (100 - self.percent) // (100 + self.percent)
        least, room = self.tops[max(level - 2, 0)] + 1, 1
        while differ and room < differ:
            segments = differ + 1 + room
            empty = segments * exp(-least / segments)
            if empty + 3 * sqrt(empty) <= room:
                break
            room += 1 + room // 20
        return (differ + 1 + room if differ else 0), room

    def sign(self, tokens: np.ndarray) -> np.ndarray:
        at = int(np.searchsorted(self.tops, len(tokens)))
        found = []
        for level in (at, at + 1):
            segments, room = self.segments(level)
            if len(tokens) and segments:
                place = (tokens >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
                starts = np.flatnonzero(np.diff(place, prepend=np.uint64(segments)))
                names, sums = place[starts], np.add.reduceat(_mix(tokens), starts)
                if segments - len(names) > room:
                    full = np.zeros(segments, np.uint64)
                    full[names] = sums
                    names, sums = np.arange(segments, dtype=np.uint64), full
                found.append(_mix(sums + _mix(names + np.uint64(level << 40))))
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _pack(width: int, percent: int):
    def pack(batches):
        release()
        shingler, signatures = Shingler(width), Signatures(percent)
        part, made, signed_keys = TaskContext.get().partitionId(), 0, 0
        ids, digests, sizes, sets, counts, keys, seen = [], [], [], [], [], [], set()

        def packet():
            return pa.RecordBatch.from_pydict({
                "packet": pa.array([(part << 32) + made], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int64())),
                "digests": pa.array([digests], pa.list_(pa.int64())), "sizes": pa.array([sizes], pa.list_(pa.int32())), "sets": pa.array([sets], pa.list_(pa.int64())),
                "counts": pa.array([counts], pa.list_(pa.int32())),
                "keys": pa.array([b"".join(keys)], pa.binary())})

        for batch in batches:
            for doc_id, digest, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "digest", "text"))):
                tokens = shingler.tokens(text)
                name = set_key(tokens)
                signed = signatures.sign(tokens) if name not in seen else np.zeros(0, np.uint64)
                seen.add(name)
                for column, value in ((ids, doc_id), (digests, digest), (sizes, len(tokens)), (sets, name),
                                      (counts, len(signed)), (keys, signed.tobytes())):
                    column.append(value)
                signed_keys += len(signed)
                if signed_keys > PACKET_KEYS or len(ids) >= PACKET_ROWS:
                    yield packet()
                    made, signed_keys = made + 1, 0
                    for column in (ids, digests, sizes, sets, counts, keys, seen):
                        column.clear()
        if ids:
            yield packet()
    return pack


def _unpack_documents(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"doc_id": batch["ids"].flatten(), "digest": batch["digests"].flatten(),
                                          "n": batch["sizes"].flatten(),
                                          "set": batch["sets"].flatten()})


def _unpack_shared(packets: pa.Table) -> pa.Table:
    """The repeated signatures of marked packets, each with its set."""
    signatures, sets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row in packets.to_pylist():
        keys = np.frombuffer(row["keys"], np.int64)
        mask = np.unpackbits(np.frombuffer(row["repeated"], np.uint8), count=len(keys)).astype(bool)
        signatures.append(keys[mask])
        sets.append(np.repeat(np.array(row["sets"], np.int64), row["counts"])[mask])
    return pa.table({"signature": np.concatenate(signatures), "set": np.concatenate(sets)})


class Cluster:
    """Linked sets and the union of their tokens."""

    def __init__(self, name: int, tokens: np.ndarray):
        self.names, self.members, self.union = [name], [tokens], tokens

    def links(self, tokens: np.ndarray, percent: int) -> bool:
        """Whether some member is similar enough; members are opened only if the union allows it."""
        near = self.union[np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)] == tokens
        if 100 * int(near.sum()) < percent * len(tokens):
            return False
        for member in self.members:
            if min(len(member), len(tokens)) * 100 >= percent * max(len(member), len(tokens)):
                shared = len(np.intersect1d(member, tokens, assume_unique=True))
                if 100 * shared >= percent * (len(member) + len(tokens) - shared):
                    return True
        return False

    def take(self, other: Cluster) -> None:
        self.names += other.names
        self.members += other.members
        self.union = np.union1d(self.union, other.union)


def _link_group(percent: int):
    def link(table: pa.Table) -> pa.Table:
        clusters: list[Cluster] = []
        rows = sorted(zip(table["set"].to_pylist(), table["tokens"].to_pylist()))
        for name, raw in rows:
            new = Cluster(name, np.frombuffer(raw, np.uint64))
            apart = []
            for cluster in clusters:
                if cluster.links(new.members[0], percent):
                    cluster.take(new)
                    new = cluster
                else:
                    apart.append(cluster)
            clusters = [new, *apart]
        names = [n for c in clusters for n in c.names]
        return pa.table({"set": pa.array(names, pa.int64()),
                         "cluster": pa.array([min(c.names) for c in clusters for _ in c.names], pa.int64())})
    return link


def _query_group(percent: int):
    def query(queries: pa.Table, members: pa.Table) -> pa.Table:
        """Links between the clusters of the querying sets and those of a group's members.

        The members' tokens are laid out as one sorted union with their owners, so a query's overlap with
        the union bounds its overlap with every member, and one count opens all members at once.
        """
        found = set()
        if queries.num_rows and members.num_rows:
            tokens = [np.frombuffer(t, np.uint64) for t in members["tokens"].to_pylist()]
            clusters, sizes = members["cluster"].to_pylist(), np.array([len(t) for t in tokens])
            union, owners = np.concatenate(tokens), np.repeat(np.arange(len(tokens)), sizes)
            order = np.argsort(union, kind="stable")
            union, owners = union[order], owners[order]
            for cluster, raw in zip(queries["cluster"].to_pylist(), queries["tokens"].to_pylist()):
                asked = np.frombuffer(raw, np.uint64)
                low, high = np.searchsorted(union, asked), np.searchsorted(union, asked, "right")
                held = high - low
                if 100 * np.count_nonzero(held) < percent * len(asked):
                    continue
                places = np.repeat(low - np.cumsum(held) + held, held) + np.arange(held.sum())
                shared = np.bincount(owners[places], minlength=len(tokens))
                for k in np.flatnonzero(100 * shared >= percent * (sizes + len(asked) - shared)).tolist():
                    if clusters[k] != cluster:
                        found.add((cluster, clusters[k]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return query


def _spread(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Number the parts of each ``key``'s rows, at most about ``size`` rows to a part."""
    parts = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / size).alias("parts"))
    return rows.join(parts, key).withColumn("part", F.pmod(F.xxhash64("set"), "parts"))


def _families(mixed: DataFrame, turn: int) -> DataFrame:
    """The ``family`` and ``part`` in which each cluster's ``set`` meets others in a round.

    Clusters with the same smallest signature, under a hash of the round's own, form a family.
    """
    family = F.min(F.xxhash64("signature", F.lit(turn))).alias("family")
    families = stage_table(mixed.groupBy(F.col("cluster").alias("set")).agg(family), "families")
    return stage_table(_spread(families, "family", GROUP).select("set", "family", "part"), "families")


def _link_clusters(sets: DataFrame, shared: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Link similar sets group by group, round by round, until few of them meet anew.

    In each round a cluster is stood for by one set and meets the others of its family; ``sets`` come with the
    first round's families. Clusters that share most of their signatures so meet soon, and those that share none
    with another cluster are done: clusters only merge, so each round needs no more signatures than the one
    before left. Returns the labels, ``set`` and ``cluster``,
    and the signatures that different clusters still share: ``signature``, ``set`` and ``cluster``.
    """
    labels, mixed, before = None, shared.withColumn("cluster", F.col("set")), None
    for turn in count():
        meeting, done = sets, [mixed]
        if turn:
            families = _families(mixed, turn)
            done.append(families)
            meeting = keep_possible(sets.select("set", "tokens"), F.col("set"), families.select("set")).join(families, "set")
        found = stage_table(meeting.groupBy("family", "part").applyInArrow(
            _link_group(percent), "set long, cluster long"), "linked")
        turned = found.select(F.col("set").alias("cluster"), F.col("cluster").alias("new"))
        moved = F.coalesce("new", "cluster").alias("cluster")
        known = mixed.join(turned, "cluster", "left").select("signature", "set", moved)
        apart = (known.groupBy("signature").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high"))
                 .where("low < high").select("signature"))
        mixed = stage_table(known.join(apart, "signature", "left_semi"), "mixed")
        if labels is None:
            labels = found
        else:
            done += [labels, found]
            labels = stage_table(labels.join(turned, "cluster", "left").select("set", moved), "labels")
        drop_staged(*done)
        left = mixed.select("cluster").distinct().count()
        if not left or before is not None and left > 0.8 * before:
            return labels, mixed
        before = left


def _cross_links(sets: DataFrame, mixed: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between clusters, from all signatures that more than one cluster has.

    Sets are grouped by the most common signature they have, which keeps large families of similar sets in few
    groups. The token-group matrix tells which groups hold a signature; a set queries each of those once,
    its own group and later ones only, since earlier ones query its group. A group that many sets query
    answers in several parts, each with all of its members.
    """
    common = mixed.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
    families = stage_table(mixed.join(common, "signature").groupBy("set", "cluster").agg(
        F.max_by("signature", F.struct("n", "signature")).alias("family")), "families")
    grouped = stage_table(_spread(families, "family", GROUP).select(
        "set", "cluster", F.xxhash64("family", "part").alias("group")), "grouped")
    rows = mixed.select("signature", "set").join(grouped, "set")
    matrix = rows.select("signature", F.col("group").alias("to")).distinct()
    queries = rows.join(matrix, "signature").where(F.col("group") <= F.col("to")).select("set", "cluster", "to").distinct()
    queries = stage_table(_spread(queries, "to", QUERIES), "queries")
    sets = keep_possible(sets.select("set", "tokens"), F.col("set"), grouped.select("set"))
    asked = queries.join(sets, "set").select("to", "part", "cluster", "tokens")
    parts = queries.select(F.col("to").alias("group"), F.col("part").alias("slot")).distinct()
    members = grouped.join(parts, "group").join(sets, "set").select(
        "group", "slot", "cluster", F.col("tokens").alias("tokens"))
    found = stage_table(asked.groupBy("to", "part").cogroup(members.groupBy("group", "slot")).applyInArrow(
        _query_group(percent), "a long, b long"), "links")
    drop_staged(families, grouped, queries)
    return found


def _digest():
    return F.xxhash64(F.col("text").cast("binary"))


def _place(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document: ``doc_id``, ``digest`` of its text, ``n`` shingles, and ``first``.

    ``first`` is the smallest id and digest of the document's component, null if it is alone.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), _digest().alias("digest"))
    packets = stage_table(texts.mapInArrow(_pack(width, percent), _PACKET), "packets")
    rows = stage_table(packets.select("ids", "digests", "sizes", "sets").mapInArrow(
        _unpack_documents, "doc_id long, digest long, n int, set long"), "rows")
    repeated = stage_table(mark_repeated(packets.select("packet", "sets", "counts", "keys"), _unpack_shared,
                                         "signature long, set long"), "shared")
    drop_staged(packets)
    several = (repeated.groupBy("signature").agg(F.min("set").alias("low"), F.max("set").alias("high"))
               .where("low < high").select("signature"))
    shared = stage_table(repeated.join(several, "signature", "left_semi").distinct(), "shared_sets")
    drop_staged(repeated)
    families = _families(shared.withColumn("cluster", F.col("set")), 0)
    wanted = rows.where("doc_id is not null").join(families, "set").groupBy("set", "family", "part").agg(F.min("doc_id").alias("doc_id"))
    sources = stage_table(wanted.select("doc_id", "family", "part"), "sources")
    drop_staged(families)

    def tokens(batches):
        release()
        shingler = Shingler(width)
        for batch in batches:
            found = [shingler.tokens(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"set": pa.array(map(set_key, found), pa.int64()),
                                              "tokens": pa.array([t.tobytes() for t in found], pa.binary()),
                                              "family": batch["family"], "part": batch["part"]})

    sets = stage_table(keep_possible(texts, F.col("doc_id"), sources.select("doc_id")).join(sources, "doc_id")
                       .select("text", "family", "part").mapInArrow(tokens, "set long, tokens binary, family long, part long"), "sets")
    if sets.count() > sets.select("set").distinct().count():  # rows that repeat an id gave a set twice
        sets = stage_table(sets.dropDuplicates(["set"]), "sets")
    labels, mixed = _link_clusters(sets, shared, percent)
    drop_staged(sources, shared)
    merged = components(_cross_links(sets, mixed, percent))
    drop_staged(sets, mixed)
    roots = (labels.join(merged.withColumnRenamed("node", "cluster"), "cluster", "left")
             .select("set", F.coalesce("root", "cluster").alias("root")))
    placed = stage_table(rows.join(roots, "set", "left").select(
        "doc_id", "digest", "n", F.coalesce("root", "set").alias("root")), "placed")
    drop_staged(rows, labels)
    least = (placed.where("n > 0 and doc_id is not null").groupBy("root")
             .agg(F.min(F.struct("doc_id", "digest")).alias("first"), F.count(F.lit(1)).alias("size")))
    joined = placed.join(least.where("size > 1"), "root", "left")
    return joined.select("doc_id", "digest", "n", F.when(F.expr("n > 0 and doc_id is not null"), F.col("first")).alias("first"))


def find_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` reachable by links. Documents without
    words link with nothing. Rows that repeat an id count one by one. A row without an id takes part in no
    link and has no component. An empty table gives an empty result; other columns are ignored.
    """
    return _place(docs, width, percent).select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                                               F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest ``doc_id``.

    Rows are told apart by id and text, so a row with an id that a near copy has too stays if its text is its own.
    """
    linked = stage_table(_place(docs, width, percent).where("first is not null").select(
        "doc_id", F.col("digest").alias("_digest"), (F.struct("doc_id", "digest") == F.col("first")).alias("stays")), "linked")
    named, key = docs.withColumn("_digest", _digest()), ["doc_id", "_digest"]
    gone = linked.where("not stays").select(key)
    possible, others = split_possible(named, F.col("doc_id").cast("long"), gone)
    kept = possible.join(gone, key, "left_anti").select(named.columns).unionByName(others)
    twice = stage_table(linked.where("stays").groupBy(key).count().where("count > 1").select(key), "twice")
    if not twice.isEmpty():
        possible, others = split_possible(kept, F.col("doc_id").cast("long"), twice)
        once = possible.join(twice, key, "left_semi").dropDuplicates(key)
        kept = once.unionByName(possible.join(twice, key, "left_anti")).select(named.columns).unionByName(others)
    return kept.select(docs.columns)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Link all documents below ``root`` that share nine tenths of their three-word shingles."""
    return find_near_duplicates(spark.read.parquet(table_path(root, "documents")), width=3, percent=90)
