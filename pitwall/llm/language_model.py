"""Language-model scores from interpolated modified Kneser-Ney word bigrams.

Spark counts the words and word pairs of all training documents. Tasks send sorted hashes, Golomb-coded,
to the owner of each hash range, which merges them and stores them as sorted arrays in a folder that all
workers can open. Scoring tasks map these files into memory and look their pairs up in sorted order, so
a model of any size needs little memory and is read only where it is used.

A pair is named by 32 bits for each word, a single word by 64 bits, so counts of words are exact. Both words
decide to which hash range a pair belongs, so the pairs after a very frequent word are spread over all owners;
the totals of each first word are summed in a second step.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.exchange import golomb_decode, golomb_encode
from pitwall.llm.labels import fold
from pitwall.llm.staging import stage_table
from pitwall.session import ensure_checkpoint_dir
from pitwall.sources.tables import table_path

FOLDS, HELD_OUT = 7, 2
CHUNK_TOKENS = 1_500_000
SHARD_BYTES = 32_000_000
CACHED_WORDS = 250_000
START, END = np.uint64(0x5BD1E9955BD1E995), np.uint64(0xC2B2AE3D27D4EB4F)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)
_SPREAD = np.uint64(0x9E3779B1)
_COUNTS = "kind string, shard int, keys binary, counts array<binary>"
_NAMES = [c.split()[0] for c in _COUNTS.split(", ")]
_STATS = ", total double, distinct double, ones double, twos double, threes double, fours double"


class Words:
    """Names words by 64-bit hashes; A-Z lower-cased, split at ASCII white space."""

    def __init__(self):
        self.cache: dict[bytes, int] = {}

    def _name(self, word: bytes) -> int:
        found = self.cache.get(word)
        if found is None:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            found = self.cache[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def chunks(self, batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Slices of the batches with the token names of their texts, ends included, and each text's token count."""
        for batch in batches:
            names, sizes, begin, total = [], [], 0, 0
            for at, text in enumerate(batch["text"].to_pylist()):
                words = (text or b"").lower().split()
                names.append(np.fromiter(map(self._name, words), np.uint64, len(words)))
                names.append(END[None])
                sizes.append(len(words) + 1)
                total += sizes[-1]
                if total > CHUNK_TOKENS:
                    yield batch.slice(begin, at + 1 - begin), np.concatenate(names), np.array(sizes)
                    names, sizes, begin, total = [], [], at + 1, 0
            if sizes:
                yield batch.slice(begin), np.concatenate(names), np.array(sizes)


def pairs(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each token's pair with the one before it, or with the start of its text.

    The lower half names the token, the upper half is the name of the one before, shifted by the token's.
    """
    before = np.append(START, tokens[:-1])
    before[np.cumsum(sizes)[:-1]] = START
    second = tokens >> _HALF
    return ((before >> _HALF) + second * _SPREAD) << _HALF | second


def first_words(keys: np.ndarray) -> np.ndarray:
    """The upper halves of the names of the pairs' first words."""
    return ((keys >> _HALF) - (keys & _LOW) * _SPREAD) << _HALF


def _pack(counts: np.ndarray) -> bytes:
    """Counts as single bytes, with those from 255 on behind."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype(np.int64).tobytes()


def _unpack(raw: bytes, n: int) -> np.ndarray:
    counts = np.frombuffer(raw, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(raw[n:], np.int64)
    return counts


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> _HALF) * np.uint64(shards) >> _HALF).astype(np.int64)


def _send(kind: str, keys: np.ndarray, counts: list[np.ndarray], shards: int) -> list[tuple]:
    """Rows that carry sorted keys and one or more counts of each to their shards."""
    to = _shard(keys, shards)
    cuts = np.append(np.flatnonzero(np.diff(to, prepend=-1)), len(keys))
    return [(kind, int(to[a]), golomb_encode(keys[a:b]), [_pack(c[a:b]) for c in counts])
            for a, b in zip(cuts, cuts[1:])]


def _merge(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum the counts of a shard's equal keys."""
    lists = [golomb_decode(k) for k in table["keys"].to_pylist()]
    keys, place = np.unique(np.concatenate(lists), return_inverse=True)
    sums = [np.bincount(place, np.concatenate([_unpack(r, len(k)) for r, k in zip(packed, lists)]), len(keys))
            for packed in zip(*table["counts"].to_pylist())]
    return keys, sums


def _store(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array under its final name in one step, so that a repeated task does no harm."""
    made = f"{folder}/{name}.{uuid.uuid4().hex}"
    with open(made, "wb") as file:
        np.save(file, array)
    os.replace(made, f"{folder}/{name}.npy")


def _rows(rows: list[tuple], stats=None) -> pa.Table:
    """Count rows and, if given, one row of statistics."""
    rows = [(*r, *[None] * 6) for r in rows] + ([("stats", None, None, None, *map(float, stats))] if stats else [])
    types = [pa.string(), pa.int32(), pa.binary(), pa.list_(pa.binary()), *[pa.float64()] * 6]
    names = [c.split()[0] for c in (_COUNTS + _STATS).split(", ")]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 10, types)], names)


def _summary(counts: np.ndarray) -> tuple:
    return counts.sum(), len(counts), *(np.count_nonzero(counts == k) for k in (1, 2, 3, 4))


@dataclass
class Model:
    """The folder of a stored model and the few numbers that hold for all of it."""

    folder: str
    shards: int
    tokens: float
    words: float
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pair_types: float
    spare: float
    _open: dict = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def _array(self, name: str, shard: int) -> np.ndarray:
        path = f"{self.folder}/{name}-{shard}.npy"
        if path not in self._open:
            self._open[path] = np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)
        return self._open[path]

    def find(self, kind: str, wanted: np.ndarray, columns: int) -> np.ndarray:
        """Stored numbers of the wanted keys, zeros for unknown ones. Equal keys are looked up once, in order."""
        keys, place = np.unique(wanted, return_inverse=True)
        found = np.zeros((len(keys), columns))
        to = _shard(keys, self.shards)
        cuts = np.append(np.flatnonzero(np.diff(to, prepend=-1)), len(keys))
        for a, b in zip(cuts, cuts[1:]):
            stored = self._array(f"{kind}-keys", to[a])
            if len(stored):
                at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
                hit = stored[at] == keys[a:b]
                found[a:b][hit] = self._array(f"{kind}-values", to[a]).reshape(len(stored), columns)[at[hit]]
        return found[place]

    def score(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every token: its count in training, and log10 probabilities by add-one words and by the model."""
        counts = self.find("word", tokens, 1)[:, 0]
        both = pairs(tokens, sizes)
        types = self.find("follower", tokens & _HIGH, 1)[:, 0]
        low = (types - _discount(types, self.word_discounts)) / self.pair_types + self.spare / (self.words + 1)
        total, *groups = self.find("context", first_words(both), 4).T
        seen = self.find("pair", both, 1)[:, 0]
        known = total > 0
        back = np.where(known, self.pair_discounts @ np.array(groups) / np.maximum(total, 1), 1.0)
        high = np.where(known, (seen - _discount(seen, self.pair_discounts)) / np.maximum(total, 1), 0.0)
        base = np.log10((counts + 1) / (self.tokens + self.words + 1))
        return counts, base, np.log10(high + back * low)


def discounts(ones: float, twos: float, threes: float, fours: float) -> np.ndarray:
    """The three modified Kneser-Ney discounts, for counts of one, two and more, from the counts of counts."""
    share = ones / max(ones + 2 * twos, 1)
    after = [twos / max(ones, 1), threes / max(twos, 1), fours / max(threes, 1)]
    return np.array([np.clip(k + 1 - (k + 2) * share * after[k], 0.05 * (k + 1), 0.95 * (k + 1)) for k in range(3)])


def _discount(counts: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.append(0.0, by)[np.minimum(counts, 3).astype(int)]


def _model_folder(spark: SparkSession) -> str:
    """A new folder inside the shared checkpoint folder, as a path that workers can open."""
    shared = ensure_checkpoint_dir(spark)
    path = shared.removeprefix("file://").removeprefix("file:")
    if "://" in path:
        raise ValueError(f"the model is mapped into memory and needs a mounted shared folder, not {shared}")
    folder = f"{path.rstrip('/')}/staged/{uuid.uuid4().hex}/language-model"
    os.makedirs(folder)
    return folder


def train(docs: DataFrame) -> Model:
    """Count all documents of ``docs`` (``text``) and store the model; null texts count as empty."""
    spark, texts = docs.sparkSession, docs.select(F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES + 1)
    folder = _model_folder(spark)

    def count(batches):
        for _, tokens, sizes in Words().chunks(batches):
            rows = []
            for kind, names in (("word", tokens), ("pair", pairs(tokens, sizes))):
                keys, counts = np.unique(names, return_counts=True)
                rows += _send(kind, keys, [counts], shards)
            yield from _rows(rows).select(_NAMES).to_batches()

    def own(key: tuple, table: pa.Table) -> pa.Table:
        kind, shard = key[0].as_py(), key[1].as_py()
        keys, sums = _merge(table)
        counts = sums[0]
        _store(folder, f"{kind}-keys-{shard}", keys)
        if kind == "context":
            _store(folder, f"{kind}-values-{shard}", np.array(sums, np.float32).T.copy())
            return _rows([])
        _store(folder, f"{kind}-values-{shard}", counts.astype(np.float64 if kind == "word" else np.float32))
        stats = _rows([], _summary(counts))
        stats = stats.set_column(0, "kind", pa.array([kind]))
        if kind != "pair":
            return stats
        contexts, place = np.unique(first_words(keys), return_inverse=True)
        groups = [np.bincount(place, w, len(contexts)) for w in (counts, counts == 1, counts == 2, counts > 2)]
        words, types = np.unique(keys << _HALF, return_counts=True)
        return pa.concat_tables([stats, _rows(
            _send("follower", words, [types], shards) + _send("context", contexts, groups, shards))])

    schema = _COUNTS + _STATS
    counted = stage_table(texts.mapInArrow(count, _COUNTS).groupBy("kind", "shard").applyInArrow(own, schema), "counts")
    followers = stage_table(counted.where("keys is not null").select(_NAMES)
                            .groupBy("kind", "shard").applyInArrow(own, schema), "followers")
    summed = [F.sum(c.split()[0]) for c in _STATS[2:].split(", ")]
    stats = {r[0]: np.array(r[1:], float) for t in (counted, followers)
             for r in t.where("distinct is not null").groupBy("kind").agg(*summed).collect()}
    words, both, types = (stats.get(k, np.zeros(6)) for k in ("word", "pair", "follower"))
    lower = discounts(*types[2:])
    groups = np.array([types[2], types[3], types[1] - types[2] - types[3]])
    spare = float(lower @ groups / types[0]) if types[0] else 1.0
    return Model(folder, shards, words[0], words[1], discounts(*both[2:]), lower, max(types[0], 1.0), spare)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document with its token counts and log10 probabilities; null texts count as empty.

    ``score`` is the model's and ``base_score`` that of single words with one added to each count. An
    empty text has one token, its end. Repeated rows are scored each for itself.
    """
    def score(batches):
        for batch, tokens, sizes in Words().chunks(batches):
            starts = np.cumsum(sizes) - sizes
            counts, base, full = model.score(tokens, sizes)
            known, base, full = (np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), base, full))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": pa.array(sizes, pa.int64()),
                "n_known": pa.array(known, pa.int64()), "train_tokens": pa.array(np.full(len(sizes), int(model.tokens))),
                "base_score": pa.array(base), "score": pa.array(full)})

    return docs.select(F.col("doc_id").cast("long"), _held_out().alias("held_out"), F.col("text").cast("binary")).mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _held_out():
    return F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False))


def score_by_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn from six sevenths of the documents below ``root`` and score them all."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return score_documents(docs, train(docs.where(~_held_out())))
