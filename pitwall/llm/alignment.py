"""Two tokenizers side by side: which of their tokens cover the same bytes, and how often across the corpus.

A token of one vocabulary is linked with every token of the other whose bytes it overlaps. Links are kept in an
inverted index: for each pair of ids, bitmaps say in which documents it occurs. Plane ``k`` of a pair holds the documents
whose number of links has bit ``k`` set, so the planes' weighted popcounts give the links and the popcount of their union
the documents. Counts are summed over the whole corpus and return to the documents through the same bitmaps.

The index is built block by block; a block holds at most :data:`BLOCK_DOCS` documents and, unless one document
alone is longer, about :data:`BLOCK_CHARS` characters. Only the pairs' counts leave a block.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.staging import stage_table
from pitwall.session import drop_staged
from pitwall.sources.tables import table_path

BLOCK_DOCS = 4096
BLOCK_CHARS = 8_000_000
CACHED_UNITS = 250_000
_PER_DOC = ["n_a", "n_b", "n_groups", "n_links"]
_PLANE = "struct<pairs: binary, sizes: binary, places: binary, words: binary>"
_BLOCK = ("block long, doc_ids array<long>, " + ", ".join(f"{c} array<long>" for c in _PER_DOC)
          + f", groups array<string>, pairs array<long>, links array<long>, documents array<long>, planes array<{_PLANE}>")
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _spelled_bytes() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for: printable ones for themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class _Units(dict):
    """Numbers for units of text in the order they are first met; ``new`` lists those not aligned yet."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, unit: str) -> int:
        self.new.append(unit)
        number = self[unit] = len(self)
        return number


class Aligner:
    """Aligns a byte-level BPE vocabulary (A) with a SentencePiece BPE vocabulary (B), unit by unit.

    A unit is a word with the white space before it. No token of either vocabulary reaches over the place where a
    word ends and white space begins, except for white space that some piece has inside; such words stay in one
    unit. So units can be encoded apart, each distinct one once.
    """

    def __init__(self, byte_bpe: str, piece_bpe: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True
        spelled = _spelled_bytes()
        self.bytes_a = {i: bytes(map(spelled.get, t)) for t, i in json.loads(byte_bpe)["model"]["vocab"].items()}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_bpe)
        self.size_b = self.b.get_piece_size()
        names = [self.b.id_to_piece(i) for i in range(self.size_b)]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.mark = self.b.piece_to_id("▁")
        breaks = "".join(c for c in " \n\t" if not any(c in n[1:].replace("▁", " ").lstrip(" ") for n in names))
        space, other = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
        self.units = re.compile(f"{space}*{other}+(?:(?![{breaks}]){space}+{other}*)*|{space}+")
        self.forget()

    def forget(self) -> None:
        """Empty the memory of aligned units."""
        self.index, self.groups = _Units(), []
        self.sizes = {c: array("i") for c in [*_PER_DOC, "valid"]}
        self.starts, self.pairs = array("q", [0]), array("q")

    def _align(self, unit: str, a: list[int], b: list[int]) -> None:
        spelled_a, spelled_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        text, groups, links = unit.encode("utf-8", "surrogatepass"), [], 0
        valid = b"".join(spelled_a) == text == b"".join(spelled_b)
        if valid:
            i = j = from_a = from_b = 0
            end_a, end_b = len(spelled_a[0]), len(spelled_b[0])
            while True:
                self.pairs.append(a[i] * self.size_b + b[j])
                links += 1
                step_a, step_b = end_a <= end_b, end_b <= end_a
                if step_a and step_b:
                    groups.append(f"{','.join(map(str, a[from_a:i + 1]))}|{','.join(map(str, b[from_b:j + 1]))}")
                    from_a, from_b = i + 1, j + 1
                    if from_a == len(a):
                        break
                if step_a:
                    i += 1
                    end_a += len(spelled_a[i])
                if step_b:
                    j += 1
                    end_b += len(spelled_b[j])
        for name, value in zip(self.sizes, (len(a), len(b), len(groups), links, valid)):
            self.sizes[name].append(value)
        self.groups.append(";".join(groups))
        self.starts.append(len(self.pairs))

    def learn(self) -> None:
        """Align the units met since the last call."""
        new, self.index.new = self.index.new, []
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            tokens_b = self.b.encode([u[1:] if u[0] == " " else u for u in part], num_threads=1)
            for unit, a, b in zip(part, self.a.encode_batch_fast(part, add_special_tokens=False), tokens_b):
                if unit[0] != " ":
                    b = b[1:]  # the space that the encoder puts before every text
                self._align(unit, a.ids, b or [self.mark])

    def numbers(self, text: str) -> np.ndarray:
        """The units of a text, with a space before it, by number."""
        units = self.units.findall(" " + text)
        return np.fromiter(map(self.index.__getitem__, units), np.int32, len(units))


@lru_cache(maxsize=1)
def _aligner(byte_bpe: str, piece_bpe: bytes) -> Aligner:
    return Aligner(byte_bpe, piece_bpe)


def encode_planes(pairs: np.ndarray, docs: np.ndarray, times: np.ndarray) -> list[dict[str, bytes]]:
    """Bitmaps of the documents (below :data:`BLOCK_DOCS`) of each pair, one plane for each bit of ``times``.

    Entries are sorted by pair, then document. A bitmap is cut into words of 16 documents; only words with a bit
    set are kept, each with its place.
    """
    planes = []
    for k in range(int(times.max(initial=0)).bit_length()):
        chosen = (times >> k & 1).astype(bool)
        pair, doc = pairs[chosen], docs[chosen]
        starts = np.flatnonzero(np.diff(pair.astype(np.int64) << 8 | doc >> 4, prepend=-1))
        bits = np.left_shift(1, doc & 15).astype(np.uint16)
        words = np.bitwise_or.reduceat(bits, starts) if len(starts) else bits
        owners, sizes = np.unique(pair[starts], return_counts=True)
        planes.append({"pairs": owners.astype(np.int32).tobytes(), "sizes": sizes.astype(np.int32).tobytes(),
                       "places": (doc[starts] >> 4).astype(np.uint8).tobytes(), "words": words.tobytes()})
    return planes


def _words(plane: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pair, place and bits of each word of a plane."""
    owners = np.repeat(np.frombuffer(plane["pairs"], np.int32), np.frombuffer(plane["sizes"], np.int32))
    return owners, np.frombuffer(plane["places"], np.uint8), np.frombuffer(plane["words"], np.uint16)


def count_planes(planes: list[dict[str, bytes]], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links and documents of each of ``n`` pairs: weighted popcounts, and the popcount of the planes' union."""
    links, keys, bits = np.zeros(n, np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.uint16)]
    for k, plane in enumerate(planes):
        owners, places, words = _words(plane)
        np.add.at(links, owners, np.bitwise_count(words).astype(np.int64) << k)
        keys.append(owners.astype(np.int64) << 8 | places)
        bits.append(words)
    keys, bits = np.concatenate(keys), np.concatenate(bits)
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    union = np.bitwise_or.reduceat(bits[order], starts) if len(starts) else bits
    return links, np.bincount(keys[order][starts] >> 8, np.bitwise_count(union), n).astype(np.int64)


def _index(byte_bpe: str, piece_bpe: bytes):
    """Tokenize and align documents and store each block's inverted index."""
    def index(batches):
        aligner, part, made = _aligner(byte_bpe, piece_bpe), TaskContext.get().partitionId(), 0
        ids, groups, met, chars = [], [], [], 0
        totals = {c: [] for c in _PER_DOC}

        def block():
            starts, pairs = np.array(aligner.starts), np.array(aligner.pairs)
            doc = np.repeat(np.arange(len(met)), [len(u) for u, _ in met])
            unit, times = (np.concatenate(x) for x in zip(*met))
            held = starts[unit + 1] - starts[unit]
            places = np.repeat(starts[unit] - np.cumsum(held) + held, held) + np.arange(held.sum())
            keys = pairs[places] * BLOCK_DOCS + np.repeat(doc, held)
            order = np.argsort(keys)
            keys, times = keys[order], np.repeat(times, held)[order]
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            times = np.add.reduceat(times, first) if len(first) else times
            names, number = np.unique(keys[first] // BLOCK_DOCS, return_inverse=True)
            planes = encode_planes(number, keys[first] % BLOCK_DOCS, times)
            links, documents = count_planes(planes, len(names))
            return pa.RecordBatch.from_pylist([{
                "block": (part << 32) + made, "doc_ids": ids, **totals, "groups": groups, "pairs": names, "links": links,
                "documents": documents, "planes": planes}], _BLOCK_SCHEMA)

        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts):
                if ids and (len(ids) == BLOCK_DOCS or chars + len(text) > BLOCK_CHARS):
                    yield block()
                    made, chars = made + 1, 0
                    for column in (ids, groups, met, *totals.values()):
                        column.clear()
                    if len(aligner.index) > CACHED_UNITS:
                        aligner.forget()
                numbers = aligner.numbers(text) if text else np.zeros(0, np.int32)
                aligner.learn()
                listed = numbers.tolist()
                valid = bool(listed) and all(map(aligner.sizes["valid"].__getitem__, listed))
                unit, times = np.unique(numbers if valid else numbers[:0], return_counts=True)
                for c in _PER_DOC:
                    sizes = np.fromiter(map(aligner.sizes[c].__getitem__, unit.tolist()), np.int64, len(unit))
                    totals[c].append(int(sizes @ times))
                groups.append(sha256(";".join(map(aligner.groups.__getitem__, listed)).encode()).hexdigest() if valid else "")
                met.append((unit, times))
                ids.append(doc_id)
                chars += len(text)
        if ids:
            yield block()
        if len(aligner.index) > CACHED_UNITS:
            aligner.forget()
    return index


_LONGS, _BYTES = pa.list_(pa.int64()), ["pairs", "sizes", "places", "words"]
_BLOCK_SCHEMA = pa.schema([("block", pa.int64()), ("doc_ids", _LONGS), *[(c, _LONGS) for c in _PER_DOC],
                           ("groups", pa.list_(pa.string())), ("pairs", _LONGS), ("links", _LONGS), ("documents", _LONGS),
                           ("planes", pa.list_(pa.struct([(c, pa.binary()) for c in _BYTES])))])


def _unpack(*columns: str):
    """One row per pair of a block, with the named columns of it."""
    def unpack(batches):
        for batch in batches:
            sizes = [len(x) for x in batch["pairs"]]
            yield pa.RecordBatch.from_pydict({"block": np.repeat(batch["block"].to_numpy(), sizes),
                                              **{c: batch[f"{c}s"].flatten() for c in columns}})
    return unpack


def _return_scores(blocks: pa.Table, scores: pa.Table) -> pa.Table:
    """Sum the corpus-wide scores of a block's pairs over its documents, through the planes."""
    row = blocks.to_pylist()[0]
    pairs, n = np.array(row["pairs"], np.int64), len(row["doc_ids"])
    order = np.argsort(scores["pair"].to_numpy())
    counts, best = (scores[c].to_numpy(zero_copy_only=False)[order].astype(np.int64) for c in ("links", "best"))
    n_best, count_sum = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for k, plane in enumerate(row["planes"] if len(pairs) else []):
        owners, places, words = _words(plane)
        for bit in range(16):
            chosen = (words >> bit & 1).astype(bool)
            doc, pair = places[chosen].astype(np.int64) * 16 + bit, owners[chosen]
            np.add.at(n_best, doc, best[pair] << k)
            np.add.at(count_sum, doc, counts[pair] << k)
    return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), **{c: pa.array(row[c], pa.int64()) for c in _PER_DOC},
                     "n_best": n_best, "count_sum": count_sum, "groups_sha256": pa.array(row["groups"], pa.string())})


def index_pairs(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """The blocks' inverted indexes, from the vocabulary files ``byte_bpe`` (A) and ``piece_bpe`` (B)."""
    with open(byte_bpe, encoding="utf-8") as a, open(piece_bpe, "rb") as b:
        index = _index(a.read(), b.read())
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(index, _BLOCK)


def count_pairs(blocks: DataFrame) -> DataFrame:
    """Per linked pair of ids: its ``links`` and the ``documents`` it occurs in, over all blocks."""
    held = blocks.select("block", "pairs", "links", "documents").mapInArrow(
        _unpack("pair", "link", "document"), "block long, pair long, link long, document long")
    return held.groupBy("pair").agg(F.sum("link").alias("links"), F.sum("document").alias("documents"))


def align_documents(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how common its links are.

    Texts are encoded with a space before them and without special tokens. Places where tokens of both vocabularies
    end cut a document into groups. Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, groups and links;
    ``n_best``, links whose pair is the most common one of its B id in all documents, ties included;
    ``count_sum``, the links' corpus-wide counts added up; and the hash of the groups, written as ids such as
    ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, or one that either vocabulary does not spell back exactly, has no tokens: zeros, and an
    empty text for the hash. Rows that repeat an id, or have none, count one by one. An empty table gives an empty result.
    """
    blocks = stage_table(index_pairs(docs, byte_bpe, piece_bpe), "blocks")
    with open(piece_bpe, "rb") as model:
        size_b = _piece_count(model.read())
    counted = stage_table(count_pairs(blocks).withColumn("b", F.col("pair") % size_b), "pairs")
    most = counted.groupBy("b").agg(F.max("links").alias("most"))
    scores = counted.join(most, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))
    asked = blocks.select("block", "pairs").mapInArrow(_unpack("pair"), "block long, pair long")
    answers = asked.join(scores, "pair").select(F.col("block").alias("to"), "pair", "links", "best")
    indexed = blocks.drop("links", "documents")
    found = stage_table(indexed.groupBy("block").cogroup(answers.groupBy("to")).applyInArrow(_return_scores, _RESULT), "aligned")
    drop_staged(blocks, counted)
    return found


def _piece_count(model: bytes) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()


def align_tokenizers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Align the two public BPE vocabularies of ``folder`` (default: ``TOKENIZER_DIR``) on the documents below ``root``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return align_documents(spark.read.parquet(table_path(root, "documents")), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
