"""SentencePiece encoding and decoding, with giant documents cut up by a max-plus parallel scan.

Encoding looks for the best-scoring row of vocabulary pieces (Viterbi). A long document is cut into
chunks at fixed places, even inside a word. A piece may hang over a cut by up to ``REACH - 1``
characters, so a chunk is summed up by a matrix: the best score for each overhang it may start after
and each it may leave. Matrices multiply in the (max, +) algebra, which is associative, so all
prefix products come from a doubling scan; they fix the overhang at every cut, and each chunk then
finds its pieces by itself.

Scores are whole numbers, so that the order of additions cannot matter. A merge vocabulary holds ranks
instead of probabilities; Zipf's law turns the rank into one. Characters without a piece become bytes,
and decoding gives back every text exactly.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.kept import keep
from pitwall.llm.staging import stage_table
from pitwall.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
CHUNK = 32_768
FAR = -(1 << 60)
BYTE_SCORE = -20_000
CACHED_WORDS = 350_000
SLICE = 500
# Text between places where a new piece must start: before a space or sign that follows a letter or digit, before
# a space that follows anything else, and around line ends. No piece spans these; superscript 2 counts as a sign.
UNITS = r"\n| *(?:[^\w \n]|[_²])*[^\W_²]+| *(?:[^\w \n]|[_²])+| +"


class _Words(dict):
    """Ids of words met before, emptied when full so that memory stays bounded."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> tuple[int, ...]:
        """Search from the word's end, so that the choices can be read off from its start."""
        if len(self) >= CACHED_WORDS:
            self.clear()
        pieces, size = self.pieces, len(word)
        lookup, reach = pieces.table.get, pieces.reach
        best, ends = [0] * (size + 1), [0] * size
        for i in range(size - 1, -1, -1):
            top, end = 2 * FAR, i + 1
            for j in range(i + 1, min(i + reach, size) + 1):
                score = lookup(word[i:j])
                if score is None:
                    break
                if score + best[j] > top:
                    top, end = score + best[j], j
            if top < FAR // 2 or word[i] not in pieces.scores:
                spelled = BYTE_SCORE * len(word[i].encode()) + best[i + 1]
                top, end = (spelled, i + 1) if spelled > top else (top, end)
            best[i], ends[i] = top, end
        ids, i = [], 0
        while i < size:
            piece = word[i:ends[i]]
            ids += [pieces.ids[piece]] if piece in pieces.ids else [pieces.byte_ids[b] for b in piece.encode()]
            i = ends[i]
        found = self[word] = tuple(ids)
        return found


@dataclass
class Pieces:
    """The vocabulary: text of each piece (a leading space for the word mark), ids and scores."""

    ids: dict[str, int]
    scores: dict[str, int]
    byte_ids: list[int]
    spelled: list[bytes]
    reach: int = 0
    table: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        self.reach = max(map(len, self.ids))
        self.table = {p[:n]: FAR for p in self.ids for n in range(1, len(p))} | self.scores  # every piece and its starts
        self.units = re.compile(UNITS)
        self.start = re.compile(r"[^ ] ")
        self.words = _Words(self)

    def __reduce__(self):
        mark = crc32("\n".join(self.ids).encode())
        return _received, (mark, self.ids, self.scores, self.byte_ids, self.spelled)

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a SentencePiece model file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        bytes_at = {int(n[3:5], 16): i for i, n in enumerate(names) if model.is_byte(i)}
        plain = [i for i in range(size) if i not in bytes_at.values()
                 and not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        text = {i: names[i].replace("▁", " ") for i in plain}
        spelled = [text[i].encode() if i in text else b"" for i in range(size)]
        for value, i in bytes_at.items():
            spelled[i] = bytes([value])
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        scores = {text[i]: -round(1000 * np.log((rank + 3) * np.log(size))) for rank, i in enumerate(order)}
        return cls({t: i for i, t in text.items()}, scores, [bytes_at[b] for b in range(256)], spelled)

    def best_paths(self, text: str, begin: int, end: int) -> tuple[list[int], list[int]]:
        """Best score of every place reached from ``begin`` by pieces that start before ``end``, and its last piece's start."""
        size = min(len(text), end + self.reach - 1) + 1
        best, came = [FAR] * size, [-1] * size
        best[begin] = 0
        table, most = self.table, len(text)
        for i in range(begin, end):
            here = best[i]
            if here == FAR:
                continue
            for j in range(i + 1, min(i + self.reach, most) + 1):
                score = table.get(text[i:j])
                if score is None:
                    break
                if here + score > best[j]:
                    best[j], came[j] = here + score, i
            if text[i] not in self.scores:
                score = here + BYTE_SCORE * len(text[i].encode())
                if score > best[i + 1]:
                    best[i + 1], came[i + 1] = score, i
        return best, came

    def between(self, text: str, begin: int, end: int, stop: int) -> list[int]:
        """Ids of the best pieces from ``begin`` to ``stop``, the last starting before ``end``."""
        _, came = self.best_paths(text, begin, end)
        ids: list[int] = []
        while stop > begin:
            start = came[stop]
            piece = text[start:stop]
            ids.extend([self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in reversed(piece.encode())])
            stop = start
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, from those of its words, which stand alone (see :data:`UNITS`)."""
        if not text:
            return np.zeros(0, np.int32)
        return np.fromiter(chain.from_iterable(map(self.words.__getitem__, self.units.findall(" " + text))), np.int32)

    def word_starts(self, text: str, end: int) -> tuple[int, int]:
        """First and last place where a new word forces a new piece, beyond any overhang; -1 twice if none."""
        first = self.start.search(text, self.reach - 1, end)
        if not first:
            return -1, -1
        last = text.rfind(" ", 0, end)
        while text[last - 1] == " ":
            last -= 1
        return first.start() + 1, max(last, first.start() + 1)

    def transfer(self, text: str, end: int) -> np.ndarray:
        """The chunk's matrix: best score by overhang before and after, up to a common constant.

        ``text`` is the chunk and what follows it, ``end`` the chunk's length.
        """
        matrix = np.full((self.reach, self.reach), FAR, np.int64)
        first, last = self.word_starts(text, end)
        if first > 0:
            tail = self.best_paths(text, last, end)[0][end:end + self.reach]
            for enter in range(self.reach):
                head = self.best_paths(text, enter, first)[0][first]
                matrix[enter, :len(tail)] = [max(FAR, head + t) if t > FAR else FAR for t in tail]
            return matrix
        for enter in range(min(self.reach, end)):
            tail = self.best_paths(text, enter, end)[0][end:end + self.reach]
            matrix[enter, :len(tail)] = tail
        for enter in range(end, self.reach):  # the overhang covers a last, very short chunk
            matrix[enter, enter - end] = 0
        return matrix

    def encode_chunk(self, text: str, end: int, enter: int, leave: int) -> np.ndarray:
        """Ids of the pieces that start in the chunk, given the overhangs before and after it."""
        if enter >= end:
            return np.zeros(0, np.int32)
        first, last = self.word_starts(text, end)
        if first < 0:
            return np.array(self.between(text, enter, end, end + leave), np.int32)
        middle = map(self.words.__getitem__, self.units.findall(text[first:last]))
        return np.fromiter(chain(self.between(text, enter, first, first), chain.from_iterable(middle),
                                 self.between(text, last, end, end + leave)), np.int32)

    def decode(self, ids) -> str:
        """The text that was encoded."""
        return spell(ids, self.spelled)


def _received(mark: int, *parts) -> Pieces:
    """One vocabulary object per process, however often it is sent."""
    return keep(("pieces", mark), lambda: Pieces(*parts))


def _slices(batches):
    """Arrow batches in small parts, so that a worker never holds the tokens of thousands of texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            yield batch.slice(at, SLICE)


def spell(ids, spelled: list[bytes]) -> str:
    """The text of piece ids, without the space put before its first word."""
    return b"".join(map(spelled.__getitem__, ids))[1:].decode("utf-8", "replace")


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of two stacks of matrices in the (max, +) algebra."""
    return np.maximum((a[..., :, :, None] + b[..., None, :, :]).max(axis=-2), FAR)


def scan(matrices: np.ndarray) -> np.ndarray:
    """All prefix products, in a number of steps that grows with the logarithm of their count."""
    done, step = matrices.copy(), 1
    while step < len(done):
        done[step:] = multiply(done[:-step], done[step:])
        step *= 2
    return done


def overhangs(matrices: np.ndarray) -> list[int]:
    """The best overhang at every cut: 0 at the document's start and end, others by backtracing."""
    prefix, states = scan(matrices), [0]
    for k in range(len(matrices) - 1, 0, -1):
        states.append(int(np.argmax(prefix[k - 1, 0] + matrices[k][:, states[-1]])))
    return [0, *states[::-1]]


def default_model() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _encode_whole(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """``doc_id``, ``tokens`` and ``restored`` of texts that one task encodes, and decodes again, whole."""
    def encode(batches):
        pieces = shared.value
        for batch in _slices(batches):
            whole = batch["text"].to_pylist()
            ids = [pieces.encode(t) for t in whole]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "tokens": pa.array(ids, pa.list_(pa.int32())),
                "restored": pa.array([pieces.decode(i.tolist()) == t for i, t in zip(ids, whole)], pa.bool_())})

    return texts.mapInArrow(encode, "doc_id long, tokens array<int>, restored boolean")


def _encode_cut(texts: DataFrame, shared: Broadcast, reach: int, chunk: int) -> DataFrame:
    """``doc_id``, ``tokens`` and ``digest``, a hash of the text, of texts whose chunks are spread over tasks."""
    def matrix(batches):
        for batch in batches:
            made = [shared.value.transfer(t, n).tobytes() for t, n in zip(batch["text"].to_pylist(), batch["size"].to_pylist())]
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "part": batch["part"],
                                              "matrix": pa.array(made, pa.binary())})

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        shape = (-1, reach, reach)
        states = overhangs(np.frombuffer(b"".join(table["matrix"].to_pylist()), np.int64).reshape(shape))
        return pa.table({"row": table["row"], "part": table["part"], "enter": pa.array(states[:-1], pa.int32()),
                         "leave": pa.array(states[1:], pa.int32())})

    def backtrace(batches):
        for batch in _slices(batches):
            rows = zip(*(batch[c].to_pylist() for c in ("text", "size", "enter", "leave")))
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"], "part": batch["part"],
                "ids": pa.array([shared.value.encode_chunk(*r) for r in rows], pa.list_(pa.int32()))})

    spaced = F.concat(F.lit(" "), "text")
    cut = (texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("digest"),
                        spaced.alias("whole"))
           .select("*", F.explode(F.sequence(F.lit(0), F.expr(f"(length(whole) - 1) div {chunk}"))).alias("part"))
           .select("row", "doc_id", "digest", F.col("part").cast("int"),
                   F.substring("whole", F.col("part") * chunk + 1, F.lit(chunk + reach - 1)).alias("text"),
                   F.least(F.lit(chunk), F.length("whole") - F.col("part") * chunk).cast("int").alias("size")))
    parts = stage_table(cut.repartition("row", "part"), "chunks")
    states = (parts.select("row", "part", "text", "size").mapInArrow(matrix, "row long, part int, matrix binary")
              .groupBy("row").applyInArrow(settle, "row long, part int, enter int, leave int"))
    traced = (parts.join(states, ["row", "part"]).select("row", "part", "text", "size", "enter", "leave")
              .mapInArrow(backtrace, "row long, part int, ids array<int>"))
    whole = traced.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("found"))
    names = parts.where("part = 0").select("row", "doc_id", "digest")
    return names.join(whole, "row").select("doc_id", F.flatten("found.ids").alias("tokens"), "digest")


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id``, ``tokens`` and ``digest`` of encoded documents, with their ``text`` again."""
    spelled = pieces.spelled

    def decode(batches):
        for batch in _slices(batches):
            texts = [spell(row.values.to_numpy().tolist() if row.is_valid else (), spelled) for row in batch["tokens"]]
            yield pa.RecordBatch.from_pydict({**{c: batch[c] for c in ("doc_id", "tokens", "digest")},
                                              "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "tokens", "digest").mapInArrow(
        decode, "doc_id long, tokens array<int>, digest long, text string")


def encode_documents(docs: DataFrame, pieces: Pieces, chunk: int = CHUNK) -> DataFrame:
    """One row per document: ``doc_id``, ``tokens`` and ``restored``, whether decoding gave the same text.

    Documents longer than ``chunk`` characters are spread over tasks. Null texts count as empty and
    have no tokens; repeated rows are encoded each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # a worker keeps its word cache from task to task
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    short = _encode_whole(texts.where(F.length("text") <= chunk), shared)
    cut = _encode_cut(texts.where(F.length("text") > chunk), shared, pieces.reach, chunk)
    long = decode_documents(cut, pieces)
    return short.unionByName(long.select("doc_id", "tokens", (F.xxhash64("text") == F.col("digest")).alias("restored")))


def tokenize(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode all documents and decode them again.

    Returns ``doc_id``, ``n_tokens``, ``tokens`` and ``restored``: whether decoding gave the same text.
    """
    encoded = encode_documents(docs, Pieces.load(model_file or default_model()))
    return encoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", "restored")


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize all documents below ``root``."""
    return tokenize(spark.read.parquet(table_path(root, "documents")))
