"""Text quality by a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn on one feature at a time, each adding to that feature's lookup
table over its bins; then trees on the most telling pairs add to two-way tables. A document's score
is the sum of its tables' entries, read for a whole batch at once, so every part can be looked at.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.labels import fold, labelled_sample
from pitwall.sources.tables import table_path

TRAIN_ROWS = 20_000
FOLDS = 5
CUTOFF = 0.3
MEASURES = ("log_length", "word_length", "upper", "symbols", "digits", "distinct_words", "top_word", "echoes",
            "short_words", "line_length", "repeated_lines", "worst_symbols", "worst_upper", "worst_echoes")

_KIND = np.zeros((256, 4), np.int64)
_KIND[ord("A"):ord("Z") + 1, 0] = 1
_KIND[ord("a"):ord("z") + 1, 1] = 1
_KIND[128:, 1] = 1
_KIND[ord("0"):ord("9") + 1, 2] = 1
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,"], 3] = 1


def _part(raw: bytes, words: list[bytes]) -> tuple[float, float, float]:
    """Shares of capitals among letters, of symbols among all bytes, and of words that repeat the last one."""
    upper, lower, _, symbols = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KIND
    echoes = sum(map(bytes.__eq__, words, words[1:]))
    return upper / max(upper + lower, 1), symbols / max(len(raw), 1), echoes / max(len(words), 1)


def measure(text: bytes) -> list[float]:
    """The measures of one whole text, in the order of :data:`MEASURES`; an empty text gives zeros.

    The ``worst_`` measures are the largest of the text's parts of about 50 words.
    """
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(MEASURES)
    upper, symbols, echoes = _part(text, words)
    parts = [_part(b" ".join(words[i:i + 50]), words[i:i + 50]) for i in range(0, max(n - 24, 1), 50)]
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = text.split(b"\n")
    digits = np.bincount(np.frombuffer(text, np.uint8), minlength=256)[48:58].sum()
    return [np.log(len(text)), sum(map(len, words)) / n, upper, symbols, digits / len(text), len(counts) / n,
            max(counts.values()) / n, echoes, sum(len(w) < 4 for w in words) / n, np.log1p(n / len(lines)),
            1 - len(set(lines)) / len(lines), max(p[1] for p in parts), max(p[0] for p in parts),
            max(p[2] for p in parts)]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class AdditiveModel:
    """Bin edges per feature, one table per feature and one per chosen pair of features."""

    intercept: float
    edges: list[np.ndarray]
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        bins = self.bins(x)
        total = self.intercept + sum(table[b] for table, b in zip(self.single, bins))
        return _sigmoid(total + sum(table[bins[i], bins[j]] for (i, j), table in self.pairs.items()))


def _gain(slope, weight):
    return slope**2 / (weight + 1.0)


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best split of histogram bins into two leaves."""
    left, heavy = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gains = _gain(left, heavy) + _gain(slope.sum() - left, weight.sum() - heavy)
    at = int(np.argmax(gains)) if len(gains) else 0
    return (float(gains[at]) if len(gains) else 0.0), at + 1


def _stump(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree of ``depth`` levels over one feature's bins, as one step per bin."""
    _, cut = _best_cut(slope, weight)
    if depth and len(slope) > 1:
        return np.concatenate([_stump(slope[:cut], weight[:cut], depth - 1), _stump(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (weight.sum() + 1.0))


def _corner(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts the first feature once and each side once by the second: gain and steps."""
    best, step = -1.0, np.zeros_like(slope)
    for cut in range(1, len(slope)):
        sides = [(slope[:cut].sum(0), weight[:cut].sum(0)), (slope[cut:].sum(0), weight[cut:].sum(0))]
        gain = sum(_best_cut(*side)[0] for side in sides)
        if gain > best:
            rows = [_stump(*side, depth=1) for side in sides]
            best, step = gain, np.repeat(rows, [cut, len(slope) - cut], axis=0)
    return best, step


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 32,
                 pairs: int = 4) -> AdditiveModel:
    """Boost the tables feature by feature, round by round, then those of the ``pairs`` best pairs.

    With no rows, or one label only, the model is constant.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    inner = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(x[:, j], inner)) if len(x) else np.zeros(0) for j in range(x.shape[1])]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], {})
    if len(np.unique(y)) < 2:
        return model
    place, total = model.bins(x), np.full(len(y), model.intercept)

    def histogram(where, size):
        p = _sigmoid(total)
        return np.bincount(where, y - p, size), np.bincount(where, p * (1 - p), size)

    for _ in range(rounds):
        for table, at in zip(model.single, place):
            step = rate * _stump(*histogram(at, len(table)))
            table += step
            total += step[at]
    shapes = {(i, j): (len(edges[i]) + 1, len(edges[j]) + 1) for i, j in combinations(range(len(edges)), 2)}

    def joint(pair):
        shape = shapes[pair]
        where = place[pair[0]] * shape[1] + place[pair[1]]
        return where, _corner(*(h.reshape(shape) for h in histogram(where, shape[0] * shape[1])))

    chosen = sorted(shapes, key=lambda pair: -joint(pair)[1][0])[:pairs]
    model.pairs = {pair: np.zeros(shapes[pair]) for pair in chosen}
    for _ in range(rounds // 5):
        for pair, table in model.pairs.items():
            where, (_, step) = joint(pair)
            table += rate * step
            total += rate * step.ravel()[where]
    return model


def _measures(column: pa.Array) -> np.ndarray:
    return np.array([measure(t or b"") for t in column.cast(pa.binary()).to_pylist()], float).reshape(-1, len(MEASURES))


def _measure_batches(batches):
    for batch in batches:
        found = _measures(batch["text"])
        yield pa.RecordBatch.from_pydict({"label": batch["label"], "x": pa.array(list(found), pa.list_(pa.float64()))})


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> AdditiveModel:
    """Fit on at most ``rows`` labelled documents whose id is not in the held-out fold."""
    usable = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where(
        F.col("label").isNotNull() & (fold("doc_id", FOLDS) != 0))
    table = (labelled_sample(docs, usable, rows).select("text", "label")
             .mapInArrow(_measure_batches, "label int, x array<double>").toArrow())
    x = np.array(table["x"].to_pylist(), float).reshape(-1, len(MEASURES))
    return fit_additive(x, table["label"].to_numpy().astype(float))


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (score >= 0.3).

    Only the text is looked at; a null text scores as an empty one.
    """
    def score(batches):
        for batch in batches:
            found = model.score(_measures(batch["text"])) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": pa.array(found, pa.float64()),
                "predicted": pa.array(found >= CUTOFF).cast(pa.int32())})

    rows = docs.select(F.col("doc_id").cast("long"), (fold("doc_id", FOLDS) == 0).alias("held_out"), "text")
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Train on the labelled documents below ``root`` and score them all."""
    docs, labels = (spark.read.parquet(table_path(root, name)) for name in ("documents", "labels"))
    return score_documents(docs, train_quality(docs, labels))
