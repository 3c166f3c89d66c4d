"""Toxicity as a severity grade: cumulative-link ordinal regression on sparse text features.

A document's features are its distinct words and their leading letters, which catch inflected forms
never seen in training. One weight vector is shared by all grades; ordered thresholds cut its score:
``P(grade <= j) = sigmoid(threshold[j] - w.x)``. The result is the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.kept import release
from pitwall.llm.labels import labelled_sample
from pitwall.sources.tables import table_path

FEATURES = 1 << 20
PREFIXES = (4, 5, 6)
TRAIN_ROWS = 12_000
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»„“”’…¡¿"


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of one word: its lower-case letters, whole and as prefixes of 4 to 6 letters."""
    bare = word.lower().strip(EDGES)
    parts = [f"={bare}", *(bare[:n] for n in PREFIXES if len(bare) >= n)] if bare else []
    return tuple(crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts)


class _Cache(dict):
    """Per-word results, emptied when it holds ``limit`` words so that memory stays bounded."""

    def __init__(self, make, limit=500_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.make(word)
        return value


@dataclass
class SeverityModel:
    """Non-zero feature weights and the ascending thresholds between grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def scores(self, batches):
        """Each Arrow batch of documents with its texts' scores ``w.x``."""
        release()
        known = self.weights
        cache = _Cache(lambda word: tuple(f for f in word_features(word) if f in known))
        for batch in batches:
            found = ({f for word in set((text or "").split()) for f in cache[word]}
                     for text in batch["text"].to_pylist())
            yield batch, np.array([sum(known[f] for f in sorted(features)) for features in found], float)

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of exceeding each grade but the last, one row per score."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _document_counts(flat: np.ndarray, sizes: list[int], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each feature, how many documents have it and how many of those are toxic."""
    return np.bincount(flat, minlength=FEATURES), np.bincount(flat[np.repeat(toxic, sizes)], minlength=FEATURES)


def fit_severity(features: list[np.ndarray], grades: np.ndarray, rounds: int = 450, rate: float = 0.3,
                 sparsity: float = 6e-4, least_docs: int = 4, screened: int = 5_000,
                 free: int = 50) -> SeverityModel:
    """Fit shared weights and thresholds by proximal AdaGrad on the ordinal likelihood.

    ``features`` holds each document's distinct feature ids. Those with the ``screened`` steepest
    slopes at the start are fitted; the L1 penalty leaves only telling ones, whose weights
    then grow without it for the last ``free`` rounds. With fewer than two grades present nothing can be learnt: every score is grade 0.
    """
    levels = int(grades.max(initial=0))
    if not levels or not (grades == 0).any():
        return SeverityModel({}, np.array([40.0]))
    flat, sizes, bad = np.concatenate(features), [len(f) for f in features], grades > 0
    docs, toxic = _document_counts(flat, sizes, bad)
    slopes = np.abs(toxic - bad.mean() * docs)
    common = (docs >= least_docs) & (slopes >= np.sort(slopes)[-screened])
    keep = common[flat]
    columns, n = np.flatnonzero(common), len(features)
    rows = np.repeat(np.arange(n, dtype=np.int32), sizes)[keep]
    names = (np.cumsum(common) - 1)[flat[keep]]
    w, spread = np.zeros(len(columns)), np.full(len(columns), 1e-8)
    share = np.array([(grades > j).mean() for j in range(levels)]).clip(1e-3, 1 - 1e-3)
    cuts = -np.log(share / (1 - share))
    moved = np.full(levels, 1e-8)
    for turn in range(rounds):
        z = np.bincount(rows, w[names], n)
        bounds = np.concatenate([[-40.0], cuts, [40.0]])
        upper, lower = _sigmoid(bounds[grades + 1] - z), _sigmoid(bounds[grades] - z)
        likely = np.maximum(upper - lower, 1e-9)
        slope = np.bincount(names, (1 - upper - lower)[rows], len(w)) / n
        spread += slope**2
        step = rate / np.sqrt(spread)
        if turn < rounds - free:
            w -= step * slope
            w = np.sign(w) * np.maximum(np.abs(w) - step * sparsity, 0)
        else:
            w -= step * slope * (w != 0)
        at_upper, at_lower = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        pull = np.array([at_lower[grades == j + 1].sum() - at_upper[grades == j].sum() for j in range(levels)]) / n
        moved += pull**2
        cuts = np.maximum.accumulate(cuts - 0.1 * pull / np.sqrt(moved))
    found = np.flatnonzero(w)
    return SeverityModel(dict(zip(columns[found].tolist(), w[found].tolist())), cuts)


def split_grades(features: list[np.ndarray], toxic: np.ndarray, many: int = 12) -> np.ndarray:
    """Grades 0 to 2 from a yes/no label: toxic documents with ``many`` or more telling features are 2.

    A feature tells when at least 5 labelled documents have it and nine tenths of them are toxic.
    """
    if not len(features):
        return toxic.astype(int)
    docs, bad = _document_counts(np.concatenate(features), [len(f) for f in features], toxic > 0)
    telling = (docs >= 5) & (bad >= 0.9 * docs)
    hits = np.array([telling[f].sum() for f in features])
    return np.where(toxic > 0, 1 + (hits >= many), 0)


def _extract(batches):
    release()
    cache = _Cache(word_features)
    for batch in batches:
        found = [sorted({f for word in set(text.split()) for f in cache[word]}) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"], "features": pa.array(found, pa.list_(pa.int32()))})


def train_severity(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> SeverityModel:
    """Fit the model on at most ``rows`` labelled documents; null labels are left out."""
    sample = labelled_sample(docs, labels.select("doc_id", F.col("toxic").cast("int")).where("toxic is not null"), rows)
    table = sample.select("text", "toxic").mapInArrow(_extract, "toxic int, features array<int>").toArrow()
    features = [np.asarray(f.values, np.int32) for f in table["features"]]
    toxic = table["toxic"].to_numpy()
    return fit_severity(features, split_grades(features, toxic))


def grade_documents(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``severity`` (expected grade), ``grade`` and ``toxic``.

    ``toxic`` is true when a grade above 0 is likelier than not; ``grade`` is the highest grade that
    is at least that likely to be reached. Null and empty texts have no features and grade 0.
    """
    def score(batches):
        for batch, scores in model.scores(batches):
            above = model.above(scores)
            grade = (above >= 0.5).sum(axis=1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "severity": pa.array(above.sum(axis=1)),
                "grade": pa.array(grade, pa.int32()), "toxic": pa.array(grade > 0)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, severity double, grade int, toxic boolean")


def keep_civil(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` without the rows graded toxic; columns unchanged, judged row by row without a shuffle."""
    def keep(batches):
        for batch, scores in model.scores(batches):
            yield batch.filter(pa.array(scores < model.thresholds[0]))

    return docs.mapInArrow(keep, docs.schema)


def grade_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Train on the labelled documents below ``root`` and grade them all."""
    docs, labels = (spark.read.parquet(table_path(root, name)) for name in ("documents", "labels"))
    return grade_documents(docs, train_severity(docs, labels))
