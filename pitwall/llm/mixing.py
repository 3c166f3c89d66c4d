"""Mixing domains to target weights with soft membership.

A classifier trained on labelled rows gives every document its posterior share of each domain, so a
text half German and half English counts for both. Document rates are then fitted by distributed
projected-gradient least squares, until the expected tokens of each domain match its target; they stay at
1 or more unless a domain is meant to shrink. Gradients are scaled by how much the domains' texts
overlap, so that rare domains converge as fast as large ones. A document's rate is how often it should be
read; whole copies are drawn from it by hash.

A pass over the data sends back one number per domain. The rates themselves are never stored: every
task replays the short list of past gradients, so a lost executor costs nothing but its tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.kept import release
from pitwall.llm.staging import stage_table
from pitwall.sources.tables import table_path

FEATURES = 1 << 16
WINDOW = 40
TRAIN_ROWS = 4_000
SMOOTHING = 0.7
CACHED_WORDS = 500_000
TOLERANCE = 2e-3


def _word_features(word: str) -> tuple[int, int]:
    """A word's first and last three letters, hashed."""
    low = word.lower()
    first, last = (crc32(part.encode("utf-8", "replace")) % FEATURES for part in ("^" + low[:3], low[-3:] + "$"))
    return first, last


@dataclass
class DomainModel:
    """Naive Bayes over word beginnings and endings: names of the domains, and log odds per feature."""

    names: list[str]
    table: np.ndarray
    prior: np.ndarray

    def posteriors(self, texts: list[str | None]):
        """Token count and domain shares of each text: the mean over windows of 40 words."""
        cache: dict[str, tuple[int, int]] = {}
        for text in texts:
            words = (text or "").split()
            if not words:
                yield 0, self.prior
                continue
            if len(cache) > CACHED_WORDS:
                cache.clear()
            for word in set(words).difference(cache):
                cache[word] = _word_features(word)
            ids = np.fromiter(chain.from_iterable(map(cache.__getitem__, words)), np.int64, 2 * len(words))
            starts = np.arange(0, len(words), WINDOW)
            odds = np.add.reduceat(self.table[ids], 2 * starts, axis=0) + np.log(self.prior)
            likely = np.exp(odds - odds.max(axis=1, keepdims=True))
            likely /= likely.sum(axis=1, keepdims=True)
            sizes = np.diff(np.append(starts, len(words)))
            yield len(words), sizes @ likely / len(words)


def train_domains(docs: DataFrame, label: str, rows: int = TRAIN_ROWS) -> DomainModel:
    """Learn the domains named in column ``label`` from at most ``rows`` rows, chosen by hash.

    Counting words is done by the tasks; rows without a label or text are left out. With no labels
    at all there is a single, unnamed domain.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    chosen = (labelled.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, name in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                ids = [f for word in text.split() for f in _word_features(word)]
                counts[name] = counts.get(name, 0) + np.bincount(ids, minlength=FEATURES)
        yield pa.RecordBatch.from_pydict({"label": pa.array(list(counts), pa.string()),
                                          "counts": pa.array([c.astype(np.int64).tobytes() for c in counts.values()],
                                                             pa.binary())})

    sample = labelled.select("doc_id", "text", F.col(label).cast("string").alias("label")).join(
        F.broadcast(chosen), "doc_id", "left_semi")
    found: dict[str, np.ndarray] = {}
    for name, raw in sample.select("text", "label").coalesce(8).mapInArrow(count, "label string, counts binary").collect():
        found[name] = found.get(name, 0) + np.frombuffer(raw, np.int64)
    names = sorted(n for n, c in found.items() if c.sum()) or [""]
    counts = np.array([found.get(n, np.zeros(FEATURES)) for n in names], float)
    total = counts.sum(axis=1, keepdims=True)
    shares = (counts + 0.5) / (total + 0.5 * FEATURES)
    prior = (total[:, 0] + 1) / (total.sum() + len(names))
    return DomainModel(names, np.log(shares).T.copy(), prior)


def _rates(shares: np.ndarray, history: list[tuple[np.ndarray, float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Replay the projected steps: the current rates and the look-ahead point of the next gradient."""
    rate = ahead = np.ones(len(shares))
    for gradient, momentum, least in history:
        new = np.maximum(least, ahead - shares @ gradient)
        ahead, rate = new + momentum * (new - rate), new
    return rate, ahead


def _matrix(column: pa.Array, domains: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, domains)


def _totals(members: DataFrame, domains: int, history) -> np.ndarray:
    """Expected tokens per domain at the look-ahead rates, and at the rates themselves."""
    def add(batches):
        total = np.zeros(2 * domains)
        for batch in batches:
            shares, tokens = _matrix(batch["shares"], domains), np.asarray(batch["n_tokens"], float)
            rate, ahead = _rates(shares, history)
            total += np.concatenate([(ahead * tokens) @ shares, (rate * tokens) @ shares])
        yield pa.RecordBatch.from_pydict({"k": pa.array(range(2 * domains), pa.int32()), "v": pa.array(total)})

    sums = members.select("n_tokens", "shares").mapInArrow(add, "k int, v double").groupBy("k").agg(F.sum("v")).collect()
    found = dict(map(tuple, sums))
    return np.array([found.get(k, 0.0) for k in range(2 * domains)])


def _overlaps(members: DataFrame, domains: int) -> np.ndarray:
    """Tokens that each pair of domains has in common, by the product of their shares; rows sum to a domain's tokens."""
    def add(batches):
        total = np.zeros((domains, domains))
        for batch in batches:
            shares = _matrix(batch["shares"], domains)
            total += (shares.T * np.asarray(batch["n_tokens"], float)) @ shares
        yield pa.RecordBatch.from_pydict({"k": pa.array(range(domains**2), pa.int32()), "v": pa.array(total.ravel())})

    sums = members.select("n_tokens", "shares").mapInArrow(add, "k int, v double").groupBy("k").agg(F.sum("v")).collect()
    found = dict(map(tuple, sums))
    return np.array([found.get(k, 0.0) for k in range(domains**2)]).reshape(domains, domains)


def fit_rates(members: DataFrame, weights: np.ndarray, rounds: int = 60, tolerance: float = TOLERANCE):
    """Fit document rates so that each domain's expected tokens reach its target; returns the steps to replay.

    The targets keep ``weights``' proportions at a size at which every document has a rate of 1 or more. Only if
    a domain has no weight may rates fall below 1; its tokens then become as few as the others' targets allow.
    Targets out of reach, such as most tokens for a domain that occurs in mixed texts only, are an error.
    """
    domains, wanted = len(weights), weights > 0
    overlaps = _overlaps(members, domains)
    now = overlaps.sum(axis=1)
    if now.sum() <= 0:
        return []
    scale, least = np.linalg.pinv(overlaps, hermitian=True), float(wanted.all())
    size, lowest = (now[wanted] / weights[wanted]).max(), (scale @ weights).min()
    if least and lowest > 0:
        size = max(size, min(1 / lowest, 2 * size))
    for _ in range(6):
        target, history, pace, before = weights * size, [], 1.0, now
        for _ in range(rounds):
            totals = _totals(members, domains, history)
            ahead, reached = totals[:domains], totals[domains:]
            idle = np.abs(reached - before)[~wanted] <= tolerance / 10 * now.sum()
            if (np.abs(reached - target)[wanted] <= tolerance * target[wanted]).all() and idle.all() and (history or least):
                return history
            following = (1 + np.sqrt(1 + 4 * pace**2)) / 2
            history.append((scale @ (ahead - target), (pace - 1) / following, least))
            pace, before = following, reached
        size *= 2
    raise ValueError(f"no document rates reach the target shares {weights.round(6).tolist()}; the nearest tokens by domain "
                     f"are {reached.round().tolist()}")


def smoothed_weights(now: np.ndarray, smoothing: float = SMOOTHING) -> np.ndarray:
    """Domain shares raised to a power below 1: small domains gain, large ones keep their rank."""
    weights = np.maximum(now / max(now.sum(), 1e-9), 1e-6) ** smoothing
    return weights / weights.sum()


def _copies(rates: np.ndarray, draws) -> np.ndarray:
    """Rates rounded up or down by a random number from 0 to 1, so a rate of 1 or more gives a copy at least."""
    return np.floor(rates + np.asarray(draws)).astype(np.int32)


def _drawn(docs: DataFrame) -> DataFrame:
    """Texts with a fixed random number from 0 to 1, a hash of id and text."""
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return docs.withColumn("_draw", draw)


def find_members(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Stored table of ``doc_id``, ``draw``, ``n_tokens`` and ``shares``, the posterior of each domain."""
    def member(batches):
        release()
        for batch in batches:
            found = list(model.posteriors(batch["text"].to_pylist()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "draw": batch["_draw"], "n_tokens": pa.array([n for n, _ in found], pa.int64()),
                "shares": pa.array([s for _, s in found], pa.list_(pa.float64()))})

    rows = _drawn(docs.select(F.col("doc_id").cast("long"), "text"))
    return stage_table(rows.mapInArrow(member, "doc_id long, draw double, n_tokens long, shares array<double>"), "members")


def choose_weights(members: DataFrame, model: DomainModel, weights: dict[str, float] | None) -> np.ndarray:
    """Target shares in the model's order: as given, or the present shares smoothed."""
    if weights is None:
        return smoothed_weights(_totals(members, len(model.names), [])[:len(model.names)])
    given = np.array([weights.get(n, 0.0) for n in model.names], float)
    return given / given.sum() if given.any() else np.full(len(given), 1 / len(given))


def rate_documents(docs: DataFrame, label: str = "lang", weights: dict[str, float] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``shares`` (a map by domain), ``rate`` and ``copies``.

    ``weights`` maps domains to target shares of all tokens; a domain it lacks is kept as small as can be.
    Without it the present shares are smoothed. ``copies`` is the rate rounded up or down by a hash of id
    and text, so expectations hold and reruns agree. Null and empty texts have no tokens and the overall
    mix; repeated rows get the same result each, an empty table an empty one.
    """
    model = train_domains(docs, label)
    members = find_members(docs, model)
    history = fit_rates(members, choose_weights(members, model, weights))

    def rate(batches):
        for batch in batches:
            rates = _rates(_matrix(batch["shares"], len(model.names)), history)[0]
            yield pa.RecordBatch.from_pydict({
                **{c: batch[c] for c in ("doc_id", "n_tokens", "shares")}, "rate": pa.array(rates),
                "copies": pa.array(_copies(rates, batch["draw"]))})

    rated = members.mapInArrow(rate, "doc_id long, n_tokens long, shares array<double>, rate double, copies int")
    names = F.array(*map(F.lit, model.names))
    return rated.withColumn("shares", F.map_from_arrays(names, "shares"))


def mix_documents(docs: DataFrame, label: str = "lang", weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with every row repeated as often as its rate says; columns unchanged.

    No document is lost unless ``weights`` lacks its domain.
    """
    model = train_domains(docs, label)
    members = find_members(docs, model)
    history = fit_rates(members, choose_weights(members, model, weights))
    columns = docs.columns

    def repeat(batches):
        release()
        for batch in batches:
            shares = np.array([s for _, s in model.posteriors(batch["text"].to_pylist())]).reshape(-1, len(model.names))
            copies = _copies(_rates(shares, history)[0], batch["_draw"])
            yield batch.select(columns).take(pa.array(np.repeat(np.arange(batch.num_rows), copies)))

    return _drawn(docs).mapInArrow(repeat, docs.schema)


def mix_languages(spark: SparkSession, root: str) -> DataFrame:
    """Rates that bring the languages of all documents below ``root`` nearer to each other."""
    return rate_documents(spark.read.parquet(table_path(root, "documents")))
