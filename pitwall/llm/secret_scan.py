"""Secrets in texts: known formats by pattern, and random strings by two character models.

Both models are first-order Markov chains over the characters of a token, one fitted on random strings and one on
ordinary identifiers. The log-likelihood ratio of a long token says which of them it looks like. Everything runs in built-in
Spark expressions; only the table of the ratios of character pairs, whose size is fixed, passes through the driver.
"""

from __future__ import annotations

from collections import defaultdict
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.tables import table_path

# Known formats: pattern, the group whose length counts, and the least length. Matches that are too short are dropped.
FORMATS = {
    "assign": (r"""(?i)(?=[apst])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
LONG = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16}"
TOKEN = r"[A-Za-z0-9+/_=-]{16,1024}"  # longer tokens are judged piece by piece
ORDINARY = r"[A-Za-z0-9+/_=-]{4,1024}"
SAMPLE_DOCS = 5_000  # documents whose tokens the query's models are fitted on, about
LEAST_RATIO = 12.0  # log-likelihood ratio from which a token is a secret: one token in 100,000 or so is expected to be

FIRST, LAST = ord("*"), ord("z")  # "*" stands for the start of a token
STATES = LAST - FIRST + 1
_SPANS = "array<struct<start: int, end: int>>"


def _spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Places of the pattern's matches whose ``group`` has at least ``least`` characters, in code points."""
    matches, sized = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
    found = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), sized.alias("sized"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        here = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(x["sized"]) >= least, F.concat(state["spans"], here))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    empty = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(found, empty, step, lambda state: state["spans"])).otherwise(none)


def _codes(token: Column) -> Column:
    return F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST)


def labelled_tokens(docs: DataFrame) -> DataFrame:
    """Labelled samples from texts: ``token`` and ``secret``, true inside a known format, false elsewhere."""
    text = F.coalesce("text", F.lit(""))

    def known(pattern: str, group: int, least: int) -> Column:
        return F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda token: F.length(token) >= least)

    secrets = F.concat(*[known(*rule) for rule in FORMATS.values()])
    rest = text
    for pattern, _, _ in FORMATS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    ordinary = F.regexp_extract_all(rest, F.lit(ORDINARY), F.lit(0))

    def labelled(tokens: Column, secret: bool) -> Column:
        return F.transform(tokens, lambda token: F.struct(token.alias("token"), F.lit(secret).alias("secret")))

    return docs.select(F.inline(F.concat(labelled(secrets, True), labelled(ordinary, False))))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, random strings over identifiers, from labelled tokens.

    ``samples`` holds ``token`` and ``secret``. Pairs are counted on Spark; each chain is smoothed by one count a
    pair, so without samples it takes all characters for equally likely. Characters outside the tokens' alphabet are ignored.
    """
    codes = F.filter(_codes(F.concat(F.lit("*"), "token")), lambda c: c.between(0, STATES - 1))
    steps = samples.where("token is not null and secret is not null").select("secret", codes.alias("codes")).select(
        "secret", F.explode(F.zip_with(F.slice("codes", 1, F.size("codes") - 1), F.slice("codes", 2, F.size("codes")),
                                       lambda a, b: a * STATES + b)).alias("pair"))
    counts = {(r["secret"], r["pair"]): r["n"] for r in steps.groupBy("secret", "pair").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = defaultdict(int)
    for (secret, pair), n in counts.items():
        totals[secret, pair // STATES] += n

    def chance(secret: bool, pair: int) -> float:
        return (counts.get((secret, pair), 0) + 1) / (totals[secret, pair // STATES] + STATES)

    return [log(chance(True, pair) / chance(False, pair)) for pair in range(STATES * STATES)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a token: above 0 it looks random, below 0 like an identifier."""
    table = F.from_json(F.lit("[" + ",".join(f"{r:.6f}" for r in ratios) + "]"), "array<double>")

    def step(state: Column, code: Column) -> Column:
        return F.struct(code.alias("before"), (state["sum"] + F.get(table, state["before"] * STATES + code)).alias("sum"))

    start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("sum"))
    return F.aggregate(_codes(token), start, step, lambda state: state["sum"])


def scan_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Secrets in each text: ``doc_id``, ``base`` and ``added``, arrays of (``start``, ``rank``, ``kind``, ``end``).

    ``base`` holds the known formats, ``added`` the long tokens that look random and touch none of those. Places are
    code points, the end exclusive, in order of start and kind. A null text counts as empty. Rows that repeat an id, or
    have none, are scanned one by one; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [*FORMATS, RANDOM]

    def named(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kinds.index(kind)).alias("rank"),
                                                     F.lit(kind).alias("kind"), s["end"].alias("end")))

    known = F.array_sort(F.concat(*[named(_spans(text, *rule), kind) for kind, rule in FORMATS.items()]))
    tokens = F.when(text.rlike(LONG), _spans(text, TOKEN, 0, 0)).otherwise(F.array().cast(_SPANS))
    rows = docs.select("doc_id", text.alias("text"), known.alias("base"), tokens.alias("tokens"))

    def looks_random(span: Column) -> Column:
        apart = ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return apart & (randomness(F.substring(F.col("text"), span["start"] + 1, span["end"] - span["start"]), ratios) >= LEAST_RATIO)

    return rows.select("doc_id", "base", named(F.filter("tokens", looks_random), RANDOM).alias("added"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all documents below ``root``: counts per known format, their spans' hash, and all spans as text.

    The models are fitted on the tokens of about :data:`SAMPLE_DOCS` documents.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(docs.count(), 1))) < SAMPLE_DOCS)
    found = scan_secrets(docs, train_ratios(labelled_tokens(sample)))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, FORMATS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
