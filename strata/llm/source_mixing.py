"""Mixing documents so that the corpus meets target shares of tokens per domain.

A classifier learned from a labelled table gives each document a probability for every domain.
Documents then get rates, the expected number of times that each is used, such that the expected
tokens of every domain meet the target.  The rates solve a least-squares problem by projected
gradient steps; a step sums a few numbers over all documents and moves every rate by its document's
probabilities, so the driver only ever holds one number per domain and step.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import free_name, number_rows
from strata.llm.word_features import DIMENSIONS, WordFeatures, labelled_sample, weighted_sums
from strata.session import scratch_path
from strata.sources.tables import load

# Most labelled documents that the classifier learns from.
SAMPLE = 16_000
TARGETS = {"good": 0.9, "poor": 0.1}


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _posteriors(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    # Long texts hold more features; their sum is scaled so that they aren't more certain for that.
    scale = np.sqrt([[max(1, len(r))] for r in rows])
    return _softmax(weighted_sums(rows, weights[:-1]) / scale + weights[-1])


def train(rows: list[np.ndarray], domains: np.ndarray, count: int, epochs: int = 8, rate: float = 0.2, batch: int = 256) -> np.ndarray:
    """Softmax regression: weights per feature and domain, and last the biases.  Without examples
    every domain is as likely."""
    weights, squares = np.zeros((DIMENSIONS + 1, count)), np.full((DIMENSIONS + 1, count), 1e-8)
    draw = np.random.default_rng(0)
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            held = [rows[i] for i in chosen]
            lengths = np.array([len(r) for r in held])
            miss = (_posteriors(held, weights) - np.eye(count)[domains[chosen]]) / len(held)
            features, at = np.unique(np.concatenate(held), return_inverse=True)
            spread = np.repeat(miss / np.sqrt(np.maximum(1, lengths))[:, None], lengths, axis=0)
            slope = np.stack([np.bincount(at, spread[:, k], len(features)) for k in range(count)], axis=1)
            features, slope = np.append(features, DIMENSIONS), np.vstack([slope, miss.sum(axis=0)])
            squares[features] += slope**2
            weights[features] -= rate * slope / np.sqrt(squares[features])
    return weights


def train_on(docs: DataFrame, labelled: DataFrame, domains: list[str], sample: int = SAMPLE) -> np.ndarray:
    """Classifier weights from at most ``sample`` rows of ``labelled`` (doc_id, domain).

    Without any, every domain is as likely for every document.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordFeatures()
        for batch in batches:
            held = pa.array([words.of(text).tobytes() for text in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["domain"], held], ["doc_id", "domain", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, names = [], []
        for batch in batches:
            rows += [np.frombuffer(f, np.int32) for f in batch["features"].to_pylist()]
            names += [domains.index(d) for d in batch["domain"].to_pylist()]
        weights = train(rows, np.array(names, int), len(domains))
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary())], ["weights"])

    examples = labelled_sample(docs, labelled.select("doc_id", "domain").where(F.col("domain").isin(domains)), sample)
    examples = examples.mapInArrow(features, "doc_id long, domain string, features binary")
    learned = examples.repartition(1).sortWithinPartitions("doc_id").mapInArrow(learn, "weights binary").first()
    return np.frombuffer(learned["weights"], np.float32).reshape(-1, len(domains)) if learned else np.zeros((DIMENSIONS + 1, len(domains)), np.float32)


def domain_posteriors(docs: DataFrame, row: str, weights: np.ndarray) -> DataFrame:
    """``row``, doc_id, n_tokens (words) and a probability per domain for each document."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordFeatures()
        for batch in batches:
            if batch.num_rows:
                texts = batch["text"].to_pylist()
                found = _posteriors([words.of(t) for t in texts], weights)
                counts = pa.array([len((t or b"").split()) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], counts, pa.array(found.tolist(), pa.list_(pa.float64()))], ["row", "doc_id", "n_tokens", "posteriors"])

    source = docs.select(F.col(row).alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return source.mapInArrow(judge, "row long, doc_id long, n_tokens long, posteriors array<double>")


def _report(totals: np.ndarray, shares: np.ndarray) -> None:
    logging.getLogger(__name__).warning("Domains have shares %s of the tokens instead of %s", (totals / max(totals.sum(), 1e-300)).round(6).tolist(), shares.round(6).tolist())


def _repeat_rates(judged: DataFrame, shares: np.ndarray, supply: np.ndarray, steps: int, tolerance: float, growth: float = 10.0) -> Column:
    """Rates of at least one that meet ``shares`` with the mildest repeats (least squares), whatever the total.

    A rate is one plus the document's probabilities times one number per domain, where that is positive.
    Newton steps find the numbers; for two domains the first step is exact.  The corpus gets at most
    ``growth`` times the tokens at which no domain would have to lose any.
    """
    count = len(shares)
    p = [F.col("posteriors")[k] for k in range(count)]
    lean = lambda pull: sum((p[k] * float(pull[k]) for k in range(count)), F.lit(0.0))
    # The pull is at right angles to the shares, which leaves the total open.
    free = np.linalg.svd(shares[None])[2][1:].T
    missing = free.T @ supply / max(supply.sum(), 1.0)
    at, best, kept, totals, met = -missing, np.inf, np.zeros(count - 1), supply, False
    for _ in range(steps):
        pull = free @ at
        found = judged.where(lean(pull) > 0).agg(*[F.sum(F.col("n_tokens") * p[i] * p[j]) for i in range(count) for j in range(count)]).first()
        overlap = np.array([v or 0.0 for v in found]).reshape(count, count) / max(supply.sum(), 1.0)
        bend = free.T @ overlap @ free
        cost = at @ missing + at @ bend @ at / 2
        if cost > best + 1e-12:
            at = (at + kept) / 2
            continue
        best, kept, totals = cost, at, supply + overlap @ pull * supply.sum()
        met = np.abs(missing + bend @ at).sum() <= tolerance
        if met or not bend.any():
            break
        at = -np.linalg.pinv(bend) @ missing
    most = growth * max(s / t for s, t in zip(supply, shares, strict=True) if t > 0)
    if totals.sum() > most:
        part = (most - supply.sum()) / (totals.sum() - supply.sum())
        kept, totals, met = kept * part, supply + (totals - supply) * part, False
    if not met:
        _report(totals, shares)
    return F.greatest(F.lit(1.0), lean(free @ kept) + 1.0)


def fit_rates(judged: DataFrame, targets: list[float], least: float = 0.0, steps: int = 30, tolerance: float = 1e-6) -> Column:
    """The rate of each document of ``judged`` (n_tokens, posteriors) as a column of it.

    The corpus gets the fewest tokens in all at which no domain has to lose any; with rates of at least
    one it gets more, as each repeated document adds to every domain.  Shares that are missed are logged.  Residuals are
    weighted by the inverse of the domains' overlap, which makes steps of length one converge at once
    unless rates meet the bound ``least``.
    """
    count = len(targets)
    p = [F.col("posteriors")[k] for k in range(count)]
    overlap = judged.agg(*[F.sum(F.col("n_tokens") * p[i] * p[j]) for i in range(count) for j in range(count)]).first()
    overlap = np.array([v or 0.0 for v in overlap]).reshape(count, count)
    supply, shares = overlap.sum(axis=1), np.array(targets) / sum(targets)
    if least >= 1:
        return _repeat_rates(judged, shares, supply, steps, tolerance)
    wanted = shares * max(s / t for s, t in zip(supply, shares, strict=True) if t > 0)
    inverse = np.linalg.pinv(overlap)
    rate, totals = F.lit(1.0), supply
    for _ in range(steps):
        if np.abs(totals - wanted).sum() <= tolerance * wanted.sum():
            break
        step = inverse @ (totals - wanted)
        rate = F.greatest(F.lit(float(least)), rate - sum((p[k] * float(step[k]) for k in range(count)), F.lit(0.0)))
        totals = np.array([v or 0.0 for v in judged.agg(*[F.sum(F.col("n_tokens") * p[k] * rate) for k in range(count)]).first()])
    else:
        _report(totals, shares)
    return rate


def mix(docs: DataFrame, row: str, labelled: DataFrame, texts: DataFrame, targets: dict[str, float], least: float = 0.0) -> DataFrame:
    """How often to use each row of ``docs`` (doc_id, text, and unique numbers in ``row``).

    ``labelled`` (doc_id, domain) names domains of documents in ``texts``; ``targets`` are shares of the
    tokens.  Returns ``row``, doc_id, n_tokens, posteriors in the order of ``targets``, rate, and copies:
    the rate rounded up or down by a hash of the row, so that expected totals hold.  Null texts have
    no tokens and count as any other document.
    """
    weights = train_on(texts, labelled, list(targets))
    path = scratch_path(docs.sparkSession, "domain-posteriors")
    domain_posteriors(docs, row, weights).write.parquet(path)
    judged = docs.sparkSession.read.parquet(path)
    judged = judged.withColumn("rate", fit_rates(judged, list(targets.values()), least))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "row"), 11) / F.lit(float(1 << 53))
    copies = F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")
    return judged.withColumn("copies", copies).withColumnRenamed("row", row)


def quality_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled documents as domains ``good`` and ``poor``."""
    return load(spark, folder, "labels").select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that nine tenths of the tokens are of good quality."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return mix(number_rows(docs, "row"), "row", quality_domains(spark, folder), docs, TARGETS).drop("row")


def mix_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: ``docs`` with documents repeated to meet the targets; each is used at least once."""
    row = free_name(docs, "row")
    numbered = number_rows(docs, row)
    copies = mix(numbered, row, quality_domains(spark, folder), load(spark, folder, "documents"), TARGETS, least=1.0)
    more, copy = free_name(docs, "copies"), free_name(docs, "copy")
    extra = copies.where("copies > 1").select(row, F.col("copies").alias(more))
    repeated = numbered.join(extra, row, "left").withColumn(copy, F.explode(F.sequence(F.lit(1), F.coalesce(F.col(more), F.lit(1)).cast("int"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
