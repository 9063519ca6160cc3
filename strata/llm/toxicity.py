"""Toxicity scores from confirmed toxic examples and unlabelled text.

Unlabelled text holds toxic documents too.  The classifier minimises a risk that subtracts their
share, known as the class prior, and never lets the corrected part fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import drop_rows, free_name, number_rows
from strata.llm.word_features import DIMENSIONS, WordFeatures, labelled_sample, weighted_sums
from strata.sources.tables import load

# Most labelled documents that the classifier learns from.
SAMPLE = 16_000
# Least distance, in log odds, of a text without telling words from the limit of one half.
MARGIN = 0.1


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _telling(rows: list[np.ndarray], toxic: np.ndarray, examples: int = 4, times: float = 5) -> np.ndarray:
    """Which features are in several toxic texts, two at least, and much more common there than in all texts."""
    examples = max(2, min(examples, len(toxic) // 4))
    count = lambda chosen: np.bincount(np.concatenate([rows[i] for i in chosen]), minlength=DIMENSIONS)
    inside, overall = count(toxic), count(range(len(rows))) + 1
    return (inside >= examples) & (inside / len(toxic) >= min(times, 0.5 * len(rows) / len(toxic)) * overall / len(rows))


def train(rows: list[np.ndarray], toxic: np.ndarray, epochs: int = 10, rate: float = 0.1, batch: int = 256) -> np.ndarray:
    """Feature weights, and last the bias, from texts of which those numbered in ``toxic`` are toxic and
    the others are treated as unlabelled.  Without toxic examples every score is near zero."""
    weights = np.zeros(DIMENSIONS + 1)
    weights[-1] = -10
    if not len(toxic):
        return weights
    prior, draw = len(toxic) / len(rows), np.random.default_rng(0)
    telling = _telling(rows, toxic)
    rows = [np.append(r[telling[r]], DIMENSIONS) for r in rows]
    weights[-1], squares = 0, np.full(DIMENSIONS + 1, 1e-8)
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for start in range(0, len(order), batch):
            unlabelled = [rows[i] for i in order[start : start + batch]]
            positive = [rows[i] for i in draw.choice(toxic, max(8, batch // 4))]
            zu, zp = weighted_sums(unlabelled, weights), weighted_sums(positive, weights)
            negative_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
            slope_p, slope_u = -prior * _sigmoid(-zp) / len(zp), np.zeros(len(zu))
            if negative_risk > 0:
                slope_p = slope_p - prior * _sigmoid(zp) / len(zp)
                slope_u = _sigmoid(zu) / len(zu)
            both = positive + unlabelled
            slope = np.bincount(np.concatenate(both), np.repeat(np.concatenate([slope_p, slope_u]), [len(r) for r in both]), DIMENSIONS + 1)
            squares += slope**2
            weights -= rate * slope / np.sqrt(squares)
    # Of all texts, the share given by the class prior scores above one half, but none of those that hold
    # no telling word: all of these score the same, by the bias alone.
    scores, plain = np.sort(weighted_sums(rows, weights))[::-1], weights[-1]
    limit = (scores[len(toxic) - 1] + scores[min(len(toxic), len(scores) - 1)]) / 2
    if limit < plain + MARGIN:
        above = scores[scores > plain + MARGIN]
        limit = plain + max(MARGIN, (above[-1] - plain) / 2 if len(above) else 1.0)
    weights[-1] -= limit
    return weights


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordFeatures()
    for batch in batches:
        held = pa.array([words.of(text).tobytes() for text in batch["text"].to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], held], ["doc_id", "toxic", "features"])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, toxic = [], []
    for batch in batches:
        toxic += [len(rows) + i for i, t in enumerate(batch["toxic"].to_pylist()) if t == 1]
        rows += [np.frombuffer(f, np.int32) for f in batch["features"].to_pylist()]
    yield pa.RecordBatch.from_arrays([pa.array([train(rows, np.array(toxic, int)).astype(np.float32).tobytes()], pa.binary())], ["weights"])


def train_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights learned from at most ``sample`` labelled documents; only toxic = 1 is used as a label.

    Without documents or labels nothing scores as toxic.
    """
    examples = labelled_sample(docs, labels.select("doc_id", F.col("toxic").cast("int")), sample).mapInArrow(_features, "doc_id long, toxic int, features binary")
    # One task reads the bounded sample, in an order that a rerun repeats.
    learned = examples.repartition(1).sortWithinPartitions("doc_id").mapInArrow(_train, "weights binary").first()
    return np.frombuffer(learned["weights"], np.float32) if learned else train([], np.zeros(0, int)).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` and a toxicity score from 0 to 1 of each text; null counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordFeatures()
        for batch in batches:
            if batch.num_rows:
                z = weighted_sums([np.append(words.of(t), DIMENSIONS) for t in batch["text"].to_pylist()], weights)
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(_sigmoid(z))], [*columns, "score"])

    source = docs.select(*columns, F.col("text").cast("string").cast("binary").alias("text"))
    return source.mapInArrow(scored, ", ".join(f"{c} {source.schema[c].dataType.simpleString()}" for c in columns) + ", score double")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the documents that may be learned from; a fifth, by a checksum of doc_id, is held out."""
    return load(spark, folder, "labels").where(~_held_out())


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs = load(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    scores = score(docs, train_on(docs, training_labels(spark, folder)), "doc_id")
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: ``docs`` without the rows whose text scores one half or more."""
    weights = train_on(load(spark, folder, "documents"), training_labels(spark, folder))
    row = free_name(docs, "row")
    numbered = number_rows(docs, row)
    return drop_rows(numbered, score(numbered, weights, row).where("score >= 0.5"), row)
