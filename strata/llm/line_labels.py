"""Marks each line of a text as content or boilerplate, and keeps texts that are mostly content.

A linear-chain conditional random field reads the form of a line (signs, capitals, repetition, length), not
its words, and how labels follow each other.  It learns from documents labelled as good or poor; the most
likely labels of all lines together are found by Viterbi decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.word_features import labelled_sample
from strata.sources.tables import load

# Most labelled documents that the labeller learns from.
SAMPLE = 8_000
# Least share of a text's word characters in content lines for the text to stay.
LEAST_CONTENT = 0.5
# Lines learned from together; longer documents are learned in pieces of this length.
PIECE = 50

_is_one_of = lambda signs: np.isin(np.arange(256), np.frombuffer(signs, np.uint8))
_SPACE, _SYMBOL = _is_one_of(b" \t\n\r\x0b\x0c"), _is_one_of(b"#*$%&|<>")
_CAPITAL, _DIGIT = _is_one_of(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _is_one_of(b"0123456789")
_MARK, _OTHER = _is_one_of(b".,;:?!"), _is_one_of(b"!@=~^_{}[]()/\\+\"'`-")
_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_CLASSES = np.stack([_SYMBOL, _CAPITAL, _DIGIT, _MARK, _OTHER])
FEATURES = 2 * (len(_CLASSES) + 3) + 4


class Lines(NamedTuple):
    """Measures of one text; the arrays have an entry for each line that holds a word."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    numbers: np.ndarray
    chars: np.ndarray
    features: np.ndarray


def _in_repeated_windows(words: list[bytes], size: int = 3) -> np.ndarray:
    """Which words lie in a run of ``size`` words that occurs twice or more."""
    repeated, known = np.zeros(len(words), bool), {}
    if len(words) < size:
        return repeated
    ids = np.array([known.setdefault(w, len(known)) for w in words])
    windows = ids
    for k in range(1, size):
        windows, count = np.unique(windows[: len(windows) - (k > 0)] * len(known) + ids[k:], return_inverse=True, return_counts=True)[1:]
    often = count[windows] > 1
    for k in range(size):
        repeated[k : k + len(often)] |= often
    return repeated


def measure(text: bytes | None) -> Lines:
    """Measures of a whole UTF-8 text; null counts as empty.  White space is space and tab to carriage return."""
    text = text or b""
    words = text.split()
    if not words:
        return Lines(0, 0, 0, 0, 0, np.zeros(0, int), np.zeros(0, int), np.zeros((0, FEATURES), np.float32))
    raw = np.frombuffer(text, np.uint8)
    line_of = np.cumsum(raw == 10) - (raw == 10)
    filled = ~_SPACE[raw]
    starts = filled & np.append(True, ~filled[:-1])
    word_lines = line_of[starts]
    count = int(line_of[-1]) + 1
    total = lambda flags: np.bincount(line_of[flags], minlength=count)
    per_line = np.bincount(word_lines, minlength=count)
    numbers = np.flatnonzero(per_line)

    lines, seen, again = text.split(b"\n"), set(), []
    for k in numbers.tolist():
        again.append(lines[k] in seen)
        seen.add(lines[k])
    repeated = _in_repeated_windows(words)

    chars, n = total(filled & _CHARACTER[raw])[numbers], per_line[numbers]
    classes = [total(c[raw])[numbers] for c in _CLASSES]
    last = np.array([lines[k].rstrip()[-1:] in (b".", b"?", b"!", b":", b"\"") for k in numbers.tolist()])
    alone = _SYMBOL[raw] & starts & np.append(~filled[1:], True)
    per_word = [np.bincount(word_lines[repeated], minlength=count), total(alone)]
    shares = np.stack([*(c / chars for c in classes), *(c[numbers] / n for c in per_word), again], axis=1)
    form = np.stack([np.log1p(n) / 5, chars / n / 10, last, np.ones(len(n))], axis=1)
    features = np.hstack([shares, np.sqrt(shares), np.minimum(form, 3)]).astype(np.float32)
    return Lines(len(words), int(chars.sum()), int(classes[0].sum()), sum(again), int(repeated.sum()), numbers, chars, features)


class Labeller(NamedTuple):
    """Weights of the features for boilerplate, and of each label (0 content, 1 boilerplate) following another."""

    weights: np.ndarray
    links: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a text's lines, as booleans that mark boilerplate; content wins ties."""
        (cc, cb), (bc, bb) = self.links.tolist()
        content = boilerplate = 0.0
        origins = []
        for k, pull in enumerate((features @ self.weights).tolist()):
            if k:
                from_content = (content + cc >= boilerplate + bc, content + cb >= boilerplate + bb)
                content, boilerplate = max(content + cc, boilerplate + bc), max(content + cb, boilerplate + bb)
                origins.append(from_content)
            boilerplate += pull
        label = boilerplate > content
        labels = [label] if len(features) else []
        for from_content in reversed(origins):
            label = not from_content[label]
            labels.append(label)
        return np.array(labels[::-1], bool)


def slopes(model: Labeller, x: np.ndarray, labels: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the negative log-likelihood of ``labels`` (texts, lines), summed over texts.

    ``x`` has the features of each line; ``there`` tells lines from the padding after a text's end.
    """
    steps = x.shape[1]
    pull = np.stack([np.zeros(x.shape[:2]), np.where(there, x @ model.weights, 0)], axis=2)
    forward, backward = np.zeros_like(pull), np.zeros_like(pull)
    join = lambda before, after: np.logaddexp(before[..., 0, :] + after[..., 0, :], before[..., 1, :] + after[..., 1, :])
    forward[:, 0] = pull[:, 0]
    for t in range(1, steps):
        moved = join(forward[:, t - 1, :, None] + model.links, np.zeros((2, 1))) + pull[:, t]
        forward[:, t] = np.where(there[:, t, None], moved, forward[:, t - 1])
    for t in range(steps - 2, -1, -1):
        moved = join(((pull + backward)[:, t + 1, :, None] + model.links.T), np.zeros((2, 1)))
        backward[:, t] = np.where(there[:, t + 1, None], moved, 0)
    total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None]
    boilerplate = np.exp(forward[..., 1] + backward[..., 1] - total)
    on_weights = np.einsum("dt,dtk->k", np.where(there, boilerplate - labels, 0), x)
    pairs = np.exp(forward[:, :-1, :, None] + model.links + (pull + backward)[:, 1:, None, :] - total[..., None, None])
    one_hot = np.stack([1 - labels, labels], axis=2)
    observed = one_hot[:, :-1, :, None] * one_hot[:, 1:, None, :]
    return on_weights, ((pairs - observed) * there[:, 1:, None, None]).sum(axis=(0, 1))


def _fit(texts: list[np.ndarray], labels: list[np.ndarray], linked: bool, epochs: int = 12, rate: float = 0.3, batch: int = 128) -> Labeller:
    pieces = [(x[k : k + PIECE], y[k : k + PIECE]) for x, y in zip(texts, labels, strict=True) for k in range(0, len(x), PIECE)]
    pieces.sort(key=lambda p: len(p[0]))
    model, squares, draw = Labeller(np.zeros(FEATURES), np.zeros((2, 2))), [1e-8, 1e-8], np.random.default_rng(0)
    for _ in range(epochs):
        for start in draw.permutation(range(0, len(pieces), batch)):
            chosen = pieces[start : start + batch]
            x, y = np.zeros((len(chosen), len(chosen[-1][0]), FEATURES)), np.zeros((len(chosen), len(chosen[-1][0])))
            there = np.zeros(y.shape, bool)
            for k, (features, marks) in enumerate(chosen):
                x[k, : len(marks)], y[k, : len(marks)], there[k, : len(marks)] = features, marks, True
            for k, (part, slope) in enumerate(zip(model, slopes(model, x, y, there), strict=True)):
                slope = slope / len(chosen) + 1e-3 * part
                squares[k] = squares[k] + slope**2
                if k == 0 or linked:
                    part -= rate * slope / np.sqrt(squares[k])
    return model


def train(texts: list[np.ndarray], poor: list[bool]) -> Labeller:
    """A labeller from the line features of good and poor texts.

    Poor texts hold good lines too.  A first model that ignores neighbours tells them apart: lines that look
    poor more often than lines do on the whole.  The chain is learned from its labels; all lines of good
    texts are content.  Without poor or without good texts
    there is nothing to tell apart, and all lines count as content.
    """
    if all(poor) or not any(poor):
        return Labeller(np.append(np.zeros(FEATURES - 1), -1.0), np.zeros((2, 2)))
    first = _fit(texts, [np.full(len(x), p) for x, p in zip(texts, poor, strict=True)], linked=False)
    share = sum(len(x) for x, p in zip(texts, poor, strict=True) if p) / max(1, sum(map(len, texts)))
    usual = np.log(max(share, 1e-9) / max(1 - share, 1e-9))
    return _fit(texts, [p & (x @ first.weights > usual) for x, p in zip(texts, poor, strict=True)], linked=True)


def train_on(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> Labeller:
    """A labeller from at most ``sample`` documents of ``labelled`` (doc_id, poor); null labels don't count."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = pa.array([measure(t).features.tobytes() for t in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["poor"], held], ["doc_id", "poor", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, poor = [], []
        for batch in batches:
            texts += [np.frombuffer(f, np.float32).reshape(-1, FEATURES) for f in batch["features"].to_pylist()]
            poor += batch["poor"].to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([part.ravel().tolist()]) for part in train(texts, poor)], ["weights", "links"])

    examples = labelled_sample(docs, labelled.select("doc_id", "poor").where("poor IS NOT NULL"), sample)
    examples = examples.mapInArrow(features, "doc_id long, poor boolean, features binary").repartition(1).sortWithinPartitions("doc_id")
    rows = examples.mapInArrow(learn, "weights array<double>, links array<double>").collect()
    return Labeller(np.array(rows[0]["weights"]), np.array(rows[0]["links"]).reshape(2, 2)) if rows else train([], [])


def label_lines(docs: DataFrame, model: Labeller) -> DataFrame:
    """Measures and line labels of every document of ``docs`` (doc_id, text); other columns are ignored.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (words in runs of three that
    occur twice or more), boilerplate_lines (their numbers from 0) and content_share (of the word characters;
    null without words).  Null texts are empty, null and repeated ids stay, an empty table gives no rows.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                found = measure(text)
                marked = model.decode(found.features)
                share = 1 - found.chars[marked].sum() / found.word_chars if found.word_chars else None
                rows.append((*found[:5], found.numbers[marked].tolist(), share))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 5, pa.list_(pa.int32()), pa.float64()])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *Lines._fields[:5], "boilerplate_lines", "content_share"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in Lines._fields[:5]) + ", boilerplate_lines array<int>, content_share double"
    return source.mapInArrow(label, schema)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which ``documents`` stay: not short, not repetitive, and at least half of them content lines."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    model = train_on(docs, load(spark, folder, "labels").select("doc_id", (F.col("quality") == 0).alias("poor")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~F.col("base_failed") & (F.col("content_share") >= LEAST_CONTENT)
    lines = label_lines(docs, model).withColumn("base_failed", failed).withColumn("kept", F.coalesce(kept, F.lit(False)))
    return lines.select("doc_id", *Lines._fields[:5], "base_failed", "kept", "content_share", "boilerplate_lines")
