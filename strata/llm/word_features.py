"""Sparse word features of texts, and the labelled sample that text classifiers learn from."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1 << 18
_EDGES = b" \t\n\r\x0b\x0c.,;:!?\"'()[]{}<>*#%&$-_/|"


class WordFeatures:
    """Which words a text holds, as sorted distinct feature numbers below ``DIMENSIONS``.

    A word counts as itself, by its first four letters, which words of a family share, and by the
    signs at its end.  Up to ``max_words`` words are remembered, in two
    halves: when the newer is full the older is dropped, and words still in use move over.
    """

    def __init__(self, max_words: int = 500_000):
        self._max_words = max_words
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def of(self, text: bytes | None) -> np.ndarray:
        words = set((text or b"").decode("utf-8", "ignore").lower().encode().split())
        if missing := words.difference(self._known):
            if len(self._known) + len(missing) > self._max_words // 2:
                self._older, self._known = self._known, {}
                missing = words
            self._known.update({w: self._older[w] for w in missing if w in self._older})
            for word in missing.difference(self._known):
                bare = word.strip(_EDGES)
                start = bare.decode("utf-8", "ignore")[:4].encode()
                end = word[len(word.rstrip(_EDGES)) :]
                self._known[word] = np.array([zlib.crc32(part) % DIMENSIONS for part in (bare, b"^" + start, b"$" + end)], np.int32).tobytes()
        return np.unique(np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.int32))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, drawn by a hash of doc_id, with the columns of
    ``labels``.  The sample is small enough to be sent to every task, so no text is shuffled."""
    chosen = labels.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(rows)
    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")


def weighted_sums(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Sum of the weights (one row, or a column per class) of each text's features."""
    ends = np.cumsum([len(r) for r in rows])
    sums = np.concatenate([np.zeros((1, *weights.shape[1:])), np.cumsum(weights[np.concatenate(rows)], axis=0, dtype=np.float64)])
    return sums[ends] - sums[ends - [len(r) for r in rows]]
