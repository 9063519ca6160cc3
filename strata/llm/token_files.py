"""Compressed token-id files.

A file table holds segments of whole documents in ascending order of doc_id.  A segment's ids are cut
into blocks, each coded on its own from a fresh state and with its own checksum, so that a damaged
block is noticed and spoils no other.  The coder mixes three predictions of the next id: the id that
lately followed the two ids before it, the one that lately followed the id before it, and how common
each id is in the segment.  The share of each adapts to how often it was right, and the mixture drives
a range coder.  A block's ids are dealt to streams of neighbouring ids, which are coded side by side,
one id of every stream at a time, and learn from each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tokens import END_ID, tokenizer, vocabulary_path
from strata.session import scratch_path
from strata.sources.tables import load

BLOCK_IDS = 1 << 21
STREAM_IDS = 512
# Ids after which a segment is closed; a longer document makes a longer segment.
SEGMENT_IDS = 2_000_000
_PAIRS = 1 << 18  # contexts of two ids that a block remembers
_SHARE, _TOTAL = 12, 16  # bits of the shares and of the ids' frequencies
_ALL = _SHARE + _TOTAL
_U = np.uint64


class _Mixer:
    """Predictions of the next id of every stream and their shares; encoder and decoder keep equal copies.

    Ids are numbered from 1 by their place among the segment's; 0 stands for none.
    """

    def __init__(self, streams: int, kinds: int):
        # For each context the id that is expected, and in the lowest 3 bits how far it has proven right.
        self.expected = np.zeros(_PAIRS + kinds + 1, np.int32)
        self.share = np.tile(np.array([400, 1800, 2600, 3200, 3400, 3600, 3700, 3800]), 2)  # by order and proof
        self.last, self.before = np.zeros(streams, np.int64), np.zeros(streams, np.int64)
        self.at = np.zeros((2, streams), np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids that orders 2 and 1 expect, the share of order 2, and that of both."""
        np.add(self.last * 25173, self.before * 40503, out=self.at[0])
        self.at[0] >>= 4
        self.at[0] &= _PAIRS - 1
        np.add(self.last, _PAIRS, out=self.at[1])
        found = self.expected.take(self.at)
        self.proof, self.guess = found & 7, found >> 3
        self.proof[1] += 8
        two, one = self.share.take(self.proof)
        one *= (1 << _SHARE) - two
        one >>= _SHARE
        one *= self.guess[0] != self.guess[1]
        one += two
        return self.guess, two, one

    def learn(self, ids: np.ndarray) -> None:
        ids = ids.astype(np.int32)
        right, proof = self.guess == ids, self.proof
        wrong, hits = np.bincount((proof + (right << np.int32(4))).ravel(), minlength=32).reshape(2, 16)
        seen = wrong + hits
        self.share += ((hits << _SHARE) // np.maximum(seen, 1) - self.share) * np.minimum(seen, 64) >> 8
        np.clip(self.share, 16, (1 << _SHARE) - 16, out=self.share)
        # A miss costs an id some of its proof; without any it is replaced.
        proof[1] -= 8
        kept = (proof > 0) | right
        proof += right
        proof += right
        proof -= 1
        np.clip(proof, 0, 7, out=proof)
        proof |= np.where(kept, self.guess, ids) << 3
        self.expected[self.at] = proof
        self.before, self.last = self.last, ids.astype(np.int64)


class _Frequencies:
    """How common each id of a segment is, in whole parts of 2^16 with at least one for each that occurs."""

    def __init__(self, kinds: np.ndarray, parts: np.ndarray):
        self.kinds, self.parts = kinds, parts
        self.starts = np.concatenate([[0], np.cumsum(parts)[:-1]]).astype(np.int64)
        self.of_slot = np.repeat(np.arange(len(kinds)), parts)

    @classmethod
    def count(cls, ids: np.ndarray) -> _Frequencies:
        kinds, counts = np.unique(ids, return_counts=True)
        if len(kinds) > 1 << _TOTAL:
            raise ValueError("a segment can hold at most 65,536 different ids")
        spare = (1 << _TOTAL) - len(kinds)
        parts = 1 + (counts * (spare / counts.sum())).astype(np.int64)
        parts[counts.argmax()] += (1 << _TOTAL) - parts.sum()
        return cls(kinds.astype(np.int64), parts)


def _shape(total: int) -> tuple[int, int]:
    """Steps and streams of a block; the last streams are filled up with ids that are not read."""
    streams = -(-total // STREAM_IDS)
    return -(-total // streams), streams


def _encode(ids: np.ndarray, common: _Frequencies) -> bytes:
    steps, streams = _shape(len(ids))
    number = np.zeros(int(common.kinds[-1]) + 1, np.int64)
    number[common.kinds] = np.arange(1, len(common.kinds) + 1)
    table = np.ones(steps * streams, np.int64)
    table[: len(ids)] = number.take(ids)
    table = np.ascontiguousarray(table.reshape(streams, steps).T)
    # Where each id's part of the mixture starts, and its width, in parts of 2^_ALL.
    starts, widths = np.empty_like(table), np.empty_like(table)
    mixer = _Mixer(streams, len(common.kinds))
    for now, start, width in zip(table, starts, widths, strict=True):
        guess, two, both = mixer.predict()
        rest = (1 << _SHARE) - both
        two, both = two << _TOTAL, both << _TOTAL
        np.multiply(common.parts.take(now - 1), rest, out=width)
        np.multiply(common.starts.take(now - 1), rest, out=start)
        start += both
        by_two, by_one = guess == now.astype(np.int32)
        by_one &= both > two
        np.copyto(start, two, where=by_one)
        np.copyto(width, both - two, where=by_one)
        np.copyto(start, 0, where=by_two)
        np.copyto(width, two, where=by_two)
        mixer.learn(now)
    # The last id is coded first, so that the decoder meets the first one first.
    state = np.full(streams, 1 << 31, _U)
    words, moved = np.empty(table.shape, "<u4"), np.empty(table.shape, bool)
    for step in range(steps - 1, -1, -1):
        width = widths[step].view(_U)
        words[step] = state
        np.greater_equal(state, width << _U(63 - _ALL), out=moved[step])
        np.right_shift(state, _U(32), out=state, where=moved[step])
        whole = state // width
        state += whole * (_U(1 << _ALL) - width)
        state += starts[step].view(_U)
    return state.astype("<u8").tobytes() + words[moved].tobytes()


def _decode(coded: bytes, total: int, common: _Frequencies) -> np.ndarray:
    steps, streams = _shape(total)
    coded = coded.ljust(8 * streams, b"\0")
    state, words, at = np.frombuffer(coded, "<i8", streams).copy(), np.frombuffer(coded, "<u4", offset=8 * streams), 0
    table, mixer = np.empty((steps, streams), np.int64), _Mixer(streams, len(common.kinds))
    for now in table:
        guess, two, both = mixer.predict()
        rest = (1 << _SHARE) - both
        two, both = two << _TOTAL, both << _TOTAL
        slot = state & (1 << _ALL) - 1
        kind = common.of_slot.take(((slot - both) / rest).astype(np.int64), mode="clip")
        width, start = common.parts.take(kind) * rest, common.starts.take(kind) * rest
        start += both
        np.add(kind, 1, out=now)
        by_one, by_two = slot < both, slot < two
        for chosen, first, wide, ids in ((by_one, two, both - two, guess[1]), (by_two, 0, two, guess[0])):
            np.copyto(start, first, where=chosen)
            np.copyto(width, wide, where=chosen)
            np.copyto(now, ids, where=chosen)
        state >>= _ALL
        state *= width
        slot -= start
        state += slot
        # A damaged block may ask for more words than there are; its checksum tells.
        more = np.flatnonzero(state < 1 << 31)[: len(words) - at]
        state[more] = state[more] << 32 | words[at : at + len(more)]
        at += len(more)
        mixer.learn(now)
    return common.kinds.take(table.T.ravel()[:total] - 1, mode="clip").astype("<u4")


def encode_blocks(ids: np.ndarray, common: _Frequencies) -> list[bytes]:
    """Code ``ids`` in blocks of BLOCK_IDS."""
    return [_encode(ids[i : i + BLOCK_IDS], common) for i in range(0, len(ids), BLOCK_IDS)]


def decode_blocks(blocks: list[bytes], total: int, common: _Frequencies) -> np.ndarray:
    """The ``total`` ids of coded blocks."""
    return np.concatenate([_decode(block, min(BLOCK_IDS, total - i * BLOCK_IDS), common) for i, block in enumerate(blocks)])


SEGMENTS = pa.schema(
    [
        ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("kinds", pa.binary()), ("parts", pa.binary()),
        ("blocks", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64())),
    ]
)
SEGMENTS_DDL = "part int, start long, doc_ids array<long>, lengths array<long>, kinds binary, parts binary, blocks array<binary>, checksums array<long>"


def _checksums(ids: np.ndarray) -> list[int]:
    return [zlib.crc32(ids[i : i + BLOCK_IDS].tobytes()) for i in range(0, len(ids), BLOCK_IDS)]


def _segment(part: int, start: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    common = _Frequencies.count(ids)
    row = (part, start, doc_ids, [len(t) // 4 for t in texts], common.kinds.astype("<u4").tobytes(), common.parts.astype("<u4").tobytes(), encode_blocks(ids, common), _checksums(ids))
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SEGMENTS, strict=True)], schema=SEGMENTS)


def write_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Write the ids of ``docs`` (doc_id, text), each document ended by END_ID, to a new file table.
    Null texts count as empty; null ids come first, and rows with equal ids are documents of their own."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, part = tokenizer(vocabulary), np.array([END_ID], "<u4").tobytes(), TaskContext.get().partitionId()
        doc_ids, texts, size, start = [], [], 0, 0
        for doc_id, ids in encoder.encode_rows(batches):
            doc_ids.append(doc_id)
            texts.append(ids + end)
            size += len(ids) // 4 + 1
            if size >= SEGMENT_IDS:
                yield _segment(part, start, doc_ids, texts)
                doc_ids, texts, size, start = [], [], 0, start + size
        if texts:
            yield _segment(part, start, doc_ids, texts)

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, SEGMENTS_DDL).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            lengths = np.array(row["lengths"])
            common = _Frequencies(*(np.frombuffer(row[c], "<u4").astype(np.int64) for c in ("kinds", "parts")))
            ids = decode_blocks(row["blocks"], int(lengths.sum()), common)
            if (damaged := [k for k, (a, b) in enumerate(zip(_checksums(ids), row["checksums"], strict=True)) if a != b]):
                raise ValueError(f"damaged blocks {damaged[:5]} in the segment at {row['start']} of part {row['part']}")
            raw, ends = ids.tobytes(), np.cumsum(lengths)
            starts = ends - lengths
            for k in range(0, len(lengths), 1000):
                held = [raw[4 * a : 4 * b] for a, b in zip(starts[k : k + 1000].tolist(), ends[k : k + 1000].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(held), pa.int32()), pa.array(row["doc_ids"][k : k + 1000], pa.int64()), pa.array(row["start"] + starts[k : k + 1000]), pa.array(held, pa.binary())],
                    ["part", "doc_id", "start", "ids"],
                )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file table: doc_id, start (ids of all documents before it) and ids (little-endian
    unsigned 32-bit).  A block that fails its checksum raises an error that names it."""
    files = spark.read.schema(SEGMENTS_DDL).parquet(path)
    # One number per part that was written, whatever the number of documents.
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    totals, before = sorted(files.select("part", size.alias("n")).groupBy("part").agg(F.sum("n")).collect()), []
    for part, n in totals:
        before.append((part, before[-1][2] if before else 0, n + (before[-1][2] if before else 0)))
    offsets = spark.createDataFrame(before, "part int, before long, after long").drop("after")
    return files.mapInArrow(_read, "part int, doc_id long, start long, ids binary").join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's ids, read back from a new file table."""
    path = scratch_path(spark, "token-files")
    write_files(load(spark, folder, "documents"), path, vocabulary_path())
    return read_files(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
