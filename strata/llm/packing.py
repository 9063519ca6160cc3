"""Packing documents into training sequences of fixed length with little padding.

Each task keeps a fixed number of open windows.  A piece goes to the window that it fills best; when
it fits in none, the fullest window is filled with the start of the piece and emitted.  At its end a
task merges its open windows into one, and those last windows are packed again, many tasks' at a time,
until one task is left.  No task ever holds more than the open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tokens import END_ID, tokenizer, vocabulary_path
from strata.session import scratch_path
from strata.sources.tables import load

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
        ("window", pa.int64()), ("offset", pa.int64()), ("filled", pa.int64()), ("open", pa.bool_()),
    ]
)
# Tasks whose last windows are packed together by one task.
FAN_IN = 1024

PIECES_DDL = "doc_id long, start long, length long, doc_tokens long, ids binary, window long, offset long, filled long, open boolean"


class Windows:
    """At most ``count`` open windows of ``size`` ids, filled best-fit.

    A piece is a tuple (doc_id, start, length, doc_tokens, ids).  Where the fullest window would be
    emitted with a gap of ``least`` ids or more, the piece is cut to fill it.
    """

    def __init__(self, size: int, count: int, least: int = 32):
        self.size, self.count, self.least = size, count, least
        self._open: list[tuple[int, list[tuple]]] = []  # ids held and pieces, for each window
        self._emitted = 0

    def place(self, piece: tuple) -> Iterator[tuple]:
        """Put a piece of at most ``size`` ids into a window; yields the pieces of emitted windows."""
        while True:
            fits = [i for i, (held, _) in enumerate(self._open) if held + piece[2] <= self.size]
            if fits:
                best = max(fits, key=self._held)
                break
            if len(self._open) < self.count:
                self._open.append((0, []))
                best = len(self._open) - 1
                break
            fullest = max(range(len(self._open)), key=self._held)
            gap = self.size - self._held(fullest)
            if gap >= self.least:
                doc_id, start, length, tokens, ids = piece
                self._add(fullest, (doc_id, start, gap, tokens, ids[: 4 * gap]))
                piece = (doc_id, start + gap, length - gap, tokens, ids[4 * gap :])
            yield from self._emit(fullest, False)
        self._add(best, piece)
        if self._held(best) == self.size:
            yield from self._emit(best, False)

    def close(self, last: bool) -> Iterator[tuple]:
        """Merge the open windows, the emptiest into the others, until one is left; it is emitted as
        still open unless it is the ``last`` of all."""
        while len(self._open) > 1:
            _, inside = self._open.pop(min(range(len(self._open)), key=self._held))
            self.count = len(self._open)
            for piece in inside:
                yield from self.place(piece)
        if self._open:
            yield from self._emit(0, not last)

    def _held(self, i: int) -> int:
        return self._open[i][0]

    def _add(self, i: int, piece: tuple) -> None:
        held, inside = self._open[i]
        self._open[i] = (held + piece[2], [*inside, piece])

    def _emit(self, i: int, still_open: bool) -> Iterator[tuple]:
        held, inside = self._open.pop(i)
        offset = 0
        for piece in inside:
            yield (*piece, self._emitted, offset, held, still_open)
            offset += piece[2]
        self._emitted += 1


def _batches(rows: Iterator[tuple], task: int) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a few MB; windows are numbered apart from those of other tasks."""

    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), PIECES, strict=True)]
        return pa.RecordBatch.from_arrays(columns, schema=PIECES)

    held, size = [], 0
    for row in rows:
        held.append((*row[:5], (task << 32) + row[5], *row[6:]))
        size += len(row[4])
        if size > 4_000_000:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _task() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def _pack_texts(path: str, size: int, count: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows, end = tokenizer(path), Windows(size, count), np.array([END_ID], "<u4").tobytes()

        def rows() -> Iterator[tuple]:
            for doc_id, ids in encoder.encode_rows(batches):
                ids += end
                tokens = len(ids) // 4
                for start in range(0, tokens, size):
                    piece = ids[4 * start : 4 * (start + size)]
                    yield from windows.place((doc_id, start, len(piece) // 4, tokens, piece))
            yield from windows.close(last=False)

        yield from _batches(rows(), _task())

    return pack


def _pack_windows(size: int, count: int, level: int, last: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size, count)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for piece in zip(*(batch[c].to_pylist() for c in PIECES.names[:5]), strict=True):
                    yield from windows.place(piece)
            yield from windows.close(last)

        yield from _batches(rows(), (level << 24) + _task())

    return pack


def pack_documents(docs: DataFrame, path: str, size: int = 2048, windows: int = 64) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text) in sequences of at most ``size`` ids.

    Returns one row per piece: doc_id, start and length in its document, doc_tokens, ids (little-endian
    unsigned 32-bit), sequence_id, and the gapless offset in its sequence, whose ``filled`` ids are
    followed by padding.  Null texts count as empty and give the end id alone; null and repeated ids
    are packed as documents of their own; no rows give no sequences.
    """
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    tasks, level, done = source.rdd.getNumPartitions(), 0, []
    packed = source.mapInArrow(_pack_texts(path, size, windows), PIECES_DDL)
    while True:
        table = scratch_path(spark, "packed")
        packed.write.parquet(table)
        written = spark.read.schema(PIECES_DDL).parquet(table)
        done.append(written.where(~F.col("open")))
        if level and tasks == 1:
            break
        level, tasks = level + 1, -(-tasks // FAN_IN)
        # Windows of neighbouring tasks meet, in an order that a rerun repeats.
        meet = F.floor(F.shiftright("window", 32).bitwiseAND((1 << 24) - 1) / FAN_IN).cast("int")
        left = written.where("open").withColumn("meet", meet)
        left = left.repartition(tasks, "meet").sortWithinPartitions("window", "offset")
        packed = left.drop("meet").mapInArrow(_pack_windows(size, windows, level, tasks == 1), PIECES_DDL)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "start", "length", "doc_tokens", "ids", F.col("window").alias("sequence_id"), "offset", "filled")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their place in the sequences and a checksum of their ids."""
    packed = pack_documents(load(spark, folder, "documents").select("doc_id", "text"), vocabulary_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "filled")


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the token sequences of ``docs``, one row per piece with its ids."""
    return pack_documents(docs, vocabulary_path())
