"""Near-duplicate documents: texts whose sets of word shingles overlap by a given share.

Each set is summarised by registers that hold the leading-zero count and a few mantissa bits of a
minimum hash.  Documents that agree on all registers of a band share a bucket.  In every bucket the
pairs with its first document are estimated from the registers, corrected for registers that agree
by accident, and the promising ones are confirmed on the full sets.  What a bucket still holds of
different components is then compared in full, in blocks, so that no link between different texts
depends on which document came first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.rows import drop_rows, free_name, number_rows
from strata.session import scratch_path
from strata.sources.tables import load

# 42 bands of 6 registers: a pair at similarity 0.8 shares no bucket with a chance of 3 in a million.
BANDS, PER_BAND = 42, 6
REGISTERS = BANDS * PER_BAND
MANTISSA_BITS = 10
# Most shingles that one task compares at a time.
BLOCK = 2_000_000

_draw = np.random.default_rng(20240101)
_FACTORS = (_draw.integers(0, 2**31, (REGISTERS, 1), np.uint32) * 2 + 1).astype(np.uint32)
_MASKS = _draw.integers(0, 2**32, (REGISTERS, 1), np.uint32)


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, letters A-Z in lower case; a shorter text
    is one run, and one without words has none."""
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    words = min(words, len(hashed))
    runs = np.zeros(len(hashed) - words + 1, np.uint64)
    for i in range(words):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashed[i : i + len(runs)]
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    runs = np.sort(runs ^ (runs >> np.uint64(32)))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def registers(hashes: np.ndarray) -> np.ndarray:
    """The set's registers: leading zeros of each minimum hash, then the bits after its first one."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 256):
        np.minimum(least, ((short[None, i : i + 256] ^ _MASKS) * _FACTORS).min(axis=1), out=least)
    wide = least.astype(np.uint64) | np.uint64(1)
    zeros = 32 - np.frexp(wide.astype(np.float64))[1].astype(np.uint64)
    mantissa = ((wide << (zeros + np.uint64(1))) & np.uint64(2**32 - 1)) >> np.uint64(32 - MANTISSA_BITS)
    return ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)


def estimated_similarity(equal: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets of sizes ``n`` and ``m`` from the share of equal registers, less
    those that are equal by accident because mantissas are short."""
    accident = 0.72 / 2**MANTISSA_BITS * n * m / (n + m) ** 2
    return (equal - accident) / (1 - accident)


def _summaries(words: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch, rows = whole.slice(i, 500), []
                for text in batch["text"].to_pylist():
                    hashes = shingles(text, words)
                    held = registers(hashes).tobytes()
                    bands = [xxhash.xxh3_64_intdigest(held[b : b + 2 * PER_BAND], b) - 2**63 for b in range(0, len(held), 2 * PER_BAND)]
                    rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), held, bands if len(hashes) else []))
                n, digests, held, bands = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], batch["doc_id"], pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(held, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["row", "doc_id", "n_shingles", "set_digest", "registers", "bands"],
                )

    return summarise


def _sets(words: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                yield pa.RecordBatch.from_arrays([batch["row"], pa.array([shingles(t, words).tobytes() for t in batch["text"].to_pylist()], pa.binary())], ["row", "hashes"])

    return build


def _promising(percent: int):
    # Five standard deviations below the wanted similarity.
    share = percent / 100
    least = share - 5 * (share * (1 - share) / REGISTERS) ** 0.5

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("a_registers", "b_registers"))
                n, m = (batch[c].to_numpy().astype(float) for c in ("a_size", "b_size"))
                near = estimated_similarity((left == right).mean(axis=1), n, m) >= least
                yield batch.filter(pa.array(near)).select(["a", "b"])

    return keep


def _confirmed(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for left, right in zip(batch["a_hashes"].to_pylist(), batch["b_hashes"].to_pylist(), strict=True):
                total = (len(left) + len(right)) // 8
                both = np.sort(np.frombuffer(left + right, np.uint64), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                near.append(100 * shared >= percent * (total - shared))
            yield batch.filter(pa.array(near, pa.bool_())).select(["a", "b"])

    return keep


def links_between(rows: np.ndarray, components: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join different components among a block of documents, enough to connect all that
    are linked.  Sizes of intersections come from an index from shingle to documents."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(code, kind="stable")]
    ends = np.cumsum(np.bincount(code))
    starts, first = np.concatenate([[0], ends[:-1]]), np.concatenate([[0], np.cumsum(sizes)])
    component = np.unique(components, return_inverse=True)[1]
    home = np.bincount(component).argmax()
    found = []
    for i in np.flatnonzero(component != home):
        mine = code[first[i] : first[i + 1]]
        counts = ends[mine] - starts[mine]
        at = np.repeat(starts[mine] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        shared = np.bincount(holders[at], minlength=len(sets))
        for j in np.flatnonzero((100 * shared >= percent * (sizes[i] + sizes - shared)) & (component != component[i])):
            if component[j] != component[i]:
                found.append((int(rows[i]), int(rows[j])))
                component[component == component[j]] = component[i]
    return found


def _compare_block(percent: int):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(h, np.uint64) for h in block["hashes"]]
        found = links_between(block["row"].to_numpy(), block["component"].to_numpy(), sets, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _pair_with(pairs: DataFrame, facts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add facts of both rows of each pair, as ``a_<name>`` and ``b_<name>``."""
    for side in "ab":
        pairs = pairs.join(facts.select(F.col("row").alias(side), *[F.col(c).alias(f"{side}_{n}") for c, n in columns.items()]), side)
    return pairs


def group_near_duplicates(docs: DataFrame, row: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text, and unique numbers in ``row``) by linked texts.

    Texts are linked when their shingle sets share at least ``percent`` in 100 of their union.
    Returns ``row``, doc_id, n_shingles, component_id (the smallest doc_id reachable over links, null
    ids last) and kept, true for that document's row; of rows with equal ids the first stays.  Texts
    that are null or have no words are linked with nothing.
    """
    source = docs.select(F.col(row).alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    facts = _written(source.mapInArrow(_summaries(words), "row long, doc_id long, n_shingles long, set_digest binary, registers binary, bands array<long>"), "summaries")

    # Copies with equal sets are represented by one row.
    copies = _written(facts.where("n_shingles > 0").groupBy("set_digest").agg(F.min("row").alias("leader")), "copies")
    leaders = facts.join(copies.select(F.col("leader").alias("row")), "row", "left_semi")
    in_bands = leaders.select("row", "n_shingles", F.explode("bands").alias("band"))
    buckets = in_bands.groupBy("band").agg(
        F.count(F.lit(1)).alias("members"), F.min("row").alias("first"), F.struct(F.bit_xor(F.xxhash64("row")).alias("x"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("y")).alias("who")
    ).where("members > 1")
    members = _written(in_bands.join(buckets, "band"), "bucket-members")

    pairs = members.where("row <> first").select(F.col("row").alias("a"), F.col("first").alias("b")).distinct()
    near = _pair_with(pairs, facts, {"registers": "registers", "n_shingles": "size"}).mapInArrow(_promising(percent), "a long, b long")
    sets = _written(source.join(members.select("row").distinct(), "row", "left_semi").select("row", "text").mapInArrow(_sets(words), "row long, hashes binary"), "shingle-sets")
    links = _written(_pair_with(near, sets, {"hashes": "hashes"}).mapInArrow(_confirmed(percent), "a long, b long"), "confirmed")
    parts = connected_components(links)

    # Buckets that still hold different components: compare the members outside the largest one, the
    # strays, with all.  In a bucket of two that has been done, and buckets with the same members need
    # it once.  Members of the largest component are copied once for each block of strays, usually once.
    placed = members.where("members > 2").join(parts.withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    held = placed.groupBy("band", "members", "who", "component").agg(F.sum("n_shingles").alias("size"))
    mixed = held.groupBy("band", "members", "who").agg(F.count(F.lit(1)).alias("parts"), F.sum("size").alias("weight"), F.max(F.struct("size", "component")).alias("home")).where("parts > 1")
    mixed = mixed.groupBy("members", "who").agg(F.min(F.struct("band", "weight", "home")).alias("b")).select("b.band", "b.weight", F.col("b.home.size").alias("size"), F.col("b.home.component").alias("home"))
    blocks_of = lambda weight: F.ceil(weight / BLOCK).cast("int")
    open_buckets = mixed.select("band", "home", blocks_of(F.col("weight") - F.col("size")).alias("strays"), blocks_of(F.col("size")).alias("rest"))
    at_home, drawn = F.col("component") == F.col("home"), F.xxhash64("row")
    mine = F.when(at_home, F.col("strays") + F.pmod(drawn, F.col("rest"))).otherwise(F.pmod(drawn, F.col("strays"))).cast("int")
    last = F.when(at_home, F.col("strays")).otherwise(F.col("strays") + F.col("rest")) - 1
    blocks = placed.select("band", "row", "component").join(open_buckets, "band").withColumn("mine", mine)
    blocks = blocks.select("band", "row", "component", "mine", F.explode(F.sequence(F.lit(0), last)).alias("other")).where("mine <> other")
    blocks = blocks.select("band", "row", "component", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
    more = blocks.join(sets, "row").groupBy("band", "i", "j").applyInPandas(_compare_block(percent), "a long, b long")
    known = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
    parts = connected_components(known.unionByName(more))

    grouped = facts.select("row", "doc_id", "n_shingles", "set_digest").join(copies, "set_digest", "left").drop("set_digest")
    grouped = grouped.withColumn("leader", F.when(F.col("n_shingles") > 0, F.col("leader")).otherwise(F.col("row")))
    grouped = _written(grouped.join(parts.withColumnRenamed("node", "leader"), "leader", "left").withColumn("component", F.coalesce("component", "leader")).drop("leader"), "grouped")
    heads = grouped.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("head"))
    return grouped.join(heads, "component").select(
        F.col("row").alias(row), "doc_id", "n_shingles", F.col("head.doc_id").alias("component_id"), (F.col("row") == F.col("head.row")).alias("kept")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share four fifths of their word pairs."""
    docs = number_rows(load(spark, folder, "documents").select("doc_id", "text"), "row")
    return group_near_duplicates(docs, "row", words=2).drop("row")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: ``docs`` with one document of each group of near-duplicate texts."""
    row = free_name(docs, "row")
    numbered = number_rows(docs, row)
    return drop_rows(numbered, group_near_duplicates(numbered, row).where(~F.col("kept")), row)
