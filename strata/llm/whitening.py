"""Whitening of embedding vectors: decorrelated components of variance one.

The covariance is summed over all vectors in Spark; only its square matrix, whose size depends on the
vectors' length alone, reaches the driver.  There a spectral divide and conquer finds the components: the
polar factor of the shifted matrix tells the eigenvalues above the shift from those below, which splits
the space in two parts that are treated alike.  Vectors are whole numbers (fixed point), so sums are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import load

# Fixed-point form of embedding entries: floor(64 * entry) + 1000000.
SCALE, OFFSET = 64, 1_000_000


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix by QR-based dynamically weighted Halley steps."""
    size = len(a)
    x, low = a / np.linalg.norm(a), 1e-16
    while abs(1 - low) > 1e-15:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        alpha = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, np.eye(size)]))[0]
        x = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (alpha + beta * low**2) / (1 + gamma * low**2))
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift, or None if no shift parts them."""
    size, middle = len(a), np.trace(a) / len(a)
    width = np.linalg.norm(a - middle * np.eye(size))
    draw = np.random.default_rng(0)
    # The median balances the parts; the mean always lies inside the spectrum.  An eigenvalue that a
    # shift happens to hit blurs the projector, and the next shift is tried.
    for shift in [np.median(np.diag(a)), middle, *(middle + width / size * draw.uniform(-0.5, 0.5, 20))]:
        moved = a - shift * np.eye(size)
        if not moved.any():
            continue
        projector = (polar_factor(moved) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-12 * size:
            basis = np.linalg.qr(projector @ draw.standard_normal((size, above)))[0]
            basis = np.linalg.qr(projector @ basis, mode="complete")[0]
            return basis[:, :above], basis[:, above:]
    return None


def spectral_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    noise, values, vectors = len(a) * np.finfo(float).eps * np.linalg.norm(a), [], []
    parts = [np.eye(len(a))]
    while parts:
        basis = parts.pop()
        block = basis.T @ a @ basis
        block = (block + block.T) / 2
        rest = np.linalg.norm(block - np.diag(np.diag(block)))
        split = None if len(block) == 1 or rest <= noise else _split(block)
        if split is None:
            values += np.diag(block).tolist()
            vectors += list(basis.T)
        else:
            parts += [basis @ part for part in split]
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.array(vectors)[order].T


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
    """The vectors of a batch as a matrix for each length, with their rows."""
    lengths = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = batch.filter(pa.array(lengths == length))
        yield int(length), rows["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length), rows


def _sums(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each length of vectors the sum of ``measure`` over blocks of them.

    Every task adds up its own blocks, and later tasks many of those sums, so the driver adds only a few.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        return ((length, measure(x)) for batch in batches for length, x, _ in _blocks(batch))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for length, kind, total in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield length, np.frombuffer(total, kind)

    def added(found: Iterator[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
        totals = defaultdict(int)
        for length, total in found:
            totals[length] = totals[length] + total
        return totals

    def task(read):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [(k, t.dtype.str, t.tobytes()) for k, t in added(read(batches)).items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.string(), pa.binary()])], ["length", "kind", "total"])

        return run

    schema = "length int, kind string, total binary"
    sums = vectors.select("vector").mapInArrow(task(measured), schema).hint("rebalance").mapInArrow(task(parsed), schema)
    return added((r["length"], np.frombuffer(r["total"], r["kind"])) for r in sums.collect())


def fixed_point(column: str, scale: int = SCALE, offset: int = OFFSET) -> Column:
    """Vectors as whole numbers; null for a vector that is null or holds a null or non-finite entry."""
    entry = lambda c: c.cast("double")
    broken = F.exists(column, lambda c: c.isNull() | F.isnan(entry(c)) | (F.abs(entry(c)) == float("inf")))
    return F.when(~broken, F.transform(column, lambda c: F.floor(entry(c) * scale) + offset))


def whiten(vectors: DataFrame, key: str, components: int = 32) -> DataFrame:
    """Whitened components of ``vectors``: a whole number in ``key``, and ``vector``, an array of whole numbers.

    Returns for each row and component: ``key``, component (from 1, by falling variance), n (vectors),
    deviation (squared distance of n times the vector from the sum of all, exact), whitened, explained
    (share of all variance) and identity_error (how far the whitened covariance is from the identity).

    Null and empty vectors are dropped, and so are those of another length than most.  Repeated rows count
    as often as they occur and null keys stay.  A component without variance has whitened null; so have
    all if the vectors are equal.  An empty table gives an empty result.
    """
    vectors = vectors.select(F.col(key).cast("long").alias("key"), F.col("vector").cast("array<bigint>").alias("vector")).where(F.size("vector") > 0)
    found = _sums(vectors, lambda x: np.append(x.sum(axis=0), len(x)))
    schema = f"`{key}` long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not found:
        return vectors.sparkSession.createDataFrame([], schema)
    length, totals = max(found.items(), key=lambda item: (item[1][-1], item[0]))
    vectors, total, n = vectors.where(F.size("vector") == length), totals[:-1], int(totals[-1])
    # n times the difference from the mean is a whole number, so vectors are centred without rounding.
    centred = lambda x: (n * x - total) / n
    product = lambda x: (x.T @ x).ravel()

    covariance = _sums(vectors, lambda x: product(centred(x)))[length].reshape(length, length) / n
    variances, axes = spectral_components(covariance)
    variances, axes = variances[:components], axes[:, :components]
    varied = variances > length * np.finfo(float).eps * np.trace(covariance)
    axes = np.where(varied, axes / np.sqrt(np.where(varied, variances, 1)), np.nan)
    explained = variances / np.trace(covariance) if varied.any() else np.zeros(len(variances))
    width = int(varied.sum())
    whitened = _sums(vectors, lambda x: np.append(product(w := centred(x) @ axes[:, varied]), w.sum(axis=0)))[length] / n
    square, mean = whitened[: width**2].reshape(width, width), whitened[width**2 :]
    error = float(np.abs(square - np.outer(mean, mean) - np.eye(width)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x, rows in _blocks(batch):
                each = np.repeat(np.arange(len(x)), len(variances))
                deviation = ((n * x - total).astype(object) ** 2).sum(axis=1).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["key"].take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, len(variances) + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(each), n)),
                        pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)),
                        pa.array((centred(x) @ axes).ravel(), from_pandas=True),
                        pa.array(np.tile(explained, len(x))),
                        pa.array(np.full(len(each), error)),
                    ],
                    [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every usable vector of ``embeddings``."""
    vectors = load(spark, folder, "embeddings").select("vec_id", fixed_point("embedding").alias("vector"))
    return whiten(vectors, "vec_id").withColumn("deviation", F.col("deviation").cast("long"))
