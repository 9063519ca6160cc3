import math
import os

import numpy as np
import pytest

from strata.llm.whitening import fixed_point, spectral_components, whiten, whitened_embeddings
from tests.conftest import data_root


def _matrix(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize(
    "values",
    [np.arange(1.0, 65), 10.0 ** -np.arange(12), [5.0, 5, 5, 2, 2, 1], [3.0, 0, 0, 0], [7.0], [4.0] * 5, [0.0] * 3, [1, 1 + 1e-9, 1 + 2e-9, 50]],
)
def test_components_solve_the_eigenproblem(values):
    a = _matrix(np.array(values, float))
    a = (a + a.T) / 2
    found, axes = spectral_components(a)
    scale = max(np.abs(values))
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-13 * scale
    assert np.abs(axes.T @ axes - np.eye(len(a))).max() < 1e-13 and np.abs(a @ axes - axes * found).max() <= 1e-13 * scale


def _expected(rows):
    """(n, deviations, covariance, centred vectors) of plain lists, computed with whole numbers and numpy."""
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in r] for r in rows])
    n, total = len(x), x.sum(axis=0)
    deviation = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, total)) for row in x]
    centred = x - total / n
    return n, deviation, centred.T @ centred / n, centred


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whitened_embeddings(spark, name):
    folder = os.path.join(data_root(), name)
    kept = {}
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding):
            kept[r.vec_id] = r.embedding
    n, deviation, covariance, centred = _expected(kept.values())
    deviation, centred = dict(zip(kept, deviation)), dict(zip(kept, centred))
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    rows = whitened_embeddings(spark, folder).collect()
    assert len(rows) == 32 * len(kept) and {(r.vec_id, r.component) for r in rows} == {(i, k) for i in kept for k in range(1, 33)}
    for r in rows:
        k = r.component - 1
        assert (r.n, r.deviation) == (n, deviation[r.vec_id]) and r.identity_error < 1e-9
        assert abs(abs(r.whitened) - abs(centred[r.vec_id] @ axes[:, k]) / math.sqrt(values[k])) < 1e-6
        assert abs(r.explained - values[k] / np.trace(covariance)) < 1e-9


def test_odd_vectors(spark):
    rows = [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [2.5, 3.0]), (4, None), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [1.0, float("inf")]), (8, []), (9, [1.0])]
    table = spark.createDataFrame(rows, "id long, embedding array<double>").select("id", fixed_point("embedding").alias("vector"))
    found = sorted(whiten(table, "id").collect(), key=str)
    assert [(r.id, r.component, r.n) for r in found] == [(1, 1, 3), (1, 1, 3), (1, 2, 3), (1, 2, 3), (None, 1, 3), (None, 2, 3)]
    # All vectors lie on one line: one component holds all variance, the other none.
    assert all((r.whitened is None) == (r.component == 2) for r in found) and abs(found[0].explained - 1) < 1e-12
    assert whiten(table.where("false"), "id").count() == 0
    equal = whiten(table.where("id = 1"), "id").collect()
    assert len(equal) == 4 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in equal)
