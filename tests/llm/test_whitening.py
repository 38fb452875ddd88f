"""Whitened embeddings against a dense eigensolver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from idsift.llm.whitening import DistinctVectors, fit_whitening, on_grid, whiten

SCHEMA = "vec_id long, v array<double>, whitened string, `a.b` int"


def fitted(rows):
    placed = rows.withColumn("x", on_grid(F.col("v"))).where("x is not null")
    return placed, fit_whitening(DistinctVectors.of(placed))


def test_directions_match_a_dense_eigensolver(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((300, 24)) * np.linspace(1.3, 1, 24)
    rows = [(i, v.tolist(), "w", 1) for i, v in enumerate(np.vstack([vectors, vectors[:1].repeat(90, axis=0)]))]
    odd = [None, [1.0, None], [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [-0.0] * 24]
    rows += [(None if i else 1000, v, None, None) for i, v in enumerate(odd)]
    placed, fit = fitted(spark.createDataFrame(rows, SCHEMA).repartition(4))
    x = np.floor(256 * np.vstack([vectors, [[1.0, 2.0] + [0.0] * 22, [0.0] * 24]])).astype(np.int64)
    mean = x.mean(axis=0)
    variances, directions = np.linalg.eigh((x - mean).T @ (x - mean) / len(x))
    assert fit.count == len(x) and (fit.sums == x.sum(axis=0)).all()
    assert fit.variances == pytest.approx(variances[:-5:-1], rel=1e-12)
    assert fit.total_variance == pytest.approx(variances.sum(), rel=1e-12)
    assert np.abs(fit.directions.T @ directions[:, :-5:-1]) == pytest.approx(np.eye(4), abs=1e-9)
    assert fit.identity_error < 1e-9
    got = whiten(placed, fit).collect()
    assert len(got) == 392
    for row in got:
        own = np.zeros(24, np.int64)
        own[: len(row.x)] = row.x
        assert row.deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(own, fit.sums))
        assert row.whitened == pytest.approx((own - mean) @ fit.directions / np.sqrt(fit.variances))


@pytest.mark.parametrize("vectors, directions", [
    ([], None), ([[]], None), ([[1.0, 2.0]] * 3, None), ([[0.0, 1.0], [0.0, 2.0]], 1),
    ([[float(i % 3), float(i)] + [1.0] * 38 for i in range(30)], 2)])
def test_only_directions_with_variance_are_kept(spark, vectors, directions):
    _, fit = fitted(spark.createDataFrame([(i, v, None, None) for i, v in enumerate(vectors)], SCHEMA))
    assert fit is None if directions is None else len(fit.variances) == directions
