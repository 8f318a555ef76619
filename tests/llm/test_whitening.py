"""Whitened vectors against a dense eigendecomposition of all rows at once."""

from __future__ import annotations

import numpy as np
import pytest

from storelens.llm.whitening import leading_components, whiten


@pytest.mark.parametrize("size", [1, 2, 3, 40])
@pytest.mark.parametrize("spread", ["random", "equal", "clusters", "falling", "low rank"])
def test_components_solve_the_matrix(size, spread):
    rng = np.random.default_rng(size)
    turn, _ = np.linalg.qr(rng.normal(size=(size, size)))
    at = np.arange(size)
    values = {
        "random": rng.uniform(size=size), "equal": np.ones(size), "clusters": 1.0 + at % 3,
        "falling": 10.0**-at, "low rank": (at < 2) * 1.0,
    }[spread] * 1e6
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix, 16)
    assert len(found) == min(16, (values > size * 2e-16 * values.max()).sum())
    assert np.allclose(found, np.sort(values)[::-1][: len(found)], rtol=0, atol=1e-14 * size * values.max())
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * size * values.max()
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_equals_dense_computation(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(200, 6)) * [3, 2, 1, 0.5, 0.3, 0.2]) @ rng.normal(size=(6, 6))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(500 + k, vectors[0].tolist()) for k in range(50)] + [(None, vectors[1].tolist())]
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("-inf")] * 6]
    table = spark.createDataFrame([(*r, 1) for r in rows + [(900 + k, v) for k, v in enumerate(odd)]], "vec_id long, embedding array<double>, component int")
    got = whiten(table.repartition(4), 4).toPandas()
    assert len(got) == len(rows) * 4

    every = np.floor(np.array([r[1] for r in rows]) * 64).astype(np.int64) + 1_000_000
    x = np.unique(every, axis=0)
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((x - 1_000_000).T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    assert set(got["n"]) == {n}
    assert got["identity_error"].max() < 1e-9
    for (vec_id, _), own in zip(rows, every, strict=True):
        mine = got[got["vec_id"].isna() if vec_id is None else got["vec_id"] == vec_id].sort_values("component")
        assert mine["component"].tolist() == [1, 2, 3, 4]
        assert {int(d) for d in mine["deviation"]} == {sum(int(d) ** 2 for d in own * n - sums)}
        assert np.allclose(np.abs(mine["whitened"]), np.abs((own - sums / n) @ directions / np.sqrt(values)), atol=1e-8)
    total = np.cov((x - 1_000_000).T, bias=True).trace()
    assert np.allclose(got.groupby("component")["explained"].first(), values / total)


def test_too_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    assert {r.component for r in whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()} == {1}
