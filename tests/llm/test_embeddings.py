"""Vector links and groups against comparing all pairs in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from storelens.llm.embeddings import Quantised, near_cells, near_vectors


@pytest.mark.parametrize("tile_rows", [7, 1024])
def test_links_equal_those_of_all_pairs(spark, tile_rows):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    rows = [(k, (centres[k % 6] + rng.normal(size=16) * 0.25).tolist(), k % 2) for k in range(90)]
    rows += [(100 + k, rows[0][1], 0) for k in range(5)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0] * 3]
    rows += [(200 + k, v, 0) for k, v in enumerate(odd)] + [(300, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table, 0.93, tile_rows).collect()}
    used = [r for r in rows if r[0] < 200]
    x = np.array([r[1] for r in used])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label, ids = np.array([r[2] for r in used]), np.array([r[0] for r in used])
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    own = ids.copy()
    for _ in ids:
        own = np.where(near, own, 10**9).min(axis=1)
    assert near.sum() > 2 * len(ids)
    expected = {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), own, strict=True)}
    assert got == expected | {r[0]: (0, r[0]) for r in rows if r[0] >= 200}
    assert near_vectors(table.limit(0)).count() == 0


def test_pairs_at_the_threshold():
    angle = np.arccos(0.93) + np.array([-1e-6, 1e-6])
    a, b = Quantised(np.array([[1.0, 0.0]])), Quantised(np.stack([np.cos(angle), np.sin(angle)], axis=1))
    assert near_cells(a, b, 0.93).tolist() == [[True, False]]
