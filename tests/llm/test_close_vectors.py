"""Near-duplicate vectors against all pairs, on made-up vectors with odd rows and large groups of copies."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.llm import close_vectors
from riskloom.llm.nearest import cosine

ROWS = "vec_id long, embedding array<float>, ball string, home string"


def all_pairs(ids, m):
    n = len(ids)
    linked = np.array([cosine(np.repeat(m[i:i + 1], n, axis=0), m) >= 0.95 for i in range(n)])
    np.fill_diagonal(linked, False)
    root = np.array(ids)
    while True:
        low = np.minimum(root, np.where(linked, root[None, :], root.max()).min(axis=1))
        if (low == root).all():
            return {i: (int(k), int(r)) for i, k, r in zip(ids, linked.sum(axis=1), root)}
        root = low


def made_up(rng, n, d):
    """Unrelated vectors, pairs from just linked to equal, a loose and a tight group, copies and a chain."""
    base = rng.normal(size=(n, d))
    noise = lambda rows, share: rows + rng.normal(size=rows.shape) * share
    chain = np.cumsum(np.vstack([rng.normal(size=(1, d)) * 4, rng.normal(size=(30, d))]), axis=0)
    return np.vstack([base, noise(base[:150], 0.2), noise(base[150:200], 0.05), noise(np.repeat(base[:1], 300, axis=0), 0.25),
                      noise(np.repeat(base[1:2], 400, axis=0), 0.05), np.repeat(base[2:3], 100, axis=0), 3 * base[3:6], chain]).astype(np.float32)


@pytest.mark.parametrize("in_cell, together, residents", [(256, 1024, 2048), (8, 50, 16)])
def test_links_equal_all_pairs(spark, monkeypatch, in_cell, together, residents):
    for name, value in {"IN_CELL": in_cell, "TOGETHER": together, "RESIDENTS": residents, "VISITORS": residents}.items():
        monkeypatch.setattr(close_vectors, name, value)
    rng = np.random.default_rng(1)
    m = made_up(rng, 800, 24)
    ids = rng.permutation(len(m)).tolist()
    want = all_pairs(ids, m.astype(np.float64))
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [1.0, None] * 12), (9004, []), (9005, [1.0]), (9006, [2.0]), (None, [1.0] * 24)]
    rows = [(i, v.tolist(), "x", "y") for i, v in zip(ids, m)] + [(*r, "x", "y") for r in odd]
    got = close_vectors.near_duplicate_vectors(spark.createDataFrame(rows, ROWS).repartition(3)).collect()
    assert len(got) == len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    found = {r.vec_id: (r.n_links, r.component_id) for r in got}
    assert [found[i] for i, _ in odd] == [(0, 9000), (0, 9001), (0, 9002), (0, 9003), (0, 9004), (1, 9005), (1, 9005), (0, None)]
    assert all(found[i][0] <= want[i][0] for i in ids)  # no link that is none
    assert sum(found[i][0] for i in ids) >= 0.99 * sum(n for n, _ in want.values())
    assert np.mean([found[i] == want[i] for i in ids]) > 0.95


def test_no_vectors_and_repeated_ones(spark):
    assert close_vectors.near_duplicate_vectors(spark.createDataFrame([], ROWS)).count() == 0
    twice = spark.createDataFrame([(5, [1.0, 2.0], "", "")] * 2 + [(7, [2.0, 4.0], "", "")], ROWS)
    assert sorted(tuple(r) for r in close_vectors.near_duplicate_vectors(twice).collect()) == [(5, 2, 5, True)] * 2 + [(7, 2, 5, False)]
