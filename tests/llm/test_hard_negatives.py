"""Mined negatives against a plain search over all pairs, on made-up vectors."""

from __future__ import annotations

import math
import random

import pytest

from riskloom.llm import hard_negatives as mining

ROWS = "vec_id long, label int, embedding array<double>, score string, anchor_id string"


def plainly(rows, every):
    good = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    anchors = {}
    for i, label, v in good:
        if i % every == 0:
            anchors[i] = min(anchors.get(i, (label, v)), (label, v))
    for a, (label, q) in anchors.items():
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, other) for i, other, v in good if len(v) == len(q))
        for p, i, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            yield from ((a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits, 1))


@pytest.mark.parametrize("at_once", [16_384, 7])
def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(mining, "ANCHORS_IN_GROUP", 3)
    monkeypatch.setattr(mining, "TILE", 16)
    rnd = random.Random(1)
    near = [[rnd.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, i % 3, [x + rnd.gauss(0, 0.4) for x in near[i % 5]]) for i in range(400)]
    rows += [(1000 + i, i % 3, [0.5, 0.25, 0.0, 0.0, 1.0, 0.0]) for i in range(60)]  # ties
    rows += [rows[3], rows[40], (2000, None, near[0]), (2020, 1, None), (2040, 1, [float("nan")] * 6), (2060, 1, [1.0, None] * 3),
             (2080, 2, [0.0] * 6), (2100, 2, []), (2120, 1, [1.0, 2.0]), (2121, 1, [1.0, 1.0]), (2123, 0, [0.5, 1.0]), (None, 1, near[0]),
             (2140, 0, [3000.0] * 6), (2141, 0, [2900.0] * 6), (2142, 1, [1500.0] * 6)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], ROWS)
    got = sorted(tuple(r) for r in mining.hard_negatives(table, every=20).collect())
    assert got == sorted(plainly(rows, 20)) and len(got) > 500


def test_no_rows(spark):
    assert mining.hard_negatives(spark.createDataFrame([], ROWS)).count() == 0


def test_a_walk_ends_where_no_row_can_count(monkeypatch):
    import numpy as np

    monkeypatch.setattr(mining, "TILE", 64)
    seen = []
    products = mining.products
    monkeypatch.setattr(mining, "products", lambda a, b, longest: seen.append(len(b)) or products(a, b, longest))
    rng = np.random.default_rng(2)
    centres = np.eye(8) * 200
    steps = np.floor(np.repeat(centres, 500, axis=0) + rng.normal(size=(4000, 8)))
    ids, labels = np.arange(4000), np.zeros(4000, dtype=np.int64)
    for group in mining.grouped(ids[::100], labels[::100], steps[::100]):
        n = len(group.ids)
        mining.Walk(group, np.arange(n), np.full(n, -(1 << 62)), np.full(n, 1 << 62), True, 5).over(ids, labels, steps)
    assert 0 < sum(seen) < 4000
