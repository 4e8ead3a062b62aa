"""Connected components against a union-find reference, including a long chain."""

from __future__ import annotations

import os
import random
import uuid

import numpy as np

from riskloom.operators.graph import _stars, connected_components, spanning_edges


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: min(y for y in parent if find(y) == find(x)) for x in parent}


def test_components(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(200, 260)]  # a chain of 61 nodes
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(80)]
    edges += [(5, 7), (7, 5), (9, 9)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == _union_find(edges)


def test_edges_are_computed_once(spark, tmp_path):
    folder = str(tmp_path)

    def run(batches):
        open(f"{folder}/{uuid.uuid4().hex}", "w").close()
        yield from batches

    edges = spark.range(1, 4, 1, 1).selectExpr("id AS src", "id + 1 AS dst").mapInPandas(run, "src long, dst long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 1) for i in range(1, 5)}
    assert len(os.listdir(folder)) == 1


def test_edges_that_go_on_grow_with_the_nodes(spark):
    nodes = 60
    edges = spark.range(nodes * nodes).selectExpr(f"id DIV {nodes} AS a", f"id % {nodes} AS b").where("a != b").repartition(3)
    assert edges.count() == nodes * (nodes - 1)
    kept = [tuple(r) for r in spanning_edges(edges).collect()]
    assert len(kept) <= 3 * (nodes - 1)
    assert _union_find(kept) == dict.fromkeys(range(nodes), 0)


def test_stars_join_what_the_edges_join():
    edges = np.random.default_rng(3).integers(0, 90, (2, 300))
    for batch in (edges, np.stack([np.arange(50), np.arange(50) + 1]), np.array([[4], [4]])):
        got = _stars(batch)
        assert dict(got.T.tolist()) | {r: r for r in got[1].tolist()} == _union_find(batch.T.tolist())


def test_components_over_several_rounds(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(3000), rng.randrange(3000)) for _ in range(2600)] + [(4000 + i, 4000 + (i * 37 + 37) % 400) for i in range(0, 400)]
    edges += [(5000 + i, 5001 + i) for i in range(300)]
    df = spark.createDataFrame(edges, "src long, dst long").repartition(20)
    assert {r.node: r.component for r in connected_components(df).collect()} == _union_find(edges)
