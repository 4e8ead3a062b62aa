"""Embeddings and nearest-neighbour search checked against brute force in NumPy."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from riskloom.operators import search


def reference_embedding(name):
    if name is None:
        return None
    norm = re.sub("[^a-z0-9]+", " ", name.lower()).strip()
    if not norm:
        return None
    padded = f" {norm} "
    v = np.zeros(256, dtype=np.float32)
    for i in range(len(padded) - 2):
        v[int(hashlib.md5(padded[i:i + 3].encode()).hexdigest()[:8], 16) % 256] += 1
    return v


def brute_top_k(q_ids, Q, i_ids, X, k, exclude_self=False):
    Qd, Xd = np.asarray(Q, dtype=np.float64), np.asarray(X, dtype=np.float64)
    sims = (Qd @ Xd.T) / np.sqrt(np.outer((Qd * Qd).sum(1), (Xd * Xd).sum(1)))
    out = {}
    for qi, q in enumerate(q_ids):
        order = sorted(((-sims[qi, j], i_ids[j]) for j in range(len(i_ids)) if not (exclude_self and i_ids[j] == q)))
        out[q] = [(i, -s) for s, i in order[:k]]
    return out


def test_exact_knn_with_ties_and_small_blocks(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 3, size=(40, 16)).astype(np.float32)
    base[5] = base[6] = base[7]  # identical vectors make ties broken by id
    base[0] = 0
    ids = list(range(100, 140))
    index = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, base)], "id long, vec array<float>")
    queries = index.withColumnRenamed("id", "qid")
    got = search.knn_exact(queries, index, k=5, exclude_self=True, block_rows=7).collect()
    keep = [j for j in range(40) if base[j].any()]
    want = brute_top_k([ids[j] for j in keep], base[keep], [ids[j] for j in keep], base[keep], 5, exclude_self=True)
    by_q = {}
    for r in got:
        by_q.setdefault(r.qid, []).append((r["rank"], r.id, r.similarity))
    assert set(by_q) == set(want)
    for q, hits in by_q.items():
        hits.sort()
        assert [h[1] for h in hits] == [w[0] for w in want[q]]
        assert np.allclose([h[2] for h in hits], [w[1] for w in want[q]])


def test_stored_clusters_change_no_result_and_are_skipped(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 16)) * 10
    rows = np.repeat(centres, 60, axis=0) + rng.normal(size=(720, 16))
    rows[100:110] = rows[100]  # ties go by id
    table = spark.createDataFrame([(i, v.tolist(), f"n{i % 50}") for i, v in enumerate(rows)] + [(900, None, ""), (901, [], ""), (902, [1.0], "")],
                                  "id long, vec array<float>, name string")
    same_length = table.where("size(vec) = 16")
    search.store_by_cluster(same_length, f"{tmp_path}/ix")
    index = search.open_index(spark, f"{tmp_path}/ix", table.schema)
    asked = []
    in_clusters = search._in_clusters
    monkeypatch.setattr(search, "_in_clusters", lambda ix, compared, *rest: asked.append(compared.sum()) or in_clusters(ix, compared, *rest))
    queries = table.where("id % 9 = 1 OR id > 899").select(F.col("id").alias("qid"), "vec")
    for exclude in (True, False):
        want = search.knn_exact(queries, same_length, 6, exclude, ["name"], block_rows=30).collect()
        got = search.knn_exact(queries, index, 6, exclude, ["name"], block_rows=30)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want)) and len(want) == 80 * 6
    assert sum(asked) < 0.5 * 2 * 80 * len(index.names)  # pairs of query and cluster
    assert "PartitionFilters: [cluster" in search._in_clusters(index, np.eye(1, len(index.names), dtype=bool), np.array([1]), rows[:1], 6, False, []
                                                                )._jdf.queryExecution().toString().replace("isnotnull(cluster", "cluster")


def test_search_of_an_empty_stored_index(spark, tmp_path):
    empty = spark.createDataFrame([], "id long, vec array<float>, name string")
    search.store_by_cluster(empty, f"{tmp_path}/ix")
    queries = spark.createDataFrame([(1, [1.0, 2.0])], "qid long, vec array<float>")
    assert search.knn_exact(queries, search.open_index(spark, f"{tmp_path}/ix", empty.schema)).count() == 0


def test_copies_of_a_vector_are_compared_once():
    vectors_ = np.repeat(np.eye(3, dtype=np.float32), [500, 1, 2], axis=0)
    ids = np.arange(503)[::-1].copy()
    group = search.Copies(vectors_, ids, k=4)
    assert len(group.rows.vectors) == 3
    q, at, similarity = group.hits(search.Rows(np.eye(3, dtype=np.float32)[:1]), np.array([0]), np.array([3]), np.array([-np.inf]), 4)
    best = sorted(zip(-similarity, ids[at]))[:4]
    assert len(at) <= 7 and [i for _, i in best] == [4, 5, 6, 7]  # 3 is the query's own


def test_neighbours_within_a_table_of_vectors_of_two_lengths(spark, tmp_path):
    rng = np.random.default_rng(11)
    rows = [(i, rng.integers(0, 4, 6 if i % 3 else 5).astype(float).tolist()) for i in range(90)] + [(90, None), (91, [0.0] * 6)]
    table = spark.createDataFrame(rows, "id long, vec array<float>")
    want = search.knn_exact(table.withColumnRenamed("id", "qid"), table, 4, True).collect()
    assert sorted(map(tuple, search.knn_within(table, f"{tmp_path}/ix", 4).collect())) == sorted(map(tuple, want))


def test_stored_vectors_are_read_as_bytes_in_their_own_precision(spark, tmp_path):
    rows = np.random.default_rng(4).normal(size=(50, 6))
    for kind, numpy_kind in (("float", np.float32), ("double", np.float64)):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], f"id long, vec array<{kind}>")
        search.store_by_cluster(table, f"{tmp_path}/{kind}")
        stored = search.open_index(spark, f"{tmp_path}/{kind}", table.schema).rows.orderBy("id").collect()
        assert (np.array([np.frombuffer(r.vec, dtype=numpy_kind) for r in stored]) == rows.astype(numpy_kind)).all()
