"""Change feed, current state, snapshot diff and index sync, on invented change rows and on the tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom.operators import entities as E
from riskloom.operators import index
from riskloom.sources.tables import read_table
from riskloom.sources.versioned import VersionedTable

CH = "id long, name string, change_type string, commit_version long, commit_ts timestamp"
T0 = dt.datetime(2026, 3, 2)


def _ents(spark, rows):
    return spark.createDataFrame([(i, n, T0) for i, n in rows], "id long, name string, updated_at timestamp")


def _changes(spark, rows):
    return spark.createDataFrame([(i, n, t, v, T0) for i, n, t, v in rows], CH)


def test_current_state_rules(spark):
    ents = _ents(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d")])
    ch = _changes(spark, [
        (1, "a", "update_preimage", 5, ), (1, "a2", "update_postimage", 5),
        (2, "b", "delete", 3), (2, "b", "delete", 3),
        (5, "e", "insert", 2), (5, "e2", "update_postimage", 4), (5, "e2", "delete", 6),
        (6, None, "insert", 7),
        (3, "c", "update_preimage", 9),
    ])
    got = {r.id: (r.name, r.last_version) for r in E.current_state(ents, ch).collect()}
    assert got == {1: ("a2", 5), 3: ("c", None), 4: ("d", None), 6: (None, 7)}
    diff = {r.id: (r.name, r.change_type) for r in E.snapshot_diff(ents.select("id", "name"),
                                                                   E.current_state(ents, ch)).collect()}
    assert diff == {1: ("a2", "update"), 2: ("b", "delete"), 6: (None, "insert")}


def test_change_feed_checks(spark):
    ents = _ents(spark, [(1, "a"), (2, "b")])
    ch = _changes(spark, [
        (1, "a", "update_preimage", 2), (1, "a2", "update_postimage", 2),
        (1, "a2", "update_postimage", 2),
        (2, "b", "update_preimage", 3),
        (3, "c", "delete", 4),
        (1, "x", "insert", 5),
        (2, "b", "delete", 6), (2, "b", "delete", 7),
    ])
    got = {(r.id, r.change_type, r.commit_version): (r.copies, r.problems)
           for r in E.change_feed_validate(ents, ch).collect()}
    assert got[(1, "update_preimage", 2)] == (1, [])
    assert got[(1, "update_postimage", 2)] == (2, ["repeated"])
    assert got[(2, "update_preimage", 3)] == (1, ["unpaired"])
    assert got[(3, "delete", 4)] == (1, ["not_live"])
    assert got[(1, "insert", 5)] == (1, ["already_live"])
    assert got[(2, "delete", 6)] == (1, [])
    assert got[(2, "delete", 7)] == (1, ["not_live"])


def _visible(spark, root):
    return sorted((r.id, r.name, tuple(r.embedding) if r.embedding is not None else None)
                  for r in index.index_rows(VersionedTable(spark, root).read()).collect())


def test_sync_in_any_batch_order_equals_rebuild(spark, sf001):
    ents = read_table(spark, sf001, "entities")
    changes = read_table(spark, sf001, "entity_changes")
    rebuilt = sorted((r.id, r.name, tuple(r.embedding) if r.embedding is not None else None)
                     for r in index.initial_state(E.current_state(ents, changes)).collect())
    base = tempfile.mkdtemp(prefix="run-")
    one = os.path.join(base, "one")
    index.build_index(spark, ents, one)
    index.sync_index(spark, one, changes)
    assert _visible(spark, one) == rebuilt
    index.sync_index(spark, one, changes)  # replaying a batch changes nothing
    assert _visible(spark, one) == rebuilt
    parts = os.path.join(base, "parts")
    index.build_index(spark, ents, parts)
    for lo, hi in [(400, 10_000), (0, 200), (200, 400)]:
        index.sync_index(spark, parts, changes.where((F.col("commit_version") >= lo) & (F.col("commit_version") < hi)))
    assert _visible(spark, parts) == rebuilt
    meta = VersionedTable(spark, parts).meta(VersionedTable(spark, parts).latest())
    assert meta["last_applied_version"] == changes.agg(F.max("commit_version")).first()[0]


def test_insert_update_delete_in_one_batch_is_absent(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "ix")
    index.build_index(spark, _ents(spark, [(1, "Acme Corp")]), root)
    index.sync_index(spark, root, _changes(spark, [
        (9, "Nine", "insert", 1), (9, "Nine", "update_preimage", 2), (9, "Nine Ltd", "update_postimage", 2),
        (9, "Nine Ltd", "delete", 3)]))
    assert [r[0] for r in _visible(spark, root)] == [1]
    index.sync_index(spark, root, _changes(spark, [(9, "Nine", "insert", 1)]))  # a late change cannot revive it
    assert [r[0] for r in _visible(spark, root)] == [1]


def test_build_keeps_existing_and_refuses_other_embedder(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "ix")
    first = index.build_index(spark, _ents(spark, [(1, "Acme")]), root).collect()
    again = index.build_index(spark, _ents(spark, [(2, "Other")]), root).collect()
    assert [r.id for r in first] == [r.id for r in again] == [1]
    store = VersionedTable(spark, root)
    store.publish(store.read(), 5, {"embedder": "some-other-model"})
    with pytest.raises(index.EmbedderMismatch):
        index.sync_index(spark, root, _changes(spark, [(3, "x", "insert", 1)]))


def test_same_version_changes_split_over_batches_equal_one_batch(spark):
    changes = [(1, "Acme", "delete", 4), (1, "Acme Two", "insert", 4)]
    base = tempfile.mkdtemp(prefix="run-")
    seen = []
    for name, batches in [("one", [changes]), ("two", [changes[:1], changes[1:]]), ("back", [changes[1:], changes[:1]])]:
        root = os.path.join(base, name)
        index.build_index(spark, _ents(spark, [(1, "Acme")]), root)
        for batch in batches:
            index.sync_index(spark, root, _changes(spark, batch))
        seen.append([r[:2] for r in _visible(spark, root)])
    assert seen == [[(1, "Acme Two")]] * 3


class Letters:
    """A made-up embedding model: how often each of five letters occurs."""

    def __call__(self, texts):
        return [[t.lower().count(c) for c in "aeiou"] for t in texts]


def test_one_change_writes_one_bucket(spark, tmp_path):
    root = str(tmp_path / "ix")
    index.build_index(spark, _ents(spark, [(i, f"Name {i}") for i in range(200)]), root)
    store = VersionedTable(spark, root)
    got = {r.id: r.name for r in index.sync_index(spark, root, _changes(spark, [(7, "Seven", "update_postimage", 1)])).collect()}
    assert got == {i: "Seven" if i == 7 else f"Name {i}" for i in range(200)}
    before, after = store.meta(0)["buckets"], store.meta(1)["buckets"]
    assert len(before) == len(after) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert store.read_buckets(1, [b for b in before if before[b] != after[b]]).count() < 60
