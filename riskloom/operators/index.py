"""The keyed name index: build once, then keep it current from the change feed.

The stored state has one row per id ever seen: name, embedding, the commit
version and change precedence that last decided it, and a ``deleted`` flag.
Deleted keys stay as tombstones so a change that arrives late, with a lower
version, cannot revive them. Applying a batch keeps, per key, whichever of the
stored row and the batch's deciding change is later by version and precedence.
So batches may be cut anywhere, come in any order and repeat, and only keys
the batch wins are embedded again.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import entities as E
from riskloom.operators import search
from riskloom.operators.vectors import TRIGRAMS, Embedder
from riskloom.sources.versioned import VersionedTable, id_bucket

LEAST_BUCKETS, ROWS_IN_BUCKET = 8, 50_000


class EmbedderMismatch(RuntimeError):
    pass


def index_rows(state: DataFrame) -> DataFrame:
    """The visible index: live keys with id, name and embedding."""
    return state.where(~F.col("deleted")).select("id", "name", "embedding")


def initial_state(source: DataFrame, embedder: Embedder = TRIGRAMS) -> DataFrame:
    """State of a fresh index over (id, name) rows; version 0 precedes every change."""
    return embedder.add(source.select("id", "name")).select(
        "id", "name", "embedding", F.lit(0).cast("bigint").alias("last_version"), F.lit(0).alias("last_precedence"),
        F.lit(False).alias("deleted")
    )


def apply_changes(state: DataFrame, changes: DataFrame, embedder: Embedder = TRIGRAMS) -> DataFrame:
    """New state after a batch of change rows; only keys whose change wins are embedded."""
    decided = E.deciding_changes(changes).select(
        "id", F.col("name").alias("c_name"), F.col("change_type").alias("c_type"),
        F.col("commit_version").alias("c_version"), E.change_precedence().alias("c_precedence"),
    )
    stored = state.select("id", "last_version", "last_precedence")
    winners = decided.join(stored, "id", "left").where(
        F.col("last_version").isNull()
        | (F.struct("c_version", "c_precedence") > F.struct("last_version", "last_precedence"))
    )
    deleted = winners.where(F.col("c_type") == "delete")
    live = winners.where(F.col("c_type") != "delete")
    embedded = embedder.add(live.select("id", F.col("c_name").alias("name"), "c_version", "c_precedence")).select(
        "id", "name", "embedding", F.col("c_version").alias("last_version"),
        F.col("c_precedence").alias("last_precedence"), F.lit(False).alias("deleted")
    )
    tombstones = deleted.select(
        "id", F.lit(None).cast("string").alias("name"), F.lit(None).cast("array<float>").alias("embedding"),
        F.col("c_version").alias("last_version"), F.col("c_precedence").alias("last_precedence"), F.lit(True).alias("deleted"),
    )
    kept = state.join(winners.select("id"), "id", "left_anti")
    return kept.unionByName(embedded).unionByName(tombstones)


def build_index(spark: SparkSession, source: DataFrame, root: str, embedder: Embedder = TRIGRAMS) -> DataFrame:
    """Build the index under ``root`` unless one exists; return the visible index rows."""
    store = VersionedTable(spark, root)
    if store.latest() is None:
        store.publish_buckets(initial_state(source, embedder), 0, {"embedder": embedder.name, "last_applied_version": 0},
                              max(LEAST_BUCKETS, source.count() // ROWS_IN_BUCKET))
    return index_rows(store.read())


def _meta(store: VersionedTable, embedder: Embedder) -> dict:
    """What the latest version says of itself; refuses an index built by another embedder."""
    if store.latest() is None:
        raise FileNotFoundError(f"no index under {store.root}; build it first")
    meta = store.meta(store.latest())
    if meta.get("embedder") != embedder.name:
        raise EmbedderMismatch(f"index built by {meta.get('embedder')!r}, not {embedder.name!r}")
    return meta


def search_index(spark: SparkSession, root: str, embedder: Embedder = TRIGRAMS) -> search.StoredIndex:
    """The latest version of the index under ``root``, laid out by cluster; done once, when a version is first searched.

    Names looked up in it are embedded by ``embedder``, which must be the index's own.
    """
    copies, store = VersionedTable(spark, f"{root}/by_cluster"), VersionedTable(spark, root)
    _meta(store, embedder)
    latest = store.latest()
    rows = index_rows(store.read(latest)).select("id", "name", F.col("embedding").alias("vec"))
    if latest not in copies.versions():
        path = f"{root}/by_cluster/{uuid.uuid4().hex}"
        search.store_by_cluster(rows, path)
        copies.publish(spark.createDataFrame([(path,)], "path string"), latest, {"path": path})
    return replace(search.open_index(spark, copies.meta(latest)["path"], rows.schema), embedder=embedder)


def sync_index(spark: SparkSession, root: str, changes: DataFrame, embedder: Embedder = TRIGRAMS) -> DataFrame:
    """Apply a batch of changes to the latest index version and publish the next version.

    Only buckets with a changed id are read and written. Refuses an index built by another embedder. A
    batch that is applied again, as after a restart, changes no row.
    """
    store = VersionedTable(spark, root)
    meta, current = _meta(store, embedder), store.latest()
    count = meta["count"]
    touched = changes.groupBy(id_bucket(count).alias("bucket")).agg(F.max("commit_version").alias("m")).toPandas()
    applied = max([int(meta.get("last_applied_version", 0)), *touched["m"].dropna().astype(int)])
    state = store.read_buckets(current, touched["bucket"].astype(str).tolist())
    store.publish_buckets(apply_changes(state, changes, embedder), current + 1,
                          {"embedder": embedder.name, "last_applied_version": applied}, count, current)
    return index_rows(store.read())
