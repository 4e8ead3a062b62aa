"""Exact links between sets of hashes, from candidate groups to connected classes.

Callers bring signatures under which any two linked sets meet at least once.
Sets that share a signature fall into one candidate group; every pair of a
group is then counted exactly, inside tasks, as a product of membership
matrices. No pair becomes a row: a task returns, for each linked set, how many
others it links to and the smallest one it reaches there.

A group of any size is cut into blocks of bounded size, and each pair of
blocks is a task's work of its own, so neither a very common text nor a very
large group of near copies has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.graph import connected_components

BLOCK_SETS = 512
BLOCK_VALUES = 1 << 18
BUCKETS = 64  # of a sketch
#: Rows that a lookup table may have to be copied to every executor; beyond it Spark joins by a shuffle.
BROADCAST_ROWS = 2_000_000


def copied_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for copying to every executor when a count shows that it has at most ``rows`` rows.

    For narrow tables of numbers that are already stored, so that counting is cheap.
    """
    return F.broadcast(df) if df.count() <= rows else df


def candidate_groups(signatures: DataFrame) -> DataFrame:
    """(node, component): sets that share a signature, transitively. Sets that share none are left out.

    ``signatures`` has columns ``sig`` and ``node``, and ``peer``: null, or a node that is known
    to share a signature with ``node``.
    """
    smallest = F.first("node").over(Window.partitionBy("sig").orderBy("node"))
    edges = signatures.select("node", F.coalesce("peer", smallest).alias("other")).where("node != other")
    return connected_components(edges, "node", "other")


def cells(members: DataFrame, size: Column) -> DataFrame:
    """``members`` (with ``node`` and ``component``) repeated for each cell, a pair of blocks of its group.

    Adds ``blocks``, how many its group has, ``block``, the member's own, and ``low`` and ``high``, the cell's.
    """
    groups = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum(size) / BLOCK_VALUES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    return members.join(groups, "component").withColumn("block", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *members.columns, "blocks", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


LINKS = pa.schema([("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64()), ("whole", pa.bool_())])


def verified_links(sets: DataFrame, percent: int, sketches: bool = False) -> DataFrame:
    """(node, root, links, whole) for sets that link with another one: 100 * shared >= percent * all values of both.

    ``sets`` has ``component``, ``low``, ``high``, ``block``, ``node``, ``copies`` and ``values``, the
    sorted distinct 64-bit values as bytes. ``links`` counts the partners' copies; a set of a group of
    several blocks has several rows, whose links add up. ``root`` is a set that ``node`` reaches, or ``node``
    itself: the same one for all of its class where ``whole`` is true, as one task then saw the whole group.
    Elsewhere the roots together join each class, with a number of links in proportion to its sets.

    With ``sketches``, ``values`` has the counts of a set's values in BUCKETS buckets instead, of 8 or 32 bits each. Two sets share at
    most what their counts have in common, so every true link is found, and few others.
    """
    key = ["component", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, key):
            found = _cell_links(rows, percent, _common_counts if sketches else _shared_values)
            if found is not None:
                whole = pa.array(np.full(len(found[0]), rows["blocks"][0].as_py() == 1))
                yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in found), whole], schema=LINKS)

    columns = [*key, "blocks", "block", "node", "copies", "values"]
    dealt = sets.select(*columns).repartition(*key).sortWithinPartitions(*key, "node")
    return dealt.mapInArrow(run, "node long, root long, links long, whole boolean")


def link_classes(links: DataFrame) -> DataFrame:
    """(node, component) of the stored result of ``verified_links``: sets that reach each other share a component."""
    whole = links.where("whole").select("node", F.col("root").alias("component"))
    parts = links.where("NOT whole AND node != root")
    return whole if parts.isEmpty() else whole.unionByName(connected_components(parts, "node", "root"))


def runs(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal keys, across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in key])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and tuple(keys[:, a]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = tuple(keys[:, a])
    if held:
        yield pa.Table.from_batches(held)


def _cell_links(rows: pa.Table, percent: int, compare: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    nodes = rows["node"].to_numpy()
    if (nodes[1:] == nodes[:-1]).any():  # a repeated document gives its set again
        rows = rows.filter(pa.array(np.append(True, nodes[1:] != nodes[:-1])))
    n = rows.num_rows
    if n < 2:
        return None
    sizes, shared = compare(rows["values"])
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(linked, False)
    block, root = rows["block"].to_numpy(), _classes(linked)
    gives = np.ones(n, dtype=bool)  # whose row names a root
    if rows["low"][0].as_py() != rows["high"][0].as_py():
        # Each block's own cell joins the classes within it, so here one row for each of these is enough.
        apart = block[:, None] != block[None, :]
        gives = _classes(linked & ~apart) == np.arange(n)
        linked &= apart  # pairs within a block are another cell's
    root = np.where(gives, root, np.arange(n))
    has = np.flatnonzero(linked.any(axis=1) | (root != np.arange(n)))
    if not len(has):
        return None
    node = rows["node"].to_numpy()
    return node[has], node[root[has]], (linked @ rows["copies"].to_numpy())[has]


def _classes(linked: np.ndarray) -> np.ndarray:
    """The first row that each row reaches by links."""
    n = len(linked)
    root = np.arange(n)
    while True:
        nearest = np.where(linked, root[None, :], n).min(axis=1)
        step = np.minimum(root, nearest)
        step = step[step]
        if (step == root).all():
            return root
        root = step


def _shared_values(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The size of each set, and how many values each two share."""
    sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in column]
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    if len(sets) > 2:
        return sizes, _overlaps(np.concatenate(sets), sizes)
    shared = np.zeros((2, 2))
    shared[0, 1] = shared[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    return sizes, shared


def _common_counts(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The size of each set, and how many values each two can share at most, from counts by bucket."""
    sketches = [x.as_buffer() for x in column]
    counts = np.stack([np.frombuffer(x, dtype=np.uint8 if len(x) == BUCKETS else np.int32).astype(np.int32) for x in sketches])
    shared = np.zeros((len(counts), len(counts)), dtype=np.int64)
    for bucket in counts.T:
        shared += np.minimum(bucket[:, None], bucket[None, :])
    return counts.sum(axis=1, dtype=np.int64), shared


def _overlaps(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many values each two sets share: a matrix product over values that occur more than once, in strips."""
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.append(True, values[1:] != values[:-1])
    again = ~new | np.append(~new[1:], False)
    owner, column = owner[again], (np.cumsum(new) - 1)[again]
    column = np.cumsum(np.append(0, column[1:] != column[:-1])) if len(column) else column
    shared = np.zeros((n, n), dtype=np.float64)
    width = max(1, (1 << 21) // n)
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [a, a + width])
        has = np.zeros((n, width), dtype=np.float32)
        has[owner[lo:hi], column[lo:hi] - a] = 1
        shared += has @ has.T
    return shared
