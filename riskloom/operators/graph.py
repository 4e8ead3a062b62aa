"""Connected components of an undirected edge list, by contraction.

Every task first reduces its edges to those that keep the same nodes connected,
so that what goes on grows with the nodes, however many edges join them.
Then, in every round, each node follows its smallest neighbour, that one's smallest
neighbour, and so on, which shortens long chains quickly. The nodes where these
ways end, half of them at most, stand for the others in the next round.
Each step is written to the shared work folder, so the lineage stays
short and a lost executor only recomputes one step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.tables import stored

EDGES_AT_ONCE = 1 << 20


def spanning_edges(edges: DataFrame) -> DataFrame:
    """Edges (a, b) that connect what ``edges`` (a, b) connect: in each task, every node with the smallest one it reaches there.

    A node that only has an edge to itself keeps it.
    """

    def run(batches):
        held, n = [], 0
        for batch in batches:
            held.append(np.stack([batch.column(c).to_numpy() for c in range(2)]))
            n += batch.num_rows
            if n >= EDGES_AT_ONCE:
                held = [_stars(np.concatenate(held, axis=1))]
                n = held[0].shape[1]
                if 2 * n >= EDGES_AT_ONCE:  # too many nodes to wait for more of their edges
                    yield _batch(held[0])
                    held, n = [], 0
        if n:
            yield _batch(_stars(np.concatenate(held, axis=1)))

    return edges.select("a", "b").mapInArrow(run, "a long, b long")


def _batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in edges], names=["a", "b"])


def _stars(edges: np.ndarray) -> np.ndarray:
    """An edge from each node to the smallest one that it reaches."""
    nodes, ends = np.unique(edges, return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            break
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    kept = (root != np.arange(len(nodes))) | (np.bincount(root, minlength=len(nodes)) == 1)
    return np.stack([nodes[kept], nodes[root[kept]]])


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node on an edge; nodes are whole numbers, component is the smallest one in it.

    Rounds go on until no label changes, however long the chains are.
    """
    known = edges.select(F.col(src).cast("long").alias("a"), F.col(dst).cast("long").alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    left = stored(spanning_edges(known), "edges")  # edges may be costly to find, so they are found once
    rounds: list[DataFrame] = []
    while not rounds or not left.isEmpty():
        # Now all edges of a node come together.
        left = stored(spanning_edges(spanning_edges(left).repartition("a")), "edges")
        ends = _ends(left)
        rounds.append(ends)
        a, b = ends.toDF("a", "from"), ends.toDF("b", "to")
        left = stored(left.join(a, "a").join(b, "b").where("from != to").select(F.col("from").alias("a"), F.col("to").alias("b")), "edges")
    found = rounds.pop()
    while rounds:
        found = stored(rounds.pop().join(found.toDF("label", "onward"), "label", "left").select(
            "node", F.coalesce("onward", "label").alias("label")), "labels")
    return found.withColumnRenamed("label", "component")


def _ends(edges: DataFrame) -> DataFrame:
    """(node, label): where the way from each node to ever smaller neighbours ends."""
    ways = F.array(*(F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in (("a", "b"), ("b", "a"))))
    labels = stored(edges.select(F.explode(ways).alias("way")).groupBy("way.node").agg(F.min("way.other").alias("other")).select(
        "node", F.least("node", "other").alias("label")), "labels")
    changed = True
    while changed:
        onward = labels.toDF("label", "onward")
        stepped = stored(labels.join(onward, "label").select(
            "node", F.col("onward").alias("label"), (F.col("onward") != F.col("label")).alias("changed")), "labels")
        changed = not stepped.where("changed").isEmpty()
        labels = stepped.select("node", "label")
    return labels
