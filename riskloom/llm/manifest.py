"""A signed-off list of a corpus: one root hash for all documents, and a proof for each of them.

Documents are the leaves of hash trees, one tree for each source, whose roots are the leaves of a last tree. Every three
neighbours make a node, so whoever holds the root alone can check a document with two hashes for each level.

Proofs are made for whole stretches of leaves at once. A stretch lists the nodes that its own leaves can't give, each
once however many leaves need it; one join fetches them all. Every node that its leaves share is then derived once, and
each leaf's proof is put together on the spot. No task holds more than two blocks of leaves, whatever a source's size.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.setlinks import copied_if_small, runs
from riskloom.sources.tables import stored

ARITY = 3
HEIGHT = 7
BLOCK = ARITY**HEIGHT  # leaves whose nodes one task derives
LAST = -1  # the tree over the sources' roots
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODES = "unit long, tree long, level int, pos long, width long, digest string"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(fields: list[Column]) -> Column:
    """Hash of a row: every value with its length in bytes, so that no two rows give the same input."""
    texts = [c.cast("string") for c in fields]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts)), 256)


def parents(nodes: dict[int, str], positions: set[int]) -> dict[int, str]:
    """The nodes above ``positions``, whose children are all in ``nodes``."""
    return {p: digest("".join(nodes.get(c, "") for c in range(ARITY * p, ARITY * p + ARITY))) for p in {q // ARITY for q in positions}}


def above(width: int) -> int:
    """How many nodes stand above ``width`` nodes."""
    return -(-width // ARITY)


def numbered(leaves: DataFrame) -> tuple[DataFrame, int]:
    """``leaves`` with ``tree``, the place of its source among all; ``pos`` and ``width``, its own place and the number of
    leaves there; and ``unit``, the stretch of leaves that a task works on. Also returns the number of sources.

    Rows are dealt by ranges, so a large source spreads over many tasks. Only counts per task and source are added up.
    """
    order = ["source", "doc_id", "leaf", "tie"]
    dealt = leaves.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(dealt.drop("tie").withColumn("part", F.spark_partition_id()).withColumn(
        "row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "leaves")
    by_source = Window.partitionBy("source").orderBy("part")
    counts = stored(placed.groupBy("part", "source").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first")).select(
        "*", F.coalesce(F.sum("n").over(by_source.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("source")).alias("width")), "counts")
    # One row for each task of the step above.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("n").alias("n"), F.count_if(F.col("before") == 0).alias("new")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("new").over(earlier), F.lit(0)).alias("trees_before"))
    sources = counts.where("before = 0").join(parts, "part").select(
        "source", (F.col("trees_before") + F.row_number().over(Window.partitionBy("part").orderBy("first")) - 1).alias("tree"),
        (F.col("rows_before") + F.col("first")).alias("start")).withColumnRenamed("source", "s")
    places = stored(counts.join(sources, F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("part").alias("p"), "s", "tree", "start", "width", (F.col("before") - F.col("first")).alias("shift")), "places")
    pos = F.col("row") + F.col("shift")
    found = placed.join(copied_if_small(places, 200_000), (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s")))
    first_of_block = F.col("start") + pos - pos % BLOCK
    return found.select("doc_id", "leaf", "received", "tree", pos.alias("pos"), "width",
                        F.floor(first_of_block / BLOCK).cast("long").alias("unit")), counts.where("before = 0").count()


def block_tops(leaves: DataFrame) -> DataFrame:
    """The highest node that each block of leaves gives by itself, as NODES."""

    def run(batches):
        for rows in runs(batches, ["unit", "tree", "block"]):
            width, nodes, level = rows["width"][0].as_py(), dict(zip(rows["pos"].to_pylist(), rows["leaf"].to_pylist())), 0
            while width > 1 and level < HEIGHT:
                nodes, width, level = parents(nodes, set(nodes)), above(width), level + 1
            (pos, top), = nodes.items()
            yield row_batch([(rows["unit"][0].as_py(), rows["tree"][0].as_py(), level, pos, width, top)], NODES)

    blocks = leaves.select("unit", "tree", F.floor(F.col("pos") / BLOCK).cast("long").alias("block"), "pos", "width", "leaf")
    return blocks.repartition("unit").sortWithinPartitions("unit", "tree", "pos").mapInArrow(run, NODES)


def higher_nodes(tops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(all nodes from ``tops`` upwards, the last node of each tree), in steps of HEIGHT levels."""

    def run(batches):
        for rows in runs(batches, ["tree", "block"]):
            tree, level, width = (rows[c][0].as_py() for c in ("tree", "level", "width"))
            nodes, end = dict(zip(rows["pos"].to_pylist(), rows["digest"].to_pylist())), level + HEIGHT
            while width > 1 and level < end:
                nodes, width, level = parents(nodes, set(nodes)), above(width), level + 1
                yield row_batch([(level == end or width == 1, tree, level, p, width, d) for p, d in nodes.items()], NODES.replace("unit long", "top boolean"))

    nodes, roots = tops.drop("unit"), tops.where("width = 1").drop("unit")
    tops = tops.where("width > 1").drop("unit")
    while not tops.isEmpty():
        blocks = tops.withColumn("block", F.floor(F.col("pos") / BLOCK).cast("long"))
        grown = stored(blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "pos").mapInArrow(
            run, NODES.replace("unit long", "top boolean")), "nodes")
        nodes, roots = nodes.unionByName(grown.drop("top")), roots.unionByName(grown.where("width = 1").drop("top"))
        tops = grown.where("top AND width > 1").drop("top")
    return nodes, roots


def missing_nodes(tops: DataFrame, sources: int) -> DataFrame:
    """(unit, tree, level, pos): the fewest nodes from which, with its own, a unit derives all nodes above its leaves."""

    def climb(tree: int, level: int, own: set[int], width: int):
        while width > 1:
            up = {p // ARITY for p in own}
            for p in (c for q in up for c in range(ARITY * q, min(width, ARITY * q + ARITY)) if c not in own):
                yield tree, level, p
            own, width, level = up, above(width), level + 1

    def run(batches):
        for rows in runs(batches, ["unit"]):
            trees = defaultdict(set)
            for tree, level, pos, width in zip(*(rows[c].to_pylist() for c in ("tree", "level", "pos", "width"))):
                trees[tree, level, width].add(pos)
            found = [x for (tree, level, width), own in trees.items() for x in climb(tree, level, own, width)]
            found += climb(LAST, 0, {tree for tree, _, _ in trees}, sources)
            unit = rows["unit"][0].as_py()
            yield row_batch([(unit, *x) for x in found], "unit long, tree long, level int, pos long")

    return tops.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, "unit long, tree long, level int, pos long")


class Tree:
    """The part of one tree above some of its nodes, from these and the fetched ones."""

    def __init__(self, own: dict[int, str], width: int, fetched: dict[int, dict[int, str]]):
        self.levels = []
        while width > 1:
            nodes = own | fetched.get(len(self.levels), {})
            self.levels.append(nodes)
            own, width = parents(nodes, set(own)), above(width)
        (self.root,) = own.values()

    def beside(self, pos: int) -> list[tuple[str, str]]:
        """The siblings to the left and to the right of the path from ``pos`` to the root, level by level."""
        path = []
        for nodes in self.levels:
            first = pos - pos % ARITY
            path.append(("".join(nodes[c] for c in range(first, pos)),
                         "".join(nodes.get(c, "") for c in range(pos + 1, first + ARITY))))
            pos //= ARITY
        return path


def folded(node: str, path: list[tuple[str, str]]) -> str:
    """The root that ``node`` leads to along ``path``."""
    for left, right in path:
        node = digest(left + node + right)
    return node


def proofs(leaves: DataFrame, fetched: DataFrame, sources: int) -> DataFrame:
    """Every leaf's proof, and the root that the received row leads to."""

    def run(batches):
        for rows in runs(batches, ["unit"]):
            trees, others = defaultdict(list), defaultdict(lambda: defaultdict(dict))
            for level, tree, pos, node, *rest in zip(*(rows[c].to_pylist() for c in (
                    "level", "tree", "pos", "leaf", "width", "doc_id", "received"))):
                if level is None:
                    trees[tree].append((pos, node, *rest))
                else:
                    others[tree][level][pos] = node
            own = {t: Tree({x[0]: x[1] for x in found}, found[0][2], others[t]) for t, found in trees.items()}
            last = Tree({t: tree.root for t, tree in own.items()}, sources, others[LAST])
            for t, found in trees.items():
                rest, tree = last.beside(t), own[t]
                out = []
                for pos, node, _, doc, received in found:
                    path = tree.beside(pos) + rest
                    reached = folded(received, path)
                    out.append((doc, node, tree.root, last.root, digest("".join(a + b for a, b in path)), reached, reached == last.root))
                yield row_batch(out, PROOFS)

    columns = ["unit", "tree", "level", "pos", "width", "doc_id", "leaf", "received"]
    rows = leaves.withColumn("level", F.lit(None).cast("int")).select(columns).unionByName(
        fetched.withColumnRenamed("digest", "leaf").select(*columns[:4], "leaf"), allowMissingColumns=True)
    return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, PROOFS)


def row_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [pa.field(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(fields), fields)],
                                      schema=pa.schema(fields))


def proved_documents(docs: DataFrame, received_text: str = "text") -> DataFrame:
    """Each document's leaf and proof, and whether the row as received still leads to the corpus's root.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, and in the column that
    ``received_text`` names the text as it arrived. Returns ``doc_id``; ``leaf``, the row's hash; ``subroot``,
    its source's; ``root``, that of all sources; ``proof_sha256``, the hash of the siblings on its way to the root;
    ``folded_root``, the root worked out from the received row and those siblings; ``verified``, whether that is the root.

    Leaves stand by source, then doc_id, then hash, nulls first. Null values differ from empty ones. Repeated rows
    have a leaf each. An empty table gives no rows. Other columns are ignored.
    """
    fields = [F.col(c) for c in FIELDS]
    received = F.col(received_text)
    whole = leaf(fields)
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source"), whole.alias("leaf"), F.when(
        received.eqNullSafe(F.col("text")), whole).otherwise(leaf([*fields[:-1], received])).alias("received"))
    placed, sources = numbered(leaves)
    tops = stored(block_tops(placed), "tops")
    nodes, roots = higher_nodes(tops)
    subroots = roots.select(F.lit(0).cast("long").alias("unit"), F.lit(LAST).cast("long").alias("tree"), F.lit(0).alias("level"),
                            F.col("tree").alias("pos"), F.lit(sources).cast("long").alias("width"), "digest")
    nodes = stored(nodes.unionByName(higher_nodes(subroots)[0]).select("tree", "level", "pos", "digest"), "nodes")
    fetched = missing_nodes(tops, sources).join(copied_if_small(nodes, 200_000), ["tree", "level", "pos"])
    return proofs(placed, fetched, sources)
