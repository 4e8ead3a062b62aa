"""Documents whose sets of word shingles are nearly equal: an exact Jaccard join that enumerates subsets.

Two sets link when their intersection has at least ``percent`` hundredths of
their union. The join is size-aware:

* **Small sets** differ by one value at most when they link, so each gives its
  own hash and the hash of every subset with one value left out. Enumerating
  costs one row per value; it ends where linked sets may differ by two values,
  as the number of subsets then grows with the square of the size and passes
  the cost of reading both sets for a check.
* **Large sets** are scanned by inverted lists. Values fall into numbered parts
  by their hash, a few more parts than linked sets can have differences, so
  some part is the same in both, and the lists are keyed by whole parts. Common
  shingles are left out of the parts, as differences stay few without them:
  documents then meet for what is their own, not for a licence or a menu. Sets
  that consist mostly of common shingles are listed with all of them.

Sets on one list are candidates, which ``setlinks`` counts exactly. Below 90 %
parts are so small that many unrelated sets share a list; there the sets of each
list are first compared by counts of their values in a few buckets, which rule
out nearly all unrelated pairs and no linked one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import setlinks, wordhash
from riskloom.llm.setlinks import BUCKETS
from riskloom.llm.wordhash import U64, KeySet, mix
from riskloom.sources.tables import stored

SMALLEST_COMMON_PART = 4  # common shingles that a part must hold to make a list
OWN_SHARE = 0.5  # sets with at least this share of uncommon shingles are listed by those
COMMON_IN_BATCH, COMMON_KEPT = 8, 1_000_000


class Sizes:
    """What linked sets of given sizes can have: differences, size classes, parts."""

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent = percent
        # Differences of linked sets of a and b values: (100 - percent) / (100 + percent) * (a + b) at most.
        self.split = next((n for n in range(1, 10**6) if self.differences(n) >= 2), 10**6)
        lows = [self.split]
        while lows[-1] < largest:
            lows.append(lows[-1] * max(134, 10_000 // percent + 1) // 100 + 1)
        self.lows = np.array(lows, dtype=np.int64)
        differences = self.differences(np.append(self.lows[1:], self.lows[-1] * 2) - 1)
        # More spare parts allow for leaving out more small ones, which say little about a document. The
        # less alike linked sets must be, the fewer values a part has.
        self.smallest_part, share = (3, 12) if percent >= 90 else (2, 6) if percent >= 85 else (1, 12)
        self.spare = 1 + differences // share
        self.parts = differences + 1 + self.spare

    def differences(self, larger):
        """The most values in one of two linked sets but not in both, for the larger one's size."""
        return 2 * larger * (100 - self.percent) // (100 + self.percent)

    def size_class(self, n: np.ndarray) -> np.ndarray:
        """The class of each size, -1 below the first."""
        return np.searchsorted(self.lows, n, "right") - 1

    def largest_partner(self, n: np.ndarray) -> np.ndarray:
        return n * 100 // self.percent


def small_signatures(values: np.ndarray, offsets: np.ndarray, ids: np.ndarray, sizes: Sizes):
    """(signature, row) under which linked sets below the split size meet: whole sets, and sets less one value."""
    n = np.diff(offsets)
    small = (n > 0) & (n < sizes.split)
    # A set's id is the sum of its mixed values, so leaving out one value is a subtraction.
    row = np.repeat(np.arange(len(n)), n)
    of_small = small[row] & (sizes.differences(n) >= 1)[row]
    less = ids[row[of_small]] - mix(values[of_small])
    whole = np.flatnonzero(small & (sizes.differences(n + 1) >= 1))
    return np.concatenate([mix(less), mix(ids[whole])]), np.concatenate([row[of_small], whole])


def large_signatures(values: np.ndarray, offsets: np.ndarray, sizes: Sizes, common: KeySet):
    """(signature, row) under which linked sets meet whose larger one has the split size or more: equal parts."""
    n, own = np.diff(offsets), common.find(values) < 0
    share = wordhash.row_sums(own.astype(np.int64), offsets) / np.maximum(n, 1)
    # The largest share that a set can have when it links with one below OWN_SHARE.
    like = sizes.percent / 100
    border = max(OWN_SHARE / like, OWN_SHARE * like + 1 - like) + 1e-9
    by_size, by_partner = sizes.size_class(n), sizes.size_class(sizes.largest_partner(n))
    for classes, use in ((by_size, by_size >= 0), (by_partner, (by_partner >= 0) & (by_partner != by_size) & (n > 0))):
        yield _parts(values, n, own, classes, use & (share >= OWN_SHARE), sizes.smallest_part, sizes)
        yield _parts(values, n, np.ones_like(own), classes, use & (share < border), SMALLEST_COMMON_PART, sizes)


def _parts(values, n, taken, classes, use, smallest: int, sizes: Sizes):
    """(signature, row) of the parts of the rows in ``use``, made of the values in ``taken``."""
    rows = np.flatnonzero(use)
    if not len(rows):
        return np.zeros(0, dtype=U64), rows
    parts = sizes.parts[classes[rows]]
    base = np.concatenate([[0], np.cumsum(parts)])
    of = np.repeat(np.cumsum(use) - 1, n)
    taken = taken & np.repeat(use, n)
    values, of = values[taken], of[taken]
    part = base[of] + ((values >> U64(20)) % parts[of].astype(U64)).astype(np.int64)
    mixed, total = mix(values), int(base[-1])
    # Sums modulo 2^64 from two sums of 32-bit halves, which floating point holds exactly.
    low = np.bincount(part, (mixed & U64(0xFFFFFFFF)).astype(np.float64), total).astype(U64)
    high = np.bincount(part, (mixed >> U64(32)).astype(np.float64), total).astype(U64)
    # At least ``spare + 1`` parts agree in linked sets. One of them is large enough, unless more than
    # ``spare`` parts of the set are not; such a set gives all of its parts.
    small = np.bincount(part, minlength=total) < smallest
    many = np.add.reduceat(small.astype(np.int64), base[:-1]) > sizes.spare[classes[rows]]
    kept = ~small | np.repeat(many, parts)
    number = np.arange(total) - np.repeat(base[:-1], parts)
    label = (np.repeat(classes[rows] + 1, parts) * 8 + smallest) * (1 << 40) + number
    return mix(low + (high << U64(32)) + mix(label.astype(U64)))[kept], np.repeat(rows, parts)[kept]


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles of many documents, found by counting all of them batch by batch; the most common million.

    Which shingles are in it only decides how many candidates there are, not which documents link.
    """

    def run(batches):
        for batch in batches:
            sets = [values for _, values, _, _ in _sets(batch, words)]
            shingle, n = np.unique(np.concatenate(sets) if sets else np.zeros(0, dtype=U64), return_counts=True)
            often = n >= COMMON_IN_BATCH
            yield pa.RecordBatch.from_arrays([_signed(shingle[often]), pa.array(n[often], pa.int64())], names=["shingle", "n"])

    counts = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(COMMON_KEPT).toPandas()
    return top["shingle"].to_numpy(dtype=np.int64).view(U64)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, distinct shingles, offsets and set ids of runs of a batch's rows."""
    for w in wordhash.words(batch.column("text")):
        values, offsets = wordhash.distinct(*wordhash.shingles(w, words))
        yield w.first_row, values, offsets, wordhash.row_sums(mix(values), offsets)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64), pa.int64())


def profiles(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id) of every document; equal sets have equal ids."""

    def run(batches):
        for batch in batches:
            for first, _, offsets, ids in _sets(batch, words):
                n = np.diff(offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(n)), pa.array(n, pa.int64()), _signed(ids)],
                    names=["doc_id", "n_shingles", "set_id"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def signatures(docs: DataFrame, words: int, percent: int, lists: bool = False) -> DataFrame:
    """(sig, node, peer) for ``setlinks.candidate_groups``; of equal sets or signatures in a batch one goes on.

    With ``lists``, all sets with a signature have a row for it, and ``peer`` is null.
    """
    often = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, words))

    def run(batches):
        sizes, common = Sizes(percent), KeySet(often.value)
        for batch in batches:
            seen: set[int] = set()
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for _, values, offsets, ids in _sets(batch, words):
                new = np.zeros(len(ids), dtype=bool)
                for i, x in enumerate(ids.tolist()):
                    if x not in seen:
                        seen.add(x)
                        new[i] = True
                n = np.diff(offsets)
                values, ids = values[np.repeat(new, n)], ids[new]
                offsets = np.concatenate([[0], np.cumsum(n[new])])
                for sig, row in (small_signatures(values, offsets, ids, sizes), *large_signatures(values, offsets, sizes, common)):
                    if lists:
                        yield pa.RecordBatch.from_arrays([_signed(sig), _signed(ids[row]), pa.nulls(len(sig), pa.int64())], names=["sig", "node", "peer"])
                    else:
                        found.append((sig, ids[row]))
            if not found:
                continue
            sig, node = (np.concatenate(x) for x in zip(*found))
            _, first, which = np.unique(sig, return_index=True, return_inverse=True)
            centre = node[first][which]
            alone = np.zeros(len(sig), dtype=bool)
            alone[first] = True
            keep = alone | (node != centre)
            sig = np.where(alone, sig, mix(node ^ mix(centre)))[keep]  # a known pair needs no list
            yield pa.RecordBatch.from_arrays(
                [_signed(sig), _signed(node[keep]),
                 pa.array(centre[keep].view(np.int64), pa.int64(), mask=alone[keep])],
                names=["sig", "node", "peer"])

    return docs.select("text").mapInArrow(run, "sig long, node long, peer long")


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """(node, values) of every different set: how many of its values each bucket has, in a byte each where that is enough."""

    def run(batches):
        for batch in batches:
            for _, values, offsets, ids in _sets(batch, words):
                row = np.repeat(np.arange(len(ids)), np.diff(offsets))
                counts = np.bincount(row * BUCKETS + (mix(values) % U64(BUCKETS)).astype(np.int64), minlength=len(ids) * BUCKETS).reshape(-1, BUCKETS)
                large = (counts > 255).any(axis=1)
                for of, kind in ((~large, np.uint8), (large, np.int32)):
                    some = counts[of].astype(kind)
                    column = pa.Array.from_buffers(pa.binary(BUCKETS * some.itemsize), len(some), [None, pa.py_buffer(some)])
                    yield pa.RecordBatch.from_arrays([_signed(ids[of]), column.cast(pa.binary())], names=["node", "values"])

    return docs.select("text").mapInArrow(run, "node long, values binary").groupBy("node").agg(F.first("values").alias("values"))


def close_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component): sets that share a list and may link by their sketches, transitively."""
    # Nearly all lists have one set, and go before anything is written.
    of_list = Window.partitionBy("sig").orderBy("node")
    listed = signatures(docs, words, percent, lists=True).select(
        "sig", "node", F.lag("node").over(of_list).alias("before"), F.lead("node").over(of_list).alias("after"))
    listed = stored(listed.where("before != node OR after != node").select("sig", "node"), "listed")
    # Lists with the same sets are compared once.
    shared = listed.distinct().groupBy("sig").agg(F.bit_xor(F.xxhash64("node")).alias("component"))
    members = stored(listed.join(shared, "sig").select("component", "node").distinct(), "members")
    cells = setlinks.cells(members, F.lit(BUCKETS)).withColumn("copies", F.lit(1).cast("long"))
    close = setlinks.verified_links(cells.join(stored(sketches(docs, words), "sketches"), "node"), percent, sketches=True)
    return setlinks.connected_components(close.where("node != root"), "node", "root")


def set_values(picked: DataFrame, words: int) -> DataFrame:
    """``picked`` with ``values``, the document's shingle set as bytes, in place of ``text``.

    Keeps the rows whose text has the set that ``node`` names.
    """
    others = [c for c in picked.columns if c != "text"]

    def run(batches):
        for batch in batches:
            for first, values, offsets, ids in _sets(batch, words):
                ends = pa.py_buffer((offsets * 8).astype(np.int64))
                column = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, ends, pa.py_buffer(values)])
                rows = batch.slice(first, len(ids))
                found = pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in others), column.cast(pa.binary())], names=[*others, "values"])
                yield found.filter(pa.array(rows.column("node").to_numpy() == ids.view(np.int64)))

    schema = ", ".join(f"{c} {t}" for c, t in picked.select(*others).dtypes)
    return picked.select(*others, "text").mapInArrow(run, f"{schema}, values binary")


def linked_sets(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, root, links) of candidate sets, whose values are read again from one document of each.

    ``members`` has ``node`` (a set id), ``component``, ``copies``, ``first_doc`` and ``n``.
    """
    dealt = stored(setlinks.cells(members, F.col("n")).drop("n"), "cells")
    texts = docs.select(F.col("doc_id").cast("long").alias("first_doc"), "text").join(
        setlinks.copied_if_small(dealt), "first_doc").drop("first_doc")
    return stored(setlinks.verified_links(set_values(texts, words), percent), "links")


def jaccard_components(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``): its shingles, links and class.

    Returns ``doc_id``; ``n_shingles``, the size of its set; ``component_id``, the smallest doc_id
    that it reaches by links, itself included; ``n_links``, how many other documents it links to.
    Documents link when their sets share at least ``percent`` hundredths of all their shingles. A
    text with fewer than ``words`` words has its whole word sequence as one shingle; a null text or
    one without words has none and links with nothing, and neither does a row without doc_id.
    Repeated rows each have their own row and link with each other. Other columns are ignored.
    """
    profile = stored(profiles(docs, words), "profiles")
    linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    classes = profile.where(linkable).groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("copies"), F.max("n_shingles").alias("n"))
    groups = setlinks.candidate_groups(signatures(docs, words, percent)) if percent >= 90 else close_groups(docs, words, percent)
    groups = groups.withColumnRenamed("node", "set_id")
    members = groups.join(classes, "set_id").withColumnRenamed("set_id", "node")
    links = linked_sets(members, docs, words, percent)
    reach = setlinks.link_classes(links)
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = stored(reach.join(totals, "node").withColumnRenamed("node", "set_id").join(
        classes.select("set_id", "first_doc"), "set_id"), "linked")
    smallest = linked.groupBy("component").agg(F.min("first_doc").alias("smallest"))
    linked = linked.join(smallest, "component").select("set_id", "smallest", "links")
    by_set = classes.join(linked, "set_id", "left").select(
        "set_id", F.coalesce("smallest", "first_doc").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    columns = ["doc_id", "n_shingles", "component_id", "n_links"]
    return profile.where(linkable).join(by_set, "set_id").select(columns).unionByName(
        profile.where(~linkable | F.col("doc_id").isNull()).select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links")))
