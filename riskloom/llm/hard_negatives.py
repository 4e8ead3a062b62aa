"""Hard negatives: rows of another label that are nearly as close to an anchor as its own label's best rows.

Similarity is the inner product of vectors in whole steps, so results are exact and ties are real. Anchors are grouped by
direction. For a group, each task sorts its rows once by the largest product that any direction within the group can reach
with them; every anchor of the group then walks that one list and stops where the bound, times its own length, falls below
what it already holds. The list decides only when to stop: every row that could count is looked at.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.vectorrows import by_length, finite
from riskloom.session import work_path

ANCHORS_AT_ONCE = 16_384
ANCHORS_IN_GROUP = 64
TILE = 512
LONGEST = float(1 << 28)  # 100 times a product of two vectors of this length fits into 64 bits


def whole_steps(vectors: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows that are short enough, their components in whole steps of 1 / scale)."""
    with np.errstate(over="ignore"):
        steps = np.floor(scale * vectors)
        kept = np.flatnonzero((steps * steps).sum(axis=1) < LONGEST * LONGEST)
    return kept, steps[kept]


def products(a: np.ndarray, b: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products of whole numbers; ``longest`` bounds the product of two rows' lengths."""
    kind = np.float32 if longest < 1 << 24 else np.float64 if longest < 1 << 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def lengths(steps: np.ndarray) -> np.ndarray:
    return np.sqrt((steps * steps).sum(axis=1))


@dataclass
class Group:
    """Anchors within ``reach`` radians of ``centre``."""

    centre: np.ndarray
    reach: float
    ids: np.ndarray
    labels: np.ndarray
    steps: np.ndarray


def grouped(ids: np.ndarray, labels: np.ndarray, steps: np.ndarray) -> list[Group]:
    """Anchors of similar direction together, by a few rounds of k-means on unit vectors."""
    unit = steps / np.maximum(lengths(steps), 1)[:, None]
    centres = unit[np.random.default_rng(0).permutation(len(unit))[:math.ceil(len(unit) / ANCHORS_IN_GROUP)]]
    for _ in range(6):
        own = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, unit)
        size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    own = (unit @ centres.T).argmax(axis=1)
    out = []
    for c in np.unique(own).tolist():
        rows = np.flatnonzero(own == c)
        near = unit[rows] @ centres[c]
        near[~steps[rows].any(axis=1)] = 1  # a vector of zeros has no direction
        out.append(Group(centres[c], float(np.arccos(np.clip(near.min(), -1, 1))) + 1e-6, ids[rows], labels[rows], steps[rows]))
    return out


class Walk:
    """The best ``k`` rows for each want of a group's anchors, over all rows that a task sees.

    A want has an anchor (its place in the group) and limits on the score.
    """

    def __init__(self, group: Group, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int):
        self.group, self.anchor, self.high, self.same_label, self.k = group, anchor, high, same_label, k
        self.floor = low.copy()
        self.size = lengths(group.steps)
        self.best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))  # want, score, row id

    def over(self, ids: np.ndarray, labels: np.ndarray, steps: np.ndarray) -> None:
        size = lengths(steps)
        angle = np.arccos(np.clip((steps @ self.group.centre) / np.maximum(size, 1), -1, 1))
        bound = size * np.cos(np.clip(angle - self.group.reach, 0, None))
        order = np.argsort(-bound)
        largest = float(size.max(initial=0))
        for a in range(0, len(order), TILE):
            rows = order[a:a + TILE]
            at_most = self.size[self.anchor] * (bound[rows[0]] + 1e-9 * largest) + 1e-6
            wants = np.flatnonzero((at_most >= self.floor) & (self.floor <= self.high))
            if not len(wants):
                return
            anchors, which = np.unique(self.anchor[wants], return_inverse=True)
            score = products(self.group.steps[anchors], steps[rows], largest * float(self.size.max()))
            fits = (self.group.labels[anchors][:, None] == labels[rows][None, :]) == self.same_label
            if self.same_label:
                fits &= self.group.ids[anchors][:, None] != ids[rows][None, :]
            score = np.where(fits, score, np.iinfo(np.int64).min)[which]
            want, row = np.nonzero((score >= self.floor[wants][:, None]) & (score <= self.high[wants][:, None]) & fits[which])
            if len(want):
                self._keep(wants[want], score[want, row], ids[rows[row]])

    def _keep(self, want: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        want, score, row = (np.concatenate(x) for x in zip(self.best, (want, score, row)))
        order = np.lexsort((row, -score, want))
        want, score, row = want[order], score[order], row[order]
        first = np.flatnonzero(np.append(True, want[1:] != want[:-1]))
        place = np.arange(len(want)) - np.repeat(first, np.diff(np.append(first, len(want))))
        kept = place < self.k
        self.best = want[kept], score[kept], row[kept]
        full = place == self.k - 1
        self.floor[want[full]] = np.maximum(self.floor[want[full]], score[full])


FOUND = pa.schema([(c, pa.int64()) for c in ("anchor_id", "want", "score", "vec_id")])


def walked(table: DataFrame, wants: dict[int, list[tuple]], scale: int, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows per task of every want; ``wants`` has (group, anchor, want, low, high) by length of the vectors."""

    def run(batches):
        walks = {n: [Walk(group, anchor, low, high, same_label, k) for group, anchor, _, low, high in found]
                 for n, found in wants.items()}
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            for n, (rows, vectors) in by_length(batch.column("embedding")).items():
                kept, steps = whole_steps(vectors, scale)
                for walk in walks.get(n, []):
                    walk.over(ids[rows[kept]], labels[rows[kept]], steps)
        for n, found in wants.items():
            for (group, anchor, name, _, _), walk in zip(found, walks[n]):
                want, score, row = walk.best
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (group.ids[anchor[want]], name[want], score, row)], schema=FOUND)

    found = table.mapInArrow(run, "anchor_id long, want long, score long, vec_id long")
    order = Window.partitionBy("anchor_id", "want").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels that are not too close.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``. Components count in whole steps of 1 / ``scale``,
    rounded down, and a row's score is its inner product with the anchor. Anchors are the rows whose vec_id is divisible by
    ``every``; an anchor's positives are the ``positives`` other rows of its label with the highest scores; a positive's
    negatives are the ``negatives`` highest rows of other labels whose score lies between ``low`` and ``high`` hundredths of
    its own. Equal scores go by vec_id. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null vec_id, label or vector, or with a null or non-finite component take no part, and neither do vectors
    longer than 2^28 steps, whose products leave 64 bits. Vectors of different lengths are not compared. Repeated rows are
    candidates of their own; of several rows with an anchor's id the smallest label and vector is the anchor, and none of
    them is its positive. Other columns are ignored. Anchors go to all tasks in blocks of about 16,384.
    """
    spark = vectors.sparkSession
    table = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding")))
    anchors = table.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(
        F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    blocks = math.ceil(anchors.count() / ANCHORS_AT_ONCE)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    path = work_path(spark, "stored", f"negatives-{uuid.uuid4().hex}")
    for b in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow()
        groups = {}
        for n, (rows, found) in by_length(block["embedding"]).items() if block.num_rows else ():
            kept, steps = whole_steps(found, scale)
            if len(kept):
                ids, labels = (block[c].to_numpy()[rows[kept]] for c in ("vec_id", "label"))
                groups[n] = grouped(ids, labels, steps)
        wants = {n: [(g, np.arange(len(g.ids)), np.zeros(len(g.ids), dtype=np.int64), np.full(len(g.ids), -(1 << 62)), np.full(len(g.ids), 1 << 62))
                     for g in found] for n, found in groups.items()}
        closest = walked(table, wants, scale, True, positives).toPandas()
        near = {n: [_limits(g, closest, low, high) for g in found] for n, found in groups.items()}
        of_positive = spark.createDataFrame(closest[["anchor_id", "rank", "vec_id", "score"]].astype("int64"),
                                            "anchor_id long, want long, positive_id long, positive_score long")
        walked(table, near, scale, False, negatives).join(F.broadcast(of_positive), ["anchor_id", "want"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path) if blocks else spark.createDataFrame([], schema)


def _limits(group: Group, closest, low: int, high: int) -> tuple:
    """The wants of a group's anchors: one for each positive, with the scores that its negatives may have."""
    place = {a: i for i, a in enumerate(group.ids.tolist())}
    own = closest[closest["anchor_id"].isin(place)]
    score = own["score"].to_numpy(dtype=np.int64)
    anchor = np.array([place[a] for a in own["anchor_id"]], dtype=np.int64)
    return group, anchor, own["rank"].to_numpy(dtype=np.int64), -(-low * score // 100), high * score // 100
