"""Vectors that are nearly the same, found through an inverted multi-index.

Each half of the unit vectors has its own small codebook, and every pair of codes is a cell of a grid. A vector is kept in
its own cell and visits others, walking both halves' codes from the nearest on, until the cells left out could hold too few
of its near-duplicates. How far to walk is set on a sample: twins are made right at the similarity limit, in random
directions, and the walk has to reach the wanted share of them. Whatever meets in a cell is checked exactly.

Groups of copies would meet in all pairs, so vectors of a cell that lie close together travel as one ball. Two balls
whose centres are close enough link as a whole and those far apart not at all; only pairs in between compare their members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from riskloom.llm.nearest import cosine
from riskloom.llm.setlinks import copied_if_small
from riskloom.llm.vectorrows import by_length, finite
from riskloom.operators.graph import connected_components
from riskloom.sources.tables import stored

SAMPLE = 32_768  # vectors that codebooks are trained on
IN_CELL = 256  # vectors that a cell has on average
CODES = 1024  # per half at most
RECALL = 0.99  # share of pairs right at the limit that the walk has to reach
TOGETHER = 1024  # vectors that may become one ball
RESIDENTS, VISITORS = 2048, 2048  # compared at once


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def trained(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` centres of ``rows`` by k-means."""
    centres = rows[rng.permutation(len(rows))[:k]]
    for _ in range(8):
        own = excess(rows, centres).argmin(axis=1)
        n = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def excess(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """How much further each centre is than the nearest one, as squared distances."""
    far = (centres * centres).sum(axis=1) - 2 * rows @ centres.T
    return far - far.min(axis=1, keepdims=True)


@dataclass
class Grid:
    """Two codebooks, and how much further than its own cell a vector visits."""

    left: np.ndarray
    right: np.ndarray
    reach: float = 0.0

    @classmethod
    def of(cls, unit: np.ndarray, k: int, similarity: float, rng: np.random.Generator) -> Grid:
        half = unit.shape[1] // 2
        grid = cls(trained(unit[:, :half], k, rng), trained(unit[:, half:], k, rng))
        aside = rng.normal(size=unit.shape)
        aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
        aside /= np.maximum(np.sqrt((aside * aside).sum(axis=1, keepdims=True)), 1e-300)
        twins = similarity * unit + math.sqrt(1 - similarity**2) * aside
        a, b, each = grid.far(unit), grid.far(twins), np.arange(len(unit))
        # A pair meets when one of the two visits the other's cell.
        there = a[0][each, b[0].argmin(axis=1)] + a[1][each, b[1].argmin(axis=1)]
        back = b[0][each, a[0].argmin(axis=1)] + b[1][each, a[1].argmin(axis=1)]
        grid.reach = float(np.quantile(np.minimum(there, back), RECALL))
        return grid

    def far(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = unit.shape[1] // 2
        return excess(unit[:, :half], self.left), excess(unit[:, half:], self.right)

    def cells(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's own cell, and (row, cell) of all cells that it visits, its own included."""
        left, right = self.far(unit)
        home = self._cell(unit, left.argmin(axis=1), right.argmin(axis=1))
        by_left, by_right = left.argsort(axis=1), right.argsort(axis=1)
        left, right = np.take_along_axis(left, by_left, 1), np.take_along_axis(right, by_right, 1)
        rows, cells = [], []
        for step in range(left.shape[1]):
            going = np.flatnonzero(left[:, step] <= self.reach)
            if not len(going):
                break
            n = (right[going] <= (self.reach - left[going, step])[:, None]).sum(axis=1)
            row = np.repeat(going, n)
            rank = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            rows.append(row)
            cells.append(self._cell(unit, by_left[row, step], by_right[row, rank]))
        return home, np.concatenate(rows), np.concatenate(cells)

    @staticmethod
    def _cell(unit: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (unit.shape[1] << 40) + (left << 20) + right


def grids(table: DataFrame, similarity: float) -> dict[int, Grid]:
    """A grid for each length of vector in a sample; rarer lengths have one cell each."""
    total = max(table.count(), 1)
    chosen = table.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(total)) < SAMPLE).limit(2 * SAMPLE).select("embedding").toArrow()
    rng, out = np.random.default_rng(0), {}
    for n, (rows, vectors) in by_length(chosen["embedding"]).items() if chosen.num_rows else ():
        k = int(math.sqrt(total * len(rows) / chosen.num_rows / IN_CELL))
        if n > 1 and k > 1:
            out[n] = Grid.of(unit_rows(vectors), min(k, CODES, len(rows)), similarity, rng)
    return out


BALLS = {"ball": "long", "home": "long", "visits": "array<long>", "low": "long", "weight": "long", "radius": "double",
         "centre": "binary", "members": "binary", "weights": "binary", "ids": "array<long>", "places": "array<int>"}
ARROW = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}


def close_together(unit: np.ndarray, angle: float) -> Iterator[np.ndarray]:
    """Rows in groups of which each has one row within ``angle`` of all others."""
    for a in range(0, len(unit), TOGETHER):
        part = unit[a:a + TOGETHER]
        near = part @ part.T >= math.cos(angle)
        free = np.ones(len(part), dtype=bool)
        for i in np.flatnonzero(near.sum(axis=1) > 1).tolist():
            if free[i]:
                group = np.flatnonzero(near[i] & free)
                free[group] = False
                yield a + group
        yield from (a + np.flatnonzero(free))[:, None]


def balls(table: DataFrame, found: dict[int, Grid], limit: float) -> DataFrame:
    """``table`` as balls, one row each: its members' different vectors with their numbers of rows, and ids of all rows."""
    kind = np.float32 if isinstance(table.schema["embedding"].dataType.elementType, FloatType) else np.float64

    def run(batches):
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, out = batch.column("vec_id").to_numpy(), []
            for n, (rows, vectors) in by_length(batch.column("embedding")).items():
                unit = unit_rows(vectors)
                home, row, cell = found.get(n, Grid(np.zeros((1, n // 2)), np.zeros((1, n - n // 2)))).cells(unit)
                order = np.argsort(row, kind="stable")
                visits = np.split(cell[order], np.cumsum(np.bincount(row, minlength=len(unit)))[:-1])
                by_home = np.argsort(home, kind="stable")
                for own in np.split(by_home, np.flatnonzero(np.diff(home[by_home])) + 1):
                    for near in close_together(unit[own], limit / 3) if len(own) > 1 else [np.zeros(1, dtype=np.int64)]:
                        group = own[near]
                        name, number = number, number + 1
                        of = ids[rows[group]]
                        if len(group) == 1:
                            i = group[0]
                            out.append((name, int(home[i]), visits[i], int(of[0]), 1, 0.0, None, vectors[i].astype(kind).tobytes(), None, of, [0]))
                            continue
                        members, places, weights = np.unique(vectors[group], axis=0, return_inverse=True, return_counts=True)
                        centre = unit_rows(unit[group].sum(axis=0)[None])[0]
                        radius = float(np.arccos(np.clip((unit[group] @ centre).min(), -1, 1))) + 1e-7
                        out.append((name, int(home[group[0]]), np.unique(np.concatenate([visits[i] for i in group])), int(of.min()),
                                    len(group), radius, centre.tobytes(), members.astype(kind).tobytes(), weights.astype(np.int64).tobytes(),
                                    of, places.ravel().astype(np.int32)))
            for a in range(0, len(out), 1024):
                yield pa.RecordBatch.from_arrays([pa.array(c, ARROW[t]) for c, t in zip(zip(*out[a:a + 1024]), BALLS.values())], names=list(BALLS))

    return table.mapInArrow(run, ", ".join(f"{c} {t}" for c, t in BALLS.items()))


class Balls:
    """Balls of one length of vectors, side by side."""

    def __init__(self, rows: pa.Table, kind: type):
        self.ball, self.home, self.weight, self.radius = (rows[c].to_numpy() for c in ("ball", "home", "weight", "radius"))
        self.members, self.weights, self.kind = rows["members"], rows["weights"], kind
        self.single = self.radius == 0
        self.centre = np.stack([np.frombuffer(centre.as_buffer(), np.float64) if centre.is_valid else np.frombuffer(only.as_buffer(), kind)
                                for centre, only in zip(rows["centre"], self.members)]).astype(np.float64)
        self.unit = unit_rows(self.centre)

    def __len__(self) -> int:
        return len(self.ball)

    def opened(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Members of a ball, and how many rows each stands for."""
        members = np.frombuffer(self.members[i].as_buffer(), self.kind).reshape(-1, self.unit.shape[1]).astype(np.float64)
        counts = self.weights[i]
        return members, np.frombuffer(counts.as_buffer(), np.int64) if counts.is_valid else np.array([self.weight[i]])


def meeting(residents: Balls, visits: pa.ChunkedArray, visitors: Balls, cell: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(resident, visitor) whose centres are ``least`` alike, unless the same two balls are compared in another place."""
    r, v = np.nonzero(residents.unit @ visitors.unit.T >= least)
    home = visitors.home[v]
    # Two balls of this cell visit each other here; of balls of two cells that visit each other, the lower cell's visit counts.
    homes = np.unique(visitors.home)
    sizes = np.array(visits.combine_chunks().value_lengths())
    there = visits.combine_chunks().flatten().to_numpy()
    at = np.minimum(np.searchsorted(homes, there), len(homes) - 1)
    known = (np.repeat(np.arange(len(sizes)), sizes) * len(homes) + at)[homes[at] == there]
    mutual = np.isin(r * len(homes) + np.searchsorted(homes, home), known)
    kept = np.where(home == cell, visitors.ball[v] < residents.ball[r], ~mutual | (cell < home))
    return r[kept], v[kept]


LINKS = pa.schema([("ball", pa.int64()), ("place", pa.int32()), ("links", pa.int64()), ("root", pa.int64())])


def compared(residents: Balls, visits: pa.ChunkedArray, visitors: Balls, cell: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """Links between balls that meet here: ``links`` of every member of ``ball``, or of the one at ``place``."""
    limit = math.acos(similarity)
    widest = limit + residents.radius.max() + visitors.radius.max()
    r, v = meeting(residents, visits, visitors, cell, math.cos(min(widest, math.pi)) - 1e-9)
    near = cosine(residents.centre[r], visitors.centre[v]) if len(r) else np.zeros(0)
    single = residents.single[r] & visitors.single[v]
    angle, slack = np.arccos(np.clip(near, -1, 1)), residents.radius[r] + visitors.radius[v] + 1e-7
    whole = np.where(single, near >= similarity, angle + slack <= limit)
    linked = whole.copy()
    for i in np.flatnonzero(~single & ~whole & (angle - slack <= limit)).tolist():
        (a, of_a), (b, of_b) = residents.opened(r[i]), visitors.opened(v[i])
        links = unit_rows(a) @ unit_rows(b).T
        close = np.argwhere(np.abs(links - similarity) < 1e-9)
        links = links >= similarity
        if len(close):
            links[close[:, 0], close[:, 1]] = cosine(a[close[:, 0]], b[close[:, 1]]) >= similarity
        linked[i] = links.any()
        for ball, n in ((residents.ball[r[i]], links @ of_b), (visitors.ball[v[i]], of_a @ links)):
            place = np.flatnonzero(n)
            yield link_batch(np.full(len(place), ball), place, n[place], np.full(len(place), ball))
    a, b = r[linked], v[linked]
    # The smallest ball that each one reaches here, as a link of its class.
    of_resident, of_visitor = residents.ball.copy(), visitors.ball.copy()
    while len(a):
        before = of_resident.copy(), of_visitor.copy()
        np.minimum.at(of_visitor, b, of_resident[a])
        np.minimum.at(of_resident, a, of_visitor[b])
        if (before[0] == of_resident).all() and (before[1] == of_visitor).all():
            break
    for side, own, other, weight, root in ((residents, r[whole], v[whole], visitors.weight, of_resident),
                                           (visitors, v[whole], r[whole], residents.weight, of_visitor)):
        n = np.bincount(own, weight[other], len(side)).astype(np.int64)
        has = np.flatnonzero((n > 0) | (root != side.ball))
        yield link_batch(side.ball[has], np.full(len(has), -1), n[has], root[has])


def link_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, LINKS)], schema=LINKS)


def ball_links(stored_balls: DataFrame, similarity: float, kind: type) -> DataFrame:
    """All links between balls, found cell by cell; a cell with many balls is cut into parts of bounded size."""

    def run(batches):
        key, held, residents, visits = None, [], None, None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "part", "visitor")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                rows = batch.slice(a, b - a)
                cell, part, visitor = keys[:, a].tolist() if b > a else (None, None, None)
                if (cell, part) != key:
                    key, held, residents = (cell, part), [], None
                if visitor == 0:
                    held.append(rows)
                elif held:
                    if residents is None:
                        whole = pa.Table.from_batches(held)
                        residents, visits = Balls(whole, kind), whole["visits"]
                    for c in range(0, len(rows), VISITORS):
                        yield from compared(residents, visits, Balls(pa.Table.from_batches([rows.slice(c, VISITORS)]), kind), cell, similarity)

    large = stored_balls.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count(F.lit(1)) / RESIDENTS).alias("parts")).where("parts > 1")
    large = copied_if_small(stored(large, "large_cells"), 200_000)
    carried = ["ball", "home", "weight", "radius", "centre", "members", "weights"]
    own = stored_balls.select(F.col("home").alias("cell"), F.lit(0).alias("visitor"), *carried, "visits").join(large, "cell", "left").withColumn(
        "part", F.pmod(F.xxhash64("ball"), F.coalesce("parts", F.lit(1)))).drop("parts")
    guests = stored_balls.select(F.explode("visits").alias("cell"), F.lit(1).alias("visitor"), *carried).join(large, "cell", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
    rows = own.unionByName(guests, allowMissingColumns=True)
    return rows.repartition("cell", "part").sortWithinPartitions("cell", "part", "visitor").mapInArrow(
        run, "ball long, place int, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """Which vectors are nearly the same: how many others each links with, and its class.

    ``vectors`` has ``vec_id`` and ``embedding``; two rows link when their cosine in double precision is at least
    ``similarity`` (above 0). Returns for every row ``vec_id``; ``n_links``, the other rows that it links with directly;
    ``component_id``, the smallest vec_id that it reaches by links, itself included; ``kept``, whether that is its own.

    No pair below the limit is linked. Pairs right at it are found with a chance of about RECALL, closer ones more often.
    Null vectors, those of zeros and those with null or non-finite components link with nothing, and neither do rows
    without vec_id, which are kept. Vectors of different lengths don't link. Repeated rows have a row each and link with
    each other. Other columns are ignored.
    """
    table = vectors.select(F.col("vec_id").cast("long"), "embedding")
    usable = F.col("vec_id").isNotNull() & finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    kind = np.float32 if isinstance(table.schema["embedding"].dataType.elementType, FloatType) else np.float64
    linkable = table.where(usable)
    made = stored(balls(linkable, grids(linkable, similarity), math.acos(similarity)), "balls")
    links = stored(ball_links(made, similarity, kind), "links")
    edges = links.where("ball != root").select("ball", "root").distinct()
    classes = stored(connected_components(edges, "ball", "root").withColumnRenamed("node", "ball").join(
        made.select("ball", "low"), "ball"), "classes")
    lowest = stored(classes.groupBy("component").agg(F.min("low").alias("smallest")), "lowest")
    smallest = classes.join(copied_if_small(lowest), "component").select("ball", "smallest")
    of_ball = links.where("place < 0").groupBy("ball").agg(F.sum("links").alias("of_ball"))
    of_place = links.where("place >= 0").groupBy("ball", "place").agg(F.sum("links").alias("of_place"))
    rows = made.select("ball", "low", "weight", F.explode(F.arrays_zip("ids", "places")).alias("row")).select(
        "ball", "low", "weight", F.col("row.ids").alias("vec_id"), F.col("row.places").alias("place"))
    none = F.lit(0).cast("long")
    counted = rows.join(smallest, "ball", "left").join(of_ball, "ball", "left").join(of_place, ["ball", "place"], "left").select(
        "vec_id", (F.col("weight") - 1 + F.coalesce("of_ball", none) + F.coalesce("of_place", none)).alias("n_links"),
        F.coalesce("smallest", "low").alias("component_id"))
    alone = table.where(~usable).select("vec_id", none.alias("n_links"), F.col("vec_id").alias("component_id"))
    return counted.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
