"""Exact nearest-neighbour search that leaves the index where it lies.

Queries go to the index in blocks, which are small, and every task keeps the best ``k`` rows per query of what it reads.
Neither side is shuffled or copied per block; only the tasks' best rows meet again.

An index that is searched often is stored by cluster: one folder for each centroid, and beside them the centroids with the
widest angle of any of their rows. A query first looks into the cluster nearest to it. The k-th best row there tells how
near a row must be to count, and by the triangle inequality whole clusters lie further away than that. Their folders are
not read, or not compared with that query, and the result is the same as without clusters, ties included.

Within a cluster, rows lie in short runs of similar vectors. The largest and smallest value of each component in a run
bound the similarity of all its rows, so most runs are passed over after one product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.vectors import TRIGRAMS, Embedder, matrix, pair_schema, rank_top_k, unit, usable

QUERIES_AT_ONCE = 65_536  # the index is read twice for each block
NUMBERS_AT_ONCE = 1 << 24  # in the vectors of a block
TILE_ROWS, TILE_QUERIES = 4096, 1024
RUN_ROWS = 16
MOST_CLUSTERS = 2048
ROWS_IN_FILE = 1_000_000
TRAINED_ON = 32_768
CLUSTERS = "cluster int, centroid array<double>, radius double"


@dataclass
class StoredIndex:
    """Rows (id, vec as bytes, payload, run, cluster) in one folder per cluster, and a few numbers about each cluster."""

    rows: DataFrame
    names: np.ndarray
    centroids: np.ndarray
    radius: np.ndarray  # the widest angle between the centroid and a row
    embedder: Embedder = TRIGRAMS  # of names that are looked up

    def in_reach(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """Whether any row of each cluster can be as similar to each query as its ``floor``."""
        reach = np.zeros((len(queries), len(self.names)), dtype=bool)
        for a in range(0, len(queries), TILE_QUERIES):
            angles = np.arccos(np.clip(unit(queries[a:a + TILE_QUERIES].astype(np.float64)) @ self.centroids.T, -1, 1))
            reach[a:a + TILE_QUERIES] = np.cos(np.clip(angles - self.radius, 0, None)) + 1e-6 >= floor[a:a + TILE_QUERIES, None]
        return reach


def store_by_cluster(rows: DataFrame, path: str, centroids: np.ndarray | None = None) -> None:
    """Write (id, vec, ...) to a new folder ``path`` for ``open_index``; rows without a vector are left out.

    Centroids that are not given are trained on about TRAINED_ON rows. They decide what an exact search reads, not what it finds.
    """
    rows = usable(rows, "vec")
    n = max(rows.count(), 1)
    if centroids is None:
        sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(n)) < TRAINED_ON).limit(2 * TRAINED_ON).select("vec").toPandas()
        centroids = _centroids(unit(matrix(sample["vec"])) if len(sample) else np.zeros((0, 1)), min(MOST_CLUSTERS, max(1, math.isqrt(n) // 2)))
    placed = with_cluster(rows, centroids)
    # A large cluster is written by several tasks. Equal vectors lie together, and a search compares them once.
    part = F.pmod(F.xxhash64("vec"), F.lit(math.ceil(n / ROWS_IN_FILE)))
    in_runs = with_run(placed.repartition("cluster", part).sortWithinPartitions("cluster", "vec", "id"), centroids.shape[1])
    in_runs.sortWithinPartitions("cluster", "run", "vec", "id").write.partitionBy("cluster").parquet(f"{path}/rows")
    written = rows.sparkSession.read.schema(placed.schema).parquet(f"{path}/rows")
    found = written.groupBy("cluster").agg(F.max("angle").alias("radius")).toPandas()
    found.insert(1, "centroid", [centroids[c].tolist() for c in found["cluster"]])
    rows.sparkSession.createDataFrame(found, CLUSTERS).coalesce(1).write.parquet(f"{path}/clusters")


def _centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` unit vectors in the midst of a sample, by k-means."""
    centroids = sample[np.random.default_rng(0).permutation(len(sample))[:k]]
    for _ in range(6 if len(sample) else 0):
        near = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, sample)
        centroids = np.where(sums.any(axis=1, keepdims=True), unit(sums), centroids)
    return centroids


def open_index(spark: SparkSession, path: str, schema: T.StructType) -> StoredIndex:
    """The index that ``store_by_cluster`` wrote to ``path`` from rows with ``schema``."""
    clusters = spark.read.schema(CLUSTERS).parquet(f"{path}/clusters").orderBy("cluster").toPandas()
    rows = spark.read.schema(stored_schema(schema, T.StructField("run", T.LongType()), T.StructField("cluster", T.IntegerType()))).parquet(
        f"{path}/rows")
    return StoredIndex(rows, clusters["cluster"].to_numpy(), matrix(clusters["centroid"]), clusters["radius"].to_numpy())


def stored_schema(schema: T.StructType, *added: T.StructField) -> T.StructType:
    """The schema of stored rows, whose vectors are kept as the bytes of their numbers: these are read and sorted faster than arrays."""
    return T.StructType([*(T.StructField("vec", T.BinaryType()) if f.name == "vec" else f for f in schema.fields), *added])


def numbers(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of a column without NULLs, all of the given length, whether it holds arrays or their bytes."""
    if not pa.types.is_binary(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int32)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros((0, length), dtype=np.float32)
    kind = np.float32 if ends[1] - ends[0] == 4 * length else np.float64
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]].view(kind).reshape(-1, length)


def with_cluster(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``rows`` with ``vec`` as bytes, ``cluster``, the number of the centroid nearest to it, and ``angle``, how far off it is."""
    length, at = centroids.shape[1], rows.columns.index("vec")

    def run(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(a, TILE_ROWS)
                own = numbers(part.column("vec"), length)
                own = np.ascontiguousarray(own, dtype=np.float32 if own.dtype == np.float32 else np.float64)
                near = unit(own.astype(np.float64)) @ centroids.T
                ends = np.arange(len(own) + 1, dtype=np.int32) * own.itemsize * length
                columns = part.columns
                columns[at] = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(ends), pa.py_buffer(own)])
                angle = np.arccos(np.clip(near.max(axis=1), -1, 1)) + 1e-9
                yield pa.RecordBatch.from_arrays([*columns, pa.array(near.argmax(axis=1).astype(np.int32)), pa.array(angle)],
                                                 names=[*part.schema.names, "cluster", "angle"])

    return rows.mapInArrow(run, stored_schema(rows.schema, T.StructField("cluster", T.IntegerType()), T.StructField("angle", T.DoubleType())))


def with_run(rows: DataFrame, length: int) -> DataFrame:
    """``rows``, sorted by ``cluster`` and ``vec``, with ``run``: a number shared by up to RUN_ROWS different, similar vectors."""

    def add(batches):
        n = 0
        for batch in batches:
            clusters, vectors = batch.column("cluster").to_numpy(), numbers(batch.column("vec"), length)
            run = np.zeros(len(clusters), dtype=np.int64)
            for c in np.unique(clusters).tolist():
                there = np.flatnonzero(clusters == c)
                own = vectors[there]
                copy_of = np.cumsum(np.append(False, (own[1:] != own[:-1]).any(axis=1)))
                different = own[np.append(True, copy_of[1:] != copy_of[:-1])].astype(np.float64)
                part = similar_parts(unit(np.nan_to_num(different, posinf=0, neginf=0)).astype(np.float32))
                run[there] = n + part[copy_of]
                n += part.max() + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(run)], names=[*batch.schema.names, "run"])

    return rows.mapInArrow(add, T.StructType([*rows.schema.fields, T.StructField("run", T.LongType())]))


def similar_parts(units: np.ndarray) -> np.ndarray:
    """A part's number for each unit vector, by halving until no part has more than RUN_ROWS."""
    found, n, parts = np.zeros(len(units), dtype=np.int64), 0, [np.arange(len(units))]
    while parts:
        part = parts.pop()
        if len(part) <= RUN_ROWS:
            found[part], n = n, n + 1
            continue
        own = units[part]
        a = own[(own @ own[0]).argmin()]
        b = own[(own @ a).argmin()]
        for _ in range(3):
            nearer = own @ (a - b) > 0
            if nearer.all() or not nearer.any():
                break
            a, b = unit(np.stack([own[nearer].mean(axis=0), own[~nearer].mean(axis=0)]))
        side = own @ (a - b)
        order, least = side.argsort(), len(part) // 8
        cut = min(max(int((side <= 0).sum()), least), len(part) - least)
        parts += [part[order[:cut]], part[order[cut:]]]
    return found


def knn_exact(queries: DataFrame, index: DataFrame | StoredIndex, k: int = 5, exclude_self: bool = False,
              payload: list[str] | None = None, block_rows: int | None = None) -> DataFrame:
    """Exact top-k by cosine for every query row.

    ``queries`` has columns (qid, vec array); ``index`` has (id bigint, vec array, *payload). Returns
    (qid, rank, id, similarity, *payload) with ties broken by id ascending; queries or index rows with NULL or
    empty vectors take no part, and vectors of different lengths are not compared. ``exclude_self`` leaves out
    rows whose id is the query's.
    """
    return _nearest(queries, index, k, exclude_self, payload or [], block_rows)


def knn_probed(queries: DataFrame, index: StoredIndex, k: int = 5, exclude_self: bool = False, payload: list[str] | None = None,
               probes: int = 8, block_rows: int | None = None) -> DataFrame:
    """Approximate top-k, as ``knn_exact`` returns it, of the rows in the ``probes`` clusters nearest to each query."""
    return _nearest(queries, index, k, exclude_self, payload or [], block_rows, probes)


def _nearest(queries: DataFrame, index: DataFrame | StoredIndex, k: int, exclude_self: bool, payload: list[str], block_rows: int | None,
             probes: int | None = None) -> DataFrame:
    q = usable(queries.select("qid", "vec"), "vec").checkpoint()
    stored = isinstance(index, StoredIndex)
    rows = index.rows if stored else usable(index.select("id", "vec", *payload), "vec")
    n, length = q.agg(F.count("vec"), F.max(F.size("vec"))).first()
    blocks = math.ceil(n / (block_rows or max(1, min(QUERIES_AT_ONCE, NUMBERS_AT_ONCE // (length or 1)))))
    if blocks > 1 and not stored:
        rows = rows.checkpoint()  # read once per block
    found = [rows.sparkSession.createDataFrame([], pair_schema(q, rows, payload))]
    for b in range(blocks):
        block = q.where(F.pmod(F.xxhash64("qid"), F.lit(blocks)) == b).toPandas()
        for _, same in block.groupby(block["vec"].map(len)):
            ids, vectors = same["qid"].to_numpy(), np.stack(same["vec"].to_list())  # in the column's own precision
            if not stored:
                found.append(best_rows(rows, ids, vectors, k, exclude_self, payload))
            elif vectors.shape[1] == index.centroids.shape[-1]:
                found += _near_clusters(index, ids, vectors, k, exclude_self, payload, probes)
    return rank_top_k(reduce(DataFrame.unionByName, found), k).select("qid", "rank", "id", "similarity", *payload)


def knn_within(rows: DataFrame, path: str, k: int = 5) -> DataFrame:
    """Exact top-k of the other rows for every row of (id, vec), as ``knn_exact`` returns it.

    The rows are first laid out by cluster below the new folder ``path``, once for each length of vectors.
    """
    rows = usable(rows.select("id", "vec"), "vec").checkpoint()
    found = [knn_exact(rows.limit(0).withColumnRenamed("id", "qid"), rows, k, True)]
    for length in sorted(r[0] for r in rows.select(F.size("vec")).distinct().collect()):
        same = rows.where(F.size("vec") == length)
        store_by_cluster(same, f"{path}/{length}")
        found.append(knn_exact(same.withColumnRenamed("id", "qid"), open_index(rows.sparkSession, f"{path}/{length}", rows.schema), k, True))
    return reduce(DataFrame.unionByName, found)


def _near_clusters(index: StoredIndex, ids: np.ndarray, vectors: np.ndarray, k: int, exclude_self: bool,
                   payload: list[str], probes: int | None = None) -> list[DataFrame]:
    """Hits in each query's most promising cluster, and in those others that can still hold one of its ``k`` best.

    With ``probes``, no more than that many clusters are looked into for a query.
    """
    first = np.zeros((len(ids), len(index.names)), dtype=bool)
    order = nearest_first(vectors, index.centroids, probes or 1)
    first[np.arange(len(ids)), order[:, 0]] = True
    near = _in_clusters(index, first, ids, vectors, k, exclude_self, payload).checkpoint()
    # The k-th best similarity so far, for queries that have k hits.
    kth = rank_top_k(near, k).where(F.col("rank") == k).select("qid", "similarity").toPandas()
    floor = pd.Series(ids).map(dict(zip(kth["qid"], kth["similarity"]))).fillna(-np.inf).to_numpy(dtype=np.float64)
    others = index.in_reach(vectors, floor) & ~first
    if probes:
        probed = np.zeros_like(first)
        np.put_along_axis(probed, order, True, axis=1)
        others &= probed
    return [near, _in_clusters(index, others, ids, vectors, k, exclude_self, payload, floor).checkpoint()]


def nearest_first(vectors: np.ndarray, centroids: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` centroids nearest to each vector, in slices that bound the memory."""
    found = [np.zeros((0, min(n, len(centroids))), dtype=np.int64)]
    for a in range(0, len(vectors), TILE_QUERIES):
        near = unit(vectors[a:a + TILE_QUERIES].astype(np.float64)) @ centroids.T
        found.append(near.argmax(axis=1)[:, None] if n == 1 else np.argsort(-near, axis=1, kind="stable")[:, :n])
    return np.concatenate(found)


def _in_clusters(index: StoredIndex, compared: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, exclude_self: bool,
                 payload: list[str], floor: np.ndarray | None = None) -> DataFrame:
    """Search only the folders of clusters that some query is ``compared`` with."""
    wanted = {int(index.names[c]): np.packbits(compared[:, c]) for c in np.flatnonzero(compared.any(axis=0)).tolist()}
    return best_rows(index.rows.where(F.col("cluster").isin(list(wanted))), ids, vectors, k, exclude_self, payload, wanted, floor)


def best_rows(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int, exclude_self: bool, payload: list[str],
              wanted: dict[int, np.ndarray] | None = None, floor: np.ndarray | None = None) -> DataFrame:
    """The best ``k`` of ``rows`` per query and task; rows of a cluster meet only the queries whose bits are set in ``wanted``.

    With ``floor``, only rows at least that similar to the query are of interest.
    """
    least = np.full(len(ids), -np.inf) if floor is None else floor

    def run(batches):
        queries, everyone, lowest = Rows(vectors), np.arange(len(ids)), least.copy()
        best, waiting, n_waiting = pd.DataFrame(), [], 0

        def merged() -> pd.DataFrame:
            hits = pd.concat([best, *waiting]).sort_values(["q", "similarity", "id"], ascending=[True, False, True])
            place = hits.groupby("q").cumcount()
            last = hits[place == k - 1]
            lowest[last["q"]] = last["similarity"]
            return hits[place < k]

        for batch in batches:
            for a in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(a, TILE_ROWS)
                if not pa.types.is_binary(part.column("vec").type):  # stored vectors all have one length
                    part = part.filter(pa.array(np.asarray(part.column("vec").value_lengths()) == vectors.shape[1]))
                own = numbers(part.column("vec"), vectors.shape[1])
                i_ids = part.column("id").to_numpy()
                clusters = part.column("cluster").to_numpy() if wanted is not None else np.zeros(len(part))
                runs = part.column("run").to_numpy() if "run" in part.schema.names else np.arange(len(part)) // RUN_ROWS
                for c in np.unique(clusters).tolist():
                    there = np.flatnonzero(clusters == c)
                    asking = everyone if wanted is None else np.flatnonzero(np.unpackbits(wanted[c], count=len(ids)))
                    group = Copies(own[there], i_ids[there], k, runs[there])
                    fresh = np.isneginf(lowest[asking])
                    for some in (*_slices(asking[fresh], TILE_QUERIES), *_slices(asking[~fresh], 8 * TILE_QUERIES)):
                        q, at, similarity = group.hits(queries, some, ids if exclude_self else None, lowest, k)
                        if len(q):
                            taken = part.take(pa.array(there[at]))
                            waiting.append(pd.DataFrame({"q": q, "id": i_ids[there[at]], "similarity": similarity}
                                                        | {c: taken.column(c).to_pandas() for c in payload}))
                            n_waiting += len(q)
                if n_waiting > len(ids):
                    best, waiting, n_waiting = merged(), [], 0
        if waiting:
            best = merged()
        if len(best):
            columns = [pa.array(ids[best["q"]]), *(pa.array(best[c]) for c in ("id", "similarity")),
                       *(pa.array(best[c], from_pandas=True) for c in payload)]
            yield pa.RecordBatch.from_arrays(columns, names=["qid", "id", "similarity", *payload])

    kind = T.StringType() if ids.dtype == object else T.LongType()
    schema = T.StructType([T.StructField("qid", kind), T.StructField("id", T.LongType()), T.StructField("similarity", T.DoubleType()),
                           *(rows.schema[c] for c in payload)])
    return rows.mapInArrow(run, schema)


def _slices(x: np.ndarray, n: int) -> list[np.ndarray]:
    return [x[a:a + n] for a in range(0, len(x), n)]


class Rows:
    """Vectors with their squared lengths, and as 32-bit unit vectors, whose products are fast and nearly right."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.squares = np.concatenate([np.zeros(0), *(
            np.einsum("ij,ij->i", x, x) for x in (vectors[a:a + TILE_ROWS].astype(np.float64) for a in range(0, len(vectors), TILE_ROWS)))])
        with np.errstate(invalid="ignore", divide="ignore"):
            # A vector of zeros is near nothing.
            self.units = (vectors / np.where(self.squares > 0, np.sqrt(self.squares), np.nan)[:, None]).astype(np.float32)
        self.error = (vectors.shape[1] + 8) * float(np.finfo(np.float32).eps)  # the most that a product can be off


class Copies:
    """Rows of which neighbours with equal vectors are compared once, and whole ``runs`` of neighbours passed over."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, k: int, runs: np.ndarray | None = None):
        run = np.cumsum(np.append(False, (vectors[1:] != vectors[:-1]).any(axis=1)))
        self.order = np.lexsort((ids, run))
        self.ids = ids[self.order]
        new = np.append(True, run[1:] != run[:-1])
        self.starts = np.flatnonzero(new)
        # Ties go by id, so of equal vectors those with the k + 1 smallest ids are enough, one of which may be the query's own.
        number = np.cumsum(new | np.append(True, self.ids[1:] != self.ids[:-1]))
        self.length = np.add.reduceat((number - number[self.starts][run] <= k).astype(np.int64), self.starts)
        self.one_id = number[np.append(self.starts[1:], len(new)) - 1] == number[self.starts]
        self.rows = Rows(vectors[self.order[self.starts]])
        of = np.arange(len(self.starts)) // RUN_ROWS if runs is None else runs[self.order[self.starts]]
        self.runs = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        # A vector of zeros has no direction and is left out of the bounds.
        self.high, self.low = (f.reduceat(self.rows.units, self.runs, axis=0) for f in (np.fmax, np.fmin))

    def close(self, units: np.ndarray, least: np.ndarray, error: float) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) for all rows whose similarity to a query may be its ``least`` or more."""
        ends = np.append(self.runs[1:], len(self.starts))
        bound = self.high @ np.maximum(units, 0).T
        if (units < 0).any():
            bound += self.low @ np.minimum(units, 0).T
        # The bounds of a run are longer than a unit vector, and their products can be off by as much more.
        reached = bound >= (least - error * math.sqrt(2 * (ends - self.runs).max())).astype(np.float32)
        least = (least - error).astype(np.float32)
        if reached.mean() > 0.3:  # then it is faster to compare all
            parts = [(np.arange(a, min(a + TILE_QUERIES, len(units))), 0, len(self.starts)) for a in range(0, len(units), TILE_QUERIES)]
        else:
            parts = [(np.flatnonzero(reached[r]), self.runs[r], ends[r]) for r in np.flatnonzero(reached.any(axis=1)).tolist()]
        found = [np.zeros((2, 0), dtype=np.int64)]
        for q, a, b in parts:
            i, at = np.divmod(np.flatnonzero(units[q] @ self.rows.units[a:b].T >= least[q, None]), b - a)
            found.append(np.stack([q[i], at + a]))
        q, at = np.concatenate(found, axis=1)
        return q, at

    def hits(self, queries: Rows, asking: np.ndarray, own_ids: np.ndarray | None, lowest: np.ndarray, k: int):
        """(query, row, similarity) of rows that may be among the best ``k`` of the queries ``asking``."""
        units, least = queries.units[asking], lowest[asking]
        fresh = np.flatnonzero(np.isneginf(least))
        if len(fresh):
            near = units @ self.rows.units.T
            if near.shape[1] > k:
                some = np.where(np.isnan(near[fresh]), -np.inf, near[fresh])
                if own_ids is not None:
                    some[self.one_id & (own_ids[asking[fresh], None] == self.ids[self.starts])] = -np.inf
                least[fresh] = np.partition(some, -k, axis=1)[:, -k] - queries.error
            q, at = np.divmod(np.flatnonzero(near >= (least - queries.error).astype(np.float32)[:, None]), max(near.shape[1], 1))
        else:
            q, at = self.close(units, least, queries.error)
        q = asking[q]
        # What comes close is worked out pair by pair in double precision.
        exact = np.concatenate([np.zeros(0), *(
            np.einsum("ij,ij->i", queries.vectors[r].astype(np.float64), self.rows.vectors[c].astype(np.float64))
            / np.sqrt(queries.squares[r] * self.rows.squares[c])
            for r, c in ((q[a:a + (1 << 16)], at[a:a + (1 << 16)]) for a in range(0, len(q), 1 << 16)))])
        good = exact >= lowest[q]
        q, at, exact = q[good], at[good], exact[good]
        length = self.length[at]
        place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + np.repeat(self.starts[at], length)
        q, exact = np.repeat(q, length), np.repeat(exact, length)
        if own_ids is not None:
            other = own_ids[q] != self.ids[place]
            q, place, exact = q[other], place[other], exact[other]
        return q, self.order[place], exact
