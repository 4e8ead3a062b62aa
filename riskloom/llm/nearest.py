"""Nearest vectors by cosine: whole tiles compared in 8-bit integers first, survivors exactly.

Query vectors are rounded to 8 bits, and so is each tile of candidates. The
product of two rounded tiles gives every similarity with a known error bound.
A candidate whose upper bound lies below a query's k-th best lower bound
cannot be among its k nearest; the few others are computed again in double
precision from the original vectors. Each task merges its tiles into one heap
of k per query, and Spark merges the tasks' heaps.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES_AT_ONCE = 8192
TILE_ROWS, TILE_QUERIES = 4096, 1024


def vectors_by_length(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Length -> (ids, matrix) of the vectors that can be compared: no null, zero or non-finite ones."""
    if isinstance(vectors, pa.ChunkedArray):
        ids, vectors = ids.combine_chunks(), vectors.combine_chunks()
    present = vectors.is_valid().to_numpy(zero_copy_only=False) & ids.is_valid().to_numpy(zero_copy_only=False)
    sizes = np.array(vectors.value_lengths().fill_null(0), dtype=np.int64)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null components become NaN
    begins = np.cumsum(sizes) - sizes
    out = {}
    for n in np.unique(sizes[present & (sizes > 0)]).tolist():
        rows = np.flatnonzero(present & (sizes == n))
        matrix = flat[begins[rows][:, None] + np.arange(n)]
        good = np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1)
        if good.any():
            out[n] = ids.to_numpy(zero_copy_only=False)[rows[good]].astype(np.int64), matrix[good]
    return out


class Rounded:
    """Unit vectors as 8-bit integers times a scale per row, and how far off each row is."""

    def __init__(self, vectors: np.ndarray):
        top = np.abs(vectors).max(axis=1, keepdims=True)
        scaled = vectors / top  # no overflow in the squares, whatever the size of the components
        length = np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
        unit = scaled / length
        self.scale = np.abs(unit).max(axis=1) / 127
        whole = np.rint(unit / self.scale[:, None]).astype(np.int8)
        self.error = np.sqrt(((unit - whole * self.scale[:, None]) ** 2).sum(axis=1))
        # Products of 8-bit integers add up exactly in single precision, where matrix products are fastest.
        self.whole = whole.astype(np.float32)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of rows in double precision; equal rows give equal results wherever they stand."""
    a, b = a / np.abs(a).max(axis=1, keepdims=True), b / np.abs(b).max(axis=1, keepdims=True)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def tile_survivors(queries: Rounded, rows: Rounded, own: np.ndarray, k: int, floor: np.ndarray):
    """(query, row, new floor) of the pairs that may be among a query's k nearest; ``own`` pairs never are.

    ``floor`` is each query's k-th best lower bound from earlier tiles.
    """
    near = (queries.whole @ rows.whole.T) * queries.scale[:, None].astype(np.float32) * rows.scale.astype(np.float32)
    # |q.r - q'.r'| <= |q||r - r'| + |r'||q - q'|, and |r'| <= 1 + |r - r'|; a little more for single precision.
    bound = (rows.error[None, :] + queries.error[:, None] * (1 + rows.error[None, :]) + 1e-5).astype(np.float32)
    low = np.where(own, -np.inf, near - bound)
    if low.shape[1] >= k:
        floor = np.maximum(floor, np.partition(low, -k, axis=1)[:, -k])
    query, row = np.nonzero((near + bound >= floor[:, None]) & ~own)
    return query, row, floor


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of each row whose vec_id is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the cosine in double precision; equal scores go by vec_id. A query with fewer
    candidates has fewer rows. Null vectors, those of zeros, and those with null or non-finite
    components take no part; vectors of different lengths are not compared. Rows that repeat a
    vec_id are candidates of their own, but not for queries with that id; a repeated query counts once.
    Queries go to all tasks in blocks of about 8,192, and every block is compared with all rows.
    """
    table = vectors.select(F.col("vec_id").cast("long"), "embedding")
    queries = table.where((F.col("vec_id") % every == 0) & F.col("embedding").isNotNull()).dropDuplicates(["vec_id"])
    blocks = math.ceil(queries.count() / QUERIES_AT_ONCE)
    found = None
    for b in range(blocks):
        part = _search(table, queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow(), k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _search(table: DataFrame, block: pa.Table, k: int) -> DataFrame:
    """The ``k`` nearest rows per query and task."""
    queries = vectors_by_length(block["vec_id"], block["embedding"]) if block.num_rows else {}

    def run(batches):
        tiles = [(n, ids[a:a + TILE_QUERIES], m[a:a + TILE_QUERIES], Rounded(m[a:a + TILE_QUERIES]))
                 for n, (ids, m) in queries.items() for a in range(0, len(ids), TILE_QUERIES)]
        floors = [np.full(len(t[1]), -np.inf, dtype=np.float32) for t in tiles]
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for a in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(a, TILE_ROWS)
                by_length = vectors_by_length(part.column("vec_id"), part.column("embedding"))
                rounded = {n: Rounded(m) for n, (_, m) in by_length.items()}
                for t, (n, query_ids, matrix, whole) in enumerate(tiles):
                    if n not in by_length:
                        continue
                    ids, rows = by_length[n]
                    q, r, floors[t] = tile_survivors(whole, rounded[n], query_ids[:, None] == ids[None, :], k, floors[t])
                    for b in range(0, len(q), 1 << 16):
                        _merge(heaps, k, query_ids[q[b:b + (1 << 16)]], ids[r[b:b + (1 << 16)]],
                               cosine(matrix[q[b:b + (1 << 16)]], rows[r[b:b + (1 << 16)]]))
        found = [(q, -negative, score) for q, heap in heaps.items() for score, negative in heap]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
            names=["query_id", "vec_id", "score"])

    return table.mapInArrow(run, "query_id long, vec_id long, score double")


def _merge(heaps: dict[int, list], k: int, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
    """Keep each query's k best (score, -id) in its heap; only a query's k best new pairs are looked at."""
    order = np.lexsort((ids, -scores, queries))
    queries, ids, scores = queries[order], ids[order], scores[order]
    first = np.flatnonzero(np.append(True, queries[1:] != queries[:-1])) if len(queries) else []
    place = np.arange(len(queries)) - np.repeat(first, np.diff(np.append(first, len(queries)))) if len(queries) else []
    best = np.asarray(place) < k
    for query, vec, score in zip(queries[best].tolist(), ids[best].tolist(), scores[best].tolist()):
        heap = heaps.setdefault(query, [])
        if len(heap) < k:
            heapq.heappush(heap, (score, -vec))
        else:
            heapq.heappushpop(heap, (score, -vec))
