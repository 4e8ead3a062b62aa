"""Short test items inside long documents: MinHash containment by size, checked exactly.

An item is contained when at least ``percent`` hundredths of its word shingles
occur in the document. A MinHash of a whole long document says nothing about a
short passage in it. So items are split by size, and for each size class a
document is cut into blocks no longer than an item: the smallest hash of an
item's shingles is then also the smallest of the block that holds it, in one
of a few dozen hash orders almost surely. Documents with such a block are
compared with all items exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import wordhash
from riskloom.llm.wordhash import U64, KeySet, mix

ORDERS = 48
ITEMS_AT_ONCE = 20_000


class Items:
    """Test items prepared for search: shingle lists, and smallest hashes by size class."""

    def __init__(self, ids: list, texts: pa.Array, words: int):
        self.ids = ids
        sets, sizes = [np.zeros(0, dtype=U64)], []
        for w in wordhash.words(texts):
            values, offsets = wordhash.distinct(*wordhash.shingles(w, words))
            sets.append(values)
            sizes.append(np.diff(offsets))
        values, self.sizes = np.concatenate(sets), np.concatenate([*sizes, np.zeros(0, dtype=np.int64)])
        order = np.argsort(values, kind="stable")
        self.shingles = KeySet(values)
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        self.lists = np.searchsorted(values[order], np.append(self.shingles.keys, U64(2**64 - 1)))
        self.lists[-1] = len(values)
        self.orders = mix(np.arange(1, ORDERS + 1, dtype=U64)) | U64(1)
        offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.classes: list[tuple[int, KeySet]] = []
        for power in range(64):
            mine = np.flatnonzero((self.sizes > (1 << power) // 2) & (self.sizes <= 1 << power))
            if len(mine):
                parts = [values[offsets[i]:offsets[i + 1]] for i in mine]
                keys = [self._keys(k, np.array([(p * a).min() for p in parts])) for k, a in enumerate(self.orders)]
                self.classes.append((max(1, (1 << power) // 2), KeySet(np.concatenate(keys))))

    @staticmethod
    def _keys(order: int, smallest: np.ndarray) -> np.ndarray:
        """Keys under which a size class holds the smallest hashes of all orders together."""
        return mix(smallest + U64(order))

    def candidates(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows with a block whose smallest hash is that of an item of its size, in any order."""
        found = np.zeros(len(offsets) - 1, dtype=bool)
        n = np.diff(offsets)
        for size, keys in self.classes:
            blocks = -(-n // size)
            row = np.repeat(np.arange(len(n)), blocks)
            first = np.cumsum(blocks) - blocks
            starts = offsets[:-1][row] + (np.arange(len(row)) - first[row]) * size
            if not len(starts):
                continue
            for k, a in enumerate(self.orders):
                found[row[keys.find(self._keys(k, np.minimum.reduceat(values * a, starts))) >= 0]] = True
        return np.flatnonzero(found)

    def contained(self, values: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Items of which a document with these shingles holds enough, and the shares."""
        at = np.unique(self.shingles.find(values))
        at = at[at >= 0]
        lists = [self.owner[self.lists[i]:self.lists[i + 1]] for i in at]
        shared = np.bincount(np.concatenate(lists), minlength=len(self.sizes)) if lists else np.zeros(len(self.sizes))
        items = np.flatnonzero((self.sizes > 0) & (100 * shared >= percent * self.sizes))
        return items, shared[items] / self.sizes[items]


def contaminated(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, containment) for every test item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``. An item with fewer than
    ``words`` words is found only in documents that consist of it. Null texts and texts without
    words hold and are nothing. Repeated items and documents each have their rows; other columns
    are ignored. Items are taken in blocks of about 20,000, and each block is compared with all
    documents, so no task holds more of them than that.
    """
    spark = docs.sparkSession
    items = items.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = math.ceil(items.count() / ITEMS_AT_ONCE)
    found = [_search(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).toArrow(), words, percent)
             for b in range(blocks)]
    out = found[0] if found else spark.createDataFrame([], "doc_id long, item_id long, containment double")
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search(docs: DataFrame, block: pa.Table, words: int, percent: int) -> DataFrame:
    ids, texts = block["item_id"].to_pylist(), block["text"].combine_chunks()

    def run(batches):
        items = Items(ids, texts, words)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            rows: list[tuple] = []
            for w in wordhash.words(batch.column("text")):
                values, offsets = wordhash.shingles(w, words)
                for i in items.candidates(values, offsets).tolist():
                    which, share = items.contained(values[offsets[i]:offsets[i + 1]], percent)
                    doc = doc_ids[w.first_row + i].as_py()
                    rows += [(doc, items.ids[k], s) for k, s in zip(which.tolist(), share.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                names=["doc_id", "item_id", "containment"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, item_id long, containment double")
