"""Words and word shingles of whole Arrow text columns as 64-bit hashes, without a Python object per word.

Words are runs of characters other than the six ASCII white-space characters;
A-Z count as a-z. A column is cut into runs of whole rows of about one
megabyte, so memory does not depend on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# An odd base has an inverse modulo 2^64, so a word's hash can be moved to its own first byte.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word; a one-to-one mapping."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


_CODE = mix(np.arange(1, 257, dtype=U64))
_CODE[65:91] = _CODE[97:123]
_CODE[_SPACE] = 0
_ORDER = mix(np.arange(1001, 1065, dtype=U64)) | U64(1)


def _powers(base: int, n: int, known: dict = {}) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept per process."""
    have = known.get(base)
    if have is None or len(have) < n:
        grown = np.full(max(n, SLICE_BYTES), base, dtype=U64)
        grown[0] = 1
        known[base] = have = np.multiply.accumulate(grown)
    return have[:n]


@dataclass
class Words:
    """Words of some rows: row ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    first_row: int
    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray  # byte positions within the slice
    ends: np.ndarray
    row_starts: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows together, and where each row begins; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or len(offsets) < 2:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of every row, in runs of whole rows of about ``slice_bytes``; work on a run takes many times its size."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield _words(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def _words(first_row: int, data: np.ndarray, rows: np.ndarray) -> Words:
    none = np.zeros(0, dtype=np.int64)
    if not len(data):
        return Words(first_row, none.astype(U64), np.zeros(len(rows), dtype=np.int64), none, none, rows, data)
    word = ~_SPACE[data]
    after = np.ones(len(data) + 1, dtype=bool)  # a word may begin here: after white space or a row's end
    after[1:] = ~np.append(word, False)[:-1]
    after[rows] = True
    starts = np.flatnonzero(word & after[:-1])
    before = np.append(~word[1:], True)
    before[rows[1:][rows[1:] > 0] - 1] = True
    ends = np.flatnonzero(word & before) + 1
    if len(starts):
        sums = np.add.reduceat(_CODE[data] * _powers(_BASE, len(data)), starts)
        hashes = mix(sums * _powers(_INVERSE, len(data))[starts])
    else:
        hashes = none.astype(U64)
    return Words(first_row, hashes, np.searchsorted(starts, rows), starts, ends, rows, data)


def combine(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` hashes from each position on; the last ``k - 1`` positions are cut."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=U64)
    out = hashes[:n] * _ORDER[0]
    for j in range(1, k):
        out += hashes[j:j + n] * _ORDER[j]
    return mix(out)


def shingles(w: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``k`` words, in order, and the rows' offsets.

    A row with fewer words has its whole sequence as one shingle; a row without words has none.
    """
    counts = np.diff(w.offsets)
    short = (counts > 0) & (counts < k)
    at = np.zeros(len(w.hashes), dtype=U64)
    runs = combine(w.hashes, k)
    at[:len(runs)] = runs
    if short.any():
        first, n = w.offsets[:-1][short], counts[short]
        total = _ORDER[k + n]
        for j in range(k - 1):
            has = n > j
            total[has] += w.hashes[first[has] + j] * _ORDER[j]
        at[first] = mix(total)
    kept = np.where(counts >= k, counts - k + 1, short.astype(np.int64))
    position = np.arange(len(at)) - np.repeat(w.offsets[:-1], counts)
    return at[position < np.repeat(kept, counts)], np.concatenate([[0], np.cumsum(kept)])


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values sorted and without repeats, and the rows' new offsets."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][offsets[:-1] < len(values)]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[offsets]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each row's values, modulo 2^64 for hashes."""
    total = np.concatenate([np.zeros(1, dtype=values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[offsets[1:]] - total[offsets[:-1]]


def row_keys(columns: list[np.ndarray], salt: int) -> np.ndarray:
    """One hash per row of several columns of hashes."""
    total = np.full(len(columns[0]), salt + 1, dtype=U64)
    for j, column in enumerate(columns):
        total += column * _ORDER[j]
    return mix(total)


class KeySet:
    """A fixed set of 64-bit hashes; ``find`` gives each value's place in it, or -1.

    A bitmap over the hashes' leading bits settles nearly all values that are absent.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys.astype(U64))
        self.shift = U64(64 - min(26, max(16, len(self.keys).bit_length() + 5)))
        self.seen = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.seen[self.keys >> self.shift] = True

    def find(self, values: np.ndarray) -> np.ndarray:
        out = np.full(len(values), -1, dtype=np.int64)
        if len(self.keys):
            maybe = np.flatnonzero(self.seen[values >> self.shift])
            at = np.minimum(np.searchsorted(self.keys, values[maybe]), len(self.keys) - 1)
            hit = self.keys[at] == values[maybe]
            out[maybe[hit]] = at[hit]
        return out


class WordNumbers:
    """Numbers different words 0, 1, 2, ... as they come, so that work on a word is done once.

    Hashes lie in one sorted array, at 20 bytes a word.
    """

    def __init__(self):
        self.hashes = np.zeros(0, dtype=U64)
        self.numbers = np.zeros(0, dtype=np.int32)  # of each hash
        self.seen = np.zeros(0, dtype=np.int64)  # how often, by number

    def __len__(self) -> int:
        return len(self.hashes)

    def of(self, w: Words, learn: Callable[[list[str]], None]) -> np.ndarray:
        """The number of each word of ``w``; new words go to ``learn`` first, in the order of their numbers."""
        hashes, first, which, n = np.unique(w.hashes, return_index=True, return_inverse=True, return_counts=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = at < len(self)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            data, fresh = w.data.tobytes(), np.flatnonzero(new)
            learn([data[a:b].decode() for a, b in zip(w.starts[first[fresh]].tolist(), w.ends[first[fresh]].tolist())])
            self.numbers = np.insert(self.numbers, at[fresh], np.arange(len(self), len(self) + len(fresh), dtype=np.int32))
            self.hashes = np.insert(self.hashes, at[fresh], hashes[fresh])
            self.seen = np.append(self.seen, np.zeros(len(fresh), dtype=np.int64))
            at = np.searchsorted(self.hashes, hashes)
        number = self.numbers[at]
        self.seen[number] += n
        return number[which]

    def forget_rare(self, most: int) -> np.ndarray:
        """Keep at most ``most`` words, those seen most often; returns their old numbers in the order of the new ones."""
        often = 1
        while (self.seen > often).sum() > most:
            often *= 2
        kept = self.seen > often
        renumbered = np.cumsum(kept, dtype=np.int32) - 1
        stays = kept[self.numbers]
        self.hashes, self.numbers = self.hashes[stays], renumbered[self.numbers[stays]]
        self.seen = self.seen[kept] // 2
        return np.flatnonzero(kept)
