"""Passages that repeat across documents, wherever they stand in a text.

Texts are cut into paragraphs by their own words: a cut falls where a word
pair's hash is the smallest nearby, so the same passage is cut alike in every
document, even in the middle of a line. Paragraphs whose shingle sets collide
in a MinHash band are candidates, and ``setlinks`` checks them exactly.
Paragraphs of one class follow each other in runs; runs that are long enough
are reported, and all but the first document of a class can lose them.

Shared stretches begin and end within paragraphs, and short ones hold no whole
paragraph. Equal words are therefore also found window by window: each window
of the least length that counts is marked by the smallest hash of its shorter
runs of words, and only windows whose mark several documents have are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import setlinks, wordhash
from riskloom.llm.wordhash import U64, mix
from riskloom.sources.tables import stored

REACH = 5  # a cut's hash is the smallest of this many positions to either side
SHINGLE = 5


ROWS = 2  # hashes in a band


def bands_for(percent: int, recall: float) -> int:
    """Bands with which sets of the given similarity collide that surely in one of them at least."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** ROWS + 1e-12)))


def paragraphs(w: wordhash.Words) -> tuple[wordhash.Words, np.ndarray]:
    """The paragraphs of some rows, as rows of their own, and the row that each is of."""
    n = len(w.hashes)
    order = np.full(n + 2 * REACH, np.iinfo(np.uint64).max, dtype=U64)
    pairs = wordhash.combine(w.hashes, 2)
    order[REACH:REACH + len(pairs)] = pairs
    inner = order[REACH:REACH + n]
    cut = np.ones(n, dtype=bool)
    for d in range(1, REACH + 1):
        cut &= (inner < order[REACH - d:REACH - d + n]) & (inner <= order[REACH + d:REACH + d + n])
    begins = w.offsets[:-1][np.diff(w.offsets) > 0]
    cut[begins] = True
    starts = np.flatnonzero(cut)
    row = np.searchsorted(w.offsets, starts, "right") - 1
    return wordhash.Words(0, w.hashes, np.append(starts, n), w.starts, w.ends, w.row_starts, w.data), row


def _paragraph_sets(batch: pa.RecordBatch):
    """For runs of a batch's rows: words, paragraphs, their rows, shingles, offsets and ids."""
    for w in wordhash.words(batch.column("text")):
        if len(w.hashes):
            parts, row = paragraphs(w)
            values, offsets = wordhash.shingles(parts, SHINGLE)
            yield w, parts, row, values, offsets, wordhash.row_sums(mix(values), offsets)


def _signatures(docs: DataFrame, bands: int) -> DataFrame:
    """(sig, node, doc) for each paragraph and band; of equal ones in a batch those of the first two documents go on."""

    def run(batches):
        for batch in batches:
            docs_of = batch.column("doc_id").to_numpy()
            found = []
            for w, _, row, values, offsets, ids in _paragraph_sets(batch):
                factors = mix(np.arange(1, bands * ROWS + 1, dtype=U64)) | U64(1)
                smallest = [np.minimum.reduceat(values * f, offsets[:-1]) for f in factors]
                for band in range(bands):
                    sig = wordhash.row_keys(smallest[band * ROWS:(band + 1) * ROWS], band)
                    found.append((sig, ids, docs_of[w.first_row + row]))
            if not found:
                continue
            sig, node, doc = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((doc, node, sig))
            sig, node, doc = sig[order], node[order], doc[order]
            same = np.append(False, (sig[1:] == sig[:-1]) & (node[1:] == node[:-1]))
            new = ~(same & np.append(False, doc[1:] == doc[:-1]))  # a document may hold a paragraph several times
            sig, node, doc, same = sig[new], node[new], doc[new], same[new]
            keep = ~(same & np.append(False, same[:-1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(sig[keep].view(np.int64)), pa.array(node[keep].view(np.int64)), pa.array(doc[keep])],
                names=["sig", "node", "doc"])

    return docs.mapInArrow(run, "sig long, node long, doc long")


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, values) of the paragraphs named in ``wanted`` (``node``, ``doc``), read again from those documents."""

    def run(batches):
        for batch in batches:
            for _, _, _, values, offsets, ids in _paragraph_sets(batch):
                values, offsets = wordhash.distinct(values, offsets)
                sets = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets * 8), pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), sets.cast(pa.binary())], names=["node", "values"])

    holders = setlinks.copied_if_small(stored(wanted.select(F.col("doc").alias("doc_id")).distinct(), "holders"))
    read = docs.join(holders, "doc_id", "left_semi").mapInArrow(run, "node long, values binary")
    return read.join(setlinks.copied_if_small(wanted.select("node")), "node", "left_semi")


def _occurrences(docs: DataFrame) -> DataFrame:
    """(doc_id, number, start, end, n_words, node) of every paragraph; positions are code points."""

    def run(batches):
        for batch in batches:
            docs_of = batch.column("doc_id").to_numpy()
            for w, parts, row, _, _, ids in _paragraph_sets(batch):
                letters = np.append(0, np.cumsum((w.data & 0xC0) != 0x80))
                first, after = parts.offsets[:-1], parts.offsets[1:]
                base = letters[w.row_starts[row]]
                columns = [docs_of[w.first_row + row], first - w.offsets[row], letters[w.starts[first]] - base,
                           letters[w.ends[after - 1]] - base, after - first, ids.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["doc_id", "number", "start", "end", "n_words", "node"])

    return docs.mapInArrow(run, "doc_id long, number long, start long, end long, n_words long, node long")


def _spans(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on, made of two shorter runs that overlap."""
    have = 1
    while have < size and len(hashes):
        step = min(have, size - have)
        hashes = wordhash.row_keys([hashes[:-step], hashes[step:]], have)
        have += step
    return hashes


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of the ``size`` values from each position on."""
    have = 1
    while have < size and len(values):
        step = min(have, size - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _marked(w: wordhash.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all windows of ``size`` words that lie within a row, their marks and their rows."""
    part = max(1, size // 2)
    marks = _smallest(_spans(w.hashes, part), size - part + 1)
    row = np.repeat(np.arange(len(w)), np.diff(w.offsets))[:len(marks)]
    at = np.flatnonzero(np.arange(len(marks)) + size <= w.offsets[row + 1])
    return at, marks[at], row[at]


def _shared_marks(docs: DataFrame, size: int) -> DataFrame:
    """(mark) of windows in different documents."""

    def run(batches):
        for batch in batches:
            docs_of = batch.column("doc_id").to_numpy()
            for w in wordhash.words(batch.column("text")):
                _, mark, row = _marked(w, size)
                doc = docs_of[w.first_row + row]
                order = np.lexsort((doc, mark))
                mark, doc = mark[order], doc[order]
                first = np.flatnonzero(np.append(True, mark[1:] != mark[:-1])[:len(mark)])
                last = np.append(first[1:], len(mark))[:len(first)] - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mark[first].view(np.int64)), pa.array(doc[first]), pa.array(doc[last])], names=["mark", "low", "high"])

    return docs.mapInArrow(run, "mark long, low long, high long").groupBy("mark").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select("mark")


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, number, mark, windows): a row for successive windows with one mark, each with hash, start and end."""

    def run(batches):
        for batch in batches:
            docs_of = batch.column("doc_id").to_numpy()
            for w in wordhash.words(batch.column("text")):
                at, mark, row = _marked(w, size)
                if not len(at):
                    continue
                letters = np.append(0, np.cumsum((w.data & 0xC0) != 0x80))
                base = letters[w.row_starts[row]]
                windows = pa.StructArray.from_arrays(
                    [pa.array(_spans(w.hashes, size)[at].view(np.int64)), pa.array(letters[w.starts[at]] - base, pa.int64()),
                     pa.array(letters[w.ends[at + size - 1]] - base, pa.int64())], names=["window", "start", "end"])
                first = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (row[1:] != row[:-1])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs_of[w.first_row + row[first]]), pa.array(at[first] - w.offsets[row[first]], pa.int64()),
                     pa.array(mark[first].view(np.int64)), pa.ListArray.from_arrays(pa.array(np.append(first, len(at)), pa.int32()), windows)],
                    names=["doc_id", "number", "mark", "windows"])

    return docs.mapInArrow(
        run, "doc_id long, number long, mark long, windows array<struct<window: long, start: long, end: long>>")


def equal_stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """Every stretch of at least ``min_words`` equal words in different documents; columns as in ``repeated_passages``."""
    marks = setlinks.copied_if_small(stored(_shared_marks(docs, min_words), "marks"))
    windows = stored(_windows(docs, min_words).join(marks, "mark").select("doc_id", "number", F.posexplode("windows").alias("k", "w")).select(
        "doc_id", (F.col("number") + F.col("k")).alias("number"), "w.*"), "windows")
    spread = windows.groupBy("window").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")).where("keeper < last")
    shared = windows.join(setlinks.copied_if_small(stored(spread.drop("last"), "spread")), "window")
    # Successive windows with the same keeper make one stretch.
    successive = F.col("number") - F.dense_rank().over(Window.partitionBy("doc_id", "keeper").orderBy("number"))
    return shared.withColumn("stretch", successive).groupBy("doc_id", "keeper", "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("number") - F.min("number") + min_words).alias("n_words"),
        F.min("window").alias("class_id")).select(
        "doc_id", "start", "end", "n_words", "class_id", "keeper", (F.col("doc_id") != F.col("keeper")).alias("removable"))


def repeated_passages(docs: DataFrame, percent: int = 80, recall: float = 0.95, min_words: int = 20) -> DataFrame:
    """Every stretch of at least ``min_words`` words that other documents hold too.

    A stretch of equal words has a row from its first word to its last, and each paragraph in a run of
    equal or similar ones has a row too, so rows can overlap.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``; ``start`` and ``end`` of the row's text in
    code points, the end left out; ``n_words``; ``class_id``, the same for equal stretches and for paragraphs that are equal or
    at least ``percent`` hundredths alike by their 5-word shingles, directly or through others;
    ``keeper``, the smallest doc_id with the class; and ``removable``, true in all other documents.
    Null texts, texts without words and rows without doc_id have no rows, and neither do passages
    that repeat only within their own document. Other columns are ignored. Rows of the same doc_id
    count as one document.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    order = Window.partitionBy("sig").orderBy("node", "doc")
    met = _signatures(docs, bands_for(percent, recall)).select(
        "sig", "node", "doc", F.lag("node").over(order).alias("other"), F.lag("doc").over(order).alias("other_doc"))
    met = stored(met.where("other IS NOT NULL AND (node != other OR doc != other_doc)"), "met")
    # Paragraphs of one band and signature are compared with each other; groups that touch stay apart.
    pairs = met.where("node != other")
    holders = stored(pairs.select("sig", "node", "doc").unionByName(pairs.select(
        "sig", F.col("other").alias("node"), F.col("other_doc").alias("doc"))).distinct(), "holders")
    wanted = stored(holders.groupBy("node").agg(F.min("doc").alias("doc")), "wanted")
    sets = stored(_sets_of(docs, wanted).groupBy("node").agg(F.first("values").alias("values")), "sets")
    members = holders.select(F.col("sig").alias("component"), "node").distinct().join(
        sets.select("node", (F.length("values") / 8).alias("n")), "node")
    cells = setlinks.cells(members, F.col("n")).withColumn("copies", F.lit(1).cast("long"))
    links = setlinks.verified_links(cells.join(sets, "node"), percent)
    similar = setlinks.connected_components(links.where("node != root"), "node", "root")
    repeated = met.where("node = other").select("node").distinct().join(similar, "node", "left_anti")
    classes = stored(similar.unionByName(repeated.withColumn("component", F.col("node"))), "classes")

    found = stored(_occurrences(docs).join(setlinks.copied_if_small(classes), "node").drop("node"), "found")
    spread = found.groupBy("component").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")).where("keeper < last")
    shared = found.join(spread.drop("last"), "component")
    # Paragraphs that follow each other make one run: the words before them less the words of earlier ones.
    earlier = Window.partitionBy("doc_id").orderBy("number")
    run = Window.partitionBy("doc_id", "run")
    alike = shared.withColumn("run", F.col("number") - F.sum("n_words").over(earlier) + F.col("n_words")).withColumn(
        "run_words", F.sum("n_words").over(run)).where(F.col("run_words") >= min_words).select(
        "doc_id", "start", "end", "n_words", F.col("component").alias("class_id"), "keeper",
        (F.col("doc_id") != F.col("keeper")).alias("removable"))
    return alike.unionByName(equal_stretches(docs, min_words))
