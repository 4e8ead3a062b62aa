"""Token ids of a corpus in Arrow files of equal-length sequences, written and read in parallel.

A file is an Arrow IPC file whose batches hold one fixed-size-list column of
ids, of 16 bits where the vocabulary allows, and one of masks (false for padding
at the file's end), so a
reader can map it into memory and take any sequence without copying or
parsing. Documents follow each other in ascending doc_id order, each ended by
one id; beside each file, ``.docs`` lists where its documents lie.

Every task writes its own range of documents to files named for that attempt,
and only what its rows report counts. A task that is run again therefore
writes other files, and a half-written file is never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm import wordhash
from riskloom.session import work_path

SEQUENCE = 2048
BATCH = 256  # sequences in a record batch
CACHED_WORDS = 1_500_000  # different words that a worker keeps, about 80 MB
TEXT_AT_ONCE = 1 << 18  # bytes of text that a worker has in hand
WORDS_AT_ONCE = 2048  # new words in one text for the tokenizer, which takes far more memory than the text
DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it; works in tasks, without Spark."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, each different word once.

    For tokenizers that lower-case and drop white space: the ids of a text are then those of its
    words, one after the other. Texts that may hold special tokens are encoded as they are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.numbers = wordhash.WordNumbers()
        self.ends = np.zeros(1, dtype=np.int64)  # word k's ids are ids[ends[k]:ends[k + 1]]
        self.ids = np.zeros(0, dtype="<u4")

    def _forget_rare(self) -> None:
        kept = self.numbers.forget_rare(CACHED_WORDS // 2)
        n = np.diff(self.ends)[kept]
        ends = np.concatenate([[0], np.cumsum(n)])
        self.ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[kept] - ends[:-1], n)]
        self.ends = ends

    def _learn(self, words: list[str]) -> None:
        """Encode new words in texts of many; where each id's characters begin tells whose it is."""
        ends, ids = [self.ends], [self.ids]
        for a in range(0, len(words), WORDS_AT_ONCE):
            part = words[a:a + WORDS_AT_ONCE]
            code = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            begins = np.cumsum([0, *(len(w) + 1 for w in part)])
            at = np.fromiter((x for x, _ in code.offsets), dtype=np.int64, count=len(code))
            ends.append(ends[-1][-1] + np.searchsorted(at, begins[1:]))
            ids.append(np.array(code.ids, dtype="<u4"))
        self.ends, self.ids = np.concatenate(ends), np.concatenate(ids)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        for w in wordhash.words(texts, TEXT_AT_ONCE):
            if len(self.numbers) > CACHED_WORDS:
                self._forget_rare()
            number = self.numbers.of(w, self._learn)
            n = self.ends[number + 1] - self.ends[number]
            before = np.concatenate([[0], np.cumsum(n)])
            ids = self.ids[np.arange(before[-1]) + np.repeat(self.ends[number] - before[:-1], n)]
            cuts = before[w.offsets].tolist()
            special = b"<|" in w.data.tobytes()
            for row, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if special and "<|" in (text := texts[w.first_row + row].as_py() or ""):
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
                else:
                    yield ids[a:b]


@lru_cache(maxsize=1)
def encoder_of(path: str) -> WordEncoder:
    """One encoder per worker process, so later tasks know the words of earlier ones."""
    return WordEncoder(path)


class SequenceWriter:
    """Appends ids to an Arrow file as fixed-size lists, a batch of sequences at a time."""

    def __init__(self, folder: str, name: str, length: int, id_type: pa.DataType):
        self.files, base = file_system(folder)
        self.path, self.length = f"{base}/{name}", length
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = self.files.open_output_stream(f"{self.path}.arrow")
        self.writer = ipc.new_file(self.sink, self.schema)
        self.held: list[bytes] = []
        self.held_bytes = self.total = 0

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.held_bytes += len(ids)
        self.total += len(ids) // 4
        if self.held_bytes >= 4 * self.length * BATCH:
            self._flush(self.held_bytes // (4 * self.length))

    def _flush(self, sequences: int, last: bool = False) -> None:
        ids = np.frombuffer(b"".join(self.held), dtype="<u4")
        full = sequences * self.length
        self.held = [] if last else [ids[full:].tobytes()]
        self.held_bytes = 0 if last else 4 * (len(ids) - full)
        mask = np.ones(full, dtype=bool)
        if last:
            mask[len(ids):] = False
            ids = np.concatenate([ids, np.zeros(full - len(ids), dtype="<u4")])
        for a in range(0, full, self.length * BATCH):
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[a:min(full, a + self.length * BATCH)], t.value_type), self.length)
                       for x, t in zip((ids, mask), self.schema.types)]
            self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self, docs: pa.Table) -> None:
        if self.held_bytes:
            self._flush(-(-self.held_bytes // (4 * self.length)), last=True)
        self.writer.close()
        self.sink.close()
        with self.files.open_output_stream(f"{self.path}.docs") as sink, ipc.new_file(sink, DOCS) as writer:
            writer.write_table(docs)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                      length: int = SEQUENCE) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to ``folder``; returns one row per file.

    Files in order of ``first`` follow each other: ``name``, ``first`` and ``last`` doc_id,
    ``n_docs``, ``n_tokens`` and ``start``, the ids in all files before. A null or empty text gives
    its end id alone. Documents with the same doc_id go by text. The list of files is written to
    ``folder/files`` when all of them are complete.
    """
    files, base = file_system(folder)
    files.create_dir(base, recursive=True)

    def run(batches):
        encoder = encoder_of(tokenizer)
        out, rows = None, []
        id_type = pa.uint16() if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else pa.uint32()
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                out = out or SequenceWriter(folder, uuid.uuid4().hex, length, id_type)
                rows.append((doc, out.total, len(ids) + 1))
                out.add(ids.tobytes() + end)
        if out:
            out.close(pa.table([list(c) for c in zip(*rows)], schema=DOCS))
            yield pa.RecordBatch.from_pydict({
                "name": [out.path.rsplit("/", 1)[1]], "first": [rows[0][0]], "last": [rows[-1][0]],
                "n_docs": [len(rows)], "n_tokens": [out.total]}, schema=pa.schema(
                [("name", pa.string()), *((c, pa.int64()) for c in ("first", "last", "n_docs", "n_tokens"))]))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text")
    written = ordered.mapInArrow(run, "name string, first long, last long, n_docs long, n_tokens long")
    written.write.parquet(f"{folder}/listed")
    # One row per file, each of many documents: their running total is a small sum.
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    spark = docs.sparkSession
    spark.read.parquet(f"{folder}/listed").withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_documents(folder: str, name: str):
    """Yields batches of (doc_id, start in the file, ids) of one file, in order, reading sequences as needed."""
    files, base = file_system(folder)
    with files.open_input_file(f"{base}/{name}.docs") as source:
        docs = ipc.open_file(source).read_all()
    local = isinstance(files, fs.LocalFileSystem)
    path = f"{base}/{name}.arrow"
    with (pa.memory_map(path) if local else files.open_input_file(path)) as source:
        reader = ipc.open_file(source)
        held, at, k = np.zeros(0, dtype=np.uint32), 0, 0  # ids from position ``at`` on
        for doc, start, n in zip(*(docs[c].to_pylist() for c in DOCS.names)):
            parts = [held[start - at:]]
            have = len(parts[0])
            while have < n:
                parts.append(reader.get_batch(k).column("ids").flatten().to_numpy())
                have += len(parts[-1])
                k += 1
            held, at = np.concatenate(parts) if len(parts) > 1 else parts[0], start
            yield doc, start, held[:n]


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document, read back from the files that ``write_token_files`` left in ``folder``.

    ``doc_id``; ``start``, the ids of all documents before it; ``n_tokens``, its ids with the end id;
    ``ids_crc32``, the checksum of those ids as little-endian 32-bit integers.
    """

    def run(batches):
        schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "n_tokens", "ids_crc32")])
        for batch in batches:
            for name, base in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist()):
                rows = [(doc, base + start, len(ids), zlib.crc32(np.ascontiguousarray(ids, dtype="<u4")))
                        for doc, start, ids in read_documents(folder, name)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    files = spark.read.parquet(f"{folder}/files").select("name", "start")
    return files.repartition(max(1, files.count()), "name").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` to new token files in the shared work folder and describe each document from them."""
    folder = work_path(docs.sparkSession, "corpus", f"tokens-{uuid.uuid4().hex}")
    write_token_files(docs, folder, tokenizer)
    return document_digests(docs.sparkSession, folder)
