"""Token files: what is read back equals encoding each text by itself."""

from __future__ import annotations

import os
import random
import struct
import zlib

import pyarrow as pa
import pytest

from riskloom.llm import token_files, wordhash
from riskloom.llm.token_files import document_digests, write_token_files

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    words = ["the", "café", "It's", "x1y2", "ß", "你好", "a b", "<|endoftext|>", "...", "NO\t", " ", "\n"]
    texts = [" ".join(rnd.choices(words, k=rnd.randrange(60))) for _ in range(300)]
    return [*zip(rnd.sample(range(10**6), 300), texts), (-5, None), (-4, ""), (7, "long " * 50_000)]


def test_round_trip(spark, rows, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, start int").repartition(5)
    files = write_token_files(docs, str(tmp_path / "t"), VOCABULARY, length=64)
    got = sorted(map(tuple, document_digests(spark, str(tmp_path / "t")).collect()))
    want, start = [], 0
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert got == want
    assert files.agg({"n_tokens": "sum"}).first()[0] == start


def test_sequences_have_equal_length_and_masks(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows[:20], "doc_id long, text string")
    files = write_token_files(docs, str(tmp_path / "t"), VOCABULARY, length=16).collect()
    for f in files:
        with pa.memory_map(str(tmp_path / "t" / f"{f.name}.arrow")) as source:
            table = pa.ipc.open_file(source).read_all()
        assert table.schema.field("ids").type == pa.list_(pa.uint16(), 16)
        assert sum(map(sum, table["mask"].to_pylist())) == f.n_tokens


def test_odd_rows(spark, tmp_path):
    empty = write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "e"), VOCABULARY)
    assert empty.count() == 0 and document_digests(spark, str(tmp_path / "e")).count() == 0
    repeated = spark.createDataFrame([(3, "b"), (3, "a"), (3, "a"), (None, "c")], "doc_id long, text string")
    write_token_files(repeated, str(tmp_path / "r"), VOCABULARY)
    got = document_digests(spark, str(tmp_path / "r")).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(None, 0, 2), (3, 2, 2), (3, 4, 2), (3, 6, 2)]


def test_forgotten_words_are_the_rare_ones():
    import pyarrow as pa

    numbers, learned = wordhash.WordNumbers(), []
    for text in ["a b c a", "d a b", "e f g"]:
        (w,) = wordhash.words(pa.array([text]))
        got = numbers.of(w, learned.extend)
        assert [learned[i] for i in got] == text.split()
    kept = numbers.forget_rare(2)
    assert sorted(learned[i] for i in kept) == ["a", "b"]
    known = [learned[i] for i in kept]
    (w,) = wordhash.words(pa.array(["b x a"]))
    assert [known[i] for i in numbers.of(w, known.extend)] == ["b", "x", "a"]


def test_new_words_reach_the_tokenizer_in_short_texts():
    encoder = token_files.WordEncoder(VOCABULARY)
    tokenizer, sizes = encoder.tokenizer, []

    class Spy:
        def encode(self, text, **options):
            sizes.append(len(text.split()))
            return tokenizer.encode(text, **options)

    encoder.tokenizer = Spy()
    text = " ".join(f"word{i}é" for i in range(5000))
    (ids,) = encoder.encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(sizes) == 5000 and max(sizes) <= 2048
