"""The Jaccard join against all pairs counted one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from riskloom.llm import setlinks
from riskloom.llm.ngram_join import jaccard_components, sketches

SCHEMA = "doc_id long, text string"


def shingle_set(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute_force(rows, k=3, percent=90):
    sets = [shingle_set(t, k) for _, t in rows]
    root = list(range(len(rows)))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    links = [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                root[find(a)] = find(b)
    small = {}
    for i, (d, _) in enumerate(rows):
        small[find(i)] = min(d, small.get(find(i), d))
    return sorted((d, len(sets[i]), small[find(i)], links[i]) for i, (d, _) in enumerate(rows))


def near_copies(seed):
    """Made-up texts of many sizes, each with copies that differ by a few words."""
    rnd = random.Random(seed)
    texts = []
    for n in [*range(1, 45), 60, 90, 130, 400]:
        base = [f"w{rnd.randrange(10**6)}" for _ in range(n)]
        for edits in (0, 0, 1, 1, 2, 3):
            words = list(base)
            for _ in range(edits):
                kind, at = rnd.random(), rnd.choice([0, len(words) - 1, rnd.randrange(len(words))])
                if kind < 0.4:
                    words[at] = f"x{rnd.randrange(10**6)}"
                elif kind < 0.7 and len(words) > 1:
                    del words[at]
                else:
                    words.insert(at, f"y{rnd.randrange(10**6)}")
            texts.append(" ".join(words))
    rnd.shuffle(texts)
    return list(enumerate(texts))


def test_equals_all_pairs(spark):
    rows = near_copies(1) + [(900, None), (901, ""), (902, " \n\t"), (903, "One"), (904, "one "), (905, "ONE two")]
    got = sorted(map(tuple, jaccard_components(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == brute_force(rows)


def test_a_large_group_is_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(setlinks, "BLOCK_SETS", 7)
    rnd = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(60):
        words = list(base)
        words[rnd.randrange(120)] = f"x{i % 50}"
        rows.append((i, " ".join(words)))
    got = sorted(map(tuple, jaccard_components(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == brute_force(rows)


def test_links_that_join_a_group_grow_with_its_size():
    """Near copies in blocks of 50, every two of which are compared: roots named per copy stay the same."""

    def named(copies):
        rng = np.random.default_rng(1)
        blocks = np.arange(copies) // 50
        sets = [np.sort(np.append(np.arange(60), 100 + rng.integers(0, 10**6))).astype(np.uint64).tobytes() for _ in range(copies)]
        n = 0
        for low in range(copies // 50):
            for high in range(low, copies // 50):
                rows = np.flatnonzero((blocks == low) | (blocks == high))
                cell = pa.table({"node": rows, "block": blocks[rows], "copies": np.ones(len(rows), dtype=np.int64),
                                 "low": np.full(len(rows), low), "high": np.full(len(rows), high), "values": [sets[i] for i in rows]})
                node, root, links = setlinks._cell_links(cell, 90, setlinks._shared_values)
                assert links.sum() == (50 * 49 if low == high else 2 * 50 * 50)
                n += (node != root).sum()
        return n / copies

    assert named(800) < 1.2 and named(200) < 1.2


def test_odd_rows(spark):
    empty = jaccard_components(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["doc_id", "n_shingles", "component_id", "n_links"] and empty.count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(5, text, 1), (5, text, 1), (7, text + " end", 2), (None, text, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long")
    got = sorted(map(tuple, jaccard_components(docs).collect()), key=str)
    assert got == sorted([(5, 28, 5, 2), (5, 28, 5, 2), (7, 29, 5, 2), (None, 28, None, 0)], key=str)


def test_common_passages_hide_no_links(spark):
    """Made-up texts with a shared passage of every relative length, which counts as common."""
    rnd = random.Random(3)
    passage = [f"p{i}" for i in range(60)]
    rows = []
    for i in range(60):
        words = passage + [f"w{i}x{j}" for j in range(rnd.randrange(0, 90))]
        for edits in range(3):
            copy = list(words)
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = f"e{rnd.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    for words, percent in ((3, 90), (5, 80)):
        got = sorted(map(tuple, jaccard_components(docs, words, percent).collect()))
        assert got == brute_force(rows, words, percent)


def test_sketches_take_a_byte_for_each_count_where_that_is_enough(spark):
    short, long = (" ".join(f"w{i}" for i in range(n)) for n in (300, 30_000))
    rows = sketches(spark.createDataFrame([(1, short), (2, long)], SCHEMA), 3).collect()
    assert sorted(len(r["values"]) for r in rows) == [setlinks.BUCKETS, 4 * setlinks.BUCKETS]
    sizes, shared = setlinks._common_counts(pa.chunked_array([[bytes(r["values"]) for r in rows]]))
    assert sorted(sizes.tolist()) == [298, 29_998] and shared[0, 1] == shared[1, 0] == 298
