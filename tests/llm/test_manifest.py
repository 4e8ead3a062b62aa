"""Proofs of every document against a tree built by hand from made-up rows."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest

from riskloom.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, received string, unit long, leaf string"


def digest(*parts):
    return hashlib.sha256("".join("-" if p is None else p for p in parts).encode()).hexdigest()


def leaf(doc, source, lang, n, text):
    return digest(*(None if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n, text)))


def tree(nodes):
    """The root, and each node's siblings as (left, right) level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 3
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 3])))
        at = [i // 3 for i in at]
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def by_hand(rows):
    key = lambda r: (r[1] is not None, (r[1] or "").encode())
    rows = sorted(rows, key=lambda r: (*key(r), r[0] is not None, r[0] or 0, leaf(*r[:5])))
    sources = [list(g) for _, g in groupby(rows, key)]
    trees = [tree([leaf(*r[:5]) for r in g]) for g in sources]
    root, above = tree([t[0] for t in trees])
    for group, (subroot, paths), rest in zip(sources, trees, above):
        for r, path in zip(group, paths):
            node = leaf(*r[:4], r[5])
            for left, right in path + rest:
                node = digest(left, node, right)
            yield r[0], leaf(*r[:5]), subroot, root, digest(*(a + b for a, b in path + rest)), node, node == root


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_equal_a_tree_built_by_hand(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    monkeypatch.setattr(manifest, "BLOCK", 3**height)
    rows = [(i, f"s{i % 5 % 4}", "en", i, f"text\n{i} é") for i in range(137)]
    rows += [(500 + i, f"site{i}", None, None, "one") for i in range(30)]  # many sources of one document
    rows += [(3, "s1", "en", 3, "again"), (3, "s1", "en", 3, "again"), (None, None, None, None, None), (900, None, "", 0, ""), (901, "é", "x", 1, "a\nb")]
    rows = [(*r, r[4] and r[4].replace("\n", "") if (r[0] or 1) % 2 == 0 else r[4], 7, "other") for r in rows]
    got = manifest.proved_documents(spark.createDataFrame(rows, DOCS), "received").collect()
    order = lambda r: tuple(str(x) for x in r)
    assert sorted((tuple(r) for r in got), key=order) == sorted(by_hand(rows), key=order)
    assert any(r.verified for r in got) and not all(r.verified for r in got)


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", "x", 0, "")], DOCS)
    row = manifest.proved_documents(docs).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest() and row.verified
    assert manifest.proved_documents(docs.limit(0)).count() == 0
