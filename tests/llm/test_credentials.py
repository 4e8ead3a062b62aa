"""Secret scans on made-up texts; none of these credentials is real."""

from __future__ import annotations

import hashlib

from riskloom.llm.credentials import find_credentials

KEY = "AKIA" + "ABCD1234" * 2
LOOSE = "Zz9" + "aB3dE6gH" * 4 + "Qq1Ww"  # 40 characters, a bare key-like string


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    return {r.doc_id: r for r in find_credentials(docs).collect()}


def test_base_kinds(spark):
    texts = [
        'é Token = "abcdefghijkl" and API_KEY:short, passwd=123456789012',
        f"{KEY} AKIASHORT {KEY.lower()}",
        "x0123456789abcdefx 0123456789abcde 0123456789ABCDEF0",
        "secret:password:averylongvalue1234",  # the first match takes 'password' and is dropped as too short
        "ſecret=abcdefghijklmnop",  # a long s is not an ASCII letter
    ]
    got = scan(spark, texts)
    assert got[0].spans == "assign:2:23,assign:44:63"
    assert (got[1].n_access, got[1].n_hex) == (1, 1)
    assert got[2].spans == "hex:1:17" and got[2].n_hex == 1
    assert got[3].n_assign == 0 and got[4].n_assign == 0
    assert got[0].base_sha256 == hashlib.sha256(b"assign:2:23,assign:44:63").hexdigest()


def test_weak_parts_count_only_together(spark):
    far = " word" * 200
    got = scan(spark, [LOOSE, f"{KEY} {LOOSE}", f"{KEY}{far} {LOOSE}", "see https://example.com/a",
                       f"user=bob at https://example.com/a with {LOOSE}"])
    assert got[0].spans == "" and got[0].n_linked == 0
    assert got[1].spans == f"access:0:20,secret:21:{21 + 40}"
    assert got[2].n_linked == 0 and got[2].n_access == 1
    assert got[3].spans == ""
    assert got[4].n_linked == 3


def test_odd_rows(spark):
    got = scan(spark, [None, "", "a" * 300_000])
    none = hashlib.sha256(b"").hexdigest()
    assert got[0].base_sha256 == got[1].base_sha256 == none and got[0].spans == got[1].spans == ""
    assert got[2].n_hex == 1
    assert find_credentials(spark.createDataFrame([], "doc_id long, text string")).count() == 0
