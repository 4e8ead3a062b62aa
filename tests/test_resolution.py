"""Same-entity rules and resolution outcomes on invented company names."""

from __future__ import annotations

import datetime as dt

from riskloom.functions.text import normalise_name
from riskloom.operators import resolution


def _scores(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    s1 = resolution.pair_score(normalise_name("a"), normalise_name("b"))
    s2 = resolution.pair_score(normalise_name("b"), normalise_name("a"))
    rows = df.select(s1.alias("x"), s2.alias("y")).collect()
    assert all(tuple(r.x) == tuple(r.y) for r in rows)  # the rules are symmetric
    return [tuple(r.x) for r in rows]


def test_pair_rules(spark):
    got = _scores(spark, [
        ("Acme Holdings Inc", "ACME HOLDINGS, INC."),
        ("Acme Holdings", "Acme Holdings Inc"),
        ("Pepsi", "PepsiCo"),
        ("Velmora Capital", "Velmora Capitol"),
        ("IBM", "International Business Machines Corp"),
        ("Acme 2 Fund", "Acme 3 Fund"),
        ("Acme Capital", "Zenith Capital"),
        ("Abc", "Abd"),
    ])
    assert got == [(5, "exact"), (4, "core"), (3, "variant"), (3, "variant"), (2, "initials"), (1, "none"),
                   (1, "none"), (1, "none")]


def test_staged_scoring_equals_expression(spark):
    pairs = [("Acme Holdings Inc", "ACME HOLDINGS, INC."), ("Pepsi", "PepsiCo"), ("IBM", "International Business "
             "Machines"), ("Acme 2 Fund", "Acme 3 Fund"), ("Velmora Capital", "Velmora Capitol"), ("a", "b")]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        normalise_name("a").alias("a"), normalise_name("b").alias("b"))
    staged = [tuple(r.s) for r in resolution.score_pairs(df, "a", "b").collect()]
    direct = [tuple(r[0]) for r in df.select(resolution.pair_score("a", "b")).collect()]
    assert staged == direct
