"""Language, benchmark leaks, nearest vectors, passages, likelihoods, mixing and URL lists on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import numpy as np
import pytest
from riskloom.llm import decontamination, language, masked_lm, mixing, nearest, passages, url_lists

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
DOCS = "doc_id long, text string"


def words(rnd, n, prefix="w"):
    return " ".join(f"{prefix}{rnd.randrange(10**6)}" for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(1)
    lists = {"en": "the cat house water is going with their friends through a small town".split(),
             "de": "der Hund läuft durch die kleine Straße nach Hause und trinkt Wasser".split()}
    rows = [(i, " ".join(rnd.choices(lists[lang], k=12)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    rows += [(500, None, "en"), (501, "12 34 !", None), (502, "", "de"), (503, "House", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(docs, VOCABULARY, ["doc_id"]).collect()}
    assert len(got) == len(rows)
    assert all(got[i].lang_pred == lang and 0.5 <= got[i].score <= 1 for i, _, lang in rows[:120])
    assert [got[i].lang_pred for i in (500, 501, 502, 503)] == ["und", "und", "und", "en"]
    nothing = language.identify_languages(docs.where("lang = 'xx'"), VOCABULARY, ["doc_id"])
    assert nothing.count() == 0


def test_a_word_sums_all_segmentations():
    segments = language.Segmenter(["a", "b", "ab", "ba"])
    chances = np.zeros((5, 1))
    for piece, p in {"a": 0.4, "b": 0.3, "ab": 0.2, "ba": 0.1}.items():
        chances[segments.keys.find(np.array([segments._key(piece)], dtype=np.uint64))[0]] = p
    got = np.exp(language.word_scores(segments, chances, ["aba"])[0, 0])
    assert got == pytest.approx(0.4 * 0.3 * 0.4 + 0.2 * 0.4 + 0.4 * 0.1)


def test_runs_of_any_length_are_summed_over_all_segmentations():
    """Against a plain forward sum in numbers of unlimited range, for runs on both sides of every internal limit."""
    pieces = ["a", "aaaa", "ab", "abc", "b", "bca", "ca", "cabca"]
    segments, random = language.Segmenter(pieces), np.random.default_rng(1)
    chances = random.dirichlet(np.ones(len(pieces) + 1), 2).T
    number = {p: int(segments.keys.find(np.array([segments._key(p)], dtype=np.uint64))[0]) for p in pieces}

    def summed(word, k):
        forward = [Decimal(1)] + [Decimal(0)] * len(word)
        for start in range(len(word)):
            for length in range(1, segments.longest + 1):
                piece = word[start:start + length]
                if len(piece) == length and (length == 1 or piece in number):
                    forward[start + length] += forward[start] * Decimal(float(chances[number.get(piece, -1), k]))
        return float(forward[-1].ln())

    words = ["".join(random.choice(list("abcd"), n)) for n in (1, 2, 7, 8, 9, 31, 32, 33, 63, 64, 65, 300, 10_003)]
    got = language.word_scores(segments, chances, words)
    assert np.allclose(got[:, :2], [[summed(w, k) for k in range(2)] for w in words], rtol=1e-12)
    assert got[:, 2].tolist() == [len(w) for w in words]


def test_long_words_of_very_rare_letters_keep_a_finite_score():
    segments = language.Segmenter(["a"])
    chances = np.array([[1 - 1e-15, 1 - 1e-12], [1e-15, 1e-12]])  # the last row is that of an unseen letter
    got = language.word_scores(segments, chances, ["ж" * 32, "ж" * 9 + "a", "a"])[:, :2]
    assert got == pytest.approx(np.log(chances[1]) * np.array([[32], [9], [0]]), abs=1e-6)


def test_benchmark_items_in_long_texts(spark):
    rnd = random.Random(2)
    items = [(i, words(rnd, n, "q")) for i, n in enumerate([3, 5, 9, 20, 33, 64, 70])] + [(90, None), (91, "")]
    rows = [(i, f"{words(rnd, 700)} {text} {words(rnd, 900)}") for i, text in items[1:7]]
    rows += [(50, words(rnd, 3000)), (51, None), (52, items[0][1]), (53, items[4][1][: len(items[4][1]) // 2])]
    got = decontamination.contaminated(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(i, i) for i in range(1, 7)] + [(52, 0)]


def test_nearest_vectors_equal_all_pairs(spark):
    rnd = np.random.default_rng(3)
    vectors = rnd.normal(size=(300, 8)).tolist()
    vectors[20:60] = [vectors[50]] * 40  # ties go by vec_id
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000, None), (1050, [0.0] * 8), (1100, [float("nan")] * 8), (1150, [1.0, None] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [(r.query_id, r["rank"], r.vec_id) for r in nearest.nearest_vectors(table).orderBy("query_id", "rank").collect()]
    m = np.array(vectors)
    want = []
    for q in range(0, 300, 50):
        cos = nearest.cosine(np.repeat(m[q:q + 1], 300, axis=0), m)
        cos[q] = -2
        want += [(q, k + 1, i) for k, i in enumerate(np.lexsort((np.arange(300), -cos))[:5].tolist())]
    assert got == want


def test_shared_passages_anywhere_in_a_line(spark):
    rnd = random.Random(4)
    passage = words(rnd, 70, "p")
    rows = [(i, f"{words(rnd, 80)} {passage} {words(rnd, 90)}") for i in range(12)]
    rows += [(100 + i, words(rnd, 200)) for i in range(12)] + [(200, None), (201, "")]
    got = passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in got} == set(range(12))
    assert all(dict(rows)[r.doc_id][r.start:r.end] in passage for r in got)
    assert {r.doc_id for r in got if not r.removable} == {0}


def test_shared_passage_that_repeats_in_its_first_document(spark):
    rnd = random.Random(5)
    passage = words(rnd, 70, "p")
    rows = [(0, f"{passage} {words(rnd, 50)} {passage} {words(rnd, 50)} {passage}")] + [(i, f"{words(rnd, 80)} {passage}") for i in (1, 2)]
    got = passages.repeated_passages(spark.createDataFrame(rows, DOCS).coalesce(1)).collect()
    assert {(r.doc_id, r.removable) for r in got} == {(0, False), (1, True), (2, True)}


def test_shared_stretches_of_any_length_are_whole(spark):
    rnd = random.Random(8)
    shared = {i: words(rnd, 19 + i % 40, "p") for i in range(80)}
    rows = [(2 * i + k, f"{words(rnd, 30)} é {passage} {words(rnd, 40)}") for i, passage in shared.items() for k in (0, 1)]
    got = passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    whole = {(r.doc_id, r.removable) for r in got if dict(rows)[r.doc_id][r.start:r.end].removeprefix("é ") == shared[r.doc_id // 2]}
    # "é" stands before both copies and belongs to what they share, so 19 words make a stretch of 20.
    assert whole == {(i, i % 2 == 1) for i in range(160)}


def test_likelihood_prefers_the_usual_order(spark):
    rows = [(i, "one two three four five six seven eight " * 8) for i in range(40)] + [(50, "eight three one seven five two six four " * 8), (51, None)]
    got = {r.doc_id: r for r in masked_lm.score_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0].mean_log_likelihood > got[50].mean_log_likelihood + 0.5
    assert got[51].n_words == 0 and got[51].mean_log_likelihood is None


@pytest.mark.parametrize("held", [0, masked_lm.HELD_WORDS])
def test_likelihood_tells_rare_words_of_equal_length_apart(spark, monkeypatch, held):
    monkeypatch.setattr(masked_lm, "HELD_WORDS", held)
    usual = " ".join(f"c{100 + i}" for i in range(240))
    # "qzxvkwj" is made up for the test.
    rows = [(i, f"{usual} {usual} harbour") for i in range(10)] + [(20, "c101 harbour c102"), (21, "c101 qzxvkwj c102")]
    got = {r.doc_id: r.log_likelihood for r in masked_lm.score_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == 12 and got[20] - got[21] == pytest.approx(np.log(11))


def test_mix_meets_repeat_limit_and_keeps_all(spark):
    rows = [(i, "a", "x y") for i in range(3000)] + [(10_000 + i, "b", "x y") for i in range(300)] + [(20_000, None, "x y"), (20_001, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix_sources(docs, ["doc_id", "source"], max_repeats=4000.0).groupBy("source").agg({"copies": "sum"}).collect()
    taken = {r[0]: r[1] for r in got}
    assert taken["a"] == 3000 and abs(taken["b"] - 3000) <= 2 and abs(taken[None] - 3000) <= 2 and taken["c"] == 1
    twice = mixing.mix_sources(docs, ["doc_id", "source"]).agg({"copies": "max"}).first()[0]
    assert twice <= 2
    assert mixing.mix_sources(docs.limit(0), ["doc_id"]).count() == 0
    named = docs.selectExpr("*", "1 AS weight", "2 AS passes", "3 AS whole_block", "4 AS place")
    assert mixing.mix_sources(named, ["doc_id", "source"]).columns == ["doc_id", "source", "weight", "place", "copies"]


def test_lists_as_of_the_fetch(spark):
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    entries = [("ads", "Bad.example", "add", day(5)), ("ads", "bad.example", "remove", day(10)), ("spam", "b.bad.example", "add", day(7)), (None, "x", "add", day(1)), ("nets", "[2001:db8::1]", "add", day(1))]
    captures = [(1, "http://a.bad.example/x", day(4)), (2, "http://u@a.BAD.example:80/x", day(5)), (3, "http://b.bad.example", day(8)),
                (4, "https://b.bad.example?q", day(10)), (5, "http://notbad.example", day(8)), (6, None, day(8)), (7, "http://bad.example", None), (8, "http://[2001:db8::1]:80/x", day(8))]
    got = url_lists.judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                                   spark.createDataFrame(entries, "list_name string, host string, action string, dated timestamp"))
    assert {r.page_id: r.lists for r in got.collect()} == {1: [], 2: ["ads"], 3: ["ads", "spam"], 4: ["spam"], 5: [], 6: [], 7: [], 8: ["nets"]}
