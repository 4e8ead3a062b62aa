"""Model-driven steps with invented models: call counts, per-row errors, and the learned classifier."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskloom.operators import inference, learning, triage
from riskloom.sources.tables import read_table
from tests.helpers import bag


class FlakyModel:
    """A made-up model: raises for prompts mentioning 'boom', answers relevance '1' otherwise."""

    def __call__(self, prompts):
        if any("boom" in p for p in prompts):
            raise RuntimeError("model unavailable")
        return [json.dumps({"relevant": "1"}) for _ in prompts]


def test_structured_infer_errors_are_per_row(spark):
    df = spark.createDataFrame([(1, "ok one"), (2, "boom"), (3, None), (4, "ok two")], "id long, p string")
    out = {r.id: r for r in df.select("id", inference.structured_infer("p", FlakyModel()).alias("r"))
           .select("id", "r.reply", "r.error").collect()}
    assert out[1].reply == '{"relevant": "1"}' and out[1].error is None
    assert out[2].reply is None and "model unavailable" in out[2].error
    assert out[3].reply is None and out[3].error is None
    assert out[4].reply is not None


def test_prompts_end_with_the_headline(spark):
    h = triage.relevance_classify(spark.createDataFrame([(1, "DAX up"), (2, "Zoo"), (3, None)],
                                                        "headline_id long, headline string"))
    out = {r.headline_id: r for r in inference.triage_prompts(h).collect()}
    assert out[1].relevance_prompt == inference.RELEVANCE_INSTRUCTION + "DAX up"
    assert out[1].asset_prompt == inference.ASSET_INSTRUCTION + "DAX up"
    assert out[2].asset_prompt is None and out[3].relevance_prompt is None


def test_model_triage_with_rule_model_equals_rules(spark, sf0001):
    h = read_table(spark, sf0001, "headlines")
    work = tempfile.mkdtemp(prefix="run-")
    got = inference.news_triage_with_model(h, inference.RuleModel(), work).drop("analysis_timestamp")
    want = triage.news_triage(h).drop("analysis_timestamp")
    assert bag(got.collect()) == bag(want.collect())


def test_relevance_model_accuracy_and_reload(spark, sf001):
    h = read_table(spark, sf001, "headlines").select("headline_id", "headline", "relevant")
    training, held_out = learning.split_labelled(h)
    model = learning.train(training)
    assert learning.held_out_accuracy(model, held_out) >= 0.9
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "model")
    model.write().save(path)
    a = learning.score(model, h)
    b = learning.score(PipelineModel.load(path), h)
    assert bag(a.collect()) == bag(b.collect())
    assert a.count() == h.count()
    same_text = a.join(h, "headline_id").groupBy("headline").agg(F.countDistinct("score").alias("n"))
    assert same_text.where(F.col("n") > 1).count() == 0


class CountingEmbedder:
    """A made-up embedding model: a 4-value vector from character counts."""

    def __call__(self, texts):
        return [[len(t), t.count("a"), t.count("e"), 1.0] for t in texts]


def test_failed_and_missing_replies_show(spark, tmp_path):
    df = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "headline string").coalesce(1)
    got = df.select(inference.structured_infer("headline", lambda prompts: ["one"]).alias("r")).select("r.*").collect()
    assert [tuple(r) for r in got] == [("one", None)] * 3 + [(None, None)]
    none = df.select(inference.structured_infer("headline", lambda prompts: []).alias("r")).select("r.*").collect()
    assert all(r.error for r in none[:3]) and none[3].error is None

    def down(prompts):
        raise ConnectionError("no model")

    news = spark.createDataFrame([(1, "DAX falls")], "headline_id long, headline string")
    with pytest.raises(RuntimeError, match="no model"):
        inference.news_triage_with_model(news, down, str(tmp_path / "a"))
    kept = inference.news_triage_with_model(news, down, str(tmp_path / "b"), on_error="keep").collect()
    assert kept[0].is_relevant is None


class Logged:
    """A made-up model that notes its calls in a folder and is down for prompts with a word in ``fails``."""

    def __init__(self, folder, *fails):
        self.folder, self.fails = str(folder), fails

    def __call__(self, prompts):
        if any(f in p for p in prompts for f in self.fails):
            raise ConnectionError("model is down")
        for p in prompts:
            with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
                f.write(p)
        return inference.RuleModel()(prompts)

    def asked(self):
        return sorted(open(os.path.join(self.folder, f)).read() for f in os.listdir(self.folder))


def test_a_second_run_asks_only_what_is_owed(spark, tmp_path):
    news = spark.createDataFrame([(1, "DAX falls"), (2, "DAX falls"), (3, "Oil up"), (4, "Zoo opens"), (5, None)], "headline_id long, headline string")
    (tmp_path / "calls").mkdir()
    record = str(tmp_path / "record")
    with pytest.raises(RuntimeError, match="1 model calls failed, for example with ConnectionError"):
        inference.news_triage_with_model(news, Logged(tmp_path / "calls", "Oil up"), record)
    before = Logged(tmp_path / "calls").asked()
    assert len(before) == 2  # relevance of two texts
    got = inference.news_triage_with_model(news, Logged(tmp_path / "calls"), record).drop("analysis_timestamp").collect()
    assert bag(got) == bag(triage.news_triage(news).drop("analysis_timestamp").collect())
    asked = Logged(tmp_path / "calls").asked()
    assert len(asked) == len(set(asked)) == 5  # three texts, two of them about an asset


def test_catch_up_asks_only_what_is_owed_and_goes_on_after_failures(spark, tmp_path):
    asked = str(tmp_path / "asked")
    os.mkdir(asked)

    class Model(inference.RuleModel):
        def __init__(self, broken):
            self.broken = broken

        def __call__(self, prompts):
            if any(self.broken and p.endswith("again") for p in prompts):
                raise TimeoutError("made-up failure")
            for p in prompts:
                open(f"{asked}/{uuid.uuid4().hex}", "w").close()
            return super().__call__(prompts)

    headlines = spark.createDataFrame(
        [(1, "DAX falls"), (2, "Oil falls again"), (3, None), (4, "DAX falls"), (5, "Cats purr"), (6, "Bunds rise")], "headline_id long, headline string")
    # Made-up replies: a valid one that differs from the rules, a broken one, one for a headline that never came.
    replies = spark.createDataFrame(
        [(7, 1, "relevance", "m", '{"relevant": "0"}', None, None), (8, 6, "relevance", "m", '{"relevant": 1}', None, None),
         (9, 99, "relevance", "m", '{"relevant": "1"}', None, None)], inference.REPLIES)
    log = str(tmp_path / "log")

    def run(broken):
        out = inference.triage_catch_up(headlines, replies, Model(broken), log)
        return {r.headline_id: (r.is_relevant, r.exposure_asset, r.risk_priority, r.asked) for r in out.collect()}

    first = {1: (0, "N/A", "LOW_PRIORITY", 0), 2: (None, "N/A", "LOW_PRIORITY", 0), 3: (None, "N/A", "LOW_PRIORITY", 0),
             4: (1, "DAX", "HIGH_PRIORITY", 2), 5: (0, "N/A", "LOW_PRIORITY", 1), 6: (1, "Bund_Futures", "HIGH_PRIORITY", 2)}
    assert run(broken=True) == first
    assert len(os.listdir(asked)) == 5
    done = {k: (*v[:3], 0) for k, v in first.items()} | {2: (1, "Oil", "HIGH_PRIORITY", 2)}
    assert run(broken=False) == done
    assert len(os.listdir(asked)) == 7
    assert run(broken=False) == {k: (*v[:3], 0) for k, v in done.items()}
    assert len(os.listdir(asked)) == 7
    ids = [r.reply_id for r in spark.read.parquet(log).collect()]
    assert len(ids) == len(set(ids)) and min(ids) > 9
