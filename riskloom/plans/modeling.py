"""Runnable jobs around models: prompts, batch inference, model-driven triage and resolution, training.

The model-driven jobs accept any model callable; when none is given they use
the offline rule model, so they run without a model service.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import inference, learning, quality, resolution, triage
from riskloom.plans.entities import search_index
from riskloom.session import work_path
from riskloom.sources.tables import read_table, save_overwrite


def triage_prompts(spark: SparkSession, root: str) -> DataFrame:
    h = triage.relevance_classify(read_table(spark, root, "headlines").select("headline_id", "headline"))
    return inference.triage_prompts(h).select("headline_id", "relevance_prompt", "asset_prompt")


def structured_infer(spark: SparkSession, root: str, model: inference.Model | None = None) -> DataFrame:
    """Relevance prompts of every headline sent to ``model``: reply text or the call's error per row."""
    h = read_table(spark, root, "headlines").select("headline_id", "headline")
    prompt = F.concat(F.lit(inference.RELEVANCE_INSTRUCTION), F.col("headline"))
    out = h.withColumn("prompt", prompt).withColumn("r", inference.structured_infer("prompt", model or inference.RuleModel()))
    return out.select("headline_id", "prompt", F.col("r.reply").alias("reply"), F.col("r.error").alias("error"))


def match_prompt(spark: SparkSession, root: str) -> DataFrame:
    masters = read_table(spark, root, "master_names").select("master_id", "master_entity")
    ix = search_index(spark, root)
    found = resolution.with_candidates(masters, ix).where(F.size("candidates") > 0)
    return found.select("master_id", "master_entity", "candidates",
                        inference.match_messages("master_entity", "candidates").alias("messages"))


def _record(spark: SparkSession, name: str | None) -> str:
    """Where calls of one model are kept; without a ``name`` the run starts from nothing."""
    return work_path(spark, "tables", "model_calls", name or uuid.uuid4().hex)


def news_triage_with_model(spark: SparkSession, root: str, model: inference.Model | None = None,
                           record: str | None = None) -> DataFrame:
    """Triage by ``model``. Give a ``record`` name to ask no headline again that an earlier run had answered."""
    h = read_table(spark, root, "headlines")
    out = inference.news_triage_with_model(h, model or inference.RuleModel(), _record(spark, record))
    return save_overwrite(out, work_path(spark, "tables", "headlines_risk_analysis_model"))


def triage_catch_up(spark: SparkSession, root: str, model: inference.Model | None = None, log: str | None = None) -> DataFrame:
    """Finish a half-answered triage and save it as ``headlines_risk_analysis_complete``.

    Give the ``log`` of an earlier run by name to go on from its replies.
    """
    current = quality.headline_current(read_table(spark, root, "headlines"))
    out = inference.triage_catch_up(current, read_table(spark, root, "news_replies"), model or inference.RuleModel(),
                                    work_path(spark, "tables", "reply_log", log or uuid.uuid4().hex))
    return save_overwrite(out, work_path(spark, "tables", "headlines_risk_analysis_complete"))


def entity_resolution_with_model(spark: SparkSession, root: str, model: inference.Model | None = None,
                                 record: str | None = None) -> DataFrame:
    """Resolution judged by ``model``, which is asked once per distinct name and, with a ``record``, once ever."""
    masters = read_table(spark, root, "master_names").select("master_id", "master_entity")
    ix = search_index(spark, root)
    return inference.resolve_with_model(masters, ix, model or inference.RuleModel(), _record(spark, record))


def relevance_model_train(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the training fold, save the model, report held-out accuracy, score every headline."""
    h = read_table(spark, root, "headlines").select("headline_id", "headline", "relevant")
    training, held_out = learning.split_labelled(h)
    model = learning.train(training)
    path = work_path(spark, "models", "relevance", uuid.uuid4().hex)
    model.write().save(path)
    accuracy = learning.held_out_accuracy(model, held_out)
    spark.createDataFrame([(float(accuracy), held_out.count())], "held_out_accuracy double, held_out_rows long") \
        .coalesce(1).write.json(f"{path}_metrics")
    return learning.score(model, h)
