"""Applying a caller's language model to table rows.

A model is any picklable callable that takes a list of prompt strings and
returns one reply string per prompt. ``structured_infer`` runs it inside an
Arrow-batched iterator pandas UDF, so it is set up once per task and called
on batches; a failing call is retried row by row and a row that still fails
gets its error text instead of a reply, so one bad row never fails the job.
The UDF is marked non-deterministic: Spark will not duplicate or reorder the
calls, and results that must stay stable are written to a table before use.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import replies as R
from riskloom.functions.vocab import ASSET_ALIASES, ASSET_LABELS, LEGAL_WORDS, NO_ASSET, NO_MATCHING, SKIPPED, TOPIC_TERMS
from riskloom.operators import resolution
from riskloom.operators.search import StoredIndex
from riskloom.operators.triage import analysis_stamp, risk_priority
from riskloom.sources.schemas import NEWS_REPLIES as REPLIES
from riskloom.sources.tables import stored

Model = Callable[[list[str]], list[str]]
CALLS = "prompt_hash string, prompt string, reply string, error string"
PROMPTS_AT_ONCE = 100_000

# Fixed instructions placed before the headline text. They state the default rules in words, from the
# same vocabulary, so a model and the rule backend judge by one definition.
RELEVANCE_INSTRUCTION = (
    "Label a headline for a clearing house's risk desk. Label it 1 if it speaks of any of: "
    + ", ".join(TOPIC_TERMS)
    + "; or if it names one of the assets "
    + ", ".join(ASSET_LABELS)
    + '. Otherwise label it 0. Output {"relevant": "1"} or {"relevant": "0"} and nothing else. Headline: '
)
ASSET_INSTRUCTION = (
    "Tags, each with the words that stand for it as a pattern. "
    + "; ".join(f"{label}: {ASSET_ALIASES[label]}" for label in ASSET_LABELS)
    + f"; {NO_ASSET}: no other tag fits. Tag the headline by whichever of these words comes first in it. "
    'Output {"exposure_asset": tag} alone. Headline: '
)
MATCH_SYSTEM_PROMPT = (
    "You get a JSON object with a company's name and a list of candidates. Two company names match at one of these levels. 5: equal apart from case, accents and spacing. "
    "4: equal once legal endings such as " + ", ".join(LEGAL_WORDS) + " are left out. 3: a spelling variant, one or two "
    "letters apart. 2: one is the initials of the other. Take the candidate with the highest level as "
    "best_match and the level as score. Below level 2, best_match is " + NO_MATCHING + " and the score is 1. "
    'Output one object {"best_match": string, "score": number, "justification": the level\'s reason}.'
)


def _asker(model: Model, batch_size: int):
    """A Pandas UDF that sends prompts in batches and gives struct<reply, error> per row."""

    def ask(prompts: list[str]) -> list[tuple[str | None, str | None]]:
        try:
            replies = model(prompts)
            if len(replies) != len(prompts):
                raise ValueError(f"the model gave {len(replies)} replies to {len(prompts)} prompts")
            return [(r, None) for r in replies]
        except Exception as e:
            if len(prompts) > 1:  # ask one by one, so that one bad prompt spoils no other
                return [row for p in prompts for row in ask([p])]
            return [(None, f"{type(e).__name__}: {e}")]

    @F.pandas_udf("struct<reply:string,error:string>")
    def call(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for s in batches:
            rows: list[tuple[str | None, str | None]] = [(None, None)] * len(s)
            todo = [i for i, p in enumerate(s) if p is not None]
            for start in range(0, len(todo), batch_size):
                chunk = todo[start:start + batch_size]
                for i, row in zip(chunk, ask([s.iloc[i] for i in chunk])):
                    rows[i] = row
            yield pd.DataFrame(rows, columns=["reply", "error"])

    return call.asNondeterministic()


def structured_infer(prompts: str | Column, model: Model, batch_size: int = 32) -> Column:
    """struct<reply, error> per row from ``model``; NULL prompts are never sent.

    Every prompt that was sent has a reply or an error, also when the model gives too few replies.
    """
    return _asker(model, batch_size)(F.col(prompts) if isinstance(prompts, str) else prompts)


def register_model(spark, name: str, model: Model, batch_size: int = 32) -> None:
    """Make ``model`` callable from SQL as ``name(prompt)`` returning struct<reply, error>."""
    spark.udf.register(name, _asker(model, batch_size))


def with_replies(rows: DataFrame, prompt: Column, model: Model, record: str, on_error: str = "raise",
                 at_once: int = PROMPTS_AT_ONCE) -> DataFrame:
    """``rows`` with ``reply``, the model's answer to each row's ``prompt``; no prompt is answered twice.

    ``record`` is a folder that keeps every call made of one model, and only prompts without a reply in it are sent. They
    go in rounds of about ``at_once``, each saved when it ends, so a run that breaks off loses one round at most and the
    next one goes on from there. Failed calls are saved with their error and sent again by the next run. They raise once
    all others are saved; with ``on_error="keep"`` their rows have a NULL reply. NULL prompts are never sent.
    """
    spark = rows.sparkSession
    spark.createDataFrame([], CALLS).write.mode("append").parquet(record)  # so that there is a table to read
    keyed = rows.withColumn("_prompt", prompt).withColumn("_key", F.sha2("_prompt", 256))
    asked = keyed.where(F.col("_prompt").isNotNull()).groupBy("_key").agg(F.first("_prompt").alias("prompt"))
    owed = asked.join(_answers(spark, record), "_key", "left_anti").checkpoint()
    rounds = math.ceil(owed.count() / at_once)
    for r in range(rounds):
        part = owed.where(F.pmod(F.xxhash64("_key"), F.lit(rounds)) == r)
        part.withColumn("r", structured_infer("prompt", model)).select(
            F.col("_key").alias("prompt_hash"), "prompt", "r.reply", "r.error").write.mode("append").parquet(record)
    # Kept apart from the record: a plan that reads one folder at two moments may read it once, as it was at the first.
    answers = _answers(spark, record).join(asked.select("_key"), "_key", "left_semi").checkpoint()
    if on_error == "raise" and rounds:
        failed = owed.join(answers, "_key", "left_anti").join(
            spark.read.schema(CALLS).parquet(record).withColumnRenamed("prompt_hash", "_key"), "_key").agg(
            F.count_distinct("_key"), F.min("error")).first()
        if failed[0]:
            raise RuntimeError(f"{failed[0]} model calls failed, for example with {failed[1]}; all replies are in {record}")
    return keyed.join(answers, "_key", "left").drop("_key", "_prompt")


def _answers(spark, record: str) -> DataFrame:
    """One reply per prompt that has any; should two runs have asked at once, all readers take the same one."""
    calls = spark.read.schema(CALLS).parquet(record).where("error IS NULL")
    return calls.groupBy(F.col("prompt_hash").alias("_key")).agg(F.min("reply").alias("reply"))


def triage_prompts(classified: DataFrame, text: str = "headline") -> DataFrame:
    """Relevance prompt for every row; asset prompt only where ``is_relevant`` = 1."""
    return classified.withColumn("relevance_prompt", F.concat(F.lit(RELEVANCE_INSTRUCTION), F.col(text))).withColumn(
        "asset_prompt", F.when(F.col("is_relevant") == 1, F.concat(F.lit(ASSET_INSTRUCTION), F.col(text)))
    )


def match_messages(master: str | Column, candidates: str | Column) -> Column:
    """array<struct<role, content>>: the system rules and a user message naming the master and candidates."""
    m = F.col(master) if isinstance(master, str) else master
    c = F.col(candidates) if isinstance(candidates, str) else candidates
    user = F.to_json(F.struct(F.coalesce(m, F.lit("")).alias("name"), c.alias("candidates")))
    return F.array(
        F.struct(F.lit("system").alias("role"), F.lit(MATCH_SYSTEM_PROMPT).alias("content")),
        F.struct(F.lit("user").alias("role"), user.alias("content")),
    )


def news_triage_with_model(headlines: DataFrame, model: Model, record: str, as_of=None,
                           on_error: str = "raise") -> DataFrame:
    """Triage with a model: each distinct text is asked once, replies are kept in ``record``, then joined back.

    Relevance is asked for every distinct non-NULL text and the asset only for texts judged relevant. See
    ``with_replies`` for ``record``, which lets a later run go on where this one ends, and for ``on_error``; with
    ``"keep"``, headlines whose call failed stay without a relevance flag.
    """
    texts = headlines.select("headline").where(F.col("headline").isNotNull()).distinct()
    rel = with_replies(texts, F.concat(F.lit(RELEVANCE_INSTRUCTION), F.col("headline")), model, record, on_error).select(
        "headline", R.relevance_flag("reply").alias("is_relevant"))
    asset = F.when(F.col("is_relevant") == 1, F.concat(F.lit(ASSET_INSTRUCTION), F.col("headline")))
    per_text = with_replies(rel, asset, model, record, on_error).withColumn(
        "exposure_asset", F.when(F.col("is_relevant") == 1, R.asset_label("reply")).otherwise(F.lit(SKIPPED)))
    joined = headlines.select("headline_id", "headline").join(
        per_text.select(F.col("headline").alias("_text"), "is_relevant", "exposure_asset"), F.col("headline") == F.col("_text"), "left"
    ).select("headline_id", "headline", "is_relevant", F.coalesce("exposure_asset", F.lit(SKIPPED)).alias("exposure_asset"))
    return joined.withColumn("risk_priority", risk_priority()).withColumn("analysis_timestamp", analysis_stamp(as_of))


def triage_catch_up(headlines: DataFrame, replies: DataFrame, model: Model, log: str, at_once: int = PROMPTS_AT_ONCE) -> DataFrame:
    """Triage from recorded replies, asking ``model`` only the questions that have no valid reply yet.

    ``headlines`` has one row per ``headline_id``. New replies are appended to the folder ``log`` as rows like those of
    ``replies``, and count from then on: a later run over the same log asks only what is still owed. Each text is sent once,
    in rounds of about ``at_once`` that are saved as they end. Failed calls are logged with their error and
    leave NULL. ``asked`` counts the answers of a row that this run got from the model.
    """
    spark = headlines.sparkSession
    columns = [f.name for f in REPLIES]
    spark.createDataFrame([], REPLIES).write.mode("append").parquet(log)  # so that there is a table to read

    def recorded() -> DataFrame:
        return replies.select(*columns).unionByName(spark.read.schema(REPLIES).parquet(log))

    def next_id() -> int:
        return (recorded().agg(F.max("reply_id")).first()[0] or 0) + 1

    first = next_id()

    def answered() -> DataFrame:
        valid = recorded().where(R.triage_problem("task", "reply").isNull())
        latest = {t: F.max_by(F.struct("reply", (F.col("reply_id") >= first).cast("int").alias("new")),
                              F.when(F.col("task") == t, F.struct("replied_at", "reply_id"))).alias(t) for t in ("relevance", "asset")}
        chosen = valid.groupBy("headline_id").agg(*latest.values())
        known = headlines.select("headline_id", "headline").join(chosen, "headline_id", "left").withColumn(
            "is_relevant", R.relevance_flag("relevance.reply"))
        relevant = F.coalesce(F.col("is_relevant") == 1, F.lit(False))
        return known.select(
            "headline_id", "headline", "is_relevant", F.when(relevant, R.asset_label("asset.reply")).otherwise(SKIPPED).alias("exposure_asset"),
            (F.coalesce("relevance.new", F.lit(0)) + F.when(relevant, F.coalesce("asset.new", F.lit(0))).otherwise(0)).alias("asked"))

    for task, instruction, lacking in (("relevance", RELEVANCE_INSTRUCTION, "is_relevant IS NULL"), ("asset", ASSET_INSTRUCTION, "exposure_asset IS NULL")):
        owed = stored(answered().where(lacking).where("headline IS NOT NULL").select("headline_id", "headline"), "owed")
        rounds = math.ceil(owed.count() / at_once)
        for r in range(rounds):
            part = owed.where(F.pmod(F.xxhash64("headline"), F.lit(rounds)) == r)
            texts = part.select("headline").distinct().withColumn("r", structured_infer(F.concat(F.lit(instruction), F.col("headline")), model))
            part.join(texts, "headline").select(
                (F.lit(next_id()) + F.monotonically_increasing_id()).alias("reply_id"), "headline_id", F.lit(task).alias("task"),
                F.lit(getattr(model, "__name__", type(model).__name__)).alias("model"), "r.reply", "r.error",
                F.current_timestamp().alias("replied_at")).write.mode("append").parquet(log)
    return answered().select("headline_id", "headline", "is_relevant", "exposure_asset", risk_priority().alias("risk_priority"), "asked")


def resolve_with_model(masters: DataFrame, index: DataFrame | StoredIndex, model: Model, record: str, k: int = 5) -> DataFrame:
    """Search candidates, then let ``model`` judge them, once for each distinct name; none without candidates is sent.

    Replies are kept in ``record``, see ``with_replies``. A name whose call fails gets the verdict ``error``.
    """
    found = resolution.with_candidates(masters, index, k=k)
    has = F.size("candidates") > 0
    prompt = F.when(has, F.to_json(match_messages("master_entity", "candidates")))
    asked = with_replies(found, prompt, model, record, on_error="keep").withColumn(
        "_verdict", R.verdict("reply", F.lit(None).cast("string")))
    v = F.col("_verdict")
    in_list = (v["best_match"] == NO_MATCHING) | F.array_contains("candidates", v["best_match"])
    result = (
        F.when(~has, resolution.no_candidates_result())
        .when(v["is_valid"] & ~in_list, resolution._result(
            F.lit("error"), F.lit(0), F.lit("Error occurred: best_match is not one of the candidates")))
        .otherwise(resolution._result(v["best_match"], v["score"], v["justification"]))
    )
    return asked.select("master_id", "master_entity", "candidates", result.alias("resolution_result"))


# --------------------------------------------------------------------------- offline models


class RuleModel:
    """An offline stand-in model answering triage and match prompts with the default rules.

    It lets the model-driven jobs run without a model service; a real model is
    any callable with the same signature.
    """

    def __call__(self, prompts: list[str]) -> list[str]:
        import re

        from riskloom.functions.text import ASSET_PATTERN, RELEVANCE_PATTERN
        from riskloom.functions.vocab import ASSET_ALIASES

        out = []
        for p in prompts:
            if p.startswith(RELEVANCE_INSTRUCTION):
                text = p[len(RELEVANCE_INSTRUCTION):].lower()
                out.append(json.dumps({"relevant": "1" if re.search(RELEVANCE_PATTERN, text) else "0"}))
            elif p.startswith(ASSET_INSTRUCTION):
                text = p[len(ASSET_INSTRUCTION):].lower()
                m = re.search(ASSET_PATTERN, text)
                label = NO_ASSET
                if m:
                    label = next(a for a in ASSET_LABELS if re.fullmatch(ASSET_ALIASES[a], m.group(0)))
                out.append(json.dumps({"exposure_asset": label}))
            else:
                messages = json.loads(p)
                user = json.loads(messages[-1]["content"])
                master, cands = user["name"], user["candidates"]
                key = re.sub("[^a-z0-9]+", " ", master.lower()).strip()
                best = next((c for c in cands if re.sub("[^a-z0-9]+", " ", c.lower()).strip() == key), None)
                out.append(json.dumps({
                    "best_match": best or NO_MATCHING,
                    "score": 5 if best else 1,
                    "justification": "same normalised name" if best else "no candidate has the same name",
                }))
        return out

