"""A relevance classifier learned from the human labels, with Spark ML.

Features come from the headline text only: lower-cased word tokens and word
pairs, hashed into a fixed-size vector (no vocabulary to collect on the
driver), weighted by IDF and fed to logistic regression. Training and
scoring are distributed Spark ML stages, and the fitted pipeline is saved so
it can score new rows later with the same result.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import is_blank, is_relevant_by_rules


def _pipeline(num_features: int = 1 << 16) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features, binary=True),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
    ])


def _usable(headlines: DataFrame) -> DataFrame:
    return headlines.where(~is_blank("headline")).withColumn("text", F.col("headline"))


def split_labelled(headlines: DataFrame, fold: int = 5) -> tuple[DataFrame, DataFrame]:
    """Training rows (labelled, id not divisible by ``fold``) and held-out rows (divisible)."""
    lab = _usable(headlines).where(F.col("relevant").isNotNull()).withColumn("label", F.col("relevant").cast("double"))
    return lab.where(F.col("headline_id") % fold != 0), lab.where(F.col("headline_id") % fold == 0)


def train(training: DataFrame) -> PipelineModel:
    return _pipeline().fit(training)


def score(model: PipelineModel, headlines: DataFrame) -> DataFrame:
    """One row per input row: probability of relevance and the 0/1 prediction (NULL for blank text)."""
    prob = vector_to_array("probability")[1]
    kept = model.transform(_usable(headlines)).select(
        "headline_id", prob.alias("score"), (prob >= 0.5).cast("int").alias("predicted")
    )
    blanks = headlines.where(is_blank("headline")).select(
        "headline_id", F.lit(None).cast("double").alias("score"), F.lit(None).cast("int").alias("predicted")
    )
    return kept.unionByName(blanks)


def held_out_accuracy(model: PipelineModel, held_out: DataFrame) -> float:
    pred = model.transform(held_out).select(
        ((vector_to_array("probability")[1] >= 0.5).cast("double") == F.col("label")).cast("double").alias("ok")
    )
    return float(pred.agg(F.avg("ok")).first()[0] or 0.0)


def missed_relevance_terms(headlines: DataFrame) -> DataFrame:
    """(word, missed, irrelevant, share) for the words of relevant headlines that the default rules flag 0.

    A word is a run of letters of any script. ``missed`` counts the headlines with the word that people called relevant,
    ``irrelevant`` those that they did not, and ``share`` is the part of the first in both.
    """
    passed_over = headlines.where(F.col("relevant").isin(0, 1) & (is_relevant_by_rules("headline") == 0)).select(
        "headline_id", "relevant", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("headline"), F.lit(r"\p{L}+"), 0))).alias("word"))
    # First per word and headline: a word that a third of all headlines hold is then only counted.
    per_headline = passed_over.where("headline_id IS NOT NULL").groupBy("word", "headline_id").agg(
        F.max("relevant").alias("missed"), (1 - F.min("relevant")).alias("irrelevant"))
    counts = per_headline.groupBy("word").agg(F.sum("missed").alias("missed"), F.sum("irrelevant").alias("irrelevant"))
    return counts.where("missed > 0").withColumn("share", F.col("missed") / (F.col("missed") + F.col("irrelevant")))
