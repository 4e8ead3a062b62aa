"""Reports over the analysis rows: distributions, summary, ordering and per-source rates.

Each report is one grouped aggregate with map-side partial aggregation. The
share of total uses a window over the already-grouped result, which holds at
most a handful of rows (one per flag or label), so its single partition is
bounded by the vocabulary, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import text_key
from riskloom.functions.vocab import NO_ASSET, SKIPPED
from riskloom.operators.triage import tier_number


def share_of_total(n: str | Column, total: Column) -> Column:
    """n x 100 / total rounded half away from zero to two places, computed exactly in integers."""
    n = F.col(n) if isinstance(n, str) else n
    return (_int_div(n * 20000 + total, total * 2) / F.lit(100.0)).cast("double")


def _int_div(a: Column, b: Column) -> Column:
    """Integer quotient of two non-negative integer columns, exact: (a - a mod b) / b has no remainder."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def relevance_distribution(analysis: DataFrame) -> DataFrame:
    """Rows and share per relevance flag (NULL is its own group), flag ascending, NULL first."""
    counts = analysis.groupBy("is_relevant").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("is_relevant", "count", share_of_total("count", total).alias("percentage")).orderBy(
        F.col("is_relevant").asc_nulls_first()
    )


def asset_distribution(analysis: DataFrame) -> DataFrame:
    """Relevant rows and their share per asset label; count descending, then label with NULL last."""
    counts = (
        analysis.where(F.col("is_relevant") == 1)
        .groupBy("exposure_asset")
        .agg(F.count(F.lit(1)).alias("headline_count"))
    )
    total = F.sum("headline_count").over(Window.partitionBy())
    return counts.select(
        "exposure_asset", "headline_count", share_of_total("headline_count", total).alias("percentage")
    ).orderBy(F.col("headline_count").desc(), F.col("exposure_asset").asc_nulls_last())


SUMMARY_LABELS = ["Total Headlines", "Relevant Headlines", "Headlines with Asset Mapping"]


def summary_metrics(analysis: DataFrame) -> DataFrame:
    """Three labelled counts from one scan; the last two are sums, so NULL on empty input."""
    rel = F.col("is_relevant") == 1
    asset = F.col("exposure_asset")
    mapped = rel & asset.isNotNull() & (asset != NO_ASSET) & (asset != SKIPPED)
    wide = analysis.agg(
        F.count(F.lit(1)).alias("m0"),
        F.sum(F.when(rel, 1).otherwise(0)).cast("bigint").alias("m1"),
        F.sum(F.when(mapped, 1).otherwise(0)).cast("bigint").alias("m2"),
    )
    stacked = wide.select(
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("pos"), F.lit(label).alias("metric"), F.col(f"m{i}").alias("count"))
            for i, label in enumerate(SUMMARY_LABELS)
        ])).alias("s")
    )
    return stacked.select("s.pos", "s.metric", "s.count").orderBy("pos").drop("pos")


def priority_report(analysis: DataFrame) -> DataFrame:
    """Rows ordered by tier number (HIGH, MEDIUM, LOW), then headline in code-point order, NULL last."""
    return analysis.orderBy(tier_number("risk_priority"), F.col("headline").asc_nulls_last())


def source_relevance_rates(triaged: DataFrame) -> DataFrame:
    """Per source (NULL a group): volume, relevant rows, high-priority rows and relevant share."""
    return triaged.groupBy("source").agg(
        F.count(F.lit(1)).alias("headlines"),
        F.count(F.when(F.col("is_relevant") == 1, 1)).alias("relevant"),
        F.count(F.when(F.col("risk_priority") == "HIGH_PRIORITY", 1)).alias("high_priority"),
    ).withColumn("relevant_share", (F.col("relevant") / F.col("headlines")).cast("double"))


def daily_asset_news_counts(triaged: DataFrame) -> DataFrame:
    """Relevant rows with a publication time, per UTC day and asset label, with distinct texts."""
    rows = triaged.where((F.col("is_relevant") == 1) & F.col("published_at").isNotNull())
    return rows.groupBy(F.to_date("published_at").alias("day"), "exposure_asset").agg(
        F.count(F.lit(1)).alias("headlines"),
        F.count_distinct(text_key("headline")).alias("distinct_texts"),
    )


def relevance_label_agreement(labelled: DataFrame) -> DataFrame:
    """Confusion counts per method from rows carrying ``label``, ``rules`` and ``replies`` flags."""
    stacked = labelled.where(F.col("label").isNotNull()).select(
        "label",
        F.explode(F.array(
            F.struct(F.lit("rules").alias("method"), F.col("rules").alias("predicted")),
            F.struct(F.lit("replies").alias("method"), F.col("replies").alias("predicted")),
        )).alias("m"),
    )
    return stacked.groupBy("m.method", "label", "m.predicted").agg(F.count(F.lit(1)).alias("rows")).select(
        "method", "label", "predicted", "rows"
    )
