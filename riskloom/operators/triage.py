"""News triage: relevance, asset tagging, risk tier and the saved analysis table.

The default backend is a set of whole-word rules evaluated as native regular
expressions, so triage is a narrow, shuffle-free projection over the
headline scan. Replies recorded from a language model can be used instead
(``triage_from_replies``); both paths share the tier logic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import replies as R
from riskloom.functions.text import col_, first_asset_label, is_relevant_by_rules
from riskloom.functions.vocab import NO_ASSET, SKIPPED

ANALYSIS_COLUMNS = ["headline_id", "headline", "is_relevant", "exposure_asset", "risk_priority", "analysis_timestamp"]


def relevance_classify(headlines: DataFrame, text: str = "headline") -> DataFrame:
    """Add ``is_relevant`` (0/1, NULL for NULL text) and its JSON reply ``relevance_pred_raw``."""
    flag = is_relevant_by_rules(text)
    return headlines.withColumn("is_relevant", flag).withColumn(
        "relevance_pred_raw",
        F.when(F.col("is_relevant").isNotNull(),
               F.to_json(F.struct(F.col("is_relevant").cast("string").alias("relevant")))),
    )


def asset_classify(df: DataFrame, text: str = "headline") -> DataFrame:
    """Tag relevant rows with the leftmost asset they name (or 'None'); others get 'N/A'."""
    label = F.when(F.col("is_relevant") == 1, first_asset_label(text))
    return df.withColumn("_label", label).select(
        "*",
        F.when(F.col("_label").isNotNull(), F.to_json(F.struct(F.col("_label").alias("exposure_asset"))))
        .alias("asset_pred_raw"),
        F.coalesce(F.col("_label"), F.lit(SKIPPED)).alias("exposure_asset"),
    ).drop("_label")


def risk_priority(is_relevant: str | Column = "is_relevant", exposure_asset: str | Column = "exposure_asset") -> Column:
    """HIGH for relevant rows with a real asset, MEDIUM for 'None'/'N/A', LOW otherwise (NULLs included)."""
    rel = col_(is_relevant) == 1
    asset = col_(exposure_asset)
    return (
        F.when(rel & (asset != NO_ASSET) & (asset != SKIPPED), F.lit("HIGH_PRIORITY"))
        .when(rel & ((asset == NO_ASSET) | (asset == SKIPPED)), F.lit("MEDIUM_PRIORITY"))
        .otherwise(F.lit("LOW_PRIORITY"))
    )


def tier_number(risk: str | Column = "risk_priority") -> Column:
    """Sort key of a tier: HIGH 1, MEDIUM 2, LOW 3."""
    r = col_(risk)
    return F.when(r == "HIGH_PRIORITY", 1).when(r == "MEDIUM_PRIORITY", 2).otherwise(3)


def analysis_stamp(as_of: dt.datetime | None = None) -> Column:
    """One instant for the whole run: the supplied as-of time, or the query's current time."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def triage_columns(headlines: DataFrame, text: str = "headline") -> DataFrame:
    """Relevance, asset and tier added to every input row, keeping all input columns."""
    tagged = asset_classify(relevance_classify(headlines, text), text)
    return tagged.withColumn("risk_priority", risk_priority())


def news_triage(headlines: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The analysis rows: one per headline row, duplicates kept, stamped with one run instant."""
    return triage_columns(headlines).select(
        "headline_id", "headline", "is_relevant", "exposure_asset", "risk_priority",
        analysis_stamp(as_of).alias("analysis_timestamp"),
    )


def relevant_news(analysis: DataFrame) -> DataFrame:
    """Only the rows judged relevant, unchanged."""
    return analysis.where(F.col("is_relevant") == 1)


def latest_reply_per_task(replies: DataFrame) -> DataFrame:
    """Per headline: the latest non-NULL relevance and asset reply (ties to the larger reply_id).

    One partial-aggregated group-by on headline_id; retried and failed calls
    drop out here.
    """
    ok = F.col("reply").isNotNull()
    order = F.struct("replied_at", "reply_id")
    return replies.groupBy("headline_id").agg(
        F.max_by("reply", F.when(ok & (F.col("task") == "relevance"), order)).alias("relevance_pred_raw"),
        F.max_by("reply", F.when(ok & (F.col("task") == "asset"), order)).alias("asset_reply"),
    )


def triage_from_replies(headlines: DataFrame, replies: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Triage from recorded model replies instead of rules; one row per headline row.

    The relevance flag and asset label are parsed from the chosen replies;
    labels outside the vocabulary are kept verbatim and tiered case-sensitively.
    """
    chosen = latest_reply_per_task(replies.select("headline_id", "task", "reply", "replied_at", "reply_id"))
    joined = headlines.select("headline_id", "headline").join(chosen, "headline_id", "left")
    flag = R.relevance_flag(F.col("relevance_pred_raw"))
    out = joined.withColumn("is_relevant", flag).select(
        "headline_id", "headline", "relevance_pred_raw", "is_relevant",
        F.when(F.col("is_relevant") == 1, F.col("asset_reply")).alias("asset_pred_raw"),
        F.when(F.col("is_relevant") == 1, R.asset_label(F.col("asset_reply")))
        .otherwise(F.lit(SKIPPED)).alias("exposure_asset"),
    )
    return out.withColumn("risk_priority", risk_priority()).withColumn("analysis_timestamp", analysis_stamp(as_of))
