"""Watching the news feed and the model calls made for it: delays, bursts and replies still owed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import replies as R

MEDIAN, P95 = 0.5, 0.95


def source_latency_daily(headlines: DataFrame) -> DataFrame:
    """Per source and UTC day of publication: rows, and the median and 95th percentile of their arrival lag.

    Percentiles are exact and interpolate between neighbours. A busy source's lags are never gathered
    in one place: rows are counted by whole seconds of lag, the counts tell in which second a
    percentile lies, and only the lags of those seconds are ordered. Rows without a receive time
    count as headlines but have no lag.
    """
    lag = F.unix_micros("received_at") - F.unix_micros("published_at")
    rows = headlines.where("published_at IS NOT NULL").select(
        "source", F.to_date("published_at").alias("day"), lag.alias("lag")).withColumn("second", F.floor(F.col("lag") / 1_000_000))
    group = Window.partitionBy("source", "day")
    earlier = group.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = rows.groupBy("source", "day", "second").agg(F.count("lag").alias("n"), F.count(F.lit(1)).alias("headlines")).select(
        "*", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(group).alias("total"))

    wanted = []
    for q in (MEDIAN, P95):
        position = F.lit(q) * (F.col("total") - 1)
        above = position - F.floor(position)
        wanted += [F.struct(F.lit(q).alias("q"), (F.floor(position) + i).alias("place"), w.alias("weight"))
                   for i, w in enumerate((1 - above, above))]
    places = seconds.select(
        F.col("source").alias("_source"), F.col("day").alias("_day"), F.col("second").alias("_second"), "before", "n",
        F.explode(F.array(*wanted)).alias("p")).select("*", "p.*").where(
        "weight > 0 AND place >= before AND place < before + n").drop("p", "n")
    near = rows.join(places, F.col("source").eqNullSafe(F.col("_source")) & (F.col("day") == F.col("_day"))
                     & (F.col("second") == F.col("_second")))
    same = ["source", "day", "q", "place", "weight", "before"]
    up_to = Window.partitionBy("source", "day", "q", "place").orderBy("lag")
    lags = near.groupBy(*same, "lag").agg(F.count(F.lit(1)).alias("n")).withColumn("last", F.col("before") + F.sum("n").over(up_to))
    found = lags.where("place < last AND place >= last - n").select(
        "source", "day", F.lit(0).cast("long").alias("headlines"), "q", (F.col("lag") / 1e6 * F.col("weight")).alias("part"))
    counts = seconds.select("source", "day", "headlines", F.lit(None).cast("double").alias("q"), F.lit(None).cast("double").alias("part"))
    return counts.unionByName(found).groupBy("source", "day").agg(
        F.sum("headlines").alias("headlines"),
        F.sum(F.when(F.col("q") == MEDIAN, F.col("part"))).alias("median_lag_seconds"),
        F.sum(F.when(F.col("q") == P95, F.col("part"))).alias("p95_lag_seconds"))


def asset_news_bursts(triaged: DataFrame, hours: int = 168) -> DataFrame:
    """High-priority headlines per UTC hour and asset, scored against the ``hours`` hours before.

    Hours without news count as 0 in the baseline. Mean and score are NULL until ``hours`` hours have
    passed since the first counted hour, and the score also where the baseline never varies.
    """
    hits = triaged.where("risk_priority = 'HIGH_PRIORITY' AND published_at IS NOT NULL")
    hourly = hits.groupBy(F.date_trunc("hour", "published_at").alias("hour_start"), "exposure_asset").agg(
        F.countDistinct("headline_id").alias("headlines")).withColumn(
        "hour", F.floor(F.unix_seconds("hour_start") / 3600))
    past = Window.partitionBy("exposure_asset").orderBy("hour").rangeBetween(-hours, -1)
    n = F.col("headlines")
    # One row per hour and asset is left, so the first hour of all is found in a small table.
    scored = hourly.select(
        "*", F.coalesce(F.sum(n).over(past), F.lit(0)).alias("s"), F.coalesce(F.sum(n * n).over(past), F.lit(0)).alias("s2"),
        (F.col("hour") - F.min("hour").over(Window.partitionBy()) >= hours).alias("full"))
    mean = F.col("s") / hours
    spread = F.lit(hours) * F.col("s2") - F.col("s") * F.col("s")  # whole numbers: exactly 0 when nothing varies
    return scored.select(
        "hour_start", "exposure_asset", "headlines", F.when(F.col("full"), mean).alias("baseline_mean"),
        F.when(F.col("full") & (spread > 0), (n - mean) / (F.sqrt(spread) / hours)).alias("zscore"))


def triage_retry_queue(headlines: DataFrame, replies: DataFrame) -> DataFrame:
    """(headline_id, task, attempts, last_problem) for every model call that still lacks a valid reply.

    The relevance question comes first; the asset question is owed only once the latest valid
    relevance reply says that the headline is relevant. Headlines without text are never asked about.
    """
    asked = headlines.where("headline IS NOT NULL").select("headline_id").distinct()
    checked = replies.select("headline_id", "task", F.struct("replied_at", "reply_id").alias("at"), "reply").withColumn(
        "problem", R.triage_problem("task", "reply"))
    valid = F.col("problem").isNull()

    def of(task: str, value: str = "at"):
        return F.when(F.col("task") == task, F.col(value))

    state = checked.groupBy("headline_id").agg(
        F.max_by(R.relevance_flag("reply"), F.when(valid, of("relevance"))).alias("relevant"),
        F.count(F.when(valid, of("asset"))).alias("assets"),
        *(F.struct(F.count(of(t)).alias("attempts"), F.max_by("problem", of(t)).alias("last_problem")).alias(t)
          for t in ("relevance", "asset")))
    owed = F.when(F.col("relevant").isNull(), "relevance").when((F.col("relevant") == 1) & (F.col("assets") == 0), "asset")
    queue = asked.join(state, "headline_id", "left").withColumn("owed", owed).where("owed IS NOT NULL")
    calls = F.when(F.col("owed") == "relevance", F.col("relevance")).otherwise(F.col("asset"))
    return queue.select("headline_id", F.col("owed").alias("task"), F.coalesce(calls["attempts"], F.lit(0)).alias("attempts"),
                        calls["last_problem"].alias("last_problem"))
