"""Exposure at an instant, and exposure against limits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.impact import distinct_positions

MONEY = T.DecimalType(28, 2)


def value_steps(history: DataFrame) -> DataFrame:
    """(position_id, at, old, new) wherever a position's value changes; NULL counts as 0, and so does the time before the first row."""
    zero = F.lit(0).cast(T.DecimalType(18, 2))
    steps = history.where("valid_from IS NOT NULL").groupBy("position_id", F.col("valid_from").alias("at")).agg(
        F.max_by("exposure_value", "change_id").alias("new")).withColumn("new", F.coalesce("new", zero))
    old = F.coalesce(F.lag("new").over(Window.partitionBy("position_id").orderBy("at")), zero)
    return steps.withColumn("old", old).where("new != old")


def exposure_changes(exposures: DataFrame, history: DataFrame) -> DataFrame:
    """(asset_key, at, positions, members, value): by how much each asset's held positions change at each instant.

    A position is held while its latest value is neither NULL nor zero. A member counts from its first
    held position in the asset to its last. History rows without a time or an unknown position are ignored.
    """
    known = distinct_positions(exposures).where("asset_key IS NOT NULL").select("position_id", "member_lei", "asset_key")
    moves = value_steps(history).join(known, "position_id").groupBy("asset_key", "member_lei", "at").agg(
        F.sum((F.col("new") != 0).cast("long") - (F.col("old") != 0).cast("long")).alias("positions"),
        F.sum(F.col("new") - F.col("old")).alias("value"))
    held = F.sum("positions").over(Window.partitionBy("asset_key", "member_lei").orderBy("at"))
    member = moves.withColumn("held", held).withColumn(
        "members", F.when(F.col("member_lei").isNull(), 0).otherwise(
            (F.col("held") > 0).cast("long") - (F.col("held") - F.col("positions") > 0).cast("long")))
    return member.groupBy("asset_key", "at").agg(
        F.sum("positions").alias("positions"), F.sum("members").alias("members"), F.sum("value").cast(MONEY).alias("value"))


def headline_exposure_as_of(triaged: DataFrame, exposures: DataFrame, history: DataFrame) -> DataFrame:
    """Per high-priority headline, time and asset: positions, members and value held at that moment.

    Changes are added up per asset and day first, so an asset's whole history is never ordered in one
    task: each day starts from the total of the days before.
    """
    hits = triaged.where("risk_priority = 'HIGH_PRIORITY' AND published_at IS NOT NULL").select(
        "headline_id", "published_at", "exposure_asset").distinct()
    sums = ["positions", "members", "value"]
    changes = exposure_changes(exposures, history).withColumn("asked", F.lit(False))
    moments = hits.select(F.col("exposure_asset").alias("asset_key"), F.col("published_at").alias("at")).distinct().select(
        "*", F.lit(0).cast("long").alias("positions"), F.lit(0).cast("long").alias("members"), F.lit(0).cast(MONEY).alias("value"),
        F.lit(True).alias("asked"))
    line = changes.unionByName(moments).withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy("asset_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy("asset_key", "day").agg(*(F.sum(c).alias(c) for c in sums)).select(
        "asset_key", "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in sums))
    # Changes at the very instant count: the default frame takes in all rows of the same time.
    today = Window.partitionBy("asset_key", "day").orderBy("at")
    known = line.select("asset_key", "day", "at", "asked", *(F.sum(c).over(today).alias(c) for c in sums)).where("asked").join(
        days, ["asset_key", "day"]).select(
        F.col("asset_key").alias("exposure_asset"), F.col("at").alias("published_at"),
        *((F.col(c) + F.col(f"{c}_before")).alias(c) for c in sums))
    return hits.join(known, ["exposure_asset", "published_at"]).select(
        "headline_id", "published_at", "exposure_asset", "positions", "members",
        F.when(F.col("positions") > 0, F.col("value")).cast(MONEY).alias("exposed_value"))


def member_exposure_breach(triaged_window: DataFrame, exposures: DataFrame, limits: DataFrame, end: dt.datetime) -> DataFrame:
    """Members whose positions in assets named by high-priority news exceed the limit in force before ``end``."""
    hit = triaged_window.where("risk_priority = 'HIGH_PRIORITY'").select(F.col("exposure_asset").alias("asset_key")).distinct()
    exposed = distinct_positions(exposures).join(F.broadcast(hit), "asset_key", "left_semi").groupBy("member_lei").agg(
        F.sum("exposure_value").cast(MONEY).alias("exposed_value"))
    in_force = limits.where(F.col("valid_from") < F.lit(end)).groupBy("member_lei").agg(
        F.max_by("exposure_limit", F.struct("valid_from", "limit_id")).alias("exposure_limit"))
    return exposed.join(in_force, "member_lei").where("exposed_value > exposure_limit").withColumn(
        "margin", (F.col("exposed_value") - F.col("exposure_limit")).cast(MONEY))


def limit_breach_periods(exposures: DataFrame, history: DataFrame, limits: DataFrame) -> DataFrame:
    """(member_lei, breach_start, breach_end, max_excess) per unbroken time in which a member's exposure is above its limit.

    ``breach_end`` is the first instant after the period, NULL while it lasts. Where the latest limit is NULL or
    there is none yet, nothing is a breach. Times are worked through day by day, each day starting from
    the totals of the days before, so a member with very many changes is not one task's work.
    """
    moves = value_steps(history).join(distinct_positions(exposures).select("position_id", "member_lei"), "position_id").groupBy(
        "member_lei", "at").agg(F.sum(F.col("new") - F.col("old")).cast(MONEY).alias("value"))
    new_limits = limits.where("valid_from IS NOT NULL").groupBy("member_lei", F.col("valid_from").alias("at")).agg(
        F.struct(F.max_by("exposure_limit", "limit_id").alias("amount")).alias("limit"))  # in a struct, so that NULL is a limit too
    line = moves.unionByName(new_limits, allowMissingColumns=True).where("member_lei IS NOT NULL").groupBy("member_lei", "at").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("value"), F.first("limit", ignorenulls=True).alias("limit")).withColumn(
        "day", F.to_date("at"))
    earlier = Window.partitionBy("member_lei").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy("member_lei", "day").agg(
        F.sum("value").alias("value"), F.max_by("limit", F.when(F.col("limit").isNotNull(), F.col("at"))).alias("limit")).select(
        "member_lei", "day", F.coalesce(F.sum("value").over(earlier), F.lit(0)).alias("value_before"),
        F.last("limit", ignorenulls=True).over(earlier).alias("limit_before"))

    today = Window.partitionBy("member_lei", "day").orderBy("at")
    limit = F.coalesce(F.last("limit", ignorenulls=True).over(today), "limit_before")["amount"]
    state = line.join(days, ["member_lei", "day"]).withColumn("excess", F.sum("value").over(today) + F.col("value_before") - limit).withColumn(
        "over", F.coalesce(F.col("excess") > 0, F.lit(False)))
    within = _unbroken(state.withColumn("start", F.col("at")), ["member_lei", "day"])
    periods = _unbroken(within, ["member_lei"])
    ends = F.lead("start").over(Window.partitionBy("member_lei").orderBy("start"))
    return periods.withColumn("breach_end", ends).where("over").select(
        "member_lei", F.col("start").alias("breach_start"), "breach_end", F.col("excess").cast(MONEY).alias("max_excess"))


def _unbroken(state: DataFrame, group: list[str]) -> DataFrame:
    """Successive rows of a group with the same ``over`` made one: the first ``start`` and the largest ``excess``."""
    order = Window.partitionBy(*group).orderBy("start")
    turned = (~F.col("over").eqNullSafe(F.lag("over").over(order))).cast("long")
    return state.withColumn("_turned", turned).withColumn("_run", F.sum("_turned").over(order)).groupBy(*group, "_run", "over").agg(
        F.min("start").alias("start"), F.max("excess").alias("excess")).drop("_run")
