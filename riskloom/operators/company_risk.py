"""From a requested company name to the exposure of the clearing members that are this company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import normalise_name
from riskloom.operators.exposure_history import MONEY
from riskloom.operators.impact import distinct_positions


def company_exposure(resolved: DataFrame, entities: DataFrame, registry: DataFrame, exposures: DataFrame,
                     triaged_window: DataFrame) -> DataFrame:
    """Each row of ``resolved`` with its company's members, their exposure, and the part in assets hit by high-priority news.

    ``resolved`` has ``master_id``, ``master_entity``, ``best_match`` and ``score``. A score of 2 or more names a company:
    all entities whose normalised name is that of ``best_match``. The register links them to members, of which
    those with a position count.
    """
    hit = triaged_window.where("risk_priority = 'HIGH_PRIORITY'").select(
        F.col("exposure_asset").alias("asset_key"), F.lit(True).alias("hit")).distinct()  # at most one row per asset label
    held = distinct_positions(exposures).join(F.broadcast(hit), "asset_key", "left").groupBy("member_lei").agg(
        F.sum("exposure_value").alias("total"), F.sum(F.when(F.col("hit"), F.col("exposure_value"))).alias("hit"))
    named = entities.select(F.col("id").alias("entity_id"), normalise_name("name").alias("company")).where("company IS NOT NULL")
    members = registry.select("entity_id", "member_lei").distinct().join(named, "entity_id").select("company", "member_lei").distinct()
    per_company = members.join(held, "member_lei").groupBy("company").agg(
        F.count(F.lit(1)).alias("members"), F.sum("total").cast(MONEY).alias("total_value"), F.sum("hit").cast(MONEY).alias("hit_value"))
    asked = resolved.withColumn("company", F.when(F.col("score") >= 2, normalise_name("best_match")))
    return asked.join(per_company, "company", "left").select(
        "master_id", "master_entity", "best_match", "score", F.coalesce("members", F.lit(0)).alias("members"), "total_value", "hit_value")
