"""Linking tagged news to clearing-member positions.

The join key is an asset label, so there are at most eight keys: a plain
shuffle join would put each asset's rows on one task. Joins here therefore
either broadcast a side of checked size, split both sides of each asset, or join
against the per-asset aggregate (at most eight rows, a bound that holds by
construction). Positions are made distinct by ``position_id`` first, since
exact copies may occur.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.text import asset_key as asset_key_expr
from riskloom.functions.text import collapse_name
from riskloom.functions.vocab import ASSET_LABELS, EXPOSURE_TYPES, NO_ASSET, SKIPPED
from riskloom.plans.joins import MAX_BROADCAST_BYTES, few_keys_join, fits_bytes

DEFAULT_WINDOW = (dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc))
POSITION_COLUMNS = ["position_id", "member_lei", "member_name", "exposure_asset", "exposure_type", "exposure_value"]


def distinct_positions(exposures: DataFrame) -> DataFrame:
    """One row per position_id (copies are identical), with its ``asset_key``."""
    return exposures.dropDuplicates(["position_id"]).withColumn("asset_key", asset_key_expr("exposure_asset"))


def asset_key_table(exposures: DataFrame) -> DataFrame:
    """Each raw asset spelling (NULL included), the label it maps to, and how many rows carry it."""
    return exposures.groupBy("exposure_asset").agg(F.count(F.lit(1)).alias("positions")).select(
        "exposure_asset", asset_key_expr("exposure_asset").alias("asset_key"), "positions"
    )


def in_window(headlines: DataFrame, window: tuple[dt.datetime, dt.datetime] = DEFAULT_WINDOW) -> DataFrame:
    """Headline rows published in [start, end); the predicate reaches the Parquet scan."""
    start, end = window
    return headlines.where((F.col("published_at") >= F.lit(start)) & (F.col("published_at") < F.lit(end)))


def news_exposure_impact(triaged: DataFrame, exposures: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Every headline row paired with every position in its asset; unmatched headlines kept once.

    When the positions fit the broadcast bound this is one broadcast left
    join. Otherwise it is an inner join that splits both sides of each asset,
    plus an anti join against the set of held asset keys (at most eight rows),
    so no task ever receives all rows of one asset.
    """
    news = triaged.select(
        "headline_id", "headline", F.col("is_relevant").alias("relevant"),
        F.when(F.col("exposure_asset") == SKIPPED, F.lit(NO_ASSET)).otherwise(F.col("exposure_asset"))
        .alias("exposure_asset"),
    )
    pos = distinct_positions(exposures).where(F.col("asset_key").isNotNull()).select(
        F.col("asset_key").alias("exposure_asset"), "position_id", "member_lei", "member_name",
        "exposure_type", "exposure_value",
    )
    cols = ["headline_id", "headline", "relevant", "exposure_asset", "position_id", "member_lei", "member_name",
            "exposure_type", "exposure_value"]
    if fits_bytes(exposures.select(*POSITION_COLUMNS), max_broadcast_bytes):  # copies included, so an upper bound
        # One pass: a left join that builds the hash table from the (checked) position side.
        return news.join(F.broadcast(pos), "exposure_asset", "left").select(*cols)
    matched = few_keys_join(news, pos, "exposure_asset", max_broadcast_bytes)
    held = pos.select("exposure_asset").distinct()  # at most eight labels
    unmatched = news.join(F.broadcast(held), "exposure_asset", "left_anti")
    return matched.select(*cols).unionByName(
        unmatched.select(
            "headline_id", "headline", "relevant", "exposure_asset",
            F.lit(None).cast("bigint").alias("position_id"), F.lit(None).cast("string").alias("member_lei"),
            F.lit(None).cast("string").alias("member_name"), F.lit(None).cast("string").alias("exposure_type"),
            F.lit(None).cast(T.DecimalType(18, 2)).alias("exposure_value"),
        )
    )


def hit_assets(triaged_window: DataFrame) -> DataFrame:
    """Labels named by relevant news in the window with their relevant row counts (at most eight rows)."""
    return (
        triaged_window.where((F.col("is_relevant") == 1) & F.col("exposure_asset").isin(*ASSET_LABELS))
        .groupBy("exposure_asset")
        .agg(F.count(F.lit(1)).alias("relevant_headlines"))
    )


def affected_members(triaged_window: DataFrame, exposures: DataFrame) -> DataFrame:
    """Each distinct position whose asset is named by relevant news in the window."""
    hits = hit_assets(triaged_window).select(F.col("exposure_asset").alias("asset_key"))
    return distinct_positions(exposures).join(F.broadcast(hits), "asset_key", "left_semi").select(*POSITION_COLUMNS)


def member_asset_exposure(exposures: DataFrame) -> DataFrame:
    """Positions and gross value per member and asset key (NULL key its own group); nothing nets."""
    return distinct_positions(exposures).groupBy("member_lei", "asset_key").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("exposure_value").cast(T.DecimalType(28, 2)).alias("gross_value"),
    )


def member_news_impact(triaged_window: DataFrame, exposures: DataFrame) -> DataFrame:
    """Per member holding a hit asset: hit assets held, relevant rows touching them, exposed value."""
    hits = hit_assets(triaged_window).withColumnRenamed("exposure_asset", "asset_key")
    per_asset = member_asset_exposure(exposures).join(F.broadcast(hits), "asset_key", "inner")
    return per_asset.groupBy("member_lei").agg(
        F.count(F.lit(1)).alias("hit_assets"),
        F.sum("relevant_headlines").cast("bigint").alias("relevant_headlines"),
        F.sum("gross_value").cast(T.DecimalType(28, 2)).alias("exposed_value"),
    )


def top_exposed_members(impact: DataFrame, k: int = 20) -> DataFrame:
    """The k members with the largest exposed value (NULL smallest), ties by member_lei."""
    order = [F.col("exposed_value").desc_nulls_last(), F.col("member_lei").asc()]
    top = impact.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *impact.columns)


def asset_news_exposure(spark, triaged_window: DataFrame, exposures: DataFrame) -> DataFrame:
    """Eight rows, one per label: relevant news in the window next to positions, members and value."""
    labels = spark.createDataFrame([(a,) for a in ASSET_LABELS], "exposure_asset string")
    news = hit_assets(triaged_window)
    pos = (
        distinct_positions(exposures).where(F.col("asset_key").isNotNull())
        .groupBy(F.col("asset_key").alias("exposure_asset"))
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.count_distinct("member_lei").alias("members"),
            F.sum("exposure_value").cast(T.DecimalType(28, 2)).alias("total_value"),
        )
    )
    return labels.join(F.broadcast(news), "exposure_asset", "left").join(F.broadcast(pos), "exposure_asset", "left").select(
        "exposure_asset",
        F.coalesce("relevant_headlines", F.lit(0)).cast("bigint").alias("relevant_headlines"),
        F.coalesce("positions", F.lit(0)).cast("bigint").alias("positions"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        "total_value",
    )


def member_name_conflicts(exposures: DataFrame) -> DataFrame:
    """Normalised member names filed under two or more LEIs, with the LEIs and row counts."""
    named = exposures.withColumn("member_name_norm", collapse_name("member_name")).where(
        F.col("member_name_norm").isNotNull()
    )
    per_lei = named.groupBy("member_name_norm", "member_lei").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_lei.groupBy("member_name_norm")
        .agg(
            F.count(F.lit(1)).alias("lei_count"),
            F.sort_array(F.collect_list("member_lei")).alias("leis"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.col("lei_count") >= 2)
    )


def exposures_validate(exposures: DataFrame) -> DataFrame:
    """Every position row with its failed rules (bad_lei, missing_name, missing_asset, bad_type, bad_value)."""
    checks = [
        ("bad_lei", ~F.coalesce(F.col("member_lei").rlike("^[A-Z0-9]{20}\\z"), F.lit(False))),
        ("missing_name", F.col("member_name").isNull() | F.col("member_name").rlike("^[\\s\\u00a0]*$")),
        ("missing_asset", F.col("exposure_asset").isNull() | F.col("exposure_asset").rlike("^[\\s\\u00a0]*$")),
        ("bad_type", ~F.coalesce(F.col("exposure_type").isin(*EXPOSURE_TYPES), F.lit(False))),
        ("bad_value", ~F.coalesce(F.col("exposure_value") > 0, F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return exposures.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0)


def distinct_members_per_asset_approx(exposures: DataFrame, exact_below: int = 200, log_size: int = 14) -> DataFrame:
    """Distinct members per asset key from a HyperLogLog sketch of 2^``log_size`` cells (error below 1 %).

    Keys whose estimate is small are recounted exactly from the distinct
    (key, member) pairs of those keys only, so small counts are exact.
    """
    keyed = exposures.select(asset_key_expr("exposure_asset").alias("asset_key"), "member_lei")
    approx = keyed.groupBy("asset_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("member_lei", F.lit(log_size))).alias("members_approx"))
    small = approx.where(F.col("members_approx") < exact_below).select("asset_key")
    exact = (
        keyed.join(F.broadcast(small), keyed["asset_key"].eqNullSafe(small["asset_key"]), "left_semi")
        .distinct()
        .groupBy("asset_key")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return approx.join(exact, approx["asset_key"].eqNullSafe(exact["asset_key"]), "left").select(
        approx["asset_key"], F.coalesce(exact["exact"], approx["members_approx"]).cast("bigint").alias("members_approx")
    )


def exposure_quantiles_approx(exposures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of position values per asset key (rank error at most n / accuracy)."""
    pos = distinct_positions(exposures).where(F.col("exposure_value").isNotNull())
    q = pos.groupBy("asset_key").agg(
        F.percentile_approx("exposure_value", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    dec = T.DecimalType(18, 2)
    return q.select("asset_key", F.col("q")[0].cast(dec).alias("p50"), F.col("q")[1].cast(dec).alias("p90"),
                    F.col("q")[2].cast(dec).alias("p99"))


def exposure_concentration(exposures: DataFrame) -> DataFrame:
    """Per asset key: members, gross value, the largest member's share and the Herfindahl index.

    Built on ``member_asset_exposure`` (one row per member and asset), so the
    second aggregation sees at most members x nine rows whatever the number
    of positions. Only positive gross values count toward shares; the index is
    the sum of squared member shares (1.0 means one member holds everything).
    """
    per_member = member_asset_exposure(exposures).where(F.col("gross_value") > 0)
    per_asset = per_member.groupBy("asset_key").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("gross_value").cast(T.DecimalType(28, 2)).alias("gross_value"),
        F.max("gross_value").alias("_top"),
        F.max_by("member_lei", F.struct("gross_value", F.col("member_lei"))).alias("top_member_lei"),
        F.sum(F.col("gross_value").cast("double") * F.col("gross_value").cast("double")).alias("_sq"),
    )
    g = F.col("gross_value").cast("double")
    return per_asset.select(
        "asset_key", "members", "gross_value", "top_member_lei",
        (F.col("_top").cast("double") / g).alias("top_member_share"),
        (F.col("_sq") / (g * g)).alias("herfindahl"),
    )
