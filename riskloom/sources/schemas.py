"""Declared schemas of the input tables; tables are never read with inference."""

from __future__ import annotations

from pyspark.sql import types as T

HEADLINES = T.StructType([
    T.StructField("headline_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("headline", T.StringType()),
    T.StructField("relevant", T.IntegerType()),
])

NEWS_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("headline_id", T.LongType()),
    T.StructField("task", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
])

EXPOSURES = T.StructType([
    T.StructField("position_id", T.LongType()),
    T.StructField("member_lei", T.StringType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("exposure_asset", T.StringType()),
    T.StructField("exposure_type", T.StringType()),
    T.StructField("exposure_value", T.DecimalType(18, 2)),
])

ENTITIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

ENTITY_CHANGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("commit_version", T.LongType()),
    T.StructField("commit_ts", T.TimestampType()),
])

ENTITY_VECTORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

MASTER_NAMES = T.StructType([
    T.StructField("master_id", T.LongType()),
    T.StructField("master_entity", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("source_system", T.StringType()),
])

MATCH_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("master_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
])

POSITION_HISTORY = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("position_id", T.LongType()),
    T.StructField("exposure_value", T.DecimalType(18, 2)),
    T.StructField("valid_from", T.TimestampType()),
])

MEMBER_LIMITS = T.StructType([
    T.StructField("limit_id", T.LongType()),
    T.StructField("member_lei", T.StringType()),
    T.StructField("exposure_limit", T.DecimalType(18, 2)),
    T.StructField("valid_from", T.TimestampType()),
])

MEMBER_REGISTRY = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("member_lei", T.StringType()),
    T.StructField("legal_name", T.StringType()),
    T.StructField("entity_id", T.LongType()),
])

BY_NAME = {
    "headlines": HEADLINES,
    "news_replies": NEWS_REPLIES,
    "exposures": EXPOSURES,
    "entities": ENTITIES,
    "entity_changes": ENTITY_CHANGES,
    "entity_vectors": ENTITY_VECTORS,
    "master_names": MASTER_NAMES,
    "match_replies": MATCH_REPLIES,
    "position_history": POSITION_HISTORY,
    "member_limits": MEMBER_LIMITS,
    "member_registry": MEMBER_REGISTRY,
}
