"""Upserting newly received headlines into the keyed analysis table.

The table keeps one row per headline_id: the latest received row, ties to the
greater headline text (NULL lowest), with its triage values. A merge unions
the current version with the triaged new rows, keeps the winning row per id
and publishes the result as a new table version, so a failed merge leaves the
previous version untouched and a repeated merge changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.triage import triage_columns
from riskloom.sources.versioned import VersionedTable

ANALYSIS_KEYED = ["headline_id", "headline", "received_at", "is_relevant", "exposure_asset", "risk_priority"]


def triage_keyed(headlines: DataFrame) -> DataFrame:
    rows = headlines.select("headline_id", "headline", "received_at")
    return triage_columns(rows).select(*ANALYSIS_KEYED)


def latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per headline_id: latest received_at, ties to the greater headline, NULL lowest."""
    best = F.max(F.struct("received_at", "headline", "is_relevant", "exposure_asset", "risk_priority"))
    return rows.groupBy("headline_id").agg(best.alias("r")).select(
        "headline_id", "r.headline", "r.received_at", "r.is_relevant", "r.exposure_asset", "r.risk_priority"
    )


def merge_headlines(spark: SparkSession, table_root: str, new_rows: DataFrame) -> DataFrame:
    """Merge raw headline rows into the keyed table under ``table_root``; returns the new version's rows."""
    store = VersionedTable(spark, table_root)
    current = store.latest()
    incoming = triage_keyed(new_rows)
    merged = incoming if current is None else store.read(current).select(*ANALYSIS_KEYED).unionByName(incoming)
    version = 0 if current is None else current + 1
    store.publish(latest_per_id(merged), version, {"kind": "headline_analysis"})
    return store.read()
