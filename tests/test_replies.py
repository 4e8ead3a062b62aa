"""Parsing recorded replies: flags, labels, contract checks and verdicts (replies made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F
from riskloom.operators import triage


def _col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "r string")
    return [r[0] for r in df.select(fn(F.col("r"))).collect()]


def test_triage_from_replies_picks_latest_non_null(spark):
    t = dt.datetime(2026, 3, 2)
    heads = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c")], "headline_id long, headline string")
    replies = spark.createDataFrame([
        (10, 1, "relevance", "m", '{"relevant": "0"}', None, t),
        (11, 1, "relevance", "m", '{"relevant": "1"}', None, t + dt.timedelta(hours=1)),
        (12, 1, "relevance", "m", None, "boom", t + dt.timedelta(hours=2)),
        (13, 1, "asset", "m", '{"exposure_asset": "dax"}', None, t),
        (14, 2, "relevance", "m", '{"relevant": "1"}', None, t),
        (15, 9, "relevance", "m", '{"relevant": "1"}', None, t),
    ], "reply_id long, headline_id long, task string, model string, reply string, error string, replied_at timestamp")
    out = triage.triage_from_replies(heads, replies).orderBy("headline_id").collect()
    assert len(out) == 4
    assert (out[0].is_relevant, out[0].exposure_asset, out[0].risk_priority) == (1, "dax", "HIGH_PRIORITY")
    assert (out[2].is_relevant, out[2].exposure_asset, out[2].risk_priority) == (1, None, "LOW_PRIORITY")
    assert (out[3].is_relevant, out[3].exposure_asset, out[3].asset_pred_raw) == (None, "N/A", None)
