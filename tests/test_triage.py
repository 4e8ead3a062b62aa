"""Rule triage, tiers and reports on small hand-made headline rows (all invented for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.operators import reports, triage

SCHEMA = "headline_id long, headline string"


def _triage(spark, rows):
    return triage.news_triage(spark.createDataFrame(rows, SCHEMA), as_of=dt.datetime(2026, 3, 2))


def test_relevance_and_leftmost_asset(spark):
    rows = [
        (1, "CAC40 stalls on oil worries"),
        (2, "Soil study wins award"),
        (3, "Daxton Rovers sign new striker"),
        (4, "Bundle offers lift holiday bookings"),
        (5, "Cooking oil prices"),
        (6, "  EURO STOXX 50 eases  "),
        (7, "Inflation beats forecasts"),
        (8, None),
        (9, "   "),
        (10, "EUR/USD drifts lower"),
        (11, "interest\u00a0rates hold"),
        (12, "German bonds rally | Source"),
        (13, "iTraxx spreads widen"),
    ]
    out = {r.headline_id: r for r in _triage(spark, rows).collect()}
    assert (out[1].is_relevant, out[1].exposure_asset, out[1].risk_priority) == (1, "CAC40", "HIGH_PRIORITY")
    assert (out[2].is_relevant, out[2].exposure_asset, out[2].risk_priority) == (0, "N/A", "LOW_PRIORITY")
    assert out[3].is_relevant == 0 and out[4].is_relevant == 0
    assert (out[5].is_relevant, out[5].exposure_asset) == (1, "Oil")
    assert out[6].exposure_asset == "Eurostoxx50"
    assert (out[7].exposure_asset, out[7].risk_priority) == ("None", "MEDIUM_PRIORITY")
    assert (out[8].is_relevant, out[8].exposure_asset, out[8].risk_priority) == (None, "N/A", "LOW_PRIORITY")
    assert out[9].is_relevant == 0
    assert out[10].exposure_asset == "EUR_USD"
    assert out[11].is_relevant == 0  # a no-break space does not join the two words of a term
    assert out[12].exposure_asset == "Bund_Futures"
    assert out[13].exposure_asset == "iTraxx_Europe"
    assert len({r.analysis_timestamp for r in out.values()}) == 1


def test_pred_raw_json(spark):
    df = triage.asset_classify(triage.relevance_classify(spark.createDataFrame(
        [(1, "DAX extends gains"), (2, "Zoo welcomes otters"), (3, None)], SCHEMA)))
    out = {r.headline_id: r for r in df.collect()}
    assert out[1].relevance_pred_raw == '{"relevant":"1"}' and out[1].asset_pred_raw == '{"exposure_asset":"DAX"}'
    assert out[2].relevance_pred_raw == '{"relevant":"0"}' and out[2].asset_pred_raw is None
    assert out[3].relevance_pred_raw is None and out[3].asset_pred_raw is None


def test_priority_truth_table(spark):
    rows = [(1, "DAX"), (1, "None"), (1, "N/A"), (1, None), (0, "N/A"), (None, "N/A"), (1, "dax")]
    df = spark.createDataFrame(rows, "is_relevant int, exposure_asset string")
    got = [r[0] for r in df.select(triage.risk_priority()).collect()]
    assert got == ["HIGH_PRIORITY", "MEDIUM_PRIORITY", "MEDIUM_PRIORITY", "LOW_PRIORITY", "LOW_PRIORITY",
                   "LOW_PRIORITY", "HIGH_PRIORITY"]


def test_summary_on_empty_input(spark):
    empty = _triage(spark, []).limit(0)
    got = [(r.metric, r["count"]) for r in reports.summary_metrics(empty).collect()]
    assert got == [("Total Headlines", 0), ("Relevant Headlines", None), ("Headlines with Asset Mapping", None)]
    assert reports.relevance_distribution(empty).count() == 0
    assert reports.asset_distribution(empty).count() == 0


def test_distributions_and_order(spark):
    rows = [(1, "DAX up"), (2, "DAX up"), (3, "Oil up"), (4, "Zoo"), (5, None), (6, "Inflation up")]
    a = _triage(spark, rows)
    rel = [tuple(r) for r in reports.relevance_distribution(a).collect()]
    assert rel == [(None, 1, 16.67), (0, 1, 16.67), (1, 4, 66.67)]
    dist = [tuple(r) for r in reports.asset_distribution(a).collect()]
    assert dist == [("DAX", 2, 50.0), ("None", 1, 25.0), ("Oil", 1, 25.0)]
    summary = [r["count"] for r in reports.summary_metrics(a).collect()]
    assert summary == [6, 4, 3]
    order = [r.headline for r in reports.priority_report(a).collect()]
    assert order == ["DAX up", "DAX up", "Oil up", "Inflation up", "Zoo", None]


def test_share_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (201, 20000)], "n long, total long")
    got = [r[0] for r in df.select(reports.share_of_total("n", F.col("total"))).collect()]
    assert got == [12.5, 1.01]
