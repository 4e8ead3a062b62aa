"""News-to-position joins and position checks on small invented rows, plus approximate aggregates on the tables."""

from __future__ import annotations

import decimal

import numpy as np

from riskloom.operators import impact
from riskloom.sources.tables import read_table

POS = "position_id long, member_lei string, member_name string, exposure_asset string, exposure_type string, " \
      "exposure_value decimal(18,2)"
NEWS = "headline_id long, headline string, is_relevant int, exposure_asset string"
D = decimal.Decimal


def _positions(spark):
    lei_a, lei_b = "A" * 20, "B" * 20
    rows = [
        (1, lei_a, "Alpha Bank", "EUR/USD", "Long", D("10.00")),
        (1, lei_a, "Alpha Bank", "EUR/USD", "Long", D("10.00")),  # an exact copy
        (2, lei_b, "Beta", "eur_usd ", "Short", D("5.50")),
        (3, lei_b, "Beta", "Gold", "Long", D("7.00")),
        (4, lei_a, "Alpha Bank", None, "Long", None),
        (5, lei_b, "Beta", "DAX", "Long Vol", None),
    ]
    return spark.createDataFrame(rows, POS)


def _news(spark):
    rows = [(10, "EURUSD up", 1, "EUR_USD"), (10, "EURUSD up", 1, "EUR_USD"), (11, "Zoo", 0, "N/A"),
            (12, "Inflation", 1, "None"), (13, "Oil up", 1, "Oil")]
    return spark.createDataFrame(rows, NEWS)


def test_asset_keys(spark):
    df = spark.createDataFrame([("EUR/USD",), ("eur/usd ",), ("EUR_USD",), ("Gold",), (None,), ("None",), ("N/A",),
                                ("bund futures",), ("iTraxx Europe",)], "exposure_asset string")
    got = [r[0] for r in df.select(impact.asset_key_expr("exposure_asset")).collect()]
    assert got == ["EUR_USD", "EUR_USD", "EUR_USD", None, None, None, None, "Bund_Futures", "iTraxx_Europe"]


def test_news_exposure_impact(spark):
    out = impact.news_exposure_impact(_news(spark), _positions(spark)).collect()
    matched = [r for r in out if r.position_id is not None]
    assert sorted((r.headline_id, r.position_id) for r in matched) == [(10, 1), (10, 1), (10, 2), (10, 2)]
    unmatched = sorted((r.headline_id, r.exposure_asset) for r in out if r.position_id is None)
    assert unmatched == [(11, "None"), (12, "None"), (13, "Oil")]
    forced = impact.news_exposure_impact(_news(spark), _positions(spark), max_broadcast_bytes=0).collect()
    assert sorted(map(tuple, forced), key=str) == sorted(map(tuple, out), key=str)


def test_member_views(spark):
    news, pos = _news(spark), _positions(spark)
    assert sorted(r.position_id for r in impact.affected_members(news, pos).collect()) == [1, 2]
    mae = {(r.member_lei, r.asset_key): (r.positions, r.gross_value)
           for r in impact.member_asset_exposure(pos).collect()}
    assert mae[("A" * 20, "EUR_USD")] == (1, D("10.00"))
    assert mae[("B" * 20, "DAX")] == (1, None)
    assert mae[("A" * 20, None)] == (1, None)
    impact_rows = {r.member_lei: r for r in impact.member_news_impact(news, pos).collect()}
    assert impact_rows["A" * 20].relevant_headlines == 2 and impact_rows["A" * 20].exposed_value == D("10.00")
    top = impact.top_exposed_members(impact.member_news_impact(news, pos), k=1).collect()
    assert [(r["rank"], r.member_lei) for r in top] == [(1, "A" * 20)]


def test_exposures_validate(spark):
    rows = [(1, "A" * 20, "X", "DAX", "Long", D("1")), (2, "a" * 20, " ", " ", "long", D("0")),
            (3, "B" * 19, None, None, None, None)]
    out = {r.position_id: r for r in impact.exposures_validate(spark.createDataFrame(rows, POS)).collect()}
    assert out[1].is_valid and out[1].reasons == []
    assert out[2].reasons == ["bad_lei", "missing_name", "missing_asset", "bad_type", "bad_value"]
    assert out[3].reasons == ["bad_lei", "missing_name", "missing_asset", "bad_type", "bad_value"]


def test_member_name_conflicts(spark):
    rows = [(1, "A" * 20, "Johnson Inc", "DAX", "Long", D("1")), (2, "B" * 20, " johnson  inc", "DAX", "Long", D("1")),
            (3, "A" * 20, "Other", "DAX", "Long", D("1")), (4, "A" * 20, "JOHNSON INC", "DAX", "Long", D("1"))]
    out = impact.member_name_conflicts(spark.createDataFrame(rows, POS)).collect()
    assert [(r.member_name_norm, r.lei_count, r.leis, r.rows) for r in out] == [
        ("johnson inc", 2, ["A" * 20, "B" * 20], 3)]


def test_exposure_concentration_matches_direct_computation(spark, sf001):
    pos = read_table(spark, sf001, "exposures")
    got = {r.asset_key: r for r in impact.exposure_concentration(pos).collect()}
    per = {}
    for r in impact.member_asset_exposure(pos).collect():
        if r.gross_value is not None and r.gross_value > 0:
            per.setdefault(r.asset_key, []).append((r.gross_value, r.member_lei))
    assert set(got) == set(per)
    for key, members in per.items():
        total = sum(v for v, _ in members)
        row = got[key]
        assert row.members == len(members) and row.gross_value == total
        assert row.top_member_lei == max(members)[1]
        assert abs(row.top_member_share - float(max(members)[0] / total)) < 1e-12
        assert abs(row.herfindahl - sum(float(v / total) ** 2 for v, _ in members)) < 1e-9


def test_default_window_is_utc():
    from riskloom.operators.impact import DEFAULT_WINDOW

    assert [t.isoformat() for t in DEFAULT_WINDOW] == ["2026-03-02T00:00:00+00:00", "2026-03-03T00:00:00+00:00"]


def test_impact_is_the_same_when_neither_side_fits_a_broadcast(spark):
    whole = impact.news_exposure_impact(_news(spark), _positions(spark)).collect()
    split = impact.news_exposure_impact(_news(spark), _positions(spark), max_broadcast_bytes=0).collect()
    assert sorted(map(str, whole)) == sorted(map(str, split))
