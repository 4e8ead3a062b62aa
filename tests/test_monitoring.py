"""Monitoring jobs on catalog tables and on small rows with known answers."""

from __future__ import annotations

import datetime as dt
import uuid

from riskloom.operators import exposure_history, monitoring
from riskloom.plans import monitoring as plans
from riskloom.session import work_path
from tests.helpers import compare, duck

UTC = dt.timezone.utc


def test_market_risk_report_from_catalog_tables(spark, sf001):
    names = []
    for table in ("headlines", "exposures"):
        names.append(f"spark_catalog.default.{table}_{uuid.uuid4().hex}")
        spark.catalog.createTable(names[-1], path=f"{sf001}/{table}.parquet", source="parquet")
    report = plans.market_risk_report(spark, *names, work_path(spark, uuid.uuid4().hex))
    got, want = compare(report, duck(sf001), plans.MARKET_RISK_REPORT_SQL)
    assert got == want
    assert spark.table("market_risk_report").count() == sum(want.values())
    assert spark.table("headlines_risk_analysis").count() == spark.table("news_assets").count() == spark.table(names[0]).count()


# Made-up company names for the test.
FIRMS = [(1, "Larkmoor Shipping Ltd"), (2, "Quillford Energy AG"), (3, "Quillford Energy AG"), (4, "Tarnwick Foods Inc")]


def test_exposure_counts_changes_at_the_moment_of_publication(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 3, day, hour, tzinfo=UTC)

    exposures = spark.createDataFrame([(1, "A", "DAX"), (2, "A", "dax "), (3, "B", "Oil")], "position_id long, member_lei string, exposure_asset string")
    history = spark.sql("""SELECT change_id, position_id, CAST(v AS DECIMAL(18, 2)) AS exposure_value, to_timestamp(t) AS valid_from FROM VALUES
        (1, 1, 10, '2026-03-01'), (2, 2, 5, '2026-03-02 12:00:00'), (3, 1, 0, '2026-03-03'), (4, 1, 7, '2026-03-03'), (5, 2, NULL, '2026-03-04'),
        (6, 1, 0, '2026-03-05') AS x(change_id, position_id, v, t)""")
    news = spark.createDataFrame([(n, t, "DAX", "HIGH_PRIORITY") for n, t in enumerate(
        [at(1), at(2, 11), at(2, 12), at(3), at(4, 1), at(6)])], "headline_id long, published_at timestamp, exposure_asset string, risk_priority string")
    got = exposure_history.headline_exposure_as_of(news, exposures, history).orderBy("headline_id").collect()
    assert [(r.positions, r.members, None if r.exposed_value is None else int(r.exposed_value)) for r in got] == [
        (1, 1, 10), (1, 1, 10), (2, 1, 15), (2, 1, 12), (1, 1, 7), (0, 0, None)]


def test_lag_percentiles_interpolate_and_groups_without_lag_stay(spark):
    rows = spark.sql("""SELECT s AS source, to_timestamp('2026-03-02') AS published_at, to_timestamp(r) AS received_at FROM VALUES
        ('a', '2026-03-02 00:00:01'), ('a', '2026-03-02 00:00:01.5'), ('a', '2026-03-01 23:59:58'), ('a', '2026-03-02 00:00:04'),
        (NULL, '2026-03-02 00:00:07'), ('b', NULL) AS x(s, r)""")
    got = {r.source: (r.headlines, r.median_lag_seconds, r.p95_lag_seconds) for r in monitoring.source_latency_daily(rows).collect()}
    assert got["a"][:2] == (4, 1.25) and abs(got["a"][2] - 3.625) < 1e-9
    assert got[None] == (1, 7.0, 7.0) and got["b"] == (1, None, None)
