"""Company exposure, other names and limit breaches on small rows with known answers."""

from __future__ import annotations

import datetime as dt
import decimal

from riskloom.operators import exposure_history
from riskloom.operators.company_risk import company_exposure
from riskloom.operators.other_names import resolve_by_other_names

# Made-up companies and members for the tests.


def test_a_company_is_all_its_records_and_members(spark):
    resolved = spark.createDataFrame(
        [(1, "Larkmoor", "Larkmoor Ltd", 4), (2, "larkmoor", "Larkmoor Ltd", 4), (3, "Tarn", "no_matching", 1), (4, None, "no_candidates", 0),
         (5, "Quill", "Quill AG", 5)], "master_id long, master_entity string, best_match string, score int")
    entities = spark.createDataFrame([(1, "Larkmoor Ltd"), (2, "LARKMOOR, LTD."), (3, "Quill AG"), (4, None)], "id long, name string")
    registry = spark.createDataFrame(
        [(1, "A", "x", 1), (2, "A", "y", 2), (3, "B", "x", 2), (4, "C", "z", 1), (5, None, "z", 3), (6, "B", "x", None)],
        "record_id long, member_lei string, legal_name string, entity_id long")
    exposures = spark.sql("""SELECT position_id, member_lei, asset AS exposure_asset, CAST(v AS DECIMAL(18, 2)) AS exposure_value FROM VALUES
        (1, 'A', 'DAX', 10), (1, 'A', 'DAX', 10), (2, 'A', 'Oil', 5), (3, 'B', 'dax ', NULL), (4, 'D', 'DAX', 99) AS x(position_id, member_lei, asset, v)""")
    news = spark.createDataFrame([("HIGH_PRIORITY", "DAX"), ("HIGH_PRIORITY", "DAX"), ("MEDIUM_PRIORITY", "None")], "risk_priority string, exposure_asset string")
    got = {r.master_id: (r.members, r.total_value, r.hit_value) for r in company_exposure(resolved, entities, registry, exposures, news).collect()}
    assert got == {1: (2, 15, 10), 2: (2, 15, 10), 3: (0, None, None), 4: (0, None, None), 5: (0, None, None)}


def test_other_names_lead_to_one_company_or_none(spark):
    current = spark.createDataFrame([(1, "Larkmoor Shipping Lines Ltd"), (2, "Tarnwick Foods"), (3, "Tallow Farms"), (4, "Quill"), (5, None)], "id long, name string")
    recorded = current.union(spark.createDataFrame([(4, "Old Quill"), (2, "Shared Name"), (3, "Shared Name"), (1, "TF"), (9, "Gone")], "id long, name string"))
    masters = spark.createDataFrame(
        list(enumerate(["L.S.L.", "old QUILL", "shared name", "t f", "Quill", "q", "TF", None, "gone", "Tarnwick Foods"])), "master_id long, master_entity string")
    got = {r.master_id: (r.via, r.companies, r.entity_id) for r in resolve_by_other_names(masters, current, recorded).collect()}
    assert got == {0: ("abbreviation", 1, 1), 1: ("former_name", 1, 4), 2: ("former_name", 2, None), 3: ("abbreviation", 2, None), 6: ("former_name", 1, 1)}


def test_breaches_go_on_over_days_and_new_limits(spark):
    exposures = spark.createDataFrame([(1, "A", "DAX"), (2, "A", None), (3, "B", "Oil")], "position_id long, member_lei string, exposure_asset string")
    history = spark.sql("""SELECT change_id, position_id, CAST(v AS DECIMAL(18, 2)) AS exposure_value, to_timestamp(t) AS valid_from FROM VALUES
        (1, 1, 10, '2026-03-01'), (2, 2, 5, '2026-03-02 12:00:00'), (3, 1, 30, '2026-03-04'), (4, 2, NULL, '2026-03-05'), (5, 1, 1, '2026-03-06'),
        (6, 1, 50, '2026-03-07 08:00:00'), (7, 1, 2, '2026-03-07 09:00:00'), (8, 1, 70, '2026-03-08'), (9, 3, 1000, '2026-03-01') AS x(change_id, position_id, v, t)""")
    limits = spark.sql("""SELECT limit_id, member_lei, CAST(v AS DECIMAL(18, 2)) AS exposure_limit, to_timestamp(t) AS valid_from FROM VALUES
        (1, 'A', 12, '2026-02-01'), (2, 'A', 14, '2026-03-03'), (3, 'A', 1, '2026-03-10'), (4, 'A', NULL, '2026-03-10'), (5, 'B', NULL, '2026-01-01')
        AS x(limit_id, member_lei, v, t)""")

    def at(day, hour=0):
        return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)

    got = [(r.member_lei, r.breach_start.astimezone(dt.timezone.utc), r.breach_end.astimezone(dt.timezone.utc), r.max_excess)
           for r in exposure_history.limit_breach_periods(exposures, history, limits).orderBy("breach_start").collect()]
    money = decimal.Decimal
    assert got == [("A", at(2, 12), at(6), money(21)), ("A", at(7, 8), at(7, 9), money(36)), ("A", at(8), at(10), money(56))]
