"""Histories against reference SQL and on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carelake.plans import history as H
from carelake.plans import refresh
from carelake.plans.analytics import high_cost_claimants, patient_claim_totals
from carelake.plans.refresh import claims_reports_refresh

from .conftest import AS_OF
from .oracle import assert_matches


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_histories_match_reference(spark, request, which):
    raw_dir = request.getfixturevalue(which)
    assert_matches(H.run_subgroup_premium_history(spark, raw_dir), H.SUBGROUP_PREMIUM_HISTORY_SQL, raw_dir)
    assert_matches(H.run_claim_version_history(spark, raw_dir), H.CLAIM_VERSION_HISTORY_SQL, raw_dir)


def test_premium_periods(spark):
    """Made-up notices: a correction, a repeated premium, an impossible date."""
    notices = [
        ("S1", "100", "2020-01-01", "2019-12-01"), ("S1", "120", "2020-3-1", None), ("S1", "110", "2020-03-01", "2020-02-01"),
        ("S1", "110.00", "2020-06-01", None), ("S1", "90", "2020-09-01", None), ("S1", "1", "2020-02-30", None), ("S1", "NaN", "2020-02-01", None),
    ]
    frame = spark.createDataFrame(notices, "SubGrp_id string, Monthly_Premium string, Effective_Date string, Issued_Date string")
    found = sorted(tuple(r)[1:] for r in H.subgroup_premium_history(frame.union(frame)).collect())
    day, money = dt.date, Decimal
    assert found == [
        (day(2020, 1, 1), day(2020, 2, 29), money(100), None),
        (day(2020, 3, 1), day(2020, 8, 31), money(110), money(100)),
        (day(2020, 9, 1), None, money(90), money(110)),
    ]


def test_reports_need_only_stored_gold(spark, sf0001, lake):
    first = sorted(claims_reports_refresh(spark, sf0001, lake, AS_OF).collect())
    again = sorted(claims_reports_refresh(spark, "/no/such/folder", lake, AS_OF, gold_ready=True).collect())
    assert first == again and len(first) == 17
    assert all(lake.read("reports", r.table_name).count() == r.row_count for r in again)


def test_dearest_patients_come_from_the_stored_totals(spark, sf0001, lake, monkeypatch):
    read = []

    def noted(totals):
        read.extend(totals.inputFiles())
        return high_cost_claimants(totals)

    monkeypatch.setattr(refresh, "high_cost_claimants", noted)
    counts = {r.table_name: r.row_count for r in claims_reports_refresh(spark, sf0001, lake, AS_OF).collect()}
    assert read and all("/reports/patient_claim_totals/" in f for f in read)
    expected = high_cost_claimants(patient_claim_totals(lake.read("gold", "fact_claims")))
    stored = lake.read("reports", "high_cost_claimants")
    assert counts["high_cost_claimants"] == stored.count() > 0
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.collect()))
