"""Totals shared by several reports give what the claims themselves give."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from types import SimpleNamespace

from carelake.plans import questions as Q
from carelake.plans.analytics import STANDING_REPORTS
from carelake.plans.totals import CLAIM_TOTALS, store_claim_totals

from .conftest import AS_OF

FACT = (
    "hospital_id string, subgrp_id string, grp_id string, claim_date date, claim_type string, claim_or_rejected string, "
    "disease_name string, claim_amount decimal(12,2)"
)


def small_gold(spark):
    """Made-up claims: a repeated row, missing keys, dates and amounts, padded texts and an unknown hospital."""
    day, money = dt.date, Decimal
    claims = [
        ("H1", "S1", "G1", day(2020, 1, 5), "claims of value", "Y", "Glaucoma", money("10.25")),
        ("H1", "S1", "G1", day(2020, 1, 5), "claims of value", "Y", "Glaucoma", money("10.25")),
        ("H1", "S2", "G1", day(2020, 1, 31), "claims of value", " n", " glaucoma ", money("-3.00")),
        ("H2", "S2", None, day(2021, 1, 1), None, "N", "NA", None),
        ("H9", None, "G2", None, "", None, None, money("7.00")),
        (None, None, None, None, None, None, None, None),
    ]
    return {
        "fact_claims": spark.createDataFrame(claims, FACT),
        "dim_hospital": spark.createDataFrame([("H1", "One", "X", "A"), ("H2", "Two", "Y", "A"), ("H3", None, None, None)], "hospital_id string, hospital_name string, city string, state string"),
        "dim_patient": spark.createDataFrame([("H1",), (None,)], "hospital_id string"),
        "dim_subgroup": spark.createDataFrame([("S1", "G1"), ("S2", "G2")], "subgrp_id string, grp_id string"),
        "dim_group": spark.createDataFrame([("G1", "a", "Govt", money(5)), ("G2", "b", "Private", None)], "grp_id string, grp_name string, grp_type string, premium_written decimal(12,2)"),
    }


SHARING = ("hospital_utilisation", "rejection_rate_by_disease", "group_loss_ratio", "top_hospitals_per_state", "group_type_monthly_pivot", "claims_cube")


def test_reports_on_totals_equal_those_on_claims(spark, lake):
    gold = small_gold(spark)
    lake.write(gold["fact_claims"], "gold", "fact_claims")
    fact = lake.read("gold", "fact_claims")
    for rows in (fact, fact.limit(0)):
        from_totals, from_claims = gold | store_claim_totals(rows, lake), gold | dict.fromkeys(CLAIM_TOTALS, rows)
        for name in SHARING:
            report = STANDING_REPORTS[name](from_totals.__getitem__, AS_OF)
            assert not any("/fact_claims/" in f for f in report.inputFiles()), name
            expected = STANDING_REPORTS[name](from_claims.__getitem__, AS_OF)
            assert report.dtypes == expected.dtypes
            assert sorted(map(str, report.collect())) == sorted(map(str, expected.collect())), name


def test_answers_on_totals_equal_those_on_claims(spark, lake):
    gold = small_gold(spark)
    lake.write(gold["fact_claims"], "gold", "fact_claims")
    fact = lake.read("gold", "fact_claims")
    for rows in (fact, fact.limit(0)):
        layers, totals = SimpleNamespace(gold=(gold | {"fact_claims": rows}).__getitem__), store_claim_totals(rows, lake)
        for name in ("max_claims_by_disease", "total_rejected_claims", "most_profitable_group"):
            answer, expected = Q.answer(name, layers, AS_OF, totals), Q.answer(name, layers, AS_OF)
            assert not any("/fact_claims/" in f for f in answer.inputFiles()), name
            assert answer.dtypes == expected.dtypes and answer.collect() == expected.collect(), name
