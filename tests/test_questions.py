"""The thirteen business questions against the reference SQL."""

from __future__ import annotations

import pytest

from carelake.plans import questions as Q
from carelake.plans.layers import Layers

from .conftest import AS_OF
from .oracle import assert_matches

SQL = {
    "max_claims_by_disease": Q.MAX_CLAIMS_BY_DISEASE_SQL,
    "subscribers_under_30": Q.SUBSCRIBERS_UNDER_30_SQL,
    "group_max_subgroups": Q.GROUP_MAX_SUBGROUPS_SQL,
    "hospital_most_patients": Q.HOSPITAL_MOST_PATIENTS_SQL,
    "most_subscribed_subgroup": Q.MOST_SUBSCRIBED_SUBGROUP_SQL,
    "total_rejected_claims": Q.TOTAL_REJECTED_CLAIMS_SQL,
    "top_claim_city": Q.TOP_CLAIM_CITY_SQL,
    "govt_vs_private": Q.GOVT_VS_PRIVATE_SQL,
    "avg_monthly_premium": Q.AVG_MONTHLY_PREMIUM_SQL,
    "most_profitable_group": Q.MOST_PROFITABLE_GROUP_SQL,
    "patients_under_18_cancer": Q.PATIENTS_UNDER_18_CANCER_SQL,
    "cashless_high_charges": Q.CASHLESS_HIGH_CHARGES_SQL,
    "female_over_40_knee_surgery": Q.FEMALE_OVER_40_KNEE_SURGERY_SQL,
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_question_matches_reference(spark, request, which, name):
    raw_dir = request.getfixturevalue(which)
    df = Q.answer(name, Layers(spark, raw_dir), AS_OF)
    assert_matches(df, SQL[name], raw_dir, AS_OF)


def test_stored_answer_replaces_rows(spark, sf0001, lake):
    from carelake.sources.warehouse import Warehouse

    wh = Warehouse(spark, lake)
    layers = Layers(spark, sf0001)
    first = Q.store_answer("max_claims_by_disease", layers, wh, AS_OF).count()
    second = Q.store_answer("max_claims_by_disease", layers, wh, AS_OF).count()
    assert first == second == 7
    assert wh.result_table("max_claims_by_disease").count() == 7
