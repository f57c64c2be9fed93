"""Silver and gold tables against the reference SQL, on regular and odd data."""

from __future__ import annotations

import pytest

from carelake.plans import gold as G
from carelake.plans import silver as S
from carelake.plans.layers import Layers

from .oracle import assert_matches

SILVER = {
    "patient_records": S.SILVER_PATIENT_RECORDS_SQL,
    "subscriber": S.SILVER_SUBSCRIBER_SQL,
    "claims": S.SILVER_CLAIMS_SQL,
    "hospital": S.SILVER_HOSPITAL_SQL,
    "disease": S.SILVER_DISEASE_SQL,
    "policy_group": S.SILVER_POLICY_GROUP_SQL,
    "grpsubgrp": S.SILVER_GRPSUBGRP_SQL,
    "subgroup": S.SILVER_SUBGROUP_SQL,
}

GOLD = {
    "dim_hospital": G.DIM_HOSPITAL_SQL,
    "dim_disease": G.DIM_DISEASE_SQL,
    "dim_subgroup": G.DIM_SUBGROUP_SQL,
    "dim_group": G.DIM_GROUP_SQL,
    "dim_subscriber": G.DIM_SUBSCRIBER_SQL,
    "dim_patient": G.DIM_PATIENT_SQL,
    "dim_date": G.DIM_DATE_SQL,
    "fact_claims": G.FACT_CLAIMS_SQL,
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("source", sorted(SILVER))
def test_silver_matches_reference(spark, request, which, source):
    raw_dir = request.getfixturevalue(which)
    assert_matches(Layers(spark, raw_dir).silver(source), SILVER[source], raw_dir)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("table", sorted(GOLD))
def test_gold_matches_reference(spark, request, which, table):
    raw_dir = request.getfixturevalue(which)
    assert_matches(Layers(spark, raw_dir).gold(table), GOLD[table], raw_dir)


def test_dimension_keys_unique(spark, odd):
    layers = Layers(spark, odd)
    for table, key in [("dim_hospital", "hospital_id"), ("dim_patient", "patient_id"), ("dim_subscriber", "sub_id"),
                       ("dim_subgroup", "subgrp_id"), ("dim_group", "grp_id"), ("dim_disease", "disease_id"),
                       ("dim_date", "date_id")]:
        df = layers.gold(table)
        assert df.count() == df.select(key).distinct().count(), table


def test_fact_keeps_every_silver_claim(spark, odd):
    layers = Layers(spark, odd)
    assert layers.fact.count() == layers.silver("claims").count()


def test_survivor_does_not_depend_on_partitioning(spark, odd):
    a = Layers(spark, odd).gold("dim_patient").collect()
    layers = Layers(spark, odd)
    layers._silver["patient_records"] = layers.silver("patient_records").repartition(13)
    b = layers.gold("dim_patient").collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)
