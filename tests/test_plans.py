"""Physical plans of the reports: no cartesian products, no Python row evaluation, no global windows."""

from __future__ import annotations

import re

import pytest

from carelake.plans import gold as G
from carelake.plans import analytics as A
from carelake.plans import linkage as LK
from carelake.plans import questions as Q
from carelake.plans import quality as QL
from carelake.plans.layers import Layers

from .conftest import AS_OF

REPORTS = {
    "claims_monthly_summary": lambda g: A.claims_monthly_summary(g("fact_claims")),
    "hospital_utilisation": lambda g: A.hospital_utilisation(g("dim_hospital"), g("dim_patient"), g("fact_claims")),
    "rejection_rate_by_disease": lambda g: A.rejection_rate_by_disease(g("fact_claims")),
    "group_loss_ratio": lambda g: A.group_loss_ratio(g("dim_group"), g("dim_subgroup"), g("fact_claims")),
    "active_members_by_month": lambda g: A.active_members_by_month(g("dim_subscriber"), g("dim_subgroup"), AS_OF),
    "claims_outside_coverage": lambda g: A.claims_outside_coverage(g("fact_claims"), g("dim_subscriber")),
    "top_diseases_per_city": lambda g: A.top_diseases_per_city(g("fact_claims"), g("dim_patient")),
    "top_hospitals_per_state": lambda g: A.top_hospitals_per_state(g("dim_hospital"), g("fact_claims")),
    "high_cost_claimants": lambda g: A.high_cost_claimants(A.patient_claim_totals(g("fact_claims"))),
    "patient_claim_totals": lambda g: A.patient_claim_totals(g("fact_claims")),
    "repeat_claims_within_30_days": lambda g: A.repeat_claims_within_30_days(g("fact_claims")),
    "rolling_30_day_hospital_amount": lambda g: A.rolling_30_day_hospital_amount(g("fact_claims")),
    "claim_amount_outliers_by_disease": lambda g: A.claim_amount_outliers_by_disease(g("fact_claims")),
    "uncovered_disease_claims": lambda g: A.uncovered_disease_claims(g("fact_claims"), g("dim_disease")),
    "group_type_monthly_pivot": lambda g: A.group_type_monthly_pivot(g("fact_claims"), g("dim_group")),
    "claims_cube": lambda g: A.claims_cube(g("fact_claims")),
    "disease_name_variants": lambda g: A.disease_name_variants(g("fact_claims")),
    "orphan_claims_report": lambda g: A.orphan_claims_report(g("fact_claims"), g("dim_patient"), g("dim_subscriber")),
    "stratified_claim_sample": lambda g: A.stratified_claim_sample(g("fact_claims")),
    "approx_top_diseases_by_month": lambda g: A.approx_top_diseases_by_month(g("fact_claims")),
    "top_claim_city": lambda g: Q.top_claim_city(g("fact_claims"), g("dim_patient")),
    "most_profitable_group": lambda g: Q.most_profitable_group(g("fact_claims"), g("dim_subgroup"), g("dim_group")),
    "cashless_high_charges": lambda g: Q.cashless_high_charges(g("fact_claims"), g("dim_subscriber")),
    "gold_constraint_audit": lambda g: QL.constraint_audit("fact_claims", g("fact_claims")),
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_is_distributed(spark, sf0001, name):
    plan = _plan(REPORTS[name](Layers(spark, sf0001).gold))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name}: {bad}"
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), f"{name}: window without partition: {line}"


def test_stored_fact_scan_is_pruned_and_filtered(spark, sf0001, lake):
    layers = Layers(spark, sf0001)
    lake.write(layers.fact, "gold", "fact_claims")
    fact = lake.read("gold", "fact_claims")
    plan = _plan(Q.cashless_high_charges(fact, layers.gold("dim_subscriber")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "claim_amount" in line]
    assert scan, plan
    assert "GreaterThanOrEqual(claim_amount" in scan[0]
    read_schema = scan[0].split("ReadSchema:")[-1]
    assert "disease_name" not in read_schema and "claim_date" not in read_schema


def test_cluster_plans_have_no_pairs(spark, sf0001):
    from pyspark.sql import functions as F

    from carelake.operators.components import star_edges

    subs = Layers(spark, sf0001).gold("dim_subscriber")
    edges = star_edges(subs, "sub_id", F.col("phone"), F.col("phone") != "NA")
    # One edge per member of a shared phone beyond its smallest member, never one per pair.
    extra = subs.where("phone <> 'NA'").groupBy("phone").count().agg(F.sum(F.col("count") - 1)).first()[0]
    assert edges.count() == extra
    plan = _plan(edges)
    for bad in FORBIDDEN:
        assert bad not in plan


def test_claims_are_typed_before_the_lookups(spark):
    # Made-up silver and gold rows.
    claims = spark.sql("SELECT '1' AS claim_id, 'P1' AS patient_id, 'S1' AS sub_id, 'flu' AS disease_name, 'Cashless' AS claim_type, "
                       "12.5D AS claim_amount, 'N' AS Claim_Or_Rejected, '2024-02-01' AS claim_date").distinct()
    lookups = [
        spark.createDataFrame(rows, schema)
        for rows, schema in (
            ([("P1", "H1")], "patient_id string, hospital_id string"),
            ([("S1", "G1")], "sub_id string, subgrp_id string"),
            ([("G1", "GRP1")], "subgrp_id string, grp_id string"),
        )
    ]
    fact = G.fact_claims(claims, G.dim_date(claims), *lookups)
    top = fact._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
    assert "try_to_date" not in top.lower() and "rlike" not in top.lower() and "cast(" not in top.lower()
    row = fact.first()
    assert (row.claim_id, str(row.claim_amount), str(row.claim_date), row.date_id) == (1, "12.50", "2024-02-01", 20240201)
    assert (row.hospital_id, row.subgrp_id, row.grp_id) == ("H1", "G1", "GRP1")
