"""Reports on the claims fact and data-quality jobs against the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.plans import analytics as A
from carelake.plans import quality as QL
from carelake.plans.layers import Layers
from carelake.sources.raw import RawTables

from .conftest import AS_OF
from .oracle import assert_matches, duckdb_rows


def _fact(spark, raw_dir):
    return Layers(spark, raw_dir)


REPORTS = {
    "claims_monthly_summary": (lambda g, a: A.claims_monthly_summary(g("fact_claims")), A.CLAIMS_MONTHLY_SUMMARY_SQL),
    "hospital_utilisation": (
        lambda g, a: A.hospital_utilisation(g("dim_hospital"), g("dim_patient"), g("fact_claims")),
        A.HOSPITAL_UTILISATION_SQL,
    ),
    "rejection_rate_by_disease": (lambda g, a: A.rejection_rate_by_disease(g("fact_claims")), A.REJECTION_RATE_BY_DISEASE_SQL),
    "group_loss_ratio": (
        lambda g, a: A.group_loss_ratio(g("dim_group"), g("dim_subgroup"), g("fact_claims")), A.GROUP_LOSS_RATIO_SQL
    ),
    "active_members_by_month": (
        lambda g, a: A.active_members_by_month(g("dim_subscriber"), g("dim_subgroup"), a), A.ACTIVE_MEMBERS_BY_MONTH_SQL
    ),
    "claims_outside_coverage": (
        lambda g, a: A.claims_outside_coverage(g("fact_claims"), g("dim_subscriber")), A.CLAIMS_OUTSIDE_COVERAGE_SQL
    ),
    "subscriber_age_bands": (lambda g, a: A.subscriber_age_bands(g("dim_subscriber"), a), A.SUBSCRIBER_AGE_BANDS_SQL),
    "top_diseases_per_city": (
        lambda g, a: A.top_diseases_per_city(g("fact_claims"), g("dim_patient")), A.TOP_DISEASES_PER_CITY_SQL
    ),
    "top_hospitals_per_state": (
        lambda g, a: A.top_hospitals_per_state(g("dim_hospital"), g("fact_claims")), A.TOP_HOSPITALS_PER_STATE_SQL
    ),
    "patient_claim_totals": (lambda g, a: A.patient_claim_totals(g("fact_claims")), A.PATIENT_CLAIM_TOTALS_SQL),
    "subscriber_claim_totals": (lambda g, a: A.subscriber_claim_totals(g("fact_claims")), A.SUBSCRIBER_CLAIM_TOTALS_SQL),
    "high_cost_claimants": (
        lambda g, a: A.high_cost_claimants(A.patient_claim_totals(g("fact_claims"))), A.HIGH_COST_CLAIMANTS_SQL
    ),
    "repeat_claims_within_30_days": (
        lambda g, a: A.repeat_claims_within_30_days(g("fact_claims")), A.REPEAT_CLAIMS_WITHIN_30_DAYS_SQL
    ),
    "rolling_30_day_hospital_amount": (
        lambda g, a: A.rolling_30_day_hospital_amount(g("fact_claims")), A.ROLLING_30_DAY_HOSPITAL_AMOUNT_SQL
    ),
    "claim_amount_outliers_by_disease": (
        lambda g, a: A.claim_amount_outliers_by_disease(g("fact_claims")), A.CLAIM_AMOUNT_OUTLIERS_BY_DISEASE_SQL
    ),
    "uncovered_disease_claims": (
        lambda g, a: A.uncovered_disease_claims(g("fact_claims"), g("dim_disease")), A.UNCOVERED_DISEASE_CLAIMS_SQL
    ),
    "group_type_monthly_pivot": (
        lambda g, a: A.group_type_monthly_pivot(g("fact_claims"), g("dim_group")), A.GROUP_TYPE_MONTHLY_PIVOT_SQL
    ),
    "claims_cube": (lambda g, a: A.claims_cube(g("fact_claims")), A.CLAIMS_CUBE_SQL),
    "disease_name_variants": (lambda g, a: A.disease_name_variants(g("fact_claims")), A.DISEASE_NAME_VARIANTS_SQL),
    "orphan_claims_report": (
        lambda g, a: A.orphan_claims_report(g("fact_claims"), g("dim_patient"), g("dim_subscriber")),
        A.ORPHAN_CLAIMS_REPORT_SQL,
    ),
    "hospital_claims_by_disease_month": (
        lambda g, a: A.hospital_claims_by_disease_month(g("fact_claims")), A.HOSPITAL_CLAIMS_BY_DISEASE_MONTH_SQL
    ),
    "claims_disease_key": (lambda g, a: A.claims_disease_key(g("fact_claims"), g("dim_disease")), A.CLAIMS_DISEASE_KEY_SQL),
    "patient_policy_holder": (
        lambda g, a: A.patient_policy_holder(g("fact_claims"), g("dim_patient"), g("dim_subscriber")), A.PATIENT_POLICY_HOLDER_SQL
    ),
    "subscriber_id_repair_audit": (
        None, QL.SUBSCRIBER_ID_REPAIR_AUDIT_SQL,
    ),
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference(spark, request, which, name):
    raw_dir = request.getfixturevalue(which)
    layers = Layers(spark, raw_dir)
    build, sql = REPORTS[name]
    if name == "subscriber_id_repair_audit":
        df = QL.subscriber_id_repair_audit(layers.silver("claims"), layers.gold("dim_subscriber"))
    else:
        df = build(layers.gold, AS_OF)
    assert_matches(df, sql, raw_dir, AS_OF)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_raw_quality_reports(spark, request, which):
    raw_dir = request.getfixturevalue(which)
    raw = RawTables(spark, raw_dir)
    assert_matches(QL.raw_missing_value_profile(raw), QL.RAW_MISSING_VALUE_PROFILE_SQL, raw_dir)
    assert_matches(QL.duplicate_claim_ids(raw["claims"]), QL.DUPLICATE_CLAIM_IDS_SQL, raw_dir)
    assert_matches(QL.claims_validation_quarantine(raw["claims"]), QL.CLAIMS_VALIDATION_QUARANTINE_SQL, raw_dir)
    layers = Layers(spark, raw_dir)
    assert_matches(QL.hospital_name_conflicts(layers.silver("hospital")), QL.HOSPITAL_NAME_CONFLICTS_SQL, raw_dir)
    audit = QL.gold_constraint_audit({t: layers.gold(t) for t in QL.GOLD_TABLES})
    assert_matches(audit, QL.GOLD_CONSTRAINT_AUDIT_SQL, raw_dir)


def test_approx_distinct_within_bounds(spark, sf001):
    fact = Layers(spark, sf001).fact
    approx = A.approx_distinct_patients_by_hospital_month(fact)
    rows = fact.where(F.col("hospital_id").isNotNull() & F.col("claim_date").isNotNull())
    exact = rows.groupBy("hospital_id", F.year("claim_date").alias("year"), F.month("claim_date").alias("month")).agg(
        F.count_distinct("patient_id").alias("exact")
    )
    joined = exact.join(approx, ["hospital_id", "year", "month"], "full").collect()
    assert all(r["exact"] is not None and r["approx_patients"] is not None for r in joined)
    errs = [abs(r["approx_patients"] - r["exact"]) / r["exact"] for r in joined]
    assert max(errs) <= 0.15
    assert sum(e <= 0.10 for e in errs) >= 0.95 * len(errs)


def test_approx_quantiles_rank_error(spark, sf001):
    fact = Layers(spark, sf001).fact
    out = {r["claim_type"]: r for r in A.approx_claim_amount_quantiles(fact).collect()}
    from carelake.functions.text import claim_type_stratum

    vals = fact.where(F.col("claim_amount").isNotNull()).select(
        claim_type_stratum("claim_type").alias("t"), F.col("claim_amount").cast("double").alias("v")
    ).collect()
    by_type: dict[str, list[float]] = {}
    for r in vals:
        by_type.setdefault(r["t"], []).append(r["v"])
    for t, vs in by_type.items():
        vs.sort()
        n = len(vs)
        assert out[t]["claim_rows"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = out[t][col]
            lo = sum(x < v for x in vs) + 1
            hi = sum(x <= v for x in vs)
            target = q * n
            assert v in vs
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
        assert out[t]["p50"] <= out[t]["p90"] <= out[t]["p99"]


def test_approx_top_diseases_bounds(spark, sf001):
    fact = Layers(spark, sf001).fact
    top = A.approx_top_diseases_by_month(fact, k=10).collect()
    names, exact = duckdb_rows(
        A.over_gold(
            r"SELECT CAST(year(claim_date) AS INTEGER) y, CAST(month(claim_date) AS INTEGER) m, "
            r"lower(regexp_replace(disease_name, '^\s+|\s+$', '', 'g')) d, count(*) c FROM fact_claims "
            "WHERE claim_date IS NOT NULL GROUP BY 1, 2, 3"
        ),
        sf001,
    )
    counts = {(y, m, d): c for y, m, d, c in exact if d is not None and d != "na"}
    month_n: dict = {}
    for (y, m, d), c in counts.items():
        month_n[(y, m)] = month_n.get((y, m), 0) + c
    reported = {(r["year"], r["month"], r["disease"]): r["approx_rows"] for r in top}
    for (y, m, d), c in counts.items():
        n = month_n[(y, m)]
        if c > n / 10:
            assert (y, m, d) in reported
        if (y, m, d) in reported:
            assert c - n / 10 <= reported[(y, m, d)] <= c


def test_stratified_sample_sizes_and_reproducible(spark, sf001):
    fact = Layers(spark, sf001).fact
    s1 = A.stratified_claim_sample(fact, seed=11)
    s2 = A.stratified_claim_sample(fact.repartition(5), seed=11)
    from carelake.functions.text import claim_type_stratum

    sizes = {r[0]: r[1] for r in fact.groupBy(claim_type_stratum("claim_type")).count().collect()}
    got = {r[0]: r[1] for r in s1.groupBy("stratum").count().collect()}
    for stratum, n in sizes.items():
        assert got[stratum] == max(math.ceil(0.01 * n), min(50, n))
    assert sorted(s1.collect(), key=repr) == sorted(s2.collect(), key=repr)
    s3 = A.stratified_claim_sample(fact, seed=12)
    assert sorted(s1.collect(), key=repr) != sorted(s3.collect(), key=repr)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FACT = "claim_id int, patient_id string, sub_id string, grp_id string, date_id int, claim_date date, claim_amount decimal(12,2)"


def test_policy_holder_claims_are_spread_after_the_lookup(spark):
    """A holder named on most claims must not have all of them counted in one task."""
    fact = spark.createDataFrame([(i, f"p{i % 3}", "s1", None, None, None, None) for i in range(9)], FACT)
    ids = lambda name, values: spark.createDataFrame([(v,) for v in values], f"{name} string")
    out = A.patient_policy_holder(fact, ids("patient_id", ["p0", "p1", "p9"]), ids("sub_id", ["s1"]))
    assert re.search(r"hashpartitioning\(patient_id#\d+, claim_id#\d+, \d+\), REPARTITION_BY_NUM", _plan(out))
    assert sorted(map(tuple, out.collect())) == [("p0", "s1", 3, 3, 1), ("p1", "s1", 3, 3, 1), ("p9", None, 0, 0, 0)]


def test_orphan_report_groups_failing_rows_only(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, "p1", "s1", "g", 1, day, Decimal(1)), (2, "p1", "s1", None, 1, day, Decimal(1)), (2, "p2", "s1", None, 1, day, None)]
    ids = lambda name, value: spark.createDataFrame([(value,)], f"{name} string")
    out = A.orphan_claims_report(spark.createDataFrame(rows, FACT), ids("patient_id", "p1"), ids("sub_id", "s1"))
    assert re.search(r"Filter \(.*isnull.* OR .*isnull", _plan(out))
    assert {r[0]: (r[1], r[2]) for r in out.collect()} == {
        "unknown_patient": (1, 1), "unknown_subscriber": (0, 0), "no_group": (2, 1), "no_date_key": (0, 0), "no_claim_date": (0, 0), "no_amount": (1, 1)
    }
