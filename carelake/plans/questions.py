"""The thirteen business questions, answered on the gold star schema.

Each question is a function of gold DataFrames. Joins are inner and match
exact text. Top-k answers break ties by the group keys ascending, NULL last,
so the answer is deterministic. Ages are differences of calendar years on a
reference date (the run date unless given).

``run_<question>(spark, raw_dir)`` answers a question on the raw extracts
of ``raw_dir`` and stores the answer in its result table, replacing earlier
rows, then returns the stored rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import age_years
from ..operators.ranking import top_k
from ..sources.lake import Lake
from ..sources.warehouse import Warehouse
from ..specs import QUESTION_ORDER
from .gold import over_gold
from .layers import Layers
from .totals import claims_of, store_claim_totals

AsOf = _dt.date | str | None


def max_claims_by_disease(fact: DataFrame, k: int = 7) -> DataFrame:
    """The k disease names with the most fact rows; names are exact text."""
    counts = fact.groupBy("disease_name").agg(F.sum(claims_of(fact)).alias("total_claims"))
    return top_k(counts, "total_claims", k, ["disease_name"]).select(
        "disease_name", F.col("total_claims").cast("int").alias("total_claims")
    )


def subscribers_under_30(dim_subscriber: DataFrame, as_of: AsOf = None, limit: int = 30) -> DataFrame:
    """Subscribers younger than ``limit`` who carry a subgroup id (neither NULL nor 'NA')."""
    age = age_years("birth_date", as_of)
    return dim_subscriber.where(
        (age < limit) & F.col("subgrp_id").isNotNull() & (F.col("subgrp_id") != "NA")
    ).select("sub_id", "first_name", "last_name", age.alias("age"), "subgrp_id")


def group_max_subgroups(dim_group: DataFrame, dim_subgroup: DataFrame, k: int = 1) -> DataFrame:
    """The group owning the most subgroups (through each subgroup's single owner)."""
    paired = dim_group.select("grp_id", "grp_name").join(dim_subgroup.select("grp_id", "subgrp_id"), "grp_id")
    counts = paired.groupBy("grp_id", "grp_name").agg(F.count("subgrp_id").alias("subgroup_count"))
    return top_k(counts, "subgroup_count", k, ["grp_id", "grp_name"]).select(
        "grp_id", "grp_name", F.col("subgroup_count").cast("int").alias("subgroup_count")
    )


def hospital_most_patients(dim_patient: DataFrame, k: int = 1) -> DataFrame:
    """The hospital name with the most patients; shared names merge and NULL is a group."""
    counts = dim_patient.groupBy("hospital_name").agg(F.count(F.lit(1)).alias("patient_count"))
    return top_k(counts, "patient_count", k, ["hospital_name"]).select(
        "hospital_name", F.col("patient_count").cast("int").alias("patient_count")
    )


def most_subscribed_subgroup(dim_subscriber: DataFrame, dim_subgroup: DataFrame, k: int = 1) -> DataFrame:
    """The subgroup with the most subscribers, matched on exact subgroup id text."""
    per_subgroup = dim_subscriber.groupBy("subgrp_id").agg(F.count(F.lit(1)).alias("n"))
    paired = per_subgroup.join(dim_subgroup.select("subgrp_id", "subgrp_name"), "subgrp_id")
    counts = paired.groupBy("subgrp_id", "subgrp_name").agg(F.sum("n").alias("subscription_count"))
    return top_k(counts, "subscription_count", k, ["subgrp_id", "subgrp_name"]).select(
        "subgrp_id", "subgrp_name", F.col("subscription_count").cast("int").alias("subscription_count")
    )


def total_rejected_claims(fact: DataFrame) -> DataFrame:
    """Fact rows whose decision is exactly 'Y'; one row, 0 on empty input."""
    rejected = F.sum(F.when(F.col("claim_or_rejected") == "Y", claims_of(fact)))
    return fact.agg(F.coalesce(rejected, F.lit(0)).cast("int").alias("total_rejected"))


def top_claim_city(fact: DataFrame, dim_patient: DataFrame, k: int = 1) -> DataFrame:
    """The patient city with the most claims.

    Claims are counted per patient first (map-side partial counts absorb a
    patient with a large share of the claims), so the join sees one row per
    patient on both sides.
    """
    per_patient = fact.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    paired = per_patient.join(dim_patient.select("patient_id", "city"), "patient_id")
    counts = paired.groupBy("city").agg(F.sum("n").alias("claim_count"))
    return top_k(counts, "claim_count", k, ["city"]).select("city", F.col("claim_count").cast("int").alias("claim_count"))


def govt_vs_private(dim_subscriber: DataFrame, dim_subgroup: DataFrame, dim_group: DataFrame) -> DataFrame:
    """Distinct subscribers per group type, largest first."""
    paired = (
        dim_subscriber.select("sub_id", "subgrp_id")
        .join(dim_subgroup.select("subgrp_id", "grp_id"), "subgrp_id")
        .join(dim_group.select("grp_id", "grp_type"), "grp_id")
    )
    counts = paired.groupBy("grp_type").agg(F.count_distinct("sub_id").cast("int").alias("subscriber_count"))
    return counts.orderBy(F.desc("subscriber_count"), F.asc_nulls_last("grp_type"))


def avg_monthly_premium(dim_subscriber: DataFrame, dim_subgroup: DataFrame) -> DataFrame:
    """Mean premium over subscribers (popular subgroups weigh more), exact, rounded half up."""
    per_subgroup = dim_subscriber.groupBy("subgrp_id").agg(F.count(F.lit(1)).alias("members"))
    paired = per_subgroup.join(dim_subgroup.select("subgrp_id", "monthly_premium"), "subgrp_id")
    totals = paired.agg(
        F.sum(F.col("monthly_premium") * F.col("members")).alias("total"),
        F.sum(F.when(F.col("monthly_premium").isNotNull(), F.col("members"))).alias("n"),
    )
    return totals.select(_half_up_mean("total", "n").alias("average_monthly_premium"))


def _half_up_mean(total: str, n: str):
    """total / n rounded half up (away from zero) to 2 places, exactly.

    Works in whole cents: with S cents over n items the rounded mean is
    sign(S) * floor((2|S| + n) / 2n) cents. Integer division keeps it exact
    however many rows there are.
    """
    return F.expr(
        f"CASE WHEN {n} > 0 THEN CAST(signum({total}) * "
        f"((CAST(abs({total}) * 200 AS DECIMAL(38,0)) + {n}) div (2 * {n})) / 100 AS DECIMAL(10,2)) END"
    )


def most_profitable_group(fact: DataFrame, dim_subgroup: DataFrame, dim_group: DataFrame, k: int = 1) -> DataFrame:
    """The group with the largest claim total, reached through each claim's subgroup.

    Claims are summed per subgroup first, so only one row per subgroup meets
    the small dimension joins.
    """
    per_subgroup = fact.groupBy("subgrp_id").agg(F.sum("claim_amount").alias("amount"))
    paired = per_subgroup.join(dim_subgroup.select("subgrp_id", "grp_id"), "subgrp_id").join(
        dim_group.select("grp_id", "grp_name"), "grp_id"
    )
    sums = paired.groupBy("grp_id", "grp_name").agg(F.sum("amount").cast("decimal(38,2)").alias("total_revenue"))
    return top_k(sums, "total_revenue", k, ["grp_id", "grp_name"]).select("grp_id", "grp_name", "total_revenue")


def patients_under_18_cancer(dim_patient: DataFrame, as_of: AsOf = None, limit: int = 18, term: str = "cancer") -> DataFrame:
    age = age_years("patient_birth_date", as_of)
    return dim_patient.where((age < limit) & F.lower("disease_name").contains(term)).select(
        "patient_id", "patient_name", age.alias("age"), "disease_name"
    )


def cashless_high_charges(fact: DataFrame, dim_subscriber: DataFrame, minimum: int = 50000) -> DataFrame:
    """Claims of at least ``minimum`` under subscribers eligible for cashless treatment ('Y')."""
    eligible = dim_subscriber.where(F.col("elig_ind") == "Y").select("sub_id", "elig_ind")
    high = fact.where(F.col("claim_amount") >= minimum).select("patient_id", "sub_id", "claim_amount")
    return high.join(eligible, "sub_id").select("patient_id", "sub_id", "elig_ind", "claim_amount")


def female_over_40_knee_surgery(
    dim_patient: DataFrame, as_of: AsOf = None, gender: str = "Female", over: int = 40, term: str = "knee"
) -> DataFrame:
    age = age_years("patient_birth_date", as_of)
    return dim_patient.where(
        (F.col("patient_gender") == gender) & (age > over) & F.lower("disease_name").contains(term)
    ).select("patient_id", "patient_name", "patient_gender", "patient_birth_date", "disease_name", "hospital_name")


def answer(name: str, layers: Layers, as_of: AsOf = None, totals: dict[str, DataFrame] | None = None) -> DataFrame:
    """The named question answered on the gold tables of ``layers``, and on ``totals`` of the claims where they suffice."""
    g = layers.gold
    claims = lambda kind: totals[kind] if totals else g("fact_claims")
    if name == "max_claims_by_disease":
        return max_claims_by_disease(claims("claims_by_disease"))
    if name == "subscribers_under_30":
        return subscribers_under_30(g("dim_subscriber"), as_of)
    if name == "group_max_subgroups":
        return group_max_subgroups(g("dim_group"), g("dim_subgroup"))
    if name == "hospital_most_patients":
        return hospital_most_patients(g("dim_patient"))
    if name == "most_subscribed_subgroup":
        return most_subscribed_subgroup(g("dim_subscriber"), g("dim_subgroup"))
    if name == "total_rejected_claims":
        return total_rejected_claims(claims("claims_by_disease"))
    if name == "top_claim_city":
        return top_claim_city(g("fact_claims"), g("dim_patient"))
    if name == "govt_vs_private":
        return govt_vs_private(g("dim_subscriber"), g("dim_subgroup"), g("dim_group"))
    if name == "avg_monthly_premium":
        return avg_monthly_premium(g("dim_subscriber"), g("dim_subgroup"))
    if name == "most_profitable_group":
        return most_profitable_group(claims("claims_by_subgroup"), g("dim_subgroup"), g("dim_group"))
    if name == "patients_under_18_cancer":
        return patients_under_18_cancer(g("dim_patient"), as_of)
    if name == "cashless_high_charges":
        return cashless_high_charges(g("fact_claims"), g("dim_subscriber"))
    if name == "female_over_40_knee_surgery":
        return female_over_40_knee_surgery(g("dim_patient"), as_of)
    raise KeyError(name)


def answers(layers: Layers, lake: Lake, as_of: AsOf = None) -> dict[str, DataFrame]:
    """All thirteen answers by name. Those that only add up claims share one pass over the fact, stored in ``lake``."""
    totals = store_claim_totals(layers.gold("fact_claims"), lake, ("claims_by_disease", "claims_by_subgroup"))
    return {name: answer(name, layers, as_of, totals) for name in QUESTION_ORDER}


# Answers read back without repeated rows.
READ_BACK_DISTINCT = {"max_claims_by_disease", "hospital_most_patients"}


def store_answer(name: str, layers: Layers, warehouse: Warehouse, as_of: AsOf = None) -> DataFrame:
    """Answers a question, replaces its result table's rows and returns the stored rows."""
    warehouse.create_result(name)
    warehouse.store_result(name, answer(name, layers, as_of))
    return warehouse.result_table(name, distinct=name in READ_BACK_DISTINCT)


def _run(name: str, spark: SparkSession, raw_dir: str, as_of: AsOf = None, lake: Lake | None = None) -> DataFrame:
    lake = lake or Lake.fresh(spark, name)
    return store_answer(name, Layers(spark, raw_dir), Warehouse(spark, lake), as_of)


def run_max_claims_by_disease(spark: SparkSession, raw_dir: str, **kw) -> DataFrame:
    return _run("max_claims_by_disease", spark, raw_dir, **kw)


def run_subscribers_under_30(spark: SparkSession, raw_dir: str, **kw) -> DataFrame:
    return _run("subscribers_under_30", spark, raw_dir, **kw)


def run_group_max_subgroups(spark: SparkSession, raw_dir: str, **kw) -> DataFrame:
    return _run("group_max_subgroups", spark, raw_dir, **kw)


def run_hospital_most_patients(spark: SparkSession, raw_dir: str, **kw) -> DataFrame:
    return _run("hospital_most_patients", spark, raw_dir, **kw)


def run_most_subscribed_subgroup(spark: SparkSession, raw_dir: str, **kw) -> DataFrame:
    return _run("most_subscribed_subgroup", spark, raw_dir, **kw)


def run_total_rejected_claims(spark: SparkSession, raw_dir: str, **kw) -> DataFrame:
    return _run("total_rejected_claims", spark, raw_dir, **kw)


def run_top_claim_city(spark: SparkSession, raw_dir: str, **kw) -> DataFrame:
    return _run("top_claim_city", spark, raw_dir, **kw)


def run_govt_vs_private(spark: SparkSession, raw_dir: str, **kw) -> DataFrame:
    return _run("govt_vs_private", spark, raw_dir, **kw)


def run_avg_monthly_premium(spark: SparkSession, raw_dir: str, **kw) -> DataFrame:
    return _run("avg_monthly_premium", spark, raw_dir, **kw)


def run_most_profitable_group(spark: SparkSession, raw_dir: str, **kw) -> DataFrame:
    return _run("most_profitable_group", spark, raw_dir, **kw)


def run_patients_under_18_cancer(spark: SparkSession, raw_dir: str, **kw) -> DataFrame:
    return _run("patients_under_18_cancer", spark, raw_dir, **kw)


def run_cashless_high_charges(spark: SparkSession, raw_dir: str, **kw) -> DataFrame:
    return _run("cashless_high_charges", spark, raw_dir, **kw)


def run_female_over_40_knee_surgery(spark: SparkSession, raw_dir: str, **kw) -> DataFrame:
    return _run("female_over_40_knee_surgery", spark, raw_dir, **kw)


# Reference SQL for the questions (DuckDB over the raw tables; ages on current_date).

# The final SELECT of each question, over the star-schema expressions.
QUESTION_SELECTS = {
    "max_claims_by_disease": (
        "SELECT disease_name, CAST(count(*) AS INTEGER) AS total_claims FROM fact_claims "
        "GROUP BY disease_name ORDER BY total_claims DESC, disease_name ASC NULLS LAST LIMIT 7"
    ),
    "subscribers_under_30": (
        "SELECT sub_id, first_name, last_name, CAST(year(current_date) - year(birth_date) AS INTEGER) AS age, subgrp_id "
        "FROM dim_subscriber WHERE year(current_date) - year(birth_date) < 30 "
        "AND subgrp_id IS NOT NULL AND subgrp_id <> 'NA'"
    ),
    "group_max_subgroups": (
        "SELECT g.grp_id, g.grp_name, CAST(count(s.subgrp_id) AS INTEGER) AS subgroup_count "
        "FROM dim_group g JOIN dim_subgroup s ON g.grp_id = s.grp_id GROUP BY g.grp_id, g.grp_name "
        "ORDER BY subgroup_count DESC, g.grp_id ASC NULLS LAST, g.grp_name ASC NULLS LAST LIMIT 1"
    ),
    "hospital_most_patients": (
        "SELECT hospital_name, CAST(count(*) AS INTEGER) AS patient_count FROM dim_patient "
        "GROUP BY hospital_name ORDER BY patient_count DESC, hospital_name ASC NULLS LAST LIMIT 1"
    ),
    "most_subscribed_subgroup": (
        "SELECT s.subgrp_id, sg.subgrp_name, CAST(count(*) AS INTEGER) AS subscription_count "
        "FROM dim_subscriber s JOIN dim_subgroup sg ON s.subgrp_id = sg.subgrp_id "
        "GROUP BY s.subgrp_id, sg.subgrp_name "
        "ORDER BY subscription_count DESC, s.subgrp_id ASC NULLS LAST, sg.subgrp_name ASC NULLS LAST LIMIT 1"
    ),
    "total_rejected_claims": (
        "SELECT CAST(count(*) AS INTEGER) AS total_rejected FROM fact_claims WHERE claim_or_rejected = 'Y'"
    ),
    "top_claim_city": (
        "SELECT p.city, CAST(count(*) AS INTEGER) AS claim_count FROM fact_claims f "
        "JOIN dim_patient p ON f.patient_id = p.patient_id GROUP BY p.city "
        "ORDER BY claim_count DESC, p.city ASC NULLS LAST LIMIT 1"
    ),
    "govt_vs_private": (
        "SELECT g.grp_type, CAST(count(DISTINCT s.sub_id) AS INTEGER) AS subscriber_count "
        "FROM dim_subscriber s JOIN dim_subgroup sg ON s.subgrp_id = sg.subgrp_id "
        "JOIN dim_group g ON sg.grp_id = g.grp_id GROUP BY g.grp_type "
        "ORDER BY subscriber_count DESC, g.grp_type ASC NULLS LAST"
    ),
    "avg_monthly_premium": (
        "SELECT CASE WHEN count(sg.monthly_premium) > 0 THEN CAST(sign(sum(sg.monthly_premium)) * "
        "((CAST(abs(sum(sg.monthly_premium)) * 200 AS HUGEINT) + count(sg.monthly_premium)) "
        "// (2 * count(sg.monthly_premium))) / 100 AS DECIMAL(10,2)) END AS average_monthly_premium "
        "FROM dim_subscriber s JOIN dim_subgroup sg ON s.subgrp_id = sg.subgrp_id"
    ),
    "most_profitable_group": (
        "SELECT g.grp_id, g.grp_name, CAST(sum(f.claim_amount) AS DECIMAL(38,2)) AS total_revenue "
        "FROM fact_claims f JOIN dim_subgroup sg ON f.subgrp_id = sg.subgrp_id "
        "JOIN dim_group g ON sg.grp_id = g.grp_id GROUP BY g.grp_id, g.grp_name "
        "ORDER BY total_revenue DESC NULLS LAST, g.grp_id ASC NULLS LAST, g.grp_name ASC NULLS LAST LIMIT 1"
    ),
    "patients_under_18_cancer": (
        "SELECT patient_id, patient_name, CAST(year(current_date) - year(patient_birth_date) AS INTEGER) AS age, "
        "disease_name FROM dim_patient WHERE year(current_date) - year(patient_birth_date) < 18 "
        "AND lower(disease_name) LIKE '%cancer%'"
    ),
    "cashless_high_charges": (
        "SELECT f.patient_id, f.sub_id, s.elig_ind, f.claim_amount FROM fact_claims f "
        "JOIN dim_subscriber s ON f.sub_id = s.sub_id WHERE s.elig_ind = 'Y' AND f.claim_amount >= 50000"
    ),
    "female_over_40_knee_surgery": (
        "SELECT patient_id, patient_name, patient_gender, patient_birth_date, disease_name, hospital_name "
        "FROM dim_patient WHERE patient_gender = 'Female' "
        "AND year(current_date) - year(patient_birth_date) > 40 AND lower(disease_name) LIKE '%knee%'"
    ),
}

MAX_CLAIMS_BY_DISEASE_SQL = over_gold(QUESTION_SELECTS["max_claims_by_disease"])
SUBSCRIBERS_UNDER_30_SQL = over_gold(QUESTION_SELECTS["subscribers_under_30"])
GROUP_MAX_SUBGROUPS_SQL = over_gold(QUESTION_SELECTS["group_max_subgroups"])
HOSPITAL_MOST_PATIENTS_SQL = over_gold(QUESTION_SELECTS["hospital_most_patients"])
MOST_SUBSCRIBED_SUBGROUP_SQL = over_gold(QUESTION_SELECTS["most_subscribed_subgroup"])
TOTAL_REJECTED_CLAIMS_SQL = over_gold(QUESTION_SELECTS["total_rejected_claims"])
TOP_CLAIM_CITY_SQL = over_gold(QUESTION_SELECTS["top_claim_city"])
GOVT_VS_PRIVATE_SQL = over_gold(QUESTION_SELECTS["govt_vs_private"])
AVG_MONTHLY_PREMIUM_SQL = over_gold(QUESTION_SELECTS["avg_monthly_premium"])
MOST_PROFITABLE_GROUP_SQL = over_gold(QUESTION_SELECTS["most_profitable_group"])
PATIENTS_UNDER_18_CANCER_SQL = over_gold(QUESTION_SELECTS["patients_under_18_cancer"])
CASHLESS_HIGH_CHARGES_SQL = over_gold(QUESTION_SELECTS["cashless_high_charges"])
FEMALE_OVER_40_KNEE_SURGERY_SQL = over_gold(QUESTION_SELECTS["female_over_40_knee_surgery"])
