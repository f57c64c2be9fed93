"""Gold layer: the star schema of seven dimensions and the claims fact.

Gold typing rule (used by every gold table): text to int reads a decimal
number and drops its fraction; text to decimal(p,2) rounds half up; text to
date accepts year-month-day with one- or two-digit month and day naming a
real date; surrounding spaces are allowed; anything unreadable is NULL.

Every dimension keeps one row per key, the survivor being the smallest row
by the other columns in output order (NULL last). Typing comes before the
keyed dedup, so '110005' and '110005.0' compete for one disease id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_key
from ..functions.parsing import to_date_lenient, to_date_strict
from ..operators.cleaning import typed_projection
from ..operators.survivor import keep_smallest_per_key
from ..specs import GOLD_TABLES


def _typed(df: DataFrame, table: str, sources: dict[str, str] | None = None) -> DataFrame:
    return typed_projection(df, GOLD_TABLES[table].columns, sources)


def dim_hospital(hospital: DataFrame) -> DataFrame:
    return keep_smallest_per_key(_typed(hospital, "dim_hospital"), "hospital_id")


def dim_disease(disease: DataFrame) -> DataFrame:
    return keep_smallest_per_key(_typed(disease, "dim_disease", {"subgrp_id": "subgrpid"}), "disease_id")


def _smallest_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """The smallest ``value`` per ``key``: pre-reduces a lookup side so a join cannot fan out."""
    return df.groupBy(key).agg(F.min(value).alias(value))


def dim_subgroup(subgroup: DataFrame, grpsubgrp: DataFrame) -> DataFrame:
    """Plan name, typed premium and one owning group per subgroup.

    Pairing each subgroup row with all its mapping rows and keeping the
    smallest pairing gives the same row as pairing it with its smallest
    mapped group only, so the mapping is reduced first and the join cannot
    multiply rows.
    """
    owner = _smallest_per_key(grpsubgrp.select("subgrp_id", "grp_id"), "subgrp_id", "grp_id")
    joined = subgroup.join(owner, "subgrp_id", "left")
    return keep_smallest_per_key(_typed(joined, "dim_subgroup"), "subgrp_id")


def dim_group(group: DataFrame) -> DataFrame:
    return keep_smallest_per_key(_typed(group, "dim_group"), "grp_id")


def dim_subscriber(subscriber: DataFrame) -> DataFrame:
    return keep_smallest_per_key(_typed(subscriber, "dim_subscriber"), "sub_id")


def dim_patient(patient_records: DataFrame, hospital: DataFrame) -> DataFrame:
    """Patients with the name of their hospital, taken from silver hospitals.

    A hospital id may carry several names in silver; the survivor rule would
    pick the pairing with the smallest name, so hospitals are reduced to that
    name before the join (no fan-out, same result).
    """
    names = _smallest_per_key(hospital.select("hospital_id", "hospital_name"), "hospital_id", "hospital_name")
    joined = patient_records.join(names, "hospital_id", "left")
    return keep_smallest_per_key(_typed(joined, "dim_patient"), "patient_id")


def dim_date(claims: DataFrame) -> DataFrame:
    """One row per claim date actually observed (strict yyyy-MM-dd), plus -1 for unreadable ones."""
    dates = claims.select(to_date_strict("claim_date").alias("full_date")).distinct()
    return dates.select(
        F.coalesce(date_key("full_date"), F.lit(-1)).alias("date_id"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
    )


def repair_sub_id(c, length: int = 9, prefix: str = "SUBID1000", start: int = 6, n: int = 4):
    """A subscriber id of exactly ``length`` characters becomes ``prefix`` plus its characters start..start+n-1."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(c) == length, F.concat(F.lit(prefix), F.substring(c, start, n))).otherwise(c)


def fact_claims(
    claims: DataFrame,
    dim_date_: DataFrame,
    dim_patient_: DataFrame,
    dim_subscriber_: DataFrame,
    dim_subgroup_: DataFrame,
) -> DataFrame:
    """One row per silver claim, repeats and orphans kept, with looked-up keys.

    Every lookup side is unique on its key, so left joins keep the row count.
    The date key is found by matching the claim's strictly read date to the
    dimension's date, the same match as comparing the text with yyyy-MM-dd.
    Small sides are broadcast by Spark's size check; large ones are joined by
    sort-merge, where adaptive execution splits a hot patient's partition.
    Those joins move every claim, so values are typed before them: a number or
    date takes less room than its text. Texts of varying length come last, which
    lets rows compress better.
    """
    c = claims.select(
        F.col("claim_id").try_cast("int").alias("claim_id"),
        F.col("claim_amount").try_cast("decimal(12,2)").alias("claim_amount"),
        to_date_lenient("claim_date").alias("claim_date"),
        to_date_strict("claim_date").alias("_strict_date"),
        "patient_id",
        repair_sub_id("sub_id").alias("sub_id"),
        F.col("Claim_Or_Rejected").alias("claim_or_rejected"),
        "claim_type", "disease_name",
    )
    dates = dim_date_.where(F.col("full_date").isNotNull()).select(
        F.col("full_date").alias("_strict_date"), "date_id"
    )
    patients = dim_patient_.select("patient_id", "hospital_id")
    subscribers = dim_subscriber_.select("sub_id", "subgrp_id")
    subgroups = dim_subgroup_.select("subgrp_id", "grp_id")
    joined = (
        c.join(dates, "_strict_date", "left")
        .join(patients, "patient_id", "left")
        .join(subscribers, "sub_id", "left")
        .join(subgroups, "subgrp_id", "left")
    )
    return joined.select(
        "claim_id", "patient_id", "sub_id", "disease_name", "hospital_id", "subgrp_id", "grp_id", "date_id",
        "claim_type", "claim_amount", "claim_or_rejected", "claim_date",
    )


# Which silver datasets each gold table is built from.
GOLD_INPUTS = {
    "dim_hospital": ("hospital",),
    "dim_disease": ("disease",),
    "dim_subgroup": ("subgroup", "grpsubgrp"),
    "dim_group": ("policy_group",),
    "dim_subscriber": ("subscriber",),
    "dim_patient": ("patient_records", "hospital"),
    "dim_date": ("claims",),
}

DIMENSION_BUILDERS = {
    "dim_hospital": dim_hospital,
    "dim_disease": dim_disease,
    "dim_subgroup": dim_subgroup,
    "dim_group": dim_group,
    "dim_subscriber": dim_subscriber,
    "dim_patient": dim_patient,
    "dim_date": dim_date,
}


def _read_sql(name: str) -> str:
    from importlib.resources import files

    return files(__package__).joinpath(name).read_text()


# The silver and gold tables restated as DuckDB common table expressions.
GOLD_STAR_SCHEMA_SQL = _read_sql("gold_star_schema.sql")


def over_gold(select: str, extra: str = "") -> str:
    """A DuckDB query over the raw tables: the star-schema expressions, ``extra`` ones, then ``select``."""
    more = f",\n{extra}" if extra else ""
    return f"WITH {GOLD_STAR_SCHEMA_SQL.strip()}{more}\n{select}"


# Reference SQL for each gold table, read from the raw tables.
DIM_HOSPITAL_SQL = over_gold("SELECT * FROM dim_hospital")
DIM_DISEASE_SQL = over_gold("SELECT * FROM dim_disease")
DIM_SUBGROUP_SQL = over_gold("SELECT * FROM dim_subgroup")
DIM_GROUP_SQL = over_gold("SELECT * FROM dim_group")
DIM_SUBSCRIBER_SQL = over_gold("SELECT * FROM dim_subscriber")
DIM_PATIENT_SQL = over_gold("SELECT * FROM dim_patient")
DIM_DATE_SQL = over_gold("SELECT * FROM dim_date")
FACT_CLAIMS_SQL = over_gold("SELECT * FROM fact_claims")
