"""Silver layer: each raw extract cleaned into a Parquet dataset.

Cleaning keeps values as they are except for missing-value markers: NULL
text becomes 'NA' (and, in claims only, text that trims to 'NaN' does too),
then rows equal in every column are kept once. Headers are repaired. The
claim amount is the only value typed at this layer.

Each job reads its extract once: the raw row count, the per-column missing
counts and the clean row count are all observed during the single write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.parsing import to_double
from ..operators.cleaning import (
    dedup_rows,
    fill_missing,
    missing_count_columns,
    normalize_headers,
    rename_columns,
    replace_nan_token,
)

# Raw claims columns in their canonical order (JSON readers return them sorted by name).
CLAIMS_RAW_COLUMNS = (
    "claim_id", "patient_id", "SUB_ID", "disease_name", "claim_type",
    "claim_amount", "Claim_Or_Rejected", "claim_date", "received_at",
)


def clean_patient_records(raw: DataFrame) -> DataFrame:
    """Fill, drop exact repeats, lower-case the headers (Patient_id becomes patient_id)."""
    return normalize_headers(dedup_rows(fill_missing(raw)))


def clean_subscriber(raw: DataFrame) -> DataFrame:
    """Repair the headers ('sub _id', 'Zip Code', 'Birth_Date'), fill, drop exact repeats."""
    df = rename_columns(raw, {"sub _id": "sub_id", "Zip Code": "zip_code"})
    df = normalize_headers(df, spaces_to_underscores=True)
    return dedup_rows(fill_missing(df))


def claims_text(raw: DataFrame) -> DataFrame:
    """Raw claims in canonical column order, claim_id as bigint and received_at as timestamp."""
    cols = []
    for c in CLAIMS_RAW_COLUMNS:
        if c == "claim_id":
            cols.append(F.col(c).cast("bigint").alias(c))
        elif c == "received_at":
            cols.append(F.col(c).cast("timestamp").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return raw.select(*cols)


def clean_claims(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Trimmed 'NaN' and NULL become 'NA', exact repeats go, the amount becomes a double.

    Repeats are removed before the amount is typed, so '50000' and '50000.00'
    rows both stay. With ``repeated``, the (repeated_id) of all claims that come more
    than once, only their rows are compared, and the others are not moved.
    """
    df = fill_missing(replace_nan_token(claims_text(raw)))
    if repeated is None:
        df = dedup_rows(df)
    else:
        again = F.col("claim_id").eqNullSafe(F.col("repeated_id"))
        df = df.join(repeated, again, "left_anti").unionByName(dedup_rows(df.join(repeated, again, "left_semi")))
    df = df.withColumnRenamed("SUB_ID", "sub_id")
    return df.withColumn("claim_amount", to_double("claim_amount"))


def repeated_claim_ids(raw: DataFrame) -> DataFrame:
    """(repeated_id) of the claims that come in more than one row; NULL is an id too."""
    ids = claims_text(raw).groupBy(F.col("claim_id").alias("repeated_id")).agg(F.count(F.lit(1)).alias("n"))
    return ids.where("n > 1").select("repeated_id")


def clean_hospital(raw: DataFrame) -> DataFrame:
    return normalize_headers(dedup_rows(fill_missing(raw)))


def clean_lookup_list(raw: DataFrame) -> DataFrame:
    """Disease, group, subgroup and mapping lists: normalise headers, fill, drop repeats."""
    return dedup_rows(fill_missing(normalize_headers(raw)))


@dataclass(frozen=True)
class SilverSource:
    name: str  # raw source and silver dataset name
    clean: callable
    trim_nan_in_profile: bool = False


SILVER_SOURCES: dict[str, SilverSource] = {
    s.name: s
    for s in (
        SilverSource("patient_records", clean_patient_records),
        SilverSource("subscriber", clean_subscriber),
        SilverSource("claims", clean_claims, trim_nan_in_profile=True),
        SilverSource("hospital", clean_hospital),
        SilverSource("disease", clean_lookup_list),
        SilverSource("policy_group", clean_lookup_list),
        SilverSource("subgroup", clean_lookup_list),
        SilverSource("grpsubgrp", clean_lookup_list),
    )
}


def clean(source: str, raw: DataFrame) -> DataFrame:
    return SILVER_SOURCES[source].clean(raw)


@dataclass
class SilverReport:
    source: str
    raw_rows: int
    clean_rows: int
    columns: str
    missing: dict  # raw column name -> missing count


def build_silver(source: str, raw: DataFrame, lake, layer: str = "silver") -> SilverReport:
    """Cleans one extract and replaces its silver dataset, observing all counts in one pass."""
    spec = SILVER_SOURCES[source]
    raw_obs = Observation(f"raw_{source}_{id(raw)}")
    profile = missing_count_columns(raw, trim_nan=spec.trim_nan_in_profile)
    # Observed metrics need unique names; keep a positional map back to the raw column names.
    named = [c.alias(f"m{i}") for i, c in enumerate(profile)]
    observed = raw.observe(raw_obs, F.count(F.lit(1)).alias("raw_rows"), *named)
    out = spec.clean(observed)
    clean_rows = lake.write(out, layer, source)
    metrics = raw_obs.get
    missing = {c: int(metrics[f"m{i}"]) for i, c in enumerate(raw.columns)}
    return SilverReport(source, int(metrics["raw_rows"]), clean_rows, ",".join(out.columns), missing)


def _over_gold(select: str) -> str:
    from .gold import over_gold

    return over_gold(select)


# Reference SQL for each silver dataset, read from the raw tables.
SILVER_PATIENT_RECORDS_SQL = _over_gold("SELECT * FROM silver_patient_records")
SILVER_SUBSCRIBER_SQL = _over_gold("SELECT * FROM silver_subscriber")
SILVER_CLAIMS_SQL = _over_gold("SELECT * FROM silver_claims")
SILVER_HOSPITAL_SQL = _over_gold("SELECT * FROM silver_hospital")
SILVER_DISEASE_SQL = _over_gold("SELECT * FROM silver_disease")
SILVER_POLICY_GROUP_SQL = _over_gold("SELECT * FROM silver_policy_group")
SILVER_GRPSUBGRP_SQL = _over_gold("SELECT * FROM silver_grpsubgrp")
SILVER_SUBGROUP_SQL = _over_gold("SELECT * FROM silver_subgroup")
