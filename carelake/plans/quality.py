"""Data-quality reports: raw profiles, validation with quarantine, conflicts, audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import PLAIN_DECIMAL, to_date_lenient
from ..functions.text import is_blank_or_nan
from ..operators.cleaning import profile_missing
from ..sources.lake import Lake
from ..sources.raw import RawTables
from ..specs import GOLD_TABLES, RAW_COLUMNS, RAW_NON_TEXT, RAW_SOURCES
from .gold import over_gold, repair_sub_id
from .layers import Layers
from .silver import SILVER_SOURCES, claims_text


def raw_missing_value_profile(raw: RawTables) -> DataFrame:
    """Per (source, raw column): values that are NULL, '' or 'NaN' (trimmed first for claims)."""
    parts = [
        profile_missing(raw[s], s, trim_nan=SILVER_SOURCES[s].trim_nan_in_profile) for s in RAW_SOURCES
    ]
    return reduce(DataFrame.unionByName, parts)


# Validation rules for raw claims, in alphabetical order of their names.
def claim_rule_failures() -> dict:
    amount = F.trim("claim_amount")
    good_amount = amount.rlike(PLAIN_DECIMAL) & (amount.try_cast("decimal(38,10)") >= 0)
    status = F.upper(F.trim("Claim_Or_Rejected"))
    return {
        "bad_amount": ~F.coalesce(good_amount, F.lit(False)),
        "bad_date": to_date_lenient("claim_date").isNull(),
        "bad_status": ~F.coalesce(status.isin("Y", "N"), F.lit(False)),
        "no_patient": is_blank_or_nan("patient_id"),
        "no_subscriber": is_blank_or_nan("SUB_ID"),
    }


def validate_claims(raw_claims: DataFrame) -> DataFrame:
    """Every raw claim row with its failed rule names (alphabetical) and a valid flag."""
    text = claims_text(raw_claims)
    failures = [F.when(cond, F.lit(name)) for name, cond in sorted(claim_rule_failures().items())]
    reasons = F.filter(F.array(*failures), lambda x: x.isNotNull())
    checked = text.withColumn("reasons", reasons)
    return checked.withColumn("valid", F.size("reasons") == 0)


def claims_validation_quarantine(raw_claims: DataFrame) -> DataFrame:
    return validate_claims(raw_claims).select("claim_id", "received_at", "valid", "reasons")


def run_claims_validation_quarantine(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Writes valid claims to the cleaned area and failing rows with reasons to quarantine.

    Both areas are written by one job: the checked rows are stored once,
    partitioned by the valid flag (valid=true is the cleaned area,
    valid=false the quarantine), so each raw row is read and checked a
    single time. Rows per failed rule are then counted from the quarantine
    partition alone and stored beside it. Returns the per-row outcome read
    back from the stored areas.
    """
    lake = lake or Lake.fresh(spark, "validation")
    checked = validate_claims(RawTables(spark, raw_dir)["claims"])
    path = lake.path("quality", "claims_checked")
    checked.write.mode("overwrite").partitionBy("valid").parquet(path)
    stored = spark.read.parquet(path)
    quarantined = stored.where(~F.col("valid"))
    lake.write(quarantine_reason_counts(quarantined), "quality", "quarantine_reason_counts")
    return stored.select("claim_id", "received_at", F.col("valid").cast("boolean").alias("valid"), "reasons")


def quarantine_reason_counts(checked: DataFrame) -> DataFrame:
    """Rows per failed rule, from the stored validation outcome."""
    return checked.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def hospital_name_conflicts(silver_hospital: DataFrame) -> DataFrame:
    """Hospital ids carrying more than one (name, city, state, country) combination."""
    variants = silver_hospital.select("hospital_id", "hospital_name", "city", "state", "country").distinct()
    return (
        variants.groupBy("hospital_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("hospital_name")).alias("names"),
            F.array_sort(F.collect_set("city")).alias("cities"),
        )
        .where(F.col("variants") > 1)
    )


def duplicate_claim_ids(raw_claims: DataFrame) -> DataFrame:
    """Claim ids arriving more than once, with their number of distinct versions.

    Exact copies are collapsed by a first aggregation over every column
    (NULL equals NULL there), so a group of copies, however large, becomes a
    single row with a count before rows are regrouped by claim id.
    """
    text = claims_text(raw_claims)
    versions = text.groupBy(*text.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("claim_id")
        .agg(
            F.sum("_copies").alias("raw_rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("raw_rows") > 1)
        .select("claim_id", F.col("raw_rows").cast("bigint"), "versions", "first_received", "last_received")
    )


REPAIR_OUTCOMES = ("repaired_matched", "repaired_unmatched", "unchanged_matched", "unchanged_unmatched")


def subscriber_id_repair_audit(silver_claims: DataFrame, dim_subscriber: DataFrame) -> DataFrame:
    """How the nine-character subscriber id repair changes matching of claims to subscribers."""
    ids = silver_claims.select(
        repair_sub_id("sub_id").alias("resolved"), (F.length("sub_id") == 9).alias("repaired")
    )
    per_id = ids.groupBy("resolved", "repaired").agg(F.count(F.lit(1)).alias("_n"))
    known = dim_subscriber.select(F.col("sub_id").alias("resolved"), F.lit(True).alias("_known"))
    tagged = per_id.join(known, "resolved", "left")
    outcome = F.concat(
        F.when(F.col("repaired"), F.lit("repaired_")).otherwise(F.lit("unchanged_")),
        F.when(F.col("_known").isNotNull(), F.lit("matched")).otherwise(F.lit("unmatched")),
    )
    counts = tagged.groupBy(outcome.alias("outcome")).agg(
        F.sum("_n").alias("claim_rows"), F.count_distinct("resolved").alias("distinct_ids")
    )
    spark = silver_claims.sparkSession
    all_outcomes = spark.createDataFrame([(o,) for o in REPAIR_OUTCOMES], "outcome string")
    return all_outcomes.join(counts, "outcome", "left").select(
        "outcome",
        F.coalesce("claim_rows", F.lit(0)).cast("bigint").alias("claim_rows"),
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
    )


def constraint_audit(table: str, df: DataFrame) -> DataFrame:
    """Violations of one gold table's declared key and string lengths, as long rows.

    One aggregation pass per table; ``count_distinct`` of the key is the only
    distinct aggregate, and lengths are counted in characters.
    """
    spec = GOLD_TABLES[table]
    key = spec.key
    metrics = [
        ("null_key", key, F.count_if(F.col(key).isNull())),
        (
            "duplicate_key",
            key,
            F.count(F.lit(1)) - F.count_distinct(key) - F.count_if(F.col(key).isNull()),
        ),
    ]
    for c in spec.columns:
        if c.length:
            metrics.append(("too_long", c.name, F.count_if(F.char_length(c.name) > c.length)))
    wide = df.agg(*[m.alias(f"v{i}") for i, (_, _, m) in enumerate(metrics)])
    pairs = ", ".join(f"'{rule}', '{col}', v{i}" for i, (rule, col, _) in enumerate(metrics))
    return wide.selectExpr(f"stack({len(metrics)}, {pairs}) AS (rule, column_name, violations)").select(
        F.lit(table).alias("table_name"), "rule", "column_name", F.col("violations").cast("bigint")
    )


def gold_constraint_audit(gold: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [constraint_audit(t, gold[t]) for t in GOLD_TABLES])


def run_raw_missing_value_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_missing_value_profile(RawTables(spark, raw_dir))


def run_hospital_name_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hospital_name_conflicts(Layers(spark, raw_dir).silver("hospital"))


def run_duplicate_claim_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return duplicate_claim_ids(RawTables(spark, raw_dir)["claims"])


def run_subscriber_id_repair_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    return subscriber_id_repair_audit(layers.silver("claims"), layers.gold("dim_subscriber"))


def run_gold_constraint_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Audits the gold tables as built from ``raw_dir`` (stored first, so each is built once)."""
    layers = Layers(spark, raw_dir, store=True)
    return gold_constraint_audit({t: layers.gold(t) for t in GOLD_TABLES})


# Reference SQL (DuckDB over the raw tables).


def _missing_sql() -> str:
    parts = []
    for source in RAW_SOURCES:
        for c in RAW_COLUMNS[source]:
            q = f'"{c}"'
            if (source, c) in RAW_NON_TEXT:
                cond = f"{q} IS NULL"
            elif source == "claims":
                cond = f"{q} IS NULL OR {q} = '' OR trim({q}) = 'NaN'"
            else:
                cond = f"{q} IS NULL OR {q} = '' OR {q} = 'NaN'"
            parts.append(
                f"SELECT '{source}' AS source, '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing FROM {source}"
            )
    return "\nUNION ALL ".join(parts)


RAW_MISSING_VALUE_PROFILE_SQL = _missing_sql()

DUPLICATE_CLAIM_IDS_SQL = (
    "SELECT claim_id, CAST(sum(c) AS BIGINT) AS raw_rows, count(*) AS versions, min(received_at) AS first_received, "
    "max(received_at) AS last_received FROM (SELECT claim_id, patient_id, SUB_ID, disease_name, claim_type, "
    "claim_amount, Claim_Or_Rejected, claim_date, received_at, count(*) AS c FROM claims GROUP BY ALL) "
    "GROUP BY claim_id HAVING sum(c) > 1"
)

HOSPITAL_NAME_CONFLICTS_SQL = over_gold(
    "SELECT hospital_id, count(*) AS variants, list_sort(list(DISTINCT hospital_name)) AS names, "
    "list_sort(list(DISTINCT city)) AS cities FROM (SELECT DISTINCT hospital_id, hospital_name, city, state, country "
    "FROM silver_hospital) GROUP BY hospital_id HAVING count(*) > 1"
)

SUBSCRIBER_ID_REPAIR_AUDIT_SQL = over_gold(
    "SELECT o.outcome, coalesce(r.claim_rows, 0) AS claim_rows, coalesce(r.distinct_ids, 0) AS distinct_ids "
    "FROM (VALUES ('repaired_matched'), ('repaired_unmatched'), ('unchanged_matched'), ('unchanged_unmatched')) o(outcome) "
    "LEFT JOIN (SELECT outcome, count(*) AS claim_rows, count(DISTINCT fixed_sub_id) AS distinct_ids FROM ("
    "SELECT c.fixed_sub_id, (CASE WHEN length(c.sub_id) = 9 THEN 'repaired_' ELSE 'unchanged_' END) || "
    "(CASE WHEN EXISTS (SELECT 1 FROM dim_subscriber s WHERE s.sub_id = c.fixed_sub_id) THEN 'matched' "
    "ELSE 'unmatched' END) AS outcome FROM claims_repaired c) GROUP BY outcome) r ON o.outcome = r.outcome"
)

CLAIMS_VALIDATION_QUARANTINE_SQL = (
    "SELECT claim_id, received_at, len(reasons) = 0 AS valid, reasons FROM (SELECT claim_id, received_at, "
    "list_filter([CASE WHEN NOT coalesce(regexp_full_match(trim(claim_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "AND TRY_CAST(trim(claim_amount) AS DECIMAL(38,10)) >= 0, false) THEN 'bad_amount' END, "
    "CASE WHEN NOT coalesce(regexp_full_match(trim(claim_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "AND try_strptime(trim(claim_date), '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' END, "
    "CASE WHEN NOT coalesce(upper(trim(Claim_Or_Rejected)) IN ('Y', 'N'), false) THEN 'bad_status' END, "
    "CASE WHEN patient_id IS NULL OR trim(patient_id) IN ('', 'NaN') THEN 'no_patient' END, "
    "CASE WHEN SUB_ID IS NULL OR trim(SUB_ID) IN ('', 'NaN') THEN 'no_subscriber' END], lambda x: x IS NOT NULL) AS reasons "
    "FROM claims)"
)


def _audit_sql() -> str:
    parts = []
    for name, spec in GOLD_TABLES.items():
        k = spec.key
        parts.append(f"SELECT '{name}' AS table_name, 'null_key' AS rule, '{k}' AS column_name, "
                     f"count(*) FILTER (WHERE {k} IS NULL) AS violations FROM {name}")
        parts.append(f"SELECT '{name}', 'duplicate_key', '{k}', count(*) - count(DISTINCT {k}) - "
                     f"count(*) FILTER (WHERE {k} IS NULL) FROM {name}")
        for c in spec.columns:
            if c.length:
                parts.append(f"SELECT '{name}', 'too_long', '{c.name}', "
                             f"count(*) FILTER (WHERE length({c.name}) > {c.length}) FROM {name}")
    return over_gold("\nUNION ALL ".join(parts))


GOLD_CONSTRAINT_AUDIT_SQL = _audit_sql()
