"""End-to-end runs: counts, replacement on rerun, resume after a stop, stored layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.plans import refresh as R
from carelake.sources.lake import Lake
from carelake.specs import GOLD_TABLES, QUESTION_ORDER, RAW_SOURCES

from .conftest import AS_OF
from .oracle import duckdb_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_silver_refresh_counts_and_rerun(spark, sf0001, lake):
    first = _rows(R.silver_refresh(spark, sf0001, lake))
    assert [r[0] for r in sorted(first)] == sorted(RAW_SOURCES)
    for source, raw_rows, clean_rows, columns in first:
        assert clean_rows <= raw_rows
        assert lake.read("silver", source).count() == clean_rows
        assert lake.read("silver", source).columns == columns.split(",")
    raw_counts = {s: n for s, n in [(s, duckdb_rows(f"SELECT count(*) FROM {s}", sf0001)[1][0][0]) for s in RAW_SOURCES]}
    assert {r[0]: r[1] for r in first} == raw_counts
    again = _rows(R.silver_refresh(spark, sf0001, lake))
    assert again == first
    from carelake.plans.quality import RAW_MISSING_VALUE_PROFILE_SQL
    from .oracle import assert_matches

    assert_matches(lake.read("quality", "raw_missing_value_profile"), RAW_MISSING_VALUE_PROFILE_SQL, sf0001)


def test_single_silver_job_keeps_its_counts(spark, sf0001, lake):
    rows = R.run_silver("claims", spark, sf0001, lake)
    counts = lake.read("quality", "claims_counts").collect()
    assert [(c.source, c.raw_rows, c.clean_rows) for c in counts] == [("claims", spark.read.parquet(f"{sf0001}/claims.parquet").count(), rows.count())]


def test_gold_load_and_reports(spark, sf0001, lake):
    gold = dict(_rows(R.gold_refresh(spark, sf0001, lake)))
    assert set(gold) == set(GOLD_TABLES)
    loaded = dict(_rows(R.warehouse_load(spark, sf0001, lake, gold_ready=True)))
    assert loaded == gold
    loaded_again = dict(_rows(R.warehouse_load(spark, sf0001, lake, gold_ready=True)))
    assert loaded_again == gold
    reports = dict(_rows(R.reports_refresh(spark, sf0001, lake, AS_OF, loaded=False)))
    assert set(reports) == set(QUESTION_ORDER)
    assert reports["max_claims_by_disease"] == 7
    again = dict(_rows(R.reports_refresh(spark, sf0001, lake, AS_OF)))
    assert again == reports


def test_bronze_to_reports_resumes(spark, sf0001, tmp_path):
    whole = _rows(R.bronze_to_reports(spark, sf0001, Lake(spark, str(tmp_path / "a")), AS_OF, run_id="r1"))
    assert len(whole) == 29
    assert {r[0] for r in whole} == {"silver", "gold", "result"}
    # A run stopped after the silver step: only its progress entry exists.
    lake_b = Lake(spark, str(tmp_path / "b"))
    R.silver_refresh(spark, sf0001, lake_b)
    spark.createDataFrame(
        [("start", None, None)] + [("silver", s, lake_b.read("silver", s).count()) for s in RAW_SOURCES],
        R.PROGRESS_SCHEMA,
    ).write.mode("append").parquet(f"{lake_b.root}/_progress/r2")
    resumed = _rows(R.bronze_to_reports(spark, sf0001, lake_b, AS_OF, run_id="r2"))
    assert resumed == whole
    # Running the finished run again changes nothing.
    assert _rows(R.bronze_to_reports(spark, sf0001, lake_b, AS_OF, run_id="r2")) == whole


def test_clustered_layout(spark, sf0001, lake):
    out = {r["table_name"]: r for r in R.gold_clustered_layout(spark, sf0001, lake, rows_per_file=100).collect()}
    assert out["dim_date"]["dist_key"] is None
    assert out["fact_claims"]["dist_key"] == "patient_id"
    db = f"carelake_layout_{lake.tag}"
    for name, row in out.items():
        assert spark.table(f"{db}.{name}").count() == row["row_count"]
    fact = spark.table(f"{db}.fact_claims")
    patients = spark.table(f"{db}.dim_patient")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = fact.join(patients, "patient_id")
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning" not in plan

    rows = fact.count()
    buckets = R.bucket_counts({"fact_claims": rows}, 100, 10**5)["patient_id"]
    placed = fact.select(F.pmod(F.hash("patient_id"), F.lit(buckets)).alias("b"), F.input_file_name().alias("file"))
    per_bucket = placed.groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("file").alias("files")).collect()
    assert buckets == -(-rows // 100) and all(r.files <= -(-r.n // 100) for r in per_bucket)
    # The patient with the most claims is spread over several files.
    assert max(per_bucket, key=lambda r: r.n).files > 1


def test_bucket_counts_follow_the_largest_table():
    rows = {"dim_patient": 900, "fact_claims": 5001, "dim_group": 0, "dim_date": 70}
    assert R.bucket_counts(rows, 1000, 100) == {"patient_id": 6, "grp_id": 1}
    assert R.bucket_counts(rows, 10, 100)["patient_id"] == 100


def test_validation_areas(spark, sf0001, lake):
    from carelake.plans.quality import run_claims_validation_quarantine

    out = run_claims_validation_quarantine(spark, sf0001, lake)
    raw = spark.read.parquet(f"{sf0001}/claims.parquet").count()
    assert out.count() == raw
    bad = out.where(~F.col("valid"))
    assert bad.where(F.size("reasons") == 0).count() == 0
    counts = {r["reason"]: r["rows"] for r in lake.read("quality", "quarantine_reason_counts").collect()}
    expected = {r["reason"]: r["count"] for r in bad.select(F.explode("reasons").alias("reason")).groupBy("reason").count().collect()}
    assert counts == expected and counts


def test_result_store_replaces_or_appends(spark, sf0001, lake):
    from carelake.plans import questions as Q
    from carelake.plans.layers import Layers
    from carelake.sources.warehouse import Warehouse

    wh = Warehouse(spark, lake)
    wh.create(gold=False)
    answer = Q.answer("hospital_most_patients", Layers(spark, sf0001), AS_OF)
    wh.store_result("hospital_most_patients", answer)
    wh.store_result("hospital_most_patients", answer)
    assert wh.result_table("hospital_most_patients").count() == 1
    wh.store_result("hospital_most_patients", answer, mode="append")
    assert wh.result_table("hospital_most_patients").count() == 2
    assert wh.result_table("hospital_most_patients", distinct=True).count() == 1
