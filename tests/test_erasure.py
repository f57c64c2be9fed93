"""Erased patients leave every stored dataset and answer, and stay away."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelake.plans import erasure as E
from carelake.plans import questions as Q
from carelake.plans.layers import Layers
from carelake.plans.refresh import gold_refresh
from carelake.sources.lake import Lake
from carelake.specs import QUESTION_ORDER, RAW_SOURCES

from .conftest import AS_OF
from .oracle import assert_matches, normalized

rows = lambda df: Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def busiest(spark, sf0001) -> str:
    claims = spark.read.parquet(f"{sf0001}/claims.parquet").where("patient_id IS NOT NULL AND trim(patient_id) <> 'NaN'")
    return claims.groupBy("patient_id").count().orderBy(F.desc("count"), "patient_id").first()[0]


@pytest.fixture(scope="module")
def without(spark, sf0001, busiest, tmp_path_factory) -> str:
    """The extracts as they were had the patient never existed."""
    folder = str(tmp_path_factory.mktemp("without"))
    for source in RAW_SOURCES:
        df = spark.read.parquet(f"{sf0001}/{source}.parquet")
        if source in ("patient_records", "claims"):
            df = df.where(~F.col("patient_id").eqNullSafe(busiest))
        df.write.parquet(f"{folder}/{source}.parquet")
    return folder


def assert_gone(spark, lake, without, patient):
    whole = Layers(spark, without)
    for layer, table in E.AFFECTED:
        assert rows(lake.read(layer, table)) == rows(getattr(whole, layer)(table)), table
        if table != "dim_date":
            assert lake.read(layer, table).where(F.col("patient_id") == patient).isEmpty()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_counts_match_reference(spark, request, which, lake):
    raw_dir = request.getfixturevalue(which)
    assert_matches(E.patient_erasure(spark, raw_dir, lake, as_of=AS_OF), E.PATIENT_ERASURE_SQL, raw_dir)


def test_erased_stopped_and_refreshed(spark, sf0001, without, busiest, lake, monkeypatch):
    write = Lake.write

    def stops(self, df, layer, name):
        if (layer, name) == ("silver", "claims") and self.erased() is not None:
            write(self, df.limit(3), layer, name)  # cut short
            raise RuntimeError("stopped")
        return write(self, df, layer, name)

    monkeypatch.setattr(Lake, "write", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        E.patient_erasure(spark, sf0001, lake, [busiest], AS_OF)
    monkeypatch.setattr(Lake, "write", write)
    removed = {r.table_name: r.removed_rows for r in E.patient_erasure(spark, sf0001, lake, [busiest], AS_OF).collect()}
    assert len(removed) == 5 and removed["claims"] > 0 and removed["fact_claims"] == removed["claims"]
    assert_gone(spark, lake, without, busiest)
    whole = Layers(spark, without)
    for name in QUESTION_ORDER:
        assert normalized(lake.read("results", name).collect()) == normalized(Q.answer(name, whole, AS_OF).collect()), name
    totals = lake.read("_totals", "claims").groupBy("grouping").agg(F.sum("claim_rows").alias("n"))
    assert {r.n for r in totals.collect()} == {lake.read("gold", "fact_claims").count()}
    for _, table in E.AFFECTED:
        if removed[table]:
            assert lake.read(E.ASIDE, table).isEmpty()

    files = set(lake.read("gold", "fact_claims").inputFiles())
    again = E.erase_patients(lake, sf0001, [busiest, "nobody"], AS_OF).collect()
    assert {r.removed_rows for r in again} == {0}
    assert set(lake.read("gold", "fact_claims").inputFiles()) == files

    gold_refresh(spark, sf0001, lake)
    assert_gone(spark, lake, without, busiest)


def test_missing_ids_name_no_patient(spark, sf0001, lake):
    with pytest.raises(ValueError, match="no patient"):
        E.erase_patients(lake, sf0001, ["NA"])
