"""Claims carried forward delivery by delivery end like a full rebuild, whatever happened on the way."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelake.plans import deliveries as D
from carelake.plans import questions as Q
from carelake.plans.layers import Layers
from carelake.plans.silver import clean_claims, repeated_claim_ids
from carelake.specs import QUESTION_ORDER

from .conftest import AS_OF
from .oracle import assert_matches, normalized

rows = lambda df: Counter(map(tuple, df.collect()))


def assert_rebuilt(spark, raw_dir, lake):
    """The growing datasets hold exactly the rows of a build from all extracts."""
    store, whole = D.ClaimsStore(spark, raw_dir, lake), Layers(spark, raw_dir)
    assert rows(store.read("claims")) == rows(whole.silver("claims"))
    assert rows(store.read("dim_date")) == rows(whole.gold("dim_date"))
    assert rows(store.read("fact_claims")) == rows(whole.fact)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_deliveries_match_reference(spark, request, which, lake):
    raw_dir = request.getfixturevalue(which)
    assert_matches(D.claims_incremental_refresh(spark, raw_dir, lake, AS_OF), D.CLAIMS_INCREMENTAL_REFRESH_SQL, raw_dir)
    assert_rebuilt(spark, raw_dir, lake)


def test_stopped_and_repeated_runs_end_the_same(spark, sf0001, lake, monkeypatch):
    fact_claims, calls = D.G.fact_claims, []

    def stops(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return fact_claims(*args)

    monkeypatch.setattr(D.G, "fact_claims", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        D.claims_incremental_refresh(spark, sf0001, lake, AS_OF)
    first = rows(D.claims_incremental_refresh(spark, sf0001, lake, AS_OF))
    joined = len(calls)
    assert joined == 1 + len(first)  # only the delivery that was cut short is joined twice
    files = set(spark.read.parquet(lake.path("gold", "fact_claims")).inputFiles())
    assert rows(D.claims_incremental_refresh(spark, sf0001, lake, AS_OF)) == first and len(calls) == joined
    assert set(spark.read.parquet(lake.path("gold", "fact_claims")).inputFiles()) == files
    assert_rebuilt(spark, sf0001, lake)
    whole = Layers(spark, sf0001)
    for name in QUESTION_ORDER:
        assert normalized(lake.read("results", name).collect()) == normalized(Q.answer(name, whole, AS_OF).collect()), name


def test_only_claims_that_come_again_are_compared(spark, lake):
    """Rows made up for this test: a repeat, an earlier version, and claims without an id."""
    row = lambda claim_id, amount: (claim_id, "P1", "S1", "Flu", None, amount, "N", "2020-01-02", dt.datetime(2020, 1, 3))
    made = [row(1, "5"), row(1, "5"), row(2, "5"), row(2, "5.0"), row(None, "7"), row(None, "7"), *(row(i, "9") for i in range(3, 500))]
    raw = spark.createDataFrame(made, "claim_id bigint, patient_id string, SUB_ID string, disease_name string, claim_type string, claim_amount string, Claim_Or_Rejected string, claim_date string, received_at timestamp")
    repeated = repeated_claim_ids(raw)
    assert {r[0] for r in repeated.collect()} == {1, 2, None}
    lake.write(repeated, "silver", "repeated")
    found = clean_claims(raw, F.broadcast(lake.read("silver", "repeated")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall("LeftAnti|Exchange hashpartitioning|LeftSemi", plan) == ["LeftAnti", "Exchange hashpartitioning", "LeftSemi"]
    assert rows(found) == rows(clean_claims(raw)) and found.count() == 501
