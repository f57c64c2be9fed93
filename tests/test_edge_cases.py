"""Hand-built edge cases for the cleaning, typing and modelling rules (all rows made up)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from carelake.functions.parsing import to_date_lenient, to_date_strict, to_decimal, to_double, to_int
from carelake.operators.cleaning import profile_missing
from carelake.plans import gold as G
from carelake.plans import questions as Q
from carelake.plans.silver import clean_claims, clean_hospital
from carelake.sources.raw import read_json_document

CLAIM_COLS = "claim_id bigint, patient_id string, SUB_ID string, disease_name string, claim_type string, " \
             "claim_amount string, Claim_Or_Rejected string, claim_date string, received_at timestamp"
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def test_typing_rules_never_raise(spark):
    df = spark.createDataFrame(
        [("NA",), ("1995.6",), (" 2019.0 ",), ("1,250.00",), ("1e5",), ("NaN",), ("-12.345",), ("",), (None,)], "s string"
    )
    rows = df.select(
        "s", to_int("s").alias("i"), to_decimal("s", 10).alias("d"), to_double("s").alias("x"),
        to_date_lenient("s").alias("dt"),
    ).collect()
    got = {r["s"]: (r["i"], r["d"], r["x"], r["dt"]) for r in rows}
    assert got["NA"] == (None, None, None, None)
    assert got["1995.6"][0] == 1995
    assert got[" 2019.0 "][0] == 2019
    assert got["1,250.00"] == (None, None, None, None)
    assert got["1e5"] == (None, None, None, None)
    assert got["NaN"][2] is None
    assert got["-12.345"][1] == Decimal("-12.35")


def test_dates_lenient_and_strict(spark):
    df = spark.createDataFrame([("2020-1-5",), ("2021-02-30",), (" 2020-02-29 ",), ("03/02/1985",), ("2019-13-01",)], "s string")
    got = {r["s"]: (r["l"], r["st"]) for r in df.select("s", to_date_lenient("s").alias("l"), to_date_strict("s").alias("st")).collect()}
    assert got["2020-1-5"] == (dt.date(2020, 1, 5), None)
    assert got["2021-02-30"] == (None, None)
    assert got[" 2020-02-29 "] == (dt.date(2020, 2, 29), None)
    assert got["03/02/1985"] == (None, None)
    assert got["2019-13-01"] == (None, None)


def test_claims_nan_markers_and_profile(spark):
    raw = spark.createDataFrame(
        [(1, None, "SUBID10000001", "x", "Cashless", "10", "N", "2020-01-01", T0),
         (2, "NaN", "SUBID10000001", "x", "Cashless", "10", "N", "2020-01-01", T0),
         (3, " NaN ", "SUBID10000001", "x", "Cashless", "10", "N", "2020-01-01", T0),
         (4, "", "SUBID10000001", "x", "Cashless", "10", "N", "2020-01-01", T0),
         (5, "nan", "SUBID10000001", "x", "Cashless", "10", "N", "2020-01-01", T0)],
        CLAIM_COLS,
    )
    prof = {r["column_name"]: r["missing"] for r in profile_missing(raw, "claims", trim_nan=True).collect()}
    assert prof["patient_id"] == 4
    cleaned = {r["claim_id"]: r["patient_id"] for r in clean_claims(raw).collect()}
    assert cleaned == {1: "NA", 2: "NA", 3: "NA", 4: "", 5: "nan"}


def test_null_and_na_rows_merge_in_silver(spark):
    raw = spark.createDataFrame([("H1", None, "A", "s", "c"), ("H1", "NA", "A", "s", "c")],
                                "Hospital_id string, Hospital_name string, city string, state string, country string")
    assert clean_hospital(raw).count() == 1


def test_amount_text_forms_stay_apart_before_typing(spark):
    raw = spark.createDataFrame(
        [(1, "P", "S", "d", "t", "50000", "N", "2020-01-01", T0), (1, "P", "S", "d", "t", "50000.00", "N", "2020-01-01", T0)],
        CLAIM_COLS,
    )
    rows = clean_claims(raw).collect()
    assert len(rows) == 2 and {r["claim_amount"] for r in rows} == {50000.0}


def test_subgroup_takes_smallest_group_and_unmapped_is_null(spark):
    sub = spark.createDataFrame([("S1", "Plan", "100"), ("S2", "Other", "NA")], "subgrp_id string, subgrp_name string, monthly_premium string")
    mapping = spark.createDataFrame([("S1", "GRP102"), ("S1", "GRP101")], "subgrp_id string, grp_id string")
    got = {r["subgrp_id"]: (r["grp_id"], r["monthly_premium"]) for r in G.dim_subgroup(sub, mapping).collect()}
    assert got == {"S1": ("GRP101", Decimal("100.00")), "S2": (None, None)}


def test_date_dimension_rows(spark):
    claims = spark.createDataFrame([("2020-02-29",), ("NA",), ("2020-1-5",)], "claim_date string")
    rows = {r["date_id"]: tuple(r) for r in G.dim_date(claims).collect()}
    assert rows[20200229] == (20200229, dt.date(2020, 2, 29), 29, 2, "February", 1, 2020)
    assert rows[-1] == (-1, None, None, None, None, None, None)
    assert len(rows) == 2


def test_subscriber_id_repair(spark):
    df = spark.createDataFrame([("SUBID0042",), ("XXXXX0042",), ("SUBID10042",), ("NA",)], "s string")
    got = [r[0] for r in df.select(G.repair_sub_id("s")).collect()]
    assert got == ["SUBID10000042", "SUBID10000042", "SUBID10042", "NA"]


def test_ages_are_calendar_year_differences(spark):
    subs = spark.createDataFrame(
        [("A", "f", "l", dt.date(1996, 12, 31), "S101"), ("B", "f", "l", dt.date(1997, 1, 1), "S101"),
         ("C", "f", "l", None, "S101"), ("D", "f", "l", dt.date(2030, 1, 1), "S101"), ("E", "f", "l", dt.date(2000, 1, 1), "NA")],
        "sub_id string, first_name string, last_name string, birth_date date, subgrp_id string",
    )
    got = {r["sub_id"]: r["age"] for r in Q.subscribers_under_30(subs, "2026-06-30").collect()}
    assert got == {"B": 29, "D": -4}


def test_top_k_ties_go_to_smaller_names(spark):
    fact = spark.createDataFrame([(f"d{i}",) for i in range(8, 0, -1)], "disease_name string")
    got = [r["disease_name"] for r in Q.max_claims_by_disease(fact, k=7).collect()]
    assert got == [f"d{i}" for i in range(1, 8)]


def test_average_premium_rounds_half_up_exactly(spark):
    # 98 members whose premiums sum to 183000.00: the exact mean 1867.3469... rounds to 1867.35.
    subs = spark.createDataFrame([(f"S{i}", "P1" if i < 97 else "P2") for i in range(98)], "sub_id string, subgrp_id string")
    plans = spark.createDataFrame([("P1", Decimal("1867.00")), ("P2", Decimal("0.00"))], "subgrp_id string, monthly_premium decimal(10,2)")
    total = 97 * Decimal("1867.00")
    want = (total / 98).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    assert Q.avg_monthly_premium(subs, plans).first()[0] == want
    # A mean exactly on the half cent rounds up: (0.01 + 0.00) / 2 = 0.005 -> 0.01.
    subs2 = spark.createDataFrame([("a", "X"), ("b", "Y")], "sub_id string, subgrp_id string")
    plans2 = spark.createDataFrame([("X", Decimal("0.01")), ("Y", Decimal("0.00"))], "subgrp_id string, monthly_premium decimal(10,2)")
    assert Q.avg_monthly_premium(subs2, plans2).first()[0] == Decimal("0.01")
    empty = spark.createDataFrame([("c", "Z")], "sub_id string, subgrp_id string")
    assert Q.avg_monthly_premium(empty, plans2).first()[0] is None


def test_cashless_threshold_boundary(spark):
    fact = spark.createDataFrame(
        [("P", "S1", Decimal("49999.99")), ("P", "S1", Decimal("50000.00")), ("P", "S1", Decimal("50000.00")), ("P", "S2", Decimal("90000.00"))],
        "patient_id string, sub_id string, claim_amount decimal(12,2)",
    )
    subs = spark.createDataFrame([("S1", "Y"), ("S2", "y")], "sub_id string, elig_ind string")
    assert Q.cashless_high_charges(fact, subs).count() == 2


def test_json_claims_read_as_text(spark, tmp_path):
    # A made-up claims document: one JSON array spanning lines, with a numeric id and a null amount.
    doc = [{"claim_id": 7, "patient_id": "PT1", "SUB_ID": "SUBID10000001", "disease_name": "Flu", "claim_type": "Cashless",
            "claim_amount": None, "Claim_Or_Rejected": "N", "claim_date": "2020-01-01", "received_at": "2020-01-03T00:00:00Z"}]
    path = tmp_path / "claims.json"
    path.write_text(json.dumps(doc, indent=2))
    raw = read_json_document(spark, str(path))
    assert all(t == "string" for _, t in raw.dtypes)
    row = clean_claims(raw).first()
    assert row["claim_id"] == 7 and row["claim_amount"] is None and row["received_at"] == dt.datetime(2020, 1, 3)


def test_a_trailing_line_feed_is_no_number_or_date(spark):
    from carelake.functions.parsing import to_date_lenient, to_decimal, to_double

    rows = spark.createDataFrame([("123\n", "2024-01-02\n"), ("123", "2024-01-02")], "n string, d string")
    found = rows.select(to_double("n"), to_decimal("n", 12), to_date_lenient("d")).collect()
    assert tuple(found[0]) == (None, None, None)
    assert None not in tuple(found[1])
