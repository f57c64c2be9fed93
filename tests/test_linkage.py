"""Clusters against a brute-force union-find over the collected rows."""

from __future__ import annotations

import re

import pytest

from carelake.operators.components import clusters
from carelake.plans import linkage as LK
from carelake.plans.layers import Layers


def _union_find(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = list(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps: dict = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def _groups(rows, key):
    by: dict = {}
    for r in rows:
        k = key(r)
        if k is not None:
            by.setdefault(k, []).append(r[0])
    return by.values()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_households_match_brute_force(spark, request, which):
    raw_dir = request.getfixturevalue(which)
    subs = Layers(spark, raw_dir).gold("dim_subscriber").select("sub_id", "phone", "street", "zip_code").collect()
    groups = list(_groups(subs, lambda r: r[1] if r[1] != "NA" else None)) + list(
        _groups(subs, lambda r: (r[2], r[3]) if r[2] != "NA" and r[3] != "NA" else None)
    )
    want = _union_find([r[0] for r in subs], groups)
    got = {r[0]: (r[1], r[2]) for r in LK.household_clusters(Layers(spark, raw_dir).gold("dim_subscriber")).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_patient_duplicates_match_brute_force(spark, request, which):
    raw_dir = request.getfixturevalue(which)
    pats = Layers(spark, raw_dir).gold("dim_patient").select("patient_id", "patient_phone", "patient_name",
                                                             "patient_birth_date").collect()

    def name_key(s):
        return None if s is None else re.sub(r"[ \t\n\x0b\f\r]+", " ", s).strip(" ").lower()

    groups = list(_groups(pats, lambda r: r[1] if r[1] != "NA" else None)) + list(
        _groups(pats, lambda r: (name_key(r[2]), r[3]) if name_key(r[2]) != "na" and r[3] is not None else None)
    )
    want = _union_find([r[0] for r in pats], groups)
    got = {r[0]: (r[1], r[2]) for r in LK.patient_duplicate_clusters(Layers(spark, raw_dir).gold("dim_patient")).collect()}
    assert got == want


def test_long_chain_converges(spark):
    # A path 0-1-2-...-199 (made-up ids) needs many rounds of plain label propagation.
    n = 200
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n - 1)], "src string, dst string")
    out = clusters(edges).collect()
    assert len(out) == n
    assert {r["cluster_id"] for r in out} == {"n0000"}
    assert {r["cluster_size"] for r in out} == {n}


def _letters_apart(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _brute_force_links(patients, subscribers):
    """Every patient-subscriber pair scored directly, restricted to pairs sharing a blocking key."""
    from carelake.plans.linkage import LEAST_SCORE, LINK_BLOCKS, LINK_WEIGHTS

    def agree(k, a, b):
        if a is None or b is None:
            return False
        return a == b or (k in ("name", "first", "last") and _letters_apart(a, b) <= max(len(a), len(b)) / 5)

    best = {}
    for p in patients:
        for s in subscribers:
            if not any(all(p[k] is not None and p[k] == s[k] for k in keys) for keys in LINK_BLOCKS.values()):
                continue
            score = sum(w for k, w in LINK_WEIGHTS.items() if agree(k, p[k], s[k]))
            if score < LEAST_SCORE:
                continue
            cur = best.get(p["id"])
            if cur is None or (-score, s["id"]) < (-cur[1], cur[0]):
                best[p["id"]] = (s["id"], score)
    return best


def test_linkage_matches_brute_force(spark, sf0001):
    from carelake.plans import linkage as L2
    from pyspark.sql import functions as F

    layers = Layers(spark, sf0001)
    # Made-up records that must link despite case, padding and date format.
    extra_p = spark.createDataFrame(
        [("PTX1", "  ada   LOVELACE ", "Female", "10/12/1985", "NA", "Knee", "Oakhaven", "H1")],
        layers.silver("patient_records").schema,
    )
    extra_s = spark.createDataFrame(
        [("SUBIDX1", "Ada", "Lovelace", "1985-12-10", "F", "NA", "1 Road", "oakhaven", "Aurelia", "000001",
          "S101", "Y", "2010-01-01", "NA")],
        layers.silver("subscriber").schema,
    )
    pats = layers.silver("patient_records").unionByName(extra_p)
    subs = layers.silver("subscriber").unionByName(extra_s)
    got = {r["patient_id"]: (r["sub_id"], r["score"]) for r in L2.patient_subscriber_linkage(pats, subs).collect()}
    assert got["PTX1"][0] == "SUBIDX1"
    name = F.element_at(F.split(L2.normal_name("patient_name"), " "), 1)
    p_rows = [r.asDict() for r in L2._person_keys(
        pats, "patient_id", name, F.element_at(F.split(L2.normal_name("patient_name"), " "), -1),
        F.col("patient_name"), "patient_birth_date", "patient_phone", "patient_gender", "city").distinct().collect()]
    s_rows = [r.asDict() for r in L2._person_keys(
        subs, "sub_id", F.col("first_name"), F.col("last_name"), F.concat_ws(" ", "first_name", "last_name"),
        "birth_date", "phone", "gender", "city").distinct().collect()]
    want = _brute_force_links(p_rows, s_rows)
    assert got == want


def test_misspelled_names_link_and_near_misses_do_not(spark):
    """People made up for the test."""
    blank = ("F", "NA", "1 Road", "Oakhaven", "Aurelia", "000001", "S101", "Y", "2010-01-01", "NA")
    subs = [
        ("S1", "Katherine", "Johnson", "1985-12-10", *blank),
        ("S2", "Dorothy", "Vaughan", "1971-03-04", *blank),
        ("S3", "Mary", "Jackson", "1990-01-02", *blank),
    ]
    subs_schema = "sub_id string, first_name string, last_name string, birth_date string, gender string, phone string, street string, city string, " \
        "country string, zip_code string, subgrp_id string, elig_ind string, eff_date string, term_date string"
    pats = [
        ("misspelled", "Kathrine Jonson", "Female", "10/12/1985", "NA", "Flu", "Oakhaven", "H1"),
        ("first letter", "Dorothy Faughan", "Female", "1971-03-04", "NA", "Flu", "Elsewhere", "H1"),
        ("twin", "Martha Jackson", "Female", "1990-01-02", "NA", "Flu", "Oakhaven", "H1"),
        ("namesake", "Mary Jackson", "Female", "1960-05-06", "NA", "Flu", "Oakhaven", "H1"),
        ("unknown", None, None, None, None, None, None, None),
    ]
    pats_schema = "patient_id string, patient_name string, patient_gender string, patient_birth_date string, patient_phone string, " \
        "disease_name string, city string, hospital_id string"
    found = LK.patient_subscriber_linkage(spark.createDataFrame(pats, pats_schema), spark.createDataFrame(subs, subs_schema))
    assert {r.patient_id: r.sub_id for r in found.collect()} == {"misspelled": "S1", "first letter": "S2"}
