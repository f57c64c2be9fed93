"""Reserves, rates, care paths, fraud signals, scores and extracts: reference SQL, plain searches and cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest

from carelake.plans import care_paths, cost_levels, fraud, history, privacy, reserving
from carelake.plans.layers import Layers
from carelake.streaming import alerts

from .oracle import assert_matches

WITH_SQL = {
    "ultimate cost": (reserving.run_claims_ultimate_cost, reserving.CLAIMS_ULTIMATE_COST_SQL),
    "rate review": (reserving.run_plan_rate_review, reserving.PLAN_RATE_REVIEW_SQL),
    "next claim": (care_paths.run_time_to_next_claim, care_paths.TIME_TO_NEXT_CLAIM_SQL),
    "premium": (history.run_premium_at_claim_date, history.PREMIUM_AT_CLAIM_DATE_SQL),
    "history": (history.run_patient_history_at_arrival, history.PATIENT_HISTORY_AT_ARRIVAL_SQL),
}
day = dt.date.fromisoformat


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference(spark, request, which, name):
    raw_dir = request.getfixturevalue(which)
    run, sql = WITH_SQL[name]
    assert_matches(run(spark, raw_dir), sql, raw_dir)


def test_triangle_worked_out_by_hand(spark):
    """Made-up claims. Delay 0 to 1: (150 + 300) / (100 + 200) = 1.5; delay 1 to 2: 180 / 150 = 1.2."""
    arrivals = [("01", "01", 100), ("01", "02", 50), ("01", "03", 30), ("02", "02", 200), ("02", "03", 100), ("03", "03", 10)]
    rows = [(day(f"2024-{m}-05"), dt.datetime(2024, int(v), 9), Decimal(a), "N") for m, v, a in arrivals]
    rows += [(day("2024-03-01"), dt.datetime(2024, 3, 2), Decimal(999), "Y"), (day("2024-04-01"), dt.datetime(2024, 3, 2), Decimal(999), "N"), (None, dt.datetime(2024, 3, 2), Decimal(9), "N")]
    frame = spark.createDataFrame(rows, "claim_date date, received_at timestamp, claim_amount decimal(12,2), claim_or_rejected string")
    found = sorted(map(tuple, reserving.claims_ultimate_cost(frame).collect()))
    expected = [(day("2024-01-01"), 180, 1.0, 180.0), (day("2024-02-01"), 300, 1.2, 360.0), (day("2024-03-01"), 10, 1.8, 18.0)]
    assert [(m, a, pytest.approx(f), pytest.approx(u)) for m, a, f, u in expected] == found
    assert reserving.claims_ultimate_cost(frame.limit(0)).collect() == []


def test_extract_hides_every_patient(spark, sf001):
    layers = Layers(spark, sf001)
    fact, patients = layers.fact, layers.gold("dim_patient")
    rows = privacy.deidentified_claims(fact, patients, "secret").collect()
    sharing = defaultdict(set)
    for r in rows:
        sharing[r.birth_decade, r.gender, r.city].add(r.patient_key)
    assert rows and min(map(len, sharing.values())) >= 5
    keys = {hmac.new(b"secret", p.patient_id.encode(), hashlib.sha256).hexdigest(): p for p in patients.collect()}
    claims = Counter(r.patient_id for r in fact.select("patient_id").collect())
    assert all(claims[keys[k].patient_id] == n for k, n in Counter(r.patient_key for r in rows).items())
    assert any(city for _, _, city in sharing) and any(city is None for _, _, city in sharing)


def test_cities_of_few_are_withheld(spark):
    people = [(f"p{i}", day("1987-01-01"), "Male ", "Rome") for i in range(5)] + [(f"q{i}", day("1981-01-01"), "male", f"town {i % 2}") for i in range(6)] + [("r", None, None, None)]
    patients = spark.createDataFrame(people, "patient_id string, patient_birth_date date, patient_gender string, city string")
    fact = spark.createDataFrame([(p[0], "flu", "x", day("2024-02-02"), None, "N") for p in people for _ in range(2)], "patient_id string, disease_name string, claim_type string, claim_date date, claim_amount decimal(12,2), claim_or_rejected string")
    found = Counter((r.birth_decade, r.gender, r.city) for r in privacy.deidentified_claims(fact, patients, "s").collect())
    assert found == {(1980, "male", "rome"): 10, (1980, "male", None): 12}


def test_sequences_equal_a_plain_count(spark):
    rng = random.Random(2)
    claims = [(f"p{rng.randrange(30)}", rng.choice(["Flu", " flu", "Gout", "Asthma", "Ulcer", "NA", None]), day("2024-01-01") + dt.timedelta(rng.randrange(12))) for _ in range(240)]
    fact = spark.createDataFrame(claims + claims[:40] + [("x", "Flu", None)], "patient_id string, disease_name string, claim_date date")
    patients = spark.createDataFrame([(f"p{i}",) for i in range(28)], "patient_id string")
    first = defaultdict(dict)
    for p, name, d in claims:
        if name and name != "NA" and int(p[1:]) < 28:
            name = name.strip().lower()
            first[p][name] = min(d, first[p].get(name, d))
    follow = lambda path: sum(all(x in f for x in path) and all(f[a] < f[b] for a, b in zip(path, path[1:])) for f in first.values())
    expected = {}
    for n in (2, 3, 4):
        for path in permutations(["flu", "gout", "asthma", "ulcer"], n):
            if (count := follow(path)) >= 3:
                expected[" > ".join(path)] = (n, count, count / follow(path[:-1]))
    found = {r.sequence: (r.length, r.patients, r.share) for r in care_paths.disease_sequences(fact, patients).collect()}
    assert found == expected and max(n for n, _, _ in found.values()) >= 3


def test_waiting_worked_out_by_hand(spark):
    """Made-up claims: waits of 2 and 5 days that end, and of 0, 3 and 4 that don't."""
    claims = [("a", "Flu", "2024-01-01"), ("a", "flu ", "2024-01-03"), ("a", "flu", "2024-01-08"), ("b", "flu", "2024-01-05"), ("c", "flu", "2024-01-04"), ("NA", "flu", "2024-01-01"), ("a", "NA", "2024-02-01")]
    fact = spark.createDataFrame([(p, d, day(x)) for p, d, x in claims * 2], "patient_id string, disease_name string, claim_date date")
    found = sorted(map(tuple, care_paths.time_to_next_claim(fact).collect()))
    assert found == [("flu", 2, 4, 1, 0.75), ("flu", 5, 1, 1, 0.0)]


def test_rings_equal_plain_peeling(spark):
    rng = random.Random(1)
    pairs = [(f"x{rng.randrange(50)}", f"x{rng.randrange(50)}") for _ in range(85)] + [(f"c{i}", f"c{i + j}") for i in range(20) for j in (0, 1)]
    left = set(pairs)
    while True:
        p, h = Counter(a for a, _ in left), Counter(b for _, b in left)
        fewer = {(a, b) for a, b in left if p[a] > 1 and h[b] > 1}
        if fewer == left:
            break
        left = fewer
    ring = {(side, x): (side, x) for pair in left for side, x in enumerate(pair)}
    for _ in range(len(left)):
        for a, b in left:
            ring[0, a] = ring[1, b] = min(ring[0, a], ring[1, b])
    size = Counter(ring.values())
    expected = {(("patient", "holder")[side], x): (p[x] if side == 0 else h[x], ring[side, x][1], size[ring[side, x]]) for side, x in ring}
    fact = spark.createDataFrame(pairs * 2 + [(None, "x1"), ("NA", "x1")], "patient_id string, sub_id string")
    every = sorted({x for pair in pairs for x in pair})
    found = fraud.shared_holder_rings(fact, spark.createDataFrame([(x,) for x in every], "patient_id string"), spark.createDataFrame([(x,) for x in every], "sub_id string"))
    assert expected and {(r.member_type, r.member_id): (r.links, r.ring_id, r.ring_size) for r in found.collect()} == expected


def test_levels_have_the_least_cost():
    rng = np.random.default_rng(3)
    for _ in range(20):
        values = np.concatenate([rng.normal(rng.integers(0, 8), 1, rng.integers(3, 12)) for _ in range(3)])
        n, v = len(values), np.mean(np.diff(values) ** 2) / 2

        def cost(cuts):
            parts = [values[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
            return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * np.log(n) * v * len(cuts) if min(map(len, parts)) >= 6 else np.inf

        some = [[], *([i] for i in range(n)), *([i, j] for i in range(n) for j in range(i + 1, n)), *([i, j, k] for i in range(6, n, 1) for j in range(i + 6, n) for k in range(j + 6, n))]
        assert cost(cost_levels.levels(values)) == pytest.approx(min(map(cost, some)))
    assert cost_levels.levels(np.full(40, 0.1)) == [] and cost_levels.levels(np.zeros(3)) == []


def test_a_planted_break_is_found(spark):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 3) for i in range(30)]
    rows = [("h1", m, Decimal(100 + i % 3 + (80 if i >= 14 else 0))) for i, m in enumerate(months)] + [("h2", m, Decimal(100)) for m in months] + [("gone", months[0], Decimal(1))]
    fact = spark.createDataFrame(rows, "hospital_id string, claim_date date, claim_amount decimal(12,2)")
    found = fraud.hospital_cost_breaks(fact, spark.createDataFrame([("h1",), ("h2",)], "hospital_id string")).collect()
    assert [(r.hospital_id, r.break_month) for r in found] == [("h1", day("2021-03-01"))]
    assert found[0].mean_before == pytest.approx(np.mean([100 + i % 3 for i in range(14)])) and found[0].mean_after > 180


def alerts_one_by_one(rows):
    first = {}
    for patient, claim, at in rows:
        if patient and patient.strip() != "NaN":
            first[patient, claim] = min(at, first.get((patient, claim), at))
    times = defaultdict(list)
    for (patient, _), at in first.items():
        times[patient].append(at)
    found, span = set(), dt.timedelta(1)
    for patient, at in times.items():
        rapid = sorted({t for t in at if sum(t - span < u <= t for u in at) >= 3})
        groups = []
        for t in rapid:
            if groups and t - groups[-1][-1] <= span:
                groups[-1].append(t)
            else:
                groups.append([t])
        found |= {(patient, g[0], g[-1], sum(g[0] - span < u <= g[-1] for u in at)) for g in groups}
    return found


def test_arrivals_are_spread_by_claim_and_by_day(spark):
    """A patient with a large share of all claims is counted in many tasks, none of them merged again."""
    arrivals = spark.createDataFrame([("a", 1, dt.datetime(2024, 3, 1))], "patient_id string, claim_id bigint, received_at timestamp")
    plan = alerts.rapid_alerts(arrivals)._jdf.queryExecution().executedPlan().toString()
    for key in ("claim_id", "day"):
        assert re.search(rf"hashpartitioning\(patient_id#\d+, {key}#\d+L?, \d+\), REPARTITION_BY_NUM", plan)
