"""Operators against brute-force versions on small built inputs with odd rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from carelake.operators.ranking import exact_quantiles
from carelake.operators.sampling import smallest_k_per_group
from carelake.operators.spread import spread
from carelake.operators.survivor import keep_smallest_per_key


def _nearest_rank(values, p):
    vs = sorted(values)
    return vs[max(1, math.ceil(p * len(vs))) - 1]


def test_exact_quantiles_brute_force(spark):
    rng = random.Random(1)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]  # one group with a third of rows and many ties
    rows += [(f"g{i % 7}", float(rng.randint(0, 10_000))) for i in range(6000)]
    rows += [("tiny", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q1": 0.25, "med": 0.5, "q99": 0.99}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, accuracy=100).collect()}
    by: dict = {}
    for g, v in rows:
        by.setdefault(g, []).append(v)
    for g, vs in by.items():
        assert got[g]["n"] == len(vs)
        for name, p in probs.items():
            assert got[g][name] == _nearest_rank(vs, p), (g, name)
    overall = exact_quantiles(df, [], "v", {"p": 0.9}, accuracy=50).first()
    assert overall["p"] == _nearest_rank([v for _, v in rows], 0.9)


def test_smallest_k_per_group_brute_force(spark):
    rng = random.Random(2)
    rows = [("hot", rng.random()) for _ in range(5000)] + [(f"s{i % 3}", rng.random()) for i in range(900)]
    rows += [("one", 0.5)]
    df = spark.createDataFrame(rows, "g string, u double")
    got = smallest_k_per_group(df, "g", "u", "least(40, _size)", buckets=64).collect()
    by: dict = {}
    for g, u in rows:
        by.setdefault(g, []).append(u)
    want = sorted((g, u) for g, us in by.items() for u in sorted(us)[: min(40, len(us))])
    assert sorted((r["g"], r["u"]) for r in got) == want


def test_smallest_k_per_group_does_not_gather_groups(spark):
    """Rows beyond the boundary go before the shuffle: one group holds nearly all rows here, and few are moved."""
    df = spark.range(1000).selectExpr("if(id < 990, 'hot', 'cold') AS g", "id / 1000.0D AS u")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = smallest_k_per_group(df, "g", "u", 5)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_spread_keeps_partitions_apart(spark):
    df = spread(spark.range(1000).selectExpr("id % 50 AS k", "id"), "k")
    placed = df.select("k", F.spark_partition_id().alias("p")).distinct().collect()
    assert df.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(placed) == len({r["k"] for r in placed}) == 50


def test_survivor_prefers_values_over_null_and_is_whole_row(spark):
    rows = [("k", None, "z"), ("k", "b", None), ("k", "b", "a"), ("j", None, None), ("j", None, "x")]
    df = spark.createDataFrame(rows, "k string, a string, b string")
    got = {r["k"]: (r["a"], r["b"]) for r in keep_smallest_per_key(df, "k").collect()}
    assert got == {"k": ("b", "a"), "j": (None, "x")}
