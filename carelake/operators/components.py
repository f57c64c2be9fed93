"""Connected components of records linked by shared keys.

Records sharing a key (a phone, an address) are linked, and clusters are
the connected groups of those links. Pairing every two members of a key
would emit a number of edges quadratic in the key's size, so each member is
linked only to the key's smallest member: a star, one edge per member.

Components are then found by alternating the large-star and small-star
steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014): every node ends up pointing at the smallest node of its
component in O(log^2 n) rounds. Each step is a grouped ``min`` and a join
on one row per node, so a hub node costs an aggregation, not a gathered
neighbour list. Every round is checkpointed to the shared checkpoint
folder, which keeps plans short and lets a lost executor recompute only
the current round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def star_edges(records: DataFrame, node: str, key: list[Column] | Column, valid: Column) -> DataFrame:
    """Edges (src, dst) from each record to the smallest record sharing its key."""
    keys = key if isinstance(key, list) else [key]
    keyed = records.where(valid).select(F.col(node).alias("src"), *[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    names = [f"_k{i}" for i in range(len(keys))]
    centres = keyed.groupBy(*names).agg(F.min("src").alias("dst"))
    return keyed.join(centres, names).select("src", "dst").where(F.col("src") != F.col("dst"))


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller), self loops and repeats removed."""
    return (
        edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Each node links all larger neighbours to the smallest node of its neighbourhood."""
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("src"), F.col("m").alias("dst"))
    return _canonical(linked)


def _small_star(e: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    joined = e.join(m, "u")
    to_min = joined.select(F.col("v").alias("src"), F.col("m").alias("dst"))
    self_to_min = m.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return _canonical(to_min.unionByName(self_to_min))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component is the smallest node id in it."""
    e = _canonical(edges).checkpoint()
    previous = None
    while True:
        e = _small_star(_large_star(e)).checkpoint()
        # Converged once every edge points at its component's smallest node and nothing changes.
        signature = e.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")).alias("h")).first()
        current = (signature["n"], signature["h"])
        if current == previous:
            break
        previous = current
    members = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return members.unionByName(roots).distinct()


def core(edges: DataFrame, least: int = 2) -> DataFrame:
    """The (src, dst) links left when nodes with fewer than ``least`` links go, with their links, until none is left that has fewer.

    Source and target nodes are told apart, so equal names on both sides are two nodes. Every round
    counts links before it joins and is stored; a chain that hangs on by one end loses a node a round.
    """
    e = edges.select("src", "dst").distinct().checkpoint()
    before, now = None, e.count()
    while now and now != before:
        for side in ("src", "dst"):
            full = e.groupBy(side).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).select(side)
            e = e.join(full, side, "left_semi")
        e = e.select("src", "dst").checkpoint()
        before, now = now, e.count()
    return e


def clusters(edges: DataFrame) -> DataFrame:
    """(node, cluster_id, cluster_size) for nodes in components of two or more."""
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        "node", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )


def union_edges(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
