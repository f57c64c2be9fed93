"""Exact per-group selection by a random or ordered key without per-group sorts.

Picking the k rows with the smallest key in each group is usually written
as a window ``row_number() over (partition by group order by key)``, which
sorts each whole group in one task. Here the key space is cut into fine
buckets: bucket counts are aggregated (partial counts merge map-side), a
cumulative count over the buckets finds the bucket holding the k-th row,
rows below it are taken outright, and only that one bucket per group is
ranked. The result is exact; no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 20


def smallest_k_per_group(df: DataFrame, group: str, key: str, k: int | str, buckets: int = BUCKETS) -> DataFrame:
    """The ``k`` rows with the smallest ``key`` in [0, 1) per ``group``.

    ``k`` is a number, or an SQL expression for k over the group's size
    ``_size``, e.g. ``"greatest(ceil(0.01 * _size), least(50, _size))"``.
    Two passes over ``df``: bucket counts (map-side partial counts), then one
    filtered pass that keeps rows below each group's boundary bucket and
    ranks only the rows inside it.
    """
    b = F.least(F.floor(F.col(key) * buckets), F.lit(buckets - 1)).cast("int")
    tagged = df.withColumn("_bucket", b)
    counts = tagged.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.partitionBy(group)
    w_cum = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    sized = counts.withColumn("_size", F.sum("_n").over(w_all)).withColumn("_cum", F.sum("_n").over(w_cum))
    want = F.lit(k) if isinstance(k, int) else F.expr(k)
    sized = sized.withColumn("_k", want)
    # The boundary bucket is the first whose cumulative count reaches k; groups smaller than k take all rows.
    boundary = (
        sized.where(F.col("_cum") >= F.col("_k"))
        .groupBy(group)
        .agg(F.min(F.struct("_bucket", "_cum", "_n", "_k")).alias("_b"))
        .select(
            group,
            F.col("_b._bucket").alias("_edge"),
            (F.col("_b._k") - (F.col("_b._cum") - F.col("_b._n"))).alias("_need"),
        )
    )
    # One short row per group goes to every task, so rows beyond the boundary are dropped where they are read.
    marked = tagged.join(F.broadcast(boundary), group, "left").where(F.col("_edge").isNull() | (F.col("_bucket") <= F.col("_edge")))
    ranked = marked.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(key)))
    keep = F.col("_edge").isNull() | (F.col("_bucket") < F.col("_edge")) | (F.col("_r") <= F.col("_need"))
    return ranked.where(keep).select(*df.columns)
