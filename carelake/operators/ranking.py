"""Top-k reports, ranks within groups and exact nearest-rank quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(c: str) -> Column:
    return F.asc_nulls_last(c)


def top_k(df: DataFrame, measure: str, k: int, tie_keys: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL last), ties to the smaller keys.

    Planned as a partial top-k per partition and a final merge, never a full sort.
    """
    return df.orderBy(F.desc_nulls_last(measure), *[_asc(c) for c in tie_keys]).limit(k)


def top_k_per_group(
    df: DataFrame, group: list[str], measure: str, k: int, tie_keys: list[str], rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k (no gaps) within each group by ``measure`` descending.

    Feed it aggregated rows (one per group and item): each window partition
    then holds one group's distinct items, not its raw rows.
    """
    w = Window.partitionBy(*group).orderBy(F.desc_nulls_last(measure), *[_asc(c) for c in tie_keys])
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def exact_quantiles(
    df: DataFrame, group: list[str], value: str, probs: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Exact nearest-rank quantiles per group: the value at ascending position ceil(p*n).

    Sorting a whole group in one task does not scale when one group holds a
    large share of the rows, and an exact frequency map of every distinct
    value does not either. Two passes instead:

    1. a mergeable quantile summary per group (``percentile_approx``, rank
       error at most n/accuracy) brackets each target rank between two values;
    2. one aggregation counts, per group and target, the rows below the
       bracket and the rows at each distinct value inside it (about
       4n/accuracy values per group).

    Cumulative counts over those few aggregated rows give the exact value.
    Returns the group columns, ``n`` and one column per entry of ``probs``.
    """
    eps = 2.0 / accuracy
    keyed = df.select(*group, value)
    names = list(probs)
    bounds = []
    for p in probs.values():
        bounds += [max(p - eps, 0.0), min(p + eps, 1.0)]
    stats = keyed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, bounds, accuracy).alias("_b")
    )
    v = F.col(value)
    slots = []
    for i in range(len(names)):
        lo, hi = F.col("_b")[2 * i], F.col("_b")[2 * i + 1]
        below, inside = v < lo, (v >= lo) & (v <= hi)
        slots.append(F.when(below | inside, F.struct(F.lit(i).alias("i"), below.alias("below"))))
    # Without groups the summary is one row, which enters as scalar subqueries instead of joins.
    bracketed = keyed.join(stats.select(*group, "_b"), group) if group else keyed.withColumn("_b", stats.select("_b").scalar())
    tagged = bracketed.select(
        *group, v.alias("_v"), F.explode(F.array(*slots)).alias("_s")
    ).where(F.col("_s").isNotNull())
    counted = tagged.groupBy(*group, F.col("_s.i").alias("i"), F.col("_s.below").alias("below"),
                             F.when(~F.col("_s.below"), F.col("_v")).alias("_key")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group, "i").orderBy(F.desc("below"), F.asc("_key")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    cum = counted.withColumn("_cum", F.sum("_c").over(w))
    cum = cum.join(stats.select(*group, "n"), group) if group else cum.withColumn("n", stats.select("n").scalar())
    target = F.greatest(F.lit(1), F.ceil(F.element_at(F.array(*[F.lit(p) for p in probs.values()]), F.col("i") + 1) * F.col("n")))
    reached = cum.where(~F.col("below") & (F.col("_cum") >= target))
    picked = reached.groupBy(*group).agg(*[F.min(F.when(F.col("i") == i, F.col("_key"))).alias(name) for i, name in enumerate(names)])
    if not group:
        return picked.select(stats.select("n").scalar().alias("n"), *names)
    return stats.select(*group, "n").join(picked, group, "left").select(*group, "n", *names)
