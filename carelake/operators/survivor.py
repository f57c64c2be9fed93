"""Deterministic keyed deduplication.

Among rows sharing a key, the survivor is the whole row that is smallest by
the other columns taken in order, comparing typed values (strings by code
point) with NULL after any value. The choice does not depend on row order or
partitioning.

It runs as an aggregation, ``min`` over a struct, so partial minima are
taken map-side before the shuffle: a key holding a large share of the rows
costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ordering_struct(columns: list[str]):
    # isnull sorts false before true, which puts NULL after every value.
    fields = ", ".join(f"isnull({_q(c)}) AS n{i}, {_q(c)} AS v{i}" for i, c in enumerate(columns))
    return F.expr(f"min(struct({fields}))")


def keep_smallest_per_key(df: DataFrame, key: str | list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key: the smallest by ``order`` (default: the other columns in order).

    NULL keys form one group. Columns keep their order and types.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    order = others if order is None else list(order)
    rest = [c for c in others if c not in order]
    # Ordering columns first, then the rest as final tie breakers, so the whole row survives.
    ranked = order + rest
    best = df.groupBy(*keys).agg(_ordering_struct(ranked).alias("_best"))
    picked = {c: f"_best.v{i} AS {_q(c)}" for i, c in enumerate(ranked)}
    return best.selectExpr(*[_q(c) if c in keys else picked[c] for c in df.columns])
