"""Totals of the claims fact by the keys that several reports share, from one pass over it.

Reports that only count claims or add up their amounts take these few rows
in place of the fact: the columns have the same names, and ``claim_rows``
says how many claims a row stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.lake import Lake

#: The keys of each kind of totals. A claim date stands for the first day of its month.
CLAIM_TOTALS = {
    "claims_by_hospital": ("hospital_id",),
    "claims_by_subgroup": ("subgrp_id",),
    "claims_by_group_month": ("grp_id", "claim_date"),
    "claims_by_type_month": ("claim_type", "claim_or_rejected", "claim_date"),
    "claims_by_disease": ("disease_name", "claim_or_rejected"),
}


def claims_of(rows: DataFrame) -> Column:
    """How many claims each row stands for: totals say it, a row of the fact is one claim."""
    return F.col("claim_rows") if "claim_rows" in rows.columns else F.lit(1)


def store_claim_totals(fact: DataFrame, lake: Lake, kinds: tuple[str, ...] = tuple(CLAIM_TOTALS)) -> dict[str, DataFrame]:
    """Adds up the claims for all ``kinds`` at once, stores the totals and returns them by kind."""
    keys = list(dict.fromkeys(k for kind in kinds for k in CLAIM_TOTALS[kind]))
    claims = fact.select(*[F.trunc(k, "month").alias(k) if k == "claim_date" else k for k in keys], "claim_amount")
    grouped = claims.groupingSets([[F.col(k) for k in CLAIM_TOTALS[kind]] for kind in kinds], *keys)
    totals = grouped.agg(
        F.grouping_id().alias("grouping"), F.count(F.lit(1)).alias("claim_rows"), F.sum("claim_amount").alias("claim_amount")
    )
    lake.write(totals, "_totals", "claims")
    stored = lake.read("_totals", "claims")
    # The grouping id has a bit for each key that a row is not grouped by, the last key's being the lowest.
    unused = lambda kind: sum(1 << i for i, k in enumerate(reversed(keys)) if k not in CLAIM_TOTALS[kind])
    return {k: stored.where(F.col("grouping") == unused(k)).select(*CLAIM_TOTALS[k], "claim_rows", "claim_amount") for k in kinds}
