"""Reports on the claims fact and the dimensions beyond the thirteen questions.

All of them are functions of gold DataFrames. Every aggregation that feeds
a join is done first (per patient, per subgroup, per hospital, per day), so
joins and windows see reduced rows and a patient or hospital with a large
share of the claims never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import age_years, as_of_column
from ..functions.text import claim_type_stratum, folded, normal_name
from ..operators.ranking import exact_quantiles, top_k_per_group
from ..operators.sampling import smallest_k_per_group
from ..operators.sequence import previous_in_sequence, trailing_day_totals
from ..operators.spread import spread
from .gold import over_gold
from .layers import Layers
from .totals import claims_of

AsOf = _dt.date | str | None
MONEY = "decimal(38,2)"


def _zero():
    return F.lit(0).cast(MONEY)


def _money_sum(c: str = "claim_amount"):
    return F.sum(c).cast(MONEY)


def _per_claim_then_group(rows: DataFrame, keys: list, measures: dict) -> DataFrame:
    """Aggregates per (keys, claim_id) first, then per keys.

    The first step collapses copies of a claim map-side and spreads a hot key
    over its claim ids; the distinct claim count then becomes a plain count
    of the per-claim rows, with no expanded distinct-aggregation plan.
    """
    per_claim = rows.groupBy(*keys, "claim_id").agg(*[agg.alias(name) for name, (agg, _) in measures.items()])
    return per_claim.groupBy(*keys).agg(
        *[merge(F.col(name)).alias(name) for name, (_, merge) in measures.items()],
        F.count(F.col("claim_id")).alias("distinct_claims"),
    )


def claims_monthly_summary(fact: DataFrame) -> DataFrame:
    """Per calendar month of claim_date: rows, distinct claims, amount and rejections."""
    dated = fact.where(F.col("claim_date").isNotNull()).select(
        F.year("claim_date").alias("year"), F.month("claim_date").alias("month"),
        "claim_id", "claim_amount", "claim_or_rejected",
    )
    out = _per_claim_then_group(dated, ["year", "month"], {
        "claim_rows": (F.count(F.lit(1)), F.sum),
        "total_amount": (F.sum("claim_amount"), F.sum),
        "rejected_rows": (F.count_if(F.col("claim_or_rejected") == "Y"), F.sum),
    })
    return out.select(
        "year", "month",
        F.col("claim_rows").cast("bigint").alias("claim_rows"),
        F.col("distinct_claims").cast("bigint").alias("distinct_claims"),
        F.col("total_amount").cast(MONEY).alias("total_amount"),
        F.col("rejected_rows").cast("bigint").alias("rejected_rows"),
    )


def hospital_utilisation(dim_hospital: DataFrame, dim_patient: DataFrame, fact: DataFrame) -> DataFrame:
    """Per hospital: registered patients, claim rows through them and the amount claimed."""
    patients = dim_patient.groupBy("hospital_id").agg(F.count(F.lit(1)).alias("patient_count"))
    claims = fact.groupBy("hospital_id").agg(
        F.sum(claims_of(fact)).alias("claim_rows"), F.sum("claim_amount").alias("_amount")
    )
    out = dim_hospital.select("hospital_id", "hospital_name", "city", "state")
    out = out.join(patients, "hospital_id", "left").join(claims, "hospital_id", "left")
    return out.select(
        "hospital_id", "hospital_name", "city", "state",
        F.coalesce("patient_count", F.lit(0)).cast("bigint").alias("patient_count"),
        F.coalesce("claim_rows", F.lit(0)).cast("bigint").alias("claim_rows"),
        F.coalesce(F.col("_amount").cast(MONEY), _zero()).alias("total_amount"),
    )


def rejection_rate_by_disease(fact: DataFrame) -> DataFrame:
    """Share of decided claims that were rejected, per disease compared regardless of case and padding."""
    disease = folded("disease_name")
    decision = F.upper(F.trim("claim_or_rejected"))
    decided = fact.select(disease.alias("disease"), decision.alias("_d"), claims_of(fact).alias("_n")).where(
        F.col("disease").isNotNull() & (F.col("disease") != "na") & F.col("_d").isin("Y", "N")
    )
    out = decided.groupBy("disease").agg(
        F.sum("_n").alias("decided_rows"), F.sum(F.when(F.col("_d") == "Y", F.col("_n")).otherwise(0)).alias("rejected_rows")
    )
    return out.withColumn("rejection_rate", F.col("rejected_rows") / F.col("decided_rows"))


def _claims_per_group(fact: DataFrame, dim_subgroup: DataFrame) -> DataFrame:
    """Claim totals per group through each claim's subgroup, summed per subgroup first."""
    per_subgroup = fact.groupBy("subgrp_id").agg(F.sum("claim_amount").alias("_amount"))
    return (
        per_subgroup.join(dim_subgroup.select("subgrp_id", "grp_id"), "subgrp_id")
        .groupBy("grp_id")
        .agg(F.sum("_amount").alias("_amount"))
    )


def group_loss_ratio(dim_group: DataFrame, dim_subgroup: DataFrame, fact: DataFrame) -> DataFrame:
    """Per group: claims reached through its subgroups against premium written."""
    totals = _claims_per_group(fact, dim_subgroup)
    out = dim_group.select("grp_id", "grp_name", "grp_type", "premium_written").join(totals, "grp_id", "left")
    claims_total = F.coalesce(F.col("_amount").cast(MONEY), _zero())
    ratio = F.when(
        F.col("premium_written").isNotNull() & (F.col("premium_written") != 0),
        claims_total.cast("double") / F.col("premium_written").cast("double"),
    )
    return out.select(
        "grp_id", "grp_name", "grp_type", "premium_written",
        claims_total.alias("claims_total"), ratio.alias("loss_ratio"),
    )


def active_members_by_month(
    dim_subscriber: DataFrame, dim_subgroup: DataFrame, as_of: AsOf = None, first_month: str = "2010-01-01"
) -> DataFrame:
    """Member months per subgroup from ``first_month`` to the month of ``as_of``, with premium due.

    Each subscriber contributes +1 at its first active month and -1 after its
    last; the deltas are aggregated per (subgroup, month), a running sum per
    subgroup gives the members, and only then are months spelled out. The
    subscriber rows are never expanded into months.
    """
    start = F.to_date(F.lit(first_month))
    end = F.trunc(as_of_column(as_of), "month")
    s = dim_subscriber.where(
        F.col("eff_date").isNotNull() & (F.col("term_date").isNull() | (F.col("term_date") >= F.col("eff_date")))
    )
    first = F.greatest(F.trunc("eff_date", "month"), start)
    last = F.least(F.coalesce(F.trunc("term_date", "month"), end), end)
    spans = s.select("subgrp_id", first.alias("_first"), last.alias("_last")).where(F.col("_first") <= F.col("_last"))
    deltas = spans.select("subgrp_id", F.col("_first").alias("month"), F.lit(1).alias("d")).unionByName(
        spans.select("subgrp_id", F.add_months("_last", 1).alias("month"), F.lit(-1).alias("d"))
    )
    per_month = deltas.groupBy("subgrp_id", "month").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("subgrp_id").orderBy("month")
    runs = per_month.select(
        "subgrp_id",
        "month",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("members"),
        F.lead("month").over(w).alias("_next"),
    ).where((F.col("members") > 0) & F.col("_next").isNotNull())
    months = runs.select(
        "subgrp_id",
        "members",
        F.explode(F.sequence("month", F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    ).where(F.col("month") <= end)
    premium = dim_subgroup.select("subgrp_id", "monthly_premium")
    out = months.join(premium, "subgrp_id", "left")
    return out.select(
        "month",
        "subgrp_id",
        F.col("members").cast("bigint").alias("active_members"),
        (F.col("monthly_premium") * F.col("members")).cast(MONEY).alias("premium_due"),
    )


def claims_outside_coverage(fact: DataFrame, dim_subscriber: DataFrame) -> DataFrame:
    """Claims dated before the holder's coverage began or after it ended."""
    cover = dim_subscriber.select("sub_id", "eff_date", "term_date").where(F.col("eff_date").isNotNull())
    claims = fact.where(F.col("claim_date").isNotNull()).select("claim_id", "sub_id", "claim_date", "claim_amount")
    paired = claims.join(cover, "sub_id")
    outside = (F.col("claim_date") < F.col("eff_date")) | (
        F.col("term_date").isNotNull() & (F.col("claim_date") > F.col("term_date"))
    )
    return paired.where(outside).select("claim_id", "sub_id", "claim_date", "eff_date", "term_date", "claim_amount")


AGE_BANDS = ((0, 17, "0-17"), (18, 29, "18-29"), (30, 44, "30-44"), (45, 59, "45-59"))


def age_band(age):
    band = F.when(age.isNull() | (age < 0), F.lit("unknown"))
    for lo, hi, label in AGE_BANDS:
        band = band.when(age.between(lo, hi), F.lit(label))
    return band.otherwise(F.lit("60+"))


def subscriber_age_bands(dim_subscriber: DataFrame, as_of: AsOf = None) -> DataFrame:
    age = age_years("birth_date", as_of)
    return dim_subscriber.groupBy(
        F.col("gender"), age_band(age).alias("age_band")
    ).agg(F.count(F.lit(1)).alias("subscribers"))


def top_diseases_per_city(fact: DataFrame, dim_patient: DataFrame, k: int = 3) -> DataFrame:
    """The k most-claimed diseases in each patient city."""
    per_patient = fact.groupBy("patient_id", "disease_name").agg(F.count(F.lit(1)).alias("_n"))
    paired = per_patient.join(dim_patient.select("patient_id", "city"), "patient_id")
    counts = paired.groupBy("city", "disease_name").agg(F.sum("_n").alias("claim_rows"))
    ranked = top_k_per_group(counts, ["city"], "claim_rows", k, ["disease_name"])
    return ranked.select("city", "rank", "disease_name", F.col("claim_rows").cast("bigint").alias("claim_rows"))


def top_hospitals_per_state(dim_hospital: DataFrame, fact: DataFrame, k: int = 3) -> DataFrame:
    """The k hospitals with most claims in each state (hospitals without claims count zero)."""
    claims = fact.groupBy("hospital_id").agg(F.sum(claims_of(fact)).alias("_n"))
    rows = dim_hospital.select("state", "hospital_id", "hospital_name").join(claims, "hospital_id", "left")
    rows = rows.withColumn("claim_rows", F.coalesce("_n", F.lit(0)).cast("bigint"))
    ranked = top_k_per_group(rows, ["state"], "claim_rows", k, ["hospital_id"])
    return ranked.select("state", "rank", "hospital_id", "hospital_name", "claim_rows")


def patient_claim_totals(fact: DataFrame) -> DataFrame:
    """Per patient id on claims: rows, distinct claims, amount, first and last claim date.

    Aggregated per (patient, claim) first, so the patient holding a large
    share of all claims is spread over its claim ids before the final merge.
    """
    rows = fact.select("patient_id", "claim_id", "claim_amount", "claim_date")
    out = _per_claim_then_group(rows, ["patient_id"], {
        "claim_rows": (F.count(F.lit(1)), F.sum),
        "total_amount": (F.sum("claim_amount"), F.sum),
        "first_claim_date": (F.min("claim_date"), F.min),
        "last_claim_date": (F.max("claim_date"), F.max),
    })
    return out.select(
        "patient_id",
        F.col("claim_rows").cast("bigint").alias("claim_rows"),
        F.col("distinct_claims").cast("bigint").alias("distinct_claims"),
        F.col("total_amount").cast(MONEY).alias("total_amount"),
        "first_claim_date",
        "last_claim_date",
    )


def subscriber_claim_totals(fact: DataFrame) -> DataFrame:
    """Per policy holder (the fact's repaired sub_id, exact text): claims filed under them.

    claim_rows counts fact rows, repeats included; distinct_claims distinct
    claim ids; patients the distinct patient ids claiming under the holder;
    total_amount the exact sum of non-NULL amounts (NULL if none);
    rejected_rows the rows decided exactly 'Y'.
    """
    claims = _per_claim_then_group(fact.select("sub_id", "claim_id", "claim_amount", "claim_or_rejected"), ["sub_id"], {
        "claim_rows": (F.count(F.lit(1)), F.sum),
        "total_amount": (F.sum("claim_amount"), F.sum),
        "rejected_rows": (F.count_if(F.col("claim_or_rejected") == "Y"), F.sum),
    })
    # Patients per holder from a second pre-aggregation per (holder, patient).
    patients = (
        fact.groupBy("sub_id", "patient_id").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(F.col("sub_id").alias("_sub")).agg(F.count("patient_id").alias("patients"))
    )
    # Null-safe, so a missing holder id stays one group as in the aggregations.
    joined = claims.join(patients, claims["sub_id"].eqNullSafe(patients["_sub"]))
    return joined.select(
        "sub_id",
        F.col("claim_rows").cast("bigint").alias("claim_rows"),
        F.col("distinct_claims").cast("bigint").alias("distinct_claims"),
        F.col("patients").cast("bigint").alias("patients"),
        F.col("total_amount").cast(MONEY).alias("total_amount"),
        F.col("rejected_rows").cast("bigint").alias("rejected_rows"),
    )


def high_cost_claimants(totals: DataFrame, p: float = 0.99) -> DataFrame:
    """Patients whose total is at or above the nearest-rank p-quantile of all totals.

    The threshold is the value at ascending position ceil(p*n) among the
    patients' totals, computed exactly without gathering all totals in one
    task; it reaches the filter as a scalar subquery.
    """
    eligible = totals.where((F.col("patient_id") != "NA") & F.col("total_amount").isNotNull()).select(
        "patient_id", "total_amount"
    )
    threshold = exact_quantiles(eligible, [], "total_amount", {"threshold": p}).select(
        F.col("threshold").cast(MONEY)
    )
    t = threshold.scalar()
    return eligible.where(F.col("total_amount") >= t).select("patient_id", "total_amount", t.alias("threshold"))


def repeat_claims_within_30_days(fact: DataFrame, window: int = 30) -> DataFrame:
    """Claims following the same patient's previous claim within ``window`` days."""
    entries = (
        fact.where(F.col("claim_date").isNotNull() & (F.col("patient_id") != "NA"))
        .select("patient_id", "claim_id", "claim_date")
        .distinct()
    )
    prev = previous_in_sequence(entries, "patient_id", "claim_date", "claim_id")
    days = F.datediff("claim_date", "prev_claim_date")
    return prev.where(F.col("prev_claim_id").isNotNull() & (days <= window)).select(
        "patient_id", "claim_id", "claim_date", "prev_claim_id", "prev_claim_date", days.cast("int").alias("days_between")
    )


def rolling_30_day_hospital_amount(fact: DataFrame, days: int = 30) -> DataFrame:
    """Per hospital and claim day: that day's rows and amount, and the trailing ``days``-day totals."""
    rows = fact.where(F.col("hospital_id").isNotNull() & F.col("claim_date").isNotNull())
    daily = rows.groupBy("hospital_id", "claim_date").agg(
        F.count(F.lit(1)).alias("day_rows"), F.coalesce(_money_sum(), _zero()).alias("day_amount")
    )
    out = trailing_day_totals(
        daily, "hospital_id", "claim_date", {"rolling_rows": "day_rows", "rolling_amount": "day_amount"}, days
    )
    return out.select(
        "hospital_id", "claim_date", "day_rows", "day_amount",
        F.col("rolling_rows").cast("bigint").alias("rolling_rows"),
        F.col("rolling_amount").cast(MONEY).alias("rolling_amount"),
    )


def claim_amount_outliers_by_disease(fact: DataFrame, whisker: float = 3.0, min_entries: int = 4) -> DataFrame:
    """Claims above q3 + whisker*(q3 - q1) of their disease (nearest-rank quartiles)."""
    disease = folded("disease_name")
    entries = (
        fact.where(F.col("claim_amount").isNotNull())
        .select(disease.alias("disease"), "claim_id", F.col("claim_amount").cast(MONEY).alias("claim_amount"))
        .where(F.col("disease").isNotNull() & (F.col("disease") != "na"))
        .distinct()
    )
    stats = exact_quantiles(entries, ["disease"], "claim_amount", {"q1": 0.25, "q3": 0.75}).where(
        F.col("n") >= min_entries
    )
    stats = stats.select(
        "disease",
        F.col("q1").cast(MONEY).alias("q1"),
        F.col("q3").cast(MONEY).alias("q3"),
        (F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1"))).cast(MONEY).alias("upper_fence"),
    )
    return entries.join(stats, "disease").where(F.col("claim_amount") > F.col("upper_fence")).select(
        "disease", "claim_id", "claim_amount", "q1", "q3", "upper_fence"
    )


def uncovered_disease_claims(fact: DataFrame, dim_disease: DataFrame) -> DataFrame:
    """Claims for a known disease whose subgroup is not one that disease belongs to."""
    names = dim_disease.select("disease_name").distinct()
    covered = dim_disease.select("disease_name", "subgrp_id").distinct()
    claims = fact.where(F.col("subgrp_id").isNotNull()).select("claim_id", "disease_name", "subgrp_id", "claim_amount")
    return claims.join(names, "disease_name", "left_semi").join(covered, ["disease_name", "subgrp_id"], "left_anti").select(
        "claim_id", "disease_name", "subgrp_id", "claim_amount"
    )


def group_type_monthly_pivot(fact: DataFrame, dim_group: DataFrame) -> DataFrame:
    """Monthly claim amounts in one column per group type: government, private and other.

    Amounts are summed per (group id, month) before the group types are
    looked up, so the join sees one row per group and month.
    """
    monthly = (
        fact.where(F.col("claim_date").isNotNull())
        .groupBy("grp_id", F.year("claim_date").alias("year"), F.month("claim_date").alias("month"))
        .agg(F.sum("claim_amount").alias("_amount"))
    )
    typed = monthly.join(dim_group.select("grp_id", "grp_type"), "grp_id", "left")
    kind = (
        F.when(F.col("grp_type") == "Govt", F.lit("govt"))
        .when(F.col("grp_type") == "Private", F.lit("private"))
        .otherwise(F.lit("other"))
    )
    pivoted = (
        typed.select("year", "month", kind.alias("kind"), "_amount")
        .groupBy("year", "month")
        .pivot("kind", ["govt", "private", "other"])
        .agg(F.sum("_amount"))
    )
    return pivoted.select(
        "year", "month",
        *[F.coalesce(F.col(k).cast(MONEY), _zero()).alias(f"{k}_amount") for k in ("govt", "private", "other")],
    )


def claims_cube(fact: DataFrame) -> DataFrame:
    """Counts and amounts for every subset of (claim type, decision, claim year), subtotals included.

    The fact is first reduced to its finest grain (one row per type, decision
    and year); the cube's eight-way expansion then runs over those few rows
    instead of over every claim.
    """
    dims = ["claim_type", "claim_or_rejected", "claim_year"]
    finest = fact.groupBy("claim_type", "claim_or_rejected", F.year("claim_date").alias("claim_year")).agg(
        F.sum(claims_of(fact)).alias("_rows"), F.sum("claim_amount").alias("_amount")
    )
    return finest.cube(*dims).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("_rows").cast("bigint").alias("claim_rows"),
        F.sum("_amount").cast(MONEY).alias("total_amount"),
    ).select(*dims, "grouping_level", "claim_rows", "total_amount")


def disease_name_variants(fact: DataFrame) -> DataFrame:
    """Normal disease names spelled several ways (case or white space), with the commonest spelling."""
    spellings = (
        fact.select(normal_name("disease_name").alias("normal_name"), "disease_name")
        .where(F.col("normal_name").isNotNull() & (F.col("normal_name") != "na"))
        .groupBy("normal_name", "disease_name")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        spellings.groupBy("normal_name")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("_n").alias("claim_rows"),
            F.min(F.struct((-F.col("_n")).alias("neg"), F.col("disease_name").alias("name"))).alias("_top"),
        )
        .where(F.col("variants") >= 2)
        .select("normal_name", "variants", F.col("claim_rows").cast("bigint").alias("claim_rows"), F.col("_top.name").alias("most_common"))
    )


def orphan_claims_report(fact: DataFrame, dim_patient: DataFrame, dim_subscriber: DataFrame) -> DataFrame:
    """Fact rows whose references or values did not resolve, per kind of failure."""
    known_patients = dim_patient.select("patient_id", F.lit(True).alias("_kp"))
    known_subs = dim_subscriber.select("sub_id", F.lit(True).alias("_ks"))
    flagged = fact.join(known_patients, "patient_id", "left").join(known_subs, "sub_id", "left")
    checks = {
        "unknown_patient": F.col("_kp").isNull(),
        "unknown_subscriber": F.col("_ks").isNull(),
        "no_group": F.col("grp_id").isNull(),
        "no_date_key": F.col("date_id").isNull(),
        "no_claim_date": F.col("claim_date").isNull(),
        "no_amount": F.col("claim_amount").isNull(),
    }
    # Failing rows per claim id first (partial sums merge map-side, so a claim
    # id with many copies is one row), then rows and distinct ids per check:
    # no per-check expansion of the fact as separate distinct aggregates would need.
    # Rows that pass every check count nowhere, so they are not grouped.
    per_claim = flagged.where(reduce(or_, checks.values())).groupBy("claim_id").agg(
        *[F.sum(cond.cast("int")).alias(f"r{i}") for i, cond in enumerate(checks.values())]
    )
    aggs = []
    for i in range(len(checks)):
        aggs.append(F.coalesce(F.sum(f"r{i}"), F.lit(0)).alias(f"r{i}"))
        aggs.append(F.count_if((F.col(f"r{i}") > 0) & F.col("claim_id").isNotNull()).alias(f"d{i}"))
    wide = per_claim.agg(*aggs)
    pairs = ", ".join(f"'{name}', r{i}, d{i}" for i, name in enumerate(checks))
    return wide.selectExpr(f"stack({len(checks)}, {pairs}) AS (check_name, claim_rows, distinct_claim_ids)").select(
        "check_name", F.col("claim_rows").cast("bigint"), F.col("distinct_claim_ids").cast("bigint")
    )


def approx_distinct_patients_by_hospital_month(fact: DataFrame, log_size: int = 11) -> DataFrame:
    """Estimate of distinct patients per hospital and month from mergeable sketches of 2^``log_size`` entries.

    Small groups are counted exactly; the error of large ones is about 2 %.
    """
    rows = fact.where(F.col("hospital_id").isNotNull() & F.col("claim_date").isNotNull())
    return rows.groupBy(
        "hospital_id", F.year("claim_date").alias("year"), F.month("claim_date").alias("month")
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", log_size)).alias("approx_patients"))


def approx_claim_amount_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile per claim type from mergeable quantile summaries.

    ``percentile_approx`` returns amounts present in the data with a rank
    error of at most claim_rows/accuracy.
    """
    rows = fact.where(F.col("claim_amount").isNotNull()).select(
        claim_type_stratum("claim_type").alias("claim_type"), "claim_amount"
    )
    out = rows.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select(
        "claim_type", "claim_rows",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def stratified_claim_sample(fact: DataFrame, fraction: float = 0.01, minimum: int = 50, seed: int = 7) -> DataFrame:
    """A uniform sample without replacement of exactly max(ceil(f*n), min(minimum, n)) rows per stratum."""
    # A hash of the seed and the row is a uniform key that does not depend on
    # partitioning or row order; exact copies share a key, which does not
    # change the sampled multiset.
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in fact.columns])
    u = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
    keyed = fact.withColumn("stratum", claim_type_stratum("claim_type")).withColumn("_u", u)
    want = f"greatest(ceil({float(fraction)} * _size), least({int(minimum)}, _size))"
    chosen = smallest_k_per_group(keyed, "stratum", "_u", want)
    cols = ["stratum"] + [c for c in fact.columns]
    return chosen.select(*cols)


def approx_top_diseases_by_month(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent diseases per month.

    Disease names are few, so exact counts per (month, disease) cost one
    aggregation with map-side partial counts; exact counts meet the
    allowed undercount of n/k trivially, and every disease above n/k is
    among the top k.
    """
    rows = fact.where(F.col("claim_date").isNotNull()).select(
        F.year("claim_date").alias("year"), F.month("claim_date").alias("month"), folded("disease_name").alias("disease")
    ).where(F.col("disease").isNotNull() & (F.col("disease") != "na"))
    counts = rows.groupBy("year", "month", "disease").agg(F.count(F.lit(1)).alias("approx_rows"))
    ranked = top_k_per_group(counts, ["year", "month"], "approx_rows", k, ["disease"])
    return ranked.select("year", "month", "rank", "disease", "approx_rows")


def hospital_claims_by_disease_month(fact: DataFrame) -> DataFrame:
    """Claim rows and amount per hospital, disease and month; unknown hospitals and diseases are groups of their own."""
    dated = fact.where(F.col("claim_date").isNotNull())
    return dated.groupBy(
        "hospital_id", folded("disease_name").alias("disease"), F.year("claim_date").alias("year"), F.month("claim_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("claim_rows"), _money_sum().alias("total_amount"))


def claims_disease_key(fact: DataFrame, dim_disease: DataFrame) -> DataFrame:
    """Every fact row with the smallest id of the disease it names, regardless of case and white space."""
    known = dim_disease.select(normal_name("disease_name").alias("_name"), "disease_id").where("_name != 'na'")
    ids = known.groupBy("_name").agg(F.min("disease_id").alias("disease_id"))
    return fact.join(ids, normal_name(fact["disease_name"]) == ids["_name"], "left").select("claim_id", "disease_name", "disease_id")


def patient_policy_holder(fact: DataFrame, dim_patient: DataFrame, dim_subscriber: DataFrame) -> DataFrame:
    """Per patient the policy holder that most of the patient's claims name, and how clear that is.

    Claims are reduced to distinct (patient, holder, claim) first, and counted
    per holder and per claim before patients are put together, so a patient
    with a large share of all claims is spread over its claims.
    """
    named = fact.where("claim_id IS NOT NULL").select("patient_id", "sub_id", "claim_id").distinct()
    # Dealt out by claim after the lookup: Spark can then split the claims of a holder named on a large share of them.
    named = spread(named.join(dim_subscriber.select("sub_id"), "sub_id", "left_semi"), "patient_id", "claim_id")
    per_holder = named.groupBy("patient_id", "sub_id").agg(F.count(F.lit(1)).alias("n"))
    best = per_holder.groupBy("patient_id").agg(
        F.min(F.struct((-F.col("n")).alias("minus"), "sub_id")).alias("best"), F.count(F.lit(1)).alias("holders")
    )
    claims = named.groupBy("patient_id", "claim_id").agg(F.lit(1)).groupBy("patient_id").agg(F.count(F.lit(1)).alias("named_claims"))
    out = dim_patient.select("patient_id").join(best, "patient_id", "left").join(claims, "patient_id", "left")
    count = lambda c, name: F.coalesce(c, F.lit(0)).cast("bigint").alias(name)
    return out.select(
        "patient_id", F.col("best.sub_id").alias("sub_id"), count(-F.col("best.minus"), "holder_claims"),
        count(F.col("named_claims"), "named_claims"), count(F.col("holders"), "holders"),
    )


# The standing reports, each from a function that gives gold tables and totals of claims by name, and a reference date.
STANDING_REPORTS = {
    "claims_monthly_summary": lambda g, as_of: claims_monthly_summary(g("fact_claims")),
    "hospital_utilisation": lambda g, as_of: hospital_utilisation(g("dim_hospital"), g("dim_patient"), g("claims_by_hospital")),
    "rejection_rate_by_disease": lambda g, as_of: rejection_rate_by_disease(g("claims_by_disease")),
    "group_loss_ratio": lambda g, as_of: group_loss_ratio(g("dim_group"), g("dim_subgroup"), g("claims_by_subgroup")),
    "active_members_by_month": lambda g, as_of: active_members_by_month(g("dim_subscriber"), g("dim_subgroup"), as_of),
    "claims_outside_coverage": lambda g, as_of: claims_outside_coverage(g("fact_claims"), g("dim_subscriber")),
    "subscriber_age_bands": lambda g, as_of: subscriber_age_bands(g("dim_subscriber"), as_of),
    "top_diseases_per_city": lambda g, as_of: top_diseases_per_city(g("fact_claims"), g("dim_patient")),
    "top_hospitals_per_state": lambda g, as_of: top_hospitals_per_state(g("dim_hospital"), g("claims_by_hospital")),
    "patient_claim_totals": lambda g, as_of: patient_claim_totals(g("fact_claims")),
    "high_cost_claimants": lambda g, as_of: high_cost_claimants(patient_claim_totals(g("fact_claims"))),
    "repeat_claims_within_30_days": lambda g, as_of: repeat_claims_within_30_days(g("fact_claims")),
    "rolling_30_day_hospital_amount": lambda g, as_of: rolling_30_day_hospital_amount(g("fact_claims")),
    "claim_amount_outliers_by_disease": lambda g, as_of: claim_amount_outliers_by_disease(g("fact_claims")),
    "uncovered_disease_claims": lambda g, as_of: uncovered_disease_claims(g("fact_claims"), g("dim_disease")),
    "group_type_monthly_pivot": lambda g, as_of: group_type_monthly_pivot(g("claims_by_group_month"), g("dim_group")),
    "claims_cube": lambda g, as_of: claims_cube(g("claims_by_type_month")),
}


# Each report on the raw extracts of ``raw_dir``: the gold tables are derived
# lazily, so every report runs as one Spark plan from the raw files.


def run_claims_monthly_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return claims_monthly_summary(Layers(spark, raw_dir).fact)


def run_hospital_utilisation(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = Layers(spark, raw_dir).gold
    return hospital_utilisation(g("dim_hospital"), g("dim_patient"), g("fact_claims"))


def run_rejection_rate_by_disease(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rejection_rate_by_disease(Layers(spark, raw_dir).fact)


def run_group_loss_ratio(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = Layers(spark, raw_dir).gold
    return group_loss_ratio(g("dim_group"), g("dim_subgroup"), g("fact_claims"))


def run_active_members_by_month(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    g = Layers(spark, raw_dir).gold
    return active_members_by_month(g("dim_subscriber"), g("dim_subgroup"), as_of)


def run_claims_outside_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = Layers(spark, raw_dir).gold
    return claims_outside_coverage(g("fact_claims"), g("dim_subscriber"))


def run_subscriber_age_bands(spark: SparkSession, raw_dir: str, as_of: AsOf = None) -> DataFrame:
    return subscriber_age_bands(Layers(spark, raw_dir).gold("dim_subscriber"), as_of)


def run_top_diseases_per_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = Layers(spark, raw_dir).gold
    return top_diseases_per_city(g("fact_claims"), g("dim_patient"))


def run_top_hospitals_per_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = Layers(spark, raw_dir).gold
    return top_hospitals_per_state(g("dim_hospital"), g("fact_claims"))


def run_patient_claim_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return patient_claim_totals(Layers(spark, raw_dir).fact)


def run_subscriber_claim_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return subscriber_claim_totals(Layers(spark, raw_dir).fact)


def run_high_cost_claimants(spark: SparkSession, raw_dir: str) -> DataFrame:
    return high_cost_claimants(patient_claim_totals(Layers(spark, raw_dir).fact))


def run_repeat_claims_within_30_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return repeat_claims_within_30_days(Layers(spark, raw_dir).fact)


def run_rolling_30_day_hospital_amount(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rolling_30_day_hospital_amount(Layers(spark, raw_dir).fact)


def run_claim_amount_outliers_by_disease(spark: SparkSession, raw_dir: str) -> DataFrame:
    return claim_amount_outliers_by_disease(Layers(spark, raw_dir).fact)


def run_uncovered_disease_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = Layers(spark, raw_dir).gold
    return uncovered_disease_claims(g("fact_claims"), g("dim_disease"))


def run_group_type_monthly_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = Layers(spark, raw_dir).gold
    return group_type_monthly_pivot(g("fact_claims"), g("dim_group"))


def run_claims_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    return claims_cube(Layers(spark, raw_dir).fact)


def run_disease_name_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    return disease_name_variants(Layers(spark, raw_dir).fact)


def run_orphan_claims_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = Layers(spark, raw_dir).gold
    return orphan_claims_report(g("fact_claims"), g("dim_patient"), g("dim_subscriber"))


def run_approx_distinct_patients_by_hospital_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_distinct_patients_by_hospital_month(Layers(spark, raw_dir).fact)


def run_approx_claim_amount_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_claim_amount_quantiles(Layers(spark, raw_dir).fact)


def run_stratified_claim_sample(spark: SparkSession, raw_dir: str, seed: int = 7) -> DataFrame:
    return stratified_claim_sample(Layers(spark, raw_dir).fact, seed=seed)


def run_approx_top_diseases_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_top_diseases_by_month(Layers(spark, raw_dir).fact)


def run_hospital_claims_by_disease_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hospital_claims_by_disease_month(Layers(spark, raw_dir).fact)


def run_claims_disease_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = Layers(spark, raw_dir).gold
    return claims_disease_key(g("fact_claims"), g("dim_disease"))


def run_patient_policy_holder(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = Layers(spark, raw_dir).gold
    return patient_policy_holder(g("fact_claims"), g("dim_patient"), g("dim_subscriber"))


# Reference SQL (DuckDB over the raw tables). Windows, ranges and quantiles
# are written the direct way here (whole-group windows, range joins), which is
# what the Spark plans above restate in a form that stays balanced at scale.

_FOLD = r"lower(regexp_replace(disease_name, '^\s+|\s+$', '', 'g'))"

CLAIMS_MONTHLY_SUMMARY_SQL = over_gold(
    "SELECT CAST(year(claim_date) AS INTEGER) AS year, CAST(month(claim_date) AS INTEGER) AS month, "
    "count(*) AS claim_rows, count(DISTINCT claim_id) AS distinct_claims, "
    "CAST(sum(claim_amount) AS DECIMAL(38,2)) AS total_amount, "
    "count(*) FILTER (WHERE claim_or_rejected = 'Y') AS rejected_rows "
    "FROM fact_claims WHERE claim_date IS NOT NULL GROUP BY 1, 2"
)
HOSPITAL_UTILISATION_SQL = over_gold(
    "SELECT h.hospital_id, h.hospital_name, h.city, h.state, coalesce(p.n, 0) AS patient_count, "
    "coalesce(c.n, 0) AS claim_rows, CAST(coalesce(c.amt, 0) AS DECIMAL(38,2)) AS total_amount "
    "FROM dim_hospital h "
    "LEFT JOIN (SELECT hospital_id, count(*) AS n FROM dim_patient GROUP BY 1) p ON h.hospital_id = p.hospital_id "
    "LEFT JOIN (SELECT hospital_id, count(*) AS n, sum(claim_amount) AS amt FROM fact_claims GROUP BY 1) c "
    "ON h.hospital_id = c.hospital_id"
)
REJECTION_RATE_BY_DISEASE_SQL = over_gold(
    "SELECT disease, count(*) AS decided_rows, count(*) FILTER (WHERE d = 'Y') AS rejected_rows, "
    "CAST(count(*) FILTER (WHERE d = 'Y') AS DOUBLE) / count(*) AS rejection_rate "
    f"FROM (SELECT {_FOLD} AS disease, upper(trim(claim_or_rejected)) AS d FROM fact_claims) "
    "WHERE disease IS NOT NULL AND disease <> 'na' AND d IN ('Y', 'N') GROUP BY disease"
)
GROUP_LOSS_RATIO_SQL = over_gold(
    "SELECT g.grp_id, g.grp_name, g.grp_type, g.premium_written, "
    "CAST(coalesce(t.amt, 0) AS DECIMAL(38,2)) AS claims_total, "
    "CASE WHEN g.premium_written IS NOT NULL AND g.premium_written <> 0 "
    "THEN CAST(coalesce(t.amt, 0) AS DOUBLE) / CAST(g.premium_written AS DOUBLE) END AS loss_ratio "
    "FROM dim_group g LEFT JOIN (SELECT sg.grp_id, sum(f.claim_amount) AS amt FROM fact_claims f "
    "JOIN dim_subgroup sg ON f.subgrp_id = sg.subgrp_id GROUP BY sg.grp_id) t ON g.grp_id = t.grp_id"
)
ACTIVE_MEMBERS_BY_MONTH_SQL = over_gold(
    "SELECT m.month, s.subgrp_id, count(*) AS active_members, "
    "CAST(sum(sg.monthly_premium) AS DECIMAL(38,2)) AS premium_due "
    "FROM months m JOIN dim_subscriber s ON s.eff_date IS NOT NULL AND s.eff_date <= last_day(m.month) "
    "AND (s.term_date IS NULL OR s.term_date >= m.month) AND (s.term_date IS NULL OR s.term_date >= s.eff_date) "
    "LEFT JOIN dim_subgroup sg ON s.subgrp_id = sg.subgrp_id GROUP BY m.month, s.subgrp_id",
    "months AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2010-01-01', "
    "CAST(date_trunc('month', current_date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month)",
)
CLAIMS_OUTSIDE_COVERAGE_SQL = over_gold(
    "SELECT f.claim_id, f.sub_id, f.claim_date, s.eff_date, s.term_date, f.claim_amount "
    "FROM fact_claims f JOIN dim_subscriber s ON f.sub_id = s.sub_id "
    "WHERE f.claim_date IS NOT NULL AND s.eff_date IS NOT NULL "
    "AND (f.claim_date < s.eff_date OR (s.term_date IS NOT NULL AND f.claim_date > s.term_date))"
)
SUBSCRIBER_AGE_BANDS_SQL = over_gold(
    "SELECT gender, age_band, count(*) AS subscribers FROM (SELECT gender, CASE "
    "WHEN a IS NULL OR a < 0 THEN 'unknown' WHEN a <= 17 THEN '0-17' WHEN a <= 29 THEN '18-29' "
    "WHEN a <= 44 THEN '30-44' WHEN a <= 59 THEN '45-59' ELSE '60+' END AS age_band "
    "FROM (SELECT gender, year(current_date) - year(birth_date) AS a FROM dim_subscriber)) GROUP BY 1, 2"
)
TOP_DISEASES_PER_CITY_SQL = over_gold(
    "SELECT city, rank, disease_name, claim_rows FROM (SELECT p.city, f.disease_name, count(*) AS claim_rows, "
    "CAST(row_number() OVER (PARTITION BY p.city ORDER BY count(*) DESC, f.disease_name ASC NULLS LAST) AS INTEGER) AS rank "
    "FROM fact_claims f JOIN dim_patient p ON f.patient_id = p.patient_id GROUP BY p.city, f.disease_name) "
    "WHERE rank <= 3"
)
TOP_HOSPITALS_PER_STATE_SQL = over_gold(
    "SELECT state, rank, hospital_id, hospital_name, claim_rows FROM (SELECT h.state, h.hospital_id, h.hospital_name, "
    "coalesce(c.n, 0) AS claim_rows, CAST(row_number() OVER (PARTITION BY h.state "
    "ORDER BY coalesce(c.n, 0) DESC, h.hospital_id ASC NULLS LAST) AS INTEGER) AS rank "
    "FROM dim_hospital h LEFT JOIN (SELECT hospital_id, count(*) AS n FROM fact_claims GROUP BY 1) c "
    "ON h.hospital_id = c.hospital_id) WHERE rank <= 3"
)
PATIENT_CLAIM_TOTALS_SQL = over_gold(
    "SELECT patient_id, count(*) AS claim_rows, count(DISTINCT claim_id) AS distinct_claims, "
    "CAST(sum(claim_amount) AS DECIMAL(38,2)) AS total_amount, min(claim_date) AS first_claim_date, "
    "max(claim_date) AS last_claim_date FROM fact_claims GROUP BY patient_id"
)
SUBSCRIBER_CLAIM_TOTALS_SQL = over_gold(
    "SELECT sub_id, count(*) AS claim_rows, count(DISTINCT claim_id) AS distinct_claims, "
    "count(DISTINCT patient_id) AS patients, CAST(sum(claim_amount) AS DECIMAL(38,2)) AS total_amount, "
    "count(*) FILTER (WHERE claim_or_rejected = 'Y') AS rejected_rows FROM fact_claims GROUP BY sub_id"
)
HIGH_COST_CLAIMANTS_SQL = over_gold(
    "SELECT e.patient_id, e.total AS total_amount, th.threshold FROM eligible e, threshold th "
    "WHERE e.total >= th.threshold",
    "totals AS (SELECT patient_id, CAST(sum(claim_amount) AS DECIMAL(38,2)) AS total FROM fact_claims "
    "GROUP BY patient_id),\n"
    "eligible AS (SELECT * FROM totals WHERE patient_id <> 'NA' AND total IS NOT NULL),\n"
    "ranked AS (SELECT total, row_number() OVER (ORDER BY total) AS pos, count(*) OVER () AS n FROM eligible),\n"
    "threshold AS (SELECT total AS threshold FROM ranked WHERE pos = CAST(ceil(0.99 * n) AS BIGINT))",
)
REPEAT_CLAIMS_WITHIN_30_DAYS_SQL = over_gold(
    "SELECT patient_id, claim_id, claim_date, prev_claim_id, prev_claim_date, "
    "CAST(claim_date - prev_claim_date AS INTEGER) AS days_between FROM ("
    "SELECT patient_id, claim_id, claim_date, lag(claim_id) OVER w AS prev_claim_id, "
    "lag(claim_date) OVER w AS prev_claim_date FROM (SELECT DISTINCT patient_id, claim_id, claim_date "
    "FROM fact_claims WHERE claim_date IS NOT NULL AND patient_id <> 'NA') "
    "WINDOW w AS (PARTITION BY patient_id ORDER BY claim_date, claim_id)) "
    "WHERE prev_claim_date IS NOT NULL AND claim_date - prev_claim_date <= 30"
)
ROLLING_30_DAY_HOSPITAL_AMOUNT_SQL = over_gold(
    "SELECT d.hospital_id, d.claim_date, d.day_rows, d.day_amount, CAST(sum(e.day_rows) AS BIGINT) AS rolling_rows, "
    "CAST(sum(e.day_amount) AS DECIMAL(38,2)) AS rolling_amount FROM daily d JOIN daily e "
    "ON d.hospital_id = e.hospital_id AND e.claim_date BETWEEN d.claim_date - 29 AND d.claim_date "
    "GROUP BY d.hospital_id, d.claim_date, d.day_rows, d.day_amount",
    "daily AS (SELECT hospital_id, claim_date, count(*) AS day_rows, "
    "CAST(coalesce(sum(claim_amount), 0) AS DECIMAL(38,2)) AS day_amount FROM fact_claims "
    "WHERE hospital_id IS NOT NULL AND claim_date IS NOT NULL GROUP BY 1, 2)",
)
CLAIM_AMOUNT_OUTLIERS_BY_DISEASE_SQL = over_gold(
    "SELECT e.disease, e.claim_id, e.claim_amount, q.q1, q.q3, q.upper_fence FROM entries e JOIN quartiles q "
    "ON e.disease = q.disease WHERE e.claim_amount > q.upper_fence",
    f"entries AS (SELECT DISTINCT {_FOLD} AS disease, claim_id, CAST(claim_amount AS DECIMAL(38,2)) AS claim_amount "
    "FROM fact_claims WHERE claim_amount IS NOT NULL),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY disease ORDER BY claim_amount) AS pos, "
    "count(*) OVER (PARTITION BY disease) AS n FROM entries WHERE disease IS NOT NULL AND disease <> 'na'),\n"
    "quartiles AS (SELECT disease, max(claim_amount) FILTER (WHERE pos = CAST(ceil(0.25 * n) AS BIGINT)) AS q1, "
    "max(claim_amount) FILTER (WHERE pos = CAST(ceil(0.75 * n) AS BIGINT)) AS q3, "
    "CAST(max(claim_amount) FILTER (WHERE pos = CAST(ceil(0.75 * n) AS BIGINT)) + 3 * ("
    "max(claim_amount) FILTER (WHERE pos = CAST(ceil(0.75 * n) AS BIGINT)) - "
    "max(claim_amount) FILTER (WHERE pos = CAST(ceil(0.25 * n) AS BIGINT))) AS DECIMAL(38,2)) AS upper_fence "
    "FROM ranked GROUP BY disease HAVING max(n) >= 4)",
)
UNCOVERED_DISEASE_CLAIMS_SQL = over_gold(
    "SELECT f.claim_id, f.disease_name, f.subgrp_id, f.claim_amount FROM fact_claims f "
    "WHERE f.subgrp_id IS NOT NULL AND EXISTS (SELECT 1 FROM dim_disease d WHERE d.disease_name = f.disease_name) "
    "AND NOT EXISTS (SELECT 1 FROM dim_disease d WHERE d.disease_name = f.disease_name AND d.subgrp_id = f.subgrp_id)"
)
GROUP_TYPE_MONTHLY_PIVOT_SQL = over_gold(
    "SELECT CAST(year(f.claim_date) AS INTEGER) AS year, CAST(month(f.claim_date) AS INTEGER) AS month, "
    "CAST(coalesce(sum(f.claim_amount) FILTER (WHERE g.grp_type = 'Govt'), 0) AS DECIMAL(38,2)) AS govt_amount, "
    "CAST(coalesce(sum(f.claim_amount) FILTER (WHERE g.grp_type = 'Private'), 0) AS DECIMAL(38,2)) AS private_amount, "
    "CAST(coalesce(sum(f.claim_amount) FILTER (WHERE g.grp_type IS NULL OR g.grp_type NOT IN ('Govt', 'Private')), 0) "
    "AS DECIMAL(38,2)) AS other_amount "
    "FROM fact_claims f LEFT JOIN dim_group g ON f.grp_id = g.grp_id WHERE f.claim_date IS NOT NULL GROUP BY 1, 2"
)
CLAIMS_CUBE_SQL = over_gold(
    "SELECT claim_type, claim_or_rejected, claim_year, "
    "CAST(grouping(claim_type, claim_or_rejected, claim_year) AS INTEGER) AS grouping_level, "
    "count(*) AS claim_rows, CAST(sum(claim_amount) AS DECIMAL(38,2)) AS total_amount FROM ("
    "SELECT claim_type, claim_or_rejected, CAST(year(claim_date) AS INTEGER) AS claim_year, claim_amount "
    "FROM fact_claims) GROUP BY CUBE (claim_type, claim_or_rejected, claim_year)"
)
DISEASE_NAME_VARIANTS_SQL = over_gold(
    "SELECT normal_name, count(*) AS variants, CAST(sum(n) AS BIGINT) AS claim_rows, "
    "first(disease_name ORDER BY n DESC, disease_name ASC) AS most_common FROM ("
    r"SELECT lower(trim(regexp_replace(disease_name, '\s+', ' ', 'g'))) AS normal_name, disease_name, count(*) AS n "
    "FROM fact_claims GROUP BY 1, 2) WHERE normal_name IS NOT NULL AND normal_name <> 'na' "
    "GROUP BY normal_name HAVING count(*) >= 2"
)
ORPHAN_CLAIMS_REPORT_SQL = over_gold(
    "SELECT 'unknown_patient' AS check_name, count(*) AS claim_rows, count(DISTINCT claim_id) AS distinct_claim_ids "
    "FROM fact_claims f WHERE NOT EXISTS (SELECT 1 FROM dim_patient p WHERE p.patient_id = f.patient_id) "
    "UNION ALL SELECT 'unknown_subscriber', count(*), count(DISTINCT claim_id) FROM fact_claims f "
    "WHERE NOT EXISTS (SELECT 1 FROM dim_subscriber s WHERE s.sub_id = f.sub_id) "
    "UNION ALL SELECT 'no_group', count(*), count(DISTINCT claim_id) FROM fact_claims WHERE grp_id IS NULL "
    "UNION ALL SELECT 'no_date_key', count(*), count(DISTINCT claim_id) FROM fact_claims WHERE date_id IS NULL "
    "UNION ALL SELECT 'no_claim_date', count(*), count(DISTINCT claim_id) FROM fact_claims WHERE claim_date IS NULL "
    "UNION ALL SELECT 'no_amount', count(*), count(DISTINCT claim_id) FROM fact_claims WHERE claim_amount IS NULL"
)
HOSPITAL_CLAIMS_BY_DISEASE_MONTH_SQL = over_gold(
    f"SELECT hospital_id, {_FOLD} AS disease, CAST(year(claim_date) AS INTEGER) AS year, "
    "CAST(month(claim_date) AS INTEGER) AS month, count(*) AS claim_rows, "
    "CAST(sum(claim_amount) AS DECIMAL(38,2)) AS total_amount FROM fact_claims WHERE claim_date IS NOT NULL GROUP BY 1, 2, 3, 4"
)
_NORMAL = r"lower(trim(regexp_replace(disease_name, '\s+', ' ', 'g')))"
CLAIMS_DISEASE_KEY_SQL = over_gold(
    "SELECT claim_id, disease_name, (SELECT min(disease_id) FROM known k WHERE k.name = f.name AND k.name <> 'na') AS disease_id "
    f"FROM (SELECT *, {_NORMAL} AS name FROM fact_claims) f",
    f"known AS (SELECT {_NORMAL} AS name, disease_id FROM dim_disease)",
)
PATIENT_POLICY_HOLDER_SQL = over_gold(
    "SELECT p.patient_id, h.sub_id, coalesce(h.n, 0) AS holder_claims, coalesce(t.named, 0) AS named_claims, "
    "coalesce(t.holders, 0) AS holders FROM dim_patient p "
    "LEFT JOIN (SELECT patient_id, sub_id, count(DISTINCT claim_id) AS n FROM named GROUP BY patient_id, sub_id "
    "QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY n DESC, sub_id) = 1) h ON p.patient_id = h.patient_id "
    "LEFT JOIN (SELECT patient_id, count(DISTINCT claim_id) AS named, count(DISTINCT sub_id) AS holders "
    "FROM named GROUP BY patient_id) t ON p.patient_id = t.patient_id",
    "named AS (SELECT * FROM fact_claims WHERE sub_id IN (SELECT sub_id FROM dim_subscriber))",
)
