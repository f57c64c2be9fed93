"""Histories: which value held from when to when.

Each history first reduces its input to one row per key and point in time,
an aggregation with map-side partial results. Only those rows are then put in
order per key, so repeated notices or deliveries never pile up in a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import to_date_lenient, to_decimal
from ..sources.raw import RawTables
from ..streaming.claims_stream import CLAIM_VERSIONS_SQL, typed_versions
from .gold import over_gold
from .layers import Layers


def subgroup_premium_history(plan_premium: DataFrame) -> DataFrame:
    """The monthly premium of every subgroup by period, without gaps or overlaps.

    Notices without a readable premium or effective date are left out. For one
    effective date the notice issued last counts, then the smaller premium.
    Neighbouring periods with the same premium are one; the newest is open.
    """
    notices = plan_premium.select(
        F.col("SubGrp_id").alias("subgrp_id"),
        to_date_lenient("Effective_Date").alias("valid_from"),
        to_decimal("Monthly_Premium", 10).alias("monthly_premium"),
        to_date_lenient("Issued_Date").alias("issued"),
    ).where("valid_from IS NOT NULL AND monthly_premium IS NOT NULL")
    # Smallest first: the most recent day of issue, an unknown one after all others.
    age = F.coalesce(-F.unix_date("issued"), F.lit(2**31 - 1))
    valid = notices.groupBy("subgrp_id", "valid_from").agg(
        F.min(F.struct(age.alias("age"), "monthly_premium")).getField("monthly_premium").alias("monthly_premium")
    )
    order = Window.partitionBy("subgrp_id").orderBy("valid_from")
    changes = valid.withColumn("previous_premium", F.lag("monthly_premium").over(order)).where(
        "previous_premium IS NULL OR previous_premium != monthly_premium"
    )
    return changes.select(
        "subgrp_id", "valid_from", F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"), "monthly_premium", "previous_premium"
    )


def claim_version_history(claims: DataFrame) -> DataFrame:
    """Every version of every raw claim, numbered by arrival, with the time it was the current one."""
    versions = typed_versions(claims).dropDuplicates(["claim_id", "received_at"])
    order = Window.partitionBy("claim_id").orderBy("received_at")
    return versions.select(
        "claim_id",
        F.row_number().over(order).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(order).alias("valid_to"),
        "patient_id", "sub_id", "disease_name", "claim_type", "claim_amount", "claim_or_rejected", "claim_date",
    )


def premium_on_day(rows: DataFrame, periods: DataFrame, day: str) -> DataFrame:
    """``rows`` with ``premium``: the period (valid_from, monthly_premium) of their subgroup that holds the day, or null.

    A subgroup's periods follow each other without gaps, so the one that holds a day is the last to
    begin by then. They are gathered in one short list per subgroup and looked up there: rows meet them
    by an equality, not by ranges of days, and a frequent subgroup can be split.
    """
    lists = periods.groupBy("subgrp_id").agg(F.array_sort(F.collect_list(F.struct("valid_from", "monthly_premium"))).alias("_periods"))
    begun = F.filter("_periods", lambda p: p["valid_from"] <= F.col(day))
    return rows.join(lists, "subgrp_id", "left").withColumn("premium", F.get(F.reverse(begun), F.lit(0))).drop("_periods")


def premium_at_claim_date(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Every fact row with the monthly premium that its subgroup charged on the day of the claim."""
    return premium_on_day(fact, periods, "claim_date").select(
        "claim_id", "subgrp_id", "claim_date", "claim_amount", F.col("premium")["monthly_premium"].alias("monthly_premium"), F.col("premium")["valid_from"].alias("premium_from")
    )


def patient_history_at_arrival(versions: DataFrame) -> DataFrame:
    """What was known of each claim's patient just before the claim first arrived, from the versions of all claims.

    A version adds its claim to its patient's history when it arrives and takes it out when the next one does. The
    history at a moment is the sum of all changes before it: those of earlier days, added up by day, and those of
    the same day. So no task gathers a patient's claims, however many there are.
    """
    moment, amount = F.unix_micros("valid_from"), F.coalesce("claim_amount", F.lit(0))
    rejected = (F.coalesce("claim_or_rejected", F.lit("")) == "Y").cast("int")
    change = lambda at, sign: F.struct(at.alias("t"), F.lit(sign).alias("claims"), (sign * rejected).alias("rejected"), (sign * amount).alias("amount"), F.lit(sign > 0).alias("heard"))
    changes = versions.where("patient_id != 'NA'").select(
        "patient_id", F.inline(F.filter(F.array(change(moment, 1), change(F.unix_micros("valid_to"), -1)), lambda c: c["t"].isNotNull()))
    )
    day, sums = F.floor(F.col("t") / 86_400_000_000), ("claims", "rejected", "amount")
    moments = changes.groupBy("patient_id", day.alias("day"), "t").agg(*[F.sum(c).alias(c) for c in sums], F.max(F.when(F.col("heard"), F.col("t"))).alias("heard"))
    days = moments.groupBy("patient_id", "day").agg(*[F.sum(c).alias(c) for c in sums], F.max("heard").alias("heard"))

    def before(rows: DataFrame, order, prefix: str) -> DataFrame:
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        total = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(prefix + c) for c in sums]
        return rows.select("patient_id", "day", *(["t"] if "t" in rows.columns else []), *total, F.max("heard").over(earlier).alias(prefix + "heard"))

    in_day = before(moments, Window.partitionBy("patient_id", "day").orderBy("t"), "now_")
    known = in_day.join(before(days, Window.partitionBy("patient_id").orderBy("day"), "old_"), ["patient_id", "day"])
    first = versions.where("version = 1").select("claim_id", "patient_id", F.col("valid_from").alias("arrived_at"), moment.alias("t"))
    total = lambda c, kind: F.coalesce(F.col("now_" + c) + F.col("old_" + c), F.lit(0)).cast(kind)
    return first.join(known, ["patient_id", "t"], "left").select(
        "claim_id", "patient_id", "arrived_at",
        total("claims", "bigint").alias("prior_claims"), total("rejected", "bigint").alias("prior_rejected"), total("amount", "decimal(38,2)").alias("prior_amount"),
        F.timestamp_micros(F.coalesce("now_heard", "old_heard")).alias("last_heard_at"),
    )


def run_patient_history_at_arrival(spark: SparkSession, raw_dir: str) -> DataFrame:
    return patient_history_at_arrival(run_claim_version_history(spark, raw_dir))


def run_premium_at_claim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return premium_at_claim_date(Layers(spark, raw_dir).fact, run_subgroup_premium_history(spark, raw_dir))


def run_subgroup_premium_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return subgroup_premium_history(spark.read.parquet(f"{raw_dir.rstrip('/')}/plan_premium.parquet"))


def run_claim_version_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return claim_version_history(RawTables(spark, raw_dir)["claims"])


SUBGROUP_PREMIUM_HISTORY_SQL = """
WITH notices AS (
  SELECT SubGrp_id AS subgrp_id,
    CASE WHEN regexp_full_match(trim(Effective_Date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(trim(Effective_Date), '%Y-%m-%d') AS DATE) END AS valid_from,
    CASE WHEN regexp_full_match(trim(Issued_Date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(trim(Issued_Date), '%Y-%m-%d') AS DATE) END AS issued,
    CASE WHEN regexp_full_match(trim(Monthly_Premium), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trim(Monthly_Premium) AS DECIMAL(10,2)) END AS premium
  FROM plan_premium
),
valid AS (
  SELECT * FROM notices WHERE valid_from IS NOT NULL AND premium IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY subgrp_id, valid_from ORDER BY issued DESC NULLS LAST, premium) = 1
),
changes AS (
  SELECT *, lag(premium) OVER (PARTITION BY subgrp_id ORDER BY valid_from) AS previous FROM valid
  QUALIFY previous IS DISTINCT FROM premium
)
SELECT subgrp_id, valid_from, CAST(lead(valid_from) OVER (PARTITION BY subgrp_id ORDER BY valid_from) - 1 AS DATE) AS valid_to,
  premium AS monthly_premium, previous AS previous_premium
FROM changes
"""
CLAIM_VERSION_HISTORY_SQL = (
    "SELECT claim_id, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from, "
    "lead(received_at) OVER w AS valid_to, patient_id, sub_id, disease_name, claim_type, claim_amount, "
    f"claim_or_rejected, claim_date FROM (SELECT DISTINCT * FROM ({CLAIM_VERSIONS_SQL})) "
    "WINDOW w AS (PARTITION BY claim_id ORDER BY received_at)"
)
PREMIUM_AT_CLAIM_DATE_SQL = over_gold(
    """
SELECT claim_id, f.subgrp_id, claim_date, claim_amount, monthly_premium, valid_from AS premium_from
FROM fact_claims f LEFT JOIN periods p ON f.subgrp_id = p.subgrp_id AND claim_date BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
""",
    f"periods AS ({SUBGROUP_PREMIUM_HISTORY_SQL})",
)
PATIENT_HISTORY_AT_ARRIVAL_SQL = f"""
WITH versions AS ({CLAIM_VERSION_HISTORY_SQL}),
first AS (SELECT claim_id, patient_id, valid_from AS t FROM versions WHERE version = 1)
SELECT f.claim_id, f.patient_id, f.t AS arrived_at,
  count(v.claim_id) FILTER (WHERE v.valid_to IS NULL OR v.valid_to >= f.t) AS prior_claims,
  count(v.claim_id) FILTER (WHERE v.claim_or_rejected = 'Y' AND (v.valid_to IS NULL OR v.valid_to >= f.t)) AS prior_rejected,
  CAST(coalesce(sum(v.claim_amount) FILTER (WHERE v.valid_to IS NULL OR v.valid_to >= f.t), 0) AS DECIMAL(38,2)) AS prior_amount,
  max(v.valid_from) AS last_heard_at
FROM first f LEFT JOIN versions v ON v.patient_id = f.patient_id AND v.valid_from < f.t AND f.patient_id <> 'NA'
GROUP BY ALL
"""
