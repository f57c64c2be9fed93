"""What claims cost in the end: claims still to arrive, and premiums against claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.raw import RawTables
from ..streaming.claims_stream import CLAIMS_UPSERT_BY_ID_SQL, current_versions
from .analytics import active_members_by_month
from .gold import over_gold, repair_sub_id
from .history import SUBGROUP_PREMIUM_HISTORY_SQL, premium_on_day, run_subgroup_premium_history
from .layers import Layers


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def claims_ultimate_cost(current: DataFrame) -> DataFrame:
    """Reported and expected final cost of every service month, by the chain-ladder method.

    ``current`` holds one row per claim id. Rejected claims cost nothing. Claims are summed by
    service month and delay first; all that follows works on a row per month and delay.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))  # the UTC day in any session
    cells = (
        current.where("claim_date IS NOT NULL AND claim_amount IS NOT NULL AND claim_or_rejected != 'Y'")
        .select(_month_number(F.col("claim_date")).alias("m"), _month_number(arrived).alias("v"), "claim_amount")
        .where("m <= v")
        .groupBy("m", "v")
        .agg(F.sum("claim_amount").cast("decimal(38,2)").alias("amount"))
        .checkpoint()
    )
    last = cells.agg(F.max("v").alias("last"))
    months = cells.groupBy("m").agg(F.sum("amount").cast("decimal(38,2)").alias("reported_amount")).join(F.broadcast(last))
    # Months without arrivals between others count too: their sums stay as they were.
    ages = months.select("m", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("m"))).alias("d"), (F.col("last") - F.col("m")).alias("age"))
    grown = ages.join(cells.select("m", (F.col("v") - F.col("m")).alias("d"), "amount"), ["m", "d"], "left")
    by_delay = Window.partitionBy("m").orderBy("d")
    sums = grown.withColumn("c", F.sum(F.coalesce("amount", F.lit(0))).over(by_delay)).withColumn("next", F.lead("c").over(by_delay))
    growth = sums.where("d < age").groupBy("d").agg(F.sum("next").cast("double").alias("later"), F.sum("c").cast("double").alias("sooner"))
    factor = F.when(F.col("sooner") == 0, 1.0).otherwise(F.col("later") / F.col("sooner"))
    still = growth.select("d", F.product(factor).over(Window.orderBy(F.desc("d"))).alias("still_to_come"))  # a row per delay
    developed = months.join(still, F.col("last") - F.col("m") == F.col("d"), "left")
    development = F.coalesce("still_to_come", F.lit(1.0))
    return developed.select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("claim_month"),
        "reported_amount",
        development.alias("development_factor"),
        (F.col("reported_amount").cast("double") * development).alias("ultimate_amount"),
    )


def plan_rate_review(current: DataFrame, dim_subscriber: DataFrame, periods: DataFrame) -> DataFrame:
    """Per plan and year: member months, the premiums they earned at the rates then in force, and what claims cost.

    ``current`` holds one row per claim id, ``periods`` the premium history. Years are those of the claims.
    """
    claims = current.where("claim_date IS NOT NULL").select(
        repair_sub_id("sub_id").alias("sub_id"), F.year("claim_date").alias("year"), "claim_amount", F.coalesce(F.col("claim_or_rejected") != "Y", F.lit(True)).alias("paid")
    )
    years = sorted(r["year"] for r in claims.select("year").distinct().collect())  # a few
    if not years:
        return claims.sparkSession.createDataFrame([], "subgrp_id string, year int, member_months bigint, premium_earned decimal(38,2), claims_cost decimal(38,2), loss_ratio double")
    plans = periods.select("subgrp_id").distinct().withColumn("monthly_premium", F.lit(None).cast("decimal(10,2)"))
    members = active_members_by_month(dim_subscriber, plans, f"{years[-1]}-12-31", f"{years[0]}-01-01").where(F.year("month").isin(years))
    priced = premium_on_day(members, periods, "month")
    earned = priced.groupBy("subgrp_id", F.year("month").alias("year")).agg(
        F.sum("active_members").alias("member_months"), F.sum(F.col("active_members") * F.col("premium")["monthly_premium"]).alias("premium_earned")
    )
    # Added up per holder before the plan is looked up, so that no holder's claims meet the join one by one.
    by_holder = claims.where("paid").groupBy("sub_id", "year").agg(F.sum("claim_amount").alias("cost"))
    cost = by_holder.join(dim_subscriber.select("sub_id", "subgrp_id"), "sub_id").groupBy("subgrp_id", "year").agg(F.sum("cost").alias("claims_cost"))
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(38,2)")
    both = earned.withColumns({"claims_cost": F.lit(None).cast("decimal(38,2)")}).unionByName(
        cost.withColumns({"member_months": F.lit(None).cast("bigint"), "premium_earned": F.lit(None).cast("decimal(38,2)")})
    ).groupBy("subgrp_id", "year").agg(F.coalesce(F.sum("member_months"), F.lit(0)).alias("member_months"), *[money(F.sum(c)).alias(c) for c in ("premium_earned", "claims_cost")])
    ratio = F.when(F.col("premium_earned") != 0, F.col("claims_cost").cast("double") / F.col("premium_earned").cast("double"))
    return both.select("*", ratio.alias("loss_ratio"))


def run_plan_rate_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    current = current_versions(RawTables(spark, raw_dir)["claims"])
    return plan_rate_review(current, Layers(spark, raw_dir).gold("dim_subscriber"), run_subgroup_premium_history(spark, raw_dir))


def run_claims_ultimate_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    return claims_ultimate_cost(current_versions(RawTables(spark, raw_dir)["claims"]))


CLAIMS_ULTIMATE_COST_SQL = f"""
WITH used AS (
  SELECT year(claim_date) * 12 + month(claim_date) - 1 AS m, year(received_at) * 12 + month(received_at) - 1 AS v, claim_amount
  FROM ({CLAIMS_UPSERT_BY_ID_SQL})
  WHERE claim_date IS NOT NULL AND claim_amount IS NOT NULL AND claim_or_rejected <> 'Y'
),
known AS (SELECT * FROM used WHERE m <= v),
months AS (SELECT m, (SELECT max(v) FROM known) - m AS age, sum(claim_amount) AS reported FROM known GROUP BY m),
delays AS (SELECT unnest(range((SELECT max(age) FROM months))) AS d),
factors AS (
  SELECT d, coalesce(
    (SELECT sum(claim_amount) FROM known JOIN months USING (m) WHERE age >= d + 1 AND v - m <= d + 1)::DOUBLE
    / nullif((SELECT sum(claim_amount) FROM known JOIN months USING (m) WHERE age >= d + 1 AND v - m <= d)::DOUBLE, 0), 1) AS f
  FROM delays
),
developed AS (SELECT *, coalesce((SELECT product(f) FROM factors WHERE d >= age), 1) AS development_factor FROM months)
SELECT make_date(m // 12, m % 12 + 1, 1) AS claim_month, CAST(reported AS DECIMAL(38,2)) AS reported_amount,
  development_factor, CAST(reported AS DOUBLE) * development_factor AS ultimate_amount
FROM developed
"""
PLAN_RATE_REVIEW_SQL = over_gold(
    """
SELECT subgrp_id, year, CAST(sum(member_months) AS BIGINT) AS member_months, CAST(coalesce(sum(premium), 0) AS DECIMAL(38,2)) AS premium_earned,
  CAST(coalesce(sum(cost), 0) AS DECIMAL(38,2)) AS claims_cost,
  CASE WHEN coalesce(sum(premium), 0) <> 0 THEN CAST(coalesce(sum(cost), 0) AS DOUBLE) / CAST(sum(premium) AS DOUBLE) END AS loss_ratio
FROM (
  SELECT s.subgrp_id, year(m.month) AS year, count(*) AS member_months, sum(p.monthly_premium) AS premium, NULL AS cost
  FROM months m JOIN dim_subscriber s ON s.eff_date <= last_day(m.month) AND (s.term_date IS NULL OR s.term_date >= greatest(m.month, s.eff_date))
  LEFT JOIN periods p ON p.subgrp_id = s.subgrp_id AND m.month BETWEEN p.valid_from AND coalesce(p.valid_to, DATE '9999-12-31')
  GROUP BY 1, 2
  UNION ALL
  SELECT s.subgrp_id, year(c.claim_date), 0, NULL, sum(c.claim_amount)
  FROM current_claims c JOIN dim_subscriber s ON s.sub_id = CASE WHEN length(c.sub_id) = 9 THEN 'SUBID1000' || substr(c.sub_id, 6, 4) ELSE c.sub_id END
  WHERE c.claim_date IS NOT NULL AND c.claim_or_rejected <> 'Y' GROUP BY 1, 2
)
GROUP BY subgrp_id, year
""",
    f"""current_claims AS ({CLAIMS_UPSERT_BY_ID_SQL}),
periods AS ({SUBGROUP_PREMIUM_HISTORY_SQL}),
months AS (
  SELECT make_date(y, CAST(m AS INTEGER), 1) AS month
  FROM (SELECT DISTINCT year(claim_date) AS y FROM current_claims WHERE claim_date IS NOT NULL), range(1, 13) t(m)
)""",
)
