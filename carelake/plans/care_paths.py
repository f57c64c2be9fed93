"""How patients move through diseases: common orders, and how long until the next claim."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import normal_name
from .gold import over_gold
from .layers import Layers


def disease_days(fact: DataFrame) -> DataFrame:
    """Distinct (patient_id, disease, claim_date), with disease names in their normal form."""
    return (
        fact.select("patient_id", normal_name("disease_name").alias("disease"), "claim_date")
        .where("claim_date IS NOT NULL AND disease != 'na'")
        .distinct()
    )


def disease_sequences(fact: DataFrame, dim_patient: DataFrame, least: int = 3, least_share: float = 0.001) -> DataFrame:
    """Orders in which at least ``least`` patients, and ``least_share`` of them, first got two or more diseases.

    A patient is one row, however many claims stand behind it, and has at most as many
    entries as there are diseases. ``share`` is how many of those who got all but the last went on to it.
    """
    first = disease_days(fact).join(dim_patient.select("patient_id"), "patient_id", "left_semi").groupBy("patient_id", "disease").agg(F.min("claim_date").alias("day"))
    days = first.groupBy("patient_id", "day").agg(F.array_sort(F.collect_set("disease")).alias("diseases"))
    paths = days.groupBy("patient_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("day", "diseases"))), lambda d: d["diseases"]).alias("sequence")).checkpoint()
    n = paths.count()
    if not n:
        return paths.sparkSession.createDataFrame([], "sequence string, length int, patients bigint, share double")
    needed = max(least, -(-n * round(least_share * 1e6) // 1_000_000))
    miner = PrefixSpan(minSupport=(needed - 0.5) / n, maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(paths.select("sequence"))
    # Diseases of one day are no order.
    ordered = found.where(F.forall("sequence", lambda day: F.size(day) == 1)).select(F.flatten("sequence").alias("path"), F.col("freq").alias("patients")).checkpoint()
    before = ordered.select(F.col("path").alias("before"), F.col("patients").alias("of"))
    longer = ordered.where(F.size("path") > 1).withColumn("before", F.slice("path", 1, F.size("path") - 1))
    return longer.join(before, "before").select(
        F.array_join("path", " > ").alias("sequence"), F.size("path").alias("length"), "patients", (F.col("patients") / F.col("of")).alias("share")
    )


def time_to_next_claim(fact: DataFrame) -> DataFrame:
    """Per disease the share of patients who still wait for their next claim after so many days (Kaplan-Meier).

    Entries without a next one count as waiting until the last day of the data. A patient has
    at most one entry per disease and day, and the curve is drawn from counts per number of days.
    """
    entries = disease_days(fact.where("patient_id != 'NA'"))
    latest = entries.agg(F.max("claim_date").alias("latest"))
    wait = F.datediff(F.lead("claim_date").over(Window.partitionBy("patient_id", "disease").orderBy("claim_date")), F.col("claim_date"))
    waits = entries.select("disease", "claim_date", wait.alias("wait")).join(F.broadcast(latest))
    days = F.coalesce("wait", F.datediff("latest", "claim_date"))
    counts = waits.groupBy("disease", days.alias("days")).agg(F.count(F.lit(1)).alias("ended"), F.count("wait").alias("returned"))
    by_days = Window.partitionBy("disease").orderBy("days")
    risk = counts.withColumn("at_risk", F.sum("ended").over(Window.partitionBy("disease").orderBy(F.desc("days")))).where("returned > 0")
    return risk.select("disease", "days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(by_days).alias("share_waiting"))


def run_disease_sequences(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    return disease_sequences(layers.fact, layers.gold("dim_patient"))


def run_time_to_next_claim(spark: SparkSession, raw_dir: str) -> DataFrame:
    return time_to_next_claim(Layers(spark, raw_dir).fact)


TIME_TO_NEXT_CLAIM_SQL = over_gold(
    """
SELECT disease, days, (SELECT count(*) FROM spans s WHERE s.disease = r.disease AND s.span >= r.days) AS at_risk, returned,
  product(1 - returned / (SELECT count(*) FROM spans s WHERE s.disease = r.disease AND s.span >= r.days)) OVER (PARTITION BY disease ORDER BY days) AS share_waiting
FROM (SELECT disease, wait AS days, count(*) AS returned FROM spans WHERE wait IS NOT NULL GROUP BY ALL) r
""",
    r"""entries AS (
  SELECT DISTINCT patient_id, lower(trim(regexp_replace(disease_name, '\s+', ' ', 'g'))) AS disease, claim_date
  FROM fact_claims WHERE claim_date IS NOT NULL AND patient_id <> 'NA'
),
spans AS (
  SELECT disease, CAST(wait AS INTEGER) AS wait, coalesce(wait, (SELECT max(claim_date) FROM entries WHERE disease <> 'na') - claim_date) AS span
  FROM (SELECT *, lead(claim_date) OVER (PARTITION BY patient_id, disease ORDER BY claim_date) - claim_date AS wait FROM entries WHERE disease <> 'na')
)""",
)
