"""Alerts on patients whose claims arrive unusually fast, raised while the claims stream in.

Every micro-batch adds its arrivals to a stored dataset, in a folder of its own,
and works out anew the alerts of the patients it touched. A repeated micro-batch
replaces its own folders, so a restart neither loses nor repeats an alert.

One patient may have a large share of all claims. Nothing here gathers a
patient's claims in one task: an arrival is looked at with those of its own day and
the day beside it, and only daily counts and alerts are put in order per patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cleaning import fill_missing, replace_nan_token
from ..operators.spread import spread
from ..sources.lake import Lake
from .claims_stream import delivered_claims

DAY = 86_400_000_000  # microseconds


def _beside(events: DataFrame, later: bool) -> DataFrame:
    """Each event in the part of its own day, and copied to the next (or the previous) day's."""
    day = F.floor(F.col("t") / DAY)
    return events.withColumn("_part", F.explode(F.array(day, day + (-1 if later else 1)))).withColumn("_own", F.col("_part") == day)


def _within_a_day(events: DataFrame, name: str, value: Column, later: bool = False) -> DataFrame:
    """Adds ``value`` over a patient's events of the 24 hours up to each (or, with ``later``, from each on), itself included."""
    order = Window.partitionBy("patient_id", "_part").orderBy("t")
    span = order.rangeBetween(0, DAY) if later else order.rangeBetween(-DAY, 0)
    return _beside(events, later).withColumn(name, value.over(span)).where("_own").drop("_part", "_own")


def rapid_alerts(arrivals: DataFrame, least: int = 3) -> DataFrame:
    """(patient_id, alert_at, last_at, claims) from arrivals with patient_id, claim_id and received_at; repeats don't count again.

    An arrival is rapid if ``least`` of the patient's claims arrived within 24 hours up to it, not counting one exactly
    24 hours before. Rapid arrivals at most 24 hours apart are one alert.
    """
    first = spread(arrivals, "patient_id", "claim_id").groupBy("patient_id", "claim_id").agg(F.min(F.unix_micros("received_at")).alias("t"))
    # A patient's day stays together from here to the counts by moment.
    days = spread(first.select("patient_id", "t", F.floor(F.col("t") / DAY).alias("day")), "patient_id", "day")
    moments = days.groupBy("patient_id", "day", "t").agg(F.count(F.lit(1)).alias("n"))
    # How many of the patient's claims had arrived by each moment: those of earlier days, and those of the day so far.
    daily = days.groupBy("patient_id", "day").agg(F.count(F.lit(1)).alias("of_day"))
    daily = daily.withColumn("before", F.sum("of_day").over(Window.partitionBy("patient_id").orderBy("day")) - F.col("of_day")).drop("of_day")
    so_far = moments.withColumn("_today", F.sum("n").over(Window.partitionBy("patient_id", "day").orderBy("t")))
    counted = so_far.join(daily, ["patient_id", "day"]).select("patient_id", "t", "n", (F.col("before") + F.col("_today")).alias("arrived"))
    order = Window.partitionBy("patient_id", "_part").orderBy("t").rangeBetween(1 - DAY, 0)
    recent = _beside(counted, False).withColumn("recent", F.sum("n").over(order)).where("_own").drop("_part", "_own")
    rapid = recent.where(F.col("recent") >= least)
    # The first rapid arrival of an alert has none in the day before it, the last none in the day after.
    edges = _within_a_day(_within_a_day(rapid, "_back", F.count(F.lit(1))), "_ahead", F.count(F.lit(1)), later=True)
    number = F.row_number().over(Window.partitionBy("patient_id").orderBy("t"))
    begin = edges.where("_back = 1").select("patient_id", number.alias("i"), F.col("t").alias("start"), (F.col("arrived") - F.col("recent")).alias("earlier"))
    end = edges.where("_ahead = 1").select("patient_id", number.alias("i"), F.col("t").alias("stop"), "arrived")
    return begin.join(end, ["patient_id", "i"]).select(
        "patient_id", F.timestamp_micros("start").alias("alert_at"), F.timestamp_micros("stop").alias("last_at"), (F.col("arrived") - F.col("earlier")).alias("claims")
    )


ALERTS = "patient_id string, alert_at timestamp, last_at timestamp, claims bigint, batch bigint"


def stream_alerts(stream: DataFrame, lake: Lake) -> DataFrame:
    """Runs the stream over all claims that are there and returns the alerts that hold now."""
    spark = lake.spark
    arrived, raised = lake.path("stream_alerts", "arrivals"), lake.path("stream_alerts", "alerts")
    schema = "patient_id string, claim_id bigint, received_at timestamp, batch bigint"
    for path, columns in ((arrived, schema), (raised, ALERTS)):
        spark.createDataFrame([], columns).write.mode("append").partitionBy("batch").parquet(path)

    def watch(batch: DataFrame, batch_id: int) -> None:
        new = fill_missing(replace_nan_token(batch.select(F.col("patient_id").cast("string"), "claim_id", "received_at")))
        new.where("patient_id != 'NA'").write.mode("overwrite").parquet(f"{arrived}/batch={batch_id}")
        known = spark.read.schema(schema).parquet(arrived)
        touched = known.where(F.col("batch") == batch_id).select("patient_id").distinct()
        alerts = rapid_alerts(known.where(F.col("batch") <= batch_id).join(touched, "patient_id", "left_semi"))
        # A patient without alerts is kept too: later arrivals may show that an earlier alert was none.
        touched.join(alerts, "patient_id", "left").write.mode("overwrite").parquet(f"{raised}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(watch).option("checkpointLocation", lake.path("_checkpoints", "rapid_claims"))
    writer.trigger(availableNow=True).start().awaitTermination()
    alerts = spark.read.schema(ALERTS).parquet(raised)
    latest = alerts.groupBy("patient_id").agg(F.max("batch").alias("batch"))
    return alerts.join(latest, ["patient_id", "batch"]).where("alert_at IS NOT NULL").select("patient_id", "alert_at", "last_at", "claims")


def run_rapid_claims_alerts(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return stream_alerts(delivered_claims(spark, raw_dir), lake or Lake.fresh(spark, "stream-alerts"))
