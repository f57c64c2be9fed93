"""Signals for fraud review: rings of patients and policy holders, bursts of claims, lasting jumps in a hospital's prices."""

from __future__ import annotations


from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components, core
from . import cost_levels
from .layers import Layers


def shared_holder_rings(fact: DataFrame, dim_patient: DataFrame, dim_subscriber: DataFrame) -> DataFrame:
    """Groups in which every patient claims through two policy holders or more, and every holder for two patients or more.

    However many claims name the same two, they are one link.
    """
    links = (
        fact.select("patient_id", "sub_id").distinct()
        .join(dim_patient.select("patient_id"), "patient_id", "left_semi")
        .join(dim_subscriber.select("sub_id"), "sub_id", "left_semi")
    )
    # The first letter tells patients and holders apart and puts patients first, so that a ring is named after one.
    named = links.select(F.concat(F.lit("a"), "patient_id").alias("src"), F.concat(F.lit("b"), "sub_id").alias("dst"))
    kept = core(named)
    degrees = kept.select(F.explode(F.array("src", "dst")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    rings = connected_components(kept)
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    return degrees.join(rings, "node").join(sizes, "component").select(
        F.when(F.col("node").startswith("a"), "patient").otherwise("holder").alias("member_type"),
        F.expr("substring(node, 2)").alias("member_id"),
        "links",
        F.expr("substring(component, 2)").alias("ring_id"),
        "ring_size",
    )


def hospital_cost_breaks(fact: DataFrame, dim_hospital: DataFrame) -> DataFrame:
    """Months from which a hospital's average claim stayed at another level.

    Claims are averaged per hospital and month first; the search for levels sees one short series per hospital.
    """
    monthly = (
        fact.where("claim_date IS NOT NULL AND claim_amount IS NOT NULL")
        .groupBy("hospital_id", F.trunc("claim_date", "month").alias("month"))
        .agg((F.sum("claim_amount").cast("double") / F.count(F.lit(1))).alias("mean"))
        .join(dim_hospital.select("hospital_id"), "hospital_id", "left_semi")
    )
    cloudpickle.register_pickle_by_value(cost_levels)
    schema = "hospital_id string, break_month date, mean_before double, mean_after double"
    return monthly.groupBy("hospital_id").applyInPandas(cost_levels.breaks_of, schema)


def run_shared_holder_rings(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    return shared_holder_rings(layers.fact, layers.gold("dim_patient"), layers.gold("dim_subscriber"))


def run_hospital_cost_breaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    return hospital_cost_breaks(layers.fact, layers.gold("dim_hospital"))
