"""Shared pieces of the corpus operators: word rules, table reading and stored intermediates."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.lake import COMPRESSION, shared_dir

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
GAP = "[ \\t\\n\\x0B\\f\\r]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z only, so that the result does not depend on a locale."""
    return F.translate(text, UPPER, UPPER.lower())


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a new folder in the cluster's shared directory and reads it back.

    Cuts lineage, and later steps survive lost executors without repeating
    the work before this point.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/carelake/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def runs_in_tasks(module: str) -> None:
    """Sends the module's functions to Python workers by value, so that workers need not have this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def kept_by_worker(shared: Broadcast, make: Callable[..., object]) -> object:
    """``make(**shared.value)``, built at a Python worker's first use and kept for its next tasks."""
    files = shared.value
    if "made" not in files:
        files["made"] = make(**files)
    return files["made"]


runs_in_tasks(__name__)
