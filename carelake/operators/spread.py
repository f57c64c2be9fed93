"""Dealing rows out so that no task has to hold many of them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` together, in as many tasks as ``spark.sql.shuffle.partitions`` says.

    Spark merges partitions by their compressed size. Narrow rows take many times that
    in sorts and hash tables, so before several of these the partitions are kept apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
