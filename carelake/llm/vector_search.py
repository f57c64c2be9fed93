"""Nearest neighbours by inner product, compared in full.

Every query meets every row. Rows and queries are dealt into blocks of a few
megabytes; a task multiplies one block of queries with one block of rows and
returns the best rows of that block for each query, from which the best of
all are taken. The work grows with the number of queries times the number of
rows. No row is ruled out by hashing beforehand: where neighbours are hardly
closer than other rows, that loses some unless most rows are searched anyway.

Edge cases: vectors that are null, zero, or hold a null or non-finite
component take no part, neither do rows without an id. Equal scores are
ordered by the smaller id. Vectors are compared with those of their own
length only, as no product exists with others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import runs_in_tasks, table

runs_in_tasks(__name__)

#: Vector components in a block: 32 MB.
BLOCK_VALUES = 1 << 22
#: Blocks that even a small table is dealt into, so that several tasks share the work.
LEAST_BLOCKS = 16


def best_rows(queries: np.ndarray, query_ids: np.ndarray, base: np.ndarray, base_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows of ``base`` with the largest inner product for each query, itself left out."""
    found = []
    order = np.argsort(base_ids, kind="stable")
    base, base_ids = base[order], base_ids[order]
    for at in range(0, len(queries), 256):
        product = queries[at : at + 256] @ base.T
        product[query_ids[at : at + 256, None] == base_ids[None, :]] = -np.inf
        for q, row in enumerate(product, at):
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            near = np.flatnonzero((row > -np.inf) & (row >= least - 1e-9 * max(1.0, abs(least) if np.isfinite(least) else 1.0)))
            # Summed anew row by row, so that equal vectors get exactly equal scores.
            score = (base[near] * queries[q]).sum(axis=1)
            top = np.lexsort((base_ids[near], -score))[:k]
            found.append((np.full(len(top), query_ids[q]), base_ids[near][top], score[top]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, block_values: int = BLOCK_VALUES) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest rows for each query, or of all rows if there are fewer.

    Both inputs have a bigint ``id`` and an array ``vector``.
    """
    usable = "id IS NOT NULL AND size(vector) > 0 AND forall(vector, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('Infinity')) AND exists(vector, v -> v != 0)"
    clean = lambda df: df.selectExpr("CAST(id AS bigint) AS id", "CAST(vector AS array<double>) AS vector", "size(vector) AS length").where(usable)
    base, asked = clean(vectors), clean(queries)
    row_blocks, query_blocks = ((df.agg(F.sum("length")).first()[0] or 0) // block_values for df in (base, asked))
    row_blocks, query_blocks = row_blocks + LEAST_BLOCKS, query_blocks + 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = base.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))
    asking = asked.withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_rows(np.stack(left["vector"]), left["id"].to_numpy(), np.stack(right["vector"]), right["id"].to_numpy(), k)

    key = ["length", "row_block", "query_block"]
    found = asking.groupBy(key).cogroup(rows.groupBy(key)).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k).alias("near"))
    return best.select("query_id", F.posexplode("near").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score")
    )


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding."""
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(rows, rows.where("id % 20 = 0"), 20)
