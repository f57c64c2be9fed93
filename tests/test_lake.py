"""The lake replaces datasets, counts rows while writing and lives in the shared folder."""

from __future__ import annotations

from glob import glob

import pyarrow.parquet as pq

from carelake.sources.lake import Lake, shared_dir


def test_write_counts_and_replaces(spark, lake):
    df = spark.range(10).selectExpr("id", "CAST(id % 3 AS STRING) AS k")
    assert lake.write(df, "silver", "numbers") == 10
    assert lake.read("silver", "numbers").count() == 10
    assert lake.write(df.where("id < 4"), "silver", "numbers") == 4
    assert sorted(r["id"] for r in lake.read("silver", "numbers").collect()) == [0, 1, 2, 3]


def test_fresh_lakes_are_new_folders_in_the_shared_folder(spark):
    a, b = Lake.fresh(spark, "x"), Lake.fresh(spark, "x")
    base = shared_dir(spark)
    assert a.root.startswith(base) and b.root.startswith(base)
    assert a.root != b.root
    assert a.tag.replace("_", "").isalnum()


def test_datasets_are_stored_tightly(spark, lake):
    lake.write(spark.range(10), "silver", "numbers")
    for file in glob(f"{lake.path('silver', 'numbers')}/*.parquet"):
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
