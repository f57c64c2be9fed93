"""The lake: layered Parquet datasets (silver, gold) under one root folder.

A dataset lives at ``<root>/<layer>/<name>/`` and is replaced as a whole on
every write, never appended to. Row counts are taken with ``observe`` while
the write runs, so counting costs no second pass over the data.

The root must be a folder every executor can reach (HDFS, object storage).
When none is given, a new folder is made under the cluster's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid
import zlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


#: Stored datasets are read and copied many times, so they are packed tighter than Spark does by itself.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder shared by all executors, "
            "or pass an explicit lake root"
        )
    return value.rstrip("/")


def new_run_id(label: str = "run") -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{label}-{stamp}-{uuid.uuid4().hex[:8]}"


class Lake:
    """Paths, writes and reads of the layered datasets under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Lake":
        """A new, empty lake in the shared folder."""
        return cls(spark, f"{shared_dir(spark)}/carelake/{new_run_id(label)}")

    @property
    def tag(self) -> str:
        """A short identifier usable in database names."""
        tail = self.root.rsplit("/", 1)[-1]
        return "".join(ch if ch.isalnum() else "_" for ch in tail).lower()

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str) -> int:
        """Replaces the dataset with ``df`` and returns its row count."""
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(self.path(layer, name), compression=COMPRESSION)
        return int(obs.get["rows"])

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def keep_out(self, patient_ids: list[str]) -> None:
        """Adds to the list of patients whose rows no refresh may store here."""
        rows = self.spark.createDataFrame([(i,) for i in patient_ids], "patient_id string")
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/_erased")

    def erased(self) -> DataFrame | None:
        """The (patient_id) list of erased patients; None where nobody was ever erased."""
        path = f"{self.root}/_erased"
        listed = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        if not listed.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).exists(listed):
            return None
        return self.spark.read.schema("patient_id string").parquet(path).distinct()

    def admitted(self, raw: DataFrame) -> DataFrame:
        """Raw rows without those of erased patients."""
        if "patient_id" not in map(str.lower, raw.columns):
            return raw
        erased = self.erased()
        if erased is None:
            return raw
        gone = erased.withColumnRenamed("patient_id", "_erased_id")
        return raw.join(gone, F.col("patient_id") == F.col("_erased_id"), "left_anti")


def lasting_lake(spark: SparkSession, raw_dir: str, label: str) -> Lake:
    """The lake that every run on the extracts of ``raw_dir`` finds again."""
    return Lake(spark, f"{shared_dir(spark)}/carelake/{label}-{zlib.crc32(raw_dir.rstrip('/').encode()):08x}")
