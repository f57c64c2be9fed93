"""Silver and gold tables of one raw delivery, computed lazily or stored in a lake.

``Layers(spark, raw_dir)`` gives every silver and gold table as a lazy
DataFrame: a report on the claims fact then runs as one Spark plan from the
raw extracts, and Catalyst prunes columns and pushes filters through all of
it. ``Layers(..., store=True)`` writes each table to the lake the first time
it is asked for and hands back the stored copy, which cuts the lineage; the
fact is then built from the stored dimensions, as the star schema requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.lake import Lake
from ..sources.raw import RawTables
from . import gold as G
from .silver import SilverReport, build_silver, clean


class Layers:
    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        lake: Lake | None = None,
        store: bool = False,
        raw_format: str = "parquet",
        raw_formats: dict | None = None,
    ):
        self.spark = spark
        self.raw = RawTables(spark, raw_dir, raw_format, raw_formats)
        self.store = store
        self.lake = lake if lake is not None else (Lake.fresh(spark, "layers") if store else None)
        self._silver: dict[str, DataFrame] = {}
        self._gold: dict[str, DataFrame] = {}
        self.silver_reports: dict[str, SilverReport] = {}
        self.gold_counts: dict[str, int] = {}

    def silver(self, source: str) -> DataFrame:
        if source not in self._silver:
            if self.store:
                self.silver_reports[source] = build_silver(source, self.lake.admitted(self.raw[source]), self.lake)
                self._silver[source] = self.lake.read("silver", source)
            else:
                self._silver[source] = clean(source, self.raw[source])
        return self._silver[source]

    def build_gold(self, table: str) -> DataFrame:
        """The gold table computed from the current silver (and, for the fact, gold) inputs."""
        if table == "fact_claims":
            return G.fact_claims(
                self.silver("claims"),
                self.gold("dim_date"),
                self.gold("dim_patient"),
                self.gold("dim_subscriber"),
                self.gold("dim_subgroup"),
            )
        builder = G.DIMENSION_BUILDERS[table]
        return builder(*[self.silver(s) for s in G.GOLD_INPUTS[table]])

    def gold(self, table: str) -> DataFrame:
        if table not in self._gold:
            df = self.build_gold(table)
            if self.store:
                self.gold_counts[table] = self.lake.write(df, "gold", table)
                df = self.lake.read("gold", table)
            self._gold[table] = df
        return self._gold[table]

    @property
    def fact(self) -> DataFrame:
        return self.gold("fact_claims")
