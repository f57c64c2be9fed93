"""The analytics warehouse: catalog databases of typed gold and result tables.

Two databases are created in Spark's catalog, one for the star schema and
one for the answers to the business questions, both stored as Parquet under
the lake root. Column types are declared as in the warehouse definition.
Declared string lengths are recorded in column comments rather than
enforced, so a longer value loads unchanged (the constraint audit reports
it). Loads replace a table's rows; they never append.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..specs import GOLD_TABLES, RESULT_TABLES, Table
from .lake import Lake


class Warehouse:
    def __init__(self, spark: SparkSession, lake: Lake, gold_db: str | None = None, results_db: str | None = None):
        self.spark = spark
        self.lake = lake
        self.gold_db = gold_db or f"carelake_gold_{lake.tag}"
        self.results_db = results_db or f"carelake_results_{lake.tag}"
        self._created: set[str] = set()

    def _create_database(self, name: str) -> None:
        location = f"{self.lake.root}/warehouse/{name}.db"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")

    def create_table(self, db: str, spec: Table) -> None:
        props = {"primary_key": spec.key or "", "dist_key": spec.dist_key or "", "sort_key": spec.sort_key or ""}
        tblprops = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{db}`.`{spec.name}` ({spec.ddl}) USING parquet "
            f"TBLPROPERTIES ({tblprops})"
        )

    def create(self, gold: bool = True, results: bool = True) -> None:
        """Creates both databases and all their tables if absent (once per instance)."""
        if gold and "gold" not in self._created:
            self._create_database(self.gold_db)
            for spec in GOLD_TABLES.values():
                self.create_table(self.gold_db, spec)
            self._created.add("gold")
        if results and "results" not in self._created:
            self._create_database(self.results_db)
            for spec in RESULT_TABLES.values():
                self.create_table(self.results_db, spec)
            self._created.add("results")

    def create_result(self, name: str) -> None:
        """Creates the results database and one result table if absent."""
        if "results" not in self._created:
            self._create_database(self.results_db)
            self.create_table(self.results_db, RESULT_TABLES[name])

    @staticmethod
    def _conform(df: DataFrame, spec: Table) -> DataFrame:
        """Columns by name, in table order, cast to the stored types."""
        return df.select(*[F.col(c.name).cast(c.type if not c.length else "string").alias(c.name) for c in spec.columns])

    def _insert(self, db: str, spec: Table, df: DataFrame, mode: str) -> int:
        """Writes ``df`` into the table, replacing its rows or appending; returns rows written."""
        if mode not in ("overwrite", "append"):
            raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
        obs = Observation(f"load_{spec.name}_{uuid.uuid4().hex}")
        conformed = self._conform(df, spec).observe(obs, F.count(F.lit(1)).alias("rows"))
        conformed.write.insertInto(f"`{db}`.`{spec.name}`", overwrite=mode == "overwrite")
        return int(obs.get["rows"])

    def load_gold(self, name: str, df: DataFrame, mode: str = "overwrite") -> int:
        return self._insert(self.gold_db, GOLD_TABLES[name], df, mode)

    def store_result(self, name: str, df: DataFrame, mode: str = "overwrite") -> int:
        return self._insert(self.results_db, RESULT_TABLES[name], df, mode)

    def row_counts(self, db: str, names: list[str]) -> DataFrame:
        """Stored row counts of several tables, read back in a single job."""
        parts = [self.spark.table(f"`{db}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def gold_table(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.gold_db}`.`{name}`")

    def result_table(self, name: str, distinct: bool = False) -> DataFrame:
        df = self.spark.table(f"`{self.results_db}`.`{name}`")
        return df.distinct() if distinct else df
