"""Runs that rebuild the layers and tie them together.

``silver_refresh`` cleans all eight extracts, ``gold_refresh`` builds the
seven dimensions and then the fact from the stored dimensions,
``warehouse_load`` creates the typed catalog tables and loads gold into
them, and ``reports_refresh`` answers the thirteen questions on the loaded
tables. ``bronze_to_reports`` runs all four in order.

Every write replaces its dataset or table, so a rerun gives the same
content, never appended copies. ``bronze_to_reports`` records each finished
step in the lake; started again on the same lake with the same run id, it
skips finished steps and redoes the interrupted one from scratch.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..sources.lake import COMPRESSION, Lake
from ..sources.warehouse import Warehouse
from ..specs import GOLD_BUILD_ORDER, GOLD_TABLES, QUESTION_ORDER, RAW_SOURCES
from . import gold as G
from . import questions as Q
from .analytics import STANDING_REPORTS, high_cost_claimants
from .gold import over_gold
from .questions import QUESTION_SELECTS
from .layers import Layers
from .totals import store_claim_totals

AsOf = _dt.date | str | None

SILVER_SCHEMA = "source string, raw_rows bigint, clean_rows bigint, columns string"
MISSING_SCHEMA = "source string, column_name string, missing bigint"
# Independent jobs of one run (the eight silver datasets, the seven dimensions,
# the loads, the answers) are submitted from this many threads at once, so
# the scheduler can overlap them instead of running each job's stages alone.
PARALLEL_JOBS = 8


def run_concurrently(tasks: dict, workers: int = PARALLEL_JOBS) -> dict:
    """Runs independent Spark actions from a thread pool; results keyed like ``tasks``."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
COUNT_SCHEMA = "table_name string, row_count bigint"


class StoredLayers(Layers):
    """Layers stored in a lake; tables of the layers in ``ready`` are already there and are read as stored."""

    def __init__(self, spark: SparkSession, raw_dir: str, lake: Lake, ready: tuple[str, ...] = (), **kw):
        super().__init__(spark, raw_dir, lake=lake, store=True, **kw)
        self.ready = ready

    def silver(self, source: str) -> DataFrame:
        if source not in self._silver and "silver" in self.ready:
            self._silver[source] = self.lake.read("silver", source)
        return super().silver(source)

    def gold(self, table: str) -> DataFrame:
        if table not in self._gold and "gold" in self.ready:
            self._gold[table] = self.lake.read("gold", table)
        return super().gold(table)


def silver_refresh(spark: SparkSession, raw_dir: str, lake: Lake | None = None, **kw) -> DataFrame:
    """Rebuilds all eight silver datasets; one row per source with raw and clean counts."""
    lake = lake or Lake.fresh(spark, "silver")
    layers = Layers(spark, raw_dir, lake=lake, store=True, **kw)
    for source in RAW_SOURCES:
        layers.raw[source]
    run_concurrently({s: (lambda s=s: layers.silver(s)) for s in RAW_SOURCES})
    rows, missing = [], []
    for source in RAW_SOURCES:
        r = layers.silver_reports[source]
        rows.append((r.source, r.raw_rows, r.clean_rows, r.columns))
        missing += [(source, column, count) for column, count in r.missing.items()]
    # The missing-value profile was observed during the writes; it is stored, not recomputed.
    lake.write(spark.createDataFrame(missing, MISSING_SCHEMA), "quality", "raw_missing_value_profile")
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def run_silver(source: str, spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Cleans one extract into its silver dataset and returns the stored rows.

    How many rows came in and went out is kept in ``quality/<source>_counts``.
    """
    lake = lake or Lake.fresh(spark, f"silver-{source}")
    layers = Layers(spark, raw_dir, lake=lake, store=True)
    rows, r = layers.silver(source), layers.silver_reports[source]
    lake.write(spark.createDataFrame([(r.source, r.raw_rows, r.clean_rows, r.columns)], SILVER_SCHEMA).coalesce(1), "quality", f"{source}_counts")
    return rows


def build_gold_tables(layers: Layers) -> None:
    """Stores the seven dimensions (concurrently), then the fact built on the stored dimensions."""
    if "silver" not in getattr(layers, "ready", ()):
        for source in RAW_SOURCES:
            layers.raw[source]
        run_concurrently({s: (lambda s=s: layers.silver(s)) for s in RAW_SOURCES})
    dims = [t for t in GOLD_BUILD_ORDER if t != "fact_claims"]
    run_concurrently({t: (lambda t=t: layers.gold(t)) for t in dims})
    layers.gold("fact_claims")


def gold_refresh(spark: SparkSession, raw_dir: str, lake: Lake | None = None, silver_ready: bool = False) -> DataFrame:
    """Builds the dimensions, then the fact on the stored dimensions; one row per gold table.

    With ``silver_ready`` the lake's silver datasets are used as they are;
    otherwise they are rebuilt from the raw extracts first.
    """
    lake = lake or Lake.fresh(spark, "gold")
    layers = StoredLayers(spark, raw_dir, lake, ready=("silver",) if silver_ready else ())
    build_gold_tables(layers)
    rows = [(t, layers.gold_counts[t]) for t in GOLD_BUILD_ORDER]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


FACT_DIMENSIONS = ("dim_date", "dim_patient", "dim_subscriber", "dim_subgroup")


def run_gold(table: str, spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    """Builds one gold table (and the silver and gold inputs it needs) and returns the stored rows.

    Independent inputs are built concurrently: the silver datasets first,
    then, for the fact, the four dimensions it looks up.
    """
    lake = lake or Lake.fresh(spark, f"gold-{table}")
    layers = StoredLayers(spark, raw_dir, lake)
    dims = FACT_DIMENSIONS if table == "fact_claims" else (table,)
    sources = sorted({s for d in dims for s in G.GOLD_INPUTS[d]} | ({"claims"} if table == "fact_claims" else set()))
    for source in sources:
        layers.raw[source]
    run_concurrently({s: (lambda s=s: layers.silver(s)) for s in sources})
    if table == "fact_claims":
        run_concurrently({d: (lambda d=d: layers.gold(d)) for d in FACT_DIMENSIONS})
    return layers.gold(table)


def warehouse_load(
    spark: SparkSession,
    raw_dir: str,
    lake: Lake | None = None,
    warehouse: Warehouse | None = None,
    gold_ready: bool = False,
) -> DataFrame:
    """Creates the databases and tables, loads the eight gold datasets, reports loaded counts.

    With ``gold_ready`` the lake's gold datasets are loaded as they are;
    otherwise silver and gold are rebuilt from the raw extracts first.
    """
    lake = lake or Lake.fresh(spark, "load")
    warehouse = warehouse or Warehouse(spark, lake)
    layers = StoredLayers(spark, raw_dir, lake, ready=("silver", "gold") if gold_ready else ())
    warehouse.create()
    if not gold_ready:
        build_gold_tables(layers)
    run_concurrently({t: (lambda t=t: warehouse.load_gold(t, layers.gold(t))) for t in GOLD_BUILD_ORDER})
    return warehouse.row_counts(warehouse.gold_db, sorted(GOLD_TABLES)).orderBy("table_name")


class LoadedGold:
    """Gold tables as loaded in the warehouse, in the shape the questions expect."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def gold(self, table: str) -> DataFrame:
        return self.warehouse.gold_table(table)


def reports_refresh(
    spark: SparkSession,
    raw_dir: str,
    lake: Lake | None = None,
    as_of: AsOf = None,
    warehouse: Warehouse | None = None,
    loaded: bool = False,
) -> DataFrame:
    """Answers the thirteen questions on the loaded gold tables and stores each answer.

    Without ``loaded`` the warehouse is built and loaded from the raw extracts
    first. Returns each result table's stored row count, read back in one job.
    """
    lake = lake or Lake.fresh(spark, "reports")
    warehouse = warehouse or Warehouse(spark, lake)
    # One reference date for all thirteen answers, even across midnight.
    as_of = as_of or _today()
    if not loaded:
        warehouse_load(spark, raw_dir, lake, warehouse)
    source = LoadedGold(warehouse)
    warehouse.create()
    answers = {name: Q.answer(name, source, as_of) for name in QUESTION_ORDER}
    run_concurrently({n: (lambda n=n: warehouse.store_result(n, answers[n])) for n in QUESTION_ORDER})
    return warehouse.row_counts(warehouse.results_db, list(QUESTION_ORDER))


def claims_reports_refresh(
    spark: SparkSession, raw_dir: str, lake: Lake | None = None, as_of: AsOf = None, gold_ready: bool = False
) -> DataFrame:
    """Answers the standing claims and membership reports on stored gold; (table_name, row_count) for each.

    With ``gold_ready`` only the lake's gold datasets are read, whatever became
    of the extracts; otherwise silver and gold are built first. Every answer
    replaces its dataset in the lake's ``reports`` layer.
    """
    lake = lake or Lake.fresh(spark, "claims-reports")
    as_of = as_of or _today()
    if not gold_ready:
        build_gold_tables(StoredLayers(spark, raw_dir, lake))
    gold = {t: lake.read("gold", t) for t in GOLD_BUILD_ORDER}
    gold |= store_claim_totals(gold["fact_claims"], lake)
    answers = {name: report(gold.__getitem__, as_of) for name, report in STANDING_REPORTS.items() if name != "high_cost_claimants"}
    counts = run_concurrently({n: (lambda n=n: lake.write(answers[n], "reports", n)) for n in answers})
    # The totals of all patients are an answer already; they are not added up from the claims again.
    dearest = high_cost_claimants(lake.read("reports", "patient_claim_totals"))
    counts["high_cost_claimants"] = lake.write(dearest, "reports", "high_cost_claimants")
    return spark.createDataFrame([(name, counts[name]) for name in STANDING_REPORTS], COUNT_SCHEMA)


def _today() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


STEPS = ("silver", "gold", "load", "result")
PROGRESS_SCHEMA = "step string, table_name string, row_count bigint"


def bronze_to_reports(
    spark: SparkSession,
    raw_dir: str,
    lake: Lake | None = None,
    as_of: AsOf = None,
    run_id: str | None = None,
) -> DataFrame:
    """Raw extracts to stored answers: silver, gold, load and the thirteen questions.

    Rows (layer, table_name, row_count) for the 8 silver, 8 gold and 13
    result tables. Progress is an append-only log in the lake: each finished
    step appends its counts in one small write. Pass the same ``lake`` and
    ``run_id`` to resume a stopped run: logged steps are skipped, and the
    interrupted one is redone whole (its writes replace, never append).
    """
    lake = lake or Lake.fresh(spark, "e2e")
    run_id = run_id or uuid.uuid4().hex
    as_of = as_of or _today()
    log_path = f"{lake.root}/_progress/{run_id}"
    # The log always holds a start row, so reading it never fails.
    spark.createDataFrame([("start", None, None)], PROGRESS_SCHEMA).write.mode("append").parquet(log_path)
    done = {r["step"] for r in spark.read.parquet(log_path).select("step").distinct().collect()}
    warehouse = Warehouse(spark, lake)
    jobs = {
        "silver": lambda: silver_refresh(spark, raw_dir, lake).select(
            F.col("source").alias("table_name"), F.col("clean_rows").alias("row_count")
        ),
        "gold": lambda: gold_refresh(spark, raw_dir, lake, silver_ready=True),
        "load": lambda: warehouse_load(spark, raw_dir, lake, warehouse, gold_ready=True),
        "result": lambda: reports_refresh(spark, raw_dir, lake, as_of, warehouse, loaded=True),
    }
    for step in STEPS:
        if step in done:
            if step == "load":
                warehouse.create()
            continue
        counts = [(step, r["table_name"], r["row_count"]) for r in jobs[step]().collect()]
        spark.createDataFrame(counts, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
    log = spark.read.parquet(log_path)
    return log.where(F.col("step").isin("silver", "gold", "result")).select(
        F.col("step").alias("layer"), "table_name", "row_count"
    ).distinct()


#: About how many rows a stored file of the clustered layout holds.
ROWS_PER_FILE = 2_000_000


def bucket_counts(rows: dict[str, int], rows_per_file: int, most: int) -> dict[str, int]:
    """Buckets per distribution key: a file's worth of rows each, by the key's largest table.

    Tables with the same key get the same count, so that they join without a shuffle. Beyond
    ``most`` buckets, each bucket has more files instead.
    """
    largest: dict[str, int] = {}
    for name, count in rows.items():
        key = GOLD_TABLES[name].dist_key
        if key:
            largest[key] = max(largest.get(key, 0), count)
    return {key: min(most, max(1, -(-count // rows_per_file))) for key, count in largest.items()}


def gathered_by_bucket(df: DataFrame, key: str, buckets: int, rows_per_file: int) -> DataFrame:
    """Rows of one bucket together in as many tasks as the bucket fills files.

    Each task writes one file per bucket it holds, so this bounds the files of a bucket, and a
    key with a large share of all rows is written by many tasks.
    """
    bucket = F.pmod(F.hash(key), F.lit(buckets))  # as bucketBy assigns them
    # One row per bucket, of which there are at most as many as the session allows.
    files = df.groupBy(bucket.alias("_bucket")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).cast("int").alias("_files"))
    placed = df.withColumn("_bucket", bucket).join(F.broadcast(files), "_bucket")
    total = files.agg(F.sum("_files")).first()[0] or 1
    part = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_files"))
    return placed.withColumn("_part", part).repartition(int(total), "_bucket", "_part").select(*df.columns)


def gold_clustered_layout(
    spark: SparkSession, raw_dir: str, lake: Lake | None = None, rows_per_file: int = ROWS_PER_FILE, database: str | None = None
) -> DataFrame:
    """Stores the gold tables bucketed by their distribution key and sorted by their sort key.

    The number of buckets follows the tables' sizes. Bucketed catalog tables
    with equal bucket counts join on their bucket key without a shuffle.
    dim_date, replicated, is kept as one sorted file for broadcasting.
    Returns (table_name, dist_key, sort_key, row_count).
    """
    lake = lake or Lake.fresh(spark, "layout")
    database = database or f"carelake_layout_{lake.tag}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{lake.root}/warehouse/{database}.db'")
    layers = StoredLayers(spark, raw_dir, lake)
    build_gold_tables(layers)
    buckets = bucket_counts(layers.gold_counts, rows_per_file, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))

    def store(name: str) -> int:
        spec = GOLD_TABLES[name]
        obs = Observation(f"layout_{name}_{uuid.uuid4().hex}")
        df = layers.gold(name)
        if spec.replicated:
            writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).coalesce(1).sortWithinPartitions(spec.sort_key).write
        else:
            count = buckets[spec.dist_key]
            gathered = gathered_by_bucket(df, spec.dist_key, count, rows_per_file)
            writer = gathered.observe(obs, F.count(F.lit(1)).alias("rows")).write.bucketBy(count, spec.dist_key).sortBy(spec.sort_key)
        writer.mode("overwrite").option("compression", COMPRESSION).format("parquet").saveAsTable(f"`{database}`.`{name}`")
        return int(obs.get["rows"])

    counts = run_concurrently({name: (lambda name=name: store(name)) for name in GOLD_BUILD_ORDER})
    rows = [(n, GOLD_TABLES[n].dist_key, GOLD_TABLES[n].sort_key, counts[n]) for n in GOLD_BUILD_ORDER]
    return spark.createDataFrame(rows, "table_name string, dist_key string, sort_key string, row_count bigint")


# One job per silver dataset and per gold table, each on the raw extracts of ``raw_dir``.


def run_silver_patient_records(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_silver("patient_records", spark, raw_dir, lake)


def run_silver_subscriber(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_silver("subscriber", spark, raw_dir, lake)


def run_silver_claims(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_silver("claims", spark, raw_dir, lake)


def run_silver_hospital(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_silver("hospital", spark, raw_dir, lake)


def run_silver_disease(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_silver("disease", spark, raw_dir, lake)


def run_silver_policy_group(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_silver("policy_group", spark, raw_dir, lake)


def run_silver_grpsubgrp(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_silver("grpsubgrp", spark, raw_dir, lake)


def run_silver_subgroup(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_silver("subgroup", spark, raw_dir, lake)


def run_dim_hospital(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_gold("dim_hospital", spark, raw_dir, lake)


def run_dim_disease(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_gold("dim_disease", spark, raw_dir, lake)


def run_dim_subgroup(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_gold("dim_subgroup", spark, raw_dir, lake)


def run_dim_group(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_gold("dim_group", spark, raw_dir, lake)


def run_dim_subscriber(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_gold("dim_subscriber", spark, raw_dir, lake)


def run_dim_patient(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_gold("dim_patient", spark, raw_dir, lake)


def run_dim_date(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_gold("dim_date", spark, raw_dir, lake)


def run_fact_claims(spark: SparkSession, raw_dir: str, lake: Lake | None = None) -> DataFrame:
    return run_gold("fact_claims", spark, raw_dir, lake)


# Reference SQL (DuckDB over the raw tables) for the counts each run reports.

# Silver column lists, in output order, as each cleaning job writes them.
SILVER_COLUMNS = {
    "patient_records": "patient_id,patient_name,patient_gender,patient_birth_date,patient_phone,disease_name,city,hospital_id",
    "subscriber": "sub_id,first_name,last_name,birth_date,gender,phone,street,city,country,zip_code,subgrp_id,elig_ind,"
                  "eff_date,term_date",
    "claims": "claim_id,patient_id,sub_id,disease_name,claim_type,claim_amount,Claim_Or_Rejected,claim_date,received_at",
    "hospital": "hospital_id,hospital_name,city,state,country",
    "disease": "disease_id,disease_name,subgrpid",
    "policy_group": "grp_id,grp_name,grp_type,country,city,premium_written,year",
    "subgroup": "subgrp_id,subgrp_name,monthly_premium",
    "grpsubgrp": "subgrp_id,grp_id",
}


def _silver_counts(with_raw: bool) -> str:
    parts = []
    for s in RAW_SOURCES:
        raw = f"(SELECT count(*) FROM {s}) AS raw_rows, " if with_raw else ""
        cols = f", '{SILVER_COLUMNS[s]}' AS columns" if with_raw else ""
        parts.append(f"SELECT '{s}' AS source, {raw}(SELECT count(*) FROM silver_{s}) AS clean_rows{cols}")
    return "\nUNION ALL ".join(parts)


def _gold_counts(label: str = "") -> str:
    lead = f"'{label}' AS layer, " if label else ""
    return "\nUNION ALL ".join(
        f"SELECT {lead}'{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count" for t in GOLD_BUILD_ORDER
    )


def _result_counts(label: str = "") -> str:
    lead = f"'{label}' AS layer, " if label else ""
    return "\nUNION ALL ".join(
        f"SELECT {lead}'{name}' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM ({sql}))) AS row_count"
        if name in Q.READ_BACK_DISTINCT
        else f"SELECT {lead}'{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
        for name, sql in QUESTION_SELECTS.items()
    )


SILVER_REFRESH_SQL = over_gold(_silver_counts(with_raw=True))
GOLD_REFRESH_SQL = over_gold(_gold_counts())
WAREHOUSE_LOAD_SQL = over_gold(_gold_counts())
REPORTS_REFRESH_SQL = over_gold(_result_counts())
BRONZE_TO_REPORTS_SQL = over_gold(
    "SELECT 'silver' AS layer, source AS table_name, clean_rows AS row_count FROM ("
    + _silver_counts(with_raw=False)
    + ")\nUNION ALL "
    + _gold_counts("gold")
    + "\nUNION ALL "
    + _result_counts("result")
)
GOLD_CLUSTERED_LAYOUT_SQL = over_gold(
    "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, "
        + (f"'{GOLD_TABLES[t].dist_key}'" if GOLD_TABLES[t].dist_key else "CAST(NULL AS VARCHAR)")
        + f" AS dist_key, '{GOLD_TABLES[t].sort_key}' AS sort_key, (SELECT count(*) FROM {t}) AS row_count"
        for t in GOLD_BUILD_ORDER
    )
)
