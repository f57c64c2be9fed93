"""Erasing patients from a lake, for good.

Requests go into a list in the lake that every later refresh of it obeys. Each
stored dataset with rows of these patients is then replaced: the rows that stay
are written aside, noted in a log, and take the dataset's place. A run that was
stopped is completed by calling it again: what the log has is not redone, and a
dataset that was cut short is replaced once more from the rows set aside.
One request may name many patients; each dataset is rewritten once for all of them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.lake import Lake
from . import gold as G
from . import questions as Q
from .refresh import AsOf, StoredLayers, build_gold_tables, run_concurrently

#: Datasets that can lose rows. Dates come last, as they go by the claims that are left.
AFFECTED = (("silver", "patient_records"), ("silver", "claims"), ("gold", "dim_patient"), ("gold", "fact_claims"), ("gold", "dim_date"))
LOG_SCHEMA = "request string, step string, removed_rows bigint, remaining_rows bigint"
RESULT_SCHEMA = "layer string, table_name string, removed_rows bigint, remaining_rows bigint"
ASIDE = "_erasing"
BUILT, ASKED, DONE = "built", "asked", "done"


class ErasureLog:
    """Steps that are complete, a few short rows for each request. A lake has one writer at a time."""

    def __init__(self, lake: Lake):
        self.spark, self.path = lake.spark, f"{lake.root}/_erasures"
        # An empty part, so that the log can always be read.
        self.spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(self.path)
        self.steps = {(r.request, r.step): (r.removed_rows, r.remaining_rows) for r in self.spark.read.schema(LOG_SCHEMA).parquet(self.path).collect()}

    def add(self, request: str, step: str, removed: int | None = None, remaining: int | None = None) -> None:
        self.spark.createDataFrame([(request, step, removed, remaining)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        self.steps[request, step] = (removed, remaining)

    def open(self) -> list[str]:
        return sorted(r for r, step in self.steps if step == ASKED and (r, DONE) not in self.steps)


def store_answers(lake: Lake, layers: StoredLayers, as_of: AsOf) -> None:
    answers = Q.answers(layers, lake, as_of)
    run_concurrently({n: (lambda n=n: lake.write(answers[n], "results", n)) for n in answers})


def _erased_rows(lake: Lake, layer: str, table: str, how: str) -> DataFrame:
    """The dataset's rows that have to go (``left_semi``) or stay (``left_anti``)."""
    stored = lake.read(layer, table)
    if table != "dim_date":
        return stored.join(lake.erased(), "patient_id", how).select(*stored.columns)
    needed = G.dim_date(lake.read("silver", "claims")).select("date_id")
    return stored.join(needed, "date_id", "left_anti" if how == "left_semi" else "left_semi").select(*stored.columns)


def _finish(lake: Lake, log: ErasureLog, request: str, raw_dir: str, as_of: AsOf) -> None:
    for layer, table in AFFECTED:
        aside, replaced = f"{table} aside in {layer}", f"{table} replaced in {layer}"
        if (request, replaced) in log.steps:
            continue
        if (request, aside) not in log.steps:
            removed = _erased_rows(lake, layer, table, "left_semi").count()
            remaining = lake.write(_erased_rows(lake, layer, table, "left_anti"), ASIDE, table) if removed else lake.read(layer, table).count()
            log.add(request, aside, removed, remaining)
        removed, remaining = log.steps[request, aside]
        if removed:
            lake.write(lake.read(ASIDE, table), layer, table)
        log.add(request, replaced, removed, remaining)
    changed = [(layer, table) for layer, table in AFFECTED if log.steps[request, f"{table} replaced in {layer}"][0]]
    if changed:
        store_answers(lake, StoredLayers(lake.spark, raw_dir, lake, ready=("silver", "gold")), as_of)
    for layer, table in changed:
        # A later request must not find its patients here.
        lake.write(lake.read(layer, table).limit(0), ASIDE, table)
    log.add(request, DONE)


def erase_patients(lake: Lake, raw_dir: str, patient_ids: Iterable[str], as_of: AsOf = None) -> DataFrame:
    """Erases every stored row of these patients and brings the thirteen answers up to date.

    Ids are compared exactly; one without rows removes nothing. 'NA' marks a missing id and is
    refused. Policy holders stay. Returns (layer, table_name, removed_rows, remaining_rows) for the
    five datasets that can lose rows. The lake holds silver and gold as ``gold_refresh`` stores them.
    """
    ids = sorted(set(patient_ids))
    if "NA" in ids:
        raise ValueError("'NA' marks claims and records without a patient id; it names no patient")
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    log = ErasureLog(lake)
    named = hashlib.sha256("\n".join(ids).encode()).hexdigest()[:16]
    request = next((r for r in log.open() if r.startswith(named)), None)
    for other in log.open():
        if other != request:
            _finish(lake, log, other, raw_dir, as_of)
    if request is None:
        request = f"{named}-{sum(step == ASKED for _, step in log.steps)}"
        lake.keep_out(ids)
        log.add(request, ASKED)
    _finish(lake, log, request, raw_dir, as_of)
    counts = [(layer, table, *log.steps[request, f"{table} replaced in {layer}"]) for layer, table in AFFECTED]
    return lake.spark.createDataFrame(counts, RESULT_SCHEMA)


def patient_erasure(
    spark: SparkSession, raw_dir: str, lake: Lake | None = None, patient_ids: Iterable[str] = ("PT0000000001",), as_of: AsOf = None
) -> DataFrame:
    """Stores silver, gold and the thirteen answers, unless the lake has them, and erases the patients from all of it."""
    lake = lake or Lake.fresh(spark, "erasure")
    log = ErasureLog(lake)
    if ("", BUILT) not in log.steps:
        layers = StoredLayers(spark, raw_dir, lake)
        build_gold_tables(layers)
        store_answers(lake, layers, as_of or dt.datetime.now(dt.timezone.utc).date())
        log.add("", BUILT)
    return erase_patients(lake, raw_dir, patient_ids, as_of)


def _counts_sql(layer: str, table: str, gone: str) -> str:
    return (
        f"SELECT '{layer}' AS layer, '{table.removeprefix('silver_')}' AS table_name, "
        f"count(*) FILTER (WHERE {gone}) AS removed_rows, count(*) FILTER (WHERE NOT {gone}) AS remaining_rows FROM {table}"
    )


_OF_PATIENT = "coalesce(patient_id = 'PT0000000001', false)"
PATIENT_ERASURE_SQL = G.over_gold(
    "\nUNION ALL ".join(
        [_counts_sql("silver", t, _OF_PATIENT) for t in ("silver_patient_records", "silver_claims")]
        + [_counts_sql("gold", t, _OF_PATIENT) for t in ("dim_patient", "fact_claims")]
        + [_counts_sql("gold", "dim_date", "(date_id NOT IN (SELECT date_id FROM needed))")]
    ),
    f"needed AS (SELECT DISTINCT coalesce(date_id, -1) AS date_id FROM fact_claims WHERE NOT {_OF_PATIENT})",
)
