"""Claims kept up to date at one lasting place, delivery by delivery.

A delivery's claims are cleaned and joined once. Their rows of silver claims,
of the date dimension and of the claims fact go into a folder of their own
inside each dataset, so what earlier deliveries gave is neither read again nor
rewritten. A log entry commits a delivery when all its folders are complete:
readers see committed deliveries only, a delivery in the log is never applied
again, and one that was cut short is redone as a whole.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.lake import COMPRESSION, Lake, lasting_lake
from ..sources.raw import RawTables
from ..specs import GOLD_BUILD_ORDER, QUESTION_ORDER
from ..streaming.claims_stream import delivered_claims
from . import gold as G
from . import questions as Q
from .refresh import AsOf, StoredLayers, run_concurrently
from .silver import clean_claims, repeated_claim_ids

LOG_SCHEMA = "delivery string, raw_rows bigint, added_rows bigint, amount decimal(38,2), rejected bigint"
#: The datasets that deliveries add to.
GROWING = {"claims": "silver", "dim_date": "gold", "fact_claims": "gold"}
#: Log entries that are no deliveries.
READY, ANSWERED = "dimensions", "answers after "
#: Up to so many ids of repeated claims, 8 MB, are sent to every task.
SENT_IDS = 1_000_000


class ClaimsStore:
    """Silver claims, date dimension and claims fact in a lake, extended by deliveries."""

    def __init__(self, spark: SparkSession, raw_dir: str, lake: Lake):
        self.spark, self.raw_dir, self.lake = spark, raw_dir, lake
        self._log_path = f"{lake.root}/_deliveries"
        self._known: set[str] | None = None
        # An empty part, so that the log can always be read.
        spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(self._log_path)
        if READY not in self.committed():
            layers = StoredLayers(spark, raw_dir, lake)
            fixed = [t for t in GOLD_BUILD_ORDER if t not in GROWING]
            sources = sorted({s for t in fixed for s in G.GOLD_INPUTS[t]})
            for source in sources:
                layers.raw[source]
            run_concurrently({s: (lambda s=s: layers.silver(s)) for s in sources})
            run_concurrently({t: (lambda t=t: layers.gold(t)) for t in fixed})
            self._commit(READY)

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path).distinct()

    def committed(self) -> set[str]:
        """Names of the log's entries, one short row per delivery. A store has one writer at a time."""
        if self._known is None:
            self._known = {r["delivery"] for r in self.log().collect()}
        return self._known

    def _commit(self, delivery: str, *numbers) -> None:
        row = (delivery, *(numbers or (None,) * 4))
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)
        self._known = self.committed() | {delivery}

    def read(self, table: str) -> DataFrame:
        """A growing dataset with the rows of all committed deliveries, or another gold table."""
        if table not in GROWING:
            return self.lake.read("gold", table)
        stored = self.lake.read(GROWING[table], table)
        return stored.where(F.col("delivery").cast("string").isin(*self.committed())).drop("delivery")

    gold = read

    def add(self, delivery: str, raw: DataFrame) -> None:
        """Cleans, joins and stores a delivery's claims, unless the log has it."""
        done = self.committed()
        if delivery in done:
            return
        path = lambda table: f"{self.lake.path(GROWING[table], table)}/delivery={delivery}"
        # Finding a delivery's rows may take a search of all claims. They stay on the executors' disks until they are cleaned.
        raw = raw.persist(StorageLevel.DISK_ONLY)
        try:
            self._clean(delivery, self.lake.admitted(raw)).write.mode("overwrite").parquet(path("claims"), compression=COMPRESSION)
            raw_rows = raw.count()
        finally:
            raw.unpersist()
        claims = self.spark.read.parquet(path("claims"))
        new, known = G.dim_date(claims), None if done <= {READY} else self.read("dim_date")
        if known:
            new = new.join(known.select("date_id"), "date_id", "left_anti").select(*new.columns)
        new.coalesce(1).write.mode("overwrite").parquet(path("dim_date"))
        new = self.spark.read.parquet(path("dim_date"))
        fact = G.fact_claims(claims, known.unionByName(new) if known else new, *(self.read(t) for t in ("dim_patient", "dim_subscriber", "dim_subgroup")))
        added = Observation(f"added_{uuid.uuid4().hex}")
        fact.observe(
            added, F.count(F.lit(1)).alias("rows"), F.sum("claim_amount").alias("amount"), F.count_if(F.col("claim_or_rejected") == "Y").alias("rejected")
        ).write.mode("overwrite").parquet(path("fact_claims"), compression=COMPRESSION)
        self._commit(delivery, raw_rows, added.get["rows"], added.get["amount"] or Decimal(0), added.get["rejected"])

    def _clean(self, delivery: str, raw: DataFrame) -> DataFrame:
        """The delivery's silver claims. Most claims come once and need not be moved to find repeats.

        Rows with like texts are stored together: they take less room, here and on their way to the lookups.
        """
        few = self.lake.write(repeated_claim_ids(raw), "_repeated", delivery) <= SENT_IDS
        claims = clean_claims(raw, F.broadcast(self.lake.read("_repeated", delivery)) if few else None)
        return claims.sortWithinPartitions("disease_name", "claim_type", "Claim_Or_Rejected")

    def answer(self, as_of: AsOf = None) -> None:
        """Brings the thirteen stored answers up to date with the committed deliveries."""
        done = self.committed()
        state = ANSWERED + str(len([d for d in done if d != READY and not d.startswith(ANSWERED)]))
        if state in done:
            return
        # One reference date for all answers, even across midnight.
        as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
        answers = {name: Q.answer(name, self, as_of) for name in QUESTION_ORDER}
        run_concurrently({n: (lambda n=n: self.lake.write(answers[n], "results", n)) for n in answers})
        self._commit(state)


def claims_incremental_refresh(spark: SparkSession, raw_dir: str, lake: Lake | None = None, as_of: AsOf = None) -> DataFrame:
    """Applies the deliveries that the store lacks, oldest first, and brings the answers up to date.

    A delivery is all claims that arrived in one calendar year (UTC). Returns for
    each its raw rows, the fact rows it added, and rows, amount and rejections of the fact after it.
    """
    store = ClaimsStore(spark, raw_dir, lake or lasting_lake(spark, raw_dir, "claims"))
    seconds = lambda year: int(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    raw = RawTables(spark, raw_dir)["claims"]
    # UTC years, whatever the session's time zone: few, and sorted on the driver.
    year_of = F.year(F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")))
    years = sorted(r[0] for r in raw.where("received_at IS NOT NULL").select(year_of).distinct().collect())
    for year in years:
        first, end = (F.timestamp_seconds(F.lit(seconds(y))) for y in (year, year + 1))
        store.add(f"y{year}", raw.where((F.col("received_at") >= first) & (F.col("received_at") < end)))
    if years:
        store.answer(as_of)
    so_far = Window.orderBy("delivery_year").rowsBetween(Window.unboundedPreceding, 0)  # a row per delivery
    return store.log().where("delivery RLIKE '^y[0-9]+$'").select(
        F.substring("delivery", 2, 9).cast("int").alias("delivery_year"), "raw_rows", "added_rows", "amount", "rejected"
    ).select(
        "delivery_year", "raw_rows", "added_rows",
        F.sum("added_rows").over(so_far).alias("fact_rows"),
        F.sum("amount").over(so_far).cast("decimal(38,2)").alias("total_amount"),
        F.sum("rejected").over(so_far).alias("rejected_rows"),
    )


def claims_stream_to_gold(spark: SparkSession, raw_dir: str, lake: Lake | None = None, stream: DataFrame | None = None) -> DataFrame:
    """Carries streamed claims into the same silver claims, date dimension and fact that batch deliveries extend.

    Every micro-batch is a delivery. Rows that the store already has, from a batch run or an
    earlier micro-batch, are left out by claim id and time of arrival. Returns the stored fact.
    """
    store = ClaimsStore(spark, raw_dir, lake or Lake.fresh(spark, "stream-to-gold"))

    def add(batch: DataFrame, batch_id: int) -> None:
        name = f"s{batch_id}"
        if name in store.committed() or batch.isEmpty():
            return
        if store.committed() > {READY}:
            # Copies arrive at the same instant, so only that span of the stored claims is read.
            low, high = batch.agg(F.min("received_at"), F.max("received_at")).first()
            known = store.read("claims").where(F.col("received_at").between(low, high)).select("claim_id", "received_at")
            batch = batch.join(known, ["claim_id", "received_at"], "left_anti").select(*batch.columns)
        store.add(name, batch)

    writer = (delivered_claims(spark, raw_dir) if stream is None else stream).writeStream.foreachBatch(add)
    writer.option("checkpointLocation", store.lake.path("_checkpoints", "claims_to_gold")).trigger(availableNow=True).start().awaitTermination()
    return store.read("fact_claims")


CLAIMS_INCREMENTAL_REFRESH_SQL = G.over_gold(
    """
SELECT delivery_year, (SELECT count(*) FROM claims WHERE year(received_at) = delivery_year) AS raw_rows, added_rows,
  CAST(sum(added_rows) OVER w AS BIGINT) AS fact_rows, CAST(sum(amount) OVER w AS DECIMAL(38,2)) AS total_amount,
  CAST(sum(rejected) OVER w AS BIGINT) AS rejected_rows
FROM (
  SELECT year(received_at) AS delivery_year, count(*) AS added_rows,
    coalesce(sum(CASE WHEN isfinite(claim_amount) THEN TRY_CAST(claim_amount AS DECIMAL(12,2)) END), 0) AS amount,
    count(*) FILTER (WHERE Claim_Or_Rejected = 'Y') AS rejected
  FROM silver_claims GROUP BY 1
)
WINDOW w AS (ORDER BY delivery_year)
"""
)
