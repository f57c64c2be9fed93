"""Record linkage: households of subscribers and probable duplicate patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import MISSING, normal_name
from ..operators.components import clusters, star_edges, union_edges
from .gold import over_gold
from .layers import Layers


def household_clusters(dim_subscriber: DataFrame) -> DataFrame:
    """Subscribers linked by an equal phone, or an equal street and zip code, transitively.

    Values are compared exactly; 'NA' never links. One row per subscriber in
    a household of two or more, with the household's smallest sub_id.
    """
    by_phone = star_edges(dim_subscriber, "sub_id", F.col("phone"), F.col("phone") != MISSING)
    by_address = star_edges(
        dim_subscriber,
        "sub_id",
        [F.col("street"), F.col("zip_code")],
        (F.col("street") != MISSING) & (F.col("zip_code") != MISSING),
    )
    out = clusters(union_edges([by_phone, by_address]))
    return out.select(F.col("node").alias("sub_id"), "cluster_id", "cluster_size")


def patient_duplicate_clusters(dim_patient: DataFrame) -> DataFrame:
    """Patients linked by an equal phone, or an equal name key and birth date, transitively.

    The name key is trimmed, single-spaced and lower-cased, so case and
    padding of names do not matter.
    """
    name_key = normal_name("patient_name")
    by_phone = star_edges(dim_patient, "patient_id", F.col("patient_phone"), F.col("patient_phone") != MISSING)
    by_person = star_edges(
        dim_patient,
        "patient_id",
        [name_key, F.col("patient_birth_date")],
        (name_key != "na") & F.col("patient_birth_date").isNotNull(),
    )
    out = clusters(union_edges([by_phone, by_person]))
    return out.select(F.col("node").alias("patient_id"), "cluster_id", "cluster_size")


def run_household_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    return household_clusters(Layers(spark, raw_dir).gold("dim_subscriber"))


def run_patient_duplicate_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    return patient_duplicate_clusters(Layers(spark, raw_dir).gold("dim_patient"))


def _lenient_birth(c):
    """A birth date written yyyy-M-d or dd/MM/yyyy; anything else NULL."""
    t = F.trim(F.col(c))
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(t, "yyyy-M-d"))
    dmy = F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(t, "d/M/yyyy"))
    return F.coalesce(iso, dmy)


def _person_keys(df: DataFrame, id_col: str, first, last, full, birth: str, phone: str, gender: str, city: str):
    name = normal_name(full)
    keys = df.select(
        F.col(id_col).alias("id"),
        F.when(name != "na", name).alias("name"),
        F.when(normal_name(first) != "na", normal_name(first)).alias("first"),
        F.when(normal_name(last) != "na", normal_name(last)).alias("last"),
        _lenient_birth(birth).alias("birth"),
        F.nullif(F.regexp_replace(F.col(phone), "[^0-9]", ""), F.lit("")).alias("phone"),
        F.substring(F.lower(F.trim(F.col(gender))), 1, 1).alias("gender"),
        F.when(normal_name(city) != "na", normal_name(city)).alias("city"),
    )
    return keys.select("*", F.soundex("first").alias("first_sound"), F.soundex("last").alias("last_sound"))


# Blocking rules: a patient and a subscriber become candidates when they agree on one of these.
# A misspelled name mostly keeps its sound, and rarely are both names misspelled.
LINK_BLOCKS = {
    "phone": ["phone"],
    "birth_last": ["birth", "last_sound"],
    "birth_first": ["birth", "first_sound"],
}
# Points for each agreeing attribute of a candidate pair.
LINK_WEIGHTS = {"phone": 3.0, "birth": 3.0, "name": 2.0, "last": 1.0, "first": 1.0, "gender": 0.5, "city": 0.5}
#: Attributes that also agree when they differ by one letter in every five.
MISSPELLED = ("name", "last", "first")
#: A link needs a birth date or phone together with a name, or both of them.
LEAST_SCORE = 6.0


def _agree(k: str):
    p, s = F.col(f"p_{k}"), F.col(f"s_{k}")
    same = F.levenshtein(p, s) * 5 <= F.greatest(F.length(p), F.length(s)) if k in MISSPELLED else p == s
    return F.coalesce(same, F.lit(False))


def patient_subscriber_linkage(silver_patients: DataFrame, silver_subscribers: DataFrame) -> DataFrame:
    """The subscriber each patient record most likely belongs to, with the evidence.

    Names are compared after trimming, single-spacing and lower-casing, and may
    be misspelled; birth dates are read in either yyyy-M-d or dd/MM/yyyy; phones
    by their digits. Candidates come from equi-joins on selective blocking keys
    (phone; birth date and the sound of a name), never from all pairs. Each
    candidate scores points per agreeing attribute; the best subscriber per
    patient wins, ties to the smaller sub_id. Patients without a candidate of
    ``LEAST_SCORE`` points are absent.
    """
    p = _person_keys(
        silver_patients, "patient_id",
        F.element_at(F.split(normal_name("patient_name"), " "), 1),
        F.element_at(F.split(normal_name("patient_name"), " "), -1),
        F.col("patient_name"), "patient_birth_date", "patient_phone", "patient_gender", "city",
    ).distinct()
    s = _person_keys(
        silver_subscribers, "sub_id", F.col("first_name"), F.col("last_name"),
        F.concat_ws(" ", "first_name", "last_name"), "birth_date", "phone", "gender", "city",
    ).distinct()
    p_cols = [F.col(c).alias(f"p_{c}") for c in p.columns]
    s_cols = [F.col(c).alias(f"s_{c}") for c in s.columns]
    pp, ss = p.select(*p_cols), s.select(*s_cols)
    candidates = None
    for keys in LINK_BLOCKS.values():
        cond = [F.col(f"p_{k}") == F.col(f"s_{k}") for k in keys]
        pairs = pp.where(F.col(f"p_{keys[0]}").isNotNull()).join(ss, cond).select("p_id", "s_id")
        candidates = pairs if candidates is None else candidates.unionByName(pairs)
    pairs = candidates.distinct().join(pp, "p_id").join(ss, "s_id")
    agree = {k: _agree(k) for k in LINK_WEIGHTS}
    score = sum(F.when(agree[k], F.lit(w)).otherwise(F.lit(0.0)) for k, w in LINK_WEIGHTS.items())
    evidence = F.filter(F.array(*[F.when(agree[k], F.lit(k)) for k in LINK_WEIGHTS]), lambda x: x.isNotNull())
    scored = pairs.select("p_id", "s_id", score.alias("score"), evidence.alias("matched_on"))
    best = scored.where(F.col("score") >= LEAST_SCORE).groupBy("p_id").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("s_id").alias("sub"), F.col("matched_on").alias("ev"))).alias("b")
    )
    return best.select(
        F.col("p_id").alias("patient_id"),
        F.col("b.sub").alias("sub_id"),
        (-F.col("b.neg")).alias("score"),
        F.col("b.ev").alias("matched_on"),
    )


def run_patient_subscriber_linkage(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    return patient_subscriber_linkage(layers.silver("patient_records"), layers.silver("subscriber"))


# Reference SQL (DuckDB over the raw tables): components by recursive reachability
# over all linked pairs, which is fine at test sizes and independent of the
# star-edge algorithm above.


def _components_sql(node: str, table: str, links: list[str]) -> str:
    pairs = " UNION ".join(
        f"SELECT a.{node} AS src, b.{node} AS dst FROM {table} a JOIN {table} b ON {cond} AND a.{node} <> b.{node}"
        for cond in links
    )
    return over_gold(
        f"SELECT node AS {node}, cluster_id, cluster_size FROM ("
        "SELECT node, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM ("
        "SELECT node, min(label) AS cluster_id FROM reach GROUP BY node)) WHERE cluster_size >= 2",
        f"links AS ({pairs}),\n"
        "reach(node, label) AS (SELECT src, src FROM links UNION SELECT l.dst, r.label FROM reach r "
        "JOIN links l ON r.node = l.src)",
    ).replace("WITH ", "WITH RECURSIVE ", 1)


HOUSEHOLD_CLUSTERS_SQL = _components_sql(
    "sub_id",
    "dim_subscriber",
    ["a.phone = b.phone AND a.phone <> 'NA'",
     "a.street = b.street AND a.zip_code = b.zip_code AND a.street <> 'NA' AND a.zip_code <> 'NA'"],
)
PATIENT_DUPLICATE_CLUSTERS_SQL = _components_sql(
    "patient_id",
    "(SELECT *, lower(trim(regexp_replace(patient_name, '\\s+', ' ', 'g'))) AS name_key FROM dim_patient)",
    ["a.patient_phone = b.patient_phone AND a.patient_phone <> 'NA'",
     "a.name_key = b.name_key AND a.name_key <> 'na' AND a.patient_birth_date = b.patient_birth_date"],
)
