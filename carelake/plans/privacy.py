"""Claims for research, without a way to recognise a patient."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .layers import Layers

SECRET_SETTING = "spark.carelake.pseudonym.secret"
#: Attributes by which a patient could be recognised.
TELLING = ("birth_decade", "gender", "city")


def keyed_digest(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in hexadecimal: without the secret, ids can't be tried out against it."""
    key = secret.encode()
    if len(key) > 64:
        raise ValueError("the secret may have 64 bytes at most")
    padded = key.ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def deidentified_claims(fact: DataFrame, dim_patient: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Fact rows of known patients, each of whom shares decade of birth, gender and city with at least k - 1 others.

    Where fewer share all three, the city is withheld. Where even then fewer do, the patient's claims are left out.
    """
    folded = lambda name: F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
    claimants = fact.select("patient_id").distinct()
    patients = dim_patient.join(claimants, "patient_id", "left_semi").select(
        "patient_id",
        (F.floor(F.year("patient_birth_date") / 10) * 10).cast("int").alias("birth_decade"),
        folded("patient_gender").alias("gender"),
        folded("city").alias("city"),
    )

    def sharing(people: DataFrame) -> DataFrame:
        """Adds how many patients share the three attributes. Groups are counted before they are joined, so a large one stays spread."""
        sizes = people.groupBy(*TELLING).agg(F.count(F.lit(1)).alias("n")).select(*[F.col(c).alias(f"_{c}") for c in TELLING], "n")
        same = [people[c].eqNullSafe(sizes[f"_{c}"]) for c in TELLING]
        return people.join(sizes, same[0] & same[1] & same[2]).select("patient_id", *TELLING, "n")

    coarser = sharing(patients).select("patient_id", "birth_decade", "gender", F.when(F.col("n") >= k, F.col("city")).alias("city"))
    safe = sharing(coarser).where(F.col("n") >= k)
    return fact.join(safe, "patient_id").select(
        keyed_digest(F.col("patient_id"), secret).alias("patient_key"), safe["birth_decade"], safe["gender"], safe["city"],
        "disease_name", "claim_type", F.year("claim_date").alias("claim_year"), "claim_amount", "claim_or_rejected",
    )


def run_deidentified_claims_extract(spark: SparkSession, raw_dir: str, secret: str | None = None) -> DataFrame:
    """The secret comes from the session's setting. Without one, a new secret is drawn, and no later extract can be linked to this."""
    layers = Layers(spark, raw_dir)
    return deidentified_claims(layers.fact, layers.gold("dim_patient"), secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32))
