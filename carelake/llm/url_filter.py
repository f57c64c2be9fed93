"""URL filter: fixed rules first, a character language model for the rest.

Rules name a host and the start of a path; they hold for subdomains too, and
the longest that fits decides. URLs that a rule allows or blocks are the
training data for two smoothed variable-order Markov models, one of accepted
and one of rejected URLs. Each predicts a character from up to ``ORDER``
characters before it; a longer context's counts are smoothed by the estimate
of the next shorter one. A URL without a rule is judged by the difference of
its log-likelihoods per character, against a threshold calibrated on labelled
URLs that the models have not seen.

All steps are DataFrame operations on counts of character runs, whose number
grows with the variety of URLs, not with the number of pages.

Edge cases: a null URL, or one without ``://``, has an empty host and path.
Nothing can be read from such an address, and it is blocked. Where rules give
examples of one kind only, or of none, the rest is allowed. Repeated rows are
judged alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import lower_ascii, stored, table

ORDER = 4
#: How many observations the estimate of the next shorter context is worth.
SMOOTHING = 2.0
ALPHABET = 96
START = "\u0002"

#: Host and start of path, and what they say.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    # The first "://" is the one that no other stands before.
    pattern = "(?s)^(?:(?!://).)*://([^/?#]*)([^?#]*)"
    host, path = lower_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matched_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _runs(addresses: DataFrame, *keep: str) -> DataFrame:
    """Every character with the ``ORDER`` characters before it, as ``run``."""
    padded = F.concat(F.lit(START * ORDER), "address")
    return addresses.select(*keep, padded.alias("_p"), F.explode(F.sequence(F.lit(1), F.length("address"))).alias("_i")).select(
        *keep, F.expr(f"substring(_p, _i, {ORDER + 1})").alias("run")
    )


def _keys() -> Column:
    """For each order, the run's last characters, and the same without the very last: what is counted."""
    pairs = []
    for k in range(ORDER + 1):
        tail = F.expr(f"right(run, {k + 1})")
        pairs += [F.struct(F.lit(f"n{k}").alias("of"), tail.alias("key")), F.struct(F.lit(f"c{k}").alias("of"), F.expr(f"left(right(run, {k + 1}), {k})").alias("key"))]
    return F.inline(F.array(*pairs))


def _ratios(examples: DataFrame, runs: DataFrame) -> DataFrame:
    """(run, ratio): log-likelihood of a run's last character among accepted URLs, less that among rejected ones."""
    seen = _runs(examples, "accepted").groupBy("run").agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    counts = seen.select(_keys(), "good", "bad").groupBy("of", "key").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    found = runs.select("run").distinct().select("run", _keys()).join(counts, ["of", "key"])
    wide = found.groupBy("run").agg(
        *[F.coalesce(F.max(F.when(F.col("of") == of, F.col(side))), F.lit(0)).alias(f"{of}_{side}") for k in range(ORDER + 1) for of in (f"n{k}", f"c{k}") for side in ("good", "bad")]
    )

    def logs(side: str) -> Column:
        p = F.lit(1.0 / ALPHABET)
        for k in range(ORDER + 1):
            p = (F.col(f"n{k}_{side}") + SMOOTHING * p) / (F.col(f"c{k}_{side}") + SMOOTHING)
        return F.log(p)

    return wide.select("run", (logs("good") - logs("bad")).alias("ratio"))


def _scores(examples: DataFrame, addresses: DataFrame) -> DataFrame:
    """(address, score): mean ratio over the characters of each address."""
    runs = _runs(addresses, "address")
    return runs.join(_ratios(examples, runs), "run").groupBy("address").agg(F.avg("ratio").alias("score"))


def calibrate(scored: DataFrame) -> float:
    """The score from which accepting makes the fewest mistakes, both kinds of URL weighing the same."""
    steps = scored.groupBy(F.greatest(F.lit(-800), F.least(F.lit(800), F.round(F.col("score") * 100))).cast("int").alias("step")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    rows = sorted(steps.collect())  # 1,601 at most
    good, bad = (max(1, sum(r[i] for r in rows)) for i in (1, 2))
    # Rejecting everything below a step loses its good URLs and saves its bad ones.
    best, at, lost = 0.0, rows[0]["step"] - 1 if rows else 0, 0.0
    for row, after in zip(rows, [*rows[1:], None]):
        lost += row["good"] / good - row["bad"] / bad
        if lost < best:
            best, at = lost, (row["step"] + (after["step"] if after else row["step"] + 2)) / 2
    return at / 100


def judge_urls(pages: DataFrame, url: Column, *keep: Column, rules=RULES) -> DataFrame:
    """``keep`` with host, path, rule, verdict and, where the models decided, their score."""
    host, path = host_and_path(url)
    parsed = pages.select(*keep, host.alias("host"), path.alias("path"))
    known = [c for c in parsed.columns if c not in ("host", "path")]
    ruled = parsed.select("*", matched_rule(F.col("host"), F.col("path"), rules).alias("_rule"), F.concat("host", "path").alias("address"))
    addresses = stored(ruled.where("address != ''").groupBy("address").agg(F.max(F.col("_rule.verdict") == "allow").alias("accepted")), "addresses")
    examples = addresses.where("accepted IS NOT NULL")
    kinds = examples.agg(F.count_if("accepted"), F.count_if(~F.col("accepted"))).first()
    if not min(kinds):
        verdict = F.coalesce("_rule.verdict", F.when(F.col("address") == "", "block").otherwise("allow"))
        return ruled.select(*known, "host", "path", "_rule.rule", verdict.alias("verdict"), F.lit(None).cast("double").alias("score"))
    unseen = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    threshold = calibrate(_scores(examples.where(~unseen), examples.where(unseen)).join(examples, "address"))
    scores = _scores(examples, addresses.where("accepted IS NULL"))
    judged = ruled.join(scores, "address", "left")
    verdict = F.coalesce("_rule.verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return judged.select(*known, "host", "path", "_rule.rule", verdict.alias("verdict"), "score")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict for every page."""
    return judge_urls(table(spark, folder, "pages"), F.col("url"), F.col("page_id"))
