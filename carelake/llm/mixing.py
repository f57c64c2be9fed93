"""Mixing documents so that domains reach target shares of the tokens.

No document has to carry its domain. A classifier learned from a table of
labelled documents gives each one a probability for every domain, and a
document belongs to all domains by those shares. Each document gets a rate: how
many times it is to be seen in training. Projected-gradient least squares
fits rates of zero or more for which the expected tokens of every domain
equal its target; each step is one aggregation over the corpus.

The classifier is a logistic regression on whether a text holds each of a few
hundred telling words. It is fitted on at most about ``MAX_LABELLED`` labelled documents;
rates are fitted on all documents.

Edge cases: null and empty texts have no tokens, get the domains' overall
shares and rate 1. Labels of unknown documents and null labels are ignored.
Without labels, or without tokens, every rate is 1. Repeated rows each get the
same rate. A target domain that no label names is left out, and the others keep
their proportions.
"""

from __future__ import annotations

import json
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import lower_ascii, stored, table, words

MAX_LABELLED = 20_000
TELLING_WORDS = 300
#: A rate that falls short of 1 by no more than this counts as 1, so that a document of a well-filled
#: domain is not lost by chance. The fit sees these rates as 1 too and makes up for them elsewhere.
SPARED = 0.1
#: The fit ends when the domains are this close to their targets, as a share of all tokens ...
CLOSE = 1e-3
#: ... or when a step takes away less than this share of what is still off: the targets can't be met better.
PROGRESS = 0.01


def _terms(text: Column) -> Column:
    """Distinct lower-case words, and a mark for texts full of symbols."""
    filled = F.coalesce(text, F.lit(""))
    symbols = F.regexp_count(filled, F.lit("[#*$%&|<>]"))
    found = F.array_distinct(F.split(lower_ascii(filled), "[^\\p{L}]+"))
    return F.concat(found, F.when(symbols * 50 > F.length(filled), F.array(F.lit("<symbols>"))).otherwise(F.array().cast("array<string>")))


def fit_domains(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], dict[str, dict[str, float]]]:
    """Per domain its log odds without any telling word, and per telling word what its presence adds.

    ``labels`` has the columns doc_id and domain.
    """
    named = labels.where("doc_id IS NOT NULL AND domain IS NOT NULL").select(F.col("doc_id").alias("_id"), "domain")
    share = min(1.0, MAX_LABELLED / max(1, named.count()))
    sample = named.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # About MAX_LABELLED short rows, whatever the corpus.
    texts = docs.select(F.col("doc_id").alias("_doc"), "text")  # other columns may be named like those of the labels
    joined = texts.join(F.broadcast(sample), F.col("_doc") == F.col("_id")).select("domain", _terms(F.col("text")).alias("terms"))
    seen = stored(joined, "labelled-terms")
    totals = {r["domain"]: r["count"] for r in seen.groupBy("domain").count().collect()}
    if not totals:
        return {}, {}
    domains, n = sorted(totals), sum(totals.values())
    holding = seen.select("domain", F.explode("terms").alias("term")).where("term != ''").groupBy("term").agg(
        *[F.count_if(F.col("domain") == d).alias(f"d{i}") for i, d in enumerate(domains)]
    )
    # A word tells much when its documents are spread over the domains unlike all documents.
    everywhere = sum(F.col(f"d{i}") for i in range(len(domains)))
    gain = sum(F.col(f"d{i}") * F.log((F.col(f"d{i}") + 1e-9) * n / (everywhere * totals[d])) for i, d in enumerate(domains))
    best = holding.orderBy(gain.desc(), "term").limit(TELLING_WORDS).collect()
    telling = [r["term"] for r in best]
    number = {d: float(i) for i, d in enumerate(domains)}
    if len(domains) == 1:
        return {domains[0]: 0.0}, {domains[0]: {}}
    words_told = F.from_json(F.lit(json.dumps(telling)), "array<string>")
    # Few words of a text are telling; only those are searched for each of them.
    held = stored(seen.select("domain", F.array_intersect("terms", words_told).alias("held")), "telling-words")
    rows = held.select(
        F.element_at(F.from_json(F.lit(json.dumps(number)), "map<string,double>"), F.col("domain")).alias("label"),
        array_to_vector(F.transform(words_told, lambda t: F.array_contains("held", t).cast("double"))).alias("features"),
    )
    fitted = LogisticRegression(family="multinomial", regParam=2e-4, standardization=False, maxIter=60).fit(stored(rows, "domain-features"))
    weights = fitted.coefficientMatrix.toArray().tolist()
    base = dict(zip(domains, map(float, fitted.interceptVector)))
    return base, {d: dict(zip(telling, w)) for d, w in zip(domains, weights)}


def with_domains(docs: DataFrame, model: tuple[dict[str, float], dict[str, dict[str, float]]], *keep: Column) -> DataFrame:
    """``keep`` with ``domains``: the probability of each domain, in alphabetical order."""
    base, added = model
    names = sorted(base)
    weights = {term: [added[d][term] for d in names] for term in added[names[0]]}
    table_of = F.from_json(F.lit(json.dumps(weights)), "map<string,array<double>>")
    held = F.array_intersect(_terms(F.col("text")), F.array(*[F.lit(term) for term in weights]).cast("array<string>"))
    start = F.array(*[F.lit(base[d]) for d in names])
    logs = F.aggregate(held, start, lambda total, term: F.zip_with(total, F.element_at(table_of, term), lambda a, b: a + b))
    scaled = F.transform("_logs", lambda x: F.exp(x - F.array_max("_logs")))
    kept = docs.select(*keep, logs.alias("_logs"))
    summed = kept.select("*", scaled.alias("_odds"))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b)
    result = F.struct(F.transform("_odds", lambda x: x / total).alias("domains"))
    # Through a generator, so that later uses do not compute it again.
    return summed.select(*[f"`{c}`" for c in kept.columns if c != "_logs"], F.inline(F.array(result)))


def _rate(steps: list[list[float]]) -> Column:
    """The expected copies after the given gradient steps, each cut off at zero, from a document's ``domains``."""
    taken = F.from_json(F.lit(json.dumps(steps)), "array<array<double>>")
    move = lambda step: F.aggregate(F.zip_with(step, F.col("domains"), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    spare = lambda rate: F.when(rate.between(1 - SPARED, 1), 1.0).otherwise(rate)
    return F.aggregate(taken, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - move(step)), spare)


def fit_rates(members: DataFrame, names: list[str], targets: dict[str, float]) -> list[list[float]]:
    """Gradient steps that lead from rate 1 everywhere to the target shares.

    ``members`` has ``domains`` and ``n_tokens``. The total is set so that the
    domain with the largest target keeps the tokens it has.
    """
    expected = lambda rate: [F.sum(rate * F.col("n_tokens") * F.col("domains")[k]) for k in range(len(names))]
    there = [v or 0.0 for v in members.agg(*[e.alias(f"t{k}") for k, e in enumerate(expected(F.lit(1.0)))]).first()]
    weights = [targets.get(name, 0.0) for name in names]
    main = max(range(len(names)), key=weights.__getitem__)
    if not there[main] or not weights[main]:
        return []
    wanted = [there[main] / weights[main] * w for w in weights]
    steps: list[list[float]] = []
    now, before = there, math.inf
    while True:
        off = [a - b for a, b in zip(now, wanted)]
        error = sum(o * o / max(t, 1e-9) for o, t in zip(off, there))
        if error > before:
            return steps[:-1]
        if max(map(abs, off)) < CLOSE * sum(wanted) or error > (1 - PROGRESS) * before:
            return steps
        before = error
        steps.append([o / max(t, 1e-9) for o, t in zip(off, there)])
        now = [v or 0.0 for v in members.agg(*[e.alias(f"t{k}") for k, e in enumerate(expected(_rate(steps)))]).first()]


def _copies(rate: Column) -> Column:
    """Whole copies whose expected number is the rate, drawn by a hash of the document."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + chance).cast("int")


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """The rows of ``docs``, each as many times as its rate says."""
    model = fit_domains(docs, labels)
    if not model[0]:
        return docs
    tokens = F.size(words(F.col("text"))).alias("n_tokens")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    # The rows stand beside their domains, which would cost more to work out again than to read.
    members = stored(with_domains(docs, model, row, F.col("doc_id"), tokens), "domain-members")
    steps = fit_rates(members, sorted(model[0]), targets)
    rated = members.select("doc", _copies(_rate(steps)).alias("copies"))
    return rated.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")


#: What the corpus is mixed to: domains as the table of labels tells them, and their shares of the tokens.
TARGETS = {"good": 0.99, "low": 0.01, "toxic": 0.0}


def labelled_domains(labels: DataFrame) -> DataFrame:
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Domain probabilities, rate and copies for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_domains(docs, labelled_domains(table(spark, folder, "labels")))
    if not model[0]:
        return docs.select("doc_id", F.size(words(F.col("text"))).alias("n_tokens"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    names = sorted(model[0])
    members = stored(with_domains(docs, model, F.col("doc_id"), F.size(words(F.col("text"))).alias("n_tokens")), "domain-members")
    rated = members.select("*", _rate(fit_rates(members, names, TARGETS)).alias("rate"))
    return rated.select("doc_id", "n_tokens", *[F.col("domains")[k].alias(f"p_{name}") for k, name in enumerate(names)], "rate", _copies(F.col("rate")).alias("copies"))
