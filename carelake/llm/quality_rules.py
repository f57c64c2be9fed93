"""Quality rules as weak supervision.

Each rule looks at one statistic of a document and votes good, bad, or
abstains. No single rule decides: expectation-maximisation over the votes of
the whole corpus estimates how often each rule is right about good and about
bad documents, and a document is kept when the posterior probability that it
is good is at least one half.

The votes of a document form one of at most 3**(number of rules) patterns, so
the fitting reads a table of pattern counts whose size does not depend on the
corpus. Everything runs as DataFrame expressions.

Edge cases: a null or empty text has no words, all its counts are 0 and it is
rejected. Repeated rows are judged alike, each on its own. Columns of the
input other than the text never take part, whatever their names.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import stored, table, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Rule name, statistic as SQL over the text statistics, and the bounds of its votes:
#: good up to the first value, bad from the second on, no vote in between.
RULES = (
    ("symbols", "n_symbols / nullif(n_words, 0)", 0.02, 0.10),
    ("duplicate_lines", "n_dup_lines / nullif(n_lines, 0)", 0.05, 0.30),
    ("repeated_words", "n_repeat_words / nullif(n_words, 0)", 0.05, 0.20),
    ("capitals", "n_capitals / nullif(word_chars, 0)", 0.08, 0.30),
    ("punctuation", "n_marks / nullif(word_chars, 0)", 0.05, 0.10),
    ("odd_words", "1 - n_plain_words / nullif(n_words, 0)", 0.10, 0.25),
    ("few_distinct_words", "1 - n_distinct_words / nullif(n_words, 0)", 0.65, 0.85),
)

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_marks", "n_plain_words", "n_distinct_words",
)


def _next(array: str) -> Column:
    """The array without its first element, to be zipped with the array itself."""
    return F.slice(array, 2, F.greatest(F.size(array), F.lit(1)))


def text_statistics(docs: DataFrame, text: Column, *keep: Column) -> DataFrame:
    """``keep`` and one bigint column per name in ``STATISTICS``, computed on whole texts."""
    filled = F.coalesce(text, F.lit(""))
    split = docs.select(
        *keep,
        words(text).alias("_words"),
        F.filter(F.split(filled, "\n"), lambda line: line.rlike("[^ \\t\\n\\x0B\\f\\r]")).alias("_lines"),
        F.regexp_count(filled, F.lit("[#*$%&|<>]")).alias("_symbols"),
        F.regexp_count(filled, F.lit("\\p{Lu}")).alias("_capitals"),
        F.regexp_count(filled, F.lit("[^\\p{L}\\p{N}\\s]")).alias("_marks"),
        # Letters only, with at most one mark of punctuation before or after.
        F.regexp_count(filled, F.lit("(?<!\\S)[\"'(]?\\p{L}+[.,;:!?)\"']?(?!\\S)")).alias("_plain"),
    )
    kept = [c for c in split.columns if not c.startswith("_")]
    word = lambda i: F.element_at("_words", i + 1)
    windows = F.when(
        F.size("_words") >= 3,
        F.transform(F.sequence(F.lit(1), F.size("_words") - 2), lambda i: F.xxhash64(word(i - 1), word(i), word(i + 1))),
    ).otherwise(F.array().cast("array<bigint>"))
    # Each step is a column of its own: an expression used twice in one step would be computed twice.
    hashed = split.select("*", windows.alias("_windows"))
    by_hash = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = hashed.select("*", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), by_hash).alias("_ordered"))
    equal = F.zip_with("_ordered", _next("_ordered"), lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))))
    repeats = ordered.select("*", starts.alias("_starts"))
    # A repeated window adds its three words, less those that the next repeated one holds too.
    added = F.zip_with("_starts", _next("_starts"), lambda a, b: F.least(b - a, F.lit(3)))
    repeated = F.coalesce(F.aggregate(added, F.lit(0), lambda total, n: total + n), F.lit(0))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.col("_symbols"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated,
        "n_lines": F.size("_lines"),
        "n_capitals": F.col("_capitals"),
        "n_marks": F.col("_marks"),
        "n_plain_words": F.col("_plain"),
        "n_distinct_words": F.size(F.array_distinct("_words")),
    }
    statistics = F.struct(*[counts[name].cast("bigint").alias(name) for name in STATISTICS])
    # Through a generator, so that a later filter on the statistics does not compute them a second time.
    return repeats.select(*kept, F.inline(F.array(statistics)))


def _vote(rule: tuple) -> str:
    """1 for good, 2 for bad, 0 for no vote."""
    _, statistic, good, bad = rule
    return f"CASE WHEN {statistic} <= {good} THEN 1 WHEN {statistic} >= {bad} THEN 2 ELSE 0 END"


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents, and per rule how often its vote is right on good and on bad ones."""

    prior: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def weights(self) -> list[tuple[float, float]]:
        """Per rule, what a vote for good and one for bad add to the log odds of good."""
        return [
            (math.log(g / (1 - b)), math.log((1 - g) / b))
            for g, b in zip(self.right_on_good, self.right_on_bad)
        ]

    def posterior(self) -> Column:
        """Probability that a document with these statistics is good."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for rule, (good, bad) in zip(RULES, self.weights()):
            vote = F.expr(_vote(rule))
            odds = odds + F.when(vote == 1, F.lit(good)).when(vote == 2, F.lit(bad)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def fit_rules(statistics: DataFrame, rounds: int = 100) -> RuleModel:
    """Estimates every rule's accuracies from the agreement of the votes over all documents."""
    votes = statistics.where("n_words > 0").groupBy(*[F.expr(_vote(r)).alias(r[0]) for r in RULES]).count()
    patterns = [(row[:-1], row["count"]) for row in votes.collect()]
    total = sum(n for _, n in patterns)
    model = RuleModel(0.8, (0.8,) * len(RULES), (0.8,) * len(RULES))
    for _ in range(rounds if total else 0):
        weights = model.weights()
        prior = math.log(model.prior / (1 - model.prior))
        good = []
        for pattern, n in patterns:
            odds = prior + sum((0.0, *w)[v] for v, w in zip(pattern, weights))
            good.append(n / (1 + math.exp(-max(-500.0, min(500.0, odds)))))
        # A rule is taken to be better than chance; one vote of each kind keeps estimates off 0 and 1.
        rate = lambda hit, seen: min(0.999, max(0.5, (hit + 1) / (seen + 2)))
        on_good, on_bad = [], []
        for r in range(len(RULES)):
            cast = [(p[r], n, g) for (p, n), g in zip(patterns, good) if p[r]]
            on_good.append(rate(sum(g for v, _, g in cast if v == 1), sum(g for _, _, g in cast)))
            on_bad.append(rate(sum(n - g for v, n, g in cast if v == 2), sum(n - g for _, n, g in cast)))
        model = RuleModel(min(0.999, max(0.001, (sum(good) + 1) / (total + 2))), tuple(on_good), tuple(on_bad))
    return model


def judge(statistics: DataFrame, model: RuleModel) -> DataFrame:
    """Adds ``base_failed``, ``quality`` (the posterior) and ``kept`` to the statistics."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return statistics.select(
        "*", failed.alias("base_failed"), model.posterior().alias("quality")
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes, unchanged.

    They are stored beside their statistics in between: reading them again
    costs far less than computing the statistics twice.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    statistics = stored(text_statistics(docs, F.col("text"), row), "quality-rules")
    return judge(statistics, fit_rules(statistics)).where("kept").select("doc.*")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics, base checks and verdict for every document."""
    docs = table(spark, folder, "documents")
    statistics = stored(text_statistics(docs, F.col("text"), F.col("doc_id")), "quality-rules")
    judged = judge(statistics, fit_rules(statistics))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
