"""Language identification in two steps: the family first, then the language within it.

One-versus-rest linear support vector machines pick the language family;
one-versus-one machines then separate the languages of that family, which
resemble each other more than those outside. Features are letter n-grams of
one to three bytes, hashed and counted over the whole text.

The machines are trained on a bounded sample of labelled texts per language
(``per_language``), drawn by a hash of the row; prediction covers every row.

Edge cases: texts that are null or hold no letter are ``und`` with score 0.
Without any labelled text every row is ``und``. With a single learned language
every text with letters gets it. Labels outside the family table form a family
of their own. Repeated rows are predicted alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import runs_in_tasks, table

runs_in_tasks(__name__)

UNDETERMINED = "und"
#: Languages by family, as ISO 639-1 codes.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FEATURES = 2048
#: Bytes that are no letters become blanks; all bytes above 127 belong to letters here.
_LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def features(text: str) -> np.ndarray:
    """Square roots of the hashed n-gram counts, scaled to length 1."""
    data = re.sub(rb" +", b" ", b" " + text.lower().encode().translate(_LETTERS) + b" ")
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    one = b * np.uint32(2654435761)
    two = (b[:-1] * np.uint32(40503) + b[1:]) * np.uint32(2246822519)
    three = ((b[:-2] * np.uint32(40503) + b[1:-1]) * np.uint32(40503) + b[2:]) * np.uint32(3266489917)
    counts = sum(np.bincount(h >> np.uint32(21), minlength=FEATURES) for h in (one, two, three))
    x = np.sqrt(counts)
    return (x / np.linalg.norm(x)).astype(np.float32)


def train_svm(x: np.ndarray, y: np.ndarray, strength: float = 1e-4, rounds: int = 150) -> np.ndarray:
    """Weights, with the bias last, that minimise the squared hinge loss for labels -1 and 1."""
    x = np.hstack((x, np.ones((len(x), 1), x.dtype)))
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)
    w = np.zeros(x.shape[1], x.dtype)
    ahead, t = w, 1.0
    for _ in range(rounds):  # accelerated gradient steps; rows have length sqrt(2), so the slope changes by 4 at most
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (strength * ahead - 2 * x.T @ (share * y * slack)) / (4 + strength)
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead, w, t = new + (t - 1) / t_new * (new - w), new, t_new
    return w


def train(x: np.ndarray, languages: np.ndarray) -> dict:
    """The machines for the families and for each pair of languages within a family."""
    known = sorted(set(languages))
    groups: dict[str, list[str]] = {}
    for language in known:
        groups.setdefault(family(language), []).append(language)
    of = np.array([family(language) for language in languages])
    model = {"groups": groups, "families": {}, "pairs": {}}
    for name in groups if len(groups) > 1 else ():
        model["families"][name] = train_svm(x, np.where(of == name, 1, -1).astype(x.dtype))
    for members in groups.values():
        for a, b in combinations(members, 2):
            rows = (languages == a) | (languages == b)
            model["pairs"][a, b] = train_svm(x[rows], np.where(languages[rows] == a, 1, -1).astype(x.dtype))
    return model


def predict(model: dict, text: str | None) -> tuple[str, float]:
    """The language of a text and a score from 0 to 1."""
    if not model["groups"] or text is None or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    x = np.append(features(text), np.float32(1))
    sure = lambda margin: 1 / (1 + np.exp(-3 * float(margin)))
    margins = {name: x @ w for name, w in model["families"].items()}
    name = max(margins, key=margins.get) if margins else next(iter(model["groups"]))
    score = sure(margins[name]) if margins else 1.0
    members = model["groups"][name]
    won = {language: 0.0 for language in members}
    for (a, b), w in model["pairs"].items():
        if a in won:
            p = sure(x @ w)
            won[a] += p
            won[b] += 1 - p
    best = max(won, key=won.get)
    return best, float(score * (won[best] / (len(members) - 1) if len(members) > 1 else 1))


def fit(docs: DataFrame, per_language: int = 1000) -> dict:
    """Trains on about ``per_language`` different labelled texts (``lang``) of each language, or on all if there are fewer.

    Copies of a text count once, so that a text with very many of them neither
    swells the sample nor drives the others out of it.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not counts:
        return {"groups": {}, "families": {}, "pairs": {}}
    rate = F.element_at(F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))]), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("text", "lang"), F.lit(1_000_000)) < rate * 1_000_000).distinct()

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[any(map(str.isalpha, t)) for t in batch["text"]]]
            yield pd.DataFrame({"lang": batch["lang"], "x": [features(t).tobytes() for t in batch["text"]]})

    rows = sample.mapInPandas(featured, "lang string, x binary").toPandas()
    if not len(rows):
        return {"groups": {}, "families": {}, "pairs": {}}
    order = np.lexsort((rows["x"], rows["lang"]))  # the same model whatever order the rows came in
    x = np.stack([np.frombuffer(v, np.float32) for v in rows["x"].iloc[order]])
    return train(x, rows["lang"].to_numpy()[order])


def identify(docs: DataFrame, model: dict, *keep: Column) -> DataFrame:
    """``keep`` with the predicted language and its score for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(shared.value, t) for t in text], columns=["lang_pred", "score"])

    return docs.select(*keep, predicted("text").alias("_p")).select("*", "_p.*").drop("_p")


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs.where(~F.coalesce(held_out, F.lit(False))))
    return identify(docs, model, F.col("doc_id"), held_out.alias("held_out"))
