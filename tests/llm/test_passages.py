"""Removal of shared passages, and small text rules, on texts made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carelake.llm import chunk_dedup, language_id, url_filter


def removed_by_comparison(texts: dict[int, str]) -> dict[int, str]:
    """Every run of 13 words is looked up in all earlier texts."""
    left, seen = {}, set()
    for doc_id, text in sorted(texts.items()):
        words = text.split(" ")
        runs = [tuple(words[i : i + 13]) for i in range(max(1, len(words) - 12))]
        gone = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + 13)}
        left[doc_id] = " ".join(w for i, w in enumerate(words) if i not in gone)
        seen |= set(runs)
    return left


def test_removal_equals_comparison_of_all_runs(spark):
    rng = random.Random(4)
    words = [f"w{i}x" for i in range(4000)]
    passages = [rng.choices(words, k=rng.randint(50, 90)) for _ in range(12)]
    texts = {}
    for i in range(150):
        parts = [rng.choices(words, k=rng.randint(0, 40))]
        for passage in rng.sample(passages, rng.randint(0, 2)):
            parts += [passage, rng.choices(words, k=rng.randint(1, 40))]
        texts[i] = " ".join(w for part in parts for w in part)
    found = chunk_dedup.drop_repeats(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)).collect()
    assert {r.doc_id: " ".join(r.text.split()) for r in found} == removed_by_comparison(texts)


def test_short_shared_phrases_stay(spark):
    rng = random.Random(6)
    hindi, korean = ["".join(rng.choices("कखगघचछजझटठडढतथदधनपफबभमयरलवशषसह", k=5)) for _ in range(400)], ["".join(rng.choices("가나다라마바사아자차카타파하", k=3)) for _ in range(400)]
    texts = []
    for words in (hindi, korean):
        phrase = words[:9]
        texts += [" ".join(rng.sample(words[9:], 60) + phrase + rng.sample(words[9:], 60)) for _ in range(2)]
    address = "https://example.org/a/very/long/address/of/an/invented/shop/with/many/parts/item-"
    texts += [f"see {address}111 now", f"read {address}222 later"]
    found = chunk_dedup.drop_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in found} == dict(enumerate(texts))


def test_other_columns_keep_their_values(spark):
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, 5, "a", 7), (2, text, 6, None, 8)], "doc_id bigint, text string, removed_bytes int, _id string, spans int")
    found = chunk_dedup.drop_repeats(docs, counted=None)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, text, 5, "a", 7), (2, "", 6, None, 8)]


def test_host_follows_the_first_mark(spark):
    urls = [("http://A.org/x\u0001b.com/de/1",), ("http://a.org/?u=http://b.com/de/",), ("a.org/de",), (None,), ("://x\ny/p#q",), ("http:///p",)]
    host, path = url_filter.host_and_path(F.col("url"))
    found = [tuple(r) for r in spark.createDataFrame(urls, "url string").select(host, path).collect()]
    assert found == [("a.org", "/x\u0001b.com/de/1"), ("a.org", "/"), ("", ""), ("", ""), ("x\ny", "/p"), ("", "/p")]


def test_number_signs_are_no_letters():
    model = {"groups": {"x": ["en"]}, "families": {}, "pairs": {}}
    assert [language_id.predict(model, t)[0] for t in ("½ 12", "② ²", "½ a", "", None)] == ["und", "und", "en", "und", "und"]


def test_stored_steps_are_packed_tightly(spark):
    from carelake.llm.common import stored

    kept = stored(spark.range(3), "packed")
    assert kept.count() == 3
    assert all(".zstd." in f for f in kept.inputFiles())
