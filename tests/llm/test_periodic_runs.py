"""Periodic runs against a search that compares every word with every later one, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from carelake.llm import periodic_runs


def runs_by_comparison(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            first = words[start : start + period]
            shorter = any(period % p == 0 and first == first[:p] * (period // p) for p in range(1, period))
            if length >= max(12, 2 * period) and not shorter:
                found.append((start, length, period))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repetitions(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(rng: random.Random) -> list[str]:
    kinds, words = rng.choice([1, 2, 3, 30]), []
    for _ in range(rng.randint(0, 6)):
        some = [rng.randrange(kinds) for _ in range(rng.randint(1, rng.choice([3, 10, 60])))]
        words += (some * 6)[: rng.randint(1, 5 * len(some))] if rng.random() < 0.6 else some
    return [f"w{x}" for x in words]


def test_runs_equal_comparison():
    rng = random.Random(3)
    for _ in range(60):
        texts = [made_up(rng) for _ in range(rng.randint(1, 6))]
        runs, rest = periodic_runs.search([rng.choice([" ", "\n ", "\t"]).join(t).encode() for t in texts])
        for words, found, left in zip(texts, runs, rest):
            assert found == runs_by_comparison(words)
            assert left.decode() == without_repetitions(words, found)


def test_differences_are_exact():
    words = np.array([5, 9, 5, 9, 5, 1, 5, 9, 3, 3, 3, 3, 3, 3, 3, 3])
    starts, distances = periodic_runs.recurrences(words, np.array([0, 8]), 2)
    assert sorted(zip(starts.tolist(), distances.tolist())) == [(0, 2), (0, 6)] + [(8, d) for d in range(1, 7)]


def test_columns_and_odd_rows(spark):
    word = "ja " * 20_000
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "a b " * 6, "x"), (4, "a b " * 6, "x"), (None, word, None), (6, "a b\xa0c a b\xa0c", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = sorted(map(tuple, periodic_runs.report_runs(docs).select("doc_id", "n_runs", "start", "length", "period", "exponent_milli").collect()), key=str)
    none = (0, None, None, None, None)
    assert found == sorted([(1, *none), (2, *none), (3, *none), (4, 1, 0, 12, 2, 6000), (4, 1, 0, 12, 2, 6000), (None, 1, 0, 20_000, 1, 20_000_000), (6, *none)], key=str)
    rest = docs.select(periodic_runs.runs_and_rest(docs["text"])["collapsed"].alias("rest"), "runs").collect()
    assert [r["rest"] for r in rest] == ["", "", "", "a b", "a b", "ja", "a b\xa0c a b\xa0c"]
    assert periodic_runs.report_runs(docs.limit(0)).collect() == []
