"""The corpus operators on small made-up texts, against brute force and on odd rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelake.llm import (
    chunk_dedup,
    context_tree,
    language_id,
    mixing,
    packing,
    quality_rules,
    shingle_join,
    suffix_dedup,
    url_filter,
    vector_search,
)
from carelake.llm.common import words

SCHEMA = "doc_id bigint, text string, lang string, n_words string, bands string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, and odd rows; extra columns bear the operators' own names."""
    rng = random.Random(5)
    passage = sentence(rng, 60)
    texts = [sentence(rng, rng.randint(60, 200)) for _ in range(30)]
    texts += [texts[3], texts[3], texts[4].replace(" ", "\n", 5), texts[5] + " end", f"{sentence(rng, 70)} {passage}", f"{sentence(rng, 90)} {passage} {sentence(rng, 9)}"]
    texts += [None, "", " \t\n", "é", "one", "x" * 5000, "same words here " * 900]
    out = [(i, t, "en" if i % 2 else "fr", "7", "b") for i, t in enumerate(texts)]
    return [*out, out[0], (None, texts[6], "en", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows) -> dict[int, str]:
    return {r[0]: r[1] or "" for r in rows if r[0] is not None}


def test_quality_statistics_match_a_plain_count(docs, rows):
    found = quality_rules.text_statistics(docs, F.col("text"), F.col("doc_id")).collect()
    assert len(found) == len(rows)
    texts = by_id(rows)
    for r in (r for r in found if r.doc_id is not None):
        split = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        runs = [tuple(split[i : i + 3]) for i in range(len(split) - 2)]
        counts = collections.Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(split), sum(map(len, split)), len(covered))


def test_good_texts_stay_as_they_are(docs, nothing):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 1, 2, 34, 35} <= ids and not {36, 37, 38, 42} & ids
    assert quality_rules.keep_good(nothing).count() == 0


def test_long_strings_are_cut_exactly(docs, rows, nothing):
    seen, expected = set(), {}
    for doc_id, text in sorted(by_id(rows).items()):
        data = text.encode()
        covered, own = bytearray(len(data)), set()
        for i in range(len(data) - 49):
            own.add(data[i : i + 50])
            if data[i : i + 50] in seen:
                covered[i : i + 50] = b"\1" * 50
        seen |= own
        expected[doc_id] = bytes(b for b, gone in zip(data, covered) if not gone)
    found = suffix_dedup.removed_spans(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert suffix_dedup.removed_spans(nothing).count() == 0


def test_samples_of_long_strings_spread_over_the_key_space():
    """One part of the keys must not hold many times what the others do."""
    rng = random.Random(11)
    group = pa.table({"doc_id": range(20), "text": [sentence(rng, 2000) for _ in range(20)]})
    keys, _ = suffix_dedup.Block(group, pa.table({"part": [], "answer": []})).samples()
    parts = np.bincount((keys >> np.uint64(60)).astype(int), minlength=16)
    assert parts.max() < 1.3 * parts.mean()


def test_shared_passages_are_removed_once(docs, rows, nothing):
    found = {r.doc_id: r for r in chunk_dedup.drop_repeats(docs).collect() if r.doc_id is not None}
    texts = by_id(rows)
    assert found[34].text == texts[34] and found[1].text == texts[1]
    assert found[30].text == "" and found[31].text == ""
    assert found[35].removed_bytes > 150 and len(found[35].text) > 90 * 3
    assert found[36].text is None
    assert chunk_dedup.drop_repeats(nothing).count() == 0


def test_passages_of_fifty_words_go_as_a_whole(spark):
    """Made-up texts that each share 51 words with one other, and nothing else."""
    rng = random.Random(11)
    texts, alone = [], {}
    for i in range(0, 600, 2):
        passage, before, after = sentence(rng, 51), sentence(rng, 30), sentence(rng, 30)
        texts += [(i, f"{sentence(rng, 20)} {passage} {sentence(rng, 20)}"), (i + 1, f"{before} {passage} {after}")]
        alone |= {i: texts[-2][1], i + 1: f"{before}  {after}"}
    found = chunk_dedup.drop_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in found} == alone


def test_passages_without_white_space_are_found(spark):
    """Made-up strings of Chinese characters and of letters, with a shared part in the middle."""
    rng = random.Random(12)
    texts, alone = [], {}
    for i, letters in enumerate(("".join(map(chr, range(0x4E00, 0x5E00))), "abcdefghijklmnopqrstuvwxyz();=")):
        some = lambda n: "".join(rng.choices(letters, k=n))
        passage, before, after = some(200), some(90), some(90)
        texts += [(2 * i, some(70) + passage + some(70)), (2 * i + 1, before + passage + after)]
        alone |= {2 * i: texts[-2][1], 2 * i + 1: before + after}
    found = chunk_dedup.drop_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in found} == alone


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(docs, rows, nothing, size, percent):
    sets = {}
    for doc_id, text in by_id(rows).items():
        split = text.lower().split()
        n = min(size, len(split))
        sets[doc_id] = {tuple(split[i : i + n]) for i in range(len(split) - n + 1)} if split else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = shingle_join.similar_documents(docs, size, percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert shingle_join.similar_documents(nothing, size, percent / 100).count() == 0


def test_large_groups_are_compared_in_pieces(spark, monkeypatch):
    """Made-up near copies of two texts, and longer and shorter ones that link to some of them only."""
    monkeypatch.setattr(shingle_join, "GROUP_ROWS", 12)
    rng = random.Random(8)
    texts = []
    for base in (sentence(rng, 100).split(), sentence(rng, 130).split()):
        for n in range(45):
            edited = [*base]
            edited[rng.randrange(len(base))] = f"edit{n}"
            texts.append(" ".join(edited[: len(base) - rng.choice((0, 0, 0, 9, 17, 25, 32))]))
    sets = [{tuple(t.split()[i : i + 3]) for i in range(len(t.split()) - 2)} for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a + 1, len(sets)):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = shingle_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 3, 0.9).collect()
    assert [r.component_id for r in sorted(found)] == group
    assert len(set(group)) > 2


def test_signature_tree_connects_every_similar_pair():
    rng = np.random.default_rng(1)
    base = [np.unique(rng.integers(0, 2**63, 300, dtype=np.uint64)) for _ in range(40)]
    sets = [np.sort(rng.permutation(b)[: rng.integers(270, 301)]) for b in base for _ in range(5)]
    links = shingle_join.tree_links(sets, 0.9)
    group = list(range(len(sets)))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
                assert group[a] == group[b]


@pytest.mark.parametrize("block_values", [1 << 22, 900])
def test_nearest_vectors(spark, block_values):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 32))
    x = centres[rng.integers(0, 20, 1500)] + 0.4 * rng.normal(size=(1500, 32))
    x[7] = x[8]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [None] * 32)]
    vectors = spark.createDataFrame(data, "id bigint, vector array<double>")
    found = vector_search.nearest(vectors, vectors.where("id % 50 = 0"), 10, block_values=block_values).collect()
    for q in range(0, 1500, 50):
        scores = (x * x[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10].tolist()
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert [r.vec_id for r in mine] == best
        assert np.allclose([r.score for r in mine], [scores[r.vec_id] for r in mine])
    assert vector_search.nearest(vectors.limit(0), vectors.limit(0), 10).count() == 0


def test_small_tables_give_all_vectors(spark):
    """Fewer rows than asked for: each query gets all others, however far."""
    x = np.random.default_rng(5).normal(size=(15, 64))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id bigint, vector array<double>")
    found = vector_search.nearest(vectors, vectors, 20).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(a, b) for a in range(15) for b in range(15) if a != b}


def test_long_vectors_at_wide_angles_are_found(spark):
    """The largest products come from rows that are long, not from those that point the same way."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 64))
    x[:300] = x[0] + 0.1 * x[:300]
    x[300:] *= 40
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id bigint, vector array<double>")
    found = vector_search.nearest(vectors, vectors.where("id < 20"), 20).collect()
    for q in range(20):
        scores = x @ x[q]
        scores[q] = -np.inf
        assert [r.vec_id for r in sorted(found) if r.query_id == q] == np.argsort(-scores)[:20].tolist()


def test_packing_places_every_token_once(docs, rows, nothing):
    packed = packing.pack(docs, F.size(words(F.col("text"))), (64, 128, 256)).collect()
    assert sum(r.n_tokens for r in packed) == sum(len((r[1] or "").split()) for r in rows)
    filled = collections.defaultdict(list)
    for r in packed:
        assert (r.sequence_id is None) == (r.n_tokens == 0)
        if r.n_tokens:
            filled[r.sequence_id, r.sequence_length].append((r.position, r.n_tokens))
    assert len({i for i, _ in filled}) == len(filled)
    for (_, length), pieces in filled.items():
        at = 0
        for position, n in sorted(pieces):
            assert position == at
            at += n
        assert at <= length and (length == 64 or at > length // 2)
    assert packing.pack(nothing, F.size(words(F.col("text")))).count() == 0


def test_context_tree_predicts_and_counts(docs, rows, nothing):
    found = {r.doc_id: r for r in context_tree.score(docs, "doc_id % 5 != 1").collect()}
    texts = by_id(rows)
    assert set(found) == set(texts)
    counts = collections.Counter(w for i, t in texts.items() if i % 5 != 1 for w in [*t.lower().split(), "\n"])
    counts.update([*texts[0].lower().split(), "\n"])  # the row that stands twice
    assert all(r.train_tokens == sum(counts.values()) for r in found.values())
    assert all(r.n_known == sum(w in counts for w in [*texts[i].lower().split(), "\n"]) for i, r in found.items())
    assert found[42].score / found[42].n_tokens > found[1].score / found[1].n_tokens
    assert context_tree.score(nothing, "doc_id % 5 != 1").count() == 0


def test_code_lengths_are_probabilities():
    """Over all 256 next bytes, the probabilities add up to one."""
    rng = np.random.default_rng(3)
    learned = np.unique(context_tree.grams([bytes(rng.integers(97, 103, 5000, dtype=np.uint8))]), return_counts=True)
    short = context_tree.short_contexts(np.split(np.concatenate(context_tree.short_counts(*learned)), np.cumsum([1 << 16, *(1 << (15 - bit) for bit in range(7))])))
    for before in (b"abcab", b"zzabc", b"zzzzz"):
        asked = np.array([int.from_bytes(before + bytes([b]), "big") for b in range(256)], np.uint64)
        g = np.union1d(learned[0], asked)
        n = np.zeros(len(g))
        n[np.searchsorted(g, learned[0])] = learned[1]
        chances = 10 ** context_tree.log_chances(g, n, short)[np.searchsorted(g, asked)]
        assert abs(chances.sum() - 1) < 1e-9


def test_every_context_has_counts_of_its_own(spark):
    """Random made-up texts with very many contexts, against a plain tree of counts."""
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=4000)) for _ in range(12)]
    decisions = lambda t: ((t[i - 5 : i], f"{t[i]:08b}") for i in range(5, len(t)))
    whole = [b"\n" * 5 + t.encode() + b"\n" for t in texts]
    counts = collections.defaultdict(lambda: [0, 0])
    for text in whole[1:]:
        for before, bits in decisions(text):
            for depth in range(6):
                for k in range(8):
                    counts[before[5 - depth :], bits[:k]][int(bits[k])] += 1
    longer, weight = collections.Counter(), {}
    for (context, bits), (zeros, ones) in sorted(counts.items(), key=lambda x: -len(x[0][0])):
        code = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        weight[context, bits] = 1.0
        if len(context) < 5:
            both = np.logaddexp(code, longer[context, bits]) - math.log(2)
            weight[context, bits], code = math.exp(code - math.log(2) - both), both
        if context:
            longer[context[1:], bits] += code
    expected = 0.0
    for before, bits in decisions(whole[0]):
        for k in range(8):
            p = None
            for depth in reversed(range(6)):
                node = before[5 - depth :], bits[:k]
                if node in weight:
                    zeros, ones = counts[node]
                    own = (ones + 0.5) / (zeros + ones + 1)
                    p = own if p is None else weight[node] * own + (1 - weight[node]) * p
            expected += math.log10(p if bits[k] == "1" else 1 - p)
    found = context_tree.score(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), "doc_id > 0")
    assert found.where("doc_id = 0").first().score == pytest.approx(expected, abs=0.01)


def test_languages(spark, docs, nothing):
    """Made-up words from letters that each language prefers."""
    rng = random.Random(4)
    letters = {"en": "thewkyaon", "de": "schungeri", "fr": "eauxoilet", "es": "osadelrin"}
    texts = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(40)), lang) for i, lang in enumerate(list(letters) * 40)]
    labelled = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    model = language_id.fit(labelled.where("doc_id % 3 != 1"))
    found = language_id.identify(labelled.where("doc_id % 3 = 1"), model, F.col("lang")).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    odd = {r.doc_id: r for r in language_id.identify(docs, model, F.col("doc_id")).collect()}
    assert odd[36].lang_pred == odd[38].lang_pred == "und" and 0 <= odd[1].score <= 1
    assert language_id.identify(docs.limit(1), language_id.fit(nothing)).first().lang_pred == "und"


def test_many_copies_leave_other_texts_in_the_sample(spark, monkeypatch):
    """Made-up labelled texts: one of them stands there five hundred times."""
    texts = [(f"word{i} and more", "en") for i in range(20)] + [("der eine text", "de")] * 500 + [("ein anderer text", "de")]
    learned = []
    monkeypatch.setattr(language_id, "train", lambda x, lang: learned.extend(lang))
    language_id.fit(spark.createDataFrame(texts, "text string, lang string"), per_language=100)
    assert collections.Counter(learned) == {"en": 20, "de": 2}


def test_url_rules_and_judgement(spark):
    urls = [f"http://a{i}.org/en/{i + 20}" for i in range(60)] + [f"https://b{i}.com/de/{i}" for i in range(60)]
    urls += ["http://Example.ORG/es/1?x", "http://x.example.org/en/19#y", "http://x.net/en/25", "http://x.net/de/25", "http://notorg/", "http://a.org", None, "mailto:me", ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {urls[r.page_id]: r for r in url_filter.judge_urls(pages, F.col("url"), F.col("page_id")).collect()}
    row = found["http://Example.ORG/es/1?x"]
    assert (row.host, row.path, row.rule, row.verdict) == ("example.org", "/es/1", "example.org/es/", "block")
    assert found["http://x.example.org/en/19#y"].rule == "example.org/en/1"
    assert found["http://x.net/en/25"].verdict == "allow" and found["http://x.net/de/25"].verdict == "block"
    assert found["http://notorg/"].rule is None and found["http://a.org"].rule is None
    assert (found[None].host, found["mailto:me"].path, found[None].verdict) == ("", "", "block")


def test_mixing_reaches_the_targets(spark, docs, nothing):
    rng = random.Random(6)
    texts = [(i, sentence(rng, 50) + (" rude" * 3 if i % 4 == 0 else ""), i) for i in range(400)]
    made = spark.createDataFrame(texts, "doc_id bigint, text string, copies int")
    labels = spark.createDataFrame([(i, "toxic" if i % 4 == 0 else "good") for i in range(0, 400, 3)], "doc_id bigint, domain string")
    mixed = mixing.mix(made, labels, {"good": 1.0, "toxic": 0.0})
    assert mixed.columns == made.columns
    ids = [r.doc_id for r in mixed.collect()]
    assert {i for i in range(400) if i % 4} == set(ids)
    assert mixing.mix(docs, labels.limit(0), {"good": 1.0}).count() == docs.count()
    assert mixing.mix(nothing, labels, {"good": 1.0}).count() == 0


@pytest.mark.parametrize("toxic_share", [0.4, 0.24])
def test_copies_hold_the_target_tokens(spark, toxic_share):
    """A quarter of the tokens is toxic: once they are to double, once to shrink by less than a whole copy is worth."""
    rng = random.Random(8)
    texts = [(i, sentence(rng, 50) + (" rude" * 3 if i % 4 == 0 else " fine" * 3)) for i in range(1200)]
    made = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, "toxic" if i % 4 == 0 else "good") for i in range(0, 1200, 3)], "doc_id bigint, domain string")
    mixed = mixing.mix(made, labels, {"good": 1 - toxic_share, "toxic": toxic_share}).collect()
    toxic = sum(r.doc_id % 4 == 0 for r in mixed)
    assert {r.doc_id for r in mixed} == set(range(1200))
    assert toxic / len(mixed) == pytest.approx(toxic_share, abs=0.011)


def test_digest_is_of_what_remains(spark, tmp_path):
    text = "a passage that is a good deal longer than fifty bytes, made up for this test"
    spark.createDataFrame([(1, text), (2, "new: " + text)], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in suffix_dedup.run_suffix_dedup(spark, str(tmp_path)).collect()}
    assert (found[2].n_removed, found[2].n_spans) == (len(text), 1)
    assert found[2].kept_sha256 == hashlib.sha256(b"new: ").hexdigest()
