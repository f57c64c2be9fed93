"""Token counts and alignment against the tokenizer libraries themselves, on texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from carelake.llm import token_alignment, token_counts

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SHORT = [None, "", " ", "  ", "'", "it's", "'re", "'r", "\n's", "x  'll\n\n", "a<|endoftext|> b", "<|endoftext|>", "², ½ ①", "नमस्ते दुनिया", "한국어 문장", "語彙を数える", "😀😀 ok", "\x00\x1c\x85\xa0", "a▁b"]


def made_up(n: int) -> list[str]:
    rng = random.Random(5)
    bits = ["'", "s", "re", "ll", "l", " ", "  ", "\n", "\xa0", "a", "aaaa", "12", "!", "--", "<|endoftext|>", "é", "語", "the", "ing", "S"]
    return ["".join(rng.choice(bits) for _ in range(rng.randint(0, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FIRST)


@pytest.fixture(scope="module")
def texts():
    long = " ".join(f"word{i % 700}" for i in range(60_000))
    return [*SHORT, *made_up(300), long, "x" * 5000, *["copy of a text"] * 5]


def frame(spark, texts, extra="n_tokens"):
    return spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], f"doc_id bigint, text string, {extra} int")


def test_counts_equal_the_library(spark, library, texts):
    expected = Counter()
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected[i // 2, len((text or "").encode()), n, n > 512] += 1
    assert Counter(map(tuple, token_counts.count_tokens(frame(spark, texts), FIRST).collect())) == expected
    assert token_counts.count_tokens(frame(spark, texts).limit(0), FIRST).collect() == []


def test_long_texts_are_cut_where_tokens_end(library):
    text = " ".join(made_up(3000))
    parts = list(token_counts.cut_long(text, 500))
    assert "".join(parts) == text and len(parts) > 10
    assert sum(len(library.encode(p).ids) for p in parts) == len(library.encode(text).ids)


def test_counts_stay_right_when_states_are_dropped(library, monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT", 50)
    monkeypatch.setattr(token_counts, "GROUP", 200)
    with open(FIRST, encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read())
    texts = made_up(200)
    assert counter.count(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def aligned_one_by_one(library, pieces, text):
    """Groups and links of a text, found by walking both encodings side by side."""
    bytes_of = token_counts.byte_of_sign()
    a = library.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    a_bytes = [bytes(bytes_of[c] for c in library.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in map(pieces.id_to_piece, b)]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return 0, 0, [], []
    a_end, b_end = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
    groups, links, i, j = [], [], 0, 0
    begin = (0, 0)
    while i < len(a):
        links.append((a[i], b[j]))
        x, y = a_end[i], b_end[j]
        i, j = i + (x <= y), j + (y <= x)
        if x == y:
            groups.append(",".join(map(str, a[begin[0] : i])) + "|" + ",".join(map(str, b[begin[1] : j])))
            begin = i, j
    return len(a), len(b), groups, links


def test_alignment_equals_a_walk_along_both_encodings(spark, texts, monkeypatch):
    library = Tokenizer.from_file(FIRST)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=SECOND)
    found = [aligned_one_by_one(library, pieces, t or "") for t in texts]
    counts = Counter(link for *_, links in found for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    expected = Counter(
        (
            i // 2, n_a, n_b, len(groups), len(links),
            sum(counts[link] == most[link[1]] for link in links),
            sum(counts[link] for link in links),
            sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for i, (n_a, n_b, groups, links) in enumerate(found)
    )
    monkeypatch.setattr(token_alignment, "BLOCK_SIZE", 4000)
    monkeypatch.setattr(token_alignment, "GROUP", 1500)
    docs = frame(spark, texts, "n_a").repartition(3)
    assert Counter(map(tuple, token_alignment.align_tokens(docs, FIRST, SECOND).collect())) == expected
    assert token_alignment.align_tokens(docs.limit(0), FIRST, SECOND).collect() == []


def test_shared_ends_are_all_found():
    rng = np.random.default_rng(1)
    for _ in range(200):
        size = rng.integers(2, 300)
        a, b = (np.unique(np.append(rng.integers(1, size + 1, rng.integers(1, size)), size)) for _ in range(2))
        found = token_alignment.shared_ends(a, b, np.array([len(a) - 1]))
        assert a[found].tolist() == np.intersect1d(a, b).tolist()
