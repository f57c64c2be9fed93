"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions. For each decision, and for every context of
0 to ``DEPTH`` preceding bytes, the model keeps how often 0 and 1 followed in
the training texts. A Krichevsky-Trofimov estimate turns the two counts into a
probability, and context-tree weighting mixes the estimates of all depths:
each node weighs its own estimate against its longer contexts by how well
either coded the training texts. The sum over a text's decisions is its code
length.

Counts are exact, for every context of all training texts, and stay dealt out:
each block of documents sends its distinct runs of ``DEPTH`` + 1 bytes to the
parts of the key space and gets back how likely the last byte of each is. A
part holds all runs whose last two context bytes are the same, and with them
the whole tree below; only the contexts of 0 and 1 bytes are put together from
all parts. A context that training never met adds nothing to the next shorter.

Texts are scored as their words, A-Z lower-cased, one blank between words and
a line feed as the end. Beside the model's score stands that of single word
frequencies, from exact counts over all training texts.

Edge cases: null and empty texts are scored as an end alone. Rows without a
doc_id are left out. Without training texts every decision has probability
one half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.blocks import ANSWERED, SENT, answer, in_blocks, joined_answers, pack, parts_of, split_keys, unpack
from carelake.llm.common import runs_in_tasks, stored, table

runs_in_tasks(__name__)

DEPTH = 5
#: Spreads the last two context bytes over the parts; odd, so that no two pairs meet.
SPREAD = 0x9E37
#: Answers are -log10 of a probability in steps of 1 / SCALE.
SCALE = 1 << 20
#: Bytes of text sorted at a time, few enough to stay in a processor's cache.
BATCH_BYTES = 1 << 20
END = b"\n"


def tokens_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def spelled(tokens: list[bytes]) -> bytes:
    """What is scored of a text: its words with one blank between them, then the end."""
    return b" ".join(tokens[:-1]) + END


def grams(texts: list[bytes]) -> np.ndarray:
    """Each byte of the texts together with the DEPTH (an odd number) bytes before it; line feeds stand before a text."""
    data = np.frombuffer(b"".join(END * DEPTH + t for t in texts), np.uint8).astype(np.uint64)
    pairs = data.copy()
    pairs[1:] |= data[:-1] << np.uint64(8)
    g = pairs.copy()
    for k in range(2, DEPTH + 1, 2):
        g[k:] |= pairs[:-k] << np.uint64(8 * k)
    ends = np.cumsum([len(t) + DEPTH for t in texts])
    real = np.ones(len(data), bool)
    for k in range(DEPTH):
        real[np.concatenate(([0], ends[:-1])) + k] = False
    return g[real]


def keys_of(g: np.ndarray) -> np.ndarray:
    """Grams as 64-bit keys that begin with the two bytes before the last one, spread."""
    pair = ((g >> np.uint64(8)) & np.uint64(0xFFFF)) * np.uint64(SPREAD) & np.uint64(0xFFFF)
    return pair << np.uint64(48) | (g >> np.uint64(24)) << np.uint64(24) | (g & np.uint64(255)) << np.uint64(16)


def grams_of(keys: np.ndarray) -> np.ndarray:
    pair = (keys >> np.uint64(48)) * np.uint64(pow(SPREAD, -1, 1 << 16)) & np.uint64(0xFFFF)
    return (keys >> np.uint64(24) & np.uint64(0xFFFFFF)) << np.uint64(24) | pair << np.uint64(8) | (keys >> np.uint64(16)) & np.uint64(255)


def distinct_keys(texts: list[bytes]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The sorted distinct keys of all grams; for each batch of texts its own keys, and for each byte which key and which text it has."""
    found, at = [], 0
    while at < len(texts):
        to, size = at, 0
        while to < len(texts) and size <= BATCH_BYTES and to - at < 1 << 16:
            size += len(texts[to])
            to += 1
        # The text's number fits below the key, so that plain sorting keeps the two together.
        number = np.repeat(np.arange(to - at, dtype=np.uint64), [len(t) for t in texts[at:to]])
        both = np.sort(keys_of(grams(texts[at:to])) | number)
        key = both >> np.uint64(16)
        new = np.concatenate(([True], key[1:] != key[:-1]))
        found.append((key[new] << np.uint64(16), np.cumsum(new, dtype=np.int32) - 1, (both & np.uint64(0xFFFF)).astype(np.int32) + at))
        at = to
    every = np.sort(np.concatenate([own for own, _, _ in found]))
    return every[np.concatenate(([True], every[1:] != every[:-1]))], found


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _code(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _weighed(code: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of what nodes coded, mixed with that of their longer contexts, and the weight of their own estimate."""
    both = np.logaddexp(code, longer) - math.log(2)
    return both, np.exp(code - math.log(2) - both)


def levels_of(g: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For contexts of DEPTH to 2 bytes: the distinct grams, their counts, and where those of the level before went."""
    levels = []
    for depth in reversed(range(2, DEPTH + 1)):
        g, up = np.unique(g & np.uint64((1 << 8 * depth + 8) - 1), return_inverse=True)
        n = np.bincount(up, n)
        levels.append((g, n, up))
    return levels


def nodes_of(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]], bit: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per level, for the nodes that decide one bit (7 first): count, probability of a one, weight, log-probability, first gram; and each gram's node."""
    code = first = None
    for g, n, up in levels:
        node = g >> np.uint64(bit + 1)  # sorted, as the grams are
        new = np.concatenate(([True], node[1:] != node[:-1]))
        group = np.cumsum(new) - 1
        total, ones = np.bincount(group, n), np.bincount(group, n * (g >> np.uint64(bit) & np.uint64(1)))
        own, weight = _code(total - ones, ones), np.ones(len(total))
        if code is not None:
            own, weight = _weighed(own, np.bincount(group[up[first]], code, len(total)))
        code, first = own, np.flatnonzero(new)
        yield total, (ones + 0.5) / (total + 1), weight, code, first, group


def short_counts(g: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """What a part adds to the contexts of one byte: counts by context and byte, and for each bit the log-probabilities of the longer contexts."""
    levels = levels_of(g, n)
    pairs, counts, _ = levels[-1]
    pairs = (pairs & np.uint64(0xFFFF)).astype(np.int64)
    out = [np.bincount(pairs, counts, 1 << 16)]
    for bit in range(8):
        *_, (_, _, _, code, first, _) = nodes_of(levels, bit)
        out.append(np.bincount(pairs[first] >> (bit + 1), code, 1 << (15 - bit)))
    return out


def short_contexts(sums: list[np.ndarray]) -> list[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """For each bit, count, probability of a one and weight of the nodes of one context byte, then of none."""
    model = []
    for bit in range(8):
        nodes, longer = [], sums[bit + 1]
        for counts in (sums[0], sums[0].reshape(256, 256).sum(axis=0)):
            zeros, ones = counts.reshape(-1, 2, 1 << bit).sum(axis=2).T
            code, weight = _weighed(_code(zeros, ones), longer)
            nodes.append((zeros + ones, (ones + 0.5) / (zeros + ones + 1), weight))
            longer = code.reshape(256, -1).sum(axis=0) if len(nodes) == 1 else None
        model.append(nodes)
    return model


def log_chances(g: np.ndarray, n: np.ndarray, short: list[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]) -> np.ndarray:
    """log10 probability of each gram's last byte after the others. ``g`` holds all grams of a part, those that training never met with a count of 0."""
    levels, out = levels_of(g, n), np.zeros(len(g))
    for bit in range(8):
        p, met, at = np.full(len(g), 0.5), np.zeros(len(g), bool), np.arange(len(g))

        def mix(total, chance, weight, node):
            nonlocal p, met
            seen, own, w = total[node] > 0, chance[node], weight[node]
            p = np.where(seen, np.where(met, w * own + (1 - w) * p, own), p)
            met = met | seen

        for (_, _, up), (total, chance, weight, _, _, group) in zip(levels, nodes_of(levels, bit)):
            at = up[at]
            mix(total, chance, weight, group[at])
        for nodes, mask in zip(short[bit], (0xFFFF, 0xFF)):
            mix(*nodes, ((g & np.uint64(mask)) >> np.uint64(bit + 1)).astype(np.int64))
        out += np.log10(np.where(g >> np.uint64(bit) & np.uint64(1) == 1, p, 1 - p))
    return out


def _gathered(group: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """A part's keys by block, its distinct grams, their counts over all blocks, and which gram each key is."""
    keys = [unpack(k, True) for k in group["keys"].to_pylist()]
    known, which = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpack(v[0]) for v in group["values"].to_pylist()])
    return keys, grams_of(known), np.bincount(which, counts.astype(float)), which


def gram_answers(sent: DataFrame) -> DataFrame:
    """For each block and part, -log10 of the probability of each gram sent, times SCALE."""

    def add_up(group: pa.Table) -> pa.Table:
        _, g, n, _ = _gathered(group)
        met = n > 0
        sums = np.concatenate(short_counts(g[met], n[met])) if met.any() else np.zeros(0)
        return pa.table({"sums": pa.array([zstandard.ZstdCompressor(3).compress(sums.tobytes())], pa.binary())})

    sums = np.zeros((1 << 16) + sum(1 << (15 - bit) for bit in range(8)))
    for row in sent.groupBy("part").applyInArrow(add_up, "sums binary").toLocalIterator():  # of fixed length, and mostly zeros
        part = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["sums"]))
        sums = sums + part if len(part) else sums
    short = short_contexts(np.split(sums, np.cumsum([1 << 16, *(1 << (15 - bit) for bit in range(7))])))

    def decide(group: pa.Table) -> pa.Table:
        keys, g, n, which = _gathered(group)
        answers = np.rint(-log_chances(g, n, short) * SCALE)[which]
        split = np.split(answers, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": group["block"], "part": group["part"], "answer": pa.array(map(pack, split), pa.binary())})

    return sent.groupBy("part").applyInArrow(decide, ANSWERED)


def numbered(tokens: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted keys of a block's distinct tokens; for each token which key and which text it has."""
    coded = pa.array(chain.from_iterable(tokens), pa.binary()).dictionary_encode()
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    order = np.argsort(keys)
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    return keys[order], place[coded.indices.to_numpy()], np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])


def score(docs: DataFrame, training: str) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score for every document.

    ``training`` is a SQL condition on doc_id that says which documents to learn from.
    """
    blocks = in_blocks(docs).withColumn("learn", F.coalesce(F.expr(training), F.lit(False)))
    parts = parts_of(blocks)

    def count(group: pa.Table) -> pa.Table:
        tokens = [tokens_of(t) for t in group["text"].to_pylist()]
        block, learn = group["block"][0].as_py(), group["learn"].to_numpy().astype(float)
        keys, which, number = numbered(tokens)
        by_word = split_keys(block, parts, keys, np.bincount(which, learn[number], len(keys)))
        keys, batches = distinct_keys([spelled(t) for t in tokens])
        met = np.zeros(len(keys))
        for own, which, number in batches:
            met[np.searchsorted(keys, own)] += np.bincount(which, learn[number])
        by_gram = split_keys(block, parts, keys, met)
        by_gram = by_gram.set_column(1, "part", pc.add(by_gram["part"], pa.scalar(parts, pa.int32())))  # numbered after those of the words
        return pa.concat_tables([by_word, by_gram])

    def total(which: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, list[int]]:
        sums = np.bincount(which, values[0].astype(float)).astype(np.int64)
        return sums[which], [int((sums > 0).sum()), int(sums.sum())]

    sent = stored(blocks.groupBy("block").applyInArrow(count, SENT), "words-and-grams")
    counted = stored(answer(sent.where(F.col("part") < parts), total), "word-counts")
    totals = [unpack(r["answer"]) for r in counted.where("block = -1").collect()]  # one short row per part
    distinct, trained = (int(sum(t[i] for t in totals)) for i in (0, 1))

    def scored(group: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = [tokens_of(t) for t in group["text"].to_pylist()]
        _, which, number = numbered(tokens)
        of_word = pc.less(answers["part"], parts)
        c = joined_answers(answers.filter(of_word)).astype(float)
        per_text = lambda of_key: np.bincount(number, of_key[which], len(tokens))
        n_known, base = per_text(c > 0), per_text(np.log10((c + 0.5) / (trained + 0.5 * (distinct + 1))))
        keys, batches = distinct_keys([spelled(t) for t in tokens])
        chances, tree = joined_answers(answers.filter(pc.invert(of_word))) / -SCALE, np.zeros(len(tokens))
        for own, gram, text in batches:
            tree += np.bincount(text, chances[np.searchsorted(keys, own)][gram], len(tokens))
        return pa.table(
            {
                "doc_id": group["doc_id"],
                "n_tokens": pa.array(map(len, tokens), pa.int64()),
                "n_known": pa.array(n_known.astype(np.int64)),
                "train_tokens": pa.array([trained] * len(tokens), pa.int64()),
                "base_score": pa.array(base),
                "score": pa.array(tree),
            }
        )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    answers = counted.where("block >= 0").unionByName(gram_answers(sent.where(F.col("part") >= parts)))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, schema)


def run_context_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them."""
    fold = "crc32(CAST(CAST(doc_id AS string) AS binary)) % 5"
    scores = score(table(spark, folder, "documents").select("doc_id", "text"), f"{fold} != 1")
    return scores.selectExpr("doc_id", f"{fold} = 1 AS held_out", "* EXCEPT (doc_id)")
