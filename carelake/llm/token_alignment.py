"""Alignment of the tokens that two tokenizers make of the same text.

Both encodings of a text cover the same bytes. Where a token of each ends at
the same byte, the text can be cut without cutting a token. Such cuts are
found by divide and conquer: an end of the first tokenizer near the middle of
an interval is looked up among the ends of the second by bisection, and both
halves are treated in the same way. An interval without a shared end inside is
a group: the smallest piece of text that both encode by itself. All intervals
of a block of texts are halved together.

Tokens of the two sides are linked where their bytes overlap. How often two
ids are linked in the whole corpus tells which ids stand for each other, for
example to carry embeddings over to a new vocabulary. Texts are encoded in
blocks; a block hands on each of its distinct id pairs once, and gets back
their corpus counts.

Edge cases: null and empty texts have no tokens, nor have texts whose tokens
do not give back their bytes (such as those that a tokenizer normalises): all
their numbers are 0 and their digest is empty. Repeated rows count each, and
an empty table gives an empty result. Special tokens in a text are plain text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.blocks import pack, unpack
from carelake.llm.common import kept_by_worker, runs_in_tasks, stored, table
from carelake.llm.token_counts import byte_of_sign, cut_long

runs_in_tasks(__name__)

#: Characters of text in a block, those that are aligned together, and those of a long text that are encoded at a time.
BLOCK_SIZE, GROUP, PART = 8 << 20, 1 << 19, 1 << 19
#: How byte-level BPE splits text before it merges: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bits of an id in the key of a pair.
ID_BITS = 24


class ByteLevel:
    """A byte-level BPE file. Its ids must rise in the order of its merges, which is how such files are made."""

    def __init__(self, file: str):
        model, sign = json.loads(file)["model"], byte_of_sign()
        ranks = {bytes(sign[c] for c in token): i for token, i in model["vocab"].items()}
        made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if made != sorted(made) or made[0] < 256:
            raise ValueError("the ids of this tokenizer do not follow the order of its merges")
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, text: str) -> list[int]:
        """The ids of a text that starts with a space."""
        return self.encoding.encode_ordinary(text)


class Pieces:
    """A sentencepiece model that puts a space before every text."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.bytes = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]

    def encode(self, text: str) -> list[int]:
        """The ids of a text that starts with a space, which the model adds by itself."""
        return self.model.encode(text[1:], num_threads=1)


def shared_ends(a: np.ndarray, b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of the rising ends ``a`` are among the rising ends ``b``. Those at ``last`` are known to be; they bound the first intervals."""
    is_shared = lambda at: b[np.searchsorted(b, a[at])] == a[at]
    low, high = np.append(0, last[:-1] + 1), last
    found = [last]
    while True:
        # An interval's inner ends are those from low up to high - 1.
        wide = low < high
        low, high = low[wide], high[wide]
        if not len(low):
            return np.sort(np.concatenate(found))
        middle = (low + high) // 2
        cut = np.full(len(low), -1)
        for step in (0, 1, -1, 2, -2):
            at = np.flatnonzero((cut < 0) & (middle + step >= low) & (middle + step < high))
            at = at[is_shared(middle[at] + step)]
            cut[at] = middle[at] + step
        far = np.flatnonzero((cut < 0) & (high - low > 3))
        if len(far):
            # Nothing near the middle: the whole interval is searched for the end nearest to it.
            size = (high - low)[far]
            first = np.cumsum(size) - size
            at = np.arange(size.sum()) + np.repeat(low[far] - first, size)
            away = at - np.repeat(middle[far], size)
            rank = np.minimum.reduceat(np.where(is_shared(at), 2 * np.abs(away) + (away < 0), 2 * len(a) + 2), first)
            hit = rank < 2 * len(a) + 2
            cut[far[hit]] = middle[far[hit]] + np.where(rank[hit] % 2, -(rank[hit] // 2), rank[hit] // 2)
        low, high, cut = low[cut >= 0], high[cut >= 0], cut[cut >= 0]
        found.append(cut)
        low, high = np.concatenate((low, cut + 1)), np.concatenate((cut, high))


class Aligner:
    """Encodes texts with both tokenizers and aligns their tokens."""

    def __init__(self, first: str, second: bytes):
        self.sides = ByteLevel(first), Pieces(second)
        self.sizes = [np.array([len(t) for t in side.bytes]) for side in self.sides]
        # An id as written in a group's text: before another id of its side, and as the last of its side.
        self.names = np.array([f"{i}{mark}" for side, marks in zip(self.sides, (",|", ",;")) for mark in marks for i in range(len(side.bytes))], object)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both sides, or none where one does not give back the text's bytes."""
        ids = ([], [])
        for part in cut_long(" " + text, PART) if text else ():
            for side, found in zip(self.sides, ids):
                new = side.encode(part)
                if b"".join(map(side.bytes.__getitem__, new)) != part.encode():
                    return np.zeros(0, np.int64), np.zeros(0, np.int64)
                found += new
        return np.array(ids[0], np.int64), np.array(ids[1], np.int64)

    def align(self, texts: list[str | None]) -> tuple[dict[str, list], np.ndarray]:
        """Counts and digest of the groups of every text, and the linked ids of all texts in order, as keys of pairs."""
        ids = [self.encode(t) for t in texts]
        n_a, n_b = (np.array([len(pair[side]) for pair in ids], np.int64) for side in (0, 1))
        a, b = (np.concatenate([pair[side] for pair in ids]) for side in (0, 1))
        out = {"n_a": n_a, "n_b": n_b, "n_groups": np.zeros_like(n_a), "n_links": np.zeros_like(n_a), "groups_sha256": [""] * len(ids)}
        if not len(a):
            return out, np.zeros(0, np.int64)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        full = np.flatnonzero(n_a)
        text_end = np.cumsum(n_a)[full] - 1
        last_a = shared_ends(ends_a, ends_b, text_end)
        last_b = np.searchsorted(ends_b, ends_a[last_a])
        out["n_groups"][full] = np.diff(np.searchsorted(last_a, text_end, "right"), prepend=0)

        # Groups as text: the ids of a group's first side, then those of its second.
        name_a, name_b = a.copy(), b + 2 * len(self.sizes[0])
        name_a[last_a] += len(self.sizes[0])
        name_b[last_b] += len(self.sizes[1])
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))] = name_a
        names[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = name_b
        words, at = self.names[names].tolist(), 0
        for i in full.tolist():
            size = int(n_a[i] + n_b[i])
            out["groups_sha256"][i] = sha256("".join(words[at : at + size])[:-1].encode()).hexdigest()
            at += size

        # Between two neighbouring ends of any side, one token of each side overlaps.
        ends = np.union1d(ends_a, ends_b)
        out["n_links"][full] = np.diff(np.searchsorted(ends, ends_a[text_end], "right"), prepend=0)
        return out, b[np.searchsorted(ends_b, ends)] << ID_BITS | a[np.searchsorted(ends_a, ends)]


DOCUMENT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
BLOCK = f"block bigint, documents array<struct<{DOCUMENT.replace(' ', ':')}>>, pairs array<struct<pair:bigint,n:bigint>>, links binary".replace(",:", ", ")


def aligned_blocks(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Blocks of aligned documents: their own numbers, the distinct linked ids with their counts, and which of these every link is."""
    with open(first, encoding="utf-8") as f, open(second, "rb") as g:
        shared = docs.sparkSession.sparkContext.broadcast({"first": f.read(), "second": g.read()})
    number = pa.int64()
    document = pa.struct([("doc_id", number), ("n_a", number), ("n_b", number), ("n_groups", number), ("n_links", number), ("groups_sha256", pa.string())])
    pair = pa.struct([("pair", number), ("n", number)])

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, int]]:
        """Ids and texts to align together, and the number of the block that they belong to."""
        ids, texts, size, total = [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= GROUP:
                    yield ids, texts, total // BLOCK_SIZE
                    ids, texts, size, total = [], [], 0, total + size
        if ids:
            yield ids, texts, total // BLOCK_SIZE

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept_by_worker(shared, Aligner)
        for i, groups in groupby(gathered(batches), key=lambda group: group[2]):
            ids, numbers, links = [], {}, []
            for group_ids, texts, _ in groups:
                ids += group_ids
                found, linked = aligner.align(texts)
                links.append(linked)
                for name, values in found.items():
                    numbers.setdefault(name, []).extend(values)
            pairs, which, n = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
            rows = pa.StructArray.from_arrays([pa.array(ids, number), *(pa.array(v) for v in numbers.values())], fields=list(document))
            counted = pa.StructArray.from_arrays([pa.array(pairs), pa.array(n)], fields=list(pair))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([TaskContext.get().partitionId() << 32 | i], number),
                    pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                    pa.ListArray.from_arrays(pa.array([0, len(counted)], pa.int32()), counted),
                    pa.array([pack(which)], pa.binary()),
                ],
                ["block", "documents", "pairs", "links"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(align, BLOCK)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(pair, links, best): how often two ids are linked in the corpus, and whether no id is linked to the second more often."""
    counts = blocks.select(F.inline("pairs")).groupBy("pair").agg(F.sum("n").alias("links"))
    second = F.shiftright("pair", ID_BITS).alias("second")
    most = counts.groupBy(second).agg(F.max("links").alias("most"))
    return counts.withColumn("second", second).join(most, "second").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per document, how the tokens of two tokenizers align and how usual their links are in the corpus.

    ``first`` is a byte-level BPE file, ``second`` a sentencepiece model. Returns
    the tokens of each (``n_a``, ``n_b``), groups and links; ``n_best``, the links to the id that
    the second side's id is linked to most often; ``count_sum``, the corpus counts of
    all links, added up; and a digest of the groups.
    """
    blocks = stored(aligned_blocks(docs, first, second), "aligned")
    places = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", F.col("pair.pair").alias("pair"))
    told = places.join(pair_counts(blocks), "pair").select(F.col("block").alias("told"), "place", "links", "best")

    def judge(block: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["place"].to_numpy())
        which = unpack(block["links"][0].as_py()).astype(np.int64)
        documents = block["documents"].combine_chunks().flatten()
        ends = np.cumsum(documents.field("n_links").to_numpy())
        columns = {name: documents.field(name) for name in documents.type.names}
        for name, source in (("n_best", "best"), ("count_sum", "links")):
            value = known[source].to_numpy()[order].astype(np.int64)
            columns[name] = pa.array(np.diff(np.append(0, np.cumsum(value[which]))[ends], prepend=0))
        return pa.table(columns)

    judged = blocks.select("block", "documents", "links").groupBy("block").cogroup(told.groupBy("told"))
    return judged.applyInArrow(judge, f"{DOCUMENT}, n_best bigint, count_sum bigint").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def run_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two public tokenizers align on every document."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
