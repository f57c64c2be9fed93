"""Removal of passages that documents share, by content-defined chunks.

Texts are cut into chunks where a gear hash of the last ``GEAR`` bytes is small.
The cuts move with the content: words inserted before a passage shift it but
cut it at the same places. Chunks are compared by digest over the whole corpus.
A passage of 50 words nearly always holds a whole chunk, so the text between
the neighbours of shared chunks holds all of it. Only there, every run of
``WINDOW`` words is compared too, which finds the passage's first and last word.

Words are removed where a document with a smaller id holds a run that they are
part of. What is removed in one piece makes up at least ``min_bytes``; shorter
pieces are everyday phrases and stay. Words are what stands between white
space. Chinese, Japanese, Thai, Lao, Burmese and Khmer put none between words:
their characters count as words. So do all characters of a string that is
longer than addresses are (``LONG`` bytes), such as packed code.

Edge cases: null and empty texts come back as they are. A text of fewer words
is one run. Rows that share a doc_id count as one document, so an exact repeat
of a row loses nothing to its twin. Rows without a doc_id are returned
unchanged and do not count as earlier documents. Other columns keep their
values, whatever their names.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carelake.llm.blocks import NOTHING_SENT, SENT, answer, earlier_elsewhere, in_blocks, parts_of, seen_elsewhere, split_keys, unpack
from carelake.llm.common import runs_in_tasks, table

runs_in_tasks(__name__)

WINDOW = 13
LONG = 256
MIN_BYTES = 80
#: Bytes that decide on a cut, and those between two cuts on average.
GEAR, CHUNK = 32, 24
_GEARS = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_BYTES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
#: Number of the first part that answers about runs of words; those before it answer about chunks.
RUNS = 1 << 20


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text's UTF-8 bytes."""
    blank = np.concatenate(([True], (data == 32) | ((data >= 9) & (data <= 13)), [True]))
    starts, stops = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    own = np.zeros(len(data), bool)
    if len(data) and data.max() >= 0xE0:
        # First bytes of kana and Chinese characters; of Thai and Lao, Burmese and Khmer with the second byte.
        second = np.append(data[1:], 0)
        own = (data >= 0xE3) & (data <= 0xE9)
        own |= (data == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
        own |= (data == 0xE1) & ((second >= 0x80) & (second <= 0x82) | (second >= 0x9E) & (second <= 0x9F))
    for a, b in zip(starts[stops - starts > LONG], stops[stops - starts > LONG]):
        own[a:b] = data[a:b] & 0xC0 != 0x80
    if own.any():
        inner = np.union1d(starts, np.flatnonzero(own))
        return inner, np.minimum(np.append(inner[1:], len(data)), stops[np.searchsorted(stops, inner, "right")])
    return starts, stops


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text begin."""
    h = _GEARS[data]
    n = 1
    while n < GEAR:
        h[n:] = h[n:] + (h[:-n] << np.uint32(n))
        n *= 2
    cuts = np.flatnonzero(h[:-1] < (1 << 32) // CHUNK) + 1
    return np.append(0, cuts)


class Text:
    """Words, runs of words and chunks of one text."""

    def __init__(self, data: np.ndarray, power: np.ndarray, inverse: np.ndarray):
        sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * power[: len(data)], dtype=np.uint64))

        def digests(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            key = (sums[last] - sums[first]) * inverse[first]
            key = (key ^ key >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            return key ^ key >> np.uint64(32)

        self.starts, self.ends = word_bounds(data)
        self.first = self.starts[: max(1, len(self.starts) - WINDOW + 1)]
        self.last = self.ends[WINDOW - 1 :] if len(self.ends) >= WINDOW else self.ends[-1:]
        self.runs = digests(self.first, self.last)
        self.begin = chunk_starts(data)
        self.end = np.append(self.begin[1:], len(data))
        self.chunks = digests(self.begin, self.end)

    def near(self, shared: np.ndarray) -> np.ndarray:
        """Which runs lie in a stretch around shared chunks, as far as a passage that holds these may reach."""
        edges = np.zeros(self.end[-1] + 1, np.int32)
        at = np.flatnonzero(shared)
        np.add.at(edges, np.maximum(self.begin[np.maximum(at - 1, 0)] - GEAR, 0), 1)
        np.add.at(edges, self.end[np.minimum(at + 1, len(self.end) - 1)], -1)
        inside = np.append(0, np.cumsum(np.cumsum(edges[:-1]) > 0))
        return inside[self.last] - inside[self.first] == self.last - self.first


class Block:
    """The texts of a block, with what the corpus says about their chunks and runs so far."""

    def __init__(self, group: pa.Table, told: pa.Table):
        self.told = sorted(zip(told["part"].to_pylist(), told["answer"].to_pylist()))
        data = [np.frombuffer(t.encode(), np.uint8) for t in group["text"].to_pylist()]
        power, inverse = (
            np.cumprod(np.append(np.uint64(1), np.full(max(map(len, data)), b, np.uint64))) for b in (_BASE, pow(_BASE, -1, 1 << 64))
        )
        self.texts = [Text(d, power, inverse) for d in data]
        self.ids = group["doc_id"].to_numpy()

    def _answers(self, low: int, high: int) -> np.ndarray:
        found = [unpack(a) for part, a in self.told if low <= part < high]
        return np.concatenate(found) > 0 if found else np.zeros(0, bool)

    def chunks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct chunks, whether several documents of the block hold each, and which of them every chunk is."""
        ids = np.repeat(self.ids, [len(t.chunks) for t in self.texts])
        keys, first, which = np.unique(np.concatenate([t.chunks for t in self.texts]), return_index=True, return_inverse=True)
        return keys, np.bincount(which, ids != ids[first][which]) > 0, which

    def runs(self) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For every text its runs near shared chunks; their documents, the distinct ones, the smallest document of each, and which each is."""
        shared = self._answers(0, RUNS)[self.chunks()[2]]
        split = np.split(shared, np.cumsum([len(t.chunks) for t in self.texts])[:-1])
        near = [np.flatnonzero(t.near(s)) if s.any() else np.zeros(0, np.int64) for t, s in zip(self.texts, split)]
        ids = np.repeat(self.ids, [len(n) for n in near])
        keys, which = np.unique(np.concatenate([t.runs[n] for t, n in zip(self.texts, near)]), return_inverse=True)
        first = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(first, which, ids)
        return near, ids, keys, first, which

    def repeated(self) -> list[np.ndarray]:
        """For every text the runs that an earlier document holds."""
        near, ids, _, first, which = self.runs()
        repeat = (ids > first[which]) | self._answers(RUNS, 1 << 31)[which]
        return [n[r] for n, r in zip(near, np.split(repeat, np.cumsum([len(n) for n in near])[:-1]))]


@F.pandas_udf(StringType())
def _cut(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The text without the given byte spans (start, length, start, length, ...)."""

    def one(value, flat):
        if flat is None:
            return value
        data, kept, at = value.encode(), [], 0
        for start, length in zip(flat[::2], flat[1::2]):
            kept.append(data[at:start])
            at = start + length
        return b"".join([*kept, data[at:]]).decode()

    return pd.Series([one(v, s) for v, s in zip(text, spans)], dtype=object)


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(doc_id, text_id, spans, removed_bytes) for texts with passages that an earlier document holds; ``text_id`` is the text's xxhash64."""
    blocks = in_blocks(docs).where("trim(translate(text, '\\t\\n\\u000B\\f\\r', '     ')) != ''").withColumn("text_id", F.xxhash64("text"))
    parts = parts_of(blocks)

    def send_chunks(group: pa.Table) -> pa.Table:
        return split_keys(group["block"][0].as_py(), parts, *Block(group, NOTHING_TOLD).chunks()[:2])

    def send_runs(group: pa.Table, told: pa.Table) -> pa.Table:
        return split_keys(group["block"][0].as_py(), parts, *Block(group, told).runs()[2:4]) if len(group) else NOTHING_SENT

    def cover(group: pa.Table, told: pa.Table) -> pa.Table:
        rows = {}
        block = Block(group, told) if len(group) else None
        for doc_id, text_id, text, hit in zip(group["doc_id"].to_pylist(), group["text_id"].to_pylist(), block.texts, block.repeated()) if block else ():
            if not len(hit):
                continue
            # Runs that overlap or follow each other are one piece.
            new = np.flatnonzero(np.diff(hit) > WINDOW) + 1
            begin = text.starts[hit[np.append(0, new)]]
            last = np.minimum(hit[np.append(new - 1, len(hit) - 1)] + WINDOW - 1, len(text.ends) - 1)
            size = text.ends[last] - begin
            if (size >= min_bytes).any():
                flat = np.stack((begin, size), 1)[size >= min_bytes]
                rows[doc_id, text_id] = flat.ravel().tolist(), int(flat[:, 1].sum())
        return pa.table(
            {
                "doc_id": pa.array([d for d, _ in rows], pa.int64()),
                "text_id": pa.array([t for _, t in rows], pa.int64()),
                "spans": pa.array([s for s, _ in rows.values()], pa.list_(pa.int32())),
                "removed_bytes": pa.array([n for _, n in rows.values()], pa.int64()),
            }
        )

    # The texts are dealt into blocks once and read by all three steps.
    texts = blocks.groupBy("block")
    known = answer(texts.applyInArrow(send_chunks, SENT), seen_elsewhere).where("block >= 0")
    runs = answer(texts.cogroup(known.groupBy("block")).applyInArrow(send_runs, SENT), earlier_elsewhere).where("block >= 0")
    known = known.unionByName(runs.withColumn("part", (F.col("part") + RUNS).cast("int")))
    return texts.cogroup(known.groupBy("block")).applyInArrow(cover, "doc_id bigint, text_id bigint, spans array<int>, removed_bytes bigint")


NOTHING_TOLD = pa.table({"part": pa.array([], pa.int32()), "answer": pa.array([], pa.binary())})


def drop_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, counted: str | None = "removed_bytes") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``. ``counted`` names a new last column for the bytes removed; None adds none."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    spans = repeated_spans(docs, min_bytes)
    joined = row.join(spans, (F.col("row.doc_id").cast("bigint") == spans["doc_id"]) & (F.xxhash64("row.text") == spans["text_id"]), "left")
    kept = [_cut("row.text", "spans").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    removed = [F.coalesce("removed_bytes", F.lit(0)).alias(counted)] if counted else []
    return joined.select(*kept, *removed)


def run_chunk_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages of earlier documents removed."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeats(docs)
