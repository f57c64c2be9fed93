"""Exact removal of long byte strings that earlier documents hold.

Every byte covered by a ``LENGTH``-byte string that also starts in a document
with a smaller doc_id is removed. Strings never cross documents and are
compared as they stand in the input.

All suffixes that agree in their first ``LENGTH`` bytes must meet. Sorting
every suffix of a corpus takes many times its size, so the work is done
blockwise, in two passes over buckets of suffixes:

1. A cover sample: of the ``SAMPLE``-byte strings inside each ``LENGTH``-byte
   window, the one with the smallest hash. Equal windows have the same sample,
   at the same offset. The samples, far fewer than the suffixes, are ranked
   over the whole corpus; windows whose sample occurs in one document only
   are settled.
2. The remaining suffixes are dealt into buckets by the leading bits of a hash
   of their first ``LENGTH`` bytes. Each bucket is sorted by itself and names
   the smallest document of every group of ties.

Whole copies of earlier documents are found by digest beforehand and take no
part, so large groups of copies cost nothing.

Edge cases: null texts count as empty. Documents shorter than ``LENGTH`` bytes
keep everything. Rows without a doc_id are left out; rows that repeat a doc_id
are the same document and never remove from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.blocks import ANSWERED, NOTHING_SENT, SENT, answer, earlier_elsewhere, in_blocks, pack, parts_of, seen_elsewhere, split_keys, unpack
from carelake.llm.common import runs_in_tasks, stored, table

runs_in_tasks(__name__)

LENGTH = 50
SAMPLE = 28
#: Strings that are hashed at a time. Each takes some hundred bytes meanwhile.
SLICE = 1 << 16
#: Text that a task holds at a time.
BLOCK_BYTES = 4 << 20
_BYTE = np.random.default_rng(50).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
#: Parts under which a block is told more than the answers to its keys.
COPIES, SAMPLES, STRINGS = -1, 0, 1 << 20


def string_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """A hash of the string of each given length that starts at every byte; strings past the end are cut off."""
    power = lambda n: np.uint64(pow(_BASE, n, 1 << 64))
    doubled = {1: _BYTE[data]}
    while 2 * max(doubled) <= max(lengths):
        n = max(doubled)
        h = doubled[n]
        doubled[2 * n] = h[: max(0, len(h) - n)] * power(n) + h[n:]
    out = []
    for length in lengths:
        total, at, left = None, 0, length
        for n in sorted(doubled, reverse=True):
            if left >= n:
                piece = doubled[n][at : at + max(0, len(data) - length + 1)]
                total = piece if total is None else total * power(n) + piece
                at, left = at + n, left - n
        total = total ^ (total >> np.uint64(32))
        out.append(total * np.uint64(0xD6E8FEB86659FD93))
    return out


def sliding_minimum(h: np.ndarray, width: int) -> np.ndarray:
    n = 1
    while 2 * n <= width:
        h = np.minimum(h[: len(h) - n], h[n:])
        n *= 2
    return np.minimum(h[: len(h) - (width - n)], h[width - n :]) if width > n else h


class Block:
    """The documents of a block in the order of their ids, as one run of bytes."""

    def __init__(self, group: pa.Table, told: pa.Table):
        self.told = sorted(zip(told["part"].to_pylist(), told["answer"].to_pylist()))
        order = np.argsort(group["doc_id"].to_numpy(), kind="stable")
        self.ids = group["doc_id"].to_numpy()[order]
        column = group["text"].cast(pa.binary()).to_pylist()
        self.texts = [column[i] for i in order]
        self.copied = np.isin(self.ids, self._answers(COPIES, SAMPLES).astype(np.int64))
        # Copies are settled; their bytes are left out of what is compared.
        sizes = np.array([0 if copy else len(t) for t, copy in zip(self.texts, self.copied)])
        self.data = np.frombuffer(b"".join(t for t, copy in zip(self.texts, self.copied) if not copy), np.uint8)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes

    def _answers(self, low: int, high: int) -> np.ndarray:
        found = [unpack(a) for part, a in self.told if low <= part < high]
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Start, document, cover sample and hash of every string that lies within one document.

        They come in slices: all at once they take many times the memory of the block.
        """
        for begin in range(0, len(self.data) - LENGTH + 1, SLICE):
            data = self.data[begin : begin + SLICE + LENGTH - 1]
            samples, strings = string_hashes(data, (SAMPLE, LENGTH))
            # Minima are small numbers; multiplied, they spread evenly over the parts of the key space.
            low = sliding_minimum(samples, LENGTH - SAMPLE + 1) * np.uint64(_BASE)
            end = begin + len(data)
            first, last = np.searchsorted(self.ends, (begin, end - 1), "right")
            within = slice(first, last + 1)
            doc = np.repeat(np.arange(first, last + 1, dtype=np.int32), np.minimum(self.ends[within], end) - np.maximum(self.starts[within], begin))
            at = np.flatnonzero(doc[: len(strings)] == doc[LENGTH - 1 :])
            yield (at + begin).astype(np.int32), doc[at], low[at], strings[at]

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct cover samples in order, and for each whether several documents of the block hold it."""
        found = [(np.zeros(0, np.uint64), np.zeros(0, self.ids.dtype))]
        for _, doc, low, _ in self.windows():
            # Neighbouring strings mostly have the same sample.
            new = np.flatnonzero((np.diff(low, prepend=~low[:1]) != 0) | (np.diff(doc, prepend=-1) != 0))
            found.append((low[new], self.ids[doc[new]]))
        low, doc = map(np.concatenate, zip(*found))
        order = np.argsort(low, kind="stable")
        low, doc = low[order], doc[order]
        first = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1]))) if len(low) else np.zeros(0, np.int64)
        shared = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first) if len(low) else np.zeros(0, bool)
        return low[first], shared

    def strings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Strings whose sample several documents hold: start, document, place among the distinct ones; those, and their first document."""
        keys, _ = self.samples()
        open_ = self._answers(SAMPLES, STRINGS).astype(bool)
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint64))]
        for at, doc, low, string in self.windows():
            kept = open_[np.searchsorted(keys, low)]
            found.append((at[kept], doc[kept], string[kept]))
        at, doc, string = map(np.concatenate, zip(*found))
        del found
        # Documents stand in order, so the first of equal strings is in the smallest.
        order = np.argsort(string, kind="stable").astype(np.int32)
        string = string[order]
        new = np.concatenate((np.ones(min(1, len(string)), bool), string[1:] != string[:-1]))
        which = np.empty(len(order), np.int32)
        which[order] = np.cumsum(new, dtype=np.int32) - 1
        return at, doc, which, string[new], self.ids[doc[order[new]]]

    def removed(self) -> np.ndarray:
        """Whether each byte of ``data`` is removed."""
        at, doc, which, _, first = self.strings()
        earlier = self._answers(STRINGS, 1 << 31).astype(bool)
        hit = at[earlier[which] | (self.ids[doc] > first[which])] if len(at) else at
        edges = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + LENGTH, -1)
        return np.cumsum(edges[:-1], out=edges[:-1]) > 0


def removed_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, starts, ends, kept): the removed byte spans of every document, and what remains of it."""
    blocks = in_blocks(docs, BLOCK_BYTES)
    parts = parts_of(blocks)
    long_texts = blocks.where(F.octet_length("text") >= LENGTH).select("block", "doc_id", F.sha2("text", 256).alias("digest"))
    originals = long_texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = long_texts.join(originals, "digest").where("doc_id > first").groupBy("block").agg(F.array_sort(F.collect_set("doc_id")).alias("ids"))

    def listed(group: pa.Table) -> pa.Table:
        ids = np.array(group["ids"][0].as_py())
        return pa.table({"block": group["block"], "part": pa.array([COPIES], pa.int32()), "answer": pa.array([pack(ids)], pa.binary())})

    def send_samples(group: pa.Table, told: pa.Table) -> pa.Table:
        return split_keys(group["block"][0].as_py(), parts, *Block(group, told).samples()) if len(group) else NOTHING_SENT

    def send_strings(group: pa.Table, told: pa.Table) -> pa.Table:
        return split_keys(group["block"][0].as_py(), parts, *Block(group, told).strings()[3:]) if len(group) else NOTHING_SENT

    def cut(group: pa.Table, told: pa.Table) -> pa.Table:
        block = Block(group, told)
        removed = block.removed()
        rows = []
        for i, text in enumerate(block.texts):
            if block.copied[i]:
                starts, ends = [0], [len(text)]
            else:
                gone = np.concatenate(([False], removed[block.starts[i] : block.ends[i]], [False]))
                turns = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
                starts, ends = turns[::2], turns[1::2]
            kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
            rows.append((int(block.ids[i]), len(text), starts, ends, kept))
        types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "n_bytes", "starts", "ends", "kept"])

    # One plan, in which the texts are dealt into blocks once and read by all three steps.
    texts = blocks.groupBy("block")
    known = stored(copies.groupBy("block").applyInArrow(listed, ANSWERED), "copies")
    samples = answer(texts.cogroup(known.groupBy("block")).applyInArrow(send_samples, SENT), seen_elsewhere).where("block >= 0")
    known = known.unionByName(samples)
    strings = answer(texts.cogroup(known.groupBy("block")).applyInArrow(send_strings, SENT), earlier_elsewhere).where("block >= 0")
    known = known.unionByName(strings.withColumn("part", (F.col("part") + STRINGS).cast("int")))
    return texts.cogroup(known.groupBy("block")).applyInArrow(
        cut, "doc_id bigint, n_bytes bigint, starts array<int>, ends array<int>, kept binary"
    )


def run_suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones hold, and a digest of what remains."""
    return removed_spans(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(F.zip_with("starts", "ends", lambda a, b: (b - a).cast("bigint")), F.lit(0).cast("bigint"), lambda total, n: total + n).alias("n_removed"),
        F.size("starts").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
