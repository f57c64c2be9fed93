"""Corpus-wide facts about very many small keys, without a row per key.

Documents are dealt into blocks of a few megabytes of text. Each block sends
its distinct keys, sorted and packed, to the parts of the key space; a part
meets the keys of all blocks, works out one answer per key and sends each
block its answers in the order of the keys it sent. A key reaches its part at
most once per block however often it occurs, so frequent keys need no special
care, and a packed key takes about its own entropy on the wire.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import runs_in_tasks

runs_in_tasks(__name__)

BLOCK_BYTES = 8 << 20


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Non-negative integers as compressed bytes, split into byte planes; ascending ones by their differences."""
    v = values.astype(np.uint64)
    if ascending:
        v[1:] -= v[:-1].copy()
    width = max(1, (int(v.max()).bit_length() + 7) // 8) if len(v) else 1
    planes = v.view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(planes).tobytes())


def unpack(data: bytes, ascending: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[1:]), np.uint8).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : data[0]] = planes.T
    v = out.view(np.uint64).reshape(-1)
    return np.cumsum(v, dtype=np.uint64) if ascending else v


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(block, doc_id, text): the documents that have an id, with null texts as empty ones, one row per id."""
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    return texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id", "text")


def parts_of(blocks: DataFrame) -> int:
    """Parts of the key space: as many as there are shuffle partitions, a power of two."""
    return 1 << max(3, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()


def split_keys(block: int, parts: int, keys: np.ndarray, *values: np.ndarray) -> pa.Table:
    """The rows that carry a block's sorted distinct 64-bit keys, and a value or more for each, to their parts."""
    shift = np.uint64(64 - (parts.bit_length() - 1))
    ends = np.searchsorted(keys >> shift, np.arange(parts + 1, dtype=np.uint64))
    rows = [(block, p, pack(keys[a:b], True), [pack(v[a:b]) for v in values]) for p, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
    return pa.table(
        {name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(
            {"block": pa.int64(), "part": pa.int32(), "keys": pa.binary(), "values": pa.list_(pa.binary())}.items()
        )}
    )


SENT = "block bigint, part int, keys binary, values array<binary>"
ANSWERED = "block bigint, part int, answer binary"
#: What a block without texts sends.
NOTHING_SENT = pa.table({"block": pa.array([], pa.int64()), "part": pa.array([], pa.int32()), "keys": pa.array([], pa.binary()), "values": pa.array([], pa.list_(pa.binary()))})


def answer(sent: DataFrame, decide: Callable[[np.ndarray, list[np.ndarray]], tuple[np.ndarray, list[int]]]) -> DataFrame:
    """One packed answer per key, for each block and part.

    ``decide`` gets, for the keys of a part from all blocks, the number of each
    key among the distinct ones, and the values sent. It returns an integer per
    key, and totals of the part, which come back under block -1.
    """

    def part(group: pa.Table) -> pa.Table:
        keys = [unpack(k, True) for k in group["keys"].to_pylist()]
        values = [np.concatenate([unpack(v) for v in column]) for column in zip(*group["values"].to_pylist())]
        answers, totals = decide(np.unique(np.concatenate(keys), return_inverse=True)[1], values)
        split = np.split(answers, np.cumsum([len(k) for k in keys])[:-1])
        blocks = [*group["block"].to_pylist(), -1]
        data = [*map(pack, split), pack(np.array(totals))]
        return pa.table(
            {"block": pa.array(blocks, pa.int64()), "part": pa.array([group["part"][0].as_py()] * len(blocks), pa.int32()), "answer": pa.array(data, pa.binary())}
        )

    return sent.groupBy("part").applyInArrow(part, ANSWERED)


def seen_elsewhere(which: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, list[int]]:
    """Whether several blocks sent a key, or one that has it in several documents."""
    blocks = np.bincount(which)
    shared = np.bincount(which, values[0].astype(float))
    return ((blocks > 1) | (shared > 0))[which], []


def earlier_elsewhere(which: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, list[int]]:
    """Whether another block has a key in a document with a smaller id than the one sent."""
    doc = values[0].astype(np.int64)
    least = np.full(which.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, which, doc)
    return least[which] < doc, []


def joined_answers(answers: pa.Table) -> np.ndarray:
    """A block's answers in the order of its sorted keys."""
    rows = sorted(zip(answers["part"].to_pylist(), answers["answer"].to_pylist()))
    return np.concatenate([unpack(a) for _, a in rows]) if rows else np.zeros(0, np.uint64)
