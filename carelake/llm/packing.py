"""Packing of documents into training sequences of several permitted lengths.

Best-fit decreasing: the longest pieces first, each into the fullest open
sequence that still holds it; if none does, a new sequence is opened at the
size that costs least per token it can be filled with. When all pieces have a
place, each sequence shrinks to the smallest permitted length that holds its
contents. The sizes that may be opened are chosen jointly: one packing is
planned for every largest size, and the cheapest is taken.

Only lengths matter for the plan, and a piece is never longer than the
largest sequence. So the plan is made from the number of pieces of each
length, a table bounded by that size whatever the corpus; pieces then look up
their place by length and rank, in parallel.

Edge cases: documents longer than the largest sequence are split, every piece
but the last filling a sequence. Documents without tokens (null or empty) come
back once with a null ``sequence_id``. Repeated rows are packed each on its
own. Extra columns never take part.
"""

from __future__ import annotations

import bisect
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import stored, table, words

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers plus attention, and a fixed part."""
    return 16 + length * (1 + length / 32768)


def plan_packing(counts: dict[int, int], lengths: Sequence[int] = SEQUENCE_LENGTHS) -> list[tuple[int, int, list]]:
    """Groups of equal sequences as (size, number, [(piece length, pieces per sequence), ...])."""
    plans = [_plan(counts, lengths, largest) for largest in lengths]
    return min(plans, key=lambda plan: sum(sequence_cost(size) * n for size, n, _ in plan))


def _plan(counts: dict[int, int], lengths: Sequence[int], largest: int) -> list[tuple[int, int, list]]:
    lengths = sorted(lengths)
    room: list[int] = []  # free room of the open groups, ascending
    groups: dict[int, list] = {}  # by free room: [number of sequences, size, contents]
    left = sum(length * n for length, n in counts.items())

    def put(free: int, number: int, contents: list) -> None:
        if number:
            if free not in groups:
                bisect.insort(room, free)
            groups.setdefault(free, []).append((number, contents))

    for length in sorted(counts, reverse=True):
        todo = counts[length]
        left -= length * todo
        while todo:
            at = bisect.bisect_left(room, length)
            if at < len(room):
                free = room[at]
                number, contents = groups[free].pop()
                if not groups[free]:
                    del groups[free]
                    room.pop(at)
            else:
                fits = [s for s in lengths if s >= length and (s <= largest or s == min(x for x in lengths if x >= length))]
                others = left + length * (todo - 1)
                free = min(fits, key=lambda s: sequence_cost(s) / (length + min(s - length, others)))
                number, contents = -(-todo // (free // length)), []
            each = free // length
            full = min(number, todo // each)
            put(free - each * length, full, [*contents, (length, each)])
            todo -= full * each
            if full < number and todo:
                put(free - todo * length, 1, [*contents, (length, todo)])
                full, todo = full + 1, 0
            if contents:
                put(free, number - full, contents)
    packed = []
    for sequences in groups.values():
        for number, contents in sequences:
            used = sum(length * each for length, each in contents)
            packed.append((next(s for s in lengths if s >= used), number, contents))
    return packed


def pack(docs: DataFrame, tokens: Column, lengths: Sequence[int] = SEQUENCE_LENGTHS) -> DataFrame:
    """One row per piece: doc_id, piece, n_tokens, sequence_id, sequence_length, position.

    ``tokens`` counts the tokens of a row. ``position`` is the piece's first
    token within its sequence.
    """
    spark, largest = docs.sparkSession, max(lengths)
    sized = docs.select("doc_id", F.coalesce(tokens, F.lit(0)).cast("bigint").alias("total"))
    last = F.greatest(F.ceil(F.col("total") / largest) - 1, F.lit(0))
    pieces = sized.select("doc_id", "total", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("piece")).select(
        "doc_id", F.col("piece").cast("int").alias("piece"), F.least(F.col("total") - F.col("piece") * largest, F.lit(largest)).cast("int").alias("n_tokens")
    )
    # Pieces of one length are numbered in parallel: within a slice, on top of the slices before it.
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = stored(pieces.select("*", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)).cast("int").alias("slice")), "pieces")
    sizes = sliced.where("n_tokens > 0").groupBy("n_tokens", "slice").count()
    before = sizes.selectExpr("n_tokens", "slice", "sum(count) OVER (PARTITION BY n_tokens ORDER BY slice) - count AS before")
    counts = {r["n_tokens"]: r["n"] for r in sizes.groupBy("n_tokens").agg(F.sum("count").alias("n")).collect()}

    places, sequence, seen = [], 0, dict.fromkeys(counts, 0)
    for size, number, contents in plan_packing(counts, lengths):
        position = 0
        for length, each in contents:
            places.append((length, seen[length], seen[length] + number * each, each, sequence, size, position))
            seen[length] += number * each
            position += length * each
        sequence += number
    schema = "length int, low bigint, high bigint, each int, first bigint, sequence_length int, offset int"
    ranked = sliced.join(before, ["n_tokens", "slice"], "left").selectExpr(
        "*", "before + row_number() OVER (PARTITION BY n_tokens, slice ORDER BY doc_id, piece) - 1 AS rank"
    )
    placed = ranked.join(
        F.broadcast(spark.createDataFrame(places, schema)),  # bounded by the largest sequence length
        (F.col("n_tokens") == F.col("length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")),
        "left",
    )
    return placed.selectExpr(
        "doc_id", "piece", "n_tokens", "first + (rank - low) div each AS sequence_id", "sequence_length",
        "CAST(offset + (rank - low) % each * n_tokens AS int) AS position",
    )


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences, counting words as tokens."""
    return pack(table(spark, folder, "documents"), F.size(words(F.col("text"))))
