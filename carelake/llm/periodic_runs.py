"""Stretches of text that repeat themselves: the same words over and over with a fixed period.

Such runs come from stuck generators, broken scrapers and pasted blocks. A run
is a stretch of words in which words ``period`` apart are identical, with the
smallest such period, as long as it can be, at least two periods and
``MIN_WORDS`` words.

Runs are found by block convolution. At every dyadic scale the text is cut
into blocks of B words. A run with a period from 2B - 1 to 4B - 2 holds a whole
block and its copy one period later. The sum of squared differences between a
block and the text at every distance is a convolution, worked out exactly with
a number-theoretic transform; where it is zero, the block recurs. Each such
distance is a seed, which is extended word by word to the whole run. Blocks
with a word that does not recur in reach can't match and are left out, and so
are those deep inside a run of a shorter period, which hold no other run.

Edge cases: null and empty texts have no runs and collapse to an empty text.
Whole texts of any length are searched. Rows are independent, other columns
stay as they are, and an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import runs_in_tasks

runs_in_tasks(__name__)

MIN_WORDS = 12
#: Bytes of text that are searched together, and numbers that are transformed together.
GROUP_BYTES, TRANSFORMED = 4 << 20, 1 << 20
#: A prime with roots of unity for every power of two up to 2^23, and a generator of them.
PRIME, GENERATOR = 998_244_353, 3


def transform(values: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every row. The inverse is not divided by the length."""
    rows, length = values.shape
    root = pow(GENERATOR, (PRIME - 1) // length, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < length // 2:
        powers = np.concatenate((powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME))
    x = values.reshape(rows, length, 1)
    while x.shape[1] > 1:
        half = x.shape[1] // 2
        a, b = x[:, :half], x[:, half:]
        turned = (a + (PRIME - b)) % PRIME * powers[:: len(powers) // half][:half, None] % PRIME
        x = np.stack(((a + b) % PRIME, turned), 2).reshape(rows, half, -1)
    return x.reshape(rows, length)


def recurrences(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(block start, distance) wherever a block of ``size`` words recurs up to 4 * size - 2 words later."""
    reach, length = 4 * size - 2, 8 * size
    padded = np.concatenate((words, np.zeros(length, words.dtype))).astype(np.uint64)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    step = max(1, TRANSFORMED // length)
    for at in range(0, len(starts), step):
        some = starts[at : at + step]
        window = padded[some[:, None] + np.arange(size + reach)]
        text = np.zeros((len(some), length), np.uint64)
        text[:, : size + reach] = window
        block = np.zeros_like(text)
        block[:, :size] = window[:, :size]
        product = transform(transform(text) * transform(block, True) % PRIME, True)[:, : reach + 1]
        squares = np.concatenate((np.zeros((len(some), 1), np.uint64), np.cumsum(window * window % PRIME, 1)), 1)
        sums = (squares[:, size:] - squares[:, : reach + 1]) % PRIME
        # Sum of (x - y)^2 over the block, times the length that the inverse transform leaves in.
        differences = ((sums[:, :1] + sums) % PRIME * length + 2 * (PRIME - product)) % PRIME
        row, distance = np.nonzero(differences[:, 1:] == 0)
        found.append((some[row], distance + 1))
    return tuple(map(np.concatenate, zip(*found)))


def _same_for(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of both are equal."""
    at, size = 0, 64
    while at < min(len(a), len(b)):
        n = min(size, len(a) - at, len(b) - at)
        differ = a[at : at + n] != b[at : at + n]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + n, 2 * size
    return at


def _is_power(word: np.ndarray) -> bool:
    """Whether a sequence is a shorter one repeated."""
    n = left = len(word)
    factor = 2
    while left > 1:
        if factor * factor > left:
            factor = left
        if left % factor == 0:
            if (word[: n - n // factor] == word[n // factor :]).all():
                return True
            while left % factor == 0:
                left //= factor
        factor += 1
    return False


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word numbers below ``PRIME``, by period and start."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    gap = np.full(n, n)
    again = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][again]] = np.diff(order)[again]
    # Up to where each place lies in one run whose period is no longer than a block.
    inside = np.zeros(n, np.int64)
    runs, settled, size = [], 0, 2
    while 2 * size - 1 <= n // 2 or size == 2:
        by_period = runs[settled:]
        for start, length, period in by_period:
            if period <= size:
                inside[start : start + length] = np.maximum(inside[start : start + length], start + length)
                settled += 1
        blocks = n // size
        if blocks < 2:
            break
        starts = np.flatnonzero(gap[: blocks * size].reshape(blocks, size).max(1) <= 4 * size - 2) * size
        starts = starts[inside[starts] < np.minimum(starts + 5 * size - 2, n)]
        start, distance = recurrences(words, starts, size)
        new = (distance >= (1 if size == 2 else 2 * size - 1)) & (inside[start] < start + distance + size)
        start, distance = start[new], distance[new]
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        i = 0
        while i < len(start):
            at, period = int(start[i]), int(distance[i])
            low = at - _same_for(words[:at][::-1], words[period : at + period][::-1])
            high = at + _same_for(words[at:], words[at + period :])
            if high - low >= max(period, MIN_WORDS - period) and not _is_power(words[low : low + period]):
                runs.append((low, high - low + period, period))
            # Seeds of the same distance up to here extend to the same stretch.
            last = np.searchsorted(distance, period, "right")
            i += 1 + np.searchsorted(start[i + 1 : last], high)
        size *= 2
    return runs


def search(texts: list[bytes]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """The runs of every text by start and period, and the texts without the repetitions."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8).copy()
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    first, stop = edges[::2], edges[1::2]
    of_text = np.searchsorted(text_ends, first, "right")
    letters = pa.py_buffer(data[~blank])
    offsets = pa.py_buffer(np.append(0, np.cumsum(stop - first)))
    numbers = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, offsets, letters]).dictionary_encode().indices.to_numpy()
    # After each text stands a number of its own, so that nothing recurs across texts.
    words = np.empty(len(first) + len(texts), np.int64)
    place = np.arange(len(first)) + of_text
    begins = np.searchsorted(first, text_ends - [len(t) + 1 for t in texts])
    words[np.append(begins[1:], len(first)) + np.arange(len(texts))] = np.arange(len(texts)) + 1
    words[place] = numbers + len(texts) + 1

    runs, repeated = [[] for _ in texts], np.zeros(len(words) + 1, np.int64)
    text_of = np.searchsorted(begins + np.arange(len(texts)), [start for start, _, _ in found], "right") - 1 if (found := find_runs(words)) else []
    for text, (start, length, period) in zip(text_of, found):
        runs[text].append((int(start - begins[text] - text), length, period))
        repeated[start + period] += 1
        repeated[start + length] -= 1
    kept = np.cumsum(repeated)[place] == 0

    keep = ~blank
    keep[keep] = np.repeat(kept, stop - first)
    # One space after each word but a text's last.
    spaces, owner = stop[kept], of_text[kept]
    spaces = spaces[:-1][owner[1:] == owner[:-1]]
    data[spaces], keep[spaces] = 32, True
    ends = np.cumsum(keep)[text_ends - 1]
    left = data[keep].tobytes()
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs], [left[a:b] for a, b in zip([0, *ends], ends)]


FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _search(texts: pa.Array) -> pa.Array:
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    runs, collapsed, group, size = [], [], [], 0
    for i, text in enumerate(texts, 1):
        group.append((text.as_py() or "").encode())
        size += len(group[-1])
        if size >= GROUP_BYTES or i == len(texts):
            for total, part in zip((runs, collapsed), search(group)):
                total += part
            group, size = [], 0
    rows = [[dict(zip(("start", "length", "period"), r)) for r in of_text] for of_text in runs]
    columns = [pa.array(rows, pa.list_(run)), pa.array([c.decode() for c in collapsed], pa.string())]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])


def runs_and_rest(text: Column) -> Column:
    """The runs of a text, and ``collapsed``: its words without those that a run repeats, joined by single spaces."""
    return F.arrow_udf(_search, FOUND)(text)


def report_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the text without repetitions.

    Of equally long runs the first counts, then the one with the shortest period. ``exponent_milli`` is how
    often the period fits into the run, in thousandths.
    """
    found = docs.select("doc_id", runs_and_rest(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, start, period = longest["length"], -longest["col2"], -longest["col3"]
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
