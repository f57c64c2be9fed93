"""Token counts of whole texts, by finite-state transducers compiled from a byte-level BPE vocabulary.

A tokenizer file is turned into two deterministic transducers:

1. The splitter reads characters and marks where the pieces begin that tokens
   never cross (words with their leading space, numbers, signs, white space).
   It has ten states, so what a chunk of text does to it is a map from ten
   states to ten states. The maps of all chunks are worked out side by side and
   composed by a parallel prefix scan; then every chunk knows the state it
   begins in.
2. The counter reads the bytes of a piece. Its states stand for the ways in
   which the bytes so far may end inside a token; its transitions carry the
   number of tokens that have become certain. A sequence of tokens is the
   encoding of its bytes exactly if every two neighbours are the encoding of
   theirs, which is what decides between the ways. Transitions are compiled
   when first used and kept for the following tasks of a worker.

Counts equal those of the ``tokenizers`` library without added special tokens.
The text of a special token inside a document is one token, as there.

Edge cases: null and empty texts have no tokens. Texts of any length are
counted; memory for one grows only with its longest stretch without a space
between two words. Rows are independent: repeated rows are counted each, rows
without a doc_id too, and an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import pre_tokenizers

from carelake.llm.common import kept_by_worker, runs_in_tasks, table

runs_in_tasks(__name__)

TOKEN_LIMIT = 512
#: Characters that go through the splitter together, and those of a chunk.
GROUP, CHUNK = 1 << 21, 256
#: Compiled states that a worker keeps.
KEPT = 400_000

# Kinds of characters. The letters of contractions ('s 't 'm 'd 're 've 'll) have their own.
LETTER, SINGLE, BEFORE_E, E, L, NUMBER, SIGN, QUOTE, SPACE, BLANK, END = range(11)
# What the splitter is in: a word, number or signs; white space that ends in a space or in something else; a quote that
# may begin a contraction, one with its first letter (before e, before l), a finished contraction; nothing.
IN_WORD, IN_NUMBER, IN_SIGNS, AFTER_SPACE, AFTER_BLANK, QUOTED, QUOTED_E, QUOTED_L, DONE, NOTHING = range(10)
CUT_HERE, CUT_BEFORE_LAST = 1, 2


def _split_step(state: int, kind: int) -> tuple[int, int]:
    """The next state, and whether a piece begins at this character or at the one before."""
    if state in (QUOTED_E, QUOTED_L):
        if kind == (E if state == QUOTED_E else L):
            return DONE, 0
        after, cut = _split_step(IN_WORD, kind)
        return after, cut | CUT_BEFORE_LAST
    if kind == END:
        return NOTHING, CUT_HERE
    if kind in (SPACE, BLANK):
        return (AFTER_SPACE if kind == SPACE else AFTER_BLANK), 0 if state in (AFTER_SPACE, AFTER_BLANK) else CUT_HERE
    family = IN_WORD if kind <= L else IN_NUMBER if kind == NUMBER else IN_SIGNS
    if state == AFTER_SPACE:
        return family, CUT_BEFORE_LAST
    if state == family or (state == QUOTED and family == IN_SIGNS):
        return family, 0
    if state == QUOTED and kind in (SINGLE, BEFORE_E, L):
        return {SINGLE: DONE, BEFORE_E: QUOTED_E, L: QUOTED_L}[kind], 0
    return (QUOTED if kind == QUOTE else family), CUT_HERE | (CUT_BEFORE_LAST if state == AFTER_BLANK else 0)


class Splitter:
    """Finds the first character of every piece."""

    def __init__(self):
        steps = np.array([[_split_step(s, k) for k in range(END + 1)] for s in range(NOTHING + 1)], np.uint8)
        # States are held as the place of their row in the flat tables.
        self.after, self.cuts = (steps[:, :, 0] * (END + 1)).ravel(), steps[:, :, 1].ravel()
        self.kinds = np.full(0x110001, 255, np.uint8)
        self.kinds[0x110000] = END
        self.pieces = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str

    def _learn(self, codes: np.ndarray) -> None:
        """Asks the library what kind of characters these are, so that both follow one Unicode version."""
        for code in np.unique(codes).tolist():
            c = chr(code)
            joins = [len(self.pieces(lead + c)) == 1 for lead in "a1!"]
            self.kinds[code] = [LETTER, NUMBER, SIGN][joins.index(True)] if any(joins) else BLANK
            for kind, members in {SINGLE: "stmd", BEFORE_E: "rv", E: "e", L: "l", QUOTE: "'", SPACE: " "}.items():
                if c in members:
                    self.kinds[code] = kind

    def starts(self, codes: np.ndarray) -> np.ndarray:
        """Places where pieces begin, in texts that each end with code 0x110000."""
        kinds = self.kinds[codes]
        if (kinds == 255).any():
            self._learn(codes[kinds == 255])
            kinds = self.kinds[codes]
        chunks = -(-len(kinds) // CHUNK)
        columns = np.full(chunks * CHUNK, END, np.uint8)
        columns[: len(kinds)] = kinds
        columns = np.ascontiguousarray(columns.reshape(chunks, CHUNK).T)
        rows = np.arange(NOTHING + 1, dtype=np.uint8) * (END + 1)
        maps = np.tile(rows[:, None], chunks)
        for column in columns:
            maps = self.after[maps + column]
        # Prefix scan: after each round, a map covers twice as many chunks up to its own.
        reach = 1
        while reach < chunks:
            maps[:, reach:] = np.take_along_axis(maps[:, reach:], (maps[:, :-reach] // (END + 1)).astype(np.intp), 0)
            reach *= 2
        state = np.append(rows[NOTHING], maps[NOTHING, :-1])
        cuts = np.empty((CHUNK, chunks), np.uint8)
        for i, column in enumerate(columns):
            at = state + column
            cuts[i], state = self.cuts[at], self.after[at]
        cuts = np.append(cuts.T.ravel()[: len(kinds)], 0).astype(np.uint8)
        return np.flatnonzero((cuts[:-1] & CUT_HERE) | (cuts[1:] & CUT_BEFORE_LAST))


class State(dict):
    """What can follow the bytes of a piece so far: for each byte the next state, and the tokens that are certain by then."""

    __slots__ = ("ways", "rest", "compile")

    def __missing__(self, byte: int) -> tuple[State, int]:
        self[byte] = self.compile(self.ways, byte)
        return self[byte]


class Counter:
    """Counts the tokens of pieces."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.order = {pair: i for i, pair in enumerate(merges)}
        self.children, self.token = [{}], [None]
        for token in [bytes([b]) for b in range(256)] + [a + b for a, b in merges]:
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                node = self.children[node][byte]
            self.token[node] = token
        self._begin()

    def _begin(self) -> None:
        self.neighbours, self.states = {}, {}
        # A way: the node of the token being read, the token before it, and tokens counted beyond the certain ones.
        self.start = self._state(((0, None, 0),))

    def _state(self, ways: tuple) -> State:
        if ways not in self.states:
            state = self.states[ways] = State()
            state.ways, state.compile = ways, self._next
            state.rest = next(ahead for node, _, ahead in ways if node == 0)
        return self.states[ways]

    def _follows(self, a: bytes, b: bytes) -> bool:
        """Whether these two tokens are the encoding of their joined bytes."""
        if (a, b) not in self.neighbours:
            parts = [bytes([x]) for x in a + b]
            while len(parts) > 1:
                found = min(zip(parts, parts[1:]), key=lambda pair: self.order.get(pair, len(self.order)))
                if found not in self.order:
                    break
                merged, i = [], 0
                while i < len(parts):
                    if tuple(parts[i : i + 2]) == found:
                        merged.append(parts[i] + parts[i + 1])
                        i += 2
                    else:
                        merged.append(parts[i])
                        i += 1
                parts = merged
            self.neighbours[a, b] = parts == [a, b]
        return self.neighbours[a, b]

    def _next(self, old: tuple, byte: int) -> tuple[State, int]:
        ways = []
        for node, before, ahead in old:
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.token[node]
            if token and (before is None or self._follows(before, token)):
                ways.append((0, token, ahead + 1))
            if self.children[node]:
                ways.append((node, before, ahead))
        certain = min(ahead for _, _, ahead in ways)
        ways = tuple(sorted(((node, before, ahead - certain) for node, before, ahead in ways), key=lambda way: way[0]))
        return self._state(ways), certain

    def count(self, piece: bytes) -> int:
        state, total = self.start, 0
        for byte in piece:
            state, certain = state[byte]
            total += certain
        return total + state.rest

    def forget(self) -> None:
        """Drops compiled transitions when there are many; they are compiled again when needed."""
        if len(self.states) > KEPT:
            self._begin()


def byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write every byte as a printable sign: itself where it is one, else the next from U+0100 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def cut_long(text: str, size: int = GROUP) -> Iterator[str]:
    """A text in parts of about ``size`` characters. They are cut before a space between two words, which tokens never cross."""
    at = 0
    while len(text) - at > size and (cut := re.compile(r"(?<=\S) (?=\S)").search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


class TokenCounter:
    """Counts the tokens of texts under a byte-level BPE file."""

    def __init__(self, file: str):
        spec = json.loads(file)
        sign = byte_of_sign()
        as_bytes = lambda token: bytes(sign[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.counter = Counter([(as_bytes(a), as_bytes(b)) for a, b in pairs])
        self.splitter = Splitter()
        specials = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, specials)) or "(?!)")

    def count(self, texts: list[str | None]) -> np.ndarray:
        totals = np.zeros(len(texts), np.int64)
        parts, rows, size = [], [], 0
        for row, text in enumerate(texts):
            if not text:
                continue
            totals[row] += len(self.special.findall(text))
            for part in (p for plain in self.special.split(text) for p in cut_long(plain)):
                parts.append(part)
                rows.append(row)
                size += len(part)
                if size >= GROUP:
                    np.add.at(totals, rows, self._count_parts(parts))
                    parts, rows, size = [], [], 0
        if parts:
            np.add.at(totals, rows, self._count_parts(parts))
        return totals

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        codes = np.frombuffer(("\n".join(parts) + "\n").encode("utf-32-le"), np.uint32).copy()
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        codes[ends] = 0x110000
        starts = self.splitter.starts(codes)
        width = np.ones(len(codes), np.int64)
        for least in (0x80, 0x800, 0x10000):
            width += codes >= least
        width[ends] = 0
        offsets = np.append(0, np.cumsum(width))[np.append(starts, len(codes))]
        data = "".join(parts).encode()
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        distinct = pieces.dictionary_encode()
        counts = np.fromiter(map(self.counter.count, distinct.dictionary.to_pylist()), np.int64, len(distinct.dictionary))
        self.counter.forget()
        totals = np.append(0, np.cumsum(counts[distinct.indices.to_numpy()]))
        return np.diff(totals[np.append(0, np.searchsorted(starts, ends))])


def token_count(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """The number of tokens of each text under the byte-level BPE file ``tokenizer``."""
    with open(tokenizer, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast({"file": f.read()})

    @F.pandas_udf(LongType())
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = kept_by_worker(shared, TokenCounter)
        for texts in batches:
            yield pd.Series(counter.count(texts.tolist()))

    return counted(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), token_count(docs.sparkSession, text, tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is longer than a training sequence."""
    return count_tokens(table(spark, folder, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
