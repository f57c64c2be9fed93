"""Documents linked by the Jaccard similarity of their word shingles.

Texts become sets of hashed runs of ``words`` words. Equal sets are one class
and go on as one. Classes that agree in a band of min-hashes are gathered into
rough groups; the bands are chosen so that a pair at the threshold is missed
with a probability below 1e-9. Within a rough group, a signature tree finds the
links: its leaves hold documents of similar size, and every node holds the OR of
its documents' token bitmaps and their range of sizes. Two nodes are compared
further only if the largest overlap those allow reaches the threshold, and not
at all once all their documents are connected. Surviving leaves are compared
exactly, on whole sets.

A task returns links that connect, not all pairs. Rough groups above
``GROUP_ROWS`` are cut into pieces of bounded length by size of set, and only
pieces whose sizes can reach the threshold meet, two in a task. They meet in two
rounds. First, all meet a few hundred documents of their group, which connects
most of a group of near copies. After that, pairs within the largest connected
part need no comparison; only the documents outside it meet all others. So the
work on near copies grows with their number, not with its square.

Edge cases: null texts and texts without words have an empty set and are linked
with nothing. Shorter texts than a shingle are one shingle as a whole. Rows
without a doc_id are left out; a repeated doc_id counts as one document, with
the links of all its texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import runs_in_tasks, stored, table
from carelake.operators.components import connected_components

runs_in_tasks(__name__)

GROUP_ROWS = 1500
#: Min-hashes of a document, at most.
HASHES = 420
BITS = 4096
LEAF = 128
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(3).integers(0, 2**64, 256, dtype=np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles, A-Z lower-cased."""
    data = np.frombuffer(b" " + (text or "").encode().lower() + b" ", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    # A word's hash is a sum over its bytes, weighted by their place in the word.
    place = np.arange(len(data)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(data)]))))
    weights = np.cumprod(np.full(int((ends - starts).max()) + 1, _BASE, np.uint64))
    value = np.where(blank, np.uint64(0), _BYTE[data] * weights[np.minimum(place, len(weights) - 1)])
    word = np.add.reduceat(value, starts)
    word = (word ^ (word >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    n = min(words, len(word))
    out = np.zeros(len(word) - n + 1, np.uint64)
    for k in range(n):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + word[k : k + len(out)]
    return np.unique((out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(n))


def band_shape(threshold: float) -> tuple[int, int]:
    """(rows per band, bands) that miss a pair at the threshold less than once in 1e9.

    The longer the bands, the fewer unlike documents share one; they are as long as ``HASHES`` allows.
    """
    shapes = [(rows, math.ceil(math.log(1e-9) / math.log(1 - threshold**rows))) for rows in range(1, 20)]
    return max((s for s in shapes if s[0] * s[1] <= HASHES), default=shapes[0])


def band_keys(tokens: np.ndarray, rows: int, bands: int) -> np.ndarray:
    factors = np.random.default_rng(9).integers(0, 2**63, (rows * bands, 2), dtype=np.uint64) | np.uint64(1)
    low = np.full(rows * bands, 2**64 - 1, np.uint64)
    for at in range(0, len(tokens), 512):
        part = tokens[at : at + 512, None]
        low = np.minimum(low, ((part ^ factors[:, 1]) * factors[:, 0]).min(axis=0))
    key = np.arange(bands, dtype=np.uint64)
    for column in low.reshape(bands, rows).T:
        key = (key ^ (column >> np.uint64(20))) * np.uint64(_BASE)
    return key


class Links:
    """Union-find over the documents of a task, and the links that joined them."""

    def __init__(self, known: np.ndarray):
        self.group = known.copy()
        self.found: list[tuple[int, int]] = []

    def join(self, a: int, b: int) -> None:
        x, y = self.group[a], self.group[b]
        if x != y:
            self.group[self.group == y] = x
            self.found.append((a, b))


def tree_links(sets: list[np.ndarray], threshold: float, known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity reaches the threshold, by a signature tree.

    Sets with the same number in ``known`` are connected already.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort(([int(s[0]) for s in sets], sizes))
    bits = np.zeros((len(sets), BITS), bool)
    for i, s in enumerate(sets):
        bits[i, (s >> np.uint64(40)).astype(np.int64) % BITS] = True
    # Tokens that share a bit with another of their set add this much to what the bitmaps show.
    hidden = sizes - bits.sum(axis=1)
    nodes = [
        (rows, np.packbits(bits[rows].any(axis=0)), sizes[rows].min(), sizes[rows].max(), hidden[rows].max(), ())
        for rows in np.split(order, range(LEAF, len(order), LEAF))
    ]
    while len(nodes) > 1:
        nodes = [
            (
                np.concatenate([n[0] for n in below]), np.bitwise_or.reduce([n[1] for n in below]),
                min(n[2] for n in below), max(n[3] for n in below), max(n[4] for n in below), below,
            )
            for below in (nodes[i : i + 4] for i in range(0, len(nodes), 4))
        ]
    links, todo = Links(np.arange(len(sets)) if known is None else known), [(nodes[0], nodes[0])]
    while todo:
        a, b = todo.pop()
        (rows_a, bits_a, least_a, most_a, hidden_a, below_a), (rows_b, bits_b, least_b, most_b, hidden_b, below_b) = a, b
        if len(set(links.group[rows_a]) | set(links.group[rows_b])) == 1:
            continue
        if a is not b:
            overlap = min(most_a, most_b, int(np.bitwise_count(bits_a & bits_b).sum()) + min(hidden_a, hidden_b))
            if overlap < threshold / (1 + threshold) * (least_a + least_b) - 1e-6 or min(most_a, most_b) < threshold * max(least_a, least_b):
                continue
        if below_a or below_b:
            if a is b:
                todo += [(x, y) for i, x in enumerate(below_a) for y in below_a[i:]]
            else:
                todo += [(x, y) for x in below_a or (a,) for y in below_b or (b,)]
            continue
        _compare(sets, sizes, rows_a, rows_b, threshold, links)
    return links.found


def _compare(sets: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float, links: Links) -> None:
    """Exact intersections of two leaves, from the tokens that both hold."""
    tokens = np.intersect1d(np.concatenate([sets[i] for i in left]), np.concatenate([sets[i] for i in right]))
    common = np.zeros((len(left), len(right)))
    for at in range(0, len(tokens), 1 << 16):
        part = tokens[at : at + (1 << 16)]
        tables = [np.stack([np.isin(part, sets[i], assume_unique=True) for i in side]).astype(np.float32) for side in (left, right)]
        common += tables[0] @ tables[1].T
    percent = round(100 * threshold)
    near = 100 * common >= percent * (sizes[left][:, None] + sizes[right][None, :] - common)
    for x, y in zip(*np.nonzero(near)):
        links.join(left[x], right[y])


def _meetings(members: DataFrame, threshold: float) -> DataFrame:
    """(doc_id, component, label, meeting): the meetings in which each document is compared.

    ``members`` has node, component, label, n_shingles, large and open. Open
    documents meet all of their component, the others only open ones. In large
    components, sets more than one step of size apart cannot reach the threshold.
    """
    step = F.floor(F.log(F.col("n_shingles")) / math.log(1 / threshold) + 1e-9).cast("int")
    stepped = members.withColumn("step", F.when(F.col("large"), step).otherwise(0))
    cuts = lambda which: F.ceil(F.count_if(which) / (GROUP_ROWS // 2)).cast("int")
    pieces = stepped.groupBy("component", "step").agg(cuts(F.col("open")).alias("open_cuts"), cuts(~F.col("open")).alias("closed_cuts"))
    near = lambda by, name: pieces.select(
        "component", (F.col("step") + by).alias("step"), F.col("open_cuts").alias(f"{name}_open"), (F.col("open_cuts") + F.col("closed_cuts")).alias(f"{name}_cuts")
    )
    dealt = stepped.join(pieces, ["component", "step"])
    for by, name in ((0, "here"), (-1, "next"), (1, "last")):
        dealt = dealt.join(near(by, name), ["component", "step"], "left")
    # The open pieces of a step come first.
    place = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    cut = F.when(F.col("open"), place(F.col("open_cuts"))).otherwise(F.col("open_cuts") + place(F.col("closed_cuts")))
    name = lambda a, i, b, j: F.struct(a.alias("a"), i.alias("i"), b.alias("b"), j.alias("j"))
    here, c, is_open = F.col("step"), F.col("cut"), F.col("open")

    def with_pieces(of: str, meeting: Callable[[Column], Column]) -> Column:
        """Meetings with all pieces of a step for an open document, and with its open pieces for another."""
        n = F.coalesce(F.when(is_open, F.col(f"{of}_cuts")).otherwise(F.col(f"{of}_open")), F.lit(0))
        return F.transform(F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>")), meeting)

    return dealt.withColumn("cut", cut).select(
        F.col("node").alias("doc_id"), "component", "label",
        F.explode(F.concat(
            with_pieces("here", lambda j: name(here, F.least(c, j), here, F.greatest(c, j))),
            with_pieces("next", lambda j: name(here, c, here + 1, j)),
            with_pieces("last", lambda j: name(here - 1, j, here, c)),
        )).alias("meeting"),
    )


def similar_documents(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document; the component is its smallest doc_id."""
    rows, bands = band_shape(threshold)
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = shingles(text, words)
                digest = int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "big", signed=True) if len(tokens) else None
                out.append((doc_id, len(tokens), digest, band_keys(tokens, rows, bands).view(np.int64) if len(tokens) else None))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types], names=["doc_id", "n_shingles", "digest", "bands"])

    sketches = stored(texts.mapInArrow(sketched, "doc_id bigint, n_shingles bigint, digest bigint, bands array<bigint>"), "shingle-sketches")
    classes = sketches.where("digest IS NOT NULL").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"))
    same = sketches.join(classes, ["digest", "n_shingles"]).select("doc_id", "first", "bands")
    keyed = same.where("doc_id = first").select(F.col("first").alias("src"), F.explode(F.array_distinct("bands")).alias("key"))
    centres = keyed.groupBy("key").agg(F.min("src").alias("dst"), F.max("src").alias("last")).where("dst < last")
    rough = stored(connected_components(keyed.join(centres, "key").where("src != dst").select("src", "dst").distinct()), "rough-groups")

    def links(group: pa.Table) -> pa.Table:
        sets = [shingles(t, words) for t in group["text"].to_pylist()]
        filled = [i for i, s in enumerate(sets) if len(s)]
        ids, known = group["doc_id"].to_numpy()[filled], np.unique(group["label"].to_numpy()[filled], return_inverse=True)[1]
        found = tree_links([sets[i] for i in filled], threshold, known) if len(filled) > 1 else []
        return pa.table({"src": pa.array([ids[a] for a, _ in found], pa.int64()), "dst": pa.array([ids[b] for _, b in found], pa.int64())})

    def compared(members: DataFrame, label: str) -> DataFrame:
        meetings = texts.join(_meetings(members, threshold), "doc_id")
        return stored(meetings.groupBy("component", "meeting").applyInArrow(links, "src bigint, dst bigint"), label)

    sizes = rough.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    # A document whose id stands at several texts takes part with the size of each.
    own_sizes = sketches.where("n_shingles > 0").select(F.col("doc_id").alias("node"), "n_shingles").distinct()
    sized = rough.join(own_sizes, "node").join(sizes, "component")
    members = stored(sized.select("node", "component", "n_shingles", "size", (F.col("size") > GROUP_ROWS).alias("large")), "rough-members")
    among_first = F.pmod(F.xxhash64("node", F.lit("first")), F.col("size")) < GROUP_ROWS // 4
    linked = compared(members.select("*", F.col("node").alias("label"), (~F.col("large") | among_first).alias("open")), "shingle-links")
    large = members.where("large")
    if not large.isEmpty():
        parts = connected_components(linked.join(large.select("node"), F.col("src") == F.col("node"), "left_semi")).withColumnRenamed("component", "part")
        labelled = large.join(parts, "node", "left").withColumn("label", F.coalesce("part", "node"))
        main = labelled.groupBy("component", "label").count().groupBy("component").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
        rest = labelled.join(main, "component").withColumn("open", F.col("label") != F.col("main"))
        linked = linked.unionByName(compared(rest, "more-shingle-links"))
    joined = connected_components(linked.unionByName(same.where("doc_id != first").select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))))
    found = joined.withColumnRenamed("node", "doc_id").withColumnRenamed("component", "component_id")
    counts = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return counts.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id. Rows without an id stay."""
    groups = similar_documents(docs, words, threshold)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def run_shingle_join(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_documents(table(spark, folder, "documents"), 3, 0.9)
