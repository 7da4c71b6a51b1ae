"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint has 64 bits.  Each is the majority of that bit over the hashes of
all word shingles, repeats included.  Distinct fingerprints are the leaves of a
binary trie, where a node is a prefix.  The trie is joined with itself: pairs of
nodes at the same depth are visited together, the bits in which their prefixes
differ add up, and a pair beyond the error budget is dropped with all below it.

The upper levels of this join are Spark joins over prefixes.  They end at
subtries of a bounded number of fingerprints, and each remaining pair of
subtries is joined further down in one task.  A prefix that holds more is dealt
over several subtries, which are all compared.  A fingerprint has at most 2,080
others within 2 bits, so the work of a task is bounded too, and a task returns no
more links than it takes to connect what it found.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recontab.llm.components import components
from recontab.llm.storage import stored, table

SHINGLE = 3  # words
SEED = 42
BUDGET = 2  # differing bits
SUBTRIE = 1 << 13  # fingerprints
STEP = 4  # bits that one Spark join descends
PAIRS = 1 << 20  # node pairs that a task expands at once

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """The fingerprint of one text; zero if it is null or has no words.  ``bytes.split``
    parts words at exactly the six ASCII white-space characters."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(size, len(words)) - 1:].tolist()
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        part = hashes[k:k + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint) of documents (doc_id, text), as signed 64-bit integers."""

    def run(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), size) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _halves(prints: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> np.ndarray:
    """Where the bit at ``depth`` becomes one in the sorted ranges low to high."""
    bit = np.uint64(63 - depth)
    begin = (prints[low] >> bit | np.uint64(1)) << bit
    return np.clip(np.searchsorted(prints, begin), low, high)


def close_pairs(a: np.ndarray, b: np.ndarray, budget: int = BUDGET):
    """Index arrays (i, j) of all a[i] and b[j] that differ in 1 to ``budget`` bits.
    ``a`` and ``b`` are sorted and hold unsigned 64-bit integers without repeats."""
    if not len(a) or not len(b):
        return
    todo = [(0, *(np.array([x]) for x in (0, len(a), 0, len(b), 0)))]
    while todo:
        depth, a0, a1, b0, b1, spent = todo.pop()
        if len(a0) > PAIRS:
            half = len(a0) // 2
            todo += [(depth, *(x[s] for x in (a0, a1, b0, b1, spent))) for s in (slice(half, None), slice(half))]
            continue
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[single], b0[single]
        differ = np.bitwise_count(a[i] ^ b[j])
        close = (differ > 0) & (differ <= budget)
        if close.any():
            yield i[close], j[close]
        a0, a1, b0, b1, spent = (x[~single] for x in (a0, a1, b0, b1, spent))
        if depth == 64 or not len(a0):
            continue
        am, bm = _halves(a, a0, a1, depth), _halves(b, b0, b1, depth)
        children = [np.concatenate(x) for x in zip((a0, am, b0, bm, spent), (am, a1, bm, b1, spent),
                                                   (a0, am, bm, b1, spent + 1), (am, a1, b0, bm, spent + 1))]
        kept = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget)
        todo.append((depth + 1, *(x[kept] for x in children)))


def _connect(left: np.ndarray, right: np.ndarray, budget: int) -> list[tuple[int, int]]:
    """Links that connect all close pairs of two subtries, fewer than they have leaves."""
    prints, root = np.union1d(left, right), {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    links = []
    at_left, at_right = np.searchsorted(prints, left), np.searchsorted(prints, right)
    for i, j in close_pairs(left, right, budget):
        for x, y in zip(at_left[i].tolist(), at_right[j].tolist()):
            x, y = find(x), find(y)
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((x, y))
    values = prints.view(np.int64).tolist()
    return [(values[x], values[y]) for x, y in links]


def _prefix(column: str, bits: int):
    return F.shiftrightunsigned(column, 64 - bits) if bits else F.lit(0).cast("long")


def _subtrie_pairs(prefixes: DataFrame, depth: int, budget: int) -> DataFrame:
    """(a, b) of prefixes of ``depth`` bits, a <= b, that differ in at most ``budget``
    bits.  Each join descends a few levels and keeps only nodes that exist."""
    pairs = prefixes.sparkSession.range(1).select(F.col("id").alias("a"), F.col("id").alias("b"))  # the root with itself
    for level in [*range(STEP, depth, STEP), *([depth] if depth else [])]:
        bits = (level - 1) % STEP + 1
        nodes = prefixes.select(F.shiftright("prefix", depth - level).alias("node")).distinct()
        a = nodes.select(F.shiftright("node", bits).alias("a"), F.col("node").alias("left"))
        b = nodes.select(F.shiftright("node", bits).alias("b"), F.col("node").alias("right"))
        pairs = (pairs.join(a, "a").join(b, "b")
                 .where((F.col("left") <= F.col("right")) & (F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= budget))
                 .select(F.col("left").alias("a"), F.col("right").alias("b")))
    return pairs


def links(prints: DataFrame, budget: int = BUDGET, subtrie: int = SUBTRIE) -> DataFrame:
    """(u, v) links that connect every two of the distinct ``fingerprint`` values which
    differ in at most ``budget`` bits."""
    depth = max(0, ceil(log2(max(1, prints.count()) / subtrie)))
    keyed = prints.select("fingerprint", _prefix("fingerprint", depth).alias("prefix"))
    sizes = keyed.groupBy("prefix").agg(F.ceil(F.count("*") / subtrie).alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), "parts").alias("part")
    tries = stored(keyed.join(sizes, "prefix").select("prefix", part, "fingerprint").groupBy("prefix", "part")
                   .agg(F.collect_list("fingerprint").alias("leaves")), "subtries")
    a = tries.select(F.col("prefix").alias("a"), F.col("part").alias("a_part"), F.col("leaves").alias("a_leaves"))
    b = tries.select(F.col("prefix").alias("b"), F.col("part").alias("b_part"), F.col("leaves").alias("b_leaves"))
    pairs = (_subtrie_pairs(sizes, depth, budget).join(a, "a").join(b, "b")
             .where((F.col("a") < F.col("b")) | (F.col("a_part") <= F.col("b_part"))))

    def run(batches):
        for batch in batches:
            found = [link for a, b in zip(batch.column(0), batch.column(1)) for link in _connect(
                *(np.sort(x.values.to_numpy().view(np.uint64)) for x in (a, b)), budget)]
            yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["u", "v"])

    return pairs.select("a_leaves", "b_leaves").repartition(F.rand(7)).mapInArrow(run, "u long, v long")


def group_fingerprints(documents: DataFrame, size: int = SHINGLE, budget: int = BUDGET) -> DataFrame:
    """(doc_id, fingerprint, component_id) of documents (doc_id, text).

    component_id is the smallest doc_id that links lead to.  Texts that are null or
    have no words share the fingerprint zero and are linked like any others.  Rows
    with a null doc_id take part; only a group of nothing else has a null
    component_id.  Repeated rows stay, other columns are not read, and an empty
    table gives an empty result."""
    signed = stored(fingerprints(documents, size), "fingerprints")
    classes = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    group = components(links(signed.select("fingerprint").distinct(), budget)).select(
        F.col("u").alias("fingerprint"), F.col("v").alias("group"))
    grouped = classes.join(group, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    return signed.join(grouped.select("fingerprint", "group").join(least, "group").drop("group"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint of every document, as 16 hexadecimal digits, and its group."""
    return group_fingerprints(table(spark, base, "documents", "doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
