"""Groups of near-duplicate documents by circulant MinHash.

A document's set holds its distinct word shingles.  One permutation
scatters the shingles over a fixed universe.  A second one, shifted by one place
for each coordinate, gives the whole signature.  Documents that agree on a band
of coordinates share a bucket.

Documents with equal sets form one class.  In each bucket every class is
compared, on full sets, with the bucket's hub: the class that shares the most
buckets.  Classes linked to the hub are in one group, whatever links they have
among themselves.  A class m that is not linked to the hub h can only be linked
to a class t that differs from h in the same shingles.  With R removed from h and
A added to it, and c shared differences, the similarity is 0.8 or more only if

    9 c >= (5 R_m + 4 A_m - |h|) + (5 R_t + 4 A_t),

and the first bracket is positive.  So t must share more than half of its
differences, one of which is among its first few.  A join on these finds the
remaining pairs, without listing all pairs of a bucket.  Small bitmaps of the
differences bound c from above and leave out pairs that share a few by chance.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab.llm.bitmaps import bitmap, may_have
from recontab.llm.components import components
from recontab.llm.storage import stored, table
from recontab.llm.words import SPACED, mix, runs, text_words

SHINGLE = 5  # words
BANDS, ROWS = 32, 6  # a pair at 0.8 shares no bucket with a probability of 6 in 100,000
UNIVERSE_BITS = 20
WORDS = 4  # 64-bit words in a bitmap of differences

_random = np.random.default_rng(7)
_SCATTER = _random.permutation(1 << UNIVERSE_BITS).astype(np.int32)
_ORDER = _random.permutation(1 << UNIVERSE_BITS).astype(np.uint32)
_ORDER = np.concatenate([_ORDER, _ORDER[:BANDS * ROWS]])  # so that a shift is a view

_ENTRY = pa.struct([("shingle", pa.int64()), ("room", pa.int32())])


def shingle_sets(texts: pa.Array, size: int = SHINGLE):
    """The sorted distinct shingle hashes of each text, in order.  Shorter texts
    have their whole word sequence as one shingle, wordless ones none."""
    for words in text_words(texts, SPACED):
        shingles = runs(words.hashes, size)
        for begin, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            n = end - begin
            yield np.unique(shingles[begin:end - size + 1]) if n >= size else runs(words.hashes[begin:end], n)[:n]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Band hashes, (sets, BANDS), of non-empty sets."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    places = _SCATTER[np.concatenate(sets) >> np.uint64(64 - UNIVERSE_BITS)]
    bands = np.zeros((BANDS, len(sets)), np.uint64)
    for k in range(BANDS * ROWS):
        least = np.minimum.reduceat(_ORDER[k:].take(places), starts)
        bands[k // ROWS] = mix(bands[k // ROWS] + least + np.uint64(k + 1))
    return bands.T


def sign(documents: DataFrame, size: int) -> DataFrame:
    """(row, doc_id, n_shingles, set_id, bands) of documents (row, doc_id, text)."""

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 250):
                part = batch.slice(first, 250)
                sets = list(shingle_sets(part.column(2), size))
                full = [s for s in sets if len(s)]
                bands = iter(signatures(full).view(np.int64).tolist() if full else [])
                yield pa.record_batch([
                    part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s) for s in sets], pa.binary()),
                    pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["row", "doc_id", "n_shingles", "set_id", "bands"])

    return documents.mapInArrow(run, "row long, doc_id long, n_shingles long, set_id binary, bands array<long>")


def _set_id(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _sets_of(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(node, shingles) for the classes ``wanted`` (node, set_id).  The texts are
    read again, and a bitmap leaves out most others before the exact join."""
    known = bitmap(wanted, F.xxhash64("doc_id"))

    def run(batches):
        for batch in batches:
            held = batch.filter(pa.array(may_have(known, batch.column(2).to_numpy().view(np.uint64))))
            for first in range(0, held.num_rows, 250):
                sets = [s for s in shingle_sets(held.column(1).slice(first, 250), size) if len(s)]
                yield pa.record_batch([pa.array([_set_id(s) for s in sets], pa.binary()),
                                       pa.array([s.tobytes() for s in sets], pa.binary())], ["set_id", "shingles"])

    found = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("h")).mapInArrow(
        run, "set_id binary, shingles binary")
    return found.join(wanted.select("node", "set_id"), "set_id").select("node", "shingles").dropDuplicates(["node"])


def _compare(batches):
    """Rows (u, v, crowd, sets of u and v) -> whether u and v are linked and, in
    crowded buckets, how v differs from u."""
    for batch in batches:
        linked, excess, bits, probes, index = [], [], [], [], []
        for crowd, a, b in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4)):
            a, b = (np.frombuffer(x.as_buffer(), np.int64) for x in (a, b))
            both = np.concatenate([a, b])
            both.sort()
            same = int((both[1:] == both[:-1]).sum())
            link = 100 * same >= 80 * (len(both) - same)
            linked.append(link)
            removed, added = len(a) - same, len(b) - same
            weight = 5 * removed + 4 * added
            excess.append(weight - len(a))
            if crowd:
                own = np.concatenate([np.setdiff1d(b, a, True), np.setdiff1d(a, b, True)])
                seen = np.zeros(64 * WORDS, bool)
                seen[own % (64 * WORDS)] = True
                bits.append(np.packbits(seen).view(np.int64).tolist())
                room = 9 * (len(own) - np.arange(len(own))) - weight
                index.append([{"shingle": s, "room": r} for s, r in zip(own[room > 0].tolist(), room[room > 0].tolist())])
                probes.append([] if link else own.tolist())
            else:
                bits.append(None)
                index.append([])
                probes.append([])
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(linked, pa.bool_()),
                               pa.array(excess, pa.int32()), pa.array(bits, pa.list_(pa.int64())), pa.array(probes, pa.list_(pa.int64())),
                               pa.array(index, pa.list_(_ENTRY))], ["u", "v", "linked", "excess", "bits", "probes", "index"])


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    of_v = sets.select(F.col("node").alias("v"), F.col("shingles").alias("b"))
    of_u = sets.select(F.col("node").alias("u"), F.col("shingles").alias("a"))
    return (pairs.join(of_v, "v").join(of_u, "u").select("u", "v", "crowd", "a", "b").mapInArrow(
        _compare, "u long, v long, linked boolean, excess int, bits array<long>, probes array<long>, "
                  "index array<struct<shingle:long,room:int>>"))


def links(classes: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """(u, v) links that connect every two linked classes which share a bucket.
    ``classes`` has node, doc_id, set_id and bands."""
    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(shared, "bucket"), "shared-buckets")
    degrees = members.groupBy("node").agg(F.sum("n").alias("degree"))
    hubs = (members.join(degrees, "node").groupBy("bucket")
            .agg(F.max(F.struct("degree", "node")).getField("node").alias("u")))
    pairs = (members.join(hubs, "bucket").where("node <> u").groupBy("u", F.col("node").alias("v"))
             .agg(F.max(F.col("n") > 2).alias("crowd")))
    sets = stored(_sets_of(documents, classes.join(degrees, "node", "left_semi"), size), "shingle-sets")
    tested = stored(_compared(pairs, sets), "tested-pairs")
    index = (tested.select("u", F.col("v").alias("t"), F.col("bits").alias("t_bits"),
                          F.col("index")[0]["room"].alias("most"), F.explode("index").alias("i"))
             .select("u", "t", "t_bits", "most", "i.shingle", "i.room"))
    probes = tested.where("not linked").select("u", "v", "excess", "bits", F.explode("probes").alias("shingle"))
    # The first difference's room is 9 |D_t| - (5 R_t + 4 A_t), and c is at most |D_t| less the bits that v lacks.
    lacking = sum(F.bit_count(F.col("t_bits")[k].bitwiseAND(F.bitwise_not(F.col("bits")[k]))) for k in range(WORDS))
    more = (probes.join(index, ["u", "shingle"])
            .where((F.col("excess") <= F.col("room")) & (F.col("excess") <= F.col("most") - 9 * lacking) & F.expr("v <> t"))
            .select(F.least("v", "t").alias("u"), F.greatest("v", "t").alias("v"), F.lit(False).alias("crowd")).distinct())
    return tested.where("linked").select("u", "v").unionByName(_compared(more, sets).where("linked").select("u", "v"))


def group_documents(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(row, doc_id, n_shingles, component_id, first) of documents (doc_id, text),
    compared by shingles of ``size`` words.

    A column ``row`` with a unique number for each row is used if there is one.
    component_id is the smallest doc_id that links lead to.  ``first`` is true for
    exactly one row of each group, one with that id.  Texts that are null or have
    no words are linked with nothing, and neither are their repeats.  Rows with a
    null doc_id take part; only a group of nothing else has a null component_id.  Other
    columns are not read, and an empty table gives an empty result."""
    row = F.col("row") if "row" in documents.columns else F.monotonically_increasing_id().alias("row")
    documents = documents.select(row, F.col("doc_id").cast("long"), "text")
    signed = stored(sign(documents, size), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("doc_id"), F.count("*").alias("n"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least"),
        F.first("bands").alias("bands")), "classes")
    group = components(links(classes, documents, size)).select(F.col("u").alias("node"), F.col("v").alias("group"))
    grouped = classes.join(group, "node", "left").withColumn("group", F.coalesce("group", "node"))
    groups = grouped.groupBy("group").agg(F.min("least").alias("least"), F.sum("n").alias("n")).where("n > 1")
    found = grouped.select("set_id", "group").join(groups, "group").select("set_id", "least")
    return (signed.drop("bands").join(found, "set_id", "left").select(
        "row", "doc_id", "n_shingles",
        F.when(F.col("least").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        F.coalesce(F.col("row") == F.col("least.row"), F.lit(True)).alias("first")))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of every document by four-word shingles, and whether it is the one to keep."""
    return group_documents(table(spark, base, "documents", "doc_id", "text"), size=4).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
