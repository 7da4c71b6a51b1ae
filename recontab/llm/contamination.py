"""Benchmark passages in documents, found by winnowed fingerprints.

Of every six consecutive five-word hashes the smallest is kept, so any ten words
that a document shares with a benchmark item share a kept hash at the same place in them.
Fingerprints are joined by all ten words and this place, so a phrase of fewer words, however
common, pairs no document with an item.  They carry the hashes of the words around
them, and a matching pair is extended over these, which decides every ten-word window through
the match without going back to the texts.  Items of fewer than ten words are matched as a whole.

Most fingerprints of documents match nothing.  A bitmap of fixed size, made from
the benchmark's fingerprints, leaves these out before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recontab.llm.bitmaps import bitmap, may_have
from recontab.llm.storage import stored, table
from recontab.llm.words import ALPHANUMERIC, mix, runs, text_words

WINDOW = 10
GRAM = 5
SPAN = WINDOW - GRAM + 1  # hashes from which one is kept: shares of WINDOW words are never missed
MARGIN = WINDOW - GRAM  # words carried on either side of a match

_MARKED = "row long, id long, n_words long, marks array<struct<keys:array<long>,at:long,length:int,around:binary>>"


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that are smallest in some SPAN consecutive ones."""
    if len(hashes) < SPAN:
        return np.arange(len(hashes))
    least = np.lib.stride_tricks.sliding_window_view(hashes, SPAN)
    least = np.minimum.reduce([least[:, k] for k in range(SPAN)])
    padded = np.concatenate([np.zeros(SPAN - 1, np.uint64), least, np.zeros(SPAN - 1, np.uint64)])
    most = np.maximum.reduce([padded[k:k + len(hashes)] for k in range(SPAN)])
    return np.flatnonzero(hashes == most)


def mark_texts(texts: DataFrame, short_lengths: list[int] | None = None, known: np.ndarray | None = None) -> DataFrame:
    """(row, id, n_words, marks) of texts (id, text): the kept fingerprints, each with a key for
    every window of ten words that holds it.

    ``short_lengths`` None marks benchmark items, of which short ones get one
    mark for all their words.  Otherwise every run of each such length is a
    mark too.  With a bitmap ``known`` only keys whose bit is set are returned."""

    def mark(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for words in text_words(batch.column(1), ALPHANUMERIC):
                counts = np.diff(words.bounds)
                text_of = np.repeat(np.arange(len(counts)), counts)
                found = []
                short = range(1, WINDOW) if short_lengths is None else short_lengths
                for n, whole in ((GRAM, False), *((n, True) for n in short)):
                    hashes = runs(words.hashes, n)
                    inside = text_of[:len(hashes)] == text_of[n - 1:] if len(hashes) else np.zeros(0, bool)
                    if whole:
                        at = np.flatnonzero(inside & (counts[text_of[:len(hashes)]] == n) if short_lengths is None else inside)
                        hashes = (hashes ^ np.uint64(n))[at]
                    else:
                        at = winnow(np.where(inside, hashes, np.uint64(2**64 - 1)))
                        at = at[inside[at]]
                        at = at[counts[text_of[at]] >= WINDOW]
                    keys, held = np.zeros((len(at), SPAN), np.uint64), np.zeros((len(at), SPAN), bool)
                    if whole:
                        keys[:, 0], held[:, 0] = hashes, True
                    elif len(at):
                        keys, held = _windows(at, runs(words.hashes, WINDOW), words.bounds[text_of[at]], words.bounds[text_of[at] + 1])
                    if known is not None:
                        held &= may_have(known, keys)
                    some = held.any(1)
                    found.append((at[some], keys[some], held[some], np.full(some.sum(), n if whole else 0, np.int32)))
                at, keys, held, lengths = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(at, kind="stable")
                at, keys, held, lengths = (x[order] for x in (at, keys, held, lengths))
                begin, end = (words.bounds[text_of[at] + k] if len(at) else at for k in (0, 1))
                around = [b"" if n else _around(words.hashes, *x) for n, *x in zip(lengths, at, begin, end)]
                marks = pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * SPAN),
                                              pa.array(keys.view(np.int64).ravel(), mask=~held.ravel())),
                     pa.array(at - begin, pa.int64()), pa.array(lengths), pa.array(around, pa.binary())],
                    ["keys", "at", "length", "around"])
                ends = np.searchsorted(at, words.bounds)
                ids = batch.column(0).slice(words.first_text, len(counts))
                yield pa.record_batch([
                    pa.array(np.arange(row, row + len(counts))), ids.cast(pa.int64()), pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), marks)],
                    ["row", "id", "n_words", "marks"])
                row += len(counts)

    return texts.mapInArrow(mark, _MARKED)


def _windows(at: np.ndarray, windows: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, which of them lie within their text) of the windows that begin 0, 1, ... words
    before each kept hash."""
    back = np.arange(SPAN)
    start = at[:, None] - back
    inside = (start >= begin[:, None]) & (start + WINDOW <= end[:, None])
    return mix(windows[np.where(inside, start, 0)] + back.astype(np.uint64)), inside


def _around(hashes: np.ndarray, place: int, begin: int, end: int) -> bytes:
    """Hashes of MARGIN words before the match and after it, 0 beyond the text."""
    out = np.zeros(2 * MARGIN, "<u8")
    left, right = hashes[max(begin, place - MARGIN):place], hashes[place + GRAM:min(end, place + GRAM + MARGIN)]
    out[MARGIN - len(left):MARGIN], out[MARGIN:MARGIN + len(right)] = left, right
    return out.tobytes()


def _extend(batches):
    """Matched fingerprints -> the shared words around them: row, item, begin and end."""
    for batch in batches:
        row, item, at, length, a, b, back = batch.columns
        at, length = at.to_numpy(), length.to_numpy()
        blank = b"\0" * 16 * MARGIN
        left, right = np.zeros(len(at), np.int64), length.astype(np.int64)
        a, b = (np.frombuffer(b"".join(x.as_py() or blank for x in side), "<u8").reshape(-1, 2 * MARGIN)
                for side in (a, b))
        same = (a == b) & (a != 0)
        before = np.logical_and.accumulate(same[:, MARGIN - 1::-1], 1).sum(1)
        after = np.logical_and.accumulate(same[:, MARGIN:], 1).sum(1)
        seed = length == 0
        left[seed], right[seed] = before[seed], GRAM + after[seed]
        # A pair meets once for each shared window around its hash: the shortest way back counts.
        kept = ~seed | (back.to_numpy() == np.maximum(0, MARGIN - after))
        yield pa.record_batch([row, item, pa.array(at - left), pa.array(at + right)],
                              ["row", "item", "begin", "end"]).filter(pa.array(kept))


def _by_key(marked: DataFrame, of: Column) -> DataFrame:
    """One row per key of each mark: ``of``, at, length, around, hash, and back, how many words
    before the mark its window begins."""
    marks = marked.select(of, F.explode("marks").alias("m"))
    return marks.select(marks.columns[0], "m.at", "m.length", "m.around", F.posexplode("m.keys").alias("back", "hash")).where("hash is not null")


def find_passages(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, passages) of documents (id, text) and benchmark (id, text).

    The first has row (unique, also for repeated ids), id and n_words; the second
    row, item, begin and end: words that the document shares with an item, in
    windows of WINDOW words or, for shorter items, all their words.  Null and
    empty texts and items have no words and share nothing.  Other columns are not read, and
    without documents or items there are no passages."""
    items = stored(mark_texts(benchmark), "benchmark-marks")
    item_marks = _by_key(items, F.col("id").alias("item")).select("hash", "back", "length", "item", F.col("around").alias("b")).distinct()
    lengths = [r["n_words"] for r in items.where(F.col("n_words").between(1, WINDOW - 1)).select("n_words")
               .distinct().collect()]
    marked = stored(mark_texts(documents, sorted(lengths), bitmap(item_marks, F.col("hash"))), "document-marks")
    pairs = _by_key(marked, F.col("row")).withColumnRenamed("around", "a").join(item_marks, ["hash", "back", "length"])
    passages = pairs.select("row", "item", "at", "length", "a", "b", "back").mapInArrow(
        _extend, "row long, item long, begin long, end long")
    return marked.drop("marks"), passages


def contamination(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    documents, passages = find_passages(
        table(spark, base, "documents", "doc_id", "text"), table(spark, base, "benchmark", "item_id", "text"))
    passages = stored(passages.distinct(), "benchmark-passages")
    reached = F.coalesce(F.max("end").over(
        Window.partitionBy("row").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hit = (passages.groupBy("row", "begin").agg(F.max("end").alias("end"))
           .withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("begin", reached)))
           .groupBy("row").agg(F.sum("new").alias("n_hit")))
    items = (passages.where("item is not null").select("row", "item").distinct()
             .groupBy("row").agg(F.array_sort(F.collect_list(F.col("item").cast("string"))).alias("items")))
    names = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (documents.join(hit, "row", "left").join(items, "row", "left")
            .select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
                    F.size(names).cast("long").alias("n_items"),
                    F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")))
