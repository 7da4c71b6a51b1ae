"""Benchmark passages against a search of every window."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from brute import shared_words
from recontab.llm.bitmaps import bitmap
from recontab.llm.contamination import contamination, mark_texts


@pytest.fixture()
def tables(spark, scratch):
    def write(documents, items):
        spark.createDataFrame(documents, "doc_id long, text string, item string").write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch
    return write


def test_hits_equal_window_search(spark, tables):
    rng = random.Random(4)
    words = lambda n: [rng.choice(("Ab", "c3", "é", "dd", "e", "F")) + str(rng.randrange(9)) for _ in range(n)]
    items = {k: " ".join(words(n)) for k, n in enumerate((10, 11, 25, 60, 9, 3, 1, 300))}
    items |= {20: None, 21: "", 22: "?!", 23: "the same " * 12, 100: items[2]}
    texts: list[str | None] = [None, "", "...", "the same " * 40, "\x7f,".join(words(4000))]
    for _ in range(60):
        source = (rng.choice([t for t in items.values() if t]) or "").split()
        a = rng.randrange(len(source))
        part = source[a:a + rng.choice((3, 9, 10, 11, 30))]
        texts.append(rng.choice((" ", "--", "\n")).join(words(rng.choice((0, 3, 40))) + part + words(rng.choice((0, 5)))))
    base = tables([(k, t, "x") for k, t in enumerate(texts)], list(items.items()))
    got = {r["doc_id"]: r for r in contamination(spark, base).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        n_words, n_hit, found = shared_words(text, items)
        names = ",".join(sorted(map(str, found)))
        expected = (n_words, n_hit, len(found), hashlib.sha256(names.encode()).hexdigest(), n_hit > 0)
        assert tuple(got[k])[1:] == expected, text


def test_no_items_and_no_documents(spark, tables):
    base = tables([(1, "some words", None)], [])
    assert [tuple(r)[:4] for r in contamination(spark, base).collect()] == [(1, 2, 0, 0)]


def test_empty_documents(spark, tables):
    assert contamination(spark, tables([], [(1, "a b c")])).count() == 0


def test_common_phrase_of_fewer_words_pairs_nothing(spark):
    """Nine shared words give fingerprints in common, but no ten words around one."""
    rng = random.Random(1)
    phrase = "which of the following is the most likely answer"
    text = lambda k: (k, f"w{rng.getrandbits(60)} {phrase} x{rng.getrandbits(60)} and more words here {k}")
    keys = lambda marked: marked.select(F.explode("marks").alias("m")).select(F.explode("m.keys").alias("key")).where("key is not null")
    items = keys(mark_texts(spark.createDataFrame([text(k) for k in range(300)], "id long, text string")))
    known = bitmap(items, F.col("key"))
    documents = spark.createDataFrame([text(1000 + k) for k in range(300)] + [(9, phrase + " a b c")], "id long, text string")
    assert items.count() > 3000 and keys(mark_texts(documents, [], known)).join(items, "key").count() == 0
