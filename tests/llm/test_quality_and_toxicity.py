"""Classifiers of documents on made-up texts.  The insults are invented for the
tests and occur in no real message."""

from __future__ import annotations

import itertools
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from recontab.llm import line_quality, toxicity
from recontab.llm.line_quality import document_quality
from recontab.llm.toxicity import document_toxicity


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    good, moves, bounds = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([0, 4, 5, 9])
    chances, pairs, inner = line_quality.marginals(good, bounds, moves)
    for a, b in zip(bounds, bounds[1:]):
        weight, total = np.zeros(b - a), 0.0
        for states in itertools.product((0, 1), repeat=b - a):
            w = np.exp(sum(good[a + k] * s for k, s in enumerate(states)) + sum(moves[s, t] for s, t in zip(states, states[1:])))
            total += w
            weight += w * np.array(states)
        assert np.allclose(chances[a:b], weight / total)
    assert inner.tolist() == [1, 2, 3, 6, 7, 8] and np.allclose(pairs.sum((1, 2)), 1)


def _documents(rng: random.Random, n: int, base: int):
    """(doc_id, text, quality, toxic): good prose or junk lines, with invented insults in some."""
    word = lambda: "".join(rng.choices("aeionrstlm", k=rng.randint(2, 8)))
    rows = []
    for k in range(n):
        good, toxic = k % 3 > 0, k % 4 == 0
        lines = [" ".join(word() for _ in range(12)).capitalize() + "." if good else "| 404 >> " + "$$ " * rng.randint(2, 9)
                 for _ in range(rng.randint(2, 9))]
        if toxic:
            lines.insert(1, f"You {rng.choice(('blorgface', 'zumpfhead'))} {word()} of a {rng.choice(('blorgface', 'zumpfhead'))}")
        rows.append((base + k, "\n".join(lines), int(good), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    rows = _documents(random.Random(5), 400, 0)
    labels = [(k, q, t) for k, _, q, t in rows] + [(0, 0, 1), (None, 1, 1), (5, None, None)]
    return (spark.createDataFrame([(k, t, "x") for k, t, *_ in rows] + [(9000, None, "")], "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


ODD = [(1, None, "a"), (1, "", "b"), (None, "\n\n\n", "c"), (2, "word " * 50_000, "d"), (3, "é" * 5000, "e")]


def test_quality_of_unseen_documents(spark, corpus):
    field = line_quality.train(*corpus)
    unseen = _documents(random.Random(6), 120, 1000)
    table = spark.createDataFrame([r[:2] for r in unseen], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in line_quality.score(table, field).collect()}
    assert np.mean([(scores[k] >= 0.5) == q for k, _, q, _ in unseen]) > 0.95
    odd = spark.createDataFrame(ODD, "doc_id long, text string, score string")
    assert all(0 <= r["score"] <= 1 for r in line_quality.score(odd, field).collect())
    kept = line_quality.good_documents(odd.unionByName(corpus[0]), field)
    assert kept.columns == odd.columns and 200 < kept.count() < 300


def test_toxicity_of_unseen_documents(spark, corpus):
    model = toxicity.letter_model(corpus[0].select("text"))
    scorer = toxicity.train(*corpus, model)
    unseen = _documents(random.Random(7), 120, 1000)
    evasive = {"blorgface": "bl0rgf4c3", "zumpfhead": "z u m p f h e a d"}
    hidden = [(k + 5000, t.replace("blorgface", evasive["blorgface"]).replace("zumpfhead", evasive["zumpfhead"]), q, x)
              for k, t, q, x in unseen]
    table = spark.createDataFrame([r[:2] for r in unseen + hidden], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(table, model, scorer).collect()}
    assert np.mean([(scores[k] >= 0.5) == x for k, _, _, x in unseen]) > 0.95
    assert np.mean([(scores[k] >= 0.5) == x for k, _, _, x in hidden]) > 0.9
    odd = spark.createDataFrame(ODD, "doc_id long, text string, score string")
    assert toxicity.harmless_documents(odd, model, scorer).count() == len(ODD)


def test_restored_spelling(spark):
    text = "the little window was open and the silly garden idiot waited " * 50
    model = toxicity.letter_model(spark.createDataFrame([(text,)], "text string"))
    rows = [(1, "an 1d10t in the g4rden"), (2, "i d i o t"), (3, "sillllly window"), (4, "room 101, 24 open"), (5, None)]
    got = toxicity.restore_texts(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {
        1: "an idiot in the garden", 2: "idiot", 3: "silly window", 4: "room 101, 24 open", 5: ""}


def test_long_stretches():
    """Made-up evasive spellings, each longer than any word."""
    text = "the little window was open and the stupid garden idiot waited " * 50
    model = np.full((toxicity.SYMBOLS,) * 3, 0.1)
    codes = [0 if c == " " else ord(c) - 96 for c in text]
    np.add.at(model, (codes[:-2], codes[1:-1], codes[2:]), 1)
    model[0, 0, 1:] = model[:, 0, 1:].sum(0)
    restore = toxicity.Restorer(np.log(model / model.sum(2, keepdims=True)).tolist())
    assert restore(" ".join("thestupididiotwaited")) == "the stupid idiot waited"
    assert restore(".".join("thestupididiotwaited")) == "the stupid idiot waited"
    assert restore("idi" + "o" * 50_000 + "t") == "idiot"
    assert "idiot" in restore("th3|stup1d|g4rden|w4ited|4nd|th3|1d10t").split()


def test_decoding_equals_a_search_of_all_readings():
    """Made-up stretches of letters, look-alikes, signs and repeats under a random letter model."""
    rng = np.random.default_rng(8)
    model = rng.normal(size=(toxicity.SYMBOLS,) * 3) * 3
    code = lambda c: 0 if c == " " else ord(c) - 96

    def choices(noisy, k):
        """What the k-th sign may stand for, with its log chance as noise."""
        sign, end = noisy[k], k >= len(noisy.rstrip("".join(toxicity.READINGS)))
        letters = sign if sign.isalpha() else toxicity.READINGS.get(sign, "")
        found = [(r, 0.0) for r in letters]
        if not sign.isalnum() and not end:
            found.append((" ", toxicity.LAST if letters else 0.0))
        if k and sign == noisy[k - 1]:
            found.append(("", toxicity.REPEAT))
        elif not letters or not sign.isalnum():
            found.append(("", toxicity.LAST if end else toxicity.SKIP))
        return found

    def chance(path):
        letters = [0, 0, *(code(r) for r, _ in path if r), 0]
        return sum(noise for _, noise in path) + sum(model[a, b, c] for a, b, c in zip(letters, letters[1:], letters[2:]))

    for _ in range(60):
        noisy = "".join(rng.choice(list("aio01|$!.-"), rng.integers(1, 8)))
        noisy += noisy[-1] * int(rng.integers(0, 2))
        best = max(itertools.product(*(choices(noisy, k) for k in range(len(noisy)))), key=chance)
        assert toxicity.decode(noisy, model.tolist()) == "".join(r for r, _ in best), noisy


def test_spaced_look_alikes(spark):
    """Made-up evasive spellings that mix spacing with look-alikes."""
    text = "the little window was open and the silly garden idiot hid a cat " * 50
    model = toxicity.letter_model(spark.createDataFrame([(text,)], "text string"))
    rows = [(1, "i d 1 o t"), (2, "an 1 d 1 0 t!"), (3, "the c a t"), (4, "c 4 t"), (5, "1 2 3 4 5"), (6, "1-2-3, it's 24 b")]
    got = toxicity.restore_texts(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {
        1: "idiot", 2: "an idiot!", 3: "the cat", 4: "cat", 5: "1 2 3 4 5", 6: "1-2-3, it's 24 b"}


def test_without_labels(spark, corpus):
    documents, labels = corpus
    assert {r["score"] for r in line_quality.score(documents, line_quality.train(documents, labels.limit(0))).collect()} == {0.5}
    field = line_quality.train(documents, labels)
    assert line_quality.score(documents.limit(0), field).count() == 0
    model = toxicity.letter_model(documents.select("text").limit(0))
    scorer = toxicity.train(documents, labels.limit(0), model)
    assert {r["score"] for r in toxicity.score(documents, model, scorer).collect()} == {0.5}
    assert toxicity.score(documents.limit(0), model, scorer).count() == 0


@pytest.mark.parametrize("query,label,held_out", [
    (document_toxicity, "toxic", "crc32(cast(doc_id as string)) % 5 = 0"),
    (document_quality, "quality", "crc32(cast(doc_id as string)) % 3 = 1")])
def test_held_out_labels_change_no_score(spark, scratch, query, label, held_out):
    base = scale_dir("sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    flipped = labels.withColumn(label, F.when(F.expr(held_out), 1 - F.col(label)).otherwise(F.col(label)))
    assert flipped.exceptAll(labels).count() > 50
    flipped.write.parquet(f"{scratch}/labels.parquet")
    (Path(scratch) / "documents.parquet").symlink_to(f"{base}/documents.parquet")
    scores = lambda folder: {r.doc_id: (r.held_out, r.score, r.predicted) for r in query(spark, folder).collect()}
    assert scores(scratch) == scores(base)
