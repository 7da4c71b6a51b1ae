"""Merkle manifests against trees built node by node."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from recontab.llm import merkle


def _levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[k:k + 3]).encode()).hexdigest() for k in range(0, len(below), 3)])
    return levels


def _path(levels: list[list[str]], place: int) -> str:
    out = ""
    for level in levels[:-1]:
        run = place // 3 * 3
        out += "".join(d for k, d in enumerate(level[run:run + 3], run) if k != place)
        place //= 3
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 4, 10, 27, 28, 100])
def test_joint_proofs_of_any_leaves(n):
    levels = _levels([sha256(str(k).encode()).hexdigest() for k in range(n)])
    rng = random.Random(n)
    for size in {1, min(2, n), n // 2 or 1, n}:
        places = sorted(rng.sample(range(n), size))
        needed = merkle.missing_nodes(places, n)
        assert len(set(needed)) == len(needed) and (size < n or not needed)
        above = {(level, p // 3 ** level) for p in places for level in range(len(levels))}
        assert not above & set(needed)
        proofs, root = merkle.expand_proofs({p: levels[0][p] for p in places}, {x: levels[x[0]][x[1]] for x in needed}, n)
        assert root == levels[-1][0]
        assert {p: "".join(s["before"] + s["after"] for s in proof) for p, proof in proofs.items()} == {
            p: _path(levels, p) for p in places}


def _value(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("levels", [1, 7])
def test_manifest_equals_plain_trees(spark, levels):
    """Also with small blocks, so that the trees need several passes."""
    sources = ["b"] * 40 + ["a", "ä", "B", None, None, ""] + ["c"] * 4
    rows = [(k * 7 % 50, s, f"text {k}\n" if k % 5 else None, "kept") for k, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root_note string")
    docs = docs.withColumn("leaf", merkle.leaf(*map(F.col, ("doc_id", "source", "text"))))
    got = merkle.manifest(docs, levels=levels).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))) \
        .withColumn("siblings", merkle.siblings(F.col("proof"))).collect()
    names = sorted(set(sources), key=lambda s: (s is not None, (s or "").encode()))
    built, ids = {}, {}
    for s in names:
        own = sorted(r for r in rows if r[1] == s)
        ids[s] = [r[0] for r in own]
        built[s] = _levels([sha256("".join(map(_value, r[:3])).encode()).hexdigest() for r in own])
    top = _levels([built[s][-1][0] for s in names])
    assert len(got) == len(rows)
    for r in got:
        place = ids[r.source].index(r.doc_id)
        assert (r.leaf, r.subroot, r.root) == (built[r.source][0][place], built[r.source][-1][0], top[-1][0])
        assert r.siblings == _path(built[r.source], place) + _path(top, names.index(r.source))
        assert r.folded == r.root and r.root_note == "kept"


def test_odd_rows(spark):
    schema = "doc_id long, source string, leaf string"
    assert merkle.manifest(spark.createDataFrame([], schema)).count() == 0
    alone = merkle.manifest(spark.createDataFrame([(1, None, "ab")], schema)).collect()
    assert [(r.subroot, r.root, r.proof) for r in alone] == [("ab", "ab", [])]
    repeated = merkle.manifest(spark.createDataFrame([(None, "s", "ab")] * 2 + [(2, "s", "cd")], schema)).collect()
    root = sha256(b"ababcd").hexdigest()
    assert [r.root for r in repeated] == [root] * 3
    assert sorted("".join(s["before"] + s["after"] for s in r.proof) for r in repeated) == ["abab", "abcd", "abcd"]
