"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from brute import near_groups, shingles
from recontab.llm.near_duplicates import group_documents

SCHEMA = "doc_id long, text string, row_note string"


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(60)) for _ in range(n)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "two words", "Two  WORDS", "ÉTÉ été a b c", "été été a b c"]
    for length in (12, 40, 90, 200):
        base = words(length)
        for edits in (0, 0, 0, 1, 1, 2, 3, 4, 6, 9, 14):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(length)] = "edit" + str(rng.randrange(9))
            texts.append(rng.choice((" ", "\n")).join(copy))
    chain = words(60)  # each text is near the next one, the ends are far apart
    texts += [" ".join(chain[k:k + 40]) for k in range(0, 20, 2)]
    texts += [" ".join(words(30)) for _ in range(20)] + [" ".join(words(20_000))]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_all_pairs(spark, size):
    texts = _texts()
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in group_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), size).collect()}
    assert [got[k]["component_id"] for k in range(len(texts))] == near_groups(texts, size)
    assert [got[k]["n_shingles"] for k in range(len(texts))] == [len(shingles(t, size)) for t in texts]
    assert all(r["first"] == (r["component_id"] == k) for k, r in got.items())


def test_hot_group_with_differing_copies(spark):
    """Hundreds of variants of one text, some linked only through others."""
    rng = random.Random(8)
    base = [f"w{k}" for k in range(60)]
    texts = []
    for _ in range(250):
        copy = list(base)
        for _ in range(rng.choice((1, 1, 2, 3))):
            copy[rng.randrange(60)] = f"v{rng.randrange(4)}"
        texts.append(" ".join(copy))
    got = group_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    by_id = {r["doc_id"]: r["component_id"] for r in got}
    assert [by_id[k] for k in range(len(texts))] == near_groups(texts, 4)


def test_repeated_and_null_ids(spark):
    text = "a b c d e f g h"
    rows = [(None, text), (7, text), (7, text), (3, "x y z u v w"), (3, None), (None, "only one of its kind here")]
    got = group_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 6
    assert sum(r["first"] for r in got) == 4  # one of the three copies stays
    assert sorted(str(r["component_id"]) for r in got) == ["3", "3", "7", "7", "7", "None"]


def test_no_documents(spark):
    assert group_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
