"""SimHash groups against a comparison of all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from brute import SEPARATORS, LOWER
from recontab.llm.fingerprints import close_pairs, fingerprint, fingerprints, group_fingerprints, links


def _plain_fingerprint(text: str | None) -> int:
    words = [w for w in SEPARATORS.split((text or "").translate(LOWER)) if w]
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(prints: list[int], budget: int = 2) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= budget and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


TEXTS = [None, "", " \t\r\n", "One", "one", "two Words", "a\x1cb c", "été x été y", "a b c a b c a b c",
         " ".join(f"w{k % 977}" for k in range(40_000))]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_is_the_majority_of_each_bit(text):
    assert fingerprint(text) == _plain_fingerprint(text)


def _near_values(rng: random.Random, centres: int, copies: int) -> np.ndarray:
    values = {0, (1 << 64) - 1}
    for _ in range(centres):
        value = rng.getrandbits(64)
        for _ in range(copies):
            values.add(value)
            value ^= 1 << rng.randrange(64)
            value = value ^ 1 << rng.randrange(64) if rng.random() < 0.5 else value
    return np.array(sorted(values), np.uint64)


@pytest.mark.parametrize("budget", [0, 1, 2, 3])
def test_trie_join_finds_every_close_pair_once(budget):
    rng = random.Random(budget)
    a, b = _near_values(rng, 40, 9), _near_values(rng, 40, 9)
    b = np.union1d(b, a[::3])
    found = [(i, j) for x, y in close_pairs(a, b, budget) for i, j in zip(x.tolist(), y.tolist())]
    differ = np.bitwise_count(a[:, None] ^ b[None, :])
    assert sorted(found) == list(zip(*(x.tolist() for x in np.nonzero((differ > 0) & (differ <= budget)))))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = list(TEXTS[:-1])
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice((60, 300)))]
        for _ in range(5):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "edit"
    rng.shuffle(texts)
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    got = group_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = [_plain_fingerprint(t) for t in texts]
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(_groups(prints)))


def test_links_of_many_subtries_connect_all_close_values(spark):
    """Small subtries, of which some prefixes need several."""
    values = _near_values(random.Random(8), 30, 12)
    values = np.union1d(values, np.uint64(7 << 60) + values % np.uint64(1 << 10))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    place = {int(v): k for k, v in enumerate(values.view(np.int64))}
    group = list(range(len(values)))
    for u, v in links(frame, 2, subtrie=16).collect():
        assert u != v
        low, high = sorted((group[place[u]], group[place[v]]))
        group = [low if g == high else g for g in group]
    assert group == _groups([int(v) for v in values])


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert group_fingerprints(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "same words here"), (4, "same words here"), (4, "same words here"), (None, "other text " * 9)]
    got = sorted((str(r.doc_id), str(r.component_id)) for r in group_fingerprints(spark.createDataFrame(rows, schema)).collect())
    assert got == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]
    assert fingerprints(spark.createDataFrame(rows, schema)).count() == 4
