"""Packing against piece-by-piece best fit, and token ids against the tokenizer."""

from __future__ import annotations

import random
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from recontab.llm.packing import pack, plan_sequences, token_pieces
from recontab.llm.tokens import default_tokenizer


def _best_fit(lengths, capacity):
    """The number of sequences if each piece, longest first, takes the fullest that it fits."""
    rooms, n = [], 0
    for length in sorted(lengths, reverse=True):
        k = bisect_left(rooms, length)
        room = rooms.pop(k) if k < len(rooms) else capacity
        n += room == capacity
        if room > length:
            insort(rooms, room - length)
    return n


@pytest.mark.parametrize("seed", range(6))
def test_plan_equals_best_fit_of_single_pieces(seed):
    rng = random.Random(seed)
    capacity = rng.choice((10, 64, 100))
    lengths = [min(capacity, 1 + int(rng.expovariate(4 / capacity))) for _ in range(rng.choice((1, 50, 900)))]
    covered = defaultdict(list)
    ranks = Counter()
    for length, first, units, sequence, at, each in plan_sequences(Counter(lengths), capacity):
        assert first == ranks[length]
        ranks[length] += units
        for u in range(units):
            begin = at + u % each * length
            covered[sequence + u // each] += range(begin, begin + length)
    assert ranks == Counter(lengths)
    assert all(sorted(places) == list(range(len(places))) and len(places) <= capacity for places in covered.values())
    assert len(covered) == _best_fit(lengths, capacity)


def test_documents_are_packed_whole(spark):
    texts = [None, "", "One short text.", "One short text.", "naïve café — 10,000 $ ßtraße\n\n x ",
             "long words and more " * 700, "tie " * 30, "TIE " * 30]
    rows = [(k, t, 5) for k, t in enumerate(texts)] + [(2, texts[2], 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int")
    capacity = 256
    pieces = token_pieces(documents, capacity, with_ids=True).cache()
    got = pack(pieces, capacity).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = {k: array("I", [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for k, t in enumerate(texts)}
    assert len(got) == sum(-(-len(ids[k]) // capacity) for k, *_ in rows)
    used = defaultdict(list)
    for r in got:
        own = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes()
        assert r["ids"] == own and r["ids_crc32"] == zlib.crc32(own) and r["start"] == r["piece"] * capacity
        used[r["sequence_id"]] += range(r["offset"], r["offset"] + r["length"])
    assert all(sorted(places) == list(range(len(places))) and len(places) <= capacity for places in used.values())


def test_no_documents(spark):
    assert pack(token_pieces(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
