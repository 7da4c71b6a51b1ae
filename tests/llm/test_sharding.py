"""Bounded loads of the consistent-hash ring."""

from __future__ import annotations

import random
from collections import Counter, deque

import pytest

from recontab.llm.sharding import plan_places, shard_rows


def _places(spark, keys, shards, **options):
    rows = spark.createDataFrame([(k, "old", 1) for k in keys], "key long, slot string, extra int")
    return shard_rows(rows, "key", shards, **options).collect()


@pytest.mark.parametrize("keys,shards", [
    (list(range(1000)), 7), ([5] * 300 + list(range(200)), 8), ([None] * 50 + [1, 2, 3], 4), ([1, 2, 3], 10), ([9], 1)])
def test_shards_are_even_and_gapless(spark, keys, shards):
    got = _places(spark, keys, shards)
    assert Counter(r["key"] for r in got) == Counter(keys)
    counts = Counter(r["shard"] for r in got)
    assert set(counts) <= set(range(shards))
    loads = [counts[s] for s in range(shards)]
    assert max(loads) - min(loads) <= 1
    for shard in counts:
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(counts[shard]))


def test_many_shards_stay_even(spark):
    """More shards than a small ring could tell apart."""
    counts = Counter(r["shard"] for r in _places(spark, range(7000), 2000))
    assert len(counts) == 2000 and set(counts.values()) == {3, 4}


def test_frequent_key_is_ranked_in_groups(spark):
    keys = [5] * 900 + list(range(1000, 2000))
    got = _places(spark, keys, 6, group_rows=50)
    assert Counter(r["key"] for r in got) == Counter(keys)
    assert len({(r["shard"], r["slot"]) for r in got}) == len(keys)
    assert {s: sum(r["shard"] == s for r in got) for s in range(6)} == {0: 317, 1: 317, 2: 317, 3: 317, 4: 316, 5: 316}


def test_another_shard_moves_few_rows(spark):
    """A rehash to one more shard would move almost all rows."""
    before, after = ({r["key"]: r["shard"] for r in _places(spark, range(4000), n)} for n in (20, 21))
    assert sum(before[k] != after[k] for k in before) < 0.4 * len(before)


def test_no_rows(spark):
    assert _places(spark, [], 5) == []


def _walk(counts, nodes, shards, segments):
    """The shard of each (segment, rank), by walking the ring row by row."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    places, events = {}, []
    for segment in range(segments):
        shard = nodes[min((n for n in nodes if n >= segment), default=min(nodes))]
        for rank in range(counts.get(segment, 0)):
            if room[shard]:
                room[shard] -= 1
                places[segment, rank] = shard
            else:
                events.append((segment, 0, rank))
    for shard in range(shards):
        own = sorted(n for n in nodes if nodes[n] == shard)
        for k, node in enumerate(own):
            events += [(node, 1, shard)] * (room[shard] // len(own) + (k < room[shard] % len(own)))
    events.sort()
    for start in range(len(events) or 1):  # from some point on, every row finds a free place within one turn
        waiting, moved = deque(), {}
        for at, kind, what in events[start:] + events[:start]:
            if kind == 0:
                waiting.append((at, what))
            elif waiting:
                moved[waiting.popleft()] = what
        if not waiting:
            return places | moved
    raise AssertionError("no start serves all rows")


@pytest.mark.parametrize("seed", range(6))
def test_plan_equals_a_clockwise_walk(spark, seed):
    rng = random.Random(seed)
    segments, shards = 24, rng.randint(1, 5)
    at = rng.sample(range(segments), 2 * shards)
    nodes = {node: k % shards for k, node in enumerate(at)}
    counts = {s: rng.choice((1, 2, 3, 30)) for s in rng.sample(range(segments), 12)}
    plan = plan_places(spark.createDataFrame(list(counts.items()), "segment int, n long"),
                       spark.createDataFrame(list(nodes.items()), "node int, shard int"), shards, segments).collect()
    got = {(r["segment"], r["first"] + k): r["shard"] for r in plan for k in range(r["units"])}
    assert got == _walk(counts, nodes, shards, segments)
