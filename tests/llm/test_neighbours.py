"""Nearest neighbours against a search of all pairs."""

from __future__ import annotations

import itertools

import numpy as np

from recontab.llm import neighbours
from recontab.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<double>, score string"


def test_recall_and_order(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 24))
    vectors = centres[rng.integers(0, 40, 2000)] + 0.3 * rng.normal(size=(2000, 24))
    vectors[7], vectors[1500] = vectors[50] * 2, vectors[50]  # ties in cosine
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(9001, None, ""), (9002, [0.0] * 24, ""), (9050, [float("nan")] * 24, ""), (9003, [None] + [1.0] * 23, ""),
           (9004, [1.0], ""), (None, [1.0] * 24, ""), (9100, [float("inf")] + [1.0] * 23, "")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got = nearest(table, table.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = 0
    for q in range(0, 2000, 50):
        mine = [r for r in got if r["query_id"] == q]
        scores = units @ units[q]
        scores[q] = -2
        best = set(np.argsort(-scores, kind="stable")[:5].tolist())
        found += len(best & {r["vec_id"] for r in mine})
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r["score"] for r in mine], [scores[r["vec_id"]] for r in mine], atol=1e-12)
        assert [(-r["score"], r["vec_id"]) for r in mine] == sorted((-r["score"], r["vec_id"]) for r in mine)
    assert found >= 0.9 * 5 * 40
    assert len(got) == 5 * 40
    assert [r["vec_id"] for r in got if r["query_id"] == 50][:2] == [7, 1500]


def test_mixed_density(spark):
    """Most vectors lie in one dense cluster, and the queries far from it and from each other."""
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=24) + 0.02 * rng.normal(size=(1400, 24)), rng.normal(size=(600, 24))])
    table = spark.createDataFrame([(k, v.tolist(), "") for k, v in enumerate(vectors)], SCHEMA)
    got = nearest(table, table.where("vec_id >= 1400 and vec_id % 10 = 0"), 5).collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    queries = range(1400, 2000, 10)
    best = {(q, int(v)) for q in queries for v in np.argsort(-(units @ units[q]))[:6] if v != q}
    found = {(r["query_id"], r["vec_id"]) for r in got}
    assert len(got) == len(found) == 5 * len(queries)
    assert len(best & found) >= 0.9 * len(best)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 0.1], "")], SCHEMA)
    assert [(r["query_id"], r["vec_id"]) for r in nearest(few, few).collect()] == [(0, 1), (1, 0)]
    assert nearest(few.limit(0), few).count() == 0


def test_probe_order():
    """The cells that a query visits are the likeliest of all neighbouring ones."""
    rng = np.random.default_rng(5)
    units = rng.normal(size=(20, 16))
    units /= np.linalg.norm(units, axis=1)[:, None]
    index = neighbours.index_for(16, 0.4, 5)
    cells, chances, visited = neighbours.probes(index, units)
    assert (cells[:, :, 0] == index.cells(units)).mean() > 0.5  # mostly a query's own cell comes first
    width = neighbours.CELL * index.radius
    inside = index.positions(units) % 1 * width
    normal = lambda x: np.interp(x / index.radius, neighbours._GRID, neighbours._NORMAL)
    for q, t in itertools.product(range(20), range(neighbours.TABLES)):
        every = {}
        for moves in itertools.product((-1, 0, 1), repeat=5):
            low = np.array(moves) * width - inside[t, q]
            every[int((index.cells(units[q:q + 1])[:, t] + np.array(moves) @ index.factors[t])[0])] = np.prod(normal(low + width) - normal(low))
        best = sorted(every.values(), reverse=True)[:neighbours.MOST_PROBES]
        assert np.allclose(chances[q, t], best)
        assert np.allclose([every[int(c)] for c in cells[q, t]], best)
        assert chances[q, t][visited[q, t]].sum() >= neighbours.SHARE
        assert chances[q, t][visited[q, t]][:-1].sum() < neighbours.SHARE


def test_crowded_cells(spark, monkeypatch):
    """With one cell for all, cut into many pieces, the search is exact.  A third of the rows are equal."""
    monkeypatch.setattr(neighbours, "VECTOR_PIECE", 50)
    monkeypatch.setattr(neighbours, "QUERY_PIECE", 7)
    monkeypatch.setattr(neighbours, "CELL_ROWS", 10_000)
    vectors = np.random.default_rng(6).normal(size=(450, 8))
    vectors[::3] = vectors[0]
    table = spark.createDataFrame([(k, v.tolist(), "") for k, v in enumerate(vectors)], SCHEMA)
    got = nearest(table, table.where("vec_id % 5 = 0"), 4).orderBy("query_id", "rank").collect()
    norms = np.sqrt((vectors * vectors).sum(1))
    want = []
    for q in range(0, 450, 5):
        scores = (vectors * vectors[q]).sum(1) / (norms * norms[q])
        want += [(q, v) for v in np.lexsort((np.arange(450), -scores)) if v != q][:4]
    assert [(r["query_id"], r["vec_id"]) for r in got] == want
