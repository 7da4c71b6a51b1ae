"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects unit vectors on random normal directions and cuts the
projections into cells.  A query visits the cells around its own in the order of
their estimated chance to hold a neighbour, until these chances add up to a set
share.  Vectors and queries meet by cell in one shuffle, where each group keeps the
best few by exact cosine, so pairs never leave a task.  Crowded cells are cut into
pieces of bounded size first.

Cells are made for neighbours at some distance.  The search starts with small cells,
for dense clusters.  Queries whose neighbours lie farther are searched again with
wider cells, and at last among all vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recontab.llm.storage import stored, table

TABLES = 3
CELL = 2.0  # width of a cell, as a multiple of the neighbours' distance
SHARE = 0.6  # of the chance to meet a neighbour, to be covered in each table
PROBES, MOST_PROBES = 32, 128  # cells that a query visits in a table: usually at most, and ever
CELL_ROWS = 256  # vectors that a cell should hold at least
SAMPLE = 2_000  # vectors from which the neighbours' distances are estimated
VECTOR_PIECE, QUERY_PIECE = 4_096, 1_024  # vectors and queries of a cell that meet in one group
CHUNK = 1_024  # vectors hashed together

FOUND = "query_id long, vec_id long, copy int, score double"

_GRID = np.linspace(-8, 8, 4001)
_NORMAL = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in _GRID])


@dataclass
class Index:
    """Random directions and shifts of all tables, for neighbours at the distance ``radius``.
    A cell's number is the sum of its positions times ``factors``, plus the table's ``start``."""
    directions: np.ndarray  # (tables, components, hashes)
    shifts: np.ndarray
    factors: np.ndarray
    start: np.ndarray
    radius: float

    @property
    def hashes(self) -> int:
        return self.directions.shape[2]

    def positions(self, units: np.ndarray) -> np.ndarray:
        """(tables, vectors, hashes): the whole part is the cell."""
        return (units[None] @ self.directions + self.shifts) / (CELL * self.radius)

    def cells(self, units: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table, (vectors, tables)."""
        whole = np.floor(self.positions(units)).astype(np.int64)
        return ((whole * self.factors[:, None]).sum(2) + self.start[:, None]).T


def index_for(size: int, radius: float, hashes: int) -> Index:
    """An index for vectors of ``size`` components.  Without hashes it has one cell for all."""
    rng, tables = np.random.default_rng(11), TABLES if hashes else 1
    whole = lambda *shape: rng.integers(-2**62, 2**62, shape) | 1
    return Index(rng.normal(size=(tables, size, hashes)), rng.uniform(0, CELL * radius, (tables, 1, hashes)),
                 whole(tables, hashes), whole(tables), radius)


def probes(index: Index, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cells, chances, visited), each (queries, tables, probes), likeliest cells first.

    The chance of a cell is a product over the hashes.  So the likeliest cells are found
    hash by hash: each begins with one of the likeliest beginnings."""
    places = index.positions(units)
    inside = (places - np.floor(places)) * CELL * index.radius
    edges = np.stack([-inside + move * CELL * index.radius for move in (-1, 0, 1, 2)], -1)
    steps = np.diff(np.interp(edges / index.radius, _GRID, _NORMAL), axis=-1)
    cells = index.cells(units).T[..., None]
    chances = np.ones(cells.shape)
    for h in range(index.hashes):
        moved = cells[..., None] + index.factors[:, h][:, None, None, None] * np.array([-1, 0, 1])
        joint = (chances[..., None] * steps[:, :, None, h]).reshape(*chances.shape[:2], -1)
        order = np.argsort(-joint, axis=-1, kind="stable")[..., :MOST_PROBES]
        cells = np.take_along_axis(moved.reshape(joint.shape), order, -1)
        chances = np.take_along_axis(joint, order, -1)
    visited = np.cumsum(chances, -1) - chances < SHARE
    return tuple(a.transpose(1, 0, 2) for a in (cells, chances, visited))


def fit(sample: np.ndarray, radius: float, rows: int) -> Index:
    """The index with the most hashes whose cells aren't too small for ``rows`` vectors, and of
    which queries like ``sample`` need not visit too many."""
    spread = math.log(1 + 4 / (CELL * radius))  # projections of unit vectors mostly lie within 2 of 0
    hashes = int(math.log(max(1, rows / CELL_ROWS)) / spread) if radius < 2 else 0
    while hashes:
        index = index_for(sample.shape[1], radius, hashes)
        _, chances, visited = probes(index, sample)
        if visited.sum(2).mean() <= PROBES and (chances * visited).sum(2).mean() >= SHARE:
            return index
        hashes -= 1
    return index_for(sample.shape[1], radius, 0)


def search_radii(sample: np.ndarray, k: int) -> list[float]:
    """Distances for which to search, from the k-th neighbours within a sample of unit vectors.
    These are at least as far as in the whole set."""
    near = np.sort(sample[:500] @ sample.T, axis=1)[:, -(k + 1)]
    radii: list[float] = []
    for radius in np.quantile(np.sqrt(np.maximum(0, 2 - 2 * near)), [0.95, 0.5, 0.05]).clip(0.01):
        if not radii or radius < 0.8 * radii[0]:
            radii.insert(0, float(radius))
    return radii


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(1))


def _with_cells(vectors: DataFrame, index: Index, visit: bool) -> DataFrame:
    """``vectors`` with the array ``cells``: their own ones, or those that they visit as queries."""
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                rows = _matrix(part.column("embedding"))
                units = rows / _lengths(rows)[:, None]
                if visit:
                    cells, _, visited = probes(index, units)
                    cells, counts = cells[visited], visited.sum((1, 2))
                else:
                    cells = index.cells(units)
                    cells, counts = cells.ravel(), np.full(len(units), cells.shape[1])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(cells))
                yield pa.record_batch([*part.columns, lists], [*part.schema.names, "cells"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(run, f"{kinds}, cells array<bigint>")


def best_of_group(group: pa.Table, k: int) -> pa.Table:
    """The k nearest vectors of a group for each of its queries."""
    asked = group.column("is_query").to_numpy()
    ids, copies, rows = group.column("vec_id").to_numpy(), group.column("copy").to_numpy(), _matrix(group.column("embedding"))
    lengths = _lengths(rows)
    units = rows / lengths[:, None]
    queries, others = np.flatnonzero(asked), np.flatnonzero(~asked)
    kept = [np.zeros((0, 2), np.int64)]
    scores = [np.zeros(0)]
    for start in range(0, len(queries) if len(others) else 0, 256):
        block = queries[start:start + 256]
        rough = units[block] @ units[others].T
        rough[ids[block][:, None] == ids[others][None]] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if len(others) > k else np.full(len(block), -2.0)
        q, v = np.nonzero(rough >= np.maximum(least - 1e-9, -2)[:, None])
        q, v = block[q], others[v]
        # Summed row by row, so that equal vectors get equal scores.
        exact = np.concatenate([np.zeros(0)] + [
            (rows[v[a:a + 65_536]] * rows[q[a:a + 65_536]]).sum(1) for a in range(0, len(v), 65_536)]) / (lengths[v] * lengths[q])
        order = np.lexsort((copies[v], ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        first = np.arange(len(q)) - np.searchsorted(q, q) < k
        kept.append(np.stack([q[first], v[first]], 1))
        scores.append(exact[first])
    pairs = np.concatenate(kept)
    return pa.table({"query_id": ids[pairs[:, 0]], "vec_id": ids[pairs[:, 1]], "copy": copies[pairs[:, 1]],
                     "score": np.concatenate(scores)})


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best of each query.  A vector that several tables or searches found counts once."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id", "copy")
    distinct = found.dropDuplicates(["query_id", "vec_id", "copy", "score"])
    return distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(vectors: DataFrame, queries: DataFrame, index: Index, k: int) -> DataFrame:
    """The k best for each of ``queries`` among the vectors in the cells that it visits.

    The cells are stored with the vectors, so that counting reads only them.  A crowded
    cell's vectors and queries are each dealt into parts, and every pair of parts meets."""
    cut = lambda rows, visit: stored(_with_cells(rows, index, visit), "vector-cells")
    own, asked = cut(vectors, False), cut(queries, True)
    held = lambda rows, v, q: rows.select(F.explode("cells").alias("cell"), F.lit(v).alias("v"), F.lit(q).alias("q"))
    counts = held(own, 1, 0).unionAll(held(asked, 0, 1)).groupBy("cell").agg(F.sum("v").alias("v"), F.sum("q").alias("q"))
    parts = stored(counts.where((F.col("v") > VECTOR_PIECE) | (F.col("q") > QUERY_PIECE)).select(
        "cell", F.ceil(F.col("v") / VECTOR_PIECE).alias("v_parts"), F.ceil(F.col("q") / QUERY_PIECE).alias("q_parts")), "crowded-cells")

    def dealt(rows: DataFrame, is_query: bool) -> DataFrame:
        n = {c: F.greatest(F.coalesce(c, F.lit(1)), F.lit(1)) for c in ("v_parts", "q_parts")}
        mine, other = ("q_parts", "v_parts") if is_query else ("v_parts", "q_parts")
        rows = (rows.select(F.explode("cells").alias("cell"), "vec_id", "copy", "embedding").join(parts, "cell", "left")
                .withColumn(mine, F.pmod(F.xxhash64("vec_id", "copy", "embedding"), n[mine]))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), n[other] - 1))))
        return rows.select(F.xxhash64("cell", "v_parts", "q_parts").alias("place"), F.lit(is_query).alias("is_query"),
                           "vec_id", "copy", "embedding")

    met = dealt(own, False).unionAll(dealt(asked, True)).groupBy("place")
    return _ranked(met.applyInArrow(lambda group: best_of_group(group, k), FOUND), k)


def _without_needless_copies(vectors: DataFrame, k: int) -> DataFrame:
    """Of equal vectors only the k + 1 smallest ids can be among a query's k nearest, as ties go to
    the smaller id.  ``copy`` numbers the rows that are equal in id and vector, up to k."""
    same = [F.xxhash64("embedding"), "embedding"]
    ranked = vectors.withColumn("place", F.dense_rank().over(Window.partitionBy(*same).orderBy("vec_id"))).where(F.col("place") <= k + 1)
    copy = F.row_number().over(Window.partitionBy(*same, "vec_id").orderBy("vec_id"))
    return ranked.withColumn("copy", copy).where(F.col("copy") <= k).select("vec_id", "copy", "embedding")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found by cosine for each of
    ``queries`` among ``vectors``, both (vec_id, embedding), without the query's own id.

    Ties go to the smaller vec_id.  Null ids, and vectors that are null, zero,
    of another length than most, or hold null or non-finite components, take no part.
    Of queries with one id, one is searched.  Repeated vectors are each a candidate.
    An empty table gives no rows, and other columns are ignored."""
    spark = vectors.sparkSession
    usable = (F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    common = vectors.where(usable).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable & (F.size("embedding") == common["size"])
    columns = [F.col("vec_id").cast("long").alias("vec_id"), "embedding"]
    vectors = stored(_without_needless_copies(vectors.where(usable).select(*columns), k), "vectors")
    pending = stored(queries.where(usable).select(*columns).dropDuplicates(["vec_id"]).withColumn("copy", F.lit(1)), "vector-queries")

    sample = np.array([r["embedding"] for r in vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).collect()], np.float64)
    sample /= _lengths(sample)[:, None]
    radii = search_radii(sample, min(k, max(1, len(sample) - 1))) if len(sample) > 1 else [2.0]
    rows, found = vectors.count(), None
    while not pending.isEmpty():
        radius = radii.pop(0)
        index = fit(sample[:200], radius, rows)
        part = stored(_search(vectors, pending, index, k), "vector-neighbours")
        found = part if found is None else found.unionAll(part)
        if not index.hashes:
            break
        near = part.where((F.col("rank") == k) & (F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("score"))) <= radius))
        pending = stored(pending.join(near.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti"), "vector-queries")
        radii = radii or [1.25 * radius]
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return _ranked(found.drop("rank"), k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 5 nearest vectors of every vector whose id is divisible by 50."""
    vectors = table(spark, base, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
