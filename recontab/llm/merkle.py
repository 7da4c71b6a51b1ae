"""A tamper-evident manifest of a corpus: Merkle trees with a proof for every document.

Each source has a tree over its documents, in the order of their ids, and the roots
of these trees are the leaves of one more tree over the sources.  Every three
consecutive nodes have one parent, the last run may be shorter, and a tree ends at
a single node.  Nodes are SHA-256 digests as hexadecimal text.

Trees are built several levels at a time: a task gets the nodes below one node
further up, which are a bounded number, and returns all nodes between.  Proofs are
made for blocks of neighbouring leaves.  A block works out which siblings its proofs
need that its own leaves don't give, gets each of these once by a join with the
stored nodes, hashes the shared nodes itself and then writes out every proof.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recontab.llm.storage import stored

RUN = 3  # nodes with one parent
LEVELS = 7  # built at once, so a block has 2,187 leaves

_NODE = "tree string, level int, place long, digest string"
_SIBLINGS = "array<struct<before:string,after:string>>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def field(value: Column) -> Column:
    """A value with its length in bytes, so that no two rows read the same."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    """The digest of a row."""
    return F.sha2(F.concat(*map(field, values)), 256)


def parent(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with their ``place`` in their tree by ``order`` and its number of leaves,
    ``n``.  Sorted ranges are numbered on their own, and shifted by the leaves before."""
    row = F.monotonically_increasing_id()
    ranges = F.shiftright("row", 33)
    rows = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("row", row).withColumn("range", ranges), "sorted-leaves")
    counts = rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("held"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("tree", "range", (F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("held").over(whole).alias("n"))
    return (rows.join(shifts, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift"))
            .drop("row", "range", "shift"))


def _raise(levels: int):
    """Rows (tree, n, level, place of a node ``levels`` up, nodes below) -> all nodes up to
    that one or the root."""

    def run(batches):
        for batch in batches:
            out = []
            for tree, n, level, top, below in zip(*(c.to_pylist() for c in batch.columns)):
                place, nodes = top * RUN ** levels, [x["digest"] for x in sorted(below, key=lambda x: x["place"])]
                for up in range(1, levels + 1):
                    if n == 1:
                        break
                    nodes = [parent(nodes[k:k + RUN]) for k in range(0, len(nodes), RUN)]
                    n, place = -(-n // RUN), place // RUN
                    out += [(tree, level + up, place + k, digest, n) for k, digest in enumerate(nodes)]
            yield pa.record_batch([pa.array([x[k] for x in out], t) for k, t in enumerate(
                (pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int64()))], ["tree", "level", "place", "digest", "n"])

    return run


def grow(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """All nodes (tree, level, place, digest, n) above and with the leaves (tree, place,
    digest, n), where n counts the nodes of that level."""
    nodes = found = stored(leaves.select("tree", F.lit(0).alias("level"), "place", "digest", "n"), "tree-nodes")
    level = 0
    while not (lower := nodes.where((F.col("level") == level) & (F.col("n") > 1))).isEmpty():
        groups = lower.groupBy("tree", "n", "level", F.floor(F.col("place") / RUN ** levels).alias("top")).agg(
            F.collect_list(F.struct("place", "digest")).alias("below"))
        nodes = stored(groups.mapInArrow(_raise(levels), _NODE + ", n long"), "tree-nodes")
        found, level = found.unionByName(nodes), level + levels
    return found


def _sizes(n: int) -> list[int]:
    """The number of nodes on each level of a tree with ``n`` leaves."""
    sizes = [n]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // RUN))
    return sizes


def missing_nodes(places: list[int], n: int) -> list[tuple[int, int]]:
    """The fewest (level, place) that prove the leaves at ``places`` together, in a tree
    with ``n`` leaves: siblings on the way up that neither are nor lie above such leaves."""
    needed, known = [], set(places)
    for level, size in enumerate(_sizes(n)[:-1]):
        runs = {p // RUN for p in known}
        needed += [(level, p) for r in sorted(runs) for p in range(r * RUN, min(size, r * RUN + RUN)) if p not in known]
        known = runs
    return needed


def expand_proofs(leaves: dict[int, str], fetched: dict[tuple[int, int], str], n: int) -> tuple[dict[int, list], str]:
    """(the siblings before and after on each level, by leaf; the root) from the leaves to
    prove and the nodes that ``missing_nodes`` names."""
    steps, known, sizes = [], dict(leaves), _sizes(n)
    for level, size in enumerate(sizes[:-1]):
        step, above = {}, {}
        for r in {p // RUN for p in known}:
            places = range(r * RUN, min(size, r * RUN + RUN))
            run = [known[p] if p in known else fetched[level, p] for p in places]
            step |= {p: {"before": "".join(run[:k]), "after": "".join(run[k + 1:])} for k, p in enumerate(places)}
            above[r] = parent(run)
        steps.append(step)
        known = above
    return {p: [step[p // RUN ** level] for level, step in enumerate(steps)] for p in leaves}, known[0]


def _need(batches):
    for batch in batches:
        out = []
        for tree, block, n, leaves in zip(*(c.to_pylist() for c in batch.columns)):
            out += [(tree, block, *node) for node in missing_nodes([x["place"] for x in leaves], n)]
        yield pa.record_batch([pa.array([x[k] for x in out], t) for k, t in enumerate(
            (pa.string(), pa.int64(), pa.int32(), pa.int64()))], ["tree", "block", "level", "place"])


def _expand(batches):
    for batch in batches:
        for tree, n, leaves, fetched in zip(*(c.to_pylist() for c in batch.columns)):
            proofs, root = expand_proofs({x["place"]: x["digest"] for x in leaves},
                                         {(x["level"], x["place"]): x["digest"] for x in fetched or []}, n)
            yield pa.record_batch([pa.array([tree] * len(proofs), pa.string()), pa.array(list(proofs), pa.int64()),
                                   pa.array(list(proofs.values()), _STEPS), pa.array([root] * len(proofs), pa.string())],
                                  ["tree", "place", "proof", "root"])


def prove(leaves: DataFrame, nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(tree, place, proof, root) for any ``leaves`` (tree, place, digest, n) of the trees with
    these ``nodes``.  A proof has the joined siblings before and after, level by level."""
    blocks = stored(leaves.groupBy("tree", F.floor(F.col("place") / RUN ** levels).alias("block"), "n").agg(
        F.collect_list(F.struct("place", "digest")).alias("leaves")), "leaf-blocks")
    needed = blocks.select("tree", "block", "n", "leaves").mapInArrow(_need, "tree string, block long, level int, place long")
    fetched = (needed.join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])
               .groupBy("tree", "block").agg(F.collect_list(F.struct("level", "place", "digest")).alias("fetched")))
    return blocks.join(fetched, ["tree", "block"], "left").select("tree", "n", "leaves", "fetched").mapInArrow(
        _expand, f"tree string, place long, proof {_SIBLINGS}, root string")


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def siblings(proof: Column) -> Column:
    """All siblings of a proof as one text, level by level and left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def manifest(documents: DataFrame, digest: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """``documents`` with ``subroot``, ``root`` and ``proof``, by their columns source, doc_id
    and the digest of each row in the column ``digest``.

    Rows with a null source form a source of their own, the first one.  Null ids come
    first in their source, and rows with the same id are ordered by their digests, so
    repeated rows are leaves of their own.  Other columns are kept as they are.  An
    empty table has no root and gives an empty result."""
    tree = F.coalesce(F.concat(F.lit(":"), "source"), F.lit("-"))  # null sorts before all names
    leaves = _placed(documents.select(tree.alias("tree"), F.col("doc_id").alias("id"), F.col(digest).alias("digest"),
                                      F.struct("*").alias("document")), "id", "digest")
    leaves = stored(leaves.drop("id"), "placed-leaves")
    nodes = grow(leaves, levels)
    roots = nodes.where("n = 1").select(F.lit("sources").alias("tree"), F.col("tree").alias("of"), "digest")
    roots = stored(_placed(roots, "of"), "source-roots")
    upper = prove(roots, grow(roots, levels), levels).join(roots.select("place", "of"), "place").select(
        F.col("of").alias("tree"), F.col("proof").alias("upper"), "root")
    proofs = prove(leaves, nodes, levels).withColumnRenamed("root", "subroot").join(upper, "tree")
    return (leaves.select("tree", "place", "document").join(proofs, ["tree", "place"])
            .select("document.*", "subroot", "root", F.concat("proof", "upper").alias("proof")))
