"""Balanced shards from a consistent-hash ring with bounded loads.

The ring has at least four segments for each virtual node.  Each shard owns several virtual
nodes on it, and a row belongs to the first virtual node at or after the
segment that its key hashes to.  Every shard has room for its exact share of
the rows.  Rows that overflow a full shard continue clockwise to the next free
room, so row counts differ by at most one while most rows stay where their key
puts them.

Only counts per segment are planned, in tables bounded by the ring's size.  The
rows then look up their place by segment and by their rank in it.  A segment with very
many rows, such as those of one frequent key, is ranked in several groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recontab.llm.storage import stored, table

SEGMENTS = 1 << 14  # at least
VIRTUAL_NODES = 64
GROUP_ROWS = 1 << 17  # that one task ranks, about


def ring_size(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> int:
    """Segments of a ring that leaves each shard some of its nodes."""
    return max(SEGMENTS, 1 << (4 * shards * virtual_nodes - 1).bit_length())


def ring(spark: SparkSession, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """(node, shard): the segment of each virtual node.  Of two nodes on one
    segment the smaller shard's stays."""
    nodes = (spark.range(shards * virtual_nodes)
             .select((F.col("id") % shards).cast("int").alias("shard"), F.expr(f"id div {shards}").alias("copy")))
    place = F.pmod(F.xxhash64(F.lit("node"), "shard", "copy"), F.lit(ring_size(shards, virtual_nodes))).cast("int")
    return nodes.groupBy(place.alias("node")).agg(F.min("shard").alias("shard"))


def segment_owners(nodes: DataFrame, segments: int) -> DataFrame:
    """(segment, shard) for every segment of the ring."""
    order = Window.orderBy("node")
    spans = nodes.select(
        "shard", "node", F.lag("node").over(order).alias("before"),
        F.max("node").over(Window.partitionBy()).alias("last"))
    here = F.sequence(F.coalesce(F.col("before") + 1, F.lit(0)), "node")
    wrapped = F.when(F.col("before").isNull() & (F.col("last") < segments - 1),
                     F.sequence(F.col("last") + 1, F.lit(segments - 1))).otherwise(F.array().cast("array<int>"))
    return spans.select(F.explode(F.concat(here, wrapped)).alias("segment"), "shard")


def plan_places(counts: DataFrame, nodes: DataFrame, shards: int, segments: int) -> DataFrame:
    """Where the rows of each segment go: ranks ``first`` to ``first + units - 1``
    of the segment take the slots of ``shard`` from ``slot`` on.

    ``counts`` has (segment, n).  All tables here are bounded by the ring."""
    everything = Window.partitionBy()
    total = counts.agg(F.sum("n")).first()[0] or 0
    rooms = counts.sparkSession.range(shards).select(
        F.col("id").cast("int").alias("shard"),
        (F.lit(total // shards) + (F.col("id") < total % shards).cast("bigint")).alias("room"))

    in_shard = Window.partitionBy("shard").orderBy("segment")
    home = (segment_owners(nodes, segments).join(F.broadcast(counts), "segment").join(F.broadcast(rooms), "shard")
            .withColumn("ahead", F.sum("n").over(in_shard) - F.col("n"))
            .withColumn("stay", F.greatest(F.lit(0), F.least("n", F.col("room") - F.col("ahead")))))
    staying = home.where("stay > 0").select(
        "segment", F.lit(0).cast("bigint").alias("first"), F.col("stay").alias("units"), "shard",
        F.col("ahead").alias("slot"))

    held = home.groupBy("shard").agg(F.sum("stay").alias("held"))
    of_shard = Window.partitionBy("shard")
    free = (nodes.join(F.broadcast(rooms), "shard").join(F.broadcast(held), "shard", "left")
            .withColumn("held", F.coalesce("held", F.lit(0)))
            .withColumn("k", F.row_number().over(of_shard.orderBy("node")) - 1)
            .withColumn("nodes", F.count("*").over(of_shard))
            .withColumn("units", F.expr("(room - held) div nodes + cast(k < (room - held) % nodes as bigint)"))
            .withColumn("slot", F.col("held") + F.sum("units").over(of_shard.orderBy("node")) - F.col("units")))
    moves = (home.select(F.col("segment").alias("at"), F.lit(0).alias("kind"), (F.col("n") - F.col("stay")).alias("units"),
                         F.struct("segment", F.col("stay").alias("first")).alias("from_row"),
                         F.lit(None).cast("struct<shard:int,slot:bigint>").alias("to_room"))
             .unionByName(free.select(F.col("node").alias("at"), F.lit(1).alias("kind"), "units",
                                      F.lit(None).cast("struct<segment:int,first:bigint>").alias("from_row"),
                                      F.struct("shard", "slot").alias("to_room")))
             .where("units > 0"))
    # Walk clockwise from the point with the fewest rows waiting: from there on,
    # the k-th overflowing row meets the k-th free place at or after it.
    waiting = F.sum(F.when(F.col("kind") == 0, F.col("units")).otherwise(-F.col("units"))).over(
        Window.orderBy("at", "kind"))
    start = moves.withColumn("waiting", waiting).withColumn(
        "cut", F.min(F.struct("waiting", "at", "kind")).over(everything))
    turn = F.struct((F.struct("at", "kind") <= F.struct("cut.at", "cut.kind")).alias("wrapped"), "at", "kind")
    begun = (start.withColumn("turn", turn)
             .withColumn("begin", F.sum("units").over(Window.partitionBy("kind").orderBy("turn")) - F.col("units")))
    merged = Window.orderBy("begin", "kind")
    met = (begun
           .withColumn("end", F.lead("begin").over(merged))
           .withColumn("row", F.last(F.when(F.col("kind") == 0, F.struct("from_row", "begin")), True).over(merged))
           .withColumn("place", F.last(F.when(F.col("kind") == 1, F.struct("to_room", "begin")), True).over(merged))
           .withColumn("end", F.coalesce("end", F.max(F.col("begin") + F.col("units")).over(everything)))
           .where("end > begin"))
    moving = met.select(
        F.col("row.from_row.segment").alias("segment"),
        (F.col("row.from_row.first") + F.col("begin") - F.col("row.begin")).alias("first"),
        (F.col("end") - F.col("begin")).alias("units"), F.col("place.to_room.shard").alias("shard"),
        (F.col("place.to_room.slot") + F.col("begin") - F.col("place.begin")).alias("slot"))
    return staying.unionByName(moving)


def shard_rows(rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES,
               group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows`` (without wide columns, which
    would travel with them).

    Shards differ by one row at most, and slots run from 0 without gaps.  Rows
    with a null key are spread over the ring.  Repeated keys share a segment.
    An empty table stays empty.  Columns named like the added ones, or ``_hash``,
    ``_segment``, ``_row``, ``_group`` and ``_rank``, are replaced."""
    spark, segments = rows.sparkSession, ring_size(shards, virtual_nodes)
    hashed = F.coalesce(F.when(F.col(key).isNotNull(), F.xxhash64(key)), F.xxhash64(F.monotonically_increasing_id()))
    placed = stored(rows.drop("shard", "slot").withColumn("_hash", hashed)
                    .withColumn("_segment", F.pmod(F.shiftright("_hash", 20), F.lit(segments)).cast("int"))
                    .withColumn("_row", F.monotonically_increasing_id()), "ring-rows")
    nodes = stored(ring(spark, shards, virtual_nodes).coalesce(1), "ring-nodes")
    counts = placed.groupBy(F.col("_segment").alias("segment")).agg(F.count("*").alias("n"))
    counts = stored(counts.coalesce(1), "ring-counts")
    plan = plan_places(counts, nodes, shards, segments)
    plan = stored(plan.coalesce(1), "ring-plan")
    crowded = counts.where(F.col("n") > group_rows).select(F.col("segment").alias("_segment"), F.ceil(F.col("n") / group_rows).alias("_parts"))
    group = F.coalesce(F.pmod(F.xxhash64("_row"), "_parts"), F.lit(0))
    grouped = placed.join(F.broadcast(crowded), "_segment", "left").withColumn("_group", group)
    before = Window.partitionBy("_segment").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.where("_parts is not null").groupBy("_segment", "_group").agg(F.count("*").alias("_n"))
    ahead = sizes.select("_segment", "_group", F.sum("_n").over(before).alias("_ahead"))
    in_group = F.row_number().over(Window.partitionBy("_segment", "_group").orderBy("_hash", key, "_row"))
    ranked = (grouped.withColumn("_rank", in_group).join(ahead, ["_segment", "_group"], "left")
              .withColumn("_rank", F.col("_rank") - 1 + F.coalesce("_ahead", F.lit(0))).drop("_parts", "_group", "_ahead", "_row"))
    inside = ((F.col("_segment") == F.col("segment")) & (F.col("_rank") >= F.col("first"))
              & (F.col("_rank") < F.col("first") + F.col("units")))
    return (ranked.join(F.broadcast(plan), inside)
            .withColumn("slot", F.col("slot") + F.col("_rank") - F.col("first"))
            .drop("_hash", "_segment", "_rank", "segment", "first", "units"))


def shard_documents(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """All documents in equally large shards (by row count), with the size and
    checksum of each text."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, base, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
