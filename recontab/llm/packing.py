"""Best-fit packing of documents into training sequences by a length histogram.

Documents longer than a sequence are cut.  The number of pieces of each length
is all that the plan needs: best-fit decreasing over these counts fills equal
sequences together, so its size depends on the sequence length, not on the
corpus.  A piece then takes the place planned for its rank among the pieces of
its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recontab.llm.storage import stored, table
from recontab.llm.tokens import ID_BYTES, default_tokenizer, map_token_ids

SEQUENCE_TOKENS = 4096
RANK_GROUPS = 1024  # pieces of one length are ranked in this many groups

PLAN = "length int, first long, units long, sequence long, at int, each int"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None,
                 with_ids: bool = False) -> DataFrame:
    """Cut the token ids of ``documents`` (doc_id, text) into pieces of at most
    ``capacity``.  ``with_ids`` adds the ids themselves, as little-endian
    unsigned 32-bit integers in one binary value.  A null text is an empty one,
    whose only id is the end id."""
    width = capacity * ID_BYTES

    def make(rows):
        out = []
        for doc_id, ids in rows:
            for k, at in enumerate(range(0, len(ids), width)):
                piece = ids[at:at + width]
                row = (doc_id, k, at // ID_BYTES, len(piece) // ID_BYTES, zlib.crc32(piece))
                out.append((*row, piece) if with_ids else row)
        columns = zip(*out) if out else [()] * len(types)
        return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types.values())], list(types))

    types = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
             "ids_crc32": pa.int64()} | ({"ids": pa.binary()} if with_ids else {})
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        map_token_ids(tokenizer or default_tokenizer(), make), PIECES + (", ids binary" if with_ids else ""))


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple]:
    """Best-fit decreasing over counts.  Each step says where pieces of one
    length go: ranks ``first`` to ``first + units - 1`` fill sequences from
    ``sequence`` on, ``each`` to a sequence, from position ``at`` on."""
    open_groups: list[tuple[int, int, int]] = []  # (room left, first sequence, number of sequences), sorted
    steps, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            k = bisect_left(open_groups, (length,))
            if k < len(open_groups):
                room, begin, n = open_groups.pop(k)
            else:
                room, begin, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = room // length
            full = min(n, left // each)
            rest = left - full * each if full < n else 0
            units = full * each + rest
            steps.append((length, rank, units, begin, capacity - room, each))
            for group in ((room - each * length, begin, full), (room - rest * length, begin + full, int(rest > 0)),
                          (room, begin + full + (rest > 0), n - full - (rest > 0))):
                if group[0] and group[2]:
                    insort(open_groups, group)
            rank, left = rank + units, left - units
    return steps


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have doc_id,
    piece and length (1 to ``capacity``).  ``pieces`` is read three times, so it
    should be a stored table.

    Ties between pieces of one length are broken by a hash of doc_id and piece.
    Repeated rows each get a place.  An empty table stays empty.  Columns that
    are named like the added ones are replaced."""
    spark = pieces.sparkSession
    counts = {int(r["length"]): r["n"] for r in  # at most one row per length
              pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    steps = F.broadcast(spark.createDataFrame(plan_sequences(counts, capacity), PLAN)
                        .withColumnRenamed("length", "_length"))
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).alias("_group")
    ahead = (pieces.groupBy("length", group).agg(F.count("*").alias("_n"))
             .withColumn("_ahead", F.sum("_n").over(Window.partitionBy("length").orderBy("_group")) - F.col("_n"))
             .drop("_n"))
    in_group = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (pieces.drop("sequence_id", "offset").select("*", group)
              .withColumn("_rank", F.row_number().over(in_group) - 1)
              .join(ahead, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_ahead")))
    unit = F.col("_rank") - F.col("first")
    here = (F.col("length") == F.col("_length")) & (unit >= 0) & (unit < F.col("units"))
    return (ranked.join(steps, here)
            .withColumn("sequence_id", F.col("sequence") + F.floor(unit / F.col("each")))
            .withColumn("offset", (F.col("at") + unit % F.col("each") * F.col("length")).cast("long"))
            .drop("_length", "_group", "_rank", "_ahead", "first", "units", "sequence", "at", "each"))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    pieces = stored(token_pieces(table(spark, base, "documents", "doc_id", "text")), "token-pieces")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
