"""As-of join: for each row, the latest row of another table up to its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAYS = 32


def as_of_join(left: DataFrame, right: DataFrame, key: tuple[str, ...], left_time: str, right_time: str, tie: str,
               values: tuple[str, ...], days: int = DAYS) -> DataFrame:
    """``left`` with a struct ``latest`` of ``values`` from the row of ``right`` with the same
    ``key`` and the latest ``right_time`` not after ``left_time``, ties by the largest ``tie``;
    null without one.

    Both tables are put in one order and scanned once, so no row meets all earlier ones.
    Time is cut into spans of ``days``: a scan covers one key in one span, and the latest row
    of earlier spans is carried in.  A key with a large share of all rows is thus split."""
    span = lambda t: F.floor(F.unix_micros(t) / (days * 86_400_000_000))
    candidate = F.struct(F.col(right_time).alias("time"), F.col(tie).alias("tie"), *values)
    theirs = right.select(*key, F.col(right_time).alias("at"), candidate.alias("candidate"))
    ours = left.select(*key, F.col(left_time).alias("at"), F.struct("*").alias("row"))
    events = theirs.unionByName(ours, allowMissingColumns=True).withColumn("span", span("at"))
    group = [*key, "span"]
    before = Window.partitionBy(*key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*group).agg(F.max("candidate").alias("best")).select(*group, F.max("best").over(before).alias("carried"))
    # At equal times, candidates (without a row) come first.
    so_far = Window.partitionBy(*group).orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    scanned = events.withColumn("found", F.max("candidate").over(so_far)).where(F.col("row").isNotNull())
    latest = F.coalesce("found", "carried")
    return scanned.join(carried, group, "left").select("row.*", F.when(latest.isNotNull(), F.struct(*[latest[v].alias(v) for v in values]))
                                              .alias("latest"))
