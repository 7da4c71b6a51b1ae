"""Reading the stored input tables, and bounded use of small rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side of a join is broadcast only below this many rows; above it the jobs
# fall back to ordinary shuffled joins.
RULE_TABLE_MAX_ROWS = 10_000


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def setting_rows(df: DataFrame) -> list:
    """All rows of a table of settings, such as printed labels or expected
    metrics.  People write these, so they don't grow with the data."""
    return df.collect()


def fits(df: DataFrame, max_rows: int = RULE_TABLE_MAX_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = RULE_TABLE_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a side whose row count is checked first; a larger
    side is returned as is and joined by shuffle."""
    return F.broadcast(df) if fits(df, max_rows) else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan produced fewer
    partitions than that (a few large files or row groups).  A scan that is
    already split is returned as it is, so no shuffle is added at scale.  A stream's
    batches are left alone."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
