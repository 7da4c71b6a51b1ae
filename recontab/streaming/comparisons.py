"""The comparison log read as a stream: daily counts, and the current comparisons.

**Daily counts.**  Every row counts, however late it arrives, so the aggregate runs in complete
mode without a watermark; its state is one counter per (UTC day, status),
which grows with the time span covered, not with the number of rows.  Each
trigger rewrites the result table whole.

**Current comparisons.**  How long a status has stood depends on all checks of a
figure, since a late one may fall between two others.  The state therefore keeps the
time and status of each check.  A figure is checked once per run, so this grows
with the number of runs, not with the number of facts.  Each trigger stores the
figures that it touched, and readers take the state with the most checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab.functions import exprs
from recontab.operators.reports import VALIDATION_KEY
from recontab.plans.store import Store, new_store_root
from recontab.streaming.source import BatchFolders, run_to_end, stream_table


def daily_counts(log: DataFrame) -> DataFrame:
    return (log.groupBy(exprs.utc_date("checked_at").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("n")))


class ResultTableWriter:
    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.path)


def stream_comparison_daily_into(spark: SparkSession, base: str, store: Store,
                                 max_files_per_trigger: int = 1000) -> DataFrame:
    counts = daily_counts(stream_table(spark, base, "comparison_log", max_files_per_trigger))
    path = store.path("comparison_daily")
    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(ResultTableWriter(path))
               .option("checkpointLocation", store.path("_checkpoints/comparison_daily")))
    return spark.read.parquet(path).select("day", "status", F.col("n").cast("bigint").alias("n"))


def stream_comparison_daily(spark: SparkSession, base: str) -> DataFrame:
    return stream_comparison_daily_into(spark, base, Store(spark, new_store_root(spark, "comparison-daily")))


_SHOWN = ("validation_id", "value_a", "value_b", "pct_difference", "status", "checked_at")


def current_comparisons(log: DataFrame) -> DataFrame:
    """Per figure and source pair the latest comparison, since when its status has stood without a
    break (``status_since``), and the number of checks."""
    check = F.struct("checked_at", "validation_id", "status")
    latest = F.struct("checked_at", "validation_id", *[c for c in _SHOWN if c not in ("checked_at", "validation_id")])
    keys = log.groupBy(*VALIDATION_KEY).agg(F.max(latest).alias("latest"), F.collect_list(check).alias("checks"),
                                            F.count(F.lit(1)).alias("n_checks"))
    broken = F.array_max(F.filter("checks", lambda c: c["status"] != F.col("latest.status")))
    standing = F.filter("checks", lambda c: F.col("broken").isNull() | (c > F.col("broken")))
    return keys.withColumn("broken", broken).select(
        *VALIDATION_KEY, *[F.col(f"latest.{c}").alias(c) for c in _SHOWN],
        F.array_min(standing)["checked_at"].alias("status_since"), "n_checks")


def stream_current_comparisons_into(spark: SparkSession, base: str, store: Store,
                                    max_files_per_trigger: int = 1000) -> DataFrame:
    changed, folders = current_comparisons(stream_table(spark, base, "comparison_log", max_files_per_trigger)), BatchFolders(
        store, "streamed_comparisons")
    run_to_end(changed.writeStream.outputMode("update").foreachBatch(folders)
               .option("checkpointLocation", store.path("_checkpoints/current_comparisons")))
    latest = F.max(F.struct("n_checks", *_SHOWN, "status_since")).alias("now")
    return folders.read().groupBy(*VALIDATION_KEY).agg(latest).select(
        *VALIDATION_KEY, *[f"now.{c}" for c in (*_SHOWN, "status_since", "n_checks")])


def stream_current_comparisons(spark: SparkSession, base: str) -> DataFrame:
    return stream_current_comparisons_into(spark, base, Store(spark, new_store_root(spark, "current-comparisons")))
