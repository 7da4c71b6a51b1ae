"""Streaming fact load: first write wins, in whatever order the rows arrive.

The first row per fact key is a streaming aggregate, so Spark's state store knows the
keys and no trigger reads the stored facts.  Each batch stores the keys whose
first row it brought, once each; a key's later rows change nothing.  If an earlier row
arrives late, its key is stored once more, and readers take the smallest
``ingest_seq``.  Known keys never expire, so there is no watermark, and the state
grows with the number of facts.  Rejected rows are a stream of their own, whose
file sink commits each batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab import schemas
from recontab.operators import facts as fact_ops
from recontab.plans.store import Store, new_store_root
from recontab.sources.tables import table
from recontab.streaming.source import BatchFolders, run_to_end, stream_table

STREAM_FACT_COLUMNS = ("company_id", "fiscal_year", "fiscal_period", "metric_name", "extraction_method",
                       "metric_value", "unit", "currency", "raw_id", "ingest_seq")
_KEEP = ("ingest_seq", "metric_value", "unit", "currency", "raw_id", "retrieved_at")


def first_rows(batches: DataFrame, issuers: DataFrame, filings: DataFrame) -> DataFrame:
    """Fact keys with their first valid row so far, for keys whose first row the current batch
    brought.  All rows of a batch have the same ``current_timestamp``, also when the batch is
    run again after a stop."""
    valid = fact_ops.valid_rows(batches, issuers, filings).withColumn("arrived", F.current_timestamp())
    first = valid.groupBy(*schemas.FACT_KEY).agg(F.min(F.struct(*_KEEP, "arrived")).alias("first"), F.max("arrived").alias("last"))
    return fact_ops.apply_fact_defaults(first.where("first.arrived = last").select(*schemas.FACT_KEY, "first.*").drop("arrived"))


def first_written(store: Store) -> DataFrame:
    """The stored facts: per fact key the row with the smallest ingest_seq."""
    return fact_ops.first_per_key(BatchFolders(store, "streamed_facts").read())


def stream_fact_ingest_into(spark: SparkSession, base: str, store: Store, max_files_per_trigger: int = 1000) -> DataFrame:
    issuers, filings = table(spark, base, "issuers"), table(spark, base, "filings")
    rejected = fact_ops.error_records(stream_table(spark, base, "fact_batches", max_files_per_trigger), issuers, filings)
    run_to_end(rejected.writeStream.format("parquet").option("path", store.path("streamed_errors"))
               .option("checkpointLocation", store.path("_checkpoints/fact_errors")))
    first = first_rows(stream_table(spark, base, "fact_batches", max_files_per_trigger), issuers, filings)
    run_to_end(first.writeStream.outputMode("update").foreachBatch(BatchFolders(store, "streamed_facts"))
               .option("checkpointLocation", store.path("_checkpoints/fact_stream")))
    return first_written(store).select(*STREAM_FACT_COLUMNS)


def stream_fact_ingest(spark: SparkSession, base: str) -> DataFrame:
    return stream_fact_ingest_into(spark, base, Store(spark, new_store_root(spark, "fact-stream")))
