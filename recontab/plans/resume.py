"""A fact load in ingest_seq chunks that can be restarted after a stop.

The load commits one chunk (a range of ingest_seq) at a time, in ascending
order, so first-write-wins holds across chunks through the anti join against
stored keys.  A restart marks the stopped runs of the same load as failed, opens
a new run and replays every chunk: keys and rejected rows that are already
stored are skipped, so nothing is stored twice or lost.  Other runs that the
ledger shows as running are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab.operators import facts as fact_ops
from recontab.operators import reports
from recontab.plans.jobs import _close_run
from recontab.plans.loading import append_new_facts
from recontab.plans.store import SCHEMAS, Store

RESUME_COLUMNS = ("company_id", "fiscal_year", "fiscal_period", "metric_name", "extraction_method",
                  "metric_value", "raw_id", "ingest_seq")


def chunk_bounds(batches: DataFrame, n_chunks: int) -> list[tuple[int, int]]:
    """Half-open ingest_seq ranges covering the input in ``n_chunks`` parts."""
    row = batches.agg(F.min("ingest_seq").alias("lo"), F.max("ingest_seq").alias("hi")).collect()[0]
    if row["lo"] is None:
        return []
    lo, hi = row["lo"], row["hi"] + 1
    step = max(1, -(-(hi - lo) // n_chunks))
    return [(s, min(s + step, hi)) for s in range(lo, hi, step)]


def load_chunk(store: Store, batches: DataFrame, issuers: DataFrame, filings: DataFrame,
               bounds: tuple[int, int], run_id: int) -> None:
    rows = batches.where((F.col("ingest_seq") >= bounds[0]) & (F.col("ingest_seq") < bounds[1]))
    seen = store.read("errors").select("ingest_seq")
    errors = fact_ops.error_records(rows, issuers, filings).join(seen, "ingest_seq", "left_anti")
    store.append("errors", errors.withColumn("run_id", F.lit(run_id)))
    append_new_facts(store, fact_ops.load_facts(rows, issuers, filings), run_id)


def start_load(store: Store, load: str) -> int:
    """Open a run of the chunked load that is named ``load``."""
    run_id = store.next_run_id()
    store.append("chunked_loads", store.spark.createDataFrame([(run_id, load)], SCHEMAS["chunked_loads"]))
    store.start_run(run_id)
    return run_id


def fail_stopped_runs(store: Store, load: str) -> None:
    """Close unfinished runs of ``load`` as failed, in one write."""
    own = store.read("chunked_loads").where(F.col("load") == load)
    stopped = reports.run_ledger(store.read("runs")).where(F.col("status") == "running").join(own, "run_id", "left_semi")
    store.append("runs", stopped.withColumn("status", F.lit("failed")).withColumn("finished_at", F.current_timestamp()))


def resume_fact_load(spark: SparkSession, store: Store, batches: DataFrame, issuers: DataFrame,
                     filings: DataFrame, n_chunks: int, load: str = "fact_batches") -> DataFrame:
    fail_stopped_runs(store, load)
    run_id = start_load(store, load)
    for bounds in chunk_bounds(batches, n_chunks):
        load_chunk(store, batches, issuers, filings, bounds, run_id)
    _close_run(store, run_id)
    return store.read("facts").select(*RESUME_COLUMNS)
