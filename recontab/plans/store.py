"""The fact store: append-only Parquet tables under one root folder.

Tables are only ever appended to (or, for per-run outputs, written to a new
per-run folder).  Current state - which facts are validated, which run is
unfinished - is always a view computed from the appended rows.  Writes happen
in dependency order (documents, then facts, then logs), so a crash between
two writes leaves no row that points to a missing one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "companies": "ticker STRING, company_id BIGINT, company_name STRING, cik STRING, sector STRING, "
                 "added_at TIMESTAMP, run_id BIGINT",
    "documents": "raw_id BIGINT, company_id BIGINT, source_type STRING, source_url STRING, retrieved_at TIMESTAMP, "
                 "http_status INT, content_hash STRING, local_path STRING, fiscal_year INT, fiscal_period STRING, "
                 "run_id BIGINT",
    "facts": "company_id BIGINT, fiscal_year INT, fiscal_period STRING, metric_name STRING, "
             "extraction_method STRING, metric_value DOUBLE, unit STRING, currency STRING, raw_id BIGINT, "
             "ingest_seq BIGINT, line_id BIGINT, retrieved_at TIMESTAMP, validation_status STRING, is_current BOOLEAN, "
             "run_id BIGINT",
    "errors": "ingest_seq BIGINT, stage STRING, error_type STRING, company_id BIGINT, error_message STRING, "
              "context_json STRING, source_table STRING, record_id BIGINT, line_no INT, run_id BIGINT",
    "load_counts": "run_id BIGINT, n_rows BIGINT, n_inserted BIGINT, n_duplicate BIGINT, n_rejected BIGINT",
    "comparisons": "validation_id BIGINT, run_id BIGINT, company_id BIGINT, fiscal_year INT, fiscal_period STRING, "
                   "metric_name STRING, value_source_a STRING, value_a DOUBLE, value_source_b STRING, value_b DOUBLE, "
                   "pct_difference DOUBLE, status STRING, checked_at TIMESTAMP, notes STRING",
    "current_comparisons": "validation_id BIGINT, company_id BIGINT, fiscal_year INT, fiscal_period STRING, "
                           "metric_name STRING, value_source_a STRING, value_source_b STRING, value_a DOUBLE, "
                           "value_b DOUBLE, pct_difference DOUBLE, status STRING, checked_at TIMESTAMP, generation INT",
    "restated_facts": "company_id BIGINT, fiscal_year INT, fiscal_period STRING, metric_name STRING, "
                      "extraction_method STRING, metric_value DOUBLE, raw_id BIGINT, retrieved_at TIMESTAMP, run_id BIGINT",
    "fetches": "raw_id BIGINT, content_hash STRING, doc_raw_id BIGINT, was_duplicate BOOLEAN, run_id BIGINT",
    "text_status": "company_id BIGINT, fiscal_year INT, fiscal_period STRING, metric_name STRING, "
                   "extraction_method STRING, validation_status STRING, run_id BIGINT",
    "chunked_loads": "run_id BIGINT, load STRING",
    "runs": "run_id BIGINT, started_at TIMESTAMP, finished_at TIMESTAMP, status STRING, companies_processed BIGINT, "
            "records_ingested BIGINT, errors_count BIGINT",
}

# Tables with one folder per value of a column, so that readers can skip the others.
PARTITIONS = {"facts": "fiscal_year", "comparisons": "run_id", "current_comparisons": "generation",
              "restated_facts": "fiscal_year"}


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output: the
    session's checkpoint directory.  Only a local session without one gets a
    fresh temporary folder."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="recontab-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_store_root(spark: SparkSession, label: str) -> str:
    """A new, empty store folder for one job run."""
    return f"{shared_folder(spark).rstrip('/')}/recontab-store/{label}-{uuid.uuid4().hex}"


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> StructType:
        return StructType.fromDDL(SCHEMAS[name])

    def read(self, name: str) -> DataFrame:
        """A stored table, or an empty one with its schema before the first write.  Columns that a
        row was written without are null."""
        try:
            if name in SCHEMAS:
                schema = self.schema(name)
                return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)
            df = self.spark.read.parquet(self.path(name))
            df.schema  # resolve the path now
            return df
        except AnalysisException:
            if name not in SCHEMAS:
                raise
            # Known to be empty when a query is planned, so that a join with it needs no shuffle.
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema(name)]).where(F.lit(False))

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        if name not in SCHEMAS:
            return df
        return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in self.schema(name).fields])

    def _write(self, name: str, df: DataFrame, mode: str, partition: str | None = None) -> None:
        writer, partition = self._conform(name, df).write.mode(mode), partition or PARTITIONS.get(name)
        (writer.partitionBy(partition) if partition else writer).parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        self._write(name, df, "append")

    def write_once(self, name: str, df: DataFrame, partition: str | None = None) -> None:
        """Write a per-run output; the folder must not exist yet."""
        self._write(name, df, "errorifexists", partition)

    # Run ledger ---------------------------------------------------------

    def next_run_id(self) -> int:
        row = self.read("runs").agg(F.max("run_id").alias("m")).collect()[0]
        return (row["m"] or 0) + 1

    def start_run(self, run_id: int) -> None:
        row = self.spark.range(1).select(
            F.lit(run_id).cast("bigint").alias("run_id"), F.current_timestamp().alias("started_at"),
            F.lit(None).cast("timestamp").alias("finished_at"), F.lit("running").alias("status"),
            F.lit(0).cast("bigint").alias("companies_processed"), F.lit(0).cast("bigint").alias("records_ingested"),
            F.lit(0).cast("bigint").alias("errors_count"))
        self.append("runs", row)

    def finish_run(self, run_id: int, status: str, companies: int, records: int, errors: int) -> None:
        started = self.read("runs").where(F.col("run_id") == run_id).agg(F.min("started_at").alias("s"))
        row = started.select(
            F.lit(run_id).cast("bigint").alias("run_id"),
            F.coalesce(F.col("s"), F.current_timestamp()).alias("started_at"),
            F.current_timestamp().alias("finished_at"), F.lit(status).alias("status"),
            F.lit(companies).cast("bigint").alias("companies_processed"),
            F.lit(records).cast("bigint").alias("records_ingested"),
            F.lit(errors).cast("bigint").alias("errors_count"))
        self.append("runs", row)
