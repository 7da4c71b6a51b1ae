"""Reading a stored table as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recontab.plans.store import Store


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """``<base>/<name>.parquet`` as a stream, whether it is one file or a
    folder of files; new files are picked up in arrival order."""
    base = base.rstrip("/")
    schema = spark.read.parquet(f"{base}/{name}.parquet").schema
    pattern = f"{base}/{name}.parque[t]"
    return (spark.readStream.schema(schema).option("basePath", base)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(pattern))


def run_to_end(stream_writer) -> None:
    """Start a query with an available-now trigger and wait for it."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class BatchFolders:
    """foreachBatch handler that writes each batch to a folder of its own below ``name``.  A
    batch that runs again after a stop replaces what it had written."""

    def __init__(self, store: Store, name: str):
        self.store, self.name = store, name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.store.path(f"{self.name}/batch={batch_id}"))

    def read(self) -> DataFrame:
        return self.store.spark.read.parquet(self.store.path(self.name)).drop("batch")
