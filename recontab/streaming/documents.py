"""Streaming document registration by content hash.

Each micro-batch writes its hashed fetches to its own folder (a replay
overwrites it) and appends the document keys it is first to see.  The
registration of every fetch is then a view over all stored fetches, so a
fetch that arrives late but was retrieved earlier still becomes its key's
first document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recontab.operators import documents as docs_ops
from recontab.plans.loading import register_new_documents
from recontab.plans.store import Store, new_store_root
from recontab.streaming.source import run_to_end, stream_table


class DocumentBatchRegistrar:
    def __init__(self, store: Store):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            docs_ops.hashed_fetches(batch).write.mode("overwrite").parquet(
                self.store.path(f"fetch_batches/batch={batch_id}"))
            register_new_documents(self.store, batch, batch_id)
        finally:
            batch.unpersist()


def registrations(store: Store) -> DataFrame:
    fetches = store.spark.read.parquet(store.path("fetch_batches")).drop("batch")
    return docs_ops.register_documents(fetches).select("raw_id", "content_hash", "doc_raw_id", "was_duplicate")


def stream_document_register_into(spark: SparkSession, base: str, store: Store,
                                  max_files_per_trigger: int = 1000) -> DataFrame:
    stream = stream_table(spark, base, "filings", max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(DocumentBatchRegistrar(store))
               .option("checkpointLocation", store.path("_checkpoints/document_stream")))
    return registrations(store)


def stream_document_register(spark: SparkSession, base: str) -> DataFrame:
    return stream_document_register_into(spark, base, Store(spark, new_store_root(spark, "document-stream")))
