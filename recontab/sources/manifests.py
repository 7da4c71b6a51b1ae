"""Retrieval manifests: one batch row holds an array of listed sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_FIELDS = ("source_id", "description", "source_url", "retrieved_at", "publisher", "filing_date",
                 "accession_number", "cik")


def scan_manifest(manifests: DataFrame) -> DataFrame:
    """One row per listed source, with its 1-based position in the batch."""
    exploded = manifests.select("batch_id", "retrieval_batch", "method",
                                F.posexplode("sources").alias("_pos", "_s"))
    return exploded.select("batch_id", "retrieval_batch", "method",
                           (F.col("_pos") + 1).cast("int").alias("source_pos"),
                           *[F.col(f"_s.{f}").alias(f) for f in SOURCE_FIELDS])
