"""Intermediate tables on the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab.plans.store import new_store_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it
    back.  This cuts the lineage: a lost executor costs only its own tasks."""
    path = new_store_root(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """(row, document) with a unique number and all columns for each row of
    ``df``, stored so that the numbers stay when a task runs again."""
    return stored(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-rows")


def table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """The named columns of the Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet").select(*columns)
