"""CSV hand-over files of the text job: the correction log and the extracted
wide statement rows, each written with a header row.

Writers never replace an existing folder; every run writes a new one.  The
wide rows are read back with their declared schema, so what later steps see is
exactly what the file holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORRECTIONS_SCHEMA = "raw_id BIGINT, pos INT, original STRING, corrected STRING, method STRING"
WIDE_ROWS_SCHEMA = ("raw_id BIGINT, company_id BIGINT, fiscal_year INT, line_no INT, label STRING, "
                    "current_value DOUBLE, prior_value DOUBLE")


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


# Padded, empty and null text all read back as they were written.
FORMAT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": r"\N",
          "escape": '"'}


def _write(df: DataFrame, schema: str, path: str) -> None:
    df.select(*_columns(schema)).write.mode("errorifexists").options(**FORMAT).csv(path)


def _read(spark: SparkSession, schema: str, path: str) -> DataFrame:
    return spark.read.schema(schema).options(**FORMAT).option("enforceSchema", False).csv(path)


def write_corrections_csv(corrections: DataFrame, path: str) -> None:
    """The correction log (one row per replacement) as CSV with a header."""
    _write(corrections, CORRECTIONS_SCHEMA, path)


def scan_corrections_csv(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, CORRECTIONS_SCHEMA, path)


def write_extracted_csv(rows: DataFrame, path: str) -> None:
    """Extracted statement rows (label with current and prior value) as CSV."""
    _write(rows, WIDE_ROWS_SCHEMA, path)


def scan_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Wide statement rows read back with their declared schema; the header
    must name the declared columns."""
    return _read(spark, WIDE_ROWS_SCHEMA, path)
