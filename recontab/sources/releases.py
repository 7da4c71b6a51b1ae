"""Press-release rows: every cell arrives as text and is parsed here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recontab import schemas
from recontab.functions import exprs

NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
YEAR_TEXT = r"^[0-9]{4}$"
ID_TEXT = r"^[0-9]+$"

FACT_COLUMNS = ("line_id", "company_id", "fiscal_year", "fiscal_period", "metric_name", "metric_value", "unit", "currency",
                "extraction_method")

_TEXT_COLUMNS = ("company_id", "fiscal_year", "fiscal_period", "metric_name", "metric_value",
                 "unit", "currency")


def _trimmed(rows: DataFrame) -> DataFrame:
    return rows.select("line_id", *[exprs.strip_ws(c).alias(c) for c in _TEXT_COLUMNS])


def _failures() -> F.Column:
    checks = [("company_id", ID_TEXT), ("fiscal_year", YEAR_TEXT), ("metric_value", NUMBER_TEXT)]
    broken = [F.when(F.coalesce(~F.col(c).rlike(p), F.lit(True)), F.lit(c)) for c, p in checks]
    id_overflow = F.when(F.col("company_id").rlike(ID_TEXT) & F.col("company_id").try_cast("bigint").isNull(),
                         F.lit("company_id"))
    return F.array_distinct(F.array_compact(F.array(broken[0], id_overflow, *broken[1:])))


def parsed_lines(rows: DataFrame) -> DataFrame:
    """All lines as typed manual facts with ``failing_columns``.  Cells that don't parse are null.
    The file's own method column is ignored: every parsed fact is ``manual``."""
    currency = F.when(F.coalesce(F.col("currency"), F.lit("")) == "", F.lit(schemas.DEFAULT_CURRENCY)) \
        .otherwise(F.col("currency"))
    cell = lambda name, pattern, kind: F.when(F.col(name).rlike(pattern), F.col(name)).try_cast(kind).alias(name)
    return _trimmed(rows).select(
        "line_id", cell("company_id", ID_TEXT, "bigint"), cell("fiscal_year", YEAR_TEXT, "int"), "fiscal_period", "metric_name",
        cell("metric_value", NUMBER_TEXT, "double"), "unit", currency.alias("currency"),
        F.lit("manual").alias("extraction_method"), _failures().alias("failing_columns"))


def scan_facts_csv(rows: DataFrame) -> DataFrame:
    """The facts of the lines whose cells parse."""
    return parsed_lines(rows).where(F.size("failing_columns") == 0).select(*FACT_COLUMNS)


def quarantined_lines(rows: DataFrame) -> DataFrame:
    """Lines that do not parse, with the first failing column and all of them."""
    return parsed_lines(rows).where(F.size("failing_columns") > 0).select(
        "line_id", F.col("failing_columns")[0].alias("failing_column"), "failing_columns")
