"""API documents: a JSON object with a fiscal year and a facts object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recontab import schemas
from recontab.functions import exprs
from recontab.sources.tables import broadcast_if_small

API_SOURCE_TYPE = "sec_api_json"
DEFAULT_UNIT = "USD_thousands"
JSON_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _is_number(value) -> F.Column:
    return F.schema_of_variant(value).rlike(JSON_NUMBER_TYPES)


def unreadable_documents(filings: DataFrame) -> DataFrame:
    """Retrieved API documents that aren't an object with a fiscal year and a facts object."""
    api = filings.where((F.col("source_type") == API_SOURCE_TYPE) & (F.col("http_status") == 200) & F.col("body").isNotNull())
    parsed = api.select("raw_id", "company_id", F.try_parse_json("body").alias("_v"))
    year = F.try_variant_get("_v", "$.fiscal_year", "variant")
    facts = F.try_variant_get("_v", "$.facts", "map<string,variant>")
    return parsed.where(~F.coalesce(_is_number(year) & facts.isNotNull(), F.lit(False))).select("raw_id", "company_id")


def facts_from_map(filings: DataFrame, rules: DataFrame) -> DataFrame:
    """One xbrl_api fact per numeric entry of each API document's facts
    object.  Bodies are parsed into the VARIANT type, which keeps each value's
    JSON type: bodies that are not an object with a whole-number fiscal_year
    and a facts object give nothing, and non-numeric entries are skipped."""
    api = filings.where((F.col("source_type") == API_SOURCE_TYPE) & F.col("body").isNotNull())
    parsed = api.select("raw_id", "company_id", F.try_parse_json("body").alias("_v"))
    year_v = F.try_variant_get("_v", "$.fiscal_year", "variant")
    year = F.try_variant_get("_v", "$.fiscal_year", "double")
    facts = F.try_variant_get("_v", "$.facts", "map<string,variant>")
    ok = (parsed.select("raw_id", "company_id", _is_number(year_v).alias("_num"), year.alias("_year"),
                        facts.alias("_facts"))
          .where(F.col("_num") & (F.col("_year") == F.floor("_year")) & F.col("_facts").isNotNull()))
    entries = (exprs.explode_rows(ok, ["raw_id", "company_id", F.col("_year").cast("int").alias("fiscal_year")],
                                  "_facts", "_pos", "metric_name", "_x")
               .where(_is_number(F.col("_x")))
               .withColumn("metric_value", F.try_variant_get("_x", "$", "double")))
    units = broadcast_if_small(rules.select("metric_name", F.col("unit").alias("_unit")))
    return (entries.join(units, "metric_name", "left")
            .select("raw_id", "company_id", "fiscal_year", F.lit("FY").alias("fiscal_period"), "metric_name",
                    "metric_value", F.coalesce("_unit", F.lit(DEFAULT_UNIT)).alias("unit"),
                    F.lit(schemas.DEFAULT_CURRENCY).alias("currency"),
                    F.lit("xbrl_api").alias("extraction_method")))
