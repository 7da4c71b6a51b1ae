"""Report tables: headline figures, trends, audit lists and run history.

Tables with a row for each year, reported or not, are spread out from one map of
years per issuer, so they need no second scan and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recontab.functions import exprs

FULL_YEAR = "FY"


def full_year(preferred: DataFrame) -> DataFrame:
    return preferred.where(F.col("fiscal_period") == FULL_YEAR)


def metrics_by_year(preferred: DataFrame) -> DataFrame:
    """Per issuer: fiscal year (as text) -> metric -> (value, status).
    Each level is gathered per group before it is nested, so a group holds at
    most one entry per metric or per year."""
    fy = full_year(preferred)
    inner = fy.groupBy("company_id", "fiscal_year").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "metric_name",
            F.struct(F.col("metric_value").alias("value"), "validation_status")))).alias("_m"))
    return inner.groupBy("company_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("fiscal_year").cast("string"), "_m"))).alias("metrics"))


def series(preferred: DataFrame, metrics: dict[str, str], years: tuple[int, int] | list[int], scale: float | None = 1000.0) -> DataFrame:
    """The named metrics for each issuer with a full-year fact and each of ``years`` (first and last,
    or a list), null where not reported.  An issuer's years are gathered in one map, so the facts are
    read once."""
    divide = (lambda v: v / F.lit(scale)) if scale else (lambda v: v)
    values = [divide(F.max(F.when(F.col("metric_name") == m, F.col("metric_value")))).alias(name) for m, name in metrics.items()]
    cells = full_year(preferred).groupBy("company_id", "fiscal_year").agg(*values)
    maps = cells.groupBy("company_id").agg(F.map_from_entries(F.collect_list(F.struct(
        "fiscal_year", F.struct(*metrics.values())))).alias("by_year"))
    spine = F.sequence(*map(F.lit, years)) if isinstance(years, tuple) else F.array(*map(F.lit, years))
    rows = maps.select("company_id", "by_year", F.explode(spine).alias("fiscal_year"))
    return rows.select("company_id", "fiscal_year", *[
        F.try_element_at("by_year", F.col("fiscal_year"))[name].alias(name) for name in metrics.values()])


def trend_series(preferred: DataFrame, years=(2004, 2026)) -> DataFrame:
    return series(preferred, {"NetSales": "net_sales_m", "GrossProfit": "gross_profit_m"}, years).select(
        "company_id", "fiscal_year", "net_sales_m", "gross_profit_m")


def margin_trend(preferred: DataFrame, years=(2004, 2026)) -> DataFrame:
    s = series(preferred, {"NetSales": "_sales", "GrossProfit": "_gross"}, years, scale=None)
    margin = F.when(F.col("_sales") != 0, F.try_divide(F.col("_gross"), F.col("_sales")) * F.lit(100.0))
    return s.select("company_id", "fiscal_year", margin.alias("gross_margin_pct"))


def rank_sector_peers(margins: DataFrame, issuers: DataFrame) -> DataFrame:
    """Issuers by gross margin among those of their sector and year.  A null sector is a group
    of its own."""
    rows = margins.where(F.col("gross_margin_pct").isNotNull()).join(issuers.select("company_id", "sector"), "company_id")
    peers = Window.partitionBy("sector", "fiscal_year")
    median = F.percentile("gross_margin_pct", F.lit(0.5)).over(peers)
    return rows.select(
        "company_id", "fiscal_year", "sector", "gross_margin_pct", F.count(F.lit(1)).over(peers).alias("n_peers"),
        F.rank().over(peers.orderBy(F.col("gross_margin_pct").desc())).cast("bigint").alias("rank"),
        median.alias("sector_median_pct")).withColumn("gap_pct", F.col("gross_margin_pct") - F.col("sector_median_pct"))


def balance_comparison(preferred: DataFrame, years=(2024, 2025)) -> DataFrame:
    return series(preferred, {"TotalAssets": "total_assets_m", "Inventory": "inventory_m"}, list(years)).select(
        "company_id", "fiscal_year", "total_assets_m", "inventory_m")


def cash_comparison(preferred: DataFrame, years=(2024, 2025)) -> DataFrame:
    return series(preferred, {"OperatingCashFlow": "operating_cash_flow_m", "FreeCashFlow": "free_cash_flow_m"},
                  list(years)).select("company_id", "fiscal_year", "operating_cash_flow_m", "free_cash_flow_m")


KPI_METRICS = ("NetSales", "GrossProfit", "NetIncome", "FreeCashFlow")


def kpi_deltas(preferred: DataFrame, year: int = 2025, metrics=KPI_METRICS) -> DataFrame:
    """Headline values in millions with the change on the year before."""
    fy = full_year(preferred).where(F.col("metric_name").isin(*metrics)
                                    & F.col("fiscal_year").isin(year, year - 1))
    pivot = fy.groupBy("company_id", "metric_name").agg(
        F.max(F.when(F.col("fiscal_year") == year, F.col("metric_value"))).alias("_cur"),
        F.max(F.when(F.col("fiscal_year") == year - 1, F.col("metric_value"))).alias("_prev"))
    both = pivot.where(F.col("_cur").isNotNull() & F.col("_prev").isNotNull())
    delta = F.when(F.col("_prev") != 0,
                   F.try_divide(F.col("_cur") - F.col("_prev"), F.col("_prev")) * F.lit(100.0))
    return (both.select("company_id", "metric_name", (F.col("_cur") / F.lit(1000.0)).alias("value_m"),
                        delta.alias("delta_pct"))
            .withColumn("direction", F.when(F.round("delta_pct", 1) >= 0, "up").otherwise("down")))


def readable_method(method: str | F.Column) -> F.Column:
    """Method name with its first underscore replaced by a space."""
    return F.regexp_replace(exprs.col(method), "^([^_]*)_", "$1 ")


def validation_audit(log: DataFrame, status: str = "mismatch") -> DataFrame:
    return log.where(F.col("status") == status).select(
        "validation_id", "company_id", "fiscal_year", "metric_name",
        readable_method("value_source_a").alias("source_a"), "value_a",
        readable_method("value_source_b").alias("source_b"), "value_b",
        "pct_difference", "status")


VALIDATION_KEY = ("company_id", "fiscal_year", "fiscal_period", "metric_name", "value_source_a", "value_source_b")


def distinct_validations(log: DataFrame) -> DataFrame:
    """The newest comparison per metric key and source pair (checked_at, then id)."""
    newest = F.max(F.struct("checked_at", "validation_id", "value_a", "value_b",
                            "pct_difference", "status")).alias("_n")
    return exprs.group_by_hash(log, *VALIDATION_KEY).agg(newest).select(
        F.col("_n.validation_id").alias("validation_id"), *VALIDATION_KEY,
        F.col("_n.value_a").alias("value_a"), F.col("_n.value_b").alias("value_b"),
        F.col("_n.pct_difference").alias("pct_difference"), F.col("_n.status").alias("status"),
        F.col("_n.checked_at").alias("checked_at"))


def validation_summary(log: DataFrame) -> DataFrame:
    return log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_comparisons"),
        F.count_if(F.col("status") == "match").alias("n_match"),
        F.max("pct_difference").alias("max_pct_difference"))


def largest_differences(latest: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """Top k per metric by percent difference (ties: smallest id).  A local
    top k per (metric, salt) bucket first keeps any one metric from sorting in
    a single task; the global rank runs on at most k * salt_buckets rows."""
    rows = latest.where(F.col("pct_difference").isNotNull()).select(
        "metric_name", "validation_id", "company_id", "fiscal_year", "pct_difference")
    order = [F.col("pct_difference").desc(), F.col("validation_id").asc()]
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("validation_id"), F.lit(salt_buckets)))
    local = (salted.withColumn("_r", F.row_number().over(
        Window.partitionBy("metric_name", "_salt").orderBy(*order))).where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("metric_name").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "metric_name", F.col("rank").cast("int").alias("rank"), "validation_id", "company_id",
        "fiscal_year", "pct_difference")


def source_listing(filings: DataFrame, width: int = 70) -> DataFrame:
    url = F.col("source_url")
    short = F.when(F.length(url) <= width, url).otherwise(F.concat(F.substring(url, 1, width), F.lit("…")))
    return filings.select("raw_id", "source_type", short.alias("url_short"), "fiscal_year",
                          exprs.utc_date("retrieved_at").alias("retrieved_date"))


def run_ledger(runs: DataFrame) -> DataFrame:
    """Current state of each run from its append-only ledger rows."""
    final = F.when(F.col("finished_at").isNotNull(), F.struct(
        "finished_at", "status", "companies_processed", "records_ingested", "errors_count"))
    agg = runs.groupBy("run_id").agg(F.min("started_at").alias("started_at"), F.max(final).alias("_f"))
    done = F.col("_f").isNotNull()

    def count(c):
        return F.when(done, F.col(f"_f.{c}")).otherwise(F.lit(0)).cast("bigint").alias(c)

    return agg.select("run_id", "started_at", F.col("_f.finished_at").alias("finished_at"),
                      F.when(done, F.col("_f.status")).otherwise(F.lit("running")).alias("status"),
                      count("companies_processed"), count("records_ingested"), count("errors_count"))


def run_history(runs: DataFrame) -> DataFrame:
    return run_ledger(runs).select("run_id", "status", exprs.utc_text("started_at").alias("started"),
                                   "records_ingested", "errors_count")


def document_versions(registered: DataFrame) -> DataFrame:
    """Fetches, distinct contents and repeats per (issuer, URL)."""
    return (registered.groupBy("company_id", "source_url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct("content_hash").alias("n_versions"),
        F.min("retrieved_at").alias("first_fetch"),
        F.max("retrieved_at").alias("last_fetch"))
        .withColumn("n_duplicates", F.col("n_fetches") - F.col("n_versions"))
        .select("company_id", "source_url", "n_fetches", "n_versions", "n_duplicates", "first_fetch", "last_fetch"))
