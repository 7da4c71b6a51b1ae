"""Data-quality checks: freshness, plausibility, completeness and ranges.

Each check returns a DataFrame of outcomes; nothing is printed or collected.
The part-versus-whole checks run on preferred facts per period key, the swing
check on one series per issuer and period, ordered by year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recontab import schemas
from recontab.functions import exprs
from recontab.sources.tables import broadcast_if_small, setting_rows


def last_retrieval(issuers: DataFrame, filings: DataFrame) -> DataFrame:
    """Latest fetch per issuer, whatever its status; aggregated before the join."""
    latest = filings.groupBy("company_id").agg(F.max("retrieved_at").alias("last_pull"))
    return issuers.select("company_id", "ticker").join(latest, "company_id", "left")


def staleness(issuers: DataFrame, filings: DataFrame, as_of: str = schemas.DEFAULT_AS_OF,
              stale_after_days: int = schemas.STALE_AFTER_DAYS) -> DataFrame:
    last = last_retrieval(issuers, filings)
    days = exprs.whole_days_between(exprs.ts_literal(as_of), "last_pull")
    return (last.withColumn("days_since", days)
            .withColumn("outcome", F.when(F.col("last_pull").isNull(), "never")
                        .when(F.col("days_since") > stale_after_days, "stale")
                        .otherwise("fresh")))


def check_part_whole(preferred: DataFrame, part: str, whole: str) -> DataFrame:
    """Per period key with both metrics: flag part > whole, else the share in percent."""
    rows = preferred.where(F.col("metric_name").isin(part, whole))
    pivot = rows.groupBy(*schemas.PERIOD_KEY).agg(
        F.max(F.when(F.col("metric_name") == part, F.col("metric_value"))).alias("part_value"),
        F.max(F.when(F.col("metric_name") == whole, F.col("metric_value"))).alias("whole_value"))
    both = pivot.where(F.col("part_value").isNotNull() & F.col("whole_value").isNotNull())
    flagged = F.col("part_value") > F.col("whole_value")
    ratio = F.when(~flagged & (F.col("whole_value") != 0),
                   F.try_divide(F.col("part_value"), F.col("whole_value")) * F.lit(100.0))
    return both.select(*schemas.PERIOD_KEY, "part_value", "whole_value",
                       ratio.alias("ratio_pct"), flagged.alias("flagged"))


def check_gross_margin(preferred: DataFrame) -> DataFrame:
    return check_part_whole(preferred, "GrossProfit", "NetSales")


def check_inventory_share(preferred: DataFrame) -> DataFrame:
    return check_part_whole(preferred, "Inventory", "TotalAssets")


def check_yoy_swing(facts: DataFrame, metric: str = "NetSales", method: str = "manual",
                    limit_pct: float = 50.0, max_gap_years: int = 3) -> DataFrame:
    """Year-on-year change per (issuer, period) series; a skipped row still
    serves as the next row's base."""
    series = facts.where((F.col("extraction_method") == method) & (F.col("metric_name") == metric))
    w = Window.partitionBy("company_id", "fiscal_period").orderBy("fiscal_year")
    rows = (series.select("company_id", "fiscal_period", "fiscal_year", F.col("metric_value").alias("value"))
            .withColumn("prev_year", F.lag("fiscal_year").over(w))
            .withColumn("prev_value", F.lag("value").over(w)))
    change = F.try_divide(F.col("value") - F.col("prev_value"), F.col("prev_value")) * F.lit(100.0)
    outcome = (F.when(F.col("prev_year").isNull(), "first")
               .when(F.col("fiscal_year") - F.col("prev_year") > max_gap_years, "skipped")
               .when(F.col("prev_value") == 0, "zero_base")
               .when(F.abs(change) > limit_pct, "flagged")
               .otherwise("passes"))
    return (rows.withColumn("outcome", outcome)
            .withColumn("change_pct", F.when(F.col("outcome").isin("flagged", "passes"), change))
            .select("company_id", "fiscal_period", "fiscal_year", "prev_year", "value",
                    "prev_value", "change_pct", "outcome"))


def expected_metrics(rules: DataFrame) -> list[str]:
    rows = setting_rows(rules.where(F.col("expected")).select("metric_name"))
    return sorted(r["metric_name"] for r in rows)


def coverage(facts: DataFrame, expected: list[str]) -> DataFrame:
    """Per period key with any loaded fact, the sorted missing expected metrics.
    Each expected name is one flag of the period, so a hash aggregate finds them without a sort."""
    names = sorted(set(expected))
    flags = [F.max(F.col("metric_name") == name).alias(f"_has_{i}") for i, name in enumerate(names)]
    per_period = facts.groupBy(*schemas.PERIOD_KEY).agg(F.count(F.lit(1)).alias("_n"), *flags)
    absent = [F.when(~F.coalesce(f"_has_{i}", F.lit(False)), name) for i, name in enumerate(names)]
    missing = F.array_compact(F.array(*absent).cast("array<string>"))
    return (per_period.select(*schemas.PERIOD_KEY, missing.alias("missing"))
            .withColumn("n_missing", F.size("missing"))
            .withColumn("complete", F.col("n_missing") == 0))


def missing_metrics(facts: DataFrame, expected: list[str], silent_years: bool = False) -> DataFrame:
    """Expected metrics absent from each reported period.  With ``silent_years``, full years
    without any fact between two reported ones are listed as well, with all metrics."""
    periods = coverage(facts, expected).select(*schemas.PERIOD_KEY, "missing")
    if silent_years:
        spans = _year_sets(facts, []).select("company_id", F.array_except(_span(), "all_years").alias("silent"))
        silent = exprs.explode_rows(spans, ["company_id"], "silent", "_p", "fiscal_year")
        periods = periods.unionByName(silent.select("company_id", "fiscal_year", F.lit("FY").alias("fiscal_period"),
                                                    exprs.string_array(expected).alias("missing")))
    return exprs.explode_rows(periods, schemas.PERIOD_KEY, "missing", "_p", "metric_name").drop("_p")


def _year_sets(facts: DataFrame, expected: list[str]) -> DataFrame:
    """Per issuer, the years with any full-year fact and those of each expected metric.  Years are
    gathered as sets, so a group holds one entry per year and metric."""
    years = facts.where(F.col("fiscal_period") == "FY").groupBy("company_id", "fiscal_year").agg(
        F.collect_set(F.when(F.col("metric_name").isin(*expected), F.col("metric_name"))).alias("metrics"))
    return years.groupBy("company_id").agg(F.collect_list("fiscal_year").alias("all_years"),
                                           F.collect_list(F.struct("fiscal_year", "metrics")).alias("reported"))


def _span() -> F.Column:
    return F.sequence(F.array_min("all_years"), F.array_max("all_years"))


def plan_backfill(facts: DataFrame, filings: DataFrame, expected: list[str]) -> DataFrame:
    """Unbroken stretches of years, between an issuer's first and last one, without an expected
    metric, and how many addresses of documents for these years are at hand."""
    metrics = _year_sets(facts, expected).select("company_id", _span().alias("span"), "reported",
                                                 F.explode(exprs.string_array(expected)).alias("metric_name"))
    has = F.filter("reported", lambda r: F.array_contains(r["metrics"], F.col("metric_name")))
    gaps = metrics.select("company_id", "metric_name", F.array_sort(F.array_except("span", has["fiscal_year"])).alias("gaps"))
    # In a sorted list, a year less its position is the same all along a stretch.
    years = exprs.explode_rows(gaps, ["company_id", "metric_name"], "gaps", "pos", "fiscal_year").withColumn(
        "stretch", F.col("fiscal_year") - F.col("pos"))
    documents = filings.where((F.col("http_status") == 200) & F.col("body").isNotNull()).select(
        "company_id", "fiscal_year", "source_url").distinct()
    return (years.join(documents, ["company_id", "fiscal_year"], "left").groupBy("company_id", "metric_name", "stretch")
            .agg(F.min("fiscal_year").alias("first_year"), F.max("fiscal_year").alias("last_year"),
                 F.count_distinct("source_url").alias("n_documents")).drop("stretch"))


# Reported totals and what they follow from: total = first - second.
IDENTITIES = {
    "GrossProfit": ("NetSales", "CostOfGoodsSold"),
    "OperatingIncome": ("GrossProfit", "SGAExpenses"),
    "StockholdersEquity": ("TotalAssets", "TotalLiabilities"),
    "FreeCashFlow": ("OperatingCashFlow", "CapitalExpenditures"),
}


def check_statement_identities(preferred: DataFrame, tolerance_pct: float = schemas.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """Totals against their parts, for periods that report all three figures."""
    names = sorted({n for total, parts in IDENTITIES.items() for n in (total, *parts)})
    value = lambda name: F.max(F.when(F.col("metric_name") == name, F.col("metric_value"))).alias(name)
    periods = preferred.where(F.col("metric_name").isin(*names)).groupBy(*schemas.PERIOD_KEY).agg(*map(value, names))
    checks = F.array(*[F.struct(F.lit(total).alias("metric_name"), F.col(total).alias("reported"), (F.col(a) - F.col(b)).alias("derived"))
                       for total, (a, b) in IDENTITIES.items()])
    rows = periods.select(*schemas.PERIOD_KEY, F.explode(checks).alias("c")).select(*schemas.PERIOD_KEY, "c.*")
    return (rows.where(F.col("reported").isNotNull() & F.col("derived").isNotNull())
            .withColumn("pct_difference", exprs.pct_difference("reported", "derived"))
            .withColumn("flagged", F.col("pct_difference") > tolerance_pct))


def fetch_outcomes(filings: DataFrame) -> DataFrame:
    """Fetches with whether they failed.  The bodies are only asked whether there is one."""
    failed = F.coalesce(F.col("http_status") != 200, F.lit(True)) | F.col("body").isNull()
    return filings.select("raw_id", "company_id", "source_url", "retrieved_at", failed.alias("failed"))


def plan_refetches(issuers: DataFrame, fetches: DataFrame, as_of: str = schemas.DEFAULT_AS_OF) -> DataFrame:
    """What to retrieve next, from ``fetch_outcomes``: addresses whose latest fetch failed, all
    addresses of stale issuers, and issuers without any fetch."""
    fetches = fetches.withColumn("at", F.struct("retrieved_at", "raw_id"))
    key = ["company_id", "source_url"]
    latest = fetches.groupBy(*key).agg(F.max(F.struct("at", "failed")).alias("last"),
                                       F.max(F.when(~F.col("failed"), F.col("at"))).alias("good"))
    since = fetches.where("failed").join(latest.select(*key, "good"), key).where("good is null or at > good")
    addresses = latest.join(since.groupBy(*key).agg(F.count(F.lit(1)).alias("n")), key, "left")
    age = staleness(issuers, fetches, as_of).select("company_id", "outcome")
    reason = F.when(F.col("last.failed"), "failed").when(F.col("outcome") == "stale", "stale")
    known = addresses.join(age, "company_id", "left").select(
        *key, reason.alias("reason"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_failures"), F.col("good.retrieved_at").alias("last_good_fetch"))
    never = age.where("outcome = 'never'").select(
        "company_id", F.lit(None).cast("string").alias("source_url"), F.lit("never").alias("reason"),
        F.lit(0).cast("bigint").alias("n_failures"), F.lit(None).cast("timestamp").alias("last_good_fetch"))
    return known.where(F.col("reason").isNotNull()).unionByName(never)


def flag_totals(gross_margin: DataFrame, inventory_share: DataFrame, swing: DataFrame) -> DataFrame:
    """Flags per check, zero counts included, plus a grand total (null check)."""
    parts = [
        gross_margin.agg(F.count_if(F.col("flagged")).alias("n")).select(F.lit("gross_margin").alias("check"), "n"),
        inventory_share.agg(F.count_if(F.col("flagged")).alias("n")).select(F.lit("inventory_share").alias("check"), "n"),
        swing.agg(F.count_if(F.col("outcome") == "flagged").alias("n")).select(F.lit("yoy_swing").alias("check"), "n"),
    ]
    per_check = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return per_check.rollup("check").agg(F.sum("n").cast("bigint").alias("n_flagged"))


def check_value_ranges(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Facts outside their metric's plausible range, in the stored unit."""
    bounds = broadcast_if_small(rules.select("metric_name", "min_value", "max_value"))
    reason = (F.when(F.col("metric_value") < F.col("min_value"), "below_min")
              .when(F.col("metric_value") > F.col("max_value"), "above_max"))
    return (facts.join(bounds, "metric_name", "inner").withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*schemas.FACT_KEY, "metric_value", "min_value", "max_value", "reason"))


def mark_stale_facts(status: DataFrame, fresh: DataFrame) -> DataFrame:
    """flagged_stale for facts of issuers that are stale, never retrieved, or unknown."""
    outcome = fresh.select("company_id", "outcome")
    joined = status.join(outcome, "company_id", "left")
    stale = F.col("outcome").isNull() | F.col("outcome").isin("stale", "never")
    return joined.select(*schemas.FACT_KEY,
                         F.when(stale, F.lit(schemas.FLAGGED_STALE))
                         .otherwise(F.col("validation_status")).alias("validation_status"))


_FLAG_COLUMNS = ("check", "company_id", "fiscal_year", "fiscal_period", "metric_name", "extraction_method")


def _flag_rows(df: DataFrame, **cols) -> DataFrame:
    types = {"check": "string", "company_id": "bigint", "fiscal_year": "int", "fiscal_period": "string",
             "metric_name": "string", "extraction_method": "string"}
    out = []
    for c in _FLAG_COLUMNS:
        v = cols.get(c, c if c in df.columns else None)
        e = F.lit(None) if v is None else (F.col(v) if isinstance(v, str) and v in df.columns else F.lit(v))
        out.append(e.cast(types[c]).alias(c))
    return df.select(*out)


def quality_flags(fresh: DataFrame, part_whole: dict[str, DataFrame], swing: DataFrame,
                  missing: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every raised flag as one table, no row twice."""
    stale = fresh.where(F.col("outcome").isin("stale", "never"))
    stale_rows = stale.select(F.col("outcome").alias("check"), "company_id")
    tables = [_flag_rows(stale_rows, fiscal_year=None, fiscal_period=None)]
    for name, df in part_whole.items():
        tables.append(_flag_rows(df.where("flagged"), check=name, metric_name=None, extraction_method=None))
    tables.append(_flag_rows(swing.where(F.col("outcome") == "flagged"),
                             check="yoy_swing", metric_name="NetSales", extraction_method=None))
    tables.append(_flag_rows(missing, check="missing", extraction_method=None))
    tables.append(_flag_rows(ranges, check="value_range"))
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out.distinct()


def flag_rollup(flags: DataFrame) -> DataFrame:
    """Flags by check and year, with a subtotal per check and a grand total."""
    return (flags.rollup("check", "fiscal_year")
            .agg(F.count(F.lit(1)).alias("n"), F.grouping("fiscal_year").alias("_g"))
            .select("check", "fiscal_year", (F.col("_g") == 1).alias("is_subtotal"), "n"))
