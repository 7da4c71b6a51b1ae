"""Incoming fact rows: rule checks, first-write-wins loading and lineage.

A candidate fact is valid when its issuer and source document are known, its
key parts, unit and value are present, the value is a number and the method is
in the domain.  Loading keeps, per fact key, the valid row that arrived first
(smallest ``ingest_seq``).  The choice is one aggregate per key with a map-side
partial step, so a fact that arrives millions of times is collapsed
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recontab import schemas
from recontab.functions import exprs
from recontab.sources.tables import spread

_KEEP = ("metric_value", "unit", "currency", "raw_id", "retrieved_at")


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def with_reference_flags(batches: DataFrame, issuers: DataFrame, filings: DataFrame) -> DataFrame:
    """Add ``missing_company`` and ``missing_document``.  Only key columns of
    the issuer and filing tables are read, so document bodies never move."""
    out = (batches
           .join(_known(issuers, "company_id", "_has_company"), "company_id", "left")
           .join(_known(filings, "raw_id", "_has_document"), "raw_id", "left"))
    return (out
            .withColumn("missing_company", F.col("_has_company").isNull())
            .withColumn("missing_document", F.col("_has_document").isNull())
            .drop("_has_company", "_has_document"))


def domain_rule_checks() -> list[tuple[str, F.Column]]:
    """(rule, broken) pairs in report order."""
    method = F.col("extraction_method")
    value = F.col("metric_value")
    return [
        ("null_company_id", F.col("company_id").isNull()),
        ("null_raw_id", F.col("raw_id").isNull()),
        ("null_fiscal_year", F.col("fiscal_year").isNull()),
        ("null_fiscal_period", F.col("fiscal_period").isNull()),
        ("null_metric_name", F.col("metric_name").isNull()),
        ("null_metric_value", value.isNull()),
        ("nan_metric_value", F.isnan(value) & value.isNotNull()),
        ("null_unit", F.col("unit").isNull()),
        ("null_extraction_method", method.isNull()),
        ("bad_extraction_method", method.isNotNull() & ~method.isin(*schemas.METHODS)),
        ("bad_currency", F.col("currency").isNotNull() & (F.col("currency") != schemas.DEFAULT_CURRENCY)),
    ]


def _rule_array(checks) -> F.Column:
    """Names of the broken rules.  The list is only put together for rows that break any."""
    names = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks]))
    return F.when(reduce(or_, [broken for _, broken in checks]), names).otherwise(exprs.string_array([]))


def check_domains(batches: DataFrame) -> DataFrame:
    """Per incoming row, the required-field and domain rules it breaks."""
    return (batches
            .select("ingest_seq", _rule_array(domain_rule_checks()).alias("violations"))
            .withColumn("is_valid", F.size("violations") == 0))


def with_validity(batches: DataFrame, issuers: DataFrame, filings: DataFrame) -> DataFrame:
    """Add ``violations`` (reference rules first, then domain rules),
    ``first_error`` and ``is_valid``.  A foreign currency is reported but does
    not reject the row."""
    flagged = with_reference_flags(spread(batches), issuers, filings)
    checks = [("unknown_company", F.col("missing_company")),
              ("unknown_document", F.col("missing_document"))] + domain_rule_checks()
    rejecting = [broken for name, broken in checks if name != "bad_currency"]
    any_broken = rejecting[0]
    for broken in rejecting[1:]:
        any_broken = any_broken | broken
    return (flagged
            .withColumn("violations", _rule_array(checks))
            .withColumn("is_valid", ~any_broken)
            .withColumn("first_error", F.when(~F.col("is_valid"), F.col("violations")[0])))


def valid_rows(batches: DataFrame, issuers: DataFrame, filings: DataFrame) -> DataFrame:
    return with_validity(batches, issuers, filings).where("is_valid").drop(
        "violations", "is_valid", "first_error", "missing_company", "missing_document")


def first_per_key(rows: DataFrame, key=schemas.FACT_KEY, order: str = "ingest_seq",
                  keep=_KEEP) -> DataFrame:
    """Per key, the row with the smallest ``order`` value (unique per row)."""
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in keep])).alias("_first")
    return exprs.group_by_hash(rows, *key).agg(first).select(*key, "_first.*")


def apply_fact_defaults(df: DataFrame) -> DataFrame:
    """Schema defaults: currency USD when null, status unvalidated, current."""
    return (df
            .withColumn("currency", F.coalesce(F.col("currency"), F.lit(schemas.DEFAULT_CURRENCY)))
            .withColumn("validation_status", F.lit(schemas.UNVALIDATED))
            .withColumn("is_current", F.lit(True)))


def load_facts(batches: DataFrame, issuers: DataFrame, filings: DataFrame) -> DataFrame:
    """The fact store a load of ``batches`` produces: one row per fact key."""
    loaded = first_per_key(valid_rows(batches, issuers, filings))
    return apply_fact_defaults(loaded).select(*schemas.FACT_COLUMNS)


def apply_defaults(batches: DataFrame) -> DataFrame:
    """Defaults on every incoming row, explicit values untouched."""
    return apply_fact_defaults(batches).select("ingest_seq", "currency", "validation_status", "is_current")


def fact_id(*key: str) -> F.Column:
    """Stable id: SHA-256 of the key parts joined with '|'."""
    return F.sha2(exprs.key_text(*key), 256)


def assign_ids(facts: DataFrame) -> DataFrame:
    return facts.select(*schemas.FACT_KEY, fact_id(*schemas.FACT_KEY).alias("fact_id"))


def check_references(batches: DataFrame, issuers: DataFrame, filings: DataFrame) -> DataFrame:
    """Rows whose issuer or source document is unknown."""
    return (with_reference_flags(batches, issuers, filings)
            .where(F.col("missing_company") | F.col("missing_document"))
            .select("ingest_seq", "missing_company", "missing_document"))


def error_records(batches: DataFrame, issuers: DataFrame, filings: DataFrame) -> DataFrame:
    """Error log rows for rejected incoming facts, with JSON context."""
    flagged = with_validity(batches, issuers, filings).where(~F.col("is_valid"))
    context = F.to_json(F.struct(*[F.col(c) for c in batches.columns], F.col("violations")),
                        {"ignoreNullFields": "false"})
    return flagged.select(
        "ingest_seq",
        F.lit("validation").alias("stage"),
        F.col("first_error").alias("error_type"),
        "company_id",
        F.concat(F.lit("rejected fact row: "), F.array_join("violations", ", ")).alias("error_message"),
        context.alias("context_json"),
        "run_id",
    )


def rejection_summary(batches: DataFrame, issuers: DataFrame, filings: DataFrame) -> DataFrame:
    """Rejected rows per load run and first broken rule."""
    return (error_records(batches, issuers, filings)
            .groupBy("run_id", "error_type").agg(F.count(F.lit(1)).alias("n")))


def load_counts(batches: DataFrame, issuers: DataFrame, filings: DataFrame) -> DataFrame:
    """inserted + duplicate + rejected = input, as one row."""
    valid_key = F.when(F.col("is_valid"), F.struct(*schemas.FACT_KEY))
    totals = with_validity(batches, issuers, filings).agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count_if(F.col("is_valid")).alias("n_valid"),
        F.count_distinct(valid_key).alias("n_inserted"))
    return totals.select("n_input", "n_inserted",
                         (F.col("n_valid") - F.col("n_inserted")).alias("n_duplicate"),
                         (F.col("n_input") - F.col("n_valid")).alias("n_rejected"))


def check_unique(issuers: DataFrame, filings: DataFrame, batches: DataFrame) -> DataFrame:
    """Natural keys held by more than one row."""
    def clashes(df: DataFrame, kind: str, *key: str) -> DataFrame:
        return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                .select(F.lit(kind).alias("kind"), exprs.key_text(*key).alias("key_value"), "n"))

    tickers = clashes(issuers.select(exprs.norm_ticker("ticker").alias("ticker")), "ticker", "ticker")
    ciks = clashes(issuers.where(F.col("cik").isNotNull()), "cik", "cik")
    docs = (filings.where(F.col("body").isNotNull())
            .select("company_id", "source_url", exprs.content_hash("body").alias("content_hash")))
    documents = clashes(docs, "document", *schemas.DOCUMENT_KEY)
    complete = batches
    for c in schemas.FACT_KEY:
        complete = complete.where(F.col(c).isNotNull())
    facts = clashes(complete, "fact", *schemas.FACT_KEY)
    return tickers.unionByName(ciks).unionByName(documents).unionByName(facts)


def fact_lineage(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Which document, of what type and fetched when, each figure came from."""
    docs = filings.select("raw_id", "source_type", "source_url",
                          F.col("retrieved_at").alias("doc_retrieved_at"))
    return (facts.select(*schemas.FACT_KEY, "raw_id")
            .join(docs, "raw_id", "inner")
            .select(*schemas.FACT_KEY, "raw_id", "source_type", "source_url", "doc_retrieved_at"))


def fact_versions(batches: DataFrame, issuers: DataFrame, filings: DataFrame) -> DataFrame:
    """One version of a fact per source document, its first valid row."""
    return first_per_key(valid_rows(batches, issuers, filings), key=schemas.FACT_KEY + ("raw_id",),
                         keep=("metric_value", "retrieved_at"))


def supersede_facts(batches: DataFrame, issuers: DataFrame, filings: DataFrame) -> DataFrame:
    """Every restated version of a fact (one per source document) with only
    the newest retrieval marked current."""
    versions = fact_versions(batches, issuers, filings)
    newest = (versions.groupBy(*schemas.FACT_KEY)
              .agg(F.max(F.struct("retrieved_at", "ingest_seq")).alias("_newest")))
    return (versions.join(newest, list(schemas.FACT_KEY), "inner")
            .select(*schemas.FACT_KEY, "raw_id", "metric_value", "retrieved_at",
                    ((F.col("_newest.retrieved_at") == F.col("retrieved_at"))
                     & (F.col("_newest.ingest_seq") == F.col("ingest_seq"))).alias("is_current")))


def fact_history(versions: DataFrame) -> DataFrame:
    """Which value of each fact was known from when to when (null: still).  A version that repeats
    the known value begins no row.  A fact has one version per document that reports it, so the
    windows over a fact key stay small."""
    key = list(schemas.FACT_KEY)
    newest = F.max(F.struct("ingest_seq", "metric_value", "raw_id")).alias("newest")
    known = versions.groupBy(*key, F.col("retrieved_at").alias("known_from")).agg(newest).select(*key, "known_from", "newest.*")
    by_time = Window.partitionBy(*key).orderBy("known_from")
    before = F.lag("metric_value").over(by_time)
    changes = known.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("metric_value")))
    return changes.select(*key, "known_from", F.lead("known_from").over(by_time).alias("known_to"), "metric_value", "raw_id")


def known_on(history: DataFrame, moment: str) -> DataFrame:
    """Each fact's value as it was known at ``moment``, an ISO time with an offset."""
    at = exprs.ts_literal(moment)
    return history.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))).select(
        *schemas.FACT_KEY, "metric_value", "raw_id")


def restate_facts(facts: DataFrame, versions: DataFrame, fiscal_year: int) -> DataFrame:
    """Stored facts with ``old_value`` and ``restated``.  Those of ``fiscal_year`` take value and
    document from their newest version."""
    newest = versions.where(F.col("fiscal_year") == fiscal_year).groupBy(*schemas.FACT_KEY).agg(
        F.max(F.struct("retrieved_at", "ingest_seq", "metric_value", "raw_id")).alias("new"))
    now = lambda c: F.coalesce(F.col(f"new.{c}"), F.col(c)).alias(c)
    return (facts.join(newest, list(schemas.FACT_KEY), "left")
            .select(*schemas.FACT_KEY, now("metric_value"), now("raw_id"), now("retrieved_at"), F.col("metric_value").alias("old_value"))
            .withColumn("restated", F.col("metric_value") != F.col("old_value")))


def merge_registrations(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """The facts of all registrations of a company under its smallest id.  The figure that
    arrived first counts, and ``has_conflict`` tells that its registrations disagree."""
    key = [c for c in schemas.FACT_KEY if c != "company_id"]
    first = F.min(F.struct("ingest_seq", "metric_value", "unit", "raw_id", F.col("company_id").alias("source_company_id")))
    merged = facts.join(groups.select("company_id", "group_id"), "company_id").groupBy("group_id", *key).agg(
        first.alias("first"), F.count(F.lit(1)).alias("n_registrations"),
        (F.min("metric_value") != F.max("metric_value")).alias("has_conflict"))
    return merged.select(F.col("group_id").alias("company_id"), *key, "first.metric_value", "first.unit", "first.raw_id",
                         "first.ingest_seq", "first.source_company_id", "n_registrations", "has_conflict")


def run_groups(batches: DataFrame, issuers: DataFrame, filings: DataFrame) -> DataFrame:
    """Incoming rows counted by run, validity and, if valid, fact key and value."""
    rows, valid = with_validity(batches, issuers, filings), F.col("is_valid")
    return rows.groupBy("run_id", "is_valid", *[F.when(valid, F.col(c)).alias(c) for c in (*schemas.FACT_KEY, "metric_value")]).agg(
        F.count(F.lit(1)).alias("n"), F.min("ingest_seq").alias("ingest_seq"))


def load_run_counts(groups: DataFrame) -> DataFrame:
    """What became of the rows of each run, from ``run_groups``."""
    stored = groups.where("is_valid").groupBy(*schemas.FACT_KEY).agg(
        F.min(F.struct("ingest_seq", "metric_value")).alias("stored"))
    judged = groups.join(stored, list(schemas.FACT_KEY), "left")
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    counts = judged.groupBy("run_id").agg(
        total("n").alias("n_rows"), F.count_if(F.col("ingest_seq") == F.col("stored.ingest_seq")).alias("n_inserted"),
        total(F.when(F.col("metric_value") != F.col("stored.metric_value"), F.col("n"))).alias("n_conflicting"),
        total(F.when(~F.col("is_valid"), F.col("n"))).alias("n_rejected"))
    return counts.select("run_id", "n_rows", "n_inserted", (F.col("n_rows") - F.col("n_inserted") - F.col("n_rejected")).alias("n_duplicate"),
                         "n_conflicting", "n_rejected", F.when(F.col("n_rejected") > 0, "partial_failure").otherwise("success").alias("status"))


def restatements(batches: DataFrame, issuers: DataFrame, filings: DataFrame) -> DataFrame:
    """Fact keys whose incoming value changed between loads.  The largest
    move from the first value is reached at the key's minimum or maximum, so
    one aggregate (with a partial step) answers it without a second pass."""
    valid = valid_rows(batches, issuers, filings)
    agg = valid.groupBy(*schemas.FACT_KEY).agg(
        F.count_distinct("metric_value").alias("n_versions"),
        F.min(F.struct("ingest_seq", "metric_value")).alias("_first"),
        F.max(F.struct("ingest_seq", "metric_value")).alias("_last"),
        F.min("metric_value").alias("_lo"),
        F.max("metric_value").alias("_hi"),
    ).where("n_versions >= 2")
    first = F.col("_first.metric_value")
    change = F.greatest(F.col("_hi") - first, first - F.col("_lo"))
    return agg.select(*schemas.FACT_KEY, "n_versions",
                      first.alias("first_value"),
                      F.col("_last.metric_value").alias("last_value"),
                      (change / F.greatest(F.abs(first), F.lit(1.0))).alias("max_rel_change"))


def late_arrivals(batches: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Rows that arrived after a row of the same fact key with a later
    retrieval time, and by how many whole days.

    The running maximum of earlier retrieval times is computed in buckets of
    ``bucket_width`` consecutive ``ingest_seq`` values: a window inside each
    (key, bucket) holds at most ``bucket_width`` rows, and a prefix maximum
    over the per-bucket maxima carries the earlier buckets in.  A fact key
    holding a large share of all rows is therefore spread over many tasks.
    """
    rows = batches
    for c in schemas.FACT_KEY:
        rows = rows.where(F.col(c).isNotNull())
    key = list(schemas.FACT_KEY)
    rows = rows.select(*key, "ingest_seq", "retrieved_at",
                       F.floor(F.col("ingest_seq") / F.lit(bucket_width)).alias("_bucket"))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = (rows.groupBy(*key, "_bucket").agg(F.max("retrieved_at").alias("_bmax"))
             .select(*key, "_bucket", F.max("_bmax").over(earlier).alias("_prior_max")))
    within = (Window.partitionBy(*key, "_bucket").orderBy("ingest_seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    scanned = rows.withColumn("_in_bucket_max", F.max("retrieved_at").over(within))
    joined = scanned.join(prior, key + ["_bucket"], "inner")
    latest_before = F.greatest(F.col("_in_bucket_max"), F.col("_prior_max"))
    return (joined.where(latest_before > F.col("retrieved_at"))
            .select("ingest_seq", exprs.whole_days_between(latest_before, "retrieved_at").alias("lag_days")))
