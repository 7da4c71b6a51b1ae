"""Scheduled jobs that read the input tables, write the fact store and
return their result table.

* ``ingest_and_reconcile`` - register issuers and documents, quarantine
  rejected rows, append new facts first-write-wins, log one comparison per
  multi-source metric key and record the run.
* ``load_source_files`` - load press releases and API documents, and mark each
  fact by the comparison of the two.
* ``text_to_facts`` - repair PDF text, extract statement rows, hand them over
  as a CSV file, load new pdf_table facts and compare them with manual ones.
* ``quality_review`` - every raised flag for one as-of time, with totals.
* ``export_snapshots`` - one nested JSON record per issuer.
* ``reconcile_all_stages`` - the four in order on one store.

Every count a job reports is read back from what it wrote, never from a lazy
plan over a table it has since appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab import schemas
from recontab.functions import exprs
from recontab.operators import documents as docs_ops
from recontab.operators import facts as fact_ops
from recontab.operators import quality, reconcile as rec, reports, text as text_ops
from recontab.plans.loading import (api_candidates, append_new_facts, batch_candidates, load_candidates, log_comparisons,
                                    log_rows, register_new_documents, release_candidates)
from recontab.plans.store import Store, new_store_root
from recontab.sources import api_documents, csv_files, releases
from recontab.sources.tables import setting_rows, table

# Spark's JSON default keeps milliseconds only; retrieval times carry microseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

INGEST_COLUMNS = ("company_id", "fiscal_year", "fiscal_period", "metric_name", "extraction_method", "metric_value",
                  "unit", "currency", "raw_id", "ingest_seq", "validation_status")


def _for_run(df: DataFrame, run_id: int) -> DataFrame:
    return df.where(F.col("run_id") == run_id)


# Steps -------------------------------------------------------------------

def register_new_companies(store: Store, issuers: DataFrame, run_id: int) -> None:
    """Append tickers never registered before; known tickers never change."""
    winners = docs_ops.register_companies(issuers)
    known = store.read("companies").select("ticker")
    store.append("companies", winners.join(known, "ticker", "left_anti").withColumn("run_id", F.lit(run_id)))


def quarantine(store: Store, batches: DataFrame, issuers: DataFrame, filings: DataFrame, run_id: int) -> None:
    errors = fact_ops.error_records(batches, issuers, filings).withColumn("run_id", F.lit(run_id))
    store.append("errors", errors)


def fact_status_view(store: Store) -> DataFrame:
    """Stored facts with their latest status: from their key's latest comparison
    of all methods, or from a later comparison of extracted text with manual facts.
    Facts loaded after a comparison are not judged by it."""
    marks = store.read("text_status")
    log = store.read("comparisons").join(marks.select("run_id").distinct(), "run_id", "left_anti")
    latest = (rec.latest_comparisons(log, ("run_id", "checked_at", "validation_id"))
              .withColumnRenamed("run_id", "checked_run"))
    marked = marks.groupBy(*schemas.FACT_KEY).agg(F.max(F.struct("run_id", "validation_status")).alias("mark"))
    facts = (store.read("facts").join(latest, list(schemas.METRIC_KEY), "left")
             .join(marked, list(schemas.FACT_KEY), "left"))
    compared = F.col("checked_run") >= F.col("run_id")
    status = (F.when(F.col("mark.run_id") > F.coalesce("checked_run", F.lit(-1)), F.col("mark.validation_status"))
              .when(compared, exprs.status_from_comparison("status")).otherwise(F.lit(schemas.UNVALIDATED)))
    return facts.withColumn("validation_status", status).drop("status", "checked_at", "checked_run", "validation_id", "mark")


def _close_run(store: Store, run_id: int) -> None:
    facts = _for_run(store.read("facts"), run_id)
    counts = facts.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("company_id").alias("c")).collect()[0]
    errors = _for_run(store.read("errors"), run_id).count()
    store.finish_run(run_id, "partial_failure" if errors else "success", counts["c"], counts["n"], errors)


def run_recorded(store: Store, body) -> int:
    """Run ``body(run_id)`` between a start and a final ledger row; a run that
    raises is recorded as failed."""
    run_id = store.next_run_id()
    store.start_run(run_id)
    try:
        body(run_id)
    except Exception:
        store.finish_run(run_id, "failed", 0, 0, 0)
        raise
    _close_run(store, run_id)
    return run_id


# Jobs ----------------------------------------------------------------------

def ingest_and_reconcile_job(spark: SparkSession, base: str, store: Store, as_of: str = schemas.DEFAULT_AS_OF,
                             tolerance_pct: float = schemas.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    batches, issuers, filings = (table(spark, base, n) for n in ("fact_batches", "issuers", "filings"))

    def body(run_id: int) -> None:
        register_new_companies(store, issuers, run_id)
        register_new_documents(store, filings, run_id)
        load_candidates(store, batch_candidates(batches, issuers, filings), run_id)
        log_comparisons(store, run_id, as_of, tolerance_pct)

    run_recorded(store, body)
    return fact_status_view(store).select(*INGEST_COLUMNS)


def ingest_and_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """One full load into a new store."""
    return ingest_and_reconcile_job(spark, base, Store(spark, new_store_root(spark, "ingest")))


SOURCE_FILE_COLUMNS = ("company_id", "fiscal_year", "fiscal_period", "metric_name", "extraction_method", "metric_value",
                       "unit", "currency", "line_id", "raw_id", "validation_status")


def load_source_files_job(spark: SparkSession, base: str, store: Store, as_of: str = schemas.DEFAULT_AS_OF) -> DataFrame:
    """Load press-release lines and API documents, then compare the two sources."""
    rows, filings, issuers, rules = (table(spark, base, n) for n in ("release_rows", "filings", "issuers", "metric_rules"))

    def body(run_id: int) -> None:
        register_new_documents(store, filings, run_id)
        load_candidates(store, release_candidates(rows, issuers).unionByName(api_candidates(filings, rules, issuers)), run_id)
        log_comparisons(store, run_id, as_of)

    run_recorded(store, body)
    return fact_status_view(store).select(*SOURCE_FILE_COLUMNS)


def load_source_files(spark: SparkSession, base: str) -> DataFrame:
    return load_source_files_job(spark, base, Store(spark, new_store_root(spark, "source-files")))


def hand_over_wide_rows(store: Store, rows: DataFrame, run_id: int) -> DataFrame:
    """Write extracted statement rows as CSV with a header and read them back
    with their declared schema; later steps use what was read."""
    path = store.path(f"wide_rows/run={run_id}")
    csv_files.write_extracted_csv(rows, path)
    return csv_files.scan_wide_csv(store.spark, path)


ERROR_COLUMNS = ("stage", "source_table", "record_id", "line_no", "error_type", "company_id", "error_message")


def collect_errors_job(spark: SparkSession, base: str, store: Store, run_id: int = 1) -> DataFrame:
    """Every failed fetch, unreadable line or document and rejected fact row, in the error table."""
    filings, release_rows, aliases = (table(spark, base, n) for n in ("filings", "release_rows", "label_aliases"))

    def errors(rows: DataFrame, stage: str, source: str, record: str, message: F.Column, kind: F.Column,
               company: str | None = "company_id", line: str | None = None) -> DataFrame:
        null = F.lit(None)
        return rows.select(
            F.lit(stage).alias("stage"), F.lit(source).alias("source_table"), F.col(record).alias("record_id"),
            (F.col(line) if line else null).cast("int").alias("line_no"), kind.alias("error_type"),
            (F.col(company) if company else null).cast("bigint").alias("company_id"), message.alias("error_message"))

    failed = filings.where(F.coalesce(F.col("http_status") != 200, F.lit(True)) | F.col("body").isNull())
    status = F.concat(F.lit("status "), F.coalesce(F.col("http_status").cast("string"), F.lit("unknown")),
                      F.when(F.col("body").isNull(), ", no text").otherwise(""))
    repaired = text_ops.repaired_corpus(filings, table(spark, base, "ligature_fixes"), table(spark, base, "guard_words"))
    lines = text_ops.unread_statement_lines(text_ops.select_statement_lines(repaired, text_ops.label_list(aliases)))
    amounts = F.format_string("'%s' with %d amounts fits no column layout", "label", "n_amounts")
    cells = F.concat(F.lit("unreadable cells: "), F.array_join("failing_columns", ", "))
    rejected = fact_ops.error_records(table(spark, base, "fact_batches"), table(spark, base, "issuers"), filings)
    parse = F.lit("ParseError")
    for found in (errors(failed, "retrieval", "filings", "raw_id", status, F.lit("HTTPError")),
                  errors(releases.quarantined_lines(release_rows), "parsing", "release_rows", "line_id", cells, parse, None),
                  errors(lines, "parsing", "filings", "raw_id", amounts, parse, line="line_no"),
                  errors(api_documents.unreadable_documents(filings), "parsing", "filings", "raw_id",
                         F.lit("no object with a fiscal year and facts"), parse),
                  errors(rejected, "validation", "fact_batches", "ingest_seq", F.col("error_message"), F.col("error_type"))):
        store.append("errors", found.withColumn("run_id", F.lit(run_id)))
    return _for_run(store.read("errors"), run_id).select(*ERROR_COLUMNS)


def collect_errors(spark: SparkSession, base: str) -> DataFrame:
    return collect_errors_job(spark, base, Store(spark, new_store_root(spark, "errors")))


def extract_with_learned_rules_job(spark: SparkSession, base: str, store: Store) -> DataFrame:
    """Statement rows that are gained by repairs and labels which the corpus itself teaches.  The
    extended rule tables are stored, and the given ones stay as they are."""
    filings, fixes, guards, aliases = (table(spark, base, n) for n in ("filings", "ligature_fixes", "guard_words", "label_aliases"))
    inputs = (table(spark, base, "fact_batches"), table(spark, base, "issuers"), filings)
    inferred = text_ops.infer_corrections(filings).select("damaged", "repaired").join(fixes, "damaged", "left_anti")
    store.write_once("ligature_fixes", fixes.select("damaged", "repaired").unionByName(inferred))
    repaired = text_ops.repaired_corpus(filings, store.read("ligature_fixes"), guards)
    learned = text_ops.learn_label_aliases(repaired, fact_ops.load_facts(*inputs), aliases)
    store.write_once("label_aliases", text_ops.learned_labels(learned, aliases))

    def rows(text: DataFrame, labels: DataFrame) -> DataFrame:
        lines = text_ops.select_statement_lines(text, text_ops.label_list(labels))
        return text_ops.canonicalize_labels(text_ops.extract_statement_rows(lines), labels)

    before = rows(text_ops.repaired_corpus(filings, fixes, guards), aliases).select("raw_id", "line_no")
    return rows(repaired, store.read("label_aliases")).join(before, ["raw_id", "line_no"], "left_anti").select(
        "raw_id", "line_no", "label", "metric_name", "current_value", "prior_value")


def extract_with_learned_rules(spark: SparkSession, base: str) -> DataFrame:
    return extract_with_learned_rules_job(spark, base, Store(spark, new_store_root(spark, "learned-rules")))


TEXT_COLUMNS = ("company_id", "fiscal_year", "metric_name", "pdf_value", "manual_value", "pct_difference", "status")


def text_comparison(extracted: DataFrame, facts: DataFrame,
                    tolerance_pct: float = schemas.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """Per (issuer, year, metric) with an extracted fact: the value of the
    first line (smallest raw_id, line_no) against the stored manual FY fact."""
    key = ["company_id", "fiscal_year", "metric_name"]
    first = extracted.groupBy(*key).agg(F.min(F.struct("raw_id", "line_no", "metric_value")).alias("_f"))
    manual = (facts.where((F.col("extraction_method") == "manual") & (F.col("fiscal_period") == "FY"))
              .select(*key, F.col("metric_value").alias("manual_value")))
    out = first.select(*key, F.col("_f.metric_value").alias("pdf_value")).join(manual, key, "left")
    return (out.withColumn("pct_difference", exprs.pct_difference("manual_value", "pdf_value"))
            .withColumn("status", exprs.comparison_status("manual_value", "pdf_value", tolerance_pct))
            .select(*TEXT_COLUMNS))


def stored_repairs(store: Store, repaired: DataFrame, run_id: int) -> DataFrame:
    """Write the repaired text with only the tokens that were replaced, and
    read it back: the correction log and the statement lines both read it,
    so the text is tokenised and repaired once and later steps do not redo it."""
    name = f"repaired/run={run_id}"
    store.write_once(name, repaired.select("raw_id", "company_id", "fiscal_year", "repaired_text",
                                           F.filter("fixes", lambda x: x["hit"]).alias("fixes")))
    return store.read(name)


def text_to_facts_job(spark: SparkSession, base: str, store: Store, as_of: str = schemas.DEFAULT_AS_OF,
                      tolerance_pct: float = schemas.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    filings = table(spark, base, "filings")
    aliases = table(spark, base, "label_aliases")
    result = {}

    def body(run_id: int) -> None:
        repaired = stored_repairs(store, text_ops.repaired_corpus(
            filings, table(spark, base, "ligature_fixes"), table(spark, base, "guard_words")), run_id)
        csv_files.write_corrections_csv(text_ops.correction_audit(repaired), store.path(f"corrections/run={run_id}"))
        lines = text_ops.select_statement_lines(repaired, text_ops.label_list(aliases))
        wide = hand_over_wide_rows(store, text_ops.extract_statement_rows(lines), run_id)
        register_new_documents(store, filings.where(F.col("source_type").endswith("pdf")), run_id)
        extracted = text_ops.unpivot_periods(text_ops.canonicalize_labels(wide, aliases))
        docs = filings.select("raw_id", "retrieved_at")
        pdf_facts = fact_ops.apply_fact_defaults(
            fact_ops.first_per_key(extracted.withColumn("_order", F.struct("raw_id", "line_no"))
                                   .join(docs, "raw_id", "left"),
                                   order="_order", keep=("metric_value", "unit", "currency", "raw_id", "retrieved_at"))
        ).withColumn("ingest_seq", F.lit(None).cast("bigint"))
        append_new_facts(store, pdf_facts, run_id)
        compared = text_comparison(extracted, store.read("facts"), tolerance_pct)
        store.write_once(f"text_comparison/run={run_id}", compared)
        both = store.read(f"text_comparison/run={run_id}").where(
            F.col("manual_value").isNotNull() & F.col("pdf_value").isNotNull())
        log = (both.select("company_id", "fiscal_year", F.lit("FY").alias("fiscal_period"), "metric_name",
                           F.lit("manual").alias("value_source_a"), F.col("manual_value").alias("value_a"),
                           F.lit("pdf_table").alias("value_source_b"), F.col("pdf_value").alias("value_b"),
                           "pct_difference", "status", F.lit("manual vs pdf_table").alias("notes")))
        log_rows(store, log.withColumn("run_id", F.lit(run_id).cast("bigint")).withColumn("checked_at", exprs.ts_literal(as_of)), run_id)
        marks = (store.read("facts").join(both.select("company_id", "fiscal_year", "metric_name", "status"),
                                          ["company_id", "fiscal_year", "metric_name"], "inner")
                 .where((F.col("fiscal_period") == "FY") & F.col("extraction_method").isin("manual", "pdf_table"))
                 .select(*schemas.FACT_KEY, exprs.binary_status("status").alias("validation_status")))
        store.append("text_status", marks.withColumn("run_id", F.lit(run_id)))
        result["run_id"] = run_id

    run_recorded(store, body)
    return store.read(f"text_comparison/run={result['run_id']}")


def load_base_facts(spark: SparkSession, base: str, store: Store) -> None:
    """A first-write-wins load of the incoming facts, without reconciliation."""
    batches, issuers, filings = (table(spark, base, n) for n in ("fact_batches", "issuers", "filings"))

    def body(run_id: int) -> None:
        register_new_documents(store, filings, run_id)
        load_candidates(store, batch_candidates(batches, issuers, filings), run_id)

    run_recorded(store, body)


def text_to_facts(spark: SparkSession, base: str) -> DataFrame:
    store = Store(spark, new_store_root(spark, "text"))
    load_base_facts(spark, base, store)
    return text_to_facts_job(spark, base, store)


FLAG_COLUMNS = ("check", "company_id", "fiscal_year", "fiscal_period", "metric_name", "extraction_method")


def stored_load(spark: SparkSession, base: str, store: Store) -> DataFrame:
    """The first-write-wins load of the incoming facts, written once to the
    run's store and read back.  Every check reads the stored facts, so the
    incoming batches are scanned and validated once however many checks run."""
    batches, issuers, filings = (table(spark, base, n) for n in ("fact_batches", "issuers", "filings"))
    store.write_once("loaded_facts", fact_ops.load_facts(batches, issuers, filings))
    return store.read("loaded_facts")


def raised_flags(spark: SparkSession, base: str, facts: DataFrame, as_of: str = schemas.DEFAULT_AS_OF) -> DataFrame:
    """The flags of all checks on stored facts."""
    issuers, filings, rules = (table(spark, base, n) for n in ("issuers", "filings", "metric_rules"))
    preferred = rec.preferred_facts(facts)
    part_whole = {r["check_name"]: quality.check_part_whole(preferred, r["metric_name"], r["whole_metric"])
                  for r in setting_rows(rules.where(F.col("check_name").isNotNull()))}
    return quality.quality_flags(quality.staleness(issuers, filings, as_of), part_whole, quality.check_yoy_swing(facts),
                                 quality.missing_metrics(facts, quality.expected_metrics(rules)),
                                 quality.check_value_ranges(facts, rules))


def quality_review_job(spark: SparkSession, base: str, store: Store, as_of: str = schemas.DEFAULT_AS_OF,
                       facts: DataFrame | None = None) -> DataFrame:
    """All flags for one as-of time, written with per-check totals."""
    flags = raised_flags(spark, base, stored_load(spark, base, store) if facts is None else facts, as_of)
    tag = exprs.utc_text(exprs.ts_literal(as_of), "yyyyMMdd'T'HHmmss")
    as_of_tag = spark.range(1).select(tag).collect()[0][0]
    store.write_once(f"flags/as_of={as_of_tag}", flags)
    written = store.read(f"flags/as_of={as_of_tag}")
    store.write_once(f"flag_totals/as_of={as_of_tag}",
                     written.rollup("check").agg(F.count(F.lit(1)).alias("n_flagged")))
    return written.select(*FLAG_COLUMNS)


def flag_rollup(spark: SparkSession, base: str) -> DataFrame:
    return quality.flag_rollup(quality_review(spark, base))


def flag_totals(spark: SparkSession, base: str) -> DataFrame:
    facts = stored_load(spark, base, Store(spark, new_store_root(spark, "flag-totals")))
    preferred = rec.preferred_facts(facts)
    return quality.flag_totals(quality.check_gross_margin(preferred), quality.check_inventory_share(preferred),
                               quality.check_yoy_swing(facts))


def quality_review(spark: SparkSession, base: str) -> DataFrame:
    return quality_review_job(spark, base, Store(spark, new_store_root(spark, "quality")))


def snapshots(issuers: DataFrame, preferred: DataFrame, log: DataFrame, filings: DataFrame) -> DataFrame:
    """One nested record per issuer with loaded facts.  Each section is
    aggregated per issuer on its own and only then joined, so no section is
    multiplied by another."""
    by_year = reports.metrics_by_year(preferred).withColumnRenamed("metrics", "metrics_by_year")
    v = reports.distinct_validations(log)
    validations = v.groupBy("company_id").agg(F.sort_array(F.collect_list(F.struct(
        "fiscal_year", "metric_name", "value_source_a", "value_source_b", "value_a", "value_b",
        "pct_difference", "status"))).alias("_v")).select(
        "company_id", F.transform("_v", lambda x: F.struct(
            x["fiscal_year"].alias("fiscal_year"), x["metric_name"].alias("metric_name"),
            x["value_source_a"].alias("value_source_a"), x["value_a"].alias("value_a"),
            x["value_source_b"].alias("value_source_b"), x["value_b"].alias("value_b"),
            x["pct_difference"].alias("pct_difference"), x["status"].alias("status"))).alias("validations"))
    sources = filings.groupBy("company_id").agg(F.sort_array(F.collect_list(F.struct(
        "raw_id", "source_type", "source_url", "retrieved_at", "fiscal_year", "fiscal_period"))).alias("sources"))
    with_facts = preferred.select("company_id").distinct()
    base = issuers.select("company_id", "ticker", "company_name").join(with_facts, "company_id", "left_semi")
    empty_v = F.array().cast(validations.schema["validations"].dataType)
    empty_s = F.array().cast(sources.schema["sources"].dataType)
    empty_m = F.create_map().cast(by_year.schema["metrics_by_year"].dataType)
    return (base.join(by_year, "company_id", "left").join(validations, "company_id", "left")
            .join(sources, "company_id", "left")
            .select("company_id", "ticker", "company_name",
                    F.coalesce("metrics_by_year", empty_m).alias("metrics_by_year"),
                    F.coalesce("validations", empty_v).alias("validations"),
                    F.coalesce("sources", empty_s).alias("sources")))


def export_snapshots_job(spark: SparkSession, base: str, store: Store, facts: DataFrame | None = None,
                         log: DataFrame | None = None) -> DataFrame:
    issuers, filings = table(spark, base, "issuers"), table(spark, base, "filings")
    if facts is None:
        facts = stored_load(spark, base, store)
    if log is None:
        log = table(spark, base, "comparison_log")
    snap = snapshots(issuers, rec.preferred_facts(facts), log, filings)
    path = store.path("snapshots")
    snap.write.mode("errorifexists").option("ignoreNullFields", False) \
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
    return spark.read.schema(snap.schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def export_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return export_snapshots_job(spark, base, Store(spark, new_store_root(spark, "export")))


def reconcile_all_stages(spark: SparkSession, base: str, as_of: str = schemas.DEFAULT_AS_OF) -> DataFrame:
    """Ingest, text extraction, checks and export in order on one store.
    Returns one row per stage with the rows it left in the store."""
    store = Store(spark, new_store_root(spark, "all-stages"))
    ingest_and_reconcile_job(spark, base, store, as_of)
    text_to_facts_job(spark, base, store, as_of)
    facts = fact_status_view(store)
    quality_review_job(spark, base, store, as_of, facts=facts)
    log = table(spark, base, "comparison_log").unionByName(
        store.read("comparisons").select(*table(spark, base, "comparison_log").columns))
    export_snapshots_job(spark, base, store, facts=facts, log=log)
    summary = [("ingest", "facts", store.read("facts").where(F.col("ingest_seq").isNotNull()).count()),
               ("text", "facts", store.read("facts").where(F.col("ingest_seq").isNull()).count()),
               ("reconcile", "comparisons", store.read("comparisons").count()),
               ("ingest", "errors", store.read("errors").count()),
               ("quality", "flags", spark.read.parquet(store.path("flags")).count()),
               ("export", "snapshots", spark.read.text(store.path("snapshots")).count())]
    return spark.createDataFrame(summary, "stage STRING, table_name STRING, n_rows BIGINT")
