"""Every query as a function of (spark, folder of input tables).

Each reads the Parquet tables it needs from the folder, builds one logical
plan from the operators and returns it unevaluated.  Jobs that also write
(ingest, text extraction, checks, export) are in :mod:`recontab.plans.jobs`,
streaming loads in :mod:`recontab.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab import schemas
from recontab.operators import documents as docs_ops
from recontab.operators import facts as fact_ops
from recontab.operators import quality, reconcile as rec, reports, sketches, text as text_ops
from recontab.sources import api_documents, manifests, releases
from recontab.plans.store import shared_folder
from recontab.sources.tables import table


def _inputs(spark: SparkSession, base: str):
    return (table(spark, base, "fact_batches"), table(spark, base, "issuers"), table(spark, base, "filings"))


def loaded_facts(spark: SparkSession, base: str) -> DataFrame:
    return fact_ops.load_facts(*_inputs(spark, base))


def _preferred(spark: SparkSession, base: str) -> DataFrame:
    return rec.preferred_facts(loaded_facts(spark, base))


# Sources -------------------------------------------------------------------

def scan_facts_csv(spark, base):
    return releases.scan_facts_csv(table(spark, base, "release_rows"))


def scan_documents(spark, base):
    return docs_ops.scan_documents(table(spark, base, "filings"))


def facts_from_map(spark, base):
    return api_documents.facts_from_map(table(spark, base, "filings"), table(spark, base, "metric_rules"))


def scan_manifest(spark, base):
    return manifests.scan_manifest(table(spark, base, "source_manifests"))


# Registration and loading ----------------------------------------------------

def register_companies(spark, base):
    return docs_ops.register_companies(table(spark, base, "issuers"))


def fingerprint_documents(spark, base):
    return docs_ops.fingerprint_documents(table(spark, base, "filings"))


def register_documents(spark, base):
    reg = docs_ops.register_documents(docs_ops.hashed_fetches(table(spark, base, "filings")))
    return reg.select("raw_id", "content_hash", "doc_raw_id", "was_duplicate")


def document_versions(spark, base):
    return reports.document_versions(docs_ops.hashed_fetches(table(spark, base, "filings")))


def load_facts(spark, base):
    return loaded_facts(spark, base)


def assign_ids(spark, base):
    return fact_ops.assign_ids(loaded_facts(spark, base))


def apply_defaults(spark, base):
    return fact_ops.apply_defaults(table(spark, base, "fact_batches"))


def check_domains(spark, base):
    return fact_ops.check_domains(table(spark, base, "fact_batches"))


def check_unique(spark, base):
    return fact_ops.check_unique(table(spark, base, "issuers"), table(spark, base, "filings"),
                                 table(spark, base, "fact_batches"))


def check_references(spark, base):
    return fact_ops.check_references(*_inputs(spark, base))


def error_records(spark, base):
    return fact_ops.error_records(*_inputs(spark, base)).drop("run_id")


def rejection_summary(spark, base):
    return fact_ops.rejection_summary(*_inputs(spark, base))


def run_ledger(spark, base):
    return reports.run_ledger(table(spark, base, "load_runs"))


def run_history(spark, base):
    return reports.run_history(table(spark, base, "load_runs"))


def fact_lineage(spark, base):
    return fact_ops.fact_lineage(loaded_facts(spark, base), table(spark, base, "filings"))


def supersede_facts(spark, base):
    return fact_ops.supersede_facts(*_inputs(spark, base))


def fact_history(spark, base):
    return fact_ops.fact_history(fact_ops.fact_versions(*_inputs(spark, base)))


def merge_registrations(spark, base):
    return fact_ops.merge_registrations(loaded_facts(spark, base), issuer_identity_groups(spark, base))


def restatements(spark, base):
    return fact_ops.restatements(*_inputs(spark, base))


def late_arrivals(spark, base):
    return fact_ops.late_arrivals(table(spark, base, "fact_batches"))


def issuer_identity_groups(spark, base):
    shared_folder(spark)
    return docs_ops.issuer_identity_groups(table(spark, base, "issuers"))


# Text ----------------------------------------------------------------------

def _repaired(spark, base):
    return text_ops.repaired_corpus(table(spark, base, "filings"), table(spark, base, "ligature_fixes"),
                                    table(spark, base, "guard_words"))


def _lines(spark, base):
    labels = text_ops.label_list(table(spark, base, "label_aliases"))
    return text_ops.select_statement_lines(_repaired(spark, base), labels)


def _canonical(spark, base):
    rows = text_ops.extract_statement_rows(_lines(spark, base))
    return text_ops.canonicalize_labels(rows, table(spark, base, "label_aliases"))


def repair_corpus(spark, base):
    return text_ops.repair_corpus(_repaired(spark, base))


def correction_audit(spark, base):
    return text_ops.correction_audit(_repaired(spark, base))


def correction_summary(spark, base):
    return text_ops.correction_summary(_repaired(spark, base))


def select_statement_lines(spark, base):
    return _lines(spark, base).select("raw_id", "line_no", "label", "rest")


def extract_amounts(spark, base):
    return text_ops.extract_amounts(_lines(spark, base))


def extract_statement_rows(spark, base):
    return text_ops.extract_statement_rows(_lines(spark, base)).select(
        "raw_id", "line_no", "label", "current_value", "prior_value")


def canonicalize_labels(spark, base):
    return _canonical(spark, base).select("raw_id", "line_no", "metric_name", "current_value", "prior_value")


def unpivot_periods(spark, base):
    return text_ops.unpivot_periods(_canonical(spark, base))


def extracted_facts(spark, base):
    return text_ops.unpivot_periods(_canonical(spark, base))


def compare_amended_filings(spark, base):
    filings = table(spark, base, "filings")
    first = docs_ops.register_documents(docs_ops.hashed_fetches(filings)).where(
        ~F.col("was_duplicate") & (F.col("content_hash") != F.sha2(F.lit(""), 256)))
    pdf = filings.where(F.col("source_type").endswith("pdf")).select("raw_id")
    return text_ops.compare_amended_filings(_canonical(spark, base), first.join(pdf, "raw_id", "left_semi"))


def reprocess_documents(spark, base):
    known = table(spark, base, "issuers").select("company_id").distinct()
    columns = ("company_id", "fiscal_year", "metric_name", "extraction_method", "metric_value", "raw_id")
    rebuilt = extracted_facts(spark, base).select(*columns, "line_no").unionByName(
        facts_from_map(spark, base).select(*columns), allowMissingColumns=True)
    return text_ops.compare_rebuilt(rebuilt.where("metric_value is not null").join(known, "company_id", "left_semi"),
                                    loaded_facts(spark, base))


def infer_corrections(spark, base):
    return text_ops.infer_corrections(table(spark, base, "filings"))


# Reconciliation --------------------------------------------------------------

def multi_source_metrics(spark, base):
    return rec.multi_source_metrics(loaded_facts(spark, base))


def pair_first_sources(spark, base):
    return rec.pair_first_sources(loaded_facts(spark, base))


def pair_named_sources(spark, base):
    return rec.pair_named_sources(loaded_facts(spark, base), "manual", "pdf_table", outer=True)


def reconcile(spark, base):
    return rec.reconcile(loaded_facts(spark, base), "manual", "xbrl_api")


def append_validation_log(spark, base):
    return rec.validation_log_rows(loaded_facts(spark, base), run_id=1, checked_at=schemas.DEFAULT_AS_OF)


def propagate_status(spark, base):
    return rec.propagate_status(loaded_facts(spark, base))


def propagate_status_binary(spark, base):
    return rec.propagate_status_binary(loaded_facts(spark, base), table(spark, base, "comparison_log"))


def preferred_facts(spark, base):
    return _preferred(spark, base)


def normalize_units(spark, base):
    return rec.normalize_units(loaded_facts(spark, base), table(spark, base, "unit_scales")).select(
        *schemas.FACT_KEY, "base_value", "base_unit", "unit_known", "currency_ok")


def reconcile_normalized(spark, base):
    return rec.reconcile_normalized(loaded_facts(spark, base), table(spark, base, "unit_scales"))


def arbitrate_sources(spark, base):
    return rec.arbitrate_sources(loaded_facts(spark, base), table(spark, base, "unit_scales"))


def replay_comparisons(spark, base):
    return rec.replay_comparisons(table(spark, base, "comparison_log"), fact_ops.valid_rows(*_inputs(spark, base)))


def status_by_sector(spark, base):
    return rec.status_by_sector(reconcile(spark, base), table(spark, base, "issuers"))


def method_coverage(spark, base):
    return rec.method_coverage(loaded_facts(spark, base))


# Quality -------------------------------------------------------------------

def last_retrieval(spark, base):
    return quality.last_retrieval(table(spark, base, "issuers"), table(spark, base, "filings"))


def staleness(spark, base):
    return quality.staleness(table(spark, base, "issuers"), table(spark, base, "filings"), schemas.DEFAULT_AS_OF)


def check_gross_margin(spark, base):
    return quality.check_gross_margin(_preferred(spark, base))


def check_inventory_share(spark, base):
    return quality.check_inventory_share(_preferred(spark, base))


def check_yoy_swing(spark, base):
    return quality.check_yoy_swing(loaded_facts(spark, base))


def missing_metrics(spark, base):
    expected = quality.expected_metrics(table(spark, base, "metric_rules"))
    return quality.missing_metrics(loaded_facts(spark, base), expected)


def plan_backfill(spark, base):
    expected = quality.expected_metrics(table(spark, base, "metric_rules"))
    return quality.plan_backfill(loaded_facts(spark, base), table(spark, base, "filings"), expected)


def check_statement_identities(spark, base):
    return quality.check_statement_identities(_preferred(spark, base))


def coverage_summary(spark, base):
    expected = quality.expected_metrics(table(spark, base, "metric_rules"))
    return quality.coverage(loaded_facts(spark, base), expected)


def check_value_ranges(spark, base):
    return quality.check_value_ranges(loaded_facts(spark, base), table(spark, base, "metric_rules"))


def mark_stale_facts(spark, base):
    return quality.mark_stale_facts(propagate_status(spark, base), staleness(spark, base))


# Reports -------------------------------------------------------------------

def metrics_by_year(spark, base):
    return reports.metrics_by_year(_preferred(spark, base))


def kpi_deltas(spark, base):
    return reports.kpi_deltas(_preferred(spark, base))


def trend_series(spark, base):
    return reports.trend_series(_preferred(spark, base))


def margin_trend(spark, base):
    return reports.margin_trend(_preferred(spark, base))


def rank_sector_peers(spark, base):
    return reports.rank_sector_peers(margin_trend(spark, base), table(spark, base, "issuers"))


def balance_comparison(spark, base):
    return reports.balance_comparison(_preferred(spark, base))


def cash_comparison(spark, base):
    return reports.cash_comparison(_preferred(spark, base))


def validation_audit(spark, base):
    return reports.validation_audit(table(spark, base, "comparison_log"), "mismatch")


def distinct_validations(spark, base):
    return reports.distinct_validations(table(spark, base, "comparison_log"))


def validation_summary(spark, base):
    return reports.validation_summary(table(spark, base, "comparison_log"))


def largest_differences(spark, base):
    return reports.largest_differences(distinct_validations(spark, base))


def source_listing(spark, base):
    return reports.source_listing(table(spark, base, "filings"))


# Estimates -----------------------------------------------------------------

def approx_distinct_metric_keys(spark, base):
    return sketches.approx_distinct_metric_keys(table(spark, base, "fact_batches"))


def approx_difference_quantiles(spark, base):
    return sketches.approx_difference_quantiles(table(spark, base, "comparison_log"))


def learn_label_aliases(spark, base):
    return text_ops.learn_label_aliases(_repaired(spark, base), loaded_facts(spark, base),
                                        table(spark, base, "label_aliases"))
