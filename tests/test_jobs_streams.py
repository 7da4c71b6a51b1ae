"""Writing jobs and streaming loads against the batch queries."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import scale_dir
from fixtures import BATCH_SCHEMA, batch, ts
from recontab.operators import reports
from recontab.plans import jobs, loading, queries, resume
from recontab.plans.store import SCHEMAS, Store
from recontab.sources import csv_files
from recontab.sources.tables import table
from recontab.streaming import comparisons, documents, facts as fact_stream

SMALL = scale_dir("sf0.001")


def split_table(spark, base, name, out_dir, parts, order, reverse=False):
    """Copy a table into ``parts`` files in ``order`` so a file stream sees
    it in several micro-batches.  ``reverse`` writes the last part first.
    Other tables are linked by path."""
    out = Path(out_dir)
    for f in Path(base).glob("*.parquet"):
        if f.stem != name:
            (out / f.name).symlink_to(f)
    df = table(spark, base, name)
    bounds = df.agg(F.min(order), F.max(order)).collect()[0]
    lo, hi = bounds[0], bounds[1] + 1
    step = -(-(hi - lo) // parts)
    for i in sorted(range(parts), reverse=reverse):
        chunk = df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        chunk.coalesce(1).write.mode("append").parquet(str(out / f"{name}.parquet"))
    return str(out)


@pytest.mark.parametrize("reverse", [False, True])
def test_fact_stream_equals_batch_load_and_survives_restart(spark, scratch, reverse):
    base = split_table(spark, SMALL, "fact_batches", scratch, 3, "ingest_seq", reverse)
    expected = queries.load_facts(spark, SMALL).select(*fact_stream.STREAM_FACT_COLUMNS).collect()
    store = Store(spark, f"{scratch}/store")
    got = fact_stream.stream_fact_ingest_into(spark, base, store, 1).collect()
    assert_same_rows(got, expected, "stream")
    again = fact_stream.stream_fact_ingest_into(spark, base, store, 1).collect()
    assert_same_rows(again, expected, "restart")
    stored = spark.read.parquet(store.path("streamed_facts")).count()
    assert stored == len(expected) if not reverse else stored >= len(expected)
    errors = queries.error_records(spark, SMALL)
    assert_same_rows(spark.read.parquet(store.path("streamed_errors")).select(*errors.columns).collect(), errors.collect(), "errors")


CHECK_SCHEMA = ("validation_id BIGINT, run_id BIGINT, company_id BIGINT, fiscal_year INT, fiscal_period STRING, metric_name STRING, "
                "value_source_a STRING, value_a DOUBLE, value_source_b STRING, value_b DOUBLE, pct_difference DOUBLE, "
                "status STRING, checked_at TIMESTAMP, notes STRING")


def test_late_checks_change_how_long_a_status_stood(spark, scratch):
    """Days and outcomes of made-up checks, in their order of arrival."""
    arrivals = [(9, "match"), (3, "match"), (5, "match"), (7, "match"), (4, "mismatch"), (1, "match")]
    expected = [(9, 9, 1), (9, 3, 2), (9, 3, 3), (9, 3, 4), (9, 5, 5), (9, 5, 6)]
    store = Store(spark, f"{scratch}/store")
    for k, (day, status) in enumerate(arrivals):
        row = (day, k, 1, 2025, "FY", "Cash", "manual", 1.0, "xbrl_api", 1.0, 0.0, status, ts(2026, 1, day), None)
        spark.createDataFrame([row], CHECK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/comparison_log.parquet")
        got = comparisons.stream_current_comparisons_into(spark, scratch, store).collect()
        assert [(r.checked_at.day, r.status_since.day, r.n_checks) for r in got] == [expected[k]]


def test_stored_current_comparisons_equal_the_whole_log(spark, scratch):
    store = _small_store(spark, scratch)
    late = [batch(6, 1, "Inventory", 8.0, method="pdf_table", year=2024), batch(7, 1, "Inventory", 9.0, year=2024)]
    facts = spark.createDataFrame(late, BATCH_SCHEMA)
    jobs.append_new_facts(store, facts, 2)
    for run, day in ((2, "2026-01-03"), (3, "2026-01-02")):
        jobs.log_comparisons(store, run, f"{day} 00:00:00")
    expected = reports.distinct_validations(store.read("comparisons"))
    got = loading.current_comparisons(store)
    assert got.count() == 3 and store.read("comparisons").count() == 8
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect(), "current")


def test_document_stream_equals_batch_registration(spark, scratch):
    base = split_table(spark, SMALL, "filings", scratch, 3, "raw_id")
    expected = queries.register_documents(spark, SMALL).collect()
    got = documents.stream_document_register_into(spark, base, Store(spark, f"{scratch}/store"), 1).collect()
    assert_same_rows(got, expected, "documents")


def test_daily_counts_cover_every_row(spark, scratch):
    base = split_table(spark, SMALL, "comparison_log", scratch, 2, "validation_id")
    got = comparisons.stream_comparison_daily_into(spark, base, Store(spark, f"{scratch}/store"), 1)
    assert got.agg(F.sum("n")).collect()[0][0] == table(spark, SMALL, "comparison_log").count()
    expected = comparisons.daily_counts(table(spark, SMALL, "comparison_log")).collect()
    assert_same_rows(got.collect(), expected, "daily")


def test_ingest_is_idempotent_and_matches_status_view(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    first = jobs.ingest_and_reconcile_job(spark, SMALL, store).collect()
    second = jobs.ingest_and_reconcile_job(spark, SMALL, store).collect()
    assert_same_rows(second, first, "rerun")
    status = queries.propagate_status(spark, SMALL)
    view = spark.createDataFrame(first).select("company_id", "fiscal_year", "fiscal_period", "metric_name",
                                              "extraction_method", "validation_status")
    assert_same_rows(view.collect(), status.collect(), "status")
    runs = store.read("runs")
    assert runs.where("status = 'running'").count() == 2 and runs.where("finished_at IS NOT NULL").count() == 2
    final = runs.where("finished_at IS NOT NULL").orderBy("run_id").collect()
    rejected = queries.error_records(spark, SMALL).count()
    assert final[0]["records_ingested"] == len(first) and final[1]["records_ingested"] == 0
    assert final[0]["errors_count"] == rejected and final[0]["status"] == ("partial_failure" if rejected else "success")
    logs = store.read("comparisons").groupBy("run_id").count().collect()
    assert sorted(r["count"] for r in logs) == [queries.pair_first_sources(spark, SMALL).count()] * 2


def test_text_job_writes_its_steps(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    jobs.load_base_facts(spark, SMALL, store)
    out = jobs.text_to_facts_job(spark, SMALL, store)
    extracted = queries.extracted_facts(spark, SMALL)
    assert out.count() == extracted.select("company_id", "fiscal_year", "metric_name").distinct().count()
    assert_same_rows(csv_files.scan_corrections_csv(spark, store.path("corrections"))
                     .select("raw_id", "pos", "original", "corrected", "method").collect(),
                     queries.correction_audit(spark, SMALL).collect(), "correction log")
    both = out.where("manual_value IS NOT NULL AND pdf_value IS NOT NULL").count()
    assert store.read("comparisons").where("value_source_b = 'pdf_table'").count() == both
    assert set(r[0] for r in out.select("status").distinct().collect()) <= {
        "match", "minor_diff", "mismatch", "missing_a", "missing_b"}


def _small_store(spark, folder):
    """A store with facts of three methods for made-up issuer 1, loaded and compared in one run."""
    store = Store(spark, f"{folder}/store")
    rows = [batch(1, 1, "Revenue", 100.0), batch(2, 1, "Revenue", 100.0, method="xbrl_api"),
            batch(3, 1, "Cash", 50.0), batch(4, 1, "Cash", 90.0, method="xbrl_api"), batch(5, 1, "Inventory", 7.0)]
    facts = spark.createDataFrame(rows, BATCH_SCHEMA).withColumn("is_current", F.lit(True)).withColumn("validation_status", F.lit(None))
    jobs.append_new_facts(store, facts, 1)
    jobs.log_comparisons(store, 1, "2026-01-01 00:00:00")
    return store


def test_status_follows_the_latest_check_that_saw_the_fact(spark, scratch):
    store = _small_store(spark, scratch)
    late = [batch(6, 1, "Revenue", 100.4, method="pdf_table"), batch(7, 1, "Cash", 90.0, method="pdf_table")]
    facts = spark.createDataFrame(late, BATCH_SCHEMA).withColumn("is_current", F.lit(True)).withColumn("validation_status", F.lit(None))
    jobs.append_new_facts(store, facts, 2)
    mark = [(1, 2025, "FY", "Revenue", m, "flagged_suspicious", 2) for m in ("manual", "pdf_table")]
    store.append("text_status", spark.createDataFrame(mark, SCHEMAS["text_status"]))
    got = {(r["metric_name"], r["extraction_method"]): r["validation_status"] for r in jobs.fact_status_view(store).collect()}
    assert got == {
        ("Revenue", "manual"): "flagged_suspicious", ("Revenue", "pdf_table"): "flagged_suspicious",
        ("Revenue", "xbrl_api"): "validated_match", ("Cash", "manual"): "validated_mismatch",
        ("Cash", "xbrl_api"): "validated_mismatch", ("Cash", "pdf_table"): "unvalidated",
        ("Inventory", "manual"): "unvalidated"}


def test_every_fact_names_a_registered_document(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    jobs.ingest_and_reconcile_job(spark, SMALL, store)
    jobs.text_to_facts_job(spark, SMALL, store)
    fetches = store.read("fetches")
    assert fetches.count() == fetches.select("raw_id").distinct().count()
    expected = queries.register_documents(spark, SMALL).select("raw_id", "doc_raw_id", "was_duplicate")
    assert_same_rows(fetches.select(expected.columns).collect(), expected.collect(), "fetches")
    documents_of = fetches.join(store.read("documents").select(F.col("raw_id").alias("doc_raw_id")), "doc_raw_id")
    with_body = table(spark, SMALL, "filings").where("body is not null").select("raw_id")
    assert store.read("facts").join(with_body, "raw_id").join(documents_of, "raw_id", "left_anti").count() == 0


def test_extracted_rows_read_back_equal(spark, scratch):
    labels = [" Cash ", "", None, 'Say "net"', "a,b", "back\\", "Net\tsales"]
    rows = [(k, 1, None, k, label, 1.5, None) for k, label in enumerate(labels)]
    csv_files.write_extracted_csv(spark.createDataFrame(rows, csv_files.WIDE_ROWS_SCHEMA), f"{scratch}/rows")
    assert_same_rows(csv_files.scan_wide_csv(spark, f"{scratch}/rows").collect(), rows, "rows")


def test_export_keeps_null_fields(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    snap = jobs.export_snapshots_job(spark, SMALL, store)
    assert snap.count() == queries.load_facts(spark, SMALL).select("company_id").distinct().count()
    line = next(p for p in Path(store.path("snapshots")).glob("part-*.json") if p.stat().st_size > 0)
    record = json.loads(line.read_text().splitlines()[0])
    assert set(record) == {"company_id", "ticker", "company_name", "metrics_by_year", "validations", "sources"}
    assert all("fiscal_period" in s for s in record["sources"])


def test_quality_review_has_no_duplicates(spark, scratch):
    flags = jobs.quality_review_job(spark, SMALL, Store(spark, f"{scratch}/store"))
    assert flags.count() == flags.distinct().count() > 0


@pytest.mark.parametrize("chunks", [0, 2])
def test_restart_closes_only_the_stopped_load(spark, scratch, chunks):
    """The load stops after some chunks, and once more between its errors and its facts."""
    store = Store(spark, f"{scratch}/store")
    batches, issuers, filings = (table(spark, SMALL, n) for n in ("fact_batches", "issuers", "filings"))
    store.start_run(1)  # another run that is still at work
    stopped = resume.start_load(store, "fact_batches")
    bounds = resume.chunk_bounds(batches, 3)
    for b in bounds[:chunks]:
        resume.load_chunk(store, batches, issuers, filings, b, stopped)
    jobs.quarantine(store, batches.where(F.col("ingest_seq").between(bounds[chunks][0], bounds[chunks][1] - 1)),
                    issuers, filings, stopped)
    got = resume.resume_fact_load(spark, store, batches, issuers, filings, 3)
    assert_same_rows(got.collect(), queries.load_facts(spark, SMALL).select(got.columns).collect(), "facts")
    errors = queries.error_records(spark, SMALL)
    assert store.read("errors").count() == errors.count()
    ledger = {r["run_id"]: r["status"] for r in reports.run_ledger(store.read("runs")).collect()}
    last = "success" if chunks == 2 else "partial_failure"  # after two chunks, all rejected rows are on record
    assert ledger == {1: "running", stopped: "failed", stopped + 1: last}
