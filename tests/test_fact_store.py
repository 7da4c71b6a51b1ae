"""Loads into the fact store: counts, rejected rows, stored years and source files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import scale_dir
from fixtures import BATCH_SCHEMA, FILINGS_SCHEMA, ISSUER_SCHEMA, batch, filing, issuer, ts
from recontab.plans import jobs, loading, queries
from recontab.plans.store import Store
from recontab.sources.tables import table

SMALL = scale_dir("sf0.001")


def _candidates(spark, rows):
    return loading.batch_candidates(
        spark.createDataFrame(rows, BATCH_SCHEMA), spark.createDataFrame([issuer(1, "AAA")], ISSUER_SCHEMA),
        spark.createDataFrame([filing(1, "x")], FILINGS_SCHEMA))


def test_counts_of_repeated_loads(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    rows = [batch(1, 1, "Cash", 1.0), batch(2, 1, "Cash", 2.0), batch(3, 1, "Cash", None), batch(4, 9, "Cash", 3.0)]
    assert loading.load_candidates(store, _candidates(spark, rows), 1) == loading.LoadCounts(4, 1, 1, 2)
    rows += [batch(5, 1, "Cash", 5.0, year=2024)]
    assert loading.load_candidates(store, _candidates(spark, rows), 2) == loading.LoadCounts(5, 1, 2, 2)
    assert loading.load_candidates(store, _candidates(spark, []), 3) == loading.LoadCounts(0, 0, 0, 0)
    assert {(r.fiscal_year, r.metric_value) for r in store.read("facts").collect()} == {(2025, 1.0), (2024, 5.0)}
    assert [tuple(r) for r in store.read("load_counts").orderBy("run_id").collect()] == [
        (1, 4, 1, 1, 2), (2, 5, 1, 2, 2), (3, 0, 0, 0, 0)]


def test_load_writes_errors_and_reads_its_input_once(spark, scratch):
    batches, issuers, filings = (table(spark, SMALL, n) for n in ("fact_batches", "issuers", "filings"))
    store = Store(spark, f"{scratch}/store")
    candidates = loading.batch_candidates(batches, issuers, filings)
    assert candidates._jdf.queryExecution().executedPlan().toString().count("fact_batches.parquet") == 1
    counts = loading.load_candidates(store, candidates, 1)
    assert counts.n_rows == batches.count() == counts.n_inserted + counts.n_duplicate + counts.n_rejected
    assert_same_rows(store.read("facts").select(*queries.load_facts(spark, SMALL).columns).collect(),
                     queries.load_facts(spark, SMALL).collect(), "facts")
    errors = queries.error_records(spark, SMALL)
    assert_same_rows(store.read("errors").select(*[c for c in errors.columns if c != "ingest_seq"]).collect(),
                     errors.drop("ingest_seq").collect(), "errors")


def test_load_reads_stored_keys_of_its_years_only(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    loading.load_candidates(store, _candidates(spark, [batch(k, 1, "Cash", 1.0, year=2000 + k) for k in range(1, 25)]), 1)
    known = store.read("facts").where(F.col("fiscal_year").between(2024, 2024))
    assert len(store.read("facts").inputFiles()) == 24
    scan = known._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fiscal_year" in scan and {r.fiscal_year for r in known.collect()} == {2024}
    assert loading.load_candidates(store, _candidates(spark, [batch(99, 1, "Cash", 7.0, year=2024)]), 2).n_duplicate == 1


def test_steps_of_single_loads_are_stored(spark):
    got = loading.load_facts(spark, SMALL)
    assert_same_rows(got.collect(), queries.load_facts(spark, SMALL).collect(), "load_facts")
    for name in ("scan_facts_csv", "register_documents", "append_validation_log"):
        expected = getattr(queries, name)(spark, SMALL)
        assert_same_rows(getattr(loading, name)(spark, SMALL).select(*expected.columns).collect(), expected.collect(), name)


RELEASE_SCHEMA = ("line_id BIGINT, company_id STRING, ticker STRING, fiscal_year STRING, fiscal_period STRING, "
                  "period_end_date STRING, metric_name STRING, metric_value STRING, unit STRING, currency STRING, "
                  "source_id STRING, extraction_method STRING")


def _release(line, value, metric="Cash", company="1", year="2025", period="FY"):
    return (line, company, "AAA", year, period, "2026-01-31", metric, value, "USD_thousands", "", "s", "manual_verified")


@pytest.fixture()
def source_files(spark, scratch):
    """Made-up lines and documents of one issuer."""
    api = lambda raw, facts, when: filing(raw, '{"fiscal_year": 2025, "facts": {%s}}' % facts, source_type="sec_api_json", when=when)
    tables = {
        "release_rows": ([_release(2, "200"), _release(1, "100"), _release(3, "1,000"), _release(4, "5", company="7"),
                          _release(5, "50", "Debt"), _release(6, "9", None), _release(7, "70", "Sales"), _release(8, "1", "")],
                         RELEASE_SCHEMA),
        "filings": ([api(1, '"Cash": 100.2, "Debt": 50', ts(2026, 1, 2)), api(2, '"Cash": 100, "Sales": 90', ts(2026, 1, 1)),
                     api(3, '"Other": 1', ts(2026, 1, 1))], FILINGS_SCHEMA),
        "issuers": ([issuer(1, "AAA")], ISSUER_SCHEMA),
        "metric_rules": ([("Cash", "USD_thousands")], "metric_name STRING, unit STRING")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/{name}.parquet")
    return f"{scratch}/in"


def test_source_files_load_first_wins_and_compare(spark, scratch, source_files):
    store = Store(spark, f"{scratch}/store")
    got = {(r.metric_name, r.extraction_method): (r.metric_value, r.line_id, r.raw_id, r.validation_status)
           for r in jobs.load_source_files_job(spark, source_files, store).collect()}
    assert got == {
        ("Cash", "manual"): (100.0, 1, None, "validated_match"), ("Cash", "xbrl_api"): (100.0, None, 2, "validated_match"),
        ("Debt", "manual"): (50.0, 5, None, "validated_match"), ("Debt", "xbrl_api"): (50.0, None, 1, "validated_match"),
        ("Sales", "manual"): (70.0, 7, None, "validated_mismatch"), ("Sales", "xbrl_api"): (90.0, None, 2, "validated_mismatch"),
        ("", "manual"): (1.0, 8, None, "unvalidated"), ("Other", "xbrl_api"): (1.0, None, 3, "unvalidated")}
    errors = {(r.stage, r.error_type) for r in store.read("errors").collect()}
    assert errors == {("parsing", "ParseError"), ("validation", "unknown_company"), ("validation", "null_metric_name")}
    assert store.read("comparisons").count() == 3 and store.read("documents").count() == 3
    jobs.load_source_files_job(spark, source_files, store)
    counts = [tuple(r) for r in store.read("load_counts").orderBy("run_id").collect()]
    assert counts == [(1, 13, 8, 2, 3), (2, 13, 0, 10, 3)]
    assert store.read("runs").where("status = 'partial_failure'").count() == 2
