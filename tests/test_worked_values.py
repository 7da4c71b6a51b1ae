"""Reports and checks on hand-built rows, with results worked out by hand: ties, nulls,
boundaries and repeated rows.  All figures and companies are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import BATCH_SCHEMA, FILINGS_SCHEMA, ISSUER_SCHEMA, batch, filing, issuer, ts
from recontab.operators import documents as D
from recontab.operators import facts as L
from recontab.operators import quality as Q
from recontab.operators import reconcile as R
from recontab.operators import reports as P

FACTS = ("company_id BIGINT, fiscal_year INT, fiscal_period STRING, metric_name STRING, extraction_method STRING, "
         "metric_value DOUBLE, unit STRING, currency STRING, validation_status STRING")
LOG = ("validation_id BIGINT, run_id BIGINT, company_id BIGINT, fiscal_year INT, fiscal_period STRING, metric_name STRING, "
       "value_source_a STRING, value_a DOUBLE, value_source_b STRING, value_b DOUBLE, pct_difference DOUBLE, status STRING, "
       "checked_at TIMESTAMP")


def facts(spark, *rows):
    """Facts from (company, year, metric, method, value[, unit[, currency]])."""
    filled = [(c, y, "FY", m, how, v, *(rest + ["USD_thousands", "USD"][len(rest):]), "validated_match") for c, y, m, how, v, *rest in rows]
    return spark.createDataFrame(filled, FACTS)


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_range_bounds_belong_to_the_range(spark):
    rules = spark.createDataFrame([("Cash", 0.0, 10.0), ("NetSales", None, 5.0), ("Inventory", None, None)],
                                  "metric_name STRING, min_value DOUBLE, max_value DOUBLE")
    f = facts(spark, (1, 2025, "Cash", "manual", 0.0), (2, 2025, "Cash", "manual", 10.0), (3, 2025, "Cash", "manual", -0.01),
              (4, 2025, "Cash", "manual", 10.01), (5, 2025, "NetSales", "manual", -1e9), (6, 2025, "NetSales", "manual", 6.0),
              (7, 2025, "Inventory", "manual", 1e12), (8, 2025, "cash", "manual", 99.0), (9, 2025, "Cash", "manual", None))
    assert found(Q.check_value_ranges(f, rules), "company_id", "reason") == [(3, "below_min"), (4, "above_max"), (6, "above_max")]


def test_latest_comparison_wins_and_ties_go_to_the_larger_id(spark):
    def row(ident, when, status, run=1, source_b="xbrl_api", pct=None):
        return (ident, run, 1, 2025, "FY", "Cash", "manual", 1.0, source_b, None, pct, status, when)

    log = spark.createDataFrame([
        row(9, ts(2026, 1, 1), "match", pct=0.0), row(3, ts(2026, 1, 2), "mismatch", pct=7.0), row(4, ts(2026, 1, 2), "missing_b"),
        row(1, ts(2025, 1, 1), "match", run=2, source_b="pdf_table")], LOG)
    assert found(P.distinct_validations(log), "validation_id", "value_source_b", "value_b", "status") == [
        (1, "pdf_table", None, "match"), (4, "xbrl_api", None, "missing_b")]
    assert found(P.validation_summary(log), "run_id", "n_comparisons", "n_match", "max_pct_difference") == [
        (1, 3, 1, 7.0), (2, 1, 1, None)]
    assert found(P.validation_audit(log), "validation_id", "source_a", "source_b") == [(3, "manual", "xbrl api")]


def test_base_units_settle_slips_and_conflicts(spark):
    scales = spark.createDataFrame([("USD", "USD", 1.0), ("USD_thousands", "USD", 1000.0), ("shares", "shares", 1.0)],
                                   "unit STRING, base_unit STRING, factor DOUBLE")
    f = facts(
        spark, (1, 2025, "Cash", "manual", 5.0), (1, 2025, "Cash", "xbrl_api", 5000.0, "USD"),  # a slip of units, no difference
        (2, 2025, "Cash", "manual", 5.0), (2, 2025, "Cash", "xbrl_api", 5.0, "USD"),  # equal numbers, real difference
        (3, 2025, "Cash", "manual", 5.0), (3, 2025, "Cash", "xbrl_api", 5.0, "shares"),
        (4, 2025, "Cash", "manual", 5.0, "barrels"), (4, 2025, "Cash", "xbrl_api", 5.0),
        (5, 2025, "Cash", "manual", 200.0), (5, 2025, "Cash", "xbrl_api", 201.0),  # just at the tolerance
        (6, 2025, "Cash", "pdf_table", 1.0), (7, 2025, "Cash", "manual", 1.0, "USD", "EUR"))
    assert found(R.reconcile_normalized(f, scales), "company_id", "value_a", "pct_difference", "status") == [
        (1, 5000.0, 0.0, "match"), (2, 5000.0, pytest.approx(99.9), "mismatch"), (3, 5000.0, None, "unit_conflict"),
        (4, None, None, "missing_a"), (5, 200000.0, 0.5, "minor_diff"), (7, 1.0, None, "missing_b")]
    odd = R.normalize_units(f, scales).where("not unit_known or not currency_ok")
    assert found(odd, "company_id", "base_value", "base_unit", "unit_known", "currency_ok") == [
        (4, None, None, False, True), (7, 1.0, "USD", True, False)]


def test_facts_of_stale_and_unknown_issuers(spark):
    fresh = spark.createDataFrame([(1, "fresh"), (2, "stale"), (3, "never")], "company_id BIGINT, outcome STRING")
    f = facts(spark, *[(c, 2025, "Cash", "manual", 1.0) for c in (1, 2, 3, 4)])
    assert found(Q.mark_stale_facts(f, fresh), "company_id", "validation_status") == [
        (1, "validated_match"), (2, "flagged_stale"), (3, "flagged_stale"), (4, "flagged_stale")]


def test_methods_and_sides_per_metric(spark):
    f = facts(spark, (1, 2025, "Cash", "manual", 1.0), (1, 2025, "Cash", "pdf_table", 2.0), (1, 2025, "NetSales", "pdf_table", 3.0),
              (1, 2025, "Inventory", "xbrl_api", 4.0), (2, 2024, "Cash", "manual", 5.0))
    assert found(R.method_coverage(f), "company_id", "fiscal_year", "n_manual", "n_xbrl", "n_pdf", "n_multi") == [
        (1, 2025, 1, 1, 2, 1), (2, 2024, 1, 0, 0, 0)]
    assert found(R.pair_named_sources(f), "company_id", "metric_name", "value_a", "value_b") == [
        (1, "Cash", 1.0, 2.0), (1, "NetSales", None, 3.0), (2, "Cash", 5.0, None)]
    sectors = spark.createDataFrame([issuer(1, "A"), issuer(2, "B", sector=None)], ISSUER_SCHEMA)
    assert found(R.status_by_sector(R.reconcile(f), sectors), "sector", "status", "n") == [
        ("Industrials", "missing_a", 1), ("Industrials", "missing_b", 1), (None, "missing_b", 1)]


def test_year_series_keep_gaps(spark):
    f = facts(spark, (1, 2025, "NetSales", "manual", 200.0), (1, 2025, "GrossProfit", "manual", 50.0), (1, 2024, "NetSales", "manual", 0.0),
              (1, 2024, "GrossProfit", "manual", 5.0), (1, 2025, "TotalAssets", "manual", 3000.0), (2, 1990, "Cash", "manual", 1.0))
    assert found(P.margin_trend(f, (2023, 2025)), "company_id", "fiscal_year", "gross_margin_pct") == [
        (1, 2023, None), (1, 2024, None), (1, 2025, 25.0), (2, 2023, None), (2, 2024, None), (2, 2025, None)]
    assert found(P.balance_comparison(f), "company_id", "fiscal_year", "total_assets_m", "inventory_m") == [
        (1, 2024, None, None), (1, 2025, 3.0, None), (2, 2024, None, None), (2, 2025, None, None)]
    nested = {r["company_id"]: r["metrics"] for r in P.metrics_by_year(f).collect()}
    assert set(nested[1]) == {"2024", "2025"} and nested[1]["2025"]["GrossProfit"]["value"] == 50.0
    assert nested[2]["1990"]["Cash"]["validation_status"] == "validated_match"


def test_source_listing_and_versions(spark):
    url = "https://example.test/" + "a" * 49  # 70 characters
    filings = spark.createDataFrame([
        filing(1, "x", url=url, when=ts(2026, 1, 1, 23, 59)), filing(2, "y", url=url + "b", when=ts(2026, 1, 2)),
        filing(3, "x", url=url, when=ts(2026, 1, 3)), filing(4, "z", url=url, when=ts(2025, 1, 3)), filing(5, None, url=url)], FILINGS_SCHEMA)
    assert found(P.source_listing(filings).where("raw_id < 3"), "raw_id", "url_short", "retrieved_date") == [
        (1, url, dt.date(2026, 1, 1)), (2, url + "…", dt.date(2026, 1, 2))]
    versions = P.document_versions(D.hashed_fetches(filings))
    assert found(versions, "source_url", "n_fetches", "n_versions", "n_duplicates") == [(url, 3, 2, 1), (url + "b", 1, 1, 0)]


def test_run_history_and_flag_subtotals(spark):
    runs = spark.createDataFrame([
        (1, ts(2026, 1, 1, 5), None, "running", 0, 0, 0), (1, ts(2026, 1, 1, 5), ts(2026, 1, 1, 6), "completed", 2, 30, 1),
        (2, ts(2026, 1, 2), None, "running", 0, 0, 0)],
        "run_id BIGINT, started_at TIMESTAMP, finished_at TIMESTAMP, status STRING, companies_processed BIGINT, "
        "records_ingested BIGINT, errors_count BIGINT")
    assert found(P.run_history(runs), "run_id", "status", "started", "records_ingested", "errors_count") == [
        (1, "completed", "2026-01-01 05:00:00", 30, 1), (2, "running", "2026-01-02 00:00:00", 0, 0)]
    flags = spark.createDataFrame([("stale", None), ("missing", 2024), ("missing", 2024), ("missing", 2025)], "check STRING, fiscal_year INT")
    assert set(found(Q.flag_rollup(flags), "check", "fiscal_year", "is_subtotal", "n")) == {
        ("stale", None, False, 1), ("stale", None, True, 1), ("missing", 2024, False, 2), ("missing", 2025, False, 1),
        ("missing", None, True, 3), (None, None, True, 4)}


def test_references_defaults_and_lineage(spark):
    batches = spark.createDataFrame([
        batch(1, 1, "Cash", 1.0, currency=None), batch(2, 9, "Cash", 1.0), batch(3, 1, "Cash", 1.0, raw_id=8, run_id=2),
        batch(4, 9, "Cash", 1.0, raw_id=8, currency="EUR"), batch(5, None, "Cash", 1.0)], BATCH_SCHEMA)
    inputs = batches, spark.createDataFrame([issuer(1, "A")], ISSUER_SCHEMA), spark.createDataFrame([filing(1, "x")], FILINGS_SCHEMA)
    missing = {r["ingest_seq"]: (r["missing_company"], r["missing_document"]) for r in L.check_references(*inputs).collect()}
    assert {k: missing[k] for k in (2, 3, 4)} == {2: (True, False), 3: (False, True), 4: (True, True)} and 1 not in missing
    assert found(L.apply_defaults(batches).where("ingest_seq in (1, 4)"), "ingest_seq", "currency", "validation_status", "is_current") == [
        (1, "USD", "unvalidated", True), (4, "EUR", "unvalidated", True)]
    assert found(L.fact_lineage(L.load_facts(*inputs), inputs[2]), "company_id", "raw_id", "source_type", "source_url") == [
        (1, 1, "sec_10k_pdf", "https://example.test/1/1")]
    assert sum(r["n"] for r in L.rejection_summary(*inputs).collect()) == 4
