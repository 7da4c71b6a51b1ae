"""Reconciliation outcomes and quality checks on hand-built facts."""

from __future__ import annotations

import math

import pytest

from fixtures import ISSUER_SCHEMA, issuer, ts
from recontab.operators import quality as Q
from recontab.operators import reconcile as R
from recontab.operators import reports as P

FACT_SCHEMA = ("company_id BIGINT, fiscal_year INT, fiscal_period STRING, metric_name STRING, "
               "extraction_method STRING, metric_value DOUBLE, retrieved_at TIMESTAMP")


def facts(spark, rows):
    return spark.createDataFrame([(c, y, p, m, meth, v, ts(2025, 1, 1)) for c, y, p, m, meth, v in rows], FACT_SCHEMA)


@pytest.mark.parametrize("a,b,pct,status", [
    (200.0, 200.0, 0.0, "match"), (200.0, 201.0, 0.5, "minor_diff"), (-200.0, -201.0, 0.5, "minor_diff"),
    (200.0, 202.0, 1.0, "mismatch"), (0.0, 0.004, 0.4, "minor_diff"), (None, 5.0, None, "missing_a"),
    (5.0, None, None, "missing_b"), (None, None, None, "missing_a"),
])
def test_classification(spark, a, b, pct, status):
    df = spark.createDataFrame([(a, b)], "value_a DOUBLE, value_b DOUBLE")
    r = R.classify(df).collect()[0]
    assert r["status"] == status
    assert (r["pct_difference"] is None) if pct is None else math.isclose(r["pct_difference"], pct)


def test_first_two_sources_and_status_maps(spark):
    f = facts(spark, [
        (1, 2025, "FY", "NetSales", "manual", 100.0), (1, 2025, "FY", "NetSales", "xbrl_api", 100.0),
        (1, 2025, "FY", "NetSales", "pdf_table", 50.0),
        (1, 2025, "FY", "Cash", "xbrl_api", 10.0), (1, 2025, "FY", "Cash", "pdf_table", 20.0),
        (1, 2025, "FY", "Inventory", "manual", 10.0), (1, 2025, "FY", "Inventory", "pdf_table", 10.04),
        (2, 2025, "FY", "Cash", "manual", 10.0)])
    pairs = {r["metric_name"]: (r["value_source_a"], r["value_source_b"]) for r in R.pair_first_sources(f).collect()}
    assert pairs == {"NetSales": ("manual", "xbrl_api"), "Cash": ("xbrl_api", "pdf_table"),
                     "Inventory": ("manual", "pdf_table")}
    status = {(r["company_id"], r["metric_name"], r["extraction_method"]): r["validation_status"]
              for r in R.propagate_status(f).collect()}
    assert status[(1, "NetSales", "pdf_table")] == "validated_match"
    assert status[(1, "Cash", "xbrl_api")] == "validated_mismatch"
    assert status[(1, "Inventory", "manual")] == "flagged_suspicious"
    assert status[(2, "Cash", "manual")] == "unvalidated"
    preferred = {(r["company_id"], r["metric_name"]): r["extraction_method"] for r in R.preferred_facts(f).collect()}
    assert preferred == {(1, "NetSales"): "manual", (1, "Cash"): "xbrl_api", (1, "Inventory"): "manual",
                         (2, "Cash"): "manual"}


def test_binary_status_needs_check_after_retrieval(spark):
    f = facts(spark, [(1, 2025, "FY", "Cash", "manual", 1.0), (1, 2025, "FY", "Debt", "manual", 1.0)])
    log = spark.createDataFrame([(1, 1, 2025, "FY", "Cash", "minor_diff", ts(2025, 6, 1)),
                                 (2, 1, 2025, "FY", "Cash", "match", ts(2025, 6, 2)),
                                 (3, 1, 2025, "FY", "Debt", "match", ts(2024, 6, 2))],
                                "validation_id BIGINT, company_id BIGINT, fiscal_year INT, fiscal_period STRING, "
                                "metric_name STRING, status STRING, checked_at TIMESTAMP")
    got = {r["metric_name"]: r["validation_status"] for r in R.propagate_status_binary(f, log).collect()}
    assert got == {"Cash": "validated_match", "Debt": "unvalidated"}


def test_staleness_floors_whole_days(spark):
    issuers = spark.createDataFrame([issuer(1, "A"), issuer(2, "B"), issuer(3, "C")], ISSUER_SCHEMA)
    filings = spark.createDataFrame([(1, ts(2026, 9, 22, 1)), (2, ts(2026, 9, 22, 0)), (2, ts(2026, 1, 1))],
                                    "company_id BIGINT, retrieved_at TIMESTAMP")
    got = {r["company_id"]: (r["days_since"], r["outcome"])
           for r in Q.staleness(issuers, filings, "2027-01-01T00:00:00Z").collect()}
    assert got == {1: (100, "fresh"), 2: (101, "stale"), 3: (None, "never")}


def test_part_whole_and_swing(spark):
    f = facts(spark, [
        (1, 2020, "FY", "GrossProfit", "manual", 50.0), (1, 2020, "FY", "NetSales", "manual", 100.0),
        (1, 2021, "FY", "GrossProfit", "manual", 101.0), (1, 2021, "FY", "NetSales", "manual", 100.0),
        (1, 2022, "FY", "GrossProfit", "manual", 0.0), (1, 2022, "FY", "NetSales", "manual", 0.0),
        (1, 2023, "FY", "NetSales", "manual", 150.0), (1, 2027, "FY", "NetSales", "manual", 49.0),
        (1, 2028, "FY", "NetSales", "manual", 100.0)])
    pw = {r["fiscal_year"]: (r["ratio_pct"], r["flagged"]) for r in Q.check_gross_margin(R.preferred_facts(f)).collect()}
    assert pw == {2020: (50.0, False), 2021: (None, True), 2022: (None, False)}
    sw = {r["fiscal_year"]: r["outcome"] for r in Q.check_yoy_swing(f).collect()}
    assert sw == {2020: "first", 2021: "passes", 2022: "flagged", 2023: "zero_base", 2027: "skipped", 2028: "flagged"}
    totals = {r["check"]: r["n_flagged"] for r in Q.flag_totals(
        Q.check_gross_margin(R.preferred_facts(f)), Q.check_inventory_share(R.preferred_facts(f)),
        Q.check_yoy_swing(f)).collect()}
    assert totals == {"gross_margin": 1, "inventory_share": 0, "yoy_swing": 2, None: 3}


def test_missing_metrics_per_company(spark):
    f = facts(spark, [(1, 2025, "FY", "Cash", "manual", 1.0), (1, 2025, "FY", "NetSales", "manual", 1.0),
                      (2, 2025, "FY", "NetSales", "manual", 1.0)])
    cov = {r["company_id"]: (r["missing"], r["complete"]) for r in Q.coverage(f, ["NetSales", "Cash"]).collect()}
    assert cov == {1: ([], True), 2: (["Cash"], False)}


def test_kpi_direction_and_trend_gaps(spark):
    f = facts(spark, [(1, 2025, "FY", "NetSales", "manual", 1000.0), (1, 2024, "FY", "NetSales", "manual", 1000.4),
                      (1, 2025, "FY", "NetIncome", "manual", 5.0), (1, 2024, "FY", "NetIncome", "manual", 0.0),
                      (1, 2023, "FY", "GrossProfit", "manual", 0.0)])
    kpi = {r["metric_name"]: (r["delta_pct"], r["direction"]) for r in P.kpi_deltas(R.preferred_facts(f)).collect()}
    assert kpi["NetSales"][1] == "up" and kpi["NetIncome"] == (None, "down")
    trend = {r["fiscal_year"]: (r["net_sales_m"], r["gross_profit_m"]) for r in P.trend_series(R.preferred_facts(f)).collect()}
    assert len(trend) == 23 and trend[2023] == (None, 0.0) and trend[2025] == (1.0, None)


def test_largest_differences_salting_is_exact(spark):
    rows = [(i, 1, 2020, "Cash", float(i % 37)) for i in range(500)]
    latest = spark.createDataFrame(rows, "validation_id BIGINT, company_id BIGINT, fiscal_year INT, metric_name STRING, "
                                         "pct_difference DOUBLE")
    got = [(r["rank"], r["validation_id"]) for r in P.largest_differences(latest, salt_buckets=16).orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (-r[4], r[0]))[:10]
    assert got == [(k + 1, r[0]) for k, r in enumerate(expected)]
