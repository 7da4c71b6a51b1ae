"""Parsers of API documents, press-release rows and manifests on odd input."""

from __future__ import annotations

from compare import assert_same_rows
from fixtures import FILINGS_SCHEMA, filing, ts
from recontab.sources import api_documents, manifests, releases


def test_api_facts_keep_numeric_entries_only(spark):
    bodies = [
        '{"fiscal_year": 2016, "facts": {"NetSales": 10, "Cash": 2.5, "Debt": null, "Odd": "7", "Big": 1e3}}',
        "not json", "", '{"symbol": "1007", "close": 292.58}', '{"fiscal_year": 2016.5, "facts": {"A": 1}}',
        '{"fiscal_year": "2016", "facts": {"A": 1}}', '{"fiscal_year": 2017, "facts": [1, 2]}',
    ]
    rows = [filing(i + 1, b, source_type="sec_api_json") for i, b in enumerate(bodies)]
    rows.append(filing(99, bodies[0], source_type="sec_10k_pdf"))
    rules = spark.createDataFrame([("NetSales", "USD_thousands"), ("Big", "USD_per_share")],
                                  "metric_name STRING, unit STRING")
    got = {(r["raw_id"], r["metric_name"]): (r["fiscal_year"], r["metric_value"], r["unit"])
           for r in api_documents.facts_from_map(spark.createDataFrame(rows, FILINGS_SCHEMA), rules).collect()}
    assert got == {(1, "NetSales"): (2016, 10.0, "USD_thousands"), (1, "Cash"): (2016, 2.5, "USD_thousands"),
                   (1, "Big"): (2016, 1000.0, "USD_per_share")}


RELEASE_SCHEMA = ("line_id BIGINT, company_id STRING, ticker STRING, fiscal_year STRING, fiscal_period STRING, "
                  "period_end_date STRING, metric_name STRING, metric_value STRING, unit STRING, currency STRING, "
                  "source_id STRING, extraction_method STRING")


def _release(line_id, value, year="2024", company="7", currency="USD"):
    return (line_id, company, "T", year, " FY ", "2025-01-02", " NetSales ", value, "USD_thousands", currency, "1",
            "manual_verified")


def test_release_cells_parse_or_are_quarantined(spark):
    rows = [_release(1, " 1200 "), _release(2, "-5.25"), _release(3, "1,200"), _release(4, "(5)"), _release(5, "NaN"),
            _release(6, "n/a"), _release(7, ""), _release(8, "12d"), _release(9, None), _release(10, "5", year="FY2019"),
            _release(11, "5", year=""), _release(12, "5", company="x7"), _release(13, "6", currency=""),
            _release(14, "7", currency=None), _release(15, "\t8\r")]
    df = spark.createDataFrame(rows, RELEASE_SCHEMA)
    got = {r["line_id"]: (r["metric_value"], r["fiscal_period"], r["metric_name"], r["currency"], r["extraction_method"])
           for r in releases.scan_facts_csv(df).collect()}
    assert got == {1: (1200.0, "FY", "NetSales", "USD", "manual"), 2: (-5.25, "FY", "NetSales", "USD", "manual"),
                   13: (6.0, "FY", "NetSales", "USD", "manual"), 14: (7.0, "FY", "NetSales", "USD", "manual"),
                   15: (8.0, "FY", "NetSales", "USD", "manual")}
    bad = {r["line_id"]: r["failing_column"] for r in releases.quarantined_lines(df).collect()}
    assert bad == {3: "metric_value", 4: "metric_value", 5: "metric_value", 6: "metric_value", 7: "metric_value",
                   8: "metric_value", 9: "metric_value", 10: "fiscal_year", 11: "fiscal_year", 12: "company_id"}


def test_manifest_positions_and_missing_fields(spark):
    schema = ("batch_id BIGINT, retrieval_batch TIMESTAMP, method STRING, sources ARRAY<STRUCT<source_id INT, "
              "description STRING, source_url STRING, retrieved_at TIMESTAMP, publisher STRING, filing_date DATE, "
              "accession_number STRING, cik STRING>>")
    src = (3, "d", "u", ts(2024, 1, 1), "p", None, None, None)
    df = spark.createDataFrame([(1, ts(2024, 1, 2), "api", [src, src]), (2, ts(2024, 1, 3), "bulk", [])], schema)
    got = [(r["batch_id"], r["source_pos"], r["method"], r["filing_date"]) for r in manifests.scan_manifest(df).collect()]
    assert sorted(got) == [(1, 1, "api", None), (1, 2, "api", None)]


def test_csv_hand_over_files_read_back_equal(spark, scratch):
    from recontab.sources import csv_files
    wide = spark.createDataFrame(
        [(1, 10, 2025, 3, 'Net sales, "restated"', 1234.5, None), (2, 11, None, 1, "Cash", -0.0, 1e-300)],
        csv_files.WIDE_ROWS_SCHEMA)
    csv_files.write_extracted_csv(wide, f"{scratch}/wide")
    assert_same_rows(csv_files.scan_wide_csv(spark, f"{scratch}/wide").collect(), wide.collect(), "wide rows")
    log = spark.createDataFrame([(1, 1, "benet", "benefit", "curated_dictionary"),
                                 (1, 2, "Oce", "Office", "curated_dictionary")], csv_files.CORRECTIONS_SCHEMA)
    csv_files.write_corrections_csv(log, f"{scratch}/log")
    assert_same_rows(csv_files.scan_corrections_csv(spark, f"{scratch}/log").collect(), log.collect(), "log")
