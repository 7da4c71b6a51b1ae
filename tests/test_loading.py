"""Fact validation and first-write-wins loading on hand-built rows."""

from __future__ import annotations

import math

from fixtures import BATCH_SCHEMA, FILINGS_SCHEMA, ISSUER_SCHEMA, batch, filing, issuer, ts
from recontab.operators import documents as D
from recontab.operators import facts as F_


def _inputs(spark, rows):
    batches = spark.createDataFrame(rows, BATCH_SCHEMA)
    issuers = spark.createDataFrame([issuer(1, "AAA"), issuer(2, "BBB")], ISSUER_SCHEMA)
    filings = spark.createDataFrame([filing(1, "x"), filing(2, "y", company_id=2)], FILINGS_SCHEMA)
    return batches, issuers, filings


ODD_ROWS = [
    batch(1, 1, "NetSales", 100.0),
    batch(2, 1, "NetSales", 120.0),                  # later value for the same key: loses
    batch(3, 1, "NetSales", 100.0, method="xbrl_api", currency=None),
    batch(4, 1, "NetSales ", 90.0),                  # trailing space: another key
    batch(5, 9, "NetSales", 1.0),                    # unknown company
    batch(6, 1, "NetSales", 1.0, raw_id=77),         # unknown document
    batch(7, 1, "Cash", float("nan")),
    batch(8, 1, "Cash", None),
    batch(9, 1, "Cash", 5.0, method="XBRL_API"),
    batch(10, 1, "Cash", 5.0, method=None),
    batch(11, 1, "Cash", 5.0, currency="EUR"),       # reported, not rejected
    batch(12, None, "Cash", 5.0),
    batch(13, 2, "Cash", 6.0, year=None, raw_id=2),
    batch(0, 1, "Cash", 4.0, method="pdf_table"),    # smallest sequence number arrives last in file order
]


def test_first_valid_row_per_key_wins(spark):
    loaded = F_.load_facts(*_inputs(spark, ODD_ROWS))
    got = {(r["metric_name"], r["extraction_method"]): (r["metric_value"], r["ingest_seq"], r["currency"])
           for r in loaded.collect()}
    assert got == {("NetSales", "manual"): (100.0, 1, "USD"), ("NetSales", "xbrl_api"): (100.0, 3, "USD"),
                   ("NetSales ", "manual"): (90.0, 4, "USD"), ("Cash", "manual"): (5.0, 11, "EUR"),
                   ("Cash", "pdf_table"): (4.0, 0, "USD")}
    assert {r["validation_status"] for r in loaded.collect()} == {"unvalidated"}


def test_counts_add_up_and_reload_adds_nothing(spark):
    b, i, f = _inputs(spark, ODD_ROWS)
    c = F_.load_counts(b, i, f).collect()[0]
    assert c["n_inserted"] + c["n_duplicate"] + c["n_rejected"] == c["n_input"] == len(ODD_ROWS)
    assert (c["n_inserted"], c["n_duplicate"], c["n_rejected"]) == (5, 1, 8)
    twice = F_.load_facts(b.unionByName(b), i, f)
    assert sorted(twice.collect()) == sorted(F_.load_facts(b, i, f).collect())


def test_result_does_not_depend_on_partitioning(spark):
    b, i, f = _inputs(spark, ODD_ROWS)
    one = sorted(F_.load_facts(b.repartition(1), i, f).collect())
    many = sorted(F_.load_facts(b.repartition(7, "ingest_seq"), i, f).collect())
    assert one == many


def test_first_error_order(spark):
    got = {r["ingest_seq"]: r["error_type"] for r in F_.error_records(*_inputs(spark, ODD_ROWS)).collect()}
    assert got == {5: "unknown_company", 6: "unknown_document", 7: "nan_metric_value", 8: "null_metric_value",
                   9: "bad_extraction_method", 10: "null_extraction_method", 12: "unknown_company",
                   13: "null_fiscal_year"}


def test_domain_rules_listed_in_order(spark):
    rows = {r["ingest_seq"]: (r["violations"], r["is_valid"])
            for r in F_.check_domains(spark.createDataFrame(ODD_ROWS, BATCH_SCHEMA)).collect()}
    assert rows[1] == ([], True)
    assert rows[7] == (["nan_metric_value"], False)
    assert rows[10] == (["null_extraction_method"], False)
    assert rows[11] == (["bad_currency"], False)
    assert rows[12] == (["null_company_id"], False)


def test_ids_are_stable_hashes(spark):
    import hashlib
    loaded = F_.load_facts(*_inputs(spark, ODD_ROWS))
    for r in F_.assign_ids(loaded).collect():
        text = f"{r['company_id']}|{r['fiscal_year']}|{r['fiscal_period']}|{r['metric_name']}|{r['extraction_method']}"
        assert r["fact_id"] == hashlib.sha256(text.encode()).hexdigest()


def test_late_arrivals_across_buckets(spark):
    rows = [batch(1, 1, "Cash", 1.0, when=ts(2024, 1, 10)), batch(2, 1, "Cash", 1.0, when=ts(2024, 1, 1)),
            batch(5, 1, "Cash", 1.0, when=ts(2024, 1, 5, 12)), batch(9, 1, "Cash", 1.0, when=ts(2024, 2, 1)),
            batch(3, 2, "Cash", 1.0, when=ts(2024, 1, 1))]
    b = spark.createDataFrame(rows, BATCH_SCHEMA)
    for width in (1, 2, 1 << 20):
        got = {r["ingest_seq"]: r["lag_days"] for r in F_.late_arrivals(b, bucket_width=width).collect()}
        assert got == {2: 9, 5: 4}, width


def test_equal_key_text_is_no_clash(spark):
    rows = [batch(1, 1, "B", 1.0, period="FY|A"), batch(2, 1, "A|B", 1.0), batch(3, 2, "Cash", 1.0), batch(4, 2, "Cash", 2.0)]
    b, i, f = _inputs(spark, rows)
    got = [tuple(r) for r in F_.check_unique(i, f, b).collect()]
    assert got == [("fact", "2|2025|FY|Cash|manual", 2)]


def test_restatements_first_last_and_largest_move(spark):
    rows = [batch(1, 1, "Cash", 100.0), batch(2, 1, "Cash", 40.0), batch(3, 1, "Cash", 130.0),
            batch(4, 1, "NetSales", 5.0), batch(5, 1, "NetSales", 5.0)]
    out = F_.restatements(*_inputs(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["n_versions"], r["first_value"], r["last_value"]) == (3, 100.0, 130.0)
    assert math.isclose(r["max_rel_change"], 0.6)


def test_supersede_marks_newest_version(spark):
    rows = [batch(1, 1, "Cash", 1.0, raw_id=1, when=ts(2024, 1, 1)), batch(2, 1, "Cash", 2.0, raw_id=2, when=ts(2024, 3, 1)),
            batch(3, 1, "Cash", 3.0, raw_id=1, when=ts(2024, 6, 1))]
    b, i, f = _inputs(spark, rows)
    f = spark.createDataFrame([filing(1, "x"), filing(2, "y")], FILINGS_SCHEMA)
    got = {r["raw_id"]: (r["metric_value"], r["is_current"]) for r in F_.supersede_facts(b, i, f).collect()}
    assert got == {1: (1.0, False), 2: (2.0, True)}


def test_register_documents_and_companies(spark):
    filings = spark.createDataFrame([
        filing(1, "a\r\nb", url="u1", when=ts(2024, 1, 2)),
        filing(2, "a\nb", url="u1", when=ts(2024, 1, 1)),   # same text after newline normalisation, earlier
        filing(3, "a\nb", url="u2"), filing(4, None, url="u1"), filing(5, "new", url="u1")], FILINGS_SCHEMA)
    got = {r["raw_id"]: (r["doc_raw_id"], r["was_duplicate"])
           for r in D.register_documents(D.hashed_fetches(filings)).collect()}
    assert got == {1: (2, True), 2: (2, False), 3: (3, False), 5: (5, False)}
    issuers = spark.createDataFrame([issuer(10, "abc ", added=ts(2024, 5, 1)), issuer(11, "ABC", added=ts(2023, 1, 1), name="New"),
                                     issuer(12, "XYZ"), issuer(9, "xyz", added=None)], ISSUER_SCHEMA)
    got = {r["ticker"]: r["company_id"] for r in D.register_companies(issuers).collect()}
    assert got == {"ABC": 11, "XYZ": 9}


def test_identity_groups_follow_chains(spark):
    issuers = spark.createDataFrame([issuer(5, "A", cik="1"), issuer(3, "B", cik="1"), issuer(8, "b ", cik="2"),
                                     issuer(2, "C", cik="2"), issuer(7, "D"), issuer(6, "E", cik=None)], ISSUER_SCHEMA)
    got = {r["company_id"]: (r["group_id"], r["group_size"]) for r in D.issuer_identity_groups(issuers).collect()}
    assert got == {5: (2, 4), 3: (2, 4), 8: (2, 4), 2: (2, 4), 7: (7, 1), 6: (6, 1)}


def test_error_context_is_json(spark):
    import json
    from conftest import scale_dir
    from recontab.plans import queries
    rows = queries.error_records(spark, scale_dir("sf0.001")).collect()
    assert rows
    for r in rows:
        context = json.loads(r["context_json"])
        assert context["ingest_seq"] == r["ingest_seq"] and r["error_type"] in context["violations"]


def test_identity_groups_settle_a_long_chain(spark):
    # Made-up registrations: 60 issuers in one chain, linked alternately by ticker and by CIK,
    # with the smallest company_id at the far end, plus one issuer on its own.
    n = 60
    rows = []
    for k in range(1, n + 1):
        ticker = f"T{k if k % 2 else k - 1}"
        cik = f"C{k if k % 2 == 0 else k - 1}" if k > 1 else None
        rows.append(issuer(1000 - k, ticker, cik=cik))
    rows.append(issuer(5000, "ALONE"))
    got = {r["company_id"]: (r["group_id"], r["group_size"])
           for r in D.issuer_identity_groups(spark.createDataFrame(rows, ISSUER_SCHEMA)).collect()}
    assert got.pop(5000) == (5000, 1)
    assert set(got.values()) == {(1000 - n, n)} and len(got) == n
