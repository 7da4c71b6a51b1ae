"""Ligature repair, statement lines, amounts and rows on hand-built text."""

from __future__ import annotations

import pytest

from fixtures import FILINGS_SCHEMA, filing
from recontab.operators import text as T


def _rules(spark, fixes, guards):
    f = spark.createDataFrame(list(fixes.items()), "damaged STRING, repaired STRING")
    g = spark.createDataFrame([(w,) for w in guards], "word STRING")
    return f, g


def _repair(spark, bodies, fixes, guards=()):
    filings = spark.createDataFrame([filing(i + 1, b) for i, b in enumerate(bodies)], FILINGS_SCHEMA)
    f, g = _rules(spark, fixes, guards)
    return T.repaired_corpus(filings, f, g)


def _texts(df):
    return [r["repaired_text"] for r in df.orderBy("raw_id").collect()]


def test_case_fallback_restores_leading_capital(spark):
    out = _repair(spark, ["scal Scal SCAL"], {"scal": "fiscal"})
    assert _texts(out) == ["fiscal Fiscal Fiscal"]
    assert T.correction_audit(out).count() == 3


def test_exact_hit_ignores_guard_but_fallback_respects_it(spark):
    out = _repair(spark, ["ow Ow"], {"ow": "flow"}, guards=["ow"])
    assert _texts(out) == ["flow Ow"]
    audit = T.correction_audit(out).collect()
    assert [(r["pos"], r["original"], r["corrected"], r["method"]) for r in audit] == [(1, "ow", "flow", "curated_dictionary")]


def test_capitalised_key_does_not_match_lower_case(spark):
    assert _texts(_repair(spark, ["Ocer ocer"], {"Ocer": "Officer"})) == ["Officer ocer"]


def test_only_whole_ascii_letter_tokens_are_candidates(spark):
    assert _texts(_repair(spark, ["scal2 scal_x éscal scal-y"], {"scal": "fiscal"})) == ["scal2 scal_x éscal fiscal-y"]


def test_text_around_tokens_is_kept_exactly(spark):
    body = "\tNet  prot\r\n\r\n(1,200) é — prot.\n"
    assert _texts(_repair(spark, [body], {"prot": "profit"})) == ["\tNet  profit\r\n\r\n(1,200) é — profit.\n"]


def test_empty_dictionary_is_identity(spark):
    body = "Gross prot 4 3\nscal year"
    assert _texts(_repair(spark, [body, ""], {})) == [body, ""]


def test_join_path_equals_literal_path(spark, monkeypatch):
    bodies = ["scal Scal SCAL ow Ow Ocer ocer prot-x", "nothing here", "Protability and scal\r\nGross prot 1 2"]
    fixes = {"scal": "fiscal", "ow": "flow", "Ocer": "Officer", "prot": "profit", "protability": "profitability"}
    literal = _repair(spark, bodies, fixes, guards=["ow"])
    expected = _texts(literal), sorted(T.correction_audit(literal).collect())
    monkeypatch.setattr(T, "LITERAL_DICTIONARY_MAX", 0)
    joined = _repair(spark, bodies, fixes, guards=["ow"])
    assert (_texts(joined), sorted(T.correction_audit(joined).collect())) == expected


def test_summary_shows_first_fifteen(spark):
    out = _repair(spark, [" ".join(["scal"] * 17), "clean"], {"scal": "fiscal"})
    rows = {r["raw_id"]: r for r in T.correction_summary(out).collect()}
    assert rows[1]["n_corrections"] == 17 and rows[1]["n_more"] == 2 and len(rows[1]["first_originals"]) == 15
    assert rows[2]["n_corrections"] == 0 and rows[2]["n_more"] == 0 and rows[2]["first_originals"] == []


LABELS = ["Net sales", "Cost of goods sold", "Gross profit", "Net income", "Cash", "Inventory"]


def _rows(spark, body, fixes=None):
    repaired = _repair(spark, [body], fixes or {"prot": "profit"})
    lines = T.select_statement_lines(repaired, LABELS)
    return lines, T.extract_statement_rows(lines)


def test_statement_layouts(spark):
    body = "\n".join([
        "Net sales $ 10 $ 9 $ 1,040 $ 990",
        "Net income (12) 7.5",
        "Gross prot 4 3",
        "Cash 1 2 3",
        "Cash and equivalents 5 6",
        "cash 5 6",
        "Net sales of the 2 newest stores came to $ 71.5 thousand",
        "  Inventory\t$ (7)   (1,200)\r",
    ])
    lines, rows = _rows(spark, body)
    got = {(r["line_no"], r["label"]): (r["current_value"], r["prior_value"]) for r in rows.collect()}
    assert got == {(1, "Net sales"): (1040.0, 990.0), (2, "Net income"): (-12.0, 7.5),
                   (3, "Gross profit"): (4.0, 3.0), (8, "Inventory"): (-7.0, -1200.0)}
    assert sorted(r["line_no"] for r in lines.collect()) == [1, 2, 3, 4, 8]


def test_damaged_label_needs_repair(spark):
    lines, rows = _rows(spark, "Gross prot 4 3", fixes={"other": "word"})
    assert lines.count() == 0 and rows.count() == 0


@pytest.mark.parametrize("rest,expected", [
    ("(1,200)", [-1200.0]), ("$ (7)", [-7.0]), ("(5", [5.0]), ("(-5)", [5.0]), ("12%", [12.0]),
    (".5", [5.0]), ("— 3", [3.0]), ("$ -4.25 $1,000,000", [-4.25, 1000000.0]), ("(1)", [-1.0]),
])
def test_amount_grammar(spark, rest, expected):
    lines = spark.createDataFrame([(1, 1, "Cash", rest)], "raw_id BIGINT, line_no INT, label STRING, rest STRING")
    got = [r["amount"] for r in T.extract_amounts(lines).orderBy("amount_pos").collect()]
    assert got == expected


def test_unpivot_gives_two_years(spark):
    rows = spark.createDataFrame([(1, 7, 2025, 3, "NetSales", 10.0, 9.0), (2, 7, None, 1, "Cash", 1.0, 2.0)],
                                 "raw_id BIGINT, company_id BIGINT, fiscal_year INT, line_no INT, metric_name STRING, "
                                 "current_value DOUBLE, prior_value DOUBLE")
    got = sorted((r["fiscal_year"], r["metric_value"], r["extraction_method"], r["unit"])
                 for r in T.unpivot_periods(rows).collect())
    assert got == [(2024, 9.0, "pdf_table", "USD_thousands"), (2025, 10.0, "pdf_table", "USD_thousands")]


def test_infer_corrections_needs_one_candidate(spark):
    filings = spark.createDataFrame([
        filing(1, "<p>final profit flow fluff</p>", source_type="sec_10k_htm"),
        filing(2, "nal prot ow ow uff zzz", source_type="sec_10k_pdf"),
    ], FILINGS_SCHEMA)
    got = {r["damaged"]: (r["repaired"], r["n_occurrences"]) for r in T.infer_corrections(filings).collect()}
    assert got["nal"] == ("final", 1)
    assert got["prot"] == ("profit", 1)
    assert got["ow"] == ("flow", 2)
    assert "zzz" not in got
