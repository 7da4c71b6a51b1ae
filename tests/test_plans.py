"""Physical-plan checks: every query stays in the JVM, forms no Cartesian
product and never gathers all rows into one partition."""

from __future__ import annotations

import inspect

import pytest

from conftest import scale_dir
from recontab.operators import text
from recontab.plans import queries
from recontab.plans.store import Store

FORBIDDEN = {
    "BatchEvalPython": "row-at-a-time Python UDF",
    "ArrowEvalPython": "Python UDF",
    "CartesianProduct": "Cartesian product",
    "BroadcastNestedLoopJoin": "nested-loop join",
}


def gathers_raw_rows(plan: str) -> bool:
    """A single-partition exchange is fine only above a partial aggregate,
    which sends one row per partition."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line and not (i + 1 < len(lines) and "partial_" in lines[i + 1]):
            return True
    return False

NAMES = sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
               if f.__module__ == queries.__name__ and not n.startswith("_")
               and "base" in inspect.signature(f).parameters)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_is_distributed_and_jvm_only(spark, name):
    plan = physical_plan(getattr(queries, name)(spark, scale_dir("sf0.001")))
    found = {why for op, why in FORBIDDEN.items() if op in plan}
    if gathers_raw_rows(plan):
        found.add("all rows in one partition")
    assert not found, f"{name}: {found}"


def test_scans_are_pruned_and_filtered(spark):
    plan = physical_plan(queries.check_gross_margin(spark, scale_dir("sf0.001")))
    assert "PushedFilters" in plan
    docs = physical_plan(queries.fact_lineage(spark, scale_dir("sf0.001")))
    assert "body" not in docs.split("filings.parquet")[0].split("ReadSchema")[-1]


@pytest.mark.parametrize("name", ["repair_corpus", "correction_audit", "correction_summary", "select_statement_lines",
                                  "extract_statement_rows", "unpivot_periods", "learn_label_aliases"])
def test_text_is_tokenised_once(spark, name):
    """The document text is split into tokens by one operator only: no filter
    copied below the spread of the documents evaluates the repair again."""
    plan = physical_plan(getattr(queries, name)(spark, scale_dir("sf0.001")))
    operators = [line for line in plan.splitlines() if "regexp_extract_all(body" in line]
    assert len(operators) == 1, f"{name}: {len(operators)} operators tokenise the text"


@pytest.mark.parametrize("name", ["check_gross_margin", "missing_metrics"])
def test_figures_are_chosen_without_a_sort(spark, name):
    """Above the load, whose aggregate keeps text, nothing is sorted and no window is formed."""
    above = physical_plan(getattr(queries, name)(spark, scale_dir("sf0.001"))).split("SortAggregate")[0]
    assert not {op for op in ("Window", "ObjectHashAggregate") if op in above}


def test_new_rows_of_an_unwritten_table_need_no_shuffle(spark, scratch):
    known = Store(spark, f"{scratch}/store").read("companies").select("ticker")
    new = spark.range(10).selectExpr("string(id) ticker").join(known, "ticker", "left_anti")
    assert "Exchange" not in physical_plan(new) and new.count() == 10


def test_lines_are_chosen_before_they_are_trimmed(spark):
    """The made-up labels and lines begin or end in white space, or hold nothing else."""
    body = "\u2003Cash  5 4 \t\n Cash 5\nCash\n\n  7\nCash flow 1\nSales  \u00a0"
    docs = spark.createDataFrame([(1, 1, 2025, body)], "raw_id BIGINT, company_id BIGINT, fiscal_year INT, repaired_text STRING")
    chosen = lambda *labels: [(r.line_no, r.label, r.rest) for r in text.select_statement_lines(docs, list(labels)).collect()]
    assert chosen("Cash", " Cash", "Sales ", "Sales") == [(1, "Cash", "  5 4"), (2, "Cash", " 5"), (3, "Cash", ""), (7, "Sales", "")]
    assert chosen(" Cash", "Sales ") == [] == chosen()
    assert chosen("") == [(4, "", ""), (5, "", "7")]
    plan = physical_plan(text.select_statement_lines(docs, ["Cash"]))
    assert plan.index("RLIKE(_line") < plan.index("RLIKE(trim(_line")
