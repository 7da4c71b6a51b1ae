"""Each query against its DuckDB statement of the same result."""

from __future__ import annotations

from pathlib import Path

import pytest

from compare import assert_same_rows
from recontab.plans import jobs, loading, queries
from recontab.streaming import comparisons, documents, facts

SQL_FILES = {p.stem: p for d in (Path(queries.__file__).parent / "sql", Path(facts.__file__).parent / "sql")
             for p in d.glob("*.sql")}
ORACLES = sorted(SQL_FILES)
MODULES = (queries, loading, jobs, facts, documents, comparisons)
# Free-text columns: their wording is the query's own, so the statements leave them out.
FREE_TEXT = {"append_validation_log": ("notes",), "error_records": ("error_message", "context_json"),
             "collect_errors": ("error_message",)}


@pytest.mark.parametrize("name", ORACLES)
def test_query_matches_oracle(spark, duck, data_dir, name):
    query = next(getattr(m, name) for m in MODULES if hasattr(m, name))
    df = query(spark, data_dir)
    expected = duck.execute(SQL_FILES[name].read_text())
    columns = [d[0] for d in expected.description]
    rows = expected.fetchall()
    df = df.drop(*FREE_TEXT.get(name, ()))
    assert [c for c in df.columns] == columns, f"{name}: columns {df.columns} vs {columns}"
    assert_same_rows(df.collect(), rows, name)
    assert len(rows) > 0, f"{name}: empty result cannot show agreement"
