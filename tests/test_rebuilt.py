"""Histories, plans and rebuilt figures on made-up rows with worked results."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from fixtures import BATCH_SCHEMA, FILINGS_SCHEMA, ISSUER_SCHEMA, batch, filing, issuer, ts
from recontab import schemas
from recontab.operators import facts as fact_ops, quality, reconcile as rec, text
from recontab.operators.as_of import as_of_join
from recontab.plans import jobs, loading, queries
from recontab.plans.store import Store
from recontab.sources.tables import table

FACT_SCHEMA = ("company_id BIGINT, fiscal_year INT, fiscal_period STRING, metric_name STRING, extraction_method STRING, "
               "metric_value DOUBLE, unit STRING, currency STRING, raw_id BIGINT, ingest_seq BIGINT")


def _inputs(spark, rows, documents=9):
    return (spark.createDataFrame(rows, BATCH_SCHEMA), spark.createDataFrame([issuer(1, "AAA")], ISSUER_SCHEMA),
            spark.createDataFrame([filing(k, "x") for k in range(documents)], FILINGS_SCHEMA))


def _fact(year, metric, value=1.0, method="manual", company=1, period="FY", unit="USD_thousands", seq=1):
    return (company, year, period, metric, method, value, unit, "USD", 1, seq)


RESTATED = [  # (day, document, value): repeats, a return to an earlier value, and two documents at once
    (1, 1, 10.0), (3, 2, 10.0), (5, 3, 12.0), (5, 4, 13.0), (8, 5, 10.0), (9, 6, 10.0)]


def test_history_gives_the_value_known_on_each_day(spark):
    rows = [batch(k, 1, "Cash", value, raw_id=doc, when=ts(2026, 1, day)) for k, (day, doc, value) in enumerate(RESTATED)]
    random.Random(2).shuffle(rows)
    history = fact_ops.fact_history(fact_ops.fact_versions(*_inputs(spark, rows))).cache()
    got = [(r.known_from.day, r.known_to and r.known_to.day, r.metric_value, r.raw_id) for r in history.orderBy("known_from").collect()]
    assert got == [(1, 5, 10.0, 1), (5, 8, 13.0, 4), (8, None, 10.0, 5)]
    known = lambda day: [r.metric_value for r in fact_ops.known_on(history, f"2026-01-{day:02}T00:00:00Z").collect()]
    assert [known(d) for d in (1, 4, 5, 7, 8, 30)] == [[10.0], [10.0], [13.0], [13.0], [10.0], [10.0]]
    assert fact_ops.known_on(history, "2025-12-31T23:59:59Z").count() == 0


@pytest.mark.parametrize("days", [1, 7, 1000])
def test_as_of_join_equals_search_of_all_rows(spark, days):
    rng = random.Random(days)
    right = [(rng.randrange(3), ts(2026, 1, rng.randrange(1, 28)), k, k * 1.5) for k in range(80)]
    left = [(k, rng.randrange(4), ts(2026, 1, rng.randrange(1, 29), rng.randrange(2))) for k in range(60)]
    got = as_of_join(spark.createDataFrame(left, "id INT, k INT, asked TIMESTAMP"),
                     spark.createDataFrame(right, "k INT, at_time TIMESTAMP, n INT, value DOUBLE"), ("k",), "asked", "at_time", "n",
                     ("value",), days).collect()
    best = {i: max(((t, n, v) for key, t, n, v in right if key == k and t <= asked), default=(None,) * 3)[2] for i, k, asked in left}
    assert {r.id: r.latest and r.latest.value for r in got} == best and len(got) == len(left)


def test_silent_years_and_stretches(spark):
    rows = [_fact(2010, "Cash"), _fact(2010, "Sales"), _fact(2013, "Sales"), _fact(2014, "Cash"), _fact(2014, "Sales"),
            _fact(2020, "Cash", period="Q1")]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    docs = [filing(1, "x", year=2011, url="u"), filing(2, "x", year=2012, url="u"), filing(3, "x", year=2013, url="v"),
            filing(4, None, year=2013, url="w"), filing(5, "x", year=2014, url="z")]
    got = quality.plan_backfill(facts, spark.createDataFrame(docs, FILINGS_SCHEMA), ["Cash", "Sales"]).collect()
    assert sorted(map(tuple, got)) == [(1, "Cash", 2011, 2013, 2), (1, "Sales", 2011, 2012, 1)]
    missing = lambda **k: {(r.fiscal_year, r.fiscal_period, r.metric_name) for r in quality.missing_metrics(facts, ["Cash", "Sales"], **k).collect()}
    assert missing() == {(2013, "FY", "Cash"), (2020, "Q1", "Sales")}
    assert missing(silent_years=True) - missing() == {(y, "FY", m) for y in (2011, 2012) for m in ("Cash", "Sales")}


def test_arbitration_in_base_units(spark):
    m, x, p = schemas.METHODS
    rows = [("A", m, 5.0, "USD_thousands"), ("A", x, 5000.0, "USD"), ("A", p, 9.0, "USD_thousands"),      # the third stands alone
            ("B", m, 1000.0, "USD"), ("B", x, 1004.0, "USD"), ("B", p, 1008.0, "USD"),                     # the ends differ too much
            ("C", m, 1.0, "pounds"), ("C", x, 2.0, "USD"), ("C", p, 2.0, "USD"),                           # unknown unit
            ("D", m, 1.0, "USD"), ("D", x, 2.0, "USD"), ("D", p, 3.0, "USD"), ("E", m, 1.0, "USD"), ("E", x, 1.0, "USD")]
    facts = spark.createDataFrame([_fact(2025, n, v, method, unit=u) for n, method, v, u in rows], FACT_SCHEMA)
    scales = spark.createDataFrame([("USD", "USD", 1.0), ("USD_thousands", "USD", 1000.0)], "unit STRING, base_unit STRING, factor DOUBLE")
    got = {r.metric_name: (r.n_agreeing_pairs, r.odd_method, r.settled_method, r.settled_value, r.base_unit)
           for r in rec.arbitrate_sources(facts, scales).collect()}
    assert got == {"A": (1, p, m, 5000.0, "USD"), "B": (2, None, m, 1000.0, "USD"), "C": (1, m, x, 2.0, "USD"), "D": (0, None, None, None, None)}


def test_restated_year_is_stable_and_alone(spark, scratch):
    rows = [batch(1, 1, "Cash", 1.0, raw_id=1, when=ts(2026, 1, 1)), batch(2, 1, "Cash", 2.0, raw_id=2, when=ts(2026, 1, 2)),
            batch(3, 1, "Debt", 5.0, raw_id=1, when=ts(2026, 1, 1)), batch(4, 1, "Debt", 5.0, raw_id=2, when=ts(2026, 1, 2)),
            batch(5, 1, "Cash", 7.0, raw_id=1, year=2024, when=ts(2026, 1, 1)), batch(6, 1, "Cash", 8.0, raw_id=2, year=2024, when=ts(2026, 1, 2))]
    inputs, store = _inputs(spark, rows), Store(spark, f"{scratch}/store")
    loading.load_candidates(store, loading.batch_candidates(*inputs), 1)
    for run in (2, 3):
        loading.restate_year(store, fact_ops.fact_versions(*inputs), 2025, run)
        got = {(r.fiscal_year, r.metric_name): (r.metric_value, r.old_value, r.raw_id) for r in loading.current_facts(store).collect()}
        assert got == {(2025, "Cash"): (2.0, 1.0, 2), (2025, "Debt"): (5.0, 5.0, 2), (2024, "Cash"): (7.0, 7.0, 1)}
        assert store.read("restated_facts").count() == 2


def test_one_expression_finds_exactly_the_damaged_words():
    """Against a look-up of every word."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abAB") for _ in range(rng.randrange(1, 5)))
    for _ in range(40):
        fixes, guards = {word(): "x" for _ in range(rng.randrange(1, 25))} | {"né": "x"}, [word().lower() for _ in range(6)]
        pattern = re.compile(text.damaged_words_pattern(fixes, guards).replace(r"\p{L}\p{N}_", r"\w"))
        words = [word() for _ in range(200)]
        expected = [w for w in words if w in fixes or (w.lower() in fixes and w.lower() not in guards)]
        assert pattern.findall(" ".join(words)) == expected
    assert text.damaged_words_pattern({}, []) is None


def test_learned_rules_gain_lines(spark, scratch):
    """The made-up filings have a damaged word and a label that no rule table knows."""
    aliases = [(1, "Net sales", "NetSales")]
    body = "Net sales 100 90\nProt for the year 40 30\nTotal prot 7 6"
    docs = [filing(k, body, company_id=k) for k in (1, 2, 3)] + [filing(9, "profit for the year", source_type="sec_10k_htm", company_id=9)]
    facts = [batch(k, k, "NetIncome", 40.0, raw_id=k) for k in (1, 2, 3)]
    tables = {"filings": (docs, FILINGS_SCHEMA), "fact_batches": (facts, BATCH_SCHEMA),
              "issuers": ([issuer(k, f"T{k}") for k in (1, 2, 3)], ISSUER_SCHEMA), "ligature_fixes": ([("o", "o")], "damaged STRING, repaired STRING"),
              "guard_words": ([], "word STRING"), "label_aliases": (aliases, "position INT, label STRING, metric_name STRING")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/{name}.parquet")
    store = Store(spark, f"{scratch}/store")
    got = jobs.extract_with_learned_rules_job(spark, f"{scratch}/in", store).collect()
    assert {tuple(r) for r in got} == {(k, 2, "Profit for the year", "NetIncome", 40.0, 30.0) for k in (1, 2, 3)}
    assert {r.damaged for r in store.read("ligature_fixes").collect()} == {"o", "prot"}
    assert [tuple(r) for r in store.read("label_aliases").orderBy("position").collect()] == [*aliases, (2, "Profit for the year", "NetIncome")]


def test_amended_filing_lists_changed_figures_only(spark):
    figures = [(1, 1, "Cash", 5.0, 4.0), (1, 2, "Cash", 99.0, 99.0), (1, 3, "Debt", 1.0, None), (2, 1, "Cash", 6.0, 4.0), (3, 1, "Cash", 6.0, 4.0)]
    documents = [(k, 1, "u", ts(2026, 1, k)) for k in (1, 2, 3)]
    got = text.compare_amended_filings(
        spark.createDataFrame(figures, "raw_id BIGINT, line_no INT, metric_name STRING, current_value DOUBLE, prior_value DOUBLE"),
        spark.createDataFrame(documents, "raw_id BIGINT, company_id BIGINT, source_url STRING, retrieved_at TIMESTAMP")).collect()
    assert {(r.raw_id, r.previous_raw_id, r.metric_name, r.column_year, r.old_value, r.new_value, r.pct_difference) for r in got} == {
        (2, 1, "Cash", "current", 5.0, 6.0, 20.0), (2, 1, "Debt", "current", 1.0, None, None), (2, 1, "Debt", "prior", None, None, None)}


def test_counts_of_all_runs_equal_the_load(spark):
    base = scale_dir("sf0.001")
    total = loading.load_run_counts(spark, base).agg(*[F.sum(c) for c in ("n_rows", "n_inserted")]).first()
    assert tuple(total) == (table(spark, base, "fact_batches").count(), queries.load_facts(spark, base).count())
