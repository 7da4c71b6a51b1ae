"""Approximate counts and quantiles against exact brute-force answers, and
label learning against a recount in Python."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from fixtures import BATCH_SCHEMA
from recontab.operators import sketches
from recontab.operators import text as text_ops
from recontab.plans import queries
from recontab.sources.tables import table


def exact_distinct_keys(batches):
    keys = defaultdict(set)
    for r in batches.select("company_id", *sketches.METRIC_KEY_PARTS).collect():
        keys[r["company_id"]].add(tuple(r[c] for c in sketches.METRIC_KEY_PARTS))
    return {c: len(k) for c, k in keys.items()}


def check_distinct_estimates(got, exact):
    assert set(got) == set(exact)
    for company, n in exact.items():
        if n < 100:
            assert got[company] == n, (company, got[company], n)
        elif n >= 1000:
            assert abs(got[company] - n) <= 0.05 * n, (company, got[company], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_keys_on_stored_batches(spark, scale):
    base = scale_dir(scale)
    got = {r["company_id"]: r["n_keys_est"] for r in queries.approx_distinct_metric_keys(spark, base).collect()}
    check_distinct_estimates(got, exact_distinct_keys(table(spark, base, "fact_batches")))


def test_distinct_keys_of_a_large_issuer_and_null_parts(spark):
    # Made-up rows: issuer 1 holds 20,000 keys (each twice), issuer 2 three keys with null parts,
    # and one row has no issuer.
    big = spark.range(40_000).select(
        F.col("id").alias("ingest_seq"), F.lit(1).cast("bigint").alias("run_id"), F.lit(1).cast("bigint").alias("company_id"),
        F.lit(1).cast("bigint").alias("raw_id"), F.floor((F.col("id") % 20_000) / 50).cast("int").alias("fiscal_year"),
        F.lit("FY").alias("fiscal_period"), F.concat(F.lit("m"), (F.col("id") % 50).cast("string")).alias("metric_name"),
        F.lit(1.0).alias("metric_value"), F.lit("USD").alias("unit"), F.lit("USD").alias("currency"),
        F.lit("manual").alias("extraction_method"), F.current_timestamp().alias("retrieved_at"))
    small = spark.createDataFrame([
        (1, 1, 2, 1, None, "FY", "NetSales", 1.0, "USD", "USD", "manual", None),
        (2, 1, 2, 1, None, "FY", "NetSales", 2.0, "USD", "USD", "manual", None),
        (3, 1, 2, 1, 2025, None, "NetSales", 1.0, "USD", "USD", "manual", None),
        (4, 1, 2, 1, 2025, "FY", None, 1.0, "USD", "USD", "manual", None),
        (5, 1, None, 1, 2025, "FY", "Cash", 1.0, "USD", "USD", "manual", None),
    ], BATCH_SCHEMA)
    batches = big.unionByName(small)
    got = {r["company_id"]: r["n_keys_est"] for r in sketches.approx_distinct_metric_keys(batches).collect()}
    exact = exact_distinct_keys(batches)
    assert exact[1] == 20_000 and exact[2] == 3 and exact[None] == 1
    check_distinct_estimates(got, exact)


def test_quantile_ranks_are_within_one_percent(spark):
    log = table(spark, scale_dir("sf0.01"), "comparison_log")
    values = defaultdict(list)
    for r in log.where("pct_difference IS NOT NULL").select("value_source_a", "value_source_b", "pct_difference").collect():
        values[(r[0], r[1])].append(r[2])
    got = sketches.approx_difference_quantiles(log).collect()
    assert {(r["value_source_a"], r["value_source_b"]) for r in got} == set(values)
    for r in got:
        xs = sorted(values[(r["value_source_a"], r["value_source_b"])])
        n = len(xs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v) - 1
            assert lo <= hi, f"{v} is not one of the values"
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1, (q, v, lo, hi, n)


def test_label_votes_match_a_recount(spark):
    base = scale_dir("sf0.01")
    repaired = queries._repaired(spark, base)
    facts = queries.loaded_facts(spark, base)
    got = {(r["label"], r["metric_name"]): (r["n_lines"], r["n_agreeing"], r["known_metric"])
           for r in queries.learn_label_aliases(spark, base).collect()}
    fy = defaultdict(set)
    for r in facts.where("fiscal_period = 'FY'").select("company_id", "fiscal_year", "metric_name", "metric_value").collect():
        fy[(r[0], r[1], r[3])].add(r[2])
    lines = text_ops.candidate_statement_lines(repaired).where("fiscal_year IS NOT NULL").collect()
    n_lines, agree = defaultdict(int), defaultdict(int)
    for ln in lines:
        n_lines[ln["label"]] += 1
        metrics = fy.get((ln["company_id"], ln["fiscal_year"], ln["current_value"]), set()) | \
            fy.get((ln["company_id"], ln["fiscal_year"] - 1, ln["prior_value"]), set())
        for m in metrics:
            agree[(ln["label"], m)] += 1
    known = {r["label"]: r["metric_name"] for r in table(spark, base, "label_aliases").collect()}
    expected = {(lab, m): (n_lines[lab], k, known.get(lab)) for (lab, m), k in agree.items()}
    assert expected and got == expected
