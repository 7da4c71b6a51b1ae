"""Approximate aggregates for questions where a bounded error is enough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRIC_KEY_PARTS = ("fiscal_year", "fiscal_period", "metric_name")


def approx_distinct_metric_keys(batches: DataFrame, log2_size: int = 14) -> DataFrame:
    """Distinct (year, period, metric) per issuer, null parts counted as
    values, from one theta sketch per issuer.  It is exact up to 2^log2_size
    keys and has a relative standard error of about 2^(-log2_size / 2) beyond."""
    key = F.to_json(F.struct(*METRIC_KEY_PARTS))
    return batches.groupBy("company_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(key, log2_size)).cast("bigint").alias("n_keys_est"))


def approx_difference_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of percent differences per source pair; the
    rank error is at most n / accuracy."""
    rows = log.where(F.col("pct_difference").isNotNull())
    q = F.percentile_approx("pct_difference", [0.5, 0.95], accuracy)
    return (rows.groupBy("value_source_a", "value_source_b")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("value_source_a", "value_source_b", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))
