"""Cross-source reconciliation of loaded facts.

A metric key holds at most one loaded fact per extraction method, so every
per-key question here is answered by a hash aggregate (or a window over the
metric key) whose groups hold at most three rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recontab import schemas
from recontab.functions import exprs
from recontab.operators.as_of import as_of_join


def _value_col(method: str) -> str:
    return f"v_{method}"


def method_values(facts: DataFrame, methods=schemas.METHODS, extra: tuple = ()) -> DataFrame:
    """One row per metric key with each method's value as a column
    (``v_manual``, ...), plus ``<col>_<method>`` for every column in ``extra``."""
    aggs = []
    for m in methods:
        is_m = F.col("extraction_method") == m
        aggs.append(F.max(F.when(is_m, F.col("metric_value"))).alias(_value_col(m)))
        for c in extra:
            aggs.append(F.max(F.when(is_m, F.col(c))).alias(f"{c}_{m}"))
        aggs.append(F.max(is_m).alias(f"has_{m}"))
    return facts.groupBy(*schemas.METRIC_KEY).agg(*aggs)


def _ranked_sources(value_of) -> F.Column:
    """Array of (extraction_method, metric_value) present, in rank order."""
    items = [F.struct(F.lit(m).alias("extraction_method"), value_of(m).alias("metric_value"))
             for m in schemas.METHODS]
    return F.filter(F.array(*items), lambda s: s["metric_value"].isNotNull())


def multi_source_metrics(facts: DataFrame) -> DataFrame:
    """Metric keys reported by two or more methods, with all their values."""
    pivot = method_values(facts)
    return (pivot.select(*schemas.METRIC_KEY,
                         _ranked_sources(lambda m: F.col(_value_col(m))).alias("sources"))
            .withColumn("n_sources", F.size("sources"))
            .where("n_sources >= 2"))


def pair_first_sources(facts: DataFrame) -> DataFrame:
    """The two best-ranked methods of each multi-source metric key."""
    srcs = multi_source_metrics(facts)
    return srcs.select(*schemas.METRIC_KEY,
                       F.col("sources")[0]["extraction_method"].alias("value_source_a"),
                       F.col("sources")[0]["metric_value"].alias("value_a"),
                       F.col("sources")[1]["extraction_method"].alias("value_source_b"),
                       F.col("sources")[1]["metric_value"].alias("value_b"))


def classify(pairs: DataFrame, tolerance_pct: float = schemas.DEFAULT_TOLERANCE_PCT,
             a: str = "value_a", b: str = "value_b") -> DataFrame:
    """Add ``pct_difference`` and ``status``."""
    return (pairs.withColumn("pct_difference", exprs.pct_difference(a, b))
            .withColumn("status", exprs.comparison_status(a, b, tolerance_pct)))


def pair_named_sources(facts: DataFrame, a: str = "manual", b: str = "pdf_table",
                       outer: bool = True, fiscal_year: int | None = None) -> DataFrame:
    """Values of methods a and b per metric key.  Outer mode keeps keys where
    only one side exists; inner mode needs both."""
    rows = facts.where(F.col("extraction_method").isin(a, b))
    if fiscal_year is not None:
        rows = rows.where(F.col("fiscal_year") == fiscal_year)
    pivot = method_values(rows, methods=(a, b))
    keep = (F.col(f"has_{a}") | F.col(f"has_{b}")) if outer else (F.col(f"has_{a}") & F.col(f"has_{b}"))
    return pivot.where(keep).select(*schemas.METRIC_KEY,
                                    F.col(_value_col(a)).alias("value_a"),
                                    F.col(_value_col(b)).alias("value_b"))


def reconcile(facts: DataFrame, a: str = "manual", b: str = "xbrl_api",
              tolerance_pct: float = schemas.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """Compare methods a and b per metric key; units are not compared."""
    return classify(pair_named_sources(facts, a, b, outer=True), tolerance_pct)


def validation_log_rows(facts: DataFrame, run_id: int, checked_at: str,
                        tolerance_pct: float = schemas.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """One run's comparison log rows: every multi-source metric key."""
    pairs = classify(pair_first_sources(facts), tolerance_pct)
    return pairs.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        *schemas.METRIC_KEY,
        "value_source_a", "value_a", "value_source_b", "value_b", "pct_difference", "status",
        exprs.ts_literal(checked_at).alias("checked_at"),
        F.format_string("%s vs %s", "value_source_a", "value_source_b").alias("notes"),
    )


def with_first_pair_status(facts: DataFrame,
                           tolerance_pct: float = schemas.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """Every loaded fact with ``validation_status`` from the comparison of its
    metric key's first two sources.  One window over the metric key: one shuffle, no join."""
    w = Window.partitionBy(*schemas.METRIC_KEY)
    values = {m: F.max(F.when(F.col("extraction_method") == m, F.col("metric_value"))).over(w)
              for m in schemas.METHODS}
    srcs = _ranked_sources(lambda m: values[m])
    out = facts.withColumn("_srcs", srcs)
    a = F.col("_srcs")[0]["metric_value"]
    b = F.col("_srcs")[1]["metric_value"]
    status = F.when(F.size("_srcs") >= 2,
                    exprs.status_from_comparison(exprs.comparison_status(a, b, tolerance_pct))
                    ).otherwise(F.lit(schemas.UNVALIDATED))
    return out.withColumn("validation_status", status).drop("_srcs")


def propagate_status(facts: DataFrame, tolerance_pct: float = schemas.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    return with_first_pair_status(facts, tolerance_pct).select(*schemas.FACT_KEY, "validation_status")


def latest_comparisons(log: DataFrame, order: tuple[str, ...] = ("checked_at", "validation_id")) -> DataFrame:
    """Per metric key, ``order`` and status of the newest logged comparison by ``order``."""
    newest = F.max(F.struct(*order, "status")).alias("_latest")
    return log.groupBy(*schemas.METRIC_KEY).agg(newest).select(*schemas.METRIC_KEY, "_latest.*")


def propagate_status_binary(facts: DataFrame, log: DataFrame) -> DataFrame:
    """Status from the latest logged comparison of each key: match is
    validated, anything else suspicious; facts retrieved after the check, or
    of unchecked keys, stay unvalidated."""
    latest = latest_comparisons(log)
    joined = facts.join(latest, list(schemas.METRIC_KEY), "left")
    applies = F.col("checked_at").isNotNull() & (F.col("retrieved_at") <= F.col("checked_at"))
    return joined.select(*schemas.FACT_KEY,
                         F.when(applies, exprs.binary_status("status"))
                         .otherwise(F.lit(schemas.UNVALIDATED)).alias("validation_status"))


def preferred_facts(facts: DataFrame, tolerance_pct: float = schemas.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """One value and status per metric key: the best-ranked method's fact, judged by the key's
    first two sources.  The methods' values are numbers, so a hash aggregate finds them without a sort."""
    def of_best(what) -> F.Column:
        best = F
        for m in schemas.METHODS:  # in order of rank
            best = best.when(F.col(f"has_{m}"), what(m))
        return best

    value = lambda m: F.col(_value_col(m))
    srcs = _ranked_sources(value)
    status = F.when(F.size(srcs) >= 2, exprs.status_from_comparison(
        exprs.comparison_status(srcs[0]["metric_value"], srcs[1]["metric_value"], tolerance_pct))).otherwise(schemas.UNVALIDATED)
    return method_values(facts).where(" or ".join(f"has_{m}" for m in schemas.METHODS)).select(
        *schemas.METRIC_KEY, of_best(F.lit).alias("extraction_method"), of_best(value).alias("metric_value"),
        status.alias("validation_status"))


def normalize_units(facts: DataFrame, scales: DataFrame) -> DataFrame:
    """Each value in its base unit; unknown units and foreign currencies flagged."""
    from recontab.sources.tables import broadcast_if_small
    s = broadcast_if_small(scales.select("unit", "base_unit", "factor"))
    joined = facts.join(s, "unit", "left")
    return joined.select(*schemas.FACT_KEY,
                         (F.col("metric_value") * F.col("factor")).alias("base_value"),
                         "base_unit",
                         F.col("factor").isNotNull().alias("unit_known"),
                         (F.coalesce(F.col("currency"), F.lit("")) == schemas.DEFAULT_CURRENCY).alias("currency_ok"),
                         "metric_value", "unit", "currency")


def reconcile_normalized(facts: DataFrame, scales: DataFrame, a: str = "manual", b: str = "xbrl_api",
                         tolerance_pct: float = schemas.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """Reconcile a against b in base units; known but different base units
    are a unit conflict rather than a difference."""
    norm = (normalize_units(facts, scales).where(F.col("extraction_method").isin(a, b))
            .withColumn("metric_value", F.col("base_value")))
    pivot = method_values(norm, methods=(a, b), extra=("base_unit",))
    va, vb = F.col(_value_col(a)), F.col(_value_col(b))
    ua, ub = F.col(f"base_unit_{a}"), F.col(f"base_unit_{b}")
    conflict = ua.isNotNull() & ub.isNotNull() & (ua != ub)
    rows = pivot.where(F.col(f"has_{a}") | F.col(f"has_{b}"))
    return rows.select(
        *schemas.METRIC_KEY, va.alias("value_a"), vb.alias("value_b"),
        F.when(conflict, F.lit(None).cast("double")).otherwise(exprs.pct_difference(va, vb)).alias("pct_difference"),
        F.when(conflict, F.lit("unit_conflict")).otherwise(exprs.comparison_status(va, vb, tolerance_pct)).alias("status"))


def arbitrate_sources(facts: DataFrame, scales: DataFrame, tolerance_pct: float = schemas.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """For figures that all three methods report: which agree in base units, which one stands
    alone against two that agree, and the value of the best-ranked method with support."""
    norm = normalize_units(facts, scales).withColumn("metric_value", F.col("base_value"))
    rows = method_values(norm, extra=("base_unit",)).where(" and ".join(f"has_{m}" for m in schemas.METHODS))
    value, unit = (lambda m: F.col(_value_col(m))), (lambda m: F.col(f"base_unit_{m}"))

    def agree(a: str, b: str) -> F.Column:
        close = exprs.comparison_status(value(a), value(b), tolerance_pct).isin("match", "minor_diff")
        return F.coalesce((unit(a) == unit(b)) & close, F.lit(False))

    pairs = {pair: agree(*pair) for pair in combinations(schemas.METHODS, 2)}
    n = sum((p.cast("int") for p in pairs.values()), F.lit(0))
    alone = F.coalesce(*[F.when(p, next(m for m in schemas.METHODS if m not in pair)) for pair, p in pairs.items()])
    settled = F.coalesce(*[F.when(p, pair[0]) for pair, p in pairs.items()])  # pairs are in order of rank
    of_settled = lambda what: F.coalesce(*[F.when(F.col("settled_method") == m, what(m)) for m in schemas.METHODS])
    return (rows.withColumn("settled_method", settled).select(
        *schemas.METRIC_KEY, n.alias("n_agreeing_pairs"), F.when(n == 1, alone).alias("odd_method"), "settled_method",
        of_settled(value).alias("settled_value"), of_settled(unit).alias("base_unit")))


def replay_comparisons(log: DataFrame, valid: DataFrame) -> DataFrame:
    """Each logged comparison with the figures that were known when it was made: per side, the
    valid incoming row of that method with the latest retrieval up to then."""
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"value_source_{s}").alias("extraction_method")) for s in "ab"])
    probes = log.select("validation_id", "status", "checked_at", *schemas.METRIC_KEY, F.explode(sides).alias("s")).select(
        "validation_id", "status", "checked_at", *schemas.METRIC_KEY, "s.*")
    found = as_of_join(probes, valid, schemas.FACT_KEY, "checked_at", "retrieved_at", "ingest_seq", ("metric_value", "raw_id"))
    side = lambda s, c: F.max(F.when(F.col("side") == s, F.col(f"latest.{c}")))
    both = found.groupBy("validation_id").agg(
        side("a", "metric_value").alias("known_a"), side("a", "raw_id").alias("raw_id_a"), side("b", "metric_value").alias("known_b"),
        side("b", "raw_id").alias("raw_id_b"), F.first("status").alias("status"))
    return (both.withColumn("replayed_status", exprs.comparison_status("known_a", "known_b"))
            .withColumn("reproduced", F.col("replayed_status") == F.col("status")))


def status_by_sector(reconciled: DataFrame, issuers: DataFrame) -> DataFrame:
    sectors = issuers.select("company_id", "sector")
    return (reconciled.join(sectors, "company_id", "left")
            .groupBy("sector", "status").agg(F.count(F.lit(1)).alias("n")))


def method_coverage(facts: DataFrame) -> DataFrame:
    """Per issuer and year (period FY), metrics per method and how many are
    reported by two or more methods."""
    fy = facts.where(F.col("fiscal_period") == "FY")
    per_metric = fy.groupBy("company_id", "fiscal_year", "metric_name").agg(
        *[F.max(F.col("extraction_method") == m).cast("int").alias(f"_{m}") for m in schemas.METHODS])
    n_methods = sum((F.col(f"_{m}") for m in schemas.METHODS), F.lit(0))
    return per_metric.groupBy("company_id", "fiscal_year").agg(
        F.sum("_manual").cast("bigint").alias("n_manual"),
        F.sum("_xbrl_api").cast("bigint").alias("n_xbrl"),
        F.sum("_pdf_table").cast("bigint").alias("n_pdf"),
        F.count_if(n_methods >= 2).alias("n_multi"))
