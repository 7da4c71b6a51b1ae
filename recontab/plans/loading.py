"""Loading of candidate facts into the fact store, with counts.

Candidates come from load batches, press releases and API documents, all in one
layout.  One pass checks them, keeps the first valid one of each fact key and writes
the result once, parted by outcome.  ``observe`` counts the rows while they are
written.  New facts and rejected rows then go to their own tables from there, so the
input is scanned and checked only once.

The fact table is stored by fiscal year.  Whether a fact is known already is looked
up only in the years that the candidates cover.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recontab import schemas
from recontab.functions import exprs
from recontab.operators import documents as docs_ops
from recontab.operators import facts as fact_ops
from recontab.operators import quality, reconcile as rec, reports
from recontab.plans.store import Store, new_store_root
from recontab.sources import api_documents, releases
from recontab.sources.tables import table

# What a candidate brings along besides its fact key.  Candidates are taken in the order
# of ``at`` (null first), then ``seq``.
PAYLOAD = ("metric_value", "unit", "currency", "raw_id", "ingest_seq", "line_id", "retrieved_at")
REJECTION = ("stage", "error_type", "error_message", "context_json")


@dataclass(frozen=True)
class LoadCounts:
    """What became of the candidates of one load."""
    n_rows: int
    n_inserted: int
    n_duplicate: int
    n_rejected: int


def _context(columns: list[str], violations: str = "violations") -> Column:
    return F.to_json(F.struct(*columns, violations), {"ignoreNullFields": "false"})


def batch_candidates(batches: DataFrame, issuers: DataFrame, filings: DataFrame) -> DataFrame:
    """Rows of load batches in the order of their ``ingest_seq``."""
    flagged = fact_ops.with_validity(batches, issuers, filings)
    message = F.concat(F.lit("rejected fact row: "), F.array_join("violations", ", "))
    return flagged.select(
        *schemas.FACT_KEY, *[c for c in PAYLOAD if c != "line_id"], F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast("timestamp").alias("at"), F.col("ingest_seq").alias("seq"), F.lit("validation").alias("stage"),
        F.col("first_error").alias("error_type"), F.when(~F.col("is_valid"), message).alias("error_message"),
        F.when(~F.col("is_valid"), _context(batches.columns)).alias("context_json"))


def _checked(candidates: DataFrame, issuers: DataFrame, failing: Column) -> DataFrame:
    """Candidates from source files: ``failing`` lists cells that did not parse, and the rest
    needs a known issuer and no nulls.  Empty text is a value."""
    known = issuers.select("company_id").where("company_id is not null").distinct().withColumn("known", F.lit(True))
    rows = candidates.withColumn("failing", failing).join(known, "company_id", "left")
    needed = ("fiscal_period", "metric_name", "unit", "metric_value")
    broken = F.array_compact(F.array(F.when(F.col("known").isNull(), "unknown_company"),
                                     *[F.when(F.col(c).isNull(), f"null_{c}") for c in needed]))
    unread = F.size("failing") > 0
    rows = rows.withColumn("violations", F.when(unread, F.col("failing")).otherwise(broken))
    rejected = F.size("violations") > 0
    shown = [c for c in candidates.columns if c not in ("at", "seq")]
    return rows.select(
        *schemas.FACT_KEY, *PAYLOAD, "at", "seq", F.when(unread, "parsing").otherwise("validation").alias("stage"),
        F.when(unread, "ParseError").when(rejected, F.col("violations")[0]).alias("error_type"),
        F.when(rejected, F.concat(F.when(unread, "unreadable cells: ").otherwise("rejected figure: "),
                                  F.array_join("violations", ", "))).alias("error_message"),
        F.when(rejected, _context(shown)).alias("context_json"))


def release_candidates(rows: DataFrame, issuers: DataFrame) -> DataFrame:
    """Press-release lines in the order of their numbers."""
    parsed = releases.parsed_lines(rows)
    none = lambda kind: F.lit(None).cast(kind)
    return _checked(parsed.select(
        *schemas.FACT_KEY, "metric_value", "unit", "currency", none("bigint").alias("raw_id"), none("bigint").alias("ingest_seq"),
        "line_id", none("timestamp").alias("retrieved_at"), none("timestamp").alias("at"), F.col("line_id").alias("seq"),
        "failing_columns"), issuers, F.col("failing_columns"))


def api_candidates(filings: DataFrame, rules: DataFrame, issuers: DataFrame) -> DataFrame:
    """Figures of API documents in the order in which these were retrieved."""
    times = filings.where(F.col("source_type") == api_documents.API_SOURCE_TYPE).select("raw_id", "retrieved_at")
    none = F.lit(None).cast("bigint")
    facts = api_documents.facts_from_map(filings, rules).join(times, "raw_id")
    return _checked(facts.select(*schemas.FACT_KEY, "metric_value", "unit", "currency", "raw_id", none.alias("ingest_seq"),
                                 none.alias("line_id"), "retrieved_at", F.col("retrieved_at").alias("at"),
                                 F.col("raw_id").alias("seq")), issuers, exprs.string_array([]))


def load_candidates(store: Store, candidates: DataFrame, run_id: int) -> LoadCounts:
    """Append new facts and rejected rows to their tables, and count all candidates.

    The counts are observed above the aggregate, in the tasks that write.  Those run once
    each for the result, while tasks below a shuffle may run again when an executor is lost."""
    rejected = F.col("error_type").isNotNull()
    first = F.min(F.struct("at", "seq", *PAYLOAD, *REJECTION)).alias("first")
    kept = (exprs.group_by_hash(candidates.withColumn("own", F.when(rejected, F.struct("at", "seq"))), *schemas.FACT_KEY, "own")
            .agg(first, F.count(F.lit(1)).alias("n"))
            .select(*schemas.FACT_KEY, "first.*", "n", F.when(F.col("own").isNull(), "valid").otherwise("rejected").alias("outcome")))
    valid, seen = F.col("outcome") == "valid", Observation()
    name = f"candidates/run={run_id}/{uuid.uuid4().hex}"
    store.write_once(name, kept.observe(
        seen, F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(~valid, F.col("n"))), F.lit(0)).alias("rejected"),
        F.min(F.when(valid, F.col("fiscal_year"))).alias("first_year"),
        F.max(F.when(valid, F.col("fiscal_year"))).alias("last_year")), "outcome")
    staged = store.spark.read.schema(kept.schema).parquet(store.path(name))
    errors = staged.where(~valid).withColumn("run_id", F.lit(run_id))
    store.append("errors", errors)
    facts = fact_ops.apply_fact_defaults(staged.where(valid))
    n, years = seen.get, (seen.get.get("first_year"), seen.get.get("last_year"))
    inserted = append_new_facts(store, facts, run_id, years)
    rows, bad = n.get("rows", 0), n.get("rejected", 0)
    counts = LoadCounts(rows, inserted, rows - bad - inserted, bad)
    store.append("load_counts", store.spark.createDataFrame([(run_id, *asdict(counts).values())], store.schema("load_counts")))
    return counts


def append_new_facts(store: Store, candidates: DataFrame, run_id: int, years: tuple = (None, None)) -> int:
    """Append candidate facts whose fact key is not stored yet, and count them.  Only the
    stored facts of ``years`` (first, last) are read, if given."""
    known = store.read("facts").select(*schemas.FACT_KEY)
    if years[0] is not None:
        known = known.where(F.col("fiscal_year").between(*years))
    new = candidates.join(known, list(schemas.FACT_KEY), "left_anti").withColumn("run_id", F.lit(run_id))
    added = Observation()
    store.append("facts", new.hint("rebalance", "fiscal_year").observe(added, F.count(F.lit(1)).alias("n")))
    return added.get.get("n", 0)


# Loads that are run on their own ---------------------------------------------

def load_facts(spark: SparkSession, base: str) -> DataFrame:
    """Load the incoming batches into a new fact store.  The store also holds the rejected rows
    with their reasons (``errors``) and how many rows were inserted, duplicate and rejected
    (``load_counts``)."""
    store = Store(spark, new_store_root(spark, "facts"))
    load_candidates(store, batch_candidates(*(table(spark, base, n) for n in ("fact_batches", "issuers", "filings"))), 1)
    return store.read("facts").select(*schemas.FACT_COLUMNS)


def scan_facts_csv(spark: SparkSession, base: str) -> DataFrame:
    """Parse press-release lines.  Those that don't parse are stored with the failing columns."""
    store = Store(spark, new_store_root(spark, "releases"))
    return scan_releases(store, table(spark, base, "release_rows"))


def scan_releases(store: Store, rows: DataFrame) -> DataFrame:
    """Write all lines once, parted by whether they parse, and read back those that do."""
    parsed = releases.parsed_lines(rows).withColumn("parses", F.size("failing_columns") == 0)
    store.write_once("release_lines", parsed, "parses")
    lines = store.spark.read.schema(parsed.schema).parquet(store.path("release_lines"))
    return lines.where("parses").select(*releases.FACT_COLUMNS)


def log_comparisons(store: Store, run_id: int, checked_at: str,
                    tolerance_pct: float = schemas.DEFAULT_TOLERANCE_PCT) -> None:
    """One log row per multi-source metric key of the stored facts."""
    log_rows(store, rec.validation_log_rows(store.read("facts"), run_id, checked_at, tolerance_pct), run_id)


def log_rows(store: Store, rows: DataFrame, run_id: int) -> None:
    """Append a run's comparisons under ids that depend on their run and key only, and bring the
    stored view of current comparisons up to date."""
    ident = F.xxhash64(F.col("run_id"), *schemas.METRIC_KEY, "value_source_a", "value_source_b")
    store.append("comparisons", rows.withColumn("validation_id", ident))
    present = store.read("current_comparisons")
    last = present.agg(F.max("generation")).first()[0] or 0
    added = store.read("comparisons").where(F.col("run_id") == run_id).select(*present.drop("generation").columns)
    newest = reports.distinct_validations(present.where(F.col("generation") == last).drop("generation").unionByName(added))
    store.append("current_comparisons", newest.withColumn("generation", F.lit(last + 1)))


def current_comparisons(store: Store) -> DataFrame:
    """The latest comparison of every figure and source pair, as the last run left it.  Each run
    writes a new generation from the one before and its own rows, never from the whole log."""
    present = store.read("current_comparisons")
    last = present.agg(F.max("generation")).first()[0] or 0
    return present.where(F.col("generation") == last).drop("generation")


def append_validation_log(spark: SparkSession, base: str) -> DataFrame:
    """Load the facts, compare their sources and append the result to the comparison log."""
    store = Store(spark, new_store_root(spark, "validation"))
    load_candidates(store, batch_candidates(*(table(spark, base, n) for n in ("fact_batches", "issuers", "filings"))), 1)
    log_comparisons(store, 1, schemas.DEFAULT_AS_OF)
    return store.read("comparisons").drop("validation_id")


def register_new_documents(store: Store, filings: DataFrame, run_id: int) -> None:
    """Append documents seen for the first time, and map every new fetch to its document
    with a duplicate flag.  Bodies are hashed once, and not again in later runs."""
    hashed = f"hashed_fetches/{uuid.uuid4().hex}"
    new = filings.where(F.col("body").isNotNull()).join(store.read("fetches").select("raw_id"), "raw_id", "left_anti")
    store.write_once(hashed, new.withColumn("content_hash", exprs.content_hash("body")).drop("body"))
    fetches, key = store.read(hashed), list(schemas.DOCUMENT_KEY)
    store.append("documents", docs_ops.new_documents(fetches).join(store.read("documents").select(*key), key, "left_anti")
                 .withColumn("run_id", F.lit(run_id)))
    documents = store.read("documents").select(*key, F.col("raw_id").alias("doc_raw_id"))
    store.append("fetches", fetches.select("raw_id", *key).join(documents, key)
                 .withColumn("was_duplicate", F.col("raw_id") != F.col("doc_raw_id")).withColumn("run_id", F.lit(run_id)))


def register_documents(spark: SparkSession, base: str) -> DataFrame:
    """Register all fetches in a new store, where only first-seen documents are added."""
    store = Store(spark, new_store_root(spark, "documents"))
    register_new_documents(store, table(spark, base, "filings"), 1)
    return store.read("fetches").select("raw_id", "content_hash", "doc_raw_id", "was_duplicate")


def current_facts(store: Store) -> DataFrame:
    """The stored facts with ``old_value``, the value that was loaded first.  Restated ones have
    the value and document of their last restatement."""
    key = list(schemas.FACT_KEY)
    new = store.read("restated_facts").groupBy(*key).agg(
        F.max(F.struct("run_id", "metric_value", "raw_id", "retrieved_at")).alias("new"))
    changed = {c: F.coalesce(F.col(f"new.{c}"), F.col(c)) for c in ("metric_value", "raw_id", "retrieved_at")}
    return store.read("facts").join(new, key, "left").withColumn("old_value", F.col("metric_value")).withColumns(changed).drop("new")


def restate_year(store: Store, versions: DataFrame, fiscal_year: int, run_id: int) -> None:
    """Accept the newest version of each stored fact of one year.  Only that year is read and
    written, and facts that have their newest version already are left alone."""
    facts = current_facts(store).where(F.col("fiscal_year") == fiscal_year).drop("old_value")
    new = fact_ops.restate_facts(facts, versions, fiscal_year)
    before = facts.select(*schemas.FACT_KEY, F.col("raw_id").alias("old_raw_id"), F.col("retrieved_at").alias("old_time"))
    moved = F.col("restated") | (F.col("raw_id") != F.col("old_raw_id")) | (F.col("retrieved_at") != F.col("old_time"))
    store.append("restated_facts", new.join(before, list(schemas.FACT_KEY)).where(moved).withColumn("run_id", F.lit(run_id)))


def restate_fiscal_year(spark: SparkSession, base: str, fiscal_year: int = 2025) -> DataFrame:
    """Load all facts, then accept the restated figures of one year."""
    inputs = [table(spark, base, n) for n in ("fact_batches", "issuers", "filings")]
    store = Store(spark, new_store_root(spark, "restated"))
    load_candidates(store, batch_candidates(*inputs), 1)
    restate_year(store, fact_ops.fact_versions(*inputs), fiscal_year, 2)
    return current_facts(store).select(*schemas.FACT_KEY, "metric_value", "raw_id", "retrieved_at", "old_value").withColumn(
        "restated", F.col("metric_value") != F.col("old_value"))


def load_run_counts(spark: SparkSession, base: str) -> DataFrame:
    """What became of each load run's rows.  The incoming rows are checked and counted in one pass."""
    store = Store(spark, new_store_root(spark, "run-counts"))
    store.write_once("run_groups", fact_ops.run_groups(*(table(spark, base, n) for n in ("fact_batches", "issuers", "filings"))))
    return fact_ops.load_run_counts(store.read("run_groups"))


def plan_refetches(spark: SparkSession, base: str, as_of: str = schemas.DEFAULT_AS_OF) -> DataFrame:
    """What to retrieve next.  The outcome of each fetch is stored first, so the bodies are read once."""
    store = Store(spark, new_store_root(spark, "refetches"))
    store.write_once("fetch_outcomes", quality.fetch_outcomes(table(spark, base, "filings")))
    return quality.plan_refetches(table(spark, base, "issuers"), store.read("fetch_outcomes"), as_of)
