"""Document registration by content hash, and issuer registration."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recontab import schemas
from recontab.functions import exprs


def scan_documents(filings: DataFrame) -> DataFrame:
    """Each fetched document's text with line ends normalised."""
    return filings.select("raw_id", "company_id", "source_type", "fiscal_year",
                          exprs.normalize_newlines("body").alias("text"))


def fingerprint_documents(filings: DataFrame) -> DataFrame:
    return filings.select("raw_id", exprs.content_hash("body").alias("content_hash"))


def hashed_fetches(filings: DataFrame) -> DataFrame:
    """Fetches with a body, hashed where they are read; the body is dropped
    before any shuffle."""
    return (filings.where(F.col("body").isNotNull())
            .select("raw_id", "company_id", "source_url", "retrieved_at",
                    exprs.content_hash("body").alias("content_hash")))


def register_documents(fetches: DataFrame) -> DataFrame:
    """Map each fetch to the first fetch (retrieved_at, then raw_id) of its
    document key.  The first fetch per key is an aggregate with a partial
    step; joining it back is a plain equi-join that adaptive execution splits
    when one key is hot."""
    key = list(schemas.DOCUMENT_KEY)
    first = fetches.groupBy(*key).agg(F.min(F.struct("retrieved_at", "raw_id")).alias("_first"))
    joined = fetches.join(first, key, "inner")
    doc = F.col("_first.raw_id")
    return joined.select("raw_id", "content_hash", doc.alias("doc_raw_id"),
                         (doc != F.col("raw_id")).alias("was_duplicate"),
                         "company_id", "source_url", "retrieved_at")


def new_documents(fetches: DataFrame) -> DataFrame:
    """First fetch (retrieved_at, then raw_id) of each document key, with its metadata."""
    keep = ("source_type", "retrieved_at", "http_status", "local_path", "fiscal_year", "fiscal_period")
    first = F.min(F.struct(F.struct("retrieved_at", "raw_id").alias("_order"), "raw_id", *keep)).alias("_first")
    return fetches.groupBy(*schemas.DOCUMENT_KEY).agg(first).select(*schemas.DOCUMENT_KEY, "_first.*").drop("_order")


def register_companies(issuers: DataFrame) -> DataFrame:
    """One issuer per normalised ticker: earliest added_at (null last), then
    the smallest company_id; later registrations change nothing."""
    winner = F.min(F.struct(F.col("added_at").isNull().alias("_late"), "added_at", "company_id",
                            "company_name", "cik", "sector")).alias("_w")
    return (issuers.withColumn("_ticker", exprs.norm_ticker("ticker")).groupBy("_ticker").agg(winner)
            .select(F.col("_ticker").alias("ticker"), "_w.company_id", "_w.company_name", "_w.cik",
                    "_w.sector", "_w.added_at"))


def issuer_identity_groups(issuers: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Connected components of issuers linked by a shared ticker (trimmed,
    upper-cased) or a shared non-null CIK.

    Each registration is joined to its ticker group and its CIK group (a
    bipartite graph with at most two edges per row, so no pairs are formed).
    Labels propagate as minimum company_id: group label = min over members,
    member label = min over its groups.  Each round then jumps pointers: a
    member takes the label of its label when that is smaller.  A label is
    always a member of the same component, so the result is unchanged, but a
    chain of n links settles in about log n rounds instead of n.  Rounds run
    until nothing changes; lineage is cut with a reliable checkpoint every
    ``checkpoint_every`` rounds.
    """
    nodes = issuers.select("company_id", exprs.norm_ticker("ticker").alias("_t"), "cik")
    edges = (nodes.select("company_id", F.concat(F.lit("t:"), F.col("_t")).alias("group"))
             .unionByName(nodes.where(F.col("cik").isNotNull())
                          .select("company_id", F.concat(F.lit("c:"), F.col("cik")).alias("group")))
             .where(F.col("group").isNotNull()))
    edges = edges.checkpoint()
    labels = nodes.select("company_id", F.col("company_id").alias("label")).checkpoint()
    for i in itertools.count():
        group_label = (edges.join(labels, "company_id").groupBy("group")
                       .agg(F.min("label").alias("glabel")))
        proposed = (edges.join(group_label, "group").groupBy("company_id")
                    .agg(F.min("glabel").alias("proposed")))
        stepped = (labels.join(proposed, "company_id", "left")
                   .select("company_id", F.least("label", F.coalesce("proposed", "label")).alias("label"),
                           (F.coalesce(F.col("proposed"), F.col("label")) < F.col("label")).alias("_changed")))
        label_of_label = stepped.select(F.col("company_id").alias("label"), F.col("label").alias("_jump"))
        new = (stepped.join(label_of_label, "label", "left")
               .select("company_id", F.least("label", F.coalesce("_jump", "label")).alias("label"),
                       (F.col("_changed") | (F.coalesce(F.col("_jump"), F.col("label")) < F.col("label")))
                       .alias("_changed")))
        new = new.checkpoint() if (i + 1) % checkpoint_every == 0 else new
        changed = new.where("_changed").limit(1).count()
        labels = new.select("company_id", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("company_id", F.col("label").alias("group_id"), "group_size")
