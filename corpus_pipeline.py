"""A training corpus from raw documents, in five stages.

Documents of low quality go first, then toxic ones.  One document of each group of
near duplicates stays.  Documents with benchmark passages go, and the rest is
packed into training sequences.

Each stage takes (spark, docs, folder of the input tables) and works on all that
the stage before kept.  ``docs`` has the columns of the ``documents`` table: doc_id,
text, lang, source and n_chars.  Null and empty texts pass through every stage
that finds no fault with them, and rows with a repeated or null doc_id are
decided one by one.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab.llm import contamination, line_quality, near_duplicates, packing, toxicity
from recontab.llm.storage import numbered, stored, table


def good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose lines read like those of documents labelled good."""
    field = line_quality.train(docs, table(spark, base, "labels", "doc_id", "quality"))
    return line_quality.good_documents(docs, field)


def harmless(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that are not toxic, also when evasive spelling is undone."""
    model = toxicity.letter_model(docs.select("text"))
    scorer = toxicity.train(docs, table(spark, base, "labels", "doc_id", "toxic"), model)
    return toxicity.harmless_documents(docs, model, scorer)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    rows = numbered(docs)
    groups = near_duplicates.group_documents(rows.select("row", "document.doc_id", "document.text"))
    return rows.join(groups.where("not first"), "row", "left_anti").select("document.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item.  Shorter items
    are too common to tell."""
    rows = numbered(docs)
    texts, passages = contamination.find_passages(
        rows.select(F.col("row").alias("id"), "document.text"), table(spark, base, "benchmark", "item_id", "text"))
    passages = passages.where(F.col("end") - F.col("begin") >= contamination.WINDOW)
    found = texts.join(passages, "row", "left_semi").select(F.col("id").alias("row"))
    return rows.join(found, "row", "left_anti").select("document.*")


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of all documents in pieces, each with its place in a training
    sequence of 4096 tokens."""
    return packing.pack(stored(packing.token_pieces(docs, with_ids=True), "token-pieces"))


STAGES = [
    ("quality", good_quality),
    ("toxicity", harmless),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the folder ``base``.  Each
    stage's result is a Parquet table that the next one reads."""
    docs = table(spark, base, "documents", "*")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name)
    return docs
