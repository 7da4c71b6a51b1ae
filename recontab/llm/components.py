"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recontab.llm.storage import stored


def _lowest(links: DataFrame) -> DataFrame:
    return links.join(links.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "u")


def components(links: DataFrame) -> DataFrame:
    """(u, v) for every node u that is not the smallest of its component v.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to the smallest node that it knows.  Long
    chains shorten by a factor each time, and no step gathers a node's
    neighbours in one place."""
    links = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        down = _lowest(stored(larger, "links"))
        smaller = (down.select("u", F.col("low").alias("v"))
                   .unionByName(down.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))))
        links = stored(smaller.distinct(), "links")
