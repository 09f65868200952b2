"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import written


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; root is the component's smallest node.

    Alternates two contractions until the links no longer change: every node
    hands its larger neighbours, then its smaller ones, to the smallest node
    it sees. Links turn into stars around the smallest node in a number of
    rounds that grows with the logarithm of the component's size. Each node's
    smallest neighbour is an aggregate, so no neighbourhood is ever gathered,
    and links never exceed their first number. Self-links and repeats are
    dropped; an empty table gives an empty result.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = written(links, "links")
    before = _digest(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        links = smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").unionByName(
            least.select("a", F.col("m").alias("b"))).distinct()
        links = written(links, "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
