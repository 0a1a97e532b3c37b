"""Connected components of a large graph, found with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudolabel.llm.storage import Scratch


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns ``a``, ``b``) can reach.

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its smallest neighbour, then its smaller ones. Each component ends as a star around
    its smallest node after a number of rounds that grows with the logarithm of its size.
    Returns ``node`` and ``root`` for every node that can reach a smaller one.
    """
    now = scratch.stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (
            both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        )
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        step = small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b"))
        )
        new = scratch.stored(step.distinct())
        seen = new.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        scratch.drop(now)
        now = new
        if seen == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = seen
