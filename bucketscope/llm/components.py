"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketscope.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``, both long) with the smallest node it is connected to.

    Returns ``node`` and ``component``; a table without links gives none. In each round every node joins
    its neighbour with the lowest hash, and the links are redrawn between the groups, until none are left.
    Hashes are in no order along a chain, so the rounds grow with the logarithm of the longest chain, and
    only minima are grouped, so a node may have any number of links.
    """
    links = written(links.select("a", "b").distinct(), "links")
    labels = None
    while labels is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        both = both.union(both.select("a", "a"))
        nearest = F.min(F.struct(F.xxhash64("b"), "b")).getField("b")
        joined = written(both.groupBy(F.col("a").alias("group")).agg(nearest.alias("next")), "groups")
        if labels is None:
            labels = joined.select(F.col("group").alias("node"), F.col("next").alias("group"))
        else:
            labels = labels.join(joined, "group", "left").select("node", F.coalesce("next", "group").alias("group"))
        ends = links.join(joined.toDF("a", "to_a"), "a").join(joined.toDF("b", "to_b"), "b")
        links = written(ends.where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    labels = written(labels, "labels")
    return labels.join(labels.groupBy("group").agg(F.min("node").alias("component")), "group").select("node", "component")
