"""Connected components of a table of links, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm import tables


def components(links: DataFrame, work: tables.Workspace) -> DataFrame:
    """``node, root`` for every linked node: the root is the least node it reaches.

    ``links`` has the columns ``a`` and ``b``. Each round ties the larger
    neighbours of a node, then its smaller ones, to the least of them; this ends
    in one star per component after about as many rounds as the logarithm of the
    number of nodes. A node with many links is summed up map-side first.
    """
    links = work.store(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = work.store(both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "large-stars")
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        linked = links.join(least, "a")
        links = work.store(linked.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(
            least.select("a", F.col("m").alias("b"))).distinct(), "small-stars")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return work.store(links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots), "components")
