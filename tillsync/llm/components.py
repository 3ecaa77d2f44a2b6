"""Connected components of a graph that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.sources.storage import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (columns ``a`` and ``b``): the
    smallest node it is connected to, itself included.

    Edges are turned in alternation towards the smallest neighbour of their ends until
    every component is a star around its smallest node. Each step is an aggregate that
    combines before its shuffle and a join back, so a node with very many links never
    lies in one task. Each round is written to the shared folder.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    before = None
    while True:
        # Larger neighbours of a node move to its smallest neighbour.
        both = edges.select("hi", "lo").union(edges.select(F.col("lo"), F.col("hi"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        up = both.filter("other >= node").join(least, "node").select(F.col("other").alias("hi"), F.col("m").alias("lo"))
        up = up.filter("hi != lo").distinct()
        # Then the smaller neighbours, and the node itself.
        least = up.groupBy("hi").agg(F.min("lo").alias("m"))
        down = up.join(least, "hi").select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("m").alias("lo"))
        edges = cut_lineage(down.filter("hi != lo").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("lo").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
