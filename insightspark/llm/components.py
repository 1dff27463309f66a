"""Connected components of a graph of links, by rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightspark.llm.fragments import store


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours of each node at the least of them: larger ones, or the node and smaller ones."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else edges
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    turned = both.join(least, "u")
    if large:
        return turned.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    turned = turned.select(F.col("v").alias("u"), F.col("least").alias("v"))
    return turned.unionByName(least.select("u", F.col("least").alias("v")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and the least node it is connected with, for links between ``a`` and ``b``.

    Links in both directions, repeated links and links of a node to itself do no harm.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    edges, before = store(edges, "edges"), None
    while True:
        now = edges.select(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            break
        before = now
        edges = store(_star(_star(edges, large=True).where("u != v").distinct(), large=False).where("u != v").distinct(), "edges")
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
