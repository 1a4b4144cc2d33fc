"""Connected components of large graphs, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkstore.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (its smallest id) for every id in ``links`` (a, b).

    Each round links the larger neighbours of a node to its smallest one, then does the same for
    the smaller ones, until only stars are left. The number of links never grows, and rounds
    grow with the logarithm of the longest path.
    """
    def both(edges: DataFrame) -> DataFrame:
        return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def least(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
                    .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
        state = now
        around = both(edges)
        large = (around.join(least(around), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        small = large.join(least(large), "a")
        edges = stored(small.select("a", F.col("m").alias("b"))
                       .unionByName(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(),
                       "links")
