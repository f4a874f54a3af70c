"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.llm.common import settle


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Each linked node with the smallest node of its component: ``node``, ``root``.

    Every round first hangs each node's larger neighbours on its smallest one,
    then its smaller neighbours; the number of rounds grows with the logarithm of
    a component's width. Only minima are gathered per node, so a node with many
    links is reduced before the shuffle. Null nodes take no part.
    """
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        stars = both.join(least, "u").where("v > u and v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = stars.groupBy("u").agg(F.min("v").alias("m"))
        edges = settle(stars.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(least.select("u", "m")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
