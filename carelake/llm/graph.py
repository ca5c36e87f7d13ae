"""Connected components of a link table by alternating star contractions.

Each pass ties every node to the smallest id in its neighbourhood; the number of passes grows
with the logarithm of a component's size. Only Spark holds links and components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import settled


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    rest = edges.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return low.select("a", F.col("low").alias("b")).union(rest)


def components(links: DataFrame) -> DataFrame:
    """Links (a, b) in any direction to one row (node, component) per node that has a link.

    ``component`` is the smallest id that links reach from ``node``. Links with a null end and
    links of a node to itself are ignored; an empty table gives an empty table.
    """
    edges = settled(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = settled(_small_star(_large_star(edges)).where("a != b").distinct())
    tied = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return tied.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
