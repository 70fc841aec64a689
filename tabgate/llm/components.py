"""Connected components of a graph of any size, by alternating star operations.

Every round links the neighbours of each node to the smallest of them, first
the larger neighbours and then the smaller ones, until only stars around the
smallest nodes are left. A node's neighbours are never gathered: each operation
is an aggregate and a join, and every round's links are written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgate.llm.columns import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    larger = both.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(least, "high").where("low > root").select("low", "root")
    return least.union(moved).toDF("high", "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges`, a table of two columns of one type.

    The component is its smallest node. Edges may repeat and may have either
    direction; edges with a null are left out.
    """
    a, b = (F.col(name) for name in edges.columns)
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull())
    links, mark = stored(links.distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        links, mark = stored(_small_star(_large_star(links.where("high > low"))), "links"), now
    return links.union(links.select("low", "low")).toDF("node", "component").distinct()
