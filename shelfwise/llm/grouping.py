"""Connected components of a link table: a distributed union-find.

Each round points every node at its smallest neighbour (small star) and then
every edge at the parent of its lower end (large star), which halves long
chains like path compression does.  A round is two joins; its result is
written to the shared work folder.  Nodes with very many links are fine: their
links are only ever aggregated or joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import saved


def _ordered(a: str, b: str, edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high <> low").distinct()


def _parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` but the smallest of each component, which is the root."""
    edges, before = saved(_ordered("a", "b", links), "links"), None
    while True:
        check = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if check == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = check
        joined = edges.join(_parents(edges), "high")
        small = _ordered("a", "parent", joined.select(F.explode(F.array("high", "low")).alias("a"), "parent"))
        above = _parents(small).withColumnRenamed("high", "low")
        moved = small.join(above, "low", "left").select("high", F.coalesce("parent", "low").alias("low"))
        edges = saved(moved.distinct(), "links")
