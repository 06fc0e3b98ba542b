"""Connected components of a link table, by alternating star operations.

Each step links the larger neighbours of every node to its smallest one, then does the same for the smaller
neighbours. The links of a component thus gather around its smallest node within a few steps, however
long its chains are. Only minima are aggregated, so no node's neighbours are ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import cut_lineage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours on one side (all of which are larger, or not) to the node's smallest one."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    moved = joined.where("b > a") if larger else joined.unionByName(least.select("a", F.col("a").alias("b"), "least"))
    return moved.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes but the components' smallest.

    ``links`` has two columns of ids. Repeated links, both directions and links of a node to itself are fine.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    links, before = cut_lineage(links), None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = cut_lineage(_star(_star(links, larger=True), larger=False))
