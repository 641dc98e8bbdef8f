"""Connected components of a table of links, in few rounds of joins.

Each round lets every node point its larger neighbours to the smallest one it
knows, then its smaller ones: long chains halve per round, and a group ends as
a star around its smallest node. Tables between the steps are stored, so hot
nodes can be split in the joins and lost executors cost one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored


def _point_down(pairs: DataFrame, larger: bool) -> DataFrame:
    """Pairs (node, neighbour) to links from each neighbour (or the node) to the smallest of the group."""
    lowest = stored(pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "lowest")
    told = pairs.join(lowest, "u")
    if larger:
        links = told.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        links = told.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return stored(links.where("u != v").distinct(), "links")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), where root is the smallest node it reaches.

    Nodes without a link to another node are left out.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   "links")
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now
        edges = _point_down(edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))), larger=True)
        edges = _point_down(edges, larger=False)
