"""Connected components of a graph held in a table of links.

Alternates two steps until every group is a star around its smallest node:
first each node's larger neighbours are linked to its smallest neighbour, then
its smaller ones. Each step is an aggregation and a join, so a node with very
many links never has to fit in one task, and the number of steps grows with
the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesline.llm.tables import saved


def _fold(links: DataFrame) -> DataFrame:
    """Links (node, parent) with node > parent after one large-star and one small-star step."""
    both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    lowest = both.groupBy("node").agg(F.min("parent").alias("low")).withColumn("low", F.least("low", "node"))
    large = both.where("parent > node").join(lowest, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent")).distinct()
    lowest = large.groupBy("node").agg(F.min("parent").alias("low"))
    small = large.join(lowest, "node").where("parent != low").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    return small.unionByName(lowest.withColumnRenamed("low", "parent")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another; the component is its smallest node.

    `links` has integer columns a and b. Repeated links, links in both
    directions and links of a node to itself are allowed.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct()
    state = None
    while True:
        links = saved(links, "links")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state, links = found, _fold(links)
    stars = links.select("node", F.col("parent").alias("component"))
    return stars.unionByName(links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct())
