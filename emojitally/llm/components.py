"""Connected components of a link table, by alternating large and small stars.

Nodes hang themselves and their neighbours on the smallest node they know,
first across links to larger nodes, then across links to smaller ones. Only
smallest neighbours are aggregated, so no task gathers the links of a node, and
joins merge, so that no links pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emojitally.session import stage


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).hint("merge")
    return both.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    return (links.join(smallest.hint("merge"), "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.withColumnRenamed("m", "v")))


def _is_settled(links: DataFrame) -> bool:
    """Every node hangs on one other node, which hangs on none."""
    centres = links.select(F.col("v").alias("u")).distinct().withColumn("n", F.lit(2))
    nodes = links.groupBy("u").agg(F.count("*").alias("n")).unionByName(centres)
    return nodes.groupBy("u").agg(F.sum("n").alias("n")).filter("n not in (1, 2)").isEmpty()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``u, v``: every linked node ``u`` but the smallest of its component, which is ``v``.

    ``links`` has columns ``u`` and ``v`` of one ordered type. Direction and
    repeats make no difference; links with a null end and links of a node to
    itself are ignored. Without links the result is empty.
    """
    links = stage(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .filter("u > v").distinct())
    while not _is_settled(links):
        links = stage(_small_star(stage(_large_star(links).distinct())).distinct())
    return links
