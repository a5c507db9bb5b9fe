"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    `links` has long columns `a` and `b`; the result has `node` and `root`, one
    row per node of a link.  Every pass hangs the larger neighbours of a node on
    its smallest neighbour, then all neighbours of a node on its smallest, until
    only stars are left; the smallest neighbour is an aggregate, so a hub with
    any number of links never meets in one task.  Passes grow with the
    logarithm of the longest chain.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(lowest, "u")
        after = cut_lineage(hung.select("u", F.col("m").alias("v"))
                            .union(hung.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct())
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            break
        edges = after
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .union(edges.select("v", "v")).distinct())
