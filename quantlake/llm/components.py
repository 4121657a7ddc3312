"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node with
    a link.  ``links`` has two columns of one ordered type; NULL ends and links
    from a node to itself are ignored.

    Links are rewired in rounds until every node points at its root: the larger
    neighbours of each node move to its smallest neighbour, then the smaller ones
    do.  Each round only groups, joins and stores links, so no component has to
    fit anywhere.
    """
    a, b = links.columns
    now = cut_lineage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                      .where((F.col(a).isNotNull()) & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct())
    before = None
    while (state := _state(now)) != before:
        before = state
        now = cut_lineage(_smaller_to_least(_larger_to_least(now)))
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first())


def _larger_to_least(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", "m")).distinct()
