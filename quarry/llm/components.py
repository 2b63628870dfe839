"""Connected components of a link table, by alternating star contraction.

Links stay distributed: each round replaces every link by one to the smallest
neighbour, first from above and then from below, until only stars around the
smallest node of each component are left; links that are stars already need no
round.  Rounds grow with the logarithm of the longest chain.  Every round is
checkpointed, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _are_stars(links: DataFrame) -> bool:
    """Whether every node with a link to a smaller one has just that link, and none from larger nodes."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("low", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty())


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) of all linked nodes.

    Repeated links, links in either direction, self-links and links with a null
    end are fine; nodes with only the last two kinds are absent from the result.
    """
    stars = cut_lineage(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct())
    while not _are_stars(stars):
        # every node and its smallest neighbour or itself; links from it to larger nodes move there
        smallest = (stars.select(F.col("high").alias("node"), F.col("low").alias("other"))
                    .union(stars.select("low", "high"))
                    .groupBy("node").agg(F.least("node", F.min("other")).alias("root")))
        upper = (stars.join(smallest, stars["low"] == smallest["node"])
                 .select("high", F.col("root").alias("low")).distinct())
        # the smaller neighbours of a node all link to the smallest of them
        least = upper.groupBy("high").agg(F.min("low").alias("root"))
        moved = (upper.join(least, "high").where(F.col("low") != F.col("root"))
                 .select(F.col("low").alias("high"), F.col("root").alias("low")))
        stars = cut_lineage(moved.union(least).distinct())
    return (stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(stars.select("low", "low").distinct()))
