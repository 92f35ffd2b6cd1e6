"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """Each link (a, b) with ``least``, the smallest of a and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of the links (a, b), named by its least node.

    Returns ``node`` and ``component``. Links may repeat, point both ways or at
    their own node; those with a NULL end are ignored. Nodes without a link to
    another node are left out. Every round joins each node to the least node in
    its reach, so long chains take a logarithmic number of rounds. Rounds are cut
    off from each other by checkpoints.
    """
    stars = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, before = stars.distinct().checkpoint(), None
    while True:
        # Larger neighbours move to the least node around, then the smaller ones.
        large = _with_least_neighbour(_both_ways(stars)).where(F.col("b") > F.col("a"))
        large = large.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _with_least_neighbour(large)
        moved = small.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = moved.union(small.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        before = now
