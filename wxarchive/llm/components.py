"""Connected components of a graph held as a table of links.

Stars are rewired in turns: every node hands its larger neighbours to its
smallest one, then its smaller neighbours too, until each component is one
star around its smallest node.  The number of turns grows with the logarithm
of the component size, and no node's links meet in one task: minima are
partial aggregates, and the joins that hand them out can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hand_to_smallest(links: DataFrame) -> DataFrame:
    """For each node ``u`` of rows (u, v): its smallest neighbour or itself, joined to the rows."""
    smallest = links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return links.join(smallest, "u")


def _fingerprint_of(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b); root is the smallest node reachable.

    Self links and repeated links change nothing; links with a null end are
    ignored.  A node without any other partner is left out.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while (now := _fingerprint_of(stars)) != before:
        before = now
        both = stars.union(stars.select("v", "u"))
        outward = _hand_to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        inward = _hand_to_smallest(outward)
        handed = inward.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = handed.union(inward.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
