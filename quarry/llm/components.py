"""Connected components of a link table, with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def component_roots(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``: bigint) that isn't its component's smallest.

    Each round moves links first to a node's smallest neighbour, then to the smallest of those
    below it, until every node is linked to its component's smallest node and nothing else. Rounds
    grow with the logarithm of a component's width. A round's links are kept in the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    below = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    below, before = below.checkpoint(), None
    while (now := below.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        before = now
        both = below.unionByName(below.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        below = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = below.groupBy("u").agg(F.min("v").alias("m"))
        moved = below.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x"))
        below = moved.select("x.*").filter("u <> v").distinct().checkpoint()
    return below.select(F.col("u").alias("node"), F.col("v").alias("root"))
