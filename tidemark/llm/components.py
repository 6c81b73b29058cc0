"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component`` for every node with a link to another.
    Each round lets every node point its larger neighbours, then itself and its
    smaller ones, at the smallest node it knows, until all links point at the
    component's smallest node.  Rounds grow with the logarithm of the longest
    path.  Each round's links are written to the shared folder, so a lost
    executor costs no earlier round.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        now = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        # Larger neighbours of a node now point at the smallest one.
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        # So do the smaller neighbours and the node itself.
        other = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
        links = stored(links.join(least, "a").select(other.alias("a"), F.col("m").alias("b")).distinct(), "links")
