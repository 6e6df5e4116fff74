"""Connected components of a link table, by repeated joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns ``a`` and ``b``, longs).

    ``component`` is the smallest id that can be reached.  Alternates two
    steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller ones to the smallest one.  The number of rounds
    grows with the logarithm of the longest chain, and a hub costs one row per
    neighbour.  Each round is checkpointed, so a lost executor repeats one round.
    An empty table gives an empty result; loops and repeated links do no harm.
    """
    edges = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    edges = edges.where("hi is not null").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        large = (both.where("near > node").join(least, "node")
                 .select(F.col("near").alias("node"), F.col("least").alias("near"))
                 .union(least.where("least < node")).distinct())
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        edges = (large.join(least, "node")
                 .select(F.when(F.col("near") == F.col("least"), F.col("node")).otherwise(F.col("near")).alias("hi"),
                         F.col("least").alias("lo"))
                 .where("hi <> lo").distinct().checkpoint())
        # The sum over all edges names the edge set, up to hash collisions.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct())
