"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.shared import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (the smallest node it reaches) for all nodes of ``edges``.

    ``edges`` has the columns ``a`` and ``b``. Nodes are drawn to the smallest
    neighbour in alternating steps, first from larger neighbours, then from
    smaller ones, until nothing moves; that takes about as many rounds as the
    logarithm of the longest path. Every round is written to the shared folder.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = saved(edges.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        drawn = (
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        ).distinct()
        least = drawn.groupBy("a").agg(F.min("b").alias("root"))
        links = saved(
            drawn.join(least, "a")
            .where("b > root")
            .select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(least)
            .distinct(),
            "links",
        )
        before, state = state, links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
