"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamerlake.llm.common import stored


def _linked_to_smallest(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return both.where("other > node").join(smallest, "node").select("other", "root")


def _smaller_side_joined(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    return links.join(smallest, "a").select("b", "root").union(smallest.select("a", "root"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Alternates two steps that keep the components and pull every node towards
    the smallest one of its component, until nothing changes.  The number of
    rounds grows with the logarithm of the longest chain.  Each round is stored
    in the shared checkpoint folder.  Links of a node to itself are ignored.
    """

    def ordered(pairs: DataFrame) -> DataFrame:
        a, b = pairs.columns
        return (
            pairs.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
            .distinct()
        )

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    current = stored(ordered(links), "links")
    before = state(current)
    while before[0]:
        current = stored(ordered(_smaller_side_joined(ordered(_linked_to_smallest(current)))), "links")
        after = state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
