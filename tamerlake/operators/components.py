"""Which rows belong together when links carry over."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamerlake.session import checkpoint_dir


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links (node, below) from the larger to the smaller end."""
    one, two = links.columns
    return links.where(F.col(one) != F.col(two)).select(
        F.greatest(one, two).alias("node"), F.least(one, two).alias("below")
    ).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` that a smaller one is linked to; group is the smallest of all.

    Rounds hang the neighbours of each node on the smallest of them, first those
    above the node and then those below it.  This keeps groups together and
    halves long chains, so a chain of n links needs about log n rounds.  Each
    round is checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    links, before = _downward(links).checkpoint(), None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "below"))).first()) != before:
        before = now
        both = links.union(links.select("below", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
        hung = _downward(both.where("other > node").join(lowest, "node").select("other", "lowest"))
        lowest = hung.groupBy("node").agg(F.min("below").alias("lowest"))
        links = _downward(hung.join(lowest, "node").select("below", "lowest").union(lowest)).checkpoint()
    return links.withColumnRenamed("below", "group")
