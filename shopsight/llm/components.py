"""Connected components of a link table of any size.

Alternating star contraction: each round re-links every node to the smallest node
it can see, first from its larger neighbours, then from its smaller ones.  The
number of rounds grows with the logarithm of the longest chain.  A round is a
grouped minimum and a join, so a node with very many links is pre-aggregated in
the first and split by adaptive execution in the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.staging import Stages


def _star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    seen = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = seen.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    outward = links.select(F.col("low").alias("node"), F.col("high").alias("far"))
    return outward.join(smallest, "node").select(F.col("far").alias("high"), F.col("least").alias("low")).distinct()


def _gather(links: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """``(node, component)`` for every node of ``links`` that has a partner.

    ``component`` is the smallest node reachable.  Self-links and rows with a null
    end are ignored, repeated links count once, and no links give no rows.
    """
    stages = Stages(links.sparkSession, "components")
    a, b = F.col(first), F.col(second)
    current = stages.write(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    mark = None
    while True:
        found = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if found == mark or not found[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        mark = found
        current = stages.write(_gather(stages.write(_star(current))))
        stages.drop_older()
