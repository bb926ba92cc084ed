"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import checkpointed


def large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node around it."""
    around = links.union(links.select("low", "node"))
    least = around.groupBy("node").agg(F.min("low").alias("least"))
    return (
        around.where("low > node").join(least, "node")
        .select(F.col("low").alias("node"), F.least("least", "node").alias("low")).distinct()
    )


def small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least.select("node", "least")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is the least node of its component.

    ``links`` has two columns of node numbers, in any order and with any repeats.  Every pass
    shortens all paths to the roots at once, so few passes are needed however long the chains.
    """
    a, b = (F.col(c) for c in links.columns)
    links = checkpointed(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before:
            return links.withColumnRenamed("low", "root")
        before = state
        links = checkpointed(small_star(large_star(links)))
