"""Connected components of a link table, as a few Spark jobs over the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import Stage


def _stars(links: DataFrame, upwards: bool) -> DataFrame:
    """Point the larger (upwards) or all lower neighbours of every node at the least of them."""
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upwards else links
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = near.join(least, "a")
    if upwards:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return moved.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame, stage: Stage) -> DataFrame:
    """(node, root) of every linked node, root being the least node that links lead to.

    links has the columns a and b; order, repeats and loops do not matter. Two kinds of star steps
    alternate until nothing changes, which takes about as many turns as the logarithm of the longest
    chain. No node's neighbours are ever gathered in one row.
    """
    now = stage.write(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = None
    while True:
        summary = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if summary == state or not summary[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = summary
        now = stage.write(_stars(stage.write(_stars(now, True)), False))
