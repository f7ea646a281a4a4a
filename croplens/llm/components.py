"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.llm.storage import written


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("low", "high"))


def connected(links: DataFrame) -> DataFrame:
    """From links (high, low) with low < high, one row (high, low) per node that is not its component's smallest.

    ``low`` is then the smallest node of the component. Each round ties every
    node's larger neighbours, then the node and its smaller ones, to the smallest
    of them, until nothing changes; the number of rounds grows with the logarithm
    of the longest chain. Every round is written, so lost executors cost one round.
    """
    links = written(links.select("high", "low").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        pairs = _both_ways(links).toDF("node", "other")
        least = pairs.groupBy("node").agg(F.min("other").alias("least"))
        larger = pairs.join(least, "node").where("other > node").select(
            F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        tied = larger.join(least, "high")
        links = written(tied.select("high", F.col("least").alias("low")).union(
            tied.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))).distinct(), "links")
