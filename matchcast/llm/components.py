"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.tables import written


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of node and neighbours."""
    both = pairs.union(pairs.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    moved = both.filter("other > node").join(smallest, "node").select("other", "least")
    return moved.toDF("high", "low").filter("high != low").distinct()


def _below_smallest(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = pairs.groupBy("high").agg(F.min("low").alias("least"))
    moved = pairs.join(smallest, "high").select("low", "least")
    return moved.toDF("high", "low").union(smallest).filter("high != low").distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns node and component (smallest node reachable) of every linked node.

    `links` holds two bigint columns, in any order and with repeats. Each round
    hangs nodes onto smaller ones until every group is a star around its smallest
    node. Minima are taken map-side first, so a node with very many links
    costs no task more than its share. Every round is written to the shared
    folder, which bounds the plan and survives lost executors.
    """
    first, second = links.columns
    pairs = links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
    pairs = written(pairs.filter("high != low").distinct(), "components")
    before = None
    while True:
        size, code = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if (size, code) == before or size == 0:
            return pairs.toDF("node", "component").union(
                pairs.select("low", "low").distinct())
        before = size, code
        pairs = written(_below_smallest(_towards_smallest(pairs)), "components")
