"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainrisk.llm.storage import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Maps each node that ``links`` (bigint columns a and b) joins to another to the least node it reaches.

    Every round hangs neighbours onto the least node known near them, first the larger ones, then
    the smaller ones, until the links form stars around each component's least node (``root``). Least
    neighbours are found by aggregation, so a node with very many links is split over tasks.
    """
    links = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        links = settle(
            smaller.select("b", "least").union(least).toDF("a", "b").where("a <> b").distinct()
        )
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
