"""Connected components of a graph given as links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlane.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of every id that ``links`` (a, b) names.

    Every round ties each id's neighbours to the smallest of them, until all links of a component
    lead to its smallest id. Minima are taken before the shuffle and joins may be split, so an id
    with very many links needs no task of its own.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        lower = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(lower.union(least.select("a", "least")).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
