"""Connected components of a graph of text ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlane.sources.sinks import write_table


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` for every id that ``links`` (a, b) names; connected ids share a root.

    By contraction: every node goes to the one with the least hash among itself and its neighbours,
    and the links between the nodes that remain make the next, smaller graph. Hashes change each
    time, so a chain shrinks by a constant share, too. Minima are taken before the shuffle, so a node
    with very many links needs no task of its own. Each graph is written under ``folder``.
    """
    edges = write_table(links.select("a", "b").where("a != b").distinct(), f"{folder}/links-0")
    hops: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(hops)

        def ranked(node: str):
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))

        nearest = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min(ranked("b")).alias("least"))
        hop = nearest.select(F.col("a").alias("node"), F.array_min(F.array(ranked("a"), "least"))["node"].alias("root"))
        hops.append(write_table(hop, f"{folder}/hops-{turn}"))
        at_a, at_b = (hops[-1].select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
        left = edges.join(at_a, "a").join(at_b, "b").where("root_a != root_b")
        left = left.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct()
        edges = write_table(left, f"{folder}/links-{turn + 1}")
    if not hops:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = hops.pop()
    while hops:
        # A node that the later graph lacks is the last one of its component.
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("later"))
        roots = hops.pop().join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return write_table(roots, f"{folder}/roots")
