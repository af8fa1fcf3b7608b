"""Connected components by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.scratch import Scratch

#: A hub's neighbours are dealt over this many tasks when they meet the hub's smallest neighbour.
SPREAD = 8


def _relink(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest node ``m`` of u's neighbourhood."""
    slots = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("slot")
    return edges.withColumn("slot", F.pmod("v", F.lit(SPREAD)).cast("int")).join(
        lowest.select("u", "m", slots), ["u", "slot"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _relink(both.where("v > u"), lowest).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` have u > v."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = _relink(edges, lowest).where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, scratch: Scratch, max_rounds: int = 100) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns ``u`` and ``v``. Returns ``node`` and
    ``component`` for nodes that have a link; the smallest node of a component
    is among them. Self-links and repeated links do no harm. Each round is one
    aggregation and one join over the links; the number of rounds grows with the
    logarithm of a component's size. Raises if ``max_rounds`` do not suffice.
    """
    edges = scratch.keep(
        links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "links",
    )
    mark = None
    for _ in range(max_rounds):
        seen = edges.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("digest"),
        ).first()
        if mark == seen or not seen.n:
            low = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(low)
        mark = seen
        edges = scratch.keep(_small_star(_large_star(edges)), "links")
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
