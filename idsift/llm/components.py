"""Connected components of a large undirected graph, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idsift.llm.shared import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Pairs (u, v) with ``m``, the smallest of u and all its partners.

    The minimum is aggregated before it is joined back, so a node with very many
    partners is reduced on the map side, and adaptive execution can split its join."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(smallest, "u")


def _contracted(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step; connectivity stays the same."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    down = large.where("u > v").distinct()
    near = _to_smallest(down)
    return (
        near.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .union(near.select("u", F.col("m").alias("v")))
        .where("u > v")
        .distinct()
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) as (node, label): the smallest node that each node reaches.

    Each round halves the longest paths or better.  The loop ends when a round
    changes nothing; the edges are then stars around the smallest nodes.  Rounds
    are stored tables, so the plan stays short and survives lost executors.
    Only a count and a sum reach the driver."""

    def state(df: DataFrame) -> tuple:
        check = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        return tuple(df.agg(F.count(F.lit(1)), check).first())

    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    current = stored(oriented, "components")
    seen = state(current)
    while True:
        current = stored(_contracted(current), "components")
        now = state(current)
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("label")).union(roots)
