"""Connected components of a graph kept in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelrail.session import materialize


def _to_least(edges: DataFrame) -> DataFrame:
    """``u, v, least``: each edge with the least of u and all of u's neighbours.

    The least is aggregated before it is joined back, so a node with very many edges
    is combined in the tasks that hold them."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    return edges.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (long columns ``u, v``); the
    component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then itself and its smaller ones, to the least node it knows. Each
    round goes to the checkpoint folder. Self-links and repeated edges do no harm."""
    edges = materialize(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    last = None
    while True:
        # Larger neighbours.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v").distinct()
        # Smaller neighbours.
        small = _to_least(large)
        small = small.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(small.select("u", F.col("least").alias("v")))
        edges = materialize(small.where("u != v").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if state == last:
            break
        last = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
