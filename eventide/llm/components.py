"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import checkpointed


def _to_least(edges: DataFrame) -> DataFrame:
    """Each row (``a``, ``b``) with ``m``, the least ``b`` of its ``a``; sums before it shuffles, so hubs do no harm."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("m")), "a")


def _digest(edges: DataFrame) -> tuple[int, int]:
    """Number of edges, and a value that tells sets of edges apart."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Component of every node of the undirected ``edges`` (``a``, ``b``): (``node``, ``component``), the least node in reach.

    In turns, all larger and all smaller neighbours of a node are tied to the
    least one, until nothing but stars is left; that takes a logarithmic
    number of rounds. Each round ends in a checkpoint.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = checkpointed(edges)
    before = _digest(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        tied = F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e")
        small = _to_least(large).select(tied).select(F.col("e.b").alias("a"), F.col("e.m").alias("b"))
        edges = checkpointed(small.where("a <> b").distinct())
        now = _digest(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
