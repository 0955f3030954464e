"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the other) neighbours of every node to its smallest neighbour or itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    seen = both if larger else both.where(F.col("b") < F.col("a"))
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = seen.join(least, "a").where((F.col("b") > F.col("a")) if larger else F.lit(True)).select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is named by its smallest node.

    Nodes are values of any one type with an order. Alternates two steps that tie each node
    to the smallest node it can see, until nothing changes: a number of passes that grows with
    the logarithm of the graph. Loops and nulls are ignored; repeated edges count once.
    """
    shared_dir(edges.sparkSession)
    now = edges.dropna().where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before, after = None, state(now)
    while after != before:
        now = _stars(_stars(now, True), False).checkpoint()
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
