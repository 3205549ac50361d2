"""Connected components of a link table, as alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour (or itself)."""
    both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    ends = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
    return edges.join(low, "a").select(F.inline(ends)).where("a != b").distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Whether every node points at one other, which itself points nowhere."""
    ends = edges.select(F.inline(F.expr("array(struct(a node, 1 out, 0 into), struct(b node, 0 out, 1 into))")))
    seen = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return seen.where("out > 1 or (out > 0 and into > 0)").isEmpty()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node that is not its component's smallest.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats and
    rows with a null don't matter. A node that is absent from the result is
    the smallest of its component, or has no links. Each step is written as a
    table, so neither the lineage nor the driver grows with the number of
    steps, which is logarithmic in the longest chain of links.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a is not null and b is not null and a != b").distinct(), "links")
    while not _is_forest_of_stars(edges):
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
