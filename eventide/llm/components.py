"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import stored


def _hang_on_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours, and the node, to the least of them.

    With ``larger_only`` just the larger neighbours move; otherwise just the
    smaller ones and the node itself do.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sided = both if larger_only else both.filter("b < a")
    least = sided.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = sided.join(least, "a")
    if larger_only:
        moved = linked.filter("b > a").select(F.col("least").alias("a"), "b")
    else:
        moved = linked.select(F.col("least").alias("a"), "b").unionByName(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
    return moved.filter("a < b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node of (a, b) is connected with, as (node, root).

    Alternates between hanging larger and smaller neighbours on the least one
    until nothing changes, which takes a number of steps that grows with the
    logarithm of the graph's diameter. Each step is written to shared storage.
    Nodes without an edge to another node are not in the result.
    """
    ends = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    current, before = stored(ends.filter("a < b").distinct(), "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
                current.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
            )
        before = state
        current = stored(_hang_on_least(_hang_on_least(current, True), False), "links")
