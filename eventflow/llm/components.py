"""Connected components of a link table that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links between long ids -> ``(id, component)``, for every id that has a link
    to another; ``component`` is the smallest id reachable.

    Alternates two steps until nothing changes: every node tells its larger neighbours, then
    its smaller ones, of the smallest id it knows. Only minima are gathered for a node, so a
    node linked to a third of all others costs a join whose skewed key Spark splits."""
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        told = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(told.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "components")
