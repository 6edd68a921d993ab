"""Connected components of a graph given as a table of edges.

Alternating star operations: every node's larger neighbours, then its smaller
ones, are linked to the smallest node it knows.  Edges only ever move towards
smaller nodes, and the number of rounds grows with the logarithm of a chain's
length.  Rounds go on until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulake.sinks.workspace import saved


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least(both).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = _least(edges)
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (two id columns), ``node`` and ``component``, the smallest node it reaches.

    Repeated edges, loops and nulls are allowed; nodes that only have those are left out.
    """
    first, second = (F.col(c) for c in edges.columns)
    stars = saved(
        edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where(first.isNotNull() & second.isNotNull() & (first != second))
        .distinct()
    )
    before = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        stars = saved(_small_star(_large_star(stars).distinct()).distinct())
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
