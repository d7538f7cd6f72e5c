"""Connected components of an edge table, distributed and without a bound on rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.tables import write_and_read


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates the two star operations: every node first ties its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.
    Chains shrink by a constant factor a round, so the number of rounds grows
    with the logarithm of the longest path.  The loop ends when the edges stop
    changing, which is when every component is a star around its smallest
    node.  Each round is written to the shared folder, so lineage stays short
    and a lost executor costs one round at most.  Nodes may be of any ordered
    type; edges with a null end and loops tie nothing, but a loop's node is kept.
    """
    spark = edges.sparkSession
    ends = edges.select("a", "b").where("a is not null and b is not null")
    start = write_and_read(spark, ends.distinct(), "component-edges")
    current = start.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        current = write_and_read(spark, _tie_smaller(_tie_larger(current)), "component-round")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = start.select(F.col("a").alias("node")).union(start.select("b")).distinct()
    return (nodes.join(current.select(F.col("a").alias("node"), "b"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("component")))


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are tied to the smallest node next to it (or itself)."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are tied to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    tied = (edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))))
    return tied.distinct()
