"""Graph analytics on the contributor-repository graph, as iterative
DataFrame jobs: each round is a join of the edge list with the current
node values and an aggregate, and lineage is cut with ``checkpoint()`` into
the cluster's checkpoint folder every few rounds."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components
from tidewater.operators.silver import activity
from tidewater.session import checkpoint_root
from tidewater.sources.tables import bronze_snapshot



def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, dropping its lineage."""
    return df.checkpoint(eager=True)


def contribution_edges(events: DataFrame) -> DataFrame:
    """Distinct (user_id, repo_id) pairs from pushes and opened PRs."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("repo_id").isNotNull()
                        & ((F.col("kind") == "push")
                           | ((F.col("kind") == "pr") & (F.col("action") == "opened"))))
    return rows.select("user_id", "repo_id").distinct()


def repo_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of repositories linked through shared users.

    A user ties each of its repositories to the smallest of them, so a user of
    many repositories adds as many ties and no pairs.  Each component is
    labelled by its smallest repository id.
    """
    checkpoint_root(spark)
    edges = _cut(edges)
    least = edges.groupBy("user_id").agg(F.min("repo_id").alias("b"))
    ties = edges.join(least, "user_id").select(F.col("repo_id").alias("a"), "b")
    labels = connected_components(ties).withColumnsRenamed({"node": "repo_id", "component": "label"})
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    contributors = edges.groupBy("repo_id").agg(F.count(F.lit(1)).alias("contributors"))
    out = labels.join(sizes, "label").join(contributors, "repo_id")
    return out.select("repo_id", F.col("label").alias("component_id"), "component_size",
                      "contributors")


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-5,
             check_every: int = 5) -> DataFrame:
    """PageRank of repository nodes on the undirected user-repository graph.

    Users and repositories are separate node kinds; every edge is a distinct
    (user, repo) pair.  Scores start at degree / (2 E), the walk's stationary
    distribution, and are refined by Gauss-Seidel sweeps - repositories from
    users, then users from the new repository scores - each of which shrinks
    the error by ``damping`` squared.  Every ``check_every`` sweeps the
    scores are checkpointed and the run stops once no repository score moved
    by more than ``rel_tol`` of itself.
    """
    checkpoint_root(spark)
    edges = edges.select("user_id", "repo_id").distinct()
    udeg = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("udeg"))
    rdeg = edges.groupBy("repo_id").agg(F.count(F.lit(1)).alias("rdeg"))
    weighted = _cut(edges.join(udeg, "user_id").join(rdeg, "repo_id"))
    sizes = weighted.agg(F.countDistinct("user_id").alias("u"), F.countDistinct("repo_id").alias("r"),
                         F.count(F.lit(1)).alias("e")).first()
    n_nodes, two_e = sizes["u"] + sizes["r"], 2.0 * sizes["e"]
    base = (1 - damping) / n_nodes
    us = _cut(udeg.select("user_id", (F.col("udeg") / two_e).alias("s")))
    rs = _cut(rdeg.select("repo_id", (F.col("rdeg") / two_e).alias("s")))
    for sweep in count(1):
        check = sweep % check_every == 0
        new_rs = (weighted.join(us, "user_id").groupBy("repo_id")
                  .agg((F.lit(base) + damping * F.sum(F.col("s") / F.col("udeg"))).alias("s")))
        if check:
            new_rs = _cut(new_rs)
        us = (weighted.join(new_rs, "repo_id").groupBy("user_id")
              .agg((F.lit(base) + damping * F.sum(F.col("s") / F.col("rdeg"))).alias("s")))
        if not check:
            continue
        us = _cut(us)
        # Relative movement over the last ``check_every`` sweeps.
        moved = (new_rs.join(rs.withColumnRenamed("s", "o"), "repo_id")
                 .agg(F.max(F.abs(F.col("s") - F.col("o")) / F.col("s")).alias("m")).first()["m"])
        rs = new_rs
        if (moved or 0.0) < rel_tol:
            break
    out = rs.join(rdeg, "repo_id")
    return out.select("repo_id", F.col("rdeg").cast("bigint").alias("degree"), F.col("s").alias("score"))


def _rows(spark, tables_dir, kinds=None, extra=()):
    return activity(bronze_snapshot(spark, tables_dir), kinds, extra, ["user_id", "repo_id"])


def run_repo_contributor_components(spark, tables_dir):
    edges = contribution_edges(_rows(spark, tables_dir, ["push", "pr"], ["action"]))
    return repo_components(spark, edges)


def run_contributor_repo_pagerank(spark, tables_dir):
    rows = _rows(spark, tables_dir).where(F.col("user_id").isNotNull() & F.col("repo_id").isNotNull())
    return pagerank(spark, rows.select("user_id", "repo_id"))
