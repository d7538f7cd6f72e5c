"""Slowly changing histories of actor logins and repository names, and PRs
whose events disagree on their organisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.silver import activity
from tidewater.sources.tables import bronze_snapshot



def _rows(spark: SparkSession, tables_dir: str, kinds=None, extra=()) -> DataFrame:
    return activity(bronze_snapshot(spark, tables_dir), kinds, extra)


def login_parts(events: DataFrame) -> DataFrame:
    """Per (user_id, login): first and last time seen and events.  These are
    mergeable by minimum, maximum and sum."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("user_login").isNotNull()
                        & F.col("event_time").isNotNull())
    return rows.groupBy("user_id", "user_login").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("events"))


def close_login_intervals(parts: DataFrame) -> DataFrame:
    """Each login is valid until the user's next login first appears."""
    w = Window.partitionBy("user_id").orderBy("first_seen", "user_login")
    valid_to = F.lead("first_seen").over(w)
    return parts.select("user_id", "user_login", "first_seen", "last_seen", valid_to.alias("valid_to"),
                        "events", valid_to.isNull().alias("is_current"))


def merge_logins(parts: DataFrame) -> DataFrame:
    """One row per (user_id, login) from several."""
    return _merge_seen(parts, "user_id", "user_login")


def _merge_seen(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                                    F.sum("events").alias("events"))


def repo_name_parts(events: DataFrame) -> DataFrame:
    """Per (repo_id, name, organisation): first and last time seen and events, mergeable as for logins."""
    rows = events.where(F.col("repo_id").isNotNull() & F.col("repo_name").isNotNull()
                        & F.col("event_time").isNotNull())
    return rows.groupBy("repo_id", "repo_name", "org_name").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("events"))


def merge_repo_names(parts: DataFrame) -> DataFrame:
    """One row per (repo_id, name, organisation) from several; a missing organisation is a value."""
    return _merge_seen(parts, "repo_id", "repo_name", "org_name")


def close_name_intervals(parts: DataFrame) -> DataFrame:
    """Each name is valid until the repository's next one first appears."""
    w = Window.partitionBy("repo_id").orderBy("first_seen", "repo_name",
                                              F.col("org_name").asc_nulls_first())
    return parts.select("repo_id", "repo_name", "org_name", "first_seen", "last_seen",
                        F.lead("first_seen").over(w).alias("valid_to"), "events")


def pr_org_conflicts(events: DataFrame) -> DataFrame:
    """``events``: PR and review rows with ``pr_id`` and ``org_name``."""
    rows = events.where(F.col("pr_id").isNotNull())
    per = rows.groupBy("pr_id").agg(
        F.array_sort(F.collect_set("org_name")).alias("org_names"),
        F.max(F.col("org_name").isNull()).alias("has_null_org"),
        F.count(F.lit(1)).alias("events"))
    values = F.size("org_names") + F.col("has_null_org").cast("int")
    return per.where(values >= 2).select("pr_id", "org_names", "has_null_org", "events")


def run_pr_org_conflicts(spark, tables_dir):
    return pr_org_conflicts(_rows(spark, tables_dir, ["pr", "pr_review"], ["pr_id"]))
