"""Activity analytics across all ten typed tables.

Every report here starts from ``activity(bronze)``: the union of the typed
tables' envelope columns, computed with one scan and one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.time import utc_day, week_start
from tidewater.operators.ranking import rank_desc
from tidewater.operators.silver import activity
from tidewater.schemas import KINDS
from tidewater.sources.tables import bronze_snapshot


#: Report column per kind for the per-kind counts.
KIND_COLUMNS = {"push": "pushes", "pr": "prs", "pr_review": "reviews", "create": "creates",
                "delete": "deletes", "issues": "issues", "issue_comment": "issue_comments",
                "watch": "stars", "member": "members", "release": "releases"}


def _rows(spark: SparkSession, tables_dir: str, envelope: list[str]) -> DataFrame:
    return activity(bronze_snapshot(spark, tables_dir), envelope=envelope)


def daily_active_users(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    per_day = rows.groupBy(utc_day(F.col("event_time")).alias("day")).agg(
        F.countDistinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("events"))
    firsts = (rows.groupBy("user_id").agg(F.min("event_time").alias("_first"))
              .groupBy(utc_day(F.col("_first")).alias("_day")).agg(F.count(F.lit(1)).alias("new_users")))
    out = per_day.join(firsts, per_day["day"] == firsts["_day"], "left")
    return out.select("day", "active_users",
                      F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"), "events")


def approx_daily_active_users(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ per day: a few kilobytes per day whatever the volume."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy(utc_day(F.col("event_time")).alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("active_users"))


def contributor_profile(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("user_id").isNotNull())
    counts = [F.count_if(F.col("kind") == k).alias(KIND_COLUMNS[k])
              for k in ("push", "pr", "pr_review", "issues")]
    counts += [F.count_if(F.col("kind") == "issue_comment").alias("comments"),
               F.count_if(F.col("kind") == "watch").alias(KIND_COLUMNS["watch"])]
    return rows.groupBy("user_id").agg(
        F.max_by("user_login", F.struct("event_time", "id")).alias("latest_login"),
        *counts,
        F.countDistinct("repo_id").alias("repos"),
        F.countDistinct(utc_day(F.col("event_time"))).alias("active_days"),
    )


def hourly_rhythm(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Share of events per (ISO weekday, UTC hour); all 168 cells present."""
    rows = events.where(F.col("event_time").isNotNull())
    counts = rows.groupBy((F.weekday("event_time") + 1).alias("weekday"),
                          F.hour("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    cells = spark.range(168).select((F.col("id") / 24 + 1).cast("int").alias("weekday"),
                                    (F.col("id") % 24).cast("int").alias("hour"))
    full = cells.join(counts, ["weekday", "hour"], "left").fillna(0, ["events"])
    total = F.sum("events").over(Window.partitionBy(F.lit(0)))
    return full.select("weekday", "hour", F.col("events").cast("bigint").alias("events"),
                       (F.col("events") / total).alias("share"))


def repo_leaderboard_weekly(events: DataFrame, k: int = 20) -> DataFrame:
    rows = events.where(F.col("repo_id").isNotNull() & F.col("user_id").isNotNull()
                        & F.col("event_time").isNotNull())
    per = rows.groupBy(week_start(F.col("event_time")).alias("week_start"), "repo_id").agg(
        F.countDistinct("user_id").alias("contributors"), F.count(F.lit(1)).alias("events"))
    return rank_desc(per, ["week_start"], "contributors", out="dense_rank", dense=True, limit=k)


def org_weekly_activity(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("org_name").isNotNull() & F.col("event_time").isNotNull())
    counts = [F.count_if(F.col("kind") == k).alias(KIND_COLUMNS[k]) for k in KINDS]
    return rows.groupBy("org_name", week_start(F.col("event_time")).alias("week_start")).agg(*counts)


def attach_scalar(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row global aggregate to every row.

    The aggregate has exactly one row, so broadcasting it is bounded; the
    equi-join on a constant key keeps the plan a broadcast hash join.
    """
    return rows.withColumn("_k", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_k", F.lit(1))), "_k").drop("_k")


def user_retention_weekly(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    weeks = rows.select("user_id", week_start(F.col("event_time")).alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohorts, "user_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
    counts = active.groupBy("cohort_week", "weeks_after").agg(
        F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = weeks.agg(F.max("week").alias("_last"))
    # Every cohort gets a row per week up to the last week with data.
    spine = attach_scalar(sizes, last).select(
        "cohort_week", "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff("_last", "cohort_week") / 7).cast("int")))
        .alias("weeks_after"))
    out = spine.join(counts, ["cohort_week", "weeks_after"], "left")
    return out.select("cohort_week", "weeks_after", "cohort_size",
                      F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"))


def activity_anomalies(events: DataFrame, z_min: float = 3.0) -> DataFrame:
    """Repository-days whose count is >= ``z_min`` standard deviations from
    the mean of the previous seven days (zero-filled).

    An active day counts for itself and for the seven days after it.  A day
    that none reaches has a spread of zero and can't stand out, so quiet years
    of a repository cost nothing.
    """
    rows = events.where(F.col("repo_id").isNotNull() & F.col("event_time").isNotNull())
    daily = rows.groupBy("repo_id", utc_day(F.col("event_time")).alias("active")).agg(F.count(F.lit(1)).alias("n"))
    firsts = daily.groupBy("repo_id").agg(F.min("active").alias("first"))
    ago = F.datediff("day", "active")
    reached = daily.select("*", F.explode(F.sequence("active", F.date_add("active", 7))).alias("day"))
    before = F.when(ago > 0, F.col("n")).otherwise(0)
    weeks = reached.groupBy("repo_id", "day").agg(F.sum(F.when(ago == 0, F.col("n")).otherwise(0)).alias("events"),
                                                  F.sum(before).alias("total"), F.sum(before * before).alias("squares"))
    spread = F.sqrt(7 * F.col("squares") - F.col("total") * F.col("total")) / 7
    last = daily.agg(F.max("active")).scalar()
    return (weeks.join(firsts, "repo_id").where((F.col("day") >= F.date_add("first", 7)) & (F.col("day") <= last))
            .select("repo_id", "day", "events", (F.col("total") / 7).alias("trailing_mean"), spread.alias("trailing_std"))
            .where("trailing_std > 0").withColumn("z", (F.col("events") - F.col("trailing_mean")) / F.col("trailing_std"))
            .where(F.abs("z") >= z_min))


def heavy_hitter_repos(events: DataFrame, share: float = 0.0075, counters: int = 10000) -> DataFrame:
    """Repositories carrying an outsized share of activity, in one pass.

    Each task keeps a sketch of at most ``counters`` repositories, whatever its
    input.  Its estimates are off by less than 3.5 / ``counters`` of all rows,
    0.035 % with the default.
    """
    most = int(1 / share) + 1  # no more can have such a share
    top = F.expr(f"approx_top_k(repo_id, {most}, {counters})")
    found = events.where(F.col("repo_id").isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("all_events"))
    return (found.select("all_events", F.inline("top")).where(F.col("count") >= F.col("all_events") * share)
            .select(F.col("item").alias("repo_id"), F.col("count").alias("est_events"), (F.col("count") / F.col("all_events")).alias("est_share")))


def run_daily_active_users(spark, tables_dir):
    return daily_active_users(_rows(spark, tables_dir, ["user_id"]))


def run_approx_daily_active_users(spark, tables_dir):
    return approx_daily_active_users(_rows(spark, tables_dir, ["user_id"]))


def run_contributor_profile(spark, tables_dir):
    return contributor_profile(_rows(spark, tables_dir, ["user_id", "user_login", "repo_id"]))


def run_hourly_rhythm(spark, tables_dir):
    return hourly_rhythm(spark, _rows(spark, tables_dir, []))


def run_repo_leaderboard_weekly(spark, tables_dir, k: int = 20):
    return repo_leaderboard_weekly(_rows(spark, tables_dir, ["user_id", "repo_id"]), k)


def run_org_weekly_activity(spark, tables_dir):
    return org_weekly_activity(_rows(spark, tables_dir, ["org_name"]))


def run_user_retention_weekly(spark, tables_dir):
    return user_retention_weekly(_rows(spark, tables_dir, ["user_id"]))


def run_activity_anomalies(spark, tables_dir):
    return activity_anomalies(_rows(spark, tables_dir, ["repo_id"]))


def run_approx_heavy_hitter_repos(spark, tables_dir):
    return heavy_hitter_repos(_rows(spark, tables_dir, ["repo_id"]))
