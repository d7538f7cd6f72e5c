"""The three headline reports and the per-PR milestones they build on.

* ``daily_user_rating`` - weighted activity per contributor on one day.
* ``pr_milestones`` / ``pr_cycle_weekly`` - PR throughput and latency per
  organisation and merge week.
* ``repo_popularity`` - stars gained per repository per day, ranked.

The transforms take typed tables (or frames with the same columns); the
``run_*`` jobs at the end take a folder of tables, refine the raw lines and
write or return the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import utc_day, whole_seconds
from tidewater.operators.ranking import rank_desc
from tidewater.operators.silver import activity, silver
from tidewater.session import fresh_folder
from tidewater.sources.tables import (
    bronze_snapshot,
    read_back,
    read_table,
    replace_partitions,
    write_and_read,
)


#: Weights of the activity score per kind of event.
SCORE_WEIGHTS = {"pr": 5, "pr_review": 3, "issues": 2, "push": 1}
#: Report column holding each kind's count.
COUNT_COLUMNS = {"pr": "pr_count", "pr_review": "review_count", "issues": "issue_count",
                 "push": "push_count"}
RATING_KINDS = list(SCORE_WEIGHTS)


def user_scores(events: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group, the four activity counts, their total and the score."""
    counts = [F.count_if(F.col("kind") == k).alias(COUNT_COLUMNS[k]) for k in RATING_KINDS]
    agg = events.groupBy(*by).agg(*counts)
    total = sum((F.col(COUNT_COLUMNS[k]) for k in RATING_KINDS), F.lit(0))
    score = sum((F.col(COUNT_COLUMNS[k]) * w for k, w in SCORE_WEIGHTS.items()), F.lit(0))
    return agg.select(*agg.columns, total.cast("bigint").alias("total_events"),
                      score.cast("bigint").alias("activity_score"))


def daily_user_rating(events: DataFrame, day: str) -> DataFrame:
    """Scores of one UTC day ``day`` ('yyyy-MM-dd').

    ``events``: rows with ``kind`` (pr, pr_review, issues, push), ``user_id``,
    ``user_login`` and ``event_time``.  The day is a half-open range on the
    timestamp, so the filter reaches the Parquet scan as a range predicate.
    """
    start = F.to_timestamp(F.lit(day), "yyyy-MM-dd")
    rows = events.where(F.col("kind").isin(RATING_KINDS)
                        & (F.col("event_time") >= start)
                        & (F.col("event_time") < start + F.expr("INTERVAL 1 DAY")))
    return user_scores(rows, ["user_id", "user_login"]).withColumn("day", F.lit(day))


def daily_user_rating_all_days(events: DataFrame) -> DataFrame:
    """Scores for every UTC day with activity, as one frame keyed by ``day``."""
    rows = events.where(F.col("kind").isin(RATING_KINDS) & F.col("event_time").isNotNull())
    rows = rows.withColumn("day", F.date_format(F.col("event_time"), "yyyy-MM-dd"))
    out = user_scores(rows, ["day", "user_id", "user_login"])
    return out.select("user_id", "user_login", *[COUNT_COLUMNS[k] for k in RATING_KINDS],
                      "total_events", "activity_score", "day")


def pr_timeline(pr: DataFrame, reviews: DataFrame) -> DataFrame:
    """PR events and reviews (action ``review``) of organisation repositories."""
    a = pr.select("pr_id", "org_name", "action", "event_time")
    b = reviews.select("pr_id", "org_name", F.lit("review").alias("action"), "event_time")
    return a.unionByName(b).where(F.col("org_name").isNotNull())


def pr_first_times(timeline: DataFrame) -> DataFrame:
    """Per PR: earliest open, review and merge, and the organisation of the
    earliest merge (ties: smallest name).  One partial-then-final aggregate."""
    t = F.col("event_time")
    action = F.col("action")
    merge = (action == "merged") & t.isNotNull()
    return timeline.groupBy("pr_id").agg(
        F.min(F.when(action == "opened", t)).alias("opened_time"),
        F.min(F.when(action == "review", t)).alias("first_review_time"),
        F.min(F.when(action == "merged", t)).alias("merged_time"),
        F.min(F.when(merge, F.struct(t.alias("t"), F.col("org_name").alias("o"))))["o"]
        .alias("org_name"),
    )


def pr_milestones(pr: DataFrame, reviews: DataFrame) -> DataFrame:
    """Merged, reviewed PRs with their three times, durations and merge week."""
    firsts = pr_first_times(pr_timeline(pr, reviews))
    done = firsts.where(F.col("opened_time").isNotNull()
                        & F.col("first_review_time").isNotNull()
                        & F.col("merged_time").isNotNull())
    o, r, m = (whole_seconds(F.col(c)) for c in
               ("opened_time", "first_review_time", "merged_time"))
    return done.select(
        "pr_id", "org_name", "opened_time", "first_review_time", "merged_time",
        (m - o).cast("bigint").alias("cycle_time_seconds"),
        (r - o).cast("bigint").alias("open_to_review_time_seconds"),
        (m - r).cast("bigint").alias("review_to_close_time_seconds"),
        F.year("merged_time").cast("int").alias("year"),
        F.weekofyear("merged_time").cast("int").alias("week"),
    )


def pr_cycle_weekly(milestones: DataFrame) -> DataFrame:
    """Per organisation, calendar year and ISO week of merge: merged PRs,
    mean durations (truncated toward zero) and the growth score
    ``n / mean_cycle * log10(n)`` (NULL when the mean cycle is 0)."""
    n = F.count(F.lit(1))
    mean_cycle = F.avg("cycle_time_seconds")
    return milestones.groupBy("org_name", "year", "week").agg(
        n.alias("pr_closed"),
        mean_cycle.cast("int").alias("avg_cycle"),
        F.avg("open_to_review_time_seconds").cast("int").alias("avg_open_to_review"),
        F.avg("review_to_close_time_seconds").cast("int").alias("avg_review_to_close"),
        (F.try_divide(n, mean_cycle) * F.log10(n)).cast("decimal(18,3)").alias("growth_score"),
    )


def star_counts(watch: DataFrame) -> DataFrame:
    """Stars per (UTC day, repository name, organisation); events, not users."""
    return (watch.groupBy(utc_day(F.col("event_time")).alias("report_date"),
                          "repo_name", "org_name")
            .agg(F.count("id").alias("stars_gained")))


def repo_popularity(watch: DataFrame) -> DataFrame:
    """Stars per repository per day, ranked within the day (1, 1, 3)."""
    return rank_desc(star_counts(watch), ["report_date"], "stars_gained")


def top_repos_daily(watch: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-starred repositories of each day, ties at the cut kept."""
    return rank_desc(star_counts(watch), ["report_date"], "stars_gained", limit=k)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables: read the raw lines, refine, report, write.
# ---------------------------------------------------------------------------

def _bronze(spark, tables_dir):
    return bronze_snapshot(spark, tables_dir)


def stored_cursor_day(spark, tables_dir: str) -> str:
    """The day of the stored download cursor, the day the rating job scores."""
    row = read_table(spark, tables_dir, "download_cursor").select("current_date").first()
    return row["current_date"]


def run_repo_popularity(spark, tables_dir: str) -> DataFrame:
    return write_and_read(spark, repo_popularity(silver(_bronze(spark, tables_dir), "watch")),
                          "repo_popularity")


def run_top_repos_daily(spark, tables_dir: str, k: int = 10) -> DataFrame:
    return top_repos_daily(silver(_bronze(spark, tables_dir), "watch"), k)


def run_daily_user_rating(spark, tables_dir: str, day: str | None = None) -> DataFrame:
    """Score one day (default: the stored cursor's day) and replace only that
    day's partition of the report table."""
    day = day or stored_cursor_day(spark, tables_dir)
    rows = daily_user_rating(activity(_bronze(spark, tables_dir), RATING_KINDS), day)
    path = fresh_folder(spark, "daily_user_rating")
    replace_partitions(rows, path, ["day"])
    return read_back(spark, path, rows.schema).where(F.col("day") == day)


def run_daily_user_rating_backfill(spark, tables_dir: str) -> DataFrame:
    """Every day with activity, each written as its own partition."""
    rows = daily_user_rating_all_days(activity(_bronze(spark, tables_dir), RATING_KINDS))
    path = fresh_folder(spark, "daily_user_rating")
    replace_partitions(rows, path, ["day"])
    return read_back(spark, path, rows.schema)


def daily_top_contributors(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Per day, contributors ranked by score (ties share, gaps follow), rank <= k."""
    ranked = rank_desc(ratings, ["day"], "activity_score", limit=k)
    return ranked.select("day", "user_id", "user_login", "activity_score", "total_events", "rank")


def run_daily_top_contributors(spark, tables_dir: str, k: int = 10) -> DataFrame:
    ratings = daily_user_rating_all_days(activity(_bronze(spark, tables_dir), RATING_KINDS))
    return daily_top_contributors(ratings, k)


def _pr_and_reviews(spark, tables_dir):
    """PR events and reviews from one scan of the raw lines."""
    rows = activity(_bronze(spark, tables_dir), ["pr", "pr_review"], ["action", "pr_id"])
    return rows.where(F.col("kind") == "pr"), rows.where(F.col("kind") == "pr_review")


def run_pr_milestones(spark, tables_dir: str) -> DataFrame:
    return pr_milestones(*_pr_and_reviews(spark, tables_dir))


def run_pr_cycle_weekly(spark, tables_dir: str) -> DataFrame:
    weekly = pr_cycle_weekly(pr_milestones(*_pr_and_reviews(spark, tables_dir)))
    return write_and_read(spark, weekly, "pr_cycle_weekly")


def pr_review_coverage_weekly(pr: DataFrame, reviews: DataFrame) -> DataFrame:
    """Share of merged PRs with a review at or before the merge, per
    organisation and merge week.  Reviews are checked against the merge time
    with one aggregate: the earliest review is at or before the merge exactly
    when some review is."""
    firsts = pr_first_times(pr_timeline(pr, reviews))
    done = firsts.where(F.col("opened_time").isNotNull() & F.col("merged_time").isNotNull())
    reviewed = F.col("first_review_time").isNotNull() & (
        F.col("first_review_time") <= F.col("merged_time"))
    out = (done.groupBy("org_name", F.year("merged_time").cast("int").alias("year"),
                        F.weekofyear("merged_time").cast("int").alias("week"))
           .agg(F.count(F.lit(1)).alias("merged_prs"),
                F.count_if(reviewed).alias("reviewed_prs")))
    return out.withColumn("reviewed_share", F.col("reviewed_prs") / F.col("merged_prs"))


def run_pr_review_coverage_weekly(spark, tables_dir: str) -> DataFrame:
    return pr_review_coverage_weekly(*_pr_and_reviews(spark, tables_dir))


def pr_cycle_quantiles(milestones: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of cycle time per organisation
    and merge week.  ``percentile_approx`` keeps a bounded sketch per group
    and returns values taken from the data (rank error <= 1/accuracy)."""
    return milestones.groupBy("org_name", "year", "week").agg(
        F.count(F.lit(1)).alias("pr_closed"),
        F.percentile_approx("cycle_time_seconds", 0.5, accuracy).cast("bigint").alias("p50_cycle"),
        F.percentile_approx("cycle_time_seconds", 0.9, accuracy).cast("bigint").alias("p90_cycle"),
    )


def run_pr_cycle_quantiles(spark, tables_dir: str) -> DataFrame:
    return pr_cycle_quantiles(pr_milestones(*_pr_and_reviews(spark, tables_dir)))


def repo_popularity_by_id(watch: DataFrame) -> DataFrame:
    """Stars per repository id and day, labelled with the latest name and
    organisation, ranked within the day."""
    rows = watch.where(F.col("repo_id").isNotNull() & F.col("event_time").isNotNull())
    latest = rows.groupBy("repo_id").agg(
        F.max(F.struct("event_time", "id", "repo_name", "org_name")).alias("_l"))
    latest = latest.select(F.col("repo_id").alias("_rid"), F.col("_l.repo_name").alias("repo_name"),
                           F.col("_l.org_name").alias("org_name"))
    counts = (rows.groupBy(utc_day(F.col("event_time")).alias("report_date"), "repo_id")
              .agg(F.count("id").alias("stars_gained")))
    ranked = rank_desc(counts, ["report_date"], "stars_gained")
    out = ranked.join(latest, ranked["repo_id"] == latest["_rid"], "left")
    return out.select("report_date", "repo_id", "repo_name", "org_name", "stars_gained", "rank")


def run_repo_popularity_by_id(spark, tables_dir: str) -> DataFrame:
    return repo_popularity_by_id(silver(_bronze(spark, tables_dir), "watch"))
