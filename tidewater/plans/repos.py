"""Repository, pull-request and issue analytics over single typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.time import utc_day, week_start, whole_seconds
from tidewater.operators.silver import activity, silver
from tidewater.sources.tables import bronze_snapshot


NULL_SHA = "0" * 40
STATE_ACTIONS = ["opened", "reopened", "closed", "merged"]


def _silver(spark: SparkSession, tables_dir: str, *kinds: str):
    b = bronze_snapshot(spark, tables_dir)
    return [silver(b, k) for k in kinds]


def issue_discussion_stats(comments: DataFrame) -> DataFrame:
    rows = comments.where(F.col("issue_id").isNotNull() & (F.col("action") == "created"))
    return rows.groupBy("issue_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.countDistinct("user_id").alias("commenters"),
        F.min("event_time").alias("first_comment_at"),
        F.max("event_time").alias("last_comment_at"),
        F.sum(F.coalesce(F.char_length("comment_text"), F.lit(0))).cast("bigint").alias("total_chars"),
    )


def comment_keyword_counts(comments: DataFrame, term: str = "crash") -> DataFrame:
    """Comments whose lower-cased text contains the lower-cased ``term``."""
    hit = F.lower(F.col("comment_text")).contains(F.lower(F.lit(term)))
    rows = comments.where(F.col("comment_text").isNotNull() & hit)
    return rows.groupBy("repo_id").agg(F.count(F.lit(1)).alias("matching_comments"),
                                       F.countDistinct("issue_id").alias("matching_issues"))


def first_time_pr_authors(pr: DataFrame) -> DataFrame:
    opened = pr.where((F.col("action") == "opened") & F.col("repo_id").isNotNull()
                      & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    firsts = (opened.groupBy("repo_id", "user_id").agg(F.min("event_time").alias("_first"))
              .groupBy("repo_id", week_start(F.col("_first")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("new_authors")))
    all_opened = opened.groupBy(F.col("repo_id").alias("_r"),
                                week_start(F.col("event_time")).alias("_w")).agg(
        F.count(F.lit(1)).alias("opened_prs"))
    out = firsts.join(all_opened, (firsts["repo_id"] == all_opened["_r"])
                      & (firsts["week_start"] == all_opened["_w"]), "left")
    return out.select("repo_id", "week_start", "new_authors", "opened_prs")


def pr_state_parts(pr: DataFrame) -> DataFrame:
    """Per PR, mergeable partial state: combining two partial states (max of
    the latest structs, min of first times, sum of counts) gives the state
    of all their events, so new events are merged in without re-reading the
    old ones."""
    rows = pr.where(F.col("pr_id").isNotNull() & F.col("event_time").isNotNull())
    is_state = F.col("action").isin(STATE_ACTIONS)
    return rows.groupBy("pr_id").agg(
        F.max(F.when(is_state, F.struct("event_time", "id", "action"))).alias("last_state"),
        F.max(F.struct("event_time", "id", "repo_id", "repo_name")).alias("latest"),
        F.min(F.when(F.col("action") == "opened", F.col("event_time"))).alias("opened_time"),
        F.min(F.when(F.col("action") == "merged", F.col("event_time"))).alias("merged_time"),
        F.count(F.lit(1)).alias("events"),
    )


def merge_pr_state(parts: DataFrame) -> DataFrame:
    """One partial state per PR from several."""
    return parts.groupBy("pr_id").agg(F.max("last_state").alias("last_state"),
                                     F.max("latest").alias("latest"),
                                     F.min("opened_time").alias("opened_time"),
                                     F.min("merged_time").alias("merged_time"),
                                     F.sum("events").alias("events"))


def pr_state_view(parts: DataFrame) -> DataFrame:
    last = F.col("last_state.action")
    state = F.when(last.isin("opened", "reopened"), "open").when(last.isNotNull(), last)
    return parts.select("pr_id", F.col("latest.repo_id").alias("repo_id"),
                        F.col("latest.repo_name").alias("repo_name"),
                        last.alias("last_action"), state.alias("state"),
                        "opened_time", "merged_time", F.col("events").cast("bigint").alias("events"))


def pr_state_latest(pr: DataFrame) -> DataFrame:
    return pr_state_view(pr_state_parts(pr))


def pr_outcome_by_org(pr: DataFrame) -> DataFrame:
    states = pr_state_latest(pr)
    rows = pr.where(F.col("pr_id").isNotNull())
    orgs = rows.groupBy(F.col("pr_id").alias("_p")).agg(
        F.max(F.when(F.col("org_name").isNotNull(), F.struct("event_time", "id", "org_name")))
        ["org_name"].alias("org_name"),
        F.max(F.col("action") == "reopened").alias("_reopened"))
    joined = states.join(orgs, states["pr_id"] == orgs["_p"]).where(F.col("org_name").isNotNull())
    out = joined.groupBy("org_name").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count_if(F.col("state") == "merged").alias("merged"),
        F.count_if(F.col("state") == "closed").alias("closed"),
        F.count_if(F.col("state") == "open").alias("open"),
        F.count_if(F.col("_reopened")).alias("reopened"))
    return out.withColumn("merge_rate", F.col("merged") / F.col("prs"))


def review_state_weekly(reviews: DataFrame) -> DataFrame:
    rows = reviews.where(F.col("event_time").isNotNull())
    per = rows.groupBy("org_name", week_start(F.col("event_time")).alias("week_start"),
                       "review_state").agg(F.count(F.lit(1)).alias("reviews"),
                                           F.countDistinct("pr_id").alias("reviewed_prs"))
    total = F.sum("reviews").over(Window.partitionBy("org_name", "week_start"))
    return per.withColumn("share", F.col("reviews") / total)


def issue_state_parts(events: DataFrame) -> DataFrame:
    """Per issue, mergeable partial state from issue and comment events (told apart by ``kind``)."""
    rows = events.where(F.col("issue_id").isNotNull() & F.col("event_time").isNotNull())
    own = F.col("kind") == "issues"
    is_state = own & F.col("action").isin("opened", "reopened", "closed")
    return rows.groupBy("issue_id").agg(
        F.max(F.when(is_state, F.struct("event_time", "id", "action"))).alias("last_state"),
        F.max(F.when(own, F.struct("event_time", "id", "repo_id", "title"))).alias("latest"),
        F.min(F.when(own & (F.col("action") == "opened"), F.col("event_time"))).alias("opened_time"),
        F.count_if((F.col("kind") == "issue_comment") & (F.col("action") == "created")).alias("comments"))


def merge_issue_state(parts: DataFrame) -> DataFrame:
    """One partial state per issue from several."""
    return parts.groupBy("issue_id").agg(F.max("last_state").alias("last_state"), F.max("latest").alias("latest"),
                                         F.min("opened_time").alias("opened_time"), F.sum("comments").alias("comments"))


def issue_state_view(parts: DataFrame) -> DataFrame:
    """Issues that had an event of their own; comments alone don't make an issue known."""
    last = F.col("last_state.action")
    state = F.when(last.isin("opened", "reopened"), "open").when(last.isNotNull(), "closed")
    return parts.where(F.col("latest").isNotNull()).select(
        "issue_id", F.col("latest.repo_id").alias("repo_id"), F.col("latest.title").alias("title"), state.alias("state"), "opened_time", "comments")


def issue_resolution_weekly(issues: DataFrame) -> DataFrame:
    rows = issues.where((F.col("action") == "closed") & F.col("issue_id").isNotNull()
                        & F.col("issue_created_at").isNotNull() & F.col("issue_closed_at").isNotNull())
    order = F.struct(F.col("event_time").isNull(), F.col("event_time"), F.col("id").isNull(), F.col("id"))
    first = rows.groupBy("issue_id").agg(
        F.min_by(F.struct("repo_id", "issue_created_at", "issue_closed_at"), order).alias("_f"))
    first = first.select("issue_id", "_f.*")
    secs = whole_seconds(F.col("issue_closed_at")) - whole_seconds(F.col("issue_created_at"))
    return first.groupBy("repo_id", week_start(F.col("issue_closed_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("closed_issues"), F.avg(secs).alias("mean_resolution_seconds"))


def branch_lifetime(creates: DataFrame, deletes: DataFrame) -> DataFrame:
    def branches(df):
        return df.where((F.col("ref_type") == "branch") & F.col("repo_id").isNotNull()
                        & F.col("ref_name").isNotNull() & F.col("event_time").isNotNull())
    created = branches(creates).groupBy("repo_id", "ref_name").agg(
        F.min("event_time").alias("created_at"))
    gone = branches(deletes).select(F.col("repo_id").alias("_r"), F.col("ref_name").alias("_n"),
                                    F.col("event_time").alias("_t"))
    pairs = created.join(gone, (created["repo_id"] == gone["_r"]) & (created["ref_name"] == gone["_n"])
                         & (gone["_t"] >= created["created_at"]))
    out = pairs.groupBy("repo_id", "ref_name", "created_at").agg(F.min("_t").alias("deleted_at"))
    return out.select("repo_id", "ref_name", "created_at", "deleted_at",
                      (whole_seconds(F.col("deleted_at")) - whole_seconds(F.col("created_at")))
                      .cast("bigint").alias("lifetime_seconds"))


def release_cadence(releases: DataFrame) -> DataFrame:
    rows = releases.where((F.col("action") == "published") & F.col("repo_id").isNotNull()
                          & F.col("release_id").isNotNull() & F.col("published_at").isNotNull())
    per_release = rows.groupBy("repo_id", "release_id").agg(
        F.min("published_at").alias("published_at"),
        F.max(F.struct("event_time", "id", "is_prerelease"))["is_prerelease"].alias("pre"))
    out = per_release.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("releases"),
        F.count_if(F.col("pre")).alias("prereleases"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"))
    span = whole_seconds(F.col("last_published")) - whole_seconds(F.col("first_published"))
    gap = F.when(F.col("releases") > 1, span / 86400.0 / (F.col("releases") - 1))
    return out.withColumn("mean_gap_days", gap.cast("double"))


def push_pr_link(pr: DataFrame, pushes: DataFrame) -> DataFrame:
    heads = (pr.where(F.col("pr_id").isNotNull() & F.col("repo_id").isNotNull()
                      & F.col("commit_sha").isNotNull() & (F.col("commit_sha") != NULL_SHA))
             .select("pr_id", F.col("repo_id").alias("_r"), F.col("commit_sha").alias("_s")).distinct())
    p = pushes.select(F.col("id").alias("push_id"), "repo_id", "commit_sha", "event_time", "user_id")
    matched = heads.join(p, (heads["_r"] == p["repo_id"]) & (heads["_s"] == p["commit_sha"]))
    one_per_push = matched.groupBy("pr_id", "push_id").agg(
        F.min("event_time").alias("event_time"), F.first("user_id", ignorenulls=True).alias("user_id"))
    return one_per_push.groupBy("pr_id").agg(F.count(F.lit(1)).alias("pushes"),
                                             F.min("event_time").alias("first_push_time"),
                                             F.countDistinct("user_id").alias("pushers"))


def member_additions_weekly(members: DataFrame) -> DataFrame:
    rows = members.where((F.col("action") == "added") & F.col("event_time").isNotNull())
    return rows.groupBy("org_name", week_start(F.col("event_time")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("additions"), F.countDistinct("member_id").alias("distinct_members"),
        F.countDistinct("repo_id").alias("repos"))


def repo_stars_cumulative(watch: DataFrame) -> DataFrame:
    rows = watch.where(F.col("repo_id").isNotNull() & F.col("event_time").isNotNull())
    daily = rows.groupBy("repo_id", utc_day(F.col("event_time")).alias("day")).agg(
        F.count("id").alias("stars"))
    w = Window.partitionBy("repo_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_stars", F.sum("stars").over(w))


def approx_distinct_stargazers(watch: DataFrame, rsd: float = 0.02) -> DataFrame:
    rows = watch.where(F.col("repo_id").isNotNull() & F.col("user_id").isNotNull()
                       & F.col("event_time").isNotNull())
    return rows.groupBy("repo_id", utc_day(F.col("event_time")).alias("day")).agg(
        F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).alias("stargazers"))


def run_issue_discussion_stats(spark, tables_dir):
    return issue_discussion_stats(*_silver(spark, tables_dir, "issue_comment"))


def run_comment_keyword_counts(spark, tables_dir, term: str = "crash"):
    return comment_keyword_counts(*_silver(spark, tables_dir, "issue_comment"), term=term)


def run_first_time_pr_authors(spark, tables_dir):
    return first_time_pr_authors(*_silver(spark, tables_dir, "pr"))


def open_backlog_daily(events: DataFrame) -> DataFrame:
    """Issues and pull requests that stood open at the end of each UTC day, per repository.

    ``events``: rows with ``kind`` (issues, pr), ``id``, ``event_time``, ``repo_id``, ``action``, ``issue_id`` and ``pr_id``.
    An item counts where its latest state change of the day took place.  Only
    changes are summed up; the days in between are filled in at the end.
    """
    item = F.when(F.col("kind") == "pr", F.col("pr_id")).otherwise(F.col("issue_id"))
    rows = (events.withColumn("item", item).withColumn("day", utc_day(F.col("event_time")))
            .where(F.col("action").isin(STATE_ACTIONS) & F.col("item").isNotNull() & F.col("repo_id").isNotNull() & F.col("day").isNotNull()))
    ends = rows.groupBy("kind", "item", "day").agg(F.max_by(
        F.struct("repo_id", F.col("action").isin("opened", "reopened").cast("long").alias("open")), F.struct("event_time", "id")).alias("now"))
    earlier = F.lag("now").over(Window.partitionBy("kind", "item").orderBy("day"))
    moves = F.array(F.struct(F.col("now.repo_id").alias("repo_id"), F.col("now.open").alias("step")),
                    F.struct(F.col("earlier.repo_id").alias("repo_id"), (-F.col("earlier.open")).alias("step")))
    steps = (ends.withColumn("earlier", earlier).select("kind", "day", F.explode(moves).alias("m")).select("kind", "day", "m.*")
             .where(F.col("repo_id").isNotNull()))
    # A repository's first day counts even if its only item has moved on by the evening.
    begins = rows.groupBy("repo_id").agg(F.min("day").alias("day")).select(F.lit("pr").alias("kind"), "day", "repo_id", F.lit(0).cast("long").alias("step"))
    changes = steps.unionByName(begins).groupBy("repo_id", "day").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("step")).otherwise(0)).alias(name) for kind, name in (("issues", "issues"), ("pr", "prs"))])
    days = Window.partitionBy("repo_id").orderBy("day")
    last = rows.agg(F.max("day").alias("day")).scalar()
    totals = changes.select("repo_id", "day", F.sum("issues").over(days).alias("open_issues"), F.sum("prs").over(days).alias("open_prs"),
                            F.coalesce(F.date_sub(F.lead("day").over(days), 1), last).alias("until"))
    return totals.select("repo_id", F.explode(F.sequence("day", "until")).alias("day"), "open_issues", "open_prs")


def run_open_backlog_daily(spark, tables_dir):
    return open_backlog_daily(activity(bronze_snapshot(spark, tables_dir), ["issues", "pr"], ["action", "issue_id", "pr_id"]))


def run_pr_outcome_by_org(spark, tables_dir):
    return pr_outcome_by_org(*_silver(spark, tables_dir, "pr"))


def run_review_state_weekly(spark, tables_dir):
    return review_state_weekly(*_silver(spark, tables_dir, "pr_review"))


def _two_kinds(spark, tables_dir, kinds, extra):
    """Rows of two typed tables from one scan of the raw lines."""
    rows = activity(bronze_snapshot(spark, tables_dir), kinds, extra)
    return [rows.where(F.col("kind") == k) for k in kinds]


def run_issue_resolution_weekly(spark, tables_dir):
    return issue_resolution_weekly(*_silver(spark, tables_dir, "issues"))


def run_branch_lifetime(spark, tables_dir):
    return branch_lifetime(*_two_kinds(spark, tables_dir, ["create", "delete"], ["ref_type", "ref_name"]))


def run_release_cadence(spark, tables_dir):
    return release_cadence(*_silver(spark, tables_dir, "release"))


def run_push_pr_link(spark, tables_dir):
    return push_pr_link(*_two_kinds(spark, tables_dir, ["pr", "push"], ["pr_id", "commit_sha"]))


def run_member_additions_weekly(spark, tables_dir):
    return member_additions_weekly(*_silver(spark, tables_dir, "member"))


def run_repo_stars_cumulative(spark, tables_dir):
    return repo_stars_cumulative(*_silver(spark, tables_dir, "watch"))


def run_approx_distinct_stargazers(spark, tables_dir):
    return approx_distinct_stargazers(*_silver(spark, tables_dir, "watch"))
