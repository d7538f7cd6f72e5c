"""How communities around repositories work: who pushes, who reviews, how
fast answers come, and which stars look bought.

The transforms take typed tables, or the union that ``activity`` gives; the
``run_*`` jobs read a folder of tables and refine the raw lines in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.time import utc_day, week_start, whole_seconds
from tidewater.operators.silver import activity
from tidewater.plans.repos import pr_state_latest
from tidewater.sources.tables import bronze_snapshot


def _by_bot() -> F.Column:
    return F.coalesce(F.col("user_login").endswith("[bot]"), F.lit(False))


def repo_push_volume_daily(pushes: DataFrame) -> DataFrame:
    """Pushes, distinct pushers and the share of pushes by bots, per repository and UTC day."""
    rows = pushes.where(F.col("repo_id").isNotNull() & F.col("event_time").isNotNull())
    n = F.count(F.lit(1))
    return rows.groupBy("repo_id", utc_day(F.col("event_time")).alias("day")).agg(
        n.alias("pushes"), F.countDistinct("user_id").alias("pushers"),
        (F.count_if(_by_bot()) / n).alias("bot_share"))


def pr_review_latency_by_state(pr: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean hours from a PR's opening to its first review of each verdict, per
    organisation and week of that review.  PRs without an opening are left out;
    events without a PR id count as one PR."""
    dated = F.col("org_name").isNotNull() & F.col("event_time").isNotNull()
    opened = (pr.where(dated & (F.col("action") == "opened"))
              .groupBy(F.col("pr_id").alias("_pr")).agg(F.min("event_time").alias("_opened")))
    firsts = reviews.where(dated).groupBy("pr_id", "review_state").agg(
        F.min(F.struct("event_time", "org_name")).alias("_first"))
    both = firsts.join(opened, firsts["pr_id"].eqNullSafe(opened["_pr"]))
    seconds = whole_seconds(F.col("_first.event_time")) - whole_seconds(F.col("_opened"))
    return both.groupBy(F.col("_first.org_name").alias("org_name"),
                        week_start(F.col("_first.event_time")).alias("week_start"), "review_state").agg(
        F.count(F.lit(1)).alias("prs"), (F.avg(seconds) / 3600).alias("mean_hours"))


def suspect_star_share(events: DataFrame) -> DataFrame:
    """Per repository, its stars and those from accounts seen on one UTC day only.

    ``events``: rows of all typed tables.  Stars are counted per repository and
    user before they meet the accounts, so a busy account sends few rows.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    day = utc_day(F.col("event_time"))
    one_day = (rows.groupBy(F.col("user_id").alias("_user")).agg(F.min(day).alias("_a"), F.max(day).alias("_b"))
               .where(F.col("_a") == F.col("_b")).select("_user"))
    stars = (rows.where((F.col("kind") == "watch") & F.col("id").isNotNull() & F.col("repo_id").isNotNull())
             .groupBy("repo_id", "user_id").agg(F.count(F.lit(1)).alias("_n")))
    joined = stars.join(one_day, stars["user_id"] == one_day["_user"], "left")
    suspect = F.when(F.col("_user").isNotNull(), F.col("_n")).otherwise(0)
    out = joined.groupBy("repo_id").agg(F.sum("_n").alias("stars"), F.sum(suspect).alias("suspect_stars"))
    return out.withColumn("suspect_share", F.col("suspect_stars") / F.col("stars"))


def reviewer_suggestions(pr: DataFrame, reviews: DataFrame, k: int = 3) -> DataFrame:
    """For each open PR without a review, the ``k`` people other than its author
    who reviewed most PRs in its repository (ties: smaller user id).

    A PR excludes one person at most, so each repository's first ``k + 1``
    reviewers suffice, and no PR meets all reviewers of its repository.
    """
    reviewed = reviews.where(F.col("pr_id").isNotNull())
    order = F.struct(F.col("event_time").isNull(), F.col("event_time"), F.col("id").isNull(), F.col("id"))
    authors = (pr.where((F.col("action") == "opened") & F.col("pr_id").isNotNull())
               .groupBy("pr_id").agg(F.min_by(F.struct("user_id"), order)["user_id"].alias("_author")))
    waiting = (pr_state_latest(pr).where((F.col("state") == "open") & F.col("repo_id").isNotNull())
               .select("pr_id", "repo_id")
               .join(reviewed.select("pr_id").distinct(), "pr_id", "left_anti")
               .join(authors, "pr_id", "left"))
    most = Window.partitionBy("repo_id").orderBy(F.desc("prs_reviewed"), "user_id")
    leading = (reviewed.where(F.col("repo_id").isNotNull() & F.col("user_id").isNotNull())
               .groupBy("repo_id", "user_id").agg(F.countDistinct("pr_id").alias("prs_reviewed"))
               .withColumn("_place", F.row_number().over(most)).where(F.col("_place") <= k + 1))
    fits = waiting.join(leading, "repo_id").where(~F.col("user_id").eqNullSafe(F.col("_author")))
    rank = F.row_number().over(Window.partitionBy("pr_id").orderBy("_place"))
    return fits.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "pr_id", "rank", "repo_id", "user_id", "prs_reviewed")


def review_wait_parts(events: DataFrame) -> DataFrame:
    """Per PR, mergeable partial state of its wait for a review, from PR and review events (told apart by ``kind``)."""
    pr, action, time = F.col("kind") == "pr", F.col("action"), F.col("event_time")
    opening = F.struct("event_time", F.col("id").isNull().alias("unnamed"), "id", "repo_id")
    return events.where(F.col("pr_id").isNotNull() & time.isNotNull()).groupBy("pr_id").agg(
        F.min(F.when(pr & (action == "opened"), opening)).alias("opening"),
        F.min(F.when(pr & action.isin("closed", "merged"), time)).alias("first_end"),
        F.min(F.when(F.col("kind") == "pr_review", time)).alias("first_review"), F.max(time).alias("latest"))


def merge_review_waits(parts: DataFrame) -> DataFrame:
    """One partial state per PR from several."""
    return parts.groupBy("pr_id").agg(*[F.min(c).alias(c) for c in ("opening", "first_end", "first_review")], F.max("latest").alias("latest"))


def unreviewed_pr_alerts(parts: DataFrame, hours: int = 24) -> DataFrame:
    """PRs that stayed open for ``hours`` without any review.

    The clock is the latest event of all PRs, so an alert needs no further event
    of its own PR.  A review or an end that arrives late but came in time takes
    the alert back.
    """
    alert = F.col("opening.event_time") + F.make_dt_interval(hours=F.lit(hours))
    in_time = F.least("first_review", "first_end") <= F.col("alert_time")
    now = parts.agg(F.max("latest")).scalar()
    return (parts.withColumn("alert_time", alert).where((F.col("alert_time") <= now) & ~F.coalesce(in_time, F.lit(False)))
            .select("pr_id", F.col("opening.repo_id").alias("repo_id"), F.col("opening.event_time").alias("opened_time"),
                    "alert_time", F.col("first_review").alias("first_review_time")))


def bus_factor(pushes: DataFrame) -> DataFrame:
    """Per repository, its human pushers and the fewest of them who made half of the pushes.

    Users with equally many pushes are one step of the running sum, so even a
    repository with millions of pushers has few rows to order.
    """
    human = pushes.where(F.col("repo_id").isNotNull() & F.col("user_id").isNotNull() & ~_by_bot())
    steps = (human.groupBy("repo_id", "user_id").agg(F.count(F.lit(1)).alias("_each"))
             .groupBy("repo_id", "_each").agg(F.count(F.lit(1)).alias("_users")))
    whole = Window.partitionBy("repo_id")
    before = whole.orderBy(F.desc("_each")).rowsBetween(Window.unboundedPreceding, -1)
    made = F.col("_each") * F.col("_users")
    steps = steps.select("repo_id", "_each", "_users", F.sum(made).over(whole).alias("_all"),
                         F.coalesce(F.sum(made).over(before), F.lit(0)).alias("_made"),
                         F.coalesce(F.sum("_users").over(before), F.lit(0)).alias("_ahead"))
    # Twice the pushes are compared with all of them, which keeps the numbers whole.
    missing = F.col("_all") - 2 * F.col("_made")
    needed = F.col("_ahead") + F.ceil(missing / (2 * F.col("_each")))
    reaches_half = (missing > 0) & (missing <= 2 * made)
    return steps.groupBy("repo_id").agg(F.sum("_users").alias("pushers"),
                                        F.max(F.when(reaches_half, needed)).alias("bus_factor"))


def issue_answers(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Per repository, opened issues, those answered by somebody else, and the mean hours to the first answer."""
    opened = (issues.where((F.col("action") == "opened") & F.col("issue_id").isNotNull() & F.col("event_time").isNotNull())
              .groupBy("issue_id").agg(F.min_by(
                  F.struct("user_id", "repo_id", "event_time"),
                  F.struct(F.col("event_time"), F.col("id").isNull(), F.col("id"))).alias("_o"))
              .select("issue_id", F.col("_o.user_id").alias("_opener"), F.col("_o.repo_id").alias("repo_id"),
                      F.col("_o.event_time").alias("_at")))
    said = (comments.where((F.col("action") == "created") & F.col("user_id").isNotNull())
            .select("issue_id", F.col("user_id").alias("_by"), F.col("event_time").alias("_said")))
    answers = (opened.join(said, "issue_id")
               .where((F.col("_said") >= F.col("_at")) & ~F.col("_by").eqNullSafe(F.col("_opener")))
               .groupBy("issue_id").agg(F.min("_said").alias("_answer")))
    hours = (F.unix_micros("_answer") - F.unix_micros("_at")) / 3.6e9
    return (opened.where(F.col("repo_id").isNotNull()).join(answers, "issue_id", "left")
            .groupBy("repo_id").agg(F.count(F.lit(1)).alias("issues"), F.count("_answer").alias("answered"),
                                    F.avg(hours).alias("mean_answer_hours")))


def repo_health_scorecard(pushes: DataFrame, pr: DataFrame, issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Per repository, how many people carry the pushes, how PRs end and how fast issues get an answer."""
    states = pr_state_latest(pr).where(F.col("repo_id").isNotNull())
    ends = states.groupBy("repo_id").agg(F.try_divide(
        F.count_if(F.col("state") == "merged"),
        F.count_if(F.col("state").isin("merged", "closed"))).alias("merge_share"))
    named = [t.where(F.col("repo_id").isNotNull()).select("repo_id").distinct() for t in (pushes, issues)]
    repos = named[0].unionByName(named[1]).unionByName(ends.select("repo_id")).distinct()
    out = (repos.join(bus_factor(pushes), "repo_id", "left").join(ends, "repo_id", "left")
           .join(issue_answers(issues, comments), "repo_id", "left"))
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pushers", "bus_factor", "issues", "answered")}
    return out.select("repo_id", counts["pushers"], counts["bus_factor"], "merge_share",
                      counts["issues"], counts["answered"], "mean_answer_hours")


def _kinds(spark: SparkSession, tables_dir: str, kinds: list[str], extra: list[str]) -> list[DataFrame]:
    rows = activity(bronze_snapshot(spark, tables_dir), kinds, extra)
    return [rows.where(F.col("kind") == k) for k in kinds]


def run_repo_push_volume_daily(spark, tables_dir):
    return repo_push_volume_daily(activity(bronze_snapshot(spark, tables_dir), ["push"], envelope=["user_id", "user_login", "repo_id"]))


def run_pr_review_latency_by_state(spark, tables_dir):
    return pr_review_latency_by_state(*_kinds(spark, tables_dir, ["pr", "pr_review"],
                                              ["action", "pr_id", "review_state"]))


def run_suspect_star_share(spark, tables_dir):
    return suspect_star_share(activity(bronze_snapshot(spark, tables_dir), envelope=["user_id", "repo_id"]))


def run_reviewer_suggestions(spark, tables_dir):
    return reviewer_suggestions(*_kinds(spark, tables_dir, ["pr", "pr_review"], ["action", "pr_id"]))


def run_repo_health_scorecard(spark, tables_dir):
    return repo_health_scorecard(*_kinds(spark, tables_dir, ["push", "pr", "issues", "issue_comment"],
                                         ["action", "pr_id", "issue_id"]))


def contributor_funnel(events: DataFrame) -> DataFrame:
    """Per repository, how many people starred it, then joined a discussion, then
    opened a pull request, and got it merged.

    ``events``: rows with ``kind`` (watch, issues, issue_comment, pr), ``user_id``,
    ``repo_id``, ``event_time``, ``action`` and ``pr_id``.  A step counts only at
    or after the one before it.  Anybody may do the merge.
    """
    who = ["user_id", "repo_id"]
    kind, action, time = F.col("kind"), F.col("action"), F.col("event_time")
    rows = events.where(F.col("user_id").isNotNull() & F.col("repo_id").isNotNull() & time.isNotNull())
    stars = rows.where(kind == "watch").groupBy(*who).agg(F.min(time).alias("star"))
    said = ((kind == "issues") & (action == "opened")) | ((kind == "issue_comment") & (action == "created"))
    talks = rows.where(said).join(stars, who).where(time >= F.col("star")).groupBy(*who).agg(F.min(time).alias("talk"))
    merges = (rows.where((kind == "pr") & (action == "merged") & F.col("pr_id").isNotNull())
              .groupBy("pr_id").agg(F.max(time).alias("last_merge")))
    proposals = (rows.where((kind == "pr") & (action == "opened")).join(talks, who).where(time >= F.col("talk"))
                 .join(merges, "pr_id", "left").groupBy(*who)
                 .agg(F.min(time).alias("proposal"), F.max(F.coalesce(F.col("last_merge") >= time, F.lit(False))).alias("merged")))
    people = stars.join(talks, who, "left").join(proposals, who, "left")
    hours = (F.unix_micros("proposal") - F.unix_micros("star")) / 3.6e9
    return people.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("starred"), F.count("talk").alias("talked"), F.count("proposal").alias("proposed"),
        F.count_if("merged").alias("merged"), F.avg(hours).alias("mean_hours_to_proposal"))


def run_contributor_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contributor_funnel(activity(bronze_snapshot(spark, tables_dir), ["watch", "issues", "issue_comment", "pr"], ["action", "pr_id"]))
