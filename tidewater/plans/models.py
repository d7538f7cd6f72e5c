"""Learned and heuristic models over the activity tables: merge likelihood
of open pull requests, automated-account detection and hourly volume
forecasts.  All features are DataFrame aggregates; the classifier is
Spark ML's distributed logistic regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.silver import activity, silver
from tidewater.plans.activity import attach_scalar
from tidewater.plans.quality import typed_events
from tidewater.plans.repos import STATE_ACTIONS
from tidewater.sources.tables import bronze_snapshot, write_and_read


def pr_features(pr: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per PR: outcome label (1 merged, 0 closed unmerged, NULL still open)
    and what was known before the outcome.

    The closing or merging event and everything after it are left out, so a
    finished PR looks as it did while it was still open.
    """
    both = (pr.select("pr_id", "event_time", "id", "action", "org_name", "source_branch", F.lit(False).alias("is_review"))
            .unionByName(reviews.select("pr_id", "event_time", "id", "review_state", F.lit(True).alias("is_review")),
                         allowMissingColumns=True)
            .where(F.col("pr_id").isNotNull() & F.col("event_time").isNotNull()))
    of_state = F.when(F.col("action").isin(STATE_ACTIONS), F.struct("event_time", "id", "action"))
    rows = both.withColumn("last", F.max(of_state).over(Window.partitionBy("pr_id")))
    is_open = F.col("last.action").isin("opened", "reopened")
    early = (is_open | (F.col("event_time") < F.col("last.event_time"))) & ~F.coalesce("action", F.lit("")).isin("closed", "merged")

    def known(condition):
        return F.count_if(early & condition).cast("double")

    out = rows.groupBy("pr_id").agg(
        F.first("last.action").alias("last_action"),
        known(F.col("is_review")).alias("reviews"),
        known(F.col("review_state") == "approved").alias("approvals"),
        known(F.col("review_state") == "changes_requested").alias("change_requests"),
        F.max(F.col("org_name").isNotNull()).cast("double").alias("in_org"),
        F.least(known(F.col("action") == "reopened"), F.lit(1.0)).alias("was_reopened"),
        known(~F.col("is_review")).alias("events"),
        F.coalesce(F.max(F.length("source_branch")), F.lit(0)).cast("double").alias("branch_len"))
    state = F.when(F.col("last_action").isin("opened", "reopened"), "open").otherwise(F.col("last_action"))
    label = F.when(F.col("last_action") == "merged", 1.0).when(F.col("last_action") == "closed", 0.0)
    return out.select("pr_id", state.alias("state"), label.alias("label"), *FEATURES)


FEATURES = ["reviews", "approvals", "change_requests", "in_org", "was_reopened", "events", "branch_len"]


def pr_merge_likelihood(pr: DataFrame, reviews: DataFrame) -> DataFrame:
    """Train on finished PRs, score open ones: ``merge_probability``."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    feats = pr_features(pr, reviews)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(feats)
    done = assembled.where(F.col("label").isNotNull())
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(done)
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(scaler.transform(done))
    open_prs = scaler.transform(assembled.where(F.col("state") == "open"))
    scored = model.transform(open_prs)
    return scored.select("pr_id", "reviews", "approvals", "events",
                         vector_to_array("probability")[1].alias("merge_probability"))


def bot_account_detection(events: DataFrame) -> DataFrame:
    """Per actor: activity features and an ``is_bot`` verdict.

    An actor is automated when its login carries the ``[bot]`` suffix, or
    when it is active in at least 20 of the 24 hours of the day and averages
    more than 50 events per active day with pushes making most of them.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    per = rows.groupBy("user_id").agg(
        F.max_by("user_login", F.struct("event_time", "id")).alias("login"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(F.to_date("event_time")).alias("active_days"),
        F.countDistinct(F.hour("event_time")).alias("active_hours_of_day"),
        F.avg((F.col("kind") == "push").cast("double")).alias("push_share"),
        F.countDistinct("repo_id").alias("repos"))
    per = per.withColumn("events_per_day", F.col("events") / F.col("active_days"))
    by_name = F.coalesce(F.lower("login").endswith("[bot]"), F.lit(False))
    by_rhythm = ((F.col("active_hours_of_day") >= 20) & (F.col("events_per_day") > 50)
                 & (F.col("push_share") > 0.5))
    return per.select("user_id", "login", "events", "active_days", "active_hours_of_day",
                      "events_per_day", "push_share", "repos",
                      (by_name | by_rhythm).alias("is_bot"),
                      F.when(by_name, "login").when(by_rhythm, "rhythm").alias("reason"))


def event_volume_forecast(bronze: DataFrame, days: int = 7, half_life: float = 4.0) -> DataFrame:
    """Hourly events per type for the ``days`` after the last hour seen.

    Seasonal profile: the mean count at the same weekday and hour over all
    weeks of the archive, where a week counts half as much as one ``half_life``
    weeks later, scaled by the ratio of the last week's volume to the profile's
    mean week.
    """
    ev = typed_events(bronze, owners=[])
    hourly = ev.groupBy("type", F.date_trunc("hour", "ts_created").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"))
    # Every part below reads the few hourly counts, so the events are counted once.
    hourly = write_and_read(bronze.sparkSession, hourly, "hourly-volume")
    last = hourly.agg(F.max("hour").alias("_last"))
    h = attach_scalar(hourly, last)
    age = F.floor((F.unix_seconds("_last") - F.unix_seconds("hour")) / (7 * 86400))
    h = h.withColumn("weight", F.pow(F.lit(0.5), age / half_life))
    # Weeks without events count as well: the weights of all ages up to the oldest.
    decay = 0.5 ** (1 / half_life)
    weeks = h.agg(((1 - F.pow(F.lit(decay), F.max(age) + 1)) / (1 - decay)).alias("_weeks"))
    h = attach_scalar(h, weeks)
    h = h.withColumn("slot", F.weekday("hour") * 24 + F.hour("hour"))
    profile = h.groupBy("type", "slot").agg((F.sum(F.col("events") * F.col("weight")) / F.first("_weeks")).alias("mean_events"))
    recent = h.where(F.col("hour") > F.col("_last") - F.expr("INTERVAL 7 DAYS")).groupBy(
        F.col("type").alias("_t")).agg(F.sum("events").alias("last_week"))
    scale = profile.groupBy(F.col("type").alias("_s")).agg(F.sum("mean_events").alias("mean_week"))
    horizon = last.select(F.explode(F.sequence(F.col("_last") + F.expr("INTERVAL 1 HOUR"),
                                               F.col("_last") + F.expr(f"INTERVAL {days * 24} HOURS"),
                                               F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    horizon = horizon.withColumn("slot", F.weekday("hour") * 24 + F.hour("hour"))
    fc = horizon.join(profile, "slot")
    fc = fc.join(recent, fc["type"] == recent["_t"], "left").join(scale, fc["type"] == scale["_s"], "left")
    ratio = F.coalesce(F.col("last_week") / F.col("mean_week"), F.lit(1.0))
    return fc.select("type", "hour", (F.col("mean_events") * ratio).alias("forecast_events"))


def _bronze(spark, tables_dir):
    return bronze_snapshot(spark, tables_dir)


def run_pr_merge_likelihood(spark, tables_dir):
    b = _bronze(spark, tables_dir)
    return pr_merge_likelihood(silver(b, "pr"), silver(b, "pr_review"))


def run_bot_account_detection(spark, tables_dir):
    return bot_account_detection(activity(_bronze(spark, tables_dir), envelope=["user_id", "user_login", "repo_id"]))


def run_event_volume_forecast(spark, tables_dir):
    return event_volume_forecast(_bronze(spark, tables_dir))
