"""Queries without an exact answer, checked against brute force on the
sf0.01 tables or on small made-up inputs."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import event, lines_frame
from tidewater.operators.bronze import parse_lines
from tidewater.operators.silver import activity, silver
from tidewater.plans import activity as act
from tidewater.plans import gold, models, quality, repos
from tidewater.sources.tables import bronze_snapshot


@pytest.fixture(scope="module")
def bronze(spark, data_dir):
    return bronze_snapshot(spark, os.path.join(data_dir, "sf0.01"))


def test_sketches_within_bounds(bronze):
    ev = activity(bronze)
    rows = ev.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    exact = {r[0]: r[1] for r in rows.groupBy(F.to_date("event_time")).agg(F.countDistinct("user_id")).collect()}
    approx = {r["day"]: r["active_users"] for r in act.approx_daily_active_users(ev).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.03 * exact[d] for d in exact)
    w = silver(bronze, "watch")
    wr = w.where(F.col("repo_id").isNotNull() & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in wr.groupBy("repo_id", F.to_date("event_time"))
             .agg(F.countDistinct("user_id")).collect()}
    approx = {(r["repo_id"], r["day"]): r["stargazers"] for r in repos.approx_distinct_stargazers(w).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.25 * exact[k] and approx[k] >= 1 for k in exact)


def test_heavy_hitters_bounds(bronze):
    ev = activity(bronze)
    rows = ev.where(F.col("repo_id").isNotNull())
    n = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy("repo_id").count().collect()}
    got = {r["repo_id"]: r["est_events"] for r in act.heavy_hitter_repos(ev).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert not {k for k, v in exact.items() if v < 0.005 * n} & set(got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_quantiles_come_from_the_data_near_the_rank(bronze):
    m = gold.pr_milestones(silver(bronze, "pr"), silver(bronze, "pr_review"))
    groups = {}
    for r in m.collect():
        groups.setdefault((r["org_name"], r["year"], r["week"]), []).append(r["cycle_time_seconds"])
    for r in gold.pr_cycle_quantiles(m).collect():
        v = sorted(groups[(r["org_name"], r["year"], r["week"])])
        assert r["pr_closed"] == len(v)
        for q, col in ((0.5, "p50_cycle"), (0.9, "p90_cycle")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert any(abs(k - math.ceil(q * len(v))) <= math.ceil(0.01 * len(v)) for k in ranks)


def test_sample_is_consistent_and_scaled(bronze):
    a = {r["type"]: (r["sampled"], r["est_events"]) for r in quality.sampled_type_mix(bronze).collect()}
    b = {r["type"]: (r["sampled"], r["est_events"]) for r in quality.sampled_type_mix(bronze).collect()}
    assert a == b
    exact = {r[0]: r[1] for r in quality.typed_events(bronze).groupBy("type").count().collect()}
    assert all(est == s * 100 and s <= exact[t] for t, (s, est) in a.items())
    total_sampled = sum(s for s, _ in a.values())
    assert 0.5 * 0.01 * sum(exact.values()) <= total_sampled <= 1.5 * 0.01 * sum(exact.values())


def test_bot_detection(spark):
    # Made-up actors: a [bot] login, a round-the-clock pusher, and a person.
    base = dt.datetime(2024, 12, 16)
    rows = [("push", 1, 1, "relay-bot[bot]", base, 1)]
    rows += [("push", 100 + i, 2, "nightowl", base + dt.timedelta(minutes=20 * i), 2) for i in range(72)]
    rows += [("issues", 1000 + i, 3, "person", base + dt.timedelta(hours=10, minutes=i), 3) for i in range(5)]
    ev = spark.createDataFrame(rows, "kind string, id long, user_id long, user_login string, "
                                     "event_time timestamp, repo_id long")
    got = {r["user_id"]: (r["is_bot"], r["reason"]) for r in models.bot_account_detection(ev).collect()}
    assert got == {1: (True, "login"), 2: (True, "rhythm"), 3: (False, None)}


def test_forecast_of_a_flat_series_is_flat(spark):
    start = dt.datetime(2024, 12, 1)
    lines = []
    for h in range(24 * 28):
        t = start + dt.timedelta(hours=h)
        src = t.strftime("%Y-%m-%d/%Y-%m-%d-") + str(t.hour) + ".json.gz"
        for k in range(3):
            lines.append((src, event(h * 10 + k, "PushEvent", created_at=t.strftime("%Y-%m-%dT%H:05:00Z"))))
    out = models.event_volume_forecast(parse_lines(lines_frame(spark, lines))).collect()
    assert len(out) == 7 * 24
    assert all(abs(r["forecast_events"] - 3.0) < 1e-9 for r in out)
    assert min(r["hour"] for r in out) == start + dt.timedelta(hours=24 * 28)


def test_merge_likelihood_scores_open_prs(bronze):
    pr, rv = silver(bronze, "pr"), silver(bronze, "pr_review")
    got = models.pr_merge_likelihood(pr, rv).collect()
    states = {r["pr_id"]: r["state"] for r in repos.pr_state_latest(pr).collect()}
    assert got and all(states[r["pr_id"]] == "open" for r in got)
    assert all(0.0 <= r["merge_probability"] <= 1.0 for r in got)
    assert len(got) == sum(1 for s in states.values() if s == "open")


def test_merge_likelihood_learns_from_what_came_before_the_outcome(spark):
    """Made-up pull requests: approved in time means merged, and closed ones are approved only afterwards."""
    def at(hour):
        return dt.datetime(2024, 12, 16, hour)

    prs, reviews = [], []
    for i in range(40):
        good, finished = i % 2 == 0, i < 30
        prs.append((i, at(1), 10 * i, "opened"))
        if finished:
            prs.append((i, at(10), 10 * i + 1, "merged" if good else "closed"))
        if good or finished:
            reviews.append((i, at(5) if good else at(20), 10 * i + 2, "approved"))
    pr = (spark.createDataFrame(prs, "pr_id bigint, event_time timestamp, id bigint, action string")
          .withColumns({"org_name": F.lit("org1"), "source_branch": F.lit("main")}))
    rv = spark.createDataFrame(reviews, "pr_id bigint, event_time timestamp, id bigint, review_state string")
    got = {r["pr_id"]: r["merge_probability"] for r in models.pr_merge_likelihood(pr, rv).collect()}
    assert sorted(got) == list(range(30, 40))
    assert min(p for i, p in got.items() if i % 2 == 0) > 0.8 and max(p for i, p in got.items() if i % 2) < 0.2


def test_volume_forecast_reads_hourly_counts_only(spark):
    lines = [("2024-12-16/2024-12-16-10.json.gz", event(i, "PushEvent")) for i in range(3)]
    forecast = models.event_volume_forecast(parse_lines(lines_frame(spark, lines)))
    assert forecast.inputFiles() and all("hourly-volume" in path for path in forecast.inputFiles())
