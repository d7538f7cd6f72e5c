"""Hand-worked cases for the three headline reports and the ranking."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.ranking import rank_desc
from tidewater.plans import gold

T0 = dt.datetime(2024, 1, 2, 10, 0, 0)


def _at(day, seconds=0):
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=10, seconds=seconds)


def test_pr_cycle_weekly_hand_worked(spark):
    # (pr_id, org, opened day, review offsets, last action, its offset); made-up PRs.
    cases = [(1, "acme", "2024-01-02", [10, 20], "merged", 30),
             (2, "acme", "2024-01-03", [34], "merged", 11),
             (3, "acme", "2024-01-02", [], "merged", 50),
             (4, None, "2024-01-02", [10], "merged", 20),
             (5, "acme", "2024-01-02", [10], "closed", 20),
             (6, "beta", "2024-01-02", [40], "merged", 100),
             (7, "beta", "2024-12-30", [100], "merged", 200),
             (8, "gamma", "2024-01-02", [0], "merged", 0),
             (9, "omega", "2024-01-09", [5], "merged", 60)]
    pr_rows, rv_rows = [], []
    for pid, org, day, reviews, last, off in cases:
        pr_rows.append((pid, org, "opened", _at(day)))
        pr_rows.append((pid, org, last, _at(day, off)))
        rv_rows += [(pid, org, _at(day, r)) for r in reviews]
    pr = spark.createDataFrame(pr_rows, "pr_id long, org_name string, action string, event_time timestamp")
    rv = spark.createDataFrame(rv_rows, "pr_id long, org_name string, event_time timestamp")
    got = {(r["org_name"], r["year"], r["week"]): tuple(r)[3:]
           for r in gold.pr_cycle_weekly(gold.pr_milestones(pr, rv)).collect()}
    assert got == {
        ("acme", 2024, 1): (2, 20, 22, -1, Decimal("0.029")),
        ("beta", 2024, 1): (2, 150, 70, 80, Decimal("0.004")),
        ("gamma", 2024, 1): (1, 0, 0, 0, None),
        ("omega", 2024, 2): (1, 60, 5, 55, Decimal("0.000")),
    }


def test_pr_org_is_earliest_merge_events(spark):
    pr = spark.createDataFrame(
        [(1, "moved", "opened", _at("2024-01-02")), (1, "zeta", "merged", _at("2024-01-02", 30)),
         (1, "alpha", "merged", _at("2024-01-02", 30)), (1, "late", "merged", _at("2024-01-02", 90))],
        "pr_id long, org_name string, action string, event_time timestamp")
    rv = spark.createDataFrame([(1, "moved", _at("2024-01-02", 10))],
                               "pr_id long, org_name string, event_time timestamp")
    (row,) = gold.pr_milestones(pr, rv).collect()
    assert row["org_name"] == "alpha" and row["cycle_time_seconds"] == 30


def test_daily_user_rating_hand_worked(spark):
    d = "2024-01-02"
    rows = [("pr", 1, "user1", _at(d)), ("pr", 1, "user1", _at(d, 60)), ("pr_review", 1, "user1", _at(d)),
            ("issues", 1, "user1", _at(d)), ("push", 1, "user1", _at(d)), ("push", 1, "user1", _at(d)),
            ("push", 1, "user1", _at(d)), ("push", 1, "user1-new", _at(d, 3600)),
            ("push", 2, "user2", dt.datetime(2024, 1, 2, 23, 59, 59)),
            ("push", 2, "user2", dt.datetime(2024, 1, 3, 0, 0, 0))]
    ev = spark.createDataFrame(rows, "kind string, user_id long, user_login string, event_time timestamp")
    got = {(r["user_id"], r["user_login"]): tuple(r)[2:] for r in gold.daily_user_rating(ev, d).collect()}
    assert got == {(1, "user1"): (2, 1, 1, 3, 7, 18, d), (1, "user1-new"): (0, 0, 0, 1, 1, 1, d),
                   (2, "user2"): (0, 0, 0, 1, 1, 1, d)}


def test_repo_popularity_hand_worked(spark):
    rows = [(1, "acme/x", "acme", _at("2024-01-02")), (2, "acme/x", "acme", _at("2024-01-02")),
            (3, "acme/x", "acme", _at("2024-01-02")), (4, "acme/y", "acme", _at("2024-01-02")),
            (5, "acme/y", "acme", _at("2024-01-02")), (6, "acme/y", "acme", _at("2024-01-02")),
            (7, "solo/z", None, _at("2024-01-02")), (8, "acme/x", "acme", _at("2024-01-03"))]
    w = spark.createDataFrame(rows, "id long, repo_name string, org_name string, event_time timestamp")
    got = sorted((tuple(r) for r in gold.repo_popularity(w).collect()), key=str)
    assert got == sorted([(dt.date(2024, 1, 2), "acme/x", "acme", 3, 1), (dt.date(2024, 1, 2), "acme/y", "acme", 3, 1),
                   (dt.date(2024, 1, 2), "solo/z", None, 1, 3), (dt.date(2024, 1, 3), "acme/x", "acme", 1, 1)], key=str)


def test_histogram_rank_matches_window_rank(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), i, rnd.randint(0, 6)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k long, score long")
    for dense, fn in ((False, F.rank()), (True, F.dense_rank())):
        w = Window.partitionBy("g").orderBy(F.desc("score"))
        want = sorted((tuple(r) for r in df.withColumn("r", fn.over(w)).collect()), key=str)
        got = sorted((tuple(r) for r in rank_desc(df, ["g"], "score", out="r", dense=dense).collect()),
                     key=str)
        assert got == want
        top = sorted((tuple(r) for r in
                      rank_desc(df, ["g"], "score", out="r", dense=dense, limit=2).collect()), key=str)
        assert top == [r for r in want if r[3] <= 2]
