"""Hand-worked cases for the reports on pushers, reviewers, stars and answers.  All rows are made up."""

import datetime as dt

import pytest

from tidewater.plans import community, repos
from tidewater.sources.download import run_report

MONDAY = dt.datetime(2024, 1, 1)


def at(hours):
    return MONDAY + dt.timedelta(hours=hours)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


PR = "id long, event_time timestamp, user_id long, org_name string, repo_id long, repo_name string, action string, pr_id long"
REVIEW = "id long, event_time timestamp, user_id long, org_name string, repo_id long, pr_id long, review_state string"


def test_push_volume_counts_bots_and_unknown_pushers(spark):
    pushes = spark.createDataFrame(
        [(5, 1, "ann", at(1)), (5, 1, "ann-new", at(2)), (5, 2, "ci[bot]", at(3)), (5, None, None, at(4)),
         (5, 1, "ann", at(25)), (None, 1, "ann", at(1)), (5, 1, "ann", None)],
        "repo_id long, user_id long, user_login string, event_time timestamp")
    assert rows_of(community.repo_push_volume_daily(pushes)) == [
        (5, dt.date(2024, 1, 1), 4, 2, 0.25), (5, dt.date(2024, 1, 2), 1, 1, 0.0)]


def test_review_latency_takes_the_first_review_of_each_verdict(spark):
    pr = spark.createDataFrame(
        [(1, at(10), 1, "org", 5, "r", "opened", 7), (2, at(12), 1, "org", 5, "r", "opened", 7),
         (3, at(10), 1, "org", 5, "r", "opened", None), (4, at(1), 1, None, 5, "r", "opened", 8)], PR)
    reviews = spark.createDataFrame(
        [(1, at(11.5), 2, "org", 5, 7, "approved"), (2, at(20), 2, "org", 5, 7, "approved"),
         (3, at(9), 2, "org", 5, 7, None), (4, at(13), 2, "org", 5, None, "approved"),
         (5, at(13), 2, "org", 5, 8, "approved")], REVIEW)
    assert rows_of(community.pr_review_latency_by_state(pr, reviews)) == [
        ("org", dt.date(2024, 1, 1), "approved", 2, 2.25), ("org", dt.date(2024, 1, 1), None, 1, -1.0)]


def test_suspect_stars_come_from_accounts_of_one_day(spark):
    events = spark.createDataFrame(
        [("watch", 1, 5, 1, at(1)), ("watch", 2, 5, 1, at(2)),  # account 1: two stars on one day
         ("watch", 3, 5, 2, at(1)), ("push", 4, 6, 2, at(30)),  # account 2: active on two days
         ("watch", None, 5, 3, at(1)), ("watch", 6, 7, 2, at(1)), ("watch", 7, 5, None, at(1))],
        "kind string, id long, repo_id long, user_id long, event_time timestamp")
    assert rows_of(community.suspect_star_share(events)) == [(5, 3, 2, 2 / 3), (7, 1, 0, 0.0)]


def test_suggested_reviewers_leave_out_the_author(spark):
    pr = spark.createDataFrame(
        [(1, at(1), 11, "org", 5, "r", "opened", 1), (2, at(1), None, "org", 5, "r", "opened", 2),
         (3, at(1), 11, "org", 5, "r", "opened", 3), (4, at(1), 11, "org", 5, "r", "opened", 4),
         (5, at(2), 11, "org", 5, "r", "closed", 4), (6, at(1), 11, "org", 6, "s", "opened", 5)], PR)
    reviewed = {11: [3, 30, 31], 12: [3, 30], 13: [3, 3], 14: [3], 15: [3]}
    reviews = spark.createDataFrame(
        [(i, at(3), user, "org", 5, pr_id, "approved") for i, (user, pr_id) in
         enumerate((u, p) for u, prs in reviewed.items() for p in prs)], REVIEW)
    assert rows_of(community.reviewer_suggestions(pr, reviews)) == [
        (1, 1, 5, 12, 2), (1, 2, 5, 13, 1), (1, 3, 5, 14, 1),
        (2, 1, 5, 11, 3), (2, 2, 5, 12, 2), (2, 3, 5, 13, 1)]


@pytest.mark.parametrize("counts, fewest", [([1], 1), ([3, 3], 1), ([2, 2, 2], 2), ([5, 1, 1, 1, 1], 1),
                                            ([4, 3, 3, 3, 3, 1], 3), ([1] * 7, 4)])
def test_bus_factor_is_the_fewest_with_half_of_the_pushes(spark, counts, fewest):
    pushes = spark.createDataFrame([(5, user, "u") for user, n in enumerate(counts) for _ in range(n)]
                                   + [(5, 99, "ci[bot]")] * 50, "repo_id long, user_id long, user_login string")
    assert rows_of(community.bus_factor(pushes)) == [(5, len(counts), fewest)]


def test_scorecard_covers_repositories_without_pushes(spark):
    pushes = spark.createDataFrame([(5, 1, "ann")], "repo_id long, user_id long, user_login string")
    pr = spark.createDataFrame([(1, at(1), 1, "org", 6, "s", "merged", 1), (2, at(1), 1, "org", 6, "s", "closed", 2),
                                (3, at(1), 1, "org", 6, "s", "opened", 3)], PR)
    talk = "id long, event_time timestamp, user_id long, repo_id long, action string, issue_id long"
    issues = spark.createDataFrame([(1, at(1), 1, 7, "opened", 1), (2, at(1), None, 7, "opened", 2),
                                    (3, at(1), 1, 7, "opened", 3), (4, at(1), 1, 8, "closed", 4)], talk)
    comments = spark.createDataFrame([(1, at(2), 1, 7, "created", 1), (2, at(0), 2, 7, "created", 1),
                                      (3, at(2.5), 2, 7, "created", 1), (4, at(1.5), 1, 7, "created", 2)], talk)
    assert rows_of(community.repo_health_scorecard(pushes, pr, issues, comments)) == [
        (5, 1, 1, None, 0, 0, None), (6, 0, 0, 0.5, 0, 0, None), (7, 0, 0, None, 3, 2, 1.0), (8, 0, 0, None, 0, 0, None)]


def test_download_run_fails_on_new_slots_only(spark):
    ledger = spark.createDataFrame(
        [(1, at(0), "a", 200, at(50)), (1, at(1), "b", None, at(51)), (1, at(1), "b", None, at(51)),
         (2, at(2), "c", 200, at(60)), (2, at(1), "b", 404, at(61)), (3, at(1), "b", 500, at(70)), (3, at(1), "b", 200, at(71))],
        "run_id long, slot timestamp, file_name string, status int, attempted_at timestamp")
    assert rows_of(run_report(ledger)) == [
        (1, 2, 0, 1, ["b"], True, at(51), at(2)), (2, 1, 1, 1, ["b"], False, at(61), at(3)),
        (3, 0, 1, 1, [], False, at(71), at(3))]


def test_funnel_counts_each_step_only_after_the_one_before(spark):
    events = spark.createDataFrame(
        [("watch", 1, 5, at(1), "started", None), ("watch", 1, 5, at(9), "started", None),
         ("issue_comment", 1, 5, at(2), "created", None), ("pr", 1, 5, at(3), "opened", 70), ("pr", 9, 5, at(4), "merged", 70),
         ("watch", 2, 5, at(1), "started", None), ("pr", 2, 5, at(2), "opened", 71),  # no word before the pull request
         ("issues", 2, 5, at(3), "opened", None), ("issues", 3, 5, at(0), "opened", None), ("watch", 3, 5, at(1), "started", None),
         ("watch", 4, 5, at(1), "started", None), ("issues", 4, 5, at(1), "opened", None), ("pr", 4, 5, at(6), "opened", 72),
         ("pr", 4, 5, at(5), "merged", 72), ("watch", None, 5, at(1), "started", None), ("issues", 5, 6, at(1), "opened", None)],
        "kind string, user_id long, repo_id long, event_time timestamp, action string, pr_id long")
    assert rows_of(community.contributor_funnel(events)) == [(5, 4, 3, 2, 1, 3.5)]


def test_backlog_follows_items_that_change_repository(spark):
    events = spark.createDataFrame(
        [("issues", 1, at(1), 5, "opened", 30, None), ("issues", 2, at(50), 6, "reopened", 30, None),
         ("pr", 3, at(2), 5, "opened", None, 30), ("pr", 4, at(3), 5, "closed", None, 30), ("pr", None, at(3), 5, "reopened", None, 30),
         ("issues", 5, at(4), 7, "opened", 31, None), ("issues", 6, at(5), 5, "labeled", 31, None), ("issues", 7, at(6), 5, "closed", 31, None),
         ("pr", 8, at(73), 5, "opened", None, 32), ("pr", 9, None, 5, "closed", None, 32)],
        "kind string, id long, event_time timestamp, repo_id long, action string, issue_id long, pr_id long")
    days = [dt.date(2024, 1, n) for n in (1, 2, 3, 4)]
    assert rows_of(repos.open_backlog_daily(events)) == [
        (5, days[0], 1, 0), (5, days[1], 1, 0), (5, days[2], 0, 0), (5, days[3], 0, 1), (6, days[2], 1, 0), (6, days[3], 1, 0),
        *((7, day, 0, 0) for day in days)]
