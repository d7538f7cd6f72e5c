"""Typed fields and reports worked out by hand on a few made-up events."""

import datetime as dt

import pytest
from conftest import event, lines_frame

from tidewater.operators.bronze import parse_lines
from tidewater.operators.silver import silver
from tidewater.plans import activity, history, repos
from tidewater.schemas import KINDS

FILE = "2024-12-16/2024-12-16-10.json.gz"


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 12, day, hour, minute)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def events(spark, schema, *values):
    """Rows of ``schema``; columns not given are NULL."""
    names = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schema)


@pytest.mark.parametrize("kind, payload, want", [
    ("pr_review", {"action": "created", "review": {"id": 5, "state": "approved", "submitted_at": "2024-12-16T09:00:00+02:00", "commit_id": "c1"},
                   "pull_request": {"id": "77"}}, ("created", 5, "approved", at(16, 7), 77, "c1")),
    ("pr_review", {"action": "", "review": {"id": 1.5, "state": None, "submitted_at": "soon"}, "pull_request": []}, ("", None, None, None, None, None)),
    ("create", {"ref": None, "ref_type": "repository", "master_branch": "main", "pusher_type": "user"}, (None, "repository", "main", "user")),
    ("create", {"ref": " a\né", "ref_type": "tag"}, (" a\né", "tag", None, None)),
    ("delete", {"ref": "x" * 400, "ref_type": "branch", "pusher_type": "deploy_key"}, ("x" * 400, "branch", "deploy_key")),
    ("member", {"action": "added", "member": {"id": 9, "login": "new", "type": "User"}}, ("added", 9, "new", "User")),
    ("member", {"action": "added", "member": None}, ("added", None, None, None)),
    ("release", {"action": "published", "release": {"id": 3, "tag_name": "v1", "name": "", "target_commitish": "main", "published_at": "2024-12-15T00:00:00Z",
                                                    "prerelease": False}}, ("published", 3, "v1", "", "main", at(15), False)),
    ("release", {"action": "published", "release": {"id": -3, "prerelease": [1]}}, ("published", -3, None, None, None, None, None)),
])
def test_typed_fields(spark, kind, payload, want):
    spec = KINDS[kind]
    bronze = parse_lines(lines_frame(spark, [(FILE, event(1, spec.event_type, payload=payload)), (FILE, event(2, "ForkEvent", payload=payload))]))
    (row,) = silver(bronze, kind).collect()
    assert (row["id"], row["user_login"], row["repo_name"]) == (1, "user1", "org1/repo5")
    assert tuple(row)[8:] == want


def test_issue_reports(spark):
    comments = events(spark, "id long, issue_id long, repo_id long, user_id long, action string, event_time timestamp, comment_text string",
                      dict(id=1, issue_id=7, repo_id=1, user_id=1, action="created", event_time=at(16), comment_text="A Crash"),
                      dict(id=2, issue_id=7, repo_id=1, user_id=1, action="created", event_time=at(17), comment_text="crashed, é"),
                      dict(id=3, issue_id=7, repo_id=1, user_id=2, action="deleted", event_time=at(18), comment_text="none"),
                      dict(id=4, issue_id=8, repo_id=1, user_id=3, action="created", event_time=at(18)))
    assert rows(repos.issue_discussion_stats(comments)) == [(7, 2, 1, at(16), at(17), 17), (8, 1, 1, at(18), at(18), 0)]
    assert rows(repos.comment_keyword_counts(comments, term="CRASH")) == [(1, 2, 1)]
    issues = events(spark, "id long, issue_id long, repo_id long, action string, event_time timestamp, issue_created_at timestamp, issue_closed_at timestamp",
                    dict(id=1, issue_id=7, repo_id=1, action="closed", event_time=at(17), issue_created_at=at(16), issue_closed_at=at(16, 1)),
                    dict(id=2, issue_id=7, repo_id=1, action="closed", event_time=at(18), issue_created_at=at(16), issue_closed_at=at(18)),
                    dict(id=3, issue_id=8, repo_id=1, action="closed", event_time=at(18), issue_created_at=at(17), issue_closed_at=at(17, 3)),
                    dict(id=4, issue_id=9, repo_id=1, action="opened", event_time=at(18), issue_created_at=at(17)))
    assert rows(repos.issue_resolution_weekly(issues)) == [(1, dt.date(2024, 12, 16), 2, 7200.0)]


def test_pull_request_reports(spark):
    schema = "id long, pr_id long, repo_id long, user_id long, org_name string, action string, event_time timestamp, commit_sha string, repo_name string"
    pr = events(spark, schema,
                dict(id=1, pr_id=7, repo_id=1, user_id=1, org_name="a", action="opened", event_time=at(16), commit_sha="s1"),
                dict(id=2, pr_id=7, repo_id=1, user_id=2, org_name="b", action="merged", event_time=at(17), commit_sha="s2"),
                dict(id=3, pr_id=8, repo_id=1, user_id=1, org_name="b", action="opened", event_time=at(24)),
                dict(id=4, pr_id=9, repo_id=1, user_id=3, action="opened", event_time=at(24)))
    assert rows(repos.first_time_pr_authors(pr)) == [(1, dt.date(2024, 12, 16), 1, 1), (1, dt.date(2024, 12, 23), 1, 2)]
    assert rows(repos.pr_outcome_by_org(pr)) == [("b", 2, 1, 0, 1, 0, 0.5)]
    assert rows(history.pr_org_conflicts(pr)) == [(7, ["a", "b"], False, 2)]
    pushes = events(spark, schema, dict(id=50, repo_id=1, user_id=1, event_time=at(15), commit_sha="s1"),
                    dict(id=51, repo_id=1, user_id=2, event_time=at(16), commit_sha="s2"), dict(id=52, repo_id=2, user_id=2, event_time=at(14), commit_sha="s2"))
    assert rows(repos.push_pr_link(pr, pushes)) == [(7, 2, at(15), 2)]
    reviews = events(spark, "pr_id long, org_name string, review_state string, event_time timestamp",
                     *[dict(pr_id=p, org_name="a", review_state=s, event_time=at(20)) for p, s in ((1, "approved"), (1, "approved"), (2, "approved"), (2, None))])
    assert rows(repos.review_state_weekly(reviews)) == [("a", dt.date(2024, 12, 16), "approved", 3, 2, 0.75), ("a", dt.date(2024, 12, 16), None, 1, 1, 0.25)]


def test_repository_reports(spark):
    schema = "id long, repo_id long, ref_type string, ref_name string, event_time timestamp"
    created = events(spark, schema, dict(repo_id=1, ref_type="branch", ref_name="x", event_time=at(16)), dict(repo_id=1, ref_type="tag", ref_name="t", event_time=at(16)))
    deleted = events(spark, schema, *[dict(repo_id=1, ref_type="branch", ref_name="x", event_time=t) for t in (at(15), at(16, 0, 1), at(17))])
    assert rows(repos.branch_lifetime(created, deleted)) == [(1, "x", at(16), at(16, 0, 1), 60)]
    releases = events(spark, "id long, repo_id long, release_id long, action string, published_at timestamp, event_time timestamp, is_prerelease boolean",
                      dict(id=1, repo_id=1, release_id=1, action="published", published_at=at(10), event_time=at(10), is_prerelease=True),
                      dict(id=2, repo_id=1, release_id=2, action="published", published_at=at(11), event_time=at(11), is_prerelease=False),
                      dict(id=3, repo_id=1, release_id=3, action="published", published_at=at(14), event_time=at(14), is_prerelease=False),
                      dict(id=4, repo_id=2, release_id=4, action="published", published_at=at(14), event_time=at(14)))
    assert rows(repos.release_cadence(releases)) == [(1, 3, 1, at(10), at(14), 2.0), (2, 1, 0, at(14), at(14), None)]
    members = events(spark, "org_name string, member_id long, repo_id long, action string, event_time timestamp",
                     *[dict(org_name=None, member_id=m, repo_id=r, action=a, event_time=at(22)) for m, r, a in ((1, 1, "added"), (1, 2, "added"), (2, 1, "removed"))])
    assert rows(repos.member_additions_weekly(members)) == [(None, dt.date(2024, 12, 16), 2, 1, 2)]
    stars = events(spark, "id long, repo_id long, event_time timestamp", *[dict(id=i, repo_id=1, event_time=at(d)) for i, d in ((1, 16), (2, 16), (3, 19))])
    assert rows(repos.repo_stars_cumulative(stars)) == [(1, dt.date(2024, 12, 16), 2, 2), (1, dt.date(2024, 12, 19), 1, 3)]


def test_activity_reports(spark):
    seen = events(spark, "id long, kind string, user_id long, user_login string, repo_id long, org_name string, event_time timestamp",
                  dict(id=1, kind="push", user_id=1, user_login="old", repo_id=1, org_name="a", event_time=at(16, 5)),
                  dict(id=2, kind="watch", user_id=1, user_login="new", repo_id=2, org_name="a", event_time=at(24, 5)),
                  dict(id=3, kind="push", user_id=2, user_login="two", repo_id=1, event_time=at(16, 6)),
                  dict(id=4, kind="issue_comment", user_id=2, user_login="two", repo_id=1))
    profile = {r["user_id"]: r for r in activity.contributor_profile(seen).collect()}
    assert (profile[1]["latest_login"], profile[1]["repos"], profile[1]["active_days"]) == ("new", 2, 2)
    assert (profile[2]["comments"], profile[2]["repos"], profile[2]["active_days"]) == (1, 1, 1)
    rhythm = {(r["weekday"], r["hour"]): (r["events"], r["share"]) for r in activity.hourly_rhythm(spark, seen).collect()}
    assert len(rhythm) == 168 and rhythm[1, 5] == (1, 1 / 3) and rhythm[2, 5] == (1, 1 / 3) and rhythm[7, 23] == (0, 0.0)
    board = [(r["week_start"], r["repo_id"], r["contributors"], r["events"], r["dense_rank"]) for r in activity.repo_leaderboard_weekly(seen).collect()]
    assert sorted(board) == [(dt.date(2024, 12, 16), 1, 2, 2, 1), (dt.date(2024, 12, 23), 2, 1, 1, 1)]
    weekly = {r["week_start"]: r.asDict() for r in activity.org_weekly_activity(seen).collect()}
    assert {w: sum(v for v in r.values() if isinstance(v, int)) for w, r in weekly.items()} == {dt.date(2024, 12, 16): 1, dt.date(2024, 12, 23): 1}
    retention = [(r["cohort_week"], r["weeks_after"], r["active_users"]) for r in activity.user_retention_weekly(seen).collect()]
    assert sorted(retention) == [(dt.date(2024, 12, 16), 0, 2), (dt.date(2024, 12, 16), 1, 1)]
