"""State tables over several runs: late events, repeats and a batch that is run again.  All events are made up."""

import datetime as dt

import pytest
from conftest import event, write_archive

from tidewater.schemas import KINDS
from tidewater.streaming import state
from tidewater.streaming.bronze import ingest_bronze
from tidewater.streaming.refresh import Layout, create_typed_tables, refine_all


def at(hour):
    return dt.datetime(2024, 12, 16, hour)


def pull_request(id_, hour, action, **extra):
    return event(id_, "PullRequestEvent", f"2024-12-16T{hour:02}:00:00Z", payload={"action": action, "pull_request": {"id": 7}}, **extra)


def issue(id_, hour, action, title):
    return event(id_, "IssuesEvent", f"2024-12-16T{hour:02}:00:00Z", payload={"action": action, "issue": {"id": 70, "title": title}})


def comment(id_, hour, issue_id=70, action="created"):
    return event(id_, "IssueCommentEvent", f"2024-12-16T{hour:02}:00:00Z", payload={"action": action, "issue": {"id": issue_id}})


# The second run brings a repeat, a late reopening before the merge, and late names.
RUNS = [
    [pull_request(1, 3, "opened"), pull_request(4, 9, "merged", repo=(5, "org1/new")), pull_request(9, 10, "labeled", repo=(5, "org1/new")),
     issue(20, 3, "opened", " old"), comment(30, 4), comment(31, 4, issue_id=71)],
    [pull_request(1, 3, "opened"), pull_request(3, 5, "reopened", actor=(1, "before")), issue(22, 8, "edited", "new "), issue(21, 6, "closed", "mid"),
     comment(30, 4), comment(32, 2), comment(33, 9, action="deleted")],
    [pull_request(11, 11, "reopened", repo=(5, "org2/new"), org=(2, "org2")), pull_request(12, 2, "opened", org=None)],
]


def run(spark, folder, runs, tables, fold_every):
    landing, layout = str(folder / "landing"), Layout(str(folder / "lake"))
    create_typed_tables(spark, layout)
    seen = []
    for hour, lines in enumerate(runs):
        write_archive(landing, [(f"2024-12-16/2024-12-16-{hour + 12}.json.gz", line) for line in lines])
        ingest_bronze(spark, landing, layout.bronze, layout.checkpoint("bronze"))
        refine_all(spark, layout)
        for name, table in tables.items():
            state.update_state(spark, table, {k: layout.silver(k) for k in KINDS}, layout.report(name), layout.checkpoint(name), fold_every=fold_every)
        seen.append({name: sorted(map(tuple, state.read_state(spark, table, layout.report(name)).collect()), key=str)
                     for name, table in tables.items()})
    return seen


TABLES = {"pr": state.PR_STATE, "issue": state.ISSUE_STATE, "logins": state.LOGIN_HISTORY, "names": state.REPO_NAMES, "sessions": state.SESSIONS,
          "waits": state.REVIEW_WAITS}


@pytest.fixture(scope="module")
def split(spark, tmp_path_factory):
    return run(spark, tmp_path_factory.mktemp("split"), RUNS, TABLES, fold_every=2)


def test_states_by_hand(split):
    first, second, third = split
    assert first["pr"] == [(7, 5, "org1/new", "merged", "merged", at(3), at(9), 3)]
    assert second["pr"] == [(7, 5, "org1/new", "merged", "merged", at(3), at(9), 4)]
    assert third["pr"] == [(7, 5, "org2/new", "reopened", "open", at(2), at(9), 6)]
    assert first["issue"] == [(70, 5, " old", "open", at(3), 1)]
    assert second["issue"] == third["issue"] == [(70, 5, "new ", "closed", at(3), 2)]
    # A late event shows an earlier login, which the later ones close.
    assert [r[1] for r in first["logins"]] == ["user1"]
    assert second["logins"] == [(1, "before", at(5), at(5), None, 1, True), (1, "user1", at(2), at(10), at(5), 10, False)]
    assert [(r[1], r[2], r[3], r[5]) for r in third["names"]] == [
        ("org1/new", "org1", at(9), at(11)), ("org1/repo5", "org1", at(2), at(9)), ("org1/repo5", None, at(2), at(2)), ("org2/new", "org2", at(11), None)]


def test_a_late_event_joins_two_sessions(spark, tmp_path):
    def push(id_, minute, repo):
        return event(id_, "PushEvent", f"2024-12-16T10:{minute:02}:00Z", repo=(repo, "r"))

    runs = [[push(1, 0, 5), push(2, 40, 5)], [push(3, 20, 6), event(4, "WatchEvent", "2024-12-16T11:10:00Z")]]
    first, second = run(spark, tmp_path, runs, {"sessions": state.SESSIONS}, fold_every=1)
    start = at(10)
    minutes = dt.timedelta(minutes=1)
    assert first["sessions"] == [(1, start, start + 30 * minutes, 1, 1), (1, start + 40 * minutes, start + 70 * minutes, 1, 1)]
    # An event exactly 30 minutes after the last one starts a session of its own.
    assert second["sessions"] == [(1, start, start + 70 * minutes, 3, 2), (1, start + 70 * minutes, start + 100 * minutes, 1, 1)]


def test_alerts_rise_with_the_clock_and_fall_with_late_reviews(spark, tmp_path):
    def change(id_, day, pr_id, action="opened", kind="PullRequestEvent", time="10:00:00"):
        return event(id_, kind, f"2024-12-{day}T{time}Z", payload={"action": action, "pull_request": {"id": pr_id}})

    review = {"action": "created", "kind": "PullRequestReviewEvent"}
    runs = [
        [change(1, 16, 1), change(2, 16, 2), change(3, 16, 3), change(4, 16, 4), change(5, 17, 3, "closed"), change(6, 17, 5, time="09:59:59")],
        [change(7, 17, 6, time="10:00:01"), change(8, 17, 4, time="10:00:01", **review)],
        [change(9, 17, 2, **review), change(10, 18, 1, time="09:00:00", **review)],
    ]
    first, second, third = [[(r[0], r[4]) for r in seen["waits"]] for seen in run(spark, tmp_path, runs, {"waits": state.REVIEW_WAITS}, 2)]
    reviewed = dt.datetime(2024, 12, 17, 10, 0, 1)
    assert first == [(1, None), (2, None), (4, None)]  # 3 was closed in time; 5 has only begun to wait
    assert second == [(1, None), (2, None), (4, reviewed)]
    assert third == [(1, dt.datetime(2024, 12, 18, 9)), (4, reviewed)]


def test_one_run_equals_several(spark, tmp_path, split):
    assert run(spark, tmp_path, [[line for lines in RUNS for line in lines]], TABLES, fold_every=32)[-1] == split[-1]


def test_state_before_the_first_run_is_empty(spark, tmp_path):
    for table in TABLES.values():
        assert state.read_state(spark, table, str(tmp_path / "none")).collect() == []
