"""One row per id: the copy from the earliest file hour, then the smallest text."""

from conftest import event, lines_frame
from tidewater.operators.bronze import parse_lines
from tidewater.operators.silver import activity, silver

EARLY = "2024-12-16/2024-12-16-9.json.gz"
LATE = "2024-12-16/2024-12-16-10.json.gz"


def test_earliest_hour_wins_not_text_order(spark):
    # "…-10" sorts before "…-9" as text; the hour decides.
    rows = [(LATE, event(1, "PushEvent", actor=(1, "late"))),
            (EARLY, event(1, "PushEvent", actor=(1, "early")))]
    got = silver(parse_lines(lines_frame(spark, rows)), "push").collect()
    assert [r["user_login"] for r in got] == ["early"]


def test_smallest_text_breaks_ties_and_null_ids_form_one_group(spark):
    a = event(None, "WatchEvent", actor=(2, "bbb"), payload={"action": "started"})
    b = event(None, "WatchEvent", actor=(2, "aaa"), payload={"action": "started"})
    c = event("x", "WatchEvent", actor=(3, "ccc"), payload={"action": "started"})
    rows = [(EARLY, a), (EARLY, b), (EARLY, c), (EARLY, a)]
    got = silver(parse_lines(lines_frame(spark, rows)), "watch").collect()
    assert len(got) == 1
    expected = min([a, b, c])
    assert got[0]["user_login"] == {a: "bbb", b: "aaa", c: "ccc"}[expected]


def test_activity_equals_union_of_tables(spark):
    rows = [(EARLY, event(1, "PushEvent")), (LATE, event(1, "PushEvent")),
            (EARLY, event(1, "WatchEvent", payload={"action": "started"})),
            (EARLY, event(2, "PullRequestEvent", payload={"action": "opened"})),
            (EARLY, event(3, "ForkEvent"))]
    bronze = parse_lines(lines_frame(spark, rows))
    got = sorted((r["kind"], r["id"]) for r in activity(bronze).collect())
    assert got == [("pr", 2), ("push", 1), ("watch", 1)]


def test_copies_that_agree_in_all_columns_are_not_read_again(spark):
    # The texts differ within one hour, in a key that the report doesn't name.
    rows = [(EARLY, event(1, "PushEvent", public=False)), (EARLY, event(1, "PushEvent")), (LATE, event(2, "PushEvent"))]
    events = activity(parse_lines(lines_frame(spark, rows)), envelope=["user_id"])
    assert sorted((r["id"], r["user_id"]) for r in events.collect()) == [(1, 1), (2, 1)]
    assert "Union" not in events._jdf.queryExecution().executedPlan().toString()


def test_differing_copies_are_settled_by_hour_then_by_text(spark):
    texts = [event(1, "PushEvent", actor=(n, "same")) for n in (7, 5, 6)]
    rows = [(EARLY, texts[0]), (EARLY, texts[1]), (LATE, texts[2]),  # two in the earliest hour
            (LATE, event(2, "PushEvent", actor=(1, "a"))), (EARLY, event(2, "PushEvent", actor=(9, "b"))),
            (LATE, event(3, "PushEvent", actor=(4, "c"))), (LATE, event(3, "PushEvent", actor=(4, "c")))]
    events = activity(parse_lines(lines_frame(spark, rows)), envelope=["user_id"])
    assert sorted((r["id"], r["user_id"]) for r in events.collect()) == [(1, 5), (2, 9), (3, 4)]
