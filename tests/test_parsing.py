"""Bronze parsing and typed refinement of odd lines."""

import datetime as dt
import gzip

from conftest import event, lines_frame
from tidewater.operators.bronze import bronze_view, line_status, parse_lines
from tidewater.operators.silver import silver
from tidewater.schemas import KINDS
from tidewater.session import pin_utc
from tidewater.sources.archive_lines import read_landed_lines

F1 = "2024-12-16/2024-12-16-10.json.gz"


def test_every_line_gives_one_bronze_row(spark):
    # Broken and non-object lines, made up for the test.
    rows = [(F1, "{bad"), (F1, ""), (F1, "null"), (F1, "[]"), (F1, '"text"'),
            (F1, event("7", "ForkEvent")), (F1, event(7, "WatchEvent", payload={"action": "started"}))]
    bronze = bronze_view(parse_lines(lines_frame(spark, rows)))
    assert bronze.columns == ["id", "type", "actor", "repo", "payload", "org", "ts_created",
                              "ingested_at", "source_file"]
    got = bronze.collect()
    assert len(got) == len(rows)
    broken = [r for r in got if r["type"] is None]
    assert len(broken) == 5
    assert all(r["id"] is None and r["ts_created"] is None and r["actor"] is None for r in broken)
    assert all(r["ingested_at"] is not None and r["source_file"] == F1 for r in got)


def test_ids_and_times_are_read_strictly(spark):
    rows = [(F1, event("12", "PushEvent")), (F1, event(13, "PushEvent")),
            (F1, event("#14", "PushEvent")), (F1, event(1.5, "PushEvent")),
            (F1, event(True, "PushEvent")), (F1, event(" 15", "PushEvent")),
            (F1, event(16, "PushEvent", created_at="2024-12-16T12:00:00.5+02:00")),
            (F1, event(17, "PushEvent", created_at="yesterday")),
            (F1, event(18, "PushEvent", created_at=None))]
    got = {r["line"]: r for r in parse_lines(lines_frame(spark, rows)).collect()}
    ids = [got[v]["id"] for _, v in rows]
    assert ids == [12, 13, None, None, None, None, 16, 17, 18]
    times = {got[v]["id"]: got[v]["ts_created"] for _, v in rows}
    assert times[16] == dt.datetime(2024, 12, 16, 10, 0, 0, 500000)
    assert times[17] is None and times[18] is None


def test_org_absent_or_null_is_sql_null(spark):
    rows = [(F1, event(1, "WatchEvent", org="absent")),
            (F1, event(2, "WatchEvent", org=None)),
            (F1, event(3, "WatchEvent"))]
    got = {r["id"]: r for r in silver(parse_lines(lines_frame(spark, rows)), "watch").collect()}
    assert got[1]["org_id"] is None and got[1]["org_name"] is None
    assert got[2]["org_id"] is None and got[2]["org_name"] is None
    assert got[3]["org_name"] == "org1" and got[3]["org_id"] == 1


def test_pr_number_out_of_range_is_null_and_row_kept(spark):
    pr = {"action": "opened", "pull_request": {"id": 99, "head": {"ref": "f", "sha": "a"},
                                              "base": {"ref": "main", "sha": "b"}}}
    rows = [(F1, event(1, "PullRequestEvent", payload={**pr, "number": "x"})),
            (F1, event(2, "PullRequestEvent", payload={**pr, "number": 3000000000})),
            (F1, event(3, "PullRequestEvent", payload={**pr, "number": "#123"})),
            (F1, event(4, "PullRequestEvent", payload={**pr, "number": 42}))]
    got = {r["id"]: r for r in silver(parse_lines(lines_frame(spark, rows)), "pr").collect()}
    assert [got[i]["pr_number"] for i in (1, 2, 3, 4)] == [None, None, None, 42]
    assert got[4]["source_branch"] == "f" and got[4]["target_base_sha"] == "b"
    assert got[4]["pr_id"] == 99


def test_text_is_decoded(spark):
    body = 'He said "hi"\nthen left — ça marche 你好 🎉'
    rows = [(F1, event(1, "IssueCommentEvent",
                       payload={"action": "created", "comment": {"id": 5, "body": body},
                                "issue": {"id": 6, "number": 7, "state": "open"}})),
            (F1, event(2, "IssuesEvent",
                       payload={"action": "closed", "issue": {"id": 8, "number": 9, "title": "  spaced ",
                                                              "created_at": "2024-12-01T00:00:00Z",
                                                              "closed_at": None, "state": "closed",
                                                              "comments": 3}}))]
    bronze = parse_lines(lines_frame(spark, rows))
    c = silver(bronze, "issue_comment").collect()[0]
    assert c["comment_text"] == body and c["issue_number"] == 7
    i = silver(bronze, "issues").collect()[0]
    assert i["title"] == "  spaced " and i["issue_closed_at"] is None
    assert i["issue_created_at"] == dt.datetime(2024, 12, 1) and i["comments_count"] == 3


def test_typed_tables_have_declared_schema(spark):
    bronze = parse_lines(lines_frame(spark, [(F1, event(1, "PushEvent"))]))
    for kind, spec in KINDS.items():
        df = silver(bronze, kind)
        assert df.columns == spec.columns
        assert [f.dataType for f in df.schema.fields] == [f.dataType for f in spec.schema.fields]


def test_a_line_is_exactly_one_object(spark):
    pin_utc(spark)
    # Deliberately odd lines, made up for the test.
    good = event("1", "WatchEvent")
    repeated = good[:-1] + ', "id": "2"}'
    lines = [good, repeated, good + " trailing", good + good, good + ',"~end~"', good + "]", " " + good + " \r", "{}", "1,2"]
    frame = lines_frame(spark, [(F1, line) for line in lines])
    got = {r["line"]: r for r in parse_lines(frame).select("line", "id", "type").collect()}
    assert [line for line in lines if got[line]["type"] == "WatchEvent"] == [good, repeated, " " + good + " \r"]
    assert got[repeated]["id"] in (1, 2)
    status = {r[0]: r[1] for r in frame.select("value", line_status(frame["value"])).collect()}
    assert [line for line in lines if status[line] != "object"] == lines[2:6] + ["1,2"]


def test_carriage_returns_stay_in_their_line(spark, tmp_path):
    (tmp_path / "2024-12-16").mkdir()
    with gzip.open(tmp_path / F1, "wb") as file:
        file.write(b"{}\r\na\rb\n")
    assert sorted(r["value"] for r in read_landed_lines(spark, str(tmp_path)).collect()) == ["a\rb", "{}\r"]
