"""Raw-archive audits on hand-built lines, checked against plain Python."""

import datetime as dt

from conftest import event, lines_frame
from tidewater.operators.bronze import parse_lines
from tidewater.plans import quality
from tidewater.streaming.bronze import late_rows, quarantine_rows

F9 = "2024-12-16/2024-12-16-9.json.gz"
F10 = "2024-12-16/2024-12-16-10.json.gz"
F23 = "2024-12-17/2024-12-17-23.json.gz"


def _bronze(spark, rows):
    return parse_lines(lines_frame(spark, rows))


def test_quarantine_reasons(spark):
    # Broken lines and a junk error page, made up for the test.
    rows = [(F9, ""), (F9, "{bad"), (F9, "null"), (F9, "[]"), (F9, "12"), (F9, '"x"'), (F9, "{bad"),
            (F9, "<html>error</html>"), (F9, event(1, "PushEvent")), (F9, '{"unrelated": true}')]
    got = sorted((r["value"], r["reason"]) for r in quarantine_rows(_bronze(spark, rows)).collect())
    assert got == sorted([("", "empty"), ("{bad", "not_json"), ("{bad", "not_json"), ("null", "not_object"),
                          ("[]", "not_object"), ("12", "not_object"), ('"x"', "not_object"),
                          ("<html>error</html>", "not_json")])


def test_quality_summary_counts(spark):
    # Made-up lines: one broken, others missing an id, a time or a type.
    rows = [(F9, "{bad"), (F9, event(None, "PushEvent")), (F9, event(1, "ForkEvent")),
            (F9, event(2, "PushEvent", created_at=None)), (F9, event(2, "PushEvent", created_at=None)),
            (F9, '{"id": 3}')]
    (r,) = quality.bronze_quality_summary(_bronze(spark, rows)).collect()
    assert (r["lines"], r["bad_lines"], r["null_id_lines"], r["null_time_lines"],
            r["unknown_type_lines"], r["distinct_ids"]) == (6, 1, 1, 3, 2, 3)


def test_redelivery_first_and_last_file_by_hour(spark):
    a = event(7, "WatchEvent")
    b = event(7, "WatchEvent", actor=(2, "other"))
    rows = [(F10, a), (F9, a), (F23, b), (F9, event(8, "WatchEvent"))]
    (r,) = quality.redelivery_report(_bronze(spark, rows)).collect()
    assert (r["id"], r["copies"], r["files"], r["first_file"], r["last_file"], r["distinct_texts"]) == (
        7, 3, 3, F9, F23, 2)


def test_late_arrivals_and_side_rows(spark):
    rows = [(F10, event(1, "PushEvent", created_at="2024-12-16T10:59:59Z")),
            (F10, event(2, "PushEvent", created_at="2024-12-16T08:00:00+02:00")),
            (F10, event(3, "PushEvent", created_at="2024-12-16T11:30:00Z")),
            (F23, event(4, "PushEvent", created_at="2024-12-17T16:00:00Z")),
            (F23, event(5, "PushEvent", created_at="2024-12-17T17:00:00Z"))]
    got = {r["source_file"]: tuple(r)[1:] for r in quality.late_arrival_report(_bronze(spark, rows)).collect()}
    assert got[F10] == (dt.datetime(2024, 12, 16, 10), 3, 1, 1, 4)
    assert got[F23] == (dt.datetime(2024, 12, 17, 23), 2, 2, 0, 7)
    side = sorted((r["id"], r["lag_hours"]) for r in late_rows(_bronze(spark, rows)).collect())
    assert side == [(4, 7)]


def test_type_counts_keep_first_copy(spark):
    rows = [(F10, event(1, "PushEvent", created_at="2024-12-15T23:00:00Z")),
            (F9, event(1, "PushEvent", created_at="2024-12-16T01:00:00Z")),
            (F9, event(1, "WatchEvent", created_at="2024-12-16T01:00:00Z", actor=(5, "x"))),
            (F9, event(None, "Custom", created_at="2024-12-16T01:00:00Z")),
            (F10, event(None, "Custom", created_at="2024-12-16T02:00:00Z"))]
    got = sorted(tuple(r) for r in quality.event_type_daily_counts(_bronze(spark, rows)).collect())
    assert got == [(dt.date(2024, 12, 16), "Custom", 1, 1, 1), (dt.date(2024, 12, 16), "PushEvent", 1, 1, 1),
                   (dt.date(2024, 12, 16), "WatchEvent", 1, 1, 1)]
