"""Restarts on one checkpoint: only new files are read, ids are never
emitted twice, late events are accepted and a rerun with no input is a
no-op."""

import os

from conftest import event, write_archive
from tidewater.session import fresh_folder
from tidewater.streaming.bronze import bronze_table, ingest_bronze
from tidewater.streaming.refresh import POPULARITY_SCHEMA, Layout, read_report, refresh
from tidewater.streaming.silver import read_silver, refine_kind


def _run(spark, landing, layout):
    ingest_bronze(spark, landing, layout.bronze, layout.checkpoint("bronze"))
    refine_kind(spark, "push", layout.bronze, layout.silver("push"), layout.checkpoint("push"))
    return (bronze_table(spark, layout.bronze).count(),
            sorted((r["id"] for r in read_silver(spark, "push", layout.silver("push")).collect()),
                   key=lambda x: (x is None, x)))


def test_restarts(spark):
    landing = fresh_folder(spark, "landing").replace("file:", "")
    layout = Layout(fresh_folder(spark, "lake"))
    write_archive(landing, [("2024-12-16/2024-12-16-1.json.gz", event(1, "PushEvent")),
                            ("2024-12-16/2024-12-16-1.json.gz", event(2, "PushEvent")),
                            ("2024-12-16/2024-12-16-1.json.gz", event(2, "PushEvent"))])
    assert _run(spark, landing, layout) == (3, [1, 2])
    write_archive(landing, [("2024-12-16/2024-12-16-2.json.gz", event(2, "PushEvent")),
                            ("2024-12-16/2024-12-16-2.json.gz", event(3, "PushEvent"))])
    assert _run(spark, landing, layout) == (5, [1, 2, 3])
    assert _run(spark, landing, layout) == (5, [1, 2, 3])
    write_archive(landing, [("2024-12-16/2024-12-16-3.json.gz",
                             event(4, "PushEvent", created_at="2024-11-16T10:00:00Z")),
                            ("2024-12-16/2024-12-16-3.json.gz", event(None, "PushEvent")),
                            ("2024-12-16/2024-12-16-3.json.gz", event("bad", "PushEvent"))])
    assert _run(spark, landing, layout) == (8, [1, 2, 3, 4, None])
    # A hidden leftover of an interrupted download is never read.
    with open(os.path.join(landing, "2024-12-16", ".2024-12-16-4.json.gz.tmp"), "w") as fh:
        fh.write("junk")
    assert _run(spark, landing, layout) == (8, [1, 2, 3, 4, None])


def test_refresh_split_equals_single_run(spark):
    lines = []
    for h in range(4):
        src = f"2024-12-16/2024-12-16-{h}.json.gz"
        for i in range(5):
            lines.append((src, event(h * 10 + i, "WatchEvent", created_at=f"2024-12-1{5 + h % 2}T0{h}:00:00Z",
                                     repo=(i % 3, f"org1/r{i % 3}"), payload={"action": "started"})))
            lines.append((src, event(500 + h * 10 + i, "PushEvent", created_at=f"2024-12-1{4 + h}T0{h}:00:00Z",
                                     actor=(i % 2, f"user{i % 2}"))))
        lines.append((src, event(h * 10, "WatchEvent", repo=(0, "org1/r0"), payload={"action": "started"})))
    one = fresh_folder(spark, "landing").replace("file:", "")
    write_archive(one, lines)
    single = Layout(fresh_folder(spark, "lake"))
    refresh(spark, one, single)
    split_landing = fresh_folder(spark, "landing").replace("file:", "")
    split = Layout(fresh_folder(spark, "lake"))
    for h in range(4):
        write_archive(split_landing, [r for r in lines if r[0].endswith(f"-{h}.json.gz")])
        refresh(spark, split_landing, split)
    a = sorted(tuple(r) for r in read_report(spark, single, "repo_popularity", POPULARITY_SCHEMA).collect())
    b = sorted(tuple(r) for r in read_report(spark, split, "repo_popularity", POPULARITY_SCHEMA).collect())
    assert a == b and len(a) > 0
    rating = ("user_id bigint, user_login string, pr_count bigint, review_count bigint, issue_count bigint, "
              "push_count bigint, total_events bigint, activity_score bigint, day string")
    a = sorted(tuple(r) for r in read_report(spark, single, "daily_user_rating", rating).collect())
    b = sorted(tuple(r) for r in read_report(spark, split, "daily_user_rating", rating).collect())
    assert a == b


def test_session_gap_of_exactly_thirty_minutes_splits(spark):
    import datetime as dt
    from tidewater.operators.sessions import sessions
    t = dt.datetime(2024, 12, 20, 10, 0, 0)
    rows = [(1, t, 5), (1, t + dt.timedelta(minutes=29, seconds=59), 6),
            (1, t + dt.timedelta(minutes=59, seconds=59), 5), (2, t, None)]
    df = spark.createDataFrame(rows, "user_id long, event_time timestamp, repo_id long")
    got = sorted(tuple(r) for r in sessions(df).collect())
    assert got == [(1, t, t + dt.timedelta(minutes=59, seconds=59), 2, 2),
                   (1, t + dt.timedelta(minutes=59, seconds=59), t + dt.timedelta(minutes=89, seconds=59), 1, 1),
                   (2, t, t + dt.timedelta(minutes=30), 1, 0)]


def test_hourly_type_counts_split_runs_equal_one_run(spark):
    from tidewater.streaming.analytics import event_type_hourly_stream, read_hourly_counts
    files = {h: f"2024-12-16/2024-12-16-{h}.json.gz" for h in range(3)}
    # The id-less event appears in two files with different times: the copy
    # from the earlier file decides its hour.
    lines = [(files[0], event(1, "PushEvent", created_at="2024-12-16T00:10:00Z")),
             (files[1], event(1, "PushEvent", created_at="2024-12-16T00:10:00Z")),
             (files[1], event(None, "WatchEvent", created_at="2024-12-16T01:10:00Z")),
             (files[2], event(None, "WatchEvent", created_at="2024-12-16T02:10:00Z")),
             (files[2], event(2, "PushEvent", created_at="2024-12-15T22:00:00Z"))]
    results = []
    for split in (False, True):
        landing = fresh_folder(spark, "landing").replace("file:", "")
        lake = Layout(fresh_folder(spark, "lake"))
        runs = [[0], [1], [2]] if split else [[0, 1, 2]]
        for hours in runs:
            write_archive(landing, [r for r in lines if any(r[0] == files[h] for h in hours)])
            event_type_hourly_stream(spark, landing, lake.report("seen"), lake.report("hourly"),
                                     lake.checkpoint("hourly"))
        results.append(sorted((r["window_start"].hour, r["type"], r["events"])
                              for r in read_hourly_counts(spark, lake.report("hourly")).collect()))
    assert results[0] == results[1] == [(0, "PushEvent", 1), (1, "WatchEvent", 1), (22, "PushEvent", 1)]


def test_watermarked_dedup_drops_copies_within_the_delay(spark):
    from tidewater.streaming.analytics import watermarked_dedup_stream
    landing = fresh_folder(spark, "landing").replace("file:", "")
    lake = Layout(fresh_folder(spark, "lake"))
    write_archive(landing, [("2024-12-16/2024-12-16-1.json.gz", event(1, "PushEvent", created_at="2024-12-16T01:00:00Z")),
                            ("2024-12-16/2024-12-16-1.json.gz", event(1, "PushEvent", created_at="2024-12-16T01:00:00Z")),
                            ("2024-12-16/2024-12-16-1.json.gz", event(1, "WatchEvent", created_at="2024-12-16T01:00:00Z"))])
    out = lake.report("dedup")
    ingest_bronze(spark, landing, lake.bronze, lake.checkpoint("bronze"))
    watermarked_dedup_stream(spark, lake.bronze, out, lake.checkpoint("dedup"))
    write_archive(landing, [("2024-12-16/2024-12-16-3.json.gz", event(1, "PushEvent", created_at="2024-12-16T01:00:00Z")),
                            ("2024-12-16/2024-12-16-3.json.gz", event(2, "PushEvent", created_at="2024-12-16T03:00:00Z"))])
    ingest_bronze(spark, landing, lake.bronze, lake.checkpoint("bronze"))
    watermarked_dedup_stream(spark, lake.bronze, out, lake.checkpoint("dedup"))
    got = sorted((r["type"], r["id"]) for r in spark.read.parquet(out).collect())
    assert got == [("PushEvent", 1), ("PushEvent", 2), ("WatchEvent", 1)]


def test_register_tables_is_idempotent(spark):
    from tidewater.schemas import KINDS
    from tidewater.streaming.refresh import register_tables
    layout = Layout(fresh_folder(spark, "lake"))
    names = register_tables(spark, layout, "activity_test")
    assert register_tables(spark, layout, "activity_test") == names
    for kind, spec in KINDS.items():
        table = spark.table(f"activity_test.silver_{kind}")
        assert sorted(table.columns) == sorted(spec.columns)
        assert table.count() == 0
    landing = fresh_folder(spark, "landing").replace("file:", "")
    write_archive(landing, [("2024-12-16/2024-12-16-1.json.gz", event(1, "WatchEvent", payload={"action": "started"}))])
    ingest_bronze(spark, landing, layout.bronze, layout.checkpoint("bronze"))
    refine_kind(spark, "watch", layout.bronze, layout.silver("watch"), layout.checkpoint("watch"))
    register_tables(spark, layout, "activity_test")
    assert spark.table("activity_test.silver_watch").where("action = 'started'").count() == 1


def test_live_stars_split_runs_equal_batch_counts(spark):
    from tidewater.plans.gold import star_counts
    from tidewater.streaming.analytics import live_repo_stars, read_live_stars
    landing = fresh_folder(spark, "landing").replace("file:", "")
    lake = Layout(fresh_folder(spark, "lake"))
    lines = [(f"2024-12-16/2024-12-16-{h}.json.gz",
              event(h * 10 + i, "WatchEvent", created_at=f"2024-12-1{5 + i % 2}T0{h}:00:00Z",
                    repo=(i % 2, f"o/r{i % 2}"), org=None if i % 3 == 0 else (1, "o"),
                    payload={"action": "started"}))
             for h in range(3) for i in range(4)]
    for h in range(3):
        write_archive(landing, [r for r in lines if r[0].endswith(f"-{h}.json.gz")])
        ingest_bronze(spark, landing, lake.bronze, lake.checkpoint("bronze"))
        refine_kind(spark, "watch", lake.bronze, lake.silver("watch"), lake.checkpoint("watch"))
        live_repo_stars(spark, lake.silver("watch"), lake.report("live"), lake.checkpoint("live"))
    got = sorted((tuple(r) for r in read_live_stars(spark, lake.report("live")).collect()), key=str)
    want = sorted((tuple(r) for r in star_counts(read_silver(spark, "watch", lake.silver("watch"))).collect()),
                  key=str)
    assert got == want and len(got) == 4


def test_refresh_with_bounded_batches_equals_one_batch(spark):
    lines = [(f"2024-12-16/2024-12-16-{h}.json.gz",
              event(h * 10 + i, "WatchEvent", repo=(i % 2, f"o/r{i % 2}"), payload={"action": "started"}))
             for h in range(4) for i in range(3)]
    results = []
    for bound in (None, 1):
        landing = fresh_folder(spark, "landing").replace("file:", "")
        write_archive(landing, lines)
        layout = Layout(fresh_folder(spark, "lake"))
        refresh(spark, landing, layout, max_files_per_batch=bound)
        results.append(sorted(tuple(r) for r in
                              read_report(spark, layout, "repo_popularity", POPULARITY_SCHEMA).collect()))
    assert results[0] == results[1] and results[0]
