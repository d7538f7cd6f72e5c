"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt
import re

from pyspark.sql import functions as F

from conftest import event, lines_frame, write_archive
from tidewater.functions.time import on_days
from tidewater.operators.bronze import parse_lines
from tidewater.operators.silver import activity, refine
from tidewater.plans import gold
from tidewater.session import fresh_folder
from tidewater.streaming.bronze import ingest_bronze, read_bronze
from tidewater.streaming.refresh import Layout, rating_rows, silver_frames
from tidewater.streaming.silver import refine_kind


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pr_cycle_uses_one_aggregate_not_windows(spark):
    pr = spark.createDataFrame([(1, "o", "opened", dt.datetime(2024, 1, 1))],
                               "pr_id long, org_name string, action string, event_time timestamp")
    rv = spark.createDataFrame([(1, "o", dt.datetime(2024, 1, 1))],
                               "pr_id long, org_name string, event_time timestamp")
    assert "Window" not in _plan(gold.pr_cycle_weekly(gold.pr_milestones(pr, rv)))


def test_refinement_stays_in_the_jvm_and_parses_once(spark):
    lines = lines_frame(spark, [("2024-12-16/2024-12-16-1.json.gz", event(1, "PushEvent"))])
    plan = _plan(refine(parse_lines(lines), "push"))
    assert not any(p in plan for p in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"))
    assert plan.count("parseJson") == 1


def test_the_type_of_a_line_is_read_once(spark):
    lines = lines_frame(spark, [("2024-12-16/2024-12-16-1.json.gz", event(1, "PushEvent"))])
    # Once to see that it is text, once for the text, however many filters and columns ask for it.
    assert len(re.findall(r"_head\S*\.type", _plan(refine(parse_lines(lines), "push")))) == 2


def test_activity_is_parsed_for_good_and_holds_what_a_report_names(spark):
    # Two different texts for one id in one hour have to be compared once more.
    file = "2024-12-16/2024-12-16-1.json.gz"
    rows = [(file, event(1, "PushEvent", actor=(1, "b"))), (file, event(1, "PushEvent", actor=(1, "a"))), (file, event(2, "PushEvent"))]
    events = activity(parse_lines(lines_frame(spark, rows)), envelope=["user_login"])
    assert events.columns == ["kind", "id", "event_time", "user_login"]
    assert sorted((r["id"], r["user_login"]) for r in events.collect()) == [(1, "a"), (2, "user1")]
    assert "parseJson" not in _plan(events)


def test_stored_reads_prune_partitions_and_push_day_ranges(spark):
    landing = fresh_folder(spark, "landing").replace("file:", "")
    layout = Layout(fresh_folder(spark, "lake"))
    write_archive(landing, [("2024-12-16/2024-12-16-1.json.gz", event(1, "PushEvent")),
                            ("2024-12-16/2024-12-16-1.json.gz", event(2, "WatchEvent"))])
    ingest_bronze(spark, landing, layout.bronze, layout.checkpoint("bronze"))
    assert "PartitionFilters: [isnotnull(kind" in _plan(refine(read_bronze(spark, layout.bronze), "push"))
    for kind in ("push", "pr", "pr_review", "issues"):
        refine_kind(spark, kind, layout.bronze, layout.silver(kind), layout.checkpoint(kind))
    rows = rating_rows(silver_frames(spark, layout)).where(on_days(F.col("event_time"), [dt.date(2024, 12, 16)]))
    plan = _plan(gold.daily_user_rating_all_days(rows))
    assert "GreaterThanOrEqual(event_time" in plan and "LessThan(event_time" in plan


def test_years_of_days_make_a_flat_condition(spark):
    days = [dt.date(2015, 1, 1) + dt.timedelta(i) for i in range(5000)]
    times = spark.range(5000).selectExpr("timestamp'2015-01-01 12:00:00' + make_dt_interval(CAST(id AS int)) AS t")
    assert times.where(on_days(times["t"], days)).count() == 5000
    assert times.where(on_days(times["t"], days[::2])).count() == 2500
