"""How tables are stored: empty values, narrow reads, reports replaced in one step.  All events are made up."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from conftest import event, write_archive
from pyspark.sql import functions as F

from tidewater.schemas import KINDS
from tidewater.sources.versions import latest_version, read_version, write_version
from tidewater.streaming.bronze import ingest_bronze
from tidewater.streaming.publishing import publish_tables
from tidewater.streaming.refresh import Layout, create_typed_tables, refresh, typed_table_report
from tidewater.streaming.silver import near_ids, only_new, read_silver, refine_kind

FIRST, SECOND, THIRD = (f"2024-12-16/2024-12-16-{h}.json.gz" for h in (10, 11, 12))


def load(spark, landing, layout, kind, rows):
    write_archive(landing, rows)
    ingest_bronze(spark, landing, layout.bronze, layout.checkpoint("bronze"))
    refine_kind(spark, kind, layout.bronze, layout.silver(kind), layout.checkpoint(kind))
    return read_silver(spark, kind, layout.silver(kind))


def test_bronze_and_typed_tables_are_stored_small(spark, tmp_path):
    landing, layout = str(tmp_path / "landing"), Layout(str(tmp_path / "lake"))
    load(spark, landing, layout, "watch", [(FIRST, event(1, "WatchEvent", payload={"action": "started"}))])
    for table in (layout.bronze, layout.silver("watch")):
        files = [f.name for f in Path(table).rglob("part-*.parquet")]
        assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_bronze_keeps_payloads_whole(spark, tmp_path):
    landing, layout = str(tmp_path / "landing"), Layout(str(tmp_path / "lake"))
    load(spark, landing, layout, "watch", [(FIRST, event(i, "WatchEvent", payload={"action": "started"})) for i in range(100)])
    for path in Path(layout.bronze).rglob("part-*.parquet"):
        payload = pq.read_schema(path).field("payload").type
        assert {payload.field(i).name for i in range(payload.num_fields)} == {"metadata", "value"}


def test_empty_action_is_not_null(spark, tmp_path):
    landing, layout = str(tmp_path / "landing"), Layout(str(tmp_path / "lake"))
    actions = ["", None, "started", "1", "__HIVE_DEFAULT_PARTITION__", "a/b=c"]
    stored = load(spark, landing, layout, "watch", [(FIRST, event(i, "WatchEvent", payload={"action": a})) for i, a in enumerate(actions)])
    assert [r["action"] for r in stored.orderBy("id").collect()] == actions
    assert stored.columns == KINDS["watch"].columns


def test_only_stored_ids_near_the_batch_are_read(spark, tmp_path):
    landing, layout = str(tmp_path / "landing"), Layout(str(tmp_path / "lake"))
    old = [event(i, "PushEvent") for i in range(1000, 1400)]
    load(spark, landing, layout, "push", [(FIRST, line) for line in old])
    batch = spark.createDataFrame([(9_000_000 + i,) for i in range(50)] + [(1007,), (3,)], "id long")
    new = only_new(spark, batch, layout.silver("push"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = new._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line and "parquet" in line.lower())
    for edge in ("GreaterThanOrEqual(id,9000000)", "LessThanOrEqual(id,9000049)", "GreaterThanOrEqual(id,3)", "LessThanOrEqual(id,1007)"):
        assert edge in pushed
    # The late event that is stored already is still recognised, however old its id.
    assert new.count() == 51 and new.where("id = 1007").isEmpty()
    stored = load(spark, landing, layout, "push", [(SECOND, event(i, "PushEvent")) for i in (1007, 5, 9_000_001)])
    assert stored.count() == 402


@pytest.mark.parametrize("ids", [[None], [5], [None, -2**62, 2**62, 7, 8], [i * i for i in range(300)], []])
def test_near_ids_leave_none_out(spark, ids):
    rows = spark.createDataFrame([(i,) for i in ids], "id long")
    assert rows.where(near_ids(rows, stretches=3)).count() == len(ids)
    assert spark.createDataFrame([(10**15,)], "id long").where(near_ids(rows, stretches=3)).isEmpty() or 2**62 in ids


def test_a_stopped_write_leaves_the_old_report(spark, tmp_path):
    root, schema = str(tmp_path / "report"), spark.range(1).schema
    assert read_version(spark, root, schema).count() == 0
    write_version(spark.range(3), root)
    before = latest_version(spark, root)

    @F.udf("long")
    def stop(x):
        if x == 4:
            raise RuntimeError("stopped")
        return x

    with pytest.raises(Exception, match="stopped"):
        write_version(spark.range(0, 5, 1, 5).select(stop("id").alias("id")), root)
    assert latest_version(spark, root) == before and read_version(spark, root, schema).count() == 3
    write_version(spark.range(7), root)
    assert read_version(spark, root, schema).count() == 7


def test_names_of_empty_tables_and_reports_follow_later_loads(spark, tmp_path):
    landing, layout = str(tmp_path / "landing"), Layout(str(tmp_path / "lake"))
    write_archive(landing, [(FIRST, event(1, "PushEvent"))])
    refresh(spark, landing, layout)
    publish_tables(spark, layout)
    assert spark.table("silver_watch").count() == 0 and spark.table("repo_popularity").count() == 0
    write_archive(landing, [(SECOND, event(2, "WatchEvent", payload={"action": "started"}))])
    refresh(spark, landing, layout)
    assert spark.table("silver_watch").first()["action"] == "started"
    assert spark.table("repo_popularity").count() == 1 and spark.table("silver_push").count() == 1


def test_typed_tables_are_created_once(spark, tmp_path):
    landing, layout = str(tmp_path / "landing"), Layout(str(tmp_path / "lake"))
    load(spark, landing, layout, "push", [(FIRST, event(1, "PushEvent"))])
    created = create_typed_tables(spark, layout)
    assert set(created) == set(KINDS) - {"push"} and create_typed_tables(spark, layout) == []
    rows = {r["table_name"]: r for r in typed_table_report(spark, layout, created).collect()}
    assert not rows["silver_push"]["created"] and rows["silver_push"]["row_count"] == 1
    assert rows["silver_pr"]["created"] and rows["silver_pr"]["row_count"] == 0
    assert rows["silver_pr"]["column_names"] == KINDS["pr"].columns
    assert rows["silver_pr"]["column_types"][:3] == ["bigint", "timestamp", "bigint"]
    stored = load(spark, landing, layout, "pr", [(SECOND, event(2, "PullRequestEvent", payload={"action": "opened"}))])
    assert [(r["id"], r["action"]) for r in stored.collect()] == [(2, "opened")]
