"""Slots, pending files, gaps and the cursor."""

import datetime as dt
import os

import pytest

from tidewater.session import fresh_folder
from tidewater.sources import download

LEDGER = "run_id long, slot timestamp, file_name string, status int, bytes long, error string, attempted_at timestamp"


def _cursor(spark, day, hour):
    return spark.createDataFrame([(day, hour)], "current_date string, current_hour int")


def test_manifest_rolls_over_calendar(spark):
    got = download.manifest(_cursor(spark, "2024-01-31", 22), 2, "https://h.example").collect()
    assert [r["file_name"] for r in got] == ["2024-01-31-22.json.gz", "2024-01-31-23.json.gz"]
    got = download.manifest(_cursor(spark, "2024-02-29", 23), 2, "https://h.example").collect()
    assert [r["file_name"] for r in got] == ["2024-02-29-23.json.gz", "2024-03-01-0.json.gz"]
    assert got[1]["url"] == "https://h.example/2024-03-01-0.json.gz"


def test_pending_ignores_hidden_leftovers(spark):
    slots = download.manifest(_cursor(spark, "2025-01-13", 17), 3).select("slot", "file_name")
    listing = spark.createDataFrame(
        [("file:/d/2025-01-13/2025-01-13-18.json.gz", 0), ("file:/d/2025-01-13/.2025-01-13-19.json.gz.tmp", 9),
         ("file:/d/README", 5)], "path string, length long")
    assert [r["file_name"] for r in download.pending(slots, listing).orderBy("slot").collect()] == [
        "2025-01-13-17.json.gz", "2025-01-13-19.json.gz"]


def test_gaps_and_cursor(spark):
    t = dt.datetime(2025, 1, 1, 5)
    rows = [(1, t, "2025-01-01-5.json.gz", 503, None, "busy", t), (1, t, "2025-01-01-5.json.gz", 503, None, "busy", t),
            (2, t, "2025-01-01-5.json.gz", None, None, "timeout", t + dt.timedelta(hours=2)),
            (2, t + dt.timedelta(hours=1), "2025-01-01-6.json.gz", 200, 10, None, t + dt.timedelta(hours=2))]
    ledger = spark.createDataFrame(rows, LEDGER)
    (gap,) = download.gaps(ledger).collect()
    assert (gap["attempts"], gap["last_status"], gap["last_error"]) == (2, None, "timeout")
    (nxt,) = download.next_cursor(ledger, _cursor(spark, "2024-12-16", 0)).collect()
    assert tuple(nxt) == ("2025-01-01", 7)
    (same,) = download.next_cursor(ledger.where("false"), _cursor(spark, "2024-12-16", 0)).collect()
    assert tuple(same) == ("2024-12-16", 0)


def test_seed_is_idempotent(spark):
    root = fresh_folder(spark, "cursor")
    assert [tuple(r) for r in download.seed_cursor(spark, root, "2026-03-27", 2).collect()] == [("2026-03-27", 2)]
    assert [tuple(r) for r in download.seed_cursor(spark, root, "2030-01-01", 5).collect()] == [("2026-03-27", 2)]


def test_fetch_writes_complete_files_only(spark):
    mirror = fresh_folder(spark, "mirror").replace("file:", "")
    os.makedirs(mirror)
    with open(os.path.join(mirror, "2025-01-01-0.json.gz"), "wb") as fh:
        fh.write(b"payload")
    todo = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, h), f"2025-01-01-{h}.json.gz", f"file://{mirror}/2025-01-01-{h}.json.gz")
         for h in (0, 1)], "slot timestamp, file_name string, url string")
    landing = fresh_folder(spark, "landing").replace("file:", "")
    got = {r["file_name"]: r for r in download.fetch(spark, todo, landing, run_id=3, parallelism=2).collect()}
    assert got["2025-01-01-0.json.gz"]["status"] == 200 and got["2025-01-01-0.json.gz"]["bytes"] == 7
    assert got["2025-01-01-1.json.gz"]["status"] == 404
    assert os.listdir(os.path.join(landing, "2025-01-01")) == ["2025-01-01-0.json.gz"]


def test_daily_download_retries_a_missing_hour(spark):
    from tidewater.plans.downloads import daily_download
    mirror = fresh_folder(spark, "mirror").replace("file:", "")
    os.makedirs(mirror)

    def publish(name):
        with open(os.path.join(mirror, name), "wb") as fh:
            fh.write(b"x")

    publish("2024-01-02-2.json.gz")
    cursor = fresh_folder(spark, "cursor")
    download.seed_cursor(spark, cursor, "2024-01-02", 2)
    ledger, landing = fresh_folder(spark, "ledger"), fresh_folder(spark, "landing").replace("file:", "")
    run1 = {r["file_name"]: r["status"] for r in
            daily_download(spark, cursor, ledger, landing, f"file://{mirror}").collect()}
    assert run1 == {"2024-01-02-2.json.gz": 200, "2024-01-02-3.json.gz": 404}
    assert [tuple(r) for r in download.read_cursor(spark, cursor).collect()] == [("2024-01-02", 4)]
    publish("2024-01-02-3.json.gz")
    run2 = {r["file_name"]: r["status"] for r in
            daily_download(spark, cursor, ledger, landing, f"file://{mirror}").collect()}
    assert run2 == {"2024-01-02-3.json.gz": 200, "2024-01-02-4.json.gz": 404, "2024-01-02-5.json.gz": 404}
    assert [tuple(r) for r in download.read_cursor(spark, cursor).collect()] == [("2024-01-02", 6)]
    all_rows = spark.read.parquet(ledger)
    assert sorted(r["file_name"] for r in download.gaps(all_rows).collect()) == [
        "2024-01-02-4.json.gz", "2024-01-02-5.json.gz"]
    assert sorted(os.listdir(os.path.join(landing, "2024-01-02"))) == [
        "2024-01-02-2.json.gz", "2024-01-02-3.json.gz"]


def test_a_run_with_new_gaps_fails_and_names_them(spark, tmp_path):
    from tidewater.plans.downloads import daily_download
    mirror = tmp_path / "mirror"
    mirror.mkdir()
    (mirror / "2024-01-02-2.json.gz").write_bytes(b"x" * 3_000_000)
    places = [str(tmp_path / name) for name in ("cursor", "ledger", "landing")]
    download.seed_cursor(spark, places[0], "2024-01-02", 2)

    def run(hours):
        return daily_download(spark, *places, f"file://{mirror}", hours, fail_on_missing=True)

    with pytest.raises(download.MissingHours, match="2024-01-02-3.json.gz") as failure:
        run(2)
    assert failure.value.files == ["2024-01-02-3.json.gz"]
    assert (tmp_path / "landing/2024-01-02/2024-01-02-2.json.gz").stat().st_size == 3_000_000
    # The hour is tried again; as an old gap it doesn't fail the run, but the new one does.
    with pytest.raises(download.MissingHours) as failure:
        run(1)
    assert failure.value.files == ["2024-01-02-4.json.gz"]
    (mirror / "2024-01-02-5.json.gz").write_bytes(b"y")
    assert {r["file_name"]: r["status"] for r in run(1).collect()} == {
        "2024-01-02-3.json.gz": 404, "2024-01-02-4.json.gz": 404, "2024-01-02-5.json.gz": 200}


def test_landing_folder_is_a_uri(spark, tmp_path):
    (tmp_path / "2025-01-01-0.json.gz").write_bytes(b"payload")
    todo = spark.createDataFrame([(dt.datetime(2025, 1, 1), "2025-01-01-0.json.gz", f"file://{tmp_path}/2025-01-01-0.json.gz")],
                                 "slot timestamp, file_name string, url string")
    for root in (f"file://{tmp_path}/one", f"file:{tmp_path}/two", f"{tmp_path}/three"):
        (row,) = download.fetch(spark, todo, root, run_id=1).collect()
        assert (row["status"], row["bytes"], row["error"]) == (200, 7, None)
    assert sorted(p.name for p in tmp_path.rglob("2025-01-01-0.json.gz")) == ["2025-01-01-0.json.gz"] * 4
    (row,) = download.fetch(spark, todo, f"file://{tmp_path}/2025-01-01-0.json.gz/no-folder", run_id=1).collect()
    assert row["status"] is None and row["bytes"] is None and row["error"]


def test_backfill_fetches_what_is_missing_and_names_the_rest(spark, tmp_path):
    import gzip

    from tidewater.plans.downloads import BACKFILL_SCHEMA, backfill
    from tidewater.sources.versions import read_version
    mirror, landing, report = tmp_path / "mirror", tmp_path / "landing" / "2025-01-01", str(tmp_path / "report")
    mirror.mkdir()
    landing.mkdir(parents=True)

    def run():
        try:
            backfill(spark, "2024-12-31 22:00", "2025-01-01 02:00", str(tmp_path / "ledger"), f"file://{landing.parent}", f"file://{mirror}", report)
            missing = []
        except download.MissingHours as error:
            missing = error.files
        return missing, [tuple(r)[2:] for r in read_version(spark, report, BACKFILL_SCHEMA).orderBy("slot").collect()]

    (landing / "2025-01-01-0.json.gz").write_bytes(gzip.compress("é\n".encode()))
    (landing / "2025-01-01-1.json.gz").write_bytes(b"")  # a broken download: counts as missing
    (mirror / "2024-12-31-23.json.gz").write_bytes(gzip.compress(b"x" * 3_000_000) + gzip.compress(b"y"))
    gaps = ["2024-12-31-22.json.gz", "2025-01-01-1.json.gz", "2025-01-01-2.json.gz"]
    assert run() == (gaps, [("missing", None), ("fetched", 3_000_001), ("present", 3), ("missing", None), ("missing", None)])
    assert run() == (gaps, [("missing", None), ("present", 3_000_001), ("present", 3), ("missing", None), ("missing", None)])
    for name in gaps:
        (mirror / name).write_bytes(gzip.compress(b"late"))
    assert run() == ([], [("fetched", 4), ("present", 3_000_001), ("present", 3), ("fetched", 4), ("fetched", 4)])
