"""Lost rows of typed tables come back once.  All events are made up."""

from conftest import event, write_archive

from tidewater.schemas import KINDS
from tidewater.streaming.bronze import ingest_bronze
from tidewater.streaming.refresh import Layout, create_typed_tables, refine_all
from tidewater.streaming.repair import repair_typed_tables
from tidewater.streaming.silver import append_typed, read_silver


def test_lost_rows_are_restored_once(spark, tmp_path):
    landing, layout = str(tmp_path / "landing"), Layout(str(tmp_path / "lake"))
    lines = [event(i * 7, "PushEvent", payload={"ref": f"r{i}"}) for i in range(300)] + [event(None, "PushEvent"), event(7, "PushEvent")]
    lines += [event(5000 + i, "WatchEvent", payload={"action": "started" if i else ""}) for i in range(5)]
    write_archive(landing, [("2024-12-16/2024-12-16-10.json.gz", line) for line in lines])
    ingest_bronze(spark, landing, layout.bronze, layout.checkpoint("bronze"))
    refine_all(spark, layout)
    create_typed_tables(spark, layout)
    whole = {kind: sorted(map(tuple, read_silver(spark, kind, layout.silver(kind)).collect()), key=str) for kind in KINDS}
    damaged = {kind: str(tmp_path / "damaged" / kind) for kind in KINDS}
    for kind, path in damaged.items():
        kept = read_silver(spark, kind, layout.silver(kind)).where("id NOT BETWEEN 70 AND 140 AND id <> 2093 AND id <> 5000")
        append_typed(kept, kind, path)

    def repair():
        return {r["table_name"]: tuple(r)[1:] for r in repair_typed_tables(spark, layout.bronze, damaged).collect()}

    first = repair()
    # 70 to 140 are eleven ids; one more is the last push and one has no id.
    assert first["silver_push"] == (301 - 13, 13, 301) and first["silver_watch"] == (4, 1, 5) and first["silver_pr"] == (0, 0, 0)
    assert {kind: sorted(map(tuple, read_silver(spark, kind, path).collect()), key=str) for kind, path in damaged.items()} == whole
    assert repair() == {name: (after, 0, after) for name, (_, _, after) in first.items()}
