"""Named tables and pushed commits over two loads of a small archive.  All events are made up."""

from conftest import event, write_archive

from tidewater.streaming.commits import load_commits, read_commits
from tidewater.streaming.publishing import publish_tables, published
from tidewater.streaming.refresh import Layout, refresh

FIRST, SECOND = (f"2024-12-16/2024-12-16-{h}.json.gz" for h in (10, 11))


def commit(sha, **extra):
    return {"sha": sha, "author": {"name": "Ann", "email": "ann@example.org"}, "message": "a\n b ", "distinct": True} | extra


def test_names_and_commits_follow_later_loads(spark, tmp_path):
    landing, layout = str(tmp_path / "landing"), Layout(str(tmp_path / "tables"))
    bare = event(2, "PushEvent", payload={"commits": []})
    odd = event(3, "PushEvent", payload={"commits": "none"})
    write_archive(landing, [(FIRST, event(1, "PushEvent", payload={"commits": [commit("s1"), None, commit("s2", author=None)]})),
                            (FIRST, bare), (FIRST, odd), (FIRST, "{bad"), (FIRST, event(9, "WatchEvent"))])

    def load():
        refresh(spark, landing, layout)
        load_commits(spark, layout.bronze, layout.silver("push_commits"), layout.checkpoint("push_commits"))
        return sorted(tuple(r)[:2] + tuple(r)[5:] for r in read_commits(spark, layout.silver("push_commits")).collect())

    one = [(1, 1, "s1", "Ann", "ann@example.org", "a\n b ", True), (1, 2, None, None, None, None, None),
           (1, 3, "s2", None, None, "a\n b ", True)]
    assert load() == one
    names = publish_tables(spark, layout)
    assert len(names) == 14

    def rows():
        return {r["table_name"]: r["row_count"] for r in published(spark, names).collect() if r["row_count"]}

    assert rows() == {"bronze": 5, "silver_push": 3, "silver_watch": 1, "daily_user_rating": 1, "repo_popularity": 1}
    # The second file repeats a push, with other commits, that came without any.
    write_archive(landing, [(SECOND, event(2, "PushEvent", payload={"commits": [commit("late")]})),
                            (SECOND, event(4, "PushEvent", payload={"commits": [commit("s3")]}))])
    assert load() == one + [(4, 1, "s3", "Ann", "ann@example.org", "a\n b ", True)]
    assert rows()["bronze"] == 7 and rows()["silver_push"] == 4
    assert spark.table("daily_user_rating").first()["day"] == "2024-12-16"
