"""Similar repositories, duplicate issues and payload fields against brute force.  All rows are made up."""

import datetime as dt
import json
import random
from collections import defaultdict
from itertools import combinations

import pandas as pd
import pytest

from tidewater.operators.bronze import parse_lines
from tidewater.plans import payloads, similar

from conftest import event, lines_frame


def test_similar_repositories_equal_brute_force(spark):
    draw = random.Random(3)
    stars = {(draw.randrange(40), user) for user in range(60) for _ in range(draw.choice([1, 2, 8]))}
    stars |= {(repo, user) for repo in range(40) for user in (100, 101)}  # two people who like everything
    fans = defaultdict(set)
    for repo, user in stars:
        fans[repo].add(user)
    want = []
    for repo in fans:
        others = [(-len(fans[repo] & fans[o]) / len(fans[repo] | fans[o]), o, len(fans[repo] & fans[o])) for o in fans if o != repo]
        best = sorted(o for o in others if o[2] > 1)[:5]
        want += [(repo, rank, other, shared, -unlike) for rank, (unlike, other, shared) in enumerate(best, 1)]
    odd = [(1, None), (None, 1), (None, None)]
    watch = spark.createDataFrame([*stars, *stars, *odd], "repo_id long, user_id long")
    for part in (3, 1000):
        got = similar.similar_repos_by_stargazers(watch, k=5, part=part)
        assert sorted(map(tuple, got.collect())) == sorted(want)


def test_the_stars_of_one_user_are_paired_in_many_groups(spark):
    stars = spark.range(2000).selectExpr("id AS repo_id", "explode(array(7L, 8L)) AS user_id")
    pairs = similar.shared_stargazers(stars, part=100)
    assert pairs.agg({"shared": "sum", "a": "count"}).first().asDict() == {"sum(shared)": 2000 * 1999, "count(a)": 2000 * 1999 // 2}


ISSUES = "issue_id long, repo_id long, title string, state string, opened_time timestamp"


def duplicates(spark, rows):
    return sorted(map(tuple, similar.duplicate_issue_candidates(spark.createDataFrame(rows, ISSUES)).collect()))


def test_duplicate_issues_equal_brute_force(spark):
    draw = random.Random(5)
    day = dt.datetime(2024, 1, 1)
    rows = [(i, draw.randrange(3), " ".join(draw.choices("abcdefgh", k=draw.randrange(0, 7))), draw.choice(["open", "closed", None]),
             day + dt.timedelta(draw.randrange(50))) for i in range(300)]
    best = {}
    for one, other in combinations(sorted(rows, key=lambda r: (r[4], r[0])), 2):
        a, b = set(one[2].split()), set(other[2].split())
        if other[3] == "open" and one[1] == other[1] and a and b and 5 * len(a & b) >= 3 * len(a | b):
            found = (-len(a & b) / len(a | b), one[4], one[0])
            best[other[0]] = min(best.get(other[0], (other[1], found)), (other[1], found))
    want = sorted((issue, repo, found[2], -found[0]) for issue, (repo, found) in best.items())
    assert duplicates(spark, rows) == want and len(want) > 50


def test_titles_are_compared_by_words_of_any_script(spark):
    day = dt.datetime(2024, 1, 1)
    titles = ["Écran noir!", " noir, ÉCRAN ", "ecran noir", "画面 が 黒い", "黒い 画面 が", "...", "!!!", None, "", "v2", "V2"]
    rows = [(i, 1, title, "open", day) for i, title in enumerate(titles)] + [(20, 2, "v2", "open", day), (21, 1, "v2", "open", None), (22, None, "v2", "open", day)]
    assert duplicates(spark, rows) == [(1, 1, 0, 1.0), (4, 1, 3, 1.0), (10, 1, 9, 1.0)]


def test_duplicates_of_no_issues(spark):
    assert duplicates(spark, []) == []


@pytest.mark.parametrize("text, fields", [
    (None, []), ("{}", []), ("3", []), ("[1, [true]]", ["array []", "boolean [][]", "number []"]),
    ('{"a": [{"b": null}, {"b": 1.5}], "A": "x", "c.d": {}}',
     ["array a", "null a[].b", "number a[].b", "object a[]", "object c.d", "string A"])])
def test_fields_of_a_payload(text, fields):
    assert payloads.field_types(text) == fields


def test_fields_are_packed_while_events_are_compared():
    text = json.dumps({"commits": [{f"field_{i}": i for i in range(60)}]})
    packed = payloads._shape.func(pd.Series([text, text.replace(": 1", ": 2")]))
    assert packed[0] == packed[1] and len(packed[0]) < len("".join(payloads.field_types(text))) / 4
    assert payloads._fields.func(packed)[0] == payloads.field_types(text)


def test_payload_profile_counts_events_once(spark):
    first, second = "2024-12-16/2024-12-16-10.json.gz", "2024-12-16/2024-12-16-11.json.gz"
    lines = [(first, event(1, "PushEvent", payload={"size": 1})), (second, event(1, "PushEvent", payload={"size": "1"})),  # a changed copy
             (second, event(2, "PushEvent", "2024-12-18T00:00:00Z", payload={"size": 2, "ids": [1, 2]})),
             (second, event(3, "PushEvent", None, payload=None)), (second, event(4, "ForkEvent", None, payload={"size": None})), (second, "{bad")]
    profile = payloads.payload_schema_profile(parse_lines(lines_frame(spark, lines)))
    early, late = dt.date(2024, 12, 16), dt.date(2024, 12, 18)
    assert sorted(map(tuple, profile.collect())) == [
        ("ForkEvent", "size", "null", 1, 1, None, None), ("PushEvent", "ids", "array", 1, 3, late, late),
        ("PushEvent", "ids[]", "number", 1, 3, late, late), ("PushEvent", "size", "number", 2, 3, early, late)]
