"""Days that stand out, against a count of every single day.  All events are made up."""

import datetime as dt
import random
from collections import Counter
from statistics import fmean, pstdev

import pytest

from tidewater.plans.activity import activity_anomalies


def test_days_that_stand_out_equal_brute_force(spark):
    draw, start = random.Random(2), dt.datetime(2024, 1, 1, 12)
    counts = Counter({(repo, day): draw.choice([1, 2, 3, 30]) for repo in range(8) for day in range(60) if draw.random() < 0.1 * (repo + 1)})
    rows = [(repo, start + dt.timedelta(day)) for (repo, day), n in counts.items() for _ in range(n)] + [(None, start), (1, None)]
    last = max(day for _, day in counts)
    want = {}
    for repo in range(8):
        first = min((day for r, day in counts if r == repo), default=last)
        for day in range(first + 7, last + 1):
            week = [counts[repo, d] for d in range(day - 7, day)]
            if pstdev(week) and abs(z := (counts[repo, day] - fmean(week)) / pstdev(week)) >= 3:
                want[repo, start.date() + dt.timedelta(day)] = (counts[repo, day], fmean(week), pstdev(week), z)
    found = activity_anomalies(spark.createDataFrame(rows, "repo_id long, event_time timestamp")).collect()
    got = {(r["repo_id"], r["day"]): tuple(r)[2:] for r in found}
    assert got.keys() == want.keys() and len(want) > 5
    assert all(got[key] == pytest.approx(want[key]) for key in want)
