"""Time helpers: archive file hours, UTC days and ISO weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Archive file names end in ``yyyy-MM-dd-H.json.gz`` with the hour unpadded.
FILE_NAME_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{1,2})\.json\.gz$"


def file_hour(path: Column) -> Column:
    """The UTC hour an archive file covers, read from the end of its path."""
    slot = F.regexp_extract(path, FILE_NAME_PATTERN, 1)
    # A plain cast reads a time several times as fast as a pattern does.
    time = F.concat(F.substring(slot, 1, 10), F.lit(" "), F.substring(slot, 12, 2), F.lit(":00"))
    return F.when(slot != "", time.cast("timestamp"))


def file_name_of(slot: Column) -> Column:
    """``yyyy-MM-dd-H.json.gz`` for an hourly slot, the hour not zero-padded."""
    return F.concat(F.date_format(slot, "yyyy-MM-dd"), F.lit("-"),
                    F.hour(slot).cast("string"), F.lit(".json.gz"))


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def week_start(ts: Column) -> Column:
    """Monday of the ISO week holding ``ts``."""
    return F.date_trunc("week", ts).cast("date")


def whole_seconds(ts: Column) -> Column:
    """Seconds since the epoch, the fraction cut off."""
    return F.unix_seconds(ts)


def hours_between(later: Column, earlier: Column) -> Column:
    """Whole hours from ``earlier`` to ``later`` (both already on hour boundaries)."""
    return F.floor((F.unix_seconds(later) - F.unix_seconds(earlier)) / 3600).cast("bigint")


def on_days(ts: Column, days: list) -> Column:
    """``ts`` falls on one of ``days`` (UTC dates), as half-open timestamp
    ranges that Parquet row-group statistics can prune on.

    Neighbouring days share a range, and ranges are joined in halves, so years
    of days make a flat condition.
    """
    ranges: list[list[dt.date]] = []
    for d in sorted({dt.date.fromisoformat(str(d)) for d in days}):
        if ranges and ranges[-1][1] == d:
            ranges[-1][1] = d + dt.timedelta(1)
        else:
            ranges.append([d, d + dt.timedelta(1)])
    conditions = [(ts >= F.lit(str(a)).cast("timestamp")) & (ts < F.lit(str(b)).cast("timestamp")) for a, b in ranges]
    while len(conditions) > 1:
        pairs = zip(conditions[::2], conditions[1::2])
        conditions = [a | b for a, b in pairs] + conditions[len(conditions) // 2 * 2:]
    return conditions[0] if conditions else F.lit(False)
