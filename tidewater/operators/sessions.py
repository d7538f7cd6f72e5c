"""Sessions: runs of one user's events less than 30 minutes apart.

Sessions found in parts of the events are themselves intervals that merge where
they meet, so new or late events never need the old ones again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Spark joins an event to a session when it lands at or before the session's
# end (last event + gap); a gap of exactly 30 minutes must split, so the
# window gap is one microsecond shorter and the microsecond is added back.
SESSION_GAP = "29 minutes 59.999999 seconds"


def session_parts(events: DataFrame) -> DataFrame:
    """Sessions of ``events`` alone, with the repositories seen in each."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    per = rows.groupBy("user_id", F.session_window("event_time", SESSION_GAP).alias("s")).agg(
        F.count(F.lit(1)).alias("events"), F.collect_set("repo_id").alias("repo_ids"))
    return per.select("user_id", F.col("s.start").alias("session_start"),
                      (F.col("s.end") + F.expr("INTERVAL 0.000001 SECOND")).alias("session_end"), "events", "repo_ids")


def merge_sessions(parts: DataFrame) -> DataFrame:
    """Join sessions of a user that overlap; one starts anew where all earlier ones have ended."""
    so_far = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    ended = F.max("session_end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(ended.isNull() | (F.col("session_start") >= ended), 1).otherwise(0)
    numbered = parts.withColumn("begins", begins).withColumn("session", F.sum("begins").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events"),
        F.array_distinct(F.flatten(F.collect_list("repo_ids"))).alias("repo_ids")).drop("session")


def session_view(parts: DataFrame) -> DataFrame:
    """Sessions with the number of repositories in place of their list."""
    return parts.select("user_id", "session_start", "session_end", "events", F.size("repo_ids").cast("bigint").alias("repos"))


def sessions(events: DataFrame) -> DataFrame:
    """All sessions of a table of events."""
    return session_view(session_parts(events))
