"""State tables that every run merges its new events into.

What a run learns about a key - latest event, first times, counts - is a small
partial state, and partial states of one key merge into one.  A run therefore
writes only the keys that its events touch and never reads old events again.
Readers merge what the runs wrote; from time to time that is folded into one
state, so reading doesn't slow down with the years.  A late event takes its
place by its own time, whenever it arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.sessions import merge_sessions, session_parts, session_view
from tidewater.plans import community, history, repos
from tidewater.schemas import ENVELOPE_COLUMNS, KINDS
from tidewater.session import COMPRESSED, pin_utc
from tidewater.sources.files import has_data_files
from tidewater.sources.versions import latest_version, read_version, write_version
from tidewater.streaming.bronze import run_until_done

#: After so many batches the state is folded.
FOLD_EVERY = 32


@dataclass(frozen=True)
class StateTable:
    """Which events a state follows, and how it is formed, merged and shown."""

    kinds: tuple[str, ...]
    extra: tuple[str, ...]  # payload columns beside the common ones
    parts: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    view: Callable[[DataFrame], DataFrame]


PR_STATE = StateTable(("pr",), ("action", "pr_id"), repos.pr_state_parts, repos.merge_pr_state, repos.pr_state_view)
ISSUE_STATE = StateTable(("issues", "issue_comment"), ("action", "issue_id", "title"),
                         repos.issue_state_parts, repos.merge_issue_state, repos.issue_state_view)
LOGIN_HISTORY = StateTable(tuple(KINDS), (), history.login_parts, history.merge_logins, history.close_login_intervals)
REPO_NAMES = StateTable(tuple(KINDS), (), history.repo_name_parts, history.merge_repo_names, history.close_name_intervals)
REVIEW_WAITS = StateTable(("pr", "pr_review"), ("action", "pr_id"), community.review_wait_parts, community.merge_review_waits,
                          community.unreviewed_pr_alerts)
SESSIONS = StateTable(tuple(KINDS), (), session_parts, merge_sessions, session_view)


def _events(table: StateTable, read: Callable[[str], DataFrame]) -> DataFrame:
    """Events of all kinds that the table follows; a column that a kind lacks is NULL."""
    def tagged(kind: str) -> DataFrame:
        columns = [*ENVELOPE_COLUMNS, *[c for c in table.extra if c in KINDS[kind].columns]]
        return read(kind).select(F.lit(kind).alias("kind"), *columns)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(tagged, table.kinds))


def update_state(spark: SparkSession, table: StateTable, typed_paths: dict[str, str], path: str, checkpoint: str,
                 files_per_batch: int | None = None, fold_every: int = FOLD_EVERY) -> None:
    """Merge the events that the typed tables received since the last run, then stop.

    A typed table must exist, if only empty.  A batch that is repeated after a
    failure writes its own part again, so nothing counts twice.
    """
    pin_utc(spark)

    def stream(kind: str) -> DataFrame:
        reader = spark.readStream.schema(KINDS[kind].schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
        return reader.parquet(typed_paths[kind])

    def merge(batch: DataFrame, number: int) -> None:
        table.parts(batch).write.mode("overwrite").options(**COMPRESSED).parquet(f"{path}/batches/batch={number}")
        if (number + 1) % fold_every == 0:
            write_version(table.merge(_stored_parts(spark, table, path)), f"{path}/folded", number)

    run_until_done(_events(table, stream).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())


def _stored_parts(spark: SparkSession, table: StateTable, path: str) -> DataFrame:
    """The last folded state and the parts of all batches since."""
    empty = _events(table, lambda kind: spark.createDataFrame([], KINDS[kind].schema))
    schema = table.parts(empty).schema
    folded = latest_version(spark, f"{path}/folded")
    stored = read_version(spark, f"{path}/folded", schema)
    if has_data_files(spark, f"{path}/batches"):
        parts = spark.read.schema(schema.add("batch", "long")).parquet(f"{path}/batches")
        stored = stored.unionByName(parts.where(F.col("batch") > F.lit(-1 if folded is None else folded)).drop("batch"))
    return stored


def read_state(spark: SparkSession, table: StateTable, path: str) -> DataFrame:
    """The current state, one row a key."""
    return table.view(table.merge(_stored_parts(spark, table, path)))
