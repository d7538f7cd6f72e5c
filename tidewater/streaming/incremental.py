"""Keeping the popularity report current without recomputing all history.

After new star events are refined into the typed table, only the report
dates that received a new event id are recomputed - from the whole typed
table for those dates, so late events are counted - and written over their
own partitions.  The typed table itself is the record of which ids were
already counted: its refinement never appends an id twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.time import on_days, utc_day
from tidewater.plans.gold import repo_popularity
from tidewater.schemas import KINDS
from tidewater.sources.tables import read_back, replace_partitions
from tidewater.streaming.silver import read_silver


POPULARITY_COLUMNS = ["report_date", "repo_name", "org_name", "stars_gained", "rank"]


def refresh_popularity_dates(spark: SparkSession, watch_path: str, report_path: str,
                             new_ids: DataFrame) -> None:
    """Recompute the report for the dates of ``new_ids`` (id, event_time) only."""
    watch = read_silver(spark, "watch", watch_path)
    # Calendar days: a short list whatever the volume; as range predicates
    # they reach the typed table's scan.
    dates = [r["_d"] for r in new_ids.select(utc_day(F.col("event_time")).alias("_d")).distinct().collect()]
    known = [d for d in dates if d is not None]
    cond = on_days(F.col("event_time"), known)
    if len(known) < len(dates):
        cond = cond | F.col("event_time").isNull()
    report = repo_popularity(watch.where(cond))
    # Partition values are dates, with NULL dates as a partition of their own.
    replace_partitions(report.select(*POPULARITY_COLUMNS), report_path, ["report_date"])


def read_popularity(spark: SparkSession, report_path: str) -> DataFrame:
    schema = StructType.fromDDL(
        "report_date date, repo_name string, org_name string, stars_gained bigint, rank int")
    return read_back(spark, report_path, schema)


def rows_loaded_since(spark: SparkSession, kind: str, table_path: str, since) -> DataFrame:
    """Rows of a typed table written at or after ``since`` (by file time)."""
    df = spark.read.schema(KINDS[kind].schema).parquet(table_path)
    return df.where(F.col("_metadata.file_modification_time") >= F.lit(since))
