"""Audits of the raw archive: broken lines, redeliveries, late events and
per-type volumes.  All read bronze rows (computed from raw lines, or the
stored bronze table)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import file_hour, hours_between
from tidewater.operators.bronze import line_status
from tidewater.operators.silver import copy_order_columns, first_copies, nested_field
from tidewater.schemas import KIND_OF_TYPE
from tidewater.sources.tables import bronze_snapshot



def _is_object() -> F.Column:
    """Bronze rows whose line is one JSON object (the raw text is re-read only
    for rows without a type)."""
    return F.col("type").isNotNull() | (line_status(F.col("line")) == "object")


def bronze_quality_summary(bronze: DataFrame) -> DataFrame:
    obj = _is_object()
    known = F.col("type").isin(list(KIND_OF_TYPE))
    return bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~obj).alias("bad_lines"),
        F.count_if(obj & F.col("id").isNull()).alias("null_id_lines"),
        F.count_if(obj & F.col("ts_created").isNull()).alias("null_time_lines"),
        F.count_if(obj & ~F.coalesce(known, F.lit(False))).alias("unknown_type_lines"),
        F.countDistinct("id").alias("distinct_ids"),
    )


def redelivery_report(bronze: DataFrame) -> DataFrame:
    """Ids delivered on two or more lines.  Distinct texts are counted by a
    256-bit digest so the shuffle carries 32 bytes per copy, not the line."""
    rows = bronze.where(F.col("id").isNotNull()).select(
        "id", "source_file", file_hour(F.col("source_file")).alias("_h"),
        F.sha2(F.col("line"), 256).alias("_digest"))
    out = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("source_file").alias("files"),
        F.min_by("source_file", F.struct("_h", "source_file")).alias("first_file"),
        F.max_by("source_file", F.struct("_h", "source_file")).alias("last_file"),
        F.countDistinct("_digest").alias("distinct_texts"),
    )
    return out.where(F.col("copies") >= 2)


def late_arrival_report(bronze: DataFrame) -> DataFrame:
    fh = file_hour(F.col("source_file"))
    rows = (bronze.where(F.col("ts_created").isNotNull())
            .select("source_file", fh.alias("file_hour"),
                    hours_between(fh, F.date_trunc("hour", F.col("ts_created"))).alias("lag")))
    return rows.groupBy("source_file", "file_hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag") >= 1).alias("late_events"),
        F.count_if(F.col("lag") < 0).alias("early_events"),
        F.max("lag").alias("max_lag_hours"),
    ).select("source_file", "file_hour", "events", "late_events", "early_events", "max_lag_hours")


def typed_events(bronze: DataFrame, owners: Iterable[str] = ("actor", "repo")) -> DataFrame:
    """One row per distinct (type, id) of events with a type and a time,
    any type (the first copy: earliest file hour, then smallest text), with
    the ids of its ``owners``."""
    ids = {f"{owner}_id": nested_field(bronze, owner, "$.id", "bigint") for owner in owners}
    rows = (bronze.where(F.col("type").isNotNull() & F.col("ts_created").isNotNull())
            .select("type", "id", "ts_created", *[value.alias(name) for name, value in ids.items()],
                    *copy_order_columns()))
    return first_copies(rows, ["type", "id"], ["type", "id", "ts_created", *ids])


def event_type_daily_counts(bronze: DataFrame) -> DataFrame:
    ev = typed_events(bronze)
    return ev.groupBy(F.to_date("ts_created").alias("day"), "type").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("actor_id").alias("distinct_actors"),
        F.countDistinct("repo_id").alias("distinct_repos"),
    )


def sampled_type_mix(bronze: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Event counts per type estimated from a ``fraction`` sample of events.

    Each distinct (type, id) is kept when a seeded hash of it falls below
    the fraction, so all copies of one event share one decision and only
    the sample is de-duplicated and shuffled.
    """
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.lit(seed), F.col("type"), F.col("id")), F.lit(buckets)) < int(
        fraction * buckets)
    sampled = typed_events(bronze.where(F.col("type").isNotNull() & keep))
    scale = int(round(1 / fraction))
    return sampled.groupBy("type").agg(F.count(F.lit(1)).alias("sampled")).select(
        "type", "sampled", (F.col("sampled") * scale).alias("est_events"))


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_snapshot(spark, tables_dir)


def run_bronze_quality_summary(spark, tables_dir):
    return bronze_quality_summary(_bronze(spark, tables_dir))


def run_redelivery_report(spark, tables_dir):
    return redelivery_report(_bronze(spark, tables_dir))


def run_late_arrival_report(spark, tables_dir):
    return late_arrival_report(_bronze(spark, tables_dir))


def run_event_type_daily_counts(spark, tables_dir):
    return event_type_daily_counts(_bronze(spark, tables_dir))


def run_sampled_type_mix(spark, tables_dir):
    return sampled_type_mix(_bronze(spark, tables_dir))
