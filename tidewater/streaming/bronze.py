"""Landed archive files -> bronze, incrementally.

A file stream discovers new ``*.json.gz`` files below the landing root; the
checkpoint remembers which files were taken, so a restart reads only new
files.  Rows go to a Parquet file sink partitioned by kind: its commit log
makes each micro-batch visible exactly once, so a replayed batch is never
appended twice, and readers (batch or stream) see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import file_hour, hours_between
from tidewater.operators.bronze import bronze_view, line_status, parse_lines
from tidewater.schemas import BRONZE_SCHEMA
from tidewater.session import COMPRESSED, pin_utc
from tidewater.sources.archive_lines import stream_landed_lines



def run_until_done(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_bronze(spark: SparkSession, landing_root: str, bronze_path: str, checkpoint: str,
                  max_files_per_batch: int | None = None) -> None:
    """Load every landed file not loaded before, then stop."""
    pin_utc(spark)
    # Payloads of one kind differ too much for columns of their own: finding and filling these takes longer
    # than reading whole values, and more room.
    spark.conf.set("spark.sql.variant.writeShredding.enabled", "false")
    rows = parse_lines(stream_landed_lines(spark, landing_root, max_files_per_batch))
    rows = rows.select(*BRONZE_SCHEMA.fieldNames())
    query = (rows.writeStream.format("parquet").options(**COMPRESSED)
             .partitionBy("kind")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(bronze_path))
    run_until_done(query)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Committed bronze rows, physical columns included."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)


def stream_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze rows committed since the consumer's checkpoint."""
    return spark.readStream.schema(BRONZE_SCHEMA).parquet(bronze_path)


def bronze_table(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The published bronze columns."""
    return bronze_view(read_bronze(spark, bronze_path))


def relative_source(path_col) -> F.Column:
    """``yyyy-MM-dd/file`` - the path of a landed file below the landing root."""
    return F.regexp_extract(path_col, r"([^/]+/[^/]+)$", 1)


QUARANTINE_COLUMNS = ["source_file", "value", "reason"]


def quarantine_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose line is not one JSON object, with the reason.

    Only rows without a type can be bad (any object with a string type is
    an object), so the line is re-examined for those alone.
    """
    suspects = bronze.where(F.col("type").isNull())
    status = line_status(F.col("line"))
    return (suspects.select(relative_source(F.col("source_file")).alias("source_file"),
                            F.col("line").alias("value"), status.alias("reason"))
            .where(F.col("reason") != "object"))


def quarantine_stream(spark: SparkSession, bronze_path: str, quarantine_path: str,
                      checkpoint: str) -> None:
    """Divert bad lines from the bronze stream into a quarantine table."""
    query = (quarantine_rows(stream_bronze(spark, bronze_path)).writeStream
             .format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(quarantine_path))
    run_until_done(query)


LATE_COLUMNS = ["source_file", "id", "type", "created_at", "lag_hours"]


def late_rows(bronze: DataFrame, min_lag_hours: int = 6) -> DataFrame:
    """Events whose file hour is more than ``min_lag_hours`` after their own hour."""
    lag = hours_between(file_hour(F.col("source_file")),
                        F.date_trunc("hour", F.col("ts_created")))
    return (bronze.where(F.col("ts_created").isNotNull())
            .select(relative_source(F.col("source_file")).alias("source_file"), "id", "type",
                    F.col("ts_created").alias("created_at"), lag.alias("lag_hours"))
            .where(F.col("lag_hours") > min_lag_hours))


def late_event_stream(spark: SparkSession, bronze_path: str, late_path: str,
                      checkpoint: str, min_lag_hours: int = 6) -> None:
    """Copy late events from the bronze stream into a side table."""
    query = (late_rows(stream_bronze(spark, bronze_path), min_lag_hours).writeStream
             .format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(late_path))
    run_until_done(query)
