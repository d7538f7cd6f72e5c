"""Readers for raw archive lines: a table of lines, or landed gzip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hourly archive files as they land: ``<root>/<yyyy-MM-dd>/<yyyy-MM-dd-H>.json.gz``.
ARCHIVE_GLOB = "*.json.gz"


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A table of raw lines with columns ``source_file`` and ``value``."""
    return spark.read.parquet(path).select("source_file", "value")


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Batch read of every landed archive file below ``root``, one row per line.

    Files are gzip text; Spark decodes them by extension.  Hidden files
    (``.name.tmp`` leftovers of interrupted downloads) are skipped by the
    file listing.
    """
    return (spark.read.format("text").option("lineSep", "\n")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", ARCHIVE_GLOB)
            .load(root)
            .select(F.col("_metadata.file_path").alias("source_file"), "value"))


def stream_landed_lines(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Streaming read of newly landed archive files below ``root``.

    Each file is read once; the checkpoint of the consuming query records
    which files were taken.  ``max_files`` bounds a micro-batch during
    backfills (gzip files cannot be split, so one file is one task).
    """
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", ARCHIVE_GLOB))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return (reader.load(root)
            .select(F.col("_metadata.file_path").alias("source_file"), "value"))
