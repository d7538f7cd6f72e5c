"""Download audits and cursor jobs over the ledger, listing and cursor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from tidewater.functions.time import file_name_of
from tidewater.session import fresh_folder, pin_utc
from tidewater.sources import download
from tidewater.sources.tables import read_table
from tidewater.sources.versions import read_version, write_version


#: Where hourly archives are published (a URL prefix without trailing slash).
DEFAULT_BASE = "https://archive.example.org"


def _tables(spark: SparkSession, tables_dir: str, *names: str):
    pin_utc(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def run_archive_manifest(spark: SparkSession, tables_dir: str, hours: int = 2,
                         base: str = DEFAULT_BASE) -> DataFrame:
    (cursor,) = _tables(spark, tables_dir, "download_cursor")
    return download.manifest(cursor, hours, base)


def span_to_ledger_end(cursor: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every hourly slot from the cursor through the latest slot in the ledger."""
    ends = download.cursor_hour(cursor).select(F.col("start"), F.lit(None).cast("timestamp").alias("end"))
    ends = ends.unionByName(ledger.select(F.lit(None).cast("timestamp").alias("start"),
                                          F.col("slot").alias("end")))
    rng = ends.agg(F.max("start").alias("start"), F.max("end").alias("end"))
    slots = rng.where(F.col("end") >= F.col("start")).select(
        F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 HOUR"))).alias("slot"))
    return slots.select("slot", file_name_of(F.col("slot")).alias("file_name"))


def run_archive_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from the stored cursor to the latest ledger slot not yet landed."""
    cursor, ledger, listing = _tables(spark, tables_dir, "download_cursor", "fetch_ledger",
                                      "landed_files")
    return download.pending(span_to_ledger_end(cursor, ledger), listing)


def run_archive_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, tables_dir, "fetch_ledger")
    return download.gaps(ledger)


def run_cursor_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the next cursor, store it as a new version and read it back."""
    ledger, cursor = _tables(spark, tables_dir, "fetch_ledger", "download_cursor")
    root = fresh_folder(spark, "download_cursor")
    download.store_cursor(download.next_cursor(ledger, cursor), root)
    return download.read_cursor(spark, root)


def run_archive_completeness_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, listing = _tables(spark, tables_dir, "fetch_ledger", "landed_files")
    return download.completeness_daily(ledger, listing)


def run_fetch_retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, tables_dir, "fetch_ledger")
    return download.retry_outcomes(ledger)


def run_download_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, tables_dir, "fetch_ledger")
    return download.run_report(ledger)


def _read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    if not download.has_data_files(spark, ledger_path):
        return spark.createDataFrame([], download.LEDGER_SCHEMA)
    return spark.read.schema(download.LEDGER_SCHEMA).parquet(ledger_path)


def _fetch_missing(spark: SparkSession, wanted: DataFrame, ledger_path: str, landing_root: str, base: str) -> int:
    """Fetch those of ``wanted`` that haven't landed, as a new run of the ledger, and return its number."""
    run_id = _read_ledger(spark, ledger_path).agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0] + 1
    todo = download.pending(wanted, download.list_landing(spark, landing_root))
    todo = todo.withColumn("url", F.concat(F.lit(base.rstrip("/") + "/"), F.col("file_name")))
    # Written once, then read back: the fetch itself is never recomputed.
    download.fetch(spark, todo, landing_root, run_id).drop("run_id").write.mode("overwrite").parquet(f"{ledger_path}/run_id={run_id}")
    return run_id


def daily_download(spark: SparkSession, cursor_root: str, ledger_path: str, landing_root: str,
                   base: str, hours: int = 2, fail_on_missing: bool = False) -> DataFrame:
    """One scheduled download run.

    Fetches the next ``hours`` slots from the cursor plus every earlier slot
    that is still a gap, appends one ledger row per attempt, advances the
    cursor past the new slots and returns this run's ledger rows.  With
    ``fail_on_missing`` a run that did not get one of its new hours ends in
    ``MissingHours``, which names them.  By then all is recorded, so the next
    run goes on from there and tries those hours again.
    """
    pin_utc(spark)
    cursor = download.read_cursor(spark, cursor_root)
    if cursor.isEmpty():
        raise ValueError(f"no download cursor in {cursor_root}; store the first hour there with seed_cursor")
    ledger = _read_ledger(spark, ledger_path)
    new_slots = download.manifest(cursor, hours, base).select("slot", "file_name")
    retry = download.gaps(ledger).select("slot", "file_name")
    wanted = new_slots.unionByName(retry).dropDuplicates(["slot"])
    run_id = _fetch_missing(spark, wanted, ledger_path, landing_root, base)
    this_run = spark.read.schema(download.LEDGER_SCHEMA).parquet(ledger_path).where(
        F.col("run_id") == run_id)
    all_rows = spark.read.schema(download.LEDGER_SCHEMA).parquet(ledger_path)
    download.store_cursor(download.next_cursor(all_rows.unionByName(
        new_slots.select(F.lit(run_id).cast("bigint").alias("run_id"), "slot", "file_name",
                         F.lit(None).cast("int").alias("status"), F.lit(None).cast("bigint").alias("bytes"),
                         F.lit(None).cast("string").alias("error"),
                         F.lit(None).cast("timestamp").alias("attempted_at"))), cursor), cursor_root)
    if fail_on_missing:
        download.require_hours(all_rows, run_id)
    return this_run.select(*download.LEDGER_SCHEMA.fieldNames())


#: Columns of a backfill report.
BACKFILL_SCHEMA = (StructType().add("slot", TimestampType()).add("file_name", StringType())
                   .add("outcome", StringType()).add("content_bytes", LongType()))


def backfill(spark: SparkSession, first_hour: str, last_hour: str, ledger_path: str, landing_root: str, base: str,
             report_root: str) -> DataFrame:
    """Fetch the hourly files of a past span that the landing folder lacks.

    Both hours (``yyyy-MM-dd HH:mm``, UTC) belong to the span.  The report has a
    row for each hour: whether its file was ``present`` before, ``fetched`` now or
    is still ``missing``, and the size of its unpacked content.  It is stored at
    ``report_root``, where ``read_version`` finds it, before missing hours end the
    run in ``MissingHours``.  The next run tries only those again.
    """
    pin_utc(spark)
    ends = [F.lit(hour).cast("timestamp") for hour in (first_hour, last_hour)]
    span = spark.range(1).select(F.explode(F.sequence(*ends, F.expr("INTERVAL 1 HOUR"))).alias("slot"))
    span = span.select("slot", file_name_of(F.col("slot")).alias("file_name"))
    run_id = _fetch_missing(spark, span, ledger_path, landing_root, base)
    tried = _read_ledger(spark, ledger_path).where(F.col("run_id") == run_id).select("slot", F.coalesce(F.col("status") == 200, F.lit(False)).alias("got"))
    outcome = F.when(F.col("got").isNull(), "present").when(F.col("got"), "fetched").otherwise("missing")
    hours = span.join(tried, "slot", "left").select("slot", "file_name", outcome.alias("outcome"))
    landed = download.content_sizes(hours.where("outcome <> 'missing'").select(download.slot_relative(hours).alias("file")), landing_root)
    sized = hours.join(landed, download.slot_relative(hours) == landed["file"], "left").drop("file")
    write_version(sized, report_root)
    report = read_version(spark, report_root, BACKFILL_SCHEMA)
    missing = [row["file_name"] for row in report.where("outcome = 'missing'").orderBy("slot").collect()]
    if missing:
        raise download.MissingHours(missing)
    return report
