"""Hourly archive download bookkeeping, as Spark jobs.

The download ledger is append-only: one row per attempt.  Everything else
is derived from it and from a listing of the landing folder:

* ``manifest``      - the next slots to fetch from a cursor hour;
* ``pending``       - slots whose file has not landed;
* ``fetch``         - executors fetch pending files in parallel, each written
                      under a hidden name and renamed when complete;
* ``gaps``          - slots attempted but never fetched;
* ``next_cursor``   - the hour after the greatest slot in the ledger (the
                      stored cursor while the ledger is empty);
* ``seed_cursor``   - create the cursor table once.

Failed hours are recorded in the ledger and show up as gaps on every later
run until a fetch succeeds, so a missing hour is never silently skipped and
never blocks the hours after it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.time import file_name_of
from tidewater.sources.files import has_data_files, qualified

LEDGER_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("slot", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempted_at", T.TimestampType()),
])

CURSOR_SCHEMA = T.StructType([
    T.StructField("current_date", T.StringType()),
    T.StructField("current_hour", T.IntegerType()),
])


def cursor_hour(cursor: DataFrame) -> DataFrame:
    """The cursor row as one ``start`` timestamp."""
    return cursor.select(F.to_timestamp(
        F.concat(F.col("current_date"), F.lit(" "),
                 F.lpad(F.col("current_hour").cast("string"), 2, "0")),
        "yyyy-MM-dd HH").alias("start"))


def slots_from(starts: DataFrame, hours: int) -> DataFrame:
    """``hours`` consecutive hourly slots from each ``start``."""
    if hours <= 0:
        return starts.select(F.col("start").alias("slot")).where(F.lit(False))
    seq = F.sequence(F.col("start"), F.col("start") + F.make_dt_interval(F.lit(0), F.lit(hours - 1)),
                     F.expr("INTERVAL 1 HOUR"))
    slots = starts.select(F.explode(seq).alias("slot"))
    return slots.select("slot", file_name_of(F.col("slot")).alias("file_name"))


def manifest(cursor: DataFrame, hours: int = 2, base: str = "https://archive.example.org") -> DataFrame:
    """The next ``hours`` slots from the cursor, with file names and URLs."""
    slots = slots_from(cursor_hour(cursor), hours)
    return slots.select("slot", "file_name",
                        F.concat(F.lit(base.rstrip("/") + "/"), F.col("file_name")).alias("url"))


def landed_relative(listing: DataFrame) -> DataFrame:
    """``<day>/<file>`` of each listed file, with its length."""
    return listing.select(F.regexp_extract(F.col("path"), r"([^/]+/[^/]+)$", 1).alias("rel"),
                          F.col("length"))


def slot_relative(slots: DataFrame) -> F.Column:
    return F.concat(F.date_format(F.col("slot"), "yyyy-MM-dd"), F.lit("/"), F.col("file_name"))


def pending(slots: DataFrame, listing: DataFrame) -> DataFrame:
    """Slots whose file is not listed (an empty file counts as landed)."""
    rel = landed_relative(listing).select("rel").distinct()
    keyed = slots.withColumn("_rel", slot_relative(slots))
    return (keyed.join(rel, keyed["_rel"] == rel["rel"], "left_anti")
            .select(*[c for c in slots.columns]))


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Listing of a landing folder: ``path``, ``modification_time``, ``length``.

    File contents are never read: only the listed columns are selected.  Spark
    passes over files without content, so what a broken download left is missing.
    """
    if not has_data_files(spark, root):
        return spark.createDataFrame([], "path string, modification_time timestamp, length bigint")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", F.col("modificationTime").alias("modification_time"), "length"))


def _fetcher(landing_root: str, timeout: float):
    def fetch(batches):
        import shutil
        import urllib.error
        import urllib.request
        from datetime import datetime, timezone

        import pandas as pd
        from pyarrow.fs import FileSystem

        store, root = FileSystem.from_uri(landing_root)
        for pdf in batches:
            out = []
            for slot, name, url in zip(pdf["slot"], pdf["file_name"], pdf["url"]):
                status, size, error = None, None, None
                folder = f"{root}/{pd.Timestamp(slot).strftime('%Y-%m-%d')}"
                hidden = f"{folder}/.{name}.tmp"
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as response:
                        status = getattr(response, "status", None) or 200
                        if status == 200:
                            store.create_dir(folder, recursive=True)
                            with store.open_output_stream(hidden) as file:
                                shutil.copyfileobj(response, file, 1 << 20)
                                size = file.tell()
                            store.move(hidden, f"{folder}/{name}")
                except urllib.error.HTTPError as exc:
                    status, error = exc.code, f"HTTP {exc.code}"
                except urllib.error.URLError as exc:
                    status, error = (404, "not found") if isinstance(exc.reason, FileNotFoundError) \
                        else (None, str(exc.reason))
                except Exception as exc:  # time-outs, resets, a store that can't be written
                    status, size, error = None, None, f"{type(exc).__name__}: {exc}"
                out.append((slot, name, status, size, error,
                            datetime.now(timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(out, columns=["slot", "file_name", "status", "bytes", "error",
                                             "attempted_at"])
    return fetch


def fetch(spark: SparkSession, todo: DataFrame, landing_root: str, run_id: int,
          parallelism: int = 16, timeout: float = 60.0) -> DataFrame:
    """Fetch ``todo`` (slot, file_name, url) in parallel; one ledger row each.

    ``landing_root`` is a folder of any store that executors reach (``file:``,
    ``hdfs:``, ``s3:``, ``gs:`` and others; a path without a scheme belongs to
    the cluster's default store).  Fetching has side effects and Spark may retry
    a task, so each file is written under a hidden name and renamed, making a
    rerun harmless; the ledger rows are written once by the caller from this
    result.
    """
    rows = (todo.repartition(parallelism)
            .mapInPandas(_fetcher(qualified(spark, landing_root), timeout),
                         "slot timestamp, file_name string, status int, bytes bigint, "
                         "error string, attempted_at timestamp"))
    return rows.select(F.lit(run_id).cast("bigint").alias("run_id"), *rows.columns)


def _measurer(landing_root: str):
    def measure(batches):
        import gzip

        from pyarrow.fs import FileSystem

        store, root = FileSystem.from_uri(landing_root)
        for pdf in batches:
            sizes = []
            for name in pdf["file"]:
                with store.open_input_file(f"{root}/{name}") as packed, gzip.open(packed) as file:
                    sizes.append(sum(map(len, iter(lambda: file.read(1 << 20), b""))))
            yield pdf.assign(content_bytes=sizes)
    return measure


def content_sizes(files: DataFrame, landing_root: str, parallelism: int = 16) -> DataFrame:
    """The unpacked size of each landed ``file`` (``<day>/<name>``), read a piece at a time."""
    measure = _measurer(qualified(files.sparkSession, landing_root))
    return files.repartition(parallelism).mapInPandas(measure, "file string, content_bytes bigint")


class MissingHours(RuntimeError):
    """Hourly files that a download run should have fetched and did not."""

    def __init__(self, files: list[str]):
        super().__init__(f"{len(files)} hourly files are missing: {', '.join(files)}")
        self.files = files


def require_hours(ledger: DataFrame, run_id: int) -> None:
    """Raise ``MissingHours`` if ``run_id`` was the first to try an hour and did not get it.

    A retry that fails again is no news and passes.
    """
    run = run_report(ledger).where(F.col("run_id") == run_id).first()
    if run is not None and run["failed"]:
        known = {r["file_name"] for r in ledger.where(F.col("run_id") < run_id).select("file_name").distinct()
                 .join(ledger.where(F.col("run_id") == run_id).select("file_name"), "file_name", "left_semi").collect()}
        raise MissingHours([name for name in run["missing_files"] if name not in known])


def gaps(ledger: DataFrame) -> DataFrame:
    """Slots attempted but never fetched with status 200, with a summary."""
    attempts = ledger.dropDuplicates()
    last = F.max_by(F.struct("status", "error"), F.struct("attempted_at", "run_id"))
    per_slot = attempts.groupBy("slot").agg(
        F.min("file_name").alias("file_name"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("attempted_at").alias("last_attempted_at"),
        last.alias("_last"),
        F.count_if(F.col("status") == 200).alias("_ok"),
    )
    return (per_slot.where(F.col("_ok") == 0)
            .select("slot", "file_name", "attempts", "last_attempted_at",
                    F.col("_last.status").alias("last_status"),
                    F.col("_last.error").alias("last_error")))


def next_cursor(ledger: DataFrame, cursor: DataFrame) -> DataFrame:
    """One row: the hour after the greatest ledger slot, or the stored cursor
    when the ledger is empty.  Independent of row order and repeats."""
    after = ledger.select((F.col("slot") + F.expr("INTERVAL 1 HOUR")).alias("t"),
                          F.lit(1).alias("p"))
    stored = cursor_hour(cursor).select(F.col("start").alias("t"), F.lit(0).alias("p"))
    pick = after.unionByName(stored).agg(F.max_by("t", F.struct("p", "t")).alias("t"))
    return pick.select(F.date_format("t", "yyyy-MM-dd").alias("current_date"),
                       F.hour("t").cast("int").alias("current_hour"))


def read_cursor(spark: SparkSession, cursor_root: str) -> DataFrame:
    """The latest stored cursor version (empty when none was written)."""
    if not has_data_files(spark, cursor_root):
        return spark.createDataFrame([], CURSOR_SCHEMA)
    versions = spark.read.parquet(cursor_root)
    latest = versions.agg(F.max("version").alias("_v"))
    return (versions.join(latest, versions["version"] == latest["_v"], "left_semi")
            .select("current_date", "current_hour"))


def store_cursor(cursor: DataFrame, cursor_root: str) -> None:
    """Write a new cursor version; readers switch to it only once it is
    complete, and the previous version stays, so the cursor is never empty.
    Versions are strictly increasing (time-based, above the last one)."""
    spark = cursor.sparkSession
    version = int(time.time() * 1000)
    if has_data_files(spark, cursor_root):
        last = spark.read.parquet(cursor_root).agg(F.max("version").alias("v")).first()["v"]
        version = max(version, (last or 0) + 1)
    (cursor.withColumn("version", F.lit(version).cast("bigint")).coalesce(1)
     .write.mode("append").partitionBy("version").parquet(cursor_root))


def seed_cursor(spark: SparkSession, cursor_root: str, start_day: str, start_hour: int) -> DataFrame:
    """Create the cursor with one row only when it is absent or empty."""
    current = read_cursor(spark, cursor_root)
    if current.limit(1).count() == 0:
        seed = spark.createDataFrame([(start_day, int(start_hour))], CURSOR_SCHEMA)
        store_cursor(seed, cursor_root)
    return read_cursor(spark, cursor_root)


def completeness_daily(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Per UTC day of the ledger: attempted, landed, empty and missing slots,
    and failed attempts."""
    attempts = ledger.dropDuplicates()
    slots = attempts.groupBy("slot").agg(F.min("file_name").alias("file_name"))
    slots = slots.withColumn("_rel", slot_relative(slots))
    rel = landed_relative(listing).groupBy("rel").agg(F.max("length").alias("length"))
    joined = slots.join(rel, slots["_rel"] == rel["rel"], "left")
    per_day = joined.groupBy(F.to_date("slot").alias("day")).agg(
        F.count(F.lit(1)).alias("attempted_slots"),
        F.count_if(F.col("length") > 0).alias("landed"),
        F.count_if(F.col("length") == 0).alias("empty"),
        F.count_if(F.col("rel").isNull()).alias("missing"),
    )
    failed = (attempts.where(F.col("status").isNull() | (F.col("status") != 200))
              .groupBy(F.to_date("slot").alias("_day")).agg(F.count(F.lit(1)).alias("failed_attempts")))
    out = per_day.join(failed, per_day["day"] == failed["_day"], "left")
    return out.select("day", "attempted_slots", "landed", "empty", "missing",
                      F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"))


def retry_outcomes(ledger: DataFrame) -> DataFrame:
    """Per slot: attempts, whether the first try, a retry or nothing worked."""
    attempts = ledger.dropDuplicates()
    ok = F.col("status") == 200
    per_slot = attempts.groupBy("slot").agg(
        F.min("file_name").alias("file_name"),
        F.count(F.lit(1)).alias("attempts"),
        F.min("attempted_at").alias("_first"),
        F.min(F.when(ok, F.col("attempted_at"))).alias("first_success_at"),
        F.countDistinct("run_id").alias("runs"),
    )
    outcome = (F.when(F.col("first_success_at").isNull(), "never")
               .when(F.col("first_success_at") <= F.col("_first"), "first_try")
               .otherwise("after_retry"))
    return per_slot.select("slot", "file_name", "attempts", outcome.alias("outcome"),
                           "first_success_at", "runs")


def run_report(ledger: DataFrame) -> DataFrame:
    """Per download run, what it fetched and missed, and whether it failed.

    A slot is new in the first run that tried it.  A run fails when a new slot
    is missing; a retry that fails again is listed only.  ``next_slot`` is
    where the run after it starts.
    """
    tried = ledger.groupBy("run_id", "slot").agg(
        F.min("file_name").alias("file_name"), F.max("attempted_at").alias("_at"),
        F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("_got"))
    firsts = ledger.groupBy("slot").agg(F.min("run_id").alias("_first"))
    new = F.col("run_id") == F.col("_first")
    missed = F.collect_list(F.when(~F.col("_got"), F.struct("slot", "file_name")))
    runs = tried.join(firsts, "slot").groupBy("run_id").agg(
        F.count_if(new).alias("new_slots"), F.count_if(~new).alias("retried_slots"),
        F.count_if(F.col("_got")).alias("downloaded"),
        F.transform(F.array_sort(missed), lambda m: m["file_name"]).alias("missing_files"),
        F.max(new & ~F.col("_got")).alias("failed"), F.max("_at").alias("finished_at"), F.max("slot").alias("_last"))
    # One row a run: few enough to order in one task after years of daily runs.
    so_far = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    return runs.withColumn("next_slot", F.max("_last").over(so_far) + F.expr("INTERVAL 1 HOUR")).drop("_last")
