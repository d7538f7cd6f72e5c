"""Streaming analytics over the landed files, bronze and the typed tables.

Stateful operators keep their state in the RocksDB state store (on local
executor disk, checkpointed incrementally to the checkpoint folder), so a
lost executor or a restart resumes from the last committed batch.  None of
these streams drops late data: where no watermark is given the state is
kept, and results are corrected whenever a late event arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.functions.time import utc_day, whole_seconds
from tidewater.operators.bronze import parse_lines
from tidewater.operators.silver import copy_order_columns, first_copies
from tidewater.plans.gold import pr_first_times
from tidewater.schemas import KINDS
from tidewater.session import fresh_folder, pin_utc
from tidewater.sources.archive_lines import stream_landed_lines
from tidewater.sources.files import has_data_files, remove_own_folder
from tidewater.sources.tables import append, overwrite, read_back
from tidewater.streaming.bronze import run_until_done, stream_bronze
from tidewater.streaming.silver import drop_known

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap (set before a query starts)."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB:
        spark.conf.set(key, ROCKSDB)


def _complete_to_table(result: DataFrame, path: str, checkpoint: str) -> None:
    """Run ``result`` in complete mode; each batch replaces the table."""
    query = (result.writeStream.outputMode("complete")
             .foreachBatch(lambda df, _: overwrite(df, path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(query)


def _updates_to_log(result: DataFrame, path: str, checkpoint: str) -> None:
    """Run ``result`` in update mode; each batch appends the rows that
    changed, tagged with the batch id, as that batch's own partition (a
    replayed batch rewrites the same partition).  Work per batch follows the
    batch, not the size of the result."""
    def write(df, batch_id):
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    query = (result.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(query)


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Current rows of an update log: per key (NULLs compare equal), the row
    of the latest batch."""
    st = StructType.fromDDL(schema)
    if not has_data_files(spark, path):
        return spark.createDataFrame([], st)
    log = spark.read.schema(StructType(st.fields + [StructField("batch_id", LongType())])).parquet(path)
    rest = [c for c in st.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("_r"))
    return latest.select(*keys, "_r.*").select(*st.fieldNames())


def stream_silver(spark: SparkSession, kind: str, path: str) -> DataFrame:
    spec = KINDS[kind]
    return spark.readStream.schema(spec.schema).parquet(path)


# -- hourly counts per type ---------------------------------------------------

HOURLY_COLUMNS = ["window_start", "window_end", "type", "events"]


def _hourly_batch(spark: SparkSession, batch: DataFrame, batch_id: int, seen_path: str,
                  counts_path: str) -> None:
    """Fold one micro-batch into the hourly counts.

    The first copy of each (type, id) in the batch (earliest file hour, then
    smallest text) is kept and events seen in earlier batches are dropped;
    the rest are written as this batch's partition of the seen-events table
    and their per-hour counts are added to the latest earlier counts
    version, written as version ``batch_id``.  Both writes replace only this
    batch's own partitions, so a replayed batch reproduces them exactly.
    """
    ev = (batch.where(F.col("type").isNotNull() & F.col("ts_created").isNotNull())
          .select("type", "id", "ts_created", *copy_order_columns()))
    stage = fresh_folder(spark, "stage-hourly")
    firsts = first_copies(ev, ["type", "id"], ["type", "id", "ts_created"], stage=stage)
    seen_schema = "type string, id bigint, ts_created timestamp, batch_id bigint"
    if has_data_files(spark, seen_path):
        earlier = spark.read.schema(seen_schema).parquet(seen_path).where(F.col("batch_id") < batch_id)
        firsts = drop_known(firsts, earlier, ["type", "id"])
    here = f"{seen_path}/batch_id={batch_id}"
    firsts.write.mode("overwrite").parquet(here)
    delta = hourly_counts_of(spark.read.parquet(here))
    previous = read_hourly_counts(spark, counts_path, before=batch_id)
    merged = (previous.unionByName(delta).groupBy("window_start", "window_end", "type")
              .agg(F.sum("events").cast("bigint").alias("events")))
    merged.write.mode("overwrite").parquet(f"{counts_path}/version={batch_id}")
    remove_own_folder(spark, stage)


def hourly_counts_of(events: DataFrame) -> DataFrame:
    start = F.date_trunc("hour", F.col("ts_created"))
    return (events.groupBy(start.alias("window_start"), "type").agg(F.count(F.lit(1)).alias("events"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "type", "events"))


def read_hourly_counts(spark: SparkSession, counts_path: str, before: int | None = None) -> DataFrame:
    """The latest counts version (older than ``before`` when given)."""
    schema = "window_start timestamp, window_end timestamp, type string, events bigint, version bigint"
    if not has_data_files(spark, counts_path):
        return spark.createDataFrame([], schema).drop("version")
    versions = spark.read.schema(schema).parquet(counts_path)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    last = versions.agg(F.max("version").alias("_v"))
    return (versions.join(last, versions["version"] == last["_v"], "left_semi")
            .select(*HOURLY_COLUMNS))


def event_type_hourly_stream(spark: SparkSession, landing_root: str, seen_path: str,
                             counts_path: str, checkpoint: str) -> None:
    pin_utc(spark)
    rows = parse_lines(stream_landed_lines(spark, landing_root))
    query = (rows.writeStream
             .foreachBatch(lambda df, bid: _hourly_batch(spark, df, bid, seen_path, counts_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(query)


# -- stars --------------------------------------------------------------------

def sliding_star_counts(watch: DataFrame) -> DataFrame:
    rows = watch.where(F.col("repo_id").isNotNull() & F.col("event_time").isNotNull())
    counts = rows.groupBy(F.window("event_time", "7 days", "1 day").alias("w"), "repo_id").agg(
        F.count("id").alias("stars"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "repo_id", "stars")


SLIDING_SCHEMA = "window_start timestamp, window_end timestamp, repo_id bigint, stars bigint"


def repo_stars_sliding_7d(spark: SparkSession, watch_path: str, out_path: str, checkpoint: str) -> None:
    pin_utc(spark)
    use_rocksdb(spark)
    _updates_to_log(sliding_star_counts(stream_silver(spark, "watch", watch_path)), out_path, checkpoint)


def read_sliding_stars(spark: SparkSession, out_path: str) -> DataFrame:
    return read_latest(spark, out_path, ["window_start", "repo_id"], SLIDING_SCHEMA)


def daily_star_counts(watch: DataFrame) -> DataFrame:
    return (watch.groupBy(utc_day(F.col("event_time")).alias("report_date"), "repo_name", "org_name")
            .agg(F.count("id").alias("stars_gained")))


LIVE_STARS_SCHEMA = "report_date date, repo_name string, org_name string, stars_gained bigint"


def live_repo_stars(spark: SparkSession, watch_path: str, out_path: str, checkpoint: str) -> None:
    pin_utc(spark)
    use_rocksdb(spark)
    _updates_to_log(daily_star_counts(stream_silver(spark, "watch", watch_path)), out_path, checkpoint)


def read_live_stars(spark: SparkSession, out_path: str) -> DataFrame:
    return read_latest(spark, out_path, ["report_date", "repo_name", "org_name"], LIVE_STARS_SCHEMA)


# -- PR milestones ------------------------------------------------------------

def _milestone_batch(batch: DataFrame, batch_id: int, log_path: str) -> None:
    """Append the PRs whose milestones changed in this batch; the latest
    batch's row of a PR is its current state."""
    rows = batch.where(F.col("opened_time").isNotNull() & F.col("first_review_time").isNotNull()
                       & F.col("merged_time").isNotNull())
    append(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), log_path)


def pr_milestones_stream(spark: SparkSession, pr_path: str, review_path: str, log_path: str,
                         checkpoint: str) -> None:
    pin_utc(spark)
    use_rocksdb(spark)
    pr = stream_silver(spark, "pr", pr_path).select("pr_id", "org_name", "action", "event_time")
    rv = stream_silver(spark, "pr_review", review_path).select(
        "pr_id", "org_name", F.lit("review").alias("action"), "event_time")
    firsts = pr_first_times(pr.unionByName(rv).where(F.col("org_name").isNotNull()))
    query = (firsts.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: _milestone_batch(df, bid, log_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(query)


MILESTONE_SCHEMA = ("pr_id bigint, opened_time timestamp, first_review_time timestamp, "
                    "merged_time timestamp, org_name string, batch_id bigint")


def read_milestones(spark: SparkSession, log_path: str) -> DataFrame:
    """Current milestones: per PR, the row of its latest batch."""
    schema = StructType.fromDDL(MILESTONE_SCHEMA)
    if not has_data_files(spark, log_path):
        log = spark.createDataFrame([], schema)
    else:
        log = read_back(spark, log_path, schema)
    cur = log.groupBy("pr_id").agg(F.max_by(F.struct("org_name", "opened_time", "first_review_time",
                                                     "merged_time"), "batch_id").alias("_c"))
    cur = cur.select("pr_id", "_c.*")
    o, r, m = (whole_seconds(F.col(c)) for c in ("opened_time", "first_review_time", "merged_time"))
    return cur.select("pr_id", "org_name", "opened_time", "first_review_time", "merged_time",
                      (m - o).cast("bigint").alias("cycle_time_seconds"),
                      (r - o).cast("bigint").alias("open_to_review_time_seconds"),
                      (m - r).cast("bigint").alias("review_to_close_time_seconds"),
                      F.year("merged_time").cast("int").alias("year"),
                      F.weekofyear("merged_time").cast("int").alias("week"))


# -- bounded-state de-duplication -------------------------------------------------

def watermarked_dedup_stream(spark: SparkSession, bronze_path: str, out_path: str, checkpoint: str,
                             delay: str = "2 days") -> None:
    """Events de-duplicated by (type, id) with state bounded by a watermark:
    an id is remembered until the watermark passes its time plus ``delay``.
    A copy arriving later than that is emitted again; that is the price of
    bounded state and is why the typed tables use exact de-duplication."""
    pin_utc(spark)
    use_rocksdb(spark)
    rows = (stream_bronze(spark, bronze_path)
            .where(F.col("type").isNotNull() & F.col("ts_created").isNotNull())
            .select("id", "type", "ts_created", "source_file")
            .withWatermark("ts_created", delay)
            .dropDuplicatesWithinWatermark(["type", "id"]))
    query = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(out_path))
    run_until_done(query)
