"""The whole refresh: landed files -> bronze -> ten typed tables -> reports.

Layers run in order and each waits for the one before.  Bronze and the
typed tables are incremental (checkpointed streams); the PR-cycle and
popularity reports are recomputed from the typed tables and replaced whole,
the old report staying readable until the new one is complete;
the daily rating rewrites only the days that received events in this run.
Running again with no new files changes nothing; splitting the files over
several runs in hour order gives the same tables as one run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.time import on_days
from tidewater.plans import gold
from tidewater.schemas import KINDS
from tidewater.session import pin_utc
from tidewater.sources.files import has_data_files
from tidewater.sources.tables import append, read_back, replace_partitions, write_and_read
from tidewater.sources.versions import read_version, write_version
from tidewater.streaming.bronze import ingest_bronze, read_bronze, run_until_done
from tidewater.streaming.silver import create_typed, read_silver, start_refine

#: Reports of which every run writes a new version.
WHOLE_REPORTS = ("pr_cycle_weekly", "repo_popularity")


@dataclass(frozen=True)
class Layout:
    """Where one deployment keeps its tables and checkpoints."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    def silver(self, kind: str) -> str:
        return f"{self.root}/silver/{kind}"

    def report(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def refine_all(spark: SparkSession, layout: Layout) -> None:
    """Run the ten typed-table streams side by side and wait for all."""
    queries = [start_refine(spark, kind, layout.bronze, layout.silver(kind),
                            layout.checkpoint(f"silver_{kind}")) for kind in KINDS]
    failures = []
    for q in queries:
        try:
            run_until_done(q)
        except Exception as failure:  # the others finish first
            failures.append(failure)
    if failures:
        raise failures[0]


def silver_frames(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    return {kind: read_silver(spark, kind, layout.silver(kind)) for kind in KINDS}


def rating_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the four rated kinds, tagged with their kind."""
    parts = [tables[k].select(F.lit(k).alias("kind"), "user_id", "user_login", "event_time")
             for k in gold.RATING_KINDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_reports(spark: SparkSession, layout: Layout, since) -> None:
    """Recompute the reports from the typed tables.

    ``since``: when the last run whose reports were finished began; days with
    bronze rows loaded at or after it are the days whose ratings are rewritten.
    ``None`` rewrites every day.
    """
    tables = silver_frames(spark, layout)
    rated_types = [KINDS[k].event_type for k in gold.RATING_KINDS]
    touched = (read_bronze(spark, layout.bronze)
               .where((F.lit(True) if since is None else F.col("ingested_at") >= F.lit(since)) & F.col("type").isin(rated_types)
                      & F.col("ts_created").isNotNull())
               .select(F.to_date("ts_created").alias("_day")).distinct())
    # Calendar days: a short list whatever the volume, so it is brought to
    # the driver and turned into range predicates that reach the scans.
    days = [r["_day"] for r in touched.collect()]
    if days:
        rows = rating_rows(tables).where(on_days(F.col("event_time"), days))
        ratings = gold.daily_user_rating_all_days(rows)
        replace_partitions(ratings, layout.report("daily_user_rating"), ["day"])

    weekly = gold.pr_cycle_weekly(gold.pr_milestones(tables["pr"], tables["pr_review"]))
    write_version(weekly, layout.report("pr_cycle_weekly"))
    write_version(gold.repo_popularity(tables["watch"]), layout.report("repo_popularity"))


POPULARITY_SCHEMA = "report_date date, repo_name string, org_name string, stars_gained bigint, rank int"


def _last_finished(spark: SparkSession, layout: Layout):
    """The start of the last run that finished its reports, or ``None``."""
    if not has_data_files(spark, layout.report("finished_runs")):
        return None
    return spark.read.schema("began timestamp").parquet(layout.report("finished_runs")).agg(F.max("began")).first()[0]


def refresh(spark: SparkSession, landing_root: str, layout: Layout,
            max_files_per_batch: int | None = None) -> None:
    """One scheduled run of the whole refresh.  ``max_files_per_batch``
    bounds bronze micro-batches during backfills.

    A run is noted as finished after its reports are written.  What a stopped
    run had loaded is therefore still reported by the next one.
    """
    pin_utc(spark)
    began = write_and_read(spark, spark.range(1).select(F.current_timestamp().alias("began")), "refresh-start")
    ingest_bronze(spark, landing_root, layout.bronze, layout.checkpoint("bronze"), max_files_per_batch)
    refine_all(spark, layout)
    refresh_reports(spark, layout, _last_finished(spark, layout))
    append(began, layout.report("finished_runs"))


def read_report(spark: SparkSession, layout: Layout, name: str, schema) -> DataFrame:
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    path = layout.report(name)
    if name in WHOLE_REPORTS:
        return read_version(spark, path, st)
    if not has_data_files(spark, path):
        return spark.createDataFrame([], st)
    return read_back(spark, path, st)


def create_typed_tables(spark: SparkSession, layout: Layout) -> list[str]:
    """Create the typed tables that don't exist yet, without rows; returns their kinds.

    Tables that exist stay as they are, and later loads add to the new ones.
    """
    return [kind for kind in KINDS if create_typed(spark, kind, layout.silver(kind))]


def typed_table_report(spark: SparkSession, layout: Layout, created: list[str]) -> DataFrame:
    """Each typed table's columns, types and rows as a reader sees them, and whether it is one of ``created``."""
    def seen(kind: str) -> DataFrame:
        table = read_silver(spark, kind, layout.silver(kind))
        names, types = (F.array(*map(F.lit, part)) for part in zip(*table.dtypes))
        return table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(f"silver_{kind}").alias("table_name"), F.lit(kind in created).alias("created"),
            names.alias("column_names"), types.alias("column_types"), "row_count")
    return reduce(DataFrame.unionByName, map(seen, KINDS))


def name_typed_tables(spark: SparkSession, layout: Layout, database: str | None = None) -> list[str]:
    """Views ``silver_<kind>`` over the typed tables, which are created where absent; returns the names.

    Spark lists a table's folder for every query, so the names show what later
    loads add.
    """
    create_typed_tables(spark, layout)
    names = {kind: f"{database}.silver_{kind}" if database else f"silver_{kind}" for kind in KINDS}
    for kind, name in names.items():
        columns = ", ".join(f"`{c}`" for c in KINDS[kind].columns)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{layout.silver(kind)}`")
    return list(names.values())


def register_tables(spark: SparkSession, layout: Layout, database: str = "activity") -> list[str]:
    """Name the ten typed tables in a database of their own, which is created if
    absent; running it again changes nothing.  Returns the qualified names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return name_typed_tables(spark, layout, database)
