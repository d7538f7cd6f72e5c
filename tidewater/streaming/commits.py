"""Bronze stream -> the commits that pushes carried.

The table keeps one row per push, commits as a list, so the id of every push
seen is on record - also of those without commits - and a redelivered line
adds nothing in any later run.  Readers get one row per commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json_fields import json_boolean, json_string
from tidewater.operators.silver import copy_order_columns, envelope_columns, first_copies
from tidewater.session import fresh_folder, pin_utc
from tidewater.sources.files import has_data_files, remove_own_folder
from tidewater.sources.tables import append
from tidewater.streaming.bronze import run_until_done, stream_bronze
from tidewater.streaming.silver import only_new

_PUSH_COLUMNS = ["id", "event_time", "user_id", "repo_id", "commits"]
PUSH_SCHEMA = ("id bigint, event_time timestamp, user_id bigint, repo_id bigint, commits array<struct<"
               "commit_sha: string, author_name: string, author_email: string, message: string, is_distinct: boolean>>")


def pushes_with_commits(bronze: DataFrame) -> DataFrame:
    """One row per push line; ``commits`` is NULL where the line has no list of them."""
    listed = F.try_variant_get(F.col("payload"), F.lit("$.commits"), "array<variant>")
    commits = F.transform(listed, lambda c: F.struct(
        json_string(c, "$.sha").alias("commit_sha"),
        json_string(c, "$.author.name").alias("author_name"),
        json_string(c, "$.author.email").alias("author_email"),
        json_string(c, "$.message").alias("message"),
        json_boolean(c, "$.distinct").alias("is_distinct")))
    return (bronze.where((F.col("kind") == "push") & (F.col("type") == "PushEvent"))
            .select(*envelope_columns(bronze), commits.alias("commits"), *copy_order_columns()))


def load_commits(spark: SparkSession, bronze_path: str, table_path: str, checkpoint: str) -> None:
    """Add the pushes that bronze received since the last run, then stop."""
    pin_utc(spark)

    def add(batch: DataFrame, _) -> None:
        stage = fresh_folder(spark, "stage-commits")
        firsts = first_copies(batch, ["id"], _PUSH_COLUMNS, stage=stage)
        append(only_new(spark, firsts, table_path), table_path)
        remove_own_folder(spark, stage)

    run_until_done(pushes_with_commits(stream_bronze(spark, bronze_path)).writeStream.foreachBatch(add)
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_commits(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per commit of a push, numbered from 1 in the push's order."""
    stored = (spark.read.schema(PUSH_SCHEMA).parquet(table_path) if has_data_files(spark, table_path)
              else spark.createDataFrame([], PUSH_SCHEMA))
    rows = stored.select("id", "event_time", "user_id", "repo_id", F.posexplode("commits").alias("_place", "_commit"))
    return rows.select("id", (F.col("_place") + 1).alias("position"), "event_time", "user_id", "repo_id", "_commit.*")
