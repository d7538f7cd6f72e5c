"""Requests of people about the data held on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.silver import nested_field
from tidewater.sources.tables import bronze_snapshot, write_and_read


def contributor_records(bronze: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """Every distinct raw line about each of ``user_ids``, as the one who acted or
    as the member whom the event is about, with the number of its copies.

    People are known by id, so a changed login makes no difference.  All event
    types count.  A line about two of them gives a row for each.
    """
    about = bronze.select("line", "id", "type", "ts_created", nested_field(bronze, "actor", "$.id", "bigint").alias("actor"),
                          nested_field(bronze, "payload", "$.member.id", "bigint").alias("member"))
    asked = F.array_distinct(F.filter(F.array("actor", "member"), lambda user: user.isin(*user_ids)))
    # Equal lines have equal fields.
    return about.select("*", F.explode(asked).alias("user_id")).groupBy("user_id", F.col("line").alias("record")).agg(
        F.count(F.lit(1)).alias("copies"), F.when(F.first("actor").eqNullSafe(F.col("user_id")), "actor").otherwise("member").alias("role"),
        F.first("id").alias("id"), F.first("type").alias("type"), F.first("ts_created").alias("event_time"))


def run_contributor_data_export(spark: SparkSession, tables_dir: str, user_ids: Sequence[int] = (60000001, 60000003)) -> DataFrame:
    """Write the records of each person into a folder of their own, ``user_id=<id>``, and read them all back."""
    return write_and_read(spark, contributor_records(bronze_snapshot(spark, tables_dir), user_ids), "contributor-export", ["user_id"])
