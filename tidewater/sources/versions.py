"""Tables that are replaced whole without a moment in which they can't be read.

A new version is written beside the old ones and counts only once it is noted
as finished, which is a single small file.  A write that stops half way leaves
the last finished version in place.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tidewater.session import COMPRESSED
from tidewater.sources.files import has_data_files

_VERSION = StructType().add("version", LongType())


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The version that readers see, or ``None`` before the first is finished."""
    if not has_data_files(spark, f"{root}/finished"):
        return None
    return spark.read.schema(_VERSION).parquet(f"{root}/finished").agg(F.max("version")).first()[0]


def write_version(df: DataFrame, root: str, version: int | None = None) -> None:
    """Replace the table at ``root``.  Without a number the version follows the last one by time."""
    spark = df.sparkSession
    if version is None:
        version = max(int(time.time() * 1000), (latest_version(spark, root) or 0) + 1)
    df.write.mode("overwrite").options(**COMPRESSED).parquet(f"{root}/rows/version={version}")
    spark.range(version, version + 1).toDF("version").coalesce(1).write.mode("append").parquet(f"{root}/finished")


def read_version(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The table's current rows (none before the first version)."""
    version = latest_version(spark, root)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/rows/version={version}")


def current_rows_sql(root: str) -> str:
    """A ``FROM`` clause that follows the table: every query looks up the current version."""
    return f"FROM parquet.`{root}/rows` WHERE version = (SELECT max(version) FROM parquet.`{root}/finished`)"
