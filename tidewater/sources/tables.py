"""Storage: where tables live and how they are written and read back.

All tables are Parquet folders.  Writers here are the only code that knows
the format; the transforms elsewhere only see DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.operators.bronze import parse_lines
from tidewater.session import COMPRESSED, fresh_folder, pin_utc
from tidewater.sources.archive_lines import read_lines_table


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw archive lines table (``source_file``, ``value``)."""
    pin_utc(spark)
    return read_lines_table(spark, table_path(tables_dir, "archive_lines"))


def bronze_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows computed from the raw lines table in one batch."""
    return parse_lines(lines(spark, tables_dir))


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a whole table."""
    w = df.write.mode("overwrite").options(**COMPRESSED)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Rewrite only the partitions present in ``df``; other partitions stay."""
    (df.write.mode("overwrite").options(**COMPRESSED).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("append").options(**COMPRESSED)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with its declared schema and column order.

    Partition columns come back last from a partitioned folder, and an empty
    folder has no schema to infer, so the declared one is always given.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_and_read(spark: SparkSession, df: DataFrame, label: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a fresh report table with ``df`` and return it read back."""
    path = fresh_folder(spark, label)
    overwrite(df, path, partition_by)
    return read_back(spark, path, df.schema)
