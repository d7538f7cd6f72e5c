"""What event payloads hold, so that a change of the source format is noticed."""

from __future__ import annotations

import json
import zlib
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from tidewater.functions.json_fields import LINE
from tidewater.functions.time import utc_day
from tidewater.operators.silver import copy_order_columns, first_copies
from tidewater.sources.tables import bronze_snapshot, write_and_read

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def field_types(text: str | None) -> list[str]:
    """Each ``<JSON type> <path>`` that occurs inside a JSON value, in order.

    A path has the field names from the top joined by dots, and ``[]`` for the
    elements of an array.
    """
    found, waiting = set(), [] if text is None else [("", json.loads(text))]
    while waiting:
        path, value = waiting.pop()
        inner = []
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, child) for name, child in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[]", child) for child in value]
        found.update(f"{JSON_TYPES[type(child)]} {place}" for place, child in inner)
        waiting += [(place, child) for place, child in inner if isinstance(child, (dict, list))]
    return sorted(found)


@lru_cache(maxsize=4096)
def _packed(fields: tuple[str, ...]) -> bytes:
    return zlib.compress(json.dumps(fields).encode())


@F.pandas_udf(BinaryType())
def _shape(texts: pd.Series) -> pd.Series:
    """The fields of each payload, packed: a list of them takes several times the room of the event."""
    return texts.map(lambda text: _packed(tuple(field_types(text))))


@F.pandas_udf(ArrayType(StringType()))
def _fields(shapes: pd.Series) -> pd.Series:
    return shapes.map(lambda shape: json.loads(zlib.decompress(shape)))


def payload_schema_profile(bronze: DataFrame) -> DataFrame:
    """Per event type, payload field and JSON type: the events that have it, and the first and last day.

    Events of one type mostly have the same fields.  They are counted by their
    whole set of fields first, so few rows are taken apart into single ones.
    """
    payload = F.try_variant_get("_v", F.lit(f"{LINE}.payload"), "variant") if "_v" in bronze.columns else F.col("payload")
    rows = bronze.where(F.col("type").isNotNull()).select(
        "type", "id", utc_day(F.col("ts_created")).alias("day"), _shape(F.to_json(payload)).alias("shape"), *copy_order_columns())
    shapes = (first_copies(rows, ["type", "id"], ["type", "id", "day", "shape"]).groupBy("type", "shape")
              .agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    shapes = write_and_read(bronze.sparkSession, shapes, "payload-shapes")
    totals = shapes.groupBy("type").agg(F.sum("n").alias("type_events"))
    parts = F.split("field", " ", 2)
    return (shapes.select("type", F.explode(_fields("shape")).alias("field"), "n", "first_day", "last_day")
            .groupBy("type", parts[1].alias("path"), parts[0].alias("json_type"))
            .agg(F.sum("n").alias("events"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
            .join(totals, "type").select("type", "path", "json_type", "events", "type_events", "first_day", "last_day"))


def run_payload_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_schema_profile(bronze_snapshot(spark, tables_dir))
