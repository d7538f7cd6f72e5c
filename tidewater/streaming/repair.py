"""Put back events that bronze holds and a typed table has lost.

Both sides are first compared by counts and checksums of their ids, in stretches
of neighbouring ids.  Ids grow with time, so damage shows in a few stretches,
and only there ids are compared one by one and events refined again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.silver import first_copies, refine
from tidewater.schemas import KINDS
from tidewater.session import pin_utc
from tidewater.sources.tables import write_and_read
from tidewater.streaming.bronze import read_bronze
from tidewater.streaming.silver import append_typed, near_ids, read_silver

#: Stretches that the span of all ids is cut into.
STRETCHES = 1000


def _ids(spark: SparkSession, bronze_path: str, typed_paths: dict[str, str]) -> DataFrame:
    """``kind``, ``id`` and ``stored`` (0 in bronze, 1 in the typed table), each id once a side; NULL is one id."""
    of_type = reduce(lambda a, k: a | ((F.col("kind") == k) & (F.col("type") == KINDS[k].event_type)), typed_paths, F.lit(False))
    sides = [read_bronze(spark, bronze_path).where(of_type).select("kind", "id", F.lit(0).alias("stored")).distinct()]
    sides += [read_silver(spark, kind, path).select(F.lit(kind).alias("kind"), "id", F.lit(1).alias("stored")) for kind, path in typed_paths.items()]
    return reduce(DataFrame.unionByName, sides)


def damaged_stretches(ids: DataFrame, stretch: Column) -> DataFrame:
    """``(kind, stretch)`` where the ids of both sides differ in number or checksum."""
    def of(side: int, value: Column) -> Column:
        return F.when(F.col("stored") == side, value)

    mark = F.xxhash64("id")
    sums = ids.groupBy("kind", stretch.alias("stretch")).agg(
        F.count(of(0, F.lit(1))).alias("there"), F.count(of(1, F.lit(1))).alias("here"),
        F.coalesce(F.bit_xor(of(0, mark)), F.lit(0)).alias("sum_there"), F.coalesce(F.bit_xor(of(1, mark)), F.lit(0)).alias("sum_here"))
    return sums.where("there <> here OR sum_there <> sum_here").select("kind", "stretch")


def repair_typed_tables(spark: SparkSession, bronze_path: str, typed_paths: dict[str, str]) -> DataFrame:
    """Restore what each typed table lacks; ``table_name``, ``rows_before``, ``restored`` and ``rows_after``.

    Rows still present are neither changed nor written again, and later loads
    find the restored ids stored.  Run it between loads.  A second run restores
    nothing.
    """
    pin_utc(spark)
    ids = write_and_read(spark, _ids(spark, bronze_path, typed_paths), "repair-ids")
    width = ids.agg((F.coalesce(F.max("id") / STRETCHES - F.min("id") / STRETCHES, F.lit(0.0)) + 1).cast("long").alias("w")).first()["w"]
    stretch = F.coalesce(F.expr(f"id div {width}L").cast("string"), F.lit("none"))
    damaged = write_and_read(spark, damaged_stretches(ids, stretch), "repair-stretches")
    lost = (ids.withColumn("stretch", stretch).join(damaged, ["kind", "stretch"], "left_semi")
            .groupBy("kind", "id").agg(F.max("stored").alias("stored")).where("stored = 0").select("kind", "id"))
    lost = write_and_read(spark, lost, "repair-lost")
    before = {r["kind"]: r["n"] for r in ids.where("stored = 1").groupBy("kind").agg(F.count("*").alias("n")).collect()}
    restored = {r["kind"]: r["n"] for r in lost.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    for kind in restored:
        wanted = lost.where(F.col("kind") == kind).select(F.col("id").alias("lost_id"))
        near = refine(read_bronze(spark, bronze_path).where(near_ids(wanted.withColumnRenamed("lost_id", "id"))), kind)
        rows = near.join(wanted, near["id"].eqNullSafe(wanted["lost_id"]), "left_semi")
        append_typed(first_copies(rows, ["id"], KINDS[kind].columns), kind, typed_paths[kind])

    def report(kind: str) -> DataFrame:
        after = read_silver(spark, kind, typed_paths[kind]).agg(F.count("*").alias("rows_after"))
        return after.select(F.lit(f"silver_{kind}").alias("table_name"), F.lit(before.get(kind, 0)).cast("long").alias("rows_before"),
                            F.lit(restored.get(kind, 0)).cast("long").alias("restored"), "rows_after")

    return reduce(DataFrame.unionByName, map(report, typed_paths))
