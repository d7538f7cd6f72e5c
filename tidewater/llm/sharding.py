"""Sharding through fixed virtual slots.

Records are hashed into a fixed number of slots, far more than there are
shards.  Bytes are summed per slot, and a small stored table maps each slot to
a shard.  Growing or rebalancing writes a new version of that table and moves
whole slots; no record is ever hashed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import fresh_folder
from tidewater.sources.tables import read_table

#: Virtual slots, fixed for the life of a data set.
SLOTS = 4096
#: Columns that placed records carry.
ADDED = ("_shard", "_slot", "_size", "_virtual_slot")


def slot_of(*key: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; null key columns count as absent."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def assign_slots(sizes: DataFrame, shards: int, previous: DataFrame | None = None,
                 tolerance: float = 0.01) -> DataFrame:
    """``(slot, shard)`` for ``sizes(slot, bytes)``, at most one row a slot.

    The largest slots are placed first, each on the least loaded shard.  With a
    ``previous`` map a slot stays where it is as long as its shard keeps within
    ``tolerance`` of an equal share, so an edit moves only what it must.
    """
    if previous is None:
        known = sizes.withColumn("old", F.lit(None).cast("int"))
    else:
        known = sizes.join(previous.select("slot", F.col("shard").alias("old")), "slot", "left")
    ordered = known.select(F.col("bytes").cast("long").alias("bytes"), F.col("slot").cast("int").alias("slot"), "old")
    gathered = ordered.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "slot", "old")), asc=False).alias("slots"),
        (F.coalesce(F.sum("bytes"), F.lit(0)) * (1 + tolerance) / shards).alias("room"))
    placed = gathered.select(F.expr(f"""
        aggregate(slots,
          struct(array_repeat(0L, {shards}) AS loads, CAST(array() AS array<struct<slot:int,shard:int>>) AS placed),
          (acc, s) -> transform(
            array(IF(s.old < {shards} AND get(acc.loads, s.old) + s.bytes <= room, s.old,
                     CAST(array_position(acc.loads, array_min(acc.loads)) AS int) - 1)),
            t -> struct(transform(acc.loads, (x, i) -> IF(i = t, x + s.bytes, x)) AS loads,
                        array_append(acc.placed, struct(s.slot AS slot, t AS shard)) AS placed))[0]
        ).placed""").alias("placed"))
    return placed.select(F.inline("placed"))


def store_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Add one version of the slot map; earlier versions stay readable."""
    slot_map.coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("slot int, shard int").parquet(f"{path}/version={version}")


def shard_records(records: DataFrame, shards: int, map_path: str, *, key: tuple[str, ...] = ("doc_id", "text"),
                  text: str = "text", slots: int = SLOTS, version: int = 1,
                  previous_version: int | None = None) -> DataFrame:
    """``records`` with ``_shard``, ``_slot``, ``_size`` and ``_virtual_slot``.

    ``_size`` is the text's UTF-8 bytes plus one (a null text has none).
    ``_shard`` comes from the map version stored by this call, which evens out
    the bytes; ``_slot`` numbers the records of a shard from 0 without gaps.
    Records that agree in every key column share a slot.  An empty table gives
    an empty result and an empty map.  Columns of the input keep their names;
    the added ones start with an underscore and replace columns of that name.
    """
    spark = records.sparkSession
    names = records.columns
    # A record travels as one value, so its columns can't clash with those of the work.
    records = records.select(F.struct("*").alias("_record"), *dict.fromkeys((*key, text)))
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1
    slotted = records.withColumns({"_size": size, "_virtual_slot": slot_of(*key, slots=slots),
                                   "_tie": F.crc32(F.col(text))})
    totals = slotted.groupBy(F.col("_virtual_slot").alias("slot")).agg(
        F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
    previous = None if previous_version is None else load_map(spark, map_path, previous_version)
    store_map(assign_slots(totals.select("slot", "bytes"), shards, previous), map_path, version)
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    places = (load_map(spark, map_path, version).join(totals.select("slot", "rows"), "slot")
              .select(F.col("slot").alias("_virtual_slot"), F.col("shard").alias("_shard"),
                      F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_first")))
    order = [c for c in key if c != text] + ["_size", "_tie"]
    within = F.row_number().over(Window.partitionBy("_virtual_slot").orderBy(*order))
    # One row a slot: never more than ``slots`` rows, so every executor can hold it.
    return (slotted.withColumn("_within", within).join(F.broadcast(places), "_virtual_slot")
            .withColumn("_slot", F.col("_first") + F.col("_within") - 1)
            .select(*[F.col("_record").getField(c).alias(c) for c in names if c not in ADDED], *ADDED))


def run_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "text")
    placed = shard_records(docs, shards, fresh_folder(spark, "slot-map"))
    return placed.select("doc_id", F.col("_size").alias("size"), "text_crc32", F.lit("bytes").alias("law"),
                         F.col("_shard").alias("shard"), F.col("_slot").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), F.col("_virtual_slot").alias("virtual_slot"))
