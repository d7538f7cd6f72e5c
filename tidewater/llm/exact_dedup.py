"""Exact duplicates by distributed most-significant-byte radix partitioning.

Documents are split by the bytes they start with, a longer stretch each time.
A document that is alone in its group is finished, a group whose texts end
within the bytes compared is a class of equal texts, and only the rest is split
again.  Equality is decided by the bytes themselves.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bloom
from tidewater.sources.tables import read_table, write_and_read

#: Bytes compared in the first split; each later one compares 64 times as many.
FIRST_BYTES = 64
GROWTH = 64


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _unchanged(text: Column) -> Column:
    return text


def equal_texts(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                first_bytes: int = FIRST_BYTES, growth: int = GROWTH) -> DataFrame:
    """``(key, keep, group_size, text_sha256)``, one row for each row of ``docs``.

    ``keep`` is the largest key among equal texts (null only if all are null).
    The digest describes the result; it takes no part in finding equal texts.
    Rows of a large class are never gathered: each split counts groups, with
    partial counts in every task, and joins the counts back to the rows.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    todo = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    # Lower-casing a whole text costs far more than the rest of a split, so the first
    # split lower-cases only the bytes it compares and each text once as it leaves.
    plain = normalised
    finished = []
    width = first_bytes
    while True:
        # Equal texts have equal length, which leads the order of the bytes.
        split = todo.withColumns({"length": F.octet_length("body"),
                                  "start": F.substring(plain(F.substring("body", 1, width)).cast("binary"), 1, width)})
        groups = (split.groupBy("length", "start").agg(F.count("*").alias("group_size"), F.max("key").alias("keep"))
                  .where("group_size > 1"))
        groups = write_and_read(spark, groups, "radix-groups")
        shared = bloom.build(groups.select(F.xxhash64("length", "start").alias("h")), "h")
        split = split.withColumn("maybe", bloom.might_contain(shared, F.xxhash64("length", "start")))
        ended = F.col("length") <= width
        alone = split.where("not maybe").select(
            "key", F.col("key").alias("keep"), F.lit(1).cast("long").alias("group_size"),
            F.sha2(plain(F.col("body")), 256).alias("text_sha256"), F.lit(None).cast("string").alias("body"))
        again = F.col("group_size").isNotNull() & ~ended
        found = (split.where("maybe").join(groups, ["length", "start"], "left")
                 .select("key", F.when(F.col("group_size").isNull(), F.col("key")).otherwise(F.col("keep")).alias("keep"),
                         F.coalesce("group_size", F.lit(1)).alias("group_size"),
                         F.when(~again, F.sha2(plain(F.col("body")), 256)).alias("text_sha256"),
                         F.when(again, plain(F.col("body"))).alias("body")))
        level = write_and_read(spark, alone.unionByName(found), "radix-level")
        finished.append(level.where("text_sha256 is not null").drop("body"))
        todo = level.where("text_sha256 is null").select("key", "body")
        if todo.isEmpty():
            break
        width *= growth
        plain = _unchanged
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.withColumnRenamed("key", key)


def run_equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each class of equal texts stays."""
    found = equal_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("keep").alias("keep_id"), "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep")).alias("kept"), "text_sha256")
