"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the corpus in proportion to its weight, but never
more than a maximum number of epochs of its own data.  What a clamped source
cannot take goes to the others by weight until no target is above its limit.
Documents are then repeated whole: as often as the target fits fully into the
source, and once more for a seeded part of the source that fills the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table, write_and_read

#: Weights by the rank of the source's name, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No document is seen more often than this.
MAX_EPOCHS = 3
#: The seeded order of a source is cut into this many equal ranges of hashes.
RANGES = 4096
#: Long documents are chosen first, and shorter ones make up for what those miss or exceed.
SIZE_CLASSES = (4096, 512, 0)
_LOW_BITS = 51  # a 63-bit order number holds 2**12 ranges of 2**51 numbers


def word_count(text: Column) -> Column:
    """Words are runs of anything but blanks, tabs and line ends; a null text has none."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long")


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``target`` for ``sources(source, weight, source_size)``, one row a source.

    Ordered by how soon its limit is reached, a source is clamped when the share
    per unit of weight, after all earlier ones were clamped, would exceed its
    limit.  The first that is not clamped fixes the share for all that follow.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) - (F.sum("_limit").over(upto) - F.col("_limit")))
             / (F.sum("weight").over(everything) - (F.sum("weight").over(upto) - F.col("weight"))))
    filled = (sources.withColumn("_limit", limit).withColumn("_level", level)
              .withColumn("_free", F.col("_level") * F.col("weight") < F.col("_limit"))
              .withColumn("_share", F.min_by(F.when(F.col("_free"), F.col("_level")),
                                             F.when(F.col("_free"), F.col("_limit") / F.col("weight"))).over(everything)))
    target = F.when(F.col("_free"), F.least("_limit", F.col("_share") * F.col("weight"))).otherwise(F.col("_limit"))
    return filled.withColumn("target", target).drop("_limit", "_level", "_free", "_share")


def mix(docs: DataFrame, *, source: str = "source", text: str = "text", key: str = "doc_id",
        weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """``docs`` with ``_size``, ``_source_size``, ``_target`` and ``_copies`` (how often the mix takes it).

    Sources rank by code point, null last, and take the weights in turn.  A null
    or empty text has size 0.  Which documents get the extra copy depends only
    on ``seed``, ``key`` and the text, so reruns agree and rows equal in both
    are taken together.  The words taken differ from the target by about half a short
    document.  An empty table gives an empty result.  Columns of ``docs`` named
    like the added ones are replaced, all others pass through.
    """
    spark = docs.sparkSession
    names = docs.columns
    # A document travels as one value, so its columns can't clash with those of the work.
    docs = docs.select(F.struct("*").alias("_doc"), F.col(source).alias("_from"), F.col(text).alias("_body"), F.col(key).alias("_key"))
    source, text, key = "_from", "_body", "_key"
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 1)
    sized = docs.withColumns({"_size": word_count(F.col(text)), "_place": place, "_source": F.col(source)})
    size_class = F.lit(len(SIZE_CLASSES) - 1)
    for i, least in reversed(list(enumerate(SIZE_CLASSES[:-1]))):
        size_class = F.when(F.col("_size") >= least, F.lit(i)).otherwise(size_class)
    sized = sized.withColumn("_class", size_class)
    narrow = write_and_read(spark, sized.select(F.col("_source").alias("source"), "_class", "_size", "_place"), "mixture-sizes")
    ranges = write_and_read(spark, narrow.groupBy("source", "_class", F.shiftright("_place", _LOW_BITS).alias("range"))
                            .agg(F.sum("_size").alias("words")), "mixture-ranges")
    totals = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(rank - 1, F.lit(len(weights))) + 1).cast("int"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = (water_fill(totals.withColumn("weight", weight), max_epochs).withColumn("whole", F.floor(rate).cast("int"))
            .select("source", "source_size", "target", "whole", F.col("source_size").alias("left"),
                    (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"), F.array().cast("array<long>").alias("cuts")))
    for i in range(len(SIZE_CLASSES)):
        plan = _cut_class(write_and_read(spark, plan, "mixture-plan"), narrow.where(F.col("_class") == i), ranges.where(F.col("_class") == i))
    plan = write_and_read(spark, plan.drop("left", "rest"), "mixture-plan").withColumnRenamed("source", "_plan_source")
    # The plan has one row a source and is stored: Spark broadcasts it when its
    # measured size allows, and shuffles otherwise.
    joined = sized.join(plan, sized["_source"].eqNullSafe(plan["_plan_source"]))
    extra = F.when(F.col("_place") <= F.get("cuts", F.col("_class")), 1).otherwise(0)
    # Taking a text without words is free, but it is still not taken more often than the limit.
    copies = F.least(F.col("whole") + extra, F.lit(max_epochs))
    added = {"_size": F.col("_size"), "_source_size": F.col("source_size"), "_target": F.col("target"), "_copies": copies}
    return joined.select(*[F.col("_doc").getField(c).alias(c) for c in names if c not in added], *[value.alias(name) for name, value in added.items()])


def _cut_class(plan: DataFrame, narrow: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add to each source's ``cuts`` the last place in this size class that gets an extra copy.

    The class takes its share of the ``rest`` still wanted from what is
    ``left``; what it takes in fact is then subtracted from both.  Sums per
    range find the one range where the share is used up, and only that range is
    looked at document by document.
    """
    spark = plan.sparkSession
    words = ranges.groupBy(F.col("source").alias("s")).agg(F.sum("words").alias("class_words"))
    wanted = write_and_read(spark, plan.join(words, F.col("source").eqNullSafe(F.col("s"))).where("class_words > 0").select(
        "s", "class_words", (F.greatest("rest", F.lit(0.0)) * F.col("class_words") / F.col("left")).alias("share")), "mixture-shares")
    order = Window.partitionBy("source").orderBy("range")
    edge = (ranges.withColumn("end", F.sum("words").over(order)).withColumn("start", F.col("end") - F.col("words"))
            .join(wanted, F.col("source").eqNullSafe(F.col("s"))).where("start <= share AND share < end")
            .select("s", "share", "range", "start"))
    inside = (narrow.withColumn("at", F.shiftright("_place", _LOW_BITS))
              .join(edge, F.col("source").eqNullSafe(F.col("s")) & (F.col("at") == F.col("range")))
              .groupBy("s", "share", "range", "start", "_place").agg(F.sum("_size").alias("words"))
              .withColumn("end", F.col("start") + F.sum("words").over(Window.partitionBy("s").orderBy("_place"))))
    chosen = F.col("end") - F.col("words") / 2 <= F.col("share")
    cuts = inside.groupBy(F.col("s").alias("c")).agg(
        F.coalesce(F.max(F.when(chosen, F.col("_place"))), F.first(F.shiftleft(F.col("range").cast("long"), _LOW_BITS)) - 1).alias("cut"),
        F.coalesce(F.max(F.when(chosen, F.col("end"))), F.first("start")).alias("used"))
    # Without an edge the share is as large as the class, and all of it is taken.
    found = wanted.join(cuts, F.col("s").eqNullSafe(F.col("c")), "left").select(
        "s", "class_words", F.coalesce("cut", F.lit(2**63 - 1)).alias("cut"), F.coalesce("used", "class_words").alias("used"))
    return plan.join(found, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "whole", (F.col("left") - F.coalesce("class_words", F.lit(0))).alias("left"),
        (F.col("rest") - F.coalesce("used", F.lit(0))).alias("rest"),
        F.array_append("cuts", F.coalesce("cut", F.lit(-1))).alias("cuts"))


def run_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                            F.col("_target").alias("target"), (F.col("_copies") * F.col("_size")).alias("taken"),
                            F.col("_copies").alias("copies"), "source")
