"""Benchmark decontamination with spaced seeds.

A fixed mask picks some positions of a short window of words and ignores the
others, so two passages that differ in an ignored word still hash alike.  Test
items and documents are hashed under the same masks and joined; around every
hit the item is laid over the document word by word, which decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bloom
from tidewater.sources.tables import read_table, write_and_read

#: Positions that count in a window of nine words.  Together the masks find every
#: 13-word passage with two words replaced, and every 20-word passage with three.
MASKS = ((0, 1, 2, 3, 6, 7, 8), (0, 3, 4, 5, 6, 7, 8), (0, 1, 2, 3, 5, 7, 8), (0, 1, 2, 4, 5, 8))
SPAN = 9
#: A passage counts when a stretch of this many words has at most so many replaced.
WINDOW = 13
SUBSTITUTIONS = 2
#: Shorter items must be found word for word; up to the window, one word may be replaced.
ONE_REPLACED = 10


def words(text: Column) -> Column:
    """Lower-cased words without blanks and punctuation; none for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda w: w != "")


def _seeds(frame: DataFrame, split: Column, *keep: str, span: int = SPAN, masks: tuple[tuple[int, ...], ...] = MASKS) -> DataFrame:
    """``keep``, position and seed of every window of ``span`` words under every mask."""
    # Neighbouring words are lined up as arrays, so hashing runs in compiled code.
    listed = frame.select(*keep, split.alias("_words")).where(F.size("_words") >= span)
    length = F.size("_words") - (span - 1)
    windows = F.arrays_zip(*[F.slice("_words", F.lit(i + 1), length).alias(f"w{i}") for i in range(span)])
    placed = listed.select(*keep, F.posexplode(windows).alias("position", "w"))
    seeds = [F.xxhash64(F.lit(span), F.lit(n), *[F.col(f"w.w{i}") for i in mask]) for n, mask in enumerate(masks)]
    return placed.select(*keep, "position", F.explode(F.array(*seeds)).alias("seed"))


def contaminated(docs: DataFrame, items: DataFrame, *, text: str = "text", item: str = "item_id",
                 item_text: str = "text", window: int = WINDOW, substitutions: int = SUBSTITUTIONS) -> DataFrame:
    """Texts that hold a passage of an item: ``(text_key, item, position, matched, item_words)``.

    ``text_key`` is ``text_key(text)``, so repeated texts give one row an item.
    ``position`` is the word where the passage starts in the document (from 0)
    and ``matched`` counts the item's words found there.  An item shorter than
    ``window`` is looked for as a whole: from 10 words on, one of them may be
    replaced (if ``substitutions`` allows any), and below that none.  So an item of one common word matches every
    text that uses it; leave such items out if that is not wanted.
    Null and empty texts and items match nothing; equal items each count.
    """
    spark = docs.sparkSession
    tests = items.select(F.col(item).alias("item"), words(F.col(item_text)).alias("item_words")).where(F.size("item_words") > 0)
    tests = write_and_read(spark, tests.withColumn("item_row", F.monotonically_increasing_id()), "test-items")
    n_words = F.size("item_words")
    # Items too short for the masks are hashed whole; there are at most eight such lengths.
    lengths = sorted(r["n"] for r in tests.select(n_words.alias("n")).where(F.col("n") < SPAN).distinct().collect())

    def seeds(frame: DataFrame, split: Column, *keep: str) -> DataFrame:
        short = [_seeds(frame, split, *keep, span=n, masks=(tuple(range(n)),)) for n in lengths]
        return reduce(DataFrame.unionByName, short, _seeds(frame, split, *keep))

    sized = tests.withColumn("size", n_words)
    items_seeds = reduce(DataFrame.unionByName, [
        _seeds(sized.where(F.col("size") == n), F.col("item_words"), "item_row", "size", span=n, masks=(tuple(range(n)),)) for n in lengths],
        _seeds(sized, F.col("item_words"), "item_row", "size"))
    wanted = write_and_read(spark, items_seeds.withColumnRenamed("position", "item_position"), "test-seeds")
    keyed = docs.select(F.col(text).alias("text"), text_key(F.col(text)).alias("text_key"))
    # An empty word at either end of a split only shifts positions, so scanning skips the filter.
    plain = F.split(F.lower("text"), r"[\s\p{Punct}]+")
    seen = seeds(keyed, plain, "text_key").where(bloom.might_contain(bloom.build(wanted, "seed"), F.col("seed")))
    hits = write_and_read(spark, seen.join(wanted, "seed").select(
        "text_key", "item_row", "size", (F.col("position") - F.col("item_position")).alias("shift")).distinct(), "test-hits")
    # Only texts with a hit are split again and compared word by word; the others never leave the scan.
    hit = bloom.build(hits.select(F.xxhash64("text_key").alias("h")), "h")
    texts = (keyed.where(bloom.might_contain(hit, F.xxhash64("text_key"))).join(hits.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
             .select("text_key", F.split(F.lower("text"), r"[\s\p{Punct}]+").alias("doc_words")))
    # Only the words under the item travel on.
    cut = F.slice("doc_words", F.greatest("shift", F.lit(0)) + 1, F.greatest(F.col("size") + F.least("shift", F.lit(0)), F.lit(0)))
    under = hits.join(texts, "text_key").select("text_key", "item_row", "shift", cut.alias("under"))
    laid = under.join(tests, "item_row").withColumn("same", F.transform("item_words", lambda w, i: F.when(
        F.get("under", (i + F.least("shift", F.lit(0))).cast("int")) == w, 1).otherwise(0)))
    stretch = F.least(F.size("same"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("same") - stretch + 1)
    most = F.array_max(F.transform(starts, lambda s: F.aggregate(F.slice("same", s, stretch), F.lit(0), lambda a, x: a + x)))
    allowed = (F.when(F.size("same") < ONE_REPLACED, 0).when(F.size("same") < WINDOW, min(substitutions, 1)).otherwise(substitutions))
    found = (laid.withColumn("matched", F.aggregate("same", F.lit(0), lambda a, x: a + x))
             .where(most >= stretch - allowed)
             .select("text_key", "item", F.greatest("shift", F.lit(0)).alias("position"), "matched", F.size("item_words").alias("item_words")))
    best = F.max_by(F.struct("position", "matched", "item_words"), F.struct("matched", -F.col("position")))
    return (found.groupBy("text_key", "item").agg(best.alias("best"))
            .select("text_key", F.col("item").alias(item), "best.*"))


def text_key(text: Column) -> Column:
    """A 128-bit key of the text; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def run_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with a passage of a benchmark item, one row for each item."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    items = read_table(spark, tables_dir, "benchmark").select("item_id", "text")
    found = write_and_read(spark, contaminated(docs, items), "contaminated-texts")
    return (docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(found, "text_key")
            .select("doc_id", "item_id", "position", "matched", "item_words"))
