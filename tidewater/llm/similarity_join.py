"""Near-duplicate documents by a size-aware n-gram Jaccard join.

Documents are sets of word shingles.  Two sets that are similar enough must
share shingles among their rarest ones, so only those are looked up.  Small
sets enumerate the pairs of their rare shingles and meet in equal pairs; large
sets have too many pairs and meet in the inverted lists of single shingles.
The size where one way takes over from the other is where both together cost
least.  Sets that may be similar are gathered in blocks of bounded size and
compared exactly there; a group of copies is never written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import bloom
from tidewater.llm.hashing import mix, range_hashes
from tidewater.operators.components import connected_components
from tidewater.sources.tables import read_table, write_and_read

WORDS = 5
PERCENT = 80
#: Shingles and sets compared with each other in one step of a task.
BLOCK_SHINGLES = 400_000
BLOCK_SETS = 512
#: Blocks of the filter over texts that may have a partner: 8 MB.
BLOCKS = 1 << 20


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Ordered hashes of the distinct runs of ``words`` words; of a shorter text, one hash of it all.

    A-Z are lower-cased; words are what blanks, tabs and line ends leave.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    hashes = range_hashes(data, edges[::2], edges[1::2])
    if not len(hashes):
        return np.empty(0, np.int64)
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    run = np.full(count, np.uint64(size))
    for i in range(size):
        run = mix(run * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count])
    return np.unique(run.view(np.int64))


def needed(n: int, percent: int = PERCENT) -> int:
    """The least overlap of a set of ``n`` with any set that is similar enough."""
    return -(-percent * n // 100)


def _extra(n: int) -> int:
    """How many shared shingles the first look asks for: more in large sets, which share some by chance."""
    return 1 + n // 20


def _read_sets(texts: DataFrame, words: int, whole: bool, percent: int) -> DataFrame:
    """``(id, n, shingles)`` beside the key: all shingles, or the smallest hashes that decide the first look."""
    kind = texts.schema["key"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                sets = [shingles(str(t), words) for t in part.column(2)]
                sizes = [len(s) for s in sets]
                if not whole:
                    sets = [s[:n - needed(n, percent) + _extra(n)] for s, n in zip(sets, sizes)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                                 ["key", "id", "n", "shingles"])

    return texts.select("key", "id", "text").mapInArrow(read, f"key {kind}, id long, n long, shingles array<long>")


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``(key, n_shingles, component, links)``, one row for each row of ``docs``.

    Texts link when ``100 * |A and B| >= percent * |A or B|``; ``component`` is
    the smallest key that links lead to, and ``links`` counts the rows linked
    directly.  Texts without words, null ones included, link with nothing and
    are their own component.  Equal rows link like other copies; null keys are
    passed over when the smallest is chosen.  Texts and shingles are told apart
    by 64-bit hashes.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(body).alias("id"), body.alias("text"))
    first = write_and_read(spark, _read_sets(texts, words, False, percent), "shingle-samples")
    copies = first.where("n > 0").groupBy("id").agg(F.count("*").alias("copies"), F.first("n").alias("n"))
    sets = write_and_read(spark, _candidates(first, copies, texts, words, percent), "shingle-sets")
    marks = write_and_read(spark, _signatures(sets, percent), "shingle-signatures")
    # Sets with a signature in common are tied to the first of them, not to each other.
    ties = marks.groupBy("mark").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    groups = connected_components(marks.join(ties, "mark").select(F.col("id").alias("a"), "b"))
    linked = write_and_read(spark, _compare(sets, write_and_read(spark, groups, "shingle-groups"), percent), "shingle-links")
    classes = connected_components(linked.select(F.col("id").alias("a"), F.col("other").alias("b")))
    degrees = linked.groupBy("id").agg(F.sum("links").alias("links"))
    found = write_and_read(spark, copies.select("id", "copies").join(degrees, "id", "left")
                           .join(classes.withColumnRenamed("node", "id"), "id", "left")
                           .select("id", F.coalesce("component", "id").alias("class"),
                                   (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "shingle-classes")
    rows = write_and_read(spark, first.select("key", "id", "n").join(found, "id", "left").select("key", "n", "class", "links"), "shingle-rows")
    least = write_and_read(spark, rows.where("class is not null").groupBy("class").agg(F.min("key").alias("least")), "shingle-least")
    return rows.join(least, "class", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("class").isNull(), F.col("key")).otherwise(F.col("least")).alias("component"),
        F.coalesce("links", F.lit(0)).alias("links"))


def _candidates(first: DataFrame, copies: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Whole sets of the texts that share enough of their smallest hashes with other texts."""
    samples = first.select("id", F.explode("shingles").alias("shingle"))
    shared = (samples.groupBy("shingle").agg(F.min("id").alias("least"), F.max("id").alias("most"))
              .where("least < most").select("shingle"))
    counts = samples.join(shared, "shingle").groupBy("id").agg(F.count("*").alias("shared"))
    # A partner may be smaller and then asks for less.  Copies repeat a text's samples.
    least = 1 + F.floor(F.ceil(F.col("n") * percent / 100) / 20)
    able = write_and_read(first.sparkSession, counts.join(copies, "id").where(F.col("shared") >= least * F.col("copies"))
                          .select("id", "copies"), "shingle-candidates")
    near = texts.where(bloom.might_contain(bloom.build(able, "id", BLOCKS), F.col("id"), BLOCKS))
    return (_read_sets(near, words, True, percent).select("id", "n", "shingles")
            .join(able, "id").dropDuplicates(["id"]))


def _signatures(sets: DataFrame, percent: int) -> DataFrame:
    """``(id, mark)``: what each set is looked up by; similar sets have a mark in common."""
    spark = sets.sparkSession
    listed = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    known = listed.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = (listed.join(known, "shingle").groupBy("id")
              .agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("rare")))
    # Shingles of one set only come first in the order and can't be shared: what they leave is looked up.
    room = F.col("n") - F.ceil(F.col("n") * percent / 100) - (F.col("n") - F.size("rare"))

    def head(more: int) -> Column:
        return F.slice("rare", 1, F.greatest(room + more, F.lit(0)).cast("int"))

    ready = write_and_read(spark, ranked.select("id", "n", head(1).alias("single"), head(2).alias("double")), "shingle-ranks")
    pairs = F.size("double") * (F.size("double") - 1) / 2
    # A list entry is one row, however long the list.  Single shingles all occur elsewhere,
    # so a set in the lists is also sent whole to a comparison; most pairs occur once.
    scans = F.when(F.size("single") > 0, F.size("single") + F.col("n")).otherwise(0)
    boundary = _boundary(ready.select("n", pairs.alias("pairs"), scans.alias("scans")))
    double = F.transform("double", lambda s: s["shingle"])
    subsets = F.flatten(F.transform(double, lambda a, i: F.transform(
        F.slice(double, i + 2, F.size(double)), lambda b: F.xxhash64(F.lit("pair"), F.least(a, b), F.greatest(a, b)))))
    # One shingle has no pairs; such sets only resemble equal ones.
    small = ready.where((F.col("n") <= boundary) & (F.col("n") > 1)).select("id", F.explode(subsets).alias("mark"))
    # A set just below the boundary may resemble one above it, so it is in the lists too.
    lists = (ready.where((F.col("n") == 1) | (F.col("n") * 100 >= percent * boundary))
             .select("id", F.explode(F.transform("single", lambda s: s["shingle"])).alias("mark")))
    return small.union(lists)


def _boundary(costs: DataFrame) -> int:
    """The size up to which pairs are enumerated, so that pairs, list entries and shingles sent to comparisons are fewest."""
    sizes = costs.groupBy("n").agg(F.sum("pairs").alias("pairs"), F.sum("scans").alias("scans"))
    total = (sizes.withColumn("enumerated", F.sum("pairs").over(Window.orderBy("n")))
             .withColumn("listed", F.sum("scans").over(Window.orderBy("n")))
             .withColumn("all", F.sum("scans").over(Window.partitionBy(F.lit(1)))))
    best = total.orderBy(F.col("enumerated") + F.col("all") - F.col("listed"), "n").select("n").first()
    return best["n"] if best else 0


def _compare(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``(id, other, links)``: each set with a link in a block, the first set it hangs together with there, and its links."""
    members = sets.join(groups.withColumnsRenamed({"node": "id", "component": "group"}), "id")
    sizes = (members.groupBy("group").agg(F.sum("n").alias("all_shingles"), F.count("*").alias("sets")).where("sets > 1")
             .withColumn("blocks", F.greatest(F.ceil(F.col("all_shingles") / BLOCK_SHINGLES), F.ceil(F.col("sets") / BLOCK_SETS)).cast("int")))
    sizes = write_and_read(sets.sparkSession, sizes, "shingle-blocks")
    bins = int((sizes.agg(F.sum("all_shingles")).first()[0] or 0) // BLOCK_SHINGLES) + 1
    # Small groups share a task; each pair of blocks of a large one has its own.
    block = F.pmod(F.xxhash64(F.col("id"), F.lit("block")), F.col("blocks")).cast("int")
    dealt = (members.join(sizes.select("group", "blocks"), "group").withColumn("block", block)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
             .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(bins))).otherwise(F.xxhash64("group", "low", "high"))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = [_links(part, percent) for _, part in rows.groupby(["group", "low", "high"], sort=False)]
        return pd.concat(out) if out else rows.head(0)[["id"]].assign(other=0, links=0)

    return (dealt.select("task", "group", "low", "high", "block", "id", "copies", "shingles")
            .groupBy("task").applyInPandas(compare, "id long, other long, links long"))


def _links(part: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links within one block, or between two."""
    ids, blocks, copies = (part[c].to_numpy() for c in ("id", "block", "copies"))
    sizes = np.array([len(s) for s in part["shingles"]])
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, token, seen = np.unique(np.concatenate(part["shingles"].to_list()), return_inverse=True, return_counts=True)
    shared = seen[token] > 1
    order = np.argsort(token[shared], kind="stable")
    owner, token = owner[shared][order], token[shared][order]
    token = np.cumsum(np.append(0, np.diff(token) > 0)) if len(token) else token
    both = np.zeros((len(ids), len(ids)), np.float32)
    width = 4096
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, [start, start + width])
        some = np.unique(owner[a:b])
        lists = np.zeros((len(some), width), np.float32)
        lists[np.searchsorted(some, owner[a:b]), token[a:b] - start] = 1
        both[np.ix_(some, some)] += lists @ lists.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None] - both)
    np.fill_diagonal(linked, False)
    if part["low"].iat[0] != part["high"].iat[0]:
        linked &= blocks[:, None] != blocks[None]
    label = ids.copy()
    while True:
        least = np.minimum(label, np.where(linked, label[None], np.iinfo(np.int64).max).min(1))
        if (least == label).all():
            break
        label = least
    has = linked.any(1)
    return pd.DataFrame({"id": ids[has], "other": label[has], "links": (linked @ copies)[has]})


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's set size, component and number of links."""
    found = near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), F.col("links").alias("n_links"))
