"""Repeated passages by content-defined chunking and exact extension.

A rolling gear hash over the last bytes decides where a text is cut, so the
same passage is cut alike wherever it stands, with or without blanks.  The
chunks between cuts differ in length and are compared by digest across all
documents.  Runs of equal chunks are then followed to both sides against the
text of the first holder, character by character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import bloom
from tidewater.llm.hashing import BYTES, overlapping_hashes
from tidewater.session import fresh_folder
from tidewater.sources.tables import read_table, write_and_read

#: Repeated stretches under this many characters are left alone.
LEAST_CHARS = 90
#: Bytes that the gear hash has seen.
GEAR = 16
#: Characters compared beyond a run of equal chunks; passages that go on are compared in full length.
REACH = 256
#: Blocks of the filter over repeated digests: 8 MB.
BLOCKS = 1 << 20

SPANS = "array<struct<start:int,end:int,first:boolean>>"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: every step shifts by one bit, so 16 bytes reach into 16 bits."""
    h = (BYTES[data] >> np.uint64(40)).astype(np.uint32)
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint32(step)
    return h


def chunks(text: str, least: int = LEAST_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """The digests of a text's chunks and, in characters, where they begin.

    A cut has the least gear hash of some neighbours.  A chunk runs from a cut
    to the next one that is far enough away, so its length depends on the text
    alone, and an insertion changes only the chunks around it.  Chunks begin at
    every cut: they overlap, and each holds all bytes up to the next cut.  The
    distances are such that equal passages of ``least`` bytes have a chunk in common.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    apart = max(least // 3 + 2 - GEAR, 1)
    near = (least - GEAR - apart + 2) // 2
    if len(data) < least:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    # The hash of a stretch is that of its first bytes; multiplying lets all of them decide the order.
    order = (gear_hashes(data)[GEAR - 1:] * np.uint32(0x9E3779B1)).astype(np.uint64)
    lowest = (order << np.uint64(32)) | np.arange(len(order), dtype=np.uint64)
    width = 1
    while width < near:
        step = min(width, near - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    at = at[np.append(True, at[1:] != at[:-1])]
    next_cut = np.searchsorted(at, at + apart)
    whole = next_cut < len(at)
    at, ends = at[whole], at[next_cut[whole]] + GEAR
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return overlapping_hashes(data, at, ends).view(np.int64), chars[at].astype(np.int32)


def common(a: str, b: str) -> int:
    """How many characters two texts have in common at their beginning."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def own_repeats(text: str, digests: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, list[tuple[int, int, bool]]]:
    """Which digests are new in the text, and the passages that the text itself repeats.

    Each repeated passage is compared with the occurrence before it.  Where the
    two overlap, as in one word said over and over, ``least`` characters are kept.
    """
    order = np.argsort(digests, kind="stable")
    again = np.flatnonzero(digests[order][1:] == digests[order][:-1])
    new = np.ones(len(digests), bool)
    if not len(again):
        return new, []
    late, before = order[again + 1], order[again]
    new[late] = False
    by = np.argsort(late)
    late, shift = late[by], (starts[late] - starts[before])[by]
    begins = np.flatnonzero(np.append(True, (np.diff(late) != 1) | (np.diff(shift) != 0)))
    spans, done = [], {}
    for low, high in zip(begins, np.append(begins[1:], len(late)) - 1):
        back, low, high = int(shift[low]), int(starts[late[low]]), int(starts[late[high]])
        if done.get(back, -1) >= high:
            continue
        start, end = low, high
        for size in (REACH, len(text)):
            end = high + common(text[high:high + size], text[high - back:high - back + size])
            left = max(low - back - size, 0)
            start = low - common(text[left + back:low][::-1], text[left:low - back][::-1])
            if end < high + size and start > low - size:
                break
        done[back] = end
        if end - start >= least:
            cut = max(start, start - back + least)
            spans += [(start - back, min(end - back, cut), True), (cut, end, False)]
    return new, spans


def settled(spans: list[dict]) -> list[tuple[int, int, bool]]:
    """Disjoint spans in order: what can be cut, joined, and what remains of the passages to keep."""
    out: list[tuple[int, int, bool]] = []
    for first in (False, True):
        joined: list[list[int]] = []
        for start, end in sorted((s["start"], s["end"]) for s in spans if s["first"] == first):
            if joined and start <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], end)
            else:
                joined.append([start, end])
        if not first:
            cut = joined
            out += [(start, end, False) for start, end in cut]
            continue
        i = 0
        for start, end in joined:
            while i < len(cut) and cut[i][1] <= start:
                i += 1
            j = i
            while j < len(cut) and cut[j][0] < end:
                if cut[j][0] > start:
                    out.append((start, cut[j][0], True))
                start = max(start, cut[j][1])
                j += 1
            if start < end:
                out.append((start, end, True))
    return sorted(out)


def _followed(pairs: DataFrame, texts: DataFrame, reach: int) -> DataFrame:
    """``pairs`` with the keys of both rows and the passage's ``start`` and ``end``, compared up to ``reach`` characters on.

    ``before`` and ``after`` are the distances to the neighbouring runs of the
    same two rows and shift; ``open`` marks passages that may go on beyond ``reach``.
    """
    kind = texts.schema["key"].dataType.simpleString()

    def sides(row: str, back: str, name: str) -> tuple[DataFrame, list[str]]:
        needed = bloom.build(pairs.select(F.xxhash64(row).alias("h")), "h")
        held = texts.where(bloom.might_contain(needed, F.xxhash64("row"))).select(F.col("row").alias(row), F.col("key").alias(f"{name}key"), "text")
        low, high = f"(low - {back})", f"(high - {back})"
        return held, [f"substring(text, greatest({low} - {reach}, 0) + 1, least({low}, {reach})) AS {name}left",
                      f"substring(text, {high} + 1, {reach}) AS {name}right"]

    kept, kept_parts = sides("first_row", "shift", "first_")
    late, late_parts = sides("row", "0", "")
    columns = ["row", "first_row", "shift", "low", "high", "before", "after"]
    both = (pairs.select(*columns).join(kept, "first_row").selectExpr(*columns, "first_key", *kept_parts)
            .join(late, "row").selectExpr(*columns, "first_key", "key", "first_left", "first_right", *late_parts))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = {n: batch.column(n).to_pylist() for n in ("left", "right", "first_left", "first_right")}
            left = np.array([common(a[::-1], b[::-1]) for a, b in zip(text["left"], text["first_left"])], np.int32)
            right = np.array([common(a, b) for a, b in zip(text["right"], text["first_right"])], np.int32)
            low, high = (batch.column(n).to_numpy() for n in ("low", "high"))
            # A passage that reaches the next run of the same pair is followed from there.
            before, after = (batch.column(n).to_numpy() for n in ("before", "after"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in (*columns, "first_key", "key")), pa.array(low - left, pa.int32()), pa.array(high + right, pa.int32()),
                 pa.array(((left == reach) & (before > reach)) | ((right == reach) & (after > reach)))], [*columns, "first_key", "key", "start", "end", "open"])

    return both.mapInArrow(follow, "row long, first_row long, shift int, low int, high int, before int, after int, "
                                   f"first_key {kind}, key {kind}, start int, end int, open boolean")


def repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(key, row, start, end, first)`` for every passage that stands in ``docs`` more than once.

    ``start`` and ``end`` (exclusive) count characters.  ``first`` marks the
    occurrence to keep, the earliest by row read and position; all others can be
    cut.  Spans of a text do not overlap: where a passage to keep holds a shorter
    one that an earlier text has too, that part is reported as one to cut.
    ``least_chars`` is 32 or more.  Null and empty texts are not reported.  Equal
    rows repeat each other.  An empty table gives an empty result.

    A text is compared with the first holder of each chunk.  A passage is missed
    only if some earlier text has each of its chunks, but none has the whole.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                digests, starts, places, own = [], [], [], []
                for value in part.column(1).to_pylist():
                    d, s = chunks(value, least_chars)
                    new, spans = own_repeats(value, d, s, least_chars)
                    digests.append(d[new])
                    starts.append(s[new])
                    places.append(np.flatnonzero(new).astype(np.int32))
                    own.append([{"start": a, "end": b, "first": f} for a, b, f in spans])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(digests, pa.list_(pa.int64())), pa.array(starts, pa.list_(pa.int32())),
                     pa.array(places, pa.list_(pa.int32())),
                     pa.array(own, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first", pa.bool_())])))],
                    ["key", "text", "digests", "starts", "places", "own"])

    columns = f"key {kind}, text string, digests array<long>, starts array<int>, places array<int>, own {SPANS}"
    listed = docs.selectExpr(f"`{key}` AS key", f"coalesce(`{text}`, '') AS text").mapInArrow(cut, columns)
    # Stored once: row numbers stay fixed, and texts are cut a single time.
    path = fresh_folder(spark, "text-cuts")
    listed.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(f"row long, {columns}").parquet(path)
    # A text lists a digest once, so whatever is counted twice stands in two rows.
    shared = write_and_read(spark, stored.select(F.explode("digests").alias("digest")).groupBy("digest").agg(F.count("*").alias("n"))
                            .where("n > 1").select("digest"), "shared-digests")
    seen = bloom.build(shared, "digest", BLOCKS)
    placed = write_and_read(spark, stored.select("row", F.explode(F.arrays_zip("digests", "starts", "places")).alias("c"))
                            .selectExpr("row", "c.digests AS digest", "c.starts AS start", "c.places AS at")
                            .where(bloom.might_contain(seen, F.col("digest"), BLOCKS)), "shared-places")
    firsts = placed.groupBy("digest").agg(F.min("row").alias("first_row"), F.min_by("start", "row").alias("first_start"), F.count("*").alias("n")).where("n > 1")
    same = placed.join(firsts, "digest").where("row <> first_row").selectExpr("row", "first_row", "start", "start - first_start AS shift", "at")
    line = Window.partitionBy("row", "first_row", "shift")
    runs = (same.withColumn("run", F.col("at") - F.row_number().over(line.orderBy("at"))).groupBy("row", "first_row", "shift", "run")
            .agg(F.min("start").alias("low"), F.max("start").alias("high"))
            .withColumn("before", F.coalesce(F.col("low") - F.lag("high").over(line.orderBy("low")), F.lit(2**31 - 1)))
            .withColumn("after", F.coalesce(F.lead("low").over(line.orderBy("low")) - F.col("high"), F.lit(2**31 - 1))).drop("run"))
    texts = stored.select("row", "key", "text")
    near = write_and_read(spark, _followed(write_and_read(spark, runs, "shared-runs"), texts, max(REACH, least_chars)), "near-passages")
    # No text is longer than this.
    far = _followed(near.where("open"), texts, 2**30)
    found = near.where("NOT open").unionByName(far).where(F.col("end") - F.col("start") >= least_chars)
    found = write_and_read(spark, found, "passages")
    spans = (found.selectExpr("row", "key", "start", "end", "false AS first")
             .unionByName(found.selectExpr("first_row AS row", "first_key AS key", "start - shift AS start", "end - shift AS end", "true AS first").distinct())
             .unionByName(stored.select("row", "key", F.explode("own").alias("s")).select("row", "key", "s.*")))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [settled(s) for s in batch.column(2).to_pylist()]
            of = pa.array(np.repeat(np.arange(len(lists)), [len(s) for s in lists]), pa.int64())
            flat = [s for spans in lists for s in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(of), batch.column(0).take(of), pa.array([s[0] for s in flat], pa.int32()),
                 pa.array([s[1] for s in flat], pa.int32()), pa.array([s[2] for s in flat], pa.bool_())], ["key", "row", "start", "end", "first"])

    return (spans.groupBy("row").agg(F.first("key").alias("key"), F.collect_list(F.struct("start", "end", "first")).alias("spans"))
            .mapInArrow(settle, f"key {kind}, row long, start int, end int, first boolean").withColumnRenamed("key", key))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share passages with others: how much, and where."""
    found = repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.col("end") - F.col("start")
    return (found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("passages"), F.sum(size).alias("repeated_chars"),
                                     F.sum(F.when(~F.col("first"), size).otherwise(0)).alias("removed_chars"),
                                     F.sort_array(F.collect_list(F.struct("start", "end", "first"))).alias("spans")).drop("row"))
