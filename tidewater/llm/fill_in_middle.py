"""Fill-in-the-middle training examples.

A text is cut twice and its parts are reordered behind markers, so that a model
learns to write the middle from what stands around it.  The places where a text
may be cut are kept as a compressed set of byte offsets, split into containers
of 65,536 offsets that are a list, a bitmap or runs, whichever is smallest.
Counts of all earlier offsets lead to the container of the k-th place, and a
search inside that container gives the offset.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Out of 100 texts, so many are reordered, and out of 100 of these so many put the suffix first.
REORDERED = 90
SUFFIX_FIRST = 20
_LOW = 16
_BITMAP_BYTES = (1 << _LOW) // 8


class _List:
    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class _Runs:
    def __init__(self, low: np.ndarray, firsts: np.ndarray):
        self.firsts, self.low = firsts, low[firsts].astype(np.uint16)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.firsts, k, "right")) - 1
        return int(self.low[run]) + k - int(self.firsts[run])


class _Bitmap:
    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << _LOW, bool)
        bits[low] = True
        self.words = np.packbits(bits).reshape(-1, 8)
        self.before = np.concatenate(([0], np.cumsum(bits.reshape(-1, 64).sum(1))))

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, "right")) - 1
        return word * 64 + int(np.flatnonzero(np.unpackbits(self.words[word]))[k - int(self.before[word])])


class BoundarySet:
    """An ordered set of offsets that finds its k-th member without unpacking the others."""

    def __init__(self, offsets: np.ndarray):
        self.high, firsts = np.unique(offsets >> _LOW, return_index=True)
        self.before = np.append(firsts, len(offsets))
        self.containers = [self._pack(offsets[a:b] & 0xFFFF) for a, b in pairwise(self.before)]

    @staticmethod
    def _pack(low: np.ndarray):
        firsts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        if 4 * len(firsts) <= min(2 * len(low), _BITMAP_BYTES):
            return _Runs(low, firsts)
        return _List(low) if 2 * len(low) <= _BITMAP_BYTES else _Bitmap(low)

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, "right")) - 1
        return (int(self.high[at]) << _LOW) + self.containers[at].select(k - int(self.before[at]))


def boundaries(data: np.ndarray, unit: str = "character") -> BoundarySet:
    """Where UTF-8 ``data`` may be cut: around every character, or before every word, and at both ends."""
    if unit == "character":
        starts = np.flatnonzero((data & 0xC0) != 0x80)
    else:
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
        starts = starts if len(starts) and starts[0] == 0 else np.append(0, starts)
    return BoundarySet(np.append(starts, len(data)) if len(data) else np.zeros(1, np.int64))


def _cutter(unit: str):
    @F.arrow_udf("struct<first: int, second: int>")
    def cut(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        firsts, seconds = [], []
        for t, a, b in zip(text, one.to_pylist(), two.to_pylist()):
            if not t.is_valid:
                firsts.append(None)
                seconds.append(None)
                continue
            places = boundaries(np.frombuffer(t.as_buffer(), np.uint8), unit)
            low, high = sorted((a % len(places), b % len(places)))
            firsts.append(places.select(low))
            seconds.append(places.select(high))
        return pa.StructArray.from_arrays([pa.array(firsts, pa.int32()), pa.array(seconds, pa.int32())], ["first", "second"])
    return cut


def fill_in_middle(docs: DataFrame, *, key: str = "doc_id", text: str = "text", unit: str = "character", seed: int = 1,
                   reordered: int = REORDERED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``docs`` with ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain`` (the text as it is).  Empty texts stay plain, null ones
    count as empty, and texts that hold a marker stay plain too, so every output
    can be turned back.  Cuts and forms depend on ``seed`` and ``key`` alone:
    repeated keys are cut at the same share of their texts, and null keys draw
    like an empty one.  Columns named like the added ones are replaced, all
    others pass through.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)

    def draw(n: int) -> Column:
        return F.conv(F.substring("drawn", 8 * n - 7, 8), 16, 10).cast("long")

    body = F.coalesce(F.col(text), F.lit(""))
    marked = F.col("body").contains(PREFIX) | F.col("body").contains(SUFFIX) | F.col("body").contains(MIDDLE)
    form = (F.when((F.col("body") == "") | marked | (F.pmod(draw(3), F.lit(100)) >= reordered), "plain")
            .when(F.pmod(draw(4), F.lit(100)) < suffix_first, "spm").otherwise("psm"))
    rows = docs.select(F.struct("*").alias("doc"), body.alias("body"), drawn.alias("drawn")).withColumn("form", form)
    at = _cutter(unit)(F.when(F.col("form") != "plain", F.col("body")), draw(1), draw(2))
    data = F.col("body").cast("binary")

    def part(start: Column, end: Column) -> Column:
        return F.substring(data, start + 1, end - start).cast("string")

    cut = rows.withColumn("at", at).select(
        "doc", "body", "form", part(F.lit(0), F.col("at.first")).alias("prefix"),
        part(F.col("at.first"), F.col("at.second")).alias("middle"), part(F.col("at.second"), F.octet_length("body")).alias("suffix"))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
              .otherwise(F.col("body")))
    added = {"form": F.col("form"), "output": output, "prefix_chars": F.char_length("prefix").cast("long"),
             "middle_chars": F.char_length("middle").cast("long")}
    return cut.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns if c not in added],
                      *[value.alias(name) for name, value in added.items()])


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def run_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut, with digests of the example and of the text restored from it."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
