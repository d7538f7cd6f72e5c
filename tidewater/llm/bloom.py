"""A blocked Bloom filter written with Spark's own functions.

A key picks one 64-bit block and sets four bits in it, so a test reads a single
number.  The filter is an array of fixed length whatever the number of keys:
more keys than it was made for only let more non-members pass, and every user
of the filter removes those with an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of a filter: 2**17 take 1 MB and suit about half a million keys.
BLOCKS = 1 << 17


def _mask(hashed: Column) -> Column:
    """Four bits of a block, taken from the upper bits of the hash."""
    bits = [F.expr("1L")] * 4
    shifts = (40, 46, 52, 58)
    out = None
    for one, by in zip(bits, shifts):
        bit = F.call_function("shiftleft", one, F.shiftrightunsigned(hashed, by).bitwiseAND(F.lit(63)).cast("int"))
        out = bit if out is None else out.bitwiseOR(bit)
    return out


def build(keys: DataFrame, hashed: str, blocks: int = BLOCKS) -> Column:
    """The filter over the 64-bit hashes in column ``hashed``, as a scalar value.

    Bits are combined per block before anything is gathered; what is gathered
    is one array of ``blocks`` numbers.
    """
    h = F.col(hashed)
    filled = (keys.where(h.isNotNull())
              .groupBy(F.pmod(h, F.lit(blocks)).alias("block")).agg(F.bit_or(_mask(h)).alias("bits")))
    every = keys.sparkSession.range(blocks).withColumnRenamed("id", "block")
    dense = every.join(filled, "block", "left").select("block", F.coalesce("bits", F.lit(0)).alias("bits"))
    return (dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "bits"))),
                                  lambda x: x["bits"]).alias("bits"))).scalar()


def might_contain(filter_: Column, hashed: Column, blocks: int = BLOCKS) -> Column:
    """False only for keys that were never added."""
    mask = _mask(hashed)
    word = F.get(filter_, F.pmod(hashed, F.lit(blocks)).cast("int"))
    return word.bitwiseAND(mask) == mask


def without(rows: DataFrame, key: str, unwanted: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """``rows`` whose ``key`` is not in column ``key`` of ``unwanted``; rows with a null key stay.

    Rows that the filter has never seen stay where they are; only possible hits
    are joined with the unwanted keys.
    """
    hashed = F.xxhash64(key)
    maybe = might_contain(build(unwanted.select(hashed.alias("h")), "h", blocks), hashed, blocks) & F.col(key).isNotNull()
    return rows.where(~maybe).unionByName(rows.where(maybe).join(unwanted.select(key), key, "left_anti").select(*rows.columns))
