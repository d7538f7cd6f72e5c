"""Language identification by cross-parsing.

A text is split greedily into the longest phrases that also occur in a sample of
each language.  Where the language is the text's own, phrases are long and few,
so the language that needs the fewest phrases, weighed by what it costs to point
into its sample, wins.  Suffix automata of the samples find the longest match
at every place in one pass over the text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table, write_and_read

#: A language is learned from so many passages of so many characters, each of another text.
PASSAGES = 80
PASSAGE = 300
#: Texts are parsed in stretches of this many bytes, many side by side.
STRETCH = 512
_SLICE_BYTES = 8_000_000
UNKNOWN = "und"


def language_samples(labelled: DataFrame, *, lang: str = "lang", text: str = "text",
                     passages: int = PASSAGES, passage: int = PASSAGE) -> dict[str, bytes]:
    """The sample of each language: passages from the middle of evenly drawn texts.

    Rows without a language or a letter are left out, and repeated texts count
    once.  What is gathered is bounded by ``passages * passage`` characters a
    language, whatever the size of the table.
    """
    body = F.col(text)
    rows = (labelled.where(F.col(lang).isNotNull() & body.isNotNull())
            .select(F.col(lang).alias("lang"), body.alias("body"), F.shiftrightunsigned(F.xxhash64(body), 1).alias("place")))
    # Texts are drawn by the order of their hashes: a rate taken from the counts leaves a few times
    # the passages wanted, so that no language is ever ordered whole.
    # The counts are stored: Spark then knows that they are few and leaves the texts where they are.
    counts = write_and_read(labelled.sparkSession, rows.groupBy("lang").agg(F.count("*").alias("texts")), "language-counts")
    drawn = rows.join(counts, "lang").where(F.col("place") / F.lit(2.0**63) * F.col("texts") <= 8 * passages)
    start = F.pmod(F.col("place"), F.greatest(F.char_length("body") - passage, F.lit(1))).cast("int") + 1
    cut = (drawn.where(F.col("body").rlike(r"\p{L}"))
           .select("lang", "place", F.lower(F.substring(F.col("body"), start, F.lit(passage))).alias("passage")).distinct())
    order = Window.partitionBy("lang").orderBy("place", "passage")
    kept = cut.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= passages)
    samples = kept.groupBy("lang").agg(F.array_join(F.array_sort(F.collect_list("passage")), "\n").alias("sample"))
    return {r["lang"]: r["sample"].encode() for r in samples.orderBy("lang").collect()}


def plain_codes(data: np.ndarray) -> np.ndarray:
    """Bytes with all that is neither an ASCII letter nor part of a longer character turned into a blank."""
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    return np.where(letter, data, np.uint8(32))


def suffix_automaton(sample: bytes) -> np.ndarray:
    """Transitions ``[state, byte]`` of the smallest automaton that knows every substring of ``sample``.

    State 0 is the start, which no transition enters, so 0 also means that there is none.
    """
    step: list[dict[int, int]] = [{}]
    longest, link = [0], [-1]
    last = 0
    for byte in sample:
        new = len(step)
        step.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in step[at]:
            step[at][byte] = new
            at = link[at]
        if at >= 0:
            seen = step[at][byte]
            if longest[seen] == longest[at] + 1:
                link[new] = seen
            else:
                split = len(step)
                step.append(dict(step[seen]))
                longest.append(longest[at] + 1)
                link.append(link[seen])
                link[seen] = link[new] = split
                while at >= 0 and step[at].get(byte) == seen:
                    step[at][byte] = split
                    at = link[at]
        last = new
    table = np.zeros((len(step), 256), np.int32)
    for state, edges in enumerate(step):
        table[state, list(edges)] = list(edges.values())
    return table


@lru_cache(maxsize=2)
def _automata(samples: tuple[bytes, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The class of every byte and the automata over classes, built once in each Python worker."""
    tables = [suffix_automaton(plain_codes(np.frombuffer(s, np.uint8)).tobytes()) for s in samples]
    used = np.flatnonzero(np.any([t.any(0) for t in tables], axis=0))
    classes = np.zeros(256, np.int64)
    classes[used] = np.arange(1, len(used) + 1)
    return classes, [np.concatenate((np.zeros((len(t), 1), np.int32), t[:, used]), axis=1) for t in tables]


def count_phrases(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases needed for each of the stretches, which are ordered by falling size."""
    flat, width = table.ravel(), table.shape[1]
    state = np.zeros(len(starts), np.int64)
    phrases = np.zeros(len(starts), np.int64)
    for step in range(int(sizes[0]) if len(sizes) else 0):
        live = int(np.searchsorted(-sizes, -step, "left"))
        code = codes[starts[:live] + step]
        now = flat[state[:live] * width + code]
        stuck = now == 0
        # A phrase starts where the last one can't go on, and after a byte that no phrase can hold.
        phrases[:live] += stuck | (state[:live] == 0)
        state[:live] = np.where(stuck, flat[code], now)
    return phrases


def _costs(texts: list[np.ndarray], samples: tuple[bytes, ...]) -> np.ndarray:
    """Bits a byte for every text and language."""
    classes, tables = _automata(samples)
    lengths = np.array([len(t) for t in texts])
    codes = classes[plain_codes(np.concatenate(texts))]
    pieces = -(-lengths // STRETCH)
    owner = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(np.cumsum(lengths) - lengths, pieces) + nth * STRETCH
    sizes = np.minimum(lengths[owner] - nth * STRETCH, STRETCH)
    order = np.argsort(-sizes, kind="stable")
    costs = [np.bincount(owner[order], count_phrases(codes, starts[order], sizes[order], t), len(texts)) * np.log2(len(s) + 1)
             for t, s in zip(tables, samples)]
    return np.array(costs).T / np.maximum(lengths, 1)[:, None]


def identify(docs: DataFrame, samples: dict[str, bytes], *, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    ``score`` is by what share the best language beats the second best: 0 for a
    tie, which the first in order wins, and 1 if only one is known.  Null texts,
    texts without a letter, and all texts if ``samples`` is empty are ``und``
    with score 0.  Columns of these two names are replaced, all others pass
    through.  Every text is parsed whole, in stretches, and each language pays
    alike for the phrases that end where a stretch ends.
    """
    names = sorted(samples)
    known = tuple(samples[n] for n in names)

    @F.arrow_udf("struct<best: int, score: double>")
    def parse(column: pa.Array) -> pa.Array:
        best, score = np.zeros(len(column), np.int32), np.zeros(len(column))
        some: list[int] = []
        texts: list[np.ndarray] = []

        def finish() -> None:
            costs = _costs(texts, known)
            first = costs.min(1)
            best[some] = costs.argmin(1)
            score[some] = 1 - first / np.partition(costs, 1, 1)[:, 1] if len(known) > 1 else 1.0
            some.clear()
            texts.clear()

        held = 0
        for row, value in enumerate(column):
            if value.is_valid:
                some.append(row)
                texts.append(np.frombuffer(value.as_buffer(), np.uint8))
                held += len(texts[-1])
                if held > _SLICE_BYTES:
                    finish()
                    held = 0
        if some:
            finish()
        return pa.StructArray.from_arrays([pa.array(best), pa.array(score)], ["best", "score"])

    rows = docs.select(F.struct("*").alias("doc"), F.when(F.col(text).rlike(r"\p{L}"), F.lower(text)).alias("body"))
    if known:
        rows = rows.withColumn("found", F.when(F.col("body").isNotNull(), parse("body")))
    else:
        rows = rows.withColumn("found", F.lit(None).cast("struct<best: int, score: double>"))
    added = {"lang_pred": F.coalesce(F.get(F.array(*map(F.lit, names)).cast("array<string>"), F.col("found.best")), F.lit(UNKNOWN)),
             "score": F.coalesce("found.score", F.lit(0.0))}
    return rows.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns if c not in added],
                       *[value.alias(name) for name, value in added.items()])


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    samples = language_samples(docs.where(~held_out).select("text", "lang"))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), samples).drop("text")
