"""Spelling variants: words that differ by one letter, and the form most people write.

Every word that occurs often enough generates the words one edit away.  Those
are looked up in Bloom filters of the vocabulary, one for each word length, that
every task holds; only the few that may exist are shuffled to the vocabulary
itself, which removes the filters' false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.hashing import mix
from tidewater.sources.tables import write_and_read

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A word's form must be this many times as frequent.
RATIO = 2
#: Bits of filter for a word, and the most that all filters may take.  A vocabulary too large for that
#: makes the filters let more through, which the join with the vocabulary removes.
BITS = 32
FILTER_BYTES = 16 << 20
#: Longer words share one filter.
LONGEST = 40
#: Edits hashed in one step of a task.
_STEP = 1 << 19


def words_in(docs: DataFrame, *, text: str = "text", letters: str = LETTERS, least: int = LEAST_LETTERS) -> DataFrame:
    """``docs`` without the text and with ``word``: a row for every unbroken run of at least ``least`` letters.

    Only A-Z are lower-cased.  Null texts have no words.  A column named ``word`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "word")]
    runs = docs.select(*kept, F.explode(F.regexp_extract_all(text, F.lit(f"[{letters}]{{{least},}}"), F.lit(0))).alias("run"))
    # Lower-casing a word of ASCII letters is fast; others need letter by letter care.
    lowered = F.when(F.octet_length("run") == F.char_length("run"), F.lower("run")).otherwise(
        F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return runs.select(*kept, lowered.alias("word"))


def _place_hashes(first: int, count: int, letters: np.ndarray) -> np.ndarray:
    """A random number for each letter at each of ``count`` places; a word's hash is the sum of its letters'."""
    places = np.arange(first, first + count, dtype=np.uint64)[:, None] << np.uint64(21)
    return mix(mix(places | letters.astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15))


def _by_length(words: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words of equal length together, with their letters as a matrix of code points."""
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    for length, group in groups.items():
        step = max(1, _STEP // max(length, 1) // 32)
        for at in range(0, len(group), step):
            part = group[at:at + step]
            yield part, np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).reshape(len(part), length)


def _hash(points: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each letter's index in the alphabet, and what each letter adds to its word's hash."""
    codes = np.searchsorted(alphabet, points)
    return codes, _place_hashes(0, points.shape[1], alphabet)[np.arange(points.shape[1]), codes]


def _mask(hashed: np.ndarray) -> np.ndarray:
    """Four bits of a 64-bit block."""
    one = np.uint64(1)
    out = np.zeros(hashed.shape, np.uint64)
    for shift in (0, 6, 12, 18):
        out |= one << ((hashed >> np.uint64(shift)) & np.uint64(63))
    return out


def _block(hashed: np.ndarray, blocks: int) -> np.ndarray:
    return (((hashed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64)


class Filters:
    """One blocked Bloom filter for each word length, over sums of letter hashes."""

    def __init__(self, blocks: dict[int, np.ndarray]):
        self.blocks = blocks

    def might_contain(self, length: int, sums: np.ndarray) -> np.ndarray:
        block = self.blocks.get(min(length, LONGEST))
        if block is None:
            return np.zeros(sums.shape, bool)
        hashed = mix(sums)
        mask = _mask(hashed)
        return block[_block(hashed, len(block))] & mask == mask


def build_filters(vocabulary: DataFrame, alphabet: np.ndarray, most_bytes: int = FILTER_BYTES) -> Filters:
    """Filters over ``vocabulary(word)``; bits are combined per block before at most ``most_bytes`` of them are gathered."""
    length = F.least(F.char_length("word"), F.lit(LONGEST))
    counts = {r["length"]: r["n"] for r in vocabulary.groupBy(length.alias("length")).agg(F.count("*").alias("n")).collect()}
    scale = min(1.0, most_bytes * 8 / max(1, BITS * sum(counts.values())))
    sizes = {n: max(1, int(words * BITS * scale / 64)) for n, words in counts.items()}

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, points in _by_length(batch.column(0).to_pylist()):
                shard = min(points.shape[1], LONGEST)
                hashed = mix(_hash(points, alphabet)[1].sum(1, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(group), shard, np.int32)), pa.array(_block(hashed, sizes[shard])), pa.array(_mask(hashed).view(np.int64))],
                    ["length", "block", "bits"])

    bits = (vocabulary.select("word").mapInArrow(hash_words, "length int, block long, bits long")
            .groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow())
    lengths, blocks, values = (bits.column(c).to_numpy() for c in ("length", "block", "bits"))
    filters = {n: np.zeros(size, np.uint64) for n, size in sizes.items()}
    for n, filled in filters.items():
        filled[blocks[lengths == n]] = values[lengths == n].view(np.uint64)
    return Filters(filters)


def edits(word_group: list[str], points: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[str, str]]:
    """``(word, other)`` for edits of equally long words that the filters let pass.

    Deletions, and replacements by an earlier letter: the other direction of
    either is found from the other word, so every pair comes up once.
    """
    length = points.shape[1]
    codes, added = _hash(points, alphabet)
    total = added.sum(1, dtype=np.uint64)
    # Without letter i, those after it move one place down.
    moved = np.zeros_like(added)
    if length > 1:
        moved[:, 1:] = _place_hashes(0, length - 1, alphabet)[np.arange(length - 1), codes[:, 1:]]
    before = np.cumsum(added, 1, dtype=np.uint64) - added
    after = moved.sum(1, dtype=np.uint64)[:, None] - np.cumsum(moved, 1, dtype=np.uint64)
    hit = filters.might_contain(length - 1, before + after)
    hit[:, 1:] &= codes[:, 1:] != codes[:, :-1]  # deleting either of two equal neighbours gives the same word
    for row, at in zip(*np.nonzero(hit)):
        word = word_group[row]
        yield word, word[:at] + word[at + 1:]
    width = max(1, _STEP // (len(word_group) * len(alphabet)))
    for start in range(0, length, width):
        part = slice(start, min(start + width, length))
        other = _place_hashes(start, part.stop - start, alphabet)
        rows, places, letters = np.nonzero(np.arange(len(alphabet)) < codes[:, part, None])
        sums = (total[:, None] - added[:, part])[rows, places] + other[places, letters]
        passed = filters.might_contain(length, sums)
        for row, at, letter in zip(rows[passed], places[passed] + start, letters[passed]):
            word = word_group[row]
            yield word, word[:at] + chr(alphabet[letter]) + word[at + 1:]


def spelling_variants(words: DataFrame, *, word: str = "word", least: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      ratio: int = RATIO, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word with ``least`` letters and ``least_count`` rows of ``words``.

    Words are near if one letter inserted, deleted or replaced turns one into
    the other; ``n_near`` counts a word's near words.  ``form`` is the most
    frequent of them (of equally frequent ones the first in code-point order),
    if it has at least ``ratio`` (2 or more) times the word's rows, else null.  ``root`` is
    where forms lead in the end.  Null words are left out; other columns are
    ignored; without words the result is empty.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in circles")
    spark = words.sparkSession
    counted = (words.select(F.col(word).alias("word")).where(F.char_length("word") >= least)
               .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    vocabulary = write_and_read(spark, counted, "spelling-vocabulary")
    # Letters are bounded by Unicode, whatever the number of words.
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters), np.uint32)
    filters = spark.sparkContext.broadcast(build_filters(vocabulary, alphabet, filter_bytes))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for group, points in _by_length(list(counts)):
                found = list(edits(group, points, alphabet, filters.value))
                yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([counts[w] for w, _ in found], pa.int64()),
                                                  pa.array([o for _, o in found], pa.string())], ["word", "n", "other"])

    # Probing costs far more than reading, so a small file is dealt to many tasks.
    tasks = max(spark.sparkContext.defaultParallelism, vocabulary.count() // 50_000)
    possible = vocabulary.repartition(tasks, "word").mapInArrow(probe, "word string, n long, other string")
    known = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = possible.join(known, "other")
    both = pairs.select(F.explode(F.array(F.struct("word", "n", "other", "other_n"),
                                          F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                                   F.col("word").alias("other"), F.col("n").alias("other_n")))).alias("pair")).select("pair.*")
    alone = vocabulary.select("word", "n", F.lit(None).cast("string").alias("other"), F.lit(None).cast("long").alias("other_n"))
    best = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("other_n")).alias("rank"), "other")))
    near = both.unionByName(alone).groupBy("word").agg(F.first("n").alias("n"), F.count("other").alias("n_near"), best.alias("best"))
    enough = -F.col("best.rank") >= ratio * F.col("n")
    forms = write_and_read(spark, near.select("word", "n", "n_near", F.when(enough, F.col("best.other")).alias("form"),
                                              F.when(enough, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    roots = _roots(forms.where("form is not null").select(F.col("word").alias("start"), F.col("form").alias("root")))
    return (forms.join(roots, forms["word"] == roots["start"], "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(steps: DataFrame) -> DataFrame:
    """``(start, root)`` with every root followed to the end.

    Each round doubles how far a word looks.  Counts at least double from a word
    to its form, so even a chain over all counts takes six rounds.
    """
    spark = steps.sparkSession
    steps = write_and_read(spark, steps.withColumn("moved", F.lit(True)), "spelling-roots")
    while not steps.where("moved").isEmpty():
        onward = steps.select(F.col("start").alias("at"), F.col("root").alias("next"))
        steps = write_and_read(spark, steps.join(onward, steps["root"] == onward["at"], "left").select(
            "start", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
    return steps.drop("moved")
