"""Spelling variants, languages and fill-in-the-middle against plain recomputations.

All texts are made up for the tests.
"""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import fill_in_middle, language_id, spelling

DOCS = "doc_id long, text string, extra string"


def odd_texts():
    rng = random.Random(11)
    letters = "abcé日😀 \n<>PSM"
    rows = [(1, None), (2, ""), (3, "x"), (4, "a <P> b"), (5, "<S"), (6, "é"), (7, "日" * 30_000), (8, "é日a" * 60_000), (8, "same key"), (None, "no key here")]
    return rows + [(100 + i, "".join(rng.choice(letters) for _ in range(rng.randint(0, 60)))) for i in range(150)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "kept") for i, t in odd_texts()]
    return spark.createDataFrame(rows, DOCS).withColumns({"output": F.lit("clash"), "body": F.lit("kept"), "doc": F.lit(1)})


def cut_by_hand(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return "plain", text, None, None
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", a, b - a
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", a, b - a


def test_fill_in_middle_equals_plain_cutting(texts):
    made = fill_in_middle.fill_in_middle(texts)
    assert made.columns == ["doc_id", "text", "extra", "body", "doc", "form", "output", "prefix_chars", "middle_chars"]
    rows = made.withColumn("back", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    want = collections.Counter((key, *cut_by_hand(key, text)) for key, text in odd_texts())
    assert collections.Counter((r["doc_id"], r["form"], r["output"], r["prefix_chars"], r["middle_chars"]) for r in rows) == want
    assert all(r["back"] == (r["text"] or "") and r["extra"] == "kept" for r in rows)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(texts.limit(0)).collect() == []


def test_words_stay_whole_when_cut_by_words(spark):
    docs = spark.createDataFrame([(i, "one  two\nthree four", "") for i in range(40)], DOCS)
    for r in fill_in_middle.fill_in_middle(docs, unit="word", reordered=100, suffix_first=0).collect():
        parts = re.split("<[PSM]>", r["output"])[1:]
        assert collections.Counter(" ".join(parts).split()) == collections.Counter(["one", "two", "three", "four"])


@pytest.mark.parametrize("kind, offsets", [
    ("_Runs", np.arange(200_000)),
    ("_List", np.arange(0, 200_000, 40)),
    ("_Bitmap", np.arange(0, 200_000, 3)),
    ("_Bitmap", np.delete(np.arange(131_072), np.arange(0, 131_072, 5)))])
def test_boundary_set_selects_every_member(kind, offsets):
    places = fill_in_middle.BoundarySet(offsets)
    assert {type(c).__name__ for c in places.containers[:-1]} == {kind}
    assert len(places) == len(offsets)
    for k in [*range(0, len(offsets), 997), len(offsets) - 1]:
        assert places.select(k) == offsets[k]


def near_by_hand(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("filter_bytes", [1 << 20, 8])
def test_spelling_variants_equal_brute_force(spark, filter_bytes):
    rng = random.Random(3)
    counts = collections.Counter()
    for _ in range(400):
        counts["".join(rng.choice("abcé") for _ in range(rng.choice([4, 5, 5, 6, 7])))] += rng.choice([1, 2, 3, 5, 9, 17, 40])
    counts |= {"aaaaa": 700, "aaaab": 300, "aaabb": 90, "aabbb": 30, "x" * 3000: 4, "x" * 3001: 9, "x" * 60 + "日": 3, "x" * 60: 6}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1)]
    words = spark.createDataFrame(rows, "word string, n int")
    vocabulary = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in vocabulary if near_by_hand(w, o)] for w in vocabulary}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-vocabulary[o], o), default=None)
        form[w] = best if best is not None and vocabulary[best] >= 2 * vocabulary[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    want = {w: (w, form[w], root(w), n, len(near[w]), vocabulary.get(form[w])) for w, n in vocabulary.items()}
    got = spelling.spelling_variants(words, filter_bytes=filter_bytes).collect()
    assert len(got) == len(want) and {r["word"]: tuple(r) for r in got} == want
    assert any(form[form[w]] for w in form if form[w])


def test_spelling_variants_of_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "word string")).collect() == []


def test_words_are_unbroken_runs_of_letters(texts, spark):
    docs = spark.createDataFrame([(1, "Étoile ÉTÉTÉ don't WORDS_words 12345 a-bcdef", "x"), (2, None, "x"), (3, "", "x")], DOCS)
    found = spelling.words_in(docs).select("doc_id", "word").collect()
    assert [tuple(r) for r in found] == [(1, "Étoile"), (1, "ÉtÉtÉ"), (1, "words"), (1, "words"), (1, "bcdef")]


def phrases_by_hand(text, sample):
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_are_longest_matches():
    rng = random.Random(5)
    sample = "".join(rng.choice("abc") for _ in range(400)).encode()
    texts = ["".join(rng.choice("abcd") for _ in range(n)).encode() for n in (90, 40, 40, 7, 1)]
    starts = np.cumsum([0] + [len(t) for t in texts[:-1]])
    codes = np.frombuffer(b"".join(texts), np.uint8)
    got = language_id.count_phrases(codes, starts, np.array([len(t) for t in texts]), language_id.suffix_automaton(sample))
    assert list(got) == [phrases_by_hand(t, sample) for t in texts]


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    samples = language_id.language_samples(docs.where("doc_id % 2 = 0"))
    rows = language_id.identify(docs.where("doc_id % 2 = 1"), samples).collect()
    assert len(rows) > 400
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.97 * len(rows)


def test_language_of_odd_texts(spark, texts):
    known = {"en": b"the cat sat on the mat", "de": b"die katze sitzt auf der matte"}
    docs = spark.createDataFrame([(1, None, ""), (2, "", ""), (3, "12 !?", ""), (4, "Katze", ""), (5, "the mat " * 50_000, ""), (5, "THE CAT", ""), (6, "日本", "")], DOCS)
    docs = docs.withColumn("score", F.lit("clash")).withColumn("found", F.lit("kept"))
    rows = [tuple(r)[:1] + (r["lang_pred"], r["score"]) for r in language_id.identify(docs, known).collect()]
    assert [r[:2] for r in rows] == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (5, "en"), (5, "en"), (6, "en")]
    # Nothing of the last text occurs in a sample, so only the samples' sizes speak, and hardly.
    assert all(0 <= s <= 1 for _, _, s in rows) and rows[-1][2] == pytest.approx(0, abs=0.1)
    assert {r["lang_pred"] for r in language_id.identify(docs, {}).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), known).collect() == []
    assert language_id.language_samples(docs.withColumn("lang", F.lit(None).cast("string"))) == {}
