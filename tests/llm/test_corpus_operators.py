"""Each corpus operator against a plain recomputation on small rows, odd ones included.

All texts, credentials, URLs and chats here are made up for the tests.
"""

import collections
import hashlib
import itertools
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from tidewater.llm import (chat_format, chunk_dedup, decontamination, exact_dedup, mixture, secret_scan,
                           sharding, similarity_join, toxicity, url_filter)

DOCS = "doc_id long, text string, source string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def replaced(text, every, word="Zz"):
    return " ".join(f"{word}{i}" if i % every == every // 2 else w for i, w in enumerate(text.split(" ")))


def odd_documents():
    """Copies, near copies, repeated rows, nulls, blanks and one very long text."""
    rows = [(1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, "one two", "b"), (5, "One  two", "b"), (None, "no id at all here now", "b")]
    rows += [(10 + i, prose(i, 30 + 7 * i), "hot" if i % 3 else "c") for i in range(20)]
    rows += [(100 + i, replaced(prose(1, 200), 45 + i), "hot") for i in range(15)]
    rows += [(200 + i, prose(2, 120), "hot") for i in range(12)] + [(200, prose(2, 120), "hot")] * 2
    rows += [(300, prose(3, 30_000), "d"), (301, prose(3, 30_000).upper(), "d")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), DOCS).withColumn("n", F.lit(1)).withColumn("links", F.lit("clash"))


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_brute_force(docs, no_docs):
    rows = odd_documents()
    sets = []
    for _, text, _ in rows:
        words = [w for w in re.split("[ \t-\r]+", (text or "").lower()) if w]
        k = min(5, len(words))
        sets.append({tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set())
    group = list(range(len(rows)))
    links = [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = collections.Counter((r[0], len(s), least[g], n) for r, s, g, n in zip(rows, sets, group, links))
    got = collections.Counter(map(tuple, similarity_join.near_duplicates(docs).collect()))
    assert got == want
    assert similarity_join.near_duplicates(no_docs).collect() == []


def test_equal_texts_equal_brute_force(docs, no_docs):
    rows = odd_documents()
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for _, t, _ in rows]
    ids = collections.defaultdict(list)
    for (key, _, _), text in zip(rows, lower):
        ids[text].append(key)
    want = collections.Counter((key, max((i for i in ids[t] if i is not None), default=None), len(ids[t]), hashlib.sha256(t.encode()).hexdigest())
                               for (key, _, _), t in zip(rows, lower))
    assert collections.Counter(map(tuple, exact_dedup.equal_texts(docs).collect())) == want
    assert exact_dedup.equal_texts(no_docs).collect() == []


def test_equal_texts_differing_late(spark):
    long = prose(5, 900)
    rows = spark.createDataFrame([(1, long + "a", ""), (2, long + "b", ""), (3, long + "A", "")], DOCS)
    assert {r["doc_id"]: r["keep"] for r in exact_dedup.equal_texts(rows).collect()} == {1: 3, 2: 2, 3: 3}


def test_mixture_meets_targets(docs, no_docs):
    rows = mixture.mix(docs).collect()
    assert len(rows) == len(odd_documents())
    taken, target, size = collections.Counter(), {}, collections.Counter()
    for r in rows:
        assert r["_size"] == len([w for w in re.split("[ \t-\r]+", r["text"] or "") if w])
        assert 0 <= r["_copies"] <= 3
        taken[r["source"]] += r["_copies"] * r["_size"]
        size[r["source"]] += r["_size"]
        target[r["source"]] = r["_target"]
    weight = dict(zip(["a", "b", "c", "d", "hot", None], [5, 2, 1, 5, 2, 1]))
    fixed = {s: 0.0 for s in weight if not size[s]}
    while True:
        level = (sum(size.values()) - sum(fixed.values())) / sum(w for s, w in weight.items() if s not in fixed)
        over = [s for s, w in weight.items() if s not in fixed and w * level > 3 * size[s]]
        if not over:
            break
        fixed |= {s: 3.0 * size[s] for s in over}
    for s, w in weight.items():
        assert target[s] == pytest.approx(fixed.get(s, w * level))
    assert abs(taken["hot"] - target["hot"]) <= 130
    assert sorted(r["_copies"] for r in mixture.mix(docs).collect()) == sorted(r["_copies"] for r in rows)
    assert mixture.mix(no_docs).collect() == []


def test_mixture_comes_near_targets_on_real_tables(spark, data_dir):
    rows = mixture.run_mixture(spark, f"{data_dir}/sf0.01").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert max(abs(r["taken"] - r["target"]) / r["target"] for r in rows) < 0.05


def test_shards_are_even_and_places_gapless(spark, docs, no_docs, tmp_path):
    rows = sharding.shard_records(docs, 3, str(tmp_path / "map")).collect()
    places = collections.defaultdict(list)
    for r in rows:
        places[r["_shard"]].append(r["_slot"])
        assert r["_size"] == len((r["text"] or "").encode()) + 1
    assert sum(map(len, places.values())) == len(odd_documents())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.shard_records(no_docs, 3, str(tmp_path / "none")).collect() == []


def test_rebalancing_moves_few_slots(spark, tmp_path):
    sizes = spark.range(1000).selectExpr("CAST(id AS int) AS slot", "100 + id % 7 AS bytes")
    old = sharding.assign_slots(sizes, 8)
    sharding.store_map(old, str(tmp_path), 1)
    new = sharding.assign_slots(sizes, 9, sharding.load_map(spark, str(tmp_path), 1))
    loads = sizes.join(new, "slot").groupBy("shard").agg(F.sum("bytes")).collect()
    assert len(loads) == 9 and max(r[1] for r in loads) < 1.03 * min(r[1] for r in loads)
    moved = old.join(new.withColumnRenamed("shard", "to"), "slot").where("shard <> to")
    assert moved.count() < 150 and moved.where("to <> 8").count() == 0


def test_benchmark_passages_are_found_despite_replaced_words(spark, docs, no_docs):
    items = [(1, prose(50, 20)), (2, prose(51, 60)), (3, "Short item"), (4, None), (5, "")]
    texts = [(1, f"{prose(60, 40)} {items[0][1].upper()}, {prose(61, 40)}", ""), (2, f"{prose(62, 9)} {replaced(items[1][1], 9)}", ""),
             (3, prose(63, 500), ""), (4, "short  item!", ""), (5, "a short item", ""), (6, None, ""),
             (7, " ".join(items[1][1].split()[:12]), "")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(texts, DOCS), tests)
    keys = {hashlib.md5((t or "").encode()).hexdigest(): i for i, t, _ in texts}
    assert {(keys[r["text_key"]], r["item_id"]) for r in found.collect()} == {(1, 1), (2, 2), (4, 3), (5, 3), (7, 2)}
    assert decontamination.contaminated(docs, tests).collect() == []
    assert decontamination.contaminated(no_docs, tests).collect() == []
    assert decontamination.contaminated(docs, tests.limit(0)).collect() == []


def test_repeated_passages(spark, docs, no_docs):
    passage = prose(70, 60)
    texts = [(1, f"{prose(71, 100)} {passage} {prose(72, 50)}", ""), (2, f"{prose(73, 33)}\n{passage} {prose(74, 20)}", ""),
             (3, prose(75, 300), ""), (4, None, ""), (5, "", "")]
    found = chunk_dedup.repeated_passages(spark.createDataFrame(texts, DOCS)).collect()
    assert {r["doc_id"] for r in found} == {1, 2} and sum(r["first"] for r in found) == 1
    for r in found:
        assert texts[r["doc_id"] - 1][1][r["start"]:r["end"]].strip() in passage
    assert {r["doc_id"] for r in chunk_dedup.repeated_passages(docs).collect()} >= {200, *range(100, 115)}
    assert chunk_dedup.repeated_passages(no_docs).collect() == []


def passages(spark, texts):
    """Found spans as {doc_id: [(start, end, first)]}."""
    found = collections.defaultdict(list)
    for r in chunk_dedup.repeated_passages(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS).coalesce(1)).collect():
        found[r["doc_id"]].append((r["start"], r["end"], r["first"]))
    return {i: sorted(spans) for i, spans in found.items()}


def test_any_two_words_of_a_passage_may_be_replaced(spark):
    item = prose(52, 13).split(" ")
    texts = [(i, " ".join([prose(64, 12), *("0" if n in pair else w for n, w in enumerate(item)), prose(65, 12)]), "")
             for i, pair in enumerate(itertools.combinations(range(13), 2))]
    found = decontamination.contaminated(spark.createDataFrame(texts, DOCS), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r["text_key"] for r in found.collect()} == {hashlib.md5(t.encode()).hexdigest() for _, t, _ in texts}


def test_items_of_every_length_are_found_inside_texts(spark):
    items = {n: [f"{chr(97 + n)}{i}" for i in range(n)] for n in range(1, 13)}
    texts, want = [], set()
    for n, item in items.items():
        for gone in [(), *itertools.combinations(range(n), 1), *itertools.combinations(range(n), 2)]:
            text = " ".join([prose(66, 7), *("0" if i in gone else w for i, w in enumerate(item)), prose(67, 5)])
            texts.append((len(texts), text, ""))
            if len(gone) <= (n >= 10):
                want.add((hashlib.md5(text.encode()).hexdigest(), n))
    tests = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(texts, DOCS), tests).collect()
    assert {(r["text_key"], r["item_id"]) for r in found} == want
    assert {r["position"] for r in found} == {7}


def test_first_holder_keeps_its_passage_whole(spark):
    passage = prose(80, 24)
    # An earlier text has every third word pair of the passage, but no longer part of it.
    pairs = passage.split(" ")
    common = " 0 ".join(" ".join(pairs[i:i + 2]) for i in range(0, 24, 3))
    found = passages(spark, [f"{common} 1", f"2{passage}3", f"4{passage}5"])
    assert found == {1: [(1, 1 + len(passage), True)], 2: [(1, 1 + len(passage), False)]}


def test_short_shared_passages_are_found_to_the_last_character(spark):
    # Digits around the passages differ, so each one ends exactly where it is cut out.
    shared = [prose(1000 + i, 40)[:90 + i % 40] for i in range(60)]
    texts = [f"{prose(2000 + i, 9)}0{p}1{prose(3000 + i, 9)}" for i, p in enumerate(shared)] + [f"2{p}3" for p in shared]
    found = passages(spark, texts)
    for i, p in enumerate(shared):
        at = texts[i].index(f"0{p}1") + 1
        assert found[i] == [(at, at + len(p), True)] and found[60 + i] == [(1, 1 + len(p), False)]
    assert passages(spark, [f"0{shared[0][:89]}1", f"2{shared[0][:89]}3"]) == {}


def test_equal_passages_have_a_chunk_in_common():
    rng = random.Random(83)
    for least in (32, 90, 150):
        for letters in ("ab", "abcdefgh ijklmnop", "é漢 a"):
            for _ in range(100):
                some = lambda n: "".join(rng.choices(letters, k=n))
                passage = some(least)
                a, b = (set(chunk_dedup.chunks(some(rng.randrange(200)) + passage + some(rng.randrange(200)), least)[0].tolist()) for _ in range(2))
                assert a & b


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(84)
    shared = [prose(4000 + i, 60) for i in range(12)]
    texts = []
    for i in range(80):
        parts = [prose(5000 + i, rng.randrange(5, 60))]
        for passage in rng.sample(shared, 2):
            low = rng.randrange(len(passage) // 2)
            parts += [passage[low:low + rng.randrange(60, 250)], prose(rng.randrange(10**6), rng.randrange(1, 20))]
        texts.append(" ".join(parts))
    places = collections.defaultdict(list)
    for i, text in enumerate(texts):
        for at in range(len(text) - 89):
            places[text[at:at + 90]].append((i, at))
    repeated = {(i, at + n) for where in places.values() if len(where) > 1 for i, at in where for n in range(90)}
    found = {(i, at) for i, spans in passages(spark, texts).items() for start, end, _ in spans for at in range(start, end)}
    # Pieces of every length overlap here, so that some first holders have only part of what later texts share.
    assert found <= repeated and len(found) >= 0.95 * len(repeated)


def test_passages_repeated_within_one_text(spark):
    passage = prose(81, 30)
    n = len(passage)
    found = passages(spark, ["0".join([passage] * 4) + "1", "word " * 1000])
    assert found[0] == [(0, n + 1, True), (n + 1, 4 * n + 3, False)]
    assert found[1] == [(0, 90, True), (90, 5000, False)]


def test_shared_passages_without_blanks(spark):
    rng = random.Random(82)
    han = ["".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(n)) for n in (300, 150, 200, 170)]
    found = passages(spark, [han[0] + han[1] + han[2], han[3] + han[1]])
    assert found == {0: [(300, 450, True)], 1: [(170, 320, False)]}


def test_secret_spans(docs, no_docs):
    # Made-up credentials.
    text = 'é password = "hunter2hunter2" user: admin42 AKIAABCDEFGH12345 ' + "0f" * 16
    found = [(k, text[s:e]) for k, s, e in secret_scan.find_spans(text)]
    assert found == [("assign", 'password = "hunter2hunter2'), ("identifier", "user: admin42"), ("access", "AKIAABCDEFGH12345"), ("hex", "0f" * 16)]
    assert secret_scan.find_spans("user: admin42 writes to https://example.org/a") != []
    assert secret_scan.find_spans("see https://example.org/a for more") == []
    assert secret_scan.find_spans("user: admin42" + " " * 400 + "token=abcdefgh123")[0][0] == "assign"
    assert secret_scan.find_spans("token=short") == [] == secret_scan.find_spans("")
    assert secret_scan.scan_secrets(docs).count() == len(odd_documents())
    assert secret_scan.scan_secrets(no_docs).collect() == []


def test_urls(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block")], "host string, path string, verdict string")
    listed = spark.createDataFrame([("http://www.bad.org/x/?utm_source=q",), (None,)], "url string")
    urls = {"https://a.Example.com/en/1?q": ("example.com/en/", "block"), "https://notexample.com/en/1": ("com/", "allow"),
            "https://bad.org/x#frag": (None, "block"), "https://bad.org/y": (None, "allow"), "http://example.com": (None, "allow"),
            "no scheme": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id long, url string")
    got = url_filter.judge_urls(pages, rules, listed).collect()
    assert len(got) == 2 * len(urls)
    assert {r["url"]: (r["_rule"], r["_verdict"]) for r in got} == urls
    assert {r["_verdict"] for r in url_filter.judge_urls(pages, rules.limit(0), listed.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules, listed).collect() == []


def test_chats_round_trip(spark):
    # Made-up turns with template markers in them.
    said = [r"\<|end|> <|turn|>user<|text|>", "<\\|", "", "\\", "ok\n"]
    layouts = [{"messages": [{"role": r, "content": t} for r, t in zip(["user", "assistant"] * 3, said)]},
               {"conversations": [{"from": "human", "value": said[0]}, {"from": "gpt", "value": said[1]}]},
               {"instruction": said[0], "output": said[3]}, {"prompt": said[1], "completion": None, "system": said[0]}]
    want = [list(zip(["user", "assistant"] * 3, said)), [("user", said[0]), ("assistant", said[1])],
            [("user", said[0]), ("assistant", said[3])], [("system", said[0]), ("user", said[1]), ("assistant", "")]]
    rows = [(i, json.dumps(x)) for i, x in enumerate(layouts)] + [(8, '{"other": 1}'), (9, "[1"), (None, None)]
    got = {r["conv_id"]: r for r in chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, record string")).collect()}
    assert [chat_format.read_turns(got[i]["formatted"]) for i in range(4)] == want
    for i, turns in enumerate(want):
        spans = [chat_format.unescape(got[i]["formatted"][s["start"]:s["end"]]) for s in got[i]["loss"]]
        assert spans == [t for r, t in turns if r == "assistant"]
    assert got[8]["formatted"] is None and got[8]["fingerprint"] and got[9]["fingerprint"] is None and None in got


def test_toxicity_on_held_out_documents(spark, docs, no_docs):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        words = prose(1000 + i, rng.randint(5, 120)).split()
        if toxic:  # an invented insult in changing forms
            words.insert(rng.randrange(len(words)), "grumbo" + rng.choice(["", "li", "sta", "ner"]))
        rows.append((i, " ".join(words), int(toxic), int(i % 7 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, junk int")
    chain = toxicity.fit_chain(table, table.where("doc_id < 400").select("doc_id", "toxic", "junk"), ["junk", "toxic"])
    held = chain.score(table.where("doc_id >= 400")).collect()
    assert sum((r["p_toxic"] >= 0.5) == bool(r["toxic"]) for r in held) >= 0.97 * len(held)
    assert chain.score(docs).where("p_toxic >= 0.5").count() == 0
    assert chain.score(no_docs).collect() == []
    none = toxicity.fit_chain(no_docs, table.select("doc_id", "toxic", "junk"), ["junk", "toxic"])
    assert none.score(docs).count() == len(odd_documents())


def test_columns_of_any_name_pass_unharmed(spark, tmp_path):
    clashing = ["hit", "_url", "whole", "target", "_first", "_within", "_tie", "_doc", "page", "_record", "_source", "range", "cuts"]
    rows = spark.createDataFrame([(1, "a b", "s", "http://x.example/a"), (2, None, "s", None), (3, "", None, "http://y.example/")],
                                 DOCS + ", url string").withColumns({c: F.lit(c) for c in [*clashing, "_shard", "_verdict", "_copies"]})
    rules = spark.createDataFrame([("x.example", "/", "block")], "host string, path string, verdict string")
    judged = url_filter.judge_urls(rows, rules, spark.createDataFrame([], "url string"))
    mixed = mixture.mix(rows)
    placed = sharding.shard_records(rows, 2, str(tmp_path / "map"))
    for out in (judged, mixed, placed):
        assert len(set(out.columns)) == len(out.columns)
        got = out.orderBy("doc_id").collect()
        assert [r["doc_id"] for r in got] == [1, 2, 3] and all(r[c] == c for r in got for c in clashing)
    assert {r["doc_id"]: r["_verdict"] for r in judged.collect()} == {1: "block", 2: "allow", 3: "allow"}
    assert {r["doc_id"]: r["_size"] for r in mixed.collect()} == {1: 2, 2: 0, 3: 0}
    assert all(r["_copies"] <= 3 for r in mixed.collect()) and {r["_shard"] for r in placed.collect()} <= {0, 1}
