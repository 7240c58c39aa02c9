"""Corpus operators against brute force and known answers on small made-up tables with odd rows."""

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import language_model, near_dedup, repeats, suffixes
from martkit.llm.decontamination import leaked_passages, without_leaks
from martkit.llm.language_model import score_texts
from martkit.llm.mixing import mix_sources, mixed_documents
from martkit.llm.near_dedup import near_duplicates, without_near_duplicates
from martkit.llm.private_data import personal_data, without_personal_data
from martkit.llm.quality import BoostedTrees, fit_quality, score_quality
from martkit.llm.repeats import shortened_texts
from martkit.llm.secret_scan import find_secrets, without_secrets
from martkit.llm.url_rules import judge_urls, judged_pages_job
from martkit.llm.vector_search import nearest_vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


@pytest.fixture(scope="module")
def texts():
    """Made-up prose: near and exact copies, shared passages, NULLs, empty, short and one very long text."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, shared = prose(90).split(), prose(30)
    near = []
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = word()
        near.append(" ".join(copy))
    out = near + [near[0]] * 4 + [f"{prose(20)} {shared} {prose(15)}" for _ in range(8)]
    return out + [None, "", " \n", "one", "One", "two words", "aa " * 200, prose(20_000)] + [prose(60) for _ in range(10)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, texts[5], None, None, 1, None)], SCHEMA).repartition(3).cache()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block", [1000, 4])
def test_near_duplicates_match_all_pairs(docs, texts, block, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", block)
    monkeypatch.setattr(near_dedup, "FREQUENT", block * 3)
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := words(t)) else set() for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates(docs, words=3, percent=85).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), group.index(group[r["doc_id"]]))
            assert r["kept"] == (r["doc_id"] == r["component_id"])
    left = without_near_duplicates(docs, words=3, percent=85)
    assert left.columns == docs.columns and left.count() == len(set(group))


def test_equal_strings_match_a_dictionary(monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK_SUFFIXES", 128)
    rng = np.random.default_rng(5)
    piece = rng.integers(0, 3, 400, np.uint8)
    data = np.concatenate([piece, piece[50:300], np.zeros(300, np.uint8), rng.integers(0, 256, 200, np.uint8), piece])
    for length in (8, 64, 100):
        starts = rng.permutation(len(data) - length + 1)
        first, back = {}, {}
        for s, n in zip(starts, suffixes.equal_strings(data, starts, length).tolist()):
            string = data[s:s + length].tobytes()
            assert first.setdefault(string, n) == n and back.setdefault(n, string) == string
    assert len(suffixes.equal_strings(data[:0], starts[:0], 100)) == 0


@pytest.mark.parametrize("busy", [100_000, 3])
def test_repeats_match_all_strings(docs, texts, busy, monkeypatch):
    monkeypatch.setattr(repeats, "BUSY_RUNS", busy)
    first = {}
    raw = [(t or "").encode() for t in texts]
    for i, b in enumerate(raw):
        for s in range(len(b) - 99):
            first.setdefault(b[s:s + 100], (i, s))
    docs = docs.filter("doc_id is not null")
    got = {r["at"]: r for r in shortened_texts(docs).collect()}
    keys = {r[0]: r[1] for r in docs.select("doc_id", F.xxhash64("doc_id", "text")).collect()}
    for i, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - 99):
            if first[b[s:s + 100]] != (i, s):
                gone[s:s + 100] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        row = got.get(keys[i])
        assert (bytes(row["kept"]) if row else b) == kept
        assert (row["n_removed"] if row else 0) == gone.sum()


def test_language_model_counts_and_gain(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "CLASS_TOKENS", 5000)
    held = lambda i: i is None or i % 5 == 1
    counts = Counter(w for i, t in enumerate(texts) if not held(i) for w in [*words(t), None])
    counts.update([*words(texts[3]), None])
    total, types = sum(counts.values()), len(counts)
    rows = score_texts(docs, F.col("doc_id") % 5 != 1).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        tokens = [*words(texts[5 if r["doc_id"] is None else r["doc_id"]]), None]
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] <= 0
    copies = [r for r in rows if r["doc_id"] is not None and r["doc_id"] % 5 == 1 and r["doc_id"] < 25]
    assert all(r["score"] > r["base_score"] for r in copies)


def test_language_model_knows_what_frequent_words_follow(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CLASS_TOKENS", 20_000)
    # Made-up language: "yes" follows one half of 3,000 words, "no" the other.
    rng = random.Random(5)
    pair = lambda i, turned: f"w{i} {('yes', 'no')[(i * 7919 % 3001 + turned) % 2]}"
    text = lambda turned: " ".join(pair(rng.randrange(3000), turned) for _ in range(500))
    rows = [(i, text(0)) for i in range(60)] + [(60, text(0)), (61, text(1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id") < 60).collect()}
    assert score[60] - score[61] > 500 * math.log10(5)


def test_language_model_probabilities_add_up():
    rng = np.random.default_rng(2)
    words, contexts = np.tile(np.arange(30), 50), np.repeat(np.arange(50), 30)
    p = language_model.probabilities(words, contexts, rng.poisson(0.5, 1500), 1, 30)[1]
    assert np.allclose(p.reshape(50, 30).sum(1), 1)


@pytest.mark.parametrize("outcomes", [None, 100])
def test_language_model_seats_tokens_in_little_memory(outcomes):
    rng, n = np.random.default_rng(3), 300_000
    draw = lambda top, kind: rng.integers(0, top, n, kind)
    tracemalloc.start()
    try:
        language_model.probabilities(draw(outcomes or n // 4, np.uint64), draw(n // 4, np.uint32), draw(2, bool), 1, outcomes)
        assert tracemalloc.get_traced_memory()[1] < 90 * n
    finally:
        tracemalloc.stop()


def test_mix_meets_targets(docs):
    rows = mix_sources(docs).collect()
    total = sum(r["size"] for r in rows)
    by = {r["source"]: r for r in rows}
    assert math.isclose(sum(r["target"] for r in by.values()), 1.5 * total, rel_tol=1e-9)
    for source, r in by.items():
        own = [x for x in rows if x["source"] == source]
        assert r["target"] <= 2 * r["source_size"] + 1e-6
        assert abs(sum(x["taken"] for x in own) - r["target"]) <= max(x["size"] for x in own) / 2 + 1e-6
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    mixed = mixed_documents(docs)
    finish = [r["finish"] for r in mixed.collect()]
    assert finish == sorted(finish) and mixed.columns == [*docs.columns, "finish"]


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(1)
    good = lambda: " ".join("".join(rng.choice("abcde") for _ in range(5)) for _ in range(80))
    rows = [(i, good() if i % 2 else "spam!! " * rng.randint(20, 90), i % 2) for i in range(200)] + [(200, None, None), (201, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs, docs.filter("doc_id < 100").select("doc_id", "quality"))
    scored = score_quality(docs, model).collect()
    assert all(r["predicted"] == r["quality"] for r in scored if 100 <= r["doc_id"] < 200)
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert BoostedTrees.fit(np.zeros((0, 11)), np.zeros(0)).score(np.zeros((2, 11))).tolist() == [0.5, 0.5]


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"),
                                   ("b.a.org", "/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {"http://A.org/x/1?q": ("a.org/x/", "block"), "http://c.a.org/x/yz": ("a.org/x/y", "allow"), "http://a.org": (None, "none"),
            "s://b.a.org/x/2": ("b.a.org/", "block"), "http://xa.org/x/1#/": ("org/", "allow"), None: (None, "none"),
            "a.org/x/": (None, "none"), "http://org/": ("org/", "allow"), "": (None, "none")}
    pages = spark.createDataFrame([(u, "mine") for u in [*urls, "s://b.a.org/x/2"]], "url string, rule string")
    got = judge_urls(pages, rules, otherwise="none", urls_per_sweep=2).collect()
    assert len(got) == len(urls) + 1 and all((r["rule"], r["verdict"]) == urls[r["url"]] for r in got)


def test_standing_url_rules(spark, workdir):
    urls = {"http://a.org/de/": ("org/", "allow"), "http://example.org/es/1": ("example.org/es/", "block"),
            "http://www.example.org/en/12": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
            "http://a.com/fr/1": ("com/fr/", "allow"), "http://a.com/de/1": ("com/de/", "block"), "http://a.com/en/1": (None, "allow")}
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{workdir}/pages.parquet")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judged_pages_job(spark, workdir).collect()}
    assert got == dict(enumerate(urls.values()))


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.standard_normal((900, 6)), 1)
    x[100:500] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [None] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest_vectors(
        vectors, vectors.filter("vec_id % 50 = 0"), shard_rows=300, query_block=7).collect()}
    x = x.astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    for q in range(0, 900, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        assert [got[q, k + 1] for k in range(5)] == np.lexsort((np.arange(900), -near))[:5].tolist()


def test_more_ties_than_neighbours_go_to_the_smaller_ids(spark):
    """40 vectors of one direction and different lengths, beside others that are farther away."""
    rows = [(100 - i, [2.0 ** (i - 20), 2.0 ** (i - 20)]) for i in range(40)] + [(i, [1.0, float(i)]) for i in range(2, 40)]
    vectors = spark.createDataFrame(rows + [(0, [1.0, 0.9])], "vec_id long, embedding array<double>")
    got = nearest_vectors(vectors, vectors.filter("vec_id = 0")).collect()
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"])] == [61, 62, 63, 64, 65]


def test_personal_data_and_what_reveals_it(spark):
    # Invented people and numbers.
    rows = [(i, f"{a} ask Zaphod on +1 (456) 555-2186 {a}{a}") for i, a in enumerate("bcdf")]
    rows += [(8, "mail x.y@mail.example.com, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111"), (9, None), (10, ""), (11, "on ask")]
    docs = spark.createDataFrame(rows + [(i, "ask on") for i in range(20, 30)], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["a"], s["b"]) for s in r["spans"]] for r in personal_data(docs).collect()}
    assert found[0] == [("phone", 16, 33), ("term", 6, 12)]
    assert found[8] == [("email", 5, 25), ("ip", 38, 47), ("card", 49, 68)] and not (found[9] or found[10] or found[11])
    clean = {r["doc_id"]: r["text"] for r in without_personal_data(docs).collect()}
    assert clean[0] == "b ask  on <phone> bb" and clean[9] is None and clean[11] == "on ask"


def test_names_beside_numbers_that_occur_once(spark):
    # Invented people and numbers; the second name is longer than any usual word.
    long = "Trillian" * 40
    rows = [(i, f"{a} on {name} +1 (456) 555-21{i}6 {a}{a} on") for i, (a, name) in enumerate(
        [("b", "Zaphod"), ("c", "Zaphod"), ("d", long), ("f", long)])]
    docs = spark.createDataFrame(rows + [(i, "on") for i in range(20, 30)], "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in without_personal_data(docs).collect()}
    assert [clean[i] for i in range(4)] == [f"{a} on  <phone> {a}{a} on" for a in "bcdf"]


def test_secrets(spark):
    # Random strings made up for this test.
    rng = random.Random(3)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    rows = [(i, f'see token = "{key()}" here' if i % 2 else f"number {rng.randrange(10**17, 10**18)} here", "a") for i in range(80)]
    docs = spark.createDataFrame([*rows, (90, None, None), (91, "", "a")], "doc_id long, text string, source string")
    assert {r["doc_id"] for r in find_secrets(docs).collect()} == set(range(1, 80, 2))
    clean = {r["doc_id"]: r["text"] for r in without_secrets(docs).collect()}
    assert clean[1] == 'see token = "<secret>" here' and clean[0] == rows[0][1] and len(clean) == 82


def test_short_and_punctuated_passwords(spark):
    # Passwords made up for this test.
    rng = random.Random(6)
    key = lambda n: "".join(rng.choice("abcdef0123456789") for _ in range(n))
    rows = [(i, f'see password = "{key(9)}" here' if i % 2 else f"number {rng.randrange(10**17, 10**18)} here", "a") for i in range(80)]
    rows += [(90, 'my password = "hunter2" not hunter22', "a"), (91, "db_password: P@ssw0rd!$x, ok", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = {r["doc_id"]: r["text"] for r in without_secrets(docs).collect()}
    assert clean[90] == 'my password = "<secret>" not hunter22' and clean[91] == "db_password: <secret> ok"
    assert all(clean[i] == rows[i][1] for i in range(0, 80, 2))


def test_leaks(docs, spark, texts):
    where = max((i for i, t in enumerate(texts) if t), key=lambda i: len(texts[i]))
    long = texts[where].split()
    item, reworded = long[100:130], long[5000:5040]
    reworded[3], reworded[17] = "other", "words"
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(reworded)), (3, "much too short"), (4, None),
                                       (5, " ".join(reversed(item)))], "item_id long, text string")
    for items in (250, 1):
        got = {(r["doc_id"], r["item_id"]) for r in leaked_passages(docs, benchmark, items_per_part=items).collect()}
        assert got == {(where, 1), (where, 2)}
    assert without_leaks(docs, benchmark.filter("item_id = 3")).count() == docs.count()


def test_long_and_short_items_leak(spark):
    # Made-up prose in which an item's eight rarest words stand far apart.
    rng = random.Random(8)
    item = [f"w{rng.randrange(300)}" for _ in range(800)]
    for k in range(8):
        item[k * 100 + 50] = f"rare{k}"
    common = " ".join(f"w{i}" for i in range(300))
    docs = spark.createDataFrame([(1, "start " + " ".join(item) + " end"), (2, "say Blue moon  rising now"), (3, "blue moon"),
                                  (4, "rising")] + [(i, common) for i in range(10, 30)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "blue moon rising"), (3, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in leaked_passages(docs, benchmark).collect()} == {(1, 1), (2, 2)}


def test_leaks_without_the_rarest_words(spark):
    # Made-up prose: copies of an item in which its ten rarest words, or all but half of it and its answer, are replaced.
    rng = random.Random(9)
    item = [f"w{rng.randrange(300)}" for _ in range(40)]
    item[2:32:3] = [f"rare{k}" for k in range(10)]
    reworded = [f"new{k}" if w.startswith("rare") else w for k, w in enumerate(item)]
    half = [f"new{k}" if w.startswith("rare") or k % 3 == 0 and k < 30 else w for k, w in enumerate(item)]
    less = [f"new{k}" if w.startswith("rare") or k in (0, 1, 3) else w for k, w in enumerate(item)]
    other = lambda n: [f"v{rng.randrange(300)}" for _ in range(n)]
    common = " ".join(f"w{i}" for i in range(300))
    texts = {1: other(500) + reworded + other(77), 2: reworded, 3: other(90) + half + other(9), 4: other(90) + less[:-1] + other(90),
             5: reworded[:20] + other(300) + reworded[20:]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] + [(i, common) for i in range(10, 30)],
                                 "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r["doc_id"]: (r["covered"], r["answer"]) for r in leaked_passages(docs, benchmark).collect()}
    assert got == {1: (0.75, True), 2: (0.75, True), 3: (0.5, True)}


def test_further_columns_keep_their_names_and_values(spark):
    # Made-up texts: a password, a phone number and prose, with columns named like those that joins could need.
    names = ["_id", "_key", "_text_key", "_copy", "_times", "_finish", "_spans", "_secrets", "_source", "text_key", "rest",
             "c0", "kept", "words", "part"]
    rng = random.Random(6)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(30))
    rows = [(i, f"{prose()} password = hunter{i}x! call +44 20 7946 095{i}", "web", *[f"{n}{i}" for n in names]) for i in range(6)]
    docs = spark.createDataFrame(rows, ", ".join(f"`{c}` string" if c != "doc_id" else "doc_id long"
                                                 for c in ("doc_id", "text", "source", *names)))
    benchmark = spark.createDataFrame([(1, prose())], "item_id long, text string")
    for out in (without_near_duplicates(docs), without_leaks(docs, benchmark), without_secrets(docs),
                without_personal_data(docs), mixed_documents(docs).drop("finish")):
        assert out.columns == docs.columns
        got = {tuple(r)[2:] for r in out.collect()}
        assert got == {r[2:] for r in rows}


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    item = spark.createDataFrame([(1, "one two three four five six seven eight nine")], "item_id long, text string")
    for out in (near_duplicates(docs), without_near_duplicates(docs), leaked_passages(docs, item), without_leaks(docs, benchmark),
                find_secrets(docs), personal_data(docs), mix_sources(docs), mixed_documents(docs), shortened_texts(docs)):
        assert out.count() == 0
