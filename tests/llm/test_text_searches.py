"""License templates, spelling variants and conversation trees against brute force on made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from martkit.llm import conversation_tree, spelling
from martkit.llm.conversation_tree import numbered_turns, prefix_tree
from martkit.llm.licenses import TEXTS, Automaton, find_licenses, license_findings_job
from martkit.llm.spelling import spelling_variants, word_counts

DOCS = "doc_id long, text string, n_words string, _key long"


def filled(template, optional, names):
    """The template's wording with its optional words or without them, and made-up names in its regions."""
    while "[[" in template:
        template = re.sub(r"\[\[((?:(?!\[\[|\]\]).)*)\]\]", r"\1" if optional else "", template)
    return re.sub(r"\{(\d+)-\d+\}", lambda m: " ".join(names[:int(m[1])]), template)


@pytest.mark.parametrize("name", sorted(TEXTS))
def test_license_texts_match_only_with_all_mandatory_words(spark, name):
    label, template = TEXTS[name]
    whole = [filled(template, optional, ["Acme", "Ltd"]) for optional in (True, False)]
    damaged = [re.sub(r" \S+$", "", whole[1]), whole[1].replace(whole[1].split()[1], "other", 1)]
    texts = [f"Intro, {whole[0].upper()}; end", whole[1].replace(" ", ",\n"), *damaged]
    rows = find_licenses(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS), {name: (label, template)}).collect()
    spans = [[(x["label"], x["first"], x["last"]) for x in r["licenses"]] for r in sorted(rows)]
    assert spans == [[(label, 1, len(whole[0].split()))], [(label, 0, len(whole[1].split()) - 1)], [], []]


def test_license_places_match_a_word_list(spark, workdir):
    rng = random.Random(2)
    words = ["MIT", "license", "Apache", "general", "public", "x", "é", "License2"]
    texts = [" ".join(rng.choice(words) for _ in range(n)) for n in (0, 1, 2, 9, 40, 40, 5000)] + [None, "mit\tLICENSE"]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(1, texts[1], "x", 1)], DOCS)
    table.write.parquet(f"{workdir}/documents.parquet")
    got = license_findings_job(spark, workdir).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        held = (texts[r["doc_id"]] or "").lower().split()
        at = [(i, name) for i in range(len(held)) for name, phrase in
              (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
              if held[i:i + len(phrase.split())] == phrase.split()]
        labels = ",".join(sorted({name for _, name in at}))
        assert tuple(r)[1:7] == (len(held), len(at), min(at)[0] if at else None, max(at)[0] if at else None, labels, labels)
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(at)


def test_templates_must_start_with_mandatory_words():
    for template in ("word", "one {0-2}", "[[one]] two three", "one two [[three", "one two-three"):
        with pytest.raises((ValueError, IndexError)):
            Automaton(template)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choice("abé") for _ in range(n)) for n in [*range(1, 9)] * 12] + ["ab" * 900, "a" * 50]
    counts = Counter()
    for stem in stems:
        counts[stem] += rng.randint(1, 40)
        i = rng.randrange(len(stem))
        for other in (stem[:i] + stem[i + 1:], stem[:i] + "c" + stem[i:], stem[:i] + "b" + stem[i + 1:]):
            if other:
                counts[other] += rng.randint(1, 9)
    rows = [(w, n, 1) for w, n in counts.items()] + [(None, 3, 1), ("abab", None, 1), ("aaaaa", 2, 1)]
    counts["aaaaa"] += 2
    got = {r["word"]: r for r in spelling_variants(spark.createDataFrame(rows, "word string, n long, size int")).collect()}
    assert got.keys() == counts.keys()
    near = {w: [u for u in counts if abs(len(u) - len(w)) < 2 and one_edit(w, u)] for w in counts}
    forms = {w: min(us, key=lambda u: (-counts[u], u)) for w, us in near.items() if us}
    forms = {w: u for w, u in forms.items() if counts[u] >= 2 * counts[w]}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        assert tuple(got[word]) == (word, form, root, n, len(near[word]), counts[form] if form else None)


def test_word_counts_take_whole_runs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 1)
    texts = ["Hello hello,HELLO wörld", None, "", "ÀÉÀÉÀ Àéàéà hello1abc", "wörld_wörld " + "long " * 3]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    assert {tuple(r) for r in word_counts(docs, min_count=1).collect()} == {
        ("hello", 4), ("wörld", 3), ("ÀÉÀÉÀ", 1), ("Àéàéà", 1)}
    assert word_counts(docs).count() == 2


def tree(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in filter(None, members):
        children[node[:-1]].add(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                 len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("cells", [8, 1 << 20])
def test_conversation_tree_matches_a_dictionary(spark, cells, monkeypatch):
    monkeypatch.setattr(conversation_tree, "IDS_PER_BLOCK", 3)
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "", "bot"]), rng.choice(["hi", "é", "", "bye now"]))
    conversations = {c: [turn() for _ in range(rng.randint(1, 5))] for c in range(-20, 60)}
    conversations |= {c: conversations[0] for c in range(60, 90)} | {90: [turn() for _ in range(300)]}
    rows = [(c, i or None, r or None, t or None, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "hi", "x", 1)],
                                  "conv_id long, turn long, role string, text string, place string, _pos long")
    conversations |= {200: [], 201: []}
    more = spark.createDataFrame([(200,), (201,), (5,), (None,)], "conv_id long")
    got = [tuple(r) for r in prefix_tree(numbered_turns(table), more, most_cells=cells).collect()]
    assert len(got) == len(set(got)) and set(got) == tree(conversations)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert find_licenses(docs).count() == word_counts(docs).count() == spelling_variants(word_counts(docs)).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree(numbered_turns(turns)).count() == 0
