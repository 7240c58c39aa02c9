"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

The words form two tries, one from their first letter on and one from their last. Each trie is a table of
edges ``node, label, child``; a node is named by the hash of its path, so no task needs more than its share.
Search states ``word, position, node, edits`` are joined with the edges level by level. One edit leaves
either the first or the second half of a word as it was, so a word enters each trie below the half that is
taken as unchanged, where few edges leave a node. A state that reaches the end of another word after
exactly one edit makes the two neighbours.

Labels hold one letter near the root and more further down, so even words of thousands of letters need few
levels, while the alphabet still bounds how many edges leave a node.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.sources.sinks import stage

LETTERS = "A-Za-zÀ-ÿ"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HELD_WORDS = 500_000


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return text.encode("utf-8", "surrogatepass").translate(LOWER).decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, *, text: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: runs of Latin letters in all texts, A-Z lower-cased, and how often each occurs.

    Runs shorter than ``min_letters`` or rarer than ``min_count`` are left out. NULL and empty texts hold none.
    """
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                              ["word", "n"])
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    held.update(run.findall(lower_ascii(value.as_py())))
                if len(held) > HELD_WORDS:
                    yield flushed()
                    held.clear()
        yield flushed()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")) \
        .filter(F.col("n") >= min_count)


def _walks(lengths: list[int]) -> list[tuple]:
    """``size, back, enter, steps`` for words of each length in both tries.

    ``enter`` is the depth where the search for their neighbours starts; ``steps`` are the depths where their own
    edges begin and end, as far up as a word of their length or one letter less may enter.
    """
    depths = [0]
    while depths[-1] <= max(lengths, default=0):
        depths.append(depths[-1] + (1 if depths[-1] < 4 else 2 + depths[-1] // 16))

    def enter(size: int, back: bool) -> int:
        front = max(d for d in depths if d <= size / 2)
        return max(d for d in depths if d <= size - front) if back else front

    return [(size, back, enter(size, back), [(a, b) for a, b in zip(depths, depths[1:])
                                             if min(enter(size, back), enter(max(size - 1, 0), back)) <= a < size])
            for size in lengths for back in (False, True)]


def _edges(paths: DataFrame) -> DataFrame:
    """``node, label, child`` of both tries; the last edge of a word has no child but the word and its count."""
    steps = paths.select("*", F.inline("steps")).select(
        _node("start").alias("node"), F.expr("substr(path, start + 1, stop - start)").alias("label"),
        F.when(F.col("stop") < F.col("size"), _node("stop")).alias("child"),
        F.when(F.col("stop") >= F.col("size"), F.struct("word", "n")).alias("end"))
    inner = steps.filter("end is null").groupBy("node", "label", "child").agg(F.first("end").alias("end"))
    return inner.unionByName(steps.filter("end is not null")).withColumn("first", F.substring("label", 1, 1))


def _node(depth: str) -> Column:
    """Name of the node that a path passes at a depth."""
    return F.xxhash64("back", F.expr(f"substr(path, 1, {depth})"))


def _advance(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Every state moved along every edge that leaves its node and costs at most the one edit it has.

    Only words of the same or one more letter are sought, and of two equally long ones the later in the alphabet,
    as the other word of a pair finds the rest.
    """
    size, label, rest, inner = F.length("label"), F.col("label"), F.col("rest"), F.col("end").isNull()
    same, shorter = F.expr("substr(rest, 1, length(label))"), F.expr("substr(rest, 1, length(label) - 1)")
    replaced = (label > same) & (F.length(same) == size) & (F.levenshtein(label, same, 1) == 1)
    inserted = (label != same) & (F.length(shorter) == size - 1) & (F.levenshtein(label, shorter, 1) == 1)
    ended = ((size > F.length("rest")) | (size == F.length("rest")) & (label > rest)) & (F.levenshtein(label, rest, 1) == 1)
    move = lambda when, letters, edits: F.when(when, F.struct(letters.alias("passed"), F.lit(edits).alias("edits")))
    moves = F.when(inner, F.array(move(label == same, size, 0), move(replaced, size, 1), move(inserted, size - 1, 1))) \
        .otherwise(F.array(move(ended, size, 1)))
    moved = ["word", "n", F.expr("substr(rest, passed + 1)").alias("rest"), F.col("child").alias("node"), "edits", "end"]
    whole = states.filter("edits = 0").drop("edits").join(edges.drop("first"), "node") \
        .select("word", "n", "rest", "child", "end", F.inline(moves)).filter("passed is not null").select(*moved)
    # After the edit a single edge can fit, so its first letter is part of the key.
    edited = states.filter("edits = 1").withColumn("first", F.substring("rest", 1, 1)).join(edges, ["node", "first"]) \
        .filter(F.when(inner, same == label).otherwise(rest == label)).withColumn("passed", size).select(*moved)
    return whole.union(edited).filter("end is not null or edits = 0 or rest != ''")


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every pair of distinct words one edit apart, once from each side at least.

    ``counts`` holds each ``word`` once with its count ``n``.
    """
    sizes = counts.withColumn("size", F.length("word"))
    lengths = [r[0] for r in sizes.select("size").distinct().collect()]
    walks = counts.sparkSession.createDataFrame(
        _walks(lengths), "size int, back boolean, enter int, steps array<struct<start: int, stop: int>>")
    paths = stage(sizes.join(F.broadcast(walks), "size")
                  .withColumn("path", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word"))))
    edges = stage(_edges(paths))
    states = paths.select("word", "n", F.expr("substr(path, enter + 1)").alias("rest"), _node("enter").alias("node"),
                          F.lit(0).alias("edits"))
    found = []
    while not states.isEmpty():
        moved = stage(_advance(states, edges))
        found.append(moved.filter("end is not null").select("word", "n", F.col("end.word").alias("near"),
                                                            F.col("end.n").alias("near_n")))
        states = moved.filter("end is null").drop("end")
    pairs = reduce(DataFrame.union, found, counts.selectExpr("word", "n", "word as near", "n as near_n").limit(0))
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that is reached by following ``form``; each pass doubles the steps taken."""
    roots, left = forms.select("word", F.col("form").alias("root")), True
    while left:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stage(roots.join(ahead, "root", "left")
                      .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        left = not roots.filter("moved").isEmpty()
        roots = roots.drop("moved")
    return roots


def spelling_variants(counts: DataFrame, *, times: float = 2) -> DataFrame:
    """Each word with the commoner word that it is probably a misspelling of.

    Returns one row per word of ``counts`` (``word, n``): ``form``, the most frequent word one edit away (ties: the
    first in code-point order) if it occurs at least ``times`` (above 1) as often, else NULL; ``root``, the last word
    reached by following forms, or the word itself; ``n``; ``n_near``, how many words are one edit away; ``form_n``.
    NULL words and counts are ignored and counts of a repeated word are added up; an empty table gives no rows.
    """
    if times <= 1:
        raise ValueError("times must be above 1, or forms could lead in circles")
    words = stage(counts.filter("word is not null and n is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")))
    best = near_words(words).groupBy("word", "n").agg(
        F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"), F.count_distinct("near").alias("n_near"))
    is_form = -F.col("best.rank") >= times * F.col("n")
    judged = stage(best.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                               F.when(is_form, -F.col("best.rank")).alias("form_n")))
    return words.join(judged, "word", "left").join(_roots(judged.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
