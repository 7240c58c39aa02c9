"""License scan: find license wording by templates with optional and replaceable regions.

A template is text with markup. ``[[ ]]`` encloses words that may be missing; ``{2-5}`` stands for two to five
words of any kind, such as the holder's name. All other words are mandatory and must stand there exactly, in order;
case, punctuation and line breaks don't matter. Each template is compiled into an automaton over words. As it starts
with two mandatory words, whole batches are searched for such pairs at once, and the automaton reads on from there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.words import WordList, chunks, mixed, text_bytes, word_hashes

# Short phrases that name a license: label and wording.
PHRASES = {
    "mit phrase": ("mit", "mit license"),
    "apache phrase": ("apache", "apache license"),
    "gpl phrase": ("gpl", "general public license"),
}
# Notices and whole license texts: label and template.
TEXTS = {
    "creative commons short name": ("cc-by", "cc by [[nc]] [[nd]] [[sa]] {1-1} 0"),
    "creative commons name": ("cc-by", "creative commons attribution"),
    "mozilla name": ("mpl", "mozilla public license"),
    "lesser gpl name": ("lgpl", "gnu lesser general public license"),
    "affero gpl name": ("agpl", "gnu affero general public license"),
    "gpl notice": ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general "
                          "public license as published by the free software foundation"),
    "apache notice": ("apache", "you may not use this file except in compliance with the license [[you may obtain a "
                                "copy of the license at {1-12}]] unless required by applicable law or agreed to in "
                                "writing software distributed under the license is distributed on an as is basis"),
    "mit text": ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                        "associated documentation files the software to deal in the software without restriction "
                        "including without limitation the rights to use copy modify merge publish distribute sublicense "
                        "and or sell copies of the software and to permit persons to whom the software is furnished to "
                        "do so subject to the following conditions the above copyright notice and this permission "
                        "notice [[including the next paragraph]] shall be included in all copies or substantial "
                        "portions of the software the software is provided as is without warranty of any kind express "
                        "or implied including but not limited to the warranties of merchantability fitness for a "
                        "particular purpose and noninfringement in no event shall {1-20} be liable for any claim "
                        "damages or other liability"),
    "isc text": ("isc", "permission to use copy modify and [[or]] distribute this software for any purpose with or without "
                        "fee is hereby granted provided that the above copyright notice and this permission notice "
                        "appear in all copies"),
    "bsd text": ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                        "provided that the following conditions are met [[1]] redistributions of source code must retain "
                        "the above copyright notice this list of conditions and the following disclaimer [[2]] "
                        "redistributions in binary form must reproduce the above copyright notice this list of "
                        "conditions and the following disclaimer in the documentation and or other materials provided "
                        "with the distribution [[ [[3]] neither the name of {1-20} may be used to endorse or promote "
                        "products derived from this software without specific prior written permission]] this "
                        "software is provided by {1-20} as is"),
}
_MARKUP = re.compile(r"\[\[|\]\]|\{(\d+)-(\d+)\}|([^\s\[\]{}]+)")
# Words are runs of digits, letters and characters beyond ASCII; every other byte counts as a space.
_WORD_BYTES = np.arange(256, dtype=np.uint8)
_WORD_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def _hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(_WORD_BYTES[data], bounds)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return mixed(hashes[:-1] * np.uint64(3) + hashes[1:])


class Automaton:
    """Reads words from a template's start and tells where its wording ends.

    State i waits for ``words[i]`` (None: any word); ``skips`` are the states to which it may jump without reading.
    """

    def __init__(self, template: str):
        texts, skips, opened = [], defaultdict(list), []
        for part in _MARKUP.finditer(template):
            if part[0] == "[[":
                opened.append(len(texts))
            elif part[0] == "]]":
                skips[opened.pop()].append(len(texts))
            elif part[3]:
                texts.append(part[3])
            else:
                least, most = int(part[1]), int(part[2])
                for i in range(least, most):
                    skips[len(texts) + i].append(len(texts) + most)
                texts += [None] * most
        if opened or len(texts) < 2 or None in texts[:2] or skips.keys() & {0, 1}:
            raise ValueError(f"a template must start with two mandatory words and close its regions: {template[:40]}")
        words = text_bytes(pa.array([t or "" for t in texts]))
        starts, rows = _hashes(*words)
        if (np.diff(rows) != [t is not None for t in texts]).any():
            raise ValueError(f"a word of the template holds punctuation: {template[:40]}")
        self.words = [int(starts[a]) if t else None for a, t in zip(rows, texts)]
        self.key = _pairs(starts[:2])[0]
        self.reach = {}
        for state in range(len(texts), -1, -1):
            self.reach[state] = {state}.union(*(self.reach[s] for s in skips[state]))

    def end(self, words: np.ndarray) -> int:
        """How many of ``words`` the longest accepted wording at their start has; 0 if none is accepted."""
        active, accepted = self.reach[0], 0
        for n, word in enumerate(words[:len(self.words)].tolist(), 1):
            passed = [s for s in active if s < len(self.words) and self.words[s] in (None, word)]
            if not passed:
                break
            active = set().union(*(self.reach[s + 1] for s in passed))
            if len(self.words) in active:
                accepted = n
        return accepted


def find_licenses(docs: DataFrame, templates: Mapping[str, tuple[str, str]] = PHRASES | TEXTS) -> DataFrame:
    """``doc_id, n_words, licenses, score`` for every row of ``docs`` (``doc_id, text``).

    ``licenses`` lists each place where a template accepts: its ``name``, its ``label``, the ``first`` word and the
    ``last`` (counted from 0), in the order of the text. ``score`` is the share of words that belong to such a place, 0
    without words. NULL texts count as empty; repeated rows are judged each on its own; other columns are ignored.
    """
    automata = [(name, label, Automaton(text)) for name, (label, text) in templates.items()]
    by_key = defaultdict(list)
    for known in automata:
        by_key[int(known[2].key)].append(known)
    place = pa.struct([("name", pa.string()), ("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = WordList(np.array(list(by_key), np.uint64))
        for batch in batches:
            for rows, data, bounds in chunks(batch):
                hashes, ends = _hashes(data, bounds)
                found = [[] for _ in range(len(rows))]
                covered = np.zeros(len(hashes) + 1, np.int64)
                starts, which = keys.find(_pairs(hashes)) if len(hashes) > 1 else ([], [])
                for at, key in zip(starts, which):
                    row = int(np.searchsorted(ends, at, "right")) - 1
                    for name, label, automaton in by_key[int(keys.words[key])]:
                        if size := automaton.end(hashes[at:ends[row + 1]]):
                            found[row].append((name, label, int(at - ends[row]), int(at - ends[row]) + size - 1))
                            covered[at] += 1
                            covered[at + size] -= 1
                inside = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
                sizes = np.diff(ends)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes), pa.array(found, pa.list_(place)),
                     pa.array(np.diff(inside[ends]) / np.maximum(sizes, 1))], ["doc_id", "n_words", "licenses", "score"])

    return docs.select("doc_id", "text").mapInArrow(scan, (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "licenses array<struct<name: string, label: string, first: long, last: long>>, score double"))


def license_findings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its licenses by name alone and by all templates, and where it names them."""
    by_name = F.filter("licenses", lambda x: x["name"].isin(*PHRASES))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet")).withColumn("named", by_name).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named.first").alias("first_word"),
        F.array_max("named.first").alias("last_word"), labels(F.col("named")).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"), "score")
