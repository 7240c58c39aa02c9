"""Personal data in documents: recognisable values, and the words near them that give them away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. A word beside such a value
can reveal it even after it is removed: a name that mostly stands with phone numbers tells whose number it
was. How strongly is estimated from the whole corpus, over all values of a kind, as most values occur once: a
word discloses a kind when more than ``disclosure`` of the documents that hold the word hold it next to such a
value. The share is smoothed as if the word had one more surroundings, without a value; copies of one passage
are one surroundings, so a single passage never convicts a word at the default of a half. Such words are
reported, and removed, with the value. Labels that mostly introduce values ("tel.") are among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import md5
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.rows import packed, unpacked
from martkit.llm.words import chunks, word_hashes
from martkit.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
REVEALING = "term"
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NOT_DIGIT = re.compile(r"[^0-9]")
_SKETCH_BITS = 23
_FIRST_LOOK = 16
_HELD_COUNTS = 1_000_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    after = 0
    while (at := text.find("@", after)) >= 0:
        start = after + len(text[after:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        after = at + 1
        if domain:
            after = domain.end()
            yield start, after


def _luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each value, in code points, by kind and place."""
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    spans += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", m.start(), m.end()))
    if "+" in text:
        spans += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text)
                  if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def _number(text: str) -> int:
    return int.from_bytes(md5(text.encode()).digest()[:8], "little", signed=True)


def _words_before(text: str, end: int, reach: int) -> list[tuple[int, int]]:
    width = 40 * reach
    while True:
        words = [m.span() for m in _WORD.finditer(text, max(0, end - width), end)]
        if len(words) > reach or width >= end:  # the first word may be cut, the last ``reach`` are whole
            return words[-reach:]
        width *= 2


def _neighbours(text: str, spans: list[tuple[str, int, int]], reach: int) -> Iterator[dict]:
    """The words beside each value (not those that hold a value), with its kind and a number for the surroundings."""
    for kind, start, end in spans:
        before = _words_before(text, start, reach)
        after = [m.span() for m in islice(_WORD.finditer(text, end), reach)]
        words = [(a, b) for a, b in before + after if any(c.isalpha() for c in text[a:b])
                 and not any(a < e and s < b for _, s, e in spans)]
        surroundings = _number(" ".join(text[a:b] for a, b in words))
        for a, b in words:
            data = np.frombuffer(text[a:b].encode(), np.uint8)
            term = word_hashes(data, np.array([0, len(data)]))[0].view(np.int64)
            yield {"kind": KINDS.index(kind), "surroundings": surroundings, "term": int(term[0]), "a": a, "b": b}


def _scan(reach: int):
    near = pa.list_(pa.struct([("kind", pa.int32()), ("surroundings", pa.int64()), ("term", pa.int64()),
                               ("a", pa.int32()), ("b", pa.int32())]))
    span = pa.list_(pa.struct([("kind", pa.int32()), ("a", pa.int32()), ("b", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in chunks(batch):
                found = [personal_spans(t) if t else [] for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(2),
                    pa.array([[{"kind": KINDS.index(k), "a": a, "b": b} for k, a, b in s] for s in found], span),
                    pa.array([list(_neighbours(part.column(1)[i].as_py(), s, reach)) if s else []
                              for i, s in enumerate(found)], near)], ["doc_id", "row", "spans", "near"])
    return run


def _summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One count per name."""
    names, at = np.unique(np.concatenate([n for n, _ in counts]), return_inverse=True)
    return names, np.bincount(at, np.concatenate([c for _, c in counts]), len(names)).astype(np.int64)


def _documents_with(terms: DataFrame, docs: DataFrame) -> DataFrame:
    """``term, documents``: how many documents hold each of ``terms``.

    Words are first looked up in a fixed-size bit table of the terms, and each task adds its counts up, so few rows are
    shuffled.
    """
    bits = terms.select((F.pmod("term", F.lit(1 << _SKETCH_BITS))).alias("bit")).distinct() \
        .groupBy(F.shiftright("bit", 5).alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits")).collect()
    table = np.zeros(1 << _SKETCH_BITS - 5, np.uint32)
    for word, value in bits:
        table[word] = value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)
        held, size = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        for batch in batches:
            for _, data, bounds in chunks(batch):
                hashes, rows = word_hashes(data, bounds)
                hit = np.flatnonzero(wanted[(hashes & np.uint64((1 << _SKETCH_BITS) - 1)).astype(np.int64)])
                owner = np.searchsorted(rows, hit, "right")
                once = np.unique(np.stack([owner.astype(np.uint64), hashes[hit]]), axis=1)[1] if len(hit) else hashes[hit]
                held.append(np.unique(once, return_counts=True))
                size += len(held[-1][0])
                if size > _HELD_COUNTS:
                    held = [_summed(held)]
                    size = len(held[0][0])
                    if 2 * size > _HELD_COUNTS:
                        yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["term", "n"])
                        held, size = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        names, counts = _summed(held)
        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts)], ["term", "n"])

    return docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("documents")) \
        .join(terms, "term")


def personal_data(docs: DataFrame, *, reach: int = 4, disclosure: float = 0.5) -> DataFrame:
    """Where each document (``doc_id``, ``text``) holds personal data: one row per input row.

    Returns ``doc_id, text_key, spans``: ``spans`` lists ``kind, a, b`` (code points, end exclusive) by
    kind (``KINDS``, then ``term``) and place. A ``term`` is one of the ``reach`` words on either side of a
    value that discloses its kind (see the module). NULL and empty texts have no spans; rows with equal or NULL
    ids are handled one by one; further columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("row"))
    found = cut_lineage(rows.mapInArrow(_scan(reach), "doc_id long, row long, "
                                        "spans array<struct<kind:int,a:int,b:int>>, "
                                        "near array<struct<kind:int,surroundings:long,term:long,a:int,b:int>>"))
    near = found.filter("size(near) > 0").select("doc_id", "row", F.inline("near"))
    different = F.col("different") / (F.col("different") + 1)
    pairs = cut_lineage(near.groupBy("kind", "term").agg(
        F.count_distinct(F.xxhash64("doc_id", "row")).alias("together"), F.count_distinct("surroundings").alias("different"))
        .filter(different > disclosure))
    # A word can only pass if few enough documents hold it. Most words exceed that within a part of the documents
    # already, and need not be counted in the rest.
    terms = cut_lineage(pairs.groupBy("term").agg(F.max(F.col("together") * different / disclosure).alias("most")))
    part = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(_FIRST_LOOK)) == 0)
    common = _documents_with(terms, part).filter("documents >= most").select("term")
    counts = _documents_with(cut_lineage(terms.join(common, "term", "left_anti")), docs)
    revealing = pairs.join(counts, "term").filter(F.col("together") / F.col("documents") * different > disclosure) \
        .select("kind", "term")
    terms = near.join(revealing, ["kind", "term"]) \
        .groupBy(F.col("doc_id").alias("_id"), F.col("row").alias("_row")).agg(F.sort_array(F.collect_set(F.struct(
            F.lit(len(KINDS)).alias("kind"), "a", "b"))).alias("terms"))
    names = F.array(*map(F.lit, (*KINDS, REVEALING)))
    return found.join(terms, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("row") == F.col("_row")), "left") \
        .withColumn("spans", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", "terms"))) \
        .select("doc_id", F.col("row").alias("text_key"), F.transform("spans", lambda s: F.struct(
            F.element_at(names, s["kind"] + 1).alias("kind"), s["a"].alias("a"), s["b"].alias("b"))).alias("spans"))


def without_personal_data(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every value found by ``personal_data`` replaced by its kind, like ``<phone>``, and
    every revealing word removed. Overlapping finds are replaced as one, under the first one's kind."""
    found = personal_data(docs, **options).filter("size(spans) > 0") \
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans")).distinct()
    rows = packed(docs)
    masked = """aggregate(array_sort(_spans, (x, y) -> case when x.a != y.a then x.a - y.a else y.b - x.b end),
        named_struct('out', '', 'at', 0), (s, f) -> case when f.b <= s.at then s else named_struct(
            'out', concat(s.out, substring(text, s.at + 1, f.a - s.at),
                          case when f.a < s.at or f.kind = 'term' then '' else concat('<', f.kind, '>') end), 'at', f.b) end,
        s -> concat(s.out, substring(text, s.at + 1)))"""
    rows = rows.join(found, rows["doc_id"].eqNullSafe(found["_id"]) & (rows["text_key"] == found["_key"]), "left") \
        .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.expr(masked)))
    return unpacked(rows, docs.columns)


def personal_data_job(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the recognisable values, and all spans."""
    found = personal_data(spark.read.parquet(f"{source}/documents.parquet"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["a"], s["b"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(text(F.filter("spans", lambda s: s["kind"] != REVEALING)), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))
