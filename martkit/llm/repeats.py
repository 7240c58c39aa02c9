"""Remove passages of 100 bytes or more that an earlier document (or the same one, earlier) already has.

A suffix array decides which strings are equal. One over the whole corpus would have to move a rank and a
place for every byte of text, more than ten times the text's size, so it is built only where it is needed.
Every 100-byte string is assigned to an anchor inside it: the 32-byte piece with the smallest hash. Equal
strings have equal anchors, so each run of neighbouring strings with one anchor can be judged as a whole: a
run whose surroundings occurred earlier is repeated altogether, and a run whose anchor occurs nowhere else in
other surroundings is new altogether. The runs in between, near the ends of repeated passages and around
edits, go with their text to the task of their anchor, which sorts their suffixes (see ``suffixes``).

Repeats inside a task's own input are settled before the shuffle, so a passage that many documents share
doesn't pile up. Anchors that even so are too frequent for one task are dealt out by what surrounds them, and
their strings are compared by hash, each wherever its hash leads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.suffixes import equal_strings
from martkit.llm.words import chunks, mixed, power_tables
from martkit.session import new_run_dir

GRAM = 32
BUCKET_BYTES = 32 << 20
#: An anchor with more runs than this, or than one in a million of all, is too frequent for one task.
BUSY_RUNS = 100_000
_COUNTED = 16
#: Sorting suffixes takes more memory than comparing runs, so its buckets are smaller by this factor.
FINER = 4
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


class _Hashes:
    """Hash of any stretch of ``data`` from running sums."""

    def __init__(self, data: np.ndarray):
        up, self.back = power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: text, first and last start, anchor and surroundings as hashes."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = _Hashes(data)
    grams = np.arange(len(data) - GRAM + 1)
    anchor = hashes.of(grams, grams + GRAM)
    least = (anchor & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)
    width, span = length - GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    room = np.repeat(bounds[1:] - length, np.diff(bounds))[:len(place)]
    at = np.flatnonzero(np.arange(len(place)) <= room)
    if not len(at):
        return _runs(data[:0], bounds[:1], length)
    head = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(place[at]) != 0)))
    first, last = at[head], at[np.append(head[1:], len(at)) - 1]
    offset = place[first] - first
    around = hashes.of(first, last + length) ^ mixed((offset * (length + 1) + last - first + 1).astype(np.uint64))
    return np.searchsorted(bounds, first, "right") - 1, first, last, anchor[place[first]], around


def has_earlier(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether the same hash stands at a smaller (document, start)."""
    order = np.lexsort((starts, docs, hashes))
    h, d, s = hashes[order], docs[order], starts[order]
    head = np.flatnonzero(np.append(True, h[1:] != h[:-1])) if len(h) else np.zeros(0, int)
    lead = np.repeat(head, np.diff(np.append(head, len(h))))
    out = np.zeros(len(h), bool)
    out[order] = (d != d[lead]) | (s != s[lead])
    return out


_SENT = "bucket int, part long, settled boolean, hashes binary, groups binary, texts binary, starts binary, more binary, " \
        "owners binary, stretches binary"
_FOUND = "part long, texts binary, contested binary, starts binary, ends binary, groups binary"
_NO_ID = np.iinfo(np.int64).min


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _owners(part: pa.RecordBatch) -> tuple[np.ndarray, int]:
    """Id and key of each text of a part, and a key of the part itself."""
    owners = np.stack([part.column(0).fill_null(_NO_ID).to_numpy(), part.column(1).to_numpy()])
    all_of = mixed(owners.ravel().view(np.uint64) + np.arange(owners.size, dtype=np.uint64)).sum(dtype=np.uint64)
    return owners, int(all_of.view(np.int64))


def _send(buckets: int, part: pa.RecordBatch, texts: np.ndarray, starts: np.ndarray, hashes: np.ndarray,
          groups: np.ndarray | None = None, more: np.ndarray | None = None) -> pa.RecordBatch:
    """Deal records to buckets by group (or hash); what repeats an earlier record of this part is settled already.

    Group 0 stands for all busy anchors and is dealt by hash. ``more`` is how many strings follow the first
    of a run.
    """
    owners, name = _owners(part)
    again = has_earlier(hashes, owners[0][texts], starts)
    by = hashes if groups is None else np.where(groups == 0, hashes, groups)
    to = np.where(again, buckets, (by >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(to[order]) != 0))[:len(order)]
    rows = []
    for a, z in zip(cuts, np.append(cuts[1:], len(order))):
        at = order[a:z]
        b = to[at[0]]
        settled = b == buckets
        used, text = np.unique(texts[at], return_inverse=True)
        rows.append((int(owners[1, 0] % buckets if settled else b), name, settled, b"" if settled else hashes[at].tobytes(),
                     b"" if settled or groups is None else groups[at].astype(np.uint32).tobytes(),
                     text.astype(np.int32).tobytes(), starts[at].astype(np.int32).tobytes(),
                     b"" if more is None else more[at].astype(np.uint16).tobytes(), owners[:, used].tobytes(), None))
    return _batch(rows, _SENT)


def _read(held: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in held.column(name).to_pylist()]


def _texts(held: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Id and key of each record's text, and where each row's records begin."""
    owners = [x.reshape(2, -1) for x in _read(held, "owners", np.int64)]
    texts = _read(held, "texts", np.int32)
    ids, keys = (np.concatenate([x[k][t] for x, t in zip(owners, texts)]) for k in (0, 1))
    return ids, keys, np.cumsum([0, *map(len, texts)])


def _resolve(held: pa.Table) -> pa.Table:
    """For the records of one bucket: which are repeated, and which of the runs share an anchor with different ones."""
    held = held.sort_by("settled")
    hashes, groups, starts, more = (np.concatenate(_read(held, name, kind)) for name, kind in (
        ("hashes", np.uint64), ("groups", np.uint32), ("starts", np.int32), ("more", np.uint16)))
    ends = starts + more if len(more) else starts
    ids, keys, cuts = _texts(held)
    n = len(hashes)
    repeated = np.append(has_earlier(hashes, ids[:n], starts[:n]), np.ones(len(ids) - n, bool))
    contested = np.zeros(len(ids), bool)
    at = np.flatnonzero(~repeated[:n]) if len(groups) else np.zeros(0, int)
    if len(at):
        at = at[np.argsort(groups[at], kind="stable")]
        head = np.flatnonzero(np.append(True, groups[at][1:] != groups[at][:-1]))
        differ = np.minimum.reduceat(hashes[at], head) != np.maximum.reduceat(hashes[at], head)
        contested[at[np.repeat(differ | (groups[at][head] == 0), np.diff(np.append(head, len(at))))]] = True
    rows = []
    for name, a, b in zip(held.column("part").to_pylist(), cuts[:-1], cuts[1:]):
        at = a + np.flatnonzero(repeated[a:b] | contested[a:b])
        rows.append((name, keys[at].tobytes(), contested[at].tobytes(), starts[at].tobytes(),
                     ends[at].astype(np.int32).tobytes(), groups[at[contested[at]]].tobytes()))
    return pa.Table.from_batches([_batch(rows, _FOUND)])


def _sort_stretches(held: pa.Table, length: int) -> pa.Table:
    """Which strings of one bucket's contested runs are repeated, by a suffix array over their text."""
    data, starts, more = (np.concatenate(_read(held, name, kind)) for name, kind in (
        ("stretches", np.uint8), ("starts", np.int32), ("more", np.uint16)))
    ids, keys, cuts = _texts(held)
    many = more.astype(np.int64) + 1
    run = np.repeat(np.arange(len(many)), many)
    step = np.arange(len(run)) - np.repeat(np.cumsum(many) - many, many)
    begin = np.cumsum(many + length - 1) - (many + length - 1)
    start = starts[run] + step
    again = np.flatnonzero(has_earlier(equal_strings(data, begin[run] + step, length), ids[run], start))
    head = np.flatnonzero(np.append(True, (np.diff(again) > 1) | (np.diff(run[again]) != 0)))[:len(again)]
    first, last = again[head], again[np.append(head[1:], len(again)) - 1] if len(again) else again
    edges = np.searchsorted(run[first], cuts)
    rows = [(name, keys[run[first[a:b]]].tobytes(), bytes(int(b - a)), start[first[a:b]].astype(np.int32).tobytes(),
             start[last[a:b]].astype(np.int32).tobytes(), b"")
            for name, a, b in zip(held.column("part").to_pylist(), edges[:-1], edges[1:]) if b > a]
    return pa.Table.from_batches([_batch(rows, _FOUND)])


def _by_text(key: tuple, held: pa.Table) -> pa.Table:
    """What all buckets found about one part's texts: a row for each text."""
    text, contested, starts, ends, groups = (np.concatenate(_read(held, name, kind)) for name, kind in (
        ("texts", np.int64), ("contested", bool), ("starts", np.int32), ("ends", np.int32), ("groups", np.int32)))
    group = np.zeros(len(text), np.int32)
    group[contested] = groups
    order = np.argsort(text, kind="stable")
    runs = np.stack([starts, ends, group], axis=1)[order]
    text, contested = text[order], contested[order]
    head = np.flatnonzero(np.append(True, text[1:] != text[:-1]))[:len(text)]
    rows = [(int(text[a]), runs[a:b, :2][~contested[a:b]].tobytes(), runs[a:b][contested[a:b]].tobytes())
            for a, b in zip(head, np.append(head[1:], len(text)))]
    return pa.Table.from_batches([_batch(rows, "at long, repeated binary, contested binary")])


def _busy_anchors(texts: DataFrame, length: int, size: int) -> np.ndarray:
    """Anchors too frequent for one task, estimated from a sixteenth of the texts.

    They are only dealt out differently, so the result doesn't depend on the estimate; there are at most some
    two million.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in chunks(batch):
                anchors, counts = np.unique(_runs(data, bounds, length)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts)], ["anchor", "n"])

    least = max(BUSY_RUNS, size // 50_000_000) / _COUNTED
    rows = texts.filter(F.pmod("at", F.lit(_COUNTED)) == 0).mapInArrow(count, "anchor long, n long") \
        .groupBy("anchor").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("anchor").toArrow()
    return np.sort(rows.column(0).to_numpy().view(np.uint64))


def _send_runs(buckets: int, length: int, busy: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in chunks(batch):
                text, first, last, anchor, around = _runs(data, bounds, length)
                groups = np.where(np.isin(anchor, busy), np.uint64(0), anchor)
                yield _send(buckets, part, text, first - bounds[text], around, groups, last - first)
    return run


def _spans(packed: bytes | None, width: int = 2) -> np.ndarray:
    return np.frombuffer(packed or b"", np.int32).reshape(-1, width).astype(np.int64)


def _steps(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """``many`` numbers from each ``first`` on."""
    return np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())


def _send_contested(buckets: int, length: int):
    """The text of contested runs, by anchor; of busy anchors' runs every single string, by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in chunks(batch):
                runs = [_spans(x, 3) for x in part.column(3).to_pylist()]
                text = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
                first, last, group = np.concatenate(runs).T
                single = group == 0
                if single.any():
                    many = (last - first + 1)[single]
                    start, of = _steps(first[single], many), np.repeat(text[single], many)
                    yield _send(buckets, part, of, start, _Hashes(data).of(start + bounds[of], start + bounds[of] + length))
                owners, name = _owners(part)
                to = buckets + group.astype(np.uint32) % (FINER * buckets)
                order = np.flatnonzero(~single)
                order = order[np.argsort(to[order], kind="stable")]
                cuts = np.flatnonzero(np.append(True, np.diff(to[order]) != 0))[:len(order)]
                rows = []
                for a, b in zip(cuts, np.append(cuts[1:], len(order))):
                    at = order[a:b]
                    used, own = np.unique(text[at], return_inverse=True)
                    more = last[at] - first[at]
                    rows.append((int(to[at[0]]), name, False, b"", b"", own.astype(np.int32).tobytes(),
                                 first[at].astype(np.int32).tobytes(), more.astype(np.uint16).tobytes(),
                                 owners[:, used].tobytes(), data[_steps(first[at] + bounds[text[at]], more + length)].tobytes()))
                yield _batch(rows, _SENT)
    return run


def _cut(length: int):
    """What is left of each text without the bytes that repeated strings cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in chunks(batch):
                rows = []
                for i, (runs, strings) in enumerate(zip(part.column(3).to_pylist(), part.column(4).to_pylist())):
                    text = data[bounds[i]:bounds[i + 1]]
                    spans = np.concatenate([_spans(runs), _spans(strings)])
                    depth = np.zeros(len(text) + 1, np.int64)
                    np.add.at(depth, spans[:, 0], 1)
                    np.add.at(depth, spans[:, 1] + length, -1)
                    gone = np.cumsum(depth)[:-1] > 0
                    begins = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                    rows.append((part.column(1)[i].as_py(), int(gone.sum()), begins, text[~gone].tobytes()))
                yield _batch(rows, "at long, n_removed long, n_spans long, kept binary")
    return run


def shortened_texts(docs: DataFrame, *, length: int = 100) -> DataFrame:
    """The texts that lose bytes when every ``length``-byte string that started earlier is removed.

    Earlier is a smaller ``doc_id``, or a smaller place in the same document; texts are judged as they came
    in. Returns ``at, n_removed, n_spans, kept`` for each row of ``docs`` (``doc_id``, ``text``) that repeats
    anything or may do so: ``at`` is xxhash64 of its id and text, ``kept`` holds the remaining UTF-8 bytes,
    which can begin or end inside a character, and ``n_spans`` counts the removed stretches. NULL and
    shorter texts stay as they are. A NULL id comes before all others; rows with one id are one document, so
    equal rows don't remove each other. Further columns are ignored.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("at"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-size // BUCKET_BYTES) or 1

    def judge(key: tuple, held: pa.Table) -> pa.Table:
        return _resolve(held) if held.column("stretches")[0].as_py() is None else _sort_stretches(held, length)

    def found(sent: DataFrame) -> DataFrame:
        return sent.groupBy("bucket").applyInArrow(judge, _FOUND).groupBy("part") \
            .applyInArrow(_by_text, "at long, repeated binary, contested binary") \
            .groupBy("at").agg(F.first("repeated").alias("repeated"), F.first("contested").alias("contested"))

    stored = f"{new_run_dir(spark, 'repeats')}/runs"
    found(texts.mapInArrow(_send_runs(buckets, length, _busy_anchors(texts, length, size)), _SENT)).write.parquet(stored)
    # Texts are shuffled once: both uses of this join share its exchange, and the second join keeps its partitioning.
    marked = texts.join(spark.read.parquet(stored), "at")
    contested = marked.filter("octet_length(contested) > 0").select("doc_id", "at", "text", "contested")
    strings = found(contested.mapInArrow(_send_contested(buckets, length), _SENT))
    return marked.join(strings.select("at", F.col("repeated").alias("strings")), "at", "left") \
        .select("doc_id", "at", "text", "repeated", "strings") \
        .mapInArrow(_cut(length), "at long, n_removed long, n_spans long, kept binary")


def repeated_bytes_job(spark: SparkSession, source: str) -> DataFrame:
    """How much of every document repeats earlier passages of 100 bytes, and a digest of what remains."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("at"), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text.cast("binary"), 256).alias("whole_sha256"))
    short = shortened_texts(docs).select("at", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")).distinct()
    return whole.join(short, "at", "left").select(
        "doc_id", "n_bytes", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_removed", "n_spans")),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
