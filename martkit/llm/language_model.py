"""Score texts with a hierarchical Pitman-Yor language model trained on the corpus itself.

A word's probability has two factors: its class given the word before, and the word given its class and
the word before. Each frequent word is a class of its own; the others fall into classes by hash, as many as
the corpus needs for each to fit one task. Both factors are Pitman-Yor models: every previous word is a
restaurant whose customers are classes, and in every class a restaurant whose customers are words. Tables
are the customers of a parent restaurant, which the contexts dealt to one task share. Seating is sampled by
blocked Gibbs sweeps: the customers of one word in one restaurant leave together and sit down one after
another given everyone else. Probabilities are averaged over the sampled seatings.

So everything that a restaurant needs lies in one task. What follows a frequent word would overload one; it
takes few different classes, so it is counted where it is read, and only the counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.words import WordList, chunks, mixed, word_hashes
from martkit.session import new_run_dir

FREQUENT = 0.001
CLASS_TOKENS = 2_000_000
DISCOUNT, STRENGTH = 0.8, 1.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.6, 1.0
BURN_IN, SAMPLES = 2, 3
BLOCK = 1 << 18
END = mixed(np.array([0xE0D], np.uint64))[0]


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and one end per text; the word before each; the text it belongs to."""
    hashes, rows = word_hashes(data, bounds)
    words = np.diff(rows)
    owner = np.repeat(np.arange(len(words)), words)
    tokens = np.full(len(hashes) + len(words), END)
    tokens[np.arange(len(hashes)) + owner] = hashes
    before = np.append(END, tokens[:-1]) if len(tokens) else tokens
    return tokens, before, np.repeat(np.arange(len(words)), words + 1)


def _class_of(tokens: np.ndarray, frequent: WordList, classes: int) -> np.ndarray:
    """Hash class of each token, or ``classes`` plus its place among the frequent words."""
    out = ((tokens >> np.uint64(16)) % np.uint64(classes)).astype(np.int64)
    at, word = frequent.find(tokens)
    out[at] = classes + word
    return out


def _frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, bounds in chunks(batch):
            tokens = _tokens(data, bounds)[0]
            words, counts = np.unique(tokens, return_counts=True)
            often = counts >= FREQUENT * len(tokens)
            yield pa.RecordBatch.from_arrays(
                [pa.array([0, *words[often].view(np.int64)]), pa.array([len(tokens), *counts[often]]),
                 pa.array([True, *[False] * int(often.sum())])], ["word", "n", "everything"])


def _class_counts(frequent: WordList, classes: int):
    """How often each class follows each frequent word, and (in a last row) all other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, width = len(frequent.words), classes + len(frequent.words)
        counts = np.zeros((places + 1) * width, np.int64)
        for batch in batches:
            for _, data, bounds in chunks(batch):
                tokens, before, _ = _tokens(data, bounds)
                place = np.full(len(tokens), places)
                at, word = frequent.find(before)
                place[at] = word
                counts += np.bincount(place * width + _class_of(tokens, frequent, classes), minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["at", "n"])
    return run


def _deal_tokens(frequent: WordList, classes: int, table: np.ndarray):
    """Send each token to its class, and its class to the task of the word before.

    The classes that follow frequent words are scored here, from the restaurants that ``table`` fills.
    """
    in_class = table.sum(0)
    places, width = len(frequent.words), len(in_class)
    log_class = np.zeros((places, width))
    if places:
        log_class = np.log10(probabilities(np.tile(np.arange(width), places), np.repeat(np.arange(places), width),
                                           table[:-1].ravel(), 0, width)[1]).reshape(places, width)
    log_count = np.where(np.arange(width) < classes, 0, np.log10(in_class + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, data, bounds in chunks(batch):
                tokens, before, owner = _tokens(data, bounds)
                kind, after = (_class_of(x, frequent, classes) for x in (tokens, before))
                n = len(part)
                known = np.bincount(owner, (kind >= classes) & (in_class[kind] > 0), n)
                base = np.bincount(owner, log_count[kind], n)
                here = after >= classes
                score = np.bincount(owner[here], log_class[after[here] - classes, kind[here]], n)
                train = part.column(2).to_numpy(zero_copy_only=False)
                mark = (owner * 2 + train[owner]).astype(np.uint32)
                codes = kind.astype(np.min_scalar_type(width))
                contexts = (before >> np.uint64(32)).astype(np.uint32)
                length = np.bincount(owner, minlength=n)
                rows = [(chunk % classes, chunk, np.stack([length, known, base, score]).tobytes(), b"", b"")]
                for task, first, customers in ((kind, 0, tokens), (after, classes, codes)):
                    order = np.argsort(task, kind="stable")
                    ends = np.searchsorted(task[order], np.arange(classes + 1))
                    for c in np.flatnonzero(np.diff(ends)):
                        at = order[ends[c]:ends[c + 1]]
                        steps = np.diff(mark[at], prepend=np.uint32(0))
                        rows.append((first + c, chunk, customers[at].tobytes(), contexts[at].tobytes(),
                                     steps.astype(np.min_scalar_type(steps.max())).tobytes()))
                texts = [pa.array([x.to_pylist()] + [None] * (len(rows) - 1), pa.list_(x.type))
                         for x in (part.column(0), part.column(2))]
                kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([*(pa.array(x, t) for x, t in zip(zip(*rows), kinds)), *texts],
                                                 ["task", "chunk", "tokens", "contexts", "marks", "doc_ids", "train"])
                chunk += 1
    return run


def seat(n: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that ``n`` customers of one word take when a new table weighs ``fresh``.

    The first opens a table. From the 64th on, a sixteenth of those seated sit down at once.
    """
    tables = np.ones(len(n))
    active, seated = np.flatnonzero(n > 1), 1
    while len(active):
        group = max(1, seated // 64 * 4)
        coming = np.minimum(n[active] - seated, group).astype(np.int64)
        opens = fresh[active] / (fresh[active] + seated - discount * tables[active])
        tables[active] += rng.random(len(active)) < opens if group == 1 else rng.binomial(coming, opens)
        seated += group
        active = active[n[active] > seated]
    return tables


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values, and the place of each value among them, in less memory than ``np.unique`` takes."""
    order = np.argsort(values)
    values = values[order]
    first = np.append(True, values[1:] != values[:-1])
    values = values[first]
    place = np.empty(len(order), np.uint32)
    place[order] = np.cumsum(first, dtype=np.uint32) - np.uint32(1)
    return values, place


def probabilities(words: np.ndarray, contexts: np.ndarray, train: np.ndarray, seed: int,
                  outcomes: int | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """Training count of each token's word, its averaged probability given the context, and how many words were trained.

    ``train`` says how often each token counts. There are ``outcomes`` possible words; by default those that
    occur in training and one for all others. Where outcomes are given, the discount follows from how many
    pairs occur once and twice, as few outcomes repeat far more than words do.
    """
    rng = np.random.default_rng(seed)
    word = _distinct(words)[1]
    del words
    count = np.bincount(word, train)
    pairs = contexts.astype(np.uint64)
    pairs <<= np.uint64(32)
    pairs |= word
    del word, contexts
    cells, cell = _distinct(pairs)
    del pairs
    customers = np.bincount(cell, train, len(cells))
    context, own = cells >> np.uint64(32), (cells & np.uint64(0xFFFFFFFF)).astype(np.int64)
    place = np.cumsum(np.append(False, context[1:] != context[:-1]))
    del cells, context, train
    discount = DISCOUNT
    if outcomes:
        once, twice = np.count_nonzero(customers == 1), np.count_nonzero(customers == 2)
        discount = min(max(once / max(once + 2 * twice, 1), 0.05), DISCOUNT)
    size = place[-1] + 1
    total = np.bincount(place, customers, size)
    outcomes = outcomes or np.count_nonzero(count) + 1
    tables = (customers > 0).astype(float)
    several = np.flatnonzero(customers > 1)
    root = (count > 0).astype(float)
    mean = np.zeros(len(own))
    for sweep in range(BURN_IN + SAMPLES):
        guests = np.bincount(own, tables, len(count))
        parent = (guests - ROOT_DISCOUNT * root + (ROOT_STRENGTH + ROOT_DISCOUNT * root.sum()) / outcomes) \
            / (ROOT_STRENGTH + guests.sum())
        open_tables = np.bincount(place, tables, size)
        for a in range(0, len(own) if sweep >= BURN_IN else 0, BLOCK):
            at = slice(a, a + BLOCK)
            fresh = (STRENGTH + discount * open_tables[place[at]]) * parent[own[at]]
            mean[at] += (customers[at] - discount * tables[at] + fresh) / (STRENGTH + total[place[at]]) / SAMPLES
        fresh = (STRENGTH + discount * open_tables[place[several]]) * parent[own[several]]
        tables[several] = seat(customers[several], fresh, discount, rng)
        guests = np.bincount(own, tables, len(count))
        held = guests > 0
        fresh = np.full(held.sum(), (ROOT_STRENGTH + ROOT_DISCOUNT * root.sum()) / outcomes)
        root[held] = seat(guests[held], fresh, ROOT_DISCOUNT, rng)
    return count[own][cell], mean[cell], np.count_nonzero(count)


def _joined(parts: list[pa.Buffer], kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in parts])


def _marks(steps: pa.Buffer, contexts: int) -> np.ndarray:
    """Twice the text of each token, plus one if it is learnt from; ``contexts`` is the size of their 4-byte contexts."""
    return np.cumsum(np.frombuffer(steps, f"u{4 * steps.size // contexts}"), dtype=np.uint32)


def _score_task(classes: int, width: int):
    """Sums for each text of each chunk: over the words of one class, or the classes after one task's contexts.

    The batches are all rows of one task. They are let go before its restaurants are seated.
    """
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.int64())
    names = ["chunk", "texts", "sums", "doc_ids", "train", "types"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            task = batch.column("task")[0].as_py()
            texts = batch.filter(batch.column("doc_ids").is_valid())
            yield pa.RecordBatch.from_arrays(
                [texts.column("chunk"), pa.nulls(len(texts), pa.binary()), *map(texts.column, ("tokens", "doc_ids", "train")),
                 pa.array(np.zeros(len(texts), np.int64))], names)
            columns = [batch.column(c) for c in ("chunk", "tokens", "contexts", "marks")]
            held += [(columns[0][i].as_py(), *(c[i].as_buffer() for c in columns[1:]))
                     for i in np.flatnonzero(batch.column("doc_ids").is_null())]
            del batch, texts, columns
        if not held:
            return
        held.sort(key=lambda row: row[0])
        in_class = task < classes
        chunk, tokens, contexts, steps = zip(*held)
        words = [_joined(tokens, np.uint64 if in_class else np.min_scalar_type(width)), _joined(contexts, np.uint32)]
        marks = [_marks(x, c.size) for x, c in zip(steps, contexts)]
        del held, tokens, contexts, steps
        train = np.concatenate([(x & 1).astype(bool) for x in marks])
        count, p, types = probabilities(words.pop(0), words.pop(), train, task, None if in_class else width)
        types, a, out = types * in_class, 0, []
        for i, mark in enumerate(marks):
            b = a + len(mark)
            texts, owner = np.unique(mark >> 1, return_inverse=True)
            sums = [np.bincount(owner, w) for w in (
                np.zeros(b - a), in_class * (count[a:b] > 0), in_class * np.log10(count[a:b] + 1), np.log10(p[a:b]))]
            out.append((chunk[i], texts.tobytes(), np.stack(sums).tobytes(), None, None, types))
            a, types = b, 0
            if len(out) == 100 or b == len(p):
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)], names)
                out = []
    return run


def _add_up(key: tuple, held: pa.Table) -> pa.Table:
    ids, train = (next(x for x in held.column(c).to_pylist() if x is not None) for c in ("doc_ids", "train"))
    total = np.zeros((4, len(ids)))
    for texts, sums in zip(held.column("texts").to_pylist(), held.column("sums").to_pylist()):
        total[:, slice(None) if texts is None else np.frombuffer(texts, np.uint32)] += np.frombuffer(sums).reshape(4, -1)
    return pa.table([pa.array(ids, pa.int64()), pa.array(train), *map(pa.array, (*total[:2].astype(np.int64), *total[2:]))],
                    names=["doc_id", "train", "n_tokens", "n_known", "log_counts", "score"])


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``train`` holds.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, train, n_tokens, n_known,
    train_tokens, base_score, score``. Tokens are the words (A-Z as a-z) and one end; ``n_known`` of them
    occur in training texts, which have ``train_tokens`` in all. ``base_score`` is the score of a unigram
    model with one added to every count; ``10 ** (-score / n_tokens)`` is the text's perplexity. A NULL or
    empty text is its end alone. A NULL ``train`` counts as false. Without training texts all words are
    equally likely. Further columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language_model")
    rows = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    seen = rows.filter("train")
    often = seen.mapInArrow(_frequent_words, "word long, n long, everything boolean") \
        .groupBy("everything", "word").agg(F.sum("n").alias("n"))
    tokens = often.filter("everything").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = WordList(np.array([r["word"] for r in often.filter(~F.col("everything") & (
        F.col("n") >= FREQUENT * tokens)).select("word").collect()], np.int64).view(np.uint64))
    classes = -(-tokens // CLASS_TOKENS) or 1
    width = classes + len(frequent.words)
    table = np.zeros((len(frequent.words) + 1) * width, np.int64)
    for at, n in seen.mapInArrow(_class_counts(frequent, classes), "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        table[at] = n
    table = table.reshape(-1, width)

    dealt = rows.mapInArrow(
        _deal_tokens(frequent, classes, table),
        "task int, chunk long, tokens binary, contexts binary, marks binary, doc_ids array<long>, train array<boolean>")
    dealt.repartitionById(2 * classes, "task").mapInArrow(
        _score_task(classes, width), "chunk long, texts binary, sums binary, "
        "doc_ids array<long>, train array<boolean>, types long").write.parquet(folder)
    sums = spark.read.parquet(folder)
    types = (sums.agg(F.sum("types")).first()[0] or 0) + int(np.count_nonzero(table[:, classes:].sum(0)))
    scored = sums.groupBy("chunk").applyInArrow(
        _add_up, "doc_id long, train boolean, n_tokens long, n_known long, log_counts double, score double")
    unseen = float(np.log10(tokens + types + 1))
    return scored.select("doc_id", "train", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         (F.col("log_counts") - F.col("n_tokens") * unseen).alias("base_score"), "score")


def text_scores_job(spark: SparkSession, source: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents, chosen by id, is never learnt from."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
