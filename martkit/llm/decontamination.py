"""Find benchmark passages in documents by latent semantic retrieval, also when they are reworded.

The rarest words of each benchmark item, or of each passage of a long one, form the vocabulary.
Document passages that share several of them become TF-IDF vectors; a randomised range finder, summed over executors, gives the space in which these
passages vary most. Passages near an item in that space are candidates (a rotation inside the space, which
is all that the last step of the decomposition adds, does not change a cosine). A candidate is a leak when
the longest common subsequence of words covers most of the item, or half of it and the item's answer.
Retrieval can leave out a passage in which an item's rarest words were replaced. A second look therefore compares
every stretch of text that has as many of an item's words as a leak needs.
Items of a few words are no more than a phrase: they are leaks where they stand word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.llm.words import WordList, chunks, mixed, word_hashes
from martkit.session import new_run_dir

PASSAGE, STRIDE = 64, 32
RARE_WORDS, SHARED_WORDS, ANSWER_WORDS = 8, 3, 5
PHRASE = 8


def _document_counts(lookup: WordList):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(len(lookup.words), np.int64), 0
        for batch in batches:
            for part, data, bounds in chunks(batch):
                hashes, rows = word_hashes(data, bounds)
                at, word = lookup.find(hashes)
                pairs = np.unique((np.searchsorted(rows, at, "right") * len(counts)) + word)
                counts += np.bincount(pairs % max(len(counts), 1), minlength=len(counts))
                n += len(part)
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(counts)), -1]), pa.array([*counts, n])], ["word", "n"])
    return run


@dataclass
class _Part:
    """A few hundred items that are searched in one space."""

    asked: list[tuple]  # (item, word hashes)
    pieces: list[int]  # the item of each passage-sized piece
    rarest: list[np.ndarray]  # each piece's rarest words, as places in ``vocabulary``
    vocabulary: np.ndarray  # places in the list of all items' words
    weight: np.ndarray

    @classmethod
    def of(cls, asked: list[tuple], lookup: WordList, holds: np.ndarray, documents: int) -> _Part:
        # A passage of a document holds at least half the rare words of any copied piece of its own length.
        pieces = [(j, piece) for j, (_, h) in enumerate(asked) for piece in np.array_split(h, -(-len(h) // PASSAGE))]
        rarest = []
        for _, h in pieces:
            own = np.unique(lookup.find(h)[1])
            rarest.append(own[np.argsort(holds[own], kind="stable")[:RARE_WORDS]])
        vocabulary = np.unique(np.concatenate(rarest))
        return cls(asked, [j for j, _ in pieces], [np.searchsorted(vocabulary, r) for r in rarest], vocabulary,
                   np.log((documents + 1) / (holds[vocabulary] + 1)) + 0.01)

    def margins(self) -> np.ndarray:
        """Length of the longest item that each word of the vocabulary stands for."""
        out = np.zeros(len(self.vocabulary), np.int64)
        for j, words in zip(self.pieces, self.rarest):
            out[words] = np.maximum(out[words], len(self.asked[j][1]))
        return out


def _passages(lookup: WordList, parts: list[_Part]):
    """Passages that share enough words with a part, and the words around them to compare with its items."""
    uses = np.concatenate([np.stack([p.vocabulary, np.full(len(p.vocabulary), n), np.arange(len(p.vocabulary)), p.margins()])
                           for n, p in enumerate(parts)], axis=1)
    uses = uses[:, np.argsort(lookup.words[uses[0]], kind="stable")]
    known = WordList(np.unique(lookup.words[uses[0]]))
    first = np.searchsorted(lookup.words[uses[0]], known.words)
    times = np.diff(np.append(first, uses.shape[1]))
    _, use_part, use_word, margin = uses

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in chunks(batch):
                hashes, rows = word_hashes(data, bounds)
                at, word = known.find(hashes)
                n = times[word]
                use = np.repeat(first[word] - np.cumsum(n) + n, n) + np.arange(n.sum())
                at = np.repeat(at, n)
                owner = np.searchsorted(rows, at, "right") - 1
                step = (at - rows[owner]) // STRIDE
                # Each word lies in the passage that starts in its stride and in the one before.
                both = np.concatenate([np.stack([owner, s, use_part[use], use]) for s in (step, step - 1)], axis=1)
                both = np.unique(both[:, both[1] >= 0], axis=1)
                heads = np.flatnonzero(np.append(True, (both[:3, 1:] != both[:3, :-1]).any(0))) if both.size else []
                ends = np.append(heads[1:], both.shape[1]) if len(heads) else []
                ids, groups, words, near = [], [], [], []
                for a, b in zip(heads, ends):
                    if b - a >= SHARED_WORDS:
                        i, start, wide = both[0, a], rows[both[0, a]] + both[1, a] * STRIDE, margin[both[3, a:b]].max()
                        ids.append(i)
                        groups.append(both[2, a])
                        words.append(use_word[both[3, a:b]])
                        near.append(hashes[max(rows[i], start - wide):min(rows[i + 1], start + PASSAGE + wide)].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(ids, pa.int64())), pa.array(words, pa.list_(pa.int64())),
                     pa.array(near, pa.list_(pa.int64())), pa.array(groups, pa.int32())], ["doc_id", "words", "near", "part"])
    return run


def _run_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """One number for each run of ``words`` words."""
    runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        runs = mixed(runs + hashes[k:k + len(runs)])
    return runs


def _phrases(asked: list[tuple], kind: pa.DataType, names: list[str]):
    """Texts that hold a short item word for word."""
    by_length: dict[int, dict[int, list]] = {}
    for name, h in asked:
        by_length.setdefault(len(h), {}).setdefault(int(_run_hashes(h, len(h))[0]), []).append(name)
    lists = {n: WordList(np.array(list(runs), np.uint64)) for n, runs in by_length.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in chunks(batch):
                hashes, rows = word_hashes(data, bounds)
                hits = set()
                for n, listed in lists.items():
                    at, which = listed.find(_run_hashes(hashes, n))
                    owner = np.searchsorted(rows, at, "right") - 1
                    whole = at + n <= rows[owner + 1]
                    hits.update((i, name) for i, w in set(zip(owner[whole].tolist(), which[whole].tolist()))
                                for name in by_length[n][int(listed.words[w])])
                if hits:
                    owner, found = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(owner)), pa.array(found, kind), pa.array([1.0] * len(hits)),
                         pa.array([1.0] * len(hits)), pa.array([True] * len(hits))], names)
    return run


def _vectors(lists: list, weight: np.ndarray) -> np.ndarray:
    out = np.zeros((len(lists), len(weight)))
    for row, words in zip(out, lists):
        row[words] = weight[words]
    return out


def _common(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    best = np.zeros(len(text) + 1, np.int64)
    for word in item:
        best[1:] = np.maximum(best[1:], np.where(text == word, best[:-1] + 1, 0))
        best = np.maximum.accumulate(best)
    return int(best[-1])


def _needed(n: int, share: float) -> int:
    """Fewest of ``n`` words that make up ``share`` of them."""
    return max(int(np.searchsorted(np.arange(n + 1) / n, share)), 1)


def _stretches(asked: list[tuple], lookup: WordList, holds: np.ndarray, covered: float, with_answer: float,
               kind: pa.DataType, names: list[str]):
    """Leaks in any stretch of text, whichever of an item's words it keeps.

    A leak lacks at most ``n - needed`` of an item's ``n`` words. So of that many words and ``k`` more it has ``k``,
    also of the rarest ones; or it has every word of the answer. Only stretches that pass one of these tests are compared.
    """
    test, word, weight, least, fewest = [], [], [], [], min(covered, with_answer)
    for _, h in asked:
        own, needed = lookup.find(h)[1], _needed(len(h), covered)
        more = -(-needed // 4)
        rarest = own[np.argsort(holds[own], kind="stable")[:len(h) - needed + more]]
        for words, k in ((rarest, more), (own[-ANSWER_WORDS:], ANSWER_WORDS)):
            distinct, times = np.unique(words, return_counts=True)
            test.append(np.full(len(distinct), len(least)))
            word.append(distinct)
            weight.append(times)
            least.append(k)
    test, word, weight, least = *map(np.concatenate, (test, word, weight)), np.array(least)
    spans = np.array([PASSAGE + 2 * len(h) for _, h in asked])
    known = WordList(lookup.words[np.unique(word)])
    by_word = np.argsort(word, kind="stable")
    first = np.searchsorted(word[by_word], np.unique(word))
    times = np.diff(np.append(first, len(word)))

    def candidates(hashes: np.ndarray, rows: np.ndarray) -> set[tuple[int, int, int]]:
        """Row, item and first word of each stretch of two spans that passes a test."""
        at, found = known.find(hashes)
        n = times[found]
        use = by_word[np.repeat(first[found] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        at = np.repeat(at, n)
        owner, cell = np.searchsorted(rows, at, "right") - 1, at // spans[test[use] // 2]
        # Each word lies in the stretch that starts in its cell and in the one before.
        cells = len(hashes) // PASSAGE + 2
        place = owner * cells + cell + 1
        keys = np.sort(np.concatenate([place, place - 1]) * len(test) + np.tile(use, 2))
        keys = keys[np.diff(keys, prepend=-1) != 0]
        if not len(keys):
            return set()
        place, use = np.divmod(keys, len(test))
        heads = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(test[use]) != 0)))
        heads = heads[np.add.reduceat(weight[use], heads) >= least[test[use[heads]]]]
        (owner, cell), item = np.divmod(place[heads], cells), test[use[heads]] // 2
        return set(zip(owner.tolist(), item.tolist(), ((cell - 1) * spans[item]).tolist()))

    def held(item: np.ndarray, text: np.ndarray) -> tuple[float, bool] | None:
        text = text[np.isin(text, item)]
        share = _common(item, text) / len(item) if len(text) >= fewest * len(item) else 0
        if share < fewest:
            return None
        answer = _common(item[-ANSWER_WORDS:], text) == ANSWER_WORDS
        return (share, answer) if share >= covered or answer and share >= with_answer else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in chunks(batch):
                hashes, rows = word_hashes(data, bounds)
                hits = []
                for i, j, start in candidates(hashes, rows):
                    (name, item), span, top, end = asked[j], int(spans[j]), int(rows[i]), int(rows[i + 1])
                    a, b = max(start, top), min(start + 2 * span, end)
                    if np.isin(item, hashes[a:b]).mean() < fewest or not held(item, hashes[a:b]):
                        continue
                    # The same windows as around a passage, wherever the text stands among others.
                    for begin in range(top - len(item), end, STRIDE):
                        low, high = max(begin, top), min(begin + span, end)
                        if a <= low and high <= b and (found := held(item, hashes[low:high])):
                            hits.append((i, name, None, *found))
                if hits:
                    owner, found, *rest = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(owner)), pa.array(found, kind),
                         *(pa.array(x, t) for x, t in zip(rest, (pa.float64(), pa.float64(), pa.bool_())))], names)
    return run


def leaked_passages(docs: DataFrame, benchmark: DataFrame, *, rank: int = 256, items_per_part: int = 250,
                    near: float = 0.35, covered: float = 0.7, with_answer: float = 0.5) -> DataFrame:
    """``doc_id, item_id, cosine, covered, answer``: which items of ``benchmark`` each document holds.

    ``benchmark`` has ``item_id`` and ``text``; its last five words count as the answer. ``covered`` is the
    share of the item's words that the document has in order, within 64 words and twice the item's length.
    ``cosine`` is NULL for leaks that retrieval left out, as their nearest passage is not within ``near`` or shares too
    few rare words. The documents are read three times, or four times if there are short items, however many
    items there are; each task holds some 50 bytes for every word of the benchmark. ``items_per_part`` items share a space of ``rank`` dimensions. Items with fewer than eight
    words must occur word for word. Items without words are left out; documents with a NULL id are reported
    as NULL. Repeated rows give one row. Further columns are ignored.
    """
    spark, texts = docs.sparkSession, docs.select("doc_id", "text")
    items = benchmark.filter("text is not null").select("item_id", "text").distinct().orderBy("item_id", "text")
    schema = T.StructType([
        texts.schema["doc_id"], items.schema["item_id"], T.StructField("cosine", T.DoubleType()),
        T.StructField("covered", T.DoubleType()), T.StructField("answer", T.BooleanType())])
    listed = items.toArrow()
    kind = listed.schema.field(0).type
    every = [(name, h) for batch in listed.to_batches() for part, data, bounds in chunks(batch) for name, h in zip(
        part.column(0).to_pylist(), np.split(*(lambda h, rows: (h, rows[1:-1]))(*word_hashes(data, bounds)))) if len(h)]
    asked, short = [x for x in every if len(x[1]) >= PHRASE], [x for x in every if len(x[1]) < PHRASE]
    found = spark.createDataFrame([], schema)
    if short:
        found = found.union(texts.mapInArrow(_phrases(short, kind, schema.names), schema))
    if asked:
        lookup = WordList(np.unique(np.concatenate([h for _, h in asked])))
        counted = {r["word"]: r["n"] for r in texts.mapInArrow(_document_counts(lookup), "word long, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")).collect()}
        holds = np.array([counted.get(i, 0) for i in range(len(lookup.words))])
        parts = [_Part.of(asked[n:n + items_per_part], lookup, holds, counted.get(-1, 0))
                 for n in range(0, len(asked), items_per_part)]
        kept = T.StructType([texts.schema["doc_id"], *(T.StructField(c, T.ArrayType(T.LongType())) for c in ("words", "near")),
                             T.StructField("part", T.IntegerType())])
        stored = f"{new_run_dir(spark, 'decontamination')}/passages"
        slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
        texts.mapInArrow(_passages(lookup, parts), kept) \
            .repartition("part", F.pmod(F.xxhash64("doc_id", "words"), F.lit(slices))).write.partitionBy("part").parquet(stored)
        passages = spark.read.schema(kept).parquet(stored)
        for n, part in enumerate(parts):
            found = found.union(_search(passages.filter(F.col("part") == n).drop("part"), part, kind, rank, near, covered,
                                        with_answer, schema))
        found = found.union(texts.mapInArrow(_stretches(asked, lookup, holds, covered, with_answer, kind, schema.names), schema))
    return found.groupBy("doc_id", "item_id").agg(*(F.max(c).alias(c) for c in ("cosine", "covered", "answer")))


def _search(passages: DataFrame, part: _Part, kind: pa.DataType, rank: int, near: float, covered: float,
            with_answer: float, schema: T.StructType) -> DataFrame:
    """Leaks of the part's items among its passages."""
    asked, pieces, vocabulary, weight = part.asked, part.pieces, part.vocabulary, part.weight
    width = min(rank, len(vocabulary))
    probe = np.random.default_rng(3).standard_normal((len(vocabulary), width))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(probe)
        for batch in batches:
            for a in range(0, len(batch), 1000):
                x = _vectors(batch.column(0).slice(a, 1000).to_pylist(), weight)
                total += x.T @ (x @ probe)
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], ["word", "y"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for word, y in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[word] = sums.get(word, 0) + y.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()),
                                          pa.array(list(sums.values()), pa.list_(pa.float64()))], ["word", "y"])

    asked_vectors = _vectors(part.rarest, weight)
    sketch = asked_vectors.T @ (asked_vectors @ probe)
    kinds = "word long, y array<double>"
    sums = passages.select("words").mapInArrow(spread, kinds).repartition("word").mapInArrow(add_up, kinds).toArrow()
    if len(sums):
        sketch[sums.column(0).to_numpy()] += np.array(sums.column(1).to_pylist())
    space = np.linalg.qr(sketch)[0] if sketch.size else sketch
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    targets = unit(asked_vectors @ space)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 1000):
                some = batch.slice(a, 1000)
                cosine = unit(_vectors(some.column(1).to_pylist(), weight) @ space) @ targets.T
                hits = []
                for i, piece in zip(*np.nonzero(cosine >= near)):
                    j = pieces[piece]
                    item, text = asked[j][1], some.column(2)[int(i)].values.to_numpy().view(np.uint64)
                    share = _common(item, text) / len(item)
                    answer = _common(item[-ANSWER_WORDS:], text) == ANSWER_WORDS
                    if share >= covered or answer and share >= with_answer:
                        hits.append((i, asked[j][0], cosine[i, piece], share, answer))
                if hits:
                    rows, names, *rest = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [some.column(0).take(pa.array(rows)), pa.array(names, kind), *map(pa.array, rest)],
                        schema.names)

    return passages.mapInArrow(compare, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents in which ``leaked_passages`` finds a benchmark item."""
    leaks = leaked_passages(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def leaked_passages_job(spark: SparkSession, source: str) -> DataFrame:
    """Documents that hold passages of ``benchmark``, with the item and how much of it they hold."""
    return leaked_passages(spark.read.parquet(f"{source}/documents.parquet"),
                           spark.read.parquet(f"{source}/benchmark.parquet"))
