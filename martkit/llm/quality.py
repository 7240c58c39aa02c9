"""Document quality by gradient-boosted trees over statistics of the text.

The statistics (lengths, character classes, repetition) are computed on executors for every document.
The trees are grown on histograms of a bounded sample of labelled documents and kept as flat arrays,
one complete binary tree per row, so scoring walks all documents of a batch down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.words import chunks, word_hashes

STATISTICS = ("log_bytes", "log_words", "upper", "digits", "marks", "symbols", "line_ends", "word_bytes",
              "distinct_words", "repeated_neighbours", "most_frequent_word")
_BYTE = np.arange(256)
_CLASSES = np.stack([
    (_BYTE >= 65) & (_BYTE <= 90), (_BYTE >= 48) & (_BYTE <= 57), np.isin(_BYTE, list(b".,;:'-?()")),
    np.isin(_BYTE, list(b"!\"#$%&*+/<=>@[\\]^_`{|}~")), _BYTE == 10, np.isin(_BYTE, [9, 10, 11, 12, 13, 32])])


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; a text without bytes or words has zeros."""
    n = len(bounds) - 1
    hashes, rows = word_hashes(data, bounds)
    size, words = np.diff(bounds), np.diff(rows)
    out = np.zeros((n, len(STATISTICS)))
    counts = np.zeros((n, len(_CLASSES)))
    repeats, most = np.zeros(n), np.zeros(n)
    distinct = np.zeros(n)
    for i in range(n):
        if words[i]:
            counts[i] = _CLASSES @ np.bincount(data[bounds[i]:bounds[i + 1]], minlength=256)
            own = hashes[rows[i]:rows[i + 1]]
            repeats[i] = np.count_nonzero(own[1:] == own[:-1])
            own = np.sort(own)
            ends = np.flatnonzero(np.append(own[1:] != own[:-1], True))
            distinct[i], most[i] = len(ends), np.diff(ends, prepend=-1).max()
    per_byte, per_word = np.maximum(size, 1), np.maximum(words, 1)
    out[:, 0], out[:, 1] = np.log1p(size), np.log1p(words)
    out[:, 2:7] = counts[:, :5] / per_byte[:, None]
    out[:, 7] = np.where(words > 0, size - counts[:, 5], 0) / per_word
    out[:, 8], out[:, 9], out[:, 10] = distinct / per_word, repeats / per_word, most / per_word
    return out


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees as arrays: row ``t`` holds the inner nodes and the leaves of tree ``t``."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, *, trees: int = 60, depth: int = 3, bins: int = 64, rate: float = 0.2,
            ridge: float = 1.0) -> BoostedTrees:
        """Logistic boosting; without rows, or with one class only, every score is the (smoothed) share of 1."""
        share = (y.sum() + 1) / (len(y) + 2)
        start = float(np.log(share / (1 - share)))
        inner = 2 ** depth - 1
        feature = np.zeros((trees, inner), np.int64)
        threshold = np.full((trees, inner), np.inf)
        leaf = np.zeros((trees, inner + 1))
        if not 0 < y.sum() < len(y):
            return BoostedTrees(start, feature, threshold, leaf)
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)])
        raw = np.full(len(y), start)
        for t in range(trees):
            p = 1 / (1 + np.exp(-raw))
            slope, curve = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(depth):
                first, width = 2 ** level - 1, 2 ** level
                best = np.zeros(width)
                place = node - first
                for f in range(x.shape[1]):
                    at = place * bins + binned[f]
                    g, h = (np.bincount(at, w, width * bins).reshape(width, bins) for w in (slope, curve))
                    left_g, left_h = g.cumsum(1), h.cumsum(1)
                    all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                    gain = left_g ** 2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge) \
                        - all_g ** 2 / (all_h + ridge)
                    gain = gain[:, :len(cuts[f])]
                    if gain.shape[1]:
                        top = gain.argmax(1)
                        better = gain[np.arange(width), top] > best + 1e-9
                        best = np.where(better, gain[np.arange(width), top], best)
                        feature[t, first:first + width][better] = f
                        threshold[t, first:first + width][better] = cuts[f][top[better]]
                node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
            at = node - inner
            leaf[t] = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, curve, inner + 1) + ridge)
            raw += leaf[t, at]
        return BoostedTrees(start, feature, threshold, leaf)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        raw, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            raw += leaf[node - inner]
        return 1 / (1 + np.exp(-raw))


def _with_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, bounds in chunks(batch):
            x = text_statistics(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(list(x), pa.list_(pa.float64()))], ["label", "statistics"])


def fit_quality(docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000) -> BoostedTrees:
    """Trees that tell label 1 from 0 by the text's statistics.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1; NULLs are ignored, of several labels of a
    document the lowest counts). At most ``max_rows`` labelled documents, chosen by a hash of their
    id, are sent to the driver as statistics.
    """
    chosen = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id") \
        .agg(F.min("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    held = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text") \
        .mapInArrow(_with_statistics, "label int, statistics array<double>").orderBy(F.xxhash64("statistics")) \
        .limit(max_rows).toArrow()
    x = np.array(held["statistics"].to_pylist(), float).reshape(-1, len(STATISTICS))
    return BoostedTrees.fit(x, held["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: BoostedTrees, *, accept: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``accept`` on).

    Existing columns of these names are replaced. NULL and empty texts are scored like texts of length 0.
    """
    plain = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in chunks(batch):
                score = model.score(text_statistics(data, bounds))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(score), pa.array((score >= accept).astype(np.int32))],
                    [*part.schema.names, "score", "predicted"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema.fields)
    return plain.mapInArrow(run, f"{fields}, score double, predicted int")


def quality_scores_job(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents, chosen by id, is never learnt from."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_quality(docs, labels.filter(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
