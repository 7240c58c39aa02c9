"""Heavy hitters from one pass with bounded memory (mergeable Misra-Gries summaries).

Each task folds its Arrow batches into a summary of at most ``k`` counters:
the batch's exact counts are added to the counters, the (k+1)-th largest
counter value is subtracted from all of them, and counters that drop to zero
or below are removed. Summaries merge the same way, so the task summaries
are combined with one grouped sum and one more subtraction. A counter never
exceeds its item's true count and falls short of it by at most n / (k + 1)
for n rows, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest value, drop non-positive ones."""
    if len(counts) <= k:
        return counts
    threshold = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - threshold
    return reduced[reduced > 0]


def _summaries(key: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[key].dropna().value_counts()
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"item": summary.index.astype("int64"), "count": summary.values.astype("int64")})
    return summarize


def heavy_hitters(df: DataFrame, key: str, k: int = 2000) -> DataFrame:
    """``item, est_count`` for at most ``k`` items; est_count undercounts by at most n/(k+1)."""
    partial = df.select(F.col(key).cast("long").alias(key)).mapInPandas(
        _summaries(key, k), "item long, count long")
    summed = partial.groupBy("item").agg(F.sum("count").alias("count"))
    kth = summed.orderBy(F.col("count").desc()).limit(k + 1).agg(
        F.count(F.lit(1)).alias("n"), F.min("count").alias("c")).first()
    threshold = kth["c"] if kth["n"] > k else 0
    return summed.select("item", (F.col("count") - F.lit(threshold)).alias("est_count")) \
        .filter(F.col("est_count") > 0)


def top_items(df: DataFrame, key: str, top: int = 20, k: int = 2000, share: float = 0.01) -> DataFrame:
    """Every item that may hold more than ``share`` of all rows, however many; filled up to ``top`` items with the next ones."""
    rows = df.count()
    place = F.row_number().over(Window.orderBy(F.col("est_count").desc(), "item"))  # over k items at most
    return heavy_hitters(df, key, k).withColumn("place", place) \
        .filter((F.col("place") <= top) | (F.col("est_count") > rows * share - rows / (k + 1))).drop("place")
