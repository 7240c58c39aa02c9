"""Mix the sources of a corpus to target weights by weighted fair queueing.

Every copy of a document that may be taken gets a virtual finish time: the words its source has sent
by then, in shuffled order, over the source's target. Reading all copies by finish time interleaves
the sources in proportion to their targets at every point, and the budget is spent exactly when the
clock shows 1. Running sums are taken in two steps, within hash buckets of a source and over the
buckets' totals, so that a source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.rows import packed, unpacked
from martkit.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, copies: int) -> DataFrame:
    """``source, source_size, target``: words to take from each source.

    ``sizes`` has one row per source. Sources in code-point order, NULL last, get ``weights`` in turn.
    Together they get ``share`` of all words; a target stops at ``copies`` times its source's size and
    the excess goes to the others by weight. With the sources ordered by how soon they are used up, the
    words per unit of weight that use the whole budget are the highest level that any cut allows.
    """
    numbered = sizes.withColumn(
        "_n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) \
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                            (F.col("_n") % len(weights) + 1).cast("int"))) \
        .withColumn("_most", F.col("source_size") * float(copies))
    soonest = Window.orderBy(F.col("_most") / F.col("_weight"), "_n")
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    after = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) \
        / F.sum("_weight").over(after)
    levelled = numbered.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
    return levelled.select("source", "source_size", F.least(
        F.col("_most"), F.col("_level") * F.col("_weight")).alias("target"))


def _within(total: Column, half: Column, target: Column) -> Column:
    return (total - half <= target).cast("long")


def mix_sources(docs: DataFrame, *, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, copies: int = 2,
                seed: int = 11) -> DataFrame:
    """How often the mix takes each document (``doc_id``, ``source``, ``text``) and when.

    Returns ``doc_id, source, text_key, size, source_size, target, times, taken, finish``: ``size`` is
    the text's number of words (NULL: 0), ``times`` how many whole copies are taken (0 to ``copies``),
    ``taken`` their words and ``finish`` the first copy's virtual finish time. The last document of a
    source is taken when at least half of it fits, so a source misses its target by half a document at
    most. Texts without words, and every text of an empty corpus, are taken 0 times. Equal rows may
    swap places. Reruns give the same mix; further columns are ignored.
    """
    sized = cut_lineage(docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    buckets = max(1, round(sized.count() ** 0.5))
    targets = source_targets(totals, weights, share, copies)

    place = F.xxhash64("doc_id", "text_key", F.lit(seed))
    shuffled = sized.withColumn("_place", place) \
        .withColumn("_bucket", F.pmod(F.shiftright("_place", 20), F.lit(buckets)))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shuffled.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum")) \
        .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))) \
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))) \
        .select(F.col("source").alias("_source"), F.col("_bucket").alias("_b"), "_before", "source_size", "target")
    within = Window.partitionBy("source", "_bucket").orderBy("_place", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = shuffled.withColumn("_sent", F.sum("size").over(within)).join(
        offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
    sent = F.col("_sent") + F.col("_before")
    times = sum((_within(sent + F.col("source_size") * c, F.col("size") / 2, F.col("target"))
                 for c in range(copies)), F.lit(0))
    return queued.withColumn("times", F.when(F.col("size") > 0, times).otherwise(0).cast("int")).select(
        "doc_id", "source", "text_key", "size", "source_size", "target", "times",
        (F.col("size") * F.col("times")).alias("taken"),
        F.when(F.col("target") > 0, sent / F.col("target")).alias("finish"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` with every document as often as it is taken, ordered by virtual finish time.

    ``finish`` is added (an existing column of that name is replaced). Takes the options of ``mix_sources``.
    """
    plan = mix_sources(docs, **options).filter("times > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_key").alias("_key"),
        "times", "finish", (F.col("source_size") / F.col("target")).alias("_lap")) \
        .groupBy("_id", "_source", "_key").agg(F.max("times").alias("_times"), F.min("finish").alias("_finish"),
                                               F.first("_lap").alias("_lap"))
    docs = docs.drop("finish")
    rows = packed(docs).withColumn("source", F.col(f"rest.c{docs.columns.index('source')}"))
    mixed = rows.join(plan, rows["doc_id"].eqNullSafe(plan["_id"]) & rows["source"].eqNullSafe(plan["_source"])
                      & (rows["text_key"] == plan["_key"])) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_times") - 1))) \
        .withColumn("finish", F.col("_finish") + F.col("_copy") * F.col("_lap")) \
        .orderBy("finish")
    return unpacked(mixed, docs.columns, "finish")


def mixed_sources_job(spark: SparkSession, source: str) -> DataFrame:
    """Words that a mix of all documents takes from each: weights 3, 1, 2 in turn, half again as many words in all."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
