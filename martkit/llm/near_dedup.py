"""Near-duplicate documents by minhash with tensored bands, confirmed on full shingle sets.

A plain banding scheme needs its own minhashes for every table. Here each document gets two small
collections of keys, ``left`` and ``right``, and every pair (left key, right key) names a table's
bucket: 8 + 8 keys of 3 minhashes give 64 tables of 6 minhashes for the price of 48. The number of keys
follows from the similarity asked for: 8 a side for 0.85, 11 for 0.8. Two sets just that similar share no
bucket in one case of a thousand at most, more similar ones practically never.

Buckets only propose. Documents that buckets connect form a family; a family's full shingle sets are
compared exactly, block by block: first its leading block with every block, then every document that
is still outside the family's largest group with every block. So each pair that could join two groups
is compared, a family of any size is spread over many tasks, and no list of pairs is written.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.rows import packed, unpacked
from martkit.llm.words import chunks, mixed, shingle_sets
from martkit.operators.components import component_labels
from martkit.session import cut_lineage, new_run_dir

KEY_HASHES, MISSED = 3, 0.001
BLOCK_SETS, BLOCK_SHINGLES = 1000, 1 << 19
FAMILY_PARTS, FREQUENT = 64, 1000


def side_keys(percent: int) -> int:
    """Keys a side with which sets of that similarity share no bucket in a share ``MISSED`` of cases at most."""
    return max(1, ceil(log(MISSED / 2) / log(1 - min(percent / 100, 0.999) ** KEY_HASHES)))


def _signature(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The keys of both collections: each combines a few minhashes and its own place."""
    least = np.full(len(seeds), np.iinfo(np.uint64).max)
    for a in range(0, len(shingles), 4096):
        part = shingles[a:a + 4096, None] * seeds
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(0), out=least)
    keys = np.arange(len(seeds) // KEY_HASHES, dtype=np.uint64)
    for column in least.reshape(-1, KEY_HASHES).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    return int(mixed(np.array([mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _signatures(words: int, keys_each: int):
    seeds = mixed(np.arange(1, keys_each * KEY_HASHES + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in chunks(batch):
                sizes, ids, keys = [], [], []
                for s in shingle_sets(data, bounds, words):
                    sizes.append(len(s))
                    ids.append(_set_id(s) if len(s) else None)
                    keys.append(_signature(s, seeds) if len(s) else np.zeros(keys_each, np.int64))
                flat = pa.array(np.concatenate(keys))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, keys_each, dtype=np.int32)), flat)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), lists],
                    ["doc_id", "text_key", "n_shingles", "set_id", "keys"])
    return run


def _groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is linked with, directly or through others."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.flatnonzero(np.bincount(place, minlength=len(values)) > 1)
    column = np.full(len(values), -1)
    column[shared] = np.arange(len(shared))
    column, owner = column[place], np.repeat(np.arange(n), sizes)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((n, n), np.float32)
    width = 2048
    for a in range(0, len(shared), width):
        lo, hi = np.searchsorted(column, [a, a + width])
        table = np.zeros((n, min(width, len(shared) - a)), np.float32)
        table[owner[lo:hi], column[lo:hi] - a] = 1
        common += table @ table.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    group = np.full(n, -1)
    for i in range(n):
        if group[i] < 0:
            frontier = np.array([i])
            while len(frontier):
                group[frontier] = i
                frontier = np.flatnonzero(linked[frontier].any(0) & (group < 0))
    return group


def _confirm(words: int, percent: int):
    """Links within each block; rows arrive sorted by block."""

    def solve(held: list[tuple[int, np.ndarray]]) -> tuple[list[int], list[int]]:
        sets = dict(held)
        ids = list(sets)
        if len(ids) < 2:
            return [], []
        group = _groups(list(sets.values()), percent)
        away = np.flatnonzero(group != np.arange(len(ids)))
        return [ids[i] for i in away], [ids[group[i]] for i in away]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        a: list[int] = []
        b: list[int] = []
        for batch in batches:
            for part, data, bounds in chunks(batch):
                blocks = part.column(0).to_pylist()
                for block, wanted, s in zip(blocks, part.column(1).to_pylist(), shingle_sets(data, bounds, words)):
                    if block != now:
                        for to, new in zip((a, b), solve(held)):
                            to += new
                        now, held = block, []
                    if len(s) and _set_id(s) == wanted:  # another text under the same id is not this set
                        held.append((wanted, s))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                a, b = [], []
        a, b = solve(held)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def _beside(rows: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join one row of ``facts`` per family to ``rows``, most of which may be of one family, dealt to many tasks."""
    dealt = facts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(FAMILY_PARTS - 1))))
    return rows.withColumn("part", F.pmod(F.xxhash64("set_id"), F.lit(FAMILY_PARTS)).cast("int")) \
        .join(dealt, ["family", "part"], how).drop("part")


def _compare(members: DataFrame, probes: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links between each family's ``probes`` and all its ``members``, block with block.

    ``members`` say in how many ``probe_blocks`` their family's probes come, ``probes`` in which ``probe_block``.
    """
    at = F.xxhash64("family", "block", "probe_block").alias("at")
    everyone = members.withColumn("probe_block", F.explode(F.expr("sequence(0L, probe_blocks - 1)")))
    spread = probes.withColumn("own_block", F.col("block")) \
        .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).filter("block != own_block")
    rows = everyone.select(at, "set_id", "text").union(spread.select(at, "set_id", "text"))
    return rows.repartition("at").sortWithinPartitions("at").mapInArrow(_confirm(words, percent), "a long, b long")


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose sets of ``words``-word shingles are similar.

    Two documents are linked when 100 x shared shingles >= ``percent`` x shingles of either. Returns
    one row per input row: ``doc_id, text_key, n_shingles, component_id, kept``; ``component_id`` is
    the smallest id reachable over links and ``kept`` marks the document with that id. ``text_key``
    tells rows with one id and different texts apart. Texts with fewer words than a shingle count as
    one shingle; NULL texts and texts without words are linked with nothing. Rows with a NULL id take
    part in links; a group of such rows alone has a NULL ``component_id`` and is kept. Further columns
    are ignored.
    """
    spark, side = docs.sparkSession, side_keys(percent)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    signed = cut_lineage(texts.mapInArrow(
        _signatures(words, 2 * side), "doc_id long, text_key long, n_shingles long, set_id long, keys array<long>"))
    sets = signed.filter("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("keys").alias("keys"),
        F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("low_id"), F.count(F.lit(1)).alias("copies"))
    sets = cut_lineage(sets)

    table = f"flatten(transform(slice(keys, 1, {side}), l -> " \
            f"transform(slice(keys, {side + 1}, {side}), r -> l ^ r)))"
    buckets = sets.select("set_id", F.explode(F.expr(table)).alias("bucket"))
    firsts = buckets.groupBy("bucket").agg(F.min("set_id").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    proposed = buckets.join(firsts, "bucket").select(F.col("set_id").alias("a"), "b").filter("a != b")
    families = component_labels(proposed).select(F.col("node").alias("set_id"), F.col("label").alias("family"))

    placed = sets.join(families, "set_id")
    blocks = placed.groupBy("family").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")).filter("blocks > 1")
    placed = _beside(placed, blocks, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long"))).select(
        "family", "blocks", "set_id", F.expr("pmod(xxhash64(set_id, 7), blocks)").alias("block"),
        F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
    stored = f"{new_run_dir(spark, 'near_dedup')}/members"
    texts.join(placed, texts["text_key"].eqNullSafe(placed["_key"]) & texts["doc_id"].eqNullSafe(placed["_id"])) \
        .select("family", "blocks", "set_id", "block", "text").write.parquet(stored)
    members = spark.read.parquet(stored)

    once = members.withColumn("probe_blocks", F.lit(1).cast("long"))
    leading = members.filter("block = 0").withColumn("probe_block", F.lit(0).cast("long"))
    labels = component_labels(_compare(once, leading, words, percent))
    wide = members.filter("blocks > 1")
    if wide.limit(1).count():
        outside = cut_lineage(_outsiders(wide.select("family", "set_id"), labels))
        counts = outside.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("probe_blocks"))
        wide = _beside(wide, counts)
        probes = wide.join(outside.select("set_id"), "set_id") \
            .withColumn("probe_block", F.expr("pmod(xxhash64(set_id, 9), probe_blocks)"))
        labels = component_labels(labels.toDF("a", "b").union(_compare(wide, probes, words, percent)))
    labels = labels.withColumnRenamed("node", "set_id")

    named = sets.select("set_id", "low_id").join(labels, "set_id")
    lowest = named.groupBy("label").agg(F.min("low_id").alias("linked_id"))
    named = named.join(lowest, "label").select("set_id", "linked_id")
    named = cut_lineage(sets.select("set_id", "low_id", "copies").join(named, "set_id", "left")
                        .select("set_id", "copies", F.coalesce("linked_id", "low_id").alias("component_id")))
    # Fewer than FREQUENT sets can each hold over one in FREQUENT of all rows; only those are broadcast.
    frequent = F.broadcast(named.filter(F.col("copies") * FREQUENT > signed.count()).drop("copies"))
    rows = signed.drop("keys")
    alone = rows.filter("set_id is null").withColumn("component_id", F.col("doc_id"))
    rows = rows.filter("set_id is not null")
    others = rows.join(frequent, "set_id", "left_anti").join(named.drop("copies"), "set_id")
    return rows.join(frequent, "set_id").unionByName(others).unionByName(alone) \
        .select("doc_id", "text_key", "n_shingles", "component_id") \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _outsiders(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``family, set_id`` of members outside their family's largest group so far."""
    grouped = members.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("label", F.coalesce("label", "set_id"))
    sizes = grouped.groupBy("family", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("family").agg(F.max(F.struct("n", "label")).alias("most"))
    return _beside(grouped, largest).filter("label != most.label").select("family", "set_id")


def without_near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns unchanged.

    Repeated rows (same id and text) count as copies of one document: one row stays.
    """
    kept = near_duplicates(docs, words=words, percent=percent).filter("kept").select("doc_id", "text_key").distinct()
    rows = packed(docs)
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["text_key"] == kept["text_key"])
    return unpacked(rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_key"]), docs.columns)


def near_duplicates_job(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by 3-word shingles at similarity 0.85."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return near_duplicates(docs, words=3, percent=85).drop("text_key")
