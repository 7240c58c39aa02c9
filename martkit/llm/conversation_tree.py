"""The tree of conversation beginnings: which conversations start alike, and what storing them once would save.

A node is a distinct sequence of first turns. Every turn of a conversation gets a digest of all turns up to
it. Most digests occur once: from some turn on, a conversation is like no other. A count-min sketch finds
them. It never counts too few, so an estimate of one proves that no other conversation begins that way, and
such nodes are written where they lie. Only nodes that may be shared are shuffled and grouped exactly.

Each node belongs to its smallest conversation. A conversation owns every node of its path from some depth on,
so what a node must know about its subtree is a sum over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.words import mixed
from martkit.operators.ordered import Sort, ordered_scan
from martkit.sources.sinks import stage

SKETCH_ROWS = 3
SLICE_CELLS = 1 << 16
IDS_PER_BLOCK = 10_000
NO_IDS = hashlib.sha256(b"").hexdigest()


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, n_turns``: the turns of each conversation in order, counted from 0.

    Orders by ``turn`` (NULL first), then role and text. NULL roles and texts become empty. Repeated rows are turns
    of their own. Rows without ``conv_id`` are left out.
    """
    clean = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return ordered_scan(clean, ["conv_id"], [Sort("turn"), Sort("role"), Sort("text")], materialize=False) \
        .select("conv_id", F.col("_pos").alias("place"), "role", "text", F.col("_group_rows").alias("n_turns"))


def _cells(digests: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """The digests' cells in each row of the sketch; ``cells`` is a power of two."""
    for row in range(SKETCH_ROWS):
        yield (mixed(digests.view(np.uint64) + np.uint64(row + 1)) & np.uint64(cells - 1)).astype(np.int64)


def repeated_cells(digests: DataFrame, cells: int) -> np.ndarray:
    """A count-min sketch of a column of longs as ``SKETCH_ROWS * cells`` bits: was the cell hit more than once?

    Each task counts its rows up to two. The counts of all tasks are added slice by slice, in as many tasks as there
    are slices.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros((SKETCH_ROWS, cells), np.uint8)
        for batch in batches:
            for row, at in zip(hits, _cells(batch.column(0).to_numpy(), cells)):
                at, times = np.unique(at, return_counts=True)
                row[at] = np.minimum(row[at] + np.minimum(times, 2), 2)
        for i, part in enumerate(hits.reshape(-1, min(cells, SLICE_CELLS))):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([part.tobytes()])], ["slice", "hits"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([now]), pa.array([np.packbits(total > 1).tobytes()])],
                                                  ["slice", "hits"])
        for batch in batches:
            for i, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(part, np.uint8)
                if i != now:
                    if now is not None:
                        yield done()
                    now, total = i, np.zeros_like(part)
                total = np.minimum(total + part, 2)
        if now is not None:
            yield done()

    slices = digests.mapInArrow(count, "slice long, hits binary").repartition("slice").sortWithinPartitions("slice") \
        .mapInArrow(add, "slice long, hits binary").collect()
    bits = np.zeros((SKETCH_ROWS * cells // min(cells, SLICE_CELLS), min(cells, SLICE_CELLS) // 8), np.uint8)
    for i, part in slices:
        bits[i] = np.frombuffer(part, np.uint8)
    return bits.reshape(SKETCH_ROWS, -1)


def _with_alone(nodes: DataFrame, cells: int) -> DataFrame:
    """``nodes`` with ``alone`` and ``up_alone``: is it proven that one conversation only has this node, its parent?"""
    bits = nodes.sparkSession.sparkContext.broadcast(repeated_cells(nodes.select("a"), cells))

    def once(digests: pa.Array) -> pa.Array:
        seen_once = np.zeros(len(digests), bool)
        for row, at in zip(bits.value, _cells(digests.to_numpy(), cells)):
            seen_once |= row[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 0
        return pa.array(seen_once)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = [once(batch.column(batch.schema.get_field_index(name))) for name in ("a", "up_a")]
            yield pa.RecordBatch.from_arrays(batch.columns + flags, batch.schema.names + ["alone", "up_alone"])

    return nodes.mapInArrow(judge, ", ".join(f"{n} {t}" for n, t in nodes.dtypes) + ", alone boolean, up_alone boolean")


def _digests(depth: Column, one: Column, two: Column, prefix: str = "") -> list[Column]:
    one, two, depth = one.cast("decimal(38,0)"), two.cast("decimal(38,0)"), depth.cast("long")
    return [F.xxhash64(depth, one, two).alias(f"{prefix}a"), F.xxhash64(two, one, depth).alias(f"{prefix}b")]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for each conversation and depth: the node's digest ``a, b``, its parent's, bytes of text up to it."""
    marked = turns.select("conv_id", "place", F.octet_length("text").cast("long").alias("bytes"),
                          F.xxhash64("place", "role", "text").cast("decimal(20,0)").alias("one"),
                          F.xxhash64("text", "place", "role").cast("decimal(20,0)").alias("two"))
    scanned = ordered_scan(marked, ["conv_id"], [Sort("place")], sum_cols=["bytes", "one", "two"], materialize=False)
    depth, one, two = F.col("_pos") + 1, F.col("running_one"), F.col("running_two")
    turned = scanned.select("conv_id", depth.cast("long").alias("depth"), F.col("_group_rows").cast("long").alias("size"),
                            "bytes", F.col("running_bytes").alias("upto"), F.col("total_bytes").alias("total"),
                            *_digests(depth, one, two), *_digests(depth - 1, one - F.col("one"), two - F.col("two"), "up_"))
    turned = stage(turned)
    zero = F.lit(0).cast("long")
    ends = turned.filter("depth = size").select("conv_id", "size", "total")
    if conversations is not None:
        ends = ends.union(conversations.filter("conv_id is not null").select("conv_id", zero, zero)) \
            .groupBy("conv_id").agg(F.max("size").alias("size"), F.max("total").alias("total"))
    roots = ends.select("conv_id", zero.alias("depth"), "size", zero.alias("bytes"), zero.alias("upto"), "total",
                        *_digests(zero, zero, zero), *_digests(zero - 1, zero, zero, "up_"))
    return turned.unionByName(roots)


def _ids_hash(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256`` from rows ``a, b, conv_id``: SHA-256 of the ids in order, joined by commas.

    Blocks of neighbouring ids are joined first, wherever they lie; the hash then reads a node's blocks in order and
    keeps none of them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([now[0]]), pa.array([now[1]]), pa.array([held.hexdigest()])],
                                                  ["a", "b", "ends_sha256"])
        for batch in batches:
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (a, b) == now:
                    held.update(b",")
                else:
                    if now is not None:
                        yield done()
                    now, held = (a, b), hashlib.sha256()
                held.update(ids.encode())
        if now is not None:
            yield done()

    blocks = ends.groupBy("a", "b", F.expr(f"conv_id div {IDS_PER_BLOCK}").alias("block")) \
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids") \
        .mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, *, most_cells: int = 1 << 24) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one (depth 0) on.

    ``turns`` holds ``conv_id`` (long), ``place``, ``role`` and ``text`` as ``numbered_turns`` gives them;
    ``conversations`` may name further ``conv_id``s, which have no turns. Returns per node ``conv_id`` (its smallest
    conversation), ``depth``, ``parent_conv_id`` (the parent's; NULL for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included), ``saved_tokens`` (bytes of last turns that
    its subtree's nodes share, each counted once less than it has conversations) and ``ends_sha256`` (SHA-256 of the
    ids of conversations that end there, ascending, comma-joined). Without conversations there are no nodes.

    The sketch has 8 cells for each turn, but ``most_cells`` at most: past that, more nodes are grouped exactly, and
    the result stays the same.
    """
    paths = stage(_paths(turns, conversations))
    cells = 1 << max(3, min(8 * paths.count(), most_cells).bit_length() - 1)
    judged = stage(_with_alone(paths, cells))
    alone, shared = judged.filter("alone"), judged.filter("not alone")
    nodes = stage(shared.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("size").alias("longest"),
        *[F.first(c).alias(c) for c in ("depth", "bytes", "upto", "up_a", "up_b")]))
    owned = nodes.select("conv_id", "depth", (F.col("upto") - F.col("bytes")).alias("before"), (F.col("longest") == F.col("depth")).alias("leaf")) \
        .union(alone.select("conv_id", "depth", F.col("upto") - F.col("bytes"), F.col("size") == F.col("depth"))) \
        .groupBy("conv_id").agg(F.min(F.struct("depth", "before")).alias("own"), F.max("leaf").alias("leaf"))
    below = F.coalesce("own.before", "total") - (F.col("upto") - F.col("bytes"))
    sums = shared.join(owned, "conv_id", "left").groupBy("a", "b").agg(
        F.count_if((F.col("own.depth") <= F.col("depth") + 1) & (F.col("depth") < F.col("size"))).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"), F.sum(F.greatest(below, F.lit(0))).alias("saved_tokens"))
    hashes = _ids_hash(shared.filter("depth = size").select("a", "b", "conv_id"))
    grouped = nodes.join(sums, ["a", "b"]).join(hashes, ["a", "b"], "left").select(
        "conv_id", "depth", "up_a", "up_b", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
    one = F.lit(1).cast("long")
    own = alone.select(
        "conv_id", "depth", "up_a", "up_b", "up_alone", one.alias("n_convs"),
        (F.col("depth") < F.col("size")).cast("long").alias("n_children"), one.alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("depth") == F.col("size"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_IDS).alias("ends_sha256"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent"))
    out = lambda parent: ["conv_id", "depth", F.when(F.col("depth") > 0, parent).alias("parent_conv_id"), "n_convs",
                          "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    linked = grouped.unionByName(own.filter("not up_alone").drop("up_alone")).join(parents, ["up_a", "up_b"], "left")
    return linked.select(*out(F.coalesce("parent", "conv_id"))).union(own.filter("up_alone").select(*out(F.col("conv_id"))))
