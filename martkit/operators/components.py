"""Connected components by contraction and alternating stars.

Links are first contracted where they lie: each task joins its share of them and keeps one link per node,
to the smallest node it can reach there. What a single task can't see is settled by rewiring every node to
the smallest of its neighbours, first its larger neighbours (large star), then the smaller ones (small
star), and contracting again. Long chains shrink by a factor with every pass, so no limit is set on passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import cut_lineage


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task as one link per node, to the smallest node of its component."""
    held = [b for b in batches if len(b)]
    if not held:
        return
    ends = np.concatenate([np.stack([c.to_numpy() for c in b.columns]) for b in held], axis=1)
    nodes, at = np.unique(ends, return_inverse=True)
    a, b = at.reshape(2, -1)
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        for side in (a, b):
            np.minimum.at(label, label[side], least)
        while (label[label] != label).any():
            label = label[label]
    away = label != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[away]), pa.array(nodes[label[away]])], ["a", "b"])


def _rewire(links: DataFrame) -> DataFrame:
    """``links`` with ``low``: the smallest of ``a`` and its neighbours ``b``."""
    nearest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(nearest, "a")


def component_labels(edges: DataFrame, *, links_per_task: int = 1_000_000) -> DataFrame:
    """``node, label`` for every node of the links ``a, b`` (long): label is the smallest node it can reach.

    NULL ends and self links are ignored; nodes without links are not returned.
    """
    links = cut_lineage(edges.filter("a is not null and b is not null and a != b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        tasks = -(-mark[0] // links_per_task) or 1
        if tasks > 1 and mark == before:
            break
        before = mark
        links = links.coalesce(tasks).mapInArrow(_contract, "a long, b long")
        if tasks == 1:
            links = cut_lineage(links)
            break
        both = links.union(links.select("b", "a"))
        large = _rewire(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _rewire(large)
        links = cut_lineage(small.select("a", F.col("low").alias("b"))
                            .union(small.select("b", "low").filter("b != low")).distinct())
    return links.toDF("node", "label").union(links.select("b", "b").distinct())


def connected_components(nodes: DataFrame, node_col: str, edges: DataFrame, key_col: str) -> DataFrame:
    """``node_col, component_id, component_size``: component id is the smallest node id (long).

    Nodes are linked when they share a key (an e-mail, a phone, ...): ``edges`` holds (node, key)
    pairs. NULL keys link nothing. A node without edges is its own component.
    """
    held = cut_lineage(edges.select(F.col(node_col).cast("long").alias("a"), F.col(key_col).alias("_key"))
                       .filter("_key is not null").distinct())
    firsts = held.groupBy("_key").agg(F.min("a").alias("b"))
    labels = component_labels(held.join(firsts, "_key").select("a", "b"))
    labelled = cut_lineage(
        nodes.select(node_col).distinct().join(labels.withColumnRenamed("node", node_col), node_col, "left")
        .select(node_col, F.coalesce("label", node_col).alias("component_id")))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select(node_col, "component_id", "component_size")
