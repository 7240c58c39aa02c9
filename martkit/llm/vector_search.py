"""Nearest neighbours by cosine with a vantage-point tree per shard of vectors.

Vectors are dealt into shards by id. Each task builds the tree of one shard (nodes split the vectors by
distance to a vantage point) and searches it for a block of queries: first the leaf each query falls
into, which bounds its distance, then every branch that the triangle inequality can't rule out. Distances
between unit vectors order neighbours as cosine does. ``relax`` above 1 also rules out branches that
could hold only slightly nearer vectors; 1 makes the search exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAF = 256
_SLACK = 1e-9


class _Tree:
    """A vantage-point tree over unit vectors: leaves are ranges of ``order``."""

    def __init__(self, unit: np.ndarray):
        self.order = np.arange(len(unit))
        self.unit = unit
        self.nodes: list[tuple] = []
        self.root = self._split(0, len(unit))

    def _split(self, a: int, b: int) -> int:
        rows = self.order[a:b]
        at = len(self.nodes)
        self.nodes.append((a, b, None, 0.0, -1, -1))
        if b - a > LEAF:
            point = self.unit[rows[0]]
            distance = np.linalg.norm(self.unit[rows] - point, axis=1)
            by = np.argsort(distance, kind="stable")
            middle = (b - a) // 2
            self.order[a:b] = rows[by]
            radius = float(distance[by[middle]])
            self.nodes[at] = (a, b, point, radius, self._split(a, a + middle), self._split(a + middle, b))
        return at

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of (at least) the ``k`` nearest vectors of each query, unordered; -1 where missing."""
        found = np.full((len(queries), k), -1)
        cosine = np.full((len(queries), k), -np.inf)
        seen = np.full(len(queries), -1)

        def leaf(node: int, who: np.ndarray) -> None:
            rows = self.order[self.nodes[node][0]:self.nodes[node][1]]
            near = queries[who] @ self.unit[rows].T
            both = np.hstack([cosine[who], near])
            names = np.hstack([found[who], np.broadcast_to(rows, near.shape)])
            best = np.argpartition(-both, k - 1, axis=1)[:, :k]
            cosine[who], found[who] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)

        def descend(node: int, who: np.ndarray) -> None:
            _, _, point, radius, inner, outer = self.nodes[node]
            if not len(who):
                return
            if point is None:
                leaf(node, who)
                seen[who] = node
                return
            inside = np.linalg.norm(queries[who] - point, axis=1) < radius
            descend(inner, who[inside])
            descend(outer, who[~inside])

        def sweep(node: int, who: np.ndarray) -> None:
            _, _, point, radius, inner, outer = self.nodes[node]
            if point is None:
                who = who[seen[who] != node]
                if len(who):
                    leaf(node, who)
                return
            away = np.linalg.norm(queries[who] - point, axis=1) - radius
            reach = np.sqrt(np.maximum(0, 2 - 2 * cosine[who].min(1))) / relax + _SLACK
            if (near := who[away <= reach]).size:
                sweep(inner, near)
            reach = np.sqrt(np.maximum(0, 2 - 2 * cosine[who].min(1))) / relax + _SLACK
            if (far := who[-away <= reach]).size:
                sweep(outer, far)

        everyone = np.arange(len(queries))
        descend(self.root, everyone)
        sweep(self.root, everyone)
        return found, cosine


def _search_shard(k: int, relax: float):
    def run(key: tuple, vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if vectors.empty or queries.empty:
            return empty
        vectors = vectors.sort_values("vec_id", kind="stable")
        ids = vectors["vec_id"].to_numpy()
        x = np.stack(vectors["embedding"].to_numpy()).astype(np.float64)
        # Of equal vectors only the k + 1 lowest ids can be among anyone's k nearest others.
        _, kind = np.unique(x, axis=0, return_inverse=True)
        kind = kind.ravel()
        order = np.argsort(kind, kind="stable")
        first = np.searchsorted(kind[order], np.arange(kind.max() + 1))
        place = np.arange(len(order)) - first[kind[order]]
        keep = np.sort(order[place <= k])
        heads = order[first]
        members = {}
        for row in keep:
            members.setdefault(kind[row], []).append(row)
        unit = x[heads] / np.linalg.norm(x[heads], axis=1)[:, None]
        q_ids = queries["query_id"].to_numpy()
        q = np.stack(queries["embedding"].to_numpy()).astype(np.float64)
        unit_q = q / np.linalg.norm(q, axis=1)[:, None]
        # One kind may be the query's own vector, and kinds may tie within rounding: look a few further.
        wide = min(k + 8, len(unit))
        found, cosine = _Tree(unit).search(unit_q, wide, relax)
        out: list[tuple[int, int, float]] = []
        for me, mine, turned, kinds, near in zip(q_ids, q, unit_q, found, cosine):
            if k < wide < len(unit) and near.min() >= (last := np.sort(near)[-k - 1] - _SLACK):
                kinds = np.flatnonzero(unit @ turned >= last)  # all that were found tie, so there may be more of them
            rows = np.array([r for f in kinds if f >= 0 for r in members[kind[heads[f]]] if ids[r] != me], int)
            if len(rows):
                score = (x[rows] * mine).sum(1) / (np.sqrt((x[rows] ** 2).sum(1)) * np.sqrt((mine ** 2).sum()))
                best = np.lexsort((ids[rows], -score))[:k]
                out += [(me, ids[r], s) for r, s in zip(rows[best], score[best])]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]) if out else empty
    return run


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, *, k: int = 5, relax: float = 1.0,
                    shard_rows: int = 20_000, query_block: int = 5_000) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` by cosine, other than itself.

    Both hold ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id, score``, nearest first and
    ties to the smaller id; a query with fewer candidates gets them all. Vectors that are NULL, zero or
    hold a NULL or non-finite component take no part, nor do rows with a NULL id. Repeated rows count
    once. Only vectors of equal length are compared. Further columns are ignored.
    """
    clean = lambda df: df.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))) \
        .distinct().withColumn("width", F.size("embedding"))
    held, asked = clean(vectors), clean(queries)
    shards = -(-held.count() // shard_rows) or 1
    blocks = -(-asked.count() // query_block) or 1
    spread = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = held.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), spread(blocks, "block"))
    right = asked.withColumnRenamed("vec_id", "query_id").select(
        "*", spread(shards, "shard"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"))
    key = ["width", "shard", "block"]
    near = left.groupBy(*key).cogroup(right.groupBy(*key)) \
        .applyInPandas(_search_shard(k, relax), "query_id long, vec_id long, score double")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("_away"), "vec_id", "score"))), 1, k)
    return near.groupBy("query_id").agg(best.alias("_best")) \
        .select("query_id", F.posexplode("_best").alias("_n", "_hit")) \
        .select("query_id", (F.col("_n") + 1).alias("rank"), "_hit.vec_id", "_hit.score")


def nearest_embeddings_job(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth row of ``embeddings``, among all rows."""
    vectors = spark.read.parquet(f"{source}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))
