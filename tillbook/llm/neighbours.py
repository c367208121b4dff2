"""Approximate nearest neighbours by inner product, over pruned neighbour graphs.

Distinct vectors are dealt into shards by hash, and each shard gets a directed
graph: greedy searches propose neighbours of a vector, and of those only the
ones are kept that no kept neighbour is much closer to, which leaves long edges
in many directions.  Graphs link vectors by direction.  Where lengths differ, every
vector also has edges to those with the largest product, and a query walks on
along them from the vectors that share its direction.  Queries walk every shard's
graph with a beam; the nearest of all shards are scored again in double precision.  The graphs are a written
table, so searches and lost executors reuse them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.common import read_corpus, staged

#: Distinct vectors in a shard, and queries that walk it in one task.
SHARD, QUERY_BLOCK = 8192, 2048

EDGES, BEAM, RELAX = 24, 64, 1.2

#: Edges to the largest products, only where vectors differ in length by more than a thousandth.
PRODUCTS = 24

INDEX = "dims int, shard int, size int, vectors binary, graph binary, ids array<array<long>>"


class Graph:
    """A pruned neighbour graph over the rows of ``vectors``; missing edges are -1."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None):
        length = np.linalg.norm(vectors.astype(np.float64), axis=1)
        self.rows = (vectors / length[:, None]).astype(np.float32)
        self.length = (length / length.max()).astype(np.float32)
        self.even = bool(self.length.min() > 0.999)
        n = len(vectors)
        rng = np.random.default_rng(n)
        centre = int((self.rows @ self.rows.mean(0)).argmax())
        self.entries = np.unique([centre, *rng.integers(0, n, 15).tolist()])
        self.edges = self._build(rng) if edges is None else edges

    def largest(self, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """Rows found with the largest inner products for each query, best first; -1 where there are fewer."""
        found = self.search(queries, beam)
        return found if self.even else self.search(queries, beam, found)

    def search(self, queries: np.ndarray, beam: int = BEAM, start: np.ndarray | None = None) -> np.ndarray:
        """A walk by direction from fixed entries or, if it has a ``start`` for each query, by inner product from there."""
        b, n, width = len(queries), len(self.rows), 4
        weight = np.ones(n, np.float32) if start is None else self.length
        start = np.tile(self.entries, (b, 1)) if start is None else start
        beam = max(beam, start.shape[1])
        seen = np.zeros((b, n + 1), bool)
        seen[:, -1] = True  # the place of missing edges
        ids = np.full((b, beam), -1)
        score = np.full((b, beam), -np.inf, np.float32)
        ids[:, :start.shape[1]] = start
        score[:, :start.shape[1]] = np.where(start < 0, -np.inf, np.einsum("bkd,bd->bk", self.rows[start], queries) * weight[start])
        at = np.arange(b)[:, None]
        seen[at, start] = True
        done = ids < 0
        while not done.all():
            best = np.argsort(np.where(done, np.inf, -score), axis=1, kind="stable")[:, :width]
            fresh = ~done[at, best]
            done[at, best] = True
            near = np.where(fresh[..., None], self.edges[ids[at, best]], -1).reshape(b, -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[at, near]] = -1
            seen[at, near] = True
            found = np.einsum("bkd,bd->bk", self.rows[near], queries) * weight[near]
            found[near < 0] = -np.inf
            ids, score = np.concatenate([ids, near], 1), np.concatenate([score, found], 1)
            done = np.concatenate([done, near < 0], 1)
            top = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
            ids, score, done = ids[at, top], score[at, top], done[at, top]
        return ids[at, np.argsort(-score, axis=1, kind="stable")]

    def _prune(self, own: np.ndarray, near: np.ndarray) -> np.ndarray:
        """From each row's candidates keep the nearest, drop those much closer to it than to the row, and repeat."""
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[near == own[:, None]] = -1
        rows, at = self.rows[near], np.arange(len(own))
        far = 2 * (1 - np.einsum("bkd,bd->bk", rows, self.rows[own]))
        far[near < 0] = np.inf
        between = 2 * (1 - rows @ rows.transpose(0, 2, 1))
        out = np.full((len(own), EDGES), -1)
        for i in range(EDGES):
            pick = far.argmin(1)
            alive = np.isfinite(far[at, pick])
            if not alive.any():
                break
            out[:, i] = np.where(alive, near[at, pick], -1)
            covered = (RELAX ** 2 * np.maximum(between[at, pick], 0) <= far) & alive[:, None]
            far[covered] = np.inf
            far[at, pick] = np.inf
        return out

    def _build(self, rng: np.random.Generator) -> np.ndarray:
        n = len(self.rows)
        self.edges = rng.integers(0, n, (n, min(EDGES, max(n - 1, 1))))
        if self.edges.shape[1] < EDGES:
            self.edges = np.pad(self.edges, ((0, 0), (0, EDGES - self.edges.shape[1])), constant_values=-1)
        for _ in range(2):
            order = rng.permutation(n)
            for at in range(0, n, 512):
                own = order[at:at + 512]
                found = self.search(self.rows[own])
                self.edges[own] = self._prune(own, np.concatenate([found, self.edges[own]], 1))
                self._link_back(own)
        for _ in range(0 if self.even else 2):  # the second walk profits from the edges of the first
            found = [self.largest(self.rows[at:at + 512], 2 * BEAM)[:, :PRODUCTS] for at in range(0, n, 512)]
            self.edges = np.concatenate([self.edges[:, :EDGES], np.concatenate(found)], 1)
        return self.edges

    def _link_back(self, own: np.ndarray) -> None:
        """Offer each new edge's reverse to its target, and prune the targets."""
        source, target = np.repeat(own, EDGES), self.edges[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        rows, first, count = np.unique(target, return_index=True, return_counts=True)
        offered = np.full((len(rows), min(int(count.max(initial=0)), 2 * EDGES)), -1)
        place = np.arange(len(target)) - np.repeat(first, count)
        fits = place < offered.shape[1]
        offered[np.repeat(np.arange(len(rows)), count)[fits], place[fits]] = source[fits]
        for at in range(0, len(rows), 1024):
            part = slice(at, at + 1024)
            self.edges[rows[part]] = self._prune(rows[part], np.concatenate([self.edges[rows[part]], offered[part]], 1))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has finite components only, not all of them zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))


def build_index(vectors: DataFrame, k: int, shard_rows: int = SHARD) -> DataFrame:
    """One row per shard: its distinct vectors, their graph, and the ``k + 1`` smallest ids of each vector.

    Copies of a vector are equally near, so no more of them can be among the ``k`` nearest.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = staged(usable(vectors).withColumn("copy", F.dense_rank().over(copies)).filter(F.col("copy") <= k + 1)
                      .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    shards = math.ceil(max(distinct.count(), 1) / shard_rows)

    def build(part: pd.DataFrame) -> pd.DataFrame:
        data = np.array(part["embedding"].tolist(), np.float32)
        return pd.DataFrame({"dims": [data.shape[1]], "shard": [part["shard"].iloc[0]], "size": [len(data)],
                             "vectors": [data.tobytes()], "graph": [Graph(data).edges.astype(np.int32).tobytes()],
                             "ids": [part["ids"].tolist()]})

    dealt = distinct.select("embedding", "ids", F.size("embedding").alias("dims"),
                            F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"))
    return staged(dealt.groupBy("dims", "shard").applyInPandas(build, INDEX), "graphs")


def nearest(queries: DataFrame, index: DataFrame, k: int, block_rows: int = QUERY_BLOCK, exact: bool = False) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` largest inner products found for each query.

    With ``exact`` every vector of a shard is compared with each query instead of walking the graph.

    A query's own id is no candidate; ties go to the smaller id.  Vectors that are
    null, zero or not finite take no part, and vectors of another length are no candidates.
    """
    queries = usable(queries).dropDuplicates(["vec_id"])
    blocks = math.ceil(max(queries.count(), 1) / block_rows)
    asked = (queries.select(F.col("vec_id").alias("query_id"), "embedding", F.size("embedding").alias("dims"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
                    .join(index.select("dims", F.col("shard").alias("of")), "dims"))
    shards = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(shard: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(part):
            return pd.DataFrame({"query_id": [], "score": [], "ids": []})
        row = shard.iloc[0]
        data = np.frombuffer(row["vectors"], np.float32).reshape(row["size"], -1)
        graph = Graph(data, np.frombuffer(row["graph"], np.int32).reshape(row["size"], -1).astype(np.int64))
        vectors, out = np.array(part["embedding"].tolist(), np.float32), []
        for at in range(0, len(vectors), 512):
            own = vectors[at:at + 512]
            if exact:
                found = np.argsort(-(own.astype(float) @ data.T.astype(float)), axis=1, kind="stable")[:, :k + 1]
            else:
                found = graph.largest(own, max(BEAM, 2 * k))[:, :k + 1]
            score = (data[found].astype(float) * own[:, None].astype(float)).sum(2)
            i, j = np.nonzero(found >= 0)
            out.append(pd.DataFrame({"query_id": part["query_id"].to_numpy()[at + i], "score": score[i, j],
                                     "ids": [row["ids"][x] for x in found[i, j]]}))
        return pd.concat(out)

    found = (shards.groupBy("dims", "shard", "block").cogroup(asked.groupBy("dims", "of", "block"))
                   .applyInPandas(search, "query_id long, score double, ids array<long>"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", "score", F.explode("ids").alias("vec_id")).filter("vec_id != query_id")
                 .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The nearest vectors of every twentieth one, among all others."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest(vectors.filter("vec_id % 20 = 0"), build_index(vectors, k), k)
