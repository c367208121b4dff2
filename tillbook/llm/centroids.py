"""k-means on integer vectors, with the nearest centroid found by the threshold algorithm.

For each dimension the centroids are sorted by their value there.  From a vector's own value the
lists are walked outward, one centroid a step; every centroid met is compared with the vector in
full.  A centroid met in no list yet is at least as far away as the next ones of all lists together,
so the walk ends once that sum is above the best distance found.

Distances and sums are whole numbers, so the result doesn't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.common import read_corpus, staged

#: Components must stay below this size, so that squared distances and sums fit into 64 bits.
LARGEST = 1 << 26


class SortedCentroids:
    """The centroids sorted by value in every dimension."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to the nearest centroid of each vector; ties go to the smaller number."""
        count, size = self.centroids.shape
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        chosen = np.zeros(len(vectors), np.int64)
        met = np.zeros((len(vectors), count), bool)
        # Lists are walked from the first centroid at or above the vector's value (right) and the one below (left).
        right = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in range(size)], axis=1)
        left, going, dims = right - 1, np.arange(len(vectors)), np.arange(size)
        while len(going):
            lo, hi, own = left[going], right[going], vectors[going]
            below = np.where(lo >= 0, own - self.values[np.maximum(lo, 0), dims], LARGEST * 4)
            above = np.where(hi < count, self.values[np.minimum(hi, count - 1), dims] - own, LARGEST * 4)
            frontier = np.minimum(below, above)
            # A list walked to its end has met every centroid, so nothing is left to find.
            more = (frontier.max(1) < LARGEST * 4) & ((frontier ** 2).sum(1) <= best[going])
            going, lo, hi, near = going[more], lo[more], hi[more], (below <= above)[more]
            at = self.order[np.where(near, lo, hi), dims]
            new = np.zeros((len(going), count), bool)
            new[np.arange(len(going))[:, None], at] = True
            new &= ~met[going]
            met[going] |= new
            for number in range(count):
                rows = going[new[:, number]]
                distance = ((vectors[rows] - self.centroids[number]) ** 2).sum(1)
                closer = (distance < best[rows]) | ((distance == best[rows]) & (number < chosen[rows]))
                best[rows[closer]], chosen[rows[closer]] = distance[closer], number
            left[going], right[going] = lo - near, hi + ~near
        return chosen, best


def whole_vectors(rows: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, with components rounded down after scaling.

    Rows without a vector, with another number of components, or with one that is null, not finite or
    ``LARGEST`` or more after scaling take no part.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)) & ~F.isnan(x))
    return rows.filter((F.size("embedding") == size) & fits).select("vec_id", scaled.cast("array<int>").alias("vector"))


def batches_of(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Vectors of an Arrow column as matrices of a few thousand rows, each with its first row's number."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)
    for at in range(0, len(flat), 4096):
        yield at, flat[at:at + 4096]


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> list[tuple[int, int, list[int]]]:
    """Cluster, number of vectors and their sum, for clusters that have any.

    Every task sends one row for each cluster; Spark adds them up.
    """
    count, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, number, total = SortedCentroids(centroids), np.zeros(count, np.int64), np.zeros((count, size), np.int64)
        for batch in batches:
            for _, part in batches_of(batch["vector"], size):
                chosen, _ = search.nearest(part)
                number += np.bincount(chosen, minlength=count)
                for k in np.unique(chosen):
                    total[k] += part[chosen == k].sum(0)
        used = np.flatnonzero(number)
        yield pa.RecordBatch.from_pydict({"cluster": used, "n": number[used], "total": list(total[used])})

    sums = [F.sum(F.col("total")[d].cast("decimal(38,0)")) for d in range(size)]
    rows = (vectors.select("vector").mapInArrow(add, "cluster long, n long, total array<long>")
                   .groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*sums).alias("total")))
    return [(r["cluster"], r["n"], [int(x) for x in r["total"]]) for r in rows.collect()]  # one row for each centroid


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedCentroids(centroids)
        for batch in batches:
            for at, part in batches_of(batch["vector"], centroids.shape[1]):
                chosen, distance = lists.nearest(part)
                ids = batch["vec_id"].slice(at, len(part))
                yield pa.RecordBatch.from_arrays([ids, pa.array(chosen, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(search, f"vec_id {dict(vectors.dtypes)['vec_id']}, cluster int, distance long")


def k_means(vectors: DataFrame, k: int, rounds: int, seed: int) -> np.ndarray:
    """Centroids after so many rounds, starting from the ``k`` vectors whose seeded id hashes are smallest.

    Fewer vectors give fewer centroids.  A centroid is its vectors' mean, rounded down; without vectors it stays.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(key, "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64)
    for _ in range(rounds if first else 0):
        moved = centroids.copy()
        for cluster, n, total in cluster_sums(vectors, centroids):
            moved[cluster] = [x // n for x in total]
        if (moved == centroids).all():
            break  # later rounds would change nothing
        centroids = moved
    return centroids


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 8, rounds: int = 10, size: int = 64,
                       scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster of every stored embedding, with the summed distances of its cluster and of all.

    See ``whole_vectors`` for the vectors that take part; repeated rows count each time.
    """
    vectors = staged(whole_vectors(read_corpus(spark, data_dir, "embeddings"), size, scale), "vectors")
    centroids = k_means(vectors, k, rounds, seed)
    if not len(centroids):
        centroids = np.zeros((1, size), np.int64)
    found = staged(assigned(vectors, centroids), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(c, x, sum(inertia.values()), sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, x in inertia.items()]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(  # one row for each centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
