from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from tillbook.llm import centroids


@pytest.mark.parametrize("k, spread", [(1, 50), (8, 3), (8, 3000), (40, 20)])
def test_nearest_equals_a_full_search(k, spread):
    rng = np.random.default_rng(k + spread)
    table, vectors = rng.integers(-spread, spread, (k, 6)), rng.integers(-spread, spread, (3000, 6))
    table[k // 2] = table[0]  # ties between equal centroids
    distance = ((vectors[:, None] - table[None]) ** 2).sum(2)
    chosen, best = centroids.SortedCentroids(table).nearest(vectors)
    assert (chosen == distance.argmin(1)).all() and (best == distance.min(1)).all()


def expected(rows, size, k, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda r: (sha256(f"3:{r[0]}".encode()).hexdigest(), r[1])
    middle = [v for _, v in sorted(kept, key=key)[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(middle)) for _, v in kept]
    for _ in range(rounds):
        to = assign()
        for j in range(len(middle)):
            own = [v for (_, v), (_, c) in zip(kept, to) if c == j]
            if own:
                middle[j] = [sum(x) // len(own) for x in zip(*own)]
    to = assign()
    return sorted((i, c, d, sum(x for x, y in to if y == c), sum(x for x, _ in to),
                   sha256(",".join(map(str, middle[c])).encode()).hexdigest()) for (i, _), (d, c) in zip(kept, to))


def test_clusters_equal_plain_k_means(spark, scratch_dir):
    rng = np.random.default_rng(5)
    at = rng.normal(size=(6, 64))
    rows = [(i, (at[i % 6] + rng.normal(size=64) * 0.7).astype("f4").tolist()) for i in range(400)]
    rows += [(500, rows[0][1]), (7, rows[7][1]), (600, None), (601, [1.0]), (602, [None] + [0.0] * 63), (603, []),
             (604, [float("nan")] * 64), (605, [float("-inf")] * 64), (606, [0.0] * 64)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int")
    table.write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = sorted(tuple(r) for r in centroids.embedding_clusters(spark, scratch_dir).collect())
    assert found == expected(rows, 64, 8, 10)


@pytest.mark.parametrize("rows", [0, 3])
def test_fewer_vectors_than_centroids(spark, scratch_dir, rows):
    data = [(i, [float(i % 2)] * 64) for i in range(rows)]
    spark.createDataFrame(data, "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = sorted(tuple(r) for r in centroids.embedding_clusters(spark, scratch_dir).collect())
    assert found == expected(data, 64, 8, 10)
