from __future__ import annotations

import numpy as np
import pytest

from tillbook.llm import neighbours
from tillbook.llm.common import read_corpus


def brute_force(rows, queries, k):
    ids, data = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    out = {}
    for q in queries:
        score = (data * data[ids.tolist().index(q)]).sum(1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), score[i]) for i in order]
    return out


def test_recall_and_exact_scores(spark, small_dir):
    larger = small_dir.replace("sf0.001", "sf0.1")
    vectors = read_corpus(spark, larger, "embeddings")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    expected = brute_force(rows, [r[0] for r in rows if r[0] % 20 == 0], 20)
    index = neighbours.build_index(vectors, 20, shard_rows=700)
    found = {}
    for r in neighbours.nearest(vectors.filter("vec_id % 20 = 0"), index, 20, block_rows=60).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert all(len(f) == 20 for f in found.values()) and found.keys() == expected.keys()
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 20 for q in expected]
    assert np.mean(hits) >= 0.95
    scores = {(q, i): s for q, near in expected.items() for i, s in near}
    assert all(abs(s - scores.get((q, i), s)) < 1e-12 for q, near in found.items() for i, s in near)


@pytest.mark.parametrize("kind", ["independent", "correlated", "wide"])
def test_recall_on_vectors_of_unequal_length(spark, kind):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(4000, 64))
    if kind != "independent":
        data = rng.normal(size=(4000, 12)) @ rng.normal(size=(12, 64)) + 0.3 * data
    if kind == "wide":
        data *= np.exp(rng.normal(size=(4000, 1)) * 0.5)
    rows = list(enumerate(data.astype(np.float32).tolist()))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    index, queries = neighbours.build_index(table, 20), table.filter("vec_id % 20 = 0")
    expected = {(q, i) for q, near in brute_force(rows, range(0, 4000, 20), 20).items() for i, _ in near}
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(queries, index, 20).collect()}
    assert len(found & expected) >= 0.9 * len(expected)
    assert {(r.query_id, r.vec_id) for r in neighbours.nearest(queries, index, 20, exact=True).collect()} == expected


def test_copies_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [1.0, 2.0, 0.5]) for i in range(60)] + [(i, rng.normal(0, 0.5, 3).tolist()) for i in range(60, 90)]
    odd = [(100, None), (101, [0.0, 0.0, 0.0]), (102, [1.0, None, 1.0]), (103, [float("nan"), 1.0, 1.0]),
           (104, [float("inf"), 1.0, 1.0]), (105, []), (106, [1.0, 1.0]), (None, [9.0, 9.0, 9.0]), (60, rows[60][1])]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows + odd], "vec_id long, embedding array<float>, shard int")
    found = neighbours.nearest(table, neighbours.build_index(table, 5), 5).collect()
    expected = brute_force(rows, [i for i, _ in rows], 5)
    assert {(r.query_id, r.rank): r.vec_id for r in found} == {
        (q, n): i for q, near in expected.items() for n, (i, _) in enumerate(near, 1)}
    assert neighbours.nearest(table.limit(0), neighbours.build_index(table.limit(0), 5), 5).collect() == []
