from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from tillbook.llm import simhash


def components(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {n: find(n) for n in nodes}


def test_fingerprint_follows_its_definition(spark):
    text = "The  Quick\tbrown fox\n\nJUMPS over é the quick brown fox"
    words = text.replace("\t", " ").replace("\n", " ").lower().split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    hashes = [r.h % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string")
              .select(F.xxhash64("s").alias("h")).collect()]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text, 3) % 2**64 == expected
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0
    two = spark.createDataFrame([("one two",)], "s string").select(F.xxhash64("s")).first()[0]
    assert simhash.fingerprint("One  two", 3) == two


def test_close_pairs_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(12)]
    values = set(base) | {0, 2**64 - 1, 1, 3}
    for b in base:
        for _ in range(12):
            x = b
            for _ in range(rng.choice([1, 1, 2, 3])):
                x ^= 1 << rng.randrange(64)
            values.add(x)
    values = [v - 2**64 if v >> 63 else v for v in values]
    fps = spark.createDataFrame([(v,) for v in values], "fp long")
    for bits in (0, 1, 2, 3):
        expected = {(a, b) for a, b in combinations(sorted(values), 2) if bin((a ^ b) % 2**64).count("1") <= bits}
        found = [tuple(r) for r in simhash.close_pairs(fps, bits).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_pairs_are_joined_without_a_broadcast(spark, scratch_dir):
    """A stored table looks small enough to broadcast, but each of its rows enters the join 64 times."""
    spark.range(1000).select(F.xxhash64("id").alias("fp")).write.parquet(f"{scratch_dir}/fps")
    plan = simhash.close_pairs(spark.read.parquet(f"{scratch_dir}/fps"), 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_smallest_reachable_on_chains_and_cycles(spark):
    rng = random.Random(5)
    nodes = list(range(-40, 260))
    order = rng.sample(nodes, len(nodes))
    pairs = list(zip(order[:100], order[1:100])) + [tuple(rng.sample(order[100:200], 2)) for _ in range(60)]
    links = spark.createDataFrame(pairs + pairs[:5] + [(7, 7)], "a long, b long")
    found = {r.node: r.root for r in simhash.smallest_reachable(links).collect()}
    expected = {n: r for n, r in components(pairs, nodes).items() if n != r}
    assert found == expected


def test_odd_rows(spark):
    rows = [(5, None, 1), (3, "", 1), (9, "a b c d", 2), (9, "a b c d", 2), (8, "A  b\nc d", 3), (None, "a b c d", 0),
            (12, "x " * 30000, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp long")
    found = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(-1, 8), (3, 3), (5, 3), (8, 8), (9, 8), (9, 8), (12, 12)]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
