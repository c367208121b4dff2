from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillbook.llm import minhash


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(rows, width, percent):
    """Component of every row, by comparing all pairs."""
    sets = [shingles(t, width) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        if d is not None:
            least[find(i)] = min(d, least.get(find(i), d))
    return [(d, len(s), least.get(find(i)) if s else d) for i, ((d, _), s) in enumerate(zip(rows, sets))]


def family(rng, words, copies, most_edits):
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randint(0, most_edits)):
            at = rng.randrange(len(text))
            text[at:at + rng.choice([0, 1, 1, 1])] = [f"v{rng.randrange(10 ** 6)}"]
        yield " ".join(text)


@pytest.mark.parametrize("seed, base", [(1, True), (2, False)])
def test_groups_equal_all_pairs(spark, seed, base):
    rng = random.Random(seed)
    texts = [t for _ in range(40) for t in family(rng, rng.choice([3, 12, 60, 150, 400]), rng.randint(1, 5), 4)]
    # A large group in which some copies are linked to few others, or to none.
    texts += [t for t in family(rng, 150, 150, 6)][0 if base else 1:]
    texts += rng.sample(texts, 40)
    rows = list(enumerate(rng.sample(texts, len(texts))))
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 5, 85)
    assert sorted(map(tuple, found.collect())) == sorted(groups(rows, 5, 85))


def test_members_left_apart_are_compared(spark):
    """Without a least changed copy as hub, links inside a band are still found."""
    rng = random.Random(4)
    texts = [t for _ in range(6) for t in family(rng, 100, 12, 3)]
    sets = {minhash.node_of(h): h for h in (minhash.shingle_hashes(t, 5) for t in texts)}
    nodes, worst = sorted(sets), min(sets)
    members = spark.createDataFrame([(1, n, worst, len(nodes)) for n in nodes], "band long, node binary, hub binary, members long")
    items = spark.createDataFrame([(n, h.view("i8").tolist()) for n, h in sets.items()], "node binary, items array<long>")
    left = minhash.pairs_left(members, items, spark.createDataFrame([], "node binary, root binary"), 85)
    found = {(bytes(r.a), bytes(r.b)) for r in minhash.linked(left, items, 85).collect()}
    plain = {n: set(h.tolist()) for n, h in sets.items()}
    assert found == {(a, b) for a, b in combinations(nodes, 2) if worst not in (a, b)
                     and 100 * len(plain[a] & plain[b]) >= 85 * len(plain[a] | plain[b])}


def test_unlikely_pairs_are_dropped(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(base), " ".join(base[:280]), " ".join(base[:100] + [f"x{rng.random()}" for _ in range(200)])]
    sets = [minhash.shingle_hashes(t, 5) for t in texts]
    nodes = spark.createDataFrame([(bytes([i]), minhash.signature(s).astype("<u2").tobytes()) for i, s in enumerate(sets)],
                                  "node binary, signature binary")
    pairs = nodes.select(F.col("node").alias("a")).join(nodes.select(F.col("node").alias("b")), F.col("a") < F.col("b"))
    assert [(bytes(r.a), bytes(r.b)) for r in minhash.likely(pairs, nodes, 85).collect()] == [(b"\x00", b"\x01")]


def test_odd_rows(spark):
    long = " ".join(f"n{i}" for i in range(30_000))
    rows = [(5, None), (3, ""), (4, " \n"), (9, "a b c"), (9, "a b c"), (8, "A  b\nc"), (None, "a b c"), (None, "lone"),
            (12, long), (11, long + " end"), (2, "x " * 50), (1, "x " * 60)]
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "doc_id long, text string, n_shingles long, node string")
    found = minhash.near_duplicates(docs, 5, 85)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(groups(rows, 5, 85), key=str)
    assert minhash.near_duplicates(docs.limit(0)).collect() == []
