from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest

from tillbook.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root and, for each leaf, its siblings as text, built level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for first in range(0, len(nodes), 8):
            run = nodes[first:first + 8]
            for k in range(len(run)):
                for i in members[first + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
        members = [sum(members[f:f + 8], []) for f in range(0, len(nodes), 8)]
        nodes = [digest("".join(nodes[f:f + 8])) for f in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    parts, out = {}, []
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        parts.setdefault(r[2], []).append(r)
    names = sorted(parts, key=lambda n: (n is not None, (n or "").encode()))
    built = {n: tree([leaf(r) for r in parts[n]]) for n in names}
    root, upper = tree([built[n][0] for n in names])
    for n, above in zip(names, upper):
        for r, path in zip(parts[n], built[n][1]):
            tampered = r
            if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0 and r[4] is not None:
                tampered = (*r[:4], "".join(c.lower() if c.isascii() else c for c in r[4]))
            node = leaf(tampered)
            for before, after in path + above:
                node = digest(before + node + after)
            out.append((r[0], leaf(r), built[n][0], root, digest("".join(b + a for b, a in path + above)), node, node == root))
    return out


@pytest.mark.parametrize("sizes", [[1], [8, 1], [9, 65, 3], [700, 64, 1, 513], [4200, 20]])
def test_proofs_equal_a_tree_built_level_by_level(spark, scratch_dir, sizes):
    rng = random.Random(sum(sizes))
    rows = [(i * 10 + k, rng.choice(["web", None]), f"l{k}É" if k else None, rng.choice([None, i]), rng.choice(["Ab É", "ab", "", None]))
            for k, n in enumerate(sizes) for i in range(n)]
    spark.createDataFrame(rng.sample(rows, len(rows)), COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    found = [tuple(r) for r in manifest.document_manifest(spark, scratch_dir).collect()]
    assert sorted(found) == sorted(expected(rows))


def test_odd_rows(spark, scratch_dir):
    rows = [(3, "s", "en", 1, "Same")] * 20 + [(None, None, None, None, None), (None, "s", "en", 2, "x"), (9, "s", "en", 3, "é" * 100_000)]
    docs = spark.createDataFrame([(*r, "more") for r in rows], f"{COLUMNS}, node string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = [tuple(r) for r in manifest.document_manifest(spark, scratch_dir).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)
    docs.limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert manifest.document_manifest(spark, f"{scratch_dir}/none").collect() == []


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 200, 512])
def test_logs_are_in_postorder(leaves):
    height = manifest.height_above(leaves)
    log = manifest.log_nodes([str(i) for i in range(leaves)], height)
    places, count = [], leaves
    for level in range(height + 1):
        places += [manifest.log_place(level, k, leaves, height) for k in range(count)]
        count = -(-count // 8)
    assert sorted(places) == list(range(len(log)))
    assert [log[manifest.log_place(0, i, leaves, height)] for i in range(leaves)] == [str(i) for i in range(leaves)]
    assert log[-1] == tree([str(i) for i in range(leaves)])[0]
