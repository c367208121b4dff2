"""A Merkle manifest of a dataset: one root for all rows, and a proof for each row.

Every row is a leaf of the tree of its part; eight consecutive nodes have one parent, and the
parts' roots are the leaves of a tree of their own.  Trees are stored as append logs: a node is
written when its last descendant is, so a log is in postorder and only ever grows at its end.

A builder takes an aligned run of leaves and logs the nodes above them; the last nodes of all runs
are the leaves of the next storey.  No task holds more than one run at a time, whatever the size of
a part.  The place of a node in its log follows from the sizes of the subtrees before it, so a proof
reads the siblings of a leaf by their places, without a search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillbook.llm.common import ascii_lower, in_fold, map_rows, read_corpus, staged

FAN = 8
LEVELS = 3  # of nodes that one builder logs above its leaves
RUN = FAN ** LEVELS

SIBLINGS = StructType([StructField("before", StringType()), StructField("after", StringType())])


def leaf_digest(values: list[Column]) -> Column:
    """Hex SHA-256 of the values, each as its number of UTF-8 bytes, a colon and itself; ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def log_place(level: int, number: int, leaves: int, height: int) -> int:
    """Place of a node in the log of a tree with so many leaves and levels above them.

    Before it stand all nodes of lower levels up to its own last leaf, its left neighbours, and the
    complete nodes of higher levels.
    """
    end = min((number + 1) * FAN ** level, leaves)
    lower = sum(-(-end // FAN ** k) for k in range(level))
    return lower + sum(number // FAN ** k for k in range(height - level + 1))


def height_above(leaves: int) -> int:
    """Levels that a builder adds: up to the root, but ``LEVELS`` at most. One leaf is its own root."""
    return next(h for h in range(LEVELS + 1) if FAN ** h >= leaves or h == LEVELS)


def log_nodes(leaves: list[str], height: int) -> list[str]:
    """All nodes above and including the leaves, each written as soon as its last child is."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def write(level: int, node: str, last: bool) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < height and (last or len(waiting[level]) == FAN):
            children, waiting[level] = waiting[level], []
            write(level + 1, sha256("".join(children).encode()).hexdigest(), last)

    for i, leaf in enumerate(leaves):
        write(0, leaf, i == len(leaves) - 1)
    return log


def siblings(log: list[str], leaf: int, leaves: int, height: int) -> list[tuple[str, str]]:
    """Digests before and after the leaf, and each of its ancestors below the top, among their parent's children."""
    path, number, count = [], leaf, leaves
    for level in range(height):
        first = number - number % FAN
        run = [log[log_place(level, k, leaves, height)] for k in range(first, min(first + FAN, count))]
        path.append(("".join(run[:number - first]), "".join(run[number - first + 1:])))
        number, count = number // FAN, -(-count // FAN)
    return path


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place`` (from 0, in ``order``) of each row in its ``tree``, and ``total``, the tree's rows.

    Rows are sorted in ranges and shifted by the sizes of the ranges before, so a tree that holds
    most rows is numbered by many tasks.  Among rows of equal order any may come first.
    """
    ranges = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The row's own number lets rows that are equal in all else go to several ranges.
    keys = ["tree", *order, "tie"]
    tied = staged(leaves, "leaves").withColumn("tie", F.monotonically_increasing_id())
    rows = staged(tied.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
                      .withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("at", 33)  # such ids hold the number of the partition above the 33rd bit
    whole = Window.partitionBy("tree")
    sizes = (rows.groupBy("tree", part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
                 .select("tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                         F.sum("n").over(whole).alias("total")))
    return (rows.withColumn("part", part).join(sizes, ["tree", "part"])
                .withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift", "tie"))


@F.pandas_udf(ArrayType(StringType()))
def logs_of(leaves: pd.Series, height: pd.Series) -> pd.Series:
    return pd.Series([log_nodes(list(nodes), h) for nodes, h in zip(leaves, height)])


def storeys(leaves: DataFrame) -> list[DataFrame]:
    """Logs of all trees, the lowest storey first, one row for each run of leaves.

    ``leaves`` has tree, place, total and node, and may have a struct ``row`` that is kept with the leaf.
    """
    found = []
    while True:
        # A run has RUN leaves at most, so the list is bounded.
        one = F.struct("place", "node", *[c for c in leaves.columns if c == "row"])
        runs = (leaves.groupBy("tree", F.floor(F.col("place") / RUN).alias("run"), "total")
                      .agg(F.array_sort(F.collect_list(one), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("leaves"))
                      .withColumn("height", F.least(F.lit(LEVELS), *[F.when(F.col("total") <= FAN ** h, h) for h in range(LEVELS)])))
        found.append(staged(runs.withColumn("log", logs_of("leaves.node", "height"))
                                .withColumn("total", F.ceil(F.col("total") / RUN)), "storey"))
        leaves = found[-1].filter("total > 1").select("tree", F.col("run").alias("place"), "total",
                                                      F.element_at("log", -1).alias("node"))
        if leaves.isEmpty():
            return found


def roots(logs: list[DataFrame]) -> DataFrame:
    """``tree`` and ``root`` of every tree."""
    return reduce(DataFrame.unionByName,
                  [s.filter("total = 1").select("tree", F.element_at("log", -1).alias("root")) for s in logs])


def with_paths(logs: list[DataFrame], above: DataFrame) -> DataFrame:
    """All leaves with ``path``: the siblings of the leaf and of its ancestors, from the leaf upwards.

    ``above`` has tree and path, the siblings of every tree's root and of what stands above it.
    """
    def paths(tree, leaves, height, log, path) -> Iterator[tuple]:
        upper = [(p["before"], p["after"]) for p in path]
        for i, leaf in enumerate(leaves):
            yield tree, *leaf.values(), siblings(log, i, len(leaves), height) + upper

    known = None
    for storey in reversed(logs):
        runs = storey.filter("total = 1").join(above, "tree")
        if known is not None:
            higher = known.select("tree", F.col("place").alias("run"), "path")
            runs = runs.unionByName(storey.filter("total > 1").join(higher, ["tree", "run"]))
        schema = StructType([StructField("tree", StringType()), *storey.schema["leaves"].dataType.elementType,
                             StructField("path", ArrayType(SIBLINGS))])
        known = map_rows(runs.select("tree", "leaves", "height", "log", "path"), lambda: paths, schema)
        if storey is not logs[0]:
            known = staged(known, "paths")
    return known


def merkle_proofs(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``row``, ``node`` (its digest), ``subroot`` of its tree, ``root`` of all trees, and ``path`` for each leaf.

    ``leaves`` has tree (a string, not null), node, a small struct ``row`` and the columns of ``order``,
    by which the leaves of a tree are arranged; trees are arranged by their names.  ``folded`` gets the root
    back from a leaf and its path.  Repeated rows are leaves of their own; no rows give no proofs.
    """
    logs = storeys(numbered(leaves, [*order, "node"]))
    trees = numbered(roots(logs).select(F.lit("").alias("tree"), F.col("root").alias("node"),
                                        F.struct("tree").alias("row"), F.col("tree").alias("name")), ["name"])
    upper = storeys(trees)
    nothing_above = roots(upper).select("tree", "root", F.array().cast(ArrayType(SIBLINGS)).alias("path"))
    tops = with_paths(upper, nothing_above.drop("root")).join(nothing_above.drop("path"), "tree")
    tops = staged(tops.select("row.tree", F.col("node").alias("subroot"), "root", "path"), "trees")
    return with_paths(logs, tops.select("tree", "path")).join(tops.drop("path"), "tree").select(
        "row", "node", "subroot", "root", "path")


def folded(node: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, node, lambda n, p: F.sha2(F.concat(p["before"], n, p["after"]), 256))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, with one tree for each language.

    Proofs are tried on a tampered copy as well: where the id's CRC-32 is divisible by three, the
    text loses its capitals (A-Z), and ``verified`` is false unless it had none.  Missing values count as
    such; a missing language comes first.
    """
    docs = read_corpus(spark, data_dir)
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    node = leaf_digest(values)
    tampered = F.when(in_fold(F.col("doc_id"), 3, 0), leaf_digest([*values[:-1], ascii_lower(F.col("text"))])).otherwise(node)
    leaves = docs.select(F.coalesce(F.concat(F.lit(":"), "lang"), F.lit("")).alias("tree"), "doc_id", node.alias("node"),
                         F.struct("doc_id", tampered.alias("tampered")).alias("row"))
    all_siblings = F.array_join(F.transform("path", lambda p: F.concat(p["before"], p["after"])), "")
    return (merkle_proofs(leaves, ["doc_id"])
            .select("row.doc_id", F.col("node").alias("leaf"), "subroot", "root", F.sha2(all_siblings, 256).alias("proof_sha256"),
                    folded(F.col("row.tampered"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
