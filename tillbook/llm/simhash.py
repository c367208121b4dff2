"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked at a few differing bits.

Two fingerprints that differ in at most ``d`` bits are cut into ``d // 2 + 1``
segments, so that one segment differs by one bit at most.  Every segment is
indexed once for each of its bits with that bit wild; an equality join of these
variants proposes pairs, and the bit distance decides.  Copies share one
fingerprint and enter the join once, and a fingerprint has a bounded number of
others within ``d`` bits, so a large group of copies makes no square of pairs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillbook.llm.common import map_rows, read_corpus, staged

SEED = 42  # of XXH64, the seed that Spark's xxhash64 function uses as well


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text; a bit is 1 if it is set in over half the shingle hashes.

    A text of fewer words than a shingle is hashed as one; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle_words - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    count = np.zeros(64, np.int64)
    for at in range(0, len(last), 8192):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(first[at:at + 8192], last[at:at + 8192])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        count += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fp`` of every row; A-Z count as a-z, words end at ASCII white space."""
    return map_rows(docs.select("doc_id", "text"),
                    lambda: lambda doc_id, text: [(doc_id, fingerprint(text, shingle_words))],
                    StructType([docs.schema["doc_id"], StructField("fp", LongType())]))


def close_pairs(fps: DataFrame, max_bits: int) -> DataFrame:
    """Every pair ``a`` < ``b`` of distinct fingerprints (column ``fp``) at most ``max_bits`` apart, once."""
    segments = max_bits // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]

    def signed(x: int) -> int:
        return x - (1 << 64) if x >> 63 else x

    variants = F.array(*[F.struct(F.lit(bit).cast("byte").alias("bit"),
                                  F.col("fp").bitwiseAND(F.lit(signed(mask & ~(1 << bit)))).alias("rest"))
                         for lo, hi, mask in zip(edges, edges[1:], masks) for bit in range(lo, hi)])
    index = fps.select("fp", F.explode(variants).alias("v")).select("fp", "v.bit", "v.rest")
    # The table looks as small as the fingerprints it is made from, but has 64 rows for each; without
    # the hint Spark may gather it on the driver and broadcast it.
    a, b = index.alias("a").hint("merge"), index.alias("b")
    differing = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    # Segments that agree within a bit also agree in other variants; the pair counts in the
    # first such segment only, at its differing bit or else at the segment's first bit.
    conditions = []
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        within = [F.bit_count(differing.bitwiseAND(F.lit(signed(m)))) for m in masks[:i + 1]]
        conditions.append(F.col("a.bit").between(lo, hi - 1) & ((within[i] == 1) | (F.col("a.bit") == lo))
                          & reduce(lambda x, y: x & y, [w > 1 for w in within[:i]], F.lit(True)))
    return (a.join(b, (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
                   & (F.col("a.fp") < F.col("b.fp")) & (F.bit_count(differing) <= max_bits)
                   & reduce(lambda x, y: x | y, conditions))
             .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node linked to it directly or through others.

    ``links`` has two columns of nodes.  Each round links every neighbour of a
    node to the smallest of its neighbourhood, first the larger ones, then the
    smaller ones, until all links are stars around a root; the number of rounds
    grows with the logarithm of the longest chain.
    """
    u, v = links.columns

    def star(edges: DataFrame, large: bool) -> DataFrame:
        """Edges have u > v. Neighbours of a node (all, or the smaller ones) move to the smallest of them."""
        around = edges.select(F.col("u").alias("x"), F.col("v").alias("y"))
        if large:
            around = around.unionByName(edges.select(F.col("v").alias("x"), F.col("u").alias("y")))
        least = around.groupBy("x").agg(F.least(F.min("y"), F.first("x")).alias("m"))
        moved = around.join(least, "x")
        if large:
            return moved.filter("y > x").select(F.col("y").alias("u"), F.col("m").alias("v")).distinct()
        own = least.filter("m < x").select(F.col("x").alias("u"), F.col("m").alias("v"))
        return (moved.filter("y > m").select(F.col("y").alias("u"), F.col("m").alias("v"))
                     .unionByName(own).distinct())

    edges = staged(links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).filter("u > v").distinct(),
                   "links")
    before = None
    while True:
        seen = Observation()
        state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")))
        edges = staged(star(star(edges, True), False).observe(seen, state.cast("string").alias("state")), "links")
        if seen.get["state"] == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = seen.get["state"]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` (smallest doc_id reachable over links) of every row.

    Null and empty texts share the fingerprint 0 and are linked like any other.
    Repeated rows come back repeated; a row without doc_id gets the component of
    its fingerprint, null if no row of it has an id.  A doc_id may be of any type
    that has an order.
    """
    marked = staged(fingerprints(docs, shingle_words), "fingerprints")
    owners = staged(marked.groupBy("fp").agg(F.min("doc_id").alias("owner")), "owners")
    stars = smallest_reachable(close_pairs(owners, max_bits))
    grouped = (owners.join(stars, owners["fp"] == stars["node"], "left")
                     .select("fp", "owner", F.coalesce("root", "fp").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("owner").alias("component_id"))
    components = staged(grouped.join(smallest, "root").select("fp", "component_id"), "components")
    return marked.join(components, "fp").select("doc_id", "fp", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, two differing bits."""
    found = near_duplicates(read_corpus(spark, data_dir), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
