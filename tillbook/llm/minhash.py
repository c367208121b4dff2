"""MinHash near-duplicates: documents whose sets of word shingles overlap in a given share.

Signatures are cut into bands, and equal bands propose pairs.  A pair's signatures are then compared
a batch at a time; it is dropped as soon as the posterior probability of enough similarity falls
below a small bound.  What survives is decided on the full sets.

Documents with equal sets enter once.  Members of a band are not all paired with each other: first
each meets the band's most central member, and only members which that leaves in different
components are compared further, if they share one of their rarest shingles.  So a large group of
near copies costs little more than its number of rows.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tillbook.llm.common import map_rows, read_corpus, staged
from tillbook.llm.simhash import smallest_reachable

#: 36 bands of 7 hashes miss a pair with similarity 0.85 once in a million.
BANDS, ROWS = 36, 7
MISS = 1e-6  # posterior probability of a link at which a pair is dropped

_random = np.random.default_rng(12)
FLIPS = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32)
FACTORS = _random.integers(0, 1 << 31, (BANDS * ROWS, 1), np.uint32) * 2 + 1
STEP = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio, odd


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of so many words.

    A-Z count as a-z, and words end at ASCII white space.  Fewer words than a shingle make one; none, none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed, width = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ mixed >> np.uint64(29)) * STEP + hashed[i:i + len(mixed)]
    return np.unique((mixed ^ mixed >> np.uint64(32)) * STEP)


def node_of(shingles: np.ndarray) -> bytes:
    """Names a set of shingles; texts with equal sets share it."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    values, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(FLIPS), 2**32 - 1, np.uint32)
    for at in range(0, len(values), 128):
        np.minimum(least, ((values[at:at + 128] ^ FLIPS) * FACTORS).min(1), out=least)
    return least


def fewest_equal(compared: int, similarity: float) -> int:
    """Equal hashes out of those compared below which a pair is dropped.

    With nothing known beforehand, similarity follows a beta distribution after the comparison; its
    upper tail is the sum of a binomial's lower terms.
    """
    tail, n = 0.0, compared + 1
    for equal in range(compared + 1):
        tail += comb(n, equal) * similarity ** equal * (1 - similarity) ** (n - equal)
        if tail >= MISS:
            return equal
    return compared


def likely(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes whose signatures, compared band by band, leave a link possible."""
    limits = [fewest_equal(ROWS * (i + 1), percent / 100) for i in range(BANDS)]

    def compare(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, BANDS, ROWS) for c in ("x", "y"))
            left, equal = np.arange(len(x)), np.zeros(len(x), np.int64)
            for band in range(BANDS):
                equal += (x[left, band] == y[left, band]).sum(1)
                keep = equal >= limits[band]
                left, equal = left[keep], equal[keep]
            yield batch.select(["a", "b"]).take(pa.array(left))

    both = (pairs.join(signatures.select(F.col("node").alias("a"), F.col("signature").alias("x")), "a")
                 .join(signatures.select(F.col("node").alias("b"), F.col("signature").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a binary, b binary")


def enough(common: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether so many common shingles link sets of these sizes: their share of the union reaches the percentage."""
    return (100 + percent) * common >= percent * (a + b)


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets overlap enough."""
    a, b = (sets.select(F.col("node").alias(n), F.col("items").alias(f"of_{n}")) for n in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(a, "a").join(b, "b").filter(enough(common, F.size("of_a"), F.size("of_b"), percent)).select("a", "b")


def members_of_bands(nodes: DataFrame) -> DataFrame:
    """``band``, ``node``, ``hub`` and ``members`` for every band that several nodes share.

    The hub is the member whose bands have most members in all: in a group of near copies, the least changed one.
    """
    width = 2 * ROWS
    keys = [F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(BANDS)]
    rows = nodes.select("node", F.explode(F.array(*keys)).alias("band"))
    shared = staged(rows.join(rows.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1"), "band"), "bands")
    weights = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    hubs = (shared.join(weights, "node").groupBy("band")
                  .agg(F.max(F.struct("weight", "node")).alias("hub")).select("band", "hub.node"))
    return staged(shared.join(hubs.withColumnRenamed("node", "hub"), "band"), "members")


def pairs_left(members: DataFrame, sets: DataFrame, stars: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may be linked, among members of bands which the hub didn't unite.

    With the shingles of a set sorted from rare to frequent, the first one that a pair has in common leaves it
    no more common ones than follow in either set.  Only shingles that leave enough for a partner of some size
    are joined, and only with partners of that size.  Copies with many changes start with rare
    shingles, so they meet few others.
    """
    def component(node: str) -> DataFrame:
        return stars.select(F.col("node").alias(node), F.col("root").alias(f"{node}_root"))

    placed = (members.filter("members > 2").join(component("node"), "node", "left").join(component("hub"), "hub", "left")
                     .select("band", "node", F.coalesce("node_root", "node").alias("component"),
                             (F.coalesce("node_root", "node") != F.coalesce("hub_root", "hub")).alias("apart")))
    unfinished = placed.filter("apart").select("band").distinct()
    nodes = placed.join(unfinished, "band", "left_semi").groupBy("node", "component").agg(F.max("apart").alias("apart"))
    items = staged(sets.join(nodes, "node").select("node", "component", "apart", F.size("items").alias("size"),
                                                   F.explode("items").alias("item")), "items")
    place = F.row_number().over(Window.partitionBy("node").orderBy("n", "item")) - 1
    # The largest size of a partner for which the shingles from here on are enough.
    room = F.floor((100 + percent) * (F.col("size") - place) / percent) - F.col("size")
    smallest = F.ceil(F.col("size") * percent / 100)
    known = staged(items.join(items.groupBy("item").agg(F.count(F.lit(1)).alias("n")), "item").withColumn("room", room)
                        .filter((F.col("n") > 1) & (F.col("room") >= smallest)).drop("n"), "first-items")

    def size_class(size: Column) -> Column:
        return F.floor(F.log(1.02, size.cast("double"))).cast("int")

    s = known.filter("room >= size").withColumn("class", size_class(F.col("size"))).alias("s")
    l = known.withColumn("class", F.explode(F.sequence(size_class(smallest), size_class(F.least("size", "room"))))).alias("l")
    fits = ((F.col("s.item") == F.col("l.item")) & (F.col("s.class") == F.col("l.class"))
            & (F.col("s.component") != F.col("l.component"))
            & (F.col("s.size") <= F.least("l.size", "l.room")) & (F.col("l.size") <= F.col("s.room")))
    pair = F.least("s.node", "l.node").alias("a"), F.greatest("s.node", "l.node").alias("b")
    return (s.filter("apart").join(l, fits).select(*pair)
             .unionByName(s.filter("not apart").join(l.filter("apart"), fits).select(*pair)).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest doc_id reachable over links) of every row.

    Rows are linked if their common shingles make up the percentage of all their shingles.  Texts without
    words, null among them, are linked with nothing, not even each other.  Repeated rows come back repeated;
    a row without doc_id gets its group's smallest one, null if there is none.
    """
    def describe(doc_id, text_hash, text):
        found = shingle_hashes(text, shingle_words)
        if not len(found):
            return [(doc_id, text_hash, 0, None, None)]
        # Half of each hash tells different values apart well enough.
        return [(doc_id, text_hash, len(found), node_of(found), signature(found).astype("<u2").tobytes())]

    def full_set(text):
        found = shingle_hashes(text, shingle_words)
        return [(node_of(found), found.view(np.int64).tolist())]

    keyed = docs.select("doc_id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("text_hash"), "text")
    rows = staged(map_rows(keyed, lambda: describe, StructType([
        docs.schema["doc_id"], StructField("text_hash", BinaryType()), StructField("n_shingles", LongType()),
        StructField("node", BinaryType()), StructField("signature", BinaryType())])), "signatures")
    # Texts with equal sets are one node.
    nodes = staged(rows.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("owner"), F.min("text_hash").alias("text_hash"), F.any_value("signature").alias("signature")), "nodes")

    members = members_of_bands(nodes)
    spokes = members.filter("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    close = staged(likely(spokes, nodes, percent), "close-pairs")
    wanted = (close.select(F.explode(F.array("a", "b")).alias("node")).unionByName(members.filter("members > 2").select("node"))
                   .distinct().join(nodes, "node").select("text_hash"))
    texts = keyed.join(wanted, "text_hash", "left_semi").dropDuplicates(["text_hash"]).select("text")
    sets = staged(map_rows(texts, lambda: full_set, "node binary, items array<long>"), "sets")

    links = staged(linked(close, sets, percent), "links")
    left = staged(likely(pairs_left(members, sets, smallest_reachable(links), percent), nodes, percent), "close-pairs")
    stars = smallest_reachable(links.unionByName(linked(left, sets, percent)))
    grouped = nodes.join(stars, "node", "left").select("node", "owner", F.coalesce("root", "node").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("owner").alias("component_id"))
    components = staged(grouped.join(smallest, "root").select("node", "component_id"), "components")
    return (rows.join(components, "node", "left")
                .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: five-word shingles, 85 of 100 in common."""
    found = near_duplicates(read_corpus(spark, data_dir), shingle_words=5, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
