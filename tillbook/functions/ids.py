"""Ids for new rows.

``assign_ids`` numbers new rows ``base + 1 .. base + n`` in the order of a
natural key without a global sort on one task: rows are range-partitioned
on the key (so partition i holds smaller keys than partition i + 1),
numbered within their partition by a window on the partition, and each
partition is shifted by the running total of the sizes before it (one small
aggregate whose row count is the partition count).  Range partitioning samples
its input anew each time, so the numbered rows are written once, and both the
sizes and the result are read from there.  Rerunning on the same input gives
the same ids.

``content_id`` derives an id from a natural key instead, so that batch jobs,
streams and restarts that create the same row agree on its id.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.plans.io import stage
from tillbook.session import work_dir


def max_id(*frames_and_cols: tuple[DataFrame, str]) -> int:
    """Largest id over several (frame, column) pairs; 0 when all are empty."""
    best = 0
    for frame, col in frames_and_cols:
        value = frame.agg(F.max(F.col(col)).alias("m")).first()["m"]
        if value is not None and value > best:
            best = int(value)
    return best


def assign_ids(df: DataFrame, key_cols: Sequence[str], base: int,
               id_col: str = "id", buckets: int | None = None) -> DataFrame:
    """Number the rows of ``df`` as ``base + 1 .. base + n`` in key order.

    ``key_cols`` must identify rows uniquely for the numbering to be
    deterministic.
    """
    spark = df.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in key_cols]
    ranged = df.repartitionByRange(n_buckets, *keys).withColumn("_bucket", F.spark_partition_id())
    keyed = stage(ranged.withColumn("_pos", F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*keys))), work_dir(spark, "staging", "ids", uuid.uuid4().hex))
    sizes = keyed.groupBy("_bucket").agg(F.max("_pos").alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    # offsets has one row per bucket: its size is bounded by n_buckets.
    return (keyed.join(F.broadcast(offsets), "_bucket")
                 .withColumn(id_col, (F.lit(base) + F.col("_offset") + F.col("_pos")).cast("bigint"))
                 .drop("_bucket", "_pos", "_offset"))


# Content-derived ids live in [2^62, 2^63), above ids handed out by counters.
CONTENT_ID_FLAG = 1 << 62
CONTENT_ID_MASK = (1 << 62) - 1


def content_id(*cols: str) -> F.Column:
    """An id derived from a natural key, the same whichever run or batch makes it.

    Streams and batch jobs that create the same row therefore agree on its
    id, and a restart recreates the same ids.  Use ``check_fresh_ids`` to
    prove the ids unique before publishing them.
    """
    hashed = F.xxhash64(*[F.col(c) for c in cols])
    return (hashed.bitwiseAND(F.lit(CONTENT_ID_MASK)).bitwiseOR(F.lit(CONTENT_ID_FLAG))).cast("bigint")


def packed_id(high: str, low: str, low_bits: int = 24) -> F.Column:
    """An id that holds both numbers of a two-part key exactly, so different keys never clash.

    Keys with a ``low`` of more bits, or a ``high`` that doesn't fit into what is left of 62, get a hashed id instead.
    """
    fits = (F.col(high).between(0, (1 << (62 - low_bits)) - 1) & F.col(low).between(0, (1 << low_bits) - 1))
    packed = F.lit(CONTENT_ID_FLAG) + F.col(high).cast("bigint") * (1 << low_bits) + F.col(low)
    return F.when(fits, packed.cast("bigint")).otherwise(content_id(high, low))


def check_fresh_ids(new: DataFrame, id_col: str, existing: DataFrame, existing_col: str = "id") -> None:
    """Fail when new content-derived ids repeat or collide with existing ids.

    Repeats are found with an aggregate over the new ids only.  Collisions
    are found by probing the existing ids with a semi-join against the
    distinct new ids; since content ids all lie in [2^62, 2^63), the probe
    first keeps existing ids in that range, a filter Parquet answers from
    row-group statistics, so tables numbered by counters are barely read.
    """
    ids = new.select(F.col(id_col).alias("_id"))
    repeated = ids.groupBy("_id").count().filter(F.col("count") > 1)
    if not repeated.isEmpty():
        raise ValueError(f"new ids in {id_col} repeat")
    below = ids.filter(F.col("_id") < F.lit(CONTENT_ID_FLAG))
    if not below.isEmpty():
        raise ValueError(f"new ids in {id_col} are outside the content-id range")
    old = (existing.select(F.col(existing_col).alias("_id"))
                   .filter(F.col("_id") >= F.lit(CONTENT_ID_FLAG)))
    if not old.join(ids.distinct(), "_id", "left_semi").isEmpty():
        raise ValueError(f"new ids in {id_col} collide with existing ids")
