"""Writing tables: new versions, snapshots and row-count observations."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: str | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The count is taken by an ``Observation`` during the write itself, so the
    data is produced once.
    """
    obs = Observation()
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
       .write.mode(mode).option("compression", COMPRESSION).parquet(path, partitionBy=partition_by))
    return int(obs.get["rows"])


def read_written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write an intermediate table once and read it back.

    Used where several parts of one job consume the same reduced table: the
    inputs behind it are then scanned once, and the lineage is cut at the
    written table.
    """
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(folder)
    return df.sparkSession.read.parquet(folder)


def new_version_id() -> str:
    return uuid.uuid4().hex


def _versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Published versions with their numbers, newest last; one short line for each switch."""
    try:
        rows = spark.read.schema("number long, version string").csv(f"{folder}/_current").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((r["number"], r["version"]) for r in rows)


def write_pointer(spark: SparkSession, folder: str, version: str) -> None:
    """Point ``folder`` at one of its versions.

    Every switch adds a small file and readers take the newest one, so a stop
    in the middle leaves the version before in place.
    """
    number = max((n for n, _ in _versions(spark, folder)), default=0) + 1
    (spark.createDataFrame([(number, version)], "number long, version string").coalesce(1)
          .write.mode("append").csv(f"{folder}/_current"))


def read_pointer(spark: SparkSession, folder: str) -> str:
    versions = _versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no current version under {folder}")
    return versions[-1][1]
