"""Versions of the transactions table that share the folders of unchanged months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.io import read_written, write_table
from tillbook.schemas import TRANSACTIONS


def month_number() -> Column:
    """Year and month of ``date`` as one number, such as 202405; 0 without a date."""
    return F.coalesce(F.year("date") * 100 + F.month("date"), F.lit(0))


def month_folders(spark: SparkSession, version_dir: str) -> dict[int, str]:
    """The folder that holds each month of a version; there is one entry for every month of the calendar in use."""
    return {r["month"]: r["folder"] for r in read_written(spark, f"{version_dir}/months").collect()}


def read_months(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Transactions of some months' folders."""
    return spark.read.schema(TRANSACTIONS).parquet(*folders) if folders else spark.createDataFrame([], TRANSACTIONS)


def write_months(rows: DataFrame, version_dir: str, kept: dict[int, str]) -> None:
    """Write a version of ``rows`` and the months ``kept`` from versions before, whose folders are only named."""
    target = f"{version_dir}/transactions"
    by_month = rows.withColumn("month", month_number())
    # Rebalancing gathers a month's rows in few files, and splits a month that is too large for one.
    written = write_table(by_month.hint("rebalance", "month"), target, partition_by="month")
    new = [r["month"] for r in read_written(rows.sparkSession, target).select("month").distinct().collect()] if written else []
    folders = kept | {m: f"{target}/month={m}" for m in new}
    write_table(rows.sparkSession.createDataFrame(list(folders.items()), "month int, folder string"), f"{version_dir}/months")
