"""Merchant reach for any period, answered from daily sketches that are stored once.

A sketch has a bounded size, and sketches of several days merge into that of the
whole period, so a question costs one small row per user and day, however many
transactions there were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import to_date
from tillbook.operators import approx
from tillbook.plans.io import new_version_id, write_table
from tillbook.session import work_dir
from tillbook.sources.ledger import read_table

FIRST_DATE, LAST_DATE = dt.date(2023, 7, 1), dt.date(2024, 6, 28)


def store_daily_merchants(spark: SparkSession, data_dir: str, out: str) -> int:
    """Write the merchant sketches of all users and days to ``out``, in one folder for each month."""
    sketches = approx.daily_merchant_sketches(read_table(spark, data_dir, "transactions"))
    by_month = sketches.withColumn("month", F.date_format("date", "yyyy-MM"))
    # Rebalancing gathers a month's rows in few files, and splits a month that is too large for one.
    return write_table(by_month.hint("rebalance", "month"), out, partition_by="month")


def stored_merchant_reach(spark: SparkSession, sketches: str, first_date=FIRST_DATE, last_date=LAST_DATE) -> DataFrame:
    """Estimated distinct merchants per user between two days, both included, from the stored sketches alone."""
    first, last = to_date(first_date), to_date(last_date)
    months = spark.read.schema("user_id long, date date, merchants binary, month string").parquet(sketches).filter(
        F.col("month").between(f"{first:%Y-%m}", f"{last:%Y-%m}"))
    return approx.merchant_reach(months, first, last)


def merchant_reach(spark: SparkSession, data_dir: str, first_date=FIRST_DATE, last_date=LAST_DATE) -> DataFrame:
    """Store the sketches of a ledger and answer one period from them."""
    out = work_dir(spark, "merchant_reach", new_version_id())
    store_daily_merchants(spark, data_dir, out)
    return stored_merchant_reach(spark, out, first_date, last_date)
