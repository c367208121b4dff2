"""The merchant directory: a table in which other jobs look up whose a bank text is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import merchants
from tillbook.plans.io import new_version_id, read_written, stage, write_table
from tillbook.session import work_dir
from tillbook.sources.ledger import read_table


def merchant_directory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the directory of all expenses' merchants and return it.

    The table is split and sorted by merchant text, so a lookup reads few of its row groups.
    """
    out = out_dir or work_dir(spark, "merchant_directory", new_version_id())
    texts = stage(merchants.merchant_texts(read_table(spark, data_dir, "transactions")), f"{out}/texts")
    directory = merchants.merchant_directory(texts)
    write_table(directory.repartitionByRange("merchant").sortWithinPartitions("merchant"), f"{out}/directory")
    return read_written(spark, f"{out}/directory")
