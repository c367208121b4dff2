"""The nightly run: import new bank files, re-file what lies under ``Other``, report monthly spending.

A run writes one version folder and then switches readers to it.  The first
version holds the whole ledger; each later one adds only its own transactions,
since older ones were filed when they came.  The report grows the same way, by
the sums of the new rows.  A run that stops midway leaves the version before in
place and is simply repeated.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.ids import check_fresh_ids
from tillbook.functions.money import money_sum
from tillbook.operators import categorize
from tillbook.plans.io import new_version_id, read_pointer, read_written, write_pointer, write_table
from tillbook.plans.maintenance import import_statement_batch
from tillbook.session import work_dir
from tillbook.sources.ledger import read_table

MONTH = ["user_id", "month", "category"]


@dataclass
class NightlyLedger:
    """What readers see after a run; ``files`` are the ids of all imported files."""

    categories: DataFrame
    transactions: DataFrame
    report: DataFrame
    files: DataFrame
    versions: list[str]


def current_ledger(spark: SparkSession, root: str) -> NightlyLedger | None:
    """The ledger of the last finished run below ``root``, if there is one."""
    try:
        out = f"{root}/{read_pointer(spark, root)}"
    except FileNotFoundError:
        return None
    # One row for each run so far.
    versions = [r["version"] for r in read_written(spark, f"{out}/versions").collect()]
    transactions, files = (spark.read.parquet(*[f"{root}/{v}/{name}" for v in versions]) for name in ("transactions", "files"))
    return NightlyLedger(read_written(spark, f"{out}/categories"), transactions, read_written(spark, f"{out}/report"), files, versions)


def monthly_report(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Expense sum and number of transactions per user, month and category name."""
    sums = (transactions.filter(F.col("type") == "expense")
                        .groupBy("user_id", "category_id", F.trunc("date", "month").alias("month"))
                        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("transactions")))
    names = categories.select(F.col("id").alias("category_id"), "user_id", F.col("name").alias("category"))
    return added_up(sums.join(names, ["category_id", "user_id"]))


def added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*MONTH).agg(money_sum(F.col("amount")).alias("amount"), F.sum("transactions").alias("transactions"))


def nightly_ledger_run(spark: SparkSession, data_dir: str, root: str | None = None, run_at=None) -> DataFrame:
    """Import the files of ``data_dir`` that no earlier run below ``root`` has imported; return the report.

    The first run starts from the ledger of ``data_dir``, later ones from the run before.  Rejected records are in
    ``import/rejects`` of the version's folder, with their reason.
    """
    root = root or work_dir(spark, "nightly", new_version_id())
    version, before = new_version_id(), current_ledger(spark, root)
    out, files = f"{root}/{version}", read_table(spark, data_dir, "bank_files")
    stamp = dt.datetime.now(dt.timezone.utc) if run_at is None else run_at
    if before is None:
        categories, transactions = (read_table(spark, data_dir, t) for t in ("categories", "transactions"))
    else:
        categories, transactions = before.categories, before.transactions
        files = files.join(before.files, "file_id", "left_anti")
        if files.isEmpty():
            return before.report
    write_table(files.select("file_id"), f"{out}/files")
    lines = read_table(spark, data_dir, "bank_lines").join(read_written(spark, f"{out}/files"), "file_id", "left_semi")
    import_statement_batch(files, lines, categories, transactions, f"{out}/import", stamp)
    categories = categories.unionByName(read_written(spark, f"{out}/import/new_categories").select(categories.columns))
    rows = read_written(spark, f"{out}/import/new_transactions").select(transactions.columns)
    if before is None:
        rows = transactions.unionByName(rows)

    write_table(categorize.other_candidates(rows, categories), f"{out}/candidates")
    moved, created = categorize.auto_categorize(rows, categories, candidates=read_written(spark, f"{out}/candidates"))
    check_fresh_ids(created, "id", categories)
    now = F.lit(stamp).cast("timestamp")
    created = created.withColumn("created_at", now).withColumn("updated_at", now)
    write_table(categories.unionByName(created.select(categories.columns)), f"{out}/categories")
    write_table(moved, f"{out}/moved")
    write_table(categorize.apply_moves(rows, read_written(spark, f"{out}/moved"), stamp), f"{out}/transactions")

    report = monthly_report(read_written(spark, f"{out}/transactions"), read_written(spark, f"{out}/categories"))
    write_table(report if before is None else added_up(before.report.unionByName(report)), f"{out}/report")
    versions = [*(before.versions if before else []), version]
    write_table(spark.createDataFrame([(v,) for v in versions], "version string"), f"{out}/versions")
    write_pointer(spark, root, version)
    return read_written(spark, f"{out}/report")
