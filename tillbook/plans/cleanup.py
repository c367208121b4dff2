"""Jobs that take data out of the ledger: merging categories and erasing users.

Each job writes complete new versions of the tables it changes into one new
data folder, named like the stored tables, and only then points readers to it
(``current_ledger``).  Nobody sees some tables changed and others not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.text import normalized_name
from tillbook.plans.io import new_version_id, read_pointer, read_written, write_pointer, write_table
from tillbook.session import work_dir
from tillbook.sources.ledger import read_table, table_path

TABLES = schemas.LEDGER_TABLES | schemas.INPUT_TABLES


def current_ledger(spark: SparkSession, root: str) -> str:
    """The data folder that the jobs of this module published last under ``root``."""
    return f"{root}/{read_pointer(spark, root)}"


def merged_variants(categories: DataFrame) -> DataFrame:
    """Categories to remove and the one that stays: ``category_id, user_id, kept_id``.

    Categories of one user and type whose names differ only by letter case or
    outer white space are one; the smallest id stays.
    """
    named = categories.select("id", "user_id", "type", normalized_name(F.col("name")).alias("name"))
    kept = named.groupBy("user_id", "type", "name").agg(F.min("id").alias("kept_id"))
    return (named.join(kept, ["user_id", "type", "name"]).filter("id != kept_id")
                 .select(F.col("id").alias("category_id"), "user_id", "kept_id").distinct())


def _refiled(table: DataFrame, merged: DataFrame, column: str, now: Column) -> DataFrame:
    """``table`` with the category that stays in ``column``; ``updated_at`` moves on changed rows."""
    moves = merged.select(F.col("category_id").alias(column), "kept_id")
    changed = F.col("kept_id").isNotNull()
    return table.join(moves, column, "left").withColumns({
        column: F.coalesce("kept_id", column),
        "updated_at": F.when(changed, now).otherwise(F.col("updated_at"))}).select(*table.columns, changed.alias("_changed"))


def merge_category_variants(spark: SparkSession, data_dir: str, root: str | None = None,
                            changed_at=None) -> DataFrame:
    """Merge categories that differ only by letter case or outer blanks.

    Transactions, budget rules and child categories follow to the category that
    stays; one that would become its own parent loses its parent.  Returns one row per
    removed category with the numbers of transactions and budget rules moved.
    """
    root, version = root or work_dir(spark, "merged_categories"), new_version_id()
    out = f"{root}/{version}"
    now = F.current_timestamp() if changed_at is None else F.lit(changed_at).cast("timestamp")
    categories = read_table(spark, data_dir, "categories")
    write_table(merged_variants(categories), f"{out}/merged")
    merged = read_written(spark, f"{out}/merged")

    report = merged
    for name in ("transactions", "budget_rules"):
        table = read_table(spark, data_dir, name)
        write_table(_refiled(table, merged, "category_id", now).drop("_changed"), table_path(out, TABLES[name][0]))
        moved = table.groupBy("category_id").agg(F.count(F.lit(1)).alias(name))
        report = report.join(moved, "category_id", "left")

    staying = categories.join(merged.select(F.col("category_id").alias("id")), "id", "left_anti")
    parents = _refiled(staying.select(categories.columns), merged, "parent_id", now)
    own_parent = F.col("_changed") & (F.col("parent_id") == F.col("id"))
    write_table(parents.withColumn("parent_id", F.when(~own_parent, F.col("parent_id"))).drop("_changed"),
                table_path(out, TABLES["categories"][0]))

    write_table(report.select("category_id", "user_id", "kept_id",
                              *[F.coalesce(n, F.lit(0)).alias(n) for n in ("transactions", "budget_rules")]),
                f"{out}/report")
    write_pointer(spark, root, version)
    return read_written(spark, f"{out}/report")


def erase_users(spark: SparkSession, data_dir: str, user_ids: DataFrame, root: str | None = None) -> DataFrame:
    """Erase users from the ledger and from every raw input that holds their data.

    ``user_ids`` has the ids in its first column; those without a stored user
    erase nothing.  With the users go all rows that name them, the lines of
    their statement files, and signup requests under their email in any letter case.
    Returns ``table_name, rows_before, rows_removed, rows_left`` of every table.
    """
    root, version = root or work_dir(spark, "erased_users"), new_version_id()
    out = f"{root}/{version}"
    wanted = user_ids.select(F.col(user_ids.columns[0]).cast("long").alias("id")).distinct()
    # Only ids are written: the job itself must not leave a copy of what it erases.
    known = read_table(spark, data_dir, "users")
    write_table(known.select("id").join(wanted, "id", "left_semi").distinct(), f"{out}/erased_ids")
    erased = read_written(spark, f"{out}/erased_ids")
    users = erased.select(F.col("id").alias("user_id"))
    files = read_table(spark, data_dir, "bank_files").join(users, "user_id", "left_semi").select("file_id").distinct()
    emails = known.join(erased, "id", "left_semi").select(normalized_name(F.col("email")).alias("_email")).distinct()

    counts = []
    for name, (stored, _) in TABLES.items():
        table = read_table(spark, data_dir, name)
        if name == "users":
            left = table.join(erased, "id", "left_anti")
        elif name == "bank_lines":
            left = table.join(files, "file_id", "left_anti")
        elif name == "signups":
            left = table.join(emails, normalized_name(F.col("email")) == F.col("_email"), "left_anti")
        else:
            left = table.join(users, "user_id", "left_anti")
        kept = write_table(left.select(table.columns), table_path(out, stored))
        counts.append((stored, table.count(), kept))
    write_pointer(spark, root, version)
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_left long").select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_left")).alias("rows_removed"), "rows_left")
