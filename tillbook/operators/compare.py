"""Differences between two versions of a table, or of a whole ledger, repeated rows counted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.ledger import Ledger


def _comparable(df: DataFrame, column: str) -> Column:
    """A column's value as text that differs wherever the value does; null stays null."""
    simple = not dict(df.dtypes)[column].startswith(("array", "struct", "map"))
    return F.col(column).cast("string") if simple else F.to_json(column)


def table_diff(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """One row for each key whose rows differ between ``old`` and ``new``.

    Rows are equal if all columns are, null and null included, and count as often as they occur.
    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns`` names the columns whose
    sets of values differ, and is empty if only the numbers of rows do.  Both versions have the same columns.
    """
    both = old.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    # Equal rows are counted before anything is compared, so a key with many copies is one row from here on.
    rows = both.groupBy(*old.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    changed = (rows.groupBy(key).agg(F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"),
                                     F.max(F.col("_old") != F.col("_new")).alias("_differs")).filter("_differs"))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    changed = changed.select(key, change.alias("change"), "old_rows", "new_rows")

    kept = changed.filter("change = 'changed'").select(F.col(key).alias("_key"))
    values = F.array(*[F.struct(F.lit(c).alias("column"), _comparable(old, c).alias("value")) for c in old.columns if c != key])
    columns = (rows.join(kept, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
                   .select(key, F.inline(values), (F.col("_old") > 0).alias("was"), (F.col("_new") > 0).alias("is"))
                   .groupBy(key, "column", "value").agg(F.max("was").alias("was"), F.max("is").alias("is"))
                   .filter(F.col("was") != F.col("is"))
                   .groupBy(F.col(key).alias("_key")).agg(F.sort_array(F.collect_set("column")).alias("_columns")))
    listed = F.when(F.col("change") == "changed", F.coalesce("_columns", F.array().cast("array<string>")))
    return (changed.join(columns, F.col(key).eqNullSafe(F.col("_key")), "left")
                   .select(key, "change", "old_rows", "new_rows", listed.alias("changed_columns")))


def ledger_diff(old: Ledger, new: Ledger) -> DataFrame:
    """``table_diff`` of the five ledger tables, with ``table_name``."""
    return reduce(DataFrame.unionByName, [
        table_diff(table, new.tables()[name]).select(F.lit(name).alias("table_name"), "*") for name, table in old.tables().items()])
