"""Merges and re-filing against DuckDB, ids of newly created rows aside.

New users and categories get content-derived ids in [2^62, 2^63); the
statements leave those ids null, and the Spark side blanks them the same
way after checking they are in that range.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillbook.functions.ids import CONTENT_ID_FLAG
from tillbook.operators import categorize, dimensions
from tillbook.sources.ledger import read_ledger, read_table

from oracle import assert_same


def blank_new(df, col):
    return df.withColumn(col, F.when(F.col(col) >= F.lit(CONTENT_ID_FLAG), F.lit(None).cast("bigint"))
                                .otherwise(F.col(col)))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_upsert_users(spark, request, folder):
    d = request.getfixturevalue(folder)
    merged = dimensions.upsert_users(read_table(spark, d, "signups"), read_table(spark, d, "users"))
    assert_same(blank_new(merged, "id"), d, dimensions.UPSERT_USERS_SQL)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_upsert_categories(spark, request, folder):
    d = request.getfixturevalue(folder)
    merged = dimensions.upsert_categories(read_table(spark, d, "users"), read_table(spark, d, "categories"))
    out = blank_new(merged, "id").select("id", "user_id", "name", "type", "color", "icon", "parent_id")
    assert_same(out, d, dimensions.UPSERT_CATEGORIES_SQL)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_auto_categorize(spark, request, folder):
    d = request.getfixturevalue(folder)
    ledger = read_ledger(spark, d)
    moved, _ = categorize.auto_categorize(ledger.transactions, ledger.categories)
    assert_same(blank_new(moved, "new_category_id"), d, categorize.AUTO_CATEGORIZE_SQL)
