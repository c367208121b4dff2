"""Re-filing a stored ledger again writes only the months that change."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillbook.functions.text import DEFAULT_KEYWORD_RULES
from tillbook.plans.io import read_pointer
from tillbook.plans.maintenance import auto_categorize
from tillbook.plans.months import month_folders, month_number, read_months
from tillbook.sources.ledger import read_table


def test_months_without_moved_rows_keep_their_files(spark, small_dir, scratch_dir):
    def current():
        return month_folders(spark, f"{scratch_dir}/{read_pointer(spark, scratch_dir)}")

    moved = auto_categorize(spark, small_dir, scratch_dir)
    first, stored = current(), read_table(spark, small_dir, "transactions")
    assert moved.count() > 0 and auto_categorize(spark, small_dir, scratch_dir).isEmpty() and current() == first

    rows = read_months(spark, list(first.values()))
    categories = read_table(spark, small_dir, "categories").filter("name = 'Other'").select(F.col("id").alias("category_id"), "user_id")
    left = rows.join(categories, ["category_id", "user_id"], "left_semi").filter("description is not null")
    text = left.groupBy(F.lower("description").alias("text")).count().orderBy("count", "text").first()["text"]
    more = auto_categorize(spark, small_dir, scratch_dir, rules=(*DEFAULT_KEYWORD_RULES, ("Rare", (text,))))
    months = {r[0] for r in stored.join(more, "id", "left_semi").select(month_number()).distinct().collect()}
    second = current()
    assert 0 < len(months) < len(first) and {m for m in first if first[m] != second[m]} == months and first.keys() == second.keys()

    # Nothing is lost, and only moved rows differ from the stored ledger.
    rows, every = read_months(spark, list(second.values())), moved.unionByName(more)
    assert rows.count() == stored.count()
    same = [c for c in stored.columns if c not in ("category_id", "updated_at")]
    assert rows.select(same).exceptAll(stored.select(same)).isEmpty()
    assert rows.join(every, "id", "left_anti").select(stored.columns).exceptAll(stored).isEmpty()
    assert rows.join(every.select("id", "new_category_id"), "id").filter("category_id != new_category_id").isEmpty()
