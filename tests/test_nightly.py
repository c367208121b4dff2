"""The nightly run equals a plain replay of its steps, in one night or in several."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillbook.functions.text import DEFAULT_KEYWORD_RULES
from tillbook.operators import ingest
from tillbook.plans import nightly
from tillbook.sources.ledger import read_table


def replay(spark, data_dir):
    """Report by one pass over all rows in plain Python."""
    categories = {(r.id, r.user_id): r.name for r in read_table(spark, data_dir, "categories").collect()}
    rows = [(r.user_id, categories.get((r.category_id, r.user_id)), r.type, r.description, r.date, r.amount)
            for r in read_table(spark, data_dir, "transactions").collect()]
    records = ingest.statement_records(read_table(spark, data_dir, "bank_files"), read_table(spark, data_dir, "bank_lines"))
    rows += [(r.user_id, r.category, r.type, r.description, r.date, r.amount) for r in records.collect()]
    report = defaultdict(lambda: [0, 0])
    for user, name, kind, text, date, amount in rows:
        if name == "Other" and text is not None:
            name = next((label for label, words in DEFAULT_KEYWORD_RULES if any(w in text.lower() for w in words)), name)
        if kind == "expense" and name is not None:
            entry = report[user, date.replace(day=1), name]
            entry[0] += amount
            entry[1] += 1
    return {key: tuple(value) for key, value in report.items()}


def found(report):
    rows = report.collect()
    out = {(r.user_id, r.month, r.category): (r.amount, r.transactions) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_one_night(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert found(nightly.nightly_ledger_run(spark, data_dir)) == replay(spark, data_dir)


def test_two_nights_equal_one_and_a_third_changes_nothing(spark, small_dir, scratch_dir):
    for table in ("ledger_categories", "ledger_transactions", "bank_export_lines"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{scratch_dir}/early/{table}.parquet")
    files = spark.read.parquet(f"{small_dir}/bank_export_files.parquet")
    files.filter(F.col("file_id") % 2 == 0).write.parquet(f"{scratch_dir}/early/bank_export_files.parquet")
    root = f"{scratch_dir}/nightly"
    first = nightly.nightly_ledger_run(spark, f"{scratch_dir}/early", root)
    early = found(first)
    assert found(nightly.nightly_ledger_run(spark, small_dir, root)) == replay(spark, small_dir) != early
    held = nightly.current_ledger(spark, root)
    assert found(nightly.monthly_report(held.transactions, held.categories)) == replay(spark, small_dir)
    ids = held.transactions.count()
    assert held.transactions.select("id").distinct().count() == ids and found(first) == early
    nightly.nightly_ledger_run(spark, small_dir, root)
    assert nightly.current_ledger(spark, root).versions == held.versions
