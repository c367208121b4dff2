"""Statement folders, reconciliation, merged categories and erased users.

All statement lines and names below are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators import ingest
from tillbook.plans import cleanup, maintenance, statements
from tillbook.plans.io import read_pointer, write_pointer
from tillbook.sources.bank_csv import read_statement_folder
from tillbook.sources.ledger import read_table

STATEMENTS = {
    1: 'Date,Description,Amount,Type,Category\n2024-01-05,"Shop\nnext door, ""Big""",-12.30,expense,Food\n\n'
       '2024-01-06,Salary,100.00,income,\nnot a date,x,1,expense,Food\n2024-01-07,last,-1,expense,Food',
    2: 'amount,date,category,type,description\r\n-5,2024-02-01,Food,expense,"two\r\nlines\n\nand a gap"\r\n\r\n'
       '-6,2024-02-02,Food,expense,plain\r\n',
    3: "",
}


def write_files(folder: str) -> str:
    for file_id, text in STATEMENTS.items():
        with open(f"{folder}/{file_id}.csv", "w", newline="") as f:
            f.write(text)
    return folder


@pytest.mark.parametrize("piece", ["128m", "20b"])
def test_files_are_cut_into_records_wherever_they_are_split(spark, scratch_dir, piece):
    write_files(scratch_dir)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        got = defaultdict(dict)
        for r in read_statement_folder(spark, scratch_dir).collect():
            got[r["file_id"]][r["line_no"]] = next(csv.reader(io.StringIO(r["line"], newline="")))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for file_id, text in STATEMENTS.items():
        expected = [cells for cells in csv.reader(io.StringIO(text, newline="")) if cells]
        assert [got[file_id][i + 1] for i in range(len(got[file_id]))] == expected


def test_a_folder_of_statements_is_imported(spark, small_dir, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    out = f"{scratch_dir}/out"
    ids = [r["file_id"] for r in read_table(spark, small_dir, "bank_files").orderBy("file_id").limit(2).collect()]
    for file_id, text in zip(ids, STATEMENTS.values()):
        with open(f"{scratch_dir}/in/{file_id}.csv", "w", newline="") as f:
            f.write(text)
    rows = {(r["file_id"], r["record_no"]): r
            for r in maintenance.import_statement_folder(spark, small_dir, f"{scratch_dir}/in", out).collect()}
    assert set(rows) == {(ids[0], 1), (ids[0], 2), (ids[0], 4), (ids[1], 1), (ids[1], 2)}
    assert rows[ids[0], 1]["description"] == 'Shop\nnext door, "Big"'
    assert rows[ids[0], 2]["category"] == "Other" and rows[ids[0], 2]["type"] == "income"
    assert rows[ids[1], 1]["description"] == "two\r\nlines\n\nand a gap"
    assert rows[ids[1], 2]["amount"] == Decimal("6.00")
    assert [tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [(ids[0], 3, "bad_date")]
    assert spark.read.parquet(f"{out}/ledger/ledger_transactions.parquet").select("id").distinct().count() == 5


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("stretch", [4096, 2])
def test_each_ledger_row_accounts_for_one_record(spark, request, monkeypatch, folder, stretch):
    data_dir = request.getfixturevalue(folder)
    monkeypatch.setattr(ingest, "RANKED_LINES", stretch)
    same = ["user_id", "account_id", "date", "type", "amount"]
    files, lines = read_table(spark, data_dir, "bank_files"), read_table(spark, data_dir, "bank_lines")
    records = ingest.statement_records(files, lines).join(files.select("file_id", "received_at"), "file_id").collect()
    # Rows for every second record, and for one more of each that came from the first file.
    first = min(r["file_id"] for r in records)
    held = [tuple(r[c] for c in same) for i, r in enumerate(records) if i % 2 or r["file_id"] == first]
    ledger = spark.createDataFrame(held, "user_id long, account_id long, date date, type string, amount decimal(18,2)")
    left = defaultdict(int)
    for key in held:
        left[key] += 1
    expected = {}
    for r in sorted(records, key=lambda r: (r["received_at"], r["file_id"], r["line_no"])):
        key = tuple(r[c] for c in same)
        expected[r["file_id"], r["line_no"]] = left[key] > 0
        left[key] -= 1
    got = {(r["file_id"], r["line_no"]): r["found"] for r in statements.reconciled_records(spark, data_dir, ledger).collect()}
    assert got == expected and set(got.values()) == {True, False}


def write_ledger(spark, folder, categories, transactions, rules):
    at, day = dt.datetime(2024, 1, 1), dt.date(2024, 1, 2)
    frames = {
        "categories": [(i, user, name, kind, None, None, parent, at, at) for i, user, name, kind, parent in categories],
        "transactions": [(i, user, 1, cat, Decimal(5), "expense", None, day, None, at, at) for i, user, cat in transactions],
        "budget_rules": [(i, user, cat, Decimal(5), "monthly", day, None, at, at) for i, user, cat in rules]}
    for name, rows in frames.items():
        stored, schema = schemas.LEDGER_TABLES[name]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{stored}.parquet")


def test_category_variants_are_merged(spark, scratch_dir):
    write_ledger(spark, f"{scratch_dir}/in",
                 [(1, 7, "Food", "expense", 2), (2, 7, " food", "expense", None), (3, 7, "FOOD ", "expense", 9),
                  (4, 7, "food", "income", 4), (5, 8, "Food", "expense", 3), (9, 7, "Home", "expense", 2)],
                 [(1, 7, 2), (2, 8, 2), (3, 7, 1), (4, 7, None)], [(1, 7, 3), (2, 7, 9)])
    root = f"{scratch_dir}/out"
    report = cleanup.merge_category_variants(spark, f"{scratch_dir}/in", root, dt.datetime(2025, 1, 1))
    assert sorted(map(tuple, report.collect())) == [(2, 7, 1, 2, 0), (3, 7, 1, 0, 1)]
    new = cleanup.current_ledger(spark, root)
    changed = F.col("updated_at") > F.lit("2024-06-01").cast("timestamp")

    def rows(table, *columns):
        return sorted((tuple(r) for r in read_table(spark, new, table).select("id", *columns, changed).collect()))
    # 1 had a variant of itself as parent; 4 named itself before and stays as it is.
    assert rows("categories", "parent_id") == [(1, None, True), (4, 4, False), (5, 1, True), (9, 1, True)]
    assert rows("transactions", "category_id") == [(1, 1, True), (2, 1, True), (3, 1, False), (4, None, False)]
    assert rows("budget_rules", "category_id") == [(1, 1, True), (2, 9, False)]
    assert cleanup.merge_category_variants(spark, new, f"{scratch_dir}/again").isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_erased_users_leave_no_rows(spark, request, scratch_dir, folder):
    data_dir = request.getfixturevalue(folder)
    users = read_table(spark, data_dir, "users")
    gone = {r["id"]: r["email"].strip().lower() for r in users.filter("id % 3 = 1").collect()}
    ids = spark.createDataFrame([(i,) for i in [*gone, -5]], "id long")
    counts = {r["table_name"]: r for r in cleanup.erase_users(spark, data_dir, ids, scratch_dir).collect()}
    new = cleanup.current_ledger(spark, scratch_dir)
    files = {r["file_id"] for r in read_table(spark, data_dir, "bank_files").collect() if r["user_id"] in gone}
    assert len(counts) == 9
    for name, (stored, _) in cleanup.TABLES.items():
        old = read_table(spark, data_dir, name).collect()
        stays = [r for r in old if not (
            r["id"] in gone if name == "users" else r["file_id"] in files if name == "bank_lines"
            else r["email"].strip().lower() in gone.values() if name == "signups" else r["user_id"] in gone)]
        assert sorted(map(str, read_table(spark, new, name).collect())) == sorted(map(str, stays)), name
        assert tuple(counts[stored])[1:] == (len(old), len(old) - len(stays), len(stays))
    assert counts["ledger_users"]["rows_removed"] == len(gone) > 0
    again = cleanup.erase_users(spark, new, ids, f"{scratch_dir}/again")
    assert again.agg(F.sum("rows_removed")).first()[0] == 0


def test_a_pointer_names_the_last_published_version(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        read_pointer(spark, scratch_dir)
    for version in ("b", "a", "10"):
        write_pointer(spark, scratch_dir, version)
        assert read_pointer(spark, scratch_dir) == version
