"""Queries without a SQL statement, checked against brute-force versions.

The statement parser is compared with Python's ``csv`` module over every
stored line; the cleaning rules with a direct Python reading of them; the
month-end replays with the single-date queries run once per month.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from tillbook.operators import anomalies, forecast, history
from tillbook.plans import statements
from tillbook.sources.ledger import read_ledger, read_table

FIELDS = ("date", "description", "amount", "type", "category")
CAPITALIZED = {"Date", "Description", "Amount", "Type", "Category"}


def python_records(lines):
    """Records of every file by the rules, using the csv module to split fields."""
    by_file: dict[int, dict[int, str]] = {}
    for r in lines:
        by_file.setdefault(r["file_id"], {})[r["line_no"]] = r["line"]
    out = {}
    for fid, numbered in by_file.items():
        header = next(csv.reader([numbered[1]]))
        names = [h.lower() if h in CAPITALIZED else (h if h in FIELDS else None) for h in header]
        for no, line in numbered.items():
            if no == 1 or line.strip() == "":
                continue
            cells = next(csv.reader([line]))
            if len(cells) != len(header):
                out[(fid, no)] = {f: None for f in FIELDS}
                continue
            rec = {f: None for f in FIELDS}
            for name, cell in zip(names, cells):
                if name is not None and rec[name] is None:
                    rec[name] = cell
            out[(fid, no)] = rec
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_parser_matches_python_csv(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = read_table(spark, data_dir, "bank_lines").collect()
    expected = python_records(lines)
    got = {(r["file_id"], r["line_no"]): {f: r[f] for f in FIELDS}
           for r in statements.parsed_records(spark, data_dir).collect()}
    assert got == expected


_DAY = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$")
_AMOUNT = re.compile(r"^[+-]?\d+(?:\.\d{1,2})?$")


def python_clean(rec):
    day = None
    m = _DAY.match(rec["date"] or "")
    if m:
        try:
            day = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            day = None
    amount = None
    if rec["amount"] is not None and _AMOUNT.match(rec["amount"]):
        try:
            amount = Decimal(rec["amount"]).quantize(Decimal("0.01"))
        except InvalidOperation:
            amount = None
    category = rec["category"]
    if category is None or category.strip() == "":
        category = "Other"
    description = None if rec["description"] == "" else rec["description"]
    reason = "bad_date" if day is None else ("bad_amount" if amount is None else None)
    return {"date": day, "amount": amount, "description": description, "category": category,
            "raw_type": rec["type"], "reason": reason}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cleaning_matches_the_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    parsed = {(r["file_id"], r["line_no"]): r.asDict() for r in statements.parsed_records(spark, data_dir).collect()}
    cleaned = {(r["file_id"], r["line_no"]): r.asDict() for r in statements.cleaned_records(spark, data_dir).collect()}
    assert set(parsed) == set(cleaned)
    for key, rec in parsed.items():
        want = python_clean(rec)
        have = {k: cleaned[key][k] for k in want}
        assert have == want, key


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_anomaly_history_equals_monthly_runs(spark, request, folder):
    ledger = read_ledger(spark, request.getfixturevalue(folder))
    tx, cats = ledger.transactions, ledger.categories
    replay = {(r["month"], r["user_id"], r["category_id"]): r
              for r in history.anomaly_history(tx, cats).collect()}
    months = [dt.date(2023, m, 1) for m in range(1, 13)] + [dt.date(2024, m, 1) for m in range(1, 7)]
    for first in months:
        end = min((first.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1),
                  dt.date(2024, 6, 28))
        single = anomalies.unusual_spending(tx.filter(F.col("date") <= F.lit(end)), cats, end, 365).collect()
        got = {k: v for k, v in replay.items() if k[0] == first}
        assert set(got) == {(first, r["user_id"], r["category_id"]) for r in single}, first
        for r in single:
            row = got[(first, r["user_id"], r["category_id"])]
            assert row["z_score"] == pytest.approx(r["z_score"])
            assert row["current_monthly"] == pytest.approx(r["current_monthly"])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_forecast_backtest_equals_monthly_runs(spark, request, folder):
    ledger = read_ledger(spark, request.getfixturevalue(folder))
    tx, cats = ledger.transactions, ledger.categories
    replay = {(r["user_id"], r["category_id"], r["month"]): r
              for r in history.forecast_backtest(tx, cats).collect()}
    for first in [dt.date(2022, 3, 1), dt.date(2023, 1, 1), dt.date(2023, 12, 1), dt.date(2024, 5, 1)]:
        end = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        nxt = end + dt.timedelta(days=1)
        after = (nxt.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        fc = forecast.spending_forecast(tx.filter(F.col("date") <= F.lit(end)), cats, "month", end, end)
        actual = (tx.filter((F.col("type") == "expense") & (F.col("date") >= F.lit(nxt))
                            & (F.col("date") < F.lit(after)))
                    .groupBy("user_id", "category_id").agg(F.sum("amount").cast("double").alias("a")))
        rows = (fc.join(actual, ["user_id", "category_id"], "left")
                  .select("user_id", "category_id", "predicted_spend",
                          F.coalesce("a", F.lit(0.0)).alias("actual"))
                  .filter((F.col("predicted_spend") > 0) | (F.col("actual") > 0)).collect())
        got = {k: v for k, v in replay.items() if k[2] == first}
        assert set(got) == {(r["user_id"], r["category_id"], first) for r in rows}, first
        for r in rows:
            row = got[(r["user_id"], r["category_id"], first)]
            assert row["predicted_spend"] == pytest.approx(r["predicted_spend"])
            assert row["actual_spend"] == pytest.approx(r["actual"])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_import_keeps_every_accepted_record_once(spark, request, folder, scratch_dir):
    from tillbook.plans import maintenance
    small_dir = request.getfixturevalue(folder)
    imported = maintenance.import_transactions(spark, small_dir, scratch_dir)
    signed = statements.signed_records(spark, small_dir)
    assert imported.count() == signed.count()
    assert imported.select("file_id", "line_no").distinct().count() == signed.count()
    cats = spark.read.parquet(f"{scratch_dir}/new_categories").unionByName(
        read_table(spark, small_dir, "categories"))
    cleaned = statements.cleaned_records(spark, small_dir).select("file_id", "line_no", "category")
    check = (imported.join(cleaned, ["file_id", "line_no"])
                     .join(cats.select(F.col("id").alias("category_id"), F.col("user_id").alias("owner"),
                                       F.col("name").alias("cname"), F.col("type").alias("ctype")),
                           "category_id", "left"))
    bad = check.filter(F.col("owner").isNull() | (F.col("owner") != F.col("user_id"))
                       | (F.col("cname") != F.col("category")) | (F.col("ctype") != F.col("type")))
    assert bad.count() == 0
