"""Worked cases on small inputs built here, odd rows included.

All names, emails and statement lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators import (anomalies, budgets, cashflow, categorize, dimensions, forecast,
                                ingest, learned, summary, trends)
from tillbook.sources.bank_csv import read_bank_csv
from tillbook.sources.ledger import SchemaMismatch, conform

D = dt.date
TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def tx_frame(spark, rows):
    """rows: (id, user_id, category_id, amount, type, date[, description])."""
    full = []
    for r in rows:
        rid, uid, cid, amount, typ, day = r[:6]
        desc = r[6] if len(r) > 6 else None
        full.append((rid, uid, 1, cid, Decimal(str(amount)), typ, desc, day, None, TS, TS))
    return spark.createDataFrame(full, schemas.TRANSACTIONS)


def cat_frame(spark, rows):
    """rows: (id, user_id, name, type[, parent_id])."""
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], None, None, r[4] if len(r) > 4 else None, TS, TS) for r in rows],
        schemas.CATEGORIES)


# ------------------------------------------------------------- bank statements

def statement(spark, lines_by_file):
    files = spark.createDataFrame(
        [(fid, 7, 70, f"f{fid}.csv", TS) for fid in lines_by_file], schemas.BANK_FILES)
    lines = spark.createDataFrame(
        [(fid, i + 1, line) for fid, ls in lines_by_file.items() for i, line in enumerate(ls)],
        schemas.BANK_LINES)
    return files, lines


def test_csv_binds_by_header_in_any_order(spark):
    files, lines = statement(spark, {
        1: ["Date,Description,Amount,Type,Category",
            '2024-01-05,"Shop, ""Big"" one",-12.30,expense,Food'],
        2: ["amount,category,date,description,type",
            '-12.30,Food,2024-01-05,"Shop, ""Big"" one",expense', ""],
    })
    rows = {r["file_id"]: r.asDict() for r in read_bank_csv(files, lines).collect()}
    assert len(rows) == 2
    for fid in (1, 2):
        assert rows[fid]["description"] == 'Shop, "Big" one'
        assert rows[fid]["amount"] == "-12.30"
        assert rows[fid]["date"] == "2024-01-05"


def test_csv_field_count_mismatch_nulls_all_fields(spark):
    files, lines = statement(spark, {1: ["date,amount,description", "2024-01-05,1.00", "2024-01-06,2.00,x"]})
    rows = sorted(read_bank_csv(files, lines).collect(), key=lambda r: r["line_no"])
    assert rows[0]["date"] is None and rows[0]["amount"] is None
    assert rows[1]["description"] == "x" and rows[1]["category"] is None


def test_clean_rejects_with_reason_and_keeps_the_rest(spark):
    files, lines = statement(spark, {1: [
        "date,amount,description,category",
        "2024-02-30,1.00,bad day,",          # not a calendar day
        "2024-1-5,oops,bad amount,x",
        '2024-01-05,"1,200.00",grouped,x',
        "2024-01-05 10:11:12,-3.5,ok time, ",
        "2024-01-06,,blank,x",
        ",5.00,no date,x",
    ]})
    cleaned = {r["line_no"]: r for r in ingest.clean_bank_rows(read_bank_csv(files, lines)).collect()}
    assert cleaned[2]["reason"] == "bad_date"
    assert cleaned[3]["reason"] == "bad_amount"
    assert cleaned[4]["reason"] == "bad_amount"
    assert cleaned[5]["reason"] is None and cleaned[5]["date"] == D(2024, 1, 5)
    assert cleaned[5]["amount"] == Decimal("-3.50") and cleaned[5]["category"] == "Other"
    assert cleaned[6]["reason"] == "bad_amount"
    assert cleaned[7]["reason"] == "bad_date"
    assert len(cleaned) == 6


def test_sign_decides_type(spark):
    files, lines = statement(spark, {1: [
        "Date,Amount,Type", "2024-01-01,-12.30,income", "2024-01-01,40.00,expense", "2024-01-01,0,income"]})
    signed = {r["line_no"]: r for r in
              ingest.classify_by_sign(ingest.clean_bank_rows(read_bank_csv(files, lines))).collect()}
    assert (signed[2]["type"], signed[2]["amount"]) == ("expense", Decimal("12.30"))
    assert (signed[3]["type"], signed[3]["amount"]) == ("income", Decimal("40.00"))
    assert signed[4]["type"] == "expense"


def test_missing_categories_respect_case_blanks_and_type(spark):
    records = spark.createDataFrame(
        [(7, "rent", "expense"), (7, "rent", "expense"), (7, "Rent", "expense"), (7, "rent", "income"),
         (7, "Food", "expense")], "user_id bigint, category string, type string")
    cats = cat_frame(spark, [(1, 7, "Food", "expense")])
    missing = ingest.create_missing_categories(records, cats)
    assert sorted(tuple(r) for r in missing.collect()) == [
        (7, "Rent", "expense"), (7, "rent", "expense"), (7, "rent", "income")]


# ------------------------------------------------------------------ summaries

def test_financial_summary_subtracts_transfers(spark):
    users = spark.createDataFrame([(1, "a@b.co", "A", "B", TS, TS), (2, "c@d.co", "C", "D", TS, TS)],
                                  schemas.USERS)
    accounts = spark.createDataFrame([], schemas.ACCOUNTS)
    tx = tx_frame(spark, [(1, 1, 1, 1000, "income", D(2024, 1, 1)), (2, 1, 1, 300, "expense", D(2024, 1, 2)),
                          (3, 1, 1, 50, "transfer", D(2024, 1, 3))])
    out = {r["user_id"]: r for r in summary.financial_summary(users, tx, accounts).collect()}
    assert out[1]["total_income"] == Decimal("1000.00")
    assert out[1]["total_expenses"] == Decimal("300.00")
    assert out[1]["net_income"] == Decimal("650.00")
    assert out[2]["net_income"] == Decimal("0.00") and out[2]["period"] == "all_time"


def test_category_shares_and_idle_categories(spark):
    cats = cat_frame(spark, [(1, 1, "A", "expense"), (2, 1, "B", "expense"), (3, 1, "C", "expense")])
    tx = tx_frame(spark, [(1, 1, 1, 75, "expense", D(2024, 1, 1)), (2, 1, 2, 25, "expense", D(2024, 1, 1))])
    full = {r["category_id"]: r for r in summary.spending_by_category(tx, cats).collect()}
    assert [full[i]["percentage"] for i in (1, 2, 3)] == [75.0, 25.0, 0.0]
    bounded = summary.spending_by_category(tx, cats, start_date="2024-01-01").collect()
    assert sorted(r["category_id"] for r in bounded) == [1, 2]


# ------------------------------------------------------------------ forecast

@pytest.mark.parametrize("c,p,h,predicted,change,direction", [
    (150, 100, 50, 90.0, 50.0, "up"),
    (110, 100, 0, 48.0, 10.0, "stable"),
    (10, 200, 20, 8.0, -95.0, "down"),
    (80, 0, 40, 40.0, 999.9, "up"),
    (0, 0, 25, 5.0, 0.0, "new"),
])
def test_forecast_rules(spark, c, p, h, predicted, change, direction):
    df = spark.createDataFrame([(float(c), float(p), float(h))], "c double, p double, h double")
    cols = forecast.forecast_columns(F.col("c"), F.col("p"), F.col("h"))
    row = df.select(*[v.alias(k) for k, v in cols.items()]).first()
    assert row["predicted_spend"] == pytest.approx(predicted)
    assert row["change_percent"] == pytest.approx(change)
    assert row["trend_direction"] == direction


def test_week_windows_start_on_monday():
    from tillbook.functions.dates import forecast_windows
    assert forecast_windows("week", D(2024, 3, 10)) == (D(2024, 2, 26), D(2024, 3, 4), D(2024, 3, 11))
    with pytest.raises(ValueError):
        forecast_windows("quarter", D(2024, 3, 10))


def test_history_excludes_the_boundary_day(spark):
    cats = cat_frame(spark, [(1, 1, "A", "expense")])
    tx = tx_frame(spark, [(1, 1, 1, 90, "expense", D(2024, 3, 1)), (2, 1, 1, 10, "expense", D(2024, 3, 2)),
                          (3, 1, 1, 30, "expense", D(2024, 3, 31))])
    row = forecast.historical_average(tx, cats, "day", D(2024, 3, 31)).first()
    assert row["historical_avg"] == pytest.approx(20.0) and row["transactions"] == 2


def test_forecast_table_formats(spark):
    df = spark.createDataFrame(
        [(1, 1, "A", 1234.5, 2.675, "up", 12.5), (1, 2, "B", 0.0, 0.0, "new", 0.0),
         (1, 3, "C", 10.0, 8.0, "down", -95.0)],
        "user_id bigint, category_id bigint, category_name string, current_spend double, "
        "predicted_spend double, trend_direction string, change_percent double")
    rows = {r["category_id"]: r for r in forecast.forecast_table(df).collect()}
    assert rows[1]["current"] == "$1,234.50" and rows[1]["predicted"] == "$2.67"
    assert rows[1]["change"] == "+12.5%" and rows[3]["change"] == "-95.0%"
    assert rows[2]["change"] == "+0.0%" and rows[2]["symbol"] == "\U0001F195"


# -------------------------------------------------------------- budgets, flow

def test_budget_variance_cases(spark):
    cats = cat_frame(spark, [(1, 1, "A", "expense"), (2, 1, "B", "expense"), (3, 1, "C", "expense")])
    rules = spark.createDataFrame([
        (10, 1, 1, Decimal("200.00"), "monthly", D(2024, 1, 1), None, TS, TS),
        (11, 1, 2, Decimal("200.00"), "monthly", D(2024, 1, 1), None, TS, TS),
        (12, 1, 3, Decimal("0.00"), "monthly", D(2024, 1, 1), None, TS, TS),
        (13, 1, 1, Decimal("200.00"), "monthly", D(2024, 1, 1), None, TS, TS),
        (14, 1, 1, Decimal("200.00"), "daily", D(2024, 1, 1), None, TS, TS),
    ], schemas.BUDGET_RULES)
    tx = tx_frame(spark, [(1, 1, 1, 250, "expense", D(2024, 6, 3)), (2, 1, 2, 200, "expense", D(2024, 6, 3)),
                          (3, 1, 3, 10, "expense", D(2024, 6, 3)), (4, 1, 1, 99, "expense", D(2024, 5, 30))])
    out = {r["rule_id"]: r for r in budgets.budget_variance(rules, tx, cats, D(2024, 6, 28)).collect()}
    assert (out[10]["variance"], out[10]["variance_percent"], out[10]["status"]) == (
        Decimal("50.00"), 25.0, "over_budget")
    assert (out[11]["variance"], out[11]["status"]) == (Decimal("0.00"), "under_budget")
    assert (out[12]["variance_percent"], out[12]["status"]) == (0.0, "over_budget")
    assert out[13]["actual_amount"] == Decimal("250.00")
    assert out[14]["actual_amount"] == Decimal("0.00")


def test_savings_rates(spark):
    tx = tx_frame(spark, [(1, 1, 1, 1000, "income", D(2024, 4, 2)), (2, 1, 1, 600, "expense", D(2024, 4, 3)),
                          (3, 1, 1, 50, "expense", D(2024, 5, 3)), (4, 1, 1, 0, "income", D(2024, 6, 3))])
    monthly = cashflow.monthly_cashflow(tx, D(2024, 6, 28), 12)
    rates = {r["month"]: r["savings_rate"] for r in monthly.collect()}
    assert rates == {D(2024, 4, 1): 40.0, D(2024, 5, 1): 0.0, D(2024, 6, 1): None}
    assert cashflow.cashflow_summary(monthly).first()["avg_savings_rate"] == pytest.approx(20.0)


# ------------------------------------------------------------ trends, anomaly

def test_five_quiet_months_then_a_spike_is_flagged(spark):
    cats = cat_frame(spark, [(1, 1, "A", "expense")])
    rows = [(i, 1, 1, 100, "expense", D(2024, m, 10)) for i, m in enumerate(range(1, 6), start=1)]
    rows.append((9, 1, 1, 700, "expense", D(2024, 6, 10)))
    out = anomalies.unusual_spending(tx_frame(spark, rows), cats, D(2024, 6, 28), 365).collect()
    assert len(out) == 1
    assert out[0]["z_score"] == pytest.approx(2.0412, abs=1e-4)
    assert out[0]["excess_amount"] == pytest.approx(500.0)
    four = [r for r in rows if r[0] != 1]
    assert anomalies.unusual_spending(tx_frame(spark, four), cats, D(2024, 6, 28), 365).count() == 0


def test_trend_skips_empty_months(spark):
    cats = cat_frame(spark, [(1, 1, "A", "expense"), (2, 1, "B", "expense")])
    tx = tx_frame(spark, [(1, 1, 1, 100, "expense", D(2024, 1, 5)), (2, 1, 1, 300, "expense", D(2024, 4, 5)),
                          (3, 1, 2, 50, "expense", D(2024, 2, 5))])
    grid = trends.monthly_category_spend(tx, cats, D(2024, 6, 28), 6)
    stats = {r["category"]: r for r in trends.category_trend_stats(grid).collect()}
    assert stats["A"]["trend"] == pytest.approx(100.0)
    assert stats["A"]["variance"] == pytest.approx(23333.333, rel=1e-6)
    overall = trends.overall_spending_trend(grid).first()
    assert overall["overall_trend"] == pytest.approx(100.0) and overall["months_analyzed"] == 3


# -------------------------------------------------------- categorize, merges

def test_auto_categorize_moves_only_exact_other_and_is_idempotent(spark):
    cats = cat_frame(spark, [(1, 1, "Other", "expense"), (2, 1, "other", "expense")])
    tx = tx_frame(spark, [(1, 1, 1, 5, "expense", D(2024, 1, 1), "Airport Taxi"),
                          (2, 1, 2, 5, "expense", D(2024, 1, 1), "Airport Taxi"),
                          (3, 1, 1, 5, "expense", D(2024, 1, 1), None)])
    moved, created = categorize.auto_categorize(tx, cats)
    rows = moved.collect()
    assert [(r["id"], r["new_category"]) for r in rows] == [(1, "Transport")]
    new_cats = cats.unionByName(created.withColumn("created_at", F.lit(TS)).withColumn("updated_at", F.lit(TS)))
    again, _ = categorize.auto_categorize(categorize.apply_moves(tx, moved, TS), new_cats)
    assert again.count() == 0


def test_auto_categorize_with_nulls_and_repeated_rows(spark):
    cats = cat_frame(spark, [(1, 1, "Other", "expense"), (1, 1, "Other", "expense"), (2, None, "Other", "expense"),
                             (9, 1, "Transport", "expense"), (5, 1, "Transport", "expense"), (4, 1, "Transport", "income"),
                             (3, 1, None, "expense"), (None, 1, "Gas", "expense")])
    day = D(2024, 1, 1)
    tx = tx_frame(spark, [(1, 1, 1, 5, "expense", day, "Airport Taxi"), (1, 1, 1, 5, "expense", day, "Airport Taxi"),
                          (2, None, 2, 5, "expense", day, "Airport Taxi"), (3, 1, None, 5, "expense", day, "Airport Taxi"),
                          (4, 1, 1, 5, "expense", day, "Fuel"), (5, 1, 1, 5, "expense", day, "Corner cafe")])
    moved, created = categorize.auto_categorize(tx, cats)
    made = [(r["id"], r["user_id"], r["name"], r["type"]) for r in created.collect()]
    assert [r[1:] for r in made] == [(1, "Restaurant", "expense")]
    assert sorted(map(tuple, moved.collect())) == [
        (1, 1, 1, 5, "Transport"), (1, 1, 1, 5, "Transport"), (4, 1, 1, None, "Gas"), (5, 1, 1, made[0][0], "Restaurant")]


def test_upsert_users_twice_changes_nothing(spark):
    users = spark.createDataFrame([(1, "a@x.io", "Ann", "Old", TS, TS)], schemas.USERS)
    later = dt.datetime(2024, 2, 1)
    signups = spark.createDataFrame([
        (5, "a@x.io", "Ann", "New", later, "web"), (6, "a@x.io", "Ann", "Older", TS, "web"),
        (7, "b@x.io", "Bo", "Lee", later, "web"), (7, "b@x.io", "Bo", "Lee", later, "web"),
        (8, "", "No", "Mail", later, "web")], schemas.SIGNUPS)
    once = dimensions.upsert_users(signups, users)
    twice = dimensions.upsert_users(signups, once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    by_email = {r["email"]: r for r in once.collect()}
    assert by_email["a@x.io"]["last_name"] == "New" and by_email["a@x.io"]["id"] == 1
    assert set(by_email) == {"a@x.io", "b@x.io"}


def test_register_users_statuses(spark):
    users = spark.createDataFrame([(1, "a@x.io", "Ann", "Old", TS, TS)], schemas.USERS)
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    signups = spark.createDataFrame([
        (1, "a@x.io", "A", "B", t1, "web"), (2, "new@x.io", "N", "B", t2, "web"),
        (3, "new@x.io", "N", "C", t1, "web"), (4, "bad@@x.io", "N", "B", t1, "web"),
        (5, "ok@x.io", "", "B", t1, "web"), (6, "sp ace@x.io", "A", "B", t1, "web")], schemas.SIGNUPS)
    status = {r["request_id"]: r["status"] for r in dimensions.register_users(signups, users).collect()}
    assert status == {1: "exists", 2: "duplicate", 3: "registered", 4: "invalid", 5: "invalid",
                      6: "invalid"}


def test_category_tree_rollup_stops_at_cycles(spark):
    cats = cat_frame(spark, [(1, 1, "root", "expense", None), (2, 1, "mid", "expense", 1),
                             (3, 1, "leaf", "expense", 2), (4, 1, "a", "expense", 5),
                             (5, 1, "b", "expense", 4), (6, 1, "orphan", "expense", 99)])
    tx = tx_frame(spark, [(i, 1, c, 10, "expense", D(2024, 1, 1)) for i, c in enumerate(range(1, 7), 1)])
    from tillbook.operators.hierarchy import category_tree_rollup
    out = {r["category_id"]: r for r in category_tree_rollup(tx, cats).collect()}
    assert out[1]["subtree_spend"] == Decimal("30.00") and out[1]["ancestors"] == 0
    assert out[3]["ancestors"] == 2 and out[3]["subtree_spend"] == Decimal("10.00")
    assert out[4]["ancestors"] == 1 and out[4]["subtree_spend"] == Decimal("20.00")
    assert out[6]["ancestors"] == 0


def test_naive_bayes_learns_words(spark):
    training = spark.createDataFrame(
        [(i, "groceries", f"corner market {i}") for i in range(10)]
        + [(100 + i, "transport", f"city taxi {i}") for i in range(10)], "id bigint, label string, description string")
    model = learned.train_naive_bayes(training)
    docs = spark.createDataFrame([(1, "night taxi"), (2, "fresh market"), (3, "???")], "id bigint, description string")
    out = {r["id"]: r for r in learned.score_naive_bayes(model, docs).collect()}
    assert out[1]["suggested_category"] == "transport" and out[2]["suggested_category"] == "groceries"
    assert all(0.0 <= r["confidence"] <= 1.0 for r in out.values())
    assert out[3]["confidence"] == pytest.approx(0.5)


# ---------------------------------------------------------------- schemas, io

def test_schema_check_fails_on_changed_type(spark):
    df = spark.createDataFrame([(1, "x")], "id string, email string")
    with pytest.raises(SchemaMismatch):
        conform(df, schemas.USERS, "ledger_users")


def test_report_json_round_trip_keeps_nulls(spark, small_dir, scratch_dir):
    from tillbook.plans.report import write_report_json
    out = write_report_json(spark, small_dir, f"{scratch_dir}/reports",
                            generated_at=dt.datetime(2024, 6, 28, 0, 0))
    rows = out.collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/ledger_users.parquet").count()
    for row in rows:
        parsed = json.loads(row["report_json"])
        assert parsed["user_id"] == row["user_id"]
        assert {"unusual_spending", "spending_trends", "budget_variance", "income_vs_expenses"} <= set(parsed)


def test_snapshot_restores_every_row(spark, small_dir, scratch_dir):
    from tillbook.plans.maintenance import restore_snapshot, snapshot_ledger
    from tillbook.sources.ledger import read_ledger
    counts = {r["table_name"]: r for r in snapshot_ledger(spark, small_dir, "t1", scratch_dir).collect()}
    assert all(r["rows_written"] == r["rows_restored"] for r in counts.values())
    restored = restore_snapshot(spark, "t1", scratch_dir)
    source = read_ledger(spark, small_dir).tables()
    for name, df in source.items():
        assert df.exceptAll(restored[name]).count() == 0
        assert restored[name].exceptAll(df).count() == 0


def test_assign_ids_follow_key_order(spark):
    from tillbook.functions.ids import assign_ids
    df = spark.createDataFrame([(k * 7919 % 1000,) for k in range(1000)], "k bigint")
    out = assign_ids(df, ["k"], 500, buckets=7).collect()
    assert sorted((r["k"], r["id"]) for r in out) == [(k, 501 + k) for k in range(1000)]


def test_content_ids_are_stable_and_high(spark):
    from tillbook.functions.ids import CONTENT_ID_FLAG, content_id
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a")], "u bigint, n string")
    ids = [r["id"] for r in df.select(content_id("u", "n").alias("id")).collect()]
    assert ids[0] == ids[1] != ids[2] and all(i >= CONTENT_ID_FLAG for i in ids)


def test_generated_ledger_is_consistent(spark, small_dir):
    from tillbook.operators.generate import generate_ledger
    from tillbook.sources.ledger import read_table
    users = read_table(spark, small_dir, "users")
    tables = generate_ledger(users, seed=7, transactions_per_user=40)
    tx, acc, cats = tables["transactions"], tables["accounts"], tables["categories"]
    assert tx.count() == 40 * users.count()
    assert tx.join(acc.select(F.col("id").alias("account_id"), F.col("user_id").alias("o")), "account_id")\
             .filter(F.col("o") == F.col("user_id")).count() == tx.count()
    assert tx.join(cats.select(F.col("id").alias("category_id"), F.col("user_id").alias("o"),
                               F.col("type").alias("ct")), "category_id")\
             .filter((F.col("o") == F.col("user_id")) & (F.col("ct") == F.col("type"))).count() == tx.count()
    again = generate_ledger(users, seed=7, transactions_per_user=40)["transactions"]
    assert sorted(map(tuple, again.drop("created_at", "updated_at").collect())) == \
        sorted(map(tuple, tx.drop("created_at", "updated_at").collect()))
    assert tx.filter(F.col("description").isNull()).count() == 0


def test_report_sections_equal_their_operators(spark, small_dir):
    from tillbook.operators import anomalies as an
    from tillbook.plans.report import spending_report
    from tillbook.sources.ledger import read_ledger
    ledger = read_ledger(spark, small_dir)
    tx, cats = ledger.transactions, ledger.categories
    rep = spending_report(ledger, days=365)

    def approx_rows(df):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())

    unusual = rep.select("user_id", F.explode("unusual_spending").alias("u")).select(
        "user_id", "u.category", "u.z_score", "u.current_monthly")
    assert approx_rows(unusual) == approx_rows(
        an.unusual_spending(tx, cats, days=365).select("user_id", "category", "z_score", "current_monthly"))
    rules = rep.select("user_id", F.explode("budget_variance").alias("b")).select(
        "user_id", "b.rule_id", "b.actual_amount", "b.status")
    assert approx_rows(rules) == approx_rows(
        budgets.budget_variance(ledger.budget_rules, tx, cats).select("user_id", "rule_id", "actual_amount", "status"))
    months = rep.select("user_id", F.explode("income_vs_expenses.monthly_data").alias("m")).select(
        "user_id", "m.month", "m.income", "m.expense", "m.savings_rate")
    assert approx_rows(months) == approx_rows(
        cashflow.monthly_cashflow(tx).select("user_id", "month", "income", "expense", "savings_rate"))
    slopes = rep.select("user_id", F.explode("spending_trends.trends").alias("category", "t")).select(
        "user_id", "category", "t.trend", "t.total")
    assert approx_rows(slopes) == approx_rows(
        trends.category_trend_stats(trends.monthly_category_spend(tx, cats)).select("user_id", "category", "trend", "total"))


def test_import_appends_into_a_ledger_folder(spark, small_dir, scratch_dir):
    from tillbook.plans import maintenance
    from tillbook.sources.ledger import read_ledger, read_table, table_path
    ledger_dir = f"{scratch_dir}/ledger"
    for logical, df in read_ledger(spark, small_dir).tables().items():
        stored = {"users": "ledger_users", "accounts": "ledger_accounts", "categories": "ledger_categories",
                  "transactions": "ledger_transactions", "budget_rules": "ledger_budget_rules"}[logical]
        df.write.parquet(table_path(ledger_dir, stored))
    for name in ("bank_export_files", "bank_export_lines"):
        spark.read.parquet(table_path(small_dir, name)).write.parquet(table_path(ledger_dir, name))
    before = read_ledger(spark, ledger_dir)
    n_tx, n_cat = before.transactions.count(), before.categories.count()
    imported = maintenance.import_transactions(spark, ledger_dir, f"{scratch_dir}/out", append_to=ledger_dir)
    after = read_ledger(spark, ledger_dir)
    assert after.transactions.count() == n_tx + imported.count()
    assert after.categories.count() > n_cat
    assert after.transactions.select("id").distinct().count() == after.transactions.count()
    assert read_table(spark, ledger_dir, "bank_files").count() > 0


def test_importing_twice_into_a_ledger_adds_nothing(spark, small_dir, scratch_dir):
    from tillbook.plans import maintenance
    from tillbook.sources.ledger import read_ledger, table_path
    ledger_dir = f"{scratch_dir}/ledger"
    names = {"users": "ledger_users", "accounts": "ledger_accounts", "categories": "ledger_categories",
             "transactions": "ledger_transactions", "budget_rules": "ledger_budget_rules"}
    for logical, df in read_ledger(spark, small_dir).tables().items():
        df.write.parquet(table_path(ledger_dir, names[logical]))
    for name in ("bank_export_files", "bank_export_lines"):
        spark.read.parquet(table_path(small_dir, name)).write.parquet(table_path(ledger_dir, name))
    first = maintenance.import_transactions(spark, ledger_dir, f"{scratch_dir}/a", append_to=ledger_dir).count()
    mid = read_ledger(spark, ledger_dir)
    counts = (mid.transactions.count(), mid.categories.count())
    again = maintenance.import_transactions(spark, ledger_dir, f"{scratch_dir}/b", append_to=ledger_dir).count()
    end = read_ledger(spark, ledger_dir)
    assert first > 0 and again == first
    assert (end.transactions.count(), end.categories.count()) == counts


def test_deep_pages_match_a_plain_window(spark, small_dir):
    from pyspark.sql import Window
    from tillbook.operators import listing
    from tillbook.sources.ledger import read_table
    tx = read_table(spark, small_dir, "transactions")
    page = listing.page_transactions(tx, limit=30, offset=990)
    w = Window.partitionBy("user_id").orderBy(F.col("date").desc(), F.col("created_at").desc(), F.col("id").desc())
    plain = (tx.withColumn("p", F.row_number().over(w))
               .filter((F.col("p") > 990) & (F.col("p") <= 1020)).select("id", F.col("p").cast("bigint")))
    assert sorted(map(tuple, page.select("id", "position").collect())) == sorted(map(tuple, plain.collect()))
    assert page.count() > 0


def test_ids_stay_unique_over_many_partitions(spark):
    from tillbook.functions.ids import assign_ids
    df = spark.range(0, 200_000, 1, 9).select((F.col("id") * 7919 % 200_003).alias("k"))
    out = assign_ids(df, ["k"], 10, buckets=13)
    low, high, distinct, rows = out.agg(F.min("id"), F.max("id"), F.count_distinct("id"), F.count("id")).first()
    assert (low, high, distinct, rows) == (11, 200_010, 200_000, 200_000)


def test_generated_ids_do_not_repeat(spark):
    from tillbook.operators.generate import generate_ledger
    users = spark.range(1, 20_001, 1, 7).select((F.col("id") * 31).alias("id"), F.lit("a@b.c").alias("email"),
                                                F.lit("A").alias("first_name"), F.lit("B").alias("last_name"))
    tables = generate_ledger(users, transactions_per_user=5)
    for name in ("accounts", "categories", "transactions", "budget_rules"):
        rows, distinct = tables[name].agg(F.count("id"), F.count_distinct("id")).first()
        assert rows == distinct > 20_000, name


def test_blank_lines_and_odd_fields_of_a_statement(spark):
    from tillbook.operators import ingest
    files = spark.createDataFrame([(1, 5, 6)], "file_id long, user_id long, account_id long")
    text = ["date,amount,description,category,type", "   ", "2024-01-05,12.50,x,\t,", "2024-01-05,12.50\r,x,a,",
            "2024-01-05 99:99,1,x,a,", "2024-01-05 23:59,1,x,a,", ""]
    lines = spark.createDataFrame([(1, i, t) for i, t in enumerate(text, 1)], "file_id long, line_no int, line string")
    from tillbook.sources.bank_csv import read_bank_csv
    found = {r.line_no: (r.category, r.reason) for r in ingest.clean_bank_rows(read_bank_csv(files, lines)).collect()}
    assert found == {2: ("Other", "bad_date"), 3: ("Other", None), 4: ("a", "bad_amount"), 5: ("a", "bad_date"),
                     6: ("a", None)}


def test_an_email_with_a_line_break_is_invalid(spark):
    from tillbook.operators.dimensions import EMAIL_PATTERN
    emails = spark.createDataFrame([("a@b.c",), ("a@b.c\n",)], "e string")
    assert [r[0] for r in emails.select(F.col("e").rlike(EMAIL_PATTERN)).collect()] == [True, False]


def test_a_second_run_leaves_the_first_result_readable(spark, small_dir):
    from tillbook.plans import maintenance
    for job in (maintenance.register_users, maintenance.append_accounts, maintenance.upsert_categories):
        first = job(spark, small_dir)
        rows = first.count()
        assert job(spark, small_dir).count() == rows == first.count()
