"""Physical plans: filters reach the scan, top-k is limited before the shuffle, no Python, inputs read once."""

from __future__ import annotations

import pytest

from tillbook.plans import analytics
from tillbook.plans.io import write_table
from tillbook.sources.ledger import read_table
from tillbook.streaming import ledger_streams


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_pushes_date_and_type_into_one_scan(spark, small_dir):
    plan = plan_text(analytics.spending_forecast(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "ledger_transactions" in line]
    assert len(scans) == 1
    assert "GreaterThanOrEqual(date" in scans[0] and "EqualTo(type,expense)" in scans[0]


def test_pages_are_limited_per_user_before_the_shuffle(spark, small_dir):
    plan = plan_text(analytics.page_transactions(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["spending_by_category", "budget_variance", "monthly_category_spend",
                                  "anomaly_history", "forecast_backtest", "match_keywords",
                                  "learned_category_suggestion", "ledger_integrity_check"])
def test_no_python_in_the_plan(spark, small_dir, name):
    plan = plan_text(getattr(analytics, name)(spark, small_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize("name", ["monthly_category_spend", "category_trend_stats", "overall_spending_trend",
                                  "category_spend_history", "biggest_movers", "spending_forecast",
                                  "unusual_spending", "anomaly_history", "forecast_backtest"])
def test_transactions_are_scanned_once(spark, small_dir, name):
    plan = plan_text(getattr(analytics, name)(spark, small_dir))
    scans = [line for line in plan.splitlines() if "Scan parquet" in line and "ledger_transactions" in line]
    assert len(scans) == 1, scans


def test_an_arriving_batch_is_categorized_with_one_read(spark, small_dir, scratch_dir, monkeypatch):
    plans = []

    def write(df, *args):
        plans.append(plan_text(df))
        return write_table(df, *args)

    monkeypatch.setattr(ledger_streams, "write_table", write)
    transactions, categories = (read_table(spark, small_dir, t) for t in ("transactions", "categories"))
    transactions.coalesce(1).write.parquet(f"{scratch_dir}/feed")
    feed = spark.readStream.schema(transactions.schema).parquet(f"{scratch_dir}/feed")
    ledger_streams.start_auto_categorize(feed, categories, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    assert ledger_streams.moved_transactions(spark, f"{scratch_dir}/out").count() > 0
    # The rows of a batch, then the categories: for the rows under Other and for the targets of each table written.
    assert sum(plan.count("Scan ExistingRDD") for plan in plans) == 1
    assert sum(plan.count("FileScan parquet") - plan.count("/out/candidates/") for plan in plans) == 3
