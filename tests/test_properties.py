"""Properties: one user's answer is their slice of the all-user answer, and
results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillbook.operators import anomalies, budgets, forecast, summary, trends
from tillbook.sources.ledger import read_ledger


def rows(df):
    """Rows sorted by their non-double fields; doubles compare approximately.

    Double sums may differ in the last bits with summation order.
    """
    def key(r):
        return tuple((0, "") if isinstance(v, float) or v is None else (1, str(v)) for v in r)
    return [tuple(pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v for v in r)
            for r in sorted(df.collect(), key=key)]


def one_user(ledger, uid):
    return ledger.replace(**{name: df.filter(F.col("user_id" if name != "users" else "id") == uid)
                             for name, df in ledger.tables().items()})


QUERIES = {
    "spending_by_category": lambda L: summary.spending_by_category(L.transactions, L.categories),
    "financial_summary": lambda L: summary.financial_summary(L.users, L.transactions, L.accounts),
    "spending_forecast": lambda L: forecast.spending_forecast(L.transactions, L.categories, "week"),
    "category_trend_stats": lambda L: trends.category_trend_stats(
        trends.monthly_category_spend(L.transactions, L.categories)),
    "unusual_spending": lambda L: anomalies.unusual_spending(L.transactions, L.categories, days=365),
    "budget_variance": lambda L: budgets.budget_variance(L.budget_rules, L.transactions, L.categories),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_single_user_is_a_slice(spark, small_dir, name):
    ledger = read_ledger(spark, small_dir)
    full = QUERIES[name](ledger)
    for uid in (1, 2):
        alone = QUERIES[name](one_user(ledger, uid))
        assert rows(alone) == rows(full.filter(F.col("user_id") == uid))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_partitioning_does_not_change_results(spark, odd_dir, name):
    ledger = read_ledger(spark, odd_dir)
    before = rows(QUERIES[name](ledger))
    spread = ledger.replace(transactions=ledger.transactions.repartition(7, "id"),
                            categories=ledger.categories.repartition(3))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = rows(QUERIES[name](spread))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
