"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillbook.functions.text import merchant
from tillbook.plans import analytics, reach
from tillbook.sources.ledger import read_ledger, read_table


@pytest.fixture(scope="module")
def mid_dir():
    from conftest import data_root
    import os
    return os.path.join(data_root(), "sf0.01")


def test_distinct_merchants_within_bounds(spark, mid_dir):
    tx = read_table(spark, mid_dir, "transactions")
    exact = (tx.filter((F.col("type") == "expense") & F.col("description").isNotNull())
               .groupBy("user_id", F.trunc("date", "month").alias("month"))
               .agg(F.count_distinct(merchant(F.col("description"))).alias("exact")))
    got = analytics.approx_distinct_merchants(spark, mid_dir).join(exact, ["user_id", "month"], "full")
    rows = got.collect()
    assert all(r["est_merchants"] is not None and r["exact"] is not None for r in rows)
    err = [abs(r["est_merchants"] - r["exact"]) for r in rows]
    within5 = sum(e <= max(1, 0.05 * r["exact"]) for e, r in zip(err, rows))
    assert within5 >= 0.95 * len(rows)
    assert all(e <= max(1, 0.10 * r["exact"]) for e, r in zip(err, rows))


def test_quantiles_are_group_values_near_the_exact_rank(spark, mid_dir):
    ledger = read_ledger(spark, mid_dir)
    owned = ledger.categories.select(F.col("id").alias("category_id"), "user_id")
    tx = (ledger.transactions.filter(F.col("type") == "expense")
          .join(owned, ["category_id", "user_id"], "left_semi")
          .select("user_id", "category_id", F.col("amount").cast("double").alias("a")))
    ranked = tx.withColumn("r", F.row_number().over(
        Window.partitionBy("user_id", "category_id").orderBy("a")))
    est = analytics.approx_spend_quantiles(spark, mid_dir)
    for q, col in ((0.5, "est_median"), (0.9, "est_p90")):
        joined = (ranked.join(est, ["user_id", "category_id"])
                        .withColumn("target", F.ceil(F.lit(q) * F.col("transactions")))
                        .withColumn("slack", F.greatest(F.lit(1.0), F.col("transactions") * 0.01))
                        .filter(F.abs(F.col("r") - F.col("target")) <= F.col("slack"))
                        .groupBy("user_id", "category_id")
                        .agg(F.max((F.col("a") == F.col(col)).cast("int")).alias("ok")))
        assert joined.filter(F.col("ok") == 0).count() == 0
        assert joined.count() == est.count()


def test_heavy_hitters_meet_thresholds(spark, mid_dir):
    tx = read_table(spark, mid_dir, "transactions")
    rows = tx.filter((F.col("type") == "expense") & F.col("description").isNotNull())
    n = rows.count()
    exact = {r["m"]: r["c"] for r in rows.groupBy(merchant(F.col("description")).alias("m"))
                                        .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["merchant"]: r["est_transactions"] for r in analytics.approx_top_merchants(spark, mid_dir).collect()}
    for m, c in exact.items():
        if c >= 0.005 * n:
            assert m in got
        if c < 0.004 * n:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= math.ceil(0.001 * n)


def test_merchant_reach_of_any_period(spark, small_dir, scratch_dir):
    sketches = f"{scratch_dir}/sketches"
    assert reach.store_daily_merchants(spark, small_dir, sketches) > 0
    tx = read_table(spark, small_dir, "transactions").filter("type = 'expense' and description is not null")
    for first, last in (("2023-07-01", "2024-06-28"), ("2022-03-05", "2022-03-05"), ("2022-12-30", "2023-02-01"), ("2024-05-31", "2024-05-01")):
        exact = {r.user_id: r.n for r in tx.filter(F.col("date").between(first, last)).groupBy("user_id")
                 .agg(F.countDistinct(merchant(F.col("description"))).alias("n")).collect()}
        answer = reach.stored_merchant_reach(spark, sketches, first, last)
        found = {r.user_id: r.est_merchants for r in answer.collect()}
        assert found.keys() == exact.keys()
        off = [abs(found[u] - n) / max(n, 1) if abs(found[u] - n) > 1 else 0 for u, n in exact.items()]
        assert max(off, default=0) <= 0.1 and sum(o > 0.05 for o in off) <= 0.05 * len(off)
    plan = answer._jdf.queryExecution().toString()
    assert "ledger_transactions" not in plan and "PartitionFilters: [isnotnull(month" in plan
