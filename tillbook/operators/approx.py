"""Sketch-based and heavy-hitter estimates over expenses.

Distinct merchants use HyperLogLog++ (``approx_count_distinct``) and spend
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are
mergeable partial aggregates, so each task ships a fixed-size sketch per
group instead of its rows.  Heavy hitters are counted with a partial
``count`` per merchant and filtered against a threshold computed as a
scalar subquery, never on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import merchant

# Relative standard deviation of the distinct-merchant sketch: 2% keeps 95%
# of estimates within 4% and leaves the register array at 4,096 entries
# (about 3 KB per user and month) for the map-side partial aggregates.
DISTINCT_RSD = 0.02
# Accuracy of the quantile summaries: rank error at most n / accuracy, here
# 0.1% of a group's rows, ten times tighter than needed for a 1% rank bound
# while keeping each group's summary small.
QUANTILE_ACCURACY = 1000
# Share of all expense rows above which a merchant is reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.0045
# Base-2 logarithm of the registers in a stored merchant sketch: 4,096 registers estimate within
# 1.6% (one standard deviation), also after merging, and take 4 KB at most; few merchants take less.
REACH_REGISTERS = 12


def _expense_merchants(transactions: DataFrame) -> DataFrame:
    return (transactions.filter((F.col("type") == "expense") & F.col("description").isNotNull())
                        .withColumn("merchant", merchant(F.col("description"))))


def approx_distinct_merchants(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct merchants per user and month."""
    return (_expense_merchants(transactions)
            .groupBy("user_id", F.trunc("date", "month").alias("month"))
            .agg(F.approx_count_distinct("merchant", rsd).alias("est_merchants")))


def daily_merchant_sketches(transactions: DataFrame) -> DataFrame:
    """One mergeable sketch of the merchants that a user paid on a day."""
    return (_expense_merchants(transactions).groupBy("user_id", "date")
            .agg(F.hll_sketch_agg("merchant", REACH_REGISTERS).alias("merchants")))


def merchant_reach(sketches: DataFrame, first_date, last_date) -> DataFrame:
    """Estimated distinct merchants per user from ``first_date`` to ``last_date``, by merging daily sketches."""
    return (sketches.filter(F.col("date").between(F.lit(first_date), F.lit(last_date))).groupBy("user_id")
                    .agg(F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias("est_merchants")))


def approx_spend_quantiles(transactions: DataFrame, categories: DataFrame,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and estimated median and 90th percentile per user and category."""
    owned = categories.select(F.col("id").alias("category_id"), "user_id")
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy)
    return (transactions.filter(F.col("type") == "expense").groupBy("user_id", "category_id")
                        .agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
                        .join(owned, ["category_id", "user_id"], "left_semi")
                        .select("user_id", "category_id", "transactions",
                                F.col("_q")[0].alias("est_median"), F.col("_q")[1].alias("est_p90")))


def approx_top_merchants(transactions: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Merchants holding at least ``share`` of all expense rows, with their counts."""
    rows = _expense_merchants(transactions)
    counts = rows.groupBy("merchant").agg(F.count(F.lit(1)).alias("est_transactions"))
    total = counts.agg(F.sum("est_transactions")).scalar()
    return counts.filter(F.col("est_transactions") >= total * F.lit(share))
