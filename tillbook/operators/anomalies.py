"""Category spending anomalies: a monthly baseline and z-score flags.

One scan keeps rows dated from the earlier of the lookback start and the
first of ``as_of``'s month; one aggregate per user, category and month
computes the baseline sum and the current-month sum with conditional sums,
and a second, small aggregate per category turns them into mean, sample
standard deviation, month count and current spend.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start, to_date

DEFAULT_AS_OF = dt.date(2024, 6, 28)
# Number of standard deviations above the mean that flags a month.
SIGMA_LIMIT = 2.0


def _monthly(transactions: DataFrame, categories: DataFrame, as_of, days: int) -> DataFrame:
    as_of = to_date(as_of)
    since = as_of - dt.timedelta(days=days)
    first = month_start(as_of)
    lower = min(since, first)
    in_base = F.col("date") >= F.lit(since)
    in_cur = F.col("date") >= F.lit(first)
    monthly = (transactions.filter((F.col("type") == "expense") & (F.col("date") >= F.lit(lower)))
                           .groupBy("user_id", "category_id", F.trunc("date", "month").alias("month"))
                           .agg(F.sum(F.when(in_base, F.col("amount"))).alias("base"),
                                F.sum(F.when(in_cur, F.col("amount"))).alias("cur")))
    per_cat = monthly.groupBy("user_id", "category_id").agg(
        F.avg(F.col("base").cast("double")).alias("avg_monthly"),
        F.stddev_samp(F.col("base").cast("double")).alias("stddev_monthly"),
        F.count("base").alias("months_count"),
        F.sum("cur").alias("current"))
    cats = categories.select("user_id", F.col("id").alias("category_id"),
                             F.col("name").alias("category_name"))
    return per_cat.join(cats, ["user_id", "category_id"])


def category_baseline(transactions: DataFrame, categories: DataFrame,
                      as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Mean and sample deviation of monthly expense since ``as_of - days``.

    Only categories with at least two months of spend; the oldest month may
    be partial and months without rows are absent.
    """
    return (_monthly(transactions, categories, as_of, days)
            .filter(F.col("months_count") >= 2)
            .select("user_id", "category_id", "category_name",
                    "avg_monthly", "stddev_monthly", "months_count"))


def flag_unusual(stats: DataFrame) -> DataFrame:
    """Rows of (baseline, current) whose current spend exceeds mean + 2 sigma."""
    cur = F.col("current").cast("double")
    avg = F.col("avg_monthly")
    std = F.col("stddev_monthly")
    return (stats.filter(F.col("current").isNotNull() & (F.col("months_count") >= 2)
                         & (cur > avg + F.lit(SIGMA_LIMIT) * std))
                 .select("*",
                         F.when(std == 0, F.lit(0.0)).otherwise((cur - avg) / std).alias("z_score"),
                         F.when((cur == 0) | (avg == 0), F.lit(0.0)).otherwise(cur - avg)
                          .alias("excess_amount")))


def unusual_spending(transactions: DataFrame, categories: DataFrame,
                     as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Expense categories whose current month is above mean + 2 sigma.

    The current month is part of its own baseline, so ``days=30`` can only
    flag with future-dated rows.  ``rank`` orders by z-score descending.
    """
    flagged = flag_unusual(_monthly(transactions, categories, as_of, days))
    ordered = Window.partitionBy("user_id").orderBy(F.col("z_score").desc(),
                                                     F.col("category_id").asc())
    return flagged.select(
        "user_id", "category_id", F.col("category_name").alias("category"),
        F.col("avg_monthly").alias("average_monthly"),
        F.col("current").cast("double").alias("current_monthly"),
        "z_score", "excess_amount",
        F.row_number().over(ordered).alias("rank"))


# DuckDB statements of the same results over the stored tables, used as test
# oracles: the baseline with the defaults (as_of 2024-06-28, 30 days), and the
# flags with a 365-day lookback, which can fire.

CATEGORY_BASELINE_SQL = """
with m as (
  select t.user_id, t.category_id, date_trunc('month', t.date) as month, sum(t.amount)::double as total
  from ledger_transactions t
  join ledger_categories c on c.id = t.category_id and c.user_id = t.user_id
  where t.type = 'expense' and t.date >= date '2024-05-29'
  group by t.user_id, t.category_id, date_trunc('month', t.date))
select m.user_id, m.category_id, c.name as category_name, avg(total) as avg_monthly,
       stddev_samp(total) as stddev_monthly, count(*) as months_count
from m join ledger_categories c on c.id = m.category_id
group by m.user_id, m.category_id, c.name having count(*) >= 2
"""

UNUSUAL_SPENDING_365_SQL = """
with m as (
  select t.user_id, t.category_id, date_trunc('month', t.date) as month, sum(t.amount)::double as total
  from ledger_transactions t
  join ledger_categories c on c.id = t.category_id and c.user_id = t.user_id
  where t.type = 'expense' and t.date >= date '2023-06-29'
  group by t.user_id, t.category_id, date_trunc('month', t.date)),
b as (select user_id, category_id, avg(total) as a, stddev_samp(total) as s
      from m group by user_id, category_id having count(*) >= 2),
cur as (select user_id, category_id, sum(amount)::double as cur from ledger_transactions
        where type = 'expense' and date >= date '2024-06-01' group by user_id, category_id),
z as (select b.user_id, b.category_id, c.name as category, a as average_monthly, cur as current_monthly,
             case when s = 0 then 0 else (cur - a) / s end as z_score,
             case when cur = 0 or a = 0 then 0 else cur - a end as excess_amount
      from b join cur on cur.user_id = b.user_id and cur.category_id = b.category_id
      join ledger_categories c on c.id = b.category_id
      where cur > a + 2 * s)
select *, row_number() over (partition by user_id order by z_score desc, category_id) as rank from z
"""

# The same flags with the default 30-day lookback (rows from 2024-05-29).
UNUSUAL_SPENDING_SQL = UNUSUAL_SPENDING_365_SQL.replace("date '2023-06-29'", "date '2024-05-29'")
