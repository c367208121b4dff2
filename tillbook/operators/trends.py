"""Monthly expense grids and least-squares spending trends.

Transactions are summed per user, category and month before the category
join.  The zero-filled grid pairs a user's observed months with the category
names the user spent on in the window; its size is months x names per user,
which is the result itself.  Slopes come from ``regr_slope`` with x the
0-based position of the month among the user's observed months, found with
a window rather than a self-join so every query scans transactions once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import add_months, to_date
from tillbook.functions.money import money_sum, sum_or_zero

DEFAULT_AS_OF = dt.date(2024, 6, 28)


def _own_categories(categories: DataFrame) -> DataFrame:
    return categories.select("user_id", F.col("id").alias("category_id"),
                             F.col("name").alias("category_name"))


def _filled(months: str | F.Column, spent: str) -> F.Column:
    """One (month, amount) for each of ``months``, zero where the map ``spent`` has none."""
    return F.transform(months, lambda month: F.struct(
        month.alias("month"), sum_or_zero(F.try_element_at(F.col(spent), month)).alias("amount")))


def monthly_category_spend(transactions: DataFrame, categories: DataFrame,
                           as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Zero-filled grid of monthly expense by category name since ``as_of - months``.

    Categories of equal name merge whatever their type; months without any
    expense are absent, not zero.  Every category name has one row with its
    own amounts and the months of its user, which is then expanded to the
    user's months, so the work grows with the grid and the transactions are
    scanned once.
    """
    since = add_months(to_date(as_of), -months)
    sums = (transactions.filter((F.col("type") == "expense") & (F.col("date") >= F.lit(since)))
                        .groupBy("user_id", "category_id", F.trunc("date", "month").alias("month"))
                        .agg(money_sum(F.col("amount")).alias("amount")))
    named = (sums.join(_own_categories(categories), ["user_id", "category_id"])
                 .groupBy("user_id", "month", F.col("category_name").alias("category"))
                 .agg(money_sum(F.col("amount")).alias("amount")))
    rows = named.withColumn("months", F.collect_set("month").over(Window.partitionBy("user_id")))
    names = rows.groupBy("user_id", "category").agg(
        F.any_value("months").alias("months"),
        F.map_from_entries(F.collect_list(F.struct("month", "amount"))).alias("spent"))
    return names.select("user_id", "category", F.inline(_filled("months", "spent"))).select(
        "user_id", "month", "category", "amount")


def _month_index() -> F.Column:
    """x = 0, 1, 2, ... over each user's observed months."""
    return (F.dense_rank().over(Window.partitionBy("user_id").orderBy("month")) - 1).cast("double")


def category_trend_stats(grid: DataFrame) -> DataFrame:
    """Per user and category name: slope, mean, total and sample variance.

    Users with a single observed month give no rows.
    """
    indexed = grid.withColumn("x", _month_index())
    y = F.col("amount").cast("double")
    stats = indexed.groupBy("user_id", "category").agg(
        F.regr_slope(y, F.col("x")).alias("trend"),
        F.avg(y).alias("avg_monthly"),
        F.sum(y).alias("total"),
        F.var_samp(y).alias("variance"),
        F.count(F.lit(1)).alias("_months"))
    return (stats.filter(F.col("_months") >= 2)
                 .select("user_id", "category", "trend", "avg_monthly", "total", "variance"))


def overall_spending_trend(grid: DataFrame) -> DataFrame:
    """Per user: slope and mean of monthly totals, and the number of months."""
    totals = grid.groupBy("user_id", "month").agg(F.sum(F.col("amount").cast("double")).alias("total"))
    indexed = totals.withColumn("x", _month_index())
    return indexed.groupBy("user_id").agg(
        F.coalesce(F.regr_slope(F.col("total"), F.col("x")), F.lit(0.0)).alias("overall_trend"),
        F.avg("total").alias("avg_monthly_total"),
        F.count(F.lit(1)).alias("months_analyzed"))


def category_spend_history(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Full-history monthly expense per category id with gap months at zero.

    Each category spans its first to last month with spend; ``cumulative``
    is the running sum over that span.  A category's monthly sums (one per
    month with spend) are gathered into one row and expanded over the span,
    so transactions are scanned once.
    """
    sums = (transactions.filter(F.col("type") == "expense")
                        .groupBy("user_id", "category_id", F.trunc("date", "month").alias("month"))
                        .agg(money_sum(F.col("amount")).alias("amount")))
    owned = sums.join(_own_categories(categories).select("user_id", "category_id"),
                      ["user_id", "category_id"], "left_semi")
    spans = owned.groupBy("user_id", "category_id").agg(
        F.min("month").alias("first"), F.max("month").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", "amount"))).alias("spent"))
    every = F.sequence("first", "last", F.expr("interval 1 month"))
    filled = spans.select("user_id", "category_id", F.inline(_filled(every, "spent")))
    running = (Window.partitionBy("category_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select("user_id", "category_id", "month", "amount",
                         F.sum("amount").over(running).cast("decimal(28,2)").alias("cumulative"))


# DuckDB statements of the same results (as_of 2024-06-28, 6 months) over the
# stored tables, used as test oracles.

MONTHLY_CATEGORY_SPEND_SQL = """
with s as (
  select t.user_id, date_trunc('month', t.date)::date as month, c.name as category,
         sum(t.amount) as amount
  from ledger_transactions t
  join ledger_categories c on c.id = t.category_id and c.user_id = t.user_id
  where t.type = 'expense' and t.date >= date '2023-12-28'
  group by t.user_id, date_trunc('month', t.date)::date, c.name),
m as (select distinct user_id, month from s),
n as (select distinct user_id, category from s)
select m.user_id, m.month, n.category, coalesce(s.amount, 0) as amount
from m join n on n.user_id = m.user_id
left join s on s.user_id = m.user_id and s.month = m.month and s.category = n.category
"""

CATEGORY_TREND_STATS_SQL = f"""
with g as ({MONTHLY_CATEGORY_SPEND_SQL}),
x as (select *, (dense_rank() over (partition by user_id order by month) - 1)::double as x from g)
select user_id, category, regr_slope(amount::double, x) as trend, avg(amount::double) as avg_monthly,
       sum(amount::double) as total, var_samp(amount::double) as variance
from x group by user_id, category having count(*) >= 2
"""

OVERALL_SPENDING_TREND_SQL = f"""
with g as ({MONTHLY_CATEGORY_SPEND_SQL}),
t as (select user_id, month, sum(amount::double) as total from g group by user_id, month),
x as (select *, (row_number() over (partition by user_id order by month) - 1)::double as x from t)
select user_id, coalesce(regr_slope(total, x), 0) as overall_trend, avg(total) as avg_monthly_total,
       count(*) as months_analyzed
from x group by user_id
"""

CATEGORY_SPEND_HISTORY_SQL = """
with s as (
  select t.user_id, t.category_id, date_trunc('month', t.date)::date as month, sum(t.amount) as amount
  from ledger_transactions t
  join ledger_categories c on c.id = t.category_id and c.user_id = t.user_id
  where t.type = 'expense'
  group by t.user_id, t.category_id, date_trunc('month', t.date)::date),
span as (select user_id, category_id, min(month) as f, max(month) as l from s group by user_id, category_id),
spine as (select user_id, category_id, unnest(generate_series(f::timestamp, l::timestamp, interval 1 month))::date as month
          from span)
select spine.user_id, spine.category_id, spine.month, coalesce(s.amount, 0) as amount,
       sum(coalesce(s.amount, 0)) over (partition by spine.category_id order by spine.month
                                        rows between unbounded preceding and current row) as cumulative
from spine left join s on s.user_id = spine.user_id and s.category_id = spine.category_id
                      and s.month = spine.month
"""
