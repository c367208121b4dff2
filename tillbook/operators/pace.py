"""How spending moves from day to day: rolling totals, and expenses seen from the last payday.

Both start from one row per user and day, so windows stay small even for a user
who holds a large share of all transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_spend(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Each user's expenses over the last ``days`` calendar days, at every day with an expense."""
    daily = (transactions.filter(F.col("type") == "expense").groupBy("user_id", "date")
                         .agg(F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("transactions")))
    last_days = Window.partitionBy("user_id").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    return daily.select("user_id", "date", F.sum("spend").over(last_days).cast("decimal(28,2)").alias("spend"),
                        F.sum("transactions").over(last_days).alias("transactions"))


def days_since_income(transactions: DataFrame) -> DataFrame:
    """Each expense with the user's latest income on or before its date, and the days between.

    Of several incomes on one day the largest id counts.  The latest income is looked up
    once for each day on which a user was active, then joined to that day's expenses.
    """
    moves = transactions.filter(F.col("type").isin("expense", "income"))
    income = F.when(F.col("type") == "income", F.struct("date", "id"))
    days = moves.groupBy("user_id", "date").agg(F.max(income).alias("income"))
    so_far = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    latest = days.select("user_id", "date", F.max("income").over(so_far).alias("income")).filter("income is not null")
    return (transactions.filter(F.col("type") == "expense").select("id", "user_id", "date")
                        .join(latest, ["user_id", "date"], "left")
                        .select("id", "user_id", F.col("income.id").alias("income_id"),
                                F.date_diff("date", "income.date").alias("days")))


# DuckDB statements of the same results over the stored tables, used as test oracles.

ROLLING_SPEND_SQL = """
select d.user_id, d.date, sum(t.amount) as spend, count(*) as transactions
from (select distinct user_id, date from ledger_transactions where type = 'expense') d
join ledger_transactions t on t.user_id = d.user_id and t.type = 'expense' and t.date between d.date - 29 and d.date
group by d.user_id, d.date
"""

DAYS_SINCE_INCOME_SQL = """
with paid as (select user_id, date, max(id) as id from ledger_transactions where type = 'income' group by all)
select e.id, e.user_id, p.id as income_id, e.date - p.date as days
from (select * from ledger_transactions where type = 'expense') e
asof left join paid p on p.user_id = e.user_id and e.date >= p.date
"""
