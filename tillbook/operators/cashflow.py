"""Income against expenses per month, its summary, and running account flow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import add_months, to_date
from tillbook.functions.money import money_sum, sum_or_zero

DEFAULT_AS_OF = dt.date(2024, 6, 28)


def monthly_cashflow(transactions: DataFrame, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Income, expense, net income and savings rate per user and month.

    Rows dated from ``as_of - months`` (day clamped) count, with no upper
    bound.  The savings rate is net / income x 100; 0 when there is no
    income but some expense, null when both sides are zero.
    """
    since = add_months(to_date(as_of), -months)
    tx = transactions.filter(F.col("type").isin("income", "expense")
                             & (F.col("date") >= F.lit(since)))
    sums = tx.groupBy("user_id", F.trunc("date", "month").alias("month")).agg(
        money_sum(F.when(F.col("type") == "income", F.col("amount"))).alias("income"),
        money_sum(F.when(F.col("type") == "expense", F.col("amount"))).alias("expense"))
    income = sum_or_zero(F.col("income"))
    expense = sum_or_zero(F.col("expense"))
    net = (income - expense).cast("decimal(28,2)")
    rate = (F.when(income != 0, net.cast("double") / income.cast("double") * 100.0)
             .when(expense != 0, F.lit(0.0)))
    return sums.select("user_id", "month", income.alias("income"), expense.alias("expense"),
                       net.alias("net_income"), rate.alias("savings_rate"))


def cashflow_summary(monthly: DataFrame) -> DataFrame:
    """Per user means and totals over the monthly cash-flow rows."""
    return monthly.groupBy("user_id").agg(
        F.avg(F.col("income").cast("double")).alias("avg_monthly_income"),
        F.avg(F.col("expense").cast("double")).alias("avg_monthly_expenses"),
        F.avg(F.col("net_income").cast("double")).alias("avg_net_income"),
        F.avg("savings_rate").alias("avg_savings_rate"),
        money_sum(F.col("income")).alias("total_income"),
        money_sum(F.col("expense")).alias("total_expenses"),
        F.count(F.lit(1)).alias("months"))


def running_account_balance(transactions: DataFrame) -> DataFrame:
    """Per account and active day: the day's net flow and its running total.

    Income adds, expense subtracts, other types count 0.  Rows are reduced
    to one per account and day before the running window, so a window
    partition holds at most one row per calendar day.
    """
    daily = transactions.groupBy("account_id", "date").agg(
        money_sum(F.when(F.col("type") == "income", F.col("amount"))
                   .when(F.col("type") == "expense", -F.col("amount"))
                   .otherwise(F.lit(0))).alias("day_net"))
    running = (Window.partitionBy("account_id").orderBy("date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("account_id", "date", "day_net",
                        F.sum("day_net").over(running).cast("decimal(28,2)").alias("cumulative_net"))


def restated_months(transactions: DataFrame) -> DataFrame:
    """Months with transactions stored after the month had ended, with their sums then and now.

    A transaction is late when it was stored at or after 00:00 UTC on the first
    day of the month after its date's.
    """
    next_month = F.add_months(F.trunc("date", "month"), 1)
    late = F.unix_micros("created_at") >= F.unix_date(next_month).cast("bigint") * 86_400_000_000

    def total(kind: str, counted: F.Column) -> F.Column:
        amount = F.when((F.col("type") == kind) & counted, F.col("amount"))
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")

    every = F.lit(True)
    return (transactions.filter(F.col("type").isin("income", "expense"))
                        .groupBy("user_id", F.trunc("date", "month").alias("month"))
                        .agg(total("income", ~late).alias("income_at_close"), total("income", every).alias("income"),
                             total("expense", ~late).alias("expense_at_close"), total("expense", every).alias("expense"),
                             F.count_if(late).alias("late_rows"))
                        .filter(F.col("late_rows") > 0))


# DuckDB statements of the same results (as_of 2024-06-28, 12 months) over the
# stored tables, used as test oracles.

MONTHLY_CASHFLOW_SQL = """
with s as (
  select user_id, date_trunc('month', date)::date as month,
         coalesce(sum(amount) filter (where type = 'income'), 0) as income,
         coalesce(sum(amount) filter (where type = 'expense'), 0) as expense
  from ledger_transactions
  where type in ('income', 'expense') and date >= date '2023-06-28'
  group by user_id, date_trunc('month', date)::date)
select user_id, month, income, expense, income - expense as net_income,
       case when income != 0 then (income - expense)::double / income::double * 100
            when expense != 0 then 0 end as savings_rate
from s
"""

CASHFLOW_SUMMARY_SQL = f"""
select user_id, avg(income::double) as avg_monthly_income, avg(expense::double) as avg_monthly_expenses,
       avg(net_income::double) as avg_net_income, avg(savings_rate) as avg_savings_rate,
       sum(income) as total_income, sum(expense) as total_expenses, count(*) as months
from ({MONTHLY_CASHFLOW_SQL}) group by user_id
"""

RUNNING_ACCOUNT_BALANCE_SQL = """
with d as (
  select account_id, date,
         sum(case when type = 'income' then amount when type = 'expense' then -amount else 0 end) as day_net
  from ledger_transactions group by account_id, date)
select account_id, date, day_net,
       sum(day_net) over (partition by account_id order by date
                          rows between unbounded preceding and current row) as cumulative_net
from d
"""

RESTATED_MONTHS_SQL = """
with t as (
  select user_id, date_trunc('month', date)::date as month, type, amount,
         created_at >= (date_trunc('month', date) + interval 1 month)::timestamptz as late
  from ledger_transactions where type in ('income', 'expense'))
select user_id, month, coalesce(sum(amount) filter (where type = 'income' and not late), 0) as income_at_close,
       coalesce(sum(amount) filter (where type = 'income'), 0) as income,
       coalesce(sum(amount) filter (where type = 'expense' and not late), 0) as expense_at_close,
       coalesce(sum(amount) filter (where type = 'expense'), 0) as expense, count(*) filter (where late) as late_rows
from t group by user_id, month having count(*) filter (where late) > 0
"""
