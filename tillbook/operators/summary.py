"""Totals per user: balances, income and expense summaries, category shares.

Transactions are aggregated to one row per user (or per user and category)
before any join, so joins to the dimension tables see small, already
reduced inputs.  Partial aggregation on the map side keeps a hot user from
turning into one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import to_date
from tillbook.functions.money import money_sum, sum_or_zero


def _date_bounds(df: DataFrame, start_date=None, end_date=None) -> DataFrame:
    if start_date is not None:
        df = df.filter(F.col("date") >= F.lit(to_date(start_date)))
    if end_date is not None:
        df = df.filter(F.col("date") <= F.lit(to_date(end_date)))
    return df


def account_balance(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum of each user's account balances; 0.00 for users without accounts.

    Currencies are added as plain numbers; accounts of unknown owners are
    ignored.
    """
    sums = accounts.groupBy("user_id").agg(money_sum(F.col("balance")).alias("account_balance"))
    return (users.select(F.col("id").alias("user_id"))
                 .join(sums, "user_id", "left")
                 .select("user_id", sum_or_zero(F.col("account_balance")).alias("account_balance")))


def balance_by_currency(accounts: DataFrame) -> DataFrame:
    """Per user and currency (compared exactly): total balance and account count."""
    return (accounts.groupBy("user_id", "currency")
                    .agg(money_sum(F.col("balance")).alias("balance"),
                         F.count(F.lit(1)).alias("accounts")))


def financial_summary(users: DataFrame, transactions: DataFrame, accounts: DataFrame,
                      start_date=None, end_date=None) -> DataFrame:
    """Income, expenses, net income and account balance of every user.

    Bounds are optional and inclusive.  Net income subtracts every row that
    is not income, transfers included.  The balance ignores the bounds.
    """
    tx = _date_bounds(transactions.select("user_id", "type", "amount", "date"),
                      start_date, end_date)
    totals = tx.groupBy("user_id").agg(
        money_sum(F.when(F.col("type") == "income", F.col("amount"))).alias("total_income"),
        money_sum(F.when(F.col("type") == "expense", F.col("amount"))).alias("total_expenses"),
        money_sum(F.when(F.col("type") == "income", F.col("amount"))
                   .otherwise(-F.col("amount"))).alias("net_income"))
    period = "all_time" if start_date is None and end_date is None else "custom"
    return (account_balance(users, accounts)
            .join(totals, "user_id", "left")
            .select("user_id",
                    sum_or_zero(F.col("total_income")).alias("total_income"),
                    sum_or_zero(F.col("total_expenses")).alias("total_expenses"),
                    sum_or_zero(F.col("net_income")).alias("net_income"),
                    "account_balance",
                    F.lit(period).alias("period")))


def spend_cube(transactions: DataFrame) -> DataFrame:
    """Sums and counts for every selection of user, type, category and month, from the grand total down.

    Transactions are read once and reduced to the finest level before the levels above are formed.
    ``by_*`` say which columns a row is selected by, which tells a missing category from a subtotal.
    """
    levels = ["user_id", "type", "category_id", "month"]
    finest = (transactions.groupBy("user_id", "type", "category_id", F.trunc("date", "month").alias("month"))
                          .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("transactions")))
    selected = [(F.grouping(c) == 0).alias(f"by_{c.removesuffix('_id')}") for c in levels]
    return (finest.cube(*levels)
                  .agg(*selected, F.sum("amount").cast("decimal(28,2)").alias("amount"), F.sum("transactions").alias("transactions"))
                  .filter("transactions > 0")  # no transactions, no grand total
                  .select("by_user", "by_type", "by_category", "by_month", *levels, "amount", "transactions"))


def spending_by_category(transactions: DataFrame, categories: DataFrame,
                         start_date=None, end_date=None) -> DataFrame:
    """Expense spend per expense category with its share of the user's total.

    Without bounds every expense category appears, idle ones with 0.00; with
    any bound only categories with spend in range appear.  ``rank`` orders a
    user's rows by amount descending, ties by category id.
    """
    tx = _date_bounds(transactions.filter(F.col("type") == "expense")
                                  .select("user_id", "category_id", "amount", "date"),
                      start_date, end_date)
    sums = tx.groupBy("user_id", "category_id").agg(money_sum(F.col("amount")).alias("amount"))
    cats = (categories.filter(F.col("type") == "expense")
                      .select("user_id", F.col("id").alias("category_id"),
                              F.col("name").alias("category_name")))
    bounded = start_date is not None or end_date is not None
    joined = cats.join(sums, ["user_id", "category_id"], "inner" if bounded else "left")
    joined = joined.withColumn("amount", sum_or_zero(F.col("amount")))
    user = Window.partitionBy("user_id")
    total = F.sum("amount").over(user)
    ordered = user.orderBy(F.col("amount").desc(), F.col("category_id").asc())
    return joined.select(
        "user_id", "category_id", "category_name", "amount",
        F.when(total > 0, F.col("amount").cast("double") / total.cast("double") * 100.0)
         .otherwise(F.lit(0.0)).alias("percentage"),
        F.row_number().over(ordered).alias("rank"))


def user_activity_overview(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user: row counts by type, first and last dates, active months."""
    stats = transactions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("type") == "expense").alias("expense_rows"),
        F.count_if(F.col("type") == "income").alias("income_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct(F.trunc("date", "month")).alias("active_months"))
    zero = F.lit(0).cast("bigint")
    return (users.select(F.col("id").alias("user_id"))
                 .join(stats, "user_id", "left")
                 .select("user_id",
                         F.coalesce("transactions", zero).alias("transactions"),
                         F.coalesce("expense_rows", zero).alias("expense_rows"),
                         F.coalesce("income_rows", zero).alias("income_rows"),
                         "first_date", "last_date",
                         F.coalesce("active_months", zero).alias("active_months")))


__all__ = [
    "account_balance", "balance_by_currency", "financial_summary",
    "spending_by_category", "user_activity_overview",
]


# DuckDB statements of the same results over the stored tables, used as test oracles.

ACCOUNT_BALANCE_SQL = """
select u.id as user_id, coalesce(sum(a.balance), 0) as account_balance
from ledger_users u left join ledger_accounts a on a.user_id = u.id
group by u.id
"""

BALANCE_BY_CURRENCY_SQL = """
select user_id, currency, sum(balance) as balance, count(*) as accounts
from ledger_accounts group by user_id, currency
"""

FINANCIAL_SUMMARY_SQL = """
with t as (
  select user_id,
         sum(case when type = 'income' then amount end) as inc,
         sum(case when type = 'expense' then amount end) as exp,
         sum(case when type = 'income' then amount else -amount end) as net
  from ledger_transactions group by user_id),
b as (select user_id, sum(balance) as bal from ledger_accounts group by user_id)
select u.id as user_id, coalesce(inc, 0) as total_income, coalesce(exp, 0) as total_expenses,
       coalesce(net, 0) as net_income, coalesce(bal, 0) as account_balance, 'all_time' as period
from ledger_users u left join t on t.user_id = u.id left join b on b.user_id = u.id
"""

SPENDING_BY_CATEGORY_SQL = """
with s as (
  select user_id, category_id, sum(amount) as amount
  from ledger_transactions where type = 'expense' group by user_id, category_id),
c as (
  select c.user_id, c.id as category_id, c.name as category_name, coalesce(s.amount, 0) as amount
  from ledger_categories c left join s on s.user_id = c.user_id and s.category_id = c.id
  where c.type = 'expense')
select user_id, category_id, category_name, amount,
       case when sum(amount) over (partition by user_id) > 0
            then amount::double / (sum(amount) over (partition by user_id))::double * 100
            else 0 end as percentage,
       row_number() over (partition by user_id order by amount desc, category_id) as rank
from c
"""

USER_ACTIVITY_OVERVIEW_SQL = """
select u.id as user_id, count(t.id) as transactions,
       count(*) filter (where t.type = 'expense') as expense_rows,
       count(*) filter (where t.type = 'income') as income_rows,
       min(t.date) as first_date, max(t.date) as last_date,
       count(distinct date_trunc('month', t.date)) as active_months
from ledger_users u left join ledger_transactions t on t.user_id = u.id
group by u.id
"""

# The same two summaries bounded to the first quarter of 2024 (both ends inclusive).
FINANCIAL_SUMMARY_Q1_2024_SQL = """
with t as (
  select user_id,
         sum(case when type = 'income' then amount end) as inc,
         sum(case when type = 'expense' then amount end) as exp,
         sum(case when type = 'income' then amount else -amount end) as net
  from ledger_transactions where date between date '2024-01-01' and date '2024-03-31'
  group by user_id),
b as (select user_id, sum(balance) as bal from ledger_accounts group by user_id)
select u.id as user_id, coalesce(inc, 0) as total_income, coalesce(exp, 0) as total_expenses,
       coalesce(net, 0) as net_income, coalesce(bal, 0) as account_balance, 'custom' as period
from ledger_users u left join t on t.user_id = u.id left join b on b.user_id = u.id
"""

SPENDING_BY_CATEGORY_Q1_2024_SQL = """
with s as (
  select user_id, category_id, sum(amount) as amount
  from ledger_transactions
  where type = 'expense' and date between date '2024-01-01' and date '2024-03-31'
  group by user_id, category_id),
c as (
  select c.user_id, c.id as category_id, c.name as category_name, s.amount
  from ledger_categories c join s on s.user_id = c.user_id and s.category_id = c.id
  where c.type = 'expense')
select user_id, category_id, category_name, amount,
       case when sum(amount) over (partition by user_id) > 0
            then amount::double / (sum(amount) over (partition by user_id))::double * 100
            else 0 end as percentage,
       row_number() over (partition by user_id order by amount desc, category_id) as rank
from c
"""

SPEND_CUBE_SQL = """
select grouping(user_id) = 0 as by_user, grouping(type) = 0 as by_type, grouping(category_id) = 0 as by_category,
       grouping(month) = 0 as by_month, user_id, type, category_id, month, sum(amount) as amount, count(*) as transactions
from (select *, date_trunc('month', date)::date as month from ledger_transactions)
group by cube (user_id, type, category_id, month)
"""
