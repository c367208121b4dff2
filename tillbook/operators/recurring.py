"""Payments that return month after month: subscriptions, rent, utilities.

Transactions are reduced to one row per user, merchant and month before any
window, so even the merchant that a user pays most brings few rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum
from tillbook.functions.text import merchant


def recurring_payments(transactions: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of at least ``min_months`` consecutive calendar months in which a user paid a merchant.

    A month without a payment ends a run, so one merchant may have several.
    """
    months = (transactions.filter((F.col("type") == "expense") & F.col("description").isNotNull())
                          .groupBy("user_id", merchant(F.col("description")).alias("merchant"),
                                   F.trunc("date", "month").alias("month"))
                          .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")))
    # Within a run, the month's number and its place in the merchant's months grow together.
    place = F.row_number().over(Window.partitionBy("user_id", "merchant").orderBy("month"))
    run = F.year("month") * 12 + F.month("month") - place
    return (months.withColumn("run", run).groupBy("user_id", "merchant", "run")
                  .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                       F.count(F.lit(1)).alias("months"), F.sum("payments").alias("payments"),
                       money_sum(F.col("amount")).alias("amount"))
                  .filter(F.col("months") >= min_months).drop("run"))


RECURRING_PAYMENTS_SQL = r"""
with m as (
  select distinct user_id, trim(lower(description), e' \t\n\r\f\v') as merchant, date_trunc('month', date)::date as month
  from ledger_transactions where type = 'expense' and description is not null),
first as (
  select * from m
  where not exists (select 1 from m p where p.user_id = m.user_id and p.merchant = m.merchant
                    and p.month = m.month - interval 1 month)),
last as (
  select * from m where not exists (select 1 from m n where n.user_id = m.user_id and n.merchant = m.merchant
                                    and n.month = m.month + interval 1 month)),
run as (
  select f.user_id, f.merchant, f.month as first_month, min(l.month) as last_month
  from first f join last l on l.user_id = f.user_id and l.merchant = f.merchant and l.month >= f.month
  group by f.user_id, f.merchant, f.month)
select r.user_id, r.merchant, r.first_month, r.last_month,
       datediff('month', r.first_month, r.last_month) + 1 as months, count(*) as payments, sum(t.amount) as amount
from run r join ledger_transactions t
  on t.user_id = r.user_id and trim(lower(t.description), e' \t\n\r\f\v') = r.merchant and t.type = 'expense'
 and t.date >= r.first_month and t.date < r.last_month + interval 1 month
where datediff('month', r.first_month, r.last_month) >= 2
group by r.user_id, r.merchant, r.first_month, r.last_month
"""
