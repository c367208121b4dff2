"""Per-user reports: the spending report, its JSON export and the month digest.

Each report section is reduced to one row per user (a ``collect_list`` of
that user's few category, rule or month rows, sorted by a rank carried in
the struct) and the sections are left-joined from the users table, so users
without activity still get a report.  Nothing is collected to the driver;
the JSON lines are written by the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import add_months, month_end, month_start, to_date, week_start
from tillbook.operators import anomalies, budgets, cashflow, trends
from tillbook.plans.io import new_version_id, stage
from tillbook.session import work_dir
from tillbook.sources.ledger import Ledger, read_ledger

AS_OF = dt.date(2024, 6, 28)
DIGEST_MONTH = dt.date(2024, 6, 1)


def daily_facts(transactions: DataFrame, since) -> DataFrame:
    """Transactions reduced to one row per user, category, type and day from ``since``.

    Every report section only sums amounts by user, category, type and some
    calendar period, so they all give the same answers on these daily sums
    as on the raw rows, which are then scanned once for the whole report.
    """
    return (transactions.filter(F.col("date") >= F.lit(since))
                        .groupBy("user_id", "category_id", "type", "date")
                        .agg(F.sum("amount").cast("decimal(28,2)").alias("amount")))


def _report_since(as_of, days: int, trend_months: int, cashflow_months: int):
    as_of = to_date(as_of)
    return min(as_of - dt.timedelta(days=days), month_start(as_of),
               add_months(as_of, -trend_months), add_months(as_of, -cashflow_months),
               week_start(as_of), as_of.replace(month=1, day=1))


def _sorted_list(df: DataFrame, order_col: str, fields: list[str], name: str) -> DataFrame:
    item = F.struct(F.col(order_col).alias("_order"), *[F.col(f) for f in fields])
    return (df.groupBy("user_id")
              .agg(F.sort_array(F.collect_list(item)).alias("_items"))
              .select("user_id", F.transform("_items", lambda s: s.dropFields("_order")).alias(name)))


def spending_report(ledger: Ledger, as_of=AS_OF, days: int = 30, trend_months: int = 6,
                    cashflow_months: int = 12, generated_at=None) -> DataFrame:
    """One report row per user with anomalies, trends, budgets and cash flow.

    The sections read daily sums of the transactions (``daily_facts``),
    staged once under the session's checkpoint folder.
    """
    since = _report_since(as_of, days, trend_months, cashflow_months)
    spark = ledger.transactions.sparkSession
    tx = stage(daily_facts(ledger.transactions, since),
               work_dir(spark, "staging", "report_facts", new_version_id()))
    cats = ledger.categories
    unusual = _sorted_list(
        anomalies.unusual_spending(tx, cats, as_of, days), "rank",
        ["category", "average_monthly", "current_monthly", "z_score", "excess_amount"],
        "unusual_spending")
    grid = trends.monthly_category_spend(tx, cats, as_of, trend_months)
    per_cat = (trends.category_trend_stats(grid).groupBy("user_id")
               .agg(F.map_from_entries(F.collect_list(F.struct(
                   "category", F.struct("trend", "avg_monthly", "total", "variance"))))
                    .alias("trends")))
    overall = trends.overall_spending_trend(grid).select(
        "user_id", F.struct("overall_trend", "avg_monthly_total", "months_analyzed").alias("summary"))
    spending_trends = (overall.join(per_cat, "user_id", "left")
                       .select("user_id", F.struct(
                           F.coalesce("trends", F.create_map().cast("map<string,struct<trend:double,avg_monthly:double,total:double,variance:double>>")).alias("trends"),
                           "summary").alias("spending_trends")))
    variance = _sorted_list(
        budgets.budget_variance(ledger.budget_rules, tx, cats, as_of), "rule_id",
        ["rule_id", "category", "budget_amount", "actual_amount", "variance", "variance_percent",
         "period", "status"], "budget_variance")
    monthly = cashflow.monthly_cashflow(tx, as_of, cashflow_months)
    monthly_list = _sorted_list(monthly, "month",
                                ["month", "income", "expense", "net_income", "savings_rate"],
                                "monthly_data")
    summary = cashflow.cashflow_summary(monthly).select(
        "user_id", F.struct("avg_monthly_income", "avg_monthly_expenses", "avg_net_income",
                            "avg_savings_rate", "total_income", "total_expenses", "months")
        .alias("summary"))
    income_vs = (monthly_list.join(summary, "user_id")
                 .select("user_id", F.struct("monthly_data", "summary").alias("income_vs_expenses")))
    stamp = F.current_timestamp() if generated_at is None else F.lit(generated_at).cast("timestamp")
    users = ledger.users.select(F.col("id").alias("user_id"))
    empty = F.array()
    joined = (users.join(unusual, "user_id", "left")
                   .join(spending_trends, "user_id", "left")
                   .join(variance, "user_id", "left")
                   .join(income_vs, "user_id", "left"))
    return joined.select(
        stamp.alias("generated_at"), "user_id",
        F.coalesce("unusual_spending", empty.cast(joined.schema["unusual_spending"].dataType))
         .alias("unusual_spending"),
        "spending_trends",
        F.coalesce("budget_variance", empty.cast(joined.schema["budget_variance"].dataType))
         .alias("budget_variance"),
        "income_vs_expenses")


def write_report_json(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      as_of=AS_OF, generated_at=None) -> DataFrame:
    """Write every user's report as one JSON line (nulls kept); read the lines back.

    Without ``out_dir`` each run gets a folder of its own.
    """
    out = out_dir or work_dir(spark, "reports", new_version_id())
    report = spending_report(read_ledger(spark, data_dir), as_of, generated_at=generated_at)
    (report.write.mode("overwrite")
           .option("ignoreNullFields", "false")
           .option("dateFormat", "yyyy-MM-dd")
           .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
           .json(out))
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$.user_id").cast("bigint").alias("user_id"),
                        F.col("value").alias("report_json"))


def spending_report_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return spending_report(read_ledger(spark, data_dir), as_of)


def monthly_digest(ledger: Ledger, month=DIGEST_MONTH) -> DataFrame:
    """Month totals, top expense category, rules over budget and flagged categories."""
    first = to_date(month).replace(day=1)
    last = month_end(first)
    since = min(last - dt.timedelta(days=365), week_start(last), last.replace(month=1, day=1))
    spark = ledger.transactions.sparkSession
    tx = stage(daily_facts(ledger.transactions, since),
               work_dir(spark, "staging", "digest_facts", new_version_id()))
    cats = ledger.categories
    in_month = tx.filter((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last)))
    totals = in_month.groupBy("user_id").agg(
        F.sum(F.when(F.col("type") == "income", F.col("amount"))).alias("income"),
        F.sum(F.when(F.col("type") == "expense", F.col("amount"))).alias("expenses"))
    spend = (in_month.filter(F.col("type") == "expense")
                     .groupBy("user_id", "category_id").agg(F.sum("amount").alias("spent"))
                     .join(cats.filter(F.col("type") == "expense")
                               .select(F.col("id").alias("category_id"), "user_id", "name"),
                           ["category_id", "user_id"]))
    top = spend.groupBy("user_id").agg(
        F.max_by("name", F.struct(F.col("spent"), -F.col("category_id"))).alias("top_category"))
    over = (budgets.budget_variance(ledger.budget_rules, tx, cats, last)
            .filter(F.col("status") == "over_budget")
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("rules_over")))
    flagged = (anomalies.unusual_spending(tx.filter(F.col("date") <= F.lit(last)), cats, last, 365)
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("flagged")))
    zero_money = F.lit(0).cast("decimal(28,2)")
    zero = F.lit(0).cast("bigint")
    return (ledger.users.select(F.col("id").alias("user_id"))
            .join(totals, "user_id", "left").join(top, "user_id", "left")
            .join(over, "user_id", "left").join(flagged, "user_id", "left")
            .select("user_id",
                    F.coalesce(F.col("income").cast("decimal(28,2)"), zero_money).alias("income"),
                    F.coalesce(F.col("expenses").cast("decimal(28,2)"), zero_money).alias("expenses"),
                    "top_category",
                    F.coalesce("rules_over", zero).alias("rules_over"),
                    F.coalesce("flagged", zero).alias("flagged")))


def monthly_digest_job(spark: SparkSession, data_dir: str, month=DIGEST_MONTH) -> DataFrame:
    return monthly_digest(read_ledger(spark, data_dir), month)


__all__ = ["spending_report", "write_report_json", "monthly_digest"]


# DuckDB statement of the month digest (month 2024-06) over the stored tables,
# used as a test oracle.

MONTHLY_DIGEST_SQL = """
with m as (
  select user_id, sum(amount) filter (where type = 'income') as inc,
         sum(amount) filter (where type = 'expense') as exp
  from ledger_transactions where date between date '2024-06-01' and date '2024-06-30' group by user_id),
cs as (
  select t.user_id, t.category_id, c.name, sum(t.amount) as s
  from ledger_transactions t join ledger_categories c on c.id = t.category_id and c.user_id = t.user_id
  where t.type = 'expense' and c.type = 'expense' and t.date between date '2024-06-01' and date '2024-06-30'
  group by t.user_id, t.category_id, c.name),
top as (select user_id, name from (
          select *, row_number() over (partition by user_id order by s desc, category_id) as n from cs)
        where n = 1),
r as (
  select r.*, case r.period when 'weekly' then date '2024-06-24' when 'monthly' then date '2024-06-01'
                            when 'yearly' then date '2024-01-01' end as ps
  from ledger_budget_rules r join ledger_categories c on c.id = r.category_id and c.user_id = r.user_id),
a as (
  select r.id, r.user_id, r.amount, coalesce(sum(t.amount), 0) as actual
  from r left join ledger_transactions t
    on t.user_id = r.user_id and t.category_id = r.category_id and t.type = 'expense'
   and r.ps is not null and t.date >= greatest(r.start_date, r.ps)
   and (r.end_date is null or t.date <= r.end_date)
  group by r.id, r.user_id, r.amount),
over as (select user_id, count(*) as n from a where actual - amount > 0 group by user_id),
mm as (
  select t.user_id, t.category_id, date_trunc('month', t.date) as month, sum(t.amount)::double as total
  from ledger_transactions t join ledger_categories c on c.id = t.category_id and c.user_id = t.user_id
  where t.type = 'expense' and t.date >= date '2023-07-01' and t.date <= date '2024-06-30'
  group by t.user_id, t.category_id, date_trunc('month', t.date)),
b as (select user_id, category_id, avg(total) as av, stddev_samp(total) as sd
      from mm group by user_id, category_id having count(*) >= 2),
cur as (select user_id, category_id, sum(amount)::double as cur from ledger_transactions
        where type = 'expense' and date >= date '2024-06-01' and date <= date '2024-06-30'
        group by user_id, category_id),
flag as (select b.user_id, count(*) as n from b join cur on cur.user_id = b.user_id and cur.category_id = b.category_id
         where cur > av + 2 * sd group by b.user_id)
select u.id as user_id, coalesce(m.inc, 0) as income, coalesce(m.exp, 0) as expenses,
       top.name as top_category, coalesce(over.n, 0) as rules_over, coalesce(flag.n, 0) as flagged
from ledger_users u left join m on m.user_id = u.id left join top on top.user_id = u.id
left join over on over.user_id = u.id left join flag on flag.user_id = u.id
"""
