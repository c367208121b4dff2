"""Budget rules against actual spend: period to date, history, duplicates.

Transactions are first reduced to daily expense sums per user and category
(with the date filter pushed into the scan), then joined to the rules on
``(user_id, category_id)`` with the date range as a residual condition.  A
category has few rules, so the join multiplies nothing; one row per rule id
is produced, identical rules each included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import BUDGET_PERIOD_UNITS, budget_unit, to_date, trunc_by, week_start
from tillbook.functions.money import money_sum, sum_or_zero

DEFAULT_AS_OF = dt.date(2024, 6, 28)


def daily_expense(transactions: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Expense per user, category and day, optionally from ``since`` on."""
    tx = transactions.filter(F.col("type") == "expense")
    if since is not None:
        tx = tx.filter(F.col("date") >= F.lit(since))
    return (tx.groupBy("user_id", "category_id", "date")
              .agg(money_sum(F.col("amount")).alias("spent")))


def _status(variance: F.Column) -> F.Column:
    return F.when(variance > 0, F.lit("over_budget")).otherwise(F.lit("under_budget"))


def budget_variance(rules: DataFrame, transactions: DataFrame, categories: DataFrame,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """Period-to-date expense against every rule whose category the user owns.

    The window starts at the later of the rule's start and the start of
    ``as_of``'s week, month or year, ends at ``end_date`` if set and has no
    other upper bound.  Periods other than weekly, monthly or yearly report
    0.00.
    """
    as_of = to_date(as_of)
    earliest = min(week_start(as_of), as_of.replace(month=1, day=1))
    unit = budget_unit(F.col("period"))
    ruled = (rules.join(categories.select(F.col("id").alias("category_id"), "user_id",
                                          F.col("name").alias("category")),
                        ["category_id", "user_id"])
                  .withColumn("window_start",
                              # greatest() skips nulls: an unknown period must stay null.
                              F.when(unit.isNotNull(),
                                     F.greatest(F.col("start_date"), trunc_by(F.lit(as_of), unit)))))
    daily = daily_expense(transactions, earliest).alias("d")
    r = ruled.alias("r")
    hit = (F.col("r.window_start").isNotNull()
           & (F.col("d.date") >= F.col("r.window_start"))
           & (F.col("r.end_date").isNull() | (F.col("d.date") <= F.col("r.end_date"))))
    joined = r.join(daily, (F.col("r.user_id") == F.col("d.user_id"))
                    & (F.col("r.category_id") == F.col("d.category_id")) & hit, "left")
    actual = (joined.groupBy(F.col("r.id").alias("rule_id"))
                    .agg(money_sum(F.col("d.spent")).alias("actual")))
    out = ruled.select(F.col("id").alias("rule_id"), "user_id", "category",
                       F.col("amount").alias("budget_amount"), "period").join(actual, "rule_id")
    actual_amount = sum_or_zero(F.col("actual"))
    variance = (actual_amount - F.col("budget_amount")).cast("decimal(28,2)")
    return out.select(
        "rule_id", "user_id", "category", "budget_amount",
        actual_amount.alias("actual_amount"),
        variance.alias("variance"),
        F.when(F.col("budget_amount") > 0,
               variance.cast("double") / F.col("budget_amount").cast("double") * 100.0)
         .otherwise(F.lit(0.0)).alias("variance_percent"),
        "period",
        _status(variance).alias("status"))


def budget_variance_history(rules: DataFrame, transactions: DataFrame,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Actual expense of every rule in every Monday week, month or year it covered.

    The active span runs from ``start_date`` to the earlier of ``end_date``
    and ``as_of``; periods overlapping it get a row, zeros included.
    """
    as_of = to_date(as_of)
    known = rules.filter(F.col("period").isin(*BUDGET_PERIOD_UNITS))
    unit = budget_unit(F.col("period"))
    spans = (known.select(F.col("id").alias("rule_id"), "user_id", "category_id", "amount",
                          unit.alias("unit"), "start_date",
                          F.least(F.coalesce("end_date", F.lit(as_of)), F.lit(as_of)).alias("span_end"))
                  .filter(F.col("start_date") <= F.col("span_end")))
    periods = F.when(F.col("unit") == "week",
                     F.sequence(F.trunc("start_date", "week"), F.trunc("span_end", "week"),
                                F.expr("interval 1 week")))
    periods = (periods.when(F.col("unit") == "month",
                            F.sequence(F.trunc("start_date", "month"), F.trunc("span_end", "month"),
                                       F.expr("interval 1 month")))
                      .otherwise(F.sequence(F.trunc("start_date", "year"), F.trunc("span_end", "year"),
                                            F.expr("interval 1 year"))))
    spine = spans.select("rule_id", "amount", F.explode(periods).alias("period_start"))
    daily = daily_expense(transactions).alias("d")
    s = spans.alias("s")
    joined = s.join(daily, (F.col("s.user_id") == F.col("d.user_id"))
                    & (F.col("s.category_id") == F.col("d.category_id"))
                    & (F.col("d.date") >= F.col("s.start_date"))
                    & (F.col("d.date") <= F.col("s.span_end")))
    actual = (joined.groupBy(F.col("s.rule_id").alias("rule_id"),
                             trunc_by(F.col("d.date"), F.col("s.unit")).alias("period_start"))
                    .agg(money_sum(F.col("d.spent")).alias("actual")))
    out = spine.join(actual, ["rule_id", "period_start"], "left")
    actual_amount = sum_or_zero(F.col("actual"))
    variance = (actual_amount - F.col("amount")).cast("decimal(28,2)")
    return out.select("rule_id", "period_start", actual_amount.alias("actual_amount"),
                      variance.alias("variance"), _status(variance).alias("status"))


def budget_calendar(rules: DataFrame) -> DataFrame:
    """Longest stretches of days on which a user's rules of one period, and their total limit, stay the same.

    A sweep over the days on which rules start or have ended: only these are added up, and rules are
    never paired with each other.  ``to_date`` is null for a stretch that doesn't end.
    """
    valid = rules.filter(F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
    edges = F.array(F.struct(F.col("start_date").alias("day"), F.lit(1).alias("rules"), F.col("amount").alias("limit")),
                    F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("rules"), (-F.col("amount")).alias("limit")))
    changes = (valid.select("user_id", "period", F.inline(edges)).filter("day is not null")
                    .groupBy("user_id", "period", "day").agg(F.sum("rules").alias("rules"), sum_or_zero(F.sum("limit")).alias("limit"))
                    .filter("rules != 0 or limit != 0"))  # a rule replaced by an equal one changes nothing
    by_day = Window.partitionBy("user_id", "period").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("user_id", "period", F.col("day").alias("from_date"), F.date_sub(F.lead("day").over(by_day), 1).alias("to_date"),
                          F.sum("rules").over(so_far).alias("rules"),
                          F.sum("limit").over(so_far).cast("decimal(28,2)").alias("total_limit")).filter("rules > 0")


def duplicate_budget_rules(rules: DataFrame) -> DataFrame:
    """Groups of two or more rules with identical content (null end matches null)."""
    keys = ["user_id", "category_id", "amount", "period", "start_date", "end_date"]
    return (rules.groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias("copies"),
                      F.sort_array(F.collect_list("id")).alias("ids"))
                 .filter(F.col("copies") >= 2))


# DuckDB statements of the same results (as_of 2024-06-28) over the stored
# tables, used as test oracles.

BUDGET_VARIANCE_SQL = """
with r as (
  select r.*, c.name as category,
         case r.period when 'weekly' then date '2024-06-24' when 'monthly' then date '2024-06-01'
                       when 'yearly' then date '2024-01-01' end as ps
  from ledger_budget_rules r join ledger_categories c on c.id = r.category_id and c.user_id = r.user_id),
a as (
  select r.id, sum(t.amount) as actual
  from r join ledger_transactions t
    on t.user_id = r.user_id and t.category_id = r.category_id and t.type = 'expense'
   and r.ps is not null and t.date >= greatest(r.start_date, r.ps)
   and (r.end_date is null or t.date <= r.end_date)
  group by r.id)
select r.id as rule_id, r.user_id, r.category, r.amount as budget_amount,
       coalesce(a.actual, 0) as actual_amount, coalesce(a.actual, 0) - r.amount as variance,
       case when r.amount > 0 then (coalesce(a.actual, 0) - r.amount)::double / r.amount::double * 100
            else 0 end as variance_percent,
       r.period,
       case when coalesce(a.actual, 0) - r.amount > 0 then 'over_budget' else 'under_budget' end as status
from r left join a on a.id = r.id
"""

DUPLICATE_BUDGET_RULES_SQL = """
select user_id, category_id, amount, period, start_date, end_date, count(*) as copies,
       list(id order by id) as ids
from ledger_budget_rules
group by user_id, category_id, amount, period, start_date, end_date having count(*) >= 2
"""

BUDGET_VARIANCE_HISTORY_SQL = """
with r as (
  select id as rule_id, user_id, category_id, amount, period, start_date,
         least(coalesce(end_date, date '2024-06-28'), date '2024-06-28') as span_end
  from ledger_budget_rules where period in ('weekly', 'monthly', 'yearly')),
p as (
  select r.*, unnest(case period
      when 'weekly' then generate_series(date_trunc('week', start_date)::timestamp,
                                         date_trunc('week', span_end)::timestamp, interval 7 day)
      when 'monthly' then generate_series(date_trunc('month', start_date)::timestamp,
                                          date_trunc('month', span_end)::timestamp, interval 1 month)
      else generate_series(date_trunc('year', start_date)::timestamp,
                           date_trunc('year', span_end)::timestamp, interval 1 year) end)::date as period_start
  from r where start_date <= span_end),
q as (
  select *, case period when 'weekly' then period_start + interval 7 day
                        when 'monthly' then period_start + interval 1 month
                        else period_start + interval 1 year end as period_end
  from p)
select q.rule_id, q.period_start, coalesce(sum(t.amount), 0) as actual_amount,
       coalesce(sum(t.amount), 0) - q.amount as variance,
       case when coalesce(sum(t.amount), 0) - q.amount > 0 then 'over_budget' else 'under_budget' end as status
from q left join ledger_transactions t
  on t.user_id = q.user_id and t.category_id = q.category_id and t.type = 'expense'
 and t.date >= q.start_date and t.date <= q.span_end
 and t.date >= q.period_start and t.date < q.period_end
group by q.rule_id, q.period_start, q.amount
"""

# Every day on which a rule starts or has ended, with the rules in force counted anew.
BUDGET_CALENDAR_SQL = """
with r as (
  select user_id, period, amount, start_date as first_day, end_date + 1 as after
  from ledger_budget_rules where start_date is not null and (end_date is null or end_date >= start_date)),
days as (
  select user_id, period, first_day as day from r union select user_id, period, after from r where after is not null),
state as (
  select d.user_id, d.period, d.day, count(r.first_day) as rules, coalesce(sum(r.amount), 0) as total_limit
  from days d left join r on r.user_id is not distinct from d.user_id and r.period is not distinct from d.period
                         and r.first_day <= d.day and (r.after is null or r.after > d.day)
  group by all),
changed as (
  select * from state window w as (partition by user_id, period order by day)
  qualify lag(rules) over w is distinct from rules or lag(total_limit) over w is distinct from total_limit),
stretch as (
  select user_id, period, day as from_date, lead(day) over (partition by user_id, period order by day) - 1 as to_date,
         rules, total_limit
  from changed)
select * from stretch where rules > 0
"""
