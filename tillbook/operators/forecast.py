"""Period-over-period spend, the next-period forecast and its derived views.

``spending_forecast`` scans transactions once: one filter keeps the previous
and current windows and the history lookback, and one aggregate per user and
category computes the current sum, previous sum and history sum and count
with conditional sums.  The result has one row per expense category, so
every derived view (top categories, movers, outlook, table) works on small
data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import FORECAST_PERIODS, HISTORY_DAYS, forecast_windows, to_date
from tillbook.functions.money import dollars_grouped, money_sum, signed_percent, sum_or_zero

DEFAULT_DATE = dt.date(2024, 6, 28)

# Forecast weights: current spend, change against the previous period, history.
WEIGHT_CURRENT = 0.4
WEIGHT_CHANGE = 0.4
WEIGHT_HISTORY = 0.2
# A negative prediction is replaced by this share of the current spend.
FLOOR_SHARE = 0.8
# Percent change above which a category is "up" (below its negative, "down").
TREND_THRESHOLD = 10.0
# Marker change for spend after an empty previous period.
NEW_SPEND_MARKER = 999.9

# Display symbols per trend direction.
DIRECTION_SYMBOLS = {
    "up": "\U0001F4C8 \u2197\uFE0F",
    "down": "\U0001F4C9 \u2198\uFE0F",
    "stable": "\u27A1\uFE0F",
    "new": "\U0001F195",
}


def _check_period(period: str) -> None:
    if period not in FORECAST_PERIODS:
        raise ValueError(f"unknown period {period!r}; expected one of {FORECAST_PERIODS}")


def _expense_categories(categories: DataFrame) -> DataFrame:
    return (categories.filter(F.col("type") == "expense")
                      .select("user_id", F.col("id").alias("category_id"),
                              F.col("name").alias("category_name")))


def period_spend(transactions: DataFrame, categories: DataFrame, period: str,
                 date=DEFAULT_DATE) -> DataFrame:
    """Current and previous calendar-period expense of every expense category."""
    _check_period(period)
    prev_start, cur_start, cur_end = forecast_windows(period, date)
    tx = transactions.filter((F.col("type") == "expense")
                             & (F.col("date") >= F.lit(prev_start))
                             & (F.col("date") < F.lit(cur_end)))
    sums = tx.groupBy("user_id", "category_id").agg(
        money_sum(F.when(F.col("date") >= F.lit(cur_start), F.col("amount"))).alias("cur"),
        money_sum(F.when(F.col("date") < F.lit(cur_start), F.col("amount"))).alias("prev"))
    return (_expense_categories(categories)
            .join(sums, ["user_id", "category_id"], "left")
            .select("user_id", "category_id", "category_name",
                    sum_or_zero(F.col("cur")).alias("current_spend"),
                    sum_or_zero(F.col("prev")).alias("previous_spend")))


def historical_average(transactions: DataFrame, categories: DataFrame, period: str,
                       as_of=DEFAULT_DATE) -> DataFrame:
    """Mean expense per transaction over the period's lookback, after ``as_of - n``."""
    _check_period(period)
    since = to_date(as_of) - dt.timedelta(days=HISTORY_DAYS[period])
    tx = transactions.filter((F.col("type") == "expense") & (F.col("date") > F.lit(since)))
    stats = tx.groupBy("user_id", "category_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum(F.col("amount")).alias("total"))
    return (_expense_categories(categories)
            .join(stats, ["user_id", "category_id"], "left")
            .select("user_id", "category_id",
                    F.coalesce("transactions", F.lit(0).cast("bigint")).alias("transactions"),
                    F.coalesce(F.col("total").cast("double") / F.col("transactions").cast("double"),
                               F.lit(0.0)).alias("historical_avg")))


def forecast_columns(c: Column, p: Column, h: Column) -> dict[str, Column]:
    """change_percent, trend_direction and predicted_spend from doubles c, p, h."""
    change = (F.when(p > 0, (c - p) / p * 100.0)
               .when((p == 0) & (c > 0), F.lit(NEW_SPEND_MARKER))
               .otherwise(F.lit(0.0)))
    direction = (F.when(p > 0, F.when(change > TREND_THRESHOLD, "up")
                               .when(change < -TREND_THRESHOLD, "down")
                               .otherwise("stable"))
                  .when((p == 0) & (c > 0), "up")
                  .otherwise("new"))
    d = F.when(p > 0, c - p).otherwise(F.lit(0.0))
    raw = F.lit(WEIGHT_CURRENT) * c + F.lit(WEIGHT_CHANGE) * d + F.lit(WEIGHT_HISTORY) * h
    predicted = F.when(raw < 0, F.lit(FLOOR_SHARE) * c).otherwise(raw)
    return {"change_percent": change, "trend_direction": direction,
            "predicted_spend": predicted}


def spending_forecast(transactions: DataFrame, categories: DataFrame, period: str,
                      date=DEFAULT_DATE, as_of=DEFAULT_DATE) -> DataFrame:
    """Current spend, next-period prediction, direction and percent change.

    One row per expense category of every user; ``rank`` orders a user's
    categories by current spend descending, ties by category id.
    """
    _check_period(period)
    prev_start, cur_start, cur_end = forecast_windows(period, date)
    since = to_date(as_of) - dt.timedelta(days=HISTORY_DAYS[period])
    in_window = (F.col("date") >= F.lit(prev_start)) & (F.col("date") < F.lit(cur_end))
    in_history = F.col("date") > F.lit(since)
    tx = transactions.filter((F.col("type") == "expense") & (in_window | in_history))
    sums = tx.groupBy("user_id", "category_id").agg(
        money_sum(F.when(in_window & (F.col("date") >= F.lit(cur_start)), F.col("amount"))).alias("cur"),
        money_sum(F.when(in_window & (F.col("date") < F.lit(cur_start)), F.col("amount"))).alias("prev"),
        money_sum(F.when(in_history, F.col("amount"))).alias("hist_total"),
        F.count_if(in_history).alias("hist_n"))
    base = (_expense_categories(categories)
            .join(sums, ["user_id", "category_id"], "left")
            .select("user_id", "category_id", "category_name",
                    sum_or_zero(F.col("cur")).cast("double").alias("c"),
                    sum_or_zero(F.col("prev")).cast("double").alias("p"),
                    F.coalesce(F.col("hist_total").cast("double")
                               / F.when(F.col("hist_n") > 0, F.col("hist_n")).cast("double"),
                               F.lit(0.0)).alias("h")))
    cols = forecast_columns(F.col("c"), F.col("p"), F.col("h"))
    ordered = Window.partitionBy("user_id").orderBy(F.col("c").desc(), F.col("category_id").asc())
    return base.select(
        "user_id", "category_id", "category_name",
        F.col("c").alias("current_spend"),
        cols["predicted_spend"].alias("predicted_spend"),
        cols["trend_direction"].alias("trend_direction"),
        cols["change_percent"].alias("change_percent"),
        F.row_number().over(ordered).alias("rank"))


def top_categories(forecast: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` largest current spends with their predictions."""
    return (forecast.filter(F.col("rank") <= k)
                    .select("user_id", "rank", "category_id", "category_name",
                            "current_spend", "predicted_spend"))


def biggest_movers(forecast: DataFrame) -> DataFrame:
    """Per user, the largest rise ('riser') and the largest fall ('faller').

    Ties go to the higher current spend, then the smaller category id.  Both
    come from one aggregate over the forecast rows (``max_by``/``min_by``
    skip rows whose ordering key is null).
    """
    row = F.struct("category_id", "category_name", "change_percent", "current_spend")
    change, current, cat = F.col("change_percent"), F.col("current_spend"), F.col("category_id")
    picked = forecast.groupBy("user_id").agg(
        F.max_by(row, F.when(change > 0, F.struct(change, current, -cat))).alias("riser"),
        F.min_by(row, F.when(change < 0, F.struct(change, -current, cat))).alias("faller"))
    both = picked.select("user_id", F.explode(F.array(
        F.struct(F.lit("riser").alias("kind"), F.col("riser").alias("r")),
        F.struct(F.lit("faller").alias("kind"), F.col("faller").alias("r")))).alias("m"))
    return (both.filter(F.col("m.r").isNotNull())
                .select("user_id", F.col("m.kind").alias("kind"), "m.r.category_id", "m.r.category_name",
                        "m.r.change_percent", "m.r.current_spend"))


def trend_direction_counts(forecast: DataFrame) -> DataFrame:
    """Number of expense categories per trend direction and user."""
    return (forecast.groupBy("user_id", "trend_direction")
                    .agg(F.count(F.lit(1)).alias("categories")))


def forecast_outlook(forecast: DataFrame) -> DataFrame:
    """Per user: total current and predicted spend, their change and a verdict."""
    agg = forecast.groupBy("user_id").agg(
        F.sum("current_spend").alias("total_current"),
        F.sum("predicted_spend").alias("total_predicted"),
        F.count_if(F.col("trend_direction") == "up").alias("ups"),
        F.count_if(F.col("trend_direction") == "down").alias("downs"))
    return agg.select(
        "user_id", "total_current", "total_predicted",
        F.when(F.col("total_current") > 0,
               (F.col("total_predicted") - F.col("total_current")) / F.col("total_current") * 100.0)
         .otherwise(F.lit(0.0)).alias("change_percent"),
        "ups", "downs",
        F.when(F.col("ups") > F.col("downs"), "Mostly Increasing")
         .when(F.col("ups") < F.col("downs"), "Mostly Decreasing")
         .otherwise("Mixed Trends").alias("verdict"))


def forecast_table(forecast: DataFrame) -> DataFrame:
    """Display rows: grouped dollars, signed percent and a direction symbol."""
    symbol = None
    for direction, text in DIRECTION_SYMBOLS.items():
        test = F.col("trend_direction") == direction
        symbol = F.when(test, F.lit(text)) if symbol is None else symbol.when(test, F.lit(text))
    return forecast.select(
        "user_id", "category_id", "category_name",
        dollars_grouped(F.col("current_spend")).alias("current"),
        dollars_grouped(F.col("predicted_spend")).alias("predicted"),
        signed_percent(F.col("change_percent")).alias("change"),
        symbol.alias("symbol"))


# DuckDB statements of the same results (period 'month', date and as_of
# 2024-06-28) over the stored tables, used as test oracles.

PERIOD_SPEND_SQL = """
select c.user_id, c.id as category_id, c.name as category_name,
       coalesce(sum(t.amount) filter (where t.date >= date '2024-06-01' and t.date < date '2024-07-01'), 0)
         as current_spend,
       coalesce(sum(t.amount) filter (where t.date >= date '2024-05-01' and t.date < date '2024-06-01'), 0)
         as previous_spend
from ledger_categories c
left join ledger_transactions t on t.category_id = c.id and t.user_id = c.user_id and t.type = 'expense'
where c.type = 'expense'
group by c.user_id, c.id, c.name
"""

HISTORICAL_AVERAGE_SQL = """
select c.user_id, c.id as category_id, count(t.id) as transactions,
       coalesce(sum(t.amount)::double / nullif(count(t.id), 0)::double, 0) as historical_avg
from ledger_categories c
left join ledger_transactions t on t.category_id = c.id and t.user_id = c.user_id
     and t.type = 'expense' and t.date > date '2023-06-29'
where c.type = 'expense'
group by c.user_id, c.id
"""

SPENDING_FORECAST_SQL = """
with base as (
  select c.user_id, c.id as category_id, c.name as category_name,
    coalesce(sum(t.amount) filter (where t.date >= date '2024-06-01' and t.date < date '2024-07-01'), 0)::double as c,
    coalesce(sum(t.amount) filter (where t.date >= date '2024-05-01' and t.date < date '2024-06-01'), 0)::double as p,
    coalesce((sum(t.amount) filter (where t.date > date '2023-06-29'))::double
             / nullif(count(*) filter (where t.date > date '2023-06-29'), 0)::double, 0) as h
  from ledger_categories c
  left join ledger_transactions t on t.category_id = c.id and t.user_id = c.user_id and t.type = 'expense'
  where c.type = 'expense'
  group by c.user_id, c.id, c.name),
f as (
  select *,
    case when p > 0 then (c - p) / p * 100 when p = 0 and c > 0 then 999.9 else 0 end as change_percent,
    case when p > 0 then c - p else 0 end as d
  from base)
select user_id, category_id, category_name, c as current_spend,
  case when 0.4::double * c + 0.4::double * d + 0.2::double * h < 0 then 0.8::double * c
       else 0.4::double * c + 0.4::double * d + 0.2::double * h end as predicted_spend,
  case when p > 0 then (case when change_percent > 10 then 'up'
                             when change_percent < -10 then 'down' else 'stable' end)
       when p = 0 and c > 0 then 'up' else 'new' end as trend_direction,
  change_percent,
  row_number() over (partition by user_id order by c desc, category_id) as rank
from f
"""

TOP_CATEGORIES_SQL = f"""
select user_id, rank, category_id, category_name, current_spend, predicted_spend
from ({SPENDING_FORECAST_SQL}) where rank <= 10
"""

TREND_DIRECTION_COUNTS_SQL = f"""
select user_id, trend_direction, count(*) as categories
from ({SPENDING_FORECAST_SQL}) group by user_id, trend_direction
"""

FORECAST_OUTLOOK_SQL = f"""
select user_id, sum(current_spend) as total_current, sum(predicted_spend) as total_predicted,
  case when sum(current_spend) > 0
       then (sum(predicted_spend) - sum(current_spend)) / sum(current_spend) * 100 else 0 end
    as change_percent,
  count(*) filter (where trend_direction = 'up') as ups,
  count(*) filter (where trend_direction = 'down') as downs,
  case when count(*) filter (where trend_direction = 'up') > count(*) filter (where trend_direction = 'down')
         then 'Mostly Increasing'
       when count(*) filter (where trend_direction = 'up') < count(*) filter (where trend_direction = 'down')
         then 'Mostly Decreasing'
       else 'Mixed Trends' end as verdict
from ({SPENDING_FORECAST_SQL}) group by user_id
"""

BIGGEST_MOVERS_SQL = f"""
with fc as ({SPENDING_FORECAST_SQL}),
r as (select *, 'riser' as kind, row_number() over (partition by user_id
        order by change_percent desc, current_spend desc, category_id) as n
      from fc where change_percent > 0),
f as (select *, 'faller' as kind, row_number() over (partition by user_id
        order by change_percent asc, current_spend desc, category_id) as n
      from fc where change_percent < 0)
select user_id, kind, category_id, category_name, change_percent, current_spend from r where n = 1
union all
select user_id, kind, category_id, category_name, change_percent, current_spend from f where n = 1
"""
