"""Replays of month-end analytics over the whole ledger history.

Instead of running a job per month, expenses are summed once per category and
month, and each monthly sum is copied to the evaluation months whose lookback
reaches it.  A lookback mostly starts inside a month; for those few evaluation
months the same aggregation also sums what was spent from that day on.  So no
single row or day is ever copied, and no loop runs on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start, to_date
from tillbook.operators.anomalies import SIGMA_LIMIT
from tillbook.operators.forecast import HISTORY_DAYS, forecast_columns

DEFAULT_AS_OF = dt.date(2024, 6, 28)
HISTORY_START = dt.date(2022, 1, 1)

# At most so many evaluation dates, the last one inside its month, have lookbacks
# that start in the same month.
CUTS = 3


def replayed_sums(transactions: DataFrame, categories: DataFrame, as_of: dt.date, days: int,
                  months_ahead: int = 0) -> DataFrame:
    """What every evaluation month sees of each month with expenses.

    Evaluation month ``month`` ends on its last day, or on ``as_of`` in that
    date's month, and looks back to the day ``days`` earlier.  One row per user, category,
    ``row_month`` and ``month``: ``total`` of the whole ``row_month``, and
    ``seen`` and ``seen_n``, sum and number of its rows inside the lookback
    (null if none).  ``months_ahead`` also pairs a month with evaluation
    months before it, where ``seen`` is null.  Only categories in
    ``categories`` that belong to the row's user count.
    """
    row_month = F.trunc("date", "month")

    def end(month: F.Column) -> F.Column:
        return F.least(F.last_day(month), F.lit(as_of))

    def cut_month(number: int, first_day: F.Column) -> F.Column:
        return F.add_months(F.trunc(F.date_add(first_day, days), "month"), number)

    cut_sums = []
    for i in range(CUTS):
        inside = F.col("date") >= F.date_sub(end(cut_month(i, row_month)), days)
        cut_sums += [F.sum(F.when(inside, F.col("amount"))).alias(f"_cut_{i}"),
                     F.sum(F.when(inside, 1)).alias(f"_cut_n_{i}")]
    sums = (transactions.filter(F.col("type") == "expense")
                        .groupBy("user_id", "category_id", row_month.alias("row_month"))
                        .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n"), *cut_sums))
    owned = sums.join(categories.select(F.col("id").alias("category_id"), "user_id"),
                      ["category_id", "user_id"], "left_semi")
    seeing = F.sequence(F.add_months("row_month", -months_ahead),
                        F.trunc(F.date_add(F.last_day("row_month"), days), "month"), F.expr("interval 1 month"))
    pairs = owned.withColumn("month", F.explode(seeing))

    def seen(whole: str, cut: str) -> F.Column:
        value = F.when(F.col("month") < F.col("row_month"), None).when(
            F.date_sub(end(F.col("month")), days) <= F.col("row_month"), F.col(whole))
        for i in range(CUTS):
            value = value.when(F.col("month") == cut_month(i, F.col("row_month")), F.col(f"{cut}_{i}"))
        return value

    return pairs.select("user_id", "category_id", "row_month", "month", "total",
                        seen("total", "_cut").alias("seen"), seen("n", "_cut_n").alias("seen_n"))


def anomaly_history(transactions: DataFrame, categories: DataFrame, as_of=DEFAULT_AS_OF,
                    days: int = 365, first_month=HISTORY_START) -> DataFrame:
    """Unusual-spending flags evaluated at the end of every month of the history.

    For month m the evaluation date e is m's last day (``as_of`` for its own
    month) and only rows dated on or before e count.
    """
    as_of = to_date(as_of)
    monthly = replayed_sums(transactions.filter(F.col("date") <= F.lit(as_of)), categories, as_of, days).filter(
        F.col("month").between(F.lit(month_start(to_date(first_month))), F.lit(month_start(as_of))))
    seen = F.col("seen").cast("double")
    stats = monthly.groupBy("month", "user_id", "category_id").agg(
        F.avg(seen).alias("average_monthly"),
        F.stddev_samp(seen).alias("sd"),
        F.count("seen").alias("months_count"),
        F.sum(F.when(F.col("row_month") == F.col("month"), F.col("total"))).cast("double").alias("current_monthly"))
    flagged = stats.filter((F.col("months_count") >= 2) & F.col("current_monthly").isNotNull()
                           & (F.col("current_monthly")
                              > F.col("average_monthly") + F.lit(SIGMA_LIMIT) * F.col("sd")))
    return flagged.select(
        "month", "user_id", "category_id", "average_monthly", "current_monthly",
        F.when(F.col("sd") == 0, F.lit(0.0))
         .otherwise((F.col("current_monthly") - F.col("average_monthly")) / F.col("sd"))
         .alias("z_score"))


def forecast_backtest(transactions: DataFrame, categories: DataFrame, as_of=DEFAULT_AS_OF,
                      first_month=HISTORY_START) -> DataFrame:
    """Month-end monthly forecasts of every past month against the next month's spend."""
    as_of = to_date(as_of)
    # The history of a forecast leaves out the day at its far end.
    monthly = replayed_sums(transactions, categories.filter(F.col("type") == "expense"), as_of,
                            HISTORY_DAYS["month"] - 1, months_ahead=1)
    monthly = monthly.filter((F.col("month") >= F.lit(month_start(to_date(first_month))))
                             & (F.col("month") < F.lit(month_start(as_of))))

    def month_total(offset: int) -> F.Column:
        return F.sum(F.when(F.col("row_month") == F.add_months("month", offset), F.col("total")))

    sums = monthly.groupBy("user_id", "category_id", "month").agg(
        month_total(0).alias("cur"), month_total(-1).alias("prev"), month_total(1).alias("next"),
        F.sum("seen").alias("hist_total"), F.sum("seen_n").alias("hist_n"))
    c = F.coalesce(F.col("cur").cast("double"), F.lit(0.0))
    p = F.coalesce(F.col("prev").cast("double"), F.lit(0.0))
    h = F.coalesce(F.col("hist_total").cast("double") / F.col("hist_n").cast("double"), F.lit(0.0))
    predicted = forecast_columns(c, p, h)["predicted_spend"]
    actual = F.coalesce(F.col("next").cast("double"), F.lit(0.0))
    out = sums.select("user_id", "category_id", "month", predicted.alias("predicted_spend"),
                      actual.alias("actual_spend"))
    return (out.filter((F.col("predicted_spend") > 0) | (F.col("actual_spend") > 0))
               .withColumn("abs_error", F.abs(F.col("predicted_spend") - F.col("actual_spend"))))
