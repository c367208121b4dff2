"""Read-only analytics jobs over a stored ledger folder.

Each job takes a session and the folder holding the ledger tables, scans
what it needs with the declared schemas and returns the result DataFrame
without running it.  Parameters default to the ledger's reporting date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import (anomalies, approx, budgets, cashflow, categorize, forecast,
                                hierarchy, history, learned, listing, pace, quality, recurring, summary, trends)
from tillbook.sources.ledger import ledger_row_counts, read_ledger, read_table

AS_OF = dt.date(2024, 6, 28)
FORECAST_PERIOD = "month"


def read_ledger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each ledger table, after checking its declared schema."""
    return ledger_row_counts(read_ledger(spark, data_dir))


def account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return summary.account_balance(ledger.users, ledger.accounts)


def balance_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.balance_by_currency(read_table(spark, data_dir, "accounts"))


def financial_summary(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return summary.financial_summary(ledger.users, ledger.transactions, ledger.accounts,
                                     start_date, end_date)


def spending_by_category(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return summary.spending_by_category(ledger.transactions, ledger.categories, start_date, end_date)


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.spend_cube(read_table(spark, data_dir, "transactions"))


def rolling_30_day_spend(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return pace.rolling_spend(read_table(spark, data_dir, "transactions"), days)


def days_since_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return pace.days_since_income(read_table(spark, data_dir, "transactions"))


def budget_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.budget_calendar(read_table(spark, data_dir, "budget_rules"))


def user_activity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return summary.user_activity_overview(ledger.users, ledger.transactions)


def period_spend(spark: SparkSession, data_dir: str, period: str = FORECAST_PERIOD,
                 date=AS_OF) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return forecast.period_spend(ledger.transactions, ledger.categories, period, date)


def historical_average(spark: SparkSession, data_dir: str, period: str = FORECAST_PERIOD,
                       as_of=AS_OF) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return forecast.historical_average(ledger.transactions, ledger.categories, period, as_of)


def spending_forecast(spark: SparkSession, data_dir: str, period: str = FORECAST_PERIOD,
                      date=AS_OF, as_of=AS_OF) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return forecast.spending_forecast(ledger.transactions, ledger.categories, period, date, as_of)


def top_categories(spark: SparkSession, data_dir: str, period: str = FORECAST_PERIOD,
                   date=AS_OF, as_of=AS_OF) -> DataFrame:
    return forecast.top_categories(spending_forecast(spark, data_dir, period, date, as_of))


def biggest_movers(spark: SparkSession, data_dir: str, period: str = FORECAST_PERIOD,
                   date=AS_OF, as_of=AS_OF) -> DataFrame:
    return forecast.biggest_movers(spending_forecast(spark, data_dir, period, date, as_of))


def trend_direction_counts(spark: SparkSession, data_dir: str, period: str = FORECAST_PERIOD,
                           date=AS_OF, as_of=AS_OF) -> DataFrame:
    return forecast.trend_direction_counts(spending_forecast(spark, data_dir, period, date, as_of))


def forecast_outlook(spark: SparkSession, data_dir: str, period: str = FORECAST_PERIOD,
                     date=AS_OF, as_of=AS_OF) -> DataFrame:
    return forecast.forecast_outlook(spending_forecast(spark, data_dir, period, date, as_of))


def forecast_table(spark: SparkSession, data_dir: str, period: str = FORECAST_PERIOD,
                   date=AS_OF, as_of=AS_OF) -> DataFrame:
    return forecast.forecast_table(spending_forecast(spark, data_dir, period, date, as_of))


def monthly_category_spend(spark: SparkSession, data_dir: str, as_of=AS_OF, months: int = 6) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return trends.monthly_category_spend(ledger.transactions, ledger.categories, as_of, months)


def category_trend_stats(spark: SparkSession, data_dir: str, as_of=AS_OF, months: int = 6) -> DataFrame:
    return trends.category_trend_stats(monthly_category_spend(spark, data_dir, as_of, months))


def overall_spending_trend(spark: SparkSession, data_dir: str, as_of=AS_OF, months: int = 6) -> DataFrame:
    return trends.overall_spending_trend(monthly_category_spend(spark, data_dir, as_of, months))


def category_spend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return trends.category_spend_history(ledger.transactions, ledger.categories)


def category_baseline(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return anomalies.category_baseline(ledger.transactions, ledger.categories, as_of, days)


def unusual_spending(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return anomalies.unusual_spending(ledger.transactions, ledger.categories, as_of, days)


def budget_variance(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return budgets.budget_variance(ledger.budget_rules, ledger.transactions, ledger.categories, as_of)


def budget_variance_history(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return budgets.budget_variance_history(ledger.budget_rules, ledger.transactions, as_of)


def duplicate_budget_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.duplicate_budget_rules(read_table(spark, data_dir, "budget_rules"))


def monthly_cashflow(spark: SparkSession, data_dir: str, as_of=AS_OF, months: int = 12) -> DataFrame:
    return cashflow.monthly_cashflow(read_table(spark, data_dir, "transactions"), as_of, months)


def cashflow_summary(spark: SparkSession, data_dir: str, as_of=AS_OF, months: int = 12) -> DataFrame:
    return cashflow.cashflow_summary(monthly_cashflow(spark, data_dir, as_of, months))


def running_account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.running_account_balance(read_table(spark, data_dir, "transactions"))


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.restated_months(read_table(spark, data_dir, "transactions"))


def recurring_payments(spark: SparkSession, data_dir: str, min_months: int = 3) -> DataFrame:
    return recurring.recurring_payments(read_table(spark, data_dir, "transactions"), min_months)


def list_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.list_accounts(read_table(spark, data_dir, "accounts"))


def page_transactions(spark: SparkSession, data_dir: str, limit: int = listing.PAGE_LIMIT,
                      offset: int = 0) -> DataFrame:
    return listing.page_transactions(read_table(spark, data_dir, "transactions"), limit, offset)


def transaction_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.transaction_statement(read_table(spark, data_dir, "transactions"))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.top_merchants(read_table(spark, data_dir, "transactions"))


def spending_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.spending_by_tag(read_table(spark, data_dir, "transactions"))


def requested_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the users named in signup requests (by email) or account requests (by id)."""
    users = read_table(spark, data_dir, "users")
    signups = read_table(spark, data_dir, "signups").select("email")
    openings = read_table(spark, data_dir, "account_openings").select("user_id")
    return listing.user_profiles(users, ids=openings, emails=signups)


def match_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorize.match_keywords(read_table(spark, data_dir, "transactions"))


def category_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorize.category_name_variants(read_table(spark, data_dir, "categories"))


def ledger_integrity_check(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return quality.ledger_integrity_check(ledger.transactions, ledger.users, ledger.accounts,
                                          ledger.categories, as_of)


def duplicate_import_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_import_candidates(read_table(spark, data_dir, "transactions"))


def approx_distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_merchants(read_table(spark, data_dir, "transactions"))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return approx.approx_spend_quantiles(ledger.transactions, ledger.categories)


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_merchants(read_table(spark, data_dir, "transactions"))


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return hierarchy.category_tree_rollup(ledger.transactions, ledger.categories)


def anomaly_history(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 365) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return history.anomaly_history(ledger.transactions, ledger.categories, as_of, days)


def forecast_backtest(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return history.forecast_backtest(ledger.transactions, ledger.categories, as_of)


def learned_category_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return learned.suggest_categories(ledger.transactions, ledger.categories)


def learned_monthly_spend_forecast(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    ledger = read_ledger(spark, data_dir)
    return learned.monthly_spend_model(ledger.transactions, ledger.categories, as_of)
