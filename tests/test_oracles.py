"""Every query with a SQL statement of its result matches DuckDB on clean and odd data."""

from __future__ import annotations

import pytest

from tillbook.operators import (anomalies, budgets, cashflow, categorize, dimensions, forecast,
                                hierarchy, listing, merchants, pace, quality, recurring, summary, trends)
from tillbook.plans import analytics, merchants as merchant_jobs, report
from tillbook.sources import ledger

from oracle import assert_same

CASES = {
    "account_balance": (analytics.account_balance, summary.ACCOUNT_BALANCE_SQL),
    "balance_by_currency": (analytics.balance_by_currency, summary.BALANCE_BY_CURRENCY_SQL),
    "financial_summary": (analytics.financial_summary, summary.FINANCIAL_SUMMARY_SQL),
    "spending_by_category": (analytics.spending_by_category, summary.SPENDING_BY_CATEGORY_SQL),
    "spending_by_category_q1_2024": (
        lambda s, d: analytics.spending_by_category(s, d, "2024-01-01", "2024-03-31"),
        summary.SPENDING_BY_CATEGORY_Q1_2024_SQL),
    "financial_summary_q1_2024": (
        lambda s, d: analytics.financial_summary(s, d, "2024-01-01", "2024-03-31"),
        summary.FINANCIAL_SUMMARY_Q1_2024_SQL),
    "user_activity_overview": (analytics.user_activity_overview, summary.USER_ACTIVITY_OVERVIEW_SQL),
    "period_spend": (analytics.period_spend, forecast.PERIOD_SPEND_SQL),
    "historical_average": (analytics.historical_average, forecast.HISTORICAL_AVERAGE_SQL),
    "spending_forecast": (analytics.spending_forecast, forecast.SPENDING_FORECAST_SQL),
    "top_categories": (analytics.top_categories, forecast.TOP_CATEGORIES_SQL),
    "trend_direction_counts": (analytics.trend_direction_counts, forecast.TREND_DIRECTION_COUNTS_SQL),
    "forecast_outlook": (analytics.forecast_outlook, forecast.FORECAST_OUTLOOK_SQL),
    "biggest_movers": (analytics.biggest_movers, forecast.BIGGEST_MOVERS_SQL),
    "monthly_category_spend": (analytics.monthly_category_spend, trends.MONTHLY_CATEGORY_SPEND_SQL),
    "category_trend_stats": (analytics.category_trend_stats, trends.CATEGORY_TREND_STATS_SQL),
    "overall_spending_trend": (analytics.overall_spending_trend, trends.OVERALL_SPENDING_TREND_SQL),
    "category_spend_history": (analytics.category_spend_history, trends.CATEGORY_SPEND_HISTORY_SQL),
    "category_baseline": (analytics.category_baseline, anomalies.CATEGORY_BASELINE_SQL),
    "unusual_spending": (analytics.unusual_spending, anomalies.UNUSUAL_SPENDING_SQL),
    "unusual_spending_365": (lambda s, d: analytics.unusual_spending(s, d, days=365),
                             anomalies.UNUSUAL_SPENDING_365_SQL),
    "budget_variance": (analytics.budget_variance, budgets.BUDGET_VARIANCE_SQL),
    "duplicate_budget_rules": (analytics.duplicate_budget_rules, budgets.DUPLICATE_BUDGET_RULES_SQL),
    "monthly_cashflow": (analytics.monthly_cashflow, cashflow.MONTHLY_CASHFLOW_SQL),
    "cashflow_summary": (analytics.cashflow_summary, cashflow.CASHFLOW_SUMMARY_SQL),
    "running_account_balance": (analytics.running_account_balance, cashflow.RUNNING_ACCOUNT_BALANCE_SQL),
    "restated_months": (analytics.restated_months, cashflow.RESTATED_MONTHS_SQL),
    "recurring_payments": (analytics.recurring_payments, recurring.RECURRING_PAYMENTS_SQL),
    "spend_cube": (analytics.spend_cube, summary.SPEND_CUBE_SQL),
    "rolling_30_day_spend": (analytics.rolling_30_day_spend, pace.ROLLING_SPEND_SQL),
    "days_since_income": (analytics.days_since_income, pace.DAYS_SINCE_INCOME_SQL),
    "budget_calendar": (analytics.budget_calendar, budgets.BUDGET_CALENDAR_SQL),
    "list_accounts": (analytics.list_accounts, listing.LIST_ACCOUNTS_SQL),
    "page_transactions": (analytics.page_transactions, listing.PAGE_TRANSACTIONS_SQL),
    "top_merchants": (analytics.top_merchants, listing.TOP_MERCHANTS_SQL),
    "merchant_directory": (merchant_jobs.merchant_directory, merchants.MERCHANT_DIRECTORY_SQL),
    "spending_by_tag": (analytics.spending_by_tag, listing.SPENDING_BY_TAG_SQL),
    "match_keywords": (analytics.match_keywords, categorize.MATCH_KEYWORDS_SQL),
    "category_name_variants": (analytics.category_name_variants, categorize.CATEGORY_NAME_VARIANTS_SQL),
    "ledger_integrity_check": (analytics.ledger_integrity_check, quality.LEDGER_INTEGRITY_CHECK_SQL),
    "duplicate_import_candidates": (analytics.duplicate_import_candidates,
                                    quality.DUPLICATE_IMPORT_CANDIDATES_SQL),
    "budget_variance_history": (analytics.budget_variance_history, budgets.BUDGET_VARIANCE_HISTORY_SQL),
    "transaction_statement": (analytics.transaction_statement, listing.TRANSACTION_STATEMENT_SQL),
    "user_profiles": (analytics.requested_profiles, listing.REQUESTED_PROFILES_SQL),
    "category_tree_rollup": (analytics.category_tree_rollup, hierarchy.CATEGORY_TREE_ROLLUP_SQL),
    "read_ledger": (analytics.read_ledger_counts, ledger.LEDGER_ROW_COUNTS_SQL),
    "monthly_digest": (report.monthly_digest_job, report.MONTHLY_DIGEST_SQL),
    "register_users": (lambda s, d: dimensions.register_users(
        analytics.read_table(s, d, "signups"), analytics.read_table(s, d, "users"))
        .select("request_id", "email", "status"), dimensions.REGISTER_USERS_SQL),
    "append_accounts": (lambda s, d: dimensions.append_accounts(
        analytics.read_table(s, d, "account_openings"), analytics.read_table(s, d, "users"),
        analytics.read_table(s, d, "accounts")), dimensions.APPEND_ACCOUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), data_dir, sql)
