"""Calendar helpers: period starts, forecast windows, lookback bounds.

Column helpers build Catalyst expressions.  Scalar helpers turn job
parameters into literal dates on the driver, so comparisons against the bare
``date`` column reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Budget period names understood by the budget jobs, and the truncation unit of each.
BUDGET_PERIOD_UNITS = {"weekly": "week", "monthly": "month", "yearly": "year"}

# Forecast period names, and the lookback in days of the historical average of each.
FORECAST_PERIODS = ("day", "week", "month")
HISTORY_DAYS = {"day": 30, "week": 84, "month": 365}


def to_date(value) -> dt.date:
    if value is None:
        raise ValueError("a date is required")
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic, clamping the day to the month's end."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def month_end(day: dt.date) -> dt.date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def week_start(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def forecast_windows(period: str, day) -> tuple[dt.date, dt.date, dt.date]:
    """(previous start, current start, current end) of a forecast period.

    The current window is the day, Monday-based week or calendar month
    holding ``day``; the previous window is the whole period before it.
    Both are half-open.  Any other period name is an error.
    """
    day = to_date(day)
    if period == "day":
        cur = day
        return cur - dt.timedelta(days=1), cur, cur + dt.timedelta(days=1)
    if period == "week":
        cur = week_start(day)
        return cur - dt.timedelta(days=7), cur, cur + dt.timedelta(days=7)
    if period == "month":
        cur = month_start(day)
        return add_months(cur, -1), cur, add_months(cur, 1)
    raise ValueError(f"unknown period {period!r}; expected one of {FORECAST_PERIODS}")




def trunc_by(col: Column, unit: Column) -> Column:
    """Start of the Monday week, month or year holding ``col``; ``unit`` per row."""
    return F.call_function("trunc", col, unit)


def budget_unit(period_col: Column) -> Column:
    """Truncation unit of a budget period, null for periods not understood."""
    expr = None
    for name, unit in BUDGET_PERIOD_UNITS.items():
        expr = (F.when(period_col == name, F.lit(unit)) if expr is None
                else expr.when(period_col == name, F.lit(unit)))
    return expr
