"""Money and percentage arithmetic and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import MONEY_SUM


def zero() -> Column:
    """0.00 as DECIMAL(28,2)."""
    return F.lit(0).cast(MONEY_SUM)


def money_sum(col: Column) -> Column:
    """Exact decimal sum, widened to DECIMAL(28,2)."""
    return F.sum(col).cast(MONEY_SUM)


def sum_or_zero(col: Column) -> Column:
    return F.coalesce(col, zero())


def dollars_grouped(value: Column) -> Column:
    """``$1,234.50``: the double rounded half-even on its exact binary value."""
    return F.concat(F.lit("$"), F.format_number(value, 2))


def dollars_plain(value: Column) -> Column:
    """``$1234.50``: a stored decimal with two places and no grouping."""
    return F.concat(F.lit("$"), value.cast("decimal(28,2)").cast("string"))


def signed_percent(value: Column) -> Column:
    """``+12.5%`` / ``-95.0%``: explicit sign, one decimal, no grouping."""
    text = F.regexp_replace(F.format_number(value, 1), ",", "")
    return F.concat(F.when(text.startswith("-"), text)
                     .otherwise(F.concat(F.lit("+"), text)), F.lit("%"))
