"""The merchants behind bank texts.

Banks add card numbers and references to a merchant's name.  A text therefore
belongs to the shortest known text that it starts with, up to a blank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import merchant


def merchant_texts(transactions: DataFrame) -> DataFrame:
    """Distinct merchant texts of all expenses and their numbers of transactions."""
    return (transactions.filter((F.col("type") == "expense") & F.col("description").isNotNull())
                        .groupBy(merchant(F.col("description")).alias("merchant"))
                        .agg(F.count(F.lit(1)).alias("transactions")))


def merchant_directory(texts: DataFrame) -> DataFrame:
    """``merchant, name, transactions`` for each text of ``merchant_texts``, which is read three times.

    Every beginning of a text that ends before a blank is looked up among the
    texts.  Beginnings are made distinct first, so one that many texts share is looked up once.
    """
    at = F.sequence(F.lit(1), F.length("merchant"))
    blanks = F.filter(at, lambda i: F.substr("merchant", i, F.lit(1)) == " ")
    starts = texts.filter(F.contains("merchant", F.lit(" "))).select(
        "merchant", F.explode(F.transform(blanks, lambda i: F.substr("merchant", F.lit(1), i - 1))).alias("name"))
    known = starts.select("name").distinct().join(texts.select(F.col("merchant").alias("name")), "name", "left_semi")
    shortest = (starts.join(known, "name", "left_semi").groupBy("merchant")
                      .agg(F.min_by("name", F.length("name")).alias("name")))
    return texts.join(shortest, "merchant", "left").select(
        "merchant", F.coalesce("name", "merchant").alias("name"), "transactions")


# DuckDB statement of the same result over the stored tables, used as a test oracle.

MERCHANT_DIRECTORY_SQL = """
with texts as (
  select lower(trim(description)) as merchant, count(*) as transactions
  from ledger_transactions where type = 'expense' and description is not null group by 1)
select t.merchant, arg_min(p.merchant, length(p.merchant)) as name, any_value(t.transactions) as transactions
from texts t join texts p on p.merchant = t.merchant or starts_with(t.merchant, p.merchant || ' ')
group by t.merchant
"""
