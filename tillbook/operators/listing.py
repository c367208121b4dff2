"""Listings: profiles, accounts, transaction pages and statements, merchants, tags.

Per-user orderings use ``row_number`` over a ``user_id`` partition with a
filter on the position.  Catalyst turns ``position <= k`` into a window group
limit, which keeps only the first k rows per user inside each map task
before the shuffle, so a hot user does not send all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import dollars_plain, money_sum
from tillbook.functions.text import merchant

PAGE_LIMIT = 20
STATEMENT_ROWS = 100
TOP_MERCHANTS = 10


def _newest_first() -> list:
    return [F.col("date").desc(), F.col("created_at").desc(), F.col("id").desc()]


# Hash groups into which each user's rows are first cut.
SALTS = 64


def top_rows_per_user(df: DataFrame, order: list, n: int, position: str = "position") -> DataFrame:
    """Rows 1..n of each user in ``order`` (ties must be broken by ``order``), numbered.

    The rows are first limited per (user, salt) with the salt a hash of the
    row id, then per user, so a user holding a third of all rows is sorted by
    many tasks at any depth.  The cut is exact: a user's first n rows are
    among the first n rows of each of its salts.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    by_salt = Window.partitionBy("user_id", "_salt").orderBy(*order)
    by_user = Window.partitionBy("user_id").orderBy(*order)
    cut = (salted.withColumn("_n", F.row_number().over(by_salt))
                 .filter(F.col("_n") <= n).drop("_n", "_salt"))
    return cut.withColumn(position, F.row_number().over(by_user)).filter(F.col(position) <= n)


def _key_frame(spark, values, name: str, dtype: str) -> DataFrame | None:
    if values is None:
        return None
    if isinstance(values, DataFrame):
        return values.select(F.col(values.columns[0]).cast(dtype).alias(name))
    rows = [(v,) for v in values]
    if not rows:
        return None
    return spark.createDataFrame(rows, f"{name} {dtype}")


def user_profiles(users: DataFrame, ids: Iterable[int] | DataFrame | None = None,
                  emails: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Users whose id is in ``ids`` or whose email equals one in ``emails``.

    Either selector may be a collection or a one-column DataFrame; matching
    is exact and each user appears once.
    """
    spark = users.sparkSession
    by_id = _key_frame(spark, ids, "id", "bigint")
    by_email = _key_frame(spark, emails, "email", "string")
    cols = ["id", "email", "first_name", "last_name", "created_at"]
    parts = []
    if by_id is not None:
        parts.append(users.join(by_id.distinct(), "id", "left_semi").select(*cols))
    if by_email is not None:
        parts.append(users.join(by_email.distinct(), "email", "left_semi").select(*cols))
    if not parts:
        return users.select(*cols).limit(0)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.dropDuplicates(["id"]) if len(parts) > 1 else out


def list_accounts(accounts: DataFrame) -> DataFrame:
    """Every account with its place in the owner's list, newest first."""
    ordered = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return accounts.select("user_id", F.row_number().over(ordered).alias("position"),
                           "id", "name", "type", "balance", "currency", "description")


def page_transactions(transactions: DataFrame, limit: int = PAGE_LIMIT, offset: int = 0) -> DataFrame:
    """Positions ``offset + 1 .. offset + limit`` of every user's newest-first list."""
    if not isinstance(limit, int) or limit < 1:
        raise ValueError(f"limit must be a positive integer, got {limit!r}")
    if not isinstance(offset, int) or offset < 0:
        raise ValueError(f"offset must be a non-negative integer, got {offset!r}")
    ranked = top_rows_per_user(transactions, _newest_first(), offset + limit)
    return (ranked.filter(F.col("position") > offset)
                  .select("user_id", F.col("position").cast("bigint").alias("position"), "id",
                          "account_id", "category_id", "amount", "type", "description", "date",
                          "created_at", "updated_at"))


def transaction_statement(transactions: DataFrame, rows: int = STATEMENT_ROWS) -> DataFrame:
    """The latest ``rows`` transactions of every user as statement text."""
    ranked = top_rows_per_user(transactions, _newest_first(), rows)
    return ranked.select("user_id", "position", "id",
                         F.date_format("date", "yyyy-MM-dd").alias("date"),
                         "description", dollars_plain(F.col("amount")).alias("amount"), "type")


def top_merchants(transactions: DataFrame, k: int = TOP_MERCHANTS) -> DataFrame:
    """Each user's ``k`` merchants with the largest expense spend."""
    spend = (transactions.filter((F.col("type") == "expense") & F.col("description").isNotNull())
                         .groupBy("user_id", merchant(F.col("description")).alias("merchant"))
                         .agg(money_sum(F.col("amount")).alias("amount"),
                              F.count(F.lit(1)).alias("transactions")))
    ordered = Window.partitionBy("user_id").orderBy(F.col("amount").desc(), F.col("merchant").asc())
    return (spend.withColumn("rank", F.row_number().over(ordered))
                 .filter(F.col("rank") <= k)
                 .select("user_id", "rank", "merchant", "amount", "transactions"))


def spending_by_tag(transactions: DataFrame) -> DataFrame:
    """Expense spend and row count per user and tag; a tag counts once per row."""
    tagged = (transactions.filter((F.col("type") == "expense") & (F.size("tags") > 0))
                          .select("user_id", "amount",
                                  F.explode(F.array_distinct("tags")).alias("tag"))
                          .filter(F.col("tag").isNotNull()))
    return tagged.groupBy("user_id", "tag").agg(money_sum(F.col("amount")).alias("amount"),
                                                F.count(F.lit(1)).alias("transactions"))


# DuckDB statements of the same results over the stored tables, used as test oracles.

LIST_ACCOUNTS_SQL = """
select user_id, row_number() over (partition by user_id order by created_at desc, id desc) as position,
       id, name, type, balance, currency, description
from ledger_accounts
"""

PAGE_TRANSACTIONS_SQL = """
select user_id, position, id, account_id, category_id, amount, type, description, date,
       created_at, updated_at
from (select *, row_number() over (partition by user_id
                                   order by date desc, created_at desc, id desc) as position
      from ledger_transactions)
where position <= 20
"""

TOP_MERCHANTS_SQL = """
with s as (
  select user_id, lower(trim(description)) as merchant, sum(amount) as amount, count(*) as transactions
  from ledger_transactions where type = 'expense' and description is not null
  group by user_id, lower(trim(description)))
select user_id, rank, merchant, amount, transactions
from (select *, row_number() over (partition by user_id order by amount desc, merchant) as rank from s)
where rank <= 10
"""

SPENDING_BY_TAG_SQL = """
select user_id, tag, sum(amount) as amount, count(*) as transactions
from (select user_id, amount, unnest(list_distinct(tags)) as tag
      from ledger_transactions where type = 'expense')
where tag is not null
group by user_id, tag
"""

TRANSACTION_STATEMENT_SQL = """
select user_id, position, id, strftime(date, '%Y-%m-%d') as date, description,
       '$' || amount::varchar as amount, type
from (select *, row_number() over (partition by user_id
                                   order by date desc, created_at desc, id desc) as position
      from ledger_transactions)
where position <= 100
"""

# Profiles of the users named by signup emails or by account-request owners.
REQUESTED_PROFILES_SQL = """
select id, email, first_name, last_name, created_at from ledger_users
where id in (select user_id from account_openings) or email in (select email from user_signups)
"""
