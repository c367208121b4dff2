"""Data-quality checks over the ledger: broken references and repeated rows.

``ledger_integrity_check`` avoids joining the fact table to each dimension.
It first reduces transactions to their distinct ``(user_id, account_id,
category_id)`` references (a partial aggregate, tiny next to the fact
table), checks those against users, accounts and categories, and joins only
the references that fail back to the transactions.  Row-level checks (type,
sign, date) run in the same pass without any join.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import to_date
from tillbook.plans.io import stage
from tillbook.session import work_dir

DEFAULT_AS_OF = dt.date(2024, 6, 28)
KNOWN_TYPES = ("income", "expense", "transfer")


def _codes(*pairs: tuple[F.Column, str]) -> F.Column:
    return F.filter(F.array(*[F.when(test, F.lit(code)) for test, code in pairs]),
                    lambda c: c.isNotNull())


def ledger_integrity_check(transactions: DataFrame, users: DataFrame, accounts: DataFrame,
                           categories: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Transactions breaking ownership or domain rules, with sorted problem codes."""
    as_of = to_date(as_of)
    refs = transactions.select("user_id", "account_id", "category_id").distinct()
    user_ids = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user"))
    owners = accounts.select(F.col("id").alias("account_id"), F.col("user_id").alias("_acct_owner"))
    cat_owners = categories.select(F.col("id").alias("category_id"),
                                   F.col("user_id").alias("_cat_owner"))
    checked = (refs.join(user_ids, "user_id", "left")
                   .join(owners, "account_id", "left")
                   .join(cat_owners, "category_id", "left"))
    ref_codes = checked.select(
        "user_id", "account_id", "category_id",
        _codes((F.col("_user").isNull(), "no_user"),
               (F.col("_acct_owner").isNull(), "no_account"),
               (F.col("_acct_owner").isNotNull() & (F.col("_acct_owner") != F.col("user_id")),
                "account_owner"),
               (F.col("category_id").isNotNull() & F.col("_cat_owner").isNull(), "no_category"),
               (F.col("_cat_owner").isNotNull() & (F.col("_cat_owner") != F.col("user_id")),
                "category_owner")).alias("ref_problems"))
    # Once written, the size of the failing references is known: a small table is broadcast, and
    # the transactions are not shuffled.
    bad_refs = stage(ref_codes.filter(F.size("ref_problems") > 0),
                     work_dir(transactions.sparkSession, "staging", "bad_references", uuid.uuid4().hex))
    rows = transactions.select(
        "id", "user_id", "account_id", "category_id",
        _codes((~F.col("type").isin(*KNOWN_TYPES) | F.col("type").isNull(), "bad_type"),
               (F.col("amount") < 0, "negative_amount"),
               (F.col("date") > F.lit(as_of), "future_date")).alias("row_problems"))
    r, b = rows.alias("r"), bad_refs.alias("b")
    same_ref = (F.col("r.user_id").eqNullSafe(F.col("b.user_id"))
                & F.col("r.account_id").eqNullSafe(F.col("b.account_id"))
                & F.col("r.category_id").eqNullSafe(F.col("b.category_id")))
    joined = r.join(b, same_ref, "left").select("r.id", "r.user_id", "r.row_problems",
                                                 "b.ref_problems")
    problems = F.array_sort(F.array_distinct(F.concat(
        F.col("row_problems"), F.coalesce(F.col("ref_problems"), F.array().cast("array<string>")))))
    return (joined.select("id", "user_id", problems.alias("problems"))
                  .filter(F.size("problems") > 0))


def duplicate_import_candidates(transactions: DataFrame) -> DataFrame:
    """Groups of two or more transactions with the same bank-row content.

    Only hashes are counted over all transactions; rows whose hash repeats are then grouped by their content.
    """
    keys = ["user_id", "account_id", "amount", "type", "date", "description"]
    hashed = transactions.withColumn("_hash", F.xxhash64(*keys))
    repeated = stage(hashed.groupBy("_hash").count().filter(F.col("count") >= 2).select("_hash"),
                     work_dir(transactions.sparkSession, "staging", "repeated_rows", uuid.uuid4().hex))
    return (hashed.join(repeated, "_hash", "left_semi").groupBy(*keys)
                        .agg(F.count(F.lit(1)).alias("copies"),
                             F.sort_array(F.collect_list("id")).alias("ids"))
                        .filter(F.col("copies") >= 2))


# DuckDB statements of the same results (as_of 2024-06-28) over the stored
# tables, used as test oracles.

LEDGER_INTEGRITY_CHECK_SQL = """
select id, user_id, problems from (
  select t.id, t.user_id,
    list_sort(list_distinct(list_filter([
      case when u.id is null then 'no_user' end,
      case when a.id is null then 'no_account' end,
      case when a.id is not null and a.user_id <> t.user_id then 'account_owner' end,
      case when t.category_id is not null and c.id is null then 'no_category' end,
      case when c.id is not null and c.user_id <> t.user_id then 'category_owner' end,
      case when t.type is null or t.type not in ('income', 'expense', 'transfer') then 'bad_type' end,
      case when t.amount < 0 then 'negative_amount' end,
      case when t.date > date '2024-06-28' then 'future_date' end], lambda x: x is not null))) as problems
  from ledger_transactions t
  left join ledger_users u on u.id = t.user_id
  left join ledger_accounts a on a.id = t.account_id
  left join ledger_categories c on c.id = t.category_id)
where len(problems) > 0
"""

DUPLICATE_IMPORT_CANDIDATES_SQL = """
select user_id, account_id, amount, type, date, description, count(*) as copies,
       list(id order by id) as ids
from ledger_transactions
group by user_id, account_id, amount, type, date, description having count(*) >= 2
"""
