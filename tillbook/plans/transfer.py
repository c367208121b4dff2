"""Loading the exported ledger of another installation into this one.

Users are the same if their emails are.  Everything else gets an id that this
ledger doesn't use, and references follow.  The tables that others refer to are
written with both ids first; all five new versions are published together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.ids import CONTENT_ID_FLAG, max_id
from tillbook.operators.ingest import smallest_category_ids
from tillbook.plans.io import new_version_id, read_written, write_pointer, write_table
from tillbook.schemas import LEDGER_TABLES
from tillbook.session import work_dir
from tillbook.sources.ledger import Ledger, read_ledger, table_path


def unused_ids(held: DataFrame) -> Column:
    """Ids above those that ``held`` took from a counter, and below ids made from contents.

    They have gaps, but numbering rows this way needs neither a sort nor a shuffle.
    """
    return F.lit(max_id((held.filter(F.col("id") < F.lit(CONTENT_ID_FLAG // 2)), "id")) + 1) + F.monotonically_increasing_id()


def _with_new(rows: DataFrame, known: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``new_<column>``, the id that the thing named by ``column`` has in this ledger; null if not loaded."""
    return rows.join(known.select(F.col("id").alias(column), F.col("new_id").alias(f"new_{column}")), column, "left")


def _reason(*needed: str) -> Column:
    """What a row's first missing reference is, or null."""
    return F.coalesce(*[F.when(F.col(f"new_{c}").isNull(), F.lit(f"no_{c.removesuffix('_id')}")) for c in needed])


def load_ledger_export(spark: SparkSession, data_dir: str, export: Ledger, root: str | None = None) -> DataFrame:
    """Load ``export`` into the ledger of ``data_dir``; return what each email then has.

    Writes new versions of the five tables and, in ``set_aside``, the exported rows whose user, account or (for
    budget rules) category was not loaded, with the reason.  Other missing references become null.  A known user's
    exported category becomes the user's own of the same name and type, if there is one.
    """
    root, version = root or work_dir(spark, "loaded_exports"), new_version_id()
    out, held = f"{root}/{version}", read_ledger(spark, data_dir)

    def written(rows: DataFrame, name: str) -> DataFrame:
        write_table(rows, f"{out}/incoming/{name}")
        return read_written(spark, f"{out}/incoming/{name}")

    same_email = held.users.groupBy("email").agg(F.min("id").alias("known_id"))
    users = written(export.users.join(same_email, "email", "left")
                          .withColumn("new_id", F.coalesce("known_id", unused_ids(held.users))), "users")
    accounts = written(_with_new(export.accounts, users, "user_id").withColumn("reason", _reason("user_id"))
                       .withColumn("new_id", F.when(F.col("reason").isNull(), unused_ids(held.accounts))), "accounts")
    own = smallest_category_ids(held.categories).select(
        F.col("user_id").alias("new_user_id"), "name", "type", F.col("category_id").alias("known_id"))
    categories = written(_with_new(export.categories, users, "user_id").withColumn("reason", _reason("user_id"))
                         .join(own, ["new_user_id", "name", "type"], "left")
                         .withColumn("new_id", F.when(F.col("reason").isNull(),
                                                      F.coalesce("known_id", unused_ids(held.categories)))), "categories")
    transactions = written(
        _with_new(_with_new(_with_new(export.transactions, users, "user_id"), accounts, "account_id"), categories, "category_id")
        .withColumn("reason", _reason("user_id", "account_id")).withColumn("new_id", unused_ids(held.transactions)), "transactions")
    rules = written(_with_new(_with_new(export.budget_rules, users, "user_id"), categories, "category_id")
                    .withColumn("reason", _reason("user_id", "category_id")).withColumn("new_id", unused_ids(held.budget_rules)),
                    "budget_rules")

    added = {"users": users.filter("known_id is null"), "accounts": accounts.filter("reason is null"),
             "categories": _with_new(categories.filter("reason is null and known_id is null"), categories, "parent_id"),
             "transactions": transactions.filter("reason is null"), "budget_rules": rules.filter("reason is null")}
    for name, table in held.tables().items():
        rows = added[name]
        new = rows.select(*[F.col(f"new_{c}" if f"new_{c}" in rows.columns else c).alias(c) for c in table.columns])
        write_table(table.unionByName(new), table_path(out, LEDGER_TABLES[name][0]))
    for name, rows in (("accounts", accounts), ("categories", categories), ("transactions", transactions), ("budget_rules", rules)):
        write_table(rows.filter("reason is not null").select(*held.tables()[name].columns, "reason"), f"{out}/set_aside/{name}")
    write_table(rows_by_email(read_ledger(spark, out)), f"{out}/report")
    write_pointer(spark, root, version)
    return read_written(spark, f"{out}/report")


def rows_by_email(ledger: Ledger) -> DataFrame:
    """Numbers of rows per email; ``linked`` transactions have an account and a category of their own user."""
    n = F.count(F.lit(1))
    # Few combinations of references stand for all transactions.
    uses = ledger.transactions.groupBy("user_id", "account_id", "category_id").agg(n.alias("rows"))
    for column, table in (("account_id", ledger.accounts), ("category_id", ledger.categories)):
        uses = uses.join(table.select(F.col("id").alias(column), "user_id", F.lit(1).alias(f"own_{column}")), [column, "user_id"], "left")
    linked = F.when(F.col("own_account_id").isNotNull() & F.col("own_category_id").isNotNull(), F.col("rows")).otherwise(0)
    counts = [ledger.accounts.groupBy("user_id").agg(n.alias("accounts")),
              ledger.categories.groupBy("user_id").agg(n.alias("categories")),
              uses.groupBy("user_id").agg(F.sum("rows").alias("transactions"), F.sum(linked).alias("linked")),
              ledger.budget_rules.groupBy("user_id").agg(n.alias("budget_rules"))]
    rows = ledger.users.select("email", F.col("id").alias("user_id"))
    for table in counts:
        rows = rows.join(table, "user_id", "left")
    return rows.groupBy("email").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (
        "accounts", "categories", "transactions", "budget_rules", "linked")])
