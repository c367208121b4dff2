"""Seeded synthetic ledger for any number of users, generated on the executors.

Every random draw is a hash of (seed, row key, field name) mapped to [0, 1),
so the output does not depend on partitioning or task retries and a rerun
with the same seed reproduces every table.  Users come from a users table;
accounts, categories, transactions and budget rules are derived per user
with ``explode`` over small per-user arrays and equi-joins on generated
keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.ids import assign_ids
from tillbook.operators.dimensions import DEFAULT_CATALOGUE

ACCOUNT_TYPES = ("checking", "savings", "credit", "investment")
# Monthly budget base per expense category; each rule draws 0.7 to 1.3 times it.
BUDGET_BASES = (("Groceries", 640), ("Utilities", 350), ("Shopping", 280), ("Restaurants", 260),
                ("Transportation", 180), ("Healthcare", 150), ("Gas", 140), ("Entertainment", 120))
# Made-up merchant names per category for generated descriptions; other
# categories get "<category> Transaction".
MERCHANTS = {
    "Groceries": ("Corner Supermarket", "Green Grocery", "Farmers Market"),
    "Transportation": ("City Bus Pass", "Airport Taxi", "Regional Train"),
    "Entertainment": ("Cinema Tickets", "Concert Hall", "Streaming Plan"),
    "Utilities": ("Northern Power", "Water Works", "Fibre Line"),
    "Healthcare": ("Night Pharmacy", "Family Doctor", "Smile Dentists"),
    "Shopping": ("Online Store", "Outlet Retail", "Book Shop"),
    "Restaurants": ("Harbour Cafe", "Pizza Corner", "Noodle Bar"),
    "Gas": ("Highway Fuel Stop", "Petrol Station", "Gas Station North"),
    "Insurance": ("Motor Policy", "Home Policy", "Travel Cover"),
    "Salary": ("Monthly Payroll",),
}
EXPENSE_SHARE = 0.8
HISTORY_DAYS = 180


def uniform(seed: int, field: str, *keys: F.Column) -> F.Column:
    """A reproducible draw in [0, 1) from the seed, the row key and a field name."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(field), *[k.cast("string") for k in keys]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(16 ** 8)


def _money(low: float, high: float, u: F.Column) -> F.Column:
    return F.round(F.lit(low) + u * F.lit(high - low), 2).cast("decimal(18,2)")


def generate_ledger(users: DataFrame, seed: int = 42, transactions_per_user: int = 300,
                    today=dt.date(2024, 6, 28)) -> dict[str, DataFrame]:
    """Five consistent ledger tables for the given users."""
    stamp = F.lit(dt.datetime.combine(today, dt.time(), tzinfo=dt.timezone.utc)).cast("timestamp")
    people = users.select("id", "email", "first_name", "last_name").withColumn(
        "created_at", stamp).withColumn("updated_at", stamp)
    # Users are numbered from 0; the ids of all that belongs to them follow from that number.
    owners = assign_ids(users.select(F.col("id").alias("user_id")), ["user_id"], -1, id_col="owner")

    def numbered(position: F.Column | str, per_user: int) -> F.Column:
        """Ids 1, 2, 3, ... for ``per_user`` rows of each user, by their position from 0."""
        place = F.col(position) if isinstance(position, str) else position
        return (F.col("owner") * per_user + place + 1).cast("bigint")
    uid = F.col("user_id")

    acct = (owners.select("*", F.posexplode(F.array(*[F.lit(t) for t in ACCOUNT_TYPES])).alias("slot", "type"))
                  .withColumn("id", numbered("slot", len(ACCOUNT_TYPES))))
    balance = F.when(F.col("type") == "credit", _money(-5000, 0, uniform(seed, "credit", uid, F.col("slot")))) \
               .otherwise(_money(100, 50000, uniform(seed, "balance", uid, F.col("slot"))))
    accounts = acct.select("id", "user_id", F.initcap("type").alias("name"), "type",
                           balance.alias("balance"), F.lit("USD").alias("currency"),
                           F.lit(None).cast("string").alias("description"),
                           stamp.alias("created_at"), stamp.alias("updated_at"))

    entries = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type"), F.lit(c).alias("color"))
                        for n, t, c in DEFAULT_CATALOGUE])
    cat = (owners.select("*", F.posexplode(entries).alias("place", "e"))
                 .select("user_id", "e.name", "e.type", "e.color",
                         numbered("place", len(DEFAULT_CATALOGUE)).alias("id")))
    categories = cat.select("id", "user_id", "name", "type", "color",
                            F.lit(None).cast("string").alias("icon"),
                            F.lit(None).cast("bigint").alias("parent_id"),
                            stamp.alias("created_at"), stamp.alias("updated_at"))
    ranked_cats = cat.select(
        "user_id", "type", "name", F.col("id").alias("category_id"),
        (F.row_number().over(_by_user_type()) - 1).alias("cat_slot"))

    n_exp = sum(1 for _, t, _ in DEFAULT_CATALOGUE if t == "expense")
    n_inc = len(DEFAULT_CATALOGUE) - n_exp
    rows = owners.select("*", F.explode(F.sequence(F.lit(1), F.lit(transactions_per_user))).alias("k"))
    kind = F.when(uniform(seed, "kind", uid, F.col("k")) < EXPENSE_SHARE, "expense").otherwise("income")
    rows = rows.select(
        "user_id", "k", numbered(F.col("k") - 1, transactions_per_user).alias("id"), kind.alias("type"),
        F.floor(uniform(seed, "account", uid, F.col("k")) * len(ACCOUNT_TYPES)).cast("int").alias("slot"),
        F.date_sub(F.lit(today), F.floor(uniform(seed, "day", uid, F.col("k")) * HISTORY_DAYS).cast("int"))
         .alias("date"))
    rows = rows.withColumn("cat_slot", F.floor(uniform(seed, "category", uid, F.col("k"))
                                               * F.when(F.col("type") == "expense", n_exp).otherwise(n_inc))
                           .cast("int"))
    rows = (rows.join(acct.select("user_id", "slot", F.col("id").alias("account_id")), ["user_id", "slot"])
                .join(ranked_cats, ["user_id", "type", "cat_slot"]))
    u_amt = uniform(seed, "amount", uid, F.col("k"))
    amount = (F.when(F.col("type") == "expense", _money(5, 500, u_amt))
               .when(F.col("name") == "Salary", _money(2000, 8000, u_amt))
               .otherwise(_money(50, 2000, u_amt)))
    choices = F.create_map(*[x for name, names in MERCHANTS.items()
                             for x in (F.lit(name), F.array(*[F.lit(m) for m in names]))])
    options = F.try_element_at(choices, F.col("name"))
    pick = F.floor(uniform(seed, "merchant", uid, F.col("k")) * F.size(options)).cast("int") + 1
    description = F.coalesce(F.try_element_at(options, pick),
                             F.concat(F.col("name"), F.lit(" Transaction")))
    transactions = rows.select(
        "id", "user_id", "account_id", "category_id", amount.alias("amount"), "type",
        description.alias("description"), "date",
        F.lit(None).cast("array<string>").alias("tags"),
        F.timestamp_seconds(F.unix_date("date").cast("bigint") * 86400).alias("created_at"),
        F.timestamp_seconds(F.unix_date("date").cast("bigint") * 86400).alias("updated_at"))

    bases = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(b)).alias("base")) for n, b in BUDGET_BASES])
    rules = (owners.select("*", F.posexplode(bases).alias("place", "b"))
                   .select("user_id", "b.name", "b.base", numbered("place", len(BUDGET_BASES)).alias("id"))
                   .join(cat.filter(F.col("type") == "expense")
                            .select("user_id", "name", F.col("id").alias("category_id")), ["user_id", "name"]))
    factor = F.lit(0.7) + uniform(seed, "budget", uid, F.col("category_id")) * F.lit(0.6)
    budget_rules = rules.select(
        "id", "user_id", "category_id",
        F.round(F.col("base") * factor, 2).cast("decimal(18,2)").alias("amount"),
        F.lit("monthly").alias("period"), F.lit(today.replace(day=1)).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"), stamp.alias("created_at"), stamp.alias("updated_at"))
    return {"users": people, "accounts": accounts, "categories": categories,
            "transactions": transactions, "budget_rules": budget_rules}


def _by_user_type():
    from pyspark.sql import Window
    return Window.partitionBy("user_id", "type").orderBy("name")
