"""Loading another installation's export equals a plain replay, and keeps every reference."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillbook.plans import transfer
from tillbook.plans.io import read_pointer
from tillbook.sources.ledger import read_ledger


def replay(held, export):
    """Rows per email, in plain Python; things are named by (is exported, id) instead of new ids."""
    held, export = ({n: t.collect() for n, t in ledger.tables().items()} for ledger in (held, export))
    users = {(0, r.id): r.email for r in held["users"]}
    known = {}
    for r in held["users"]:
        known[r.email] = min(known.get(r.email, r.id), r.id)
    became = {r.id: (0, known[r.email]) if r.email in known else (1, r.id) for r in export["users"]}
    users |= {(1, r.id): r.email for r in export["users"] if r.email not in known}
    accounts = {(0, r.id): (0, r.user_id) for r in held["accounts"]}
    accounts |= {(1, r.id): became[r.user_id] for r in export["accounts"] if r.user_id in became}
    categories = {(0, r.id): (0, r.user_id) for r in held["categories"]}
    names = {}
    for r in held["categories"]:
        key = (0, r.user_id), r.name, r.type
        names[key] = min(names.get(key, r.id), r.id)
    filed = {}
    for r in export["categories"]:
        if r.user_id in became:
            own = names.get((became[r.user_id], r.name, r.type))
            filed[r.id] = (1, r.id) if own is None else (0, own)
            categories.setdefault(filed[r.id], became[r.user_id])
    spent = [((0, r.user_id), (0, r.account_id), (0, r.category_id)) for r in held["transactions"]]
    spent += [(became[r.user_id], (1, r.account_id), filed.get(r.category_id)) for r in export["transactions"]
              if r.user_id in became and (1, r.account_id) in accounts]
    rules = [(0, r.user_id) for r in held["budget_rules"]]
    rules += [became[r.user_id] for r in export["budget_rules"] if r.user_id in became and r.category_id in filed]
    linked = [u for u, a, c in spent if accounts.get(a) == u == categories.get(c)]
    counts = [Counter(users.get(u) for u in owners) for owners in (
        accounts.values(), categories.values(), [u for u, _, _ in spent], rules, linked)]
    return {email: tuple(c[email] for c in counts) for email in users.values()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_export_is_loaded(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    held = read_ledger(spark, data_dir)
    # The export is made up: some users are unknown here, and some accounts, users and categories are missing.
    email = F.when(F.col("id") % 2 == 0, F.col("email")).otherwise(F.concat(F.lit("x."), "email"))
    export = held.replace(users=held.users.filter("id % 7 != 3").withColumn("email", email),
                          accounts=held.accounts.filter("id % 5 != 1"), categories=held.categories.withColumn(
                              "name", F.when(F.col("id") % 3 == 0, F.concat("name", F.lit(" 2"))).otherwise(F.col("name"))).filter("id % 11 != 4"))
    report = transfer.load_ledger_export(spark, data_dir, export, scratch_dir).collect()
    assert {r.email: tuple(r)[1:] for r in report} == replay(held, export) and len({r.email for r in report}) == len(report)

    out = f"{scratch_dir}/{read_pointer(spark, scratch_dir)}"
    loaded = read_ledger(spark, out)
    for name, table in loaded.tables().items():
        before = held.tables()[name]
        assert table.groupBy("id").count().filter("count > 1").join(before, "id", "left_anti").isEmpty()
        assert before.exceptAll(table).isEmpty()  # rows that were here stay as they are
    new = loaded.categories.join(held.categories, "id", "left_anti").filter("parent_id is not null")
    assert new.join(loaded.categories.select(F.col("id").alias("parent_id")), "parent_id", "left_anti").isEmpty()
    for name in ("accounts", "transactions", "budget_rules"):
        aside = spark.read.parquet(f"{out}/set_aside/{name}")
        grown = loaded.tables()[name].count() - held.tables()[name].count()
        assert grown + aside.count() == export.tables()[name].count() and aside.filter("reason is null").isEmpty()
        assert aside.count() > 0
