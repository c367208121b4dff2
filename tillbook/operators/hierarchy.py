"""Roll category spend up the ``parent_id`` tree.

The ancestor relation is the transitive closure of the parent edges, built
by joining the pair table with itself (path doubling) until a round adds no
new pair.  It always ends: the pair set is finite, deduplicated and only
grows.  Cycles add no pair twice.  The pair
table is checkpointed into the session's checkpoint folder every round so
the plan does not grow with the depth of the tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum, sum_or_zero
from tillbook.session import checkpoint_root

def ancestor_pairs(categories: DataFrame) -> DataFrame:
    """All (category_id, ancestor_id) pairs, a category never its own ancestor."""
    spark = categories.sparkSession
    checkpoint_root(spark)
    parents = categories.select(F.col("id").alias("parent_id"), F.col("user_id").alias("_owner"))
    edges = (categories.select(F.col("id").alias("category_id"), "user_id", "parent_id")
                       .join(parents, "parent_id")
                       .filter(F.col("user_id") == F.col("_owner"))
                       .select("category_id", F.col("parent_id").alias("ancestor_id"))
                       .filter(F.col("category_id") != F.col("ancestor_id"))
                       .distinct())
    pairs = edges.checkpoint()
    known = pairs.count()
    while True:
        # Join the pair table with itself: every round doubles the path
        # length covered, so a chain of depth d needs about log2(d) rounds.
        longer = (pairs.alias("p")
                  .join(pairs.alias("q"), F.col("p.ancestor_id") == F.col("q.category_id"))
                  .select(F.col("p.category_id").alias("category_id"),
                          F.col("q.ancestor_id").alias("ancestor_id"))
                  .filter(F.col("category_id") != F.col("ancestor_id")))
        grown = pairs.unionByName(longer).distinct().checkpoint()
        size = grown.count()
        pairs = grown
        if size == known:
            return pairs
        known = size


def category_tree_rollup(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Own and subtree expense spend per category, and its number of ancestors."""
    own = (transactions.filter(F.col("type") == "expense")
                       .groupBy("user_id", "category_id")
                       .agg(money_sum(F.col("amount")).alias("own_spend")))
    cats = categories.select(F.col("id").alias("category_id"), "user_id")
    own = (cats.join(own, ["category_id", "user_id"], "left")
               .select("category_id", "user_id", sum_or_zero(F.col("own_spend")).alias("own_spend")))
    pairs = ancestor_pairs(categories)
    rolled = (pairs.join(own.select("category_id", "own_spend"), "category_id")
                   .groupBy(F.col("ancestor_id").alias("category_id"))
                   .agg(money_sum(F.col("own_spend")).alias("below")))
    depth = pairs.groupBy("category_id").agg(F.count(F.lit(1)).alias("ancestors"))
    return (own.join(rolled, "category_id", "left")
               .join(depth, "category_id", "left")
               .select("category_id", "user_id", "own_spend",
                       (F.col("own_spend") + sum_or_zero(F.col("below"))).cast("decimal(28,2)")
                       .alias("subtree_spend"),
                       F.coalesce("ancestors", F.lit(0).cast("bigint")).alias("ancestors")))


# DuckDB statement of the same result over the stored tables, used as a test oracle.

CATEGORY_TREE_ROLLUP_SQL = """
with recursive edges as (
  select c.id as category_id, c.parent_id as ancestor_id
  from ledger_categories c join ledger_categories p on p.id = c.parent_id and p.user_id = c.user_id
  where c.id <> c.parent_id),
anc(category_id, ancestor_id) as (
  select category_id, ancestor_id from edges
  union
  select a.category_id, e.ancestor_id from anc a join edges e on e.category_id = a.ancestor_id
  where e.ancestor_id <> a.category_id),
own as (
  select c.id as category_id, c.user_id, coalesce(sum(t.amount), 0) as own_spend
  from ledger_categories c
  left join ledger_transactions t on t.category_id = c.id and t.user_id = c.user_id and t.type = 'expense'
  group by c.id, c.user_id),
below as (select a.ancestor_id as category_id, sum(o.own_spend) as below
          from anc a join own o on o.category_id = a.category_id group by a.ancestor_id),
depth as (select category_id, count(*) as ancestors from anc group by category_id)
select own.category_id, own.user_id, own.own_spend, own.own_spend + coalesce(below.below, 0) as subtree_spend,
       coalesce(depth.ancestors, 0) as ancestors
from own left join below on below.category_id = own.category_id
left join depth on depth.category_id = own.category_id
"""
