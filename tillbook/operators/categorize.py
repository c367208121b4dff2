"""Keyword categorization of descriptions and re-filing of ``Other`` rows.

Matching is one CASE expression of substring tests (see
``functions.text.keyword_label``) on the lower-cased description; no Python
runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.ids import content_id
from tillbook.functions.text import DEFAULT_KEYWORD_RULES, keyword_label, normalized_name

OTHER = "Other"


def match_keywords(transactions: DataFrame,
                   rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_KEYWORD_RULES) -> DataFrame:
    """Label of the first keyword rule found in each transaction's description."""
    return transactions.select("id", keyword_label(F.col("description"), rules).alias("matched_category"))


def other_candidates(transactions: DataFrame, categories: DataFrame,
                     rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_KEYWORD_RULES) -> DataFrame:
    """Transactions filed under a category named exactly ``Other`` that a rule labels."""
    others = (categories.filter(F.col("name") == OTHER)
                        .select(F.col("id").alias("category_id"), "user_id"))
    return (transactions.join(others, ["category_id", "user_id"], "left_semi")
                        .select("id", "user_id", F.col("category_id").alias("old_category_id"),
                                keyword_label(F.col("description"), rules).alias("label"), "date")
                        .filter(F.col("label").isNotNull()))


def label_targets(candidates: DataFrame, categories: DataFrame) -> DataFrame:
    """The target of each label a user needs: the smallest id of an expense category so named, else ``missing``."""
    needed = candidates.select("user_id", "label").distinct()
    existing = (categories.filter(F.col("type") == "expense")
                          .groupBy("user_id", F.col("name").alias("label"))
                          .agg(F.min("id").alias("existing_id"), F.lit(False).alias("missing")))
    return needed.join(existing, ["user_id", "label"], "left").fillna(True, "missing")


def with_category_ids(keys: DataFrame, id_col: str = "id") -> DataFrame:
    """Attach the content-derived id of a new category keyed by (user_id, name, type)."""
    return keys.withColumn(id_col, content_id("user_id", "name", "type"))


def auto_categorize(transactions: DataFrame, categories: DataFrame,
                    rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_KEYWORD_RULES,
                    candidates: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Plan the re-filing of ``Other`` transactions.

    Returns ``(moved, created)``: one row per moved transaction (``id,
    user_id, old_category_id, new_category_id, new_category``) and the new
    expense categories to create, with ids derived from ``(user_id, label)``
    so that batch and streaming runs create the same ids.
    Income rows may move to expense categories; their type stays.
    ``candidates`` may be passed when already computed (and stored) by the
    caller.
    """
    if candidates is None:
        candidates = other_candidates(transactions, categories, rules)
    targets = with_category_ids(
        label_targets(candidates, categories).withColumn("name", F.col("label")).withColumn("type", F.lit("expense")),
        "created_id")
    target = F.when(F.col("missing"), F.col("created_id")).otherwise(F.col("existing_id"))
    moved = (candidates.join(targets, ["user_id", "label"])
                       .select("id", "user_id", "old_category_id", target.alias("new_category_id"),
                               F.col("label").alias("new_category")))
    new_categories = targets.filter("missing").select(
        F.col("created_id").alias("id"), "user_id", "name", "type", F.lit(None).cast("string").alias("color"),
        F.lit(None).cast("string").alias("icon"), F.lit(None).cast("bigint").alias("parent_id"))
    return moved, new_categories


def apply_moves(transactions: DataFrame, moved: DataFrame, changed_at) -> DataFrame:
    """A new transactions version: moved rows take their new category and ``updated_at``."""
    moves = moved.select("id", "new_category_id")
    joined = transactions.join(moves, "id", "left")
    hit = F.col("new_category_id").isNotNull()
    return joined.select(*[
        (F.when(hit, F.col("new_category_id")).otherwise(F.col("category_id")).alias("category_id")
         if c == "category_id" else
         F.when(hit, F.lit(changed_at).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at")
         if c == "updated_at" else F.col(c))
        for c in transactions.columns])


def category_name_variants(categories: DataFrame) -> DataFrame:
    """Groups of a user's categories of one type whose names differ by case or outer blanks."""
    return (categories.groupBy("user_id", "type", normalized_name(F.col("name")).alias("normalized_name"))
                      .agg(F.count(F.lit(1)).alias("categories"),
                           F.sort_array(F.collect_list("id")).alias("category_ids"))
                      .filter(F.col("categories") >= 2))


# DuckDB statements of the same results over the stored tables, used as test oracles.

MATCH_KEYWORDS_SQL = """
select id,
  case
    when contains(lower(description), 'grocery') or contains(lower(description), 'supermarket')
      or contains(lower(description), 'food') or contains(lower(description), 'market') then 'Groceries'
    when contains(lower(description), 'gas station') or contains(lower(description), 'fuel')
      or contains(lower(description), 'petrol') then 'Gas'
    when contains(lower(description), 'restaurant') or contains(lower(description), 'cafe')
      or contains(lower(description), 'dining') then 'Restaurant'
    when contains(lower(description), 'electric') or contains(lower(description), 'water')
      or contains(lower(description), 'gas bill') or contains(lower(description), 'internet') then 'Utilities'
    when contains(lower(description), 'amazon') or contains(lower(description), 'store')
      or contains(lower(description), 'retail') then 'Shopping'
    when contains(lower(description), 'uber') or contains(lower(description), 'taxi')
      or contains(lower(description), 'bus') or contains(lower(description), 'train') then 'Transport'
    when contains(lower(description), 'pharmacy') or contains(lower(description), 'doctor')
      or contains(lower(description), 'hospital') or contains(lower(description), 'medical') then 'Healthcare'
  end as matched_category
from ledger_transactions
"""

CATEGORY_NAME_VARIANTS_SQL = """
select user_id, type, lower(trim(name)) as normalized_name, count(*) as categories,
       list(id order by id) as category_ids
from ledger_categories
group by user_id, type, lower(trim(name)) having count(*) >= 2
"""

# The moved transactions, with the id of a target category that had to be
# created left null (it is content-derived on the Spark side).
AUTO_CATEGORIZE_SQL = f"""
with m as (select * from ({MATCH_KEYWORDS_SQL})),
cand as (
  select t.id, t.user_id, t.category_id as old_category_id, m.matched_category as label
  from ledger_transactions t
  join ledger_categories c on c.id = t.category_id and c.user_id = t.user_id and c.name = 'Other'
  join m on m.id = t.id
  where m.matched_category is not null),
targets as (select user_id, name as label, min(id) as new_category_id
            from ledger_categories where type = 'expense' group by user_id, name)
select cand.id, cand.user_id, cand.old_category_id, targets.new_category_id, cand.label as new_category
from cand left join targets on targets.user_id = cand.user_id and targets.label = cand.label
"""
