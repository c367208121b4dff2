"""Bulk changes to the dimension tables: users, categories, accounts.

Every merge is a set-based join that returns the merged table as a new
DataFrame; callers write it to a new location, never over its own input.
New users and categories get ids derived from their natural key
(``functions.ids.content_id``), so reruns and streams agree on them; new
accounts are numbered above every account id in key order
(``functions.ids.assign_ids``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.ids import assign_ids, content_id, max_id

# A well-formed email: one '@', no white space, a non-empty local part and a
# domain with a dot that is neither its first nor its last character.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"

# Standard category catalogue: (name, type, colour).
DEFAULT_CATALOGUE: tuple[tuple[str, str, str], ...] = (
    ("Groceries", "expense", "#2e7d32"),
    ("Transportation", "expense", "#1565c0"),
    ("Entertainment", "expense", "#8e24aa"),
    ("Utilities", "expense", "#ef6c00"),
    ("Healthcare", "expense", "#c62828"),
    ("Shopping", "expense", "#00838f"),
    ("Restaurants", "expense", "#ad1457"),
    ("Gas", "expense", "#5d4037"),
    ("Insurance", "expense", "#455a64"),
    ("Other", "expense", "#757575"),
    ("Salary", "income", "#1b5e20"),
    ("Freelance", "income", "#0277bd"),
    ("Investment", "income", "#4527a0"),
    ("Gift", "income", "#d84315"),
    ("Other Income", "income", "#546e7a"),
)


def _distinct_requests(requests: DataFrame) -> DataFrame:
    """Redelivered identical requests count once."""
    return requests.dropDuplicates(["request_id"])


def register_users(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Status of every signup request: registered, duplicate, exists or invalid.

    Emails compare exactly.  Among valid requests for a new email the
    earliest (then smallest request id) registers.
    """
    requests = _distinct_requests(signups)
    valid = (F.col("email").rlike(EMAIL_PATTERN)
             & F.col("first_name").isNotNull() & (F.length("first_name") > 0)
             & F.col("last_name").isNotNull() & (F.length("last_name") > 0))
    taken = users.select("email", F.lit(True).alias("_taken"))
    marked = (requests.withColumn("_valid", F.coalesce(valid, F.lit(False)))
                      .join(taken, "email", "left"))
    # The winner per email is an aggregate (partial on the map side), so an
    # email with very many requests is not sorted in one task.
    fresh = marked.filter(F.col("_valid") & F.col("_taken").isNull())
    winners = (fresh.groupBy("email")
                    .agg(F.min_by("request_id", F.struct("requested_at", "request_id")).alias("_winner"))
                    .select(F.col("_winner").alias("request_id"), F.lit(True).alias("_first")))
    out = marked.join(winners, "request_id", "left")
    status = (F.when(~F.col("_valid"), "invalid")
               .when(F.col("_taken").isNotNull(), "exists")
               .when(F.col("_first"), "registered")
               .otherwise("duplicate"))
    return out.select("request_id", "email", status.alias("status"), "first_name", "last_name",
                      "requested_at")


def registered_user_rows(statuses: DataFrame, users: DataFrame) -> DataFrame:
    """New user rows for the registered requests, with fresh ids."""
    new = statuses.filter(F.col("status") == "registered")
    ided = new.withColumn("id", content_id("email"))
    return ided.select("id", "email", "first_name", "last_name",
                       F.col("requested_at").alias("created_at"),
                       F.col("requested_at").alias("updated_at"))


def latest_requests(signups: DataFrame) -> DataFrame:
    """The winning request per email: latest ``requested_at``, then largest request id."""
    usable = signups.filter(F.col("email").isNotNull() & (F.col("email") != "")
                            & F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    best = F.max_by(F.struct("first_name", "last_name", "requested_at", "request_id"),
                    F.struct("requested_at", "request_id"))
    return (usable.groupBy("email").agg(best.alias("_r"))
                  .select("email", "_r.first_name", "_r.last_name", "_r.requested_at", "_r.request_id"))


def upsert_users(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Users merged with the latest request per email: names updated, new emails added."""
    latest = latest_requests(signups).alias("q")
    current = users.alias("u")
    merged = current.join(latest, F.col("u.email") == F.col("q.email"), "full_outer")
    known = merged.filter(F.col("u.id").isNotNull())
    updated = known.select(
        F.col("u.id").alias("id"), F.col("u.email").alias("email"),
        F.coalesce(F.col("q.first_name"), F.col("u.first_name")).alias("first_name"),
        F.when(F.col("q.email").isNotNull(), F.col("q.last_name"))
         .otherwise(F.col("u.last_name")).alias("last_name"),
        F.col("u.created_at").alias("created_at"),
        F.coalesce(F.col("q.requested_at"), F.col("u.updated_at")).alias("updated_at"))
    new = merged.filter(F.col("u.id").isNull()).select(
        F.col("q.email").alias("email"), F.col("q.first_name").alias("first_name"),
        F.col("q.last_name").alias("last_name"), F.col("q.requested_at").alias("created_at"),
        F.col("q.requested_at").alias("updated_at"))
    added = new.withColumn("id", content_id("email"))
    return updated.unionByName(added.select("id", "email", "first_name", "last_name",
                                            "created_at", "updated_at"))


def upsert_categories(users: DataFrame, categories: DataFrame,
                      catalogue: Sequence[tuple[str, str, str]] = DEFAULT_CATALOGUE,
                      changed_at=None) -> DataFrame:
    """The whole category table merged with the catalogue for every user.

    Matching categories (owner, exact name and type) keep id, icon, parent
    and creation time and take the catalogue colour; missing entries are
    added.  ``updated_at`` moves only on changed or new rows.
    """
    now = F.current_timestamp() if changed_at is None else F.lit(changed_at).cast("timestamp")
    entries = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type"),
                                 F.lit(c).alias("new_color")) for n, t, c in catalogue])
    wanted = (users.select(F.col("id").alias("user_id"), F.explode(entries).alias("_e"))
                   .select("user_id", "_e.name", "_e.type", "_e.new_color"))
    keyed = categories.join(wanted, ["user_id", "name", "type"], "left")
    changed = F.col("new_color").isNotNull() & ~F.col("color").eqNullSafe(F.col("new_color"))
    kept = keyed.select(
        "id", "user_id", "name", "type",
        F.coalesce("new_color", "color").alias("color"), "icon", "parent_id", "created_at",
        F.when(changed, now).otherwise(F.col("updated_at")).alias("updated_at"))
    missing = wanted.join(categories.select("user_id", "name", "type"),
                          ["user_id", "name", "type"], "left_anti")
    added = missing.withColumn("id", content_id("user_id", "name", "type"))
    added = added.select("id", "user_id", "name", "type", F.col("new_color").alias("color"),
                         F.lit(None).cast("string").alias("icon"),
                         F.lit(None).cast("bigint").alias("parent_id"),
                         now.alias("created_at"), now.alias("updated_at"))
    return kept.unionByName(added)


def append_accounts(openings: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Status of every account request; opened ones get a new account id."""
    requests = _distinct_requests(openings)
    owners = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    marked = requests.join(owners, "user_id", "left")
    opened = assign_ids(marked.filter(F.col("_known").isNotNull()), ["request_id"],
                        max_id((accounts, "id")), id_col="account_id")
    rejected = (marked.filter(F.col("_known").isNull())
                      .withColumn("account_id", F.lit(None).cast("bigint")))
    cols = ["request_id", "account_id", "user_id", "name", "type", "balance", "currency",
            "description", "requested_at"]
    both = opened.select(*cols).unionByName(rejected.select(*cols))
    is_open = F.col("account_id").isNotNull()
    return both.select(
        "request_id", F.when(is_open, "opened").otherwise("rejected").alias("status"),
        "account_id", "user_id", "name", "type", "balance", "currency", "description",
        F.when(is_open, F.col("requested_at")).alias("created_at"))


def opened_account_rows(statuses: DataFrame) -> DataFrame:
    """Ledger account rows for the opened requests, ``updated_at = created_at``."""
    return (statuses.filter(F.col("status") == "opened")
                    .select(F.col("account_id").alias("id"), "user_id", "name", "type", "balance",
                            "currency", "description", "created_at",
                            F.col("created_at").alias("updated_at")))


# DuckDB statements of the same results over the stored tables, used as test oracles.

REGISTER_USERS_SQL = r"""
with r as (select distinct on (request_id) * from user_signups order by request_id),
v as (
  select *, coalesce(regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+')
                     and first_name is not null and length(first_name) > 0
                     and last_name is not null and length(last_name) > 0, false) as valid,
         email in (select email from ledger_users) as taken
  from r),
k as (select request_id, row_number() over (partition by email order by requested_at, request_id) as n
      from v where valid and not taken)
select v.request_id, v.email,
       case when not v.valid then 'invalid' when v.taken then 'exists'
            when k.n = 1 then 'registered' else 'duplicate' end as status
from v left join k on k.request_id = v.request_id
"""

APPEND_ACCOUNTS_SQL = """
with r as (select distinct on (request_id) * from account_openings order by request_id),
m as (select r.*, user_id in (select id from ledger_users) as ok from r),
base as (select coalesce(max(id), 0) as b from ledger_accounts)
select request_id, case when ok then 'opened' else 'rejected' end as status,
       case when ok then (select b from base) + row_number() over (partition by ok order by request_id) end
         as account_id,
       user_id, name, type, balance, currency, description,
       case when ok then requested_at end as created_at
from m
"""

# The merged users with the ids of newly added users left null (they are
# content-derived on the Spark side).
UPSERT_USERS_SQL = """
with q as (
  select email, arg_max(first_name, (requested_at, request_id)) as first_name,
         arg_max(last_name, (requested_at, request_id)) as last_name, max(requested_at) as requested_at
  from user_signups
  where email is not null and email <> '' and first_name is not null and last_name is not null
  group by email)
select u.id, u.email, coalesce(q.first_name, u.first_name) as first_name,
       case when q.email is not null then q.last_name else u.last_name end as last_name,
       u.created_at, coalesce(q.requested_at, u.updated_at) as updated_at
from ledger_users u left join q on q.email = u.email
union all
select null as id, q.email, q.first_name, q.last_name, q.requested_at as created_at, q.requested_at as updated_at
from q where q.email not in (select email from ledger_users)
"""

# The merged categories (default catalogue) with the ids of newly added
# categories left null.
UPSERT_CATEGORIES_SQL = """
with cat(name, type, new_color) as (values
  ('Groceries', 'expense', '#2e7d32'), ('Transportation', 'expense', '#1565c0'),
  ('Entertainment', 'expense', '#8e24aa'), ('Utilities', 'expense', '#ef6c00'),
  ('Healthcare', 'expense', '#c62828'), ('Shopping', 'expense', '#00838f'),
  ('Restaurants', 'expense', '#ad1457'), ('Gas', 'expense', '#5d4037'),
  ('Insurance', 'expense', '#455a64'), ('Other', 'expense', '#757575'),
  ('Salary', 'income', '#1b5e20'), ('Freelance', 'income', '#0277bd'),
  ('Investment', 'income', '#4527a0'), ('Gift', 'income', '#d84315'),
  ('Other Income', 'income', '#546e7a')),
wanted as (select u.id as user_id, cat.* from ledger_users u, cat)
select c.id, c.user_id, c.name, c.type, coalesce(w.new_color, c.color) as color, c.icon, c.parent_id
from ledger_categories c left join wanted w on w.user_id = c.user_id and w.name = c.name and w.type = c.type
union all
select null, w.user_id, w.name, w.type, w.new_color, null, null
from wanted w
where not exists (select 1 from ledger_categories c
                  where c.user_id = w.user_id and c.name = w.name and c.type = w.type)
"""
