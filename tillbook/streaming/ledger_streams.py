"""Structured Streaming jobs over arriving transactions, statements and signups.

Every job reads a streaming DataFrame and processes each micro-batch with
``foreachBatch``.  Each batch writes its output under a folder named by its
batch id, in overwrite mode, so a batch replayed after a failure (Spark
replays a batch with exactly the offsets in its checkpoint) replaces its
own earlier partial output instead of adding to it: a restart neither skips
nor repeats input.  Running state that later batches need (running sums,
the winning signup per email) is kept as one table version per batch, read
by the next batch; readers of the results union the per-batch folders and
can query them while the stream runs.  Imported statements and merged users
become visible through a pointer that moves when a batch is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import BUDGET_PERIOD_UNITS, budget_unit, trunc_by
from tillbook.functions.money import money_sum, sum_or_zero
from tillbook.operators import categorize, dimensions, summary
from tillbook.plans.io import read_pointer, write_pointer, write_table
from tillbook.plans.maintenance import import_statement_batch

# A row is late when stored more than this many days after the start of its date.
LATE_AFTER_DAYS = 45


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, root: str, schema: str | None = None,
                  before: int | None = None) -> DataFrame | None:
    """Union of the per-batch folders under ``root`` (optionally only batches < ``before``)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(root)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def _published(spark: SparkSession, root: str) -> int:
    """The last batch whose output under ``root`` is complete; -1 before the first."""
    try:
        return int(read_pointer(spark, root))
    except FileNotFoundError:
        return -1


def start_stream(stream: DataFrame, name: str, checkpoint: str, handler, trigger_once: bool) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name)
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- daily spend

def utc_midnight(date: F.Column) -> F.Column:
    """The instant a date starts in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * 86400)


def is_late(days: int = LATE_AFTER_DAYS) -> F.Column:
    """Stored more than ``days`` days after the start (UTC) of its business date."""
    return F.col("created_at") > utc_midnight(F.col("date")) + F.make_interval(days=F.lit(days))


def start_daily_category_spend(transactions: DataFrame, out: str, checkpoint: str,
                               trigger_once: bool = True) -> StreamingQuery:
    """Daily expense totals per user, category and date; late rows set aside.

    Writes ``out/parts`` (partial totals per batch) and ``out/late`` (the
    late rows as they arrived).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        late = batch.filter(is_late())
        write_table(late, batch_dir(f"{out}/late", batch_id))
        on_time = batch.filter(~is_late() & (F.col("type") == "expense"))
        parts = on_time.groupBy("user_id", "category_id", "date").agg(
            money_sum(F.col("amount")).alias("amount"), F.count(F.lit(1)).alias("transactions"))
        write_table(parts, batch_dir(f"{out}/parts", batch_id))
    return start_stream(transactions, "daily_category_spend", checkpoint, handle, trigger_once)


_DAILY_KEYS = ["user_id", "category_id", "date"]


def _daily_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_DAILY_KEYS).agg(
        money_sum(F.col("amount")).alias("amount"),
        F.sum("transactions").cast("bigint").alias("transactions"))


def _compacted_dir(out: str, name: str) -> str:
    return f"{out}/compacted" if name == "parts" else f"{out}/{name}_compacted"


def _compacted_upto(spark: SparkSession, out: str, name: str = "parts") -> int:
    return _published(spark, _compacted_dir(out, name))


def current_parts(spark: SparkSession, out: str, name: str = "parts",
                   before: int | None = None) -> DataFrame | None:
    """The last compacted version (if any) plus the per-batch parts written after it.

    ``before`` keeps only parts of batches before that id.  Raises when
    nothing has been written, unless ``before`` is given (then returns None).
    """
    upto = _compacted_upto(spark, out, name)
    pieces = []
    if upto >= 0:
        pieces.append(spark.read.parquet(f"{_compacted_dir(out, name)}/upto={upto}"))
    parts = _read_batches(spark, f"{out}/{name}", before=before)
    if parts is not None:
        pieces.append(parts.filter(F.col("batch_id") > upto).drop("batch_id"))
    if not pieces:
        if before is not None:
            return None
        raise FileNotFoundError(f"no parts under {out}")
    union = pieces[0]
    for piece in pieces[1:]:
        union = union.unionByName(piece)
    return union


def compact(spark: SparkSession, out: str, reduce, name: str = "parts") -> int:
    """Fold every part written so far into one compacted table; return its last batch id.

    The compacted table is written as a new version (``compacted/upto=N``)
    and only then published through a pointer, so readers always see either
    the previous or the new compaction, each with the parts after it.
    Parts are kept; removing compacted parts is left to the storage's own
    retention rules.  Run it between micro-batches (from the stream's own
    batch handler, or while the stream is stopped) so no part is being
    written while it is read.
    """
    parts = _read_batches(spark, f"{out}/{name}")
    if parts is None:
        return -1
    upto = int(parts.agg(F.max("batch_id")).first()[0])
    done = _compacted_upto(spark, out, name)
    target = _compacted_dir(out, name)
    fresh = parts.filter((F.col("batch_id") > done) & (F.col("batch_id") <= upto)).drop("batch_id")
    union = fresh if done < 0 else spark.read.parquet(f"{target}/upto={done}").unionByName(fresh)
    write_table(reduce(union), f"{target}/upto={upto}")
    write_pointer(spark, target, str(upto))
    return upto


def daily_category_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current totals table: the last compaction plus the parts written since."""
    return _daily_sums(current_parts(spark, out))


def compact_daily_category_spend(spark: SparkSession, out: str) -> int:
    """Compact the daily-spend parts (see ``compact``)."""
    return compact(spark, out, _daily_sums)


# ------------------------------------------------------------ financial summary

def start_financial_summary(transactions: DataFrame, out: str, checkpoint: str,
                            trigger_once: bool = True) -> StreamingQuery:
    """Per-user income, expense and net contributions of every batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy("user_id").agg(
            money_sum(F.when(F.col("type") == "income", F.col("amount"))).alias("income"),
            money_sum(F.when(F.col("type") == "expense", F.col("amount"))).alias("expense"),
            money_sum(F.when(F.col("type") == "income", F.col("amount"))
                       .otherwise(-F.col("amount"))).alias("net"))
        write_table(parts, batch_dir(f"{out}/parts", batch_id))
    return start_stream(transactions, "financial_summary", checkpoint, handle, trigger_once)


def _user_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_id").agg(
        money_sum(F.col("income")).alias("income"),
        money_sum(F.col("expense")).alias("expense"),
        money_sum(F.col("net")).alias("net"))


def compact_financial_summary(spark: SparkSession, out: str) -> int:
    """Compact the per-user summary parts (see ``compact``)."""
    return compact(spark, out, _user_sums)


def financial_summary_totals(spark: SparkSession, out: str, users: DataFrame,
                             accounts: DataFrame) -> DataFrame:
    """All-time totals of every user from the parts written so far."""
    totals = _user_sums(current_parts(spark, out)).select(
        "user_id", F.col("income").alias("total_income"), F.col("expense").alias("total_expenses"),
        F.col("net").alias("net_income"))
    return (summary.account_balance(users, accounts).join(totals, "user_id", "left")
            .select("user_id",
                    sum_or_zero(F.col("total_income")).alias("total_income"),
                    sum_or_zero(F.col("total_expenses")).alias("total_expenses"),
                    sum_or_zero(F.col("net_income")).alias("net_income"),
                    "account_balance", F.lit("all_time").alias("period")))


# --------------------------------------------------------------- budget alerts

_STATE_SCHEMA = "rule_id bigint, period_start date, spent decimal(28,2), alerted boolean"


def start_budget_alerts(transactions: DataFrame, rules: DataFrame, out: str, checkpoint: str,
                        trigger_once: bool = True) -> StreamingQuery:
    """One alert per rule and period, at the first transaction that takes spend over the limit.

    Transactions are taken in arrival order (``created_at``, then ``id``).
    Running sums per rule and period are kept in ``out/state/batch_id=N``.
    """
    spark = transactions.sparkSession
    known = (rules.filter(F.col("period").isin(*BUDGET_PERIOD_UNITS))
                  .select(F.col("id").alias("rule_id"), "user_id", "category_id",
                          F.col("amount").alias("limit"), budget_unit(F.col("period")).alias("unit"),
                          "start_date", "end_date"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        feeding = (batch.filter(F.col("type") == "expense")
                        .join(known, ["user_id", "category_id"])
                        .filter((F.col("date") >= F.col("start_date"))
                                & (F.col("end_date").isNull() | (F.col("date") <= F.col("end_date"))))
                        .withColumn("period_start", trunc_by(F.col("date"), F.col("unit"))))
        prev = spark.read.schema(_STATE_SCHEMA).parquet(batch_dir(f"{out}/state", batch_id - 1)) \
            if batch_id > 0 else spark.createDataFrame([], _STATE_SCHEMA)
        arrival = (Window.partitionBy("rule_id", "period_start")
                   .orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, 0))
        running = (feeding.join(prev, ["rule_id", "period_start"], "left")
                          .withColumn("run", sum_or_zero(F.col("spent"))
                                      + F.sum("amount").over(arrival)))
        crossing = running.filter(~F.coalesce(F.col("alerted"), F.lit(False))
                                  & (F.col("run") > F.col("limit")))
        first = crossing.groupBy("rule_id", "period_start").agg(
            F.min_by(F.struct(F.col("id").alias("transaction_id"),
                              F.col("run").cast("decimal(28,2)").alias("spend_at_alert"),
                              F.col("created_at").alias("alert_at")),
                     F.struct("created_at", "id")).alias("a"))
        alerts = first.select("rule_id", "period_start", "a.transaction_id", "a.spend_at_alert",
                              "a.alert_at")
        write_table(alerts, batch_dir(f"{out}/alerts", batch_id))
        alerts = spark.read.parquet(batch_dir(f"{out}/alerts", batch_id))
        added = feeding.groupBy("rule_id", "period_start").agg(money_sum(F.col("amount")).alias("add"))
        state = (prev.join(added, ["rule_id", "period_start"], "full_outer")
                     .join(alerts.select("rule_id", "period_start", F.lit(True).alias("new_alert")),
                           ["rule_id", "period_start"], "left")
                     .select("rule_id", "period_start",
                             (sum_or_zero(F.col("spent")) + sum_or_zero(F.col("add")))
                             .cast("decimal(28,2)").alias("spent"),
                             (F.coalesce("alerted", F.lit(False))
                              | F.coalesce("new_alert", F.lit(False))).alias("alerted")))
        write_table(state, batch_dir(f"{out}/state", batch_id))
    return start_stream(transactions, "budget_alerts", checkpoint, handle, trigger_once)


def budget_alerts_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/alerts").drop("batch_id")


# ------------------------------------------------------------ auto-categorize

def start_auto_categorize(transactions: DataFrame, categories: DataFrame, out: str,
                          checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Re-file arriving ``Other`` transactions; create each target category once.

    Per batch: ``out/candidates/batch_id=N`` (the labelled rows, so that a
    batch is read and matched once), ``out/created/batch_id=N`` (categories
    first), then ``out/moved/batch_id=N``.  Category ids derive from (user,
    name, type), so a target created by an earlier batch resolves to the same
    id later.
    """
    spark = transactions.sparkSession
    cols = ["id", "user_id", "name", "type"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = current_parts(spark, out, "created", before=batch_id)
        known = categories.select(*cols)
        if earlier is not None:
            known = known.unionByName(earlier.select(*cols))
        labelled = batch_dir(f"{out}/candidates", batch_id)
        write_table(categorize.other_candidates(batch, known), labelled)
        moved, created = categorize.auto_categorize(batch, known, candidates=spark.read.parquet(labelled))
        write_table(created, batch_dir(f"{out}/created", batch_id))
        write_table(moved, batch_dir(f"{out}/moved", batch_id))
        _maybe_compact_created(spark, out, batch_id)
    return start_stream(transactions, "auto_categorize", checkpoint, handle, trigger_once)


def moved_transactions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/moved").drop("batch_id")


# Every this many batches, the categories created so far are compacted so a
# batch reads one table plus a few recent parts instead of every batch folder.
COMPACT_CREATED_EVERY = 4


def _maybe_compact_created(spark: SparkSession, out: str, batch_id: int) -> None:
    """Compact created categories every few batches.

    Safe when a batch is replayed after compaction: created categories have
    content-derived ids, so a replay finds them already known and recreates
    nothing, and the moved or imported rows come out the same.
    """
    if (batch_id + 1) % COMPACT_CREATED_EVERY == 0:
        compact(spark, out, lambda df: df.dropDuplicates(["id"]), "created")


# ------------------------------------------------------------ statement import

def start_import_bank_files(files: DataFrame, lines: DataFrame, categories: DataFrame,
                            transactions: DataFrame, out: str, checkpoint: str,
                            trigger_once: bool = True) -> StreamingQuery:
    """Import arriving statement files with their lines, one folder per batch.

    Categories created by earlier batches are visible to later ones, so each
    missing category is created once.  All rows of a batch become visible
    together, when it is complete; a complete batch is never written again.
    """
    spark = files.sparkSession
    cols = ["id", "user_id", "name", "type"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _published(spark, f"{out}/batches"):
            return
        earlier = current_parts(spark, out, "created", before=batch_id)
        known = categories.select(*cols)
        if earlier is not None:
            known = known.unionByName(earlier.select(*cols))
        target = batch_dir(f"{out}/batches", batch_id)
        import_statement_batch(batch, lines, known, transactions, target)
        created = spark.read.parquet(f"{target}/new_categories")
        write_table(created, batch_dir(f"{out}/created", batch_id))
        write_pointer(spark, f"{out}/batches", str(batch_id))
        _maybe_compact_created(spark, out, batch_id)
    return start_stream(files, "import_bank_files", checkpoint, handle, trigger_once)


def imported_rows(spark: SparkSession, out: str) -> DataFrame:
    """Rows of all complete batches, with their file and line."""
    last = _published(spark, f"{out}/batches")
    if last < 0:
        raise FileNotFoundError(f"no complete batch under {out}")
    return (spark.read.option("basePath", f"{out}/batches").parquet(f"{out}/batches/batch_id=*/new_transactions")
                 .filter(F.col("batch_id") <= last).drop("batch_id"))


def ledger_with_imports(spark: SparkSession, out: str, transactions: DataFrame) -> DataFrame:
    """The transactions table with the rows of all complete batches appended."""
    return transactions.unionByName(imported_rows(spark, out).select(transactions.columns))


# --------------------------------------------------------------- user upserts

_BEST_SCHEMA = ("email string, first_name string, last_name string, requested_at timestamp, "
                "request_id bigint")


def start_user_upserts(signups: DataFrame, users: DataFrame, out: str, checkpoint: str,
                       trigger_once: bool = True) -> StreamingQuery:
    """Fold arriving signups into the winning request per email and publish users.

    ``out/best/batch_id=N`` keeps the latest request per email seen so far;
    ``out/users/batch_id=N`` is the users table after batch N.  Taking the
    latest request is order-free, so redeliveries and late arrivals give the
    same final table as a batch merge.  Readers see a users table once it is
    complete, and the one before until then.
    """
    spark = signups.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _published(spark, f"{out}/users"):
            return
        prev = spark.read.schema(_BEST_SCHEMA).parquet(batch_dir(f"{out}/best", batch_id - 1)) \
            if batch_id > 0 else spark.createDataFrame([], _BEST_SCHEMA)
        fresh = dimensions.latest_requests(batch.select("request_id", "email", "first_name",
                                                        "last_name", "requested_at"))
        best = dimensions.latest_requests(prev.unionByName(fresh))
        write_table(best, batch_dir(f"{out}/best", batch_id))
        best = spark.read.parquet(batch_dir(f"{out}/best", batch_id))
        write_table(dimensions.upsert_users(best, users), batch_dir(f"{out}/users", batch_id))
        write_pointer(spark, f"{out}/users", str(batch_id))
    return start_stream(signups, "user_upserts", checkpoint, handle, trigger_once)


def current_users(spark: SparkSession, out: str) -> DataFrame:
    """The users table after the latest completed batch."""
    return spark.read.parquet(batch_dir(f"{out}/users", int(read_pointer(spark, f"{out}/users"))))
