"""Streams that relate transactions to each other over time.

``start_missed_payments`` keeps state of every user and merchant, with timers that run out when an
expected payment has not come.  ``start_transfer_pairs`` joins two streams within a time bound.
``start_spending_sessions`` gathers purchases into bursts.

Transactions are taken in the order in which they were stored (``created_at``).  Each micro-batch
writes its results to a folder named by its batch id, so a batch that is repeated after
a stop replaces what it wrote before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillbook.functions.money import money_sum
from tillbook.functions.text import merchant
from tillbook.plans.io import write_table
from tillbook.streaming.ledger_streams import batch_dir, compact, current_parts, is_late, start_stream, utc_midnight


def with_event_time(condition: Column) -> Column:
    """The condition, evaluated after the watermark has seen the row.

    Spark moves filters that don't read the event time in front of the watermark, which would then
    stand still while only other transactions arrive.
    """
    return F.when(F.col("created_at").isNotNull(), condition)


# ------------------------------------------------------------- missed payments

#: Groups into which users and merchants are dealt. Each has one state and one timer, so a batch costs
#: a call per group and not one per merchant. A running stream's checkpoint depends on the number.
GROUPS = 1024

ALERTS = "payer string, month int, last_day int"
#: One entry for each payer (user and merchant) and month (from January 1970) with a payment: the microsecond in which
#: its first payment was stored, and its last day paid by the time the next month is checked. Then the time of the last check.
SEEN = "payer array<string>, month array<int>, stored array<long>, last_day array<int>, checked long"
MONTHS = ["payer", "month", "stored", "last_day"]
#: Stands for no day at all.
NEVER = -2 ** 31


def check_time(month: np.ndarray, grace_days: int) -> np.ndarray:
    """The microseconds (UTC) at which months are checked: some days after they have ended."""
    return ((np.asarray(month, "datetime64[M]") + 1).astype("datetime64[D]").astype(np.int64) + grace_days) * 86_400_000_000


def missed_months(paid: pd.DataFrame, after: int, until: int, min_months: int, grace_days: int) -> pd.DataFrame:
    """Months without a payment after ``min_months`` months with one, of those checked after one time and until another.

    ``paid`` has the columns ``MONTHS``, sorted by payer and month.
    """
    check = check_time(paid["month"] + 1, grace_days)
    missed = (check > after) & (check <= until)
    if missed.any():
        # Consecutive months of a payer have consecutive places, and no others do.
        place = paid["payer"].ne(paid["payer"].shift()).cumsum().to_numpy() * 1_000_000 + paid["month"].to_numpy()
        stored = paid["stored"].to_numpy()

        def known(shift: int) -> np.ndarray:
            """Whether the month that lies ``shift`` months on had a payment by the time of the check."""
            return (np.roll(place, -shift) == place + shift) & (np.roll(stored, -shift) < check)

        missed &= ~known(1)
        for k in range(min_months):
            missed &= known(-k)
    found = paid.loc[missed, ["payer", "month", "last_day"]]
    return found.assign(month=found["month"] + 1)


def start_missed_payments(transactions: DataFrame, out: str, checkpoint: str, min_months: int = 3, grace_days: int = 3,
                          trigger_once: bool = True) -> StreamingQuery:
    """One alert for each month in which a payment that came every month before is missing.

    A month is checked once, ``grace_days`` days after its end, as soon as any transaction has been stored by then.
    What is stored later neither raises nor withdraws an alert.  State holds a few months per user and merchant, and
    a month goes once it can't lead to an alert any more.
    """
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts, checked = [], 0
        if state.exists:
            *columns, checked = state.get
            parts.append(pd.DataFrame(dict(zip(MONTHS, columns))))
        for rows in () if state.hasTimedOut else batches:
            in_time = rows["stored"] < check_time(rows["month"] + 1, grace_days)
            parts.append(rows[MONTHS].assign(last_day=rows["last_day"].where(in_time, NEVER)))
        paid = pd.concat(parts).groupby(["payer", "month"], as_index=False).agg({"stored": "min", "last_day": "max"})
        now = state.getCurrentWatermarkMs() * 1000
        alerts = missed_months(paid, checked, now, min_months, grace_days)
        paid = paid[check_time(paid["month"] + min_months, grace_days) > now]
        if len(paid):
            state.update((*[paid[c].tolist() for c in MONTHS], now))
            month = np.datetime64(now - grace_days * 86_400_000_000, "us").astype("datetime64[M]")
            # Timers run out once the watermark is past them, so one millisecond early.
            state.setTimeoutTimestamp(max(int(check_time(month, grace_days)) // 1000 - 1, now // 1000 + 1))
        else:
            state.remove()
        yield alerts

    day = F.col("date")
    payer = F.concat_ws(":", F.coalesce(F.col("user_id").cast("string"), F.lit("")), merchant(F.col("description")))
    payments = (transactions.withWatermark("created_at", "0 seconds")
                            .filter(with_event_time((F.col("type") == "expense") & F.col("description").isNotNull()))
                            .select(payer.alias("payer"), ((F.year(day) - 1970) * 12 + F.month(day) - 1).alias("month"),
                                    F.unix_date(day).alias("last_day"), "created_at", F.unix_micros("created_at").alias("stored"))
                            .withColumn("group", F.pmod(F.xxhash64("payer"), F.lit(GROUPS))))
    found = payments.groupBy("group").applyInPandasWithState(
        follow, ALERTS, SEEN, "append", GroupStateTimeout.EventTimeTimeout)
    user = F.substring_index("payer", ":", 1)
    alerts = found.select(F.when(user != "", user).cast("long").alias("user_id"),
                          F.substring(F.col("payer"), F.length(user) + 2, F.length("payer")).alias("merchant"),
                          F.add_months(F.lit(dt.date(1970, 1, 1)), F.col("month")).alias("month"),
                          F.date_from_unix_date("last_day").alias("last_date"))
    return start_stream(alerts, "missed_payments", checkpoint,
                        lambda batch, batch_id: write_table(batch, batch_dir(f"{out}/alerts", batch_id)), trigger_once)


def missed_payments(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.parquet(f"{out}/alerts").drop("batch_id")


# -------------------------------------------------------------- transfer pairs

def start_transfer_pairs(money_out: DataFrame, money_in: DataFrame, out: str, checkpoint: str, max_days: int = 3,
                         trigger_once: bool = True) -> StreamingQuery:
    """Pairs of equal amounts that left one account of a user and reached another within ``max_days`` days.

    Both streams have id, user_id, account_id, amount and created_at.  The time bound holds in both directions,
    so Spark drops a row from the state of its side once no partner can come any more.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return (rows.withWatermark("created_at", "0 seconds").filter(with_event_time(F.col("amount") > 0))
                    .select(F.col("id").alias(f"{name}_id"), F.col("user_id").alias(f"{name}_user"), F.col("account_id").alias(f"{name}_account"),
                            F.col("amount").alias(f"{name}_amount"), F.col("created_at").alias(f"{name}_at")))

    pairs = side(money_out, "out").join(side(money_in, "in"), F.expr(f"""
        out_user = in_user and out_amount = in_amount and out_account != in_account
        and in_at >= out_at - interval {max_days * 24} hours and in_at <= out_at + interval {max_days * 24} hours"""))
    found = pairs.select("out_id", "in_id", F.col("out_user").alias("user_id"), F.col("out_amount").alias("amount"))
    return start_stream(found, "transfer_pairs", checkpoint,
                        lambda batch, batch_id: write_table(batch, batch_dir(f"{out}/pairs", batch_id)), trigger_once)


def transfer_pairs(spark: SparkSession, out: str) -> DataFrame:
    """All pairs so far."""
    return spark.read.parquet(f"{out}/pairs").drop("batch_id")


# ----------------------------------------------------------- spending sessions

def start_spending_sessions(transactions: DataFrame, out: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Purchases per account and day, the parts that ``spending_sessions`` joins into bursts.

    Each batch writes what it brings (``out/parts``).  Purchases stored too late belong to no burst and are set
    aside (``out/late``).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        purchases = batch.filter(F.col("type") == "expense")
        write_table(purchases.filter(is_late()), batch_dir(f"{out}/late", batch_id))
        write_table(_daily_purchases(purchases.filter(~is_late()).withColumn("purchases", F.lit(1))), batch_dir(f"{out}/parts", batch_id))
    return start_stream(transactions, "spending_sessions", checkpoint, handle, trigger_once)


def _daily_purchases(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_id", "account_id", "date").agg(
        F.sum("purchases").cast("bigint").alias("purchases"), money_sum(F.col("amount")).alias("amount"))


def compact_spending_sessions(spark: SparkSession, out: str) -> int:
    """Fold the parts written so far into one table, between micro-batches."""
    return compact(spark, out, _daily_purchases)


def spending_sessions(spark: SparkSession, out: str, gap_days: int = 1) -> DataFrame:
    """Bursts so far: purchases on an account, each at most ``gap_days`` days after the one before.

    A purchase that arrived after others of a later date may have joined two bursts into one.
    """
    # Days are whole, so half a day more keeps a gap of exactly gap_days inside a session.
    window = F.session_window(utc_midnight(F.col("date")), f"{gap_days * 24 + 12} hours")
    return (_daily_purchases(current_parts(spark, out)).groupBy("user_id", "account_id", window)
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("purchases").alias("purchases"),
                 money_sum(F.col("amount")).alias("amount"))
            .drop("session_window"))
