"""Worked cases of the event streams; every transaction is made up, and each slice restarts the stream."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest

from tillbook.streaming import event_streams as events

COLUMNS = "id long, user_id long, account_id long, type string, description string, amount decimal(18,2), date date, created_at timestamp"


def row(i, day, stored=None, description="Rent", type="expense", amount=10, user=1, account=1):
    at = dt.datetime.fromisoformat(f"{stored or day}T12:00:00+00:00")
    return i, user, account, type, description, amount, dt.date.fromisoformat(day), at


@pytest.fixture()
def run(spark, scratch_dir):
    """Feeds slices of rows to a stream, started anew on its checkpoint for each."""
    def feed(start, *slices):
        for i, sides in enumerate(slices):
            sides = sides if isinstance(sides, tuple) else (sides,)
            for side, rows in enumerate(sides):
                spark.createDataFrame([(*r[:5], float(r[5]), *r[6:]) for r in rows], COLUMNS.replace("decimal(18,2)", "double")) \
                     .selectExpr("id", "user_id", "account_id", "type", "description", "cast(amount as decimal(18,2)) amount", "date", "created_at") \
                     .write.parquet(f"{scratch_dir}/feed/{side}/{i}")
            streams = [spark.readStream.schema(COLUMNS).parquet(f"{scratch_dir}/feed/{s}/*") for s in range(len(sides))]
            start(*streams, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
        return f"{scratch_dir}/out"
    return feed


def test_a_silent_payment_raises_one_alert(spark, run):
    paid = [row(i, f"2024-0{i}-28", description=" RENT") for i in (1, 2, 3)]
    other = [row(10, "2024-05-04", description=None, type="income", user=9)]
    late = [row(11, "2024-04-02", "2024-05-05"), row(12, "2024-06-20"), row(13, "2024-07-20")]
    out = run(events.start_missed_payments, paid, other, late)
    found = sorted(tuple(r) for r in events.missed_payments(spark, out).collect())
    # April's payment came too late to prevent its alert, but counts when May is checked.
    assert found == [(1, "rent", dt.date(2024, 4, 1), dt.date(2024, 3, 28)), (1, "rent", dt.date(2024, 5, 1), dt.date(2024, 4, 2))]


def test_a_payment_stored_within_grace_prevents_the_alert(spark, run):
    paid = [row(i, f"2024-0{i}-28") for i in (1, 2, 3)]
    out = run(events.start_missed_payments, paid, [row(4, "2024-04-30", "2024-05-03"), row(5, "2024-05-09", description="Cafe")])
    assert events.missed_payments(spark, out).isEmpty()


def test_state_of_many_merchants_lies_in_few_groups(spark, run):
    paid = [row(10 * m + i, f"2024-0{i}-28", description=f"Shop {m}", user=m % 7) for m in range(3000) for i in (1, 2, 3)]
    queries = []

    def start(*args):
        queries.append(events.start_missed_payments(*args))
        return queries[-1]
    out = run(start, paid, [row(1, "2024-05-04", type="income")])
    assert 0 < queries[0].recentProgress[-1]["stateOperators"][0]["numRowsTotal"] <= events.GROUPS
    found = {(r.user_id, r.merchant, r.month, r.last_date) for r in events.missed_payments(spark, out).collect()}
    assert found == {(m % 7, f"shop {m}", dt.date(2024, 4, 1), dt.date(2024, 3, 28)) for m in range(3000)}


def test_transfer_pairs_wait_for_either_side_and_forget(spark, run, scratch_dir):
    first = [row(1, "2024-01-01"), row(2, "2024-01-02", amount=0)], [row(50, "2024-01-09", account=2)]
    second = [row(3, "2024-01-12")], [row(51, "2024-01-12", account=1), row(52, "2024-01-13", account=2), row(53, "2024-03-01", account=2)]
    third = [row(4, "2024-03-04"), row(5, "2024-03-05", user=2)], [row(54, "2024-03-05", account=3, amount=7)]
    out = run(events.start_transfer_pairs, first, second, third, ([row(6, "2024-06-01")], [row(55, "2024-06-30")]))
    assert sorted((r.out_id, r.in_id) for r in events.transfer_pairs(spark, out).collect()) == [(3, 50), (3, 52), (4, 53)]
    assert len(glob.glob(f"{scratch_dir}/checkpoint/state/*")) > 0
    with open(max(glob.glob(f"{scratch_dir}/checkpoint/offsets/[0-9]*"), key=lambda p: int(p.rsplit("/", 1)[1]))) as log:
        assert json.loads(log.read().splitlines()[1])["batchWatermarkMs"] > 0


def test_late_rows_join_sessions(spark, run):
    out = run(events.start_spending_sessions, [row(1, "2024-01-01"), row(2, "2024-01-03", amount=-2), row(3, "2024-01-06")],
              [row(4, "2024-01-02", "2024-02-01"), row(5, "2024-01-05", "2024-03-01"), row(6, "2024-01-02", type="income")])
    expected = [(dt.date(2024, 1, 1), dt.date(2024, 1, 3), 3, 18), (dt.date(2024, 1, 6), dt.date(2024, 1, 6), 1, 10)]

    def found(**gap):
        return sorted(tuple(r)[2:] for r in events.spending_sessions(spark, out, **gap).collect())
    assert found() == expected
    assert found(gap_days=3) == [(dt.date(2024, 1, 1), dt.date(2024, 1, 6), 4, 28)]
    events.compact_spending_sessions(spark, out)
    assert found() == expected and spark.read.parquet(f"{out}/late").count() == 1
