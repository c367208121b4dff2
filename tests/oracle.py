"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("ledger_users", "ledger_accounts", "ledger_categories", "ledger_transactions",
          "ledger_budget_rules", "bank_export_files", "bank_export_lines", "user_signups",
          "account_openings")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {table} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(value, int):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalize(names: list[str], rows, columns: list[str], digits: int) -> list[tuple]:
    index = [names.index(c) for c in columns]
    return [tuple(_norm(row[i], digits) for i in index) for row in rows]


def _sort_key(row):
    return tuple((0, round(v, 3)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, data_dir: str, sql: str, digits: int = 9) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows.

    Rows are paired after sorting; doubles compare within a relative 1e-9.
    """
    columns = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    names, sql_rows = duckdb_rows(data_dir, sql)
    missing = [c for c in columns if c not in names]
    assert not missing, f"SQL lacks columns {missing}"
    left = sorted(normalize(columns, spark_rows, columns, digits), key=_sort_key)
    right = sorted(normalize(names, sql_rows, columns, digits), key=_sort_key)
    assert len(left) == len(right), f"{len(left)} rows in Spark, {len(right)} in SQL"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(spark_rows)
