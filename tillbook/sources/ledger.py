"""Scans of the stored ledger and of the raw input tables.

Tables are Parquet folders (or single files) named after the table inside a
data folder.  Every scan checks the stored schema against the declared one
and fails on a missing column or a changed type, then projects the declared
columns in declared order.  Nothing is read eagerly: Catalyst prunes unused
columns and pushes date filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, stored_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{stored_name}.parquet"


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against ``schema`` and project the declared columns."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def load_table(spark: SparkSession, data_dir: str, stored_name: str,
               schema: T.StructType) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, stored_name))
    return conform(df, schema, stored_name)


@dataclass(frozen=True)
class Ledger:
    """The five stored ledger tables."""

    users: DataFrame
    accounts: DataFrame
    categories: DataFrame
    transactions: DataFrame
    budget_rules: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "users": self.users,
            "accounts": self.accounts,
            "categories": self.categories,
            "transactions": self.transactions,
            "budget_rules": self.budget_rules,
        }

    def replace(self, **tables: DataFrame) -> "Ledger":
        current = self.tables()
        current.update(tables)
        return Ledger(**current)


def read_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Scan the five ledger tables of ``data_dir`` with their declared schemas."""
    return Ledger(**{
        logical: load_table(spark, data_dir, stored, schema)
        for logical, (stored, schema) in schemas.LEDGER_TABLES.items()
    })


def read_table(spark: SparkSession, data_dir: str, logical: str) -> DataFrame:
    """Scan one ledger or input table by its logical name."""
    if logical in schemas.LEDGER_TABLES:
        stored, schema = schemas.LEDGER_TABLES[logical]
    else:
        stored, schema = schemas.INPUT_TABLES[logical]
    return load_table(spark, data_dir, stored, schema)


def ledger_row_counts(ledger: Ledger) -> DataFrame:
    """One row per ledger table: ``table_name`` and its row count ``rows``.

    Each count is a global aggregate of its own scan (partial counts per
    task, one final row); the five one-row results are unioned.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"))
          .select(F.lit(name).alias("table_name"), F.col("rows"))
        for name, df in ledger.tables().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# DuckDB statement of the row counts over the stored tables, used as a test oracle.

LEDGER_ROW_COUNTS_SQL = """
select 'users' as table_name, count(*) as rows from ledger_users
union all select 'accounts', count(*) from ledger_accounts
union all select 'categories', count(*) from ledger_categories
union all select 'transactions', count(*) from ledger_transactions
union all select 'budget_rules', count(*) from ledger_budget_rules
"""


def read_ledger_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                     partitions: int = 64, table_prefix: str = "") -> Ledger:
    """Scan the five tables from a live database over JDBC, split on ``id``.

    Each table is read in ``partitions`` parallel range queries on its
    ``id`` column, between bounds taken from a ``min``/``max`` query pushed
    to the database, then checked against the declared schema.  The
    database names the tables ``users``, ``accounts``, ``categories``,
    ``transactions`` and ``budget_rules`` (optionally prefixed).
    """
    tables = {}
    for logical, (_, schema) in schemas.LEDGER_TABLES.items():
        name = f"{table_prefix}{logical}"
        bounds = spark.read.jdbc(
            url, f"(select min(id) as lo, max(id) as hi from {name}) bounds",
            properties=properties).first()
        lo, hi = (bounds["lo"], bounds["hi"]) if bounds else (None, None)
        if lo is None:
            df = spark.read.jdbc(url, name, properties=properties)
        else:
            df = spark.read.jdbc(url, name, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
                                 numPartitions=partitions, properties=properties)
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            if f.name in df.columns else F.col(f.name) for f in schema.fields])
        tables[logical] = conform(typed, schema, name)
    return Ledger(**tables)
