"""Declared schemas of the ledger tables and of the raw inputs.

Ids are BIGINT, money DECIMAL(18,2), business dates DATE, audit times
TIMESTAMP (UTC) and transaction tags an array of strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

_AUDIT = [
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
]

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    *_AUDIT,
])

ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("balance", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("description", T.StringType()),
    *_AUDIT,
])

CATEGORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("icon", T.StringType()),
    T.StructField("parent_id", T.LongType()),
    *_AUDIT,
])

TRANSACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    *_AUDIT,
])

BUDGET_RULES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("period", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    *_AUDIT,
])

BANK_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

BANK_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SIGNUPS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])

ACCOUNT_OPENINGS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("balance", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

# Logical table name -> (stored table name, schema).
LEDGER_TABLES = {
    "users": ("ledger_users", USERS),
    "accounts": ("ledger_accounts", ACCOUNTS),
    "categories": ("ledger_categories", CATEGORIES),
    "transactions": ("ledger_transactions", TRANSACTIONS),
    "budget_rules": ("ledger_budget_rules", BUDGET_RULES),
}

INPUT_TABLES = {
    "bank_files": ("bank_export_files", BANK_FILES),
    "bank_lines": ("bank_export_lines", BANK_LINES),
    "signups": ("user_signups", SIGNUPS),
    "account_openings": ("account_openings", ACCOUNT_OPENINGS),
}
