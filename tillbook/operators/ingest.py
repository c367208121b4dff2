"""From parsed statement records to typed, categorized ledger rows.

``clean_bank_rows`` types the fields and marks rejects with a reason instead
of failing the file; accepted plus rejected always equals all records.
Category lookups are set-based: the distinct keys the records need are
anti-joined against the categories to find what is missing, and resolved
with one equi-join to the smallest id per ``(user_id, name, type)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import strip_ws
from tillbook.schemas import MONEY
from tillbook.sources.bank_csv import read_bank_csv

OTHER = "Other"

# yyyy-M-d with one- or two-digit month and day, optionally followed by a
# space or T and a time of day, which is dropped.
_DATE = r"^(\d{4}-\d{1,2}-\d{1,2})(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)?\z"
# Optional sign, digits, optionally a point with one or two digits.
_AMOUNT = r"^[+-]?\d+(?:\.\d{1,2})?\z"


def parse_statement_date(text: F.Column) -> F.Column:
    day = F.regexp_extract(text, _DATE, 1)
    return F.when(text.rlike(_DATE), F.try_to_date(day, "yyyy-M-d"))


def parse_statement_amount(text: F.Column) -> F.Column:
    return F.when(text.rlike(_AMOUNT), text.try_cast(MONEY))


def clean_bank_rows(records: DataFrame) -> DataFrame:
    """Typed records with ``reason`` null (accepted), 'bad_date' or 'bad_amount'."""
    date = parse_statement_date(F.col("date"))
    amount = parse_statement_amount(F.col("amount"))
    category = F.when(F.col("category").isNull() | (strip_ws(F.col("category")) == ""),
                      F.lit(OTHER)).otherwise(F.col("category"))
    typed = records.select(
        "file_id", "line_no", date.alias("date"), amount.alias("amount"),
        F.when(F.col("description") == "", F.lit(None).cast("string"))
         .otherwise(F.col("description")).alias("description"),
        category.alias("category"), F.col("type").alias("raw_type"))
    return typed.withColumn(
        "reason", F.when(F.col("date").isNull(), F.lit("bad_date"))
                   .when(F.col("amount").isNull(), F.lit("bad_amount")))


def classify_by_sign(cleaned: DataFrame) -> DataFrame:
    """Accepted records typed by sign: income above zero, else expense; amount made absolute."""
    return (cleaned.filter(F.col("reason").isNull())
                   .withColumn("type", F.when(F.col("amount") > 0, F.lit("income"))
                                        .otherwise(F.lit("expense")))
                   .withColumn("amount", F.abs(F.col("amount")).cast(MONEY)))


def statement_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted, sign-classified records with the uploading user and account."""
    cleaned = clean_bank_rows(read_bank_csv(files, lines))
    owners = files.select("file_id", "user_id", "account_id")
    return classify_by_sign(cleaned).join(owners, "file_id")


def needed_category_keys(records: DataFrame) -> DataFrame:
    return records.select("user_id", F.col("category").alias("name"), "type").distinct()


def smallest_category_ids(categories: DataFrame) -> DataFrame:
    return categories.groupBy("user_id", "name", "type").agg(F.min("id").alias("category_id"))


def create_missing_categories(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct ``(user_id, name, type)`` keys records need that no category has."""
    return needed_category_keys(records).join(
        categories.select("user_id", "name", "type"), ["user_id", "name", "type"], "left_anti")


def resolve_categories(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach the smallest matching category id (exact owner, name, type), else null."""
    ids = smallest_category_ids(categories).withColumnRenamed("name", "category")
    return records.join(ids, ["user_id", "category", "type"], "left")


def bank_reject_summary(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Records per file and outcome ('ok', 'bad_date', 'bad_amount')."""
    cleaned = clean_bank_rows(read_bank_csv(files, lines))
    counts = (cleaned.groupBy("file_id", F.coalesce("reason", F.lit("ok")).alias("reason"))
                     .agg(F.count(F.lit(1)).alias("records")))
    return counts.join(files.select("file_id", "user_id"), "file_id").select(
        "file_id", "user_id", "reason", "records")


# Lines of one file that are ranked together when records are matched with the ledger.
RANKED_LINES = 4096


def reconcile_statements(files: DataFrame, records: DataFrame, transactions: DataFrame) -> DataFrame:
    """Whether the ledger holds each accepted record: ``file_id, line_no, found``.

    A record and a ledger row agree when user, account, date, type and amount
    do.  Each ledger row accounts for one record, the earliest first by the time
    its file was received, file and line.  Equal records are counted for each stretch
    of a file before they are ranked, so that many of them do not meet in one sort.
    ``records`` come from ``statement_records``; they are read twice.
    """
    same = ["user_id", "account_id", "date", "type", "amount"]
    stretch = [*same, "file_id", "stretch"]
    records = records.withColumn("stretch", F.floor(F.col("line_no") / RANKED_LINES))
    held = transactions.groupBy(*same).agg(F.count(F.lit(1)).alias("held"))
    earlier = (Window.partitionBy(*same).orderBy("received_at", "file_id", "stretch")
               .rowsBetween(Window.unboundedPreceding, -1))
    left = (records.groupBy(*stretch).agg(F.count(F.lit(1)).alias("records"))
                   .join(files.select("file_id", "received_at"), "file_id")
                   .withColumn("taken", F.coalesce(F.sum("records").over(earlier), F.lit(0)))
                   .join(held, same)
                   .select(*stretch, (F.col("held") - F.col("taken")).alias("left")))
    rank = F.row_number().over(Window.partitionBy(*stretch).orderBy("line_no"))
    return (records.withColumn("rank", rank).join(left, stretch, "left")
                   .select("file_id", "line_no", F.coalesce(F.col("rank") <= F.col("left"), F.lit(False)).alias("found")))
