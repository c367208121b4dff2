"""Read-only jobs over uploaded bank statements: parse, clean, classify, resolve, reconcile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import ingest
from tillbook.plans.io import new_version_id, stage
from tillbook.session import work_dir
from tillbook.sources.bank_csv import read_bank_csv
from tillbook.sources.ledger import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "bank_files"), read_table(spark, data_dir, "bank_lines")


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bank_csv(*_inputs(spark, data_dir))


def cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_bank_rows(parsed_records(spark, data_dir))


def signed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.classify_by_sign(cleaned_records(spark, data_dir)).select(
        "file_id", "line_no", "amount", "type")


def missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    records = ingest.statement_records(*_inputs(spark, data_dir))
    return ingest.create_missing_categories(records, read_table(spark, data_dir, "categories"))


def resolved_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    records = ingest.statement_records(*_inputs(spark, data_dir))
    return ingest.resolve_categories(records, read_table(spark, data_dir, "categories")).select(
        "file_id", "line_no", "category_id")


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.bank_reject_summary(*_inputs(spark, data_dir))


def reconciled_records(spark: SparkSession, data_dir: str, transactions: DataFrame | None = None) -> DataFrame:
    """Which accepted records the ledger, or the given ``transactions``, holds."""
    files, lines = _inputs(spark, data_dir)
    records = stage(ingest.statement_records(files, lines), work_dir(spark, "staging", "records", new_version_id()))
    held = read_table(spark, data_dir, "transactions") if transactions is None else transactions
    return ingest.reconcile_statements(files, records, held)
