"""Jobs that change the ledger: imports, re-categorizing, merges, snapshots.

Each job reads the stored tables of a data folder, computes the change with
set-based DataFrame operations and writes the results as new tables under
an output folder (by default a folder under the session's shared checkpoint
root).  Inputs are never overwritten.  Ids of new rows derive from their natural
keys (checked unique before anything is written), so a rerun after a
failure, or a stream replaying the same input, writes the same rows again
and replaces the earlier partial output whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.ids import CONTENT_ID_FLAG, check_fresh_ids, content_id, packed_id
from tillbook.functions.text import DEFAULT_KEYWORD_RULES
from tillbook.operators import categorize, dimensions, generate, ingest
from tillbook.plans.io import (new_version_id, read_pointer, read_written, write_pointer,
                               write_table)
from tillbook.plans.months import month_folders, month_number, read_months, write_months
from tillbook.session import work_dir
from tillbook.sources.bank_csv import read_bank_csv, read_statement_folder
from tillbook.sources.ledger import load_table, read_ledger, read_table, table_path

LEDGER_NAMES = ("users", "accounts", "categories", "transactions", "budget_rules")


def append_rows(rows: DataFrame, ledger_dir: str, logical: str) -> int:
    """Append ``rows`` to a ledger table stored as a folder under ``ledger_dir``.

    Only the declared columns are written, in declared order, so the next
    scan of the ledger reads the appended rows with the others.
    """
    stored, schema = schemas.LEDGER_TABLES[logical]
    return write_table(rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]),
                       table_path(ledger_dir, stored), mode="append")


def _now(value) -> F.Column:
    return F.current_timestamp() if value is None else F.lit(value).cast("timestamp")


def _category_rows(keys: DataFrame, now: F.Column) -> DataFrame:
    return keys.select("id", "user_id", "name", "type",
                       F.lit(None).cast("string").alias("color"),
                       F.lit(None).cast("string").alias("icon"),
                       F.lit(None).cast("bigint").alias("parent_id"),
                       now.alias("created_at"), now.alias("updated_at"))


def held_rows(spark: SparkSession, data_dir: str, append_to: str | None, logical: str) -> DataFrame:
    """A ledger table with what earlier runs have appended to a ledger folder of its own."""
    stored, schema = schemas.LEDGER_TABLES[logical]
    rows = read_table(spark, data_dir, logical)
    if append_to is None or append_to.rstrip("/") == data_dir.rstrip("/"):
        return rows
    try:
        added = load_table(spark, append_to, stored, schema)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows
    # The folder may have started as a copy of the ledger.
    return rows.unionByName(added.join(rows.select("id"), "id", "left_anti"))


def import_statement_batch(files: DataFrame, lines: DataFrame, categories: DataFrame, transactions: DataFrame,
                           out: str, imported_at=None, row_id: F.Column | None = None) -> dict[str, int]:
    """Import the statements of ``files`` into new tables under ``out``.

    Writes, in this order: ``records`` (parsed and typed, the staging
    table), ``rejects`` (file_id, line_no, reason), ``new_categories``
    (created before any transaction refers to them), ``accepted`` (every
    accepted record with its category and id), ``new_transactions`` (those not
    imported before: ledger columns plus their source file_id and line_no) and
    ``file_report`` (accepted and rejected records per file).  ``row_id`` derives a row's id from its
    ``file_id`` and ``line_no``; by default it holds both numbers.
    """
    spark = files.sparkSession
    now = _now(imported_at)
    cleaned = ingest.clean_bank_rows(read_bank_csv(files, lines))
    counts = {"records": write_table(cleaned, f"{out}/records")}
    cleaned = read_written(spark, f"{out}/records")
    counts["rejected"] = write_table(
        cleaned.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "reason"),
        f"{out}/rejects")
    owners = files.select("file_id", "user_id", "account_id")
    accepted = ingest.classify_by_sign(cleaned).join(owners, "file_id")
    missing = ingest.create_missing_categories(accepted, categories)
    created = categorize.with_category_ids(missing)
    check_fresh_ids(created, "id", categories)
    counts["new_categories"] = write_table(_category_rows(created, now), f"{out}/new_categories")
    created = read_written(spark, f"{out}/new_categories")
    every = categories.select("id", "user_id", "name", "type").unionByName(
        created.select("id", "user_id", "name", "type"))
    resolved = ingest.resolve_categories(accepted, every)
    write_table(resolved.withColumn("id", packed_id("file_id", "line_no") if row_id is None else row_id), f"{out}/accepted")
    rows = read_written(spark, f"{out}/accepted")
    # Records already imported into ``transactions`` (same derived id, same
    # content) are skipped, so importing a file again adds nothing; any
    # other row holding one of the new ids is a collision and fails below.
    same = ["id", "user_id", "account_id", "amount", "type", "date"]
    done = transactions.filter(F.col("id") >= F.lit(CONTENT_ID_FLAG)).select(*same)
    rows = rows.join(done, same, "left_anti")
    check_fresh_ids(rows, "id", transactions)
    ledger_rows = rows.select(
        "id", "user_id", "account_id", "category_id", "amount", "type", "description", "date",
        F.lit(None).cast("array<string>").alias("tags"),
        now.alias("created_at"), now.alias("updated_at"), "file_id", "line_no")
    counts["imported"] = write_table(ledger_rows, f"{out}/new_transactions")
    report = (cleaned.groupBy("file_id")
                     .agg(F.count_if(F.col("reason").isNull()).alias("accepted"),
                          F.count_if(F.col("reason").isNotNull()).alias("rejected")))
    write_table(report, f"{out}/file_report")
    return counts


def import_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        imported_at=None, append_to: str | None = None) -> DataFrame:
    """Load every uploaded statement; return all accepted records, imported now or before.

    The new categories and then the new transactions are appended to the
    tables of ``append_to``, a ledger folder whose tables are folders (possibly
    ``data_dir`` itself); by default a ``ledger`` folder under the output folder.
    """
    out = out_dir or work_dir(spark, "import_transactions", new_version_id())
    categories, transactions = (held_rows(spark, data_dir, append_to, t) for t in ("categories", "transactions"))
    files = read_table(spark, data_dir, "bank_files")
    lines = read_table(spark, data_dir, "bank_lines")
    import_statement_batch(files, lines, categories, transactions, out, imported_at)
    target = append_to or f"{out}/ledger"
    append_rows(read_written(spark, f"{out}/new_categories"), target, "categories")
    append_rows(read_written(spark, f"{out}/new_transactions"), target, "transactions")
    return read_written(spark, f"{out}/accepted").select(
        "file_id", "line_no", "user_id", "account_id", "category_id", "amount", "type",
        "description", "date")


def import_statement_folder(spark: SparkSession, data_dir: str, folder: str, out_dir: str | None = None,
                            imported_at=None, append_to: str | None = None) -> DataFrame:
    """Load a folder of statement CSV files; return all accepted records.

    Works like ``import_transactions``, but takes the records from the files, each
    named by its id, and only their users and accounts from the stored table of
    files.  ``record_no`` counts a file's records after the header.  Rejected records go to
    ``quarantine`` under the output folder.
    """
    out = out_dir or work_dir(spark, "import_statement_folder", new_version_id())
    categories, transactions = (held_rows(spark, data_dir, append_to, t) for t in ("categories", "transactions"))
    write_table(read_statement_folder(spark, folder), f"{out}/lines")
    # Files are read without their empty lines, so the ids must differ from those of stored lines.
    import_statement_batch(read_table(spark, data_dir, "bank_files"), read_written(spark, f"{out}/lines"),
                           categories, transactions, out, imported_at, content_id("file_id", "line_no"))
    record_no = (F.col("line_no") - 1).cast("long").alias("record_no")
    write_table(read_written(spark, f"{out}/rejects").select("file_id", record_no, "reason"), f"{out}/quarantine")
    target = append_to or f"{out}/ledger"
    append_rows(read_written(spark, f"{out}/new_categories"), target, "categories")
    append_rows(read_written(spark, f"{out}/new_transactions"), target, "transactions")
    return read_written(spark, f"{out}/accepted").select(
        "file_id", record_no, "user_id", "account_id", "category", "amount", "type", "description", "date")


def auto_categorize(spark: SparkSession, data_dir: str, root: str | None = None, changed_at=None,
                    rules=DEFAULT_KEYWORD_RULES) -> DataFrame:
    """Re-file ``Other`` transactions by keyword; return the moved rows.

    Stores the labelled candidates first (so matching runs once), then
    writes the new categories version, the moved rows and their number
    (``move_report``), and the new transactions version in which only moved rows change ``category_id`` and
    ``updated_at``.  The first run below ``root`` starts from the ledger of ``data_dir`` and stores it by month; later
    ones, say with more rules, start from the run before and write only the months that hold moved rows.
    """
    root, version = root or work_dir(spark, "auto_categorize", new_version_id()), new_version_id()
    out = f"{root}/{version}"
    try:
        before = f"{root}/{read_pointer(spark, root)}"
    except FileNotFoundError:
        before, folders = None, {}
        transactions, categories = (read_table(spark, data_dir, t) for t in ("transactions", "categories"))
    else:
        folders, categories = month_folders(spark, before), read_written(spark, f"{before}/categories")
        transactions = read_months(spark, list(folders.values()))
    now = _now(changed_at)
    write_table(categorize.other_candidates(transactions, categories, rules).withColumn("month", month_number()),
                f"{out}/candidates")
    candidates = read_written(spark, f"{out}/candidates")
    moved, created = categorize.auto_categorize(transactions, categories, candidates=candidates)
    check_fresh_ids(created, "id", categories)
    created = created.withColumn("created_at", now).withColumn("updated_at", now)
    write_table(categories.unionByName(created.select(*categories.columns)), f"{out}/categories")
    count = write_table(moved, f"{out}/moved")
    write_table(spark.createDataFrame([(count,)], "moved bigint"), f"{out}/move_report")
    moved = read_written(spark, f"{out}/moved")
    if before is not None:
        # Every candidate moves, so these are the months that change.
        changed = {r["month"] for r in candidates.select("month").distinct().collect()}
        transactions = read_months(spark, [folders.pop(m) for m in changed])
    stamp = dt.datetime.now(dt.timezone.utc) if changed_at is None else changed_at
    write_months(categorize.apply_moves(transactions, moved, stamp), out, folders)
    write_pointer(spark, root, version)
    return moved


def register_users(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   append_to: str | None = None) -> DataFrame:
    """Bulk-register signups; write registered users; return request statuses.

    The registered users are appended to the users table of ``append_to``, by
    default a ``ledger`` folder under the output folder.
    """
    out = out_dir or work_dir(spark, "register_users", new_version_id())
    users = read_table(spark, data_dir, "users")
    statuses = dimensions.register_users(read_table(spark, data_dir, "signups"), users)
    write_table(statuses, f"{out}/statuses")
    statuses = read_written(spark, f"{out}/statuses")
    new_users = dimensions.registered_user_rows(statuses, users)
    check_fresh_ids(new_users, "id", users)
    write_table(new_users, f"{out}/new_users")
    append_rows(read_written(spark, f"{out}/new_users"), append_to or f"{out}/ledger", "users")
    return statuses.select("request_id", "email", "status")


def check_merged_ids(merged: DataFrame, before: DataFrame) -> None:
    """Fail when a merged table, as written, gives an id to more rows than it had ``before`` the merge.

    New rows get content ids, so only ids in their range are counted.
    """
    def counted(table: DataFrame, name: str) -> DataFrame:
        return table.filter(F.col("id") >= F.lit(CONTENT_ID_FLAG)).groupBy("id").agg(F.count(F.lit(1)).alias(name))

    held = counted(before, "held")
    if not (counted(merged, "rows").filter(F.col("rows") > 1).join(held, "id", "left")
            .filter(F.col("rows") > F.coalesce("held", F.lit(1))).isEmpty()):
        raise ValueError("new ids repeat or collide with existing ids")


def upsert_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge signups into users by email; write and return the merged table."""
    out = out_dir or work_dir(spark, "upsert_users", new_version_id())
    users = read_table(spark, data_dir, "users")
    merged = dimensions.upsert_users(read_table(spark, data_dir, "signups"), users)
    write_table(merged, f"{out}/users")
    merged = read_written(spark, f"{out}/users")
    check_merged_ids(merged, users)
    return merged


def upsert_categories(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      changed_at=None) -> DataFrame:
    """Give every user the catalogue; write and return the merged categories."""
    out = out_dir or work_dir(spark, "upsert_categories", new_version_id())
    categories = read_table(spark, data_dir, "categories")
    merged = dimensions.upsert_categories(read_table(spark, data_dir, "users"), categories,
                                          changed_at=changed_at)
    write_table(merged, f"{out}/categories")
    merged = read_written(spark, f"{out}/categories")
    check_merged_ids(merged, categories)
    return merged.select(
        "id", "user_id", "name", "type", "color", "icon", "parent_id")


def append_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    append_to: str | None = None) -> DataFrame:
    """Open accounts for known owners; write them; return request statuses.

    The opened accounts are appended to the accounts table of ``append_to``, by
    default a ``ledger`` folder under the output folder.
    """
    out = out_dir or work_dir(spark, "append_accounts", new_version_id())
    statuses = dimensions.append_accounts(read_table(spark, data_dir, "account_openings"),
                                          read_table(spark, data_dir, "users"),
                                          read_table(spark, data_dir, "accounts"))
    write_table(statuses, f"{out}/statuses")
    statuses = read_written(spark, f"{out}/statuses")
    write_table(dimensions.opened_account_rows(statuses), f"{out}/new_accounts")
    append_rows(read_written(spark, f"{out}/new_accounts"), append_to or f"{out}/ledger", "accounts")
    return statuses


def snapshot_ledger(spark: SparkSession, data_dir: str, label: str = "snapshot",
                    root: str | None = None) -> DataFrame:
    """Export the five tables under ``label`` and restore them; return row counts.

    Each export is a fresh version folder; the label's pointer moves to it
    only after every table is written, so readers see one whole snapshot.
    """
    base = f"{root or work_dir(spark, 'snapshots')}/{label}"
    version = new_version_id()
    written = {}
    for name, df in read_ledger(spark, data_dir).tables().items():
        written[name] = write_table(df, f"{base}/{version}/{name}")
    write_pointer(spark, base, version)
    restored = restore_snapshot(spark, label, root)
    parts = [restored[name].agg(F.count(F.lit(1)).alias("rows_restored"))
                           .select(F.lit(name).alias("table_name"),
                                   F.lit(written[name]).cast("bigint").alias("rows_written"),
                                   "rows_restored")
             for name in LEDGER_NAMES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def restore_snapshot(spark: SparkSession, label: str, root: str | None = None) -> dict[str, DataFrame]:
    """The tables of the current version of ``label``, checked against their schemas."""
    from tillbook.sources.ledger import conform
    base = f"{root or work_dir(spark, 'snapshots')}/{label}"
    version = read_pointer(spark, base)
    return {name: conform(spark.read.parquet(f"{base}/{version}/{name}"),
                          schemas.LEDGER_TABLES[name][1], name)
            for name in LEDGER_NAMES}


def generate_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    seed: int = 42, transactions_per_user: int = 300) -> DataFrame:
    """Generate a five-table ledger for the users of ``data_dir``; return row counts."""
    out = out_dir or work_dir(spark, "generated_ledger", new_version_id())
    tables = generate.generate_ledger(read_table(spark, data_dir, "users"), seed,
                                      transactions_per_user)
    counts = {name: write_table(df, f"{out}/{name}") for name, df in tables.items()}
    return spark.createDataFrame([(name, counts[name]) for name in LEDGER_NAMES],
                                 "table_name string, rows bigint")
