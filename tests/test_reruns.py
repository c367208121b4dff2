"""Jobs that write may run again: earlier results stay readable, and nothing is imported twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillbook.functions.ids import packed_id
from tillbook.plans import maintenance, report
from tillbook.sources.ledger import table_path


def test_a_second_report_leaves_the_first_readable(spark, small_dir):
    first = report.write_report_json(spark, small_dir)
    rows = first.count()
    assert report.write_report_json(spark, small_dir).count() == rows == first.count()


def test_importing_twice_into_a_separate_ledger_adds_nothing(spark, small_dir, scratch_dir):
    ledger, sizes = f"{scratch_dir}/ledger", []
    for _ in range(2):
        maintenance.import_transactions(spark, small_dir, append_to=ledger)
        sizes.append([spark.read.parquet(table_path(ledger, f"ledger_{t}")).count() for t in ("transactions", "categories")])
    assert sizes[0] == sizes[1] and sizes[0][0] > 0


def test_a_statement_of_any_length_gets_ids(spark):
    rows = spark.createDataFrame([(7, 2 ** 24 - 1), (7, 2 ** 24), (7, 2 ** 40), (2 ** 50, 1)], "file_id long, line_no long")
    ids = [r[0] for r in rows.select(packed_id("file_id", "line_no")).collect()]
    assert len(set(ids)) == 4 and min(ids) >= 2 ** 62


def test_files_and_stored_lines_keep_their_own_ids(spark, small_dir, scratch_dir):
    """A statement with an empty line, made up for the test, is imported from both forms into one ledger."""
    lines = ["Date,Description,Amount", "2024-01-05,Shop,-1", "", "2024-01-06,Cafe,-2", "2024-01-07,Bakery,-3"]
    for table in ("ledger_categories", "ledger_transactions", "bank_export_files"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(1).withColumn(
            "file_id", F.lit(1).cast("long")).write.parquet(f"{scratch_dir}/{table}.parquet")
    spark.createDataFrame([(1, i, line) for i, line in enumerate(lines, 1)], "file_id long, line_no int, line string") \
         .write.parquet(f"{scratch_dir}/bank_export_lines.parquet")
    spark.createDataFrame([(1, "\n".join(lines))], "file_id long, line string").write.partitionBy("file_id").text(f"{scratch_dir}/files")
    for t in ("users", "accounts", "budget_rules"):
        spark.read.parquet(f"{small_dir}/ledger_{t}.parquet").limit(0).write.parquet(f"{scratch_dir}/ledger_{t}.parquet")
    assert maintenance.import_transactions(spark, scratch_dir, append_to=f"{scratch_dir}/ledger").count() == 3
    folder = maintenance.import_statement_folder(spark, scratch_dir, f"{scratch_dir}/files", append_to=f"{scratch_dir}/ledger")
    assert folder.count() == 3
    assert spark.read.parquet(table_path(f"{scratch_dir}/ledger", "ledger_transactions")).select("id").distinct().count() == 6
