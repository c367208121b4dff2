"""The command-line runner finds every job and runs one with parameters."""

from __future__ import annotations

from tillbook.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    for expected in ("spending_by_category", "forecast_outlook", "import_transactions",
                     "write_report_json", "parsed_records", "monthly_digest_job"):
        assert expected in names


def test_runs_a_job_into_a_new_folder(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/outlook"
    assert main(["forecast_outlook", "--data", small_dir, "--out", out, "--param", "period=week"]) == 0
    assert spark.read.parquet(out).count() > 0
