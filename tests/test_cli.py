"""The command-line runner lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

from darkstore.__main__ import main
from darkstore.plans import reports
from darkstore.session import new_run_dir
from tests.conftest import table_folder
from tests.oracle import assert_rows_equal


def test_run_writes_the_result(spark):
    folder = table_folder("sf0.001")
    out = f"{new_run_dir(spark, 'cli_test')}/daily_trend"
    assert main(["run", "daily_trend", "--tables", folder, "--out", out]) == 0
    assert_rows_equal(spark.read.parquet(out).collect(),
                      reports.daily_trend_query(spark, folder).collect())
