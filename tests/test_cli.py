"""The command line runs a table job and writes its result."""

from __future__ import annotations

from strata.__main__ import main
from strata.sources.tables import fresh_dir


def test_run_writes_the_job_result(spark, sf0001):
    out = fresh_dir(spark, "cli_out")
    assert main(["run", "monitoring", "current_job_names", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["job_id", "name", "change_time", "names_seen"]
