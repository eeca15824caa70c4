"""The command line lists every job and runs one."""

from __future__ import annotations

from conftest import data_dir
from valuelake import cli


def test_run_writes_output(spark, scratch):
    out = f"{scratch}/cli-out"
    assert cli.main(["run", "revenue_growth", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert cli.main(["run", "no_such_job", data_dir("sf0.001")]) == 2
