"""The command line runs a job to a folder and refreshes a warehouse."""

from __future__ import annotations

import tempfile

from marketlens.__main__ import job_names, main


def test_list_and_run(spark, sf001, capsys):
    assert "mart_daily_metrics" in job_names() and "staged" not in job_names()
    out = tempfile.mkdtemp(prefix="cli-") + "/dates"
    assert main(["run", "dim_dates", sf001, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_refresh_prints_sixteen_counts(spark, sf001, capsys):
    wh = tempfile.mkdtemp(prefix="cli-wh-")
    assert main(["refresh", sf001, wh, "--full", "--as-of", "2026-03-01",
                 "--run-ts", "2026-03-01 00:00:00"]) == 0
    lines = [line for line in capsys.readouterr().out.splitlines() if "\t" in line]
    assert len(lines) == 16
