"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import os

from usagelens.__main__ import _job_names, main


def test_job_names_cover_the_jobs():
    names = _job_names()
    assert "usage_metrics" in names and "dashboard_leaderboard" in names and "models" not in names


def test_cli_writes_a_job_result(spark, data_dir, work_dir):
    out = os.path.join(work_dir, "check")
    main(["tenant_source_check", os.path.join(data_dir, "sf0.001"), "--out", out])
    back = spark.read.parquet(out)
    assert sorted(r.org for r in back.collect()) == ["meadowbank", "oakridge"]
