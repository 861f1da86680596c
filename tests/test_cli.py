"""The command-line runner resolves a job by module path and writes its result."""

from __future__ import annotations

import tempfile

from shoplens.__main__ import main


def test_cli_writes_a_job_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-") + "/top"
    main(["plans.browsing:top_client_ips_job", sf0001, "--param", "k=3", "--out", out])
    rows = spark.read.parquet(out).orderBy("ip_rank").collect()
    assert [r.ip_rank for r in rows] == [1, 2, 3]


def test_cli_explains_a_plan(spark, sf0001, capsys):
    main(["plans.browsing:hourly_path_hits_job", sf0001, "--explain"])
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "HashAggregate" in out
