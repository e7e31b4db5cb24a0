"""The command-line runner lists jobs and runs one."""

import os

from kestrel.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "ticket_flagship_report" in listed and "hash_counters" in listed
    assert set(listed) == set(jobs())


def test_runs_one_job_to_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "top_codes")
    assert main(["top_violation_codes", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["ViolationCode", "cnt"] and written.count() == 5
