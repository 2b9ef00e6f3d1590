"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from session_analytics.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "next_day_retention:" in out and "ingest_offered_batches:" in out
    assert len(jobs()) >= 60


def test_runs_a_job(spark, sf0001, scratch):
    assert main(["daily_player_metrics", sf0001, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == 98
