"""Physical plans: built-in expressions only, no join for the flag, pruned and pushed scans."""

from __future__ import annotations

import pytest

from session_analytics.plans import offered, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.next_day_retention, reports.daily_active_summary, reports.inactivity_sessions,
     reports.rolling_7day_active_players, offered.batch_ingest_counts, offered.curate_offered_events],
)
def test_no_python_in_plan(spark, sf001, job):
    text = _plan(job(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text


def test_flag_needs_no_join(spark, sf001):
    text = _plan(reports.next_day_retention(spark, sf001))
    assert "Join" not in text and "Window" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = _plan(reports.hour_of_day_profile(spark, sf001))
    assert "ReadSchema: struct<player_id:string,event_time:timestamp,stake_amount:double>" in text


def test_top_k_is_cut_before_the_shuffle(spark, sf001):
    text = _plan(reports.top_players_by_daily_stake(spark, sf001))
    assert "WindowGroupLimit" in text
