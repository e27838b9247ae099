"""Physical-plan checks: filters reach the Parquet scan, only needed columns are
read, and batch jobs run without Python on the executors."""

from __future__ import annotations

import contextlib
import io

import pytest

from statusflow.plans import catalog, injuries, watchlist


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_lookback_filter_is_pushed_to_scan(spark, sf001):
    plan = plan_text(injuries.injured_players(injuries.read_raw(spark, sf001)))
    assert "PushedFilters: [IsNotNull(EventEnqueuedUtcTime), GreaterThan(EventEnqueuedUtcTime" in plan
    # only the columns the view needs are read
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PlayerName" in read_schema and "GameTime" not in read_schema


def test_newest_run_filter_is_pushed_to_scan(spark, sf001):
    plan = plan_text(injuries.current_report(injuries.read_raw(spark, sf001)))
    assert "EqualTo(EventEnqueuedUtcTime,ScalarSubquery" in plan


def test_per_key_choice_aggregates_partially(spark, sf001):
    plan = plan_text(injuries.keyed_report(injuries.read_raw(spark, sf001)))
    # the newest-row choice runs as a partial aggregate before the shuffle
    assert "partial_max_by" in plan


def test_small_join_sides_are_broadcast_at_run_time(spark, sf001):
    snapshots = watchlist.watchlist_poll_snapshots(spark, sf001)
    snapshots.collect()
    plan = plan_text(snapshots)
    assert "isFinalPlan=true" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_command_line_lists_and_runs_jobs(spark, sf001, tmp_path, capsys):
    from statusflow.__main__ import JOBS, main

    assert main(["--list"]) == 0
    assert "status_counts" in capsys.readouterr().out
    out = str(tmp_path / "counts")
    assert main(["status_counts", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["Count", "CurrentStatus"]
    assert len(JOBS) >= 45
