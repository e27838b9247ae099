"""Refreshes that read what is new, and what is kept of the old."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone
from statusflow.plans import retention
from statusflow.plans.injuries import injured_players
from statusflow.sinks.store import current_table, replace_table, replaced_folders


def test_a_second_run_expires_nothing(spark, sf0001, tmp_path):
    run = str(tmp_path / "logs")
    first = retention.apply_retention(spark, sf0001, run_dir=run).collect()
    again = retention.apply_retention(spark, sf0001, run_dir=run).collect()
    assert sum(r.expired for r in first) > 0 and sum(r.expired for r in again) == 0
    assert sum(r.kept for r in first) == sum(r.kept for r in again)
    kept = sum(current_table(spark, f"{run}/{t}").count() for t in retention.STREAMS.values())
    assert kept == sum(r.kept for r in first)


def test_replaced_versions_but_never_the_current_one(spark, tmp_path):
    location = str(tmp_path / "table")
    now = datetime.now(timezone.utc)
    assert replaced_folders(spark, location, now) == []
    for n in range(3):
        replace_table(spark.range(n), spark, "refreshed", location)
    assert replaced_folders(spark, location, now - timedelta(hours=1)) == []
    old = replaced_folders(spark, location, now + timedelta(hours=1))
    assert [spark.read.parquet(folder).count() for folder in old] == [0, 1]
