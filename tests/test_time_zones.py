"""Day, hour and text forms of instants do not depend on the session time zone:
the same jobs give the same rows under UTC and under a zone with daylight
saving."""

from __future__ import annotations

import contextlib
from datetime import datetime

import pytest
from statusflow.functions import iso_timestamp, plain_timestamp_text, report_hour, utc_date


@contextlib.contextmanager
def session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_expressions_ignore_session_zone(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 7, 1, 3, 45, 10),), (datetime(2026, 3, 8, 9, 30, 0, 250000),)],
        "ts TIMESTAMP",
    )
    exprs = [report_hour("ts"), iso_timestamp("ts"), plain_timestamp_text("ts"), utc_date("ts")]
    utc = [tuple(r) for r in df.select(*exprs).collect()]
    with session_zone(spark, "Asia/Kolkata"):
        other = [tuple(r) for r in df.select(*exprs).collect()]
    assert utc == other
    assert utc[0][0] == datetime(2025, 6, 30, 22, 0, 0)
    assert utc[1][1] == "2026-03-08T09:30:00.250000"
    assert utc[1][2] == "2026-03-08 09:30:00.250000"
