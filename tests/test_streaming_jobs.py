"""Streaming jobs: landing and the alert rule, checked against one batch pass,
including a restart from the checkpoint with more input arriving."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import injury_rows, sorted_rows
from statusflow.plans import watchlist
from statusflow.streaming import alerts


def test_alert_stream_equals_batch_across_restart(spark, sf001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "injury_reports_raw.parquet"))
    names = spark.read.parquet(os.path.join(sf001, "watchlist.parquet"))
    cut = raw.agg(F.expr("percentile_approx(unix_micros(EventEnqueuedUtcTime), 0.5)")).first()[0]
    source = str(tmp_path / "raw")
    early = raw.where(F.unix_micros("EventEnqueuedUtcTime") <= cut)
    later = raw.where(F.unix_micros("EventEnqueuedUtcTime") > cut)
    early.write.mode("append").parquet(source)
    outbox, checkpoint = str(tmp_path / "outbox"), str(tmp_path / "checkpoint")
    for _ in range(2):
        q = alerts.start_alert_stream(spark, source, names, outbox, checkpoint)
        q.awaitTermination()
        assert q.exception() is None
        later.write.mode("append").parquet(source)
        later = later.where(F.lit(False))
    streamed = spark.read.parquet(outbox)
    batch = watchlist.status_alerts(watchlist.poll_snapshots(raw, names))
    assert sorted_rows(streamed) == sorted_rows(batch)


def test_alert_for_a_run_that_arrives_in_two_files(spark, tmp_path):
    def line(seq, at, date, status):
        return (seq, at, "Doe, Jo", "T", "M", date, status, "Rest")

    before = line(1, "2025-11-02T05:20:00", "11/02/2025", "Available")
    first = line(2, "2025-11-02T06:20:00", "11/02/2025", "Available")
    second = line(3, "2025-11-02T06:20:00", "11/03/2025", "Out")
    late = line(4, "2025-11-02T05:50:00", "11/02/2025", "Doubtful")
    names = spark.createDataFrame([("Doe, Jo",)], "PlayerName STRING")
    source, outbox = str(tmp_path / "raw"), str(tmp_path / "outbox")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # the clock goes back at 06:00 UTC
    try:
        for rows in ([before, first], [second], [late]):
            injury_rows(spark, rows).write.mode("append").parquet(source)
            query = alerts.start_alert_stream(spark, source, names, outbox, str(tmp_path / "cp"))
            query.awaitTermination()
            assert query.exception() is None
        streamed = sorted_rows(spark.read.parquet(outbox))
        raw = spark.read.parquet(source)
        assert streamed == sorted_rows(watchlist.status_alerts(watchlist.poll_snapshots(raw, names)))
        assert [row[2] for row in streamed] == ["Doubtful", "Out"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_alert_rule_keeps_a_few_days_of_lines(spark, tmp_path):
    """Thirty days of half-hourly runs of a made-up player, a day in each micro-batch."""
    days = []
    for day in range(1, 31):
        runs = [
            (day * 100 + h, f"2025-11-{day:02}T{h:02}:10:00", "Doe, Jo", "T", "M", "11/30/2025", "Out" if (day + h) % 7 else "Probable", "Rest")
            for h in range(0, 24, 2)
        ]
        quiet = (day * 100 + 50, f"2025-11-{day:02}T01:10:00", "Roe, Al", "T", "M", "11/30/2025", "Out" if day < 20 else "Available", "Rest")
        days.append([*runs, quiet] if day in (1, 25) else runs)
    # of two days a run comes a day late, of one a run comes after its poll is over
    late = [days[7].pop(3), days[12].pop(5)]
    days[8].append(late[0])
    days[13].append(late[1])
    names = spark.createDataFrame([("Doe, Jo",), ("Roe, Al",)], "PlayerName STRING")
    outbox, lines_dir = str(tmp_path / "outbox"), str(tmp_path / "lines")
    write = alerts.rule_writer(names, outbox, lines_dir)
    sizes = []
    for number, rows in enumerate(days):
        if number in (10, 20):  # a restart, which replays the last micro-batch
            write = alerts.rule_writer(names, outbox, lines_dir)
            write(injury_rows(spark, days[number - 1]), number - 1)
        write(injury_rows(spark, rows), number)
        sizes.append(spark.read.parquet(alerts.lines_before(spark, lines_dir, number + 1)).count())
    write(injury_rows(spark, [(9999, "2025-11-02T05:40:00", "Doe, Jo", "T", "M", "11/30/2025", "Doubtful", "Rest")]), 30)
    assert max(sizes[6:]) <= max(sizes[:6]) + 5
    assert len(os.listdir(lines_dir)) <= 8
    raw = injury_rows(spark, [row for rows in days for row in rows])
    want = watchlist.status_alerts(watchlist.poll_snapshots(raw, names))
    sent = {(r.PlayerName, r.poll_time): r.CurrentStatus for r in spark.read.parquet(outbox).collect()}
    assert spark.read.parquet(outbox).count() == len(sent)
    # what a late run takes back was sent before
    expected = {(r.PlayerName, r.poll_time): r.CurrentStatus for r in want.collect()}
    assert expected.items() <= sent.items() and len(sent) <= len(expected) + len(late)
    assert ("Roe, Al", "Available") in {(name, status) for (name, _), status in sent.items()}
