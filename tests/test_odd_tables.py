"""The jobs on the small tables with NULLs, repeated rows, repeated keys and copies
of one message that differ: every job runs, and the laws of its result hold."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from statusflow.plans import catalog, injuries, news, watchlist
from statusflow.streaming import alerts


@pytest.fixture(scope="module")
def odd(odd_dir):
    return odd_dir


def raw(spark, odd):
    return spark.read.parquet(os.path.join(odd, "injury_reports_raw.parquet"))


def test_current_report_laws(spark, odd):
    current = injuries.latest_injury_reports(spark, odd)
    assert current.select("EventEnqueuedUtcTime").distinct().count() == 1
    assert current.select("PartitionId", "seq").distinct().count() == current.count()
    newest = raw(spark, odd).agg(F.max("EventEnqueuedUtcTime")).first()[0]
    assert current.first()["EventEnqueuedUtcTime"] == newest


def test_count_laws(spark, odd):
    lines = injuries.newest_lines(raw(spark, odd), injuries.COUNT_COLUMNS)
    players = lines.select("PlayerName").distinct().count()
    for job in (injuries.status_counts, injuries.status_counts_calendar):
        assert job(spark, odd).agg(F.sum("Count")).first()[0] == players
    keyed_players = injuries.blank_keyed_report(raw(spark, odd)).select("PlayerName").distinct().count()
    assert injuries.status_counts_keyed(spark, odd).agg(F.sum("Count")).first()[0] == keyed_players


def test_history_laws(spark, odd):
    history = injuries.status_counts_history(spark, odd)
    per_run = history.groupBy("run_time").agg(F.sum("Count").alias("n"))
    blank = raw(spark, odd).select(
        F.col("EventEnqueuedUtcTime").alias("run_time"),
        F.coalesce("PlayerName", F.lit("")).alias("PlayerName"),
    )
    players = blank.groupBy("run_time").agg(F.countDistinct("PlayerName").alias("n"))
    assert per_run.exceptAll(players).count() == 0 and players.exceptAll(per_run).count() == 0
    changes = injuries.status_changes_all_players(spark, odd)
    assert changes.where(F.col("previous_status") == F.col("CurrentStatus")).count() == 0


def test_facets_come_from_the_newest_run(spark, odd):
    options = injuries.facet_options(spark, odd)
    current = injuries.injuries_by_game(spark, odd)
    for facet in ("Team", "Matchup", "GameDate"):
        values = {r[0] for r in options.where(F.col("facet") == facet).select("value").collect()}
        assert values == {r[0] for r in current.select(facet).distinct().collect()}


def test_news_laws(spark, odd):
    current = news.latest_news(spark, odd)
    assert current.select("PartitionId", "seq").distinct().count() == current.count()
    tops = news.read_raw(spark, odd).groupBy("source").agg(F.max("EventEnqueuedUtcTime").alias("t"))
    joined = current.join(tops, current.source.eqNullSafe(tops.source))
    assert joined.where(F.col("EventEnqueuedUtcTime") != F.col("t")).count() == 0
    assert news.news_list(spark, odd).count() == current.count()
    keyed = news.latest_news_keyed(spark, odd)
    assert keyed.select("url").distinct().count() == keyed.count()
    assert keyed.where(F.col("url").isNull()).count() == 0


def test_watchlist_laws(spark, odd, tmp_path):
    snaps = watchlist.watchlist_poll_snapshots(spark, odd)
    assert snaps.where(F.col("PlayerName") != F.col("PlayerName1")).count() == 0
    assert snaps.select("poll_time", "PlayerName").distinct().count() == snaps.count()
    micros = F.unix_micros("poll_time")
    assert snaps.where(F.pmod(micros, F.lit(1_800_000_000)) != 0).count() == 0
    states = watchlist.watched_player_states(spark, odd)
    assert states.count() == snaps.select("PlayerName").distinct().count()
    batch = watchlist.watchlist_alerts(spark, odd, str(tmp_path / "outbox"))
    assert batch.where(~F.col("subject").startswith(F.col("PlayerName"))).count() == 0
    stream = alerts.watchlist_alerts_stream(spark, odd, str(tmp_path / "stream"))
    subject = F.concat(F.col("PlayerName"), F.lit(" is "), F.col("CurrentStatus"))
    assert stream.where(F.col("subject") != subject).count() == 0
    watched = {r[0] for r in snaps.select("PlayerName").distinct().collect()}
    assert {r[0] for r in stream.select("PlayerName").distinct().collect()} <= watched
    assert stream.select("PlayerName", "poll_time").distinct().count() == stream.count()
    loaded = watchlist.load_watchlist(spark, odd, str(tmp_path / "watch"))
    assert loaded.count() == spark.read.parquet(os.path.join(odd, "watchlist.parquet")).count()
