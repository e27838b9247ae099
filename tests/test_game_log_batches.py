"""Keyed fold and incremental merge of game-log change batches, and the season
load that writes a batch.  Small batches are built here; keys include NULL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import new_data_dir, sorted_rows, write_table
from statusflow.operators.upsert import fold_change_batches
from statusflow.plans import stats_api
from statusflow.sinks.journal import newest_record

SCHEMA = "batch_id BIGINT, PLAYER_ID BIGINT, GAME_ID STRING, PTS BIGINT, NOTE STRING"
KEY = ["PLAYER_ID", "GAME_ID"]


def batches(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_later_batch_wins_and_old_keys_stay(spark):
    df = batches(spark, [
        (1, 7, "001", 10, "a"), (1, 8, "002", 5, "b"), (1, None, "003", 1, None),
        (2, 7, "001", 11, None), (2, None, "003", 2, "n"),
        (2, 7, "001", 11, None),  # exact copy in one batch counts once
    ])
    got = sorted_rows(fold_change_batches(df, KEY))
    assert got == sorted_rows(batches(spark, [
        (2, 7, "001", 11, None), (1, 8, "002", 5, "b"), (2, None, "003", 2, "n"),
    ]))


def test_conflicting_rows_in_newest_batch_fail(spark):
    df = batches(spark, [(1, 7, "001", 10, "a"), (2, 7, "001", 11, "x"), (2, 7, "001", 12, "x")])
    with pytest.raises(Exception, match="two different rows"):
        fold_change_batches(df, KEY).collect()
    # a conflict in an older batch is replaced by the newer batch and is harmless
    ok = batches(spark, [(1, 7, "001", 10, "a"), (1, 7, "001", 9, "a"), (2, 7, "001", 11, "x")])
    assert fold_change_batches(ok, KEY).count() == 1


def test_fold_laws(spark):
    df = batches(spark, [(1, 7, "001", 10, "a"), (2, 7, "001", 11, "b"), (1, 8, "002", 3, None)])
    once = sorted_rows(fold_change_batches(df, KEY))
    again = sorted_rows(fold_change_batches(df.unionByName(df.where("batch_id = 2")), KEY))
    shuffled = sorted_rows(fold_change_batches(df.repartition(3).orderBy(F.rand(7)), KEY))
    assert once == again == shuffled


def parts_of(spark, state):
    """The parts of each bucket, by the hash bits that the bucket stands for."""
    record = newest_record(spark, f"{state}/journal")[1]
    return {(b["depth"], b["code"]): set(b["parts"]) for b in record["buckets"]}


def test_season_load_writes_numbered_batches(spark, sf001, tmp_path):
    table = str(tmp_path / "playergamelogs")
    report, rows = stats_api.load_season_batch(spark, sf001, table)
    assert report.status == "success" and report.batch_id == 1 and report.rows == rows.count()
    assert rows.where(F.col("SEASON_YEAR") != "2025-26").count() == 0
    assert rows.select("INGESTED_AT").distinct().collect()[0][0] == "2026-04-13T00:00:00"
    report2, _ = stats_api.load_season_batch(spark, sf001, table)
    assert report2.batch_id == 2
    # a retry with the same number replaces that batch only
    report3, _ = stats_api.load_season_batch(spark, sf001, table, batch_id=2)
    assert report3.batch_id == 2
    stored = spark.read.parquet(table)
    assert stored.where("batch_id = 2").count() == report.rows
    assert stored.count() == 2 * report.rows


def test_season_load_without_rows_writes_nothing(spark, sf001, tmp_path):
    table = str(tmp_path / "empty")
    report, rows = stats_api.load_season_batch(spark, sf001, table, season="1999-00")
    assert report.status == "no_data" and report.rows == 0
    assert not os.path.exists(table)


def test_season_load_rejects_fractional_player_id(spark):
    data_dir = new_data_dir()
    # made-up capture whose player id has a fraction
    body = ('{"resultSets": [{"name": "PlayerGameLogs", "headers": ["SEASON_YEAR", "PLAYER_ID"],'
            ' "rowSet": [["2025-26", "12.5"]]}]}')
    responses = spark.createDataFrame(
        [("playergamelogs", {"Season": "2025-26", "SeasonType": "Regular Season"}, body)],
        "endpoint STRING, params MAP<STRING, STRING>, body STRING",
    ).withColumn("fetched_at", F.current_timestamp())
    write_table(responses, data_dir, "api_responses")
    with pytest.raises(Exception, match="PLAYER_ID"):
        stats_api.load_season_batch(spark, data_dir, os.path.join(data_dir, "out"))
