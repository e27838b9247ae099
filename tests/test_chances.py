"""Chances to play: held-out accuracy, and what may not change them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import new_data_dir, sorted_rows, write_table
from statusflow.plans import chances

TABLES = ["injury_reports_raw", "players", "gamelog_batches"]


def test_chances_beat_the_common_share(spark, sf001):
    got = chances.play_chance(spark, sf001)
    assert got.columns == ["PlayerName", "GameDate", "played", "chance"]
    rows = got.collect()
    assert len({(r.PlayerName, r.GameDate) for r in rows}) == len(rows) > 100
    assert all(0 <= r.chance <= 1 for r in rows)
    raw, players, games = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in TABLES)
    cases = chances.listed_cases(raw, players, games)
    share = cases.where(F.col("day") < F.lit(chances.SPLIT)).agg(F.avg(F.col("played").cast("int"))).first()[0]
    error = sum((r.chance - r.played) ** 2 for r in rows)
    assert error < sum((share - r.played) ** 2 for r in rows)


def test_later_games_do_not_change_chances(spark, sf0001):
    source = new_data_dir()
    raw, players, games = (spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in TABLES)
    late = F.col("GAME_DATE") >= "2026-02-15"
    nobody = F.when(late, F.lit(-1)).otherwise(F.col("PLAYER_ID")).cast("long")
    for name, table in zip(TABLES, (raw, players, games.withColumn("PLAYER_ID", nobody))):
        write_table(table, source, name)
    before, after = chances.play_chance(spark, sf0001), chances.play_chance(spark, source)
    assert sorted_rows(before.drop("played")) == sorted_rows(after.drop("played"))
    assert after.where("played").isEmpty() and not before.where("played").isEmpty()


def test_nothing_to_learn_from(spark, sf0001):
    source = new_data_dir()
    for name in TABLES:
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        write_table(table.where("GAME_DATE > '2026-03'") if name == "gamelog_batches" else table, source, name)
    assert {r.chance for r in chances.play_chance(spark, source).collect()} == {0.5}
