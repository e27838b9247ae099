"""The landing zone of change files, its replication, and tables read by shortcut."""

from __future__ import annotations

import os

import pytest

from helpers import new_data_dir, sorted_rows, write_table
from statusflow.plans import replication, watchlist
from statusflow.schemas import GAME_LOG_KEY
from statusflow.sinks.keyed import KeyedTable
from statusflow.sinks.landing_zone import change_files, read_change_files, write_change_files
from statusflow.sources.tables import Shortcut, add_shortcuts

SCHEMA = "batch_id BIGINT, PLAYER_ID BIGINT, GAME_ID STRING, PTS BIGINT, FG_PCT DOUBLE, INGESTED_AT STRING"
ROWS = [
    (3, 7, "1", 10, 0.5, "a"), (3, 7, "1", 10, 0.5, "a"), (3, None, "1", 1, None, "a"), (3, 8, "1", 2, float("nan"), "a"),
    (5, 7, "1", 11, 0.5, "b"), (5, None, "1", 1, None, "b"), (5, 8, "1", 2, float("nan"), "b"), (5, 9, None, 2, None, "b"),
    (6, 7, "1", 1, 0.5, "c"), (6, 7, "1", 2, 0.5, "c"), (6, 10, "1", 2, 0.5, "c"),  # refused
    (12, 7, "1", 11, 0.5, "d"), (12, 10, "1", None, 0.5, "d"),
]
REPORT = [
    (3, 4, 3, 0, 0, False), (5, 4, 1, 1, 2, False), (6, 3, 0, 0, 0, True), (12, 2, 1, 0, 1, False),
]


def text(df):
    """The rows as text, in which NaN equals NaN."""
    return [str(row) for row in sorted_rows(df)]


def test_the_zone_shows_complete_files_only(spark, tmp_path):
    batches = spark.createDataFrame(ROWS, SCHEMA)
    zone = str(tmp_path / "zone")
    write_change_files(batches, zone, GAME_LOG_KEY)
    assert change_files(spark, zone) == [3, 5, 6, 12]
    assert text(read_change_files(spark, zone, [3, 5, 6, 12], batches.schema)) == text(batches)
    with open(f"{zone}/_metadata.json") as f:
        assert f.read() == '{"keyColumns": ["PLAYER_ID", "GAME_ID"]}'
    os.makedirs(f"{zone}/00000000000000000077.parquet")
    for name in ("_00000000000000000078.parquet", "_x.parquet", "notes.txt"):
        open(f"{zone}/{name}", "w").close()
    assert change_files(spark, zone) == [3, 5, 6, 12]
    open(f"{zone}/7.parquet", "w").close()
    with pytest.raises(ValueError, match="7.parquet"):
        change_files(spark, zone)


def test_a_file_that_comes_late_is_an_error(spark, tmp_path):
    batches = spark.createDataFrame(ROWS, SCHEMA)
    zone = str(tmp_path / "zone")
    table = KeyedTable(spark, str(tmp_path / "replica"), batches.schema, GAME_LOG_KEY)
    write_change_files(batches.where("batch_id = 5"), zone, GAME_LOG_KEY)
    replication.replicate(spark, zone, table)
    write_change_files(batches.where("batch_id = 3"), zone, GAME_LOG_KEY)
    with pytest.raises(ValueError, match="came after"):
        replication.replicate(spark, zone, table)


def test_no_batches(spark):
    source = new_data_dir()
    write_table(spark.createDataFrame([], SCHEMA), source, "gamelog_batches")
    assert replication.replicate_landing_zone(spark, source).count() == 0


def test_shortcuts_move_and_leave_their_files(spark, tmp_path):
    for name in ("a", "b"):
        spark.createDataFrame([(name,)], "x string").write.parquet(f"{tmp_path}/{name}")
        add_shortcuts(spark, [Shortcut("somewhere", f"{tmp_path}/{name}")])
        assert spark.table("somewhere").first().x == name
    spark.sql("DROP TABLE somewhere")
    assert spark.read.parquet(f"{tmp_path}/a", f"{tmp_path}/b").count() == 2


def test_entries_find_names_in_other_spellings(spark):
    reported = ["Lee, Ann", "Lee,  ann", "Lee", "Dončić, Luka", "O'Neal, Jr., Jo", None, " ", "Lee, Ann"]
    typed = ["ann lee", "Lee, Ann", " LEE , Ann\t", "luka dončić", "Luka Doncic", "O'NEAL,jr.,  jo", None, "", " ", "ann lee"]
    names = [spark.createDataFrame([(x,) for x in xs], "PlayerName string") for xs in (typed, reported)]
    got = {}
    for r in watchlist.name_matches(*names).collect():
        got.setdefault(r.PlayerName, set()).add((r.report_name, r.exact))
    anns = {("Lee, Ann", False), ("Lee,  ann", False)}
    assert got == {
        "ann lee": anns,
        " LEE , Ann\t": anns,
        "Lee, Ann": {("Lee, Ann", True), ("Lee,  ann", False)},
        "luka dončić": {("Dončić, Luka", False)},
        "Luka Doncic": {(None, False)},
        "O'NEAL,jr.,  jo": {("O'Neal, Jr., Jo", False)},
    }
