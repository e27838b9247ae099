"""Whole flows over small tables made up for the tests."""

from __future__ import annotations

import json
import os

import duckdb
from pyspark.sql import functions as F

from helpers import injury_rows, sorted_rows, write_table
from statusflow.plans import history
from statusflow.plans.injuries import injured_players, read_raw

HEADERS = ["SEASON_YEAR", "PLAYER_ID", "GAME_ID", "PTS"]


def response(rows, headers=HEADERS) -> str:
    return json.dumps({"resultSets": [{"name": "logs", "headers": headers, "rowSet": rows}]})


def test_spells_end_with_available_or_absent(spark):
    def line(seq, hour, player, status, date="01/02/2026"):
        return (seq, f"2026-01-01T{hour:02}:00:00", player, "T", "M", date, status, None)

    raw = injury_rows(spark, [
        line(1, 1, "A", "Out"), line(2, 2, "A", "Doubtful"), line(3, 3, "A", "Available"), line(4, 4, "A", "Out"),
        line(5, 1, "B", "Out"), line(6, 3, "B", "Out"), line(6, 3, "B", "Out"),
        # the tie goes to the lesser status, here the one that is available
        line(7, 2, "C", "Out"), line(7, 2, "C", "Available"), line(8, 4, None, "Out"),
    ])
    found = history.spells(raw).select("PlayerName", F.hour("first_run"), F.hour("last_run"), "runs", "ongoing")
    assert sorted_rows(found) == [
        ("A", 1, 2, 2, False), ("A", 4, 4, 1, True), ("B", 1, 1, 1, False), ("B", 3, 3, 1, False),
    ]
