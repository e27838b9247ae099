"""Hand-checked cases for the injury views, the dashboard queries and the alert
rule.  The report rows below are invented for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import injury_rows, new_data_dir, sorted_rows, write_table
from statusflow.plans import injuries, watchlist
from statusflow.sinks.store import current_table

AS_OF = "2026-01-01 12:00:00"

# (seq, enqueued, player, team, matchup, game date, status, reason)
ROWS = [
    (1, "2025-12-25 12:00:00", "Edge", "Owls", "OWL-FOX", "12/25/2025", "Out", "Hip"),
    (2, "2025-12-31 10:00:00", "Ames", "Owls", "OWL-FOX", "12/31/2025", "Questionable", "Knee"),
    (3, "2025-12-31 10:00:00", "Bell", "Foxes", "OWL-FOX", "12/31/2025", "Out", "Ankle"),
    (4, "2025-12-31 10:00:00", "Gone", "Foxes", "OWL-FOX", "12/31/2025", "Out", "Back"),
    (5, "2025-12-31 11:00:00", "Ames", "Owls", "OWL-FOX", "12/31/2025", "Out", "Knee"),
    (6, "2025-12-31 11:00:00", "Bell", "Foxes", "OWL-FOX", "12/31/2025", "Available", "Ankle"),
    (7, "2025-12-31 11:00:00", "O'Day", "Owls", "OWL-FOX", "12/31/2025", "Out", "Knee"),
    (8, "2025-12-31 11:00:00", "O'Day", "Owls", "ELK-OWL", "01/01/2026", "Probable", "Knee"),
    (9, "2025-12-31 11:00:00", "Žarić", "Elks", "ELK-OWL", "01/01/2026", "Out", "g league"),
    (10, "2025-12-31 11:00:00", None, "Bears", "BEA-YAK", "01/01/2026", None, "Pending"),
]


@pytest.fixture(scope="module")
def golden_dir(spark):
    data_dir = new_data_dir()
    raw = injury_rows(spark, ROWS)
    # a message landed twice counts once
    write_table(raw.unionByName(raw.where(F.col("seq") == 5)), data_dir, "injury_reports_raw")
    names = ["Ames", "Bell", "Bell", "Gone", "O'Day", "Nobody", None, ""]
    write_table(spark.createDataFrame([(n,) for n in names], "PlayerName STRING"),
                data_dir, "watchlist")
    return data_dir


def seqs(df):
    return sorted(r["seq"] for r in df.select("seq").collect())


def counts(df):
    return sorted((r["CurrentStatus"], r["Count"]) for r in df.collect())


def test_injured_players_latest(spark, golden_dir):
    out = injuries.injured_players(injuries.read_raw(spark, golden_dir), AS_OF)
    assert sorted_rows(out) == sorted_rows(
        spark.createDataFrame(
            [("Gone", "Foxes", "Out", "Back"), ("Ames", "Owls", "Out", "Knee"),
             ("O'Day", "Owls", "Probable", "Knee"), ("Žarić", "Elks", "Out", "g league")],
            "PlayerName STRING, Team STRING, CurrentStatus STRING, Reason STRING",
        )
    )


def test_injured_players_latest_is_stored(spark, golden_dir, tmp_path):
    location = str(tmp_path / "injured")
    stored = injuries.injured_players_latest(spark, golden_dir, AS_OF, location)
    assert stored.count() == 4
    assert current_table(spark, location).count() == 4


def test_current_report_and_list(spark, golden_dir):
    assert seqs(injuries.latest_injury_reports(spark, golden_dir)) == [5, 6, 7, 8, 9, 10]
    rows = injuries.injuries_by_game(spark, golden_dir).collect()
    assert len(rows) == 6
    assert ("", "Bears", "", "Pending", "BEA-YAK", "01/01/2026") in [tuple(r) for r in rows]


def test_keyed_view_keeps_players_who_left(spark, golden_dir):
    keyed = injuries.latest_injury_reports_keyed(spark, golden_dir)
    assert seqs(keyed) == [1, 4, 5, 6, 7, 8, 9, 10]


def test_status_counts(spark, golden_dir):
    assert counts(injuries.status_counts(spark, golden_dir)) == [
        ("", 1), ("Available", 1), ("Out", 3)
    ]
    assert counts(injuries.status_counts_calendar(spark, golden_dir)) == [
        ("", 1), ("Available", 1), ("Out", 2), ("Probable", 1)
    ]
    assert counts(injuries.status_counts(spark, golden_dir, gamedate=["01/01/2026"])) == [
        ("", 1), ("Out", 1), ("Probable", 1)
    ]


def test_facets_none_and_empty(spark, golden_dir):
    assert injuries.injuries_by_game(spark, golden_dir, team=None).count() == 6
    assert injuries.injuries_by_game(spark, golden_dir, team=[]).count() == 0
    assert injuries.injuries_by_game(spark, golden_dir, team=["owls"]).count() == 0
    assert injuries.injuries_by_game(spark, golden_dir, team=["Owls"]).count() == 3


def test_top_injury_reasons_in_order(spark, golden_dir):
    top = injuries.top_injury_reasons(spark, golden_dir).collect()
    assert [(r["Reason"], r["Injured Players"]) for r in top] == [
        ("Knee", 2), ("Ankle", 1), ("Pending", 1)
    ]


def test_facet_options(spark, golden_dir):
    opts = injuries.facet_options(spark, golden_dir).groupBy("facet").count().collect()
    assert {r["facet"]: r["count"] for r in opts} == {"Team": 4, "Matchup": 3, "GameDate": 2}


def test_labels(spark, golden_dir):
    labels = {
        (r["PlayerName"], r["Matchup"]): (r["list_color"], r["count_color"])
        for r in injuries.injury_list_labels(spark, golden_dir).collect()
    }
    assert labels[("Ames", "OWL-FOX")] == ("red", "red")
    assert labels[("Bell", "OWL-FOX")] == ("green", "green")
    assert labels[("O'Day", "ELK-OWL")] == ("yellow", None)


def test_watchlist_alerts(spark, golden_dir, tmp_path):
    alerts = watchlist.watchlist_alerts(spark, golden_dir, str(tmp_path / "outbox")).collect()
    got = sorted((r["subject"], str(r["poll_time"])) for r in alerts)
    assert got == [("Ames is Out", "2025-12-31 11:00:00"), ("Bell is Available", "2025-12-31 11:00:00")]
    headline = [r["headline"] for r in alerts if r["PlayerName"] == "Ames"][0]
    assert headline == "Ames's Knee injury status changed to Out"
    # running the rule again sends nothing twice
    watchlist.watchlist_alerts(spark, golden_dir, str(tmp_path / "outbox"))
    assert spark.read.parquet(str(tmp_path / "outbox")).count() == 2


def test_watched_player_states(spark, golden_dir):
    states = {r["PlayerName"]: r["CurrentStatus"]
              for r in watchlist.watched_player_states(spark, golden_dir).collect()}
    # Gone left the 11:00 report and keeps its last state
    assert states == {"Ames": "Out", "Bell": "Available", "Gone": "Out", "O'Day": "Out"}


def test_daily_backfill_matches_point_query(spark, golden_dir):
    raw = injuries.read_raw(spark, golden_dir)
    daily = injuries.injured_players_by_day(raw)
    days = [r[0] for r in daily.select("as_of").distinct().collect()]
    assert days
    for day in days:
        at_day = daily.where(F.col("as_of") == F.lit(day)).drop("as_of")
        # the point query has no upper bound; restrict it to rows up to the day
        bounded = injuries.injured_players(
            raw.where(F.col("EventEnqueuedUtcTime") <= F.lit(day)), day.isoformat(sep=" ")
        )
        assert sorted_rows(at_day) == sorted_rows(bounded)


def test_keyed_list_keeps_players_who_left(spark, golden_dir):
    rows = injuries.injuries_by_game_keyed(spark, golden_dir).collect()
    names = sorted((r["PlayerName"], r["GameDate"]) for r in rows)
    # rows 5-10 of the newest run plus Edge (row 1) and Gone (row 4)
    assert ("Edge", "12/25/2025") in names and ("Gone", "12/31/2025") in names
    assert len(rows) == 8


def alerts_for(spark, rows, names=("Ames",)):
    data_dir = new_data_dir()
    write_table(injury_rows(spark, rows), data_dir, "injury_reports_raw")
    write_table(spark.createDataFrame([(n,) for n in names], "PlayerName STRING"),
                data_dir, "watchlist")
    snaps = watchlist.watchlist_poll_snapshots(spark, data_dir)
    return watchlist.status_alerts(snaps).collect()


def test_change_undone_within_one_poll_is_not_seen(spark):
    # made-up runs: Out at 10:00, then Available at 10:40 and Out again at 10:50,
    # the last two seen by the same 11:00 poll
    rows = [
        (1, "2025-12-31 10:00:00", "Ames", "Owls", "OWL-FOX", "12/31/2025", "Out", "Knee"),
        (2, "2025-12-31 10:40:00", "Ames", "Owls", "OWL-FOX", "12/31/2025", "Available", "Knee"),
        (3, "2025-12-31 10:50:00", "Ames", "Owls", "OWL-FOX", "12/31/2025", "Out", "Knee"),
    ]
    assert alerts_for(spark, rows) == []
    # spread over three polls the same runs give two alerts
    spread = [
        (1, "2025-12-31 10:00:00", "Ames", "Owls", "OWL-FOX", "12/31/2025", "Out", "Knee"),
        (2, "2025-12-31 11:10:00", "Ames", "Owls", "OWL-FOX", "12/31/2025", "Available", "Knee"),
        (3, "2025-12-31 12:10:00", "Ames", "Owls", "OWL-FOX", "12/31/2025", "Out", "Knee"),
    ]
    assert [r["subject"] for r in sorted(alerts_for(spark, spread), key=lambda r: r["poll_time"])] == [
        "Ames is Available", "Ames is Out"
    ]


def test_reason_change_and_replayed_poll_raise_nothing(spark):
    # made-up runs: only the reason changes, and one run is landed twice
    rows = [
        (1, "2025-12-31 10:00:00", "Ames", "Owls", "OWL-FOX", "12/31/2025", "Out", "Knee"),
        (2, "2025-12-31 11:00:00", "Ames", "Owls", "OWL-FOX", "12/31/2025", "Out", "Ankle"),
        (2, "2025-12-31 11:00:00", "Ames", "Owls", "OWL-FOX", "12/31/2025", "Out", "Ankle"),
    ]
    assert alerts_for(spark, rows) == []
