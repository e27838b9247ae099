"""What the current injury report means for the coming games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.operators.latest import newest_run
from statusflow.schemas import GAME_LOG_KEY
from statusflow.sources.tables import Shortcut, add_shortcuts, read_table, table_path

GAME = ["GameDate", "Matchup", "Team"]
REPORTS, GAME_LOGS = "injury_reports", "player_game_logs"


def box_scores(batches: DataFrame) -> DataFrame:
    """``PLAYER_ID``, ``GAME_ID``, ``PTS`` and ``TEAM_NAME`` of each player's newest line of a
    game; lines without points are left out."""
    line = F.max(F.struct("batch_id", "PTS", "TEAM_NAME")).alias("line")
    newest = batches.dropna(subset=GAME_LOG_KEY).groupBy(*GAME_LOG_KEY).agg(line)
    return newest.select(*GAME_LOG_KEY, "line.PTS", "line.TEAM_NAME").where("PTS is not null")


def outlook(report: DataFrame, players: DataFrame, batches: DataFrame) -> DataFrame:
    """For each game and team of ``report``: ``players_out``, how many points these score in
    an average game together (``missing_pts``), and how many the team does (``team_pts``)."""
    scores = box_scores(batches)
    means = scores.groupBy(F.col("PLAYER_ID").alias("id")).agg(F.avg("PTS").alias("mean_pts"))
    name = F.concat("last_name", F.lit(", "), "first_name").alias("name")
    known = players.groupBy(name).agg(F.min("id").alias("id")).join(means, "id").select("name", "mean_pts")
    teams = scores.groupBy(F.col("TEAM_NAME").alias("Team")).agg(
        (F.sum("PTS") / F.count_distinct("GAME_ID")).alias("team_pts")
    )
    out = F.when(F.trim("CurrentStatus") == "Out", F.trim("PlayerName"))
    lines = report.select(*GAME, out.alias("name")).distinct()
    games = lines.join(known, "name", "left").groupBy(*GAME).agg(
        F.count("name").alias("players_out"), F.coalesce(F.sum("mean_pts"), F.lit(0.0)).alias("missing_pts")
    )
    return games.join(teams, "Team", "left").select(*GAME, "players_out", "missing_pts", "team_pts")


def game_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is out in each coming game and how much scoring the team misses.  Reports and game
    logs belong to other stores and are read by their names in the catalog."""
    add_shortcuts(
        spark,
        [
            Shortcut(REPORTS, table_path(data_dir, "injury_reports_raw")),
            Shortcut(GAME_LOGS, table_path(data_dir, "gamelog_batches")),
        ],
    )
    report = newest_run(spark.table(REPORTS))
    return outlook(report, read_table(spark, data_dir, "players"), spark.table(GAME_LOGS))


GAME_OUTLOOK_SQL = """
WITH cur AS (
    SELECT * FROM injury_reports_raw
    WHERE EventEnqueuedUtcTime = (SELECT max(EventEnqueuedUtcTime) FROM injury_reports_raw)
), box AS (
    SELECT * FROM (
        SELECT PLAYER_ID, GAME_ID, PTS, TEAM_NAME,
               row_number() OVER (PARTITION BY PLAYER_ID, GAME_ID ORDER BY batch_id DESC,
                   PTS DESC NULLS LAST, TEAM_NAME DESC NULLS LAST) AS k
        FROM gamelog_batches WHERE PLAYER_ID IS NOT NULL AND GAME_ID IS NOT NULL)
    WHERE k = 1 AND PTS IS NOT NULL
), means AS (SELECT PLAYER_ID, avg(PTS) AS pts FROM box GROUP BY PLAYER_ID
), who AS (SELECT last_name || ', ' || first_name AS name, min(id) AS id FROM players GROUP BY name
), team AS (
    SELECT TEAM_NAME, sum(PTS) / count(DISTINCT GAME_ID) AS team_pts FROM box GROUP BY TEAM_NAME
), gone AS (
    SELECT DISTINCT GameDate, Matchup, Team,
           CASE WHEN trim(CurrentStatus) = 'Out' THEN trim(PlayerName) END AS name FROM cur
)
SELECT GameDate, Matchup, Team, count(gone.name) AS players_out,
       coalesce(sum(means.pts), 0) AS missing_pts, any_value(team_pts) AS team_pts
FROM gone LEFT JOIN who ON who.name = gone.name LEFT JOIN means ON means.PLAYER_ID = who.id
LEFT JOIN team ON team.TEAM_NAME = gone.Team
GROUP BY GameDate, Matchup, Team
"""
