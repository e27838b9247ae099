"""Histories of players over all report runs: injury spells, and who played after all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statusflow.functions.columns import calendar_date, descending_text
from statusflow.operators.latest import ENQUEUED, latest_per_key
from statusflow.plans.gamelogs import read_batches
from statusflow.plans.injuries import blank_text, read_raw
from statusflow.sources.tables import read_table


def spells(raw: DataFrame) -> DataFrame:
    """Each player's longest series of successive runs that list them as anything but
    ``Available``.  A run that lists them as ``Available``, without a status or not at all
    ends a spell.  Several lines of a player in one run count as the one of the greatest game
    date (as text), then of the greatest ``seq``."""
    rows = blank_text(raw.select("PlayerName", "GameDate", "CurrentStatus", ENQUEUED, "seq"))
    # the only window over the whole table: it has one row per report run
    runs = rows.select(ENQUEUED).distinct().withColumn(
        "run", F.row_number().over(Window.orderBy(ENQUEUED))
    )
    observed = latest_per_key(
        rows.where(F.col("PlayerName") != ""),
        ["PlayerName", ENQUEUED],
        ["GameDate", "seq", descending_text("CurrentStatus")],
        ["CurrentStatus"],
    )
    injured = observed.where(~F.col("CurrentStatus").isin("", "Available")).join(runs, ENQUEUED)
    # the run's number less the player's own count stays the same throughout a spell
    own = F.row_number().over(Window.partitionBy("PlayerName").orderBy("run"))
    return (
        injured.withColumn("spell", F.col("run") - own)
        .groupBy("PlayerName", "spell")
        .agg(
            F.min(ENQUEUED).alias("first_run"),
            F.max(ENQUEUED).alias("last_run"),
            F.count(F.lit(1)).alias("runs"),
        )
        .withColumn("ongoing", F.col("last_run") == raw.agg(F.max(ENQUEUED)).scalar())
        .drop("spell")
    )


def injury_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which report run to which each player was listed without being available."""
    return spells(read_raw(spark, data_dir))


INJURY_SPELLS_SQL = """
WITH runs AS (
    SELECT ts, row_number() OVER (ORDER BY ts) AS run
    FROM (SELECT DISTINCT EventEnqueuedUtcTime AS ts FROM injury_reports_raw) AS t
), lines AS (
    SELECT EventEnqueuedUtcTime AS ts, PlayerName, coalesce(CurrentStatus, '') AS status,
           row_number() OVER (
               PARTITION BY EventEnqueuedUtcTime, PlayerName
               ORDER BY coalesce(GameDate, '') DESC, seq DESC, coalesce(CurrentStatus, '')) AS rn
    FROM injury_reports_raw WHERE PlayerName <> ''
), injured AS (
    SELECT PlayerName, ts,
           run - row_number() OVER (PARTITION BY PlayerName ORDER BY run) AS spell
    FROM lines JOIN runs USING (ts)
    WHERE rn = 1 AND status NOT IN ('', 'Available')
)
SELECT PlayerName, min(ts) AS first_run, max(ts) AS last_run, count(*) AS runs,
       max(ts) = (SELECT max(ts) FROM runs) AS ongoing
FROM injured GROUP BY PlayerName, spell
"""


def report_day() -> Column:
    """The day that ``GameDate`` (MM/dd/yyyy) names, or NULL."""
    return F.when(
        F.col("GameDate").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), calendar_date("GameDate")
    )


def game_day() -> Column:
    """The day of a game log's ``GAME_DATE``, or NULL."""
    return F.when(
        F.col("GAME_DATE").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00$"),
        F.substring("GAME_DATE", 1, 10).try_cast("date"),
    )


def known_names(players: DataFrame) -> DataFrame:
    """``id`` and ``PlayerName`` as reports write it, ``Last, First``."""
    return players.select(
        "id", F.concat("last_name", F.lit(", "), "first_name").alias("PlayerName")
    )


def played_days(players: DataFrame, games: DataFrame) -> DataFrame:
    """``PlayerName`` and ``day`` of every game day with a line of a player of that name."""
    days = games.select(F.col("PLAYER_ID").alias("id"), game_day().alias("day")).distinct()
    played = known_names(players).join(days, "id").select("PlayerName", "day").distinct()
    return played.withColumn("played", F.lit(1))


def listed_and_played(raw: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """Per last reported status: the games for which known players were listed, and how many
    of those they played.  Games after the newest game log are left out.  A report names a
    player as ``Last, First``; where players share a name, any of them may have played."""
    last = latest_per_key(
        raw,
        ["PlayerName", "GameDate"],
        # a missing status comes before all others
        [ENQUEUED, "seq", F.coalesce(descending_text("CurrentStatus"), F.lit("H"))],
        ["CurrentStatus"],
    )
    listed = (
        last.withColumn("day", report_day())
        .where(F.col("day") <= games.agg(F.max(game_day())).scalar())
        .join(known_names(players), "PlayerName", "left_semi")
        .join(played_days(players, games), ["PlayerName", "day"], "left")
    )
    return (
        listed.groupBy("CurrentStatus")
        .agg(F.count(F.lit(1)).alias("listed"), F.count("played").alias("played"))
        .withColumn("play_rate", F.col("played") / F.col("listed"))
    )


def played_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often players of each last reported status played after all."""
    return listed_and_played(
        read_raw(spark, data_dir),
        read_table(spark, data_dir, "players"),
        read_batches(spark, data_dir),
    )


PLAYED_BY_STATUS_SQL = r"""
WITH last AS (
    SELECT PlayerName, GameDate, CurrentStatus, row_number() OVER (
        PARTITION BY PlayerName, GameDate
        ORDER BY EventEnqueuedUtcTime DESC, seq DESC, CurrentStatus NULLS FIRST) AS rn
    FROM injury_reports_raw
), games AS (
    SELECT DISTINCT PLAYER_ID AS id, try_cast(GAME_DATE[:10] AS DATE) AS day
    FROM gamelog_batches WHERE regexp_full_match(GAME_DATE, '\d{4}-\d{2}-\d{2}T00:00:00')
), listed AS (
    SELECT CurrentStatus, PlayerName, try_strptime(GameDate, '%m/%d/%Y')::DATE AS day
    FROM last WHERE rn = 1 AND regexp_full_match(GameDate, '\d{2}/\d{2}/\d{4}')
), known AS (
    SELECT CurrentStatus, EXISTS (
        SELECT 1 FROM players AS p JOIN games AS g ON g.id = p.id
        WHERE p.last_name || ', ' || p.first_name = l.PlayerName AND g.day = l.day) AS played
    FROM listed AS l
    WHERE day <= (SELECT max(day) FROM games)
      AND PlayerName IN (SELECT last_name || ', ' || first_name FROM players)
)
SELECT CurrentStatus, count(*) AS listed, count(*) FILTER (played) AS played,
       count(*) FILTER (played) / count(*) AS play_rate
FROM known GROUP BY CurrentStatus
"""
