"""How likely a player in the injury report is to take part in the game.

The chance is the share of earlier cases that played: among those with the same status and
kind of reason in the last report of the game day.  Rare kinds lean on all cases of the
status, and rare statuses on all cases, so a few of them never give certainty.  A player who
took part more or less often than that in earlier games gets a chance to match.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.operators.latest import ENQUEUED, latest_per_key
from statusflow.plans.gamelogs import read_batches
from statusflow.plans.history import game_day, known_names, played_days, report_day
from statusflow.plans.injuries import read_raw
from statusflow.sources.tables import read_table

SPLIT = date(2026, 2, 15)
#: How many cases of the wider group count towards a narrower one.
LEANING = 10.0


def listed_cases(raw: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """``PlayerName``, ``GameDate`` and ``day`` of every game that a known player was listed
    for, ``played``, and the ``status`` and ``kind`` of reason in the last line that was sent
    by the end of that day (``''`` without one)."""
    day = report_day()
    in_time = F.col(ENQUEUED) < F.date_add(day, 1).cast("timestamp_ntz").cast("string").cast("timestamp")
    lines = raw.where(day.isNotNull()).withColumn("in_time", F.coalesce(in_time, F.lit(False)))
    # lines that came too late tell that there is a case, and nothing else
    last = latest_per_key(
        lines,
        ["PlayerName", "GameDate"],
        ["in_time", ENQUEUED, "seq", "PartitionId", F.coalesce("CurrentStatus", F.lit("")), F.coalesce("Reason", F.lit(""))],
        ["in_time", "CurrentStatus", "Reason"],
    )
    text = lambda value: F.when(F.col("in_time"), F.lower(F.trim(F.coalesce(value, F.lit(""))))).otherwise("")
    return (
        last.withColumn("day", day)
        .join(known_names(players), "PlayerName", "left_semi")
        .join(played_days(players, games), ["PlayerName", "day"], "left")
        .select(
            "PlayerName", "GameDate", "day", F.col("played").isNotNull().alias("played"),
            text(F.col("CurrentStatus")).alias("status"),
            text(F.substring_index("Reason", " - ", 1)).alias("kind"),
        )
    )


def leaning(wider: Column) -> Column:
    """Share of a group's cases that played, with ``wider``, the share of the group around it,
    counted as :data:`LEANING` further cases."""
    return (F.sum("n_played") + LEANING * wider) / (F.sum("n") + LEANING)


def chances(cases: DataFrame, learnt: DataFrame) -> DataFrame:
    """``cases`` with their ``chance`` to play, by what became of the ``learnt`` ones."""
    every = F.coalesce(learnt.agg(F.avg(F.col("played").cast("int"))).scalar(), F.lit(0.5))
    # counted before anything meets: most cases share one status
    counts = learnt.groupBy("status", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("played").alias("n_played")
    )
    by_status = counts.groupBy("status").agg(leaning(every).alias("of_status"))
    by_kind = counts.join(by_status, "status").groupBy("status", "kind").agg(leaning(F.first("of_status")).alias("of_kind"))
    expected = learnt.join(by_kind, ["status", "kind"])
    own = (F.sum(F.col("played").cast("int")) + LEANING) / (F.sum("of_kind") + LEANING)
    by_player = expected.groupBy("PlayerName").agg(own.alias("own"))
    chance = F.coalesce("of_kind", "of_status", every) * F.coalesce("own", F.lit(1.0))
    return (
        cases.join(by_kind, ["status", "kind"], "left")
        .join(by_status, "status", "left")
        .join(by_player, "PlayerName", "left")
        .withColumn("chance", F.least(chance, F.lit(1.0)))
    )


def play_chance(spark: SparkSession, data_dir: str, split: date = SPLIT) -> DataFrame:
    """``PlayerName``, ``GameDate``, ``played`` and ``chance`` for every game from ``split`` on
    that a known player was listed for, learnt from the games before it."""
    games = read_batches(spark, data_dir)
    cases = listed_cases(read_raw(spark, data_dir), read_table(spark, data_dir, "players"), games)
    last = games.agg(F.max(game_day())).scalar()
    # game logs of later days must not change what is learnt, also not how far it reaches
    last_learnt = games.where(game_day() < F.lit(split)).agg(F.max(game_day())).scalar()
    asked = cases.where((F.col("day") >= F.lit(split)) & (F.col("day") <= last))
    learnt = cases.where((F.col("day") < F.lit(split)) & (F.col("day") <= last_learnt))
    return chances(asked, learnt).select("PlayerName", "GameDate", "played", "chance")
