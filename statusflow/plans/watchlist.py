"""The watchlist alert rule, evaluated in batch over the raw injury table.

A rule polls the current injury report every 1,800 seconds (polls on the
epoch-aligned grid).  A report run is first seen by the poll at its enqueue time
rounded up to the grid; a poll is evaluated only when it sees a new run, and it
sees only the newest run at or before it.  The run's lines are joined with the
user's watchlist (exact names), each matched player is reduced to one line (the
greatest game date as text, ties to the greatest seq), and an alert is raised
whenever a player's status differs from that player's previous observation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from statusflow.functions.columns import alert_headline, alert_subject, poll_time
from statusflow.operators.changes import value_changes
from statusflow.operators.latest import ENQUEUED, PROCESSED, first_landing, latest_per_key
from statusflow.plans.injuries import blank_text
from statusflow.sinks.store import (
    append_table,
    materialize,
    read_if_exists,
    replace_table,
    table_location,
)
from statusflow.sources.payloads import positional_rows
from statusflow.sources.tables import read_table

WATCHLIST_TABLE = "players_to_track_injuries"
OUTBOX_TABLE = "watchlist_alerts_outbox"
OBSERVED = ["CurrentStatus", "Reason", "Team", "GameDate"]


def load_watchlist(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Replace the stored watchlist with the user's list, row for row (repeats,
    NULLs, ``''`` and spacing kept) and return the stored rows."""
    names = read_table(spark, data_dir, "watchlist").select("PlayerName")
    return replace_table(names, spark, WATCHLIST_TABLE, location)


def import_watchlist(spark: SparkSession, lists: DataFrame, location: str | None = None) -> DataFrame:
    """Replace the stored watchlist with lists saved as JSON rows (``[["name"], ...]`` in
    column ``rows``), such as a table editor exports.  Text of another form adds no names."""
    return replace_table(positional_rows(lists, "rows", ["PlayerName"]), spark, WATCHLIST_TABLE, location)


LOAD_WATCHLIST_SQL = "SELECT PlayerName FROM watchlist"


def watched_names(watchlist: DataFrame) -> DataFrame:
    """Distinct usable watchlist names (NULL and ``''`` dropped) as
    ``PlayerName1``."""
    name = F.col("PlayerName")
    return (
        watchlist.where(name.isNotNull() & (name != ""))
        .select(name.alias("PlayerName1"))
        .distinct()
    )


def poll_snapshots(raw: DataFrame, watchlist: DataFrame) -> DataFrame:
    """What each evaluated poll sees: one row per ``(poll_time, PlayerName)`` of a
    watched player listed in the poll's run."""
    rows = blank_text(
        raw.select("PlayerName", *OBSERVED, ENQUEUED, "seq", "PartitionId", PROCESSED)
    ).withColumn("poll_time", poll_time(F.col(ENQUEUED)))
    # The run each poll sees: the newest enqueue time that rounds up to it.
    seen = rows.groupBy("poll_time").agg(F.max(ENQUEUED).alias(ENQUEUED))
    polled = rows.join(seen, ["poll_time", ENQUEUED], "left_semi")
    matched = polled.join(
        watched_names(watchlist), F.col("PlayerName") == F.col("PlayerName1"), "inner"
    )
    observed = latest_per_key(
        matched,
        ["poll_time", "PlayerName"],
        [F.col("GameDate"), F.col("seq"), F.col("PartitionId"), first_landing()],
        [*OBSERVED, "PlayerName1"],
    )
    return observed.select("poll_time", "PlayerName", *OBSERVED, "PlayerName1")


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "injury_reports_raw"), read_table(
        spark, data_dir, "watchlist"
    )


def watchlist_poll_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current report line of every watched player at each evaluated poll."""
    return poll_snapshots(*read_inputs(spark, data_dir))


SNAPSHOTS_CTE = """
WITH r AS (
    SELECT coalesce(PlayerName, '') AS PlayerName, coalesce(CurrentStatus, '') AS CurrentStatus,
           coalesce(Reason, '') AS Reason, coalesce(Team, '') AS Team,
           coalesce(GameDate, '') AS GameDate, EventEnqueuedUtcTime AS ts, seq, PartitionId,
           to_timestamp(((epoch_us(EventEnqueuedUtcTime) + 1799999999) // 1800000000)
                        * 1800) AS poll_time
    FROM injury_reports_raw
), seen AS (
    SELECT poll_time, max(ts) AS ts FROM r GROUP BY poll_time
), w AS (
    SELECT DISTINCT PlayerName AS PlayerName1 FROM watchlist
    WHERE PlayerName IS NOT NULL AND PlayerName <> ''
), m AS (
    SELECT r.*, w.PlayerName1,
           row_number() OVER (PARTITION BY r.poll_time, r.PlayerName
                              ORDER BY GameDate DESC, seq DESC, PartitionId DESC) AS rn
    FROM r JOIN seen USING (poll_time, ts) JOIN w ON r.PlayerName = w.PlayerName1
), snap AS (
    SELECT poll_time, PlayerName, CurrentStatus, Reason, Team, GameDate, PlayerName1
    FROM m WHERE rn = 1
)
"""

WATCHLIST_POLL_SNAPSHOTS_SQL = SNAPSHOTS_CTE + "SELECT * FROM snap"


def player_states(snapshots: DataFrame) -> DataFrame:
    """Last known state of every observed player (its latest observation)."""
    latest = latest_per_key(
        snapshots.withColumnRenamed("poll_time", "last_poll_time"),
        ["PlayerName"],
        ["last_poll_time"],
        ["last_poll_time", *OBSERVED],
    )
    return latest


def watched_player_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known state of every watched player, as tracked by the alert rule."""
    return player_states(poll_snapshots(*read_inputs(spark, data_dir)))


WATCHED_PLAYER_STATES_SQL = SNAPSHOTS_CTE + """
SELECT PlayerName, poll_time AS last_poll_time, CurrentStatus, Reason, Team, GameDate
FROM (SELECT *, row_number() OVER (PARTITION BY PlayerName ORDER BY poll_time DESC) AS k
      FROM snap) AS s
WHERE k = 1
"""


def status_alerts(snapshots: DataFrame) -> DataFrame:
    """One alert per change of a watched player's status between its consecutive
    observations; changes of reason, team or game date alone raise none."""
    changed = value_changes(snapshots, "PlayerName", "poll_time", "CurrentStatus", "__prev")
    return changed.select(
        "PlayerName",
        "poll_time",
        *OBSERVED,
        alert_subject("PlayerName", "CurrentStatus").alias("subject"),
        alert_headline("PlayerName", "Reason", "CurrentStatus").alias("headline"),
    )


def append_to_outbox(
    spark: SparkSession, alerts: DataFrame, location: str, closed: int | None = None
) -> None:
    """Append alerts not yet in the outbox (unique on ``(PlayerName, poll_time)``),
    so re-running the rule never sends an alert twice.  Polls up to ``closed``
    (microseconds since 1970) are over: they raise no alerts and are not looked up."""
    sent = read_if_exists(spark, location)
    if closed is not None:
        after = F.col("poll_time") > F.timestamp_micros(F.lit(closed))
        alerts, sent = alerts.where(after), sent.where(after) if sent is not None else None
    if sent is not None:
        alerts = alerts.join(sent.select("PlayerName", "poll_time"), ["PlayerName", "poll_time"], "left_anti")
    append_table(alerts, location)


def watchlist_alerts(
    spark: SparkSession, data_dir: str, outbox: str | None = None
) -> DataFrame:
    """Alerts of the watchlist rule; new ones are appended to the outbox table."""
    # computed once: the same rows are appended and returned
    alerts = materialize(status_alerts(poll_snapshots(*read_inputs(spark, data_dir))), spark)
    location = outbox or table_location(spark, OUTBOX_TABLE)
    append_to_outbox(spark, alerts, location)
    return alerts


WATCHLIST_ALERTS_SQL = SNAPSHOTS_CTE + """
, prev AS (
    SELECT *, lag(CurrentStatus) OVER (PARTITION BY PlayerName ORDER BY poll_time) AS p
    FROM snap
)
SELECT PlayerName, poll_time, CurrentStatus, Reason, Team, GameDate,
       PlayerName || ' is ' || CurrentStatus AS subject,
       PlayerName || '''s ' || Reason || ' injury status changed to ' || CurrentStatus AS headline
FROM prev WHERE p IS NOT NULL AND p <> CurrentStatus
"""


@F.pandas_udf(StringType())
def caseless(names: pd.Series) -> pd.Series:
    """Names without case, composed and decomposed accents written alike."""
    apart = names.str.normalize("NFD").str.casefold()
    return apart.str.normalize("NFD")


def written_alike(name: Column) -> Column:
    """``Lee, Ann`` and ``ann  lee`` as the same text: given name first, single spaces."""
    comma = F.instr(name, ",")
    behind = F.substring(name, comma + 1, F.length(name))
    turned = F.when(comma > 0, F.concat(behind, F.lit(" "), F.substring(name, F.lit(1), comma - 1))).otherwise(name)
    return caseless(F.trim(F.regexp_replace(turned, r"\p{IsWhite_Space}+", " ")))


def name_matches(watchlist: DataFrame, reports: DataFrame) -> DataFrame:
    """The report names that each distinct watchlist entry means, whichever way it is spelt;
    one row without a report name for an entry that means none.  Blank names are left out."""

    def names(rows: DataFrame, name: str) -> DataFrame:
        found = rows.select(F.col("PlayerName").alias(name)).where(F.col(name).rlike(r"\P{IsWhite_Space}"))
        return found.distinct().withColumn("alike", written_alike(F.col(name)))

    entries, reported = names(watchlist, "PlayerName"), names(reports, "report_name")
    exact = F.coalesce(F.col("PlayerName") == F.col("report_name"), F.lit(False))
    return entries.join(reported, "alike", "left").select("PlayerName", "report_name", exact.alias("exact"))


def watchlist_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which report names the user's watchlist entries mean, also in another spelling."""
    raw, names = read_inputs(spark, data_dir)
    return name_matches(names, raw)
