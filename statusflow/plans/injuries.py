"""Injury views and dashboard queries over the append-only raw injury table.

The raw table holds one row per landed report line.  A report run sends its whole
report in one batch, so the rows of a run share one ``EventEnqueuedUtcTime``;
``(PartitionId, seq)`` identifies a message; a message landed twice is two rows,
and its earliest landing stands for it wherever one row per message is chosen.

* ``injured_players_latest``: players whose newest line of the last seven days is
  not ``Available``, stored as a named table on each refresh.
* the *current report* is the newest run; the dashboard list, status counts,
  facet choices and colour labels are computed from it.
* the *keyed* view keeps the newest line per player and game date over the whole
  table, so players that left later reports stay.
* history jobs (daily backfill of the injured view, status counts per run, status
  changes per player) run over every run of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.functions.columns import (
    add_days,
    blank_nulls,
    calendar_date,
    count_color,
    list_color,
    utc_day_start,
)
from statusflow.operators.changes import value_changes
from statusflow.operators.filters import facet_filter, not_contains, trailing_window
from statusflow.operators.latest import (
    ENQUEUE_DATE,
    ENQUEUED,
    PROCESSED,
    distinct_messages,
    first_landing,
    latest_per_key,
    newest_run,
)
from statusflow.operators.summaries import count_by, distinct_values, top_k
from statusflow.schemas import INJURY_RAW_COLUMNS, REPORT_COLUMNS
from statusflow.sinks.store import replace_table
from statusflow.sources.tables import read_table

RAW_TABLE = "injury_reports_raw"
DEFAULT_AS_OF = datetime(2026, 4, 13, 0, 0, 0)
LOOKBACK_DAYS = 7
# Newest first: enqueue time, then message sequence, then partition.
NEWEST_ORDER = [ENQUEUED, "seq", "PartitionId"]
DASHBOARD_COLUMNS = ["PlayerName", "Team", "CurrentStatus", "Reason", "Matchup", "GameDate"]
# Reasons of this kind are left out of the top-reasons tile (compared ignoring case).
EXCLUDED_REASON = "G League"
TOP_REASONS = 3


def landed_order() -> list:
    """Newest first, then the earliest landing among copies of one message, so the
    choice never depends on storage order."""
    return [*NEWEST_ORDER, first_landing()]


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def with_day(raw: DataFrame, columns: Sequence[str]) -> list[str]:
    """``columns`` plus the enqueue-date partition column when the raw table has
    one (a table landed by the streaming job), so date bounds prune partitions."""
    extra = [ENQUEUE_DATE] if ENQUEUE_DATE in raw.columns else []
    return list(dict.fromkeys([*columns, *extra]))


def blank_text(df: DataFrame) -> DataFrame:
    """Report text columns with NULL as ``''``; other columns unchanged."""
    text = [c for c in REPORT_COLUMNS if c in df.columns]
    rest = [F.col(c) for c in df.columns if c not in text]
    return df.select(*blank_nulls(text), *rest)


# --- stored view -----------------------------------------------------------------


def injured_players(raw: DataFrame, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Players whose newest line enqueued after ``as_of`` minus seven days is not
    ``Available``.  The newest line is chosen first and filtered after, so a
    player whose newest line is ``Available`` is absent even if older lines say
    ``Out``.  NULL names form one group; a NULL status is dropped."""
    recent = trailing_window(
        raw.select(*with_day(raw, ["PlayerName", "Team", "CurrentStatus", "Reason",
                                   *NEWEST_ORDER, PROCESSED])),
        ENQUEUED,
        as_of,
        LOOKBACK_DAYS,
    )
    newest = latest_per_key(
        recent, ["PlayerName"], landed_order(), ["Team", "CurrentStatus", "Reason"]
    )
    status = F.col("CurrentStatus")
    return newest.where(status.isNotNull() & (status != "Available"))


def injured_players_latest(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | str = DEFAULT_AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Refresh the stored table ``injured_players_latest`` and return its rows."""
    view = injured_players(read_raw(spark, data_dir), as_of)
    return replace_table(view, spark, "injured_players_latest", location)


INJURED_PLAYERS_LATEST_SQL = """
SELECT PlayerName, Team, CurrentStatus, Reason
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY PlayerName
        ORDER BY EventEnqueuedUtcTime DESC, seq DESC, PartitionId DESC) AS rn
    FROM injury_reports_raw
    WHERE EventEnqueuedUtcTime > TIMESTAMPTZ '2026-04-13 00:00:00+00' - INTERVAL 7 DAY
) AS latest
WHERE rn = 1 AND CurrentStatus IS NOT NULL AND CurrentStatus <> 'Available'
"""


# --- current report (newest run) -------------------------------------------------


def current_report(raw: DataFrame, columns: Sequence[str] = INJURY_RAW_COLUMNS) -> DataFrame:
    """Every line of the most recently enqueued run, one row per message, with
    ``columns`` as stored.  Only those columns (plus the message key) are read
    and carried through the de-duplication."""
    needed = list(dict.fromkeys([*columns, *NEWEST_ORDER, PROCESSED]))
    current = distinct_messages(newest_run(raw.select(*with_day(raw, needed))))
    return current.select(*columns)


def newest_lines(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lines of the newest run, one per message, with ``columns``, the message
    order columns and the landing time; NULL text as ``''``."""
    needed = list(dict.fromkeys([*columns, *NEWEST_ORDER, PROCESSED]))
    return blank_text(current_report(raw, needed))


def latest_injury_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current injury report: every line of the newest run."""
    return current_report(read_raw(spark, data_dir))


LATEST_INJURY_REPORTS_SQL = """
SELECT GameDate, GameTime, Matchup, Team, PlayerName, CurrentStatus, Reason,
       EventProcessedUtcTime, PartitionId, EventEnqueuedUtcTime, seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY PartitionId, seq
                                 ORDER BY EventProcessedUtcTime) AS copy
    FROM injury_reports_raw
    WHERE EventEnqueuedUtcTime = (SELECT max(EventEnqueuedUtcTime) FROM injury_reports_raw)
) AS run
WHERE copy = 1
"""


def injuries_by_game_rows(
    raw: DataFrame,
    team: Sequence[str] | None = None,
    matchup: Sequence[str] | None = None,
    gamedate: Sequence[str] | None = None,
) -> DataFrame:
    current = blank_text(current_report(raw, DASHBOARD_COLUMNS))
    return facet_filter(current, team, matchup, gamedate).select(*DASHBOARD_COLUMNS)


def injuries_by_game(
    spark: SparkSession,
    data_dir: str,
    team: Sequence[str] | None = None,
    matchup: Sequence[str] | None = None,
    gamedate: Sequence[str] | None = None,
) -> DataFrame:
    """Dashboard list: lines of the current report after the team, matchup and
    game-date filters, not reduced per player (Available players stay)."""
    return injuries_by_game_rows(read_raw(spark, data_dir), team, matchup, gamedate)


INJURIES_BY_GAME_SQL = """
WITH run AS (
    SELECT DISTINCT ON (PartitionId, seq) *
    FROM injury_reports_raw
    WHERE EventEnqueuedUtcTime = (SELECT max(EventEnqueuedUtcTime) FROM injury_reports_raw)
)
SELECT coalesce(PlayerName, '') AS PlayerName, coalesce(Team, '') AS Team,
       coalesce(CurrentStatus, '') AS CurrentStatus, coalesce(Reason, '') AS Reason,
       coalesce(Matchup, '') AS Matchup, coalesce(GameDate, '') AS GameDate
FROM run
"""


def text_date_order() -> list:
    """Greatest game date as text first, ties to the greatest seq (then partition,
    then the earliest landing of a message)."""
    return [F.col("GameDate"), F.col("seq"), F.col("PartitionId"), first_landing()]


def one_line_per_player(df: DataFrame, columns: Sequence[str], order=None) -> DataFrame:
    """Per ``PlayerName`` the line chosen by ``order`` (default: greatest game date
    as text, ties to the greatest seq), with ``columns`` of that line."""
    return latest_per_key(df, ["PlayerName"], order or text_date_order(), columns)


def status_counts_of(lines: DataFrame, order=None) -> DataFrame:
    per_player = one_line_per_player(lines, ["CurrentStatus"], order)
    return count_by(per_player, "CurrentStatus").select("Count", "CurrentStatus")


# Columns the count queries read: the player, the facets and the chosen status.
COUNT_COLUMNS = ["PlayerName", "CurrentStatus", "Team", "Matchup", "GameDate"]


def status_counts(
    spark: SparkSession,
    data_dir: str,
    team: Sequence[str] | None = None,
    matchup: Sequence[str] | None = None,
    gamedate: Sequence[str] | None = None,
) -> DataFrame:
    """Players per status in the current report.  Facets act first; then each
    player keeps the line with the greatest game date as text, ties to the
    greatest seq; the kept players are counted per exact status text."""
    current = newest_lines(read_raw(spark, data_dir), COUNT_COLUMNS)
    return status_counts_of(facet_filter(current, team, matchup, gamedate))


STATUS_COUNTS_SQL = """
WITH run AS (
    SELECT DISTINCT ON (PartitionId, seq) *
    FROM injury_reports_raw
    WHERE EventEnqueuedUtcTime = (SELECT max(EventEnqueuedUtcTime) FROM injury_reports_raw)
), blank AS (
    SELECT coalesce(PlayerName, '') AS PlayerName, coalesce(CurrentStatus, '') AS CurrentStatus,
           coalesce(GameDate, '') AS GameDate, seq, PartitionId
    FROM run
), pick AS (
    SELECT *, row_number() OVER (PARTITION BY PlayerName
                                 ORDER BY GameDate DESC, seq DESC, PartitionId DESC) AS rn
    FROM blank
)
SELECT count(*) AS "Count", CurrentStatus FROM pick WHERE rn = 1 GROUP BY CurrentStatus
"""


def status_counts_calendar(
    spark: SparkSession,
    data_dir: str,
    team: Sequence[str] | None = None,
    matchup: Sequence[str] | None = None,
    gamedate: Sequence[str] | None = None,
) -> DataFrame:
    """As :func:`status_counts`, but each player's line is chosen by the game date
    read as a calendar date (``MM/dd/yyyy``); text that is not such a date ranks
    below every date."""
    current = newest_lines(read_raw(spark, data_dir), COUNT_COLUMNS)
    order = [calendar_date(F.col("GameDate")), F.col("seq"), F.col("PartitionId"),
             first_landing()]
    return status_counts_of(facet_filter(current, team, matchup, gamedate), order)


STATUS_COUNTS_CALENDAR_SQL = """
WITH run AS (
    SELECT DISTINCT ON (PartitionId, seq) *
    FROM injury_reports_raw
    WHERE EventEnqueuedUtcTime = (SELECT max(EventEnqueuedUtcTime) FROM injury_reports_raw)
), blank AS (
    SELECT coalesce(PlayerName, '') AS PlayerName, coalesce(CurrentStatus, '') AS CurrentStatus,
           try_strptime(coalesce(GameDate, ''), '%m/%d/%Y') AS d, seq, PartitionId
    FROM run
), pick AS (
    SELECT *, row_number() OVER (PARTITION BY PlayerName
                                 ORDER BY d DESC NULLS LAST, seq DESC, PartitionId DESC) AS rn
    FROM blank
)
SELECT count(*) AS "Count", CurrentStatus FROM pick WHERE rn = 1 GROUP BY CurrentStatus
"""


def top_injury_reasons_of(lines: DataFrame, k: int = TOP_REASONS) -> DataFrame:
    per_player = one_line_per_player(lines, ["Reason"])
    kept = per_player.where(not_contains(F.col("Reason"), EXCLUDED_REASON))
    counts = count_by(kept, "Reason", "Injured Players")
    return top_k(counts, [F.col("Injured Players").desc(), F.col("Reason").asc()], k)


def top_injury_reasons(
    spark: SparkSession,
    data_dir: str,
    team: Sequence[str] | None = None,
    matchup: Sequence[str] | None = None,
    gamedate: Sequence[str] | None = None,
    k: int = TOP_REASONS,
) -> DataFrame:
    """The three commonest reasons among players of the current report.  Facets
    act first, then one line per player, then lines whose reason mentions the
    G League (any case) are left out, so such a player does not fall back to an
    earlier reason.  Ties go to the smaller reason text."""
    current = newest_lines(read_raw(spark, data_dir), [*COUNT_COLUMNS, "Reason"])
    return top_injury_reasons_of(facet_filter(current, team, matchup, gamedate), k)


TOP_INJURY_REASONS_SQL = """
WITH run AS (
    SELECT DISTINCT ON (PartitionId, seq) *
    FROM injury_reports_raw
    WHERE EventEnqueuedUtcTime = (SELECT max(EventEnqueuedUtcTime) FROM injury_reports_raw)
), blank AS (
    SELECT coalesce(PlayerName, '') AS PlayerName, coalesce(Reason, '') AS Reason,
           coalesce(GameDate, '') AS GameDate, seq, PartitionId
    FROM run
), pick AS (
    SELECT *, row_number() OVER (PARTITION BY PlayerName
                                 ORDER BY GameDate DESC, seq DESC, PartitionId DESC) AS rn
    FROM blank
), counts AS (
    SELECT Reason, count(*) AS "Injured Players" FROM pick
    WHERE rn = 1 AND NOT contains(lower(Reason), 'g league')
    GROUP BY Reason
)
SELECT * FROM counts ORDER BY "Injured Players" DESC, Reason ASC LIMIT 3
"""


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choices of the three dashboard filters: distinct ``Team``, ``Matchup`` and
    ``GameDate`` values of the current report, as ``(facet, value)`` rows."""
    columns = ["Team", "Matchup", "GameDate"]
    current = newest_lines(read_raw(spark, data_dir), columns)
    return distinct_values(current.select(*columns), columns)


FACET_OPTIONS_SQL = """
WITH run AS (
    SELECT coalesce(Team, '') AS Team, coalesce(Matchup, '') AS Matchup,
           coalesce(GameDate, '') AS GameDate
    FROM injury_reports_raw
    WHERE EventEnqueuedUtcTime = (SELECT max(EventEnqueuedUtcTime) FROM injury_reports_raw)
)
SELECT DISTINCT 'Team' AS facet, Team AS value FROM run
UNION
SELECT DISTINCT 'Matchup', Matchup FROM run
UNION
SELECT DISTINCT 'GameDate', GameDate FROM run
"""


def injury_list_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour labels of every line of the current report: ``list_color`` for the
    injury list and ``count_color`` for the status-count tile."""
    current = blank_text(current_report(read_raw(spark, data_dir), DASHBOARD_COLUMNS))
    return current.select(
        *DASHBOARD_COLUMNS,
        list_color("CurrentStatus").alias("list_color"),
        count_color("CurrentStatus").alias("count_color"),
    )


INJURY_LIST_LABELS_SQL = """
WITH run AS (
    SELECT DISTINCT ON (PartitionId, seq) *
    FROM injury_reports_raw
    WHERE EventEnqueuedUtcTime = (SELECT max(EventEnqueuedUtcTime) FROM injury_reports_raw)
), blank AS (
    SELECT coalesce(PlayerName, '') AS PlayerName, coalesce(Team, '') AS Team,
           coalesce(CurrentStatus, '') AS CurrentStatus, coalesce(Reason, '') AS Reason,
           coalesce(Matchup, '') AS Matchup, coalesce(GameDate, '') AS GameDate
    FROM run
)
SELECT *,
       CASE WHEN CurrentStatus = 'Out' THEN 'red'
            WHEN CurrentStatus = 'Available' THEN 'green' ELSE 'yellow' END AS list_color,
       CASE WHEN CurrentStatus = 'Out' THEN 'red'
            WHEN CurrentStatus = 'Available' THEN 'green'
            WHEN CurrentStatus = 'Questionable' THEN 'yellow' END AS count_color
FROM blank
"""


# --- keyed view ------------------------------------------------------------------


def keyed_report(raw: DataFrame) -> DataFrame:
    """Newest line per ``(PlayerName, GameDate)`` over the whole table (NULL is its
    own key value); pairs missing from later runs stay."""
    rows = raw.select(*INJURY_RAW_COLUMNS)
    columns = [c for c in INJURY_RAW_COLUMNS if c not in ("PlayerName", "GameDate")]
    picked = latest_per_key(rows, ["PlayerName", "GameDate"], landed_order(), columns)
    return picked.select(*INJURY_RAW_COLUMNS)


def latest_injury_reports_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed current report: the newest line of each player and game date."""
    return keyed_report(read_raw(spark, data_dir))


LATEST_INJURY_REPORTS_KEYED_SQL = """
SELECT GameDate, GameTime, Matchup, Team, PlayerName, CurrentStatus, Reason,
       EventProcessedUtcTime, PartitionId, EventEnqueuedUtcTime, seq
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY PlayerName, GameDate
        ORDER BY EventEnqueuedUtcTime DESC, seq DESC, PartitionId DESC,
                 EventProcessedUtcTime) AS rn
    FROM injury_reports_raw
) AS k
WHERE rn = 1
"""


def blank_keyed_report(raw: DataFrame, columns: Sequence[str] = DASHBOARD_COLUMNS) -> DataFrame:
    """Keyed view after NULL text becomes ``''`` (so a NULL and an empty name are
    one key), with ``columns`` and the message order columns of each chosen line."""
    needed = list(dict.fromkeys([*columns, "PlayerName", "GameDate", *NEWEST_ORDER, PROCESSED]))
    rows = blank_text(raw.select(*needed))
    payload = [c for c in needed if c not in ("PlayerName", "GameDate")]
    return latest_per_key(rows, ["PlayerName", "GameDate"], landed_order(), payload)


def injuries_by_game_keyed(
    spark: SparkSession,
    data_dir: str,
    team: Sequence[str] | None = None,
    matchup: Sequence[str] | None = None,
    gamedate: Sequence[str] | None = None,
) -> DataFrame:
    """Dashboard list over the keyed view: newest line per player and game date,
    then the facet filters."""
    keyed = blank_keyed_report(read_raw(spark, data_dir))
    return facet_filter(keyed, team, matchup, gamedate).select(*DASHBOARD_COLUMNS)


KEYED_BLANK_CTE = """
WITH blank AS (
    SELECT coalesce(PlayerName, '') AS PlayerName, coalesce(Team, '') AS Team,
           coalesce(CurrentStatus, '') AS CurrentStatus, coalesce(Reason, '') AS Reason,
           coalesce(Matchup, '') AS Matchup, coalesce(GameDate, '') AS GameDate,
           EventEnqueuedUtcTime, seq, PartitionId
    FROM injury_reports_raw
), keyed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY PlayerName, GameDate
            ORDER BY EventEnqueuedUtcTime DESC, seq DESC, PartitionId DESC) AS rn
        FROM blank) AS b
    WHERE rn = 1
)
"""

INJURIES_BY_GAME_KEYED_SQL = KEYED_BLANK_CTE + """
SELECT PlayerName, Team, CurrentStatus, Reason, Matchup, GameDate FROM keyed
"""


def status_counts_keyed(
    spark: SparkSession,
    data_dir: str,
    team: Sequence[str] | None = None,
    matchup: Sequence[str] | None = None,
    gamedate: Sequence[str] | None = None,
) -> DataFrame:
    """Players per status over the keyed view: facets first, then each player's
    line with the greatest game date as text, ties to the greatest seq."""
    keyed = blank_keyed_report(read_raw(spark, data_dir), COUNT_COLUMNS)
    return status_counts_of(facet_filter(keyed, team, matchup, gamedate))


STATUS_COUNTS_KEYED_SQL = KEYED_BLANK_CTE + """
, pick AS (
    SELECT PlayerName, CurrentStatus, row_number() OVER (
        PARTITION BY PlayerName ORDER BY GameDate DESC, seq DESC, PartitionId DESC) AS r
    FROM keyed
)
SELECT count(*) AS "Count", CurrentStatus FROM pick WHERE r = 1 GROUP BY CurrentStatus
"""


# --- history over every run ------------------------------------------------------


def run_observations(raw: DataFrame) -> DataFrame:
    """One observation per run and player: the line with the greatest game date
    as text, ties to the greatest seq; NULL text as ``''``.  Columns
    ``run_time, PlayerName, CurrentStatus, Reason, Team, GameDate``."""
    rows = blank_text(
        raw.select("PlayerName", "CurrentStatus", "Reason", "Team", "GameDate",
                   ENQUEUED, "seq", "PartitionId", PROCESSED)
    ).withColumnRenamed(ENQUEUED, "run_time")
    return latest_per_key(
        rows,
        ["run_time", "PlayerName"],
        text_date_order(),
        ["CurrentStatus", "Reason", "Team", "GameDate"],
    )


def status_counts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status-count tile as a time series: players per status for every run."""
    obs = run_observations(read_raw(spark, data_dir))
    return obs.groupBy("run_time", "CurrentStatus").agg(
        F.count(F.lit(1)).alias("Count")
    )


STATUS_COUNTS_HISTORY_SQL = """
WITH blank AS (
    SELECT EventEnqueuedUtcTime AS run_time, coalesce(PlayerName, '') AS PlayerName,
           coalesce(CurrentStatus, '') AS CurrentStatus, coalesce(GameDate, '') AS GameDate,
           seq, PartitionId
    FROM injury_reports_raw
), pick AS (
    SELECT *, row_number() OVER (PARTITION BY run_time, PlayerName
                                 ORDER BY GameDate DESC, seq DESC, PartitionId DESC) AS rn
    FROM blank
)
SELECT run_time, CurrentStatus, count(*) AS "Count" FROM pick WHERE rn = 1
GROUP BY run_time, CurrentStatus
"""


def status_changes(raw: DataFrame) -> DataFrame:
    """Every change of a player's status between consecutive runs that list the
    player; the first observation emits nothing."""
    obs = run_observations(raw)
    changed = value_changes(obs, "PlayerName", "run_time", "CurrentStatus", "previous_status")
    return changed.select(
        "PlayerName", "run_time", "previous_status", "CurrentStatus", "Reason", "Team", "GameDate"
    )


def status_changes_all_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of status changes of every player across all report runs."""
    return status_changes(read_raw(spark, data_dir))


STATUS_CHANGES_ALL_PLAYERS_SQL = """
WITH blank AS (
    SELECT EventEnqueuedUtcTime AS run_time, coalesce(PlayerName, '') AS PlayerName,
           coalesce(CurrentStatus, '') AS CurrentStatus, coalesce(Reason, '') AS Reason,
           coalesce(Team, '') AS Team, coalesce(GameDate, '') AS GameDate, seq, PartitionId
    FROM injury_reports_raw
), obs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_time, PlayerName
                                     ORDER BY GameDate DESC, seq DESC, PartitionId DESC) AS rn
        FROM blank) AS b
    WHERE rn = 1
), seqd AS (
    SELECT *, lag(CurrentStatus) OVER (PARTITION BY PlayerName ORDER BY run_time) AS previous_status
    FROM obs
)
SELECT PlayerName, run_time, previous_status, CurrentStatus, Reason, Team, GameDate
FROM seqd WHERE previous_status IS NOT NULL AND previous_status <> CurrentStatus
"""


def injured_players_by_day(raw: DataFrame) -> DataFrame:
    """The injured-players view as it stood at midnight (UTC) of every day from
    the first enqueue date through the day after the last.

    A line enqueued at ``ts`` is inside the seven-day window of the seven
    midnights ``D`` with ``ts <= D < ts + 7 days``.  Lines are first reduced to the
    newest per player and first such midnight, then each survivor is offered to
    its seven midnights and reduced again, so the work grows with players x days,
    not with lines x days."""
    rows = raw.select("PlayerName", "Team", "CurrentStatus", "Reason", *NEWEST_ORDER, PROCESSED)
    ts = F.col(ENQUEUED)
    day = utc_day_start(ts)
    first_midnight = F.when(ts == day, day).otherwise(add_days(day, 1))
    payload = ["Team", "CurrentStatus", "Reason", *NEWEST_ORDER, PROCESSED]
    per_day = latest_per_key(
        rows.withColumn("as_of", first_midnight), ["PlayerName", "as_of"], landed_order(), payload
    )
    last_day = raw.agg(F.max(ENQUEUED)).scalar()
    last_midnight = add_days(utc_day_start(last_day), 1)
    offered = per_day.withColumn(
        "as_of",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(LOOKBACK_DAYS - 1)),
                lambda k: add_days(F.col("as_of"), k),
            )
        ),
    ).where(F.col("as_of") <= last_midnight)
    newest = latest_per_key(
        offered, ["as_of", "PlayerName"], landed_order(), ["Team", "CurrentStatus", "Reason"]
    )
    status = F.col("CurrentStatus")
    return newest.where(status.isNotNull() & (status != "Available"))


def injured_players_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of the injured-players view at every midnight the table covers."""
    return injured_players_by_day(read_raw(spark, data_dir))


INJURED_PLAYERS_DAILY_SQL = """
WITH days AS (
    SELECT unnest(generate_series(
        date_trunc('day', min(EventEnqueuedUtcTime AT TIME ZONE 'UTC')),
        date_trunc('day', max(EventEnqueuedUtcTime AT TIME ZONE 'UTC')) + INTERVAL 1 DAY,
        INTERVAL 1 DAY)) AS d
    FROM injury_reports_raw
), r AS (
    SELECT *, EventEnqueuedUtcTime AT TIME ZONE 'UTC' AS ts FROM injury_reports_raw
), win AS (
    SELECT d, r.*, row_number() OVER (PARTITION BY d, PlayerName
                                      ORDER BY ts DESC, seq DESC, PartitionId DESC) AS rn
    FROM days JOIN r ON r.ts > d - INTERVAL 7 DAY AND r.ts <= d
)
SELECT timezone('UTC', d) AS as_of, PlayerName, Team, CurrentStatus, Reason
FROM win
WHERE rn = 1 AND CurrentStatus IS NOT NULL AND CurrentStatus <> 'Available'
"""


# --- landing inventory ------------------------------------------------------------


def run_inventory(raw: DataFrame) -> DataFrame:
    """One row per report run landed in the raw table: ``run_time`` (its enqueue
    time), ``rows`` (landed rows, copies counted), ``messages`` (distinct
    ``(PartitionId, seq)``), ``players`` (distinct non-NULL names) and
    ``last_processed`` (the latest landing time, which shows runs landed late or
    landed again)."""
    return raw.groupBy(F.col(ENQUEUED).alias("run_time")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("PartitionId", "seq").alias("messages"),
        F.count_distinct("PlayerName").alias("players"),
        F.max(PROCESSED).alias("last_processed"),
    )


def injury_run_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of the report runs in the raw injury table, for watching the
    landing: repeated deliveries show as rows above messages, late runs as a
    landing time long after the run time."""
    return run_inventory(read_raw(spark, data_dir))


INJURY_RUN_INVENTORY_SQL = """
SELECT EventEnqueuedUtcTime AS run_time, count(*) AS rows,
       count(DISTINCT (PartitionId, seq)) AS messages,
       count(DISTINCT PlayerName) AS players,
       max(EventProcessedUtcTime) AS last_processed
FROM injury_reports_raw
GROUP BY EventEnqueuedUtcTime
"""
