"""Typed tables from captured stats-API responses.

The ``api_responses`` table holds one row per captured request: the endpoint, its
parameters, the fetch time and the raw body.  Usable bodies are JSON envelopes
with ``resultSets``; each set announces ``headers`` and carries positional
``rowSet`` arrays.  Error messages and HTML bodies give no rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.functions.columns import iso_text, plain_timestamp_text
from statusflow.schemas import (
    CAREER_COLUMNS,
    GAME_LOG_COLUMNS,
    PLAYER_GAME_LOG_COLUMNS,
    ROSTER_COLUMNS,
)
from statusflow.sinks.store import (
    export_csv,
    materialize,
    read_if_exists,
    table_location,
    write_change_batch,
)
from statusflow.sources.payloads import result_set_headers, result_set_rows
from statusflow.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_SEASON = "2025-26"
REGULAR_SEASON = "Regular Season"
DEFAULT_AS_OF = datetime(2026, 4, 13, 0, 0, 0)
BATCH_TABLE = "playergamelogs"


def captures(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    """Captured responses of one endpoint."""
    return read_table(spark, data_dir, "api_responses").where(F.col("endpoint") == endpoint)


def game_logs_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every captured multi-player game-log response, typed; no
    season filter and no de-duplication."""
    return result_set_rows(captures(spark, data_dir, "playergamelogs"), GAME_LOG_COLUMNS)


def player_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-player season game logs from every captured response, for any
    number of players; repeated captures stay repeated."""
    return result_set_rows(captures(spark, data_dir, "playergamelog"), PLAYER_GAME_LOG_COLUMNS)


def career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season career totals as fetched (first result set only; the career
    total set is ignored and nothing is summed)."""
    return result_set_rows(captures(spark, data_dir, "playercareerstats"), CAREER_COLUMNS)


def season_captures(spark: SparkSession, data_dir: str, season: str) -> DataFrame:
    return captures(spark, data_dir, "commonallplayers").where(
        F.col("params")["Season"] == season
    )


def season_roster(spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON) -> DataFrame:
    """Players of a league season from captured all-players responses."""
    return result_set_rows(season_captures(spark, data_dir, season), ROSTER_COLUMNS)


def season_roster_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column list announced by each captured all-players response."""
    return result_set_headers(captures(spark, data_dir, "commonallplayers"))


def export_player_game_logs_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the single-player game logs as CSV (header row, no index column,
    every value as text) to ``folder``, replacing its content, and return the
    files read back with their header."""
    rows = player_game_log(spark, data_dir)
    text = rows.select(
        plain_timestamp_text("fetched_at").alias("fetched_at"),
        *[F.col(c).cast("string").alias(c) for c in rows.columns if c != "fetched_at"],
    )
    target = folder or table_location(spark, "player_game_logs_csv")
    export_csv(text, target)
    schema = ", ".join(f"`{c}` STRING" for c in text.columns)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        # no field can be this, so a quoted empty field stays apart from NULL
        .option("nullValue", "\0")
        .csv(target)
    )


# --- season load as a numbered change batch ---------------------------------------------


@dataclass
class LoadReport:
    status: str
    season: str
    rows: int
    batch_id: int | None


def season_game_logs(
    responses: DataFrame,
    season: str = DEFAULT_SEASON,
    player_id: int | str | None = None,
    as_of: datetime | str = DEFAULT_AS_OF,
    season_type: str = REGULAR_SEASON,
) -> DataFrame:
    """Game logs of ``season`` and ``season_type`` (optionally one player) from
    the newest capture of each distinct request, stamped with ``INGESTED_AT``.
    Rows of another season inside a response are dropped.  A fractional or
    non-numeric ``PLAYER_ID`` fails the job."""
    params = F.col("params")
    wanted = (
        (F.col("endpoint") == "playergamelogs")
        & (params["Season"] == season)
        & (params["SeasonType"] == season_type)
    )
    if player_id is not None:
        wanted = wanted & (params["PlayerID"] == str(player_id))
    selected = responses.where(wanted).withColumn(
        "__request", F.array_sort(F.map_entries(params))
    )
    # found without the bodies, which are large
    tops = selected.groupBy("__request").agg(F.max("fetched_at").alias("fetched_at"))
    newest = selected.join(tops, ["__request", "fetched_at"], "left_semi")
    rows = result_set_rows(newest, GAME_LOG_COLUMNS, keep=[], strict=["PLAYER_ID"])
    stamp = F.lit(iso_text(as_of))
    return rows.where(F.col("SEASON_YEAR") == season).withColumn("INGESTED_AT", stamp)


def next_batch_id(spark: SparkSession, table_dir: str) -> int:
    """One more than the greatest batch number stored under ``table_dir`` (1 for
    a new table)."""
    stored = read_if_exists(spark, table_dir)
    top = stored.agg(F.max("batch_id")).first()[0] if stored is not None else 0
    return int(top or 0) + 1


def load_season_batch(
    spark: SparkSession,
    data_dir: str,
    table_dir: str,
    season: str = DEFAULT_SEASON,
    player_id: int | str | None = None,
    as_of: datetime | str = DEFAULT_AS_OF,
    batch_id: int | None = None,
) -> tuple[LoadReport, DataFrame]:
    """Load one season as a new numbered change batch of the game-log table at
    ``table_dir``.  An empty season writes nothing and reports ``no_data``.  A
    retry with the same ``batch_id`` replaces that batch only."""
    responses = read_table(spark, data_dir, "api_responses")
    # the responses are parsed once, for the test for rows and for the batch
    rows = materialize(season_game_logs(responses, season, player_id, as_of), spark)
    if rows.isEmpty():
        report = LoadReport("no_data", season, 0, None)
        log.info("game-log load: %s", report)
        return report, rows
    number = batch_id if batch_id is not None else next_batch_id(spark, table_dir)
    write_change_batch(rows, table_dir, number)
    stored = (
        spark.read.parquet(table_dir).where(F.col("batch_id") == number).drop("batch_id")
    )
    report = LoadReport("success", season, stored.count(), number)
    log.info("game-log load: %s", report)
    return report, stored.select(*rows.columns)


def ingest_game_logs(
    spark: SparkSession,
    data_dir: str,
    season: str = DEFAULT_SEASON,
    player_id: int | str | None = None,
    as_of: datetime | str = DEFAULT_AS_OF,
    table_dir: str | None = None,
) -> DataFrame:
    """Load one season of regular-season game logs as the next change batch of
    the stored game-log table and return the batch's rows."""
    target = table_dir or table_location(spark, BATCH_TABLE)
    _, rows = load_season_batch(spark, data_dir, target, season, player_id, as_of)
    return rows
