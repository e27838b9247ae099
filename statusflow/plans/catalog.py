"""Player and team lists, and the replication status of the mirrored store."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from statusflow.operators.summaries import preview
from statusflow.schemas import TABLE_STATUS_SCHEMA
from statusflow.sinks.store import materialize
from statusflow.sources.tables import read_table

# Preview sizes of the player and team lists.
PLAYER_PREVIEW = 5
TEAM_PREVIEW = 3


def player_and_team_lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Players and teams as ``(kind, id, full_name)`` rows."""
    players = read_table(spark, data_dir, "players").select(
        F.lit("player").alias("kind"), "id", "full_name"
    )
    teams = read_table(spark, data_dir, "teams").select(
        F.lit("team").alias("kind"), "id", "full_name"
    )
    return players, teams


log = logging.getLogger(__name__)


def log_sizes(sizes: dict[str, int]) -> None:
    log.info("player and team list sizes: %s", sizes)


def dimension_scan(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[dict[str, int]], None] | None = log_sizes,
) -> DataFrame:
    """Players and teams as one typed table, nothing filtered.  The size of each
    list is counted while the rows are computed (an observation on the same pass,
    whose result is kept) and handed to ``report`` (logged by default; ``None``
    skips the count)."""
    players, teams = player_and_team_lists(spark, data_dir)
    both = players.unionByName(teams)
    if report is None:
        return both
    obs = Observation("player_and_team_list_sizes")
    observed = both.observe(
        obs,
        F.sum(F.when(F.col("kind") == "player", 1).otherwise(0)).alias("player"),
        F.sum(F.when(F.col("kind") == "team", 1).otherwise(0)).alias("team"),
    )
    rows = materialize(observed, spark)
    report({k: int(v or 0) for k, v in obs.get.items()})
    return rows


def list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each list: ``(kind, rows)``."""
    players, teams = player_and_team_lists(spark, data_dir)
    return players.unionByName(teams).groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))


DIMENSION_SCAN_SQL = """
SELECT 'player' AS kind, id, full_name FROM players
UNION ALL
SELECT 'team' AS kind, id, full_name FROM teams
"""


def dimension_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five players and three teams with the smallest ids."""
    players, teams = player_and_team_lists(spark, data_dir)
    return preview(players, "id", PLAYER_PREVIEW).unionByName(preview(teams, "id", TEAM_PREVIEW))


DIMENSION_PREVIEW_SQL = """
(SELECT 'player' AS kind, id, full_name FROM players ORDER BY id LIMIT 5)
UNION ALL
(SELECT 'team' AS kind, id, full_name FROM teams ORDER BY id LIMIT 3)
"""


def status_entries(responses: DataFrame) -> DataFrame:
    """Entries of every replication status document: ``fetched_at``,
    ``sourceSchemaName``, ``sourceTableName``, ``status``."""
    docs = responses.where(F.col("endpoint") == "mirror_table_status").select(
        "fetched_at", F.from_json("body", TABLE_STATUS_SCHEMA)["tables"].alias("__t")
    )
    entries = docs.select("fetched_at", F.explode("__t").alias("__e"))
    return entries.select(
        "fetched_at",
        F.col("__e.sourceSchemaName").alias("sourceSchemaName"),
        F.col("__e.sourceTableName").alias("sourceTableName"),
        F.col("__e.status").alias("status"),
    )


def table_status(
    spark: SparkSession,
    data_dir: str,
    schema_name: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Replication status entries filtered by schema and table name.  With neither
    name given every entry stays; otherwise both must match, an absent name or a
    missing field counting as ``''``."""
    entries = status_entries(read_table(spark, data_dir, "api_responses"))
    if schema_name is None and table_name is None:
        return entries
    schema_ok = F.coalesce(F.col("sourceSchemaName"), F.lit("")) == (schema_name or "")
    table_ok = F.coalesce(F.col("sourceTableName"), F.lit("")) == (table_name or "")
    return entries.where(schema_ok & table_ok)


TABLE_STATUS_SQL = """
WITH docs AS (
    SELECT fetched_at, try_cast(json_extract(body, '$.tables') AS JSON[]) AS t
    FROM api_responses
    WHERE endpoint = 'mirror_table_status' AND json_valid(body)
), e AS (SELECT fetched_at, unnest(t) AS j FROM docs)
SELECT fetched_at, j ->> 'sourceSchemaName' AS sourceSchemaName,
       j ->> 'sourceTableName' AS sourceTableName, j ->> 'status' AS status
FROM e
"""
