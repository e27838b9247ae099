"""Schemas and column lists shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one injury-report line as the report publisher writes them (keys with
# spaces), paired with the column names of the raw table (spaces removed).
REPORT_FIELDS: list[tuple[str, str]] = [
    ("Game Date", "GameDate"),
    ("Game Time", "GameTime"),
    ("Matchup", "Matchup"),
    ("Team", "Team"),
    ("Player Name", "PlayerName"),
    ("Current Status", "CurrentStatus"),
    ("Reason", "Reason"),
]
REPORT_COLUMNS: list[str] = [name for _, name in REPORT_FIELDS]

# Transport columns every landed stream row carries.
TRANSPORT_COLUMNS: list[str] = [
    "EventProcessedUtcTime",
    "PartitionId",
    "EventEnqueuedUtcTime",
    "seq",
]

INJURY_RAW_COLUMNS: list[str] = REPORT_COLUMNS + TRANSPORT_COLUMNS

INJURY_RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in REPORT_COLUMNS]
    + [
        T.StructField("EventProcessedUtcTime", T.TimestampType()),
        T.StructField("PartitionId", T.LongType()),
        T.StructField("EventEnqueuedUtcTime", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

NEWS_FIELDS: list[str] = ["title", "url", "source"]
NEWS_RAW_COLUMNS: list[str] = NEWS_FIELDS + TRANSPORT_COLUMNS

NEWS_RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in NEWS_FIELDS]
    + [
        T.StructField("EventProcessedUtcTime", T.TimestampType()),
        T.StructField("PartitionId", T.LongType()),
        T.StructField("EventEnqueuedUtcTime", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

# A stream message as a consumer receives it.
EVENT_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)

# Game-log columns in the order the stats API sends them, with their stored types.
GAME_LOG_COLUMNS: list[tuple[str, str]] = [
    ("SEASON_YEAR", "string"),
    ("PLAYER_ID", "bigint"),
    ("PLAYER_NAME", "string"),
    ("NICKNAME", "string"),
    ("TEAM_ID", "bigint"),
    ("TEAM_ABBREVIATION", "string"),
    ("TEAM_NAME", "string"),
    ("GAME_ID", "string"),
    ("GAME_DATE", "string"),
    ("MATCHUP", "string"),
    ("WL", "string"),
    ("MIN", "double"),
    ("FGM", "bigint"),
    ("FGA", "bigint"),
    ("FG_PCT", "double"),
    ("FG3M", "bigint"),
    ("FG3A", "bigint"),
    ("FG3_PCT", "double"),
    ("FTM", "bigint"),
    ("FTA", "bigint"),
    ("FT_PCT", "double"),
    ("OREB", "bigint"),
    ("DREB", "bigint"),
    ("REB", "bigint"),
    ("AST", "bigint"),
    ("TOV", "bigint"),
    ("STL", "bigint"),
    ("BLK", "bigint"),
    ("PF", "bigint"),
    ("PTS", "bigint"),
    ("PLUS_MINUS", "bigint"),
]
GAME_LOG_KEY: list[str] = ["PLAYER_ID", "GAME_ID"]

# Single-player game log (a different endpoint with its own headers).
PLAYER_GAME_LOG_COLUMNS: list[tuple[str, str]] = [
    ("SEASON_ID", "string"),
    ("Player_ID", "bigint"),
    ("Game_ID", "string"),
    ("GAME_DATE", "string"),
    ("MATCHUP", "string"),
    ("WL", "string"),
    ("MIN", "bigint"),
    ("PTS", "bigint"),
    ("REB", "bigint"),
    ("AST", "bigint"),
]

# Per-season career totals (first result set of the career endpoint).
CAREER_COLUMNS: list[tuple[str, str]] = [
    ("PLAYER_ID", "bigint"),
    ("SEASON_ID", "string"),
    ("LEAGUE_ID", "string"),
    ("TEAM_ID", "bigint"),
    ("TEAM_ABBREVIATION", "string"),
    ("PLAYER_AGE", "double"),
    ("GP", "bigint"),
    ("GS", "bigint"),
    ("MIN", "double"),
    ("PTS", "bigint"),
]

# Season roster of the all-players endpoint.
ROSTER_COLUMNS: list[tuple[str, str]] = [
    ("PERSON_ID", "bigint"),
    ("DISPLAY_LAST_COMMA_FIRST", "string"),
    ("DISPLAY_FIRST_LAST", "string"),
    ("ROSTERSTATUS", "bigint"),
    ("FROM_YEAR", "string"),
    ("TO_YEAR", "string"),
    ("PLAYERCODE", "string"),
    ("TEAM_ID", "bigint"),
    ("TEAM_CITY", "string"),
    ("TEAM_NAME", "string"),
    ("TEAM_ABBREVIATION", "string"),
    ("GAMES_PLAYED_FLAG", "string"),
]

# API envelope: result sets of positional rows.  Values are read as text so that
# leading zeros and the exact spelling of numbers survive until the typed cast.
API_ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(
            "resultSets",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("headers", T.ArrayType(T.StringType())),
                        T.StructField(
                            "rowSet", T.ArrayType(T.ArrayType(T.StringType()))
                        ),
                    ]
                )
            ),
        )
    ]
)

# Replication status document of the mirrored store.
TABLE_STATUS_SCHEMA = T.StructType(
    [
        T.StructField(
            "tables",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("sourceSchemaName", T.StringType()),
                        T.StructField("sourceTableName", T.StringType()),
                        T.StructField("status", T.StringType()),
                    ]
                )
            ),
        )
    ]
)

CORRUPT_COLUMN = "_corrupt_record"
