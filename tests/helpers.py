"""Small helpers for building test tables."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from statusflow.schemas import INJURY_RAW_SCHEMA


def new_data_dir() -> str:
    """A fresh folder for the tables of one test."""
    return tempfile.mkdtemp(prefix="statusflow-data-")


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(data_dir, f"{name}.parquet"))


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def injury_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw injury rows from ``(seq, enqueued, PlayerName, Team, Matchup, GameDate,
    CurrentStatus, Reason)`` tuples; game time is 07:30, partition 0 and the
    processing time equals the enqueue time."""
    full = []
    for seq, enq, player, team, matchup, date, status, reason in rows:
        t = ts(enq)
        full.append((date, "07:30", matchup, team, player, status, reason, t, 0, t, seq))
    return spark.createDataFrame(full, INJURY_RAW_SCHEMA)


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))
