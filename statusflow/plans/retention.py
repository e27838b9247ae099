"""How long stream messages and replaced table versions are kept."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.functions.columns import timestamp_literal, utc_date
from statusflow.plans.gamelogs import KEYED_TABLE
from statusflow.plans.injuries import DEFAULT_AS_OF
from statusflow.sinks.store import (
    current_table,
    new_run_folder,
    read_if_exists,
    replace_table,
    replaced_folders,
    table_location,
)
from statusflow.sources.tables import read_table

log = logging.getLogger(__name__)

KEPT_HOURS = 24
STREAMS = {"injury": "injury_events", "news": "news_events"}


def apply_retention(
    spark: SparkSession, data_dir: str, as_of: datetime | str = DEFAULT_AS_OF, run_dir: str | None = None
) -> DataFrame:
    """Take the messages older than a day out of the stored message logs and report, per
    ``stream`` and ``day``, how many were ``kept`` and ``expired``.

    The logs under ``run_dir`` start with the messages of ``data_dir``; a further run over the
    same folder goes on with what the last one kept.  Readers of a log see either all of its
    old messages or the kept ones.  Versions of the game-log table that were replaced more
    than a day ago are named in the job's log for the store's own clean-up; files of earlier
    runs are not deleted here, and landed raw tables are left alone."""
    run = run_dir or new_run_folder(spark, "message_logs")
    oldest = timestamp_literal(as_of) - F.make_dt_interval(hours=F.lit(KEPT_HOURS))
    report = None
    for stream, table in STREAMS.items():
        location = f"{run}/{table}"
        known = read_if_exists(spark, f"{location}/versions") is not None
        messages = current_table(spark, location) if known else read_table(spark, data_dir, table)
        expired = F.col("timestamp") < oldest
        days = messages.groupBy(F.lit(stream).alias("stream"), utc_date(F.col("timestamp")).alias("day")).agg(
            F.count_if(~expired).alias("kept"), F.count_if(expired).alias("expired")
        )
        report = days if report is None else report.unionByName(days)
        replace_table(messages.where(~expired), spark, f"{table}_log", location)
    yesterday = datetime.now(timezone.utc) - timedelta(hours=KEPT_HOURS)
    for folder in replaced_folders(spark, table_location(spark, KEYED_TABLE), yesterday):
        log.info("replaced more than %d hours ago, can be deleted: %s", KEPT_HOURS, folder)
    return report


APPLY_RETENTION_SQL = """
WITH m AS (
    SELECT 'injury' AS stream, timestamp FROM injury_events
    UNION ALL SELECT 'news', timestamp FROM news_events
), e AS (
    SELECT stream, (timestamp AT TIME ZONE 'UTC')::DATE AS day,
           timestamp < TIMESTAMPTZ '2026-04-12 00:00:00+00' AS old FROM m
)
SELECT stream, day, count(*) FILTER (NOT old) AS kept, count(*) FILTER (old) AS expired
FROM e GROUP BY stream, day
"""
