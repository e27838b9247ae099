"""The watchlist alert rule as a continuous streaming job.

The job reads the raw injury table as a stream.  Of each micro-batch it keeps what the
rule can still need: the best line of every watched player in every report run, and one
row per run.  It then evaluates the batch rule (:mod:`statusflow.plans.watchlist`) over the
kept lines and appends the alerts that the outbox does not hold yet.

Polls stay open for late lines for some days after the newest run (:data:`OPEN_HOURS`).  Of
older polls only the last line of each player is kept, from which the next change is told,
so a micro-batch reads a few days of lines however long the job has run.  Lines that come
later still raise no alert, and an alert that a later line of the same poll would have
changed stays as it was sent.

Every micro-batch writes the lines it goes on with to a folder of its own under the
checkpoint.  One that is replayed starts again from the folder of the one before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.functions.columns import poll_time
from statusflow.operators.latest import ENQUEUED, PROCESSED, first_landing, latest_per_key
from statusflow.plans.injuries import blank_text
from statusflow.plans.watchlist import (
    OBSERVED,
    append_to_outbox,
    poll_snapshots,
    status_alerts,
    watched_names,
)
from statusflow.schemas import INJURY_RAW_SCHEMA
from statusflow.sinks.journal import path_and_files
from statusflow.sinks.store import new_run_folder
from statusflow.sources.tables import read_table, stream_path

#: How long a poll takes late lines into account, counted back from the newest run.
OPEN_HOURS = 72
LINE_COLUMNS = ["PlayerName", *OBSERVED, ENQUEUED, "seq", "PartitionId", PROCESSED]


def needed_lines(raw: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The part of the raw table that decides the alerts: per run, the best line of each
    watched player and a row without a player, which tells that there was a run."""
    rows = blank_text(raw.select(*LINE_COLUMNS))
    watched = rows.join(
        watched_names(watchlist), F.col("PlayerName") == F.col("PlayerName1"), "left_semi"
    )
    best = latest_per_key(
        watched,
        ["PlayerName", ENQUEUED],
        ["GameDate", "seq", "PartitionId", first_landing()],
    )
    runs = rows.select(ENQUEUED).distinct()
    return best.unionByName(runs, allowMissingColumns=True).select(*LINE_COLUMNS)


def poll_micros() -> Column:
    """The poll that first sees a line, in microseconds since 1970."""
    return F.unix_micros(poll_time(F.col(ENQUEUED)))


def still_needed(lines: DataFrame, closed: int) -> DataFrame:
    """``lines`` of the polls after ``closed``, and of those up to it the last one that a
    poll saw of each player."""
    over = lines.where(poll_micros() <= closed)
    seen = over.groupBy(poll_micros().alias("__poll")).agg(F.max(ENQUEUED).alias(ENQUEUED))
    last = latest_per_key(
        over.join(seen.drop("__poll"), ENQUEUED, "left_semi"),
        ["PlayerName"],
        [ENQUEUED, "GameDate", "seq", "PartitionId", first_landing()],
    )
    return lines.where(poll_micros() > closed).unionByName(last.select(*lines.columns))


def lines_before(spark: SparkSession, lines_dir: str, batch_id: int) -> str | None:
    """The folder with the lines that the last micro-batch before ``batch_id`` went on with."""
    path, files = path_and_files(spark, lines_dir)
    if not files.exists(path):
        return None
    found = []
    for status in files.listStatus(path):
        name = str(status.getPath().getName())
        number = int(name.partition("-")[0])
        complete = path_and_files(spark, f"{lines_dir}/{name}/_SUCCESS")[0]
        if number < batch_id and files.exists(complete):
            found.append((number, status.getModificationTime(), name))
    return f"{lines_dir}/{max(found)[2]}" if found else None


def rule_writer(watchlist: DataFrame, outbox: str, lines_dir: str, open_hours: int = OPEN_HOURS):
    """The function that takes up one micro-batch and sends the alerts it leads to."""
    written: list[str] = []

    def write(raw: DataFrame, batch_id: int) -> None:
        spark = raw.sparkSession
        lines = needed_lines(raw, watchlist)
        schema, closed = lines.schema, None
        before = lines_before(spark, lines_dir, batch_id)
        if before:
            known = spark.read.schema(schema).parquet(before)
            newest = known.agg(F.max(poll_micros())).first()[0]
            if newest is not None:
                closed = newest - open_hours * 3_600_000_000
                lines = lines.where(poll_micros() > closed).unionByName(still_needed(known, closed))
        folder = f"{lines_dir}/{batch_id}-{uuid.uuid4().hex}"
        lines.write.parquet(folder)
        kept = spark.read.schema(schema).parquet(folder)
        alerts = status_alerts(poll_snapshots(kept, watchlist))
        append_to_outbox(spark, alerts, outbox, closed)
        # a replay needs the folder before the last one; older ones of this run can go
        written.append(folder)
        if len(written) > 2:
            path, files = path_and_files(spark, written.pop(0))
            files.delete(path, True)

    return write


def start_alert_stream(
    spark: SparkSession,
    raw_source: str,
    watchlist: DataFrame,
    outbox: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1000,
    processing_time: str = "30 minutes",
):
    """Start the alert rule over the raw table at ``raw_source``; alerts are
    appended to the Parquet outbox at ``outbox``."""
    raw = (
        spark.readStream.schema(INJURY_RAW_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(raw_source)
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return (
        raw.select(*LINE_COLUMNS)
        .writeStream.foreachBatch(rule_writer(watchlist, outbox, f"{checkpoint}/lines"))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def watchlist_alerts_stream(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Run the streaming alert rule over everything in the raw injury table and
    return the outbox it filled."""
    run = run_dir or new_run_folder(spark, "watchlist_alerts_stream")
    query = start_alert_stream(
        spark,
        stream_path(data_dir, "injury_reports_raw"),
        read_table(spark, data_dir, "watchlist"),
        f"{run}/outbox",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(f"{run}/outbox")
