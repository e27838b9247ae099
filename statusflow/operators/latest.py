"""Latest-row operators: newest row per key, the newest run of a stream table,
and de-duplication of landed messages.

Per-key choices are written as ``groupBy(key).agg(max_by(struct(row), struct(order)))``
rather than a ``row_number`` window.  The aggregate is computed partially on the
map side, so a key that holds a large share of all rows (one player listed on
several lines of every report) is reduced to one row per task before the shuffle
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusflow.functions.columns import as_column

ENQUEUED = "EventEnqueuedUtcTime"
PROCESSED = "EventProcessedUtcTime"
# Partition column of landed raw tables: the UTC date of the enqueue time.
ENQUEUE_DATE = "EventEnqueuedDate"
MESSAGE_KEY = ["PartitionId", "seq"]


def first_landing() -> Column:
    """Order term that prefers the earliest processing time among copies of one
    message (a message landed twice differs only in its processing time)."""
    return -F.unix_micros(F.col(PROCESSED))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (NULL is an ordinary key value): the row whose
    ``order`` tuple is greatest.  Returns the keys followed by ``columns`` (default:
    every other column of ``df``, in its order)."""
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[as_column(o) for o in order])
    picked = df.groupBy(*keys).agg(F.max_by(payload, rank).alias("__row"))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in columns])


def newest_run(df: DataFrame, ts: str = ENQUEUED, day: str | None = ENQUEUE_DATE) -> DataFrame:
    """Rows whose ``ts`` equals the greatest ``ts`` of the table: the newest run of
    an append-only stream table (a run sends its whole report with one enqueue
    time).  The maximum is a scalar subquery over the one column; its value is
    pushed into the Parquet scan as an equality filter, so row groups of older
    runs are skipped and nothing is shuffled or joined.

    When the table is partitioned by enqueue date (column ``day``), the newest
    date is found first and both the maximum and the rows are read from that
    date's partition only."""
    if day and day in df.columns:
        newest_day = df.agg(F.max(day)).scalar()
        df = df.where(F.col(day) == newest_day)
    newest = df.agg(F.max(ts)).scalar()
    return df.where(F.col(ts) == newest)


def newest_run_per_group(
    df: DataFrame, group: str, ts: str = ENQUEUED, day: str | None = ENQUEUE_DATE
) -> DataFrame:
    """Rows whose ``ts`` equals the greatest ``ts`` of their ``group`` (NULL is its
    own group).  The per-group maxima are a partial aggregate joined back on
    ``(group, ts)``; adaptive execution broadcasts them when they are small.

    When the table is partitioned by enqueue date (column ``day``), every group's
    newest run lies on or after the oldest of the groups' newest dates; that date
    is a scalar subquery in a partition filter, so older partitions are skipped."""
    if day and day in df.columns:
        newest_days = df.groupBy(F.col(group)).agg(F.max(day).alias("__day"))
        df = df.where(F.col(day) >= newest_days.agg(F.min("__day")).scalar())
    tops = df.groupBy(F.col(group).alias("__g")).agg(F.max(ts).alias("__newest"))
    cond = F.col(group).eqNullSafe(F.col("__g")) & (F.col(ts) == F.col("__newest"))
    return df.join(tops, cond, "inner").drop("__g", "__newest")


def distinct_messages(df: DataFrame, key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """One row per message: rows sharing ``key`` are copies of one landed message
    (landed twice, they differ at least in their processing time).  When the rows
    carry a processing time, the earliest landing is kept, so the result does not
    depend on storage order."""
    if PROCESSED not in df.columns:
        return df.dropDuplicates(list(key))
    columns = df.columns
    return latest_per_key(df, key, [first_landing()]).select(*columns)
