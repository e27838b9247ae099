"""Merging of the small files that frequent micro-batches leave in a landed table.

A date whose messages arrive over many micro-batches has a file or more of each.  A merge
writes the rows of such dates anew, into few files, and then names them in a record, from
which on readers take them in place of the small ones.  Nothing is changed or removed, so a
reader that began before goes on, a merge that fails leaves no trace in the table, and
replaced files can go whenever the store's clean-up takes them.  Rows keep the number of
their micro-batch.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.operators.latest import ENQUEUE_DATE
from statusflow.sinks.journal import add_record, newest_record, path_and_files
from statusflow.sinks.store import append_table
from statusflow.streaming.landing import LANDING_BATCH, landed_files, landed_table, merged_dates

log = logging.getLogger(__name__)

# Small files that a date must have to be merged.
LEAST_FILES = 16


def last_finished(spark: SparkSession, checkpoint_dir: str) -> int:
    """The last micro-batch that the landing query has finished and will not repeat; -1
    before the first."""
    path, files = path_and_files(spark, f"{checkpoint_dir}/commits")
    names = [str(f.getPath().getName()) for f in files.listStatus(path)] if files.exists(path) else []
    return max((int(name) for name in names if name.isdecimal()), default=-1)


def small_files(landed: DataFrame, merges: dict[str, dict], last: int) -> Counter[str]:
    """Files of each enqueue date that no merge holds yet, of micro-batches up to ``last``."""
    count: Counter[str] = Counter()
    for file in landed.inputFiles():
        place = re.search(rf"/{ENQUEUE_DATE}=([0-9-]+)/{LANDING_BATCH}=([0-9]+)/", file)
        if place and merges.get(place[1], {"through": -1})["through"] < int(place[2]) <= last:
            count[place[1]] += 1
    return count


def merge_landed_files(
    spark: SparkSession,
    raw_dir: str,
    checkpoint_dir: str,
    fields: Sequence[tuple[str, str]],
    least: int = LEAST_FILES,
) -> DataFrame:
    """Merge the files of every date that has ``least`` small ones, while landing goes on.

    Returns one row per merged date: the date, ``small_files`` (those merged), ``files``
    (those that hold its rows now) and ``n_rows``.  No rows if there was nothing to merge, or
    if another merge came first."""
    number, _ = newest_record(spark, f"{raw_dir}-merges")
    merges, last = merged_dates(spark, raw_dir), last_finished(spark, checkpoint_dir)
    count = small_files(landed_files(spark, raw_dir, fields), merges, last)
    chosen = {d: n for d, n in count.items() if n >= least}
    merge = uuid.uuid4().hex
    if chosen:
        of_dates = F.col(ENQUEUE_DATE).isin([date.fromisoformat(d) for d in chosen])
        rows = landed_table(spark, raw_dir, fields).where(of_dates & (F.col(LANDING_BATCH) <= last))
        rows = rows.withColumn("merge", F.lit(merge)).hint("rebalance", ENQUEUE_DATE)
        append_table(
            rows.sortWithinPartitions(ENQUEUE_DATE, LANDING_BATCH), f"{raw_dir}-merged", [ENQUEUE_DATE, "merge"]
        )
        entries = {d: {"merge": merge, "through": last} for d in chosen}
        if not add_record(spark, f"{raw_dir}-merges", number + 1, merges | entries):
            log.warning("another merge of %s came first; this one is not used", raw_dir)
            chosen = {}
    dates = spark.createDataFrame(
        [(date.fromisoformat(d), n) for d, n in chosen.items()], f"{ENQUEUE_DATE} DATE, small_files INT"
    )
    if not chosen:
        return dates.selectExpr("*", "0 AS files", "0L AS n_rows")
    merged = spark.read.schema(f"{ENQUEUE_DATE} DATE, merge STRING").parquet(f"{raw_dir}-merged")
    files = merged.where(F.col("merge") == merge).groupBy(ENQUEUE_DATE, "_metadata.file_name").count()
    totals = files.groupBy(ENQUEUE_DATE).agg(
        F.count(F.lit(1)).cast("int").alias("files"), F.sum("count").alias("n_rows")
    )
    return dates.join(totals, ENQUEUE_DATE)
