"""News views over the append-only raw news table.

Each feed run sends its newest articles in one batch (one enqueue time per run),
so an article recurs across many runs.  The *current* articles are the newest run
of each source; the *keyed* view keeps the newest landed row of every link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.operators.latest import (
    ENQUEUE_DATE,
    ENQUEUED,
    PROCESSED,
    distinct_messages,
    first_landing,
    latest_per_key,
    newest_run_per_group,
)
from statusflow.schemas import NEWS_RAW_COLUMNS
from statusflow.sources.tables import read_table

RAW_TABLE = "news_raw"
NEWEST_ORDER = [ENQUEUED, "seq", "PartitionId"]


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def current_articles(raw: DataFrame) -> DataFrame:
    """Rows of the newest run of each source (NULL is its own source), one row per
    message."""
    columns = [*NEWS_RAW_COLUMNS, *([ENQUEUE_DATE] if ENQUEUE_DATE in raw.columns else [])]
    newest = newest_run_per_group(raw.select(*columns), "source")
    return distinct_messages(newest.select(*NEWS_RAW_COLUMNS))


def latest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current articles: every message of the newest run of each news source."""
    return current_articles(read_raw(spark, data_dir)).select(
        "title", "url", "source", ENQUEUED, "PartitionId", "seq"
    )


LATEST_NEWS_SQL = """
WITH tops AS (
    SELECT source, max(EventEnqueuedUtcTime) AS newest FROM news_raw GROUP BY source
)
SELECT DISTINCT n.title, n.url, n.source, n.EventEnqueuedUtcTime, n.PartitionId, n.seq
FROM news_raw AS n JOIN tops AS t
  ON n.source IS NOT DISTINCT FROM t.source AND n.EventEnqueuedUtcTime = t.newest
"""


def news_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard news list: current articles as ``Article`` and ``Link``, newest
    arrival first (enqueue time, then sequence, both descending), which reverses
    the order in which a run sent them."""
    current = current_articles(read_raw(spark, data_dir))
    ordered = current.orderBy(F.col(ENQUEUED).desc(), F.col("seq").desc())
    return ordered.select(F.col("title").alias("Article"), F.col("url").alias("Link"))


NEWS_LIST_SQL = """
WITH tops AS (
    SELECT source, max(EventEnqueuedUtcTime) AS newest FROM news_raw GROUP BY source
), cur AS (
    SELECT DISTINCT n.title, n.url, n.EventEnqueuedUtcTime, n.PartitionId, n.seq
    FROM news_raw AS n JOIN tops AS t
      ON n.source IS NOT DISTINCT FROM t.source AND n.EventEnqueuedUtcTime = t.newest
)
SELECT title AS Article, url AS Link FROM cur
ORDER BY EventEnqueuedUtcTime DESC, seq DESC
"""


def keyed_articles(raw: DataFrame) -> DataFrame:
    """Newest landed row of every article link; rows without a link are left out."""
    rows = raw.select("title", "url", "source", *NEWEST_ORDER, PROCESSED).where(
        F.col("url").isNotNull()
    )
    order = [*NEWEST_ORDER, first_landing()]
    picked = latest_per_key(rows, ["url"], order, ["title", "source", ENQUEUED, "seq"])
    return picked.select("title", "url", "source", ENQUEUED, "seq")


def latest_news_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current articles in keyed mode: the newest landed row for every link."""
    return keyed_articles(read_raw(spark, data_dir))


LATEST_NEWS_KEYED_SQL = """
SELECT title, url, source, EventEnqueuedUtcTime, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY url
                                 ORDER BY EventEnqueuedUtcTime DESC, seq DESC, PartitionId DESC) AS rn
    FROM news_raw WHERE url IS NOT NULL
) AS k WHERE rn = 1
"""


def run_inventory(raw: DataFrame) -> DataFrame:
    """One row per feed run landed in the raw news table: ``source``,
    ``run_time`` (its enqueue time), ``rows`` (landed rows, copies counted),
    ``messages`` (distinct ``(PartitionId, seq)``), ``articles`` (distinct links)
    and ``last_processed`` (the latest landing time)."""
    return raw.groupBy("source", F.col(ENQUEUED).alias("run_time")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("PartitionId", "seq").alias("messages"),
        F.count_distinct("url").alias("articles"),
        F.max(PROCESSED).alias("last_processed"),
    )


def news_run_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of the feed runs in the raw news table, for watching the landing
    of the news stream (repeated deliveries, late runs, runs with fewer articles)."""
    return run_inventory(read_raw(spark, data_dir))


NEWS_RUN_INVENTORY_SQL = """
SELECT source, EventEnqueuedUtcTime AS run_time, count(*) AS rows,
       count(DISTINCT (PartitionId, seq)) AS messages,
       count(DISTINCT url) AS articles,
       max(EventProcessedUtcTime) AS last_processed
FROM news_raw
GROUP BY source, EventEnqueuedUtcTime
"""
