"""Replication of the game-log landing zone: change files become the keyed table, and a
report tells what each of them changed."""

from __future__ import annotations

import hashlib
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statusflow.operators.upsert import row_fingerprint
from statusflow.plans.gamelogs import read_batches
from statusflow.schemas import GAME_LOG_KEY
from statusflow.sinks.keyed import KeyedTable
from statusflow.sinks.landing_zone import change_files, file_name, read_change_files, write_change_files
from statusflow.sinks.store import store_location

log = logging.getLogger(__name__)

REPORT = "file_name STRING, rows BIGINT, inserted BIGINT, updated BIGINT, unchanged BIGINT, refused BOOLEAN"


def judged_keys(files: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per key and change file of ``files``: ``batch_id``, the key, ``row`` (all
    columns), ``copies`` (rows in the file), ``refused`` (the file has two different rows for
    some key) and ``change``: inserted, updated or unchanged, against the row that ``stored``
    or the last accepted file before it has for the key."""
    values = [c for c in files.columns if c not in ("batch_id", *GAME_LOG_KEY)]
    code = row_fingerprint(values)
    whole = F.struct(*[F.col(c) for c in files.columns])
    keys = files.groupBy("batch_id", *GAME_LOG_KEY).agg(
        F.first(whole).alias("row"),
        F.count(F.lit(1)).alias("copies"),
        (F.min(code) != F.max(code)).alias("conflict"),
    )
    refused = keys.where("conflict").select("batch_id").distinct().withColumn("refused", F.lit(True))
    marked = keys.join(refused, "batch_id", "left").withColumn("refused", F.coalesce("refused", F.lit(False)))
    before = stored.select("batch_id", *GAME_LOG_KEY, whole.alias("row")).withColumns(
        {"copies": F.lit(None).cast("long"), "refused": F.lit(False)}
    )
    history = marked.drop("conflict").unionByName(before)
    # refused files form a history of their own, which is not looked at
    order = Window.partitionBy(*GAME_LOG_KEY, "refused").orderBy("batch_id")
    compared = [c for c in values if c != "INGESTED_AT"]
    now, last = (F.struct(*[row[c] for c in compared]) for row in (F.col("row"), F.col("last")))
    change = F.when(F.col("last").isNull(), "inserted").when(now.eqNullSafe(last), "unchanged").otherwise("updated")
    return (
        history.withColumn("last", F.lag("row").over(order))
        .withColumn("change", change)
        .where("copies is not null")
        .drop("last")
    )


def replicate(spark: SparkSession, zone: str, table: KeyedTable) -> None:
    """Take the change files of ``zone`` that ``table`` has not seen up into it, and note what
    each one changed under ``files``."""
    new = [number for number in change_files(spark, zone) if number not in table.batches]
    if not new:
        return
    if table.batches and new[0] < max(table.batches):
        raise ValueError(f"change file {new[0]} came after file {max(table.batches)} was replicated")
    judged = judged_keys(read_change_files(spark, zone, new, table.schema), table.rows())
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kinds = ["inserted", "updated", "unchanged"]
        counts = judged.groupBy("batch_id", "refused").agg(
            F.sum("copies").alias("rows"),
            *[F.count_if((F.col("change") == kind) & ~F.col("refused")).alias(kind) for kind in kinds],
        )
        report = {r.batch_id: [r["rows"], *[r[kind] for kind in kinds], r.refused] for r in counts.collect()}
        files = table.notes.setdefault("files", [])
        files += [[file_name(number), *report.get(number, [0, 0, 0, 0, False])] for number in new]
        newest = judged.where("not refused").groupBy(*GAME_LOG_KEY).agg(F.max_by("row", "batch_id").alias("row"))
        table.add(newest.select("row.*"), new)
    finally:
        judged.unpersist()
    log.info("replicated %d change files", len(new))


def replicate_landing_zone(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Publish the game-log change batches as numbered files of a landing zone, replicate the
    files that are new into the stored keyed table, and report on all files so far."""
    place = hashlib.sha1(data_dir.encode()).hexdigest()[:16]
    run = run_dir or f"{store_location(spark)}/landing_zone/{place}"
    batches = read_batches(spark, data_dir)
    write_change_files(batches, f"{run}/playergamelogs", GAME_LOG_KEY)
    table = KeyedTable(spark, f"{run}/replica", batches.schema, GAME_LOG_KEY)
    replicate(spark, f"{run}/playergamelogs", table)
    return spark.createDataFrame([tuple(x) for x in table.notes.get("files", [])], REPORT)


REPLICATE_LANDING_ZONE_SQL = """
WITH k AS (
    SELECT batch_id, PLAYER_ID, GAME_ID, count(*) AS copies, count(DISTINCT b) > 1 AS conflict,
           any_value(struct_pack(SEASON_YEAR, PLAYER_NAME, NICKNAME, TEAM_ID, TEAM_ABBREVIATION,
               TEAM_NAME, GAME_DATE, MATCHUP, WL, MIN, FGM, FGA, FG_PCT, FG3M, FG3A, FG3_PCT, FTM,
               FTA, FT_PCT, OREB, DREB, REB, AST, TOV, STL, BLK, PF, PTS, PLUS_MINUS)) AS v
    FROM gamelog_batches AS b GROUP BY ALL
), f AS (
    SELECT *, bool_or(conflict) OVER (PARTITION BY batch_id) AS refused FROM k
), h AS (
    SELECT *, lag(v) OVER w AS last, row_number() OVER w AS place
    FROM f WINDOW w AS (PARTITION BY PLAYER_ID, GAME_ID, refused ORDER BY batch_id)
)
SELECT lpad(batch_id::VARCHAR, 20, '0') || '.parquet' AS file_name, sum(copies)::BIGINT AS rows,
       count(*) FILTER (NOT refused AND place = 1) AS inserted,
       count(*) FILTER (NOT refused AND place > 1 AND v IS DISTINCT FROM last) AS updated,
       count(*) FILTER (NOT refused AND place > 1 AND v IS NOT DISTINCT FROM last) AS unchanged,
       bool_or(refused) AS refused
FROM h GROUP BY batch_id
"""
