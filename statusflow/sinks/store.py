"""Table and file writers.

Stored tables live under a *store location*: the folder named by the session
setting ``spark.statusflow.store.dir`` or, when that is unset, the session's SQL
warehouse folder.  On a cluster both name shared storage, so every executor and a
restarted driver see the same tables.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.sinks.journal import path_and_files

STORE_SETTING = "spark.statusflow.store.dir"


def store_location(spark: SparkSession) -> str:
    """Root folder of stored tables, read from the session settings."""
    root = spark.conf.get(STORE_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of stored table ``name``."""
    return f"{store_location(spark)}/{name}"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the store for one run of ``job`` (stream checkpoints,
    message logs).  The name is unique, so runs never share state by accident."""
    return f"{store_location(spark)}/{job}/run-{uuid.uuid4().hex}"


def replace_table(
    df: DataFrame, spark: SparkSession, name: str, location: str | None = None
) -> DataFrame:
    """Replace stored table ``name`` as a whole with ``df`` and return the stored
    rows.  Reading back the written files cuts the lineage of ``df``.

    The rows go to a folder of their own, which then becomes the current version, so a
    refresh that fails leaves the table as it was, and rows read before stay readable."""
    loc = location or table_location(spark, name)
    known = read_if_exists(spark, f"{loc}/versions")
    last = known.agg(F.max("version")).first()[0] if known is not None else 0
    folder = f"rows-{uuid.uuid4().hex}"
    df.write.option("compression", "snappy").parquet(f"{loc}/{folder}")
    entry = spark.createDataFrame([(last + 1, folder)], "version BIGINT, folder STRING")
    entry.write.mode("append").parquet(f"{loc}/versions")
    stored = current_table(spark, loc)
    stored.createOrReplaceTempView(name)
    return stored


def read_if_exists(spark: SparkSession, location: str) -> DataFrame | None:
    """The Parquet table at ``location``, or None where there is none yet.  Any other
    failure to read it is raised."""
    try:
        return spark.read.parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_table(spark: SparkSession, location: str) -> DataFrame:
    """The current rows of a table that :func:`replace_table` keeps at ``location``."""
    versions = spark.read.parquet(f"{location}/versions")
    folder = versions.agg(F.max_by("folder", "version")).first()[0]
    return spark.read.parquet(f"{location}/{folder}")


def replaced_folders(spark: SparkSession, location: str, before: datetime) -> list[str]:
    """Folders of versions that were replaced earlier than ``before`` (a time with a zone),
    for the store's own clean-up.  The current version is never among them; a version is
    read until the next one is there, so that one's time counts."""
    versions = read_if_exists(spark, f"{location}/versions")
    if versions is None:
        return []
    folders = [r.folder for r in versions.orderBy("version").collect()]  # one row per refresh
    out = []
    for folder, successor in zip(folders, folders[1:]):
        path, files = path_and_files(spark, f"{location}/{successor}")
        there = files.exists(path_and_files(spark, f"{location}/{folder}")[0])
        if there and files.getFileStatus(path).getModificationTime() < before.timestamp() * 1000:
            out.append(f"{location}/{folder}")
    return out


def append_table(
    df: DataFrame, location: str, partition_by: list[str] | None = None
) -> None:
    """Append ``df`` to the Parquet table at ``location``."""
    writer = df.write.mode("append").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def replace_partitions(df: DataFrame, partition_by: list[str], location: str) -> None:
    """Write ``df`` replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(location)
    )


def write_change_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write ``df`` as numbered change batch ``batch_id`` of the table at
    ``table_dir`` (Snappy Parquet, folder ``batch_id=N``).

    Only that batch's folder is replaced, so a retry with the same number is
    idempotent and other batches are untouched.  An empty ``df`` writes no batch.
    """
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy("batch_id")
        .parquet(table_dir)
    )


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV files with one header row and no index column,
    replacing the folder's content.  Fields holding the delimiter, a double quote
    or a line break are quoted with inner quotes doubled; NULL is an empty field."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )


def materialize(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for results that are both written
    and returned.  Uses Spark's reliable checkpoint when the session names a
    checkpoint folder (``spark.checkpoint.dir``, shared storage on a cluster);
    otherwise writes the rows to a fresh folder under the store."""
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    location = new_run_folder(spark, "materialized")
    df.write.parquet(location)
    return spark.read.parquet(location)
