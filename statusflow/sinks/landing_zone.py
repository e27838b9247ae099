"""A landing zone: a folder of numbered change files that another system replicates.

A change file is one Parquet file named by its number, padded with zeros to 20 digits.
``_metadata.json`` beside the files names the key columns.  Other names that start with ``_``
are work in progress.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statusflow.sinks.journal import path_and_files

DIGITS = 20


def file_name(number: int) -> str:
    return f"{number:0{DIGITS}d}.parquet"


def change_files(spark: SparkSession, zone: str) -> list[int]:
    """The numbers of the change files in ``zone``, in order.  Folders and names that start
    with ``_`` are left aside; any other Parquet file is an error."""
    path, files = path_and_files(spark, zone)
    if not files.exists(path):
        return []
    found = []
    for status in files.listStatus(path):
        name = str(status.getPath().getName())
        if status.isDirectory() or name.startswith("_") or not name.endswith(".parquet"):
            continue
        if not re.fullmatch(rf"[0-9]{{{DIGITS}}}\.parquet", name):
            raise ValueError(f"{name} in {zone} is not the name of a change file")
        found.append(int(name.removesuffix(".parquet")))
    return sorted(found)


def write_change_files(batches: DataFrame, zone: str, key: Sequence[str]) -> None:
    """Write each change batch of ``batches`` (by ``batch_id``) that ``zone`` lacks as a
    change file.  Files are written aside and moved when complete, in the order of their
    numbers."""
    spark = batches.sparkSession
    path, files = path_and_files(spark, zone)
    files.mkdirs(path)
    keys, _ = path_and_files(spark, f"{zone}/_metadata.json")
    if not files.exists(keys):
        stream = files.create(keys, False)
        stream.write(bytearray(json.dumps({"keyColumns": list(key)}).encode()))
        stream.close()
    there = change_files(spark, zone)
    aside = f"{zone}/_writing-{uuid.uuid4().hex}"
    # a change file is one file, so one task writes it
    (
        batches.where(~F.col("batch_id").isin(there))
        .repartition("batch_id")
        .write.option("compression", "snappy")
        .partitionBy("batch_id")
        .parquet(aside)
    )
    folder, _ = path_and_files(spark, aside)
    complete = {}
    for status in files.listStatus(folder):
        name = str(status.getPath().getName())
        if name.startswith("batch_id="):
            (part,) = [f.getPath() for f in files.listStatus(status.getPath()) if str(f.getPath().getName()).endswith(".parquet")]
            complete[int(name.removeprefix("batch_id="))] = part
    for number in sorted(complete):
        if not files.rename(complete[number], path_and_files(spark, f"{zone}/{file_name(number)}")[0]):
            raise OSError(f"change file {number} cannot be moved to {zone}")


def read_change_files(spark: SparkSession, zone: str, numbers: Sequence[int], schema: StructType) -> DataFrame:
    """The rows of change files ``numbers``, with ``batch_id`` from the files' names; columns
    that a file lacks are NULL."""
    stored = StructType([field for field in schema if field.name != "batch_id"])
    paths = [f"{zone}/{file_name(number)}" for number in numbers]
    number = F.regexp_extract("_metadata.file_name", "^([0-9]+)", 1).cast("long").alias("batch_id")
    return spark.read.schema(stored).parquet(*paths).select("*", number).select(*schema.names)
