"""Numbered records of small facts beside a stored table.

A record is a file that is created once and never changed, so two writers that reach for the
same number cannot both have it, and a reader sees either the old or the new newest record.
"""

from __future__ import annotations

import json
import threading

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_one_at_a_time = threading.Lock()  # local file systems only check before they create


def path_and_files(spark: SparkSession, location: str):
    """``location`` as a Hadoop path, and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def newest_record(
    spark: SparkSession, folder: str, before: int | None = None
) -> tuple[int, dict | None]:
    """The number and content of the newest record in ``folder`` (of those ``before`` a
    number): 0 where there is none yet, and no content while the record is being written."""
    path, files = path_and_files(spark, folder)
    if not files.exists(path):
        return 0, None
    names = [str(f.getPath().getName()) for f in files.listStatus(path)]
    numbers = [int(name) for name in names if name.isdecimal()]
    newest = max((n for n in numbers if before is None or n < before), default=0)
    if not newest:
        return 0, None
    stream = files.open(path_and_files(spark, f"{folder}/{newest:020d}")[0])
    try:
        text = bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
    try:
        return newest, json.loads(text)
    except json.JSONDecodeError:
        return newest, None


def add_record(spark: SparkSession, folder: str, number: int, content: dict) -> bool:
    """Write record ``number``; False if another writer has it already."""
    path, files = path_and_files(spark, f"{folder}/{number:020d}")
    with _one_at_a_time:
        try:
            stream = files.create(path, False)
        except Py4JJavaError as error:
            if "AlreadyExists" not in error.java_exception.getClass().getName():
                raise
            return False
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
    return True
