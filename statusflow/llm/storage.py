"""Intermediate tables and files in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the dataset folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under ``spark.checkpoint.dir``; where the
    session does not set that, under the SQL warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` to the new folder ``location`` and read it back, which computes it
    once and cuts its lineage with files that outlive any executor."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def remove_stored(spark: SparkSession, location: str) -> None:
    """Delete a table that :func:`stored` wrote in this run and nothing reads any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
