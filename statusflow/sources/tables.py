"""Readers for the stored tables a job starts from.

A data directory holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of files).  Reads are lazy, so column pruning and
filters of the calling plan reach the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` as a streaming file source.  The file source
    needs a folder or a glob pattern; the pattern ``<table>.parque[t]`` matches
    exactly the table, whether it is one file or a folder of files."""
    return os.path.join(data_dir, f"{name}.parque[t]")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


class Shortcut(NamedTuple):
    """A table that another store owns: its ``name`` in the catalog of this session, and the
    ``target``, the location of its Parquet files."""

    name: str
    target: str


def add_shortcuts(spark: SparkSession, shortcuts: Sequence[Shortcut]) -> None:
    """Make tables of other stores readable by name.  A name that points elsewhere is moved;
    the files belong to their store and stay when a name is dropped."""
    for name, target in shortcuts:
        if spark.catalog.tableExists(name):
            spark.sql(f"DROP TABLE {name}")  # the name only: the table is external
        spark.catalog.createTable(name, path=target, source="parquet")


def read_change_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """All numbered change batches of a table written as ``batch_id=N`` folders,
    with ``batch_id`` taken from the folder name.  Files whose names start with
    ``_`` or ``.`` (commit markers, unfinished uploads) are skipped by the reader.  A
    column that a later batch added is NULL in earlier ones."""
    return spark.read.option("mergeSchema", True).parquet(table_dir)
