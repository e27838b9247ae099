"""Counts, distinct values, top-k and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, column: str, name: str = "Count") -> DataFrame:
    """Rows per value of ``column`` (hash aggregate with map-side partial counts)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(facet, value)`` for every distinct value of each of ``columns``, in one
    scan: the columns are unpivoted, then de-duplicated together."""
    long = df.unpivot([], list(columns), "facet", "value")
    return long.distinct()


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (planned as a bounded top-k, no full sort)."""
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, order: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` value."""
    return df.orderBy(F.col(order).asc()).limit(n)


def row_count(df: DataFrame) -> int:
    """Number of rows of ``df`` (an action)."""
    return df.count()
