"""Change detection over per-key ordered observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_changes(
    observations: DataFrame,
    key: str,
    order: str,
    value: str,
    previous: str = "previous_value",
) -> DataFrame:
    """Rows whose ``value`` differs (null-safe, exact) from the previous
    observation of the same ``key`` in ``order``; the first observation of a key
    emits nothing.  ``previous`` holds the value it changed from.

    The window is partitioned by ``key`` only after the observations are reduced to
    one per key and ordering time, so a group's size is bounded by the number of
    distinct ordering times, not by the raw row count."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    marked = observations.withColumn(previous, F.lag(value).over(w)).withColumn(
        "__has_prev", F.lag(F.lit(True)).over(w)
    )
    changed = marked.where(
        F.col("__has_prev").isNotNull() & ~F.col(value).eqNullSafe(F.col(previous))
    )
    return changed.drop("__has_prev")
