"""Row filters of the dashboard and view queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusflow.functions.columns import add_days, as_column, timestamp_literal, utc_date


def membership(column: str, values: Sequence[str] | None) -> Column | None:
    """Predicate ``column IN values``; ``None`` means no predicate (all values) and
    an empty list matches nothing.  Matching is exact and case-sensitive."""
    if values is None:
        return None
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(column).isin(values)


def facet_filter(
    df: DataFrame,
    team: Sequence[str] | None = None,
    matchup: Sequence[str] | None = None,
    gamedate: Sequence[str] | None = None,
) -> DataFrame:
    """AND of the dashboard's three multi-select filters on ``Team``, ``Matchup``
    and ``GameDate``."""
    for column, values in (("Team", team), ("Matchup", matchup), ("GameDate", gamedate)):
        predicate = membership(column, values)
        if predicate is not None:
            df = df.where(predicate)
    return df


def trailing_window(
    df: DataFrame,
    ts: str,
    as_of: datetime | str,
    days: int = 7,
    include_upper: bool = False,
    day: str | None = "EventEnqueuedDate",
) -> DataFrame:
    """Rows with ``ts`` strictly after ``as_of - days``; with ``include_upper``
    also at or before ``as_of``.  The bounds are constants, so they reach the
    Parquet scan as pushed filters.  When the table is partitioned by the UTC
    date of ``ts`` (column ``day``), the same bounds on the date prune whole
    partitions, which Spark does not derive from the timestamp by itself."""
    end = timestamp_literal(as_of)
    start = add_days(end, -days)
    cond = F.col(ts) > start
    if include_upper:
        cond = cond & (F.col(ts) <= end)
    if day and day in df.columns:
        cond = cond & (F.col(day) >= utc_date(start))
        if include_upper:
            cond = cond & (F.col(day) <= utc_date(end))
    return df.where(cond)


def not_contains(column, needle: str) -> Column:
    """True unless ``column`` contains ``needle``, ignoring case; NULL counts as
    the empty string."""
    c = F.lower(F.coalesce(as_column(column), F.lit("")))
    return ~c.contains(needle.lower())
