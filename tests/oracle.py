"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime, timezone

import duckdb
from pyspark.sql import DataFrame


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in rec) for rec in cur.fetchall()]
    return columns, sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str,
                ignore: tuple[str, ...] = ()) -> None:
    """Assert that ``df`` and ``sql`` return the same multiset of rows."""
    cols, expected = sql_rows(con, sql)
    assert [c for c in df.columns] == cols, (df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = sorted((tuple(r[i] for i in keep) for r in spark_rows(df)),
                 key=lambda r: tuple((x is None, str(x)) for x in r))
    exp = sorted((tuple(r[i] for i in keep) for r in expected),
                 key=lambda r: tuple((x is None, str(x)) for x in r))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for a, b in zip(got, exp):
        assert a == b, f"first difference: {a} != {b}"
