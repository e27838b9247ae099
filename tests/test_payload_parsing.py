"""Payload parsing checked against straightforward Python parsers (json, ast,
ElementTree) over whole tables, plus edge cases on small rows built here."""

from __future__ import annotations

import ast
import json
import os
import xml.etree.ElementTree as ET
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from statusflow.functions import integer_from_text, iso_timestamp, report_hour, strict_integer_from_text
from statusflow.plans import catalog, stats_api
from statusflow.schemas import GAME_LOG_COLUMNS
from statusflow.sources.payloads import feed_items, positional_rows, result_set_rows


def python_message_ok(value: str) -> bool:
    """Plain-Python decision: a JSON object or Python dict whose values are text
    (or JSON null)."""
    try:
        obj = json.loads(value)
        return isinstance(obj, dict) and all(v is None or isinstance(v, str) for v in obj.values())
    except ValueError:
        pass
    try:
        obj = ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return False
    return isinstance(obj, dict) and all(isinstance(v, str) for v in obj.values())


def row_key(row) -> tuple:
    return tuple(str(x) for x in row)


def table_rows(data_dir: str, name: str, columns: str):
    path = os.path.join(data_dir, f"{name}.parquet")
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{path}')").fetchall()


def python_int(text):
    if text is None:
        return None
    try:
        number = float(text)
    except ValueError:
        return None
    return int(number) if number.is_integer() else None


def test_game_logs_match_python(spark, sf001):
    expected = []
    rows = duckdb.sql(
        f"SELECT fetched_at, body FROM read_parquet('{sf001}/api_responses.parquet') "
        "WHERE endpoint = 'playergamelogs'"
    ).fetchall()
    for fetched, body in rows:
        try:
            env = json.loads(body)
        except ValueError:
            continue
        if not isinstance(env, dict) or not env.get("resultSets"):
            continue
        first = env["resultSets"][0]
        headers = first["headers"]
        for row in first["rowSet"]:
            values = dict(zip(headers, row))
            rec = []
            for name, kind in GAME_LOG_COLUMNS:
                v = values.get(name)
                if kind == "bigint":
                    rec.append(python_int(None if v is None else str(v)))
                elif kind == "double":
                    rec.append(None if v is None else float(v))
                else:
                    rec.append(None if v is None else str(v))
            expected.append(tuple(rec))
    got = [tuple(r)[1:] for r in stats_api.game_logs_from_responses(spark, sf001).collect()]
    assert sorted(got, key=row_key) == sorted(expected, key=row_key)


def test_result_set_positions(spark):
    # made-up envelope: headers I, G, N and one row
    body = json.dumps({"resultSets": [{"name": "x", "headers": ["I", "G", "N"],
                                       "rowSet": [[1, "0022", None]]}]})
    df = spark.createDataFrame([(body,), ("<html>503</html>",)], "body STRING")
    out = result_set_rows(df, [("I", "bigint"), ("G", "string"), ("N", "string"), ("Z", "string")],
                          keep=[]).collect()
    assert [tuple(r) for r in out] == [(1, "0022", None, None)]


def test_integer_from_text(spark):
    df = spark.createDataFrame([("12",), ("12.0",), (None,), ("1600004.0",), ("12.5",), ("x",)],
                               "t STRING")
    got = [r[0] for r in df.select(integer_from_text("t")).collect()]
    assert got == [12, 12, None, 1600004, None, None]
    ok = spark.createDataFrame([("12",), ("12.0",), (None,)], "t STRING")
    assert [r[0] for r in ok.select(strict_integer_from_text("t", "PLAYER_ID")).collect()] == [12, 12, None]
    for bad in ("12.5", "x"):
        one = spark.createDataFrame([(bad,)], "t STRING")
        with pytest.raises(Exception):
            one.select(strict_integer_from_text("t", "PLAYER_ID")).collect()


def test_report_hour_and_iso_text(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 7, 1, 3, 45, 10),), (datetime(2025, 7, 1, 3, 45, 10, 120000),)],
        "ts TIMESTAMP",
    )
    rows = df.select(report_hour("ts").alias("h"), iso_timestamp("ts").alias("iso")).collect()
    assert rows[0]["h"] == datetime(2025, 6, 30, 22, 0, 0)
    assert rows[0]["iso"] == "2025-07-01T03:45:10"
    assert rows[1]["iso"] == "2025-07-01T03:45:10.120000"


def test_feed_limit_and_missing_title(spark):
    # made-up feed: 20 items, the second without a title
    items = []
    for i in range(1, 21):
        title = "" if i == 2 else f"<title>T{i} &amp; co</title>"
        items.append(f"<item>{title}<link>https://example.test/{i}</link></item>")
    body = f'<?xml version="1.0"?><rss version="2.0"><channel>{"".join(items)}</channel></rss>'
    df = spark.createDataFrame([("s", body), ("s", body[:200])], "source STRING, body STRING")
    out = feed_items(df, ["source"], limit=15).orderBy("item").collect()
    assert len(out) == 15
    assert out[1]["title"] is None and out[1]["url"] == "https://example.test/2"
    assert out[0]["title"] == "T1 & co"


def test_table_status_filters(spark, sf001):
    everything = catalog.table_status(spark, sf001).collect()
    only_schema = catalog.table_status(spark, sf001, schema_name="stats_api").collect()
    assert only_schema
    assert all(r["sourceSchemaName"] == "stats_api" and not r["sourceTableName"] for r in only_schema)
    both = catalog.table_status(spark, sf001, "dbo", "teams").collect()
    assert all(r["sourceTableName"] == "teams" for r in both)
    assert len(everything) >= len(only_schema) + len(both)


def test_positional_rows(spark):
    # made-up list literal of names, one of them missing, and a broken literal
    df = spark.createDataFrame([('[["Ames, Jo"], ["Bell, Al", "x"], []]',), ("[[",)], "t STRING")
    out = [tuple(r) for r in positional_rows(df, "t", ["PlayerName"]).collect()]
    assert out == [("Ames, Jo",), ("Bell, Al",), (None,)]


def test_message_values_must_be_text(spark):
    from statusflow.sources.payloads import decoded_message, message_is_valid

    # made-up message bodies
    bodies = [
        ("{'a': 'x', 'b': \"O'Neil\"}", True),
        ('{"a": null, "b": "y"}', True),
        ("{'a': 'it\\'s'}", True),
        ('{"a": "{not: nested}"}', True),
        ("{'a': None}", False),
        ('{"a": 3}', False),
        ('{"a": true}', False),
        ('{"a": {"b": "c"}}', False),
        ("{'a': 'x'} junk", False),
        ("{'a': 'x', 'b", False),
        ("[{'a': 'x'}]", False),
    ]
    df = spark.createDataFrame(bodies, "value STRING, expected BOOLEAN")
    decoded = decoded_message(F.col("value"), ["a", "b"])
    got = df.select("value", "expected", message_is_valid(decoded, F.col("value")).alias("ok"))
    for row in got.collect():
        assert row["ok"] == row["expected"], row["value"]
        assert row["expected"] == python_message_ok(row["value"]), row["value"]
