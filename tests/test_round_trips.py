"""Jobs without a SQL statement, checked by exact round trips and by plain Python
re-implementations over whole tables."""

from __future__ import annotations

import csv
import glob
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import sorted_rows
from statusflow.plans import stats_api
from statusflow.schemas import (
    CAREER_COLUMNS,
    PLAYER_GAME_LOG_COLUMNS,
    ROSTER_COLUMNS,
)


def python_int(value):
    if value is None:
        return None
    try:
        number = float(value)
    except ValueError:
        return None
    return int(number) if number.is_integer() else None


def python_result_rows(data_dir, endpoint, columns, where=lambda params: True):
    """Rows of the first result set of every usable capture, typed like the jobs."""
    path = os.path.join(data_dir, "api_responses.parquet")
    out = []
    for params, fetched, body in duckdb.sql(
        f"SELECT params, fetched_at, body FROM read_parquet('{path}') WHERE endpoint = '{endpoint}'"
    ).fetchall():
        if not where(params):
            continue
        try:
            env = json.loads(body)
        except ValueError:
            continue
        if not isinstance(env, dict) or not env.get("resultSets"):
            continue
        first = env["resultSets"][0]
        for row in first.get("rowSet") or []:
            values = dict(zip(first["headers"], row))
            rec = []
            for name, kind in columns:
                v = values.get(name)
                if kind == "bigint":
                    rec.append(python_int(v))
                elif kind == "double":
                    rec.append(None if v is None else float(v))
                else:
                    rec.append(None if v is None else str(v))
            out.append(tuple(rec))
    return sorted(out, key=lambda r: tuple(str(x) for x in r))


@pytest.mark.parametrize(
    "job,endpoint,columns,where",
    [
        (stats_api.player_game_log, "playergamelog", PLAYER_GAME_LOG_COLUMNS, None),
        (stats_api.career_stats, "playercareerstats", CAREER_COLUMNS, None),
        (stats_api.season_roster, "commonallplayers", ROSTER_COLUMNS,
         lambda params: params.get("Season") == "2025-26"),
    ],
    ids=["player_game_log", "career_stats", "season_roster"],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_result_sets_match_python(spark, scale, job, endpoint, columns, where):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = python_result_rows(data_dir, endpoint, columns, where or (lambda p: True))
    got = sorted((tuple(r)[1:] for r in job(spark, data_dir).collect()),
                 key=lambda r: tuple(str(x) for x in r))
    assert got == expected


def test_roster_headers_match_python(spark, sf001):
    path = os.path.join(sf001, "api_responses.parquet")
    expected = []
    for body, in duckdb.sql(
        f"SELECT body FROM read_parquet('{path}') WHERE endpoint = 'commonallplayers'"
    ).fetchall():
        try:
            env = json.loads(body)
        except ValueError:
            continue
        if isinstance(env, dict) and env.get("resultSets"):
            expected += [(i, h) for i, h in enumerate(env["resultSets"][0]["headers"], 1)]
    got = [(r["position"], r["header"]) for r in stats_api.season_roster_headers(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


def test_csv_export_round_trip(spark, sf001, tmp_path):
    folder = str(tmp_path / "csv")
    back = stats_api.export_player_game_logs_csv(spark, sf001, folder)
    rows = stats_api.player_game_log(spark, sf001)
    # timestamps are written as yyyy-MM-dd HH:mm:ss[.ffffff]
    stamp = F.regexp_replace(
        F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.000000$", ""
    )
    text = rows.select(
        stamp.alias("fetched_at"),
        *[F.col(c).cast("string").alias(c) for c in rows.columns if c != "fetched_at"],
    )
    assert sorted_rows(back) == sorted_rows(text)
    files = glob.glob(os.path.join(folder, "*.csv"))
    assert files
    for path in files:
        with open(path, newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            header = next(reader)
            assert header == rows.columns
            assert all(len(line) == len(header) for line in reader)


def test_csv_quoting(spark, tmp_path):
    from statusflow.sinks.store import export_csv

    # made-up values with the delimiter, quotes and a line break
    df = spark.createDataFrame([('a,b', 'say "hi"', "two\nlines", None, "")],
                               "w STRING, x STRING, y STRING, z STRING, e STRING").coalesce(1)
    folder = str(tmp_path / "q")
    export_csv(df, folder)
    (path,) = glob.glob(os.path.join(folder, "*.csv"))
    content = open(path, encoding="utf-8").read()
    assert content == 'w,x,y,z,e\n"a,b","say ""hi""","two\nlines",,""\n'


def test_news_list_reverses_the_send_order(spark):
    from datetime import datetime

    from helpers import new_data_dir, write_table
    from statusflow.plans import news
    from statusflow.schemas import NEWS_RAW_SCHEMA

    # made-up feed run: articles A, B, C sent in that order, plus an older run
    sent = datetime(2025, 12, 31, 10, 0, 0)
    older = datetime(2025, 12, 30, 10, 0, 0)
    rows = [
        ("A", "u/a", "wire", sent, 0, sent, 11),
        ("B", "u/b", "wire", sent, 0, sent, 12),
        ("C", "u/c", "wire", sent, 0, sent, 13),
        ("Old", "u/o", "wire", older, 0, older, 5),
    ]
    data_dir = new_data_dir()
    write_table(spark.createDataFrame(rows, NEWS_RAW_SCHEMA), data_dir, "news_raw")
    listed = [r["Article"] for r in news.news_list(spark, data_dir).collect()]
    assert listed == ["C", "B", "A"]


def test_change_batch_reader_skips_underscore_files(spark, tmp_path):
    from statusflow.sinks.store import write_change_batch
    from statusflow.sources.tables import read_change_batches

    table = str(tmp_path / "batches")
    rows = spark.createDataFrame([(7, "001", 10)], "PLAYER_ID BIGINT, GAME_ID STRING, PTS BIGINT")
    write_change_batch(rows, table, 1)
    # an unfinished upload next to the batch folder
    rows.write.parquet(str(tmp_path / "batches" / "batch_id=2" / "_upload"))
    got = read_change_batches(spark, table)
    assert [tuple(r) for r in got.select("batch_id", "PLAYER_ID").collect()] == [(1, 7)]
