"""Messages, reports, batches and tables that are rare but valid, or nearly valid.

All rows here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from statusflow.functions.columns import integer_from_text, strict_integer_from_text
from statusflow.sinks.store import current_table, replace_table
from statusflow.sources.payloads import decoded_message, message_is_valid
from statusflow.sources.tables import read_change_batches


def decoded(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "value string")
    message = decoded_message(F.col("value"), ["title", "url", "source"])
    df = df.withColumn("m", message)
    return [(r[0], r[1]) for r in df.select(message_is_valid(F.col("m"), F.col("value")), "m.title").collect()]


def test_messages_of_any_length_and_python_escapes(spark):
    long = "x" * 1_000_000
    bodies = [
        json.dumps({"title": long, "url": "u", "source": "s"}),
        r"{'title': 'a\xa0b', 'url': 'u', 'source': 's'}",
        r"{'title': 'a\\xa0b', 'url': 'u', 'source': 's'}",
        r"{'title': 'it\'s', 'url': 'u', 'source': 's'}",
        "{'title': 'cut",
        "{'title': 1, 'url': 'u', 'source': 's'}",
    ]
    got = decoded(spark, bodies)
    assert [valid for valid, _ in got] == [True] * 4 + [False] * 2
    assert [title for _, title in got[:4]] == [long, "a\xa0b", r"a\xa0b", "it's"]


def test_whole_numbers_in_text(spark):
    df = spark.createDataFrame([("12",), ("12.0",), ("12.00000000001",), ("x",), (None,)], "t string")
    assert [r[0] for r in df.select(integer_from_text("t")).collect()] == [12, 12, None, None, None]
    with pytest.raises(Exception, match="not an integer"):
        df.where("t like '12.00000%'").select(strict_integer_from_text("t", "ID")).collect()


def test_a_failed_refresh_leaves_the_table(spark, tmp_path):
    where = str(tmp_path / "table")
    old = replace_table(spark.range(3).toDF("n"), spark, "refreshed", where)
    with pytest.raises(Exception):
        replace_table(spark.range(3).select(F.raise_error(F.lit("stop")).alias("n")), spark, "refreshed", where)
    assert current_table(spark, where).count() == 3
    replace_table(spark.range(5).toDF("n"), spark, "refreshed", where)
    assert (current_table(spark, where).count(), old.count()) == (5, 3)


def test_columns_added_by_a_later_batch(spark, tmp_path):
    spark.range(1).toDF("a").write.parquet(f"{tmp_path}/t/batch_id=1")
    spark.range(1).selectExpr("id as a", "id as b").write.parquet(f"{tmp_path}/t/batch_id=2")
    assert set(read_change_batches(spark, f"{tmp_path}/t").columns) == {"a", "b", "batch_id"}
