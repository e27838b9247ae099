"""Small files of a landed table are merged; its rows stay as they were."""

from __future__ import annotations

import os
from statusflow.plans.watchlist import import_watchlist


def test_watchlist_from_saved_rows(spark, tmp_path):
    """Made-up lists, some of them not lists of rows."""
    saved = ['[["Doe, Jo"], [null], ["Doe, Jo"]]', '[[" x ", "more"], []]', "no list", None, "[]"]
    lists = spark.createDataFrame([(text,) for text in saved], "rows string")
    got = import_watchlist(spark, lists, str(tmp_path / "list"))
    assert sorted(r.PlayerName or "" for r in got.collect()) == ["", "", " x ", "Doe, Jo", "Doe, Jo"]
