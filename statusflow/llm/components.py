"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statusflow.llm.storage import remove_stored, shared_folder, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``, which
    has long columns ``a`` and ``b``; directions, loops and repeats do not matter.

    Stars in turn: each node links its larger neighbours to its smallest one, then its
    smaller neighbours, until every component is a star around its smallest node.  That
    takes about the logarithm of the number of nodes; every turn is stored, and only a
    count and a checksum come to the driver.
    """
    spark = edges.sparkSession
    folder = shared_folder(spark, "components")
    turn, before = 0, None
    links = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a != b")
        .distinct(),
        f"{folder}/0",
    )
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            break
        before, turn = state, turn + 1
        around = links.union(links.select("b", "a"))
        larger = _to_smallest(around).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _to_smallest(larger.where("a > b").distinct())
        links = stored(
            smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a > b")
            .distinct(),
            f"{folder}/{turn}",
        )
        remove_stored(spark, f"{folder}/{turn - 1}")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _to_smallest(links: DataFrame) -> DataFrame:
    """Add ``least``, the smallest of ``a`` and all its neighbours ``b``."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(least, "a")
