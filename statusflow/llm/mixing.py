"""Mix the documents of several sources to target shares of a token budget.

Systematic sampling: within a source the expected copies of its documents are summed
up in order of size, one random offset is added, and a document is taken once for each
whole number its step crosses.  Neighbours in the order have nearly the same size, so
what a source contributes stays within about one document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statusflow.llm.storage import read_table, shared_folder, stored
from statusflow.llm.text import word_count

#: A source contributes at most this many times its own size.
MOST_REPEATS = 3.0
#: Slices of each size class of a source, so that a source holding most of the corpus
#: is numbered by many tasks.
SLICES = 64


def source_targets(sources: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add ``rate`` (expected copies of each document) and ``target`` to one row per
    source with ``source_size`` and ``weight``.

    Targets share the total size by weight; none exceeds ``most_repeats`` times its
    source's size, and what that cuts off is shared again among the others.  The sources
    that hit the limit come first in the order of ``source_size / weight``; the common
    level is the largest of the levels reached after each of them.
    """
    in_order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_key")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    onward = in_order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spare = F.sum("source_size").over(whole) - most_repeats * F.coalesce(
        F.sum("source_size").over(before), F.lit(0)
    )
    level = F.max("step").over(whole)
    rate = F.when(
        F.col("source_size") > 0,
        F.least(F.lit(most_repeats), F.col("level") * F.col("weight") / F.col("source_size")),
    ).otherwise(0.0)
    return (
        sources.withColumn("step", spare / F.sum("weight").over(onward))
        .withColumn("level", level)
        .withColumn("rate", rate)
        .withColumn("target", F.col("rate") * F.col("source_size"))
        .drop("step", "level")
    )


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Add ``weight``: 1, 2, 3, 1, ... over the sources by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))


def with_copies(
    rows: DataFrame, weights: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``rows``.

    ``rows`` has ``source`` (NULL is a source of its own), ``size`` and ``tie``, a value
    that orders documents of equal size, besides any columns to carry along.
    ``weights`` has ``source`` and a positive ``weight``; without it the sources weigh
    1, 2, 3 in turn.  A source that ``weights`` does not name gets no copies.  Sizes of
    0 are sampled like others.  The same input and seed give the same copies.
    """
    spark = rows.sparkSession
    chunk = ["source_key", "size_class", "slice"]
    placed = (
        rows.withColumn("source_key", _null_safe(F.col("source")))
        .withColumn("size_class", F.floor(4 * F.log2(F.col("size") + 1)).cast("int"))
        .withColumn("slice", F.pmod(F.xxhash64("tie"), F.lit(SLICES)).cast("int"))
    )
    chunks = stored(
        placed.groupBy(*chunk).agg(
            F.first("source").alias("source"),
            F.count(F.lit(1)).alias("n"),
            F.sum("size").alias("chunk_size"),
        ),
        shared_folder(spark, "mix-chunks"),
    )
    sources = chunks.groupBy("source_key").agg(
        F.first("source").alias("source"), F.sum("chunk_size").alias("source_size")
    )
    if weights is None:
        weighed = cyclic_weights(sources)
    else:
        named = weights.select(
            _null_safe(F.col("source")).alias("source_key"), F.col("weight").cast("double")
        )
        weighed = sources.join(named, "source_key")
    targets = source_targets(weighed).select("source_key", "source_size", "target", "rate")
    earlier = Window.partitionBy("source_key").orderBy("size_class", "slice")
    starts = chunks.select(
        *chunk, (F.sum("n").over(earlier) - F.col("n")).alias("n_before")
    ).join(targets, "source_key")
    within = Window.partitionBy(*chunk).orderBy("size", "tie")
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    place = F.col("n_before") + F.row_number().over(within)
    # every document of a source expects `rate` copies, so the running sum is a product
    crossed = F.floor(place * F.col("rate") + offset) - F.floor(
        (place - 1) * F.col("rate") + offset
    )
    return (
        placed.join(starts, chunk)
        .withColumn("copies", F.least(crossed, F.ceil("rate")).cast("long"))
        .drop(*chunk, "n_before", "rate")
    )


def _null_safe(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def mixed_documents(
    docs: DataFrame, weights: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """The documents of the mix: rows of ``docs`` with all their columns, each repeated
    as often as the mix takes it.  An empty table gives an empty mix."""
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("tie"),
    )
    taken = with_copies(rows, weights, seed).where("copies > 0")
    repeated = taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("document.*")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix of all documents takes from each: its size in words, its source's
    size and target, the copies and the words taken."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.col("doc_id").alias("tie")
    )
    return with_copies(rows).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        "source",
    )
