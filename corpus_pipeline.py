"""From raw documents to packed training sequences, one stored table after each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.llm import line_crf, minhash, mixing, packing, passages
from statusflow.llm.storage import read_table, shared_folder, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of poor quality, as learnt from the labelled ones."""
    return line_crf.good_documents(docs, line_crf.fit(docs, read_table(spark, data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return minhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages that several documents share."""
    return passages.remove_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source towards its target, some of them repeatedly."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage."""
    docs = read_table(spark, data_dir, "documents")
    folder = shared_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"{folder}/{name.replace(' ', '-')}")
    return docs
