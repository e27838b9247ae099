"""The stages of the corpus pipeline in a row, on made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, size int"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdeou", k=rng.randint(2, 9))) for _ in range(n)) + "."
    good = [prose(rng.randint(30, 200)) for _ in range(40)]
    poor = [" ".join(rng.choices(["###", "$$$", "|", "<>", "&&"], k=60)) for _ in range(20)]
    texts = [*good, *poor, good[0], good[1], None, "", prose(5000)]
    rows = [(i, t, None, rng.choice(["a", "b", None]), len(t or ""), "r", 1) for i, t in enumerate(texts)]
    rows += [rows[2], (None, good[3], None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 40), None) for i in range(60)] + [(None, 1, None), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_effect(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, data_dir)
        if name != "packing":
            assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    assert set(range(40)) <= set(ids["quality"]) and not set(range(40, 60)) & set(ids["quality"])
    left = ids["near-duplicates"]
    assert len(left) == len(set(left)) and set(range(40)) <= set(left) and not {60, 61, None} & set(left)
    assert set(ids["packing"]) == set(ids["mixing"]) <= set(left)


def test_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
