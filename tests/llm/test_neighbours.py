"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from statusflow.llm import neighbours

VECTORS = "vec_id long, embedding array<double>, rank int, score double"


def nearest(rows, query_id, k):
    """Ids and products of the ``k`` largest inner products."""
    usable = {i: np.array(v) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    own = usable[query_id]
    scores = [(-float((v * own).sum()), i) for i, v in usable.items() if i != query_id and len(v) == len(own)]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_small_tables_are_searched_whole(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4).tolist(), 1, 0.5) for i in range(12)]
    rows += [(20, None, 1, 0.5), (21, [0.0] * 4, 1, 0.5), (22, [1.0, None, 0.0, 0.0], 1, 0.5)]
    rows += [(23, [float("nan")] * 4, 1, 0.5), (24, [1e200, 0.0, 0.0, 0.0], 1, 0.5), (25, [1.0, 2.0], 1, 0.5), (26, [], 1, 0.5)]
    rows += [(30 + i, rows[3][1], 1, 0.5) for i in range(3)]  # ties
    given = [*rows, rows[5], (None, [1.0] * 4, 1, 0.5)]
    found = neighbours.nearest_vectors(spark.createDataFrame(given, VECTORS), F.col("vec_id") % 5 == 0, 6)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    assert got.keys() == {0, 5, 10, 30}
    for query_id, pairs in got.items():
        wanted = nearest(rows, query_id, 6)
        assert [i for i, _ in pairs] == [i for i, _ in wanted]
        assert np.allclose([s for _, s in pairs], [s for _, s in wanted], rtol=1e-12)


@pytest.mark.parametrize("block", [500, 16_384])
def test_recall(spark, monkeypatch, block):
    """Vectors without any structure, the hardest case, and of unequal length."""
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 48)) * rng.uniform(0.5, 1.5, (3000, 1))
    rows = [(i, v.tolist(), 0, 0.0) for i, v in enumerate(vectors)]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, VECTORS).repartition(4), F.col("vec_id") % 50 == 0)
    got = {}
    for r in found.collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert len(got) == 60 and all(len(x) == 20 for x in got.values())
    hits = sum(len(got[q] & {i for i, _ in nearest(rows, q, 20)}) for q in got)
    assert hits / (20 * 60) >= 0.9


def test_no_vectors(spark):
    assert neighbours.nearest_vectors(spark.createDataFrame([], VECTORS), F.lit(True)).collect() == []
