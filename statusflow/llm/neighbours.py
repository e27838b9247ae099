"""Approximate nearest neighbours by counting collisions on single projections.

Vectors are dealt into blocks.  Each block keeps its vectors' values on many random
projections, every projection in sorted order.  A query opens a window around its own value
on each of them and widens all windows together, which is the same as hashing again with
longer cells but needs no new table.  A vector that lies in enough windows is compared
exactly.  Windows stop growing once everything as near as the neighbours already found would
have shown up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statusflow.llm.storage import read_table

#: Vectors of a block on average.
BLOCK = 16_384
PROJECTIONS = 64
#: Half a window's width, for vectors at distance 1.  A projection keeps 68 % of such pairs
#: within it.
REACH = 1.0
INSIDE = 0.6827
#: Windows that must hold a vector: what a vector at the searched distance falls short of in
#: about one case of nine.
THRESHOLD = int(PROJECTIONS * INSIDE - 1.2 * (PROJECTIONS * INSIDE * (1 - INSIDE)) ** 0.5)
#: First searched distance between unit vectors, and its growth.
START, GROWTH = 0.4, 1.25


class Block:
    """The vectors of one block with their sorted projections.

    The largest inner product becomes the least distance by one more dimension: vectors are
    scaled to at most length 1 and filled up to it there, where queries have nothing.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.largest = np.abs(vectors).max()
        small = vectors / self.largest
        square = (small**2).sum(1)
        self.longest = square.max() ** 0.5
        filled = np.sqrt(np.maximum(0, 1 - square / square.max()))
        self.axes = np.random.default_rng(vectors.shape[1]).normal(size=(PROJECTIONS, vectors.shape[1] + 1))
        values = self.axes @ np.column_stack([small / self.longest, filled]).T
        order = values.argsort(1)
        # one array for all projections, each with a range of its own
        self.shift = np.arange(PROJECTIONS) * 100.0
        self.values = (np.take_along_axis(values, order, 1) + self.shift[:, None]).ravel()
        self.order = order.ravel()

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest vectors found, in any order."""
        unit = query / np.abs(query).max()
        length = (unit**2).sum() ** 0.5
        centre = self.axes[:, :-1] @ (unit / length) + self.shift
        low = high = self.values.searchsorted(centre)
        # how often a window held each vector; below zero once it has been compared
        hits = np.zeros(len(self.ids), np.int64)
        done = -PROJECTIONS - 1
        hits[self.ids == own_id] = done
        best, found = np.empty(0), np.empty(0, np.int64)
        radius = START
        while True:
            left = self.values.searchsorted(centre - REACH * radius)
            right = self.values.searchsorted(centre + REACH * radius)
            ends = np.concatenate([left, high]).tolist(), np.concatenate([low, right]).tolist()
            hits += np.bincount(np.concatenate([self.order[a:b] for a, b in zip(*ends)]), minlength=len(hits))
            low, high = left, right
            # no two vectors are farther apart than 2
            new = np.flatnonzero(hits >= (THRESHOLD if radius < 2 else 0))
            if len(new):
                hits[new] = done
                # summed row by row, so that equal vectors have equal products
                best = np.append(best, (self.vectors[new] * query).sum(1))
                found = np.append(found, new)
                nearest = np.lexsort((self.ids[found], -best))[:k]
                best, found = best[nearest], found[nearest]
            farthest = 2.0
            if len(found) == k:
                cosine = best[-1] / self.largest / self.longest / np.abs(query).max() / length
                farthest = max(0.0, 2 - 2 * cosine) ** 0.5
            if radius >= min(2, farthest):
                return self.ids[found], best
            radius = min(radius * GROWTH, farthest)


def _searched(k: int):
    """Reads each block's vectors, then the queries that pass by it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block, ids, vectors = None, None, [], []
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("length", "block", "query")], 1)
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
            for first, last in zip(starts, np.append(starts[1:], len(keys))):
                length, number, query = keys[first].tolist()
                if key != (length, number):
                    key, block, ids, vectors = (length, number), None, [], []
                own = batch["vec_id"].slice(first, last - first).to_numpy()
                rows = batch["vector"].slice(first, last - first).flatten().to_numpy().reshape(-1, length)
                if not query:
                    ids.append(own)
                    vectors.append(rows)
                    continue
                if block is None:
                    block = Block(np.concatenate(ids), np.concatenate(vectors))
                    ids, vectors = [], []
                found = [block.search(a, row, k) for a, row in zip(own, rows)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(own, [len(x) for x, _ in found])),
                        pa.array(np.concatenate([x for x, _ in found])),
                        pa.array(np.concatenate([x for _, x in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    return search


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) where ``queries`` holds, its
    ``k`` nearest others by inner product, nearest first, ties to the smaller ``vec_id``:
    ``query_id``, ``rank``, ``vec_id``, ``score``.

    Vectors that are NULL, empty, zero, without a ``vec_id`` or with a NULL or non-finite
    number take no part, and vectors of different lengths never meet.  Rows that share a
    ``vec_id`` are one vector, the least of them in the order of arrays.
    """
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0
    )
    usable = (
        vectors.select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast("array<double>").alias("vector"),
            F.coalesce(queries, F.lit(False)).alias("query"),
        )
        .where(fine & F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
        .withColumn("length", F.size("vector"))
    )
    blocks = usable.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    rows = usable.join(blocks, "length")
    members = rows.select(
        "length", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), F.lit(0).alias("query"), "vec_id", "vector"
    )
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    asked = rows.where("query").select("length", everywhere, F.lit(1).alias("query"), "vec_id", "vector")
    order = ["length", "block", "query"]
    found = (
        members.unionByName(asked)
        .repartition("length", "block")
        .sortWithinPartitions(*order)
        .select(*[F.col(c).cast("long") for c in order], "vec_id", "vector")
        .mapInArrow(_searched(k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
