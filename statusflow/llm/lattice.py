"""Near-duplicate embeddings by lattice hashing.

Random projections take a vector to eight dimensions, where the E8 lattice packs its cells
densely; a vector belongs to the cell it falls in and to the nearest cells around it, in
several tables.  Vectors that share a cell are compared by cosine, which gives the linked
groups, and links are then counted within each group.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.llm.components import connected_components
from statusflow.llm.rolling import mixed
from statusflow.llm.storage import read_table, shared_folder, stored

TABLES = 6
#: Cells around its own that a vector belongs to.
PROBES = 3
#: Width of a cell for unit vectors; with these figures a pair at cosine 0.9 shares a cell
#: with a probability of about 0.98.
WIDTH = 1.25
#: Vectors of a block; larger groups are compared block by block.
BLOCK = 1024


@lru_cache(maxsize=1)
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of the lattice."""
    pairs = [
        [a if k == i else b if k == j else 0 for k in range(8)]
        for i, j in itertools.combinations(range(8), 2)
        for a, b in itertools.product((1, -1), repeat=2)
    ]
    halves = [x for x in itertools.product((0.5, -0.5), repeat=8) if sum(x) % 2 == 0]
    return np.array(pairs + [list(x) for x in halves])


def nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole points with an even sum: round, and where the sum is odd round the
    worst coordinate the other way."""
    rounded = np.rint(points)
    off = points - rounded
    odd = np.flatnonzero(rounded.sum(1) % 2)
    worst = np.abs(off[odd]).argmax(1)
    rounded[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return rounded


def nearest_cell(points: np.ndarray) -> np.ndarray:
    """The nearest points of the E8 lattice: whole points of even sum, or those moved by a
    half everywhere."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(1) < ((points - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def cells(vectors: np.ndarray) -> np.ndarray:
    """Codes of all cells that each unit vector belongs to, ``TABLES * (PROBES + 1)``."""
    around = neighbours()
    out = []
    for table in range(TABLES):
        random = np.random.default_rng([table, vectors.shape[1]])
        points = vectors @ random.normal(size=(vectors.shape[1], 8)) / WIDTH
        own = nearest_cell(points)
        # squared distances to the neighbours, without what is the same for all
        far = (around**2).sum(1) - 2 * (points - own) @ around.T
        close = np.argpartition(far, PROBES, axis=1)[:, :PROBES]
        found = np.concatenate([own[:, None], own[:, None] + around[close]], axis=1)
        codes = np.full(found.shape[:2], vectors.shape[1] * TABLES + table, np.uint64)
        for i in range(8):
            codes = mixed(codes + (2 * found[:, :, i]).astype(np.int64).view(np.uint64))
        out.append(codes)
    return np.concatenate(out, axis=1).view(np.int64)


def _with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["unit"].value_lengths().to_numpy()
        codes = [None] * len(lengths)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            unit = batch["unit"].take(pa.array(rows)).flatten().to_numpy().reshape(-1, length)
            for row, found in zip(rows, cells(unit)):
                codes[row] = found
        yield pa.RecordBatch.from_arrays(
            [batch["node"], pa.array(codes, pa.list_(pa.int64()))], ["node", "cells"]
        )


def grouped(members: DataFrame) -> DataFrame:
    """Put the vectors of each ``key`` (more than one) side by side in rows of at most about
    two blocks, every pair of vectors in exactly one row.  ``members`` has ``key``,
    ``node``, ``copies`` and ``unit``."""
    sizes = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.count(F.lit(1)).alias("n"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = members.join(sizes.where("n > 1"), "key").withColumn("own", own)
    others = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.struct("node", "copies", "unit", F.col("own").alias("block"))
    return others.groupBy(
        "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    ).agg(F.collect_list(side).alias("side")).select("low", "high", "side")


def _links(batch: pa.RecordBatch, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each row of :func:`grouped`: nodes, copies, and the linked pairs ``i``, ``j``."""
    lists = batch["side"]
    flat = lists.flatten()
    nodes, copies, blocks = (flat.field(c).to_numpy() for c in ("node", "copies", "block"))
    units = flat.field("unit")
    values, starts = units.flatten().to_numpy(), np.cumsum(units.value_lengths().to_numpy())
    starts = np.append(0, starts)
    ends = np.cumsum(lists.value_lengths().to_numpy())
    for first, last, low, high in zip(
        np.append(0, ends[:-1]), ends, batch["low"].to_pylist(), batch["high"].to_pylist()
    ):
        unit = values[starts[first] : starts[last]].reshape(last - first, -1)
        block = blocks[first:last]
        if low == high:
            i, j = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
        else:
            a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
            i, j = np.nonzero(unit[a] @ unit[b].T >= cosine)
            i, j = a[i], b[j]
        yield nodes[first:last], copies[first:last], i, j


def linked_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``,
    ``embedding``) by links of a cosine of ``cosine`` or more.

    Vectors that are NULL, zero, empty or hold a NULL or non-finite number link with
    nothing, and neither do vectors of different lengths.  ``component_id`` is the smallest
    ``vec_id`` reachable, ``kept`` marks that vector.
    """
    spark = vectors.sparkSession
    folder = shared_folder(spark, "linked-vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0
    )
    largest = F.array_max(F.transform("embedding", F.abs))
    # scaled by the largest part first, so that no square overflows or vanishes
    scaled = F.transform("embedding", lambda x: x / F.col("largest"))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    units = (
        rows.where(fine)
        .groupBy("embedding")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
        .withColumn("largest", largest)
        .withColumn("scaled", scaled)
        .withColumn("length", length)
        .withColumn("unit", F.transform("scaled", lambda x: x / F.col("length")))
    )
    nodes = stored(
        units.select("embedding", "copies", "least", "unit").withColumn("node", F.monotonically_increasing_id()),
        f"{folder}/nodes",
    )
    found = stored(nodes.select("node", "unit").mapInArrow(_with_cells, "node long, cells array<long>"), f"{folder}/cells")
    shared = found.select("node", F.explode("cells").alias("key")).join(
        nodes.select("node", "copies", "unit"), "node"
    )

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, _, i, j in _links(batch, cosine):
                if len(i):
                    # each to the smallest it reaches: as connected as all links, but few
                    root = np.arange(len(node))
                    while True:
                        low = np.minimum(root[i], root[j])
                        changed = (low < root[i]).any() or (low < root[j]).any()
                        np.minimum.at(root, i, low)
                        np.minimum.at(root, j, low)
                        if not changed:
                            break
                    tied = np.flatnonzero(root != np.arange(len(node)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node[tied]), pa.array(node[root[tied]])], ["a", "b"]
                    )

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, copies, i, j in _links(batch, cosine):
                n = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node), pa.array(n.astype(np.int64))], ["node", "n"]
                )

    components = stored(
        connected_components(grouped(shared).mapInArrow(edges, "a long, b long")), f"{folder}/components"
    )
    joined = nodes.select("node", "copies", "unit").join(components, "node")
    linked = (
        grouped(joined.withColumnRenamed("component", "key"))
        .mapInArrow(counts, "node long, n long")
        .groupBy("node")
        .agg(F.sum("n").alias("n"))
    )
    labelled = nodes.drop("unit").join(components, "node", "left").join(linked, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    known = labelled.join(least, "component").select(
        "embedding", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9 or more."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"), 0.9)
