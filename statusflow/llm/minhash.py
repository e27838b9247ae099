"""Near-duplicate documents by circulant MinHash, confirmed on their full shingle sets.

One permutation scrambles the shingles, a second one, shifted by one place for each
coordinate, gives the whole signature.  Documents that agree on a band of coordinates meet
in a bucket, where their shingle sets are compared.  One document after the other leads: it
is compared with all others, until those that have not led are linked with each other.  A
group of close copies needs one leader, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.llm.components import connected_components
from statusflow.llm.rolling import LOWER_CODES, Words, mixed
from statusflow.llm.storage import read_table, shared_folder, stored
from statusflow.llm.tokens import groups_of

SHINGLE = 5
BANDS, ROWS = 20, 4
#: Shingles of a block; the buckets of very large groups are compared block by block.
BLOCK = 1_000_000
SIGNATURES = "doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>"


def sets_of(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    runs, docs = Words(texts, LOWER_CODES).shingles(SHINGLE)
    order = np.argsort(docs, kind="stable")
    cuts = np.searchsorted(docs[order], np.arange(1, len(texts)))
    return [np.unique(x) for x in np.split(runs[order], cuts)]


def signatures(sets: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash signatures of the sets that begin at ``starts`` in ``sets``."""
    first = (sets >> np.uint64(32)).astype(np.uint32)  # already scrambled once
    out = np.empty((len(starts), coordinates), np.uint32)
    for shift in range(coordinates):
        x = first - np.uint32(shift)
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        out[:, shift] = np.minimum.reduceat(x, starts)
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        for first, last in groups_of(texts, 1_000_000):
            sets = sets_of(texts[first:last])
            sizes = np.array([len(x) for x in sets])
            full = np.flatnonzero(sizes)
            bands: list[np.ndarray | None] = [None] * len(sets)
            keys = np.zeros((2, len(sets)), np.int64)
            if len(full):
                together = np.concatenate([sets[i] for i in full])
                starts = np.cumsum(sizes[full]) - sizes[full]
                coordinates = signatures(together, starts, BANDS * ROWS).astype(np.uint64)
                codes = np.arange(BANDS, dtype=np.uint64)
                codes = np.broadcast_to(codes, (len(full), BANDS)).copy()
                for row in range(ROWS):
                    codes = mixed(codes) + coordinates[:, row::ROWS]
                for i, found in zip(full, mixed(codes).view(np.int64)):
                    bands[i] = found
                keys[0, full] = np.add.reduceat(together, starts).view(np.int64)
                keys[1, full] = np.add.reduceat(mixed(together), starts).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(first, last - first),
                    batch["text_key"].slice(first, last - first),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys[0]),
                    pa.array(keys[1]),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        for first, last in groups_of(texts, 1_000_000):
            found = [x.view(np.int64) for x in sets_of(texts[first:last])]
            yield pa.RecordBatch.from_arrays(
                [batch["node"].slice(first, last - first), pa.array(found, pa.list_(pa.int64()))],
                ["node", "shingles"],
            )


def links(shingles: np.ndarray, starts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets that begin at ``starts``, enough to connect all sets whose
    similarity is ``percent`` or more, directly or over others.

    The next leader comes from outside the largest group of sets that have not led.  Once
    these are all in one group, every pair of different groups has been compared.
    """
    n = len(starts)
    sizes = np.diff(starts, append=len(shingles))
    _, codes = np.unique(shingles, return_inverse=True)
    marked = np.zeros(codes.max() + 1, bool)
    group, waiting, out = np.arange(n), np.arange(n), []
    leader = 0
    while True:
        own = codes[starts[leader] : starts[leader] + sizes[leader]]
        marked[own] = True
        both = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        marked[own] = False
        near = np.flatnonzero(100 * both >= percent * (sizes + sizes[leader] - both))
        groups, first = np.unique(group[near], return_index=True)
        new = groups != group[leader]
        # one link joins a whole group, so there are fewer links than sets
        out += [(leader, int(i)) for i in near[first[new]]]
        group[np.isin(group, groups[new])] = group[leader]
        waiting = waiting[waiting != leader]
        often = np.bincount(group[waiting], minlength=n)
        others = waiting[group[waiting] != often.argmax()]
        if not len(others):
            return out
        leader = others[0]


def linked_sets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of each ``bucket`` and ``block`` of ``members``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["members"]
            nodes, shingles = (lists.flatten().field(c) for c in ("node", "shingles"))
            nodes, values = nodes.to_numpy(), shingles.flatten().to_numpy()
            starts = np.append(0, np.cumsum(shingles.value_lengths().to_numpy()))
            first, found = 0, []
            for n in lists.value_lengths().to_pylist():
                own = starts[first : first + n + 1]
                pairs = links(values[own[0] : own[-1]], own[:-1] - own[0], percent)
                found += [(nodes[first + i], nodes[first + j]) for i, j in pairs]
                first += n
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    together = members.join(sets, "node").groupBy("bucket", "block")
    side = F.collect_list(F.struct("node", "shingles")).alias("members")
    return together.agg(side).select("members").mapInArrow(compare, "a long, b long")


def classified(docs: DataFrame, percent: int) -> DataFrame:
    """The columns of :func:`near_duplicates` for each row, with ``text_key`` (a hash of the
    text) and ``component``, a number for each group; NULL for texts without words."""
    spark = docs.sparkSession
    folder = shared_folder(spark, "near-duplicates")
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    signed = stored(keyed.mapInArrow(_sign, SIGNATURES), f"{folder}/signed")
    key = ["set_a", "set_b", "n_shingles"]
    # equal sets are one node
    nodes = stored(
        signed.where("n_shingles > 0")
        .groupBy(*key)
        .agg(
            F.min("doc_id").alias("least"),
            F.min(F.struct("doc_id", "text_key")).alias("sample"),
            F.first("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        f"{folder}/nodes",
    )
    members = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    code = F.xxhash64("node")
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("n_shingles").alias("size"),
            F.min("node").alias("leader"),
            F.bit_xor(code).alias("code_a"),
            F.bit_xor(F.xxhash64(code)).alias("code_b"),
        )
        .where("n > 1")
        # copies meet in many buckets; one of those with the same members will do
        .groupBy("n", "code_a", "code_b")
        .agg(F.min(F.struct("bucket", "size", "leader")).alias("chosen"))
        .select("chosen.*")
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    )
    placed = stored(
        members.select("bucket", "node")
        .join(buckets.drop("size"), "bucket")
        .withColumn("block", F.pmod(code, "blocks")),
        f"{folder}/buckets",
    )
    wanted = placed.select("node").distinct().join(nodes, "node").select(
        "node", F.col("sample.doc_id").alias("sample_id"), F.col("sample.text_key").alias("sample_key")
    )
    same = F.col("doc_id").eqNullSafe(F.col("sample_id")) & (F.col("text_key") == F.col("sample_key"))
    sets = stored(
        keyed.join(wanted, same).select("node", "text").mapInArrow(_sets, "node long, shingles array<long>"),
        f"{folder}/sets",
    )
    # the leader of a large bucket is compared in all its blocks, which joins close copies
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    leaders = placed.where("blocks > 1 and node = leader").select("bucket", "node", every_block)
    first = linked_sets(placed.select("bucket", "node", "block").union(leaders).distinct(), sets, percent)
    first = stored(first, f"{folder}/links")
    groups = stored(connected_components(first), f"{folder}/groups")
    # buckets of several blocks with more than one group: also between the blocks
    large = placed.where("blocks > 1").join(groups, "node", "left")
    component = F.coalesce("component", "node")
    several = large.groupBy("bucket").agg(F.min(component).alias("low"), F.max(component).alias("high"))
    apart = large.join(several.where("low != high"), "bucket", "left_semi")
    if not apart.isEmpty():
        crossed = apart.select("bucket", "node", F.col("block").alias("own"), every_block.alias("other"))
        pair = F.struct(F.least("own", "other"), F.greatest("own", "other")).alias("block")
        second = linked_sets(crossed.where("own != other").select("bucket", "node", pair), sets, percent)
        groups = connected_components(first.union(second))
    grouped = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = grouped.join(least, "component").select(*key, "component_id", "component")
    component = F.coalesce("component_id", "doc_id")
    return signed.join(classes, key, "left").select(
        "text_key",
        "component",
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``.  Returns for each row ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (true for that document).  Texts without words are alone.  Rows that repeat a
    ``doc_id`` are nodes of their own.
    """
    return classified(docs, percent).drop("text_key", "component")


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: one row of each group stays, and so does
    every text without words.  Rows that repeat both ``doc_id`` and ``text`` are one row."""
    doc_id = F.col("doc_id").cast("long")
    key = [F.coalesce(doc_id, F.lit(0)).alias("id"), F.xxhash64("text_key", doc_id.isNull()).alias("code")]
    kept = classified(docs, percent).where("kept").select("component", *key)
    grouped = kept.where("component is not null").groupBy("component")
    stay = grouped.agg(F.min(F.struct("id", "code")).alias("row")).select("row.*")
    stay = stay.union(kept.where("component is null").select("id", "code"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, "doc_id", F.xxhash64("text").alias("text_key")).select("row", *key)
    once = rows.groupBy("id", "code").agg(F.first("row").alias("row"))
    return once.join(stay, ["id", "code"], "left_semi").select("row.*")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents at a similarity of 85 % or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), 85)
