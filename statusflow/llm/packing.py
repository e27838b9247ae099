"""Pack documents into as few training sequences as possible.

A document longer than a sequence is cut into pieces; pieces that fill a sequence need no
packing.  The others are packed by a grouping genetic algorithm: an individual is a set of
sequences, crossover puts well-filled sequences of one parent whole into the other, drops
the sequences that now repeat a document, and puts the displaced documents back by best
fit.  Documents are dealt at random into groups of bounded size; several islands evolve
each group apart, pass their best individual on to the next island, and evolve again.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.llm.storage import read_table, shared_folder, stored
from statusflow.llm.tokens import encoder, groups_of, tokenizer_file

SEQUENCE = 1024
#: Documents of a group on average.
GROUP = 4096
ISLANDS = 3
POPULATION = 4
#: Generations without a better individual after which evolution stops.
PATIENCE = 3
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

class Bins:
    """Sequences being filled: the ``members`` of each and how full it is."""

    def __init__(self, members: list[tuple[int, ...]] = (), fills: list[int] = ()) -> None:
        self.members, self.fills = list(members), list(fills)

    def __len__(self) -> int:
        return len(self.fills)

    def add(self, members: tuple[int, ...], fill: int) -> None:
        self.members.append(members)
        self.fills.append(fill)

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences are better, then more of them nearly full."""
        return -len(self.fills), sum(map(mul, self.fills, self.fills))

    def well_filled(self) -> int:
        """How full a sequence is at least that is among the fuller half."""
        return sorted(self.fills)[len(self.fills) // 2]


def best_fit(lengths: list[int], items: list[int], bins: Bins, capacity: int) -> Bins:
    """Add ``items`` to ``bins``, longest first, each to the fullest bin that has room.

    ``open_`` has the bins by free space and ``mask`` a bit for each space that has one,
    so the tightest is found at once.
    """
    members, fills = bins.members, bins.fills
    open_: dict[int, list[int]] = {}
    mask = 0
    for at, fill in enumerate(fills):
        if fill < capacity:
            open_.setdefault(capacity - fill, []).append(at)
            mask |= 1 << (capacity - fill)
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        if fits := mask >> length:
            free = length + (fits & -fits).bit_length() - 1
            at = open_[free].pop()
            if not open_[free]:
                mask ^= 1 << free
            members[at] += (item,)
            fills[at] += length
        else:
            free, at = capacity, len(fills)
            bins.add((item,), length)
        if free > length:
            open_.setdefault(free - length, []).append(at)
            mask |= 1 << (free - length)
    return bins


def crossover(lengths: list[int], a: Bins, b: Bins, capacity: int, rng: random.Random) -> Bins:
    """A child of ``a`` with a random half of the well-filled sequences of ``b``, and with
    some of the emptier sequences of ``a`` opened again."""
    kept, displaced = Bins(), []
    least = b.well_filled()
    for members, fill in zip(b.members, b.fills):
        if fill >= least and rng.random() < 0.5:
            kept.add(members, fill)
    present = set(chain.from_iterable(kept.members))
    least = a.well_filled()
    for members, fill in zip(a.members, a.fills):
        if present.isdisjoint(members):
            if fill >= least or rng.random() < 0.3:
                kept.add(members, fill)
            else:
                displaced += members
        else:
            displaced += [i for i in members if i not in present]
    return best_fit(lengths, _shaken(lengths, displaced, kept, capacity, rng), kept, capacity)


def _shaken(
    lengths: list[int], items: list[int], kept: Bins, capacity: int, rng: random.Random
) -> list[int]:
    """Pair random ``items`` that fill a sequence together into ``kept``; return the rest."""
    rng.shuffle(items)
    cut = len(items) // 2
    by_length: dict[int, list[int]] = {}
    for i in items[:cut]:
        by_length.setdefault(lengths[i], []).append(i)
    rest = []
    for i in items[cut:]:
        if partners := by_length.get(capacity - lengths[i]):
            kept.add((i, partners.pop()), capacity)
        else:
            rest.append(i)
    return rest + [i for x in by_length.values() for i in x]


def evolved(lengths: list[int], elites: list[list[list[int]]], seed: int, capacity: int = SEQUENCE) -> Bins:
    """The best individual after some generations from ``elites`` and best-fit starts."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    population = [
        Bins(map(tuple, elite), [sum(map(lengths.__getitem__, x)) for x in elite]) for elite in elites
    ]
    while len(population) < POPULATION and not any(len(x) <= least for x in population):
        items, start = list(range(len(lengths))), Bins()
        if population:
            items = _shaken(lengths, items, start, capacity, rng)
        population.append(best_fit(lengths, items, start, capacity))
    ranked = [(x.fitness(), x) for x in population]
    best, idle = None, 0
    while True:
        ranked = sorted(ranked, key=itemgetter(0), reverse=True)[:POPULATION]
        idle = idle + 1 if ranked[0][0] == best else 0
        if len(ranked[0][1]) <= least or idle == PATIENCE:
            return ranked[0][1]
        best = ranked[0][0]
        for _ in range(len(ranked)):
            (_, a), (_, b) = rng.sample(ranked[:POPULATION], 2)
            child = crossover(lengths, a, b, capacity, rng)
            ranked.append((child.fitness(), child))


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE, end_id: int = 2
) -> DataFrame:
    """The documents' token ids with ``end_id`` at the end, cut to at most ``capacity``:
    one row per piece as in :data:`PIECES`, the first piece of a document taking what is
    left over.  NULL and empty texts are the end id alone."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            doc_ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for first, last in groups_of(texts):
                rows = []
                for doc_id, ids in zip(doc_ids[first:last], encode.encode(texts[first:last])):
                    ids += end
                    n, start = len(ids) // 4, 0
                    stop = (n - 1) % capacity + 1
                    piece = 0
                    while start < n:
                        crc = zlib.crc32(memoryview(ids)[start * 4 : stop * 4])
                        rows.append((doc_id, piece, start, stop - start, crc))
                        start, stop, piece = stop, stop + capacity, piece + 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                    [field.split()[0] for field in PIECES.split(", ")],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def packed(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``length`` from 1 to ``capacity``
    and any other columns but ``item``).  Repeated rows are packed each for itself; an
    empty table stays empty."""
    spark = pieces.sparkSession
    folder = shared_folder(spark, "packing")
    # stored, so that every later step sees the same numbers
    items = stored(pieces.withColumn("item", F.monotonically_increasing_id()), f"{folder}/pieces")
    short = items.where(F.col("length") < capacity)
    groups = max(1, round(short.count() / GROUP))
    dealt = (
        short.groupBy(F.pmod(F.xxhash64("item"), F.lit(groups)).alias("group"))
        .agg(F.sort_array(F.collect_list(F.struct("item", "length"))).alias("items"))
        .select("group", F.col("items.item").alias("items"), F.col("items.length").alias("lengths"))
        .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    )

    def evolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                elites = [x for x in (row["own"], row["guest"]) if x]
                seed = row["group"] * ISLANDS + row["island"] + len(elites)
                bins = evolved(row["lengths"], elites, seed, capacity)
                row |= {"own": bins.members, "n": len(bins), "fill": bins.fitness()[1]}
                yield pa.RecordBatch.from_pylist([row], schema=out)

    many = pa.list_(pa.list_(pa.int64()))
    out = pa.schema(
        {"group": pa.int64(), "island": pa.int32(), "items": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "own": many, "n": pa.int64(), "fill": pa.int64()}
    )
    schema = "group long, island int, items array<long>, lengths array<long>, own array<array<long>>, n long, fill long"
    nobody = F.lit(None).cast("array<array<long>>")
    tasks = min(groups * ISLANDS, 4 * spark.sparkContext.defaultParallelism + groups // 8)
    apart = stored(
        dealt.withColumns({"own": nobody, "guest": nobody})
        .repartition(tasks, "group", "island")
        .mapInArrow(evolve, schema),
        f"{folder}/apart",
    )
    guests = apart.select(
        "group", ((F.col("island") + 1) % ISLANDS).cast("int").alias("island"), F.col("own").alias("guest")
    )
    together = (
        apart.drop("n", "fill")
        .join(guests, ["group", "island"])
        .repartition(tasks, "group", "island")
        .mapInArrow(evolve, schema)
    )
    best = together.groupBy("group").agg(
        F.max_by(F.struct("items", "lengths", "own"), F.struct(-F.col("n"), "fill", "island")).alias("best")
    )
    sequences = best.select("best.items", F.explode("best.own").alias("members")).select(
        F.transform("members", lambda i: F.get("items", i.cast("int"))).alias("members")
    )
    placed = sequences.select(
        F.array_min("members").alias("sequence_id"), F.posexplode("members").alias("place", "item")
    )
    order = placed.join(short.select("item", "length"), "item")
    offsets = order.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "item", "length"))).alias("members")
    )
    at = offsets.select(
        "sequence_id",
        F.posexplode("members").alias("place", "member"),
        F.col("members.length").alias("lengths"),
    ).select(
        F.col("member.item").alias("item"),
        "sequence_id",
        F.aggregate(F.slice("lengths", F.lit(1), F.col("place")), F.lit(0).cast("long"), lambda a, x: a + x).alias("offset"),
    )
    full = items.where(F.col("length") == capacity).select(
        *pieces.columns, F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return short.join(at, "item").select(*pieces.columns, "sequence_id", "offset").unionByName(full)


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of the documents (``doc_id``, ``text``) lies in the sequences."""
    return packed(token_pieces(docs, tokenizer or tokenizer_file()))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences."""
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer)
