"""Remove passages that stand elsewhere too, in the same document or in another.

Suffixes are sorted and neighbours with a long common beginning are repeats.  Two suffixes
are compared in logarithmic time: prefix hashes and a binary search give the length of
their common beginning, and the next byte decides.  Only suffixes that can have a twin are
sorted: every passage is filed under the smallest hash of its short stretches, which its
twins share, and most files hold one stretch of text or equal ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.llm.rolling import Rolling, mixed
from statusflow.llm.storage import read_table, shared_folder, stored
from statusflow.llm.tokens import groups_of

#: Bytes of a passage, and of the stretches of which the smallest names its file.
PASSAGE, STRETCH = 200, 50
WIDTH = PASSAGE - STRETCH + 1
#: Passages of a text that are hashed at once; a longer text is worked through in parts.
PART = 1 << 20
#: Segments sorted together, about; files with more are split first.
TOGETHER = 4000
#: Distances at which the passages of large files are filed anew: the second time each alone.
SPLITS = (25, 1)
FILED = "file long, whole long, text_key long, place long, beside long, again long"


def smallest(codes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, by doubling."""
    n, reach = len(codes) - width + 1, 1
    while 2 * reach <= width:
        codes = np.minimum(codes[:-reach], codes[reach:])
        reach *= 2
    return np.minimum(codes[:n], codes[width - reach : width - reach + n])


def segments(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The passages of ``text`` in runs that share their smallest stretch: its hash, the
    hash of the run's bytes, first passage, number of passages, place of the stretch."""
    rolling = Rolling(np.frombuffer(text, np.uint8))
    stretches = mixed(rolling.windows(STRETCH)[: len(text) - STRETCH + 1])
    low = np.uint64(max(1, len(stretches)).bit_length())
    # the place in the low bits tells equal stretches apart, the first one wins
    ranked = (stretches >> low << low) | np.arange(len(stretches), dtype=np.uint64)
    at = (smallest(ranked, WIDTH) & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    n = np.diff(first, append=len(at))
    whole = mixed(rolling.of(first, first + n - 1 + PASSAGE) + n.astype(np.uint64))
    return stretches[at[first]], whole, first, n, at[first]


def neighbours(whole: np.ndarray, again: np.ndarray) -> pa.Array:
    """For each segment of a text whose hash is below those of both neighbours: a hash of
    the two.  NULL for the others, so never for two segments in a row, and for those that
    come ``again``."""
    out, low = np.zeros(len(whole), np.uint64), np.zeros(len(whole), bool)
    if len(whole) > 2:
        left, own, right = whole[:-2], whole[1:-1], whole[2:]
        low[1:-1] = (own < left) & (own < right) & (again[1:-1] == 0)
        out[1:-1] = mixed(mixed(left) + right)
    return pa.array(out.view(np.int64), mask=~low)


def segments_by_part(text: bytes, part: int) -> Iterator[tuple[np.ndarray, ...]]:
    """:func:`segments` of every ``part`` passages of ``text``.  A segment that goes on in the
    next part is two, so its twins elsewhere are of another kind and sorting finds them.

    A phrase said over and over gives equal segments in a row.  Only the first of them is
    returned, and last the distance from it to the last one, 0 for a segment alone."""
    for begin in range(0, len(text) - PASSAGE + 1, part):
        file, whole, first, n, at = segments(text[begin : begin + part + PASSAGE - 1])
        head = np.flatnonzero(np.append(True, (file[1:] != file[:-1]) | (whole[1:] != whole[:-1])))
        again = first[np.append(head[1:], len(first)) - 1] - first[head]
        yield file[head], whole[head], first[head] + begin, n[head], at[head] + begin, again


def _file(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, keys = batch["text"].to_pylist(), batch["text_key"].to_numpy()
        for first, last in groups_of(texts, 2_000_000):
            found = [(i, s) for i in range(first, last) for s in segments_by_part((texts[i] or "").encode(), part)]
            if found:
                file, whole, start, n, at, again = (np.concatenate(x) for x in zip(*(s for _, s in found)))
                owner = np.repeat(keys[[i for i, _ in found]], [len(s[0]) for _, s in found])
                beside = pa.concat_arrays([neighbours(s[1], s[5]) for _, s in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(owner), pa.array(start << 16 | n << 8 | at - start), beside, pa.array(again)],
                    ["file", "whole", "text_key", "place", "beside", "again"],
                )


def common(rolling: Rolling, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of the passages at ``a`` and ``b``: the longest with
    equal hashes, by binary search."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), PASSAGE)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = rolling.of(a, a + middle) == rolling.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sorted_suffixes(data: np.ndarray, rolling: Rolling, at: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The suffixes ``at`` in the order of their first :data:`PASSAGE` bytes within each
    group.  ``group`` is in ascending order.

    Mergesort from the bottom up, all runs of one length at once: a suffix moves on by the
    number of suffixes of the neighbouring run that come before it, which a binary search
    in that run finds.
    """
    size = np.bincount(group)
    begin = np.cumsum(size) - size
    order = at.copy()
    run = 1
    while len(size) and run < size.max():
        live = np.flatnonzero(size[group] > run)
        offset = live - begin[group[live]]
        own = offset // run
        sibling = begin[group[live]] + (own ^ 1) * run
        end = np.minimum(sibling + run, (begin + size)[group[live]])
        low = np.minimum(sibling, end)
        high, left = end.copy(), own % 2 == 0
        start = low.copy()
        mine = order[live]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            a, b = mine[open_], order[middle]
            n = common(rolling, a, b)
            full = n == PASSAGE
            n = np.minimum(n, PASSAGE - 1)
            # equal suffixes of the left run stay first
            before = np.where(full, ~left[open_], data[b + n] < data[a + n])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        pair = begin[group[live]] + own // 2 * 2 * run
        moved = order.copy()
        moved[pair + offset % run + low - start] = mine
        order, run = moved, run * 2
    return order


def repeated(segments_: list[bytes], files: np.ndarray, at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For every passage of ``segments_`` in a row, whether another segment of its file has
    it.  ``at`` is the place of the shared stretch in each segment, ``n`` its passages."""
    data = np.frombuffer(b"".join(segments_), np.uint8)
    rolling = Rolling(data)
    starts = np.cumsum([0, *map(len, segments_)])[:-1]
    owner = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    # twins lie in one file at the same distance from the shared stretch
    scope = np.unique(files, return_inverse=True)[1][owner] * 256 + at[owner] - step
    by_scope = np.argsort(scope, kind="stable")
    group = np.cumsum(np.diff(scope[by_scope], prepend=scope[by_scope[:1]]) != 0)
    several = np.bincount(group)[group] > 1
    items, group = by_scope[several], group[several]
    out = np.zeros(len(owner), bool)
    if not len(items):
        return out
    group = np.cumsum(np.diff(group, prepend=group[0]) != 0)
    places = starts[owner] + step
    order = sorted_suffixes(data, rolling, places[items], group)
    a, b = order[:-1], order[1:]
    near = np.flatnonzero(group[:-1] == group[1:])
    near = near[common(rolling, a[near], b[near]) == PASSAGE]
    # equal hashes are confirmed byte by byte
    window = np.lib.stride_tricks.sliding_window_view(data, PASSAGE)
    same = [
        (window[a[part]] == window[b[part]]).all(1) for part in np.array_split(near, len(near) // 20_000 + 1)
    ]
    near = near[np.concatenate(same)]
    item_of = np.full(len(data), -1)
    item_of[places] = np.arange(len(places))
    out[item_of[a[near]]] = out[item_of[b[near]]] = True
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for batch in batches:
        for key, text, wanted in zip(*(batch[c].to_pylist() for c in ("text_key", "text", "wanted"))):
            data, rows = text.encode(), []
            for segment in wanted:
                start, n = segment["place"] >> 16, segment["place"] >> 8 & 255
                rows.append((segment["file"], key, segment["place"], data[start : start + n - 1 + PASSAGE]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["file", "text_key", "place", "bytes"],
            )


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated passages; the rows come in order of ``file``."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        place = table["place"].to_numpy()
        n = place >> 8 & 255
        hit = repeated(table["bytes"].to_pylist(), table["file"].to_numpy(), place & 255, n)
        owner = np.repeat(np.arange(len(n)), n)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        hits = np.flatnonzero(hit)
        first = hits[np.diff(hits, prepend=-2) + (np.diff(owner[hits], prepend=-1) != 0) > 1] if len(hits) else hits
        last = hits[np.append(np.isin(hits[1:], first), True)] if len(hits) else hits
        begin = (place >> 16)[owner[first]]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(table["text_key"].to_numpy()[owner[first]]),
                pa.array(begin + step[first]),
                pa.array(begin + step[last] + PASSAGE),
            ],
            ["text_key", "start", "end"],
        )

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= TOGETHER:
            table = pa.Table.from_batches(waiting).combine_chunks()
            file = table["file"].to_numpy()
            done = 0
            while len(file) - done >= TOGETHER:
                # whole files only; the last one may go on in the next batch
                end = np.searchsorted(file, file[done + TOGETHER - 1], "right")
                if end == len(file):
                    end = np.searchsorted(file, file[-1])
                if end <= done:
                    break
                yield spans(table.slice(done, end - done))
                done = end
            waiting = table.slice(done).to_batches()
    if sum(map(len, waiting)):
        yield spans(pa.Table.from_batches(waiting))


def _refile(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
    """Split the wanted segments of each text and file them anew, under the hash of a stretch
    of ``PASSAGE + 1 - step`` bytes that lies a whole number of ``step`` before the shared one.
    Twins lie at the same distance from the shared stretch, so they meet again."""
    for batch in batches:
        for key, text, every in zip(*(batch[c].to_pylist() for c in ("text_key", "text", "wanted"))):
            data = text.encode()
            for begin in range(0, len(every), TOGETHER):
                place = np.array([segment["place"] for segment in every[begin : begin + TOGETHER]])
                n, start = place >> 8 & 255, place >> 16
                # the segments' bytes in a row; `shift` leads from there to their places
                size = n - 1 + PASSAGE
                rolling = Rolling(np.frombuffer(b"".join(data[a : a + k] for a, k in zip(start, size)), np.uint8))
                shift = start - np.cumsum(size) + size
                owner = np.repeat(np.arange(len(n)), n)
                at = (start + (place & 255) - shift)[owner]
                passage = (start - shift)[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
                steps = (at - passage) // step
                first = np.flatnonzero(np.diff(owner * 256 + steps, prepend=-1))
                n = np.diff(first, append=len(owner))
                start, at, shift = passage[first], at[first], shift[owner[first]]
                stretch = at - steps[first] * step
                file = mixed(rolling.of(stretch, stretch + PASSAGE + 1 - step) + np.uint64(step))
                whole = mixed(rolling.of(start, start + n - 1 + PASSAGE) + n.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(np.full(len(n), key)), pa.array(start + shift << 16 | n << 8 | at - start), pa.nulls(len(n), pa.int64()), pa.array(np.zeros(len(n), np.int64))],
                    ["file", "whole", "text_key", "place", "beside", "again"],
                )


def judged_segments(filed: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Segments with an equal one elsewhere (``text_key``, ``place``, ``again``), and one of
    each kind from the files that hold several ``kinds``.

    A kind that always stands between the same two others is left out of the first: these
    are as frequent, so they are named, and together they cover every byte of it.

    Files and kinds are counted before rows meet, and the counts are stored, so that Spark
    can split the join of a file that holds a large part of all segments.
    """
    filed = stored(filed, f"{folder}/filed")
    # a segment that comes again in a row has its twin there
    rows = F.count(F.lit(1)) + F.count_if(F.col("again") > 0)
    files = stored(filed.groupBy("file").agg(rows.alias("n")).where("n > 1").select("file"), f"{folder}/files")
    shared = stored(filed.join(files, "file", "left_semi"), f"{folder}/shared")
    kinds = stored(
        shared.groupBy("file", "whole").agg(
            rows.alias("n"),
            F.min(F.struct("text_key", "place")).alias("one"),
            ((F.count("beside") == F.count(F.lit(1))) & (F.min("beside") == F.max("beside"))).alias("covered"),
        ),
        f"{folder}/kinds",
    )
    equal = shared.join(kinds.where("n > 1 and covered is not true"), ["file", "whole"], "left_semi").select("text_key", "place", "again").distinct()
    several = stored(kinds.groupBy("file").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), f"{folder}/several")
    return equal, kinds.join(several, "file").select("file", "one.*", "kinds")


def repeated_spans(docs: DataFrame, most: int = TOGETHER, part: int = PART) -> DataFrame:
    """``text_key`` and ``spans`` (start and end in bytes, maybe overlapping) of all repeated
    passages of the texts in ``docs``, which has ``text_key``, a hash of ``text``.

    Equal segments cover each other; in files with different ones, one of each kind is
    sorted.  A file of more than ``most`` kinds, as a very common line makes, is split by
    longer stretches, in the end by whole passages, which leaves nothing to sort.
    """
    folder = shared_folder(docs.sparkSession, "passages")
    texts = docs.groupBy("text_key").agg(F.first("text").alias("text"))

    def with_texts(segments_: DataFrame) -> DataFrame:
        wanted = segments_.groupBy("text_key").agg(F.collect_list(F.struct("file", "place")).alias("wanted"))
        return texts.join(wanted, "text_key").select("text_key", "text", "wanted")

    filed = docs.select("text_key", "text").mapInArrow(partial(_file, part=part), FILED)
    equal, different = judged_segments(filed, f"{folder}/{STRETCH}")
    covered, sortable = [equal], [different.where(F.col("kinds") <= most)]
    for step in SPLITS:
        large = different.where(F.col("kinds") > most)
        if large.isEmpty():
            break
        filed = with_texts(large).mapInArrow(partial(_refile, step=step), FILED)
        equal, different = judged_segments(filed, f"{folder}/{PASSAGE + 1 - step}")
        covered.append(equal)
        sortable.append(different.where(F.col("kinds") <= most))
    sorted_ = (
        with_texts(reduce(DataFrame.union, sortable))
        .mapInArrow(_cut, "file long, text_key long, place long, bytes binary")
        .repartition("file")
        .sortWithinPartitions("file")
        .mapInArrow(_sort, "text_key long, start long, end long")
    )
    start = F.shiftright("place", 16)
    length = F.shiftright("place", 8).bitwiseAND(F.lit(255)) - 1 + PASSAGE
    equal = reduce(DataFrame.union, covered).select("text_key", start.alias("start"), (start + length + F.col("again")).alias("end"))
    every = stored(equal.union(sorted_), f"{folder}/spans")
    return every.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            data = (text or "").encode()
            kept, at, n_spans = [], 0, 0
            end = -1
            for start, stop in sorted((s["start"], s["end"]) for s in spans or []):
                if start > end:
                    n_spans += 1
                    kept.append(data[at:start])
                end = at = max(end, stop)
            kept.append(data[at:])
            rest = b"".join(kept)
            digest = hashlib.sha256(rest).hexdigest()
            # a cut inside a character takes the whole character
            left = text if not spans else rest.decode(errors="ignore")
            rows.append((len(data), len(data) - len(rest), n_spans, digest, left))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], *columns], ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
        )


def without_repeats(docs: DataFrame, most: int = TOGETHER, part: int = PART) -> DataFrame:
    """Take every byte that lies in a passage of :data:`PASSAGE` bytes found elsewhere, all
    occurrences alike, judged on the texts as they are given.

    Returns ``row`` (the other columns of ``docs``), ``n_bytes``, ``n_removed``,
    ``n_spans``, ``kept_sha256`` and ``kept_text``.  A NULL text is empty and stays NULL.
    At most about ``most`` segments are sorted together, and ``part`` passages of a text hashed
    together.
    """
    # texts are large: none travels twice
    others = [F.lit(None).cast("int").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.select(F.struct(*others).alias("row"), F.xxhash64("text").alias("text_key"), F.col("text"))
    spans = repeated_spans(keyed, most, part)
    kind = keyed.schema["row"].dataType.simpleString()
    return (
        keyed.join(spans, "text_key", "left")
        .select("row", "text", "spans")
        .mapInArrow(_remove, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    )


def remove_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``; documents of which nothing is
    left go."""
    cut = without_repeats(docs).where("n_removed = 0 or n_removed < n_bytes")
    names = [F.col("kept_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return cut.select(*names)


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages takes from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
