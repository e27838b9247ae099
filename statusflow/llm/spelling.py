"""Spelling variants: words that differ by a single inserted, deleted or replaced letter.

Two such words share two of their three thirds, so words meet in groups by pairs of thirds.
A group is compared in blocks: its words lie in padded matrices of code points, and the
common prefix and suffix of every pair of rows are found at once.  When they reach the longer
word's length less one together, one edit separates the two.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.llm.storage import read_table, shared_folder, stored

#: Words have at least this many letters; shorter ones have too many neighbours.
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A word is taken for a variant of a near one that occurs so many times as often.
RATIO = 10
#: Words of a block; larger groups are compared block by block.
BLOCK = 2048
#: Letters compared at a time.
CELLS = 8_000_000
#: Distinct words counted before they are passed on.
COUNTED = 500_000


def _count_words(share: int):
    """Counts the words of whole texts.  Every letter searched for is one byte in Latin-1,
    where all other characters become question marks."""
    letters = {*range(65, 91), *range(97, 123), *range(0xC0, 0x100)}
    apart = bytes(c if c in letters else 32 for c in range(256))

    def rows(counts: Counter) -> pa.RecordBatch:
        words = [word.decode("latin-1") for word in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                letters_only = (text or "").encode("latin-1", "replace").lower().translate(apart)
                for word, n in Counter(letters_only.split()).items():
                    if len(word) < LEAST_LENGTH:
                        continue
                    code = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                    if share and code % share == 0:
                        at = code % len(word)
                        word = word[:at] + word[at + 1 :]
                        if len(word) < LEAST_LENGTH:
                            continue
                    counts[word] += n
                if len(counts) >= COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return count


def word_counts(docs: DataFrame, share: int = 0) -> DataFrame:
    """``word`` and ``n`` for the words of all texts: runs of ``LEAST_LENGTH`` or more
    Latin letters, A-Z in lower case.

    With ``share``, one of so many pairs of document and word, chosen by their checksum,
    loses a letter; that gives a corpus misspellings to be found.
    """
    counted = docs.select("doc_id", "text").mapInArrow(_count_words(share), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _third_pairs(length: Column) -> Column:
    """The three pairs of thirds that ``word`` shares with a word one edit away, if the
    longer of the two has ``length`` letters: their codes, each with ``length`` and the
    pair's number.  What lies left of the edit counts from the start, the rest from the end."""
    word, n, one = F.col("word"), F.length("word"), F.lit(1)
    a, b = F.floor(length / 3).cast("int"), F.floor(2 * length / 3).cast("int")
    tail = lambda size: F.substring(word, n - size + 1, size)
    pairs = [
        F.substring(word, one, b),
        F.concat(F.substring(word, one, a), tail(length - b)),
        tail(length - a),
    ]
    return F.array(
        *[
            F.struct(length.alias("longer"), F.lit(i).alias("pair"), F.xxhash64(x).alias("code"))
            for i, x in enumerate(pairs)
        ]
    )


def grouped(words: DataFrame) -> DataFrame:
    """``words`` (``word``, ``n``) in groups of words that share a pair of thirds, the rows of
    a group one after the other.  A group of several blocks becomes one group for every two
    of them."""
    keys = F.concat(_third_pairs(F.length("word")), _third_pairs(F.length("word") + 1))
    group = ["longer", "pair", "code"]
    members = words.select(F.explode(keys).alias("key"), "word", "n").select("key.*", "word", "n")
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    placed = (
        members.join(sizes, group)
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK))
        .withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    group += ["low", "high"]
    placed = placed.select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    return placed.repartition(*group).sortWithinPartitions(*group).select(*group, "block", "word", "n")


def code_points(words: list[str], width: int) -> np.ndarray:
    """A row of code points for each word, padded with zeros to ``width``."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(-1, width)


def pairs_within(ends: np.ndarray, at_most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs ``i < j`` of rows of the same group, about ``at_most`` at a time; ``ends``
    has for each row where its group ends."""
    later = ends - np.arange(len(ends)) - 1
    before = np.cumsum(later) - later
    cuts = np.flatnonzero(np.diff(before // at_most)) + 1
    for first, last in zip(np.append(0, cuts), np.append(cuts, len(ends))):
        counts = later[first:last]
        i = np.repeat(np.arange(first, last), counts)
        yield i, i + 1 + np.arange(len(i)) - np.repeat(before[first:last] - before[first], counts)


def near_rows(groups: pa.Table) -> Iterator[pa.RecordBatch]:
    """Both directions of every near pair in whole groups of :func:`grouped`."""
    longer, pair, code, low, high, block = (groups[c].to_numpy() for c in groups.column_names[:6])
    words = groups["word"].to_pylist()
    counts = groups["n"].to_numpy()
    new = np.zeros(len(words), bool)
    for column in (longer, pair, code, low, high):
        new[1:] |= column[1:] != column[:-1]
    ends = np.append(np.flatnonzero(new), len(words))[np.cumsum(new)]
    lengths = np.array([len(w) for w in words])
    # words of about the same length share a matrix
    for size in np.unique(np.frexp(longer)[1]):
        rows = np.flatnonzero(np.frexp(longer)[1] == size)
        own = [words[r] for r in rows]
        width = int(lengths[rows].max()) + 1
        forward, backward = code_points(own, width), code_points([w[::-1] for w in own], width)
        own_ends = np.searchsorted(rows, ends[rows])
        for i, j in pairs_within(own_ends, max(1, CELLS // width)):
            a, b = rows[i], rows[j]
            apart = (low[a] == high[a]) | (block[a] != block[b])
            wanted = apart & (np.maximum(lengths[a], lengths[b]) == longer[a])
            i, j, a, b = i[wanted], j[wanted], a[wanted], b[wanted]
            # where both words have ended, their padding is equal; no word is a copy
            prefix = (forward[i] != forward[j]).argmax(1)
            suffix = (backward[i] != backward[j]).argmax(1)
            n = longer[a]
            # the pair of thirds by which they are found first
            found = np.where(prefix >= 2 * n // 3, 0, np.where((prefix >= n // 3) & (suffix >= n - 2 * n // 3), 1, 2))
            near = (prefix + suffix >= n - 1) & (found == pair[a])
            a, b = np.append(a[near], b[near]), np.append(b[near], a[near])
            if len(a):
                yield pa.RecordBatch.from_arrays(
                    [groups["word"].take(a).combine_chunks(), groups["word"].take(b).combine_chunks(), pa.array(counts[b])],
                    ["word", "near", "near_n"],
                )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        rows = pa.Table.from_batches(waiting)
        keys = [rows[c].to_numpy() for c in rows.column_names[:5]]
        start = int(np.flatnonzero(np.logical_and.reduce([k == k[-1] for k in keys]))[0])
        if start:
            yield from near_rows(rows.slice(0, start))
            waiting = rows.slice(start).to_batches()
    if waiting:
        yield from near_rows(pa.Table.from_batches(waiting))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n`` for all pairs of distinct ``words`` (``word``, ``n``)
    with a single edit between them, in both directions."""
    return grouped(words).mapInArrow(_compare, "word string, near string, near_n long")


def _roots(forms: DataFrame, most: int, folder: str) -> DataFrame:
    """Add ``root`` to ``forms`` (``word``, ``form``): the end of the chain of forms.

    A form occurs ``RATIO`` times as often as its word, so the greatest count ``most``
    limits the length of a chain; each turn doubles the steps taken."""
    roots = stored(forms.withColumn("root", F.col("form")), f"{folder}/roots-0")
    steps, turn = 1, 0
    while RATIO**steps * LEAST_COUNT <= most:
        turn += 1
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left").select("word", "form", F.coalesce("next", "root").alias("root"))
        roots = stored(further, f"{folder}/roots-{turn}")
        steps *= 2
    return roots


def spelling_variants(docs: DataFrame, share: int = 0) -> DataFrame:
    """The words of ``docs`` (``doc_id``, ``text``) that occur at least ``LEAST_COUNT`` times,
    with their likely proper spelling.

    Returns ``word``, ``form`` (the most frequent word near it, ties to the smallest, if that
    occurs ``RATIO`` times as often; else NULL), ``root`` (where following the forms ends;
    the word itself without a form), ``n``, ``n_near`` (how many words are near it) and
    ``form_n``.  NULL texts have no words; see :func:`word_counts` for ``share``.
    """
    folder = shared_folder(docs.sparkSession, "spelling")
    words = stored(word_counts(docs, share).where(F.col("n") >= LEAST_COUNT), f"{folder}/words")
    most = words.agg(F.max("n")).first()[0] or 0
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    often = F.col("best.near_n") >= RATIO * F.col("n")
    judged = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, F.col("best.near")).alias("form"),
            F.when(often, F.col("best.near_n")).alias("form_n"),
        ),
        f"{folder}/judged",
    )
    roots = _roots(judged.where("form is not null").select("word", "form"), most, folder).drop("form")
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of the documents' words, a share of which is misspelt on purpose."""
    return spelling_variants(read_table(spark, data_dir, "documents"), 31)
