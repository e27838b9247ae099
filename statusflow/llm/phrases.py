"""Phrases whose words belong together, from a word index of every shard of texts.

A shard's words, as numbers, are sorted by what follows them.  That order, the word before
each place and where the place before it stands (the last-to-first mapping) form an FM-index
of the shard.  Phrases of equal length are intervals of it; one step along the mapping extends
all of them by a word to the left, and the interval a phrase begins in tells which shorter
phrase it extends to the right.  Counts are summed over all shards, one length after the
other, so that only phrases whose parts are frequent everywhere are counted at all.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statusflow.llm.rolling import BASE, mixed
from statusflow.llm.storage import read_table, shared_folder, stored

LONGEST = 4
LEAST_COUNT = 30
#: A phrase that stands inside a longer one in so many of a hundred cases is a part of it.
PART = 80
SCALE = 2_000_000
TOP = 2000
#: Bytes of text in a shard.
SHARD = 8_000_000
#: Bits of the filter of frequent phrases, 16 MB at every size of corpus.  Once the filter
#: fills up it lets rare phrases pass; they are then counted and dropped.
FILTER_BITS = 1 << 27
BREAK, NOTHING = 1, 0
#: A-Z in lower case, a line feed for every character that ends a piece, a space for a tab.
CHARACTERS = bytes(
    10 if c in b".,;:!?\x0a\x0b\x0c\x0d" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256)
)


class Shard:
    """Words of texts of one language: ``words`` by number, and ``places``, the numbers in
    the order of the texts with :data:`BREAK` between pieces."""

    def __init__(self, texts: list[bytes]) -> None:
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        assert (numbers[b""], numbers[b"\n"]) == (NOTHING, BREAK)
        pieces = b"\n".join([b"", *texts, b""]).translate(CHARACTERS).replace(b"\n", b" \n ")
        tokens = pieces.split(b" ")
        places = np.fromiter(map(numbers.__getitem__, tokens), np.uint32, len(tokens))
        self.places = places[places != NOTHING]
        self.words = list(numbers)

    def codes(self, lang: str, seed: int) -> np.ndarray:
        """A 64-bit code for each word of ``lang``, the same in every shard."""
        own = xxhash.xxh64_intdigest(lang, seed)
        return np.array([xxhash.xxh64_intdigest(word, own) for word in self.words], np.uint64)


class WordIndex:
    """FM-index over ``places``, good for phrases of up to ``depth`` words.

    In the order of what follows them, ``first`` has the word of each place, ``before`` the
    word before it (the Burrows-Wheeler transform) and ``back`` where that one stands.
    """

    def __init__(self, places: np.ndarray, depth: int) -> None:
        n = len(places)
        rank, reach = places.astype(np.uint64), 1
        while reach < depth:  # ranks by twice as many words each time
            pair = rank * np.uint64(n + int(places.max()) + 2)
            pair[: n - reach] += rank[reach:] + np.uint64(1)
            order = pair.argsort(kind="stable")
            pair = pair[order]
            rank[order] = numbered(pair[1:] != pair[:-1])
            reach *= 2
        position = np.empty(n, np.int64)
        position[order] = np.arange(n)
        self.first, self.before, self.back = places[order], places[order - 1], position[order - 1]

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of single words: a number for each place, and whether it is a word."""
        return numbered(self.first[1:] != self.first[:-1]), self.first != BREAK

    def extended(self, intervals: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of phrases with one more word on the left.  Each place moves to the
        one before it, which puts that word in front of all phrases at once."""
        rest, longer = np.empty_like(intervals), np.empty_like(whole)
        rest[self.back] = intervals
        longer[self.back] = whole & (self.before != BREAK)
        return numbered((self.first[1:] != self.first[:-1]) | (rest[1:] != rest[:-1])), longer

    def words_at(self, starts: np.ndarray, length: int) -> list[np.ndarray]:
        """The next ``length`` words from each of ``starts``."""
        onward = np.empty_like(self.back)
        onward[self.back] = np.arange(len(self.back))
        out = []
        for _ in range(length):
            out.append(self.first[starts])
            starts = onward[starts]
        return out


def numbered(new: np.ndarray) -> np.ndarray:
    """Numbers from 0 that rise where ``new`` holds."""
    return np.append(0, np.cumsum(new))


def filter_bits(words: list[np.ndarray]) -> list[np.ndarray]:
    """The bits of the filter for phrases given by the codes of their words."""
    code = np.zeros(len(words[0]), np.uint64)
    for word in words:
        code = mixed(code * np.uint64(BASE) + word)
    return [(code >> np.uint64(32 * i)) % np.uint64(FILTER_BITS) for i in range(2)]


def passes(bits: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """Whether the filter lets each phrase pass."""
    found = [bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) for bit in filter_bits(words)]
    return (found[0] & found[1] & 1).astype(bool)


def in_parts(text: bytes) -> Iterator[bytes]:
    """``text``, cut behind the next end of a piece wherever a shard is full."""
    start = 0
    for end in re.finditer(rb"[.,;:!?\x0A-\x0D]", text) if len(text) > SHARD else ():
        if end.end() - start >= SHARD:
            yield text[start : end.end()]
            start = end.end()
    yield text[start:]


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
    """Whole texts (``lang``, ``text``) by language, in shards of bounded size."""
    waiting: defaultdict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            for part in in_parts(text.encode()):
                waiting[lang].append(part)
                size += len(part)
                if size >= SHARD:
                    yield from ((key, Shard(texts)) for key, texts in waiting.items())
                    waiting.clear()
                    size = 0
    yield from ((key, Shard(texts)) for key, texts in waiting.items())


def counted_words(texts: DataFrame, seed: int) -> DataFrame:
    """``code``, ``lang``, ``word`` and ``n`` for every word of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in shards(batches):
            counts = np.bincount(shard.places, minlength=len(shard.words))
            columns = [
                pa.array(shard.codes(lang, seed).view(np.int64)),
                pa.array([lang] * len(counts)),
                pa.array([word.decode() for word in shard.words]),
                pa.array(counts, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["code", "lang", "word", "n"]).slice(BREAK + 1)

    counts = texts.mapInArrow(count, "code long, lang string, word string, n long")
    return counts.groupBy("code", "lang", "word").agg(F.sum("n").alias("n"))


def counted_phrases(texts: DataFrame, length: int, frequent: DataFrame, seed: int) -> DataFrame:
    """``words`` (codes) and ``n`` of the frequent phrases of ``length`` words.
    ``frequent`` has those of one word less."""
    bits = texts.sparkSession.sparkContext.broadcast(phrase_filter(frequent))
    names = [f"word_{i}" for i in range(length)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(bits.value, np.uint8)
        for lang, shard in shards(batches):
            codes, places = shard.codes(lang, seed), shard.places
            if length == 2:  # rare words part the text like the ends of pieces
                places = np.where(passes(known, [codes])[places], places, np.uint32(BREAK))
            places = places[np.append(True, (places[1:] != BREAK) | (places[:-1] != BREAK))]
            index = WordIndex(places, length)
            intervals, whole = index.phrases()
            for _ in range(length - 1):
                intervals, whole = index.extended(intervals, whole)
            starts = np.flatnonzero(np.append(True, intervals[1:] != intervals[:-1]))
            counts = np.diff(starts, append=len(intervals))
            kept = whole[starts]
            words = [codes[x] for x in index.words_at(starts[kept], length)]
            fine = passes(known, words[:-1]) & passes(known, words[1:])
            columns = [pa.array(x[fine].view(np.int64)) for x in words]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts[kept][fine])], [*names, "n"])

    counts = texts.mapInArrow(count, ", ".join(f"{name} long" for name in [*names, "n"]))
    summed = counts.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    return summed.select(F.array(*names).alias("words"), "n")


def phrase_filter(frequent: DataFrame) -> bytes:
    """A Bloom filter of the phrases ``words``, of the same size however many there are."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = batch["words"].flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
                both = np.concatenate(filter_bits(list(codes.T)))
                yield pa.RecordBatch.from_arrays([pa.array(both.view(np.int64) + 1)], ["bit"])

    chunks = (
        frequent.select("words")
        .mapInArrow(bits, "bit long")
        .groupBy(F.bitmap_bucket_number("bit").alias("chunk"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    out = bytearray(FILTER_BITS // 8)
    for chunk, part in chunks.toLocalIterator():
        out[(chunk - 1) * len(part) : chunk * len(part)] = part
    return bytes(out)


def not_within_longer(phrases: DataFrame) -> DataFrame:
    """``phrases`` (``words``, ``n``) but for those that mostly stand inside a longer one.
    A phrase is no rarer than any longer one around it, so one word more decides."""
    size = F.size("words")
    parts = F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))
    longer = phrases.where(size > 2).select(F.explode(parts).alias("words"), F.col("n").alias("around"))
    most = longer.groupBy("words").agg(F.max("around").alias("around"))
    inside = 100 * F.coalesce("around", F.lit(0)) >= PART * F.col("n")
    return phrases.join(most, "words", "left").where(~inside).select("words", "n")


def scored(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """``lang``, ``words``, ``a``, ``l``, ``r`` and ``score`` of ``phrases`` by their weakest
    cut.  ``parts`` has the counts of all shorter phrases, and the ``lang`` of single words."""
    size = F.size("words")
    cuts = phrases.select(
        "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")
    ).select("*", F.slice("words", F.lit(1), F.col("cut")).alias("left"), F.slice("words", F.col("cut") + 1, size).alias("right"))
    left = parts.select(F.col("words").alias("left"), F.col("n").alias("l"), "lang")
    right = parts.select(F.col("words").alias("right"), F.col("n").alias("r"))
    # exact also where the product passes 64 bits
    score = F.expr(f"cast({SCALE} as decimal(20, 0)) * cast(a as decimal(18, 0)) div (l + r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    joined = cuts.join(left, "left").join(right, "right")
    # the first cut is behind a single word, which knows the language
    return joined.groupBy("words", "a").agg(weakest, F.max("lang").alias("lang")).select(
        "lang", "words", "a", "weakest.l", "weakest.r", "weakest.score"
    )


def collocations(docs: DataFrame) -> DataFrame:
    """The first ``TOP`` phrases of each language of ``docs`` (``lang``, ``text``) by how
    firmly their words belong together: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``.

    A phrase has 2 to ``LONGEST`` words of one piece of text, A-Z in lower case, and occurs
    ``LEAST_COUNT`` times or more (``a``).  Cut in two, its parts occur ``l`` and ``r`` times;
    the score is a's share in them at the weakest cut.  ``n`` counts all words of the
    language.  NULL texts are empty, a NULL language is ``und``; ties go to the more frequent,
    then to the smaller phrase.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text != ''")
    for seed in itertools.count():
        words = stored(counted_words(texts, seed), f"{folder}/words-{seed}")
        if words.groupBy("code").count().where("count > 1").isEmpty():
            break  # else two words share a code, and others are tried
    single = words.where(F.col("n") >= LEAST_COUNT).select(F.array("code").alias("words"), "n", "lang")
    lengths = [single]
    for length in range(2, LONGEST + 1):
        found = counted_phrases(texts, length, lengths[-1], seed)
        lengths.append(stored(found.withColumn("lang", F.lit(None).cast("string")), f"{folder}/length-{length}"))
    phrases = lengths[1]
    for longer in lengths[2:]:
        phrases = phrases.union(longer)
    parts = lengths[0]
    for longer in lengths[1:-1]:
        parts = parts.union(longer)
    of_language = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    judged = scored(not_within_longer(phrases.select("words", "n")), parts)
    # ties stay until the phrases can be read
    first = stored(judged.withColumn("place", F.rank().over(of_language)).where(F.col("place") <= TOP), f"{folder}/first")
    spelt = (
        first.select("words", F.posexplode("words").alias("at", "code"))
        .join(words.select("code", "word"), "code")
        .groupBy("words")
        .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("text"))
        .select("words", F.array_join("text.word", " ").alias("phrase"))
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(of_language.orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (
        first.join(spelt, "words")
        .withColumn("rank", rank)
        .where(F.col("rank") <= TOP)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
    )


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
