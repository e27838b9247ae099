"""Quality of documents from their lines, by a linear-chain conditional random field.

Every line is good or bad, given its own features and those of the lines beside it, and
neighbouring lines tend to agree.  The field learns from documents marked good or bad.
The probabilities of a document's lines, weighted by length, make its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.llm.rolling import BLANKS, Words
from statusflow.llm.storage import read_table
from statusflow.llm.tokens import groups_of

#: Labelled documents that the field learns from, at most.
TRAINING_DOCS = 6000
#: Lines of a training sequence; longer documents are several.
TRAINING_LINES = 64
#: Neighbouring lines of one document that the field learns from, at most.
LONGEST = 16 * TRAINING_LINES
#: Words of the windows whose repeats within a text are counted.
WINDOW = 8
STEPS = 300
#: Byte classes: other, blank, a-z, A-Z, 0-9, symbols, ends of sentences, other
#: punctuation, first and further bytes of longer characters.
CLASS = np.zeros(256, np.int64)
CLASS[33:127] = 7
CLASS[97:123], CLASS[65:91], CLASS[48:58] = 2, 3, 4
CLASS[[ord(c) for c in "#*$%&|<>"]] = 5
CLASS[[ord(c) for c in ".!?"]] = 6
CLASS[192:], CLASS[128:192] = 8, 9
CLASS[BLANKS] = 1


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of ``texts``, the text and the bytes of each line.  An empty
    text has one empty line."""
    words = Words(texts)
    ends = np.flatnonzero(words.data == 10)  # also after each text
    line = np.searchsorted(ends, np.arange(len(words.data)))
    n = len(ends)
    counts = np.bincount(line * 10 + CLASS[words.data], minlength=n * 10).reshape(n, 10)
    doc = np.searchsorted(words.ends, ends, "right")
    size = np.diff(ends, prepend=-1) - 1
    word_line = np.searchsorted(ends, words.starts)
    n_words = np.bincount(word_line, minlength=n)
    # words in windows that stand in the text more than once
    runs, run_doc = words.shingles(WINDOW)
    whole = np.flatnonzero(words.doc[: -WINDOW + 1] == words.doc[WINDOW - 1 :])
    _, which, often = np.unique(
        runs[: len(whole)] + run_doc[: len(whole)].astype(np.uint64), return_inverse=True, return_counts=True
    )
    again = np.zeros(len(words.doc) + 1, np.int64)
    repeated = whole[often[which] > 1]
    np.add.at(again, repeated, 1)
    np.add.at(again, np.minimum(repeated + WINDOW, len(words.doc)), -1)
    covered = np.cumsum(again[:-1]) > 0
    n_again = np.bincount(word_line[covered], minlength=n)
    characters = np.maximum(size - counts[:, 1] + 1 - counts[:, 9], 1)
    own = np.column_stack(
        [
            counts[:, 3:9] / characters[:, None],
            np.minimum(characters / np.maximum(n_words, 1), 20) / 10,
            np.log1p(n_words),
            n_again / np.maximum(n_words, 1),
            n_words == 0,
        ]
    )
    same = doc[1:] == doc[:-1]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    first, last = np.append(True, ~same), np.append(~same, True)
    return np.column_stack([own, before, after, first, last]).astype(np.float32), doc, size


class Field:
    """Weights of the features for "good" and of each pair of neighbouring states."""

    def __init__(self, n: int) -> None:
        self.mean, self.scale = np.zeros(n), np.ones(n)
        self.weights, self.bias, self.pairs = np.zeros(n), 0.0, np.zeros((2, 2))

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Log odds of "good" from the features alone."""
        return ((features - self.mean) / self.scale) @ self.weights + self.bias

    def marginals(self, evidence: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over sequences, one per row of ``evidence``: the probability of
        "good" at each place, and the expected number of each pair of states."""
        n, places = evidence.shape
        weight = np.ones((places, n, 2))
        weight[:, :, 1] = np.exp(np.clip(evidence, -30, 30)).T
        step = np.exp(self.pairs)
        forward, back = np.empty_like(weight), np.ones_like(weight)
        forward[0] = weight[0]
        for t in range(places):
            if t:
                forward[t] = forward[t - 1] @ step * weight[t]
            forward[t] /= forward[t].sum(1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(places - 2, -1, -1):
            ahead = weight[t + 1] * back[t + 1]
            inside = t + 1 < lengths
            back[t][inside] = ahead[inside] @ step.T
            back[t] /= back[t].sum(1, keepdims=True)
            both = forward[t][:, :, None] * step * ahead[:, None, :]
            expected += (both / both.sum((1, 2), keepdims=True))[inside].sum(0)
        good = forward * back
        return (good[:, :, 1] / good.sum(2)).T, expected


def in_rows(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sequences of ``values`` as rows, zeros behind the shorter ones."""
    places = np.arange(lengths.max())
    inside = places < lengths[:, None]
    out = np.zeros(inside.shape)
    out[inside] = values[(starts[:, None] + places)[inside]]
    return out


def trained(documents: list[tuple[np.ndarray, int]], penalty: float = 1.0) -> Field:
    """A field fitted to ``documents``: features of the lines, and 1 for good or 0."""
    cut = [
        (lines[i : i + TRAINING_LINES], label)
        for lines, label in documents
        for i in range(0, len(lines), TRAINING_LINES)
    ]
    features = np.concatenate([lines for lines, _ in cut]).astype(float)
    lengths = np.array([len(lines) for lines, _ in cut])
    starts = np.cumsum(lengths) - lengths
    labels = np.array([label for _, label in cut])
    field = Field(features.shape[1])
    field.mean, field.scale = features.mean(0), features.std(0) + 1e-3
    features = (features - field.mean) / field.scale
    inside = np.arange(lengths.max()) < lengths[:, None]
    # both labels count alike, and so do long and short documents
    share = np.where(labels == 1, 1 / max(labels.sum(), 1), 1 / max((1 - labels).sum(), 1))
    seen = np.zeros((2, 2))
    for label in (0, 1):
        seen[label, label] = (lengths - 1)[labels == label].sum()
    row_weight = np.repeat(share / lengths, lengths)
    moments = [np.zeros(len(field.weights) + 5) for _ in range(2)]
    total = max(1, (lengths - 1).sum())
    for turn in range(1, STEPS + 1):
        log_odds = features @ field.weights + field.bias
        good, expected = field.marginals(in_rows(log_odds, starts, lengths), lengths)
        error = (np.repeat(labels, lengths) - good[inside]) * row_weight
        slope = np.concatenate(
            [
                error @ features - 1e-3 * penalty * field.weights,
                [error.sum()],
                ((seen - expected) / total - 0.05 * penalty * field.pairs).ravel(),
            ]
        )
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = 0.05 * (moments[0] / (1 - 0.9**turn)) / (np.sqrt(moments[1] / (1 - 0.99**turn)) + 1e-8)
        field.weights = field.weights + move[:-5]
        field.bias += move[-5]
        field.pairs = field.pairs + move[-4:].reshape(2, 2)
    return field


def scores(field: Field, texts: list[str | None]) -> np.ndarray:
    """The score of each text: the mean probability of its lines, by length."""
    features, doc, size = line_features(texts)
    evidence = field.evidence(features)
    lengths = np.bincount(doc, minlength=len(texts))
    starts = np.cumsum(lengths) - lengths
    good = np.empty(len(doc))
    order = np.argsort(lengths, kind="stable")
    for part in np.array_split(order, max(1, len(order) // 64)):
        rows, _ = field.marginals(in_rows(evidence, starts[part], lengths[part]), lengths[part])
        places = np.arange(rows.shape[1])
        inside = places < lengths[part][:, None]
        good[(starts[part][:, None] + places)[inside]] = rows[inside]
    weight = np.maximum(size, 1)
    return np.bincount(doc, good * weight) / np.bincount(doc, weight)


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> Field:
    """Learn from the documents named in ``labels`` (``doc_id``, ``quality`` 1 or 0), a
    random choice of ``most`` of them where there are more.  Rows with a NULL are left out.
    Of rows that repeat a ``doc_id`` one counts, and of a document with more than
    :data:`LONGEST` lines so many from its middle, which bounds what the driver gets.
    Without any labelled document every text scores 0.5."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for first, last in groups_of(texts, 1_000_000):
                features, doc, _ = line_features(texts[first:last])
                cuts = np.searchsorted(doc, np.arange(1, last - first))
                rows = []
                for lines in np.split(features, cuts):
                    skipped = max(0, len(lines) - LONGEST) // 2
                    rows.append(lines[skipped : skipped + LONGEST].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(rows, pa.binary()), batch["quality"].slice(first, last - first)],
                    ["doc_id", "lines", "quality"],
                )

    # at most `most` rows, so they can go to every executor
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    lines = rows.select("doc_id", "text", "quality").mapInArrow(featured, "doc_id long, lines binary, quality int")
    table = lines.groupBy("doc_id").agg(F.min("lines").alias("lines"), F.min("quality").alias("quality")).toArrow()
    # in one order, so that reruns learn the same
    table = table.sort_by("doc_id")
    width = line_features([""])[0].shape[1]
    documents = [
        (np.frombuffer(lines, np.float32).reshape(-1, width), quality)
        for lines, quality in zip(table["lines"].to_pylist(), table["quality"].to_pylist())
    ]
    return trained(documents) if documents else Field(width)


def scored(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; NULL texts score as empty ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for first, last in groups_of(texts, 1_000_000):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, last - first),
                        pa.array(scores(field, texts[first:last]), pa.float64()),
                    ],
                    ["doc_id", "score"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, field: Field, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores ``least`` or more."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for first, last in groups_of(texts, 1_000_000):
                good = pa.array(scores(field, texts[first:last]) >= least)
                yield batch.slice(first, last - first).filter(good)

    return docs.mapInArrow(choose, docs.schema)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a field that never saw the third of them held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return scored(docs, fit(docs, labels)).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
