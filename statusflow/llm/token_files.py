"""Token files: the ids of a corpus in as few bits each as its vocabulary needs.

A file holds blocks of :data:`BLOCK` ids, each id in the same number of bits, then a
footer with the byte offset of every block and the documents' ids and lengths.  64 ids
fill whole 64-bit words, so numpy packs and unpacks a block column by column, and any
document is read through the offsets of its blocks alone.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statusflow.llm.files import open_input, open_output
from statusflow.llm.storage import read_table, shared_folder, stored
from statusflow.llm.tokens import encoder, groups_of, tokenizer_file

BLOCK = 4096
MAGIC = b"packids1"
#: Start and size of the offsets and of the documents' table, number of ids, bits.
TRAILER = struct.Struct("<QQQQQI8s")
#: Ids that a reader unpacks at a time.
READ_IDS = 1 << 20


def bits_for(vocabulary: int) -> int:
    """Fewest bits that tell ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each; zeros fill the last 64."""
    columns = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    columns.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(columns), bits), "<u8")
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= columns[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= columns[:, i] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of packed ``data``."""
    words = np.frombuffer(data, "<u8").reshape(-1, bits)
    columns = np.empty((len(words), 64), np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        columns[:, i] = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            columns[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
    columns &= np.uint64((1 << bits) - 1)
    return columns.reshape(-1)[:n].astype("<u4")


class TokenFileWriter:
    """Writes documents one after the other, holding a few blocks in memory."""

    def __init__(self, uri: str, bits: int) -> None:
        self.out, self.bits = open_output(uri), bits
        self.waiting: list[bytes] = []
        self.waiting_ids = self.n_ids = 0
        self.offsets: list[int] = []
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document: ``ids`` as little-endian unsigned 32-bit integers."""
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.waiting_ids += len(ids) // 4
        if self.waiting_ids >= 64 * BLOCK:
            self._write(self.waiting_ids // BLOCK * BLOCK)

    def _write(self, n: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        for _ in range(0, n, BLOCK):
            self.offsets.append(len(self.offsets) * BLOCK // 64 * self.bits * 8)
        self.out.write(pack(ids[:n], self.bits))
        self.waiting, self.waiting_ids = [ids[n:].tobytes()], len(ids) - n
        self.n_ids += n

    def close(self) -> None:
        self._write(self.waiting_ids)
        at = self.out.tell()
        offsets = np.array(self.offsets, "<u8").tobytes()
        sink = pa.BufferOutputStream()
        docs = pa.table({"doc_id": pa.array(self.doc_ids, pa.int64()), "n": pa.array(self.lengths, pa.int64())})
        with pa.ipc.new_stream(sink, docs.schema) as stream:
            stream.write_table(docs)
        table = sink.getvalue().to_pybytes()
        self.out.write(offsets + table)
        self.out.write(
            TRAILER.pack(at, len(offsets), at + len(offsets), len(table), self.n_ids, self.bits, MAGIC)
        )
        self.out.close()


class TokenFile:
    """Random access to a token file."""

    def __init__(self, uri: str) -> None:
        self.file = open_input(uri)
        self.file.seek(self.file.size() - TRAILER.size)
        at, size, table_at, table_size, self.n_ids, self.bits, magic = TRAILER.unpack(
            self.file.read(TRAILER.size)
        )
        if magic != MAGIC:
            raise ValueError(f"not a token file: {uri}")
        self.file.seek(at)
        self.offsets = np.append(np.frombuffer(self.file.read(size), "<u8"), np.uint64(at))
        self.file.seek(table_at)
        docs = pa.ipc.open_stream(self.file.read(table_size)).read_all()
        self.doc_ids = docs["doc_id"]
        self.lengths = docs["n"].to_numpy()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``, from the blocks that hold them."""
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, -(-stop // BLOCK)
        self.file.seek(int(self.offsets[first]))
        data = self.file.read(int(self.offsets[last] - self.offsets[first]))
        return unpack(data, self.bits, stop - first * BLOCK)[start - first * BLOCK :]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2
) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order
    (NULL first; rows that repeat a ``doc_id`` by text), ``end_id`` after each document, as
    token files in ``folder``; NULL and empty texts are the end id alone.

    Returns one row per file: ``path``, ``place`` (files in this order hold the corpus in
    order) and ``n_ids``.  A task that is run again writes another file, and only the
    files in the result count.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        path = f"{folder}/{uuid.uuid4().hex}.ids"
        writer = None
        for batch in batches:
            doc_ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for start, stop in groups_of(texts):
                writer = writer or TokenFileWriter(path, bits_for(encode.vocabulary))
                for doc_id, ids in zip(doc_ids[start:stop], encode.encode(texts[start:stop])):
                    writer.add(doc_id, ids + end)
        if writer:
            writer.close()
            place = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict(
                {"path": [path], "place": pa.array([place], pa.int64()), "n_ids": [writer.n_ids]}
            )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    files = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "path string, place long, n_ids long"
    )
    return stored(files, f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read back every document of ``files``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                file = TokenFile(path)
                ends = np.cumsum(file.lengths)
                first = 0
                while first < len(ends):
                    start = int(ends[first] - file.lengths[first])
                    last = max(first + 1, int(np.searchsorted(ends, start + READ_IDS, "right")))
                    ids = memoryview(file.ids(start, int(ends[last - 1])).tobytes())
                    starts = ends[first:last] - file.lengths[first:last]
                    cuts = zip((starts - start) * 4, (ends[first:last] - start) * 4)
                    yield pa.RecordBatch.from_arrays(
                        [
                            file.doc_ids.slice(first, last - first).combine_chunks(),
                            pa.array(starts + before, pa.int64()),
                            pa.array(file.lengths[first:last], pa.int64()),
                            pa.array([zlib.crc32(ids[a:b]) for a, b in cuts], pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    first = last

    before = F.sum("n_ids").over(Window.orderBy("place")) - F.col("n_ids")
    return (
        files.withColumn("before", before)
        .repartition(max(1, files.count()))
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode all documents, write them as token files and read these back."""
    docs = read_table(spark, data_dir, "documents")
    folder = shared_folder(spark, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer or tokenizer_file()))
