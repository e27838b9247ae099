"""Web archives with an index written first and read by it.

Every page becomes a record of a gzipped WARC file; equal payloads are stored once and
referred to by revisit records.  The index holds file, offset, length, URL and digest of
each record.  Readers take any selection of index rows, put them in file order and fetch
neighbouring records with one read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.llm.files import open_input, open_output
from statusflow.llm.storage import read_table, shared_folder, stored

#: Smaller payloads are stored again rather than referred to.
LEAST_SHARED = 1000
#: Records at most this many bytes apart are fetched with one read of at most READ_BYTES
#: (or one record).
GAP = 64 << 10
READ_BYTES = 8 << 20
#: Bytes of records that a reading task fetches, about; fewer where cores would stand idle.
TASK_BYTES = 128 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "path string, offset long, length long, url string, digest string, page_id long"
RECORDS = (
    "page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, payload binary"
)


def record(
    page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str
) -> bytes:
    """One gzipped WARC record; with ``original`` a revisit of that page's record, which
    keeps the HTTP head but not the payload."""
    body = b"" if original is not None else payload
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + len(body)),
    }
    if original is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{original}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode() + http + body + b"\r\n\r\n") + packer.flush()


def parsed(data: bytes) -> tuple:
    """A row of :data:`RECORDS` from one gzipped record.  A response whose payload does not
    match its digest raises ValueError."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload differs from its digest: {fields['WARC-Target-URI']}")
    number = lambda field: int(x) if (x := fields.get(field, "").strip("<>")[9:]) else None
    return (
        number("WARC-Record-ID"),
        fields["WARC-Target-URI"],
        int(re.search(rb"Content-Length: (\d+)", http)[1]),
        digest,
        kind,
        number("WARC-Refers-To"),
        payload if kind == "response" else None,
    )


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``; a NULL page has an empty payload)
    as WARC files in ``folder`` and return their index.

    Of equal payloads of :data:`LEAST_SHARED` bytes or more, the page with the largest
    ``page_id`` keeps the payload.  Rows that repeat that ``page_id`` keep it too.  A task
    that is run again writes another file, which the index then names instead.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("digest"))
    originals = (
        rows.where(F.octet_length("html") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    typed = rows.join(originals, "digest", "left").withColumn(
        "original", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            index = []
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "digest", "original"))):
                page_id, url, text, digest, original = row
                if out is None:
                    out = open_output(path)
                at = out.tell()
                data = record(page_id, url, text.encode(), digest, original, date)
                out.write(data)
                index.append((path, at, len(data), url, digest, page_id))
            if index:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(column, kind)
                        for column, kind in zip(
                            zip(*index),
                            (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()),
                        )
                    ],
                    ["path", "offset", "length", "url", "digest", "page_id"],
                )
        if out is not None:
            out.close()

    return stored(typed.mapInArrow(write, INDEX), f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` name, read in file order with neighbouring
    records fetched together.  The index is small, so the number of tasks follows the bytes
    of the records it names."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        names = [field.split()[0] for field in RECORDS.split(", ")]
        opened, file = None, None
        for batch in batches:
            wanted = list(zip(*(batch[c].to_pylist() for c in ("path", "offset", "length"))))
            first = 0
            while first < len(wanted):
                path, start, length = wanted[first]
                last, end = first + 1, start + length
                while (
                    last < len(wanted)
                    and wanted[last][0] == path
                    and wanted[last][1] <= end + GAP
                    and wanted[last][1] + wanted[last][2] <= start + READ_BYTES
                ):
                    end = max(end, wanted[last][1] + wanted[last][2])
                    last += 1
                if path != opened:
                    opened, file = path, open_input(path)
                file.seek(start)
                data = file.read(end - start)
                rows = [parsed(data[at - start : at - start + n]) for _, at, n in wanted[first:last]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names
                )
                first = last

    places = index.select("path", "offset", "length")
    total = places.agg(F.sum("length")).first()[0] or 0
    cores = index.sparkSession.sparkContext.defaultParallelism
    tasks = 1 + max(total // TASK_BYTES, min(cores, total // READ_BYTES))
    ordered = places.repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset")
    return ordered.mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read every record back."""
    index = write_archives(read_table(spark, data_dir, "pages"), shared_folder(spark, "archives"))
    return read_records(index).drop("payload")
