"""A stored keyed table that takes up change batches and grows with them.

The table is spread over buckets by a hash of the key's first column.  A batch is written as
an addition to the buckets of its keys, without reading what they hold; of a key's rows the
one of the greatest batch counts.  Where additions have piled up, a bucket is rewritten with
one row per key, and a bucket that has become large is split by further bits of the hash.
So a table that began with a small batch has as many buckets as it needs, and a small batch
touches its own ones only.

A journal beside the rows tells which folders make up each bucket and which batches they
hold.  No file is ever changed: a run that stops leaves the table as its last record has it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statusflow.operators.upsert import fold_change_batches
from statusflow.sinks.journal import add_record, newest_record, path_and_files

#: Bytes of a bucket's files from which it is split.
BUCKET_BYTES = 128 << 20
#: A bucket is rewritten once it has this many additions, or additions of so many times the
#: size of its largest part.
ADDITIONS, GROWTH = 16, 8
#: Hash bits that a bucket can stand for.  One that is still large then has a few keys only;
#: its rows lie in several files.
DEPTH = 16


class KeyedTable:
    """The keyed table at ``location`` with rows of ``schema``; ``buckets`` is their number
    in a new table (a power of two)."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, key: Sequence[str], buckets: int = 1
    ) -> None:
        self.spark, self.location, self.schema, self.key = spark, location, schema, list(key)
        self.version, record = newest_record(spark, f"{location}/journal")
        if self.version and record is None:
            raise RuntimeError(f"record {self.version} of {location}/journal is unfinished")
        depth = buckets.bit_length() - 1
        self.batches: set[int] = set(record["batches"]) if record else set()
        #: What else the caller wants to be recorded together with the rows.
        self.notes: dict = record["notes"] if record else {}
        # of each bucket the hash bits it stands for, and its parts by folder with their bytes
        self.buckets = record["buckets"] if record else [{"depth": depth, "code": i, "parts": {}} for i in range(1 << depth)]

    def _owner(self) -> Column:
        """The bucket of a row: by the first key column, or the last where that is NULL, so
        that rows without it don't pile up."""
        first, last = F.col(self.key[0]), F.col(self.key[-1])
        code = F.when(first.isNotNull(), F.xxhash64(first)).otherwise(F.xxhash64(last))
        depth = max(b["depth"] for b in self.buckets)
        owner = [0] * (1 << depth)
        for number, bucket in enumerate(self.buckets):
            for low in range(bucket["code"], 1 << depth, 1 << bucket["depth"]):
                owner[low] = number
        return F.get(F.lit(owner), F.pmod(code, F.lit(1 << depth)).cast("int"))

    def _write(self, rows: DataFrame) -> list[int]:
        """Write ``rows`` as a part of the buckets that they belong to, and return these."""
        folder = f"part-{uuid.uuid4().hex}"
        rows = rows.withColumn("bucket", self._owner())
        if len(self.buckets) > 1:
            rows = rows.hint("rebalance", "bucket")
        rows.write.partitionBy("bucket").parquet(f"{self.location}/rows/{folder}")
        path, files = path_and_files(self.spark, f"{self.location}/rows/{folder}")
        touched = []
        for status in files.listStatus(path):
            name = str(status.getPath().getName())
            if name.startswith("bucket="):
                size = files.getContentSummary(status.getPath()).getLength()
                touched.append(int(name.removeprefix("bucket=")))
                self.buckets[touched[-1]]["parts"][f"{folder}/{name}"] = size
        return touched

    def _record(self) -> None:
        content = {"batches": sorted(self.batches), "notes": self.notes, "buckets": self.buckets}
        self.version += 1
        if not add_record(self.spark, f"{self.location}/journal", self.version, content):
            raise RuntimeError(f"another run has changed the table at {self.location}")

    def _stored(self, buckets: list[dict]) -> DataFrame:
        """All parts of ``buckets``, several rows per key."""
        parts = [f"{self.location}/rows/{part}" for bucket in buckets for part in bucket["parts"]]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*parts)

    def merge(self, batches: DataFrame, numbers: Sequence[int]) -> None:
        """Take up change batches ``numbers``, whose rows are ``batches``.  Fails, and changes
        nothing, if a key's newest batch among them has two different rows for it."""
        self.add(fold_change_batches(batches.select(*self.schema.names), self.key), numbers)

    def add(self, rows: DataFrame, numbers: Sequence[int]) -> None:
        """Take up ``rows``, one per key, which change batches ``numbers`` lead to."""
        touched = self._write(rows.select(*self.schema.names))
        self.batches.update(numbers)
        self._record()
        self._tidy(touched)

    def _tidy(self, touched: list[int]) -> None:
        """Rewrite those of the ``touched`` buckets where additions have piled up, and split
        the large ones."""
        sizes = {i: list(self.buckets[i]["parts"].values()) for i in touched}
        piled = [
            i for i, x in sizes.items()
            if len(x) > ADDITIONS
            or len(x) > 1 and sum(x) > (GROWTH + 1) * max(x)
            or max(x) > BUCKET_BYTES and self.buckets[i]["depth"] < DEPTH
        ]
        if not piled:
            return
        rows = fold_change_batches(self._stored([self.buckets[i] for i in piled]), self.key)
        kept = [b for i, b in enumerate(self.buckets) if i not in set(piled)]
        for i in piled:
            # a part has one row per key, so the bucket is at least as large as its largest
            depth, code = self.buckets[i]["depth"], self.buckets[i]["code"]
            more = min(DEPTH - depth, (-(-max(sizes[i]) // BUCKET_BYTES) - 1).bit_length())
            kept += [{"depth": depth + more, "code": code + (j << depth), "parts": {}} for j in range(1 << more)]
        self.buckets = kept
        self._write(rows)
        self._record()

    def rows(self) -> DataFrame:
        """The table: one row per key."""
        return fold_change_batches(self._stored(self.buckets), self.key)
