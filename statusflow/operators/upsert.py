"""Keyed upserts of numbered change batches.

A change batch carries full rows for a set of keys; a later batch (greater
number) replaces the rows of the keys it holds, and nothing is deleted.  Within
one batch exact copies count once, while two different rows for one key are an
error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(columns: Sequence[str]) -> Column:
    """64-bit fingerprint of a row's values, NULL positions included (a NULL in
    one column and a value in another never hash alike by construction of the
    null mask)."""
    mask = F.concat_ws("", *[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(*[F.col(c) for c in columns], mask)


def fold_change_batches(
    batches: DataFrame, key: Sequence[str], batch_col: str = "batch_id"
) -> DataFrame:
    """One row per key (NULL is an ordinary key value) from the greatest batch
    holding the key, with every column of that row.  Fails the job when a key has
    two different rows in its newest batch.

    A single aggregation does both: the row is ``max_by`` over ``(batch, h)`` and
    the greatest and least fingerprints ``h`` of the newest batch are compared.
    It is computed partially on the map side, so a key recurring in every batch
    is reduced before the shuffle, and storage order does not matter."""
    key = list(key)
    payload = [c for c in batches.columns if c not in key]
    values = [c for c in payload if c != batch_col]
    h = row_fingerprint(values)
    b = F.col(batch_col)
    agg = batches.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(b, h)).alias("__row"),
        F.max(F.struct(b.alias("b"), h.alias("h"))).alias("__hi"),
        F.max(F.struct(b.alias("b"), F.bitwise_not(h).alias("h"))).alias("__lo"),
    )
    conflict = F.col("__hi.h") != F.bitwise_not(F.col("__lo.h"))
    key_text = F.concat_ws(", ", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in key])
    checked_batch = F.when(
        conflict,
        F.raise_error(
            F.concat(F.lit("two different rows for key ("), key_text,
                     F.lit(") in batch "), F.col("__hi.b").cast("string"))
        ),
    ).otherwise(F.col(f"__row.{batch_col}"))
    out = []
    for c in batches.columns:
        if c == batch_col:
            out.append(checked_batch.cast(batches.schema[c].dataType).alias(c))
        elif c in key:
            out.append(F.col(c))
        else:
            out.append(F.col(f"__row.{c}").alias(c))
    return agg.select(*out)


def checked_batches(batches: DataFrame, key: Sequence[str], batch_col: str = "batch_id") -> DataFrame:
    """One row per batch with the number of its ``rows`` and whether it is ``valid``: a batch
    with two different rows for a key is not.  Only keys and fingerprints are shuffled."""
    h = row_fingerprint([c for c in batches.columns if c not in (batch_col, *key)])
    keys = batches.groupBy(batch_col, *key).agg(
        F.count(F.lit(1)).alias("rows"), (F.min(h) == F.max(h)).alias("valid")
    )
    return keys.groupBy(batch_col).agg(F.sum("rows").alias("rows"), F.min("valid").alias("valid"))
