"""Parsers of captured payloads: stats-API envelopes, injury-report documents,
stream message bodies and RSS feeds.

Everything is parsed with Spark's JSON and XML readers (``from_json``,
``from_xml``) inside the plan, so parsing runs on the executors next to the scan;
malformed documents are detected through the reader's corrupt-record column
rather than by Python code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statusflow.functions.columns import strict_integer_from_text, typed_from_text
from statusflow.schemas import API_ENVELOPE_SCHEMA, CORRUPT_COLUMN, REPORT_FIELDS

# --- stats-API envelopes ----------------------------------------------------------


def first_result_set(body: Column) -> Column:
    """First result set of an API envelope, or NULL when the body is not a JSON
    object with ``resultSets`` (error messages, HTML)."""
    env = F.from_json(body, API_ENVELOPE_SCHEMA)
    return F.get(env["resultSets"], 0)


def result_set_rows(
    df: DataFrame,
    columns: Sequence[tuple[str, str]],
    keep: Sequence[str] = ("fetched_at",),
    strict: Sequence[str] = (),
    body: str = "body",
) -> DataFrame:
    """One row per ``rowSet`` array of each usable envelope: the columns of
    ``keep`` followed by ``columns`` (name, type), each taken from the position of
    its name in the set's ``headers`` (NULL when a response lacks the header).
    Integer columns accept numbers, text and zero fractions (``1600004.0``);
    columns in ``strict`` fail the job on a fractional or non-numeric value."""
    sets = df.select(*keep, first_result_set(F.col(body)).alias("__set"))
    rows = sets.select(
        *keep,
        F.col("__set.headers").alias("__headers"),
        F.explode(F.col("__set.rowSet")).alias("__row"),
    )
    out = []
    for name, type_name in columns:
        raw = F.get(F.col("__row"), F.array_position(F.col("__headers"), F.lit(name)) - 1)
        if name in strict:
            value = strict_integer_from_text(raw, name)
        else:
            value = typed_from_text(raw, type_name)
        out.append(value.alias(name))
    return rows.select(*keep, *out)


def result_set_headers(df: DataFrame, keep: Sequence[str] = ("fetched_at",),
                       body: str = "body") -> DataFrame:
    """One row per header announced by the first result set of each usable
    envelope: ``keep`` columns, ``position`` (1-based) and ``header``."""
    sets = df.select(*keep, first_result_set(F.col(body))["headers"].alias("__h"))
    exploded = sets.select(*keep, F.posexplode(F.col("__h")).alias("__pos", "header"))
    return exploded.select(*keep, (F.col("__pos") + 1).cast("int").alias("position"), "header")


def positional_rows(
    df: DataFrame, column: str, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Rows written as a JSON array of positional arrays (``[["a", "b"], ...]``)
    as a typed table: one row per inner array, value ``i`` under ``names[i]``
    (NULL when an array is shorter).  Text that is not such an array gives no
    rows."""
    arrays = F.from_json(F.col(column), T.ArrayType(T.ArrayType(T.StringType())))
    exploded = df.select(*keep, F.explode(arrays).alias("__row"))
    return exploded.select(
        *keep, *[F.get(F.col("__row"), i).alias(name) for i, name in enumerate(names)]
    )


# --- injury-report documents and stream messages ------------------------------------


def _record_schema(keys: Sequence[str], corrupt: bool) -> T.StructType:
    fields = [T.StructField(k, T.StringType()) for k in keys]
    if corrupt:
        fields.append(T.StructField(CORRUPT_COLUMN, T.StringType()))
    return T.StructType(fields)


REPORT_KEYS = [key for key, _ in REPORT_FIELDS]


def report_records(body: Column) -> Column:
    """The records of a report document (a JSON array of objects) as an array of
    structs keyed by the report's field names; NULL when the body is not such an
    array (truncated or other JSON)."""
    records = T.ArrayType(_record_schema(REPORT_KEYS, False))
    schema = T.StructType([T.StructField("records", records), T.StructField(CORRUPT_COLUMN, T.StringType())])
    # as the only member of an object, the body must be one array with nothing behind it
    whole = F.concat(F.lit('{"records":'), body, F.lit("}"))
    parsed = F.from_json(whole, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    is_array = body.rlike(r"(?s)^\s*\[.*\]\s*$") & (F.size(F.json_object_keys(whole)) == 1)
    return F.when(is_array & parsed[CORRUPT_COLUMN].isNull(), parsed["records"])


def decoded_message(value: Column, keys: Sequence[str]) -> Column:
    """Decode a message body: one object written as JSON or as a Python dict
    (strings in single or double quotes) whose values are text or JSON null.
    Returns a struct of ``keys`` plus ``_corrupt_record``, which holds the body
    when it cannot be decoded (truncated, or holding ``None``, ``True``,
    ``False`` or ``nan``)."""
    schema = _record_schema(keys, True)
    return F.from_json(
        F.regexp_replace(value, BYTE_ESCAPE, r"$1\\u00$2"),
        schema,
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT_COLUMN,
            "allowSingleQuotes": "true",
            "allowNonNumericNumbers": "false",
        },
    )


# A Python escape such as \xa0, behind any number of escaped backslashes; JSON has
# only the \u00a0 form.
BYTE_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x([0-9A-Fa-f]{2})"
# An escaped character, and a quoted string that holds none.  Neither pattern
# recurses, so texts may have any length.
ESCAPED = r"(?s)\\."
QUOTED_TEXT = r"""\"[^\"]*\"|'[^']*'"""
# What remains of a flat object of text values once its strings are removed:
# braces, colons, commas, blanks and JSON nulls only.
FLAT_OBJECT_SKELETON = r"^\s*\{[\s:,]*(?:null[\s:,]*)*\}\s*$"


def message_is_valid(decoded: Column, value: Column) -> Column:
    """True when a message body parsed as one object whose values are all text or
    JSON null.  The parser turns numbers, booleans and nested values into text
    and ignores what follows the object, so the body's skeleton (the body with
    every quoted string removed) must also hold nothing but braces, colons,
    commas, blanks and ``null``."""
    skeleton = F.regexp_replace(F.regexp_replace(value, ESCAPED, ""), QUOTED_TEXT, "")
    return (
        decoded.isNotNull()
        & decoded[CORRUPT_COLUMN].isNull()
        & skeleton.rlike(FLAT_OBJECT_SKELETON)
    )


# --- RSS feeds ----------------------------------------------------------------------

FEED_SCHEMA = (
    "channel STRUCT<item: ARRAY<STRUCT<title: STRING, link: STRING>>>, "
    f"{CORRUPT_COLUMN} STRING"
)


def feed_document(body: Column) -> Column:
    """An RSS 2.0 document parsed by Spark's XML reader: ``channel.item`` in
    document order with each item's ``title`` and ``link`` (entities and CDATA
    decoded, text not trimmed); ``_corrupt_record`` is set for malformed XML."""
    return F.from_xml(
        body,
        FEED_SCHEMA,
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT_COLUMN,
            "ignoreSurroundingSpaces": "false",
        },
    )


def feed_items(df: DataFrame, keep: Sequence[str], limit: int | None = None,
               body: str = "body") -> DataFrame:
    """One row per item of each well-formed feed: ``keep`` columns, ``item``
    (1-based position), ``title`` (NULL when the item has none) and ``url`` (the
    item's link).  With ``limit`` only the first items are kept; the array is
    sliced before it is exploded."""
    doc = df.select(*keep, feed_document(F.col(body)).alias("__doc"))
    usable = doc.where(F.col(f"__doc.{CORRUPT_COLUMN}").isNull())
    items = F.col("__doc.channel.item")
    if limit is not None:
        items = F.slice(items, 1, int(limit))
    exploded = usable.select(*keep, F.posexplode(items).alias("__pos", "__item"))
    return exploded.select(
        *keep,
        (F.col("__pos") + 1).cast("int").alias("item"),
        F.col("__item.title").alias("title"),
        F.col("__item.link").alias("url"),
    )
