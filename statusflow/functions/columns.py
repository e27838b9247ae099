"""Column expressions used by the jobs.  All are built-in Spark expressions, so
they run inside whole-stage code generation on the executors."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Half-hour poll grid of the alert rule, in microseconds (polls at multiples of
# 1,800 seconds since the Unix epoch).
POLL_INTERVAL_SECONDS = 1800


def as_column(value) -> Column:
    """A column for ``value``: columns pass through, names become ``F.col``."""
    if isinstance(value, Column):
        return value
    return F.col(value)


MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# Report hours are at fixed UTC-5 (no daylight saving).
REPORT_OFFSET_MICROS = -5 * MICROS_PER_HOUR


def as_utc_datetime(value: datetime | str) -> datetime:
    """A ``datetime`` in UTC from a ``datetime`` or ISO text; naive values are UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_micros(value: datetime | str) -> int:
    """Microseconds since the Unix epoch of a UTC instant."""
    delta = as_utc_datetime(value) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def timestamp_literal(value: datetime | str) -> Column:
    """A timestamp literal for a UTC instant given as a ``datetime`` or ISO text
    (naive means UTC).  Built from epoch microseconds, so it does not depend on
    the session time zone; it folds to a constant that reaches Parquet scans."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def iso_text(value: datetime | str) -> str:
    """ISO-8601 text of a UTC instant without zone: ``yyyy-MM-ddTHH:mm:ss`` plus
    ``.ffffff`` only when the fraction is not zero."""
    return as_utc_datetime(value).replace(tzinfo=None).isoformat()


def _floor_to(micros: Column, step: int) -> Column:
    return micros - F.pmod(micros, F.lit(step))


def utc_day_start(ts) -> Column:
    """Midnight (UTC) of the day of instant ``ts``, whatever the session time zone."""
    return F.timestamp_micros(_floor_to(F.unix_micros(as_column(ts)), MICROS_PER_DAY))


def add_days(ts, days) -> Column:
    """``ts`` plus ``days`` (a number or a column) of exactly 24 hours.  Spark's
    interval arithmetic on timestamps follows calendar days of the session time
    zone (23 or 25 hours across a daylight-saving change); this does not."""
    n = days if isinstance(days, Column) else F.lit(int(days))
    return F.timestamp_micros(F.unix_micros(as_column(ts)) + n.cast("bigint") * F.lit(MICROS_PER_DAY))


def utc_date(ts) -> Column:
    """UTC calendar date of instant ``ts``, whatever the session time zone."""
    micros = F.unix_micros(as_column(ts))
    days = (_floor_to(micros, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def _wall_clock_text(micros: Column, sep: str) -> Column:
    """``yyyy-MM-dd<sep>HH:mm:ss[.ffffff]`` of a UTC wall clock given in epoch
    microseconds, computed with integer arithmetic only."""
    day = F.date_from_unix_date(
        (_floor_to(micros, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    )
    in_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    seconds = (in_day - F.pmod(in_day, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)
    seconds = seconds.cast("bigint")
    frac = F.pmod(in_day, F.lit(MICROS_PER_SECOND))
    base = F.format_string(
        f"%s{sep}%02d:%02d:%02d",
        day.cast("string"),
        (seconds / 3600).cast("int"),
        (F.pmod(seconds, F.lit(3600)) / 60).cast("int"),
        F.pmod(seconds, F.lit(60)).cast("int"),
    )
    return F.when(frac == 0, base).otherwise(
        F.concat(base, F.format_string(".%06d", frac.cast("int")))
    )


def blank_nulls(columns: Iterable[str]) -> list[Column]:
    """``coalesce(c, '')`` for each text column, keeping its name: dashboard
    queries treat a missing text value as the empty string."""
    return [F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns]


def report_hour(ts) -> Column:
    """Hour of a report for UTC instant ``ts``: moved to fixed UTC-5 (no daylight
    saving), zone dropped, floored to the hour; a TIMESTAMP_NTZ.  Computed from
    epoch microseconds, so the session time zone plays no part."""
    local = F.unix_micros(as_column(ts)) + F.lit(REPORT_OFFSET_MICROS)
    day = F.date_from_unix_date(
        (_floor_to(local, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    )
    hour = (_floor_to(F.pmod(local, F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR)
            / F.lit(MICROS_PER_HOUR)).cast("int")
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), hour, F.lit(0), F.lit(0)
    )


def report_hour_start_utc(hour) -> Column:
    """The UTC instant at which a report hour (TIMESTAMP_NTZ at UTC-5) begins."""
    h = as_column(hour)
    days = F.unix_date(F.to_date(h)).cast("bigint")
    micros = (
        days * F.lit(MICROS_PER_DAY)
        + F.hour(h).cast("bigint") * F.lit(MICROS_PER_HOUR)
        + F.minute(h).cast("bigint") * F.lit(60 * MICROS_PER_SECOND)
        + F.second(h).cast("bigint") * F.lit(MICROS_PER_SECOND)
        - F.lit(REPORT_OFFSET_MICROS)
    )
    return F.timestamp_micros(micros)


def iso_timestamp(ts) -> Column:
    """ISO-8601 text of a UTC instant without zone: ``yyyy-MM-ddTHH:mm:ss`` plus
    ``.ffffff`` only when the fraction is not zero."""
    return _wall_clock_text(F.unix_micros(as_column(ts)), "T")


def plain_timestamp_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a UTC instant, plus ``.ffffff`` only when
    the fraction is not zero."""
    return _wall_clock_text(F.unix_micros(as_column(ts)), " ")


def _is_whole(value: Column, dec: Column) -> Column:
    """Whether the number in ``value``, read as ``dec``, has no fraction; digits behind
    those that ``dec`` keeps count too."""
    return (dec == F.floor(dec)) & ~value.rlike(r"^[^eE]*\.[0-9]*[1-9][^eE]*$")


def integer_from_text(text) -> Column:
    """Integer value of a number written as text: ``'12'``, ``'12.0'`` and
    ``'1600004.0'`` read as integers; fractions and junk give NULL."""
    value = as_column(text)
    dec = value.try_cast("decimal(38,9)")
    return F.when(_is_whole(value, dec), dec.cast("bigint"))


def strict_integer_from_text(text, what: str) -> Column:
    """As :func:`integer_from_text`, but a non-NULL value that is fractional or not
    a number fails the job with an error naming ``what``."""
    value = as_column(text)
    dec = value.try_cast("decimal(38,9)")
    ok = dec.isNotNull() & _is_whole(value, dec)
    return (
        F.when(value.isNull(), F.lit(None).cast("bigint"))
        .when(ok, dec.cast("bigint"))
        .otherwise(
            F.raise_error(
                F.concat(F.lit(f"{what} is not an integer: "), value)
            ).cast("bigint")
        )
    )


def typed_from_text(text, type_name: str) -> Column:
    """Cast a text value of an API row to ``type_name`` (string, bigint, double)."""
    value = as_column(text)
    if type_name == "string":
        return value
    if type_name == "bigint":
        return integer_from_text(value)
    if type_name == "double":
        return value.try_cast("double")
    raise ValueError(f"unsupported type {type_name}")


def descending_text(text) -> Column:
    """Text that sorts the other way round than ``text`` does by code point, for use in the
    order of :func:`~statusflow.operators.latest.latest_per_key`; NULL stays NULL."""
    mirrored = F.translate(F.hex(as_column(text)), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.concat(mirrored, F.lit("G"))  # a text comes after its continuations


def poll_time(ts) -> Column:
    """The first poll that sees an instant: ``ts`` rounded up to the epoch-aligned
    1,800-second grid, a time on the grid being its own poll."""
    step = POLL_INTERVAL_SECONDS * 1_000_000
    micros = F.unix_micros(as_column(ts))
    # exact integer ceiling to the grid: add the distance to the next grid point
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(step)))


def list_color(status) -> Column:
    """Colour of a line in the dashboard's injury list: exactly ``Out`` is red,
    exactly ``Available`` green, anything else yellow."""
    s = as_column(status)
    return F.when(s == "Out", "red").when(s == "Available", "green").otherwise("yellow")


def count_color(status) -> Column:
    """Colour of a status in the dashboard's count tile: ``Out`` red, ``Available``
    green, ``Questionable`` yellow, no colour (NULL) otherwise."""
    s = as_column(status)
    return (
        F.when(s == "Out", "red")
        .when(s == "Available", "green")
        .when(s == "Questionable", "yellow")
    )


def alert_subject(player, status) -> Column:
    """Alert subject: ``{PlayerName} is {CurrentStatus}``."""
    return F.concat(
        F.coalesce(as_column(player), F.lit("")),
        F.lit(" is "),
        F.coalesce(as_column(status), F.lit("")),
    )


def alert_headline(player, reason, status) -> Column:
    """Alert headline: ``{PlayerName}'s {Reason} injury status changed to
    {CurrentStatus}``."""
    return F.concat(
        F.coalesce(as_column(player), F.lit("")),
        F.lit("'s "),
        F.coalesce(as_column(reason), F.lit("")),
        F.lit(" injury status changed to "),
        F.coalesce(as_column(status), F.lit("")),
    )


def calendar_date(text, pattern: str = "MM/dd/yyyy") -> Column:
    """Date of a text value in ``pattern``; NULL when the text is not such a date.
    (Parsing to a timestamp and back to a date uses one zone both ways, so the
    date does not depend on the session time zone.)"""
    return F.try_to_timestamp(as_column(text), F.lit(pattern)).cast("date")
