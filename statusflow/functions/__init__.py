"""Column expressions (built-in Spark functions only)."""

from statusflow.functions.columns import (
    add_days,
    alert_headline,
    alert_subject,
    blank_nulls,
    calendar_date,
    count_color,
    epoch_micros,
    integer_from_text,
    iso_text,
    iso_timestamp,
    list_color,
    plain_timestamp_text,
    poll_time,
    report_hour,
    report_hour_start_utc,
    strict_integer_from_text,
    timestamp_literal,
    typed_from_text,
    utc_date,
    utc_day_start,
)

__all__ = [
    "add_days",
    "alert_headline",
    "alert_subject",
    "blank_nulls",
    "calendar_date",
    "count_color",
    "epoch_micros",
    "integer_from_text",
    "iso_text",
    "iso_timestamp",
    "list_color",
    "plain_timestamp_text",
    "poll_time",
    "report_hour",
    "report_hour_start_utc",
    "strict_integer_from_text",
    "timestamp_literal",
    "typed_from_text",
    "utc_date",
    "utc_day_start",
]
