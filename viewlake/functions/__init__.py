"""Column expressions shared by every job.  All are Spark built-ins."""

from viewlake.functions.parse import (
    decode_utf8,
    epoch_from_name,
    is_json_array,
    is_json_object,
    iso_duration_seconds,
    parse_count,
    parse_iso_timestamp,
    utc_date,
    week_start,
    whole_seconds_between,
)

__all__ = [
    "decode_utf8",
    "epoch_from_name",
    "is_json_array",
    "is_json_object",
    "iso_duration_seconds",
    "parse_count",
    "parse_iso_timestamp",
    "utc_date",
    "week_start",
    "whole_seconds_between",
]
