"""Parsing and time expressions.

Spark runs with ANSI mode on, where a plain ``cast`` throws on bad input.
These expressions never throw: anything that does not parse becomes null.
They are independent of the session time zone, so a job gives the same
answer whatever zone its session uses.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A counter: optional white space, an optional sign and digits, optionally
# a dot and more digits, optional white space.  Group 1 is the integer part.
COUNT_PATTERN = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"

# An ISO-8601 date-time: 'T' or a space between date and time, an optional
# fraction and an optional zone (Z or +hh:mm / -hh:mm).
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

# An ISO-8601 duration with whole numbers: P[nD][T[nH][nM][nS]].
ISO_DURATION_PATTERN = (
    r"^P(?:([0-9]+)D)?(?:T(?=[0-9])(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$"
)

SECONDS_PER_DAY = 86400
MOST_SECONDS = (2**63 - 1) // 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c: Column | str) -> Column:
    """String counter to BIGINT; junk, fractions' tails and overflow handled.

    ``" 42 "`` gives 42, ``"12.5"`` gives 12, ``"-1"`` gives -1; ``""``,
    ``"n/a"``, ``"1.2e3"``, ``"NaN"`` and values outside 64 bits give null.
    """
    digits = F.regexp_extract(_col(c), COUNT_PATTERN, 1)
    return F.when(digits != "", digits).try_cast("long")


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 date-time string to TIMESTAMP, or null.

    A value without a zone is read as UTC.  Out-of-range fields (month 13,
    hour 99) give null.
    """
    s = _col(c)
    zoned = F.when(s.rlike(_ZONE_SUFFIX), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(zoned))


def epoch_from_name(c: Column | str) -> Column:
    """The first run of digits in a file name, read as Unix seconds."""
    digits = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    seconds = F.when(digits != "", digits).try_cast("long")
    # Timestamps count microseconds in 64 bits; a longer number is no time.
    return F.when(seconds.between(-MOST_SECONDS, MOST_SECONDS), F.timestamp_seconds(seconds))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.next_day(F.date_sub(_col(d), 7), "Mon")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def decode_utf8(b: Column | str) -> Column:
    """Message bytes to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(_col(b).cast("string"))


def _is_one_json(s: Column | str, opening: str) -> Column:
    """Whether a text is one strict JSON value that starts with ``opening``.

    Spark's JSON functions stop reading after the first value.  So the text is
    put into an array before a number made from it: the array has these two
    elements only if the text is exactly one value.
    """
    text = _col(s)
    mark = F.xxhash64(text).cast("string")
    pair = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"}
    )
    whole = text.rlike(rf"^[ \t\r\n]*{re.escape(opening)}") & (F.size(pair) == 2) & (F.get(pair, F.lit(1)) == mark)
    return F.coalesce(whole, F.lit(False))


def is_json_object(s: Column | str) -> Column:
    """True when the text is exactly one JSON object, else false."""
    return _is_one_json(s, "{")


def is_json_array(s: Column | str) -> Column:
    """True when the text is exactly one JSON array, else false."""
    return _is_one_json(s, "[")


def iso_duration_seconds(c: Column | str) -> Column:
    """ISO-8601 duration ``P[nD][T[nH][nM][nS]]`` to seconds, or null."""
    s = _col(c)
    ok = s.rlike(ISO_DURATION_PATTERN) & (s != "P") & ~s.endswith("T")
    parts = [
        (1, SECONDS_PER_DAY),
        (2, 3600),
        (3, 60),
        (4, 1),
    ]
    total = None
    for group, scale in parts:
        raw = F.regexp_extract(s, ISO_DURATION_PATTERN, group)
        count = F.when(raw != "", raw).otherwise("0").try_cast("long")
        term = F.try_multiply(count, F.lit(scale).cast("long"))
        total = term if total is None else F.try_add(total, term)
    return F.when(ok, total)
