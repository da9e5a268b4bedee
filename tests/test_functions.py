"""Column expressions on small hand-made values, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewlake.functions import (
    epoch_from_name,
    iso_duration_seconds,
    parse_count,
    parse_iso_timestamp,
    utc_date,
    week_start,
)

UTC = dt.timezone.utc


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, want",
    [
        ("42", 42),
        (" 42 ", 42),
        ("\t7\n", 7),
        ("-1", -1),
        ("+5", 5),
        ("12.5", 12),
        ("1.9", 1),
        ("007", 7),
        ("3000000000", 3_000_000_000),
        ("9223372036854775807", 9223372036854775807),
        ("92233720368547758070", None),
        ("", None),
        ("n/a", None),
        ("NaN", None),
        ("1.2e3", None),
        ("111.9e3", None),
        (".5", None),
        ("12.", None),
        ("1 2", None),
        (None, None),
    ],
)
def test_parse_count(spark, text, want):
    assert _one(spark, parse_count, text) == want


@pytest.mark.parametrize(
    "text, want",
    [
        ("2026-01-19T14:28:19Z", dt.datetime(2026, 1, 19, 14, 28, 19, tzinfo=UTC)),
        ("2025-03-29T17:50:25.000Z", dt.datetime(2025, 3, 29, 17, 50, 25, tzinfo=UTC)),
        ("2025-06-01T07:42:34+02:00", dt.datetime(2025, 6, 1, 5, 42, 34, tzinfo=UTC)),
        ("2023-12-02T00:00:00+02:00", dt.datetime(2023, 12, 1, 22, 0, 0, tzinfo=UTC)),
        ("2025-10-01 20:41:55", dt.datetime(2025, 10, 1, 20, 41, 55, tzinfo=UTC)),
        ("2025-10-01T20:41:55.123456", dt.datetime(2025, 10, 1, 20, 41, 55, 123456, tzinfo=UTC)),
        ("2026-13-45T99:00:00Z", None),
        ("not a date", None),
        ("", None),
        ("2026-01-19", None),
        ("2026-01-19T14:28", None),
        (" 2026-01-19T14:28:19Z", None),
        (None, None),
    ],
)
def test_parse_iso_timestamp(spark, text, want):
    got = _one(spark, parse_iso_timestamp, text)
    if want is None:
        assert got is None
    else:
        assert got.replace(tzinfo=UTC) == want


def test_timestamps_do_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2025-10-01 23:30:00", "videos_1780290900.json")], "s string, f string")
        row = df.select(
            F.unix_seconds(parse_iso_timestamp("s")).alias("secs"),
            utc_date(parse_iso_timestamp("s")).alias("d"),
            F.unix_seconds(epoch_from_name("f")).alias("poll"),
        ).first()
        assert row.secs == int(dt.datetime(2025, 10, 1, 23, 30, tzinfo=UTC).timestamp())
        assert row.d == dt.date(2025, 10, 1)
        assert row.poll == 1780290900
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "name, want",
    [
        ("videos_1780290900.json", 1780290900),
        ("videos_1780424700 (1).json", 1780424700),
        ("no digits.json", None),
    ],
)
def test_epoch_from_name(spark, name, want):
    got = _one(spark, lambda c: F.unix_seconds(epoch_from_name(c)), name)
    assert got == want


@pytest.mark.parametrize(
    "text, want",
    [
        ("PT4M13S", 253),
        ("PT1H2M3S", 3723),
        ("P0D", 0),
        ("P1DT1S", 86401),
        ("PT59S", 59),
        ("PT", None),
        ("P", None),
        ("P1W", None),
        ("4:13", None),
        ("", None),
        (None, None),
    ],
)
def test_iso_duration(spark, text, want):
    assert _one(spark, iso_duration_seconds, text) == want


@pytest.mark.parametrize(
    "day, monday",
    [
        (dt.date(2026, 6, 1), dt.date(2026, 6, 1)),
        (dt.date(2026, 6, 7), dt.date(2026, 6, 1)),
        (dt.date(2026, 6, 8), dt.date(2026, 6, 8)),
        (dt.date(2026, 6, 3), dt.date(2026, 6, 1)),
    ],
)
def test_week_start(spark, day, monday):
    assert _one(spark, week_start, day, "date") == monday
