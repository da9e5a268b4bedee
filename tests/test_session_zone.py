"""Results must not depend on the session time zone."""

import pytest

from tests.conftest import data_dir
from viewlake import jobs

DATED = [
    "bronze_records",
    "video_daily_gains",
    "channel_week_over_week",
    "field_quality_daily",
    "approx_distinct_videos_per_channel_day",
    "minute_totals",
    "stale_videos",
    "publish_age_views",
    "rolling_average_views",
    "category_daily_share",
]


def _rows(df):
    # Compare instants as epoch microseconds, not zone-dependent wall times.
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in df.schema.fields]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("name", DATED)
def test_same_result_in_another_zone(spark, name):
    folder = data_dir("sf0.01")
    utc = _rows(getattr(jobs, name)(spark, folder))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = _rows(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other
