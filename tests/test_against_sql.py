"""Each job against its DuckDB statement over the same table folder."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from tests.conftest import data_dir
from viewlake import jobs, jobs_sql

TABLES = ("snapshot_files", "stream_messages", "video_catalog", "search_hits", "search_terms")

# job name -> (statement, columns left out of the comparison)
CASES = {
    "bronze_records": jobs_sql.BRONZE_RECORDS,
    "parse_messages": jobs_sql.PARSE_MESSAGES,
    "split_malformed_messages": jobs_sql.MESSAGE_STATUS,
    "late_messages": jobs_sql.LATE_MESSAGES,
    "minute_totals": jobs_sql.MINUTE_TOTALS,
    "window_summary": jobs_sql.WINDOW_SUMMARY,
    "trending_videos": jobs_sql.TRENDING_VIDEOS,
    "channel_totals": jobs_sql.CHANNEL_TOTALS,
    "top_categories": jobs_sql.TOP_CATEGORIES,
    "top_videos_per_channel": jobs_sql.TOP_VIDEOS_PER_CHANNEL,
    "video_engagement": jobs_sql.VIDEO_ENGAGEMENT,
    "category_engagement": jobs_sql.CATEGORY_ENGAGEMENT,
    "engagement_outliers": jobs_sql.ENGAGEMENT_OUTLIERS,
    "publish_age_views": jobs_sql.PUBLISH_AGE_VIEWS,
    "view_velocity": jobs_sql.VIEW_VELOCITY,
    "rolling_average_views": jobs_sql.ROLLING_AVERAGE_VIEWS,
    "engagement_growth": jobs_sql.ENGAGEMENT_GROWTH,
    "video_daily_gains": jobs_sql.VIDEO_DAILY_GAINS,
    "channel_daily_gains": jobs_sql.CHANNEL_DAILY_GAINS,
    "top_channels_per_day": jobs_sql.TOP_CHANNELS_PER_DAY,
    "channel_week_over_week": jobs_sql.CHANNEL_WEEK_OVER_WEEK,
    "category_daily_share": jobs_sql.CATEGORY_DAILY_SHARE,
    "channel_engagement_trend": jobs_sql.CHANNEL_ENGAGEMENT_TREND,
    "category_velocity_leaders": jobs_sql.CATEGORY_VELOCITY_LEADERS,
    "view_growth_fit": jobs_sql.VIEW_GROWTH_FIT,
    "video_observation_span": jobs_sql.VIDEO_OBSERVATION_SPAN,
    "counter_regressions": jobs_sql.COUNTER_REGRESSIONS,
    "view_milestones": jobs_sql.VIEW_MILESTONES,
    "stale_videos": jobs_sql.STALE_VIDEOS,
    "title_history": jobs_sql.TITLE_HISTORY,
    "channel_title_history": jobs_sql.CHANNEL_TITLE_HISTORY,
    "snapshot_file_quality": jobs_sql.SNAPSHOT_FILE_QUALITY,
    "field_quality_daily": jobs_sql.FIELD_QUALITY_DAILY,
    "quarantine_bad_records": jobs_sql.QUARANTINE_BAD_RECORDS,
    "term_matches": jobs_sql.TERM_MATCHES,
    "resolve_search_hits": jobs_sql.RESOLVE_SEARCH_HITS,
    "search_visibility": jobs_sql.SEARCH_VISIBILITY,
    "term_performance": jobs_sql.TERM_PERFORMANCE,
    "terms_without_hits": jobs_sql.TERMS_WITHOUT_HITS,
    "term_overlap_pairs": jobs_sql.TERM_OVERLAP_PAIRS,
    "duration_buckets": jobs_sql.DURATION_BUCKETS,
    "top_tags": jobs_sql.TOP_TAGS,
    "merged_current_views": jobs_sql.MERGED_CURRENT_VIEWS,
    "dedupe_stream_messages": jobs_sql.DEDUPE_STREAM_MESSAGES,
    "sliding_window_views": jobs_sql.SLIDING_WINDOW_VIEWS,
    "live_top_videos": jobs_sql.LIVE_TOP_VIDEOS,
    "stream_channel_minute_totals": jobs_sql.STREAM_CHANNEL_MINUTE_TOTALS,
    "stream_category_minute_totals": jobs_sql.STREAM_CATEGORY_MINUTE_TOTALS,
    "stream_current_state": jobs_sql.STREAM_CURRENT_STATE,
    "activity_bursts": jobs_sql.ACTIVITY_BURSTS,
}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    cols = df.columns
    got = sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    rel = duck(folder).sql(CASES[name])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols], (rel.columns, cols)
    want = sorted((tuple(norm(v) for v in row) for row in rel.fetchall()), key=repr)
    assert len(got) == len(want)
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:3]
