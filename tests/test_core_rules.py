"""The core jobs against plain-Python statements of their rules, on the
shared tables (a clean folder and one with nulls and repeated keys)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_dir
from viewlake import jobs
from viewlake.operators import messages
from viewlake.sources import tables

FOLDERS = ["sf0.01", "odd"]


def _utc(t):
    if t is None:
        return None
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        d = r.asDict()
        out.append(tuple(_utc(v) if isinstance(v, dt.datetime) else v for v in (d[c] for c in cols)))
    return sorted(out, key=repr)


def _brute_rows(rows, cols):
    return sorted((tuple(_utc(r[c]) if isinstance(r[c], dt.datetime) else r[c] for c in cols) for r in rows), key=repr)


def _files(spark, folder):
    return [r.asDict() for r in tables.snapshot_files(spark, folder).collect()]


BRONZE_COLS = [
    "file_name", "position", "snapshot_ts", "video_id", "title", "channel_title",
    "category", "view_count", "like_count", "comment_count", "published_at",
]


@pytest.mark.parametrize("sf", FOLDERS)
def test_bronze_records_match_rules(spark, sf):
    folder = data_dir(sf)
    got = _rows(jobs.bronze_records(spark, folder), BRONZE_COLS)
    want = _brute_rows(brute.bronze(_files(spark, folder)), BRONZE_COLS)
    assert got == want


SILVER_COLS = [
    "video_id", "snapshot_date", "title", "channel_title", "category", "view_count",
    "like_count", "comment_count", "published_at", "snapshot_ts",
]


@pytest.mark.parametrize("sf", FOLDERS)
def test_silver_and_gold_match_rules(spark, sf):
    folder = data_dir(sf)
    b = brute.bronze(_files(spark, folder))
    silver = brute.silver(b)
    got = _rows(jobs.raw_to_silver(spark, folder), SILVER_COLS)
    assert got == _brute_rows(silver, SILVER_COLS)
    gold_cols = ["video_id", "title", "channel_title", "category", "total_views", "total_likes", "total_comments"]
    want_gold = [
        {**r, "total_views": r["view_count"], "total_likes": r["like_count"], "total_comments": r["comment_count"]}
        for r in brute.gold(silver)
    ]
    assert _rows(jobs.silver_to_gold(spark, folder), gold_cols) == _brute_rows(want_gold, gold_cols)


@pytest.mark.parametrize("sf", FOLDERS)
def test_imputed_lists(spark, sf):
    folder = data_dir(sf)
    silver = brute.silver(brute.bronze(_files(spark, folder)))
    want = sorted((r["video_id"], r["snapshot_date"], tuple(r["imputed"])) for r in silver)
    got = sorted(
        (r.video_id, r.snapshot_date, tuple(r.imputed))
        for r in jobs.raw_to_silver(spark, folder).select("video_id", "snapshot_date", "imputed").collect()
    )
    assert got == want


PARSED_COLS = ["partition", "offset", "video_id", "title", "channel_title", "category", "view_count", "like_count", "comment_count"]


@pytest.mark.parametrize("sf", FOLDERS)
def test_parse_messages_match_rules(spark, sf):
    folder = data_dir(sf)
    raw = tables.stream_messages(spark, folder).collect()
    want = []
    for m in raw:
        f = brute.parse_message(m["value"])
        if f["video_id"] is None:
            continue
        f = brute.fill(f)
        want.append({"partition": m["partition"], "offset": m["offset"], **f})
    got = _rows(jobs.parse_messages(spark, folder), PARSED_COLS)
    assert got == _brute_rows(want, PARSED_COLS)


@pytest.mark.parametrize("sf", FOLDERS)
def test_message_status_match_rules(spark, sf):
    folder = data_dir(sf)
    raw = tables.stream_messages(spark, folder).collect()
    want = sorted((m["partition"], m["offset"], brute.message_status(m["value"])) for m in raw)
    got = sorted(
        (r.partition, r.offset, r.status)
        for r in messages.label_messages(tables.stream_messages(spark, folder)).select("partition", "offset", "status").collect()
    )
    assert got == want
    statuses = {s for _, _, s in got}
    assert statuses == {"good", "malformed_json", "missing_id"}


@pytest.mark.parametrize("sf", FOLDERS)
def test_good_messages_are_parsed_ones(spark, sf):
    folder = data_dir(sf)
    msgs = tables.stream_messages(spark, folder)
    good = messages.label_messages(msgs).where(F.col("status") == "good").select("partition", "offset")
    parsed = messages.parse_messages(msgs).select("partition", "offset")
    assert good.subtract(parsed).count() == 0
