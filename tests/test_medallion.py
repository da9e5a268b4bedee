"""Batch jobs on hand-written snapshot files in a landing folder."""

import datetime as dt
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from viewlake import jobs
from viewlake.operators.silver import current_readings

DAY1 = 1704067200  # 2024-01-01
DAY2 = 1704153600  # 2024-01-02


def rec(i, title, channel, published, views, likes, comments):
    r = {"kind": "media#video"}
    if i is not None:
        r["id"] = i
    snippet = {"title": title, "channelTitle": channel}
    if published is not None:
        snippet["publishedAt"] = published
    r["snippet"] = snippet
    stats = {}
    for k, v in (("viewCount", views), ("likeCount", likes), ("commentCount", comments)):
        if v is not None:
            stats[k] = v
    if stats:
        r["statistics"] = stats
    return r


DAY1_RECORDS = [
    rec("a", "Intro", "Alpha", "2023-12-01T10:00:00Z", "100", "10", "1"),
    rec("a", "Intro", "Alpha", "2023-12-01T10:00:00Z", "100", "10", "1"),  # found by two terms
    rec("b", "Joins", "Alpha", "2023-12-02T00:00:00+02:00", "50", None, None),
    rec("c", "Streams", "007", "not a date", "3000000000", "n/a", "1.9"),
    rec(None, "Orphan", "Beta", None, "5", "0", "0"),
]
DAY2_RECORDS = [
    rec("a", "Intro v2", "Alpha", "2023-12-01T10:00:00Z", "160", "14", "2"),
    {"kind": "media#video", "id": "d", "snippet": {"title": "Empty", "channelTitle": "a/b=c"}},
]


def land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture
def landing(scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    land(folder, f"videos_{DAY1}.json", json.dumps(DAY1_RECORDS, indent=4, ensure_ascii=True))
    land(folder, f"videos_{DAY2}.json", json.dumps(DAY2_RECORDS, indent=4, ensure_ascii=True))
    return folder


def _tree_digest(root):
    out = {}
    for base, _, names in os.walk(root):
        for n in names:
            p = os.path.join(base, n)
            with open(p, "rb") as fh:
                out[os.path.relpath(p, root)] = hashlib.sha256(fh.read()).hexdigest()
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_merge_equals_gold_over_all_files(spark, sf):
    folder = data_dir(sf)
    merged = jobs.merge_gold_upsert(spark, folder).drop("updated_at")
    gold = jobs.silver_to_gold(spark, folder).drop("updated_at")
    assert merged.count() == gold.count()
    assert merged.exceptAll(gold).count() == 0 and gold.exceptAll(merged).count() == 0
    assert merged.groupBy("video_id").count().where("count > 1").count() == 0


def test_gold_pick_uses_latest_snapshot(spark):
    silver = jobs._silver(spark, data_dir("odd"))
    cur = current_readings(silver)
    latest = silver.groupBy("video_id").agg(F.max("snapshot_ts").alias("m"))
    j = cur.join(latest, "video_id")
    assert j.where(~F.col("snapshot_ts").eqNullSafe(F.col("m"))).count() == 0
