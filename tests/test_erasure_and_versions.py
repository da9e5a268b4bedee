"""Erased channels and the history of gold, against plain Python."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.conftest import data_dir
from viewlake import jobs
from viewlake.operators.bronze import bronze_records
from viewlake.plans import erasure, versions

SHOWN = ("title", "channel_title", "category", "view_count", "like_count", "comment_count")


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_unreadable_files_that_name_the_channel_are_deleted(spark, scratch_dir):
    # Made-up records; two files are cut off.
    def record(i, c):
        return {"id": i, "snippet": {"channelId": c}, "statistics": {"viewCount": "1"}}

    at = dt.datetime(2026, 6, 1, tzinfo=brute.UTC)
    texts = [json.dumps([record("v1", "c"), record("w", "d")]), '[{"id": "v1"', '[{"id": "w"', "", '[{"x": "\n..c', json.dumps([record("v1", None)])]
    rows = [(f"videos_{1780000000 + i}.json", at, len(t), t) for i, t in enumerate(texts)]
    erasure.write_archive(spark.createDataFrame(rows, "file_name string, landed_at timestamp, size_bytes long, content string"), f"{scratch_dir}/a")
    catalog = spark.createDataFrame([("w", ("d",))], "id string, snippet struct<channelId: string>")
    changed = erasure.erase_channel(f"{scratch_dir}/a", f"{scratch_dir}/s", f"{scratch_dir}/g", catalog, "c")
    found = {int(r.file_name[7:17]) - 1780000000: (r.action, r.removed, r.kept) for r in changed.collect()}
    assert found == {0: ("rewritten", 1, 1), 1: ("deleted", None, None), 4: ("deleted", None, None), 5: ("rewritten", 1, 0)}
    assert {r.content for r in erasure.read_archive(spark, f"{scratch_dir}/a").collect()} >= {"[]", "", texts[2]}


def plain_versions(files):
    noon = lambda t: dt.datetime.combine(t.date() + dt.timedelta(days=t.time() > dt.time(12)), dt.time(12), brute.UTC)
    records = [(noon(r["landed_at"]), r) for r in brute.bronze(files)]
    last = max(noon(f["landed_at"]) for f in files)
    run, open_versions, done = min(at for at, _ in records), {}, []
    while run <= last:
        gold = {r["video_id"]: tuple(r[c] for c in SHOWN) for r in brute.gold(brute.silver(r for at, r in records if at <= run))}
        for video, shown in gold.items():
            if open_versions.get(video, (None, None))[1] != shown:
                if video in open_versions:
                    done.append((video, open_versions[video][0], run, *open_versions[video][1]))
                open_versions[video] = (run, shown)
        run += dt.timedelta(days=1)
    return done + [(video, at, None, *shown) for video, (at, shown) in open_versions.items()]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_gold_versions_match_a_run_each_day(spark, sf):
    utc = lambda t: t and t.astimezone(brute.UTC)
    got = [(r.video_id, utc(r.valid_from), utc(r.valid_to), *r[3:]) for r in jobs.gold_versions(spark, data_dir(sf)).collect()]
    assert sorted(got, key=repr) == sorted(plain_versions(table(data_dir(sf), "snapshot_files")), key=repr)


def test_repeated_runs_change_nothing(spark, scratch_dir):
    day = lambda n: dt.datetime(2026, 6, n, 12, tzinfo=brute.UTC)
    gold = lambda *rows: spark.createDataFrame([(v, "t", None, "1", n, 0, 0) for v, n in rows], "video_id string, " + ", ".join(f"{c} {'bigint' if 'total' in c else 'string'}" for c in versions.SHOWN))
    runs = [gold(("a", 1)), gold(("a", 1), ("b", 5)), gold(("a", 2), ("b", 5)), gold(("a", 1), ("b", 5))]
    for n, rows in enumerate(runs, 1):
        for _ in range(2):
            versions.add_run(rows, scratch_dir + "/v", day(n))
    found = {(r.video_id, r.valid_from.astimezone(brute.UTC).day, r.valid_to and r.valid_to.astimezone(brute.UTC).day, r.total_views) for r in versions.read_versions(spark, scratch_dir + "/v").collect()}
    assert found == {("a", 1, 3, 1), ("a", 3, 4, 2), ("a", 4, None, 1), ("b", 2, None, 5)}
