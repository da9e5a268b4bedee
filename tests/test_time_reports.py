"""Reports over readings in time, against plain Python over the same tables."""

import datetime as dt
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.conftest import data_dir
from viewlake import jobs

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def bronze(folder):
    return brute.bronze(table(folder, "snapshot_files"))


@pytest.fixture(scope="module")
def sent(folder):
    """Per video: time and highest views of its messages."""
    best = defaultdict(dict)
    for m in table(folder, "stream_messages"):
        r = brute.parse_message(m["value"])
        at = m["timestamp"].replace(tzinfo=brute.UTC)
        if r["video_id"] and r["view_count"] and r["view_count"] > 0:
            best[r["video_id"]][at] = max(r["view_count"], best[r["video_id"]].get(at, 0))
    return {v: sorted(times.items()) for v, times in best.items()}


def rows_of(df):
    """Rows as dicts, times in UTC."""
    times = [c for c, kind in df.dtypes if kind == "timestamp"]
    return [{k: v.astimezone(brute.UTC) if k in times and v is not None else v for k, v in r.asDict().items()} for r in df.collect()]


def near(a, b):
    return a == b if a is None or b is None else a == pytest.approx(b, rel=1e-9)


def test_silver_is_checked_against_messages_around_it(spark, folder, bronze, sent):
    rows = {(r["video_id"], r["snapshot_date"]): r for r in rows_of(jobs.reconcile_layers(spark, folder))}
    silver = [r for r in brute.silver(bronze) if r["video_id"] and "view_count" not in r["imputed"]]
    assert len(rows) == len(silver)
    for s in silver:
        times = sent.get(s["video_id"], [])
        i = bisect_right([t for t, _ in times], s["snapshot_ts"]) if s["snapshot_ts"] else None
        before = times[i - 1][1] if i else None
        after = times[i][1] if i is not None and i < len(times) else None
        r = rows[s["video_id"], s["snapshot_date"]]
        assert (r["view_count"], r["speed_before"], r["speed_after"]) == (s["view_count"], before, after)
        if before is not None and s["view_count"] < before:
            status = "below"
        elif after is not None and s["view_count"] > after:
            status = "above"
        else:
            status = "unchecked" if before is None and after is None else "agrees"
        assert r["status"] == status


def test_midnight_views_lie_between_readings(spark, folder, bronze, sent):
    met = defaultdict(dict)
    for r in bronze:
        if r["video_id"] and r["snapshot_ts"] and (r["view_count"] or 0) >= 1:
            met[r["video_id"]][r["snapshot_ts"]] = max(r["view_count"], met[r["video_id"]].get(r["snapshot_ts"], 0))
    for v, times in sent.items():
        for t, n in times:
            met[v][t] = max(n, met[v].get(t, 0))
    want = {}
    for v, readings in met.items():
        times = sorted(readings)
        m = times[0].replace(hour=0, minute=0, second=0, microsecond=0)
        while m <= times[-1]:
            if m in readings:
                want[v, m] = (readings[m], 0)
            elif m > times[0]:
                i = bisect_left(times, m)
                a, b = times[i - 1], times[i]
                want[v, m] = (readings[a] + (readings[b] - readings[a]) * ((m - a) / (b - a)), (b - a) / HOUR)
            m += DAY
    got = {(r["video_id"], r["midnight"]): r for r in rows_of(jobs.midnight_views(spark, folder))}
    assert got.keys() == want.keys()
    assert all(near(got[k]["view_count"], v) and near(got[k]["gap_hours"], gap) for k, (v, gap) in want.items())


def plain_gaps(files):
    good, bad = set(), Counter()
    for f in files:
        at = brute.snapshot_ts(f["file_name"])
        if at:
            hour = at.replace(minute=0, second=0, microsecond=0)
            if brute.load_array(f["content"]):
                good.add(hour)
            else:
                bad[hour] += 1
    hours = sorted(good)
    return [
        {"gap_start": a + HOUR, "gap_end": b, "hours": (b - a) // HOUR - 1, "unusable_files": sum(n for h, n in bad.items() if a < h < b)}
        for a, b in zip(hours, hours[1:])
        if b - a > HOUR
    ]


@pytest.mark.parametrize("block", [3, 1024])
def test_missed_polls(spark, folder, block, monkeypatch):
    from viewlake.operators import quality

    monkeypatch.setattr(quality, "BLOCK_HOURS", block)
    got = sorted(rows_of(jobs.missed_polls(spark, folder)), key=lambda r: r["gap_start"])
    assert got == plain_gaps(table(folder, "snapshot_files"))


def test_views_per_day_around_title_changes(spark, folder, bronze):
    polls = defaultdict(list)
    for r in bronze:
        if r["video_id"] and r["snapshot_ts"] and r["title"] is not None and r["view_count"] is not None:
            polls[r["video_id"], r["snapshot_ts"]].append(brute.fill(r))
    readings = sorted((sorted(rs, key=brute.rank_tuple)[0] for rs in polls.values()), key=lambda r: (r["video_id"], r["snapshot_ts"]))
    want = {}
    for video, rs in groupby(readings, key=lambda r: r["video_id"]):
        runs = []
        for title, run in groupby(rs, key=lambda r: r["title"]):
            run = list(run)
            days = (run[-1]["snapshot_ts"] - run[0]["snapshot_ts"]) / DAY
            runs.append((title, run[0]["snapshot_ts"], (run[-1]["view_count"] - run[0]["view_count"]) / days if days else None))
        for a, b in zip(runs, runs[1:]):
            want[video, b[1]] = (a[0], b[0], a[2], b[2])
    got = {(r["video_id"], r["changed_at"]): r for r in rows_of(jobs.title_change_effect(spark, folder))}
    assert got.keys() == want.keys()
    for key, (old, new, before, after) in want.items():
        r = got[key]
        assert (r["old_title"], r["new_title"]) == (old, new)
        assert near(r["views_per_day_before"], before) and near(r["views_per_day_after"], after)


def test_medians_of_publish_times(spark, folder, bronze):
    rates = defaultdict(list)
    for r in brute.gold(brute.silver(bronze)):
        if r["published_at"] and r["snapshot_ts"] and r["snapshot_ts"] > r["published_at"]:
            at = r["published_at"]
            rates[at.isoweekday(), at.hour].append(r["view_count"] / ((r["snapshot_ts"] - at) / DAY))
    got = {(r["weekday"], r["hour"]): r for r in rows_of(jobs.best_publish_times(spark, folder))}
    assert got.keys() == rates.keys()
    for key, values in rates.items():
        assert got[key]["videos"] == len(values) and near(got[key]["median_views_per_day"], statistics.median(values))


def test_medians_of_many_values_are_exact(spark):
    from pyspark.sql import functions as F

    from viewlake.operators.reports import exact_medians

    values = spark.range(300_001).select((F.col("id") % 3).alias("g"), F.pmod(F.xxhash64("id"), F.lit(50_000)).cast("double").alias("v"))
    wanted = values.groupBy("g").agg(F.median("v").alias("m"))
    got = {r.g: (r.n, r.median) for r in exact_medians(values, ["g"], "v").collect()}
    assert got == {r.g: (100_001 if r.g < 1 else 100_000, r.m) for r in wanted.collect()}


def test_channel_shares_of_terms(spark, folder):
    hits, totals = Counter(), Counter()
    for h in table(folder, "search_hits"):
        if h["id"]["videoId"] is not None:
            day = h["searched_at"].date()
            week = day - dt.timedelta(days=day.weekday())
            hits[h["term_id"], week, (h["snippet"] or {}).get("channelId")] += 1
            totals[h["term_id"], week] += 1
    rows = rows_of(jobs.channel_search_share(spark, folder))
    assert len(rows) == len(hits)
    for r in rows:
        term, week, channel = r["term_id"], r["week_start"], r["channel_id"]
        ago = week - dt.timedelta(days=7)
        assert r["hits"] == hits[term, week, channel] and near(r["share"], r["hits"] / totals[term, week])
        assert near(r["prev_share"], hits[term, ago, channel] / totals[term, ago] if totals[term, ago] else None)


def plain_alerts(sent):
    """``sent``: per video, times with the lowest and highest views."""
    found = {}
    for video, times in sent.items():
        for t, (_, high) in times:
            window = [low for u, (low, _) in times if t - 7 * DAY <= u < t]
            if high >= 1000 and window and high >= 2 * min(window):
                found[video] = (t, high, min(window))
                break
    return found


def test_one_alert_for_each_viral_video(spark, folder):
    met = defaultdict(dict)
    for m in table(folder, "stream_messages"):
        r = brute.parse_message(m["value"])
        if r["video_id"] and r["view_count"] and r["view_count"] >= 1:
            times = met[r["video_id"]]
            low, high = times.get(m["timestamp"], (r["view_count"],) * 2)
            times[m["timestamp"]] = (min(low, r["view_count"]), max(high, r["view_count"]))
    want = plain_alerts({v: sorted(times.items()) for v, times in met.items()})
    got = {r["video_id"]: (r["alerted_at"], r["view_count"], r["base_views"]) for r in rows_of(jobs.viral_alerts(spark, folder))}
    assert got == {v: (t.replace(tzinfo=brute.UTC), *rest) for v, (t, *rest) in want.items()}
