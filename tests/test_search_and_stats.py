"""Search analytics, sketches, schema drift and models against plain
Python statements of their rules."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_dir
from viewlake import jobs
from viewlake.operators import search
from viewlake.plans import harvest
from viewlake.sources import sinks, tables
from viewlake.session import object_store_options


def test_harvest_writes_one_snapshot_file(spark, scratch_dir):
    folder = data_dir("sf0.01")
    terms = tables.search_terms(spark, folder)
    catalog = tables.video_catalog(spark, folder)
    rows, path = harvest.harvest(spark, terms, catalog, f"{scratch_dir}/landing", f"{scratch_dir}/results", poll_epoch=1780000000)
    assert path.endswith("videos_1780000000.json")
    written = os.listdir(f"{scratch_dir}/landing")
    assert written == ["videos_1780000000.json"]
    with open(os.path.join(scratch_dir, "landing", written[0]), encoding="utf-8") as fh:
        records = json.load(fh)
    got = rows.orderBy("term_id", "rank").collect()
    assert [r["id"] for r in records] == [r.video_id for r in got]

    # Brute force: per term, titles containing it (case-folded), top 5 by views.
    cat = [r.asDict(recursive=True) for r in catalog.collect()]
    want = []
    for t in terms.collect():
        hits = []
        for c in cat:
            title = (c["snippet"] or {}).get("title")
            if title is not None and t.term.lower() in title.lower():
                views = brute.parse_count((c["statistics"] or {}).get("viewCount"))
                hits.append((views is None, -(views or 0), c["id"]))
        for rank, h in enumerate(sorted(hits)[:5], start=1):
            want.append((t.term_id, rank, h[2]))
    assert sorted(want) == sorted((r.term_id, r.rank, r.video_id) for r in got)


def test_empty_poll_writes_no_file(spark, scratch_dir):
    terms = spark.createDataFrame([(1, "no title holds this text")], "term_id long, term string")
    catalog = tables.video_catalog(spark, data_dir("sf0.01"))
    rows, path = harvest.harvest(spark, terms, catalog, f"{scratch_dir}/landing", f"{scratch_dir}/results", poll_epoch=1)
    assert path is None and rows.count() == 0
    assert not os.path.exists(f"{scratch_dir}/landing")


def test_indexed_term_matching_equals_broadcast(spark):
    folder = data_dir("sf0.01")
    terms = tables.search_terms(spark, folder).unionByName(
        spark.createDataFrame([(900, "a"), (901, "Ca"), (902, "")], "term_id long, term string")
    )
    catalog = tables.video_catalog(spark, folder)
    broadcast = search.term_matches(terms, catalog)
    indexed = search.term_matches(terms, catalog, broadcast_limit=0)
    assert broadcast.count() == indexed.count()
    assert broadcast.exceptAll(indexed).count() == 0


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t, v in edges:
        a, b = find(("t", t)), find(("v", v))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), set()).add(node)
    out = {}
    for members in groups.values():
        terms = [n[1] for n in members if n[0] == "t"]
        videos = [n for n in members if n[0] == "v"]
        for t in terms:
            out[t] = (min(terms), len(terms), len(videos))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_components_match_union_find(spark, sf):
    hits = tables.search_hits(spark, data_dir(sf))
    edges = {(r.term_id, r.v) for r in hits.where("id.videoId is not null").select("term_id", F.col("id.videoId").alias("v")).collect()}
    want = _components(edges)
    got = {r.term_id: (r.component_id, r.component_terms, r.component_videos) for r in jobs.term_video_components(spark, data_dir(sf)).collect()}
    assert got == want


def test_components_join_chains(spark):
    # Made-up hits: terms 1-2 share video x, 2-3 share y, term 4 alone.
    rows = [(1, 1, "x"), (2, 2, "x"), (3, 2, "y"), (4, 3, "y"), (5, 4, "z"), (6, 4, None)]
    hits = spark.createDataFrame(rows, "hit_id long, term_id long, v string").select(
        "hit_id", "term_id", F.struct(F.col("v").alias("videoId")).alias("id")
    )
    got = {r.term_id: (r.component_id, r.component_terms, r.component_videos) for r in search.term_video_components(hits).collect()}
    assert got == {1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2), 4: (4, 1, 1)}


def test_heavy_hitters_bounds(spark):
    folder = data_dir("sf0.01")
    got = {r.video_id: r for r in jobs.approx_heavy_hitter_videos(spark, folder).collect()}
    parsed = jobs.parse_messages(spark, folder)
    n = parsed.count()
    exact = {r.video_id: r["count"] for r in parsed.groupBy("video_id").count().collect()}
    for v, c in exact.items():
        if c >= 0.01 * n:
            assert v in got
        if c < 0.009 * n:
            assert v not in got
    for v, r in got.items():
        assert abs(r.approx_messages - exact[v]) <= 0.001 * n
        assert r.share == pytest.approx(r.approx_messages / n)


def test_distinct_estimates_within_bounds(spark):
    folder = data_dir("sf0.01")
    got = jobs.approx_distinct_videos_per_channel_day(spark, folder)
    b = jobs.bronze_records(spark, folder).where("video_id is not null and snapshot_ts is not null")
    from viewlake.functions import utc_date

    exact = b.groupBy(utc_date("snapshot_ts").alias("snapshot_date"), "channel_title").agg(F.countDistinct("video_id").alias("n"))
    j = exact.join(got, [exact.snapshot_date == got.snapshot_date, exact.channel_title.eqNullSafe(got.channel_title)], "full_outer")
    assert j.where(F.col("n").isNull() | F.col("approx_videos").isNull()).count() == 0
    assert j.where(F.abs(F.col("approx_videos") - F.col("n")) > F.greatest(F.lit(1.0), F.col("n") * 0.05)).count() == 0


def test_percentiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r.category: r for r in jobs.approx_view_percentiles_by_category(spark, folder).collect()}
    gold = jobs.silver_to_gold(spark, folder).where("category is not null").collect()
    by_cat = {}
    for r in gold:
        by_cat.setdefault(r.category, []).append(r.total_views)
    assert set(got) == set(by_cat)
    for cat, views in by_cat.items():
        views.sort()
        n = len(views)
        row = got[cat]
        assert row.videos == n
        for p, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(views) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_schema_drift_matches_python(spark):
    folder = data_dir("odd")
    files = tables.snapshot_files(spark, folder).collect()
    counts, first = {}, {}
    for f in files:
        arr = brute.load_array(f.content)
        if arr is None:
            continue
        ts = brute.snapshot_ts(f.file_name)
        for el in arr:
            paths = set()
            stack = [("", el)]
            while stack:
                prefix, v = stack.pop()
                if isinstance(v, dict):
                    for k, child in v.items():
                        stack.append((f"{prefix}.{k}" if prefix else k, child))
                elif prefix:
                    paths.add(prefix)
            for p in paths:
                counts[p] = counts.get(p, 0) + 1
                if ts is not None and (p not in first or ts < first[p]):
                    first[p] = ts
    got = {r.path: r for r in jobs.schema_drift_report(spark, folder).collect()}
    assert {p: r.records for p, r in got.items()} == counts
    assert got["id"].declared and got["statistics.viewCount"].declared
    assert not got["snippet.description"].declared
    for p, r in got.items():
        assert r.first_seen.replace(tzinfo=brute.UTC) == first[p]


def test_classifier_scores_every_video_and_beats_chance(spark):
    from viewlake.operators import models

    folder = data_dir("sf0.1")
    silver = jobs._silver(spark, folder)
    scores, auc = models.viral_video_classifier(silver, jobs.parse_messages(spark, folder))
    rows = scores.collect()
    assert len({r.video_id for r in rows}) == len(rows)
    assert all(0.0 <= r.viral_probability <= 1.0 for r in rows)
    assert {r.split for r in rows} == {"train", "test"}
    assert auc is not None and auc > 0.5


def test_clusters_assign_each_video_once(spark):
    got = jobs.engagement_clusters(spark, data_dir("sf0.01")).collect()
    assert len({r.video_id for r in got}) == len(got)
    assert {r.segment for r in got} <= {0, 1, 2, 3}


def test_jdbc_options_keep_table_definition():
    # Made-up address and user for the test; nothing connects to them.
    target = sinks.JdbcTarget("jdbc:postgresql://db:5432/lake", "gold.daily_stats", {"user": "u"})
    opts = sinks.jdbc_write_options(target, True)
    assert opts["truncate"] == "true" and opts["dbtable"] == "gold.daily_stats" and opts["user"] == "u"


def test_database_tables_get_only_their_columns(spark):
    # Made-up address for the test; nothing connects to it.
    gold = spark.createDataFrame([("v", "c", 1)], "video_id string, category string, total_views long")
    table = sinks.JdbcTarget("jdbc:postgresql://db:5432/lake", "gold.daily_stats", columns=("video_id", "total_views", "updated_at"))
    assert sinks.fitting_columns(gold, table).columns == ["video_id", "total_views"]
    assert sinks.fitting_columns(gold, sinks.JdbcTarget(table.url, table.table)).columns == gold.columns


def test_object_store_options():
    opts = object_store_options("http://store:9000")
    assert opts["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert opts["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert not any("secret" in k for k in opts)
