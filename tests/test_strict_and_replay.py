"""Odd JSON, odd numbers, old files and replayed merges, on made-up rows."""

import os
import shutil

from pyspark.sql import functions as F

from viewlake.functions import epoch_from_name, is_json_array, is_json_object, iso_duration_seconds
from viewlake.operators.search import term_matches
from viewlake.operators.components import connected_components


def test_only_whole_json_values_count(spark):
    texts = ['{"a": 1}', ' [1, {"b": "]"}] ', "[]", '{"a": 1} x', "{}{}", "[1][2]", "{'a': 1}", "[1", "", None, "1", '[1],2']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_object("t"), is_json_array("t")).collect()
    assert [r[0] for r in rows] == [True] + [False] * 11
    assert [r[1] for r in rows] == [False, True, True] + [False] * 9


def test_long_numbers_become_null(spark):
    df = spark.createDataFrame([("videos_20260601120000.json", "P99999999999999999D"), ("videos_60.json", "P1DT1S")], "name string, d string")
    rows = df.select(F.unix_seconds(epoch_from_name("name")), iso_duration_seconds("d")).collect()
    assert [tuple(r) for r in rows] == [(None, None), (60, 86401)]


def test_terms_match_alike_on_both_paths(spark):
    titles = ["İa song", "a", "", "xyz", None, "AB ia"]
    catalog = spark.createDataFrame(
        [(str(i), (t, "c"), ("1",)) for i, t in enumerate(titles)],
        "id string, snippet struct<title: string, channelTitle: string>, statistics struct<viewCount: string>",
    )
    terms = spark.createDataFrame(list(enumerate(["İa", "", "a", "ab", "XYZ", "a"])), "term_id long, term string")
    found = [sorted((r.term_id, r.video_id) for r in term_matches(terms, catalog, limit).collect()) for limit in (100, 0)]
    assert found[0] == found[1] and (0, "0") in found[0] and sum(t == 1 for t, _ in found[0]) == 5


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 140)]
    links = spark.createDataFrame([*chain, *star, (200, 200), (None, 5), (7, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)}
