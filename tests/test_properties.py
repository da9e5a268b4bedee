"""Properties over generated message sets and the shared tables.

Generated values are made up for the test: random ids, counters (some
junk), times and broken payloads.
"""

import datetime as dt
import json
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from viewlake import jobs, schemas
from viewlake.operators import messages
from viewlake.plans import harvest
from viewlake.operators.bronze import bronze_records
from viewlake.sources import tables

BASE = dt.datetime(2026, 6, 1)

counter = st.one_of(
    st.integers(min_value=0, max_value=10**9).map(str),
    st.sampled_from(["", "n/a", " 42 ", "-1", "12.5", "1.2e3", "NaN"]),
    st.integers(min_value=0, max_value=10**6),
    st.none(),
)


@st.composite
def message(draw):
    kind = draw(st.sampled_from(["good", "good", "good", "cut", "array", "noid", "empty", "null", "badstats"]))
    vid = draw(st.sampled_from(["a", "b", "c", "", "hot"]))
    stats = {k: v for k, v in (("viewCount", draw(counter)), ("likeCount", draw(counter))) if v is not None}
    rec = {"id": vid, "snippet": {"title": draw(st.sampled_from(["T", "T2", None])), "channelTitle": "C"}, "statistics": stats}
    text = json.dumps(rec)
    value = {
        "good": text,
        "cut": text[: len(text) // 2],
        "array": f"[{text}]",
        "noid": json.dumps({"ID": vid}),
        "empty": "",
        "null": None,
        "badstats": json.dumps({"id": vid, "statistics": "oops"}),
    }[kind]
    seconds = draw(st.integers(min_value=0, max_value=3 * 3600))
    return value, BASE + dt.timedelta(seconds=seconds)


def _frame(spark, msgs):
    rows = [
        (None, None if v is None else bytearray(v.encode()), "video_details", i % 3, i, t, 0)
        for i, (v, t) in enumerate(msgs)
    ]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def _sorted(df):
    return sorted(df.collect(), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message(), min_size=1, max_size=40), st.randoms())
def test_minute_totals_ignore_order_and_partitioning(spark, msgs, rnd):
    df = _frame(spark, msgs)
    shuffled = list(msgs)
    rnd.shuffle(shuffled)
    a = messages.minute_totals(messages.parse_messages(df.coalesce(1)))
    b = messages.minute_totals(messages.parse_messages(_frame(spark, shuffled).repartition(5)))
    # Offsets differ after shuffling, but totals per window and video do not.
    assert _sorted(a) == _sorted(b)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message(), min_size=1, max_size=40))
def test_good_plus_rejected_is_the_input(spark, msgs):
    df = _frame(spark, msgs)
    labelled = messages.label_messages(df)
    counts = {r.status: r["count"] for r in labelled.groupBy("status").count().collect()}
    assert sum(counts.values()) == len(msgs)
    good = labelled.where("status = 'good'").select("offset")
    parsed = messages.parse_messages(df).select("offset")
    assert good.subtract(parsed).count() == 0


def test_channel_totals_add_up_to_gold(spark):
    folder = data_dir("odd")
    gold = jobs.silver_to_gold(spark, folder)
    ch = jobs.channel_totals(spark, folder)
    g = gold.agg(F.sum("total_views"), F.sum("total_likes"), F.sum("total_comments"), F.count(F.lit(1))).first()
    c = ch.agg(F.sum("total_views"), F.sum("total_likes"), F.sum("total_comments"), F.sum("videos")).first()
    assert tuple(g) == tuple(c)
