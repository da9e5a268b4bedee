"""Labels of the viral score, and how scans are dealt over tasks."""

from datetime import date, datetime, timedelta

from viewlake.operators.models import early_features, viral_labels
from viewlake.sources.tables import missing_parallelism


def test_held_out_videos_do_not_move_the_viral_threshold(spark):
    train = [(f"v{i}", 0, i, 1, "train") for i in range(1, 11)]
    held_out = [(f"t{i}", 0, 1000 + i, 1, "test") for i in range(10)]
    once = [("seen once", 0, 5000, 0, "train")]
    rows = spark.createDataFrame(train + held_out + once, "video_id string, first_views long, last_views long, span int, split string")
    labels = {r.video_id: r.label for r in viral_labels(rows, quantile=0.9).collect()}
    assert "seen once" not in labels
    assert sum(labels[v[0]] for v in train) >= 1
    assert all(labels[t[0]] == 1.0 for t in held_out)


def test_growth_after_the_first_week_is_not_viral(spark):
    # Made-up histories: views on days after the first of June.
    seen = {"early": {0: 10, 3: 1000, 30: 1000}, "late": {0: 10, 7: 20, 8: 90_000}, "gone": {0: 10, 20: 500}}
    start = date(2026, 6, 1)
    rows = [(v, start + timedelta(days=d), n, 1, 1, [], None, None) for v, days in seen.items() for d, n in days.items()]
    silver = spark.createDataFrame(
        rows,
        "video_id string, snapshot_date date, view_count long, like_count long, comment_count long, "
        "imputed array<string>, snapshot_ts timestamp, published_at timestamp",
    )
    messages = spark.createDataFrame([("late", datetime(2026, 6, 1, 12))], "video_id string, event_time timestamp")
    found = {r.video_id: r for r in early_features(silver, messages).collect()}
    assert {v: (r.last_views, r.span, r.messages_0) for v, r in found.items()} == {"early": (1000, 3, 0), "late": (20, 7, 1), "gone": (10, 0, 0)}


def test_only_scans_in_too_few_pieces_are_dealt_out(spark):
    assert missing_parallelism(spark.range(0, 100, 1, 2), 4) == 4
    assert missing_parallelism(spark.range(0, 100, 1, 4), 4) is None
