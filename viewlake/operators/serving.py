"""Serving views that combine the batch and the speed layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_message_per_video(parsed: DataFrame) -> DataFrame:
    """Per video, the newest message: latest event time, then highest view
    count, then lowest (partition, offset).  A partial aggregation."""
    key = F.struct(
        F.col("event_time"),
        F.col("view_count"),
        (-F.col("partition")).alias("_np"),
        (-F.col("offset")).alias("_no"),
        F.col("like_count"),
        F.col("comment_count"),
        F.col("title"),
        F.col("channel_title"),
        F.col("partition"),
        F.col("offset"),
    )
    best = parsed.groupBy("video_id").agg(F.max(key).alias("_m"))
    return best.select(
        "video_id",
        *[F.col(f"_m.{c}").alias(c) for c in ("title", "channel_title", "view_count", "like_count", "comment_count", "event_time", "partition", "offset")],
    )


def merged_current_views(current: DataFrame, parsed: DataFrame) -> DataFrame:
    """One reading per video: the gold row or the newest message, whichever
    is newer; gold wins a tie."""
    g = current.select(
        "video_id",
        F.col("view_count").alias("_gv"),
        F.col("like_count").alias("_gl"),
        F.col("comment_count").alias("_gc"),
        F.col("snapshot_ts").alias("_gt"),
        F.lit(True).alias("_has_gold"),
    )
    m = latest_message_per_video(parsed).select(
        "video_id",
        F.col("view_count").alias("_mv"),
        F.col("like_count").alias("_ml"),
        F.col("comment_count").alias("_mc"),
        F.col("event_time").alias("_mt"),
        F.lit(True).alias("_has_msg"),
    )
    j = g.join(m, "video_id", "full_outer")
    speed = F.col("_has_msg").isNotNull() & (
        F.col("_has_gold").isNull()
        | (F.col("_gt").isNull() & F.col("_mt").isNotNull())
        | (F.col("_mt") > F.col("_gt"))
    )
    return j.select(
        "video_id",
        F.when(speed, F.col("_mv")).otherwise(F.col("_gv")).alias("view_count"),
        F.when(speed, F.col("_ml")).otherwise(F.col("_gl")).alias("like_count"),
        F.when(speed, F.col("_mc")).otherwise(F.col("_gc")).alias("comment_count"),
        F.when(speed, F.col("_mt")).otherwise(F.col("_gt")).alias("observed_at"),
        F.when(speed, F.lit("speed")).otherwise(F.lit("batch")).alias("source"),
    )
