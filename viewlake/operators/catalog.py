"""Reports over the video service's catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions import iso_duration_seconds, parse_count
from viewlake.operators.reports import ranked_top

# Length buckets: (name, upper bound in seconds, exclusive).
DURATION_BUCKETS = (("under 1m", 60), ("1-4m", 240), ("4-20m", 1200), ("20-60m", 3600))


def duration_buckets(catalog: DataFrame) -> DataFrame:
    """Videos and their views by length, from the ISO-8601 duration."""
    secs = iso_duration_seconds(F.col("contentDetails.duration"))
    bucket = F.when(secs.isNull(), F.lit("unknown"))
    for name, upper in DURATION_BUCKETS:
        bucket = bucket.when(secs < upper, F.lit(name))
    bucket = bucket.otherwise(F.lit("60m+"))
    views = F.coalesce(parse_count(F.col("statistics.viewCount")), F.lit(0))
    return (
        catalog.select(bucket.alias("bucket"), views.alias("v"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("videos"), F.sum("v").alias("total_views"))
    )


def _normalise_tag(t):
    # Trim white space of any kind (Unicode classes), then lower-case.
    return F.lower(F.regexp_replace(t, r"(?U)^\s+|\s+$", ""))


def video_tags(catalog: DataFrame) -> DataFrame:
    """``video_id, tag, views``: each video's distinct normalised tags."""
    tags = F.array_distinct(F.filter(F.transform(F.col("snippet.tags"), _normalise_tag), lambda t: t != ""))
    views = F.coalesce(parse_count(F.col("statistics.viewCount")), F.lit(0))
    return catalog.select(F.col("id").alias("video_id"), views.alias("views"), F.explode(tags).alias("tag"))


def top_tags(catalog: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tags carried by the most videos, with those videos' views."""
    agg = video_tags(catalog).groupBy("tag").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("views").alias("total_views")
    )
    top = ranked_top(agg, k, [F.col("videos").desc(), F.col("tag").asc()])
    return top.select("rank", "tag", "videos", "total_views")
