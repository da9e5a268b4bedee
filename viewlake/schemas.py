"""Declared schemas, shared by the batch and the streaming paths.

Every JSON read uses one of these schemas, so no job infers a schema, a
missing field becomes null instead of failing the projection, and only the
fields the jobs use are materialised.
"""

from pyspark.sql import types as T

_S = T.StringType()

# The fields of a video detail record that the jobs read.  Everything is a
# string: counters arrive as strings (sometimes as JSON numbers, which the
# parser turns into their text) and are parsed by ``functions.parse_count``.
SNIPPET = T.StructType(
    [
        T.StructField("publishedAt", _S),
        T.StructField("channelId", _S),
        T.StructField("title", _S),
        T.StructField("channelTitle", _S),
        T.StructField("categoryId", _S),
    ]
)

STATISTICS = T.StructType(
    [
        T.StructField("viewCount", _S),
        T.StructField("likeCount", _S),
        T.StructField("commentCount", _S),
    ]
)

RECORD = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("snippet", SNIPPET),
        T.StructField("statistics", STATISTICS),
    ]
)

# Field paths that the jobs declare, in record order.
DECLARED_PATHS = (
    "id",
    "snippet.title",
    "snippet.channelTitle",
    "snippet.publishedAt",
    "snippet.categoryId",
    "statistics.viewCount",
    "statistics.likeCount",
    "statistics.commentCount",
)

COUNTERS = ("view_count", "like_count", "comment_count")

SILVER_COLUMNS = (
    "video_id",
    "title",
    "channel_title",
    "category",
    "view_count",
    "like_count",
    "comment_count",
    "published_at",
    "snapshot_ts",
    "snapshot_date",
    "imputed",
    "ingestion_timestamp",
)

SILVER = T.StructType(
    [
        T.StructField("video_id", _S),
        T.StructField("title", _S),
        T.StructField("channel_title", _S),
        T.StructField("category", _S),
        T.StructField("view_count", T.LongType()),
        T.StructField("like_count", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("imputed", T.ArrayType(_S)),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        # Partition column: declared so that it reads back as a date.
        T.StructField("snapshot_date", T.DateType()),
    ]
)

GOLD_COLUMNS = (
    "video_id",
    "title",
    "channel_title",
    "category",
    "total_views",
    "total_likes",
    "total_comments",
    "updated_at",
)

GOLD = T.StructType(
    [
        T.StructField("video_id", _S),
        T.StructField("title", _S),
        T.StructField("channel_title", _S),
        T.StructField("category", _S),
        T.StructField("total_views", T.LongType()),
        T.StructField("total_likes", T.LongType()),
        T.StructField("total_comments", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

MINUTE_TOTALS_COLUMNS = (
    "window_start",
    "window_end",
    "video_id",
    "title",
    "channel_title",
    "total_views",
    "total_likes",
    "total_comments",
    "latest_views",
    "observations",
)

SPEED_COLUMNS = MINUTE_TOTALS_COLUMNS + ("batch_id",)

MESSAGE_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)

MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", _S),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

SNAPSHOT_FILE = T.StructType(
    [
        T.StructField("file_name", _S),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", _S),
    ]
)
