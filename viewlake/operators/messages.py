"""Broker messages: decoding, validation and per-minute totals.

Every function here is stateless per row or a plain aggregation, so the
same code runs on a batch frame and on a streaming frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlake import schemas
from viewlake.functions import decode_utf8, is_json_object, parse_count
from viewlake.operators.silver import fill_counters

#: Offsets of a partition that are scanned together, few enough for whole messages.
BLOCK = 1 << 12

_CORRUPT = "_corrupt_record"
_CHECKED = T.StructType(list(schemas.RECORD.fields) + [T.StructField(_CORRUPT, T.StringType())])


def _decoded() -> Column:
    return decode_utf8("value")


def parsed_record(text: Column) -> Column:
    """The record struct of a message text; null unless one JSON object."""
    return F.when(is_json_object(text), F.from_json(text, schemas.RECORD))


def readings(messages: DataFrame) -> DataFrame:
    """Parse messages into readings, keeping null ids and raw counters.

    Columns: topic, partition, offset, video_id, title, channel_title,
    category, view_count, like_count, comment_count (nullable),
    event_time.

    The record is parsed once per message: the struct comes out of a
    one-element generator, so the optimizer cannot split it into one
    parse per field or repeat it in a pushed-down filter.
    """
    once = messages.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.explode(F.array(parsed_record(_decoded()))).alias("_r"),
    )
    r = F.col("_r")
    return once.select(
        "topic",
        "partition",
        "offset",
        r["id"].alias("video_id"),
        r["snippet"]["title"].alias("title"),
        r["snippet"]["channelTitle"].alias("channel_title"),
        r["snippet"]["categoryId"].alias("category"),
        parse_count(r["statistics"]["viewCount"]).alias("view_count"),
        parse_count(r["statistics"]["likeCount"]).alias("like_count"),
        parse_count(r["statistics"]["commentCount"]).alias("comment_count"),
        F.col("timestamp").alias("event_time"),
    )


PARSED_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "video_id",
    "title",
    "channel_title",
    "category",
    "view_count",
    "like_count",
    "comment_count",
    "event_time",
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed readings with zero-filled counters; messages without an id
    are dropped (an empty-string id is kept).  Re-sends are all kept."""
    parsed = readings(messages).where(F.col("video_id").isNotNull())
    return fill_counters(parsed).select(*PARSED_COLUMNS)


GOOD = "good"
MALFORMED = "malformed_json"
MISSING_ID = "missing_id"


def _checked(value: Column) -> Column:
    text = value.cast("string")
    return F.struct(
        (F.is_valid_utf8(text) & is_json_object(text)).alias("one_object"),
        F.from_json(text, _CHECKED, {"columnNameOfCorruptRecord": _CORRUPT}).alias("c"),
    )


def message_status(value: Column, checked: Column) -> Column:
    """``good``, ``malformed_json`` or ``missing_id`` for a raw value.

    missing_id: the value is null or empty, or is one JSON object without
    an ``id`` (names are case-sensitive).  malformed_json: the value is
    not valid UTF-8 holding exactly one JSON object, or ``snippet`` or
    ``statistics`` is present and not an object (the typed parse flags the
    record as corrupt).  ``checked`` is the struct built by ``_checked``.
    """
    one_object = checked["one_object"]
    c = checked["c"]
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit(MISSING_ID))
        .when(one_object & c["id"].isNull(), F.lit(MISSING_ID))
        .when(~one_object, F.lit(MALFORMED))
        .when(c[_CORRUPT].isNotNull(), F.lit(MALFORMED))
        .otherwise(F.lit(GOOD))
    )


def label_messages(messages: DataFrame) -> DataFrame:
    """Every message with its validation ``status`` (one parse each)."""
    once = messages.select("*", F.explode(F.array(_checked(F.col("value")))).alias("_chk"))
    return once.withColumn("status", message_status(F.col("value"), F.col("_chk"))).drop("_chk")


def write_split(labelled: DataFrame, path: str) -> DataFrame:
    """Write labelled messages partitioned by ``status`` and read them back.

    ``status=good`` holds the messages passed on; ``malformed_json`` and
    ``missing_id`` are the quarantine, raw values kept for inspection.
    """
    labelled.write.mode("overwrite").partitionBy("status").parquet(path)
    return labelled.sparkSession.read.parquet(path)


def read_quarantine(spark, path: str) -> DataFrame:
    """The rejected messages of a split written by :func:`write_split`."""
    return spark.read.parquet(path).where(F.col("status") != GOOD)


def minute_window(time_col: str = "event_time", duration: str = "1 minute") -> Column:
    """Epoch-aligned tumbling ``[start, end)`` buckets."""
    return F.window(time_col, duration)


def windowed_totals(readings_df: DataFrame, time_col: str = "event_time", duration: str = "1 minute") -> DataFrame:
    """Per window, video, title and channel: summed counters, the highest
    view count and the number of messages.

    Re-sent messages count each time and a renamed video gives one group
    per title.  The same function serves the batch and the stream.
    """
    return readings_df.groupBy(
        minute_window(time_col, duration).alias("window"), "video_id", "title", "channel_title"
    ).agg(
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        F.sum("comment_count").alias("total_comments"),
        F.max("view_count").alias("latest_views"),
        F.count(F.lit(1)).alias("observations"),
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Window struct to ``window_start``/``window_end``, columns in order."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


def minute_totals(parsed: DataFrame) -> DataFrame:
    """The speed layer's per-minute totals computed as one batch."""
    return flatten_window(windowed_totals(parsed)).select(*schemas.MINUTE_TOTALS_COLUMNS)


def partition_time_scan(messages: DataFrame, block_size: int = BLOCK, tasks: int | None = None) -> DataFrame:
    """Each message with ``max_before``: the newest timestamp at a lower
    offset of its (topic, partition); null for a partition's first message.

    The running maximum is a distributed prefix scan, so one broker
    partition is never processed by one task: offsets are cut into blocks
    of ``block_size``; each block's maximum is aggregated, every block
    gets the maximum of all earlier blocks (a small window over block
    maxima), and a window inside each block finishes the scan.  ``tasks``
    deals the blocks over that many tasks instead of the session's number
    of shuffle partitions; use it when whole messages go through the scan.
    """
    m = messages.withColumn("_block", F.expr(f"offset div {int(block_size)}"))
    blocks = m.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier = F.max("_block_max").over(
        _w(["topic", "partition"], ["_block"]).rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = blocks.select("topic", "partition", "_block", earlier.alias("_carry"))
    inside = F.max("timestamp").over(
        _w(["topic", "partition", "_block"], ["offset"]).rowsBetween(Window.unboundedPreceding, -1)
    )
    dealt = m.repartition(tasks, "topic", "partition", "_block") if tasks else m
    scanned = dealt.join(carry, ["topic", "partition", "_block"]).withColumn(
        "max_before", F.greatest(inside, F.col("_carry"))
    )
    return scanned.drop("_block", "_carry")


def late_messages(messages: DataFrame, delay_seconds: int = 600, block_size: int = BLOCK) -> DataFrame:
    """Messages more than ``delay_seconds`` older than the newest message
    at a lower offset of their partition - the ones a watermark of that
    delay would see as late.  Values are not parsed."""
    cols = messages.select("topic", "partition", "offset", "timestamp")
    scanned = partition_time_scan(cols, block_size)
    lag_us = F.unix_micros("max_before") - F.unix_micros("timestamp")
    return scanned.where(lag_us > F.lit(delay_seconds * 1_000_000)).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "max_before",
        F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lateness_seconds"),
    )


def _w(partition: list[str], order: list[str]):
    return Window.partitionBy(*partition).orderBy(*order)
