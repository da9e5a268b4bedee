"""Alerts for videos that go viral: their views double within a week.

A reading is a surge when it is at least twice the lowest reading of the week
before it.  Each video has one alert, at its first surge.  Messages may come in
any order and however late, so an alert can still move to an earlier time.

Two tables grow with the stream, both partitioned by micro-batch so that a
replayed one replaces its own rows:

* readings, by event date: what later messages may still be compared with.
  Readings after a video's alert can't change it and are left out, so the
  busiest videos soon add nothing;
* alerts: a row whenever a video gets an alert or a better one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlake.functions import utc_date
from viewlake.operators.messages import parse_messages
from viewlake.sources import sinks
from viewlake.streaming import runner

HOUR = 3_600_000_000
WEEK_HOURS = 168
LEAST_VIEWS = 1_000

READINGS = "video_id string, event_time timestamp, low bigint, high bigint, batch_id bigint, event_date date"
ALERTS = "video_id string, alerted_at timestamp, view_count bigint, base_views bigint, batch_id bigint"


def video_readings(parsed: DataFrame) -> DataFrame:
    """``video_id, event_time, low, high``: the view counts met at each time."""
    known = parsed.where((F.col("video_id") != "") & (F.col("view_count") >= 1))
    return known.groupBy("video_id", "event_time").agg(F.min("view_count").alias("low"), F.max("view_count").alias("high"))


def with_week_low(readings: DataFrame, hours: int = WEEK_HOURS) -> DataFrame:
    """Readings with ``base``, the lowest one of the ``hours`` before each.

    That time is made of whole clock hours, whose lows are few, and of parts of
    two more: this hour up to the reading, and the one ``hours`` earlier from
    there on.  Rows of that hour are moved forward to meet this one, so no task
    sorts more than two hours of a video.
    """
    time = F.unix_micros("event_time")
    rows = readings.select("video_id", "event_time", time.alias("t"), F.floor(time / F.lit(HOUR)).alias("hour"), "low", "high")
    by_hour = rows.groupBy("video_id", "hour").agg(F.min("low").alias("low"))
    between = Window.partitionBy("video_id").orderBy("hour").rangeBetween(1 - hours, -1)
    whole = by_hour.select("video_id", "hour", F.min("low").over(between).alias("whole"))
    none = F.lit(None).cast("long")
    now = rows.withColumn("old", none)
    moved = rows.select(
        "video_id", "event_time", (F.col("t") + hours * HOUR).alias("t"), (F.col("hour") + hours).alias("hour"), none.alias("low"), none.alias("high"), F.col("low").alias("old")
    )
    # A frame up to the end would be computed anew for every row, so time runs backwards.
    one_hour = Window.partitionBy("video_id", "hour")
    earlier = one_hour.orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    later = one_hour.orderBy(-F.col("t")).rangeBetween(Window.unboundedPreceding, 0)
    near = now.unionByName(moved).withColumn("near", F.least(F.min("low").over(earlier), F.min("old").over(later)))
    joined = near.where("high is not null").join(whole, ["video_id", "hour"])
    return joined.select("video_id", "event_time", "low", "high", F.least("near", "whole").alias("base"))


def first_surges(readings: DataFrame) -> DataFrame:
    """``video_id, alerted_at, view_count, base_views`` of each video's first surge."""
    surges = with_week_low(readings).where((F.col("high") >= LEAST_VIEWS) & (F.col("high") >= 2 * F.col("base")))
    first = surges.groupBy("video_id").agg(F.min(F.struct("event_time", "high", "base")).alias("s"))
    return first.select(
        "video_id", F.col("s.event_time").alias("alerted_at"), F.col("s.high").alias("view_count"), F.col("s.base").alias("base_views")
    )


def best_alerts(alerts: DataFrame) -> DataFrame:
    """One alert per video from all rows ever written for it.

    The earliest counts.  Late messages can only add views at that time and
    lower the base, so of equal times the highest and the lowest value count.
    """
    better = F.struct("alerted_at", (-F.col("view_count")).alias("v"), "base_views")
    best = alerts.groupBy("video_id").agg(F.min(better).alias("b"))
    return best.select("video_id", "b.alerted_at", (-F.col("b.v")).alias("view_count"), "b.base_views")


def read_viral_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alert of each video that has one."""
    return best_alerts(runner.read_log(spark, f"{path}/alerts", ALERTS))


def viral_alerts(stream: DataFrame, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep the alerts under ``path`` current with a stream of messages.

    Use one ``path`` for each checkpoint.
    """
    spark = stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        before = F.col("batch_id") < batch_id
        known = best_alerts(runner.read_log(spark, f"{path}/alerts", ALERTS).where(before))
        useful = video_readings(batch).join(known.select("video_id", "alerted_at"), "video_id", "left")
        useful = useful.where("alerted_at is null or event_time <= alerted_at").drop("alerted_at")
        new = useful.withColumns({"batch_id": F.lit(batch_id).cast("long"), "event_date": utc_date("event_time")})
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "event_date").parquet(f"{path}/readings")

        stored = runner.read_log(spark, f"{path}/readings", READINGS)
        new = stored.where(F.col("batch_id") == batch_id)
        first, last = new.agg(F.min("event_date"), F.max("event_date")).first()
        if first is None:
            return
        # Only readings within a week of new ones can meet them.
        days = WEEK_HOURS // 24 + 1
        near = stored.where((F.col("batch_id") <= batch_id) & F.col("event_date").between(F.date_sub(F.lit(first), days), F.date_add(F.lit(last), days)))
        near = near.join(new.select("video_id").distinct(), "video_id", "left_semi")
        near = near.groupBy("video_id", "event_time").agg(F.min("low").alias("low"), F.max("high").alias("high"))
        found = first_surges(near)
        same = ["video_id", "alerted_at", "view_count", "base_views"]
        # An alert that late messages leave as it is isn't raised again.
        improved = best_alerts(found.unionByName(known)).join(known, same, "left_anti")
        sinks.append_partitioned(improved.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{path}/alerts", "batch_id")

    return runner.start(parse_messages(stream), update, checkpoint, output_mode="append", **kw)
