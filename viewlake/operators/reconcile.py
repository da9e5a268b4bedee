"""Readings of the batch and the speed layer, set side by side in time.

Both functions first cut each video's time into small cells and keep the first
and last reading of every cell.  Only cells are then put in order per video, so
a video with a large share of all messages never meets whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions import utc_date

DAY_MICROS = 86_400_000_000


def _distinct(readings: DataFrame) -> DataFrame:
    """One reading per video and time: the highest."""
    return readings.groupBy("video_id", "at").agg(F.max("view_count").alias("view_count"))


def message_readings(parsed: DataFrame) -> DataFrame:
    """``video_id, at, view_count`` of messages that state views of a known video.

    A count of zero may have been filled in.
    """
    known = parsed.where((F.col("video_id") != "") & (F.col("view_count") > 0))
    return _distinct(known.select("video_id", F.col("event_time").alias("at"), "view_count"))


def reconcile_layers(silver: DataFrame, parsed: DataFrame) -> DataFrame:
    """Whether each silver view count fits between the messages around it.

    ``speed_before`` is the latest message's count at or before the snapshot and
    ``speed_after`` the next one's.  Counters only rise, so a count outside the
    two is ``below`` or ``above`` them; without any message it is ``unchecked``.
    Silver rows with a filled-in count or an empty id are left out.
    """
    minute = lambda time: F.floor(F.unix_micros(time) / F.lit(60_000_000))
    daily = silver.where((F.col("video_id") != "") & ~F.array_contains("imputed", "view_count")).select(
        "video_id", minute("snapshot_ts").alias("minute"), F.struct("snapshot_ts", "snapshot_date", "view_count").alias("row")
    )
    met = message_readings(parsed).withColumn("minute", minute("at")).join(daily, ["video_id", "minute"], "full_outer")
    reading = F.when(F.col("at").isNotNull(), F.struct("at", "view_count"))
    upto = F.col("at") <= F.col("row.snapshot_ts")
    # A minute holds at most one silver row of a video.
    cells = met.groupBy("video_id", "minute", "row").agg(
        F.min(reading).alias("first"),
        F.max(reading).alias("last"),
        F.max(F.when(upto, reading)).alias("before"),
        F.min(F.when(~upto, reading)).alias("after"),
    )
    forward = Window.partitionBy("video_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    backward = Window.partitionBy("video_id").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.withColumns(
        {
            "before": F.coalesce("before", F.last("last", ignorenulls=True).over(forward)),
            "after": F.coalesce("after", F.last("first", ignorenulls=True).over(backward)),
        }
    ).where("row is not null")
    timed = F.col("minute").isNotNull()
    return placed.select(
        "video_id",
        "row.snapshot_date",
        "row.view_count",
        F.when(timed, F.col("before.view_count")).alias("speed_before"),
        F.when(timed, F.col("after.view_count")).alias("speed_after"),
    ).withColumn("status", _status(F.col("view_count"), F.col("speed_before"), F.col("speed_after")))


def _status(views: Column, before: Column, after: Column) -> Column:
    return (
        F.when(views < before, "below")
        .when(views > after, "above")
        .when(before.isNull() & after.isNull(), "unchecked")
        .otherwise("agrees")
    )


def midnight_views(bronze: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each video's views at every UTC midnight between its first and last reading.

    A reading at midnight counts as it is.  Otherwise the value lies on the
    straight line between the readings around it, ``gap_hours`` apart.
    """
    polled = bronze.where((F.col("video_id") != "") & F.col("snapshot_ts").isNotNull() & (F.col("view_count") >= 1))
    polled = polled.select("video_id", F.col("snapshot_ts").alias("at"), "view_count")
    sent = parsed.where((F.col("video_id") != "") & (F.col("view_count") >= 1))
    both = polled.unionByName(sent.select("video_id", F.col("event_time").alias("at"), "view_count"))
    reading = F.struct(F.unix_micros("at").alias("t"), F.col("view_count").alias("v"))
    # Of readings at one time the highest counts, so the first one is found by the lowest negative.
    lowest = F.struct(F.unix_micros("at").alias("t"), (-F.col("view_count")).alias("v"))
    days = both.groupBy("video_id", utc_date("at").alias("day")).agg(F.min(lowest).alias("first"), F.max(reading).alias("last"))
    by_day = Window.partitionBy("video_id").orderBy("day")
    steps = days.select(
        "video_id",
        "day",
        F.col("first.t").alias("t1"),
        (-F.col("first.v")).alias("v1"),
        F.lag("last.t").over(by_day).alias("t0"),
        F.lag("last.v").over(by_day).alias("v0"),
        F.lag("day").over(by_day).alias("day0"),
    )
    midnight = lambda day: F.unix_date(day) * F.lit(DAY_MICROS)
    first_day = F.when(F.col("day0").isNotNull(), F.date_add("day0", 1)).when(F.col("t1") == midnight("day"), F.col("day"))
    each = steps.where(first_day.isNotNull()).withColumn("on", F.explode(F.sequence(first_day, F.col("day")))).withColumn("m", midnight("on"))
    exact = F.col("m") == F.col("t1")
    gap = F.col("t1") - F.col("t0")
    line = F.col("v0") + (F.col("v1") - F.col("v0")) * ((F.col("m") - F.col("t0")) / gap)
    return each.select(
        "video_id",
        F.timestamp_micros("m").alias("midnight"),
        F.when(exact, F.col("v1").cast("double")).otherwise(line).alias("view_count"),
        F.when(exact, F.lit(0.0)).otherwise(gap / F.lit(3_600_000_000.0)).alias("gap_hours"),
    )
