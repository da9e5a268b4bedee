"""Per-video and per-channel histories from bronze records.

Each history first reduces raw records to one reading per (key, snapshot)
with a map-side-combined aggregation, so a video present in most files is
already one row per snapshot before any per-video window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions import epoch_from_name
from viewlake.operators.bronze import parsed_records
from viewlake.operators.silver import fill_counters, observations, pick_best

def observation_span(bronze: DataFrame) -> DataFrame:
    """First and last sighting, snapshot and record counts, distinct titles."""
    return (
        bronze.where(F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
            F.countDistinct("snapshot_ts").alias("snapshots"),
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("title").alias("titles"),
        )
    )


def snapshot_views(bronze: DataFrame) -> DataFrame:
    """The highest view count of each video in each snapshot."""
    return (
        bronze.where(
            F.col("video_id").isNotNull()
            & F.col("snapshot_ts").isNotNull()
            & F.col("view_count").isNotNull()
        )
        .groupBy("video_id", "snapshot_ts")
        .agg(F.max("view_count").alias("view_count"))
    )


def counter_regressions(bronze: DataFrame) -> DataFrame:
    """Readings whose view count is below the video's previous snapshot."""
    readings = snapshot_views(bronze)
    w = Window.partitionBy("video_id").orderBy("snapshot_ts")
    prev = readings.select(
        "video_id",
        "snapshot_ts",
        F.lag("snapshot_ts").over(w).alias("prev_snapshot_ts"),
        F.lag("view_count").over(w).alias("prev_views"),
        "view_count",
    )
    return prev.where(F.col("view_count") < F.col("prev_views")).withColumn(
        "drop", F.col("prev_views") - F.col("view_count")
    )


MILESTONES = (1_000, 10_000, 100_000, 1_000_000)


def view_milestones(bronze: DataFrame, milestones: tuple[int, ...] = MILESTONES) -> DataFrame:
    """When each video first reached each milestone above its first reading."""
    readings = snapshot_views(bronze)
    first = readings.groupBy("video_id").agg(
        F.min(F.struct("snapshot_ts", "view_count"))["view_count"].alias("_first_views")
    )
    marks = F.array(*[F.lit(m).cast("long") for m in milestones])
    crossed = readings.select(
        "video_id",
        "snapshot_ts",
        "view_count",
        F.explode(F.filter(marks, lambda m: m <= F.col("view_count"))).alias("milestone"),
    )
    reached = crossed.groupBy("video_id", "milestone").agg(
        F.min(F.struct("snapshot_ts", "view_count")).alias("_at")
    )
    return reached.join(first, "video_id").where(F.col("milestone") > F.col("_first_views")).select(
        "video_id",
        "milestone",
        F.col("_at.snapshot_ts").alias("reached_at"),
        F.col("_at.view_count").alias("views_at"),
    )


def stale_videos(catalog: DataFrame, bronze: DataFrame, days: int = 7) -> DataFrame:
    """Catalogue videos never seen, or not seen in the last ``days`` days of
    snapshots.  The cut-off is a scalar subquery over all records."""
    seen = bronze.where(F.col("video_id").isNotNull() & F.col("snapshot_ts").isNotNull())
    as_of = seen.select(F.max("snapshot_ts")).scalar()
    last = seen.groupBy("video_id").agg(F.max("snapshot_ts").alias("last_seen"))
    joined = catalog.select(F.col("id").alias("video_id")).join(last, "video_id", "left")
    cutoff = as_of - F.make_interval(days=F.lit(days))
    micros = F.unix_micros(as_of) - F.unix_micros("last_seen")
    return joined.where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)).select(
        "video_id",
        "last_seen",
        F.floor(micros / F.lit(86_400_000_000)).cast("long").alias("days_since"),
    )


def value_runs(df: DataFrame, key: str, value: str, time_col: str = "snapshot_ts") -> DataFrame:
    """Slowly changing history: one row per unbroken run of equal values.

    ``df`` has one row per (key, time).  Columns out: key, value,
    valid_from, valid_to (the next run's start, null for the last) and
    is_current.
    """
    w = Window.partitionBy(key).orderBy(time_col)
    first = F.lag(time_col).over(w).isNull()
    changed = ~F.lag(value).over(w).eqNullSafe(F.col(value))
    starts = df.withColumn("_new", first | changed)
    runs = starts.where("_new").select(key, value, F.col(time_col).alias("valid_from"))
    nxt = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return runs.select(
        key, value, "valid_from", nxt.alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())


def title_history(bronze: DataFrame) -> DataFrame:
    """Runs of equal titles per video; the title of each snapshot is the
    one of its best record under the silver order."""
    obs = observations(bronze.where(F.col("snapshot_ts").isNotNull()))
    per_snapshot = pick_best(obs, ["video_id", "snapshot_ts"], ("title",))
    return value_runs(per_snapshot, "video_id", "title")


def title_change_effect(bronze: DataFrame) -> DataFrame:
    """For each change of a video's title, views per day under both titles.

    Each unbroken run of equal titles is judged by its first and last reading;
    a run with one reading has no rate.  Records without an id, a poll time, a
    title or views are left out.
    """
    told = bronze.where((F.col("video_id") != "") & F.col("snapshot_ts").isNotNull() & F.col("title").isNotNull() & F.col("view_count").isNotNull())
    readings = pick_best(fill_counters(told), ["video_id", "snapshot_ts"], ("title", "view_count"))
    in_time = Window.partitionBy("video_id").orderBy("snapshot_ts")
    new = F.coalesce(F.lag("title").over(in_time) != F.col("title"), F.lit(True)).cast("long")
    runs = (
        readings.withColumn("_new", new)
        .withColumn("run", F.sum("_new").over(in_time))
        .groupBy("video_id", "run", "title")
        .agg(F.min(F.struct("snapshot_ts", "view_count")).alias("first"), F.max(F.struct("snapshot_ts", "view_count")).alias("last"))
    )
    micros = F.unix_micros("last.snapshot_ts") - F.unix_micros("first.snapshot_ts")
    gained = F.col("last.view_count") - F.col("first.view_count")
    rated = runs.withColumn("rate", F.when(micros > 0, gained / (micros / F.lit(86_400_000_000.0))))
    in_turn = Window.partitionBy("video_id").orderBy("run")
    return rated.select(
        "video_id",
        F.col("first.snapshot_ts").alias("changed_at"),
        F.lag("title").over(in_turn).alias("old_title"),
        F.col("title").alias("new_title"),
        F.lag("rate").over(in_turn).alias("views_per_day_before"),
        F.col("rate").alias("views_per_day_after"),
    ).where("old_title is not null")


def channel_title_history(files: DataFrame) -> DataFrame:
    """Runs of equal display names per channel id; per snapshot the
    greatest name in binary order wins, null only when all are null."""
    el = files.select(
        epoch_from_name("file_name").alias("snapshot_ts"),
        F.explode(parsed_records("content")).alias("r"),
    ).select(
        "snapshot_ts",
        F.col("r.snippet.channelId").alias("channel_id"),
        F.col("r.snippet.channelTitle").alias("channel_title"),
    )
    per_snapshot = (
        el.where(F.col("channel_id").isNotNull() & F.col("snapshot_ts").isNotNull())
        .groupBy("channel_id", "snapshot_ts")
        .agg(F.max("channel_title").alias("channel_title"))
    )
    return value_runs(per_snapshot, "channel_id", "channel_title")


def approx_distinct_videos_per_channel_day(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct videos per channel and snapshot day."""
    from viewlake.functions import utc_date

    return (
        bronze.where(F.col("video_id").isNotNull() & F.col("snapshot_ts").isNotNull())
        .groupBy(utc_date("snapshot_ts").alias("snapshot_date"), "channel_title")
        .agg(F.approx_count_distinct("video_id", rsd).alias("approx_videos"))
    )
