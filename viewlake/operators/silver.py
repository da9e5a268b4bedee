"""Silver and gold: cleaning, deduplication and current totals.

Counters are running totals at observation time, never deltas, so nothing
here sums readings across snapshots: silver keeps the best reading of each
video per day and gold the best reading of each video overall.

"Best" is one total order, used by every job that picks a reading:
latest ``snapshot_ts``, then highest view, like and comment counts (after
zero-filling), then greatest title, channel title, category and
``published_at`` (binary string order), then fewest imputed counters;
nulls rank last at every step.  Picking is a ``max`` over a struct in that
order, which Spark aggregates partially on the map side, so a video that
appears in most snapshot files never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.functions import utc_date
from viewlake.schemas import COUNTERS

# Columns of the picking order, compared left to right, all descending.
RANK_COLUMNS = (
    "snapshot_ts",
    "view_count",
    "like_count",
    "comment_count",
    "title",
    "channel_title",
    "category",
    "published_at",
)


def fill_counters(df: DataFrame) -> DataFrame:
    """Zero-fill null counters and list the filled ones in ``imputed``.

    ``imputed`` keeps the order view_count, like_count, comment_count and
    is an empty list when nothing was filled.
    """
    missing = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in COUNTERS])
    return df.withColumn("imputed", F.filter(missing, lambda x: x.isNotNull())).fillna(
        0, subset=list(COUNTERS)
    )


def rank_key(extra: tuple[str, ...] = ()) -> Column:
    """A struct whose ``max`` is the best reading (nulls compare lowest)."""
    fields = [F.col(c) for c in RANK_COLUMNS]
    fields.append((-F.size("imputed")).alias("_fewest_imputed"))
    return F.struct(*fields, *[F.col(c) for c in extra])


def pick_best(df: DataFrame, keys: list[str], payload: tuple[str, ...]) -> DataFrame:
    """One row per key: the best reading, carrying ``payload`` columns."""
    extra = tuple(c for c in payload if c not in RANK_COLUMNS and c not in keys)
    best = df.groupBy(*keys).agg(F.max(rank_key(extra)).alias("_best"))
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_best.{c}").alias(c) for c in payload if c not in keys]
    return best.select(*cols)


def observations(bronze: DataFrame) -> DataFrame:
    """Bronze records with an id, counters filled, dated by snapshot day."""
    return fill_counters(
        bronze.where(F.col("video_id").isNotNull()).withColumn(
            "snapshot_date", utc_date("snapshot_ts")
        )
    )


def on_dates(dates: list) -> Column:
    """Whether ``snapshot_date`` is one of a few dates, null among them or not."""
    known = [d for d in dates if d is not None]
    found = F.col("snapshot_date").isin(known) if known else F.lit(False)
    return found if len(known) == len(dates) else F.coalesce(found, F.lit(False)) | F.col("snapshot_date").isNull()


_SILVER_PAYLOAD = (
    "title",
    "channel_title",
    "category",
    "view_count",
    "like_count",
    "comment_count",
    "published_at",
    "snapshot_ts",
    "imputed",
)


def daily_silver(bronze: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """The silver history: one row per (video_id, snapshot_date).

    ``ingestion_time`` defaults to the query's current timestamp, one
    value for the whole run.
    """
    best = pick_best(observations(bronze), ["video_id", "snapshot_date"], _SILVER_PAYLOAD)
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    return best.select(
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
        stamp.alias("ingestion_timestamp"),
    )


def current_readings(silver: DataFrame) -> DataFrame:
    """One silver row per video: the latest, ties broken by the silver order.

    Keeps every silver column, so reports can use ``imputed``,
    ``published_at`` and ``snapshot_ts`` of the row behind each gold row.
    """
    payload = tuple(c for c in silver.columns if c != "video_id")
    return pick_best(silver, ["video_id"], payload)


def current_from_bronze(bronze: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """``current_readings(daily_silver(bronze))`` in one aggregation.

    The silver row of a day is the maximum of that day's readings and the
    gold row is the maximum of a video's silver rows, both under the same
    order; a maximum of maxima is the maximum over all readings, so the
    daily step (and its shuffle) can be skipped when only current totals
    are needed.
    """
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    payload = tuple(c for c in _SILVER_PAYLOAD) + ("snapshot_date",)
    best = pick_best(observations(bronze), ["video_id"], payload)
    return best.withColumn("ingestion_timestamp", stamp).select(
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


def gold_from_current(current: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """Serving columns: renamed counters and the write time."""
    stamp = updated_at if updated_at is not None else F.current_timestamp()
    return current.select(
        "video_id",
        "title",
        "channel_title",
        "category",
        F.col("view_count").alias("total_views"),
        F.col("like_count").alias("total_likes"),
        F.col("comment_count").alias("total_comments"),
        stamp.alias("updated_at"),
    )


def gold_totals(silver: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """Current totals of each video, one row per ``video_id``."""
    return gold_from_current(current_readings(silver), updated_at)


def dedupe_videos(df: DataFrame, keys: tuple[str, ...] = ("video_id",)) -> DataFrame:
    """Keep one arbitrary row per key (the cheapest dedupe; no ordering)."""
    return df.dropDuplicates(list(keys))


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> list:
    """The first ``n`` rows, for a log line; ordered when asked."""
    src = df.orderBy(*order) if order else df
    return src.limit(n).collect()
